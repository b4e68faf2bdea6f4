"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import gc
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster session should carry the same ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    may fall back to a fresh temporary folder; a cluster must name a folder
    that every executor can reach, so an unset value is an error there.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            folder = tempfile.mkdtemp(prefix="marquee-work-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are no longer in use.

    It does so only when the driver collects garbage, which a driver with a large
    heap may not do for a long time.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession, data_dir: str) -> str:
    """The stored-table root for jobs that read ``data_dir``.

    ``marquee.store.dir`` names it explicitly; otherwise it is a folder under
    the work folder keyed by the input folder, so reruns on the same input
    replace the same tables.
    """
    explicit = spark.conf.get("marquee.store.dir", None)
    if explicit:
        return explicit.rstrip("/")
    key = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex[:12]
    return f"{work_dir(spark)}/store-{key}"


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Operators that run NumPy or pandas code on executors call this first. It
    zips the package once per Spark application and adds it with
    ``addPyFile``, the same mechanism as ``--py-files``; Spark copies the
    archive to every executor. Nothing happens when the application has it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="marquee-pyfiles-"), "marquee.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _shipped.add(app)
