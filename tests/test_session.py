from marquee.session import run_dir, store_root, work_dir


def test_work_folder_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_store_root_is_stable_per_input_and_can_be_named(spark, tmp_path):
    assert store_root(spark, "/data/a") == store_root(spark, "/data/a/")
    assert store_root(spark, "/data/a") != store_root(spark, "/data/b")
    spark.conf.set("marquee.store.dir", str(tmp_path / "named"))
    try:
        assert store_root(spark, "/data/a") == str(tmp_path / "named")
    finally:
        spark.conf.unset("marquee.store.dir")


def test_run_folders_are_unique(spark):
    assert run_dir(spark, "x") != run_dir(spark, "x")
    assert run_dir(spark, "x").startswith(work_dir(spark))
