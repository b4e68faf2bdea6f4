"""Scores on folds that were held out from learning, and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language, queries, quality, toxicity


def held_out(df, data_dir, spark, label):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(f"{label} is not null")
    return df.where("held_out").join(labels, "doc_id").select("score", "predicted", F.col(label).alias("label")).toPandas()


def test_toxicity_of_held_out_documents(spark, mid_dir):
    rows = held_out(queries.toxicity_scores(spark, mid_dir), mid_dir, spark, "toxic")
    assert rows[rows.label == 0].predicted.mean() < 0.05
    assert rows[rows.label == 1].predicted.mean() > 0.5


def test_quality_of_held_out_documents(spark, mid_dir):
    rows = held_out(queries.quality_scores(spark, mid_dir), mid_dir, spark, "quality")
    assert (rows.predicted == rows.label).mean() > 0.95


def test_language_of_held_out_documents(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, mid_dir).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


@pytest.mark.parametrize("least", [toxicity.Settings.similarity, 0.8])
def test_nearest_examples_are_exact(least):
    rng = np.random.default_rng(2)
    n, n_terms = 500, 200
    lengths = rng.integers(0, 12, n)
    held = np.concatenate([rng.choice(n_terms, length, False) for length in lengths]).astype(np.int32)
    labels, idf = rng.integers(0, 2, n), rng.random(n_terms) + 0.5
    counts = rng.integers(1, 5, len(held))
    index = toxicity.build_index(labels, lengths, held, counts, idf, {0: 350, 1: 150}, np.zeros(n_terms, bool))
    dense = np.zeros((n, n_terms))
    dense[np.repeat(np.arange(n), lengths), held] = (1 + np.log(counts)) * idf[held]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    assert (labels[index.places] == index.labels).all()
    several = 0
    for _ in range(200):
        terms = rng.choice(n_terms, 6, False)
        values = index.vector(terms, rng.integers(1, 5, 6))
        cosines = dense[:, terms] @ values
        best = np.sort(cosines[cosines >= least])[::-1][:15]
        found = index.nearest(terms, values, 15, least)
        assert np.allclose([cosine for cosine, _ in found], best, atol=1e-5)
        assert np.allclose([cosines[index.places[i]] for _, i in found], best, atol=1e-5)
        several += len(best) > 1
    assert several or least > 0.3


@pytest.fixture(scope="module")
def odd_docs(docs_of):
    return docs_of([(1, None), (2, ""), (3, "!!! 123"), (3, "plain words " * 20000), (None, "plain words"), (5, "you moron")])


def test_toxicity_of_odd_rows(spark, odd_docs):
    rows = [(i, f"some moron w{i}" if i % 3 == 0 else f"some words w{i}", int(i % 3 == 0)) for i in range(60)]
    examples = spark.createDataFrame([*rows, (90, None, 1), (91, "x", None)], "example long, text string, label int")
    texts, labels = examples.select("example", "text"), examples.select("example", "label")
    found = toxicity.score_toxicity(odd_docs, texts, labels).collect()
    assert sorted((r["doc_id"] or 0, r["predicted"]) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 0), (5, 1)]
    assert all(e["label"] == 1 for r in found for e in r["evidence"])
    left = toxicity.drop_toxic(odd_docs, texts, labels)
    assert left.count() == 5 and left.schema == odd_docs.schema
    assert {r["score"] for r in toxicity.score_toxicity(odd_docs, texts, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(odd_docs.limit(0), texts, labels).count() == 0


def test_copy_of_a_toxic_example_without_marked_terms(spark, docs_of):
    """Made-up texts: one toxic example shares no word with the others of its label."""
    rows = [(i, f"some moron {'abcdefghij'[i % 10]}{'klmnop'[i // 10]}" if i % 3 == 0 else f"plain words {'abcdefghij'[i % 10]}{'klmnop'[i // 10]}",
             int(i % 3 == 0)) for i in range(60)]
    rows.append((70, "quite different insults with plain words", 1))
    examples = spark.createDataFrame(rows, "example long, text string, label int")
    docs = docs_of([(1, rows[-1][1]), (2, rows[1][1]), (3, "plain words here")])
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(
        docs, examples.select("example", "text"), examples.select("example", "label")).collect()}
    assert {i: r["predicted"] for i, r in found.items()} == {1: 1, 2: 0, 3: 0}
    assert found[1]["evidence"][0]["example"] == 70 and found[1]["evidence"][0]["similarity"] > 0.999


def test_quality_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, label int")
    found = quality.score_quality(odd_docs, labels).collect()
    assert len(found) == 6 and {r["score"] for r in found} == {0.5}
    assert quality.score_quality(odd_docs.limit(0), labels).count() == 0


def test_language_of_odd_rows(spark, odd_docs):
    known = spark.createDataFrame(
        [("plain english words here", "en"), ("schöne deutsche wörter", "de"), ("x", None), (None, "fr")], "text string, lang string"
    )
    found = language.predict_language(odd_docs, language.learn(known, "text", "lang")).collect()
    assert sorted((r["doc_id"] or 0, r["lang_pred"]) for r in found) == [
        (0, "en"), (1, "und"), (2, "und"), (3, "en"), (3, "und"), (5, found[-1]["lang_pred"])
    ]
    nothing = language.learn(known.limit(0), "text", "lang")
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, nothing).collect()} == {"und"}
