"""What a corpus table may hold besides plain rows: clashing names, no labels, no rows, very many matches."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanflow.llm import contamination, quality, secret_scan, shingle_join, toxicity

CLASHING = ["copy", "hit", "secrets", "_id", "_print", "_spans", "_copy", "print", "spans", "row", "key", "cuts", "items", "start", "group"]


def _texts(spark):
    text = " ".join(random.Random(1).choices([f"word{i}" for i in range(300)], k=80))
    # The key is made up for this test.
    rows = [(1, text), (2, text), (3, None), (4, ""), (5, f"token = abcdefgh12345 {text[:200]}"), (6, "a benchmark text of some ten words stands in here now")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in CLASHING})


def test_clashing_columns_come_back_unchanged(spark):
    docs = _texts(spark)
    items = spark.createDataFrame([(1, "a benchmark text of some ten words stands in here")], "item_id long, text string")
    for result, ids in ((shingle_join.without_near_copies(docs), {1, 3, 4, 5, 6}), (secret_scan.redact(docs), {1, 2, 3, 4, 5, 6}),
                        (contamination.without_contaminated(docs, items), {1, 2, 3, 4, 5})):
        rows = result.collect()
        assert result.columns == docs.columns and {r.doc_id for r in rows} == ids and len(rows) == len(ids)
        assert all(r[c] == "x" for r in rows for c in CLASHING)


@pytest.mark.parametrize("labels", ["limit 0", "toxic = 0"])
def test_without_labels_to_tell_apart_nothing_is_rejected(spark, labels):
    docs = _texts(spark)
    marks = spark.createDataFrame([(i, 0, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    marks = marks.limit(0) if labels == "limit 0" else marks.where(labels)
    assert toxicity.without_toxic(docs, marks).count() == 6
    assert all(0 < r.score < 1 for r in quality.quality_scores(docs, marks).collect())
    assert toxicity.toxicity_scores(docs.limit(0), marks).count() == 0


def test_very_many_secrets_in_one_text(spark):
    # Hashes drawn for this test.
    rng = random.Random(4)
    words = [f"{rng.getrandbits(128):032x}" for _ in range(20_000)]
    table = spark.createDataFrame([(1, "é " + " ".join(words) + " end")], "doc_id long, text string")
    spans = secret_scan.secret_spans(table).collect()[0].spans
    assert [(s.start, s.end) for s in spans if s.kind == 2] == [(2 + 33 * i, 34 + 33 * i) for i in range(len(words))]
    assert secret_scan.redact(table).collect()[0].text == "é " + " ".join(["[SECRET]"] * len(words)) + " end"


def test_pipeline_keeps_clean_documents(spark, small_dir):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near copies", "contamination", "secrets", "packing"]
    packed = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * documents.count() < kept < documents.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
