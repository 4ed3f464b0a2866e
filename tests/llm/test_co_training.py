"""Quality classifier: held-out accuracy, and the teaching between views."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from streamledger.llm import co_training
from streamledger.llm.common import read_table


def test_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 1
    scored = co_training.quality_scores(docs, labels.where(~held))
    rows = scored.join(labels.where(held), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert len(bad) >= 5 and sum(good) >= 0.97 * len(good) and sum(bad) <= 0.25 * len(bad)
    assert all(0 <= s <= 1 for r in rows for s in (r.text_score, r.page_score, r.score))


def test_a_strong_view_teaches_the_other():
    draw = np.random.default_rng(1)
    truth = draw.integers(0, 2, 4_000)
    text = truth[:, None] + draw.normal(0, 0.3, (4_000, 2))
    page = truth[:, None] * 0.8 + draw.normal(0, 1, (4_000, 30))
    label = np.where(np.arange(4_000) < 60, truth, -1)
    right = lambda m: ((m.page.logit(page) > 0) == truth)[60:].mean()
    alone, taught = (right(co_training.co_train(text, page, label, n)) for n in (0, 6))
    assert taught > alone and taught > 0.9


def test_odd_rows_and_missing_labels(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, "x"), (None, "", "en", "a", "y"), (2, "word " * 9_000, "en", None, "z")],
        "doc_id long, text string, lang string, source string, score string",
    )
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = co_training.quality_scores(df, none).collect()
    assert len(rows) == 3 and all(r.kept and r.score is None for r in rows)
    assert co_training.quality_scores(df.limit(0), none).collect() == []
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    many = spark.createDataFrame(
        [(i, "good text " * 3 if i % 2 else "BAD!! | %% " * 9, "en", None, "x") for i in range(40)], df.schema
    )
    rows = co_training.quality_scores(many.union(df), labels).collect()
    assert len(rows) == 43 and all(r.score is not None for r in rows)
