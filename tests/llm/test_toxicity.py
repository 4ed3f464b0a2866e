"""Toxicity scores on held-out labels, disguised insults and odd rows."""

from __future__ import annotations

import random

import pandas as pd

from streamledger.llm import toxicity
from streamledger.llm.common import read_table


def test_held_out_documents(spark, sf01):
    labels = read_table(spark, sf01, "labels")
    scored = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in scored if r.toxic == 1]
    clean = [r.predicted for r in scored if r.toxic == 0]
    print(sum(toxic), len(toxic), sum(clean), len(clean))
    assert sum(toxic) >= 0.85 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)


def test_inserted_letters_and_marks():
    draw = random.Random(5)
    syllables = ["ba", "ru", "ti", "lo", "men", "sar", "ko", "vi", "del", "pon"]
    clean = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(2_000)]
    insults = ["gruntwig", "blockhead", "nitwit", "dunderpate", "muckface"]  # made up for the test
    model = toxicity.train_words(insults, clean)
    margin = lambda w: model.margins([toxicity.letters(w)])[0]
    for word in [*insults, "GRUNTWIG!!", "g.r.u.n.t.w.i.g", "grunxtwig", "blockqhead", "nit-wit", "muckfaces"]:
        assert margin(word) > 0, word
    assert sum(margin(w) > 0 for w in clean) <= 2
    spaced = ["bati lo g r u n t w i g menko", "ruti a n i t w i t", "B. L. O. C. K. H. E. A. D.", "m u c k\nf a c e", "bati r u t i l o", "b a lo"]
    found = toxicity.Toxicity(model, None).features(pd.Series(spaced), {})[:, 0] > 0
    assert found.tolist() == [True] * 4 + [False] * 2


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (3, "é" * 9_000 + " 1 ?", "z")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(df, none).collect()] == [0.0] * 3
    assert toxicity.toxicity_scores(df.limit(0), none).collect() == []
    # Made-up labelled texts: one insult among changing neighbours.
    rows = [(i, f"w{chr(97 + i % 26)}x {'nitwit' if i % 2 else 'table'} q{chr(97 + i % 23)}z", "") for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], none.schema)
    scored = toxicity.toxicity_scores(spark.createDataFrame(rows, df.schema).union(df), labels).collect()
    assert len(scored) == 103 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == r.doc_id % 2 for r in scored[:100])
