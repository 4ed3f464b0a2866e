"""Raked shares, and the sample drawn from them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamledger.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up corpus: one source holds most rows.
    rows = [
        (i, "word " * (5 + i % 9) + (" | " if i % 5 == 0 else ""), ["en", "de", None][i % 3], "big" if i % 4 else f"s{i // 12 % 3}", "x")
        for i in range(6_000)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, factor string")


def test_shares_meet_given_targets(spark, docs):
    wanted = {("source", "big"): 0.4, ("source", "s0"): 0.2, ("source", "s1"): 0.2, ("source", "s2"): 0.2,
              ("lang", "en"): 0.5, ("lang", "de"): 0.3, ("lang", None): 0.2, ("topic", "tables"): 0.3, ("topic", "prose"): 0.7}
    targets = spark.createDataFrame([(*k, v) for k, v in wanted.items()], "dimension string, value string, share double")
    mixed = mixing.mix_documents(docs, targets, keep=0.1).cache()
    assert mixed.count() == 6_000
    total = mixed.agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    assert total == pytest.approx(0.1 * mixed.agg(F.sum("n_tokens")).first()[0], rel=1e-3)
    for d in mixing.DIMENSIONS:
        for r in mixed.groupBy(d).agg(
            F.sum(F.col("n_tokens") * F.col("probability")).alias("expected"),
            F.sum(F.when(F.col("sampled"), F.col("n_tokens"))).alias("drawn"),
        ).collect():
            assert r.expected / total == pytest.approx(wanted[d, r[d]], rel=0.01)
            assert r.drawn == pytest.approx(r.expected, rel=0.3)


def test_shares_meet_flattened_targets_at_the_default_settings(spark, sf01):
    mixed = mixing.mixed_documents(spark, sf01).toPandas()
    expected = mixed.n_tokens * mixed.probability
    assert mixed.probability.max() <= 1
    assert 0.25 < expected.sum() / mixed.n_tokens.sum() <= mixing.KEEP
    for d in mixing.DIMENSIONS:
        flat = mixed.groupby(d).n_tokens.sum() ** mixing.FLATTEN
        shares = expected.groupby(mixed[d]).sum() / expected.sum()
        assert shares.to_dict() == pytest.approx((flat / flat.sum()).to_dict(), rel=0.01)


def test_a_stray_value_does_not_shrink_the_sample(spark, docs):
    stray = spark.createDataFrame([(-1, "word", "xx", "big", "x")], docs.schema)
    mixed = mixing.mix_documents(docs.union(stray))
    kept = mixed.agg(F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens")).first()[0]
    assert kept > 0.2


def test_odd_rows(spark, docs):
    assert mixing.mix_documents(docs.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a"), (2, "x" * 10**5, "", "a")], "doc_id long, text string, lang string, source string")
    rows = mixing.mix_documents(odd).collect()
    assert len(rows) == 4 and all(0 < r.probability <= 1 for r in rows)
