"""Mix a corpus to target weights by iterative proportional fitting.

Token weights are summed by source, language and topic. The table of these
cells is raked: scaled until the shares of each source, of each language and of
each topic are the wanted ones, all at once, with no cell giving more than it
has. A document is then sampled with its cell's probability. Documents are read
twice and never shuffled as a whole; the rounds work on the small table of cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import gathered, read_table, written

DIMENSIONS = ("source", "lang", "topic")
#: Shares are wanted in proportion to the tokens to this power: below 1, small ones gain.
FLATTEN = 0.7
#: A flattened share is at most about so many times the value's own.
MOST_LIFT = 4
#: Share of all tokens that the sample is to hold, if the wanted shares allow it.
KEEP = 0.7
MAX_ROUNDS, TOLERANCE = 40, 0.002
#: Rounds before the sample is made smaller for shares that stay short.
SETTLING_ROUNDS = 3


def topic() -> Column:
    """What a text mainly offers, from marks that hardly depend on the language."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        F.when(text.contains(" | "), "tables")
        .when(text.contains("icense"), "licences")
        .when(text.rlike(r"\w@\w"), "contacts")
        .otherwise("prose")
    )


def flattened_targets(cells: DataFrame, power: float = FLATTEN) -> DataFrame:
    """(dimension, value, share) with shares in proportion to tokens to a power.

    No share is more than about MOST_LIFT times the value's own: a single stray
    document in a rare language would otherwise shrink the whole sample.
    """
    parts = []
    for d in DIMENSIONS:
        sums = cells.groupBy(F.col(d).alias("value")).agg(F.sum("tokens").alias("own"))
        total = sums.agg(F.sum("own").alias("total"), F.sum(F.pow("own", F.lit(power))).alias("all"))
        own, flat = F.col("own") / F.col("total"), F.pow("own", F.lit(power)) / F.col("all")
        parts.append(
            sums.join(F.broadcast(total)).select(
                F.lit(d).alias("dimension"), "value", F.least(flat, own * MOST_LIFT).alias("share")
            )
        )
    return reduce(DataFrame.unionAll, parts)


def wanted_shares(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """(dimension, value, share, own) for every value of the cells; shares of a dimension add up to 1.

    ``own`` is the value's share of all tokens, and its wanted share where ``targets`` has none.
    """
    parts = []
    for d in DIMENSIONS:
        sums = cells.groupBy(F.col(d).alias("_value")).agg(F.sum("tokens").alias("own"))
        total = sums.agg(F.sum("own").alias("total"))
        given = targets.where(F.col("dimension") == d).select("value", "share")
        shares = sums.join(F.broadcast(total)).join(given, F.col("_value").eqNullSafe(F.col("value")), "left").select(
            F.col("_value").alias("value"), (F.col("own") / F.col("total")).alias("own"),
            F.coalesce("share", F.col("own") / F.col("total")).alias("share"),
        )
        whole = shares.agg(F.greatest(F.sum("share"), F.lit(1e-12)).alias("whole"))
        parts.append(
            shares.join(F.broadcast(whole)).select(
                F.lit(d).alias("dimension"), "value", (F.col("share") / F.col("whole")).alias("share"), "own"
            )
        )
    return written(reduce(DataFrame.unionAll, parts), "shares")


def rake(cells: DataFrame, targets: DataFrame, keep: float = KEEP) -> DataFrame:
    """Cells (source, lang, topic, tokens) with the ``probability`` that meets the targets.

    No probability is over 1, so a value can give no more tokens than it has.
    The sample holds ``keep`` of all tokens, or less where the shares can only
    be met by a smaller one. ``factor`` is the probability over the share kept.
    Rounds end when no share is off by more than TOLERANCE of itself, or after
    MAX_ROUNDS, as for targets that contradict each other.
    """
    rows, total = cells.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    cells = gathered(cells, rows)
    wanted = wanted_shares(cells, targets)
    most = wanted.where("share > 0").agg(F.min(F.col("own") / F.col("share"))).first()[0]
    kept = min(keep, 1.0 if most is None else most)
    fitted = cells.select(*DIMENSIONS, "tokens", F.lit(kept).alias("probability"))
    for d in DIMENSIONS:
        shares = wanted.where(F.col("dimension") == d).select("value", F.col("share").alias(f"_{d}"))
        fitted = fitted.join(shares, F.col(d).eqNullSafe(F.col("value"))).drop("value")
    cells_with_shares = [c for c in fitted.columns if c != "probability"]
    fitted = gathered(written(fitted, "raked"), rows)
    for turn in range(MAX_ROUNDS):
        fitted = fitted.withColumns({"_off": F.lit(0.0), "_short": F.lit(1.0), "_over": F.lit(1.0)})
        for d in DIMENSIONS:
            now = fitted.groupBy(F.col(d).alias("_value")).agg(
                F.sum(F.col("tokens") * F.col("probability")).alias("_now"), F.max(f"_{d}").alias("_share")
            )
            steps = now.select(
                "_value",
                F.when(F.col("_now") > 0, F.col("_share") * (kept * total) / F.col("_now")).otherwise(1.0).alias("_step"),
            )
            raised = F.col("probability") * F.col("_step")
            fitted = fitted.join(steps, F.col(d).eqNullSafe(F.col("_value"))).select(
                *cells_with_shares, F.least(F.lit(1.0), raised).alias("probability"),
                F.greatest("_off", F.abs(F.col("_step") - 1)).alias("_off"),
                F.greatest("_short", "_step").alias("_short"), F.greatest("_over", raised).alias("_over"),
            )
        fitted = gathered(written(fitted, "raked"), rows)
        off, short, over = fitted.agg(F.max("_off"), F.max("_short"), F.max("_over")).first()
        fitted = fitted.drop("_off", "_short", "_over")
        if off is None or off <= TOLERANCE:
            break
        # Shares still short although full cells were raised again: only a smaller sample can have them.
        if turn >= SETTLING_ROUNDS and over > 1 + TOLERANCE:
            kept *= max(1 / short, 0.9)
    held = fitted.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0] or 1.0
    return fitted.select(
        *DIMENSIONS, "tokens", "probability", (F.col("probability") * (total / held)).alias("factor")
    )


def mix_documents(docs: DataFrame, targets: DataFrame | None = None, keep: float = KEEP) -> DataFrame:
    """Add topic, n_tokens, factor, probability and ``sampled`` to every document.

    ``targets`` has dimension (source, lang or topic), value and share; without
    it the corpus's own shares are flattened. Tokens are taken as a quarter of the
    UTF-8 bytes, one at least. A null source or language is a value of its own;
    null text counts as empty. Equal rows with one doc_id share their fate; a
    null doc_id is drawn like any other. An empty table gives an empty result.
    """
    added = ("topic", "n_tokens", "factor", "probability", "sampled")
    size = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)).cast("long")
    rows = docs.drop(*added).withColumns({"topic": topic(), "n_tokens": size})
    cells = written(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    cells = gathered(cells, cells.count())
    fitted = written(rake(cells, flattened_targets(cells) if targets is None else targets, keep), "mix")
    fitted = fitted.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "factor", "probability")
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit("mix")), F.lit(1 << 40)) / (1 << 40)
    alike = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS])
    return rows.join(fitted, alike).select(
        *rows.columns, "factor", "probability", (draw < F.col("probability")).alias("sampled")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling decision for every document, with shares by source, language and topic flattened."""
    return mix_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "factor", "probability", "sampled"
    )


def sample_mix(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the mix takes."""
    return mix_documents(docs).where("sampled").select(docs.columns)
