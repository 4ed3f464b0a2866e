"""Quality classifier by co-training: page text and page metadata teach each other.

Two logistic models see different sides of a document: one its words, one its
source, language, length and layout. Both start from the labelled documents. In
every round each model labels the unlabelled documents it is surest of, and the
other one learns from them. At the end each model's output is calibrated on
labelled documents it never learnt from, and a third model weighs the two. A view
that says little about quality gets little weight.

Training happens in the driver on bounded samples; all documents are scored
by the executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import read_table
from streamledger.llm.logistic import Logistic
from streamledger.llm.text_shape import shape

#: Labelled and unlabelled documents that the models may learn from.
MAX_LABELLED, MAX_UNLABELLED = 10_000, 10_000
ROUNDS = 6
#: Share of the unlabelled documents that each model labels in a round.
TAUGHT_SHARE = 0.05
SOURCE_SLOTS, LANGUAGE_SLOTS = 64, 16
TEXT_FEATURES, PAGE_FEATURES = 9, 6 + SOURCE_SLOTS + LANGUAGE_SLOTS


def text_features(text: str | None) -> list[float]:
    """What the words of a text say: noise, shouting, tables and repetition, as shares."""
    import xxhash

    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words) or 1
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    own = shape(data, words, codes)
    letters = data.translate(None, b" \t\r\n\x0b\x0c.,;:!?'\"0123456789")
    capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    same = int((codes[1:] == codes[:-1]).sum())
    return [
        min(own.symbols / n, 3.0),
        capitals / max(len(letters), 1),
        words.count(b"|") / n,
        data.count(b"!") / n,
        same / n,
        own.repeat_words / n,
        len(set(words)) / n**0.8,
        own.dup_lines / (own.dup_lines + 5),
        min(own.word_chars / n, 30.0) / 10,
    ]


def page_features(text: str | None, language: str | None, source: str | None) -> list[float]:
    """What is known of a page without reading it: length, layout, language and source."""
    import xxhash

    text = text or ""
    lines = text.count("\n") + 1
    size = len(text)
    row = [0.0] * PAGE_FEATURES
    row[:6] = [
        np.log1p(size) / 5, np.log1p(lines) / 3, np.log1p(size / lines) / 5,
        float(size < 100), float(size > 20_000), float(source is None),
    ]
    if source is not None:
        row[6 + xxhash.xxh64_intdigest(source) % SOURCE_SLOTS] = 1.0
    if language is not None:
        row[6 + SOURCE_SLOTS + xxhash.xxh64_intdigest(language) % LANGUAGE_SLOTS] = 1.0
    return row


class QualityModel(NamedTuple):
    text: Logistic
    page: Logistic
    text_scale: Logistic
    page_scale: Logistic
    both: Logistic

    def scores(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Columns: calibrated text view, calibrated page view, their combination."""
        a = self.text_scale.logit(self.text.logit(text)[:, None])
        b = self.page_scale.logit(self.page.logit(page)[:, None])
        both = self.both.probability(np.c_[a, b])
        return np.c_[1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b)), both]


def co_train(
    text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = ROUNDS
) -> QualityModel:
    """Fit both views; ``label`` is 1 or 0 where it is known and -1 elsewhere.

    A quarter of the labelled rows is kept back for calibration.
    """
    known = np.flatnonzero(label >= 0)
    aside = known[np.arange(len(known)) % 4 == 3]
    views = [text, page]
    taught = [np.where(label >= 0, label, -1) for _ in views]
    for own in taught:
        own[aside] = -2
    share = label[known].mean()
    for turn in range(rounds + 1):
        models = [
            Logistic.fit(x[own >= 0], own[own >= 0].astype(float)) for x, own in zip(views, taught)
        ]
        if turn == rounds:
            break
        for me, other in ((0, 1), (1, 0)):
            free = np.flatnonzero(taught[other] == -1)
            count = int(TAUGHT_SHARE * len(free))
            order = free[np.argsort(models[me].logit(views[me][free]), kind="stable")]
            p = models[me].probability(views[me][order])
            low, high = order[: round(count * (1 - share))], order[len(order) - round(count * share) :]
            # Only confident labels are passed on.
            sure_low, sure_high = p[: len(low)] < 0.1, p[len(order) - len(high) :] > 0.9
            taught[other][low[sure_low]] = 0
            taught[other][high[sure_high]] = 1
    y = label[aside].astype(float)
    logits = [m.logit(x[aside])[:, None] for m, x in zip(models, views)]
    scales = [Logistic.fit(z, y) for z in logits]
    both = Logistic.fit(np.c_[scales[0].logit(logits[0]), scales[1].logit(logits[1])], y)
    return QualityModel(models[0], models[1], *scales, both)


def _features(texts: pd.Series, languages: pd.Series, sources: pd.Series) -> tuple:
    text = np.array([text_features(t) for t in texts]).reshape(-1, TEXT_FEATURES)
    page = np.array([page_features(*r) for r in zip(texts, languages, sources)])
    return text, page.reshape(-1, PAGE_FEATURES)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on at most MAX_LABELLED labelled and MAX_UNLABELLED other documents.

    Both are drawn by a hash of doc_id, so they do not depend on the order of
    rows. Returns None when fewer than eight labels or only one class is there.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = docs.select("doc_id", "text", "lang", "source").where("doc_id IS NOT NULL")
    # Ids are chosen first, so that only the sample's texts are moved.
    ids = rows.select("doc_id").join(known.dropDuplicates(["doc_id"]), "doc_id", "left")
    draw = F.xxhash64("doc_id", F.lit("co-training"))
    chosen = (
        ids.where("label IS NOT NULL").orderBy(draw).limit(MAX_LABELLED)
        .union(ids.where("label IS NULL").orderBy(draw).limit(MAX_UNLABELLED))
    )

    def run(texts: pd.Series, languages: pd.Series, sources: pd.Series) -> pd.Series:
        text, page = _features(texts, languages, sources)
        return pd.Series([row.tobytes() for row in np.c_[text, page]])

    sample = rows.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.coalesce("label", F.lit(-1)).alias("label"),
        # As bytes, since the driver would hold an object for every number of an array.
        F.pandas_udf(run, "binary")("text", "lang", "source").alias("x"),
    )
    sample = sample.toPandas().sort_values("doc_id")
    label = sample["label"].to_numpy()
    if (label >= 0).sum() < 8 or len(set(label[label >= 0])) < 2:
        return None
    x = np.frombuffer(b"".join(sample["x"])).reshape(len(sample), -1)
    return co_train(x[:, :TEXT_FEATURES], x[:, TEXT_FEATURES:], label)


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``text_score``, ``page_score``, ``score`` and ``kept`` (score of at least ``least``).

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id and
    quality (1 good, 0 bad; other values are ignored). Null columns and empty
    texts are scored by what is there. Without usable labels all scores are
    null and every row is kept. Columns of the same names are replaced.
    """
    model = train(docs, labels)
    if model is None:
        empty = F.lit(None).cast("double")
        return docs.withColumns(
            {"text_score": empty, "page_score": empty, "score": empty, "kept": F.lit(True)}
        )

    def run(texts: pd.Series, languages: pd.Series, sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.scores(*_features(texts, languages, sources)), columns=["t", "p", "s"])

    score = F.pandas_udf(run, "t double, p double, s double").asNondeterministic()
    return (
        docs.withColumn("_scores", score("text", "lang", "source"))
        .withColumns(
            {
                "text_score": F.col("_scores.t"), "page_score": F.col("_scores.p"),
                "score": F.col("_scores.s"), "kept": F.col("_scores.s") >= least,
            }
        )
        .drop("_scores")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from its text and its metadata."""
    scored = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "text_score", "page_score", "score", "kept")


def keep_high_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the classifier keeps."""
    return quality_scores(docs, labels).where("kept").select(docs.columns)
