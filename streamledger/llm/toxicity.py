"""Toxicity scores from a subsequence string kernel over the words of labelled sentences.

Two words are alike by the letter triples that both hold in order, gaps allowed;
each letter skipped halves a triple's weight. An insult with letters inserted
or an ending changed stays close to the insult, while an ordinary word that only
starts the same is told apart by the triples at its end. Letters that stand
alone in a row, as in a word spaced out to hide it, are read as one word too.

Labels belong to whole documents, so the toxic sentences must be found first: a
word that stands in far more different contexts in toxic documents than in others
bears witness against its sentence. Copies of one document repeat their contexts
and count once. A support vector machine then separates witnesses from words of
clean sentences in a Nyström space of landmark words. Its decision is linear in
the triples, so it folds into one weight per triple, and a word is scored by
summing a few weights, whatever the number of landmarks.
"""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import read_table, worker_state, written
from streamledger.llm.logistic import Logistic

#: Labelled documents of each class that are learnt from, drawn by a hash of their id.
MAX_TOXIC, MAX_CLEAN = 6_000, 14_000
MAX_WITNESSES, MAX_NEGATIVES = 2_000, 10_000
LANDMARKS = 200
SPAN, DECAY = 6, 0.5
LETTERS = 40
REMEMBERED_WORDS = 300_000
#: A witness stands in at least so many contexts, so many times as often as in clean text.
LEAST_CONTEXTS, LEAST_RATIO = 4, 8
THRESHOLD = 0.3

#: Three or more letters in a row that stand alone, each with up to two marks.
SPACED = re.compile(r"(?<!\S)[^\W\d_][^\w\s]{0,2}(?:\s+[^\W\d_][^\w\s]{0,2}){2,}(?!\S)")

#: Positions of a triple after its first letter, and its weight.
STEPS = [(j, k, DECAY ** (k - 2)) for j in range(1, SPAN - 1) for k in range(j + 1, SPAN)]


def letters(word: str) -> bytes:
    """Letter codes between two end marks: 0 the mark, 1 to 26 a to z, others above."""
    codes = [0]
    for c in word.lower():
        if "a" <= c <= "z":
            codes.append(ord(c) - 96)
        elif c.isalpha() or unicodedata.combining(c):
            codes.append(27 + ord(c) % (LETTERS - 27))
    return bytes([*codes, 0])


def spaced_words(text: str) -> list[bytes]:
    """Words spelt with spaces, each also without its first letter, which may be a word such as 'a'."""
    runs = ["".join(run.split()) for run in SPACED.findall(text)]
    return [w.encode("utf-8", "replace") for run in runs for w in (run, run[1:])]


def triples(words: list[bytes]):
    """For words of letter codes: row, triple code and weight of every triple, rows scaled alike."""
    size = np.array([len(w) for w in words])
    flat = np.frombuffer(b"".join(words) + bytes(SPAN), np.uint8).astype(np.int64)
    row = np.repeat(np.arange(len(words)), size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(row))
    rows, codes, weights = [], [], []
    for j, k, weight in STEPS:
        at = np.flatnonzero(left > k)
        rows.append(row[at])
        codes.append((flat[at] * LETTERS + flat[at + j]) * LETTERS + flat[at + k])
        weights.append(np.full(len(at), weight))
    rows, codes, weights = map(np.concatenate, (rows, codes, weights))
    norm = np.sqrt(np.bincount(rows, weights**2, len(words)))
    return rows, codes, weights / norm[rows]


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Similarity of each word to each landmark."""
    table = np.zeros((LETTERS**3, len(landmarks)), np.float32)
    rows, codes, weights = triples(landmarks)
    np.add.at(table, (codes, rows), weights)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 200):
        part = words[start : start + 200]
        rows, codes, weights = triples(part)
        order = np.argsort(rows, kind="stable")
        values = table[codes[order]] * weights[order, None].astype(np.float32)
        first = np.searchsorted(rows[order], np.arange(len(part)))
        filled = np.bincount(rows, minlength=len(part)) > 0
        out[start : start + len(part)][filled] = np.add.reduceat(values, first[filled])
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, bias last, of a linear SVM with squared hinge loss; y is 1 or -1."""
    z = np.c_[x, np.ones(len(x))].astype(float)
    w = np.zeros(z.shape[1])
    for _ in range(30):
        margin = 1 - y * (z @ w)
        active = margin > 0
        za, ya, ca = z[active], y[active], weight[active]
        hessian = (za * ca[:, None]).T @ za + np.eye(len(w)) * penalty
        new = np.linalg.solve(hessian, za.T @ (ca * ya))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


class WordModel(NamedTuple):
    """One weight per letter triple, and a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Above 0 for insults; ``words`` are letter codes. Words of under two letters get -1."""
        out = np.full(len(words), -1.0)
        real = [i for i, w in enumerate(words) if len(w) > 3]
        if real:
            rows, codes, weights = triples([words[i] for i in real])
            out[real] = np.bincount(rows, weights * self.weights[codes], len(real)) + self.bias
        return out


def train_words(witnesses: list[str], clean: list[str]) -> WordModel:
    """Fit the word model; each witness is also learnt with a letter inserted."""
    unique = lambda words: sorted({c for w in words if len(c := letters(w)) > 3})
    good = unique(clean)
    bad = sorted(set(unique(witnesses)) - set(good))
    gapped = [w[:i] + b"\x18" + w[i:] for w in bad for i in (len(w) // 2,) if len(w) > 6]
    words = bad + gapped + good
    y = np.r_[np.ones(len(bad) + len(gapped)), -np.ones(len(good))]
    share = np.where(y > 0, len(good) / max(1, len(bad) + len(gapped)) / 4, 1.0)
    pick = lambda own, n: [own[i] for i in np.linspace(0, len(own) - 1, min(n, len(own))).astype(int)]
    landmarks = sorted(set(pick(bad, LANDMARKS // 2) + pick(good, LANDMARKS // 2)))
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    keep = values > 1e-4
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    w = fit_svm(kernel(words, landmarks) @ whiten, y, share)
    beta = whiten @ w[:-1]
    rows, codes, weights = triples(landmarks)
    return WordModel(np.bincount(codes, weights * beta[rows], LETTERS**3), float(w[-1]))


class Toxicity(NamedTuple):
    """The word model and what its margins mean for a document."""

    words: WordModel
    scale: Logistic | None

    def features(self, texts: pd.Series, known: dict[bytes, float]) -> np.ndarray:
        """Per text: highest margin of a word, insults among its words, and its length."""
        out = np.empty((len(texts), 3))
        for i, text in enumerate(texts):
            words = (text or "").encode("utf-8", "replace").split()
            length = len(words)
            words += spaced_words(text or "")
            if new := [w for w in set(words) if w not in known]:
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known.clear()
                    new = list(set(words))
                for start in range(0, len(new), 5_000):
                    part = new[start : start + 5_000]
                    codes = [letters(w.decode("utf-8", "replace")) for w in part]
                    known.update(zip(part, self.words.margins(codes).tolist()))
            margins = np.fromiter(map(known.__getitem__, words), float, len(words))
            out[i] = (
                max(margins.max(initial=-2.0), -2.0), np.log1p((margins > 0).sum()), np.log1p(length) / 5,
            )
        return out


def _contexts(texts):
    """Each word of each text with a code of its neighbours."""
    import xxhash

    for batch in texts:
        words, contexts, toxic = [], [], []
        for text, label in zip(batch["text"], batch["toxic"]):
            own = ["".join(filter(str.isalpha, w)) for w in (text or "").lower().split()]
            around = zip(own, ["", *own], [*own[1:], ""])
            for word, code in {(w, xxhash.xxh64_intdigest(f"{a} {b}") >> 1) for w, a, b in around if 1 < len(w) < 40}:
                words.append(word)
                contexts.append(code)
                toxic.append(label)
        yield pd.DataFrame({"word": words, "context": contexts, "toxic": toxic})


def train(docs: DataFrame, labels: DataFrame) -> Toxicity | None:
    """Learn from at most MAX_TOXIC toxic and MAX_CLEAN other labelled documents.

    Returns None when no word bears witness, for example without labels.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    part = lambda value, most: known.where(F.col("toxic") == value).orderBy(draw).limit(most)
    chosen = part(1, MAX_TOXIC).union(part(0, MAX_CLEAN)).select("doc_id", F.col("toxic").cast("int"))
    sample = written(
        docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id"),
        "labelled",
    )
    counted = (
        sample.select("text", "toxic").mapInPandas(_contexts, "word string, context long, toxic int")
        .distinct().groupBy("word").pivot("toxic", [0, 1]).count().na.fill(0)
        .toDF("word", "clean", "toxic")
    )
    words = written(counted, "word-contexts")
    total = words.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total[0] or not total[1]:
        return None
    guilty = (F.col("toxic") >= LEAST_CONTEXTS) & (
        F.col("toxic") / total[1] > LEAST_RATIO * (F.col("clean") + 1) / total[0]
    )
    pick = lambda df, order, most: [r[0] for r in df.orderBy(*order).limit(most).select("word").collect()]
    witnesses = pick(words.where(guilty), [F.desc("toxic"), "word"], MAX_WITNESSES)
    clean = words.where((F.col("clean") > 0) & ~guilty)
    some = pick(clean, [F.xxhash64("word"), "word"], MAX_NEGATIVES // 2)
    if not witnesses or not some:
        return None
    first = train_words(witnesses, some)
    # Ordinary words that look like witnesses teach the most.
    close = F.pandas_udf(lambda w: pd.Series(first.margins([letters(x) for x in w])), "double")
    hard = pick(clean.withColumn("close", close("word")), [F.desc("close"), "word"], MAX_NEGATIVES // 2)
    model = Toxicity(train_words(witnesses, hard + some), None)
    features = F.pandas_udf(lambda t: pd.Series(list(model.features(t, {}))), "array<double>")
    seen = sample.select("toxic", features("text").alias("x")).toPandas()
    return model._replace(scale=Logistic.fit(np.stack(seen["x"]), seen["toxic"].to_numpy(float)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``.

    ``labels`` has doc_id and toxic (1 or 0; other values are ignored). Only the
    text decides a score; null and empty texts get that of a text without words.
    Without usable labels every score is 0. Columns of the same names are replaced.
    """
    model = train(docs, labels)
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    name = f"toxicity {hash(model.words.weights.tobytes())}"

    def run(texts: pd.Series) -> pd.Series:
        known = worker_state(name, dict)
        return pd.Series(model.scale.probability(model.features(texts, known)))

    return docs.withColumn("score", F.pandas_udf(run, "double")(F.col("text").cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by a checksum of the id, is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return toxicity_scores(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
