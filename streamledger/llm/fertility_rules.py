"""Quality rules from tokenizer fertility: texts that a public vocabulary splits oddly.

A vocabulary learnt from ordinary prose needs about the same number of tokens
for the characters of any ordinary text of a language. Symbol noise, tables
and shouting need more, boilerplate loops use few different tokens, and text in
an unknown script falls back to bytes. The usual characters per token and their
spread are measured over all documents of a language, so no language needs
constants of its own. A language with few documents leans on those of its
script and on the spread of all documents, so every text is judged.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import broadcast_if_small, read_table, tokenizer_file, worker_state, written
from streamledger.llm.text_shape import shape

REMEMBERED_WORDS = 300_000
#: Rules on words and repetition that need no vocabulary.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Characters per token may be so many spreads below or above the language's median.
MOST_BELOW, MOST_ABOVE = 3.5, 12.0
#: Languages with fewer documents take the spread of all documents.
LEAST_DOCUMENTS = 50
#: The median of their script counts in theirs as so many documents.
SCRIPT_WEIGHT = 2
#: Spread of ordinary texts in any language, for tables too small to show one.
LEAST_SPREAD = 1.0
MOST_BYTE_SHARE = 0.25
#: Bits per token that texts of at least ENTROPY_TOKENS tokens must have.
LEAST_ENTROPY, ENTROPY_TOKENS = 4.5, 100

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double, language string, script string"
)


class Vocabulary:
    """Tokens of single words for a SentencePiece model, each word encoded once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.byte = np.array([self.model.is_byte(i) for i in range(self.size)])
        self.known: dict[bytes, tuple[bytes, int]] = {}

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and one 64-bit code per word."""
        import xxhash

        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = list(set(words))
            ids = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            for word, own in zip(new, ids):
                known[word] = np.array(own, np.int32).tobytes(), xxhash.xxh64_intdigest(word)
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.uint64)
        tokens, codes = zip(*map(known.__getitem__, words))
        return np.frombuffer(b"".join(tokens), np.int32), np.array(codes, np.uint64)


def script(text: str) -> str:
    """The writing system of most letters of a text, such as LATIN; '' without letters."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else ""
    systems: Counter[str] = Counter()
    for c, n in Counter(text).items():
        if c.isalpha():
            systems[unicodedata.name(c, "UNKNOWN").split()[0]] += n
    return min(systems, key=lambda s: (-systems[s], s)) if systems else ""


def measure(text: str | None, language: str | None, vocabulary: Vocabulary) -> tuple:
    """The values of MEASURES for one text; null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    ids, codes = vocabulary.look_up(words)
    own = shape(data, words, codes)
    n = len(ids)
    writing = script(text or "")
    uses = np.bincount(ids, minlength=vocabulary.size) if n else np.zeros(vocabulary.size)
    share = uses[uses > 0] / max(n, 1)
    return (
        own.words, own.word_chars, own.symbols, own.dup_lines, own.repeat_words, n,
        own.word_chars / n if n else 0.0,
        float(uses[vocabulary.byte].sum() / n) if n else 0.0,
        float(-(share * np.log2(share)).sum()) if n else 0.0,
        language or writing, writing,
    )


def _measures(path: str):
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def run(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        vocabulary = worker_state(f"fertility {path}", lambda: Vocabulary(path))
        rows = [measure(t, g, vocabulary) for t, g in zip(texts, languages)]
        return pd.DataFrame(rows, columns=names)

    return F.pandas_udf(run, MEASURES)


def fertility_verdicts(docs: DataFrame, model: str) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated passages. ``kept``: not ``base_failed``, and characters per token,
    byte share and token entropy within their bands. Without ``lang``, a text
    is judged among those of its script. The band of a group of under 50
    documents has its own median, drawn towards that of the script (or of all
    documents, if the script is as rare), and the spread of all documents. Null and empty texts fail. Ids may be null or
    repeated; rows come back one for one. An empty table gives an empty result.
    """
    measures = _measures(model)(F.col("text").cast("string"), F.col("lang").cast("string"))
    measured = written(docs.select("doc_id", measures.alias("m")).select("doc_id", "m.*"), "fertility")
    # The spread of a mean shrinks with the root of the text's length.
    long_enough = measured.where(F.col("n_words") >= LEAST_WORDS)
    median = F.percentile_approx("chars_per_token", 0.5, 1000)
    many = F.col("texts") >= LEAST_DOCUMENTS
    everywhere = long_enough.agg(median).first()[0]
    scripts = long_enough.groupBy("script").agg(median.alias("near"), F.count("*").alias("texts")).where(many)
    near = F.coalesce("near", F.lit(everywhere).cast("double"))
    middle = broadcast_if_small(
        written(
            long_enough.groupBy("language")
            .agg(median.alias("own"), F.count("*").alias("texts"), F.mode("script", True).alias("script"))
            .join(scripts.drop("texts"), "script", "left")
            .select(
                "language", "own", "texts",
                F.when(many, F.col("own"))
                .otherwise((F.col("own") * F.col("texts") + near * SCRIPT_WEIGHT) / (F.col("texts") + SCRIPT_WEIGHT))
                .alias("usual"),
            ),
            "languages",
        )
    )
    away = lambda usual: (F.col("chars_per_token") - F.col(usual)) * F.sqrt("n_tokens")
    spread = F.percentile_approx(F.abs(away("own")), 0.5, 1000) * 1.4826
    placed = long_enough.join(middle, "language")
    common = max(placed.agg(spread).first()[0] or 0.0, LEAST_SPREAD)
    bands = broadcast_if_small(
        written(
            placed.groupBy("language", "usual", "texts").agg(spread.alias("spread"))
            .select("language", "usual", F.when(many, F.col("spread")).otherwise(common).alias("spread")),
            "bands",
        )
    )
    off = away("usual") / F.greatest("spread", F.lit(1e-9))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    usual_split = F.coalesce(off.between(-MOST_BELOW, MOST_ABOVE), F.lit(True))
    varied = (F.col("token_entropy") >= LEAST_ENTROPY) | (F.col("n_tokens") < ENTROPY_TOKENS)
    return (
        measured.join(bands, "language", "left")
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~base_failed & usual_split & varied & (F.col("byte_share") <= MOST_BYTE_SHARE)
        )
        .drop("usual", "spread", "script")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fertility measures of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    return fertility_verdicts(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text passes all rules; rows without an id go."""
    good = fertility_verdicts(docs, tokenizer_file("piece_bpe_32k.model")).where("kept").select("doc_id")
    good = broadcast_if_small(written(good, "good-ids"), 1_000_000)
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)
