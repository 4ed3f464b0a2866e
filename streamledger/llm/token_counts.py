"""Token counts of texts by heap-driven byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.common import read_table, tokenizer_file, worker_state

SPACE = "▁"
#: Word counts that a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000
CONTEXT = 4096


def count_pieces(word: str, ranks: dict[str, float]) -> int:
    """Pieces left when no two neighbours of ``word`` can be merged any more.

    The lowest-ranked pair of neighbours is merged first, the leftmost of
    equals. Neighbours are a linked list, pairs wait in a heap; a pair whose
    halves have changed since is skipped. A character without a piece of its
    own counts as its UTF-8 bytes.
    """
    symbols = list(word)
    count = sum(1 if s in ranks else len(s.encode("utf-8", "replace")) for s in symbols)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    pairs = [
        (ranks[a + b], i, i + 1, a + b)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]
    heapq.heapify(pairs)
    while pairs:
        _, left, right, merged = heapq.heappop(pairs)
        if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != merged:
            continue
        symbols[left], symbols[right] = merged, ""
        count -= 1
        after[left] = following = after[right]
        if following < len(symbols):
            before[following] = left
            if (pair := merged + symbols[following]) in ranks:
                heapq.heappush(pairs, (ranks[pair], left, following, pair))
        if (previous := before[left]) >= 0 and (pair := symbols[previous] + merged) in ranks:
            heapq.heappush(pairs, (ranks[pair], previous, left, pair))
    return count


class PieceCounter:
    """Counts the pieces of whole texts for one SentencePiece BPE model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            spec.ParseFromString(file.read())
        normal = spec.normalizer_spec
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError("the model rewrites texts before it splits them, which is not supported")
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("the model has no byte pieces for unknown characters")
        model = SentencePieceProcessor(model_file=path)
        self.prefix = SPACE if normal.add_dummy_prefix else ""
        self.ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        # Texts fall into words where no piece reaches across.
        long = [p for p in self.ranks if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long):
            pattern = "(?s).+"
        elif any("\n" in p for p in long):
            pattern = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        else:
            pattern = f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        self.words = re.compile(pattern).findall
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for word in self.words(self.prefix + text.replace(" ", SPACE)):
            n = known.get(word)
            if n is None:
                n = count_pieces(word, self.ranks)
                if len(word) <= 64:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = n
            total += n
        return total


def _counter(path: str):
    def run(texts: pd.Series) -> pd.Series:
        counter = worker_state(f"pieces {path}", lambda: PieceCounter(path))
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return F.pandas_udf(run, "long")


def count_tokens(
    docs: DataFrame, model: str, limit: int = CONTEXT, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is a SentencePiece BPE file that every executor can read. Counts
    leave out begin and end tokens; texts are never cut. Null text counts as
    empty, with no tokens. Repeated rows stay repeated, an empty table stays
    empty, and columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": _counter(model)(text)}
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 4,096-token context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
