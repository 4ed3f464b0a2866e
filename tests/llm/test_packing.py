"""Packed sequences: whole, gapless, within capacity and close to the fewest possible."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamledger.llm import packing
from streamledger.llm.common import tokenizer_file


def check_layout(rows, capacity):
    by_sequence = defaultdict(list)
    for length, sequence, offset in rows:
        by_sequence[sequence].append((offset, length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("lengths,fewest", [
    ([60, 40, 50, 50, 30, 30, 40, 100], 4),
    ([97, 1, 1, 1, 98, 2, 70, 10, 10, 10], 3),
    ([51] * 9, 9),
    ([1] * 250, 3),
    ([], 0),
])
def test_small_cases(spark, lengths, fewest):
    df = spark.createDataFrame([(n, "x") for n in lengths], "length long, offset string")
    rows = packing.pack(df, 100, window_rows=3).collect()
    assert Counter(r.length for r in rows) == Counter(lengths)
    assert check_layout([(r.length, r.sequence_id, r.offset) for r in rows], 100) == fewest


def test_many_lengths_leave_little_room():
    draw = random.Random(3)
    stock = Counter(min(2048, int(draw.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    slots = packing.plan_sequences(stock, 2048)
    placed = Counter()
    for s in slots:
        placed[s.length] += s.last - s.first
    assert placed == stock
    sequences = max(s.sequence + (s.last - s.first) // s.each for s in slots)
    least = -(-sum(k * n for k, n in stock.items()) // 2048)
    assert sequences <= 1.005 * least + 1
    assert len(slots) < 20_000


def test_lengths_out_of_range_are_refused(spark):
    with pytest.raises(Exception, match="length must be"):
        packing.pack(spark.createDataFrame([(101,)], "length long"), 100).collect()


def test_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    texts = {1: None, 2: "", 3: "hello world", 4: "one two three " * 900, 5: "hello world", 6: "x" * 9_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = packing.pack(packing.cut_documents(docs, vocabulary))
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.join_sequences(packed).collect()}
    found = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length].tolist()
    assert found == {
        k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in texts.items()
    }
