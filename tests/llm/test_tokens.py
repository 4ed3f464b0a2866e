"""Token counts and token files against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamledger.llm import token_counts, token_files
from streamledger.llm.common import tokenizer_file
from streamledger.llm.token_ids import Encoder

TEXTS = [
    None, "", " ", "   ", "\n", "a", " a", "a ", "a  b   c", "Hello world.\nNext line\n\n\tTab",
    "naïve café Ünïcödé ñandú", "日本語 текст 🙂🙂 é", "▁odd▁ ▁marks", "<s> </s> <0x0A> <unk>",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "It's we'll 12345 1,000.50", "a\x1cb\x00c\x85d\xa0e　f",
    "x" * 5_000, "ab" * 3_000 + " " + "the " * 4_000, "İstanbul ΑΣ ſt", "word " * 3 + "\r\n word",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 100, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path, limit=50).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n = len(library.encode(r.text or ""))
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 50, len((r.text or "").encode()))


def test_counts_of_an_empty_table(docs):
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    library, own = Tokenizer.from_file(path), Encoder(path)
    for text in TEXTS:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == expected, text


def test_forms_of_latin_words_are_put_together():
    """Every Latin letter and its capital, before signs; only the signs need the whole tokenizer."""
    path = tokenizer_file("word_bpe_49k.json")
    own, library = Encoder(path), Encoder(path).whole
    letters = [c for c in map(chr, range(0xC0, 0x180)) if c not in "×÷İ"]
    words = [w for c in letters for w in (c, f"Na{c}ve", f"co{c}t$%,")]
    asked, whole = [], own.whole
    own.whole = lambda text: asked.append(text) or whole(text)
    assert [own.encode(w) for w in words] == [library(w) for w in words]
    assert asked == ["$%,"]


def test_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    path = str(tmp_path / "records")
    token_files.write_sequences(docs, path, vocabulary, end_id=2)
    index = sorted(token_files.build_index(spark, path).collect())
    start = 0
    for row, (doc_id, text) in zip(index, sorted((r.doc_id, r.text) for r in docs.collect()), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        data = np.array(ids, "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(data))
        with open(os.path.join(path, row.file), "rb") as file:
            file.seek(row.offset)
            assert token_files.record_at(file.read(row.length), 0).ids == data
        start += len(ids)


def test_file_names_do_not_order_the_index(spark, tmp_path):
    """As text, the name of file 100,000 comes before that of file 99,999."""
    for name, doc_id in (("part-99999-a.txt", 1), ("part-100000-a.txt", 2)):
        (tmp_path / name).write_bytes(token_files.frame(doc_id, np.arange(3, dtype="<u4").tobytes(), width=2))
    index = token_files.build_index(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.start, r.n_tokens) for r in index} == {(1, 0, 3), (2, 3, 3)}


def test_damage_is_found():
    data = bytearray(token_files.frame(1, b"abcd") + token_files.frame(2, b""))
    assert [r.doc_id for r in token_files.records(bytes(data))] == [1, 2]
    for at in (0, 9, 14, 21, 25):
        damaged = bytearray(data)
        damaged[at] ^= 4  # deliberately corrupted for the test
        with pytest.raises(ValueError):
            list(token_files.records(bytes(damaged)))


def test_files_of_an_empty_table(spark, docs, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_sequences(docs.where(F.lit(False)), path, tokenizer_file("word_bpe_49k.json"))
    assert token_files.build_index(spark, path).collect() == []
