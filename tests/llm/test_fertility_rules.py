"""Shape counts against plain Python, and verdicts on labelled documents."""

from __future__ import annotations

import re
from collections import Counter

from streamledger.llm import fertility_rules
from streamledger.llm.common import read_table, tokenizer_file

# Made-up texts with the oddities that the rules look for.
TEXTS = [
    None, "", "\n \n", "one", "a b c d e f a b c d e g", "same line\nsame line\n\n\nsame line ",
    "x y " * 30, "100% |table| <b> & co #1 *star* $5", "ñandú café 日本語 word\x1cpart\x85end",
    " ".join(f"w{i}" for i in range(40)), "long" * 5_000, "привет мир как дела сегодня хорошо да нет может быть",
]


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    uses = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(hit), n < 10 or 100 * len(hit) > 20 * n,
    )


def test_counts_match_plain_python(spark):
    df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, n_words int")
    rows = fertility_rules.fertility_verdicts(df, tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == brute(TEXTS[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fertility_rules.fertility_verdicts(df, tokenizer_file("piece_bpe_32k.model")).collect() == []


def test_good_documents_stay_and_junk_goes(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    rows = fertility_rules.document_quality(spark, sf001).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(junk) <= 0.4 * len(junk)


def test_languages_with_few_documents_are_judged_too(spark, sf01):
    labels = read_table(spark, sf01, "labels").select("doc_id", "quality")
    docs = read_table(spark, sf01, "documents").join(labels, "doc_id").select("doc_id", "text", "lang", "quality")
    few = docs.where("lang = 'fr' AND quality = 1").orderBy("doc_id").limit(25)
    # Made-up junk: French texts in capitals, in a language of 28 documents.
    shout = docs.where("lang = 'fr' AND quality = 1 AND length(text) > 1500").orderBy("doc_id").limit(3).selectExpr(
        "-1 - doc_id AS doc_id", "upper(text) AS text", "'fr' AS lang", "0 AS quality"
    )
    table = docs.where("lang = 'en'").limit(600).union(few).union(shout)
    rows = fertility_rules.fertility_verdicts(table, tokenizer_file("piece_bpe_32k.model")).collect()
    assert [r.kept for r in rows if r.doc_id < 0] == [False] * 3
    french = [r.kept for r in rows if r.language == "fr" and r.doc_id >= 0 and not r.base_failed]
    assert sum(french) >= 0.9 * len(french) > 0
