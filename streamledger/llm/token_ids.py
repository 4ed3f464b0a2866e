"""Token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import os
import re
import struct

import numpy as np

from streamledger.llm.common import worker_state

#: Words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000
PROBES = ["a b", " a\n\tb ", "The end.  It's 42\r\nok"]
#: Latin letters, then other signs. Left out are the capital dotted I, whose small form ends in
#: a mark, and apostrophes, which vocabularies may join with letters.
FORM = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-&(-/:-@\[-`{-~]*)")
#: Vocabularies that tell capitals apart or join letters and signs show it in one of these.
STEM_PROBES = ["The", "END.", "Words,", "I.", "Été", "Straße$%", "łódź***"]
#: The characters that byte-level vocabularies write for the bytes of a word.
BYTE_SIGNS = {b: 256 + 33 + i for i, b in enumerate([*range(127, 161), 173])}


class Encoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers.

    Where the vocabulary drops white space, no token reaches across it, so a
    text's ids are its words' ids in a row and each distinct word is encoded
    once; the encoder maps words to their ids. Other vocabularies encode whole
    texts. Where capitals and signs do not matter to the letters of a word, its
    forms are encoded once, too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = all(self.whole(p) == b"".join(map(self.whole, p.split())) for p in PROBES)
        self.by_stem = all(
            self.whole(p) == self.merged(stem.lower().encode()) + self.whole(signs)
            for p in STEM_PROBES for stem, signs in [FORM.fullmatch(p).groups()]
        )

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def merged(self, stem: bytes) -> bytes:
        """Ids of small Latin letters, which need no more than the vocabulary's merges."""
        signs = stem.decode() if stem.isascii() else stem.decode("latin-1").translate(BYTE_SIGNS)
        ids = [t.id for t in self.tokenizer.model.tokenize(signs)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self.whole(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode a new word; its forms in capitals or before signs are put together."""
        if self.by_stem and word.isalpha():
            small, signs = word.lower(), b""
        else:
            text = word.decode("utf-8", "replace")
            form = FORM.fullmatch(text) if self.by_stem else None
            if form is None:
                self[word] = ids = self.whole(text)
                return ids
            small, signs = form[1].lower().encode(), form[2].encode()
        ids = self.merged(word) if small == word else self[small] + (self[signs] if signs else b"")
        self[word] = ids
        return ids


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return worker_state(f"encoder {path}", lambda: Encoder(path))
