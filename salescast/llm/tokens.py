"""Token ids of whole texts, with the ids of words seen before kept at hand."""

from __future__ import annotations

import functools
import re
from array import array

from tokenizers import Tokenizer

#: Distinct words kept per worker; beyond it those not met lately go, with the same results.
KEPT_WORDS = 250_000
_LATIN = [c for c in map(chr, range(0xDF, 0x100)) if c.isalpha()]
_PLAIN_WORD = re.compile(f"([a-z{''.join(_LATIN)}]+)([!-&(-/:-@\\[-`{{-~]*)")


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins text across white space.

    ``spec`` is the tokenizer's JSON text. A text's ids are those of its
    white-space separated words in a row, so each distinct word is encoded
    once per worker. Words of plain lower-case letters go straight to the
    vocabulary when the tokenizer would leave them whole; all others take
    its full path. No special tokens are added.
    """

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        # Words met lately, and those met before them.
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        split = lambda s: [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(s)]
        self._letters = {ord(c): "".join(split(c)) for c in _LATIN}
        whole = "".join(_LATIN)
        self._plain = (
            split("abc,") == ["abc", ","]
            and split(whole) == [whole.translate(self._letters)]
            and self._tokenizer.normalizer.normalize_str("Abc," + whole) == "abc," + whole
        )

    def _plain_ids(self, part: str) -> bytes:
        key = part.encode()
        ids = self._ids.get(key) or self._older.get(key)
        if ids is None:
            letters = part if part.isascii() else part.translate(self._letters)
            ids = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        self._ids[key] = ids
        return ids

    def _learn(self, words: set[bytes]) -> None:
        if len(self._ids) + len(words) > KEPT_WORDS // 2:
            self._ids, self._older = {}, self._ids
        for word in words:
            ids = self._older.get(word)
            if ids is None:
                text = word.decode()
                match = self._plain and _PLAIN_WORD.fullmatch(text)
                if not match:
                    # One at a time: a batch of a few words would wake a thread for each core.
                    ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                elif match[2]:
                    ids = self._plain_ids(match[1]) + self._plain_ids(match[2])
                else:
                    ids = self._plain_ids(text)
            self._ids[word] = ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers (null: none)."""
        raw = (text or "").encode()
        # Lower-casing first saves distinct words, but must not turn text into a special token.
        words = (raw.lower() if self._plain and b"<|" not in raw else raw).split()
        found = list(map(self._ids.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            self._learn({words[i] for i in new})
            for i in new:
                found[i] = self._ids[words[i]]
        return b"".join(found)


@functools.lru_cache(maxsize=1)
def word_tokenizer(spec: str) -> WordTokenizer:
    """The worker's tokenizer for ``spec``, shared by the tasks that it runs one after another."""
    return WordTokenizer(spec)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read by the driver and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
