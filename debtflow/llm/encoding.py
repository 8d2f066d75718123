"""Token ids of whole texts by a ready-made tokenizer, remembering the ids of words seen before."""

from __future__ import annotations

import os
import re
import string
import struct

#: White space on both sides of a space: only there does cutting at the space change the ids.
_SPACED = re.compile(r"\s \s")
#: Letters that tokenizers normalise one by one, and never separate from each other before merging.
_LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
#: Punctuation that stands apart from letters. An apostrophe can bind them, so it is left out.
_MARKS = re.escape(string.punctuation.replace("'", ""))
#: A word of such letters with punctuation after it, and perhaps one more such word on the next line.
_PLAIN = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)(?:\n([{_LETTERS}]+)([{_MARKS}]*))?")


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without special tokens.

    Byte-level and word-end BPE never merge across a space, so the ids of a text
    are those of its pieces cut before each space. Ids of at most
    ``most_words`` pieces are remembered; texts where a cut could matter are
    encoded whole. A null text is encoded as an empty one.

    Most of a tokenizer's time goes into normalising text and finding its words.
    Pieces of plain letters need neither: each letter's form is looked up, and
    only the tokenizer's model runs. All others pass through the whole tokenizer.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        self.path, self.most_words = path, most_words
        self._known: dict[str, bytes] = {}
        self._tokenizer = None

    def __getstate__(self):
        return {"path": self.path, "most_words": self.most_words, "_known": {}, "_tokenizer": None}

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(self.path)
        self._model = self._tokenizer.model
        self._forms = {ord(c): self._form(c) for c in _LETTERS}
        self._space = self._form(" a").removesuffix(self._form("a"))

    def _form(self, text: str) -> str:
        """What the tokenizer's model is given for a text."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_packed(x.ids) for x in found]

    def _letters(self, before: str, letters: str) -> bytes:
        """Ids of a run of plain letters."""
        return _packed([x.id for x in self._model.tokenize(before + letters.translate(self._forms))])

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space."""
        others, marks = [], {"": b""}
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain is None:
                others.append(word)
                continue
            first, between, second, last = plain.groups()
            if second:
                between += "\n"
            for some in (between, last or ""):
                if some not in marks:
                    marks[some] = self._ids([some])[0]
            ids = self._letters(self._space, first) + marks[between]
            self._known[word] = ids + self._letters("", second) + marks[last] if second else ids
        self._known.update(zip(others, self._ids([f" {w}" for w in others]), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self._tokenizer is None:
            self._load()
        heads, rests, whole = [], [], []
        for i, text in enumerate(texts):
            if text and _SPACED.search(text):
                whole.append(i)
                text = ""
            head, *rest = (text or "").split(" ")
            heads.append(head)
            rests.append(rest)
        if len(self._known) > self.most_words:
            self._known.clear()
        self._learn(list(set().union(*rests) - self._known.keys()))
        known = self._known.__getitem__
        ids = [head + b"".join(map(known, rest)) for head, rest in zip(self._ids(heads), rests, strict=True)]
        for i, found in zip(whole, self._ids([texts[i] for i in whole]), strict=True):
            ids[i] = found
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
