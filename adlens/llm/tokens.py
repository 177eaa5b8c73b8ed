"""Token ids of texts, by a tokenizer whose vocabulary marks the ends of words."""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words, and parts of words, that are remembered at once: some 100 MB.
REMEMBERED = 600_000
#: Stands between the ids of words; no id is as high.
_BETWEEN = b"\xff\xff\xff\xff"
#: A vocabulary of bytes writes printable ones as their own character, and the others, in order, as those from 256 on.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_SIGNS = "".join(chr(256 + _OTHERS.index(b)) if b in _OTHERS and b != ord("\n") else chr(b) for b in range(256))


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    Such a tokenizer drops white space and cuts the rest by a pattern into
    parts, which its model encodes one by one.  The ids of a text are therefore
    those of its words in order, and those of a word are the ids of its parts.
    Most words of a text have been seen before, and most parts of new ones too.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        cuts = [p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if not settings["model"]["end_of_word_suffix"] or len(cuts) != 1:
            raise ValueError(f"{path} does not cut words by one pattern and mark their ends")
        self.cut = regex.compile(rf"\n|{cuts[0]}").findall
        # Python's own engine is faster, but knows letters and digits of any script only by listing them.
        in_ascii = cuts[0].replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
        self.cut_ascii = self.cut if r"\p" in in_ascii else re.compile(rf"\n|{in_ascii}", re.ASCII).findall
        # These words go through the tokenizer itself: special tokens stay whole, and a final sigma has a small letter of its own.
        by_itself = [t["content"] for t in settings["added_tokens"]] + ["Σ"]
        self.by_itself = regex.compile("|".join(map(regex.escape, by_itself)).encode())
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self._forget()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers in a row; none for NULL."""
        split = [(text or "").encode().split() for text in texts]
        if len(self.words) > REMEMBERED or len(self.parts) > REMEMBERED:
            self._forget()
        self._learn(list(set().union(*split).difference(self.words)))
        # Two empty words in front, since an itemgetter needs two keys to give a tuple.
        return [b"".join(itemgetter(b"", b"", *words)(self.words)) for words in split]

    def _forget(self) -> None:
        self.words, self.parts = {b"": b""}, {"\n": _BETWEEN}

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words, all at once."""
        if self.by_itself.search(b"\n".join(words)):
            for word in filter(self.by_itself.search, words):
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self.words[word] = np.array(ids, "<u4").tobytes()
            words = [word for word in words if word not in self.words]
        in_ascii = [word for word in words if word.isascii()]
        others = [word for word in words if not word.isascii()]
        for group, cut in ((in_ascii, self.cut_ascii), (others, self.cut)):
            if group:
                parts = cut(unicodedata.normalize("NFC", b"\n".join(group).decode()).lower())
                self._learn_parts(list(set(parts).difference(self.parts)))
                ids = b"".join(map(self.parts.__getitem__, parts)).split(_BETWEEN)
                self.words.update(zip(group, ids, strict=True))

    def _learn_parts(self, parts: list[str]) -> None:
        written = codecs.charmap_decode("\n".join(parts).encode(), "strict", _SIGNS)[0].split("\n") if parts else []
        for part, signs in zip(parts, written, strict=True):
            self.parts[part] = b"".join([self.packed[token.id] for token in self.model.tokenize(signs)])
