"""Token ids of whole texts with a public tokenizer file, word by word.

The tokenizers in use never join characters across a border from a non-space character to a
space, so a text can be cut there and each word encoded once per worker and remembered.
Words are cut further between Latin letters and plain punctuation, which is a border too.  It isn't
behind all letters: some leave a combining mark when they become lower-case.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 150_000
TEXTS_AT_ONCE = 1024
_WORD_BORDER = re.compile(r"(?<=\S) ")
_INNER_BORDER = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,;:!?*#$%&\n])|(?<=\S\n)(?=[A-Za-z])")
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]*)")
_loaded: dict[str, Encoder] = {}


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read once on the driver; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> Encoder:
    """The encoder of a definition, kept for all tasks of a Python worker."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = Encoder(definition)
    return _loaded[key]


def _listed(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.spelling = {code: self._spelled(chr(code)) for code in range(256) if chr(code).isalpha()}
        self.spelling[32] = self._spelled(" a")[:-1]
        self.older: dict[str, bytes | None] = {}
        self._forget()

    def _spelled(self, text: str) -> str:
        """The letters that the vocabulary has for a text of letters."""
        normalizer = self.tokenizer.normalizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _forget(self) -> None:
        """Set all known words aside; those still in use are taken up again."""
        self.first, self.later, self.parts = {"": b""}, {}, {}

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Each text's ids, without special tokens, as little-endian unsigned 32-bit integers.

        Words are looked up once per call, however often they occur, so many texts at once take less time.
        """
        if len(self.later) > REMEMBERED:
            self.older = self.later
            self._forget()
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(texts, " ")
        words, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
        starts = np.zeros(len(words), bool)
        starts[bounds[:-1]] = True
        distinct = pc.if_else(pa.array(starts), None, words).dictionary_encode()
        first, later = _listed(words.take(pa.array(bounds[:-1]))), _listed(distinct.dictionary)
        self._learn(self.first, set(first).difference(self.first), "")
        self._learn(self.later, [word for word in later if word not in self.later], " ")
        known = pa.array([*map(self.later.__getitem__, later), *map(self.first.__getitem__, first)], pa.large_binary())
        at = pc.fill_null(distinct.indices, 0).to_numpy().astype(np.int64)
        at[bounds[:-1]] = len(later) + np.arange(len(first))
        ids = known.take(pa.array(at))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[bounds].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        out = [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]
        if ids.null_count:
            for i in np.unique(np.searchsorted(bounds, np.flatnonzero(ids.is_null()), "right") - 1).tolist():
                out[i] = self._spaced(texts[i].as_py())
        return out

    def _spaced(self, text: str) -> bytes:
        """Encode a text with runs of white space, where not every space is a border."""
        start, *rest = _WORD_BORDER.split(text)
        parts = [start, *[" " + part for part in rest]]
        self._encode_parts(set(parts).difference(self.parts))
        return b"".join([self.parts[part] for part in parts])

    def _learn(self, known: dict[str, bytes | None], words: Collection[str], lead: str) -> None:
        """Encode new words, which stand behind ``lead``; those before a run of white space become None."""
        if lead and self.older:
            known.update((word, self.older[word]) for word in words if word in self.older)
            words = [word for word in words if word not in known]
        bodies, ended, other = set(), [], []
        for word in words:
            if match := _PLAIN.fullmatch(word):
                bodies.add(match[1])
                if match[2]:
                    ended.append(word)
            else:
                other.append(word)
        new = list(bodies.difference(known))
        known.update(zip(new, self._encode_plain(new, lead)))
        for word in ended:
            body = word.rstrip(".,")
            known[word] = known[body] + self._tail(word[len(body):])
        cut = [_INNER_BORDER.split(lead + word) if word and not word[-1].isspace() else None for word in other]
        self._encode_parts({part for parts in cut if parts for part in parts}.difference(self.parts))
        for word, parts in zip(other, cut):
            known[word] = parts and b"".join([self.parts[part] for part in parts])

    def _tail(self, signs: str) -> bytes:
        if signs not in self.parts:
            self._encode_parts({signs})
        return self.parts[signs]

    def _encode_plain(self, words: list[str], lead: str) -> Iterator[bytes]:
        """Latin words behind ``lead`` go to the vocabulary's model directly."""
        tokenize = self.tokenizer.model.tokenize
        spelled = ("\n" + lead).join(["", *words]).translate(self.spelling).split("\n")[1:]
        return (array("I", [token.id for token in tokenize(word)]).tobytes() for word in spelled)

    def _encode_parts(self, parts: set[str]) -> None:
        """Whatever isn't a plain word goes through the whole tokenizer."""
        listed = list(parts)
        for part, found in zip(listed, self.tokenizer.encode_batch_fast(listed, add_special_tokens=False)):
            self.parts[part] = array("I", found.ids).tobytes()
