"""Tokenize columns of text with a BPE tokenizer, encoding each distinct word once.

The tokenizers supported here never let a token span the place between a
character and a single space or line break that another character follows, nor
the place between a letter and a full stop or comma.  Cutting texts there gives
words that come up again and again.  Their ids are kept in a table of bounded
size, and a text's ids are those of its words, put together with NumPy.  Texts
with other white space or with the string of a special token are encoded whole,
and so is everything if a tokenizer turns out to work differently.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from graphloom.llm import shingles as sh

#: Words whose ids an encoder remembers, about 40 bytes each.
REMEMBERED = 3_000_000

#: Latin letters that are one code point in composed form.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIMPLE = re.compile(f"[{_LETTERS}]+")

#: Texts that show whether words can be encoded apart.
_SAMPLES = ["One two, THREE four.\nÉté and 12.5 it's a.b c,d\nx", " Über wide-ranging (words) don't\nend.", "\nLine after 3,000 lines, etc."]

_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
_SMALL = np.zeros(256, bool)
_SMALL[97:123] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Content of a tokenizer file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the stretches that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Encoder:
    """Encodes with the tokenizer whose JSON file has the content ``definition``,
    adding no special tokens.  Their strings in a text become their ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        # How a single word reaches the model: its letters as the tokenizer spells them.
        self.after_space = self._spelled(" a")[:-1]
        self.letters = {ord(c): self._spelled(c) for c in map(chr, range(65, 256)) if _SIMPLE.match(c)}
        self.line = self._whole(["\n"])[0]
        self._forget()
        self.by_word = True
        apart = [ids.tolist() for _, found, at in self.encode(pa.array(_SAMPLES)) for ids in np.split(found, at[1:-1])]
        self.by_word = apart == self._whole(_SAMPLES)

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[str], leads: list[int]) -> None:
        """Add words after nothing (0), a space (32) or a line break (10) to the table,
        in ascending order of their keys.

        A word that begins with white space of another script gets a length of
        -1: its text has to be encoded whole.
        """
        ids, lengths, other = array("I"), [0] * len(words), []
        tokenize, letters, after_space, simple = self.model.tokenize, self.letters, self.after_space, _SIMPLE.fullmatch
        for i, (word, lead) in enumerate(zip(words, leads, strict=True)):
            if simple(word):
                spelled = word.translate(letters)
                found = [t.id for t in tokenize(after_space + spelled if lead == 32 else spelled)]
                if lead == 10:
                    found = self.line + found
            elif word[0].isspace():
                lengths[i] = -1
                continue
            else:
                other.append(i)
                continue
            lengths[i] = len(found)
            ids.extend(found)
        sizes = np.array(lengths, np.int64)
        starts = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
        for i, found in zip(other, self._whole([(chr(leads[i]) if leads[i] else "") + words[i] for i in other]), strict=True):
            starts[i], sizes[i] = len(ids), len(found)
            ids.extend(found)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts + len(self.ids))
        self.lengths = np.insert(self.lengths, at, sizes)
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint32)])

    def _special_places(self, text: np.ndarray) -> list[int]:
        """Where strings of special tokens begin, in capital or small letters."""
        data, places = text.tobytes().lower() if self.special else b"", []
        for special in self.special:
            at = data.find(special)
            while at >= 0:
                places.append(at)
                at = data.find(special, at + 1)
        return places

    def _block(self, bounds: np.ndarray, raw: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        text = raw[bounds[first] : bounds[last]]
        edges = bounds[first : last + 1] - bounds[first]
        rows = last - first
        if not len(text):
            return np.zeros(0, np.uint32), np.zeros(rows, np.int64)
        stops = np.flatnonzero(_STOP[text[1:]] & _SMALL[text[:-1]]) + 1
        hashes, at, start, end = sh.word_spans(text, edges, stops, lower=False)
        lead = np.where(start > 0, text[start - 1], 0)
        # The first word of a text may follow a space or line break too.
        filled = at[:-1] < at[1:]
        fresh = at[:-1][filled]
        lead[fresh[start[fresh] == edges[:-1][filled]]] = 0
        lead[~((lead == 32) | (lead == 10))] = 0
        keys = hashes ^ sh.mix(lead.astype(np.uint64))
        # White space that isn't one space or line break between two words.
        space = sh.is_space(text)
        odd = (space & ~((text == 32) | (text == 10)))
        odd[1:] |= space[1:] & space[:-1]
        odd[edges[1:][np.diff(edges) > 0] - 1] |= space[edges[1:][np.diff(edges) > 0] - 1]
        whole = np.full(rows, not self.by_word)
        whole[np.searchsorted(edges, np.flatnonzero(odd), "right") - 1] = True
        whole[np.searchsorted(edges, self._special_places(text), "right") - 1] = True

        distinct, where, which = np.unique(keys, return_index=True, return_inverse=True)
        slot = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = self.keys[slot] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if len(self.keys) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            data, at_new = text.tobytes(), where[new]
            words = [data[a:b].decode() for a, b in zip(start[at_new].tolist(), end[at_new].tolist(), strict=True)]
            self._learn(distinct[new], words, lead[at_new].tolist())
            slot = np.searchsorted(self.keys, distinct)
        lengths = self.lengths[slot][which]
        whole[np.searchsorted(at, np.flatnonzero(lengths < 0), "right") - 1] = True
        lengths = np.where(np.repeat(whole, np.diff(at)), 0, lengths)
        ids = self.ids[gather(self.starts[slot][which], lengths)]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(sums[at])
        if whole.any():
            parts = np.split(ids, sums[at][1:-1])
            odd_rows = np.flatnonzero(whole).tolist()
            texts = [text[edges[r] : edges[r + 1]].tobytes().decode() for r in odd_rows]
            for row, found in zip(odd_rows, self._whole(texts), strict=True):
                parts[row], counts[row] = np.array(found, np.uint32), len(found)
            ids = np.concatenate(parts)
        return ids, counts

    def encode(self, column: pa.Array, end: int | None = None):
        """Yield (first row, ids, offsets) for stretches of rows of a string column.

        The ids of the k-th row of a stretch are ``ids[offsets[k]:offsets[k+1]]``,
        with ``end`` as the last one if it is given.  A null is an empty text.
        """
        bounds, raw = sh.text_buffers(column)
        for first, last in sh.blocks(bounds):
            ids, counts = self._block(bounds, raw, first, last)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            if end is not None:
                ids = np.insert(ids, offsets[1:], end)
                offsets = offsets + np.arange(len(offsets))
            yield first, ids, offsets


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of this process, which remembers its words from task to task."""
    return Encoder(definition)
