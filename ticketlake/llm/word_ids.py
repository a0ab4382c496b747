"""Token ids of distinct words under a byte-level byte-pair tokenizer file.

The tokenizer library spends most of its time on per-text work, so operators that meet the
same words again and again split many distinct words at once and ask the library's merge
model only for word pieces not met before.  Words that hold a special token, white space
outside ASCII or a leading apostrophe take the library's full path.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .blocks import ragged

#: Characters that stand for the 256 bytes in byte-level vocabularies: printable bytes stand
#: for themselves, the others for the code points from 256 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_rest = iter(range(256, 512))
BYTE_CHARACTERS = {b: b if b in _PRINTABLE else next(_rest) for b in range(256)}

#: How many word pieces are remembered; beyond it the memory starts afresh.
REMEMBERED = 400_000

_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"


class WordIds:
    """Ids of words; ``lower`` tokenizers drop blanks and case, the others keep a leading blank."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.lower = json.loads(tokenizer_json)["normalizer"] is not None
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        digits = r"\p{N}" if self.lower else r"\p{N}+"
        self.pieces = regex.compile(
            rf"{_SUFFIXES}|\p{{L}}+|{digits}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+|\n")
        self.whole = regex.compile("|".join(
            [*map(regex.escape, self.special), r"[^\S\n]", r"(?:^|\n)'"]))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"\n": 0}
        self.ids, self.ends = array("I"), array("q", [0, 0])  # piece i has ids[ends[i]:ends[i + 1]]
        self.sizes: dict[str, int] = {"\n": 0}

    @staticmethod
    def _spelled(pieces: list[str]) -> list[str]:
        spelled = "\n".join(pieces).encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return spelled.split(chr(BYTE_CHARACTERS[10]))

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        tokenize, ids, ends = self.tokenizer.model.tokenize, self.ids, self.ends
        self.known.update(zip(pieces, range(len(ends) - 1, len(ends) - 1 + len(pieces))))
        for characters in self._spelled(pieces):
            ids.extend([t.id for t in tokenize(characters)])
            ends.append(len(ids))

    def _piece_sizes(self, pieces: list[str]) -> np.ndarray:
        """How many tokens each piece has."""
        if len(self.sizes) > 2 * REMEMBERED:
            self.forget()
        fresh = list(set(pieces).difference(self.sizes))
        if fresh:
            self.sizes.update(zip(fresh, map(len, map(self.tokenizer.model.tokenize,
                                                      self._spelled(fresh)))))
        return np.fromiter(map(self.sizes.__getitem__, pieces), np.int64, len(pieces))

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each word as it is, and with a blank before it (words as in encode)."""
        text, odd = self._joined(words)
        found = self.pieces.findall(text)
        sizes = self._piece_sizes(found)
        breaks = np.array([p == "\n" for p in found], bool)
        word = np.cumsum(breaks)
        plain = np.bincount(word, sizes, minlength=len(words)).astype(np.int64)
        first = np.flatnonzero(~breaks & np.append(True, breaks[:-1]))
        led = plain.copy()
        led[word[first]] += self._piece_sizes([" " + found[i] for i in first.tolist()]) - sizes[first]
        for i in odd:
            plain[i], led[i] = (len(self.tokenizer.encode(x, add_special_tokens=False).ids)
                                for x in (words[i], " " + words[i]))
        return plain, led

    def _joined(self, words: list[str]) -> tuple[str, list[int]]:
        """The words in lines, without those that need the library's full path: their indices."""
        text = "\n".join(words)
        hits = [m.end() - 1 for m in self.whole.finditer(text)]
        if not hits:
            return text, []
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        odd = np.unique(np.searchsorted(ends, hits, "right")).tolist()
        plain = list(words)
        for i in odd:
            plain[i] = ""
        return "\n".join(plain), odd

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where each word's ids start in it and how many they are.

        Words hold no ASCII white space.
        """
        text, odd = self._joined(words)
        if self.lower:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        found = self.pieces.findall(text)
        if len(self.known) > REMEMBERED:
            self.forget()
        self._learn(list(set(found).difference(self.known)))
        codes = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        ends = np.array(self.ends)
        sizes = np.diff(ends)[codes]
        counts = np.bincount(np.cumsum(codes == 0), sizes, minlength=len(words)).astype(np.int64)
        starts = np.cumsum(counts) - counts
        ids = np.array(self.ids, np.uint32)[ragged(ends[codes], sizes)]
        for i in odd:
            more = self.tokenizer.encode(words[i], add_special_tokens=False).ids
            starts[i], counts[i] = len(ids), len(more)
            ids = np.append(ids, np.array(more, np.uint32))
        return ids, starts, counts


class PieceIds:
    """Ids of words given as bytes with white space around them, remembered from block to block.

    Words met before are looked up by Arrow, all at once, so only new ones become Python strings.
    Words that a block holds once are mostly rare, and are not remembered.
    """

    def __init__(self, words: WordIds):
        self.words = words
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, pieces: pa.Array, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where each piece's ids start in it and how many they are.

        ``seen`` says how often the block holds each piece.
        """
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.array(pc.fill_null(pc.index_in(pieces, self.known), -1), np.int64)
        new = np.flatnonzero(at < 0)
        new = new[np.argsort(seen[new] < 2, kind="stable")]  # those to remember come first
        fresh = pieces.take(pa.array(new))
        ids, starts, sizes = self.words.encode([x.decode().strip(" \t\n\v\f\r") for x in fresh.to_pylist()])
        at[new] = len(self.known) + np.arange(len(new))
        all_ids, starts = np.append(self.ids, ids), np.append(self.starts, starts + len(self.ids))
        sizes = np.append(self.sizes, sizes)
        kept = int((seen[new] > 1).sum())
        self.known = pa.concat_arrays([self.known, fresh[:kept]])
        self.starts, self.sizes = starts[:len(self.known)].copy(), sizes[:len(self.known)].copy()
        self.ids = all_ids[:int((self.starts + self.sizes).max(initial=0))].copy()
        return all_ids, starts[at], sizes[at]


@lru_cache(maxsize=1)
def shared_word_ids(tokenizer_json: str) -> WordIds:
    """The tokenizer with its memory of word pieces, one for all tasks that a Python worker runs."""
    return WordIds(tokenizer_json)


@lru_cache(maxsize=1)
def shared_piece_ids(tokenizer_json: str) -> PieceIds:
    """The same with a memory of whole words."""
    return PieceIds(shared_word_ids(tokenizer_json))
