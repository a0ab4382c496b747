"""SentencePiece encoding by N-best search over the piece lattice, and decoding.

Every way to cut a text into vocabulary pieces is a path through a lattice.  A forward Viterbi
pass gives the best score from the start to each position; a backward A* search from the end
uses these scores as an exact heuristic, so it meets the paths in order of total score and
expands little beyond the ones it returns.

No path crosses a place between two characters that no piece has next to each other, such as the
end of a word before a blank or a comma.  A text's lattice falls apart there: the best path of a text
joins those of its parts, and its runner-up changes the one part whose second path costs least.  The
``n`` best paths of a text change no other parts than the ``n - 1`` whose second paths cost least, so
the forward pass alone does for the rest.  Each distinct part is a word or less, and the forward pass
takes many of them at once, byte by byte through a trie of the pieces.

Unigram vocabularies carry log probabilities.  Vocabularies of merge ranks do not; their pieces
get the estimate -log(rank) by Zipf's law.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import blocks, distinct_pieces, ragged

#: Score of a byte that no piece covers.
BYTE_SCORE = -25.0
#: Words whose paths are remembered.
REMEMBERED = 300_000
#: Parts of more bytes go through the forward pass one at a time: few others would keep them company.
LONG = 64


class Lattice:
    """The pieces of a SentencePiece model file, with their scores."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(pieces)) if not (
            pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        ranked = all(pieces.get_score(i) == round(pieces.get_score(i)) for i in plain)
        self.pieces = {pieces.id_to_piece(i).replace("▁", " "): (
            -math.log(2 + rank) if ranked else pieces.get_score(i), i) for rank, i in enumerate(plain)}
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        #: Every start of a piece, with the piece's score and id if it is one itself.
        self.starts: dict[str, tuple] = {p[:k]: () for p in self.pieces for k in range(1, len(p))}
        self.starts |= {p: (score, (i,)) for p, (score, i) in self.pieces.items()}
        self.spelling = [b""] * len(pieces)
        for text, (_, i) in self.pieces.items():
            self.spelling[i] = text.encode()
        for byte, i in enumerate(self.byte_ids):
            self.spelling[i] = bytes([byte])
        #: Bytes that some piece, or a single character, has next to each other.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for text in self.spelling:
            self.joined[list(text[:-1]), list(text[1:])] = True
        # a trie of the pieces' bytes; nodes that nothing follows come last and have no row in ``after``
        spelled = {text.encode(): i for text, (_, i) in self.pieces.items()}
        inner = dict.fromkeys(p[:k] for p in spelled for k in range(len(p)))
        nodes = {node: k for k, node in enumerate(chain(inner, (p for p in spelled if p not in inner)))}
        #: The next node by node and byte, or 0, and the piece that ends at each node, or -1.
        self.after = np.zeros((len(inner), 256), np.int32)
        for node, k in islice(nodes.items(), 1, None):
            self.after[nodes[node[:-1]], node[-1]] = k
        self.ending = np.array([spelled.get(node, -1) for node in nodes], np.int32)
        self.scores, self.lengths = np.zeros(len(pieces)), np.array([len(x) for x in self.spelling])
        for score, i in self.pieces.values():
            self.scores[i] = score
        #: Characters that are pieces by themselves, by code point.
        self.single = np.zeros(sys.maxunicode + 1, bool)
        self.single[[ord(p) for p in self.pieces if len(p) == 1]] = True
        self.known: dict[bytes, tuple[tuple[int, ...], float, float]] = {}
        self.searched: dict[tuple[bytes, int], list[tuple[float, list[int]]]] = {}

    def edges(self, text: str) -> Iterator[tuple[int, int, float, tuple[int, ...]]]:
        """Start, stop, score and ids of all pieces in ``text``, by start; other characters go by bytes."""
        get, size = self.starts.get, len(text)
        for start in range(size):
            for stop in range(start + 1, size + 1):
                piece = get(text[start:stop])
                if piece is None:  # no piece starts like this
                    break
                if piece:
                    yield start, stop, *piece
            if text[start] not in self.pieces:
                ids = tuple(self.byte_ids[b] for b in text[start].encode())
                yield start, start + 1, BYTE_SCORE * len(ids), ids

    def paths(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``text``, best first: score and piece ids."""
        size = len(text)
        best, edges = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
        for start, stop, score, ids in self.edges(text):
            edges[stop].append((start, score, ids))
            best[stop] = max(best[stop], best[start] + score)
        found, queue, turn = [], [(-best[size], 0, size, 0.0, ())], 0
        while queue and len(found) < n:
            cost, _, at, behind, tail = heapq.heappop(queue)
            if not at:
                ids = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                found.append((-cost, ids))
                continue
            for start, score, ids in edges[at]:
                turn += 1
                heapq.heappush(queue, (-(best[start] + score + behind), turn, start,
                                       score + behind, (ids, tail)))
        return found

    def parts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where to cut texts laid end to end so that no path crosses a cut."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[ends] = True
        return np.flatnonzero(cut)

    def word(self, word: bytes) -> tuple[tuple[int, ...], float, float]:
        """Ids of the best path of a part of a text, its score, and what its second path loses."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            text = word.decode()
            best, second, back = ([x] * (len(text) + 1) for x in (-math.inf, -math.inf, None))
            best[0] = 0.0
            for start, stop, score, ids in self.edges(text):
                score += best[start]
                if score > best[stop]:
                    best[stop], second[stop], back[stop] = score, best[stop], (start, ids)
                elif score > second[stop]:
                    second[stop] = score
            # the second path leaves the best one at one place, by that place's second way in
            found, least, at = [], math.inf, len(text)
            while at:
                least = min(least, best[at] - second[at])
                at, ids = back[at]
                found.append(ids)
            self.known[word] = tuple(chain.from_iterable(reversed(found))), best[-1], least
        return self.known[word]

    def best_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What :meth:`word` finds, for many parts: their ids end to end and how many each has, scores, losses.

        A step of the loops takes all short parts one byte further, so the work is numpy's.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"\0".join([*words, b""]), np.uint8)  # no piece goes on over a zero
        first = np.cumsum(sizes + 1) - sizes - 1
        heads = (text & 0xC0) != 0x80
        bare = heads.copy()  # characters that are no piece go by bytes
        bare[heads] = ~self.single[np.frombuffer(text.tobytes().decode().encode("utf-32-le"), "<u4")]
        best, second = np.full(len(text), -np.inf), np.full(len(text), -np.inf)
        last = np.zeros(len(text), np.int32)  # piece that the best path to a place ends with, or minus its bytes
        best[first] = 0.0

        def reach(stops: np.ndarray, scores: np.ndarray, pieces: np.ndarray) -> None:
            old = best[stops]
            second[stops] = np.maximum(second[stops], np.minimum(old, scores))
            best[stops] = np.maximum(old, scores)
            better = scores > old
            last[stops[better]] = pieces[better]

        short = np.flatnonzero(sizes <= LONG)
        for k in range(int(sizes[short].max(initial=0))):
            start = first[short[sizes[short] > k]] + k
            start = start[heads[start]]
            alone = start[bare[start]]
            if len(alone):
                width = 1 + sum((text[alone] >= lead).astype(np.int32) for lead in (0xC0, 0xE0, 0xF0))
                reach(alone + width, best[alone] + BYTE_SCORE * width, -width)
            so_far, stop, node = best[start], start, np.zeros(len(start), np.int32)
            while len(stop):
                node = self.after[node, text[stop]]
                piece, stop = self.ending[node], stop + 1
                whole = np.flatnonzero(piece >= 0)
                reach(stop[whole], so_far[whole] + self.scores[piece[whole]], piece[whole])
                on = np.flatnonzero((node > 0) & (node < len(self.after)))
                so_far, stop, node = so_far[on], stop[on], node[on]

        # back along the best paths; the second path leaves the best one at one place, by that place's second way in
        ids, score, least = np.full(len(text), -1, np.int32), best[first + sizes], np.full(len(words), np.inf)
        at, of = (first + sizes)[short], short
        while len(of):
            least[of] = np.minimum(least[of], best[at] - second[at])
            piece = last[at]
            at = at - np.where(piece < 0, -piece, self.lengths[piece])
            ids[at] = piece
            for k in range(4):
                byte = at[piece < -k] + k
                ids[byte] = np.take(self.byte_ids, text[byte])
            left = at > first[of]
            at, of = at[left], of[left]
        for i in np.flatnonzero(sizes > LONG).tolist():
            found, score[i], least[i] = self.word(words[i])
            ids[first[i]:first[i] + len(found)] = found
        places = np.append(0, np.cumsum(ids >= 0))
        return ids[ids >= 0], places[first + sizes] - places[first], score, least

    def ways(self, word: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a part of a text, remembered."""
        if (word, n) not in self.searched:
            if len(self.searched) >= REMEMBERED // 10:
                self.searched.clear()
            self.searched[word, n] = self.paths(word.decode(), n)
        return self.searched[word, n]

    def best_swaps(self, words: list[bytes], codes: np.ndarray, gaps: np.ndarray,
                   n: int) -> list[tuple[float, list[tuple[int, list[int]]]]]:
        """How the ``n`` best segmentations of a text differ from the best: what each loses, and the
        places, in order, that have other ids.  The text's parts are ``words[codes]``, and ``gaps`` is what
        the second path of each loses.

        Of all ways to swap some words' best paths for lesser ones, the ``n`` that lose least are
        kept from word to word.
        """
        few = np.sort(np.argpartition(gaps, n - 2)[:n - 1]) if 1 < n <= len(gaps) else np.arange(len(gaps))
        chains = [(0.0, [])]
        for at in few[np.isfinite(gaps[few])].tolist() if n > 1 else []:
            (top, _), *lesser = self.ways(words[codes[at]], n)
            more = [(lost + top - score, [*swapped, (at, ids)]) for score, ids in lesser for lost, swapped in chains
                    if len(chains) < n or lost + top - score < chains[-1][0]]
            if more:
                chains = sorted(chains + more, key=itemgetter(0))[:n]
        return chains

    def best_texts(self, words: list[bytes], n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a text given as its parts, best first."""
        best = [self.word(w) for w in words]
        total, found = sum(score for _, score, _ in best), []
        for lost, swapped in self.best_swaps(words, range(len(words)), np.array([gap for *_, gap in best]), n):
            swapped = dict(swapped)
            found.append((total - lost, [i for at, (ids, *_) in enumerate(best) for i in swapped.get(at, ids)]))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; the blank that encoding puts first is taken off."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def shared_lattice(model: bytes) -> Lattice:
    """The lattice with its memory of words, one for all tasks that a Python worker runs."""
    return Lattice(model)


def segmentations(docs: DataFrame, model_path: str, n: int = 5) -> DataFrame:
    """doc_id and the ``n`` best segmentations of every whole text: score and ids, best first.

    A text has fewer if there are no more ways to cut it; a null or empty one has the empty
    segmentation.  Training on several of them instead of the best alone makes a model robust.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def search(batches) -> Iterator[pa.RecordBatch]:
        lattice = shared_lattice(model)
        for block in blocks(batches):
            found = []
            for text in block.rows.column("text").to_pylist():
                data = np.frombuffer(b" " + text.encode() if text else b"", np.uint8)
                cuts = lattice.parts(data, np.array([0, len(data)]))
                words = [data[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                found.append([{"score": score, "ids": ids} for score, ids in lattice.best_texts(words, n)])
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(
                found, pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32()))])))],
                ["doc_id", "segmentations"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "doc_id bigint, segmentations array<struct<score:double,ids:array<int>>>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, ids).  Null ids are the empty text."""
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(batches) -> Iterator[pa.RecordBatch]:
        lattice = shared_lattice(model)
        for batch in batches:
            texts = [lattice.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def encode_documents(docs: DataFrame, model_path: str, n: int = 5) -> DataFrame:
    """Piece ids of every whole text, from its ``n`` best segmentations.

    Returns doc_id, ids, n_pieces, score, runner_up (score of the second-best segmentation, null
    if there is none), round_trip (decoding gives the text back) and others, one row per input row.
    ``others`` are the segmentations after the best, in order, and fewer if there are no more: the
    score and, from left to right, the changes, each of which puts its ids in the place of
    ids[start:stop] of the best one.  They differ in a few words, so whole lists would mostly repeat it.
    A null or empty text has no pieces.  Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches) -> Iterator[pa.RecordBatch]:
        lattice = shared_lattice(model)
        lengths = lattice.lengths
        letters = np.frombuffer(b"".join(lattice.spelling), np.uint8)
        letter_at = np.cumsum(lengths) - lengths
        for block in blocks(batches, 4 << 20):
            sizes = np.diff(block.ends)
            filled = sizes > 0
            data = np.insert(block.data, block.ends[:-1][filled], 32)
            ends = np.append(0, np.cumsum(sizes + filled))
            cuts = lattice.parts(data, ends)
            codes, words = distinct_pieces(data, cuts)
            words = words.to_pylist()
            ids, counts, score, gap = lattice.best_words(words)
            bounds = np.searchsorted(cuts, ends)
            flat = ids[ragged((np.cumsum(counts) - counts)[codes], counts[codes])]
            place = np.append(0, np.cumsum(counts[codes]))
            total = place[bounds]
            scores = np.diff(np.append(0.0, np.cumsum(score[codes]))[bounds])
            least = np.full(len(sizes), np.inf)
            if filled.any():
                least[filled] = np.minimum.reduceat(gap[codes], bounds[:-1][filled])
            spelled = letters[ragged(letter_at[flat], lengths[flat])]
            # a text's spelling ends where its pieces do
            places = np.append(0, np.cumsum(lengths[flat]))[total]
            same = [a1 - a0 == b1 - b0 and bool((spelled[a0:a1] == data[b0:b1]).all())
                    for a0, a1, b0, b1 in zip(places, places[1:], ends, ends[1:])]
            gaps = gap[codes]
            lost, others, changed, starts, stops, sizes, pieces = [], [0], [0], [], [], [0], []
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                for less, swapped in lattice.best_swaps(words, codes[a:b], gaps[a:b], n)[1:]:
                    for part, other in swapped:
                        starts.append(place[a + part] - total[i])
                        stops.append(place[a + part + 1] - total[i])
                        pieces += other
                        sizes.append(len(pieces))
                    changed.append(len(starts))
                    lost.append(scores[i] - less)
                others.append(len(lost))
            changes = pa.StructArray.from_arrays([
                pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
                pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(pieces, pa.int32()))], ["start", "stop", "ids"])
            lesser = pa.StructArray.from_arrays([pa.array(lost, pa.float64()), pa.ListArray.from_arrays(
                pa.array(changed, pa.int32()), changes)], ["score", "changes"])
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(flat)),
                pa.array(np.diff(total)), pa.array(scores),
                pa.array(scores - least, mask=np.isinf(least)), pa.array(same, pa.bool_()),
                pa.ListArray.from_arrays(pa.array(others, pa.int32()), lesser),
            ], ["doc_id", "ids", "n_pieces", "score", "runner_up", "round_trip", "others"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, n_pieces bigint, score double, runner_up double, "
                "round_trip boolean, others array<struct<score:double,"
                "changes:array<struct<start:int,stop:int,ids:array<int>>>>>")
