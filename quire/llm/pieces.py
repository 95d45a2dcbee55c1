"""N-best SentencePiece segmentation with exact decoding.

The pieces that fit a text form a lattice of characters. A forward Viterbi pass gives the
best score from the start to every character, and a backward A* search uses these scores as
its heuristic. As they are exact, the search pops complete segmentations best first and
expands little beside them (Nagata 1994).

Pieces never reach over the start of a word, so the lattice is cut there, words are
searched once per worker and the text's N best are put together from the words' N best.
"""

from __future__ import annotations

import gc
import re
from bisect import insort
from collections.abc import Iterator
from heapq import nsmallest
from math import inf, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
BYTE_COST = 20.0
MAX_CACHED_WORDS = 500_000
MAX_CACHED_LENGTH = 64

_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
_STOP = "[.,;:!?]"


class Segmenter(dict):
    """N-best segmentation by one vocabulary; as a dict, it remembers the words it has seen.

    ``pieces`` lists ``(piece, cost)`` by id, where a cost is a negative log-probability, and
    None for control pieces. ``byte_ids`` are the ids of the 256 byte pieces, which spell out
    characters without a piece of their own.
    """

    def __init__(self, pieces: list[tuple[str, float | None]], byte_ids: list[int], n_best: int = 2):
        super().__init__()
        self.older: dict = {}
        self.pieces, self.byte_ids, self.n_best = pieces, byte_ids, n_best
        spelled = {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        texts = [p.replace(SPACE_MARK, " ") for p, _ in pieces]
        self.bytes_of = [spelled.get(i, b"" if cost is None else texts[i].encode()) for i, (_, cost) in enumerate(pieces)]
        # Every piece, and None for what only begins one: the first miss ends a search for pieces.
        self.known: dict[str, tuple[float, bytes] | None] = {}
        for i, (_, cost) in enumerate(pieces):
            if cost is not None and i not in spelled:
                for end in range(1, len(texts[i])):
                    self.known.setdefault(texts[i][:end], None)
                self.known[texts[i]] = (cost, np.int32(i).tobytes())
        # Cut the text only where no piece of this vocabulary reaches across.
        crossed = lambda border: any(re.search(border, t) for t in texts)
        whole = r".+" if crossed(r"[^ ] |[^\n]\n|\n[^\n]") else r" *[^ \n]+|[ ]+|\n"
        stem = "" if crossed(f"{_LETTER}{_STOP}") else f" *{_LETTER}++(?={_STOP})|"
        self.words_in = re.compile(stem + whole, re.S).findall

    def __reduce__(self):
        return Segmenter, (self.pieces, self.byte_ids, self.n_best)

    def __missing__(self, word: str) -> tuple[bytes, float, float, tuple[tuple[float, bytes], ...]]:
        """The best segmentation's ids and cost, how much more the next one costs, and all others."""
        found = self.older.get(word)
        if found is None:
            (cost, ids), *others = self.search(word)
            others = tuple((c - cost, i) for c, i in others)
            found = (ids, cost, others[0][0] if others else inf, others)
        if len(word) <= MAX_CACHED_LENGTH:
            # A full memory becomes the older one, from which words that are met again return.
            if len(self) >= MAX_CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def search(self, word: str) -> list[tuple[float, bytes]]:
        """Up to ``n_best`` segmentations of ``word`` as ``(cost, ids)``, best first."""
        known, length = self.known.get, len(word)
        best = [inf] * (length + 1)
        best[0] = 0.0
        # The pieces that end at each place as (start, cost, ids), and the one on the best way there.
        into: list[list[tuple[int, float, bytes]]] = [[] for _ in best]
        back: list = [None] * (length + 1)
        for start in range(length):
            so_far = best[start]
            for end in range(start + 1, length + 1):
                hit = known(word[start:end], 0)
                if hit:
                    cost, ids = hit
                elif end == start + 1:
                    cost, ids = self._spelled(word[start])
                elif hit is None:
                    continue
                else:
                    break
                way = (start, cost, ids)
                into[end].append(way)
                cost += so_far
                if cost < best[end]:
                    best[end], back[end] = cost, way
                if hit == 0:
                    break
        found: list[tuple[float, bytes]] = []
        # The best ways left open: (cost of the whole, place, cost of the tail, its ids as a linked list).
        # The costs are exact, so no more of them are needed than segmentations are still wanted.
        queue = [(best[length], length, 0.0, ())]
        while queue:
            whole, at, tail, chain = queue.pop(0)
            wanted = self.n_best - 1 - len(found)
            limit = queue[wanted - 1][0] if 0 < wanted <= len(queue) else inf
            # Follow the best way to the start, and queue the others met on it.
            while at:
                start, cost, ids = on = back[at]
                if wanted:
                    for way in into[at]:
                        other = best[way[0]] + way[1] + tail
                        if other < limit and way is not on:
                            insort(queue, (other, way[0], way[1] + tail, (way[2], chain)))
                            if len(queue) >= wanted:
                                del queue[wanted:]
                                limit = queue[-1][0]
                at, tail, chain = start, cost + tail, (ids, chain)
            ids = []
            while chain:
                ids.append(chain[0])
                chain = chain[1]
            found.append((whole, b"".join(ids)))
            if not wanted:
                break
        return found

    def _spelled(self, character: str) -> tuple[float, bytes]:
        ids = [self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")]
        return BYTE_COST * len(ids), np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> list[tuple[float, np.ndarray]]:
        """Up to ``n_best`` segmentations of a text as ``(cost, ids)``, best first; an empty text has one, without ids."""
        # A leading space makes the first word like any other; a literal space mark is spelled out.
        words = self.words_in(" " + text) if text else []
        best, costs, gaps, others = zip(*map(self.__getitem__, words)) if words else ((), (), (), ())
        cost = sum(costs)
        # Only the words whose second choice costs least can differ in the N best.
        gaps, open_words = list(gaps), []
        while len(open_words) < self.n_best - 1 and (gap := min(gaps, default=inf)) < inf:
            open_words.append(gaps.index(gap))
            gaps[open_words[-1]] = inf
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for at in open_words:
            changed = [(more + extra, (*c, (at, ids))) for more, c in choices for extra, ids in others[at]]
            choices = nsmallest(self.n_best, choices + changed, key=itemgetter(0))
        found = []
        for more, changes in choices:
            ids = list(best) if changes else best
            for at, other in changes:
                ids[at] = other
            found.append((cost + more, np.frombuffer(b"".join(ids), np.int32)))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The exact text that ``ids`` were encoded from."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def load_segmenter(model_file: str, n_best: int = 2) -> Segmenter:
    """Read a SentencePiece model with byte pieces.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, by
    whole numbers; the piece of rank r then gets a share of 1 / r, after Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [i for i in range(size) if i not in special and not model.is_byte(i)]
    ranked = all(model.get_score(i).is_integer() for i in plain)
    scale = log(sum(1 / r for r in range(1, len(plain) + 1)))
    rank = {i: r for r, i in enumerate(plain, 1)}
    cost = lambda i: log(rank[i]) + scale if ranked else -model.get_score(i)
    return Segmenter(
        [(model.id_to_piece(i), None if i in special else cost(i) if i in rank else BYTE_COST) for i in range(size)],
        byte_ids,
        n_best,
    )


def encoded(docs: DataFrame, segmenter: Segmenter) -> DataFrame:
    """``docs`` as ``doc_id, ids, costs, other_ids, restored``, one row per row.

    ``ids`` is the best segmentation, ``other_ids`` the next best ones, ``costs`` the negative
    log-probabilities of all, best first, and ``restored`` tells whether decoding ``ids`` gives
    the text back. A null text counts as empty and has no ids. Equal texts get equal ids, and
    ties between segmentations are broken the same way every time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(segmenter)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, arrays)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays or [[]]), kind))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        # The search makes many small tuples and no cycles, which the collector would visit in vain.
        gc.disable()
        try:
            for batch in batches:
                # Ids take more room than text, so a batch is returned in smaller ones.
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    texts = [t.as_py() or "" for t in part.column(1)]
                    found = [own.encode(t) for t in texts]
                    others = [[ids for _, ids in f[1:]] for f in found]
                    inner = lists([ids for o in others for ids in o], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0),
                            lists([f[0][1] for f in found], pa.int32()),
                            lists([np.array([c for c, _ in f]) for f in found], pa.float64()),
                            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, others)]), pa.int32()), inner),
                            pa.array([own.decode(f[0][1]) == t for f, t in zip(found, texts)]),
                        ],
                        ["doc_id", "ids", "costs", "other_ids", "restored"],
                    )
        finally:
            gc.enable()

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, ids array<int>, costs array<double>, other_ids array<array<int>>, restored boolean"
    )
