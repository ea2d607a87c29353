"""Packing documents into training sequences in their order, with little padding.

The token stream may be cut after a document, after a sentence, or at regular
steps inside a long sentence. Dynamic programming picks the cuts that cost the
least: one for every token of padding, plus a penalty for each cut that splits
a sentence or a document. The best start of a sequence is the least value in a
sliding window, which a monotone queue keeps at hand.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import map_batches, ranges
from emporium.llm.tokens import library_coder, shared_coder

#: Penalties in tokens of padding.
SENTENCE_CUT = 1
WORD_CUT = 4
#: Tokens between the places where a long sentence may be cut.
STEP = 16
#: Closes every document.
END_ID = 0


def sentence_ends(words: list[str]) -> np.ndarray:
    """Which entries of a vocabulary close a sentence or a line."""
    return np.array([w.rstrip().endswith((".", "!", "?")) or "\n" in w for w in words], bool)


def places_to_cut(ids: np.ndarray, doc_ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream ``ids`` may be cut and the penalty of each."""
    penalty = np.full(len(ids) + 1, WORD_CUT, np.int64)
    sentence = np.flatnonzero(closing[ids]) + 1
    penalty[sentence] = SENTENCE_CUT
    penalty[doc_ends] = 0
    fixed = np.unique(np.concatenate([[0], sentence, doc_ends]))
    steps = (np.diff(fixed) - 1) // STEP
    inner = np.repeat(fixed[:-1], steps) + (ranges(np.ones(len(steps), np.int64), steps)) * STEP
    places = np.union1d(fixed, inner)
    return places, penalty[places]


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """Cuts from the first to the last of ``places``, at most ``window`` apart, of least padding plus penalties.

    Places must be ascending and no further than ``window`` apart.
    """
    cost = [0] * len(places)
    back = [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(places[0], 0)])  # ascending (cost + place, index) of starts in reach
    for i in range(1, len(places)):
        here = places[i]
        while places[queue[0][1]] < here - window:
            queue.popleft()
        least, start = queue[0]
        back[i] = start
        cost[i] = value = least - here + window + penalties[i]
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts, i = [places[-1]], len(places) - 1
    while i:
        i = back[i]
        cuts.append(places[i])
    return cuts[::-1]


class _Packer:
    """Packs one partition's documents as they come; holds one slice of them and an unfinished sequence."""

    def __init__(self, window: int, closing: np.ndarray, sequence: int):
        self.window, self.closing, self.sequence = window, closing, sequence
        self.ids = np.zeros(0, np.uint32)
        self.docs: list[np.ndarray] = [np.zeros(0, np.int64)] * 4  # row, first token here, tokens before that, all tokens

    def add(self, rows: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        held = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        new = [rows, offsets[:-1] + held, np.zeros(len(rows), np.int64), np.diff(offsets)]
        self.docs = [np.concatenate(x) for x in zip(self.docs, new)]
        if len(self.ids) > 8 * self.window:
            yield self.cut(False)

    def cut(self, last: bool) -> tuple:
        row, first, before, total = self.docs
        places, penalties = places_to_cut(self.ids, first + total - before, self.closing)
        cuts = np.array(best_cuts(places.tolist(), penalties.tolist(), self.window))
        if not last:
            cuts = cuts[:-1]
        starts = np.union1d(cuts[:-1], first[first < cuts[-1]])
        lengths = np.diff(np.append(starts, cuts[-1]))
        doc = np.searchsorted(first, starts, "right") - 1
        number = np.searchsorted(cuts, starts, "right") - 1
        pieces = (row[doc], starts - first[doc] + before[doc], lengths, total[doc], self.sequence + number, starts - cuts[number], starts, self.ids)
        self.sequence += len(cuts) - 1
        # What is left opens the next sequence.
        rest = cuts[-1]
        kept = first + total - before > rest
        done = np.maximum(rest - first[kept], 0)
        self.docs = [row[kept], np.maximum(first[kept] - rest, 0), before[kept] + done, total[kept]]
        self.ids = self.ids[rest:]
        return pieces


def packed(docs: DataFrame, window: int = 1024, folder: str | None = None, ids: bool = True) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (end id included), ``sequence_id``,
    ``offset`` in the sequence and, if ``ids``, the ids. Every document ends
    with id 0, so null and empty texts give one piece of one token. Documents
    keep the order in which their partition has them; only a partition's last
    sequence may be short for want of text.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(library_coder, folder)
        packer = _Packer(window, sentence_ends(coder.words), TaskContext.get().partitionId() << 40)

        def rows(piece: tuple) -> pa.RecordBatch:
            doc, start, length, total, sequence, offset, at, stream = piece
            raw = memoryview(stream.astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            # A missing doc_id travels as the smallest long.
            columns = [pa.array(doc, mask=doc == _MISSING), *map(pa.array, (start, length)), pa.array(crc, pa.int64()), *map(pa.array, (total, sequence, offset))]
            if ids:
                bounds = np.append(at, at[-1] + length[-1]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(stream.view(np.int32))))
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(_MISSING).to_numpy()
            for row, found, offsets in coder(batch.column("text")):
                found = np.insert(found, offsets[1:], END_ID)
                offsets = offsets + np.arange(len(offsets))
                for piece in packer.add(doc_ids[row : row + len(offsets) - 1], found, offsets):
                    yield rows(piece)
        if len(packer.ids):
            yield rows(packer.cut(True))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * ids
    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names)
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), task, schema)


_MISSING = np.iinfo(np.int64).min
