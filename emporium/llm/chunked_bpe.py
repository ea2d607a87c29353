"""Token ids of whole texts, with passages that recur across texts encoded once.

A rolling hash over the last bytes decides where a text is cut, so the same
passage is cut alike wherever it stands. A Python worker encodes each distinct
chunk once and keeps its ids. A cut may part a word, so the words around every
join are encoded again, more of them each time, until the outermost word on
both sides comes out as it did inside its chunk.

Words here begin with a blank that follows something other than white space.
The vocabulary's split pattern always parts a text there, whatever stands
around it; ids between two such places therefore depend on the text between
them alone, which makes the result that of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import ranges
from emporium.llm.shingles import mix, powers, text_slices
from emporium.llm.tokens import PieceCoder, library_coder, shared_coder

#: Bytes that the rolling hash sees, and how many of its bits must be zero at a cut: a cut every 512 bytes or so.
SEEN, ZERO_BITS = 32, 9
#: Words that every chunk has at least, so that the joins at its two ends never meet.
LEAST_WORDS = 16
#: Bytes of text whose chunks a worker remembers; beyond it the older half is forgotten.
REMEMBERED_BYTES = 32 << 20


class Chunk(NamedTuple):
    """A passage with its ids, and where each of its words begins in both; the first entry is 0 and the last the end."""

    text: bytes
    ids: np.ndarray
    in_text: np.ndarray
    in_ids: np.ndarray


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places of blanks after anything but white space, leaving out those after a character that could be wide white space."""
    found = np.flatnonzero(data == 0x20)
    found = found[found >= 3]
    before, second, third = data[found - 1], data[found - 2], data[found - 3]
    spaces = (before <= 0x20) | ((before >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))))
    return found[~spaces]


def cuts(data: np.ndarray, rows: np.ndarray, words: np.ndarray) -> list[int]:
    """Where the chunks of the texts beginning at ``rows`` begin, and the end; ``words`` are the places of their words.

    A place is cut when the hash of the bytes before it says so, unless a
    character or a chunk of too few words would be cut.
    """
    n = len(data)
    if n <= SEEN:
        return np.unique(np.append(rows, n)).tolist()
    base, inverse = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * base, out=sums[1:])
    rolling = mix((sums[SEEN:-1] - sums[: n - SEEN]) * inverse[: n - SEEN])
    places = np.flatnonzero(rolling >> np.uint64(64 - ZERO_BITS) == 0) + SEEN
    places = places[(data[places] & 0xC0) != 0x80]
    first = rows[np.searchsorted(rows, places, "right") - 1]
    places = places[places - first >= SEEN]
    edges = np.unique(np.append(rows, n))
    next_edge = edges[np.searchsorted(edges, places, "right")]
    count = np.searchsorted(words, places)
    left = np.searchsorted(words, next_edge) - count
    starts = []
    begin = np.searchsorted(words, edges).tolist()
    at = np.searchsorted(places, edges).tolist()
    count, left, places = count.tolist(), left.tolist(), places.tolist()
    for row, edge in enumerate(edges[:-1].tolist()):
        starts.append(edge)
        last = begin[row]
        for i in range(at[row], at[row + 1]):
            if count[i] - last >= LEAST_WORDS and left[i] >= LEAST_WORDS:
                starts.append(places[i])
                last = count[i]
    return [*starts, n]


class ChunkCoder:
    """Encodes Arrow string arrays chunk by chunk and remembers the chunks."""

    def __init__(self, pieces: PieceCoder):
        self.pieces = pieces
        self.known: dict[bytes, Chunk] = {}
        self.held = 0
        self.encoded = 0

    def _encode(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``data`` and where those of each part begin; parts begin at ``starts``, whose last entry is the end."""
        rows = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
        ids, offsets = [], [np.zeros(1, np.int64)]
        for _, found, ends in self.pieces(rows):
            ids.append(found)
            offsets.append(ends[1:] + offsets[-1][-1])
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate(offsets)

    def _learn(self, chunks: list[bytes]) -> None:
        data = b"".join(chunks)
        edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))])
        starts = np.sort(np.concatenate([word_starts(np.frombuffer(data, np.uint8)), edges]))
        starts = starts[np.append(True, starts[1:] != starts[:-1])]
        ids, offsets = self._encode(data, starts)
        at = np.searchsorted(starts, edges).tolist()
        for text, edge, a, b in zip(chunks, edges.tolist(), at[:-1], at[1:]):
            first = offsets[a]
            self.known[text] = Chunk(text, ids[first : offsets[b]].copy(), (starts[a : b + 1] - edge).astype(np.int32), (offsets[a : b + 1] - first).astype(np.int32))
        self.held += len(data)
        self.encoded += len(chunks)

    def _forget(self) -> None:
        if self.held > REMEMBERED_BYTES:
            for text in list(islice(self.known, len(self.known) // 2 + 1)):
                self.held -= len(text)
                del self.known[text]

    def _joined(self, pairs: list[tuple[Chunk, Chunk]]) -> list[tuple[int, np.ndarray]]:
        """For every pair of neighbours, how many words a side were encoded anew and their ids."""
        found: list = [None] * len(pairs)
        open_pairs, words = list(range(len(pairs))), 1
        while open_pairs:
            texts = [pairs[i][0].text[pairs[i][0].in_text[-1 - words] :] + pairs[i][1].text[: pairs[i][1].in_text[words]] for i in open_pairs]
            ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
            ids, offsets = self._encode(b"".join(texts), ends)
            again = []
            for i, a, b in zip(open_pairs, offsets[:-1].tolist(), offsets[1:].tolist()):
                left, right = pairs[i]
                new = ids[a:b]
                first = left.ids[left.in_ids[-1 - words] : left.in_ids[-words]]
                last = right.ids[right.in_ids[words - 1] : right.in_ids[words]]
                agree = len(new) >= len(first) + len(last) and np.array_equal(new[: len(first)], first) and np.array_equal(new[len(new) - len(last) :], last)
                if agree:
                    found[i] = (words, new)
                else:
                    again.append(i)
            open_pairs, words = again, words + 1
        return found

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, offsets)`` for runs of rows: row ``first + i`` has ``ids[offsets[i]:offsets[i+1]]``."""
        with np.errstate(over="ignore"):
            for row, data, offsets in text_slices(texts):
                yield row, *self._slice(data, offsets)

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        rows = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
        starts = cuts(data, rows, word_starts(data))
        whole = data.tobytes()
        keys = [whole[a:b] for a, b in zip(starts[:-1], starts[1:])]
        self._forget()
        new = [k for k in dict.fromkeys(keys) if k not in self.known]
        if new:
            self._learn(new)
        chunks = [self.known[k] for k in keys]
        opens = np.isin(starts[:-1], rows).tolist()
        inner = [i for i in range(1, len(chunks)) if not opens[i]]
        joined = dict(zip(inner, self._joined([(chunks[i - 1], chunks[i]) for i in inner])))
        parts, lengths = [], []
        for i, chunk in enumerate(chunks):
            begin, end = 0, len(chunk.ids)
            size = 0
            if i in joined:
                words, ids = joined[i]
                parts.append(ids)
                size = len(ids)
                begin = chunk.in_ids[words]
            if i + 1 in joined:
                end = chunk.in_ids[-1 - joined[i + 1][0]]
            parts.append(chunk.ids[begin:end])
            lengths.append(size + end - begin)
        before = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return np.concatenate(parts), before[np.searchsorted(starts, offsets)]


class Vocabulary:
    """Encoder and decoder of one byte-level vocabulary file of the tokenizers library.

    Special tokens' strings count as these tokens, as the library has it by default.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # Visible Latin-1 characters stand for their own byte, and those from 256 on for the other bytes in order.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
        words = {i: bytes(byte_of[c] for c in word) for word, i in content["model"]["vocab"].items()}
        words |= {i: word.encode() for word, i in self.special.items()}
        ordered = [words.get(i, b"") for i in range(max(words) + 1)]
        self.length = np.fromiter(map(len, ordered), np.int64, len(ordered))
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.encode_plain = ChunkCoder(library_coder(folder))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Like :class:`ChunkCoder`; a special token's string stands for its id and parts the text around it."""
        special = [s for s in self.special if pc.any(pc.match_substring(texts, s)).as_py()]
        if not special:
            yield from self.encode_plain(texts)
            return
        parted = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        for row, text in enumerate(texts.to_pylist()):
            parts = []
            for part in parted.split(text or ""):
                if part in self.special:
                    parts.append(np.array([self.special[part]], np.uint32))
                else:
                    parts += [ids for _, ids, _ in self.encode_plain(pa.array([part]))]
            ids = np.concatenate(parts)
            yield row, ids, np.array([0, len(ids)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of the ids between ``offsets``; bytes that are no UTF-8 become the replacement character."""
        data = self.bytes[ranges(self.start[ids], self.length[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.length[ids])])[offsets].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())


def encoded_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the text made of them again) for every row.

    ``folder`` holds ``byte_bpe_50k.json``; by default TOKENIZER_DIR names it
    on every executor. A null text counts as empty and gives no ids. Rows may
    repeat and then give equal rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_coder(Vocabulary, folder or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for row, ids, offsets in vocabulary.encode(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(offsets) - 1),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32))),
                        vocabulary.decode(ids, offsets),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, "doc_id long, ids array<int>, decoded string")
