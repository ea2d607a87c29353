"""Token ids of whole texts, many rows at a time.

A byte-level BPE vocabulary never merges across the pieces that its split
pattern makes, so each distinct piece is encoded once by the vocabulary's
library and remembered; numpy splits the texts, looks the pieces up and lays
their ids out. Pieces are told apart by a 64-bit hash and their length.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from emporium.llm.batches import ranges
from emporium.llm.shingles import SLICE_BYTES, mix, powers, text_slices

#: Distinct pieces that a coder remembers before it starts anew.
REMEMBERED = 1_500_000
_SLOTS = 22

OTHER, LETTER, NUMBER, SPACE = range(4)
_kinds: list[np.ndarray] = []


def kinds_of_characters() -> np.ndarray:
    """For every code point: letter, number, white space or other, as Unicode has it."""
    if not _kinds:
        names = [unicodedata.category(chr(i))[0] for i in range(0x110000)]
        kinds = np.array([{"L": LETTER, "N": NUMBER}.get(n, OTHER) for n in names], np.uint8)
        kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
        _kinds.append(kinds)
    return _kinds[0]


def piece_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the pieces of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` begin.

    ``points`` are the code points of several texts, which begin at ``rows``.
    """
    n = len(points)
    kind = np.full(n + 1, SPACE, np.uint8)
    kind[:n] = kinds_of_characters()[points]
    edge = np.zeros(n + 1, bool)  # a text begins here, or all end
    edge[rows] = True
    edge[n] = True
    space = kind == SPACE
    start = edge[:n].copy()
    start[1:] |= kind[1:n] != kind[: n - 1]
    # A single blank belongs to the letters, digits or signs after it.
    after_blank = np.zeros(n, bool)
    after_blank[1:] = points[:-1] == 0x20
    start &= edge[:n] | space[:n] | ~after_blank
    # The last of several white-space characters parts from the rest when text follows.
    start |= space[:n] & ~space[1:] & ~edge[1:]
    # Contractions, where a piece would begin with the apostrophe.
    quote = np.flatnonzero(start & (points == 0x27))
    if len(quote):
        after = np.zeros((2, len(quote)), np.uint32)
        whole = (quote + 1 < n) & ~edge[np.minimum(quote + 1, n)]
        after[0, whole] = points[quote[whole] + 1]
        whole &= (quote + 2 < n) & ~edge[np.minimum(quote + 2, n)]
        after[1, whole] = points[quote[whole] + 2]
        one = np.isin(after[0], [ord(c) for c in "stmd"])
        two = np.isin(after[0] * 256 + np.minimum(after[1], 255), [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        start[quote[one | two] + 1] = False
        ends = np.concatenate([quote[one] + 2, quote[two] + 3])
        start[ends[ends < n]] = True
    return np.flatnonzero(start)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> np.uint64(64 - _SLOTS), keys & np.uint64((1 << _SLOTS) - 1)


def laid_out(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and how many each list has."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum())), lengths


class PieceCoder:
    """Encodes Arrow string arrays, calling ``encode`` once for each distinct piece.

    ``encode`` takes a list of pieces and returns their ids laid out one after
    the other with the number of ids of each piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_pieces = encode
        self._forget()

    def _forget(self) -> None:
        self.known = 0
        self.slots = np.zeros((2, 1 << _SLOTS), np.int32)  # each piece has two places; one that lost both is learned again
        self.keys = np.zeros(1 << 16, np.uint64)
        self.start = np.zeros(1 << 16, np.int32)
        self.length = np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> np.ndarray:
        flat, lengths = self.encode_pieces(pieces)
        n, m = self.known, len(pieces)
        while n + m > len(self.keys):
            self.keys, self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.keys, self.start, self.length))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.keys[n : n + m] = keys
        self.length[n : n + m] = lengths
        self.start[n : n + m] = self.used + np.cumsum(lengths) - lengths
        places = np.arange(n, n + m)
        for slots, at in zip(self.slots, _places(keys)):
            slots[at] = places
        self.known += m
        self.used += len(flat)
        return places

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, offsets)`` for runs of rows: row ``first + i`` has ``ids[offsets[i]:offsets[i+1]]``."""
        with np.errstate(over="ignore"):
            for row, data, offsets in text_slices(texts):
                yield row, *self._slice(data, offsets)

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data.tobytes().decode("utf-8", "replace")
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(points) == len(data):
            rows = offsets
        else:
            before = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=before[1:])
            rows = before[offsets]
        start = piece_starts(points, rows[rows < len(points)])
        end = np.append(start[1:], len(points))
        base, inverse = powers(len(points))
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * base, out=sums[1:])
        keys = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
        if self.known > REMEMBERED:
            self._forget()
        places, others = _places(keys)
        at = self.slots[0][places]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = self.slots[1][others[missed]]
        missed = missed[self.keys[at[missed]] != keys[missed]]
        if len(missed):
            new, first, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            where = missed[first]
            at[missed] = self._learn(new, [text[a:b] for a, b in zip(start[where].tolist(), end[where].tolist())])[back]
        lengths = self.length[at]
        ids = self.ids[ranges(self.start[at], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(start, rows)]


def library_coder(folder: str | None = None) -> PieceCoder:
    """Ids of ``byte_bpe_50k.json`` by the tokenizers library; special tokens' strings are ordinary text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    coder = PieceCoder(lambda pieces: laid_out([e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]))
    coder.words = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    return coder


_coders: dict = {}


def shared_coder(make: Callable[..., PieceCoder], *args) -> PieceCoder:
    """The coder of this Python worker, which keeps its pieces from one task to the next."""
    key = (make.__name__, *args)
    if key not in _coders:
        _coders[key] = make(*args)
    return _coders[key]
