"""Byte-level BPE through a sentencepiece model made from the vocabulary alone.

Nothing is trained: the ranked vocabulary is written down as a sentencepiece
BPE model. Each byte stands for one character, each vocabulary entry for one
piece, and a piece's score is its negative rank, so the library merges in rank
order. Decoding looks every id's bytes up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import ranges
from emporium.llm.tokens import PieceCoder, laid_out, shared_coder

#: Bytes are written as these characters: none is white space or combines with others.
_FIRST = 0x4E00


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary's byte strings in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(word)) for word, rank in map(bytes.split, lines))
    return [word for _, word in ranked]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; one unknown piece follows them."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, word in enumerate(vocabulary):
        model.pieces.add(piece="".join(chr(_FIRST + b) for b in word), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type = pb.TrainerSpec.BPE
    spec.vocab_size = len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(vocabulary), -1, -1, -1
    spec.treat_whitespace_as_suffix = False
    normal = model.normalizer_spec
    normal.name = "identity"
    normal.add_dummy_prefix = normal.remove_extra_whitespaces = normal.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one ranked vocabulary."""

    def __init__(self, path: str):
        import sentencepiece

        vocabulary = read_ranks(path)
        library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        as_characters = {b: _FIRST + b for b in range(256)}
        written = lambda piece: piece.encode("utf-8", "replace").decode("latin-1").translate(as_characters)
        self.encode = PieceCoder(lambda pieces: laid_out(library.encode(list(map(written, pieces)), num_threads=1)))
        self.length = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(vocabulary), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        return self.bytes[ranges(self.start[ids], self.length[ids])]


def encoded_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (binary) for every row.

    ``path`` is a file of base64 words and ranks. A null text counts as empty
    and gives no ids; rows may repeat.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_coder(ByteBpe, path)
        for batch in batches:
            for row, ids, offsets in bpe.encode(batch.column("text")):
                decoded = bpe.decode(ids)
                ends = np.concatenate([[0], np.cumsum(bpe.length[ids])])[offsets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(offsets) - 1),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32))),
                        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(decoded)]),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of each text's ids and of the bytes decoded from them.

    The ids are digested as little-endian unsigned 32-bit integers, inside the
    task that makes them, so they are not sent anywhere.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_coder(ByteBpe, path)
        for batch in batches:
            for row, ids, offsets in bpe.encode(batch.column("text")):
                decoded = bpe.decode(ids)
                ends = np.concatenate([[0], np.cumsum(bpe.length[ids])])[offsets]
                digests = lambda x, at: [hashlib.sha256(x[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(offsets) - 1), pa.array(np.diff(offsets)), pa.array(digests(ids.astype("<u4"), offsets), pa.string()), pa.array(digests(decoded, ends), pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_path(folder: str | None = None) -> str:
    """The ranked vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
