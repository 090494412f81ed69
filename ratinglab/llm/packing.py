"""Packing of tokenised documents into sequences, similar documents side by side.

Each document becomes a vector of hashed token counts, projected at random to
three dimensions. A Hilbert curve through that space keeps near points near on
a line, so sorting by the place on the curve and filling sequences in that
order puts related texts together. The stream is cut wherever a sequence is
full. What is left at the end of each sorted partition is cut into sequences
whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.common import held, map_batches, read_table, stored, tokenizer_file
from ratinglab.llm.tokens import LATIN_END, Encodings, byte_letters, words

SEQUENCE = 2048
#: The id that ends every document.
END = 1
TOKENIZER = "word_bpe_49k.json"
BUCKETS, DIMENSIONS, BITS = 1024, 3, 16


def _as_bytes(_, ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _prepared(word: str) -> str:
    return word.lower() if word.isascii() else byte_letters(word.lower())


@functools.cache
def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def position(ids: np.ndarray) -> np.ndarray:
    """A document's point in the cube: projected direction of its damped token counts."""
    counts = np.sqrt(np.bincount(ids % BUCKETS, minlength=BUCKETS)).astype(np.float32)
    point = counts @ _projection() / max(float(np.sqrt(counts @ counts)), 1.0)
    return np.clip((point + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_key(points: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (n x dimensions, BITS bits each)."""
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    bit = 1 << (BITS - 1)
    while bit > 1:  # undo the turns of the curve, from the largest cells to the smallest
        low = bit - 1
        for d in range(dims):
            inverted = (x[d] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[d] ^= swapped
        bit >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    odd = np.zeros_like(x[0])
    bit = 1 << (BITS - 1)
    while bit > 1:
        odd ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= odd
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (x[d] >> b & 1)
    return key


def tokenise(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, curve) for each row of (doc_id, text): ids as little-endian 32-bit numbers."""
    def rows(batch: dict[str, list]) -> dict[str, list]:
        path = tokenizer_file(tokenizer, TOKENIZER)
        known = held(("ids", path), lambda: Encodings(path, _as_bytes, b"".join, _prepared, LATIN_END))
        end = _as_bytes(None, [END])
        ids = [b"".join([*map(known.__getitem__, words(t or "")), end]) for t in batch["text"]]
        points = np.array([position(np.frombuffer(i, "<u4")) for i in ids]).reshape(-1, DIMENSIONS)
        return {"doc_id": batch["doc_id"], "ids": ids, "curve": hilbert_key(points)}

    return map_batches(docs, "doc_id bigint, ids binary, curve bigint", rows)


def _powers(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a partition's documents, in their order, into sequences."""
    first = TaskContext.get().partitionId() << 33
    sequence, room, used = first, SEQUENCE, 0
    last: list[tuple] = []  # pieces of the sequence that is not full yet

    def placed(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), PIECES)], schema=PIECES)

    for batch in batches:
        out: list[tuple] = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            total, start = len(ids) // 4, 0
            while start < total:
                length = min(room, total - start)
                last.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total, sequence, used))
                start, room, used = start + length, room - length, used + length
                if not room:
                    out += last
                    sequence, room, used, last = sequence + 1, SEQUENCE, 0, []
        if out:
            yield placed(out)
    out = []
    rest = iter(_powers(used))
    room = used = 0
    for doc_id, start, length, ids, total, _, _ in last:
        done = 0
        while done < length:
            if not room:
                sequence, room, used = sequence + bool(out), next(rest), 0
            n = min(room, length - done)
            out.append((doc_id, start + done, n, ids[4 * done:4 * (done + n)], total, sequence, used))
            done, room, used = done + n, room - n, used + n
    if out:
        yield placed(out)


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of the documents' token ids, laid out in sequences of at most 2048.

    One row per piece: ``doc_id``, ``start`` (its place in the document),
    ``length``, ``ids`` (little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every document ends with
    id 1, so a null or empty text has that id alone. Every id is in exactly
    one piece. Rows with equal or missing ids are packed as separate documents.
    """
    tokens = stored(tokenise(docs.select("doc_id", "text"), tokenizer), "tokens")
    order = ["curve", "doc_id", "ids"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
    return (tokens.repartitionByRange(parts, "curve", "doc_id").sortWithinPartitions(*order)
            .select("doc_id", "ids").mapInArrow(_fill, schema))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
