"""Byte-level BPE encoding and decoding that reuses the chunks documents share.

A rolling hash of the last few bytes decides where a text is cut, so a passage
is cut the same way wherever it occurs. Each worker encodes a chunk once and
remembers it. Tokens at the two ends of a chunk depend on its neighbours:
there, the stretch around each join is encoded again, as far as the nearest
places on both sides at which the tokenizer splits in any case. It splits
wherever white space follows something else, so the result agrees exactly with
encoding the whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratinglab.llm.common import held, map_batches, read_table, tokenizer_file
from ratinglab.llm.tokens import Encodings, pieces

TOKENIZER = "byte_bpe_50k.json"
#: Characters that the rolling hash sees, and the mean length of a chunk.
SEEN, MEAN = 8, 512
#: Chunks that a worker remembers.
REMEMBERED = 30_000


#: A stretch of text that encodes by itself: number of ids, decimal ids with a comma after each, what they decode to.
Encoded = tuple[int, bytes, bytes]


class Chunk(NamedTuple):
    head: str  # up to the first sure split
    middle: Encoded | None  # None: no sure split inside, the whole chunk is the head
    tail: str  # from the last sure split


def _encoded(tokenizer: Tokenizer, ids: list[int]) -> Encoded:
    return (len(ids), b"".join([b"%d," % i for i in ids]),
            tokenizer.decode(ids, skip_special_tokens=False).encode())


def _sum(parts: list[Encoded]) -> Encoded:
    if not parts:
        return 0, b"", b""
    n, ids, text = zip(*parts)
    return sum(n), b"".join(ids), b"".join(text)


def chunks(text: str) -> list[str]:
    """``text`` cut where the rolling hash of the last characters says so."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) <= SEEN:
        return [text]
    rolled = np.zeros(len(codes) - SEEN + 1, np.uint32)
    for i in range(SEEN):
        rolled = rolled * np.uint32(0x01000193) + codes[i:i + len(rolled)]
    cuts = np.flatnonzero((rolled * np.uint32(0x9E3779B1)) < np.uint32((1 << 32) // MEAN)) + SEEN
    edges = [0, *cuts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:]) if a < b]


class ChunkEncoder:
    """Encodes texts chunk by chunk; remembers chunks and the pieces they are made of."""

    def __init__(self, path: str):
        self.pieces = Encodings(path, _encoded, _sum, lambda piece: piece.replace(" ", "Ġ"))
        self.known: dict[str, Chunk] = {}

    def chunk(self, text: str) -> Chunk:
        found = self.known.get(text)
        if found is None:
            parts = pieces(text)
            found = Chunk(text, None, "")
            if len(parts) > 1:
                found = Chunk(parts[0], _sum([self.pieces[p] for p in parts[1:-1]]), parts[-1])
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[text] = found
        return found

    def encode(self, text: str) -> Encoded:
        out, open_end = [], ""
        for piece in chunks(text):
            head, middle, tail = self.chunk(piece)
            open_end += head
            if middle is not None:
                out += [self.pieces[p] for p in pieces(open_end)]
                out.append(middle)
                open_end = tail
        out += [self.pieces[p] for p in pieces(open_end)]
        return _sum(out)


def _encoder(path: str) -> ChunkEncoder:
    return held(("chunks", path), lambda: ChunkEncoder(path))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per row of (doc_id, text): ``n_tokens``, ``ids`` (decimal, comma-separated) and ``decoded``.

    A null text counts as empty: no ids, and an empty decoded text.
    """
    def rows(batch: dict[str, list]) -> dict[str, list]:
        encoder = _encoder(tokenizer_file(tokenizer, TOKENIZER))
        found = [encoder.encode(t or "") for t in batch["text"]]
        return {"doc_id": batch["doc_id"], "n_tokens": [n for n, _, _ in found],
                "ids": [ids[:-1] for _, ids, _ in found], "decoded": [text for _, _, text in found]}

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_tokens bigint, ids string, decoded string", rows)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    return encode(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
