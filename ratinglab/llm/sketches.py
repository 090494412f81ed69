"""Mergeable fingerprints that tell how much of one document another contains.

A fingerprint keeps every hash of five consecutive words that lies below a
fixed share of the hash range. The same passage therefore leaves the same
hashes in a short text and in a long one, so the share of one fingerprint found
in another estimates containment however unequal the two are, and fingerprints
of parts merge by union. The lowest hashes are always kept, so that a short text
has all of its own; two fingerprints are compared over the range that both keep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.common import read_table
from ratinglab.llm.words import known_words, run_hashes

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 8
#: Lowest hashes that are kept in any case.
LEAST = 64
_BELOW = np.uint64((1 << 64) // SCALE)
NO_ID = -(1 << 63)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """Distinct hashes below the threshold, and the ``LEAST`` lowest anyway."""
    hashes = np.unique(hashes)
    return hashes[:max(int(np.searchsorted(hashes, _BELOW)), LEAST)]


def _reach(hashes: np.ndarray) -> np.uint64:
    """Up to where a fingerprint has every hash of its text."""
    return np.uint64((1 << 64) - 1) if len(hashes) < LEAST else max(_BELOW - np.uint64(1), hashes[-1])


def sketch(text: str | None) -> np.ndarray:
    """The fingerprint of a text as sorted hashes. Fewer than five words count as one shingle; A-Z as a-z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return _kept(run_hashes(known_words().of(words), min(SHINGLE_WORDS, len(words)))) if words else np.empty(0, np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of all shingles that ``a`` or ``b`` was made from."""
    return _kept(np.concatenate([a, b])) if len(a) or len(b) else a


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 for two empty fingerprints.

    0 when ``a`` is so short that none of its hashes lies where ``b`` keeps its own.
    """
    if not len(a):
        return float(not len(b))
    a = a[a <= min(_reach(a), _reach(b))]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(len(a), 1)


def as_text(hashes: np.ndarray) -> str:
    """Sixteen hexadecimal digits for each hash."""
    return hashes.astype(">u8").tobytes().hex()


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie at or below ``key``, by binary search."""
    steps = len(cuts).bit_length()
    padded = F.lit([*cuts, *[None] * ((1 << steps) - len(cuts))]) if cuts else None
    if padded is None:
        return F.lit(0)
    return F.aggregate(
        F.lit([1 << s for s in range(steps - 1, -1, -1)]), F.lit(0),
        lambda at, step: F.when(F.get(padded, at + step - 1) <= key, at + step).otherwise(at))


def with_successor(docs: DataFrame) -> DataFrame:
    """(range, last, id, text) sorted so that each document is followed by the one of the next lower id.

    Ids are cut into ranges of about equal size. The highest document of each
    range is sent to the range above as well, where it follows the lowest, and
    the highest of all follows the lowest of all; these rows have ``last``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "doc_id", "text")
    n = 4 * parts
    cuts = rows.select(F.percentile_approx("id", F.lit([i / n for i in range(1, n)]), 20 * n)).first()[0] or []
    rows = rows.withColumn("range", _range_of(F.col("id"), sorted(set(cuts))))
    tops = sorted(rows.groupBy("range").agg(F.max("id").alias("id")).collect())  # one row for each range
    above = [(top["id"], tops[(i + 1) % len(tops)]["range"]) for i, top in enumerate(tops)]
    edges = docs.sparkSession.createDataFrame(above, "id bigint, above int")
    places = F.array(F.struct("range", F.lit(False).alias("last")))
    both = F.concat(places, F.when(F.col("above").isNotNull(), F.array(F.struct(
        F.col("above").alias("range"), F.lit(True).alias("last")))).otherwise(F.array().cast("array<struct<range:int,last:boolean>>")))
    return (rows.join(F.broadcast(edges), "id", "left").select("id", "doc_id", "text", F.explode(both).alias("place"))
            .select("place.*", "id", "doc_id", "text").repartition(parts, "range")
            .sortWithinPartitions("range", "last", F.desc("id"), "text"))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it in its range, and with itself edited."""
    before = None  # (range, doc_id, text, fingerprint) of a document that waits for its successor
    for batch in batches:
        out = []
        for place, last, doc_id, text in zip(*(batch[c].to_pylist() for c in ("range", "last", "doc_id", "text"))):
            text = text or ""
            found = sketch(text)
            if before and before[0] == place:
                _, earlier, old, own = before
                k = len(old) // 3
                edited = old[:len(old) - k] + text[:k]
                changed = sketch(edited)
                out.append((earlier, len(old), hashlib.sha256(edited.encode()).hexdigest(), as_text(own),
                            as_text(changed), contained(own, changed), contained(own, found)))
            before = None if last else (place, doc_id, text, found)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), RESULT)], schema=RESULT)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how much of the text the copy and a neighbour contain.

    The edited copy has the last third of its characters replaced by the
    beginning of the document with the next lower id (after the lowest: the
    highest). A null text counts as empty, a missing id as the lowest; rows
    with equal ids follow each other by text.
    """
    return with_successor(docs).mapInArrow(
        _compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
