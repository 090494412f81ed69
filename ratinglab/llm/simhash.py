"""Near duplicates by 64-bit similarity fingerprints at most three bits apart.

Two fingerprints three bits apart share a value one bit from the one and two
bits from the other. Every fingerprint therefore emits the variants within half
the radius, and a shuffle on the variants brings neighbours together. Around
one variant lie at most 65 fingerprints at one bit and 992 of the emitted ones
at two, so no group grows with the data, and linking each to the group's lowest
close member keeps every component without writing out all pairs.

Most fingerprints have no neighbour at all. Two cheaper rounds set those aside
first: they blank a part of the fingerprint, which takes up the odd bit of the
radius, and look for equal one-bit variants of the rest.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.llm.common import map_batches, read_table, stored
from ratinglab.llm.components import connected_components

#: Fingerprints link at this many differing bits or fewer; the variants below are made for it.
RADIUS = 3
SHINGLE_WORDS = 3
#: Widths of the parts blanked to find fingerprints that may have a neighbour.
BLANKED = (32, 16)
#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 16


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The similarity fingerprint of a text in UTF-8, as a signed 64-bit number.

    Words end at ASCII white space and A-Z counts as a-z. A bit is set when
    more than half of the shingle hashes have it; repeated shingles count each
    time, fewer words than a shingle form one, and no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    last = ends[shingle - 1:] or [at]
    starts = [0, *(e + 1 for e in ends[:len(last) - 1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts, last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_neighbours(prints: DataFrame, blanked: int) -> DataFrame:
    """Those of the distinct ``prints`` (fp) that may have another within the radius.

    Of three differing bits at least one lies in some part of 16 bits, and two
    in some part of 32. Without that part at most two (one) differ, so one-bit
    variants of the rest meet. Others may stay by chance.
    """
    masks = []
    for low in range(0, 64, blanked):
        part = ((1 << blanked) - 1) << low
        rest = [1 << i for i in range(64) if not part >> i & 1]
        masks += [(~part & (1 << 64) - 1, (low // blanked + 1 << low) ^ flip) for flip in (0, *rest)]
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))).bitwiseXOR(F.lit(_signed(x))) for m, x in masks])
    group = Window.partitionBy("key")
    return (prints.select("fp", F.explode(keys).alias("key"))
            .withColumn("low", F.min("fp").over(group)).withColumn("high", F.max("fp").over(group))
            .where("low < high").select("fp").distinct())


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (fp) within the radius, each within it.

    Of three differing bits two lie in the same half, so only two-bit variants
    with both flips in one half are needed.
    """
    near = [0, *(1 << i for i in range(64))]
    far = [1 << i | 1 << j for half in (0, 32) for i in range(half, half + 32) for j in range(half, i)]
    variant = F.col("fp").bitwiseXOR(F.col("flip"))
    flips = [F.explode(F.array(*[F.lit(_signed(x)) for x in xs])).alias("flip") for xs in (near, far)]
    keys = (prints.select("fp", flips[0]).select("fp", variant.alias("key"), F.lit(True).alias("near"))
            .unionByName(prints.select("fp", flips[1]).select("fp", variant.alias("key"), F.lit(False).alias("near"))))
    anchor = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("key"))
    return (keys.withColumn("anchor", anchor).where("anchor <> fp")
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("anchor"))) <= RADIUS)
            .select(F.col("fp").alias("a"), F.col("anchor").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``digest`` of the text, ``fp``, ``component_id`` and ``component`` (all bigint).

    ``component_id`` is the smallest id that links of at most three bits reach,
    the document's own included; ``component`` is one fingerprint of the
    component. A null text counts as empty; empty texts have fingerprint zero
    and link like any other. Rows without an id get the smallest id of their
    component, or null. An empty table gives an empty result.
    """
    prints = stored(map_batches(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                    F.col(text_col).cast("binary").alias("text")), "id bigint, digest bigint, fp bigint",
        lambda rows: {"id": rows["id"], "digest": rows["digest"], "fp": [fingerprint(t) for t in rows["text"]]}),
        "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    candidates = firsts.select("fp")
    for blanked in BLANKED:
        candidates = stored(with_neighbours(candidates, blanked), "candidates")
    roots = connected_components(close_links(candidates)).select(F.col("node").alias("fp"), "root")
    rooted = firsts.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("component"))
    named = rooted.join(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return (prints.join(named.select("fp", "component", "component_id"), "fp")
            .select(F.col("id").alias(id_col), "digest", "fp", "component_id", "component"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Where that id is on several rows of the group, one of them stays. Rows of
    other groups with the same id, or without one, are told apart by their text.
    """
    kept = (near_duplicates(docs).where("doc_id <=> component_id")
            .groupBy("component").agg(F.min(F.struct("doc_id", "digest")).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.digest").alias("kept_digest")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))
    return (rows.join(kept, rows.id.eqNullSafe(kept.kept_id) & (rows.digest == kept.kept_digest))
            .dropDuplicates(["id", "digest"]).select("row.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
