"""A training order that mixes sources by weights which change over time.

Each source has a weight schedule over the training. Its integral is the
source's share of all words; a source may be repeated up to a limit, and what it
cannot give is shared among the others by weight. The words of a source form a
stream: its documents in hashed order, again and again. A word of that stream is
due when the source's demand so far, the integral of its schedule up to then,
has grown to its place. Inverting that demand gives each document its position,
and sorting by position gives the order of training.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.llm.common import read_table, stored

#: A weight schedule: (time, weight) knots from time 0 to 1, joined by straight lines.
Schedule = tuple[tuple[float, float], ...]

#: Schedules that sources take in turn. They weigh 5, 2 and 1 overall; the first fades while the others grow.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 6.0), (1.0, 4.0)),
    ((0.0, 1.5), (1.0, 2.5)),
    ((0.0, 0.5), (1.0, 1.5)),
)
#: How often a source may be repeated.
REPEATS = 3
#: Documents of a source whose running sums are computed in one task, about.
CELL = 50_000
ADDED = ("size", "source_size", "target", "taken", "pass", "words", "position")


def count_words(text: Column) -> Column:
    """The number of words between white space, 0 for null."""
    words = F.size(F.split(text, r"[\x20\x09-\x0D]+"))
    edges = (F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0))
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), words - edges).otherwise(0).cast("long")


def _areas(schedule: Schedule) -> list[float]:
    return [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:])]


def _by_schedule(number: Column, schedules: tuple[Schedule, ...], value) -> Column:
    """``value(schedule)`` of the schedule that a source's ``number`` gives it."""
    out = value(schedules[0])
    for i, schedule in enumerate(schedules[1:], start=1):
        out = F.when(number % len(schedules) == i, value(schedule)).otherwise(out)
    return out


def due(share: Column, schedule: Schedule) -> Column:
    """The time at which ``share`` (0 to 1) of the schedule's integral is reached."""
    areas = _areas(schedule)
    need, out, before = share * sum(areas), F.lit(1.0), 0.0
    parts = []
    for (start, low), (end, high), area in zip(schedule, schedule[1:], areas):
        if area > 0:
            rest = F.greatest(need - before, F.lit(0.0))
            slope = (high - low) / (end - start)
            root = F.sqrt(F.greatest(rest * (2 * slope) + low * low, F.lit(0.0)))
            step = F.when(rest > 0, 2 * rest / (root + low)).otherwise(0.0)
            before += area
            parts.append((before, F.least(step + start, F.lit(end))))
    for upto, time in reversed(parts):
        out = F.when(need < upto, time).otherwise(out)
    return out


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``number``, from 0 in code point order, null last. No task sorts them all."""
    order = F.asc_nulls_last("source")
    rows = stored(sources.orderBy(order).withColumn("at", F.monotonically_increasing_id()), "sources")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    # One row for each partition of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (rows.withColumn("part", part).join(starts, "part")
            .withColumn("number", F.col("start") + place).drop("at", "part", "start"))


def targets(sources: DataFrame, schedules: tuple[Schedule, ...] = SCHEDULES, repeats: float = REPEATS) -> DataFrame:
    """(source, source_size, n) with the words to take of each source: ``target``, and the source's ``number``.

    All sources together give as many words as they have. No target is above
    ``repeats`` times the source's size; the rest is shared by weight.
    """
    weight = _by_schedule(F.col("number"), schedules, lambda s: F.lit(float(sum(_areas(s)))))
    rows = stored(_numbered(sources).withColumn("weight", weight), "weights")
    limit = F.col("source_size") * float(repeats)
    level, full = 0.0, -1
    while True:
        # Words per unit of weight, with the sources that this level fills up taken out. It only grows.
        is_full = F.col("weight") * level >= limit
        sums = rows.agg(F.sum("source_size").alias("total"), F.sum(F.when(is_full, limit)).alias("given"),
                        F.sum(F.when(~is_full, F.col("weight"))).alias("open"), F.count_if(is_full).alias("full")).first()
        if not sums["open"] or sums["full"] == full:
            break
        level, full = (sums["total"] - (sums["given"] or 0.0)) / sums["open"], sums["full"]
    return rows.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def mix_sources(docs: DataFrame, size: Column, key: list[str], schedules: tuple[Schedule, ...] = SCHEDULES,
                repeats: int = REPEATS, seed: int = 7) -> DataFrame:
    """Every use of every document of (source, ...) in training, in training order.

    ``size`` is a document's number of words; ``key`` names the columns that tell
    documents apart. Adds ``size``, ``source_size``, ``target`` (the source's
    words in the mix), ``taken`` (the document's words in the mix, repeats
    counted), ``pass`` (from 1), ``words`` (taken in this pass) and ``position``
    (when its first word is due, 0 to 1); columns of ``docs`` with these names
    are replaced. A source's taken words are its target, rounded down, so the
    last document of the last pass may be taken in part. A document that the mix
    leaves out, as any empty one, has one row at the end, without a position.

    A null source is a source of its own; a null size counts as 0. Rows with
    equal keys may change places among themselves.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED]
    rows = stored(docs.select(
        F.struct(*kept).alias("row"), F.col("source").alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in key]).alias("hash")), "sized")
    sources = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), schedules, repeats)
    # Running sums within a source go by cells of the hash, so that no task takes a whole source.
    sources = stored(sources.withColumnRenamed("source", "_source").withColumn("cells", F.ceil(F.col("n") / CELL)), "targets")
    place = (F.shiftrightunsigned("hash", 11).cast("double") * 2.0 ** -53)
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "cell", F.floor(place * F.col("cells")))
    before = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("number", "cell").agg(F.sum("size").alias("n")).select(
        "number", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("number", "cell").orderBy("hash", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (dealt.withColumn("upto", F.sum("size").over(inside)).join(starts, ["number", "cell"])
              .withColumn("at", F.col("start") + F.col("upto") - F.col("size")))

    goal, whole = F.floor("target"), F.col("source_size")
    passes = F.when(whole > 0, F.floor(goal / whole)).otherwise(0)
    last = F.least(F.greatest(goal - passes * whole - F.col("at"), F.lit(0)), F.col("size"))
    uses = F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), lambda p: F.struct(
        (p + 1).cast("int").alias("pass"), F.when(p < F.col("passes"), F.col("size")).otherwise(F.col("last")).alias("words"),
        F.try_divide(p * whole + F.col("at"), F.col("target")).alias("share")))
    used = placed.select("*", passes.cast("long").alias("passes"), last.cast("long").alias("last")).select(
        "row", "size", "source_size", "target", "number", "hash",
        (F.col("passes") * F.col("size") + F.col("last")).alias("taken"),
        F.explode(F.filter(uses, lambda u: (u["words"] > 0) | (u["pass"] == 1))).alias("use"))
    position = F.when(F.col("use.words") > 0, _by_schedule(F.col("number"), schedules, lambda s: due(F.col("use.share"), s)))
    return (used.select("row.*", "size", "source_size", "target", "taken", "use.pass", "use.words", position.alias("position"), "hash")
            .orderBy(F.asc_nulls_last("position"), "hash").drop("hash"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it, in the order of their first use."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("n"))
    mixed = mix_sources(documents, F.col("n"), ["doc_id"]).where(F.col("pass") == 1)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "position")
