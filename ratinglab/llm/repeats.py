"""Removal of passages that an earlier document already has.

Every 50-word window is judged by whether its exact words also start somewhere
in a document with a smaller id. Hashing all windows of a corpus would shuffle
far more than its text, so the search climbs by doubling: short runs that no
other document shares cannot be part of a shared window and are dropped; the
others alone are extended to twice their length, until the full window.

At the shortest length one run stands for its surroundings: the one with the
lowest hash among all runs of a window. Equal windows choose the same run, so
none is missed, and about one run in twenty is shuffled. Whole copies are found
by their full word sequence and take no part in the climb.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.common import map_batches, read_table, stored
from ratinglab.llm.words import known_words, run_hashes

WINDOW = 50
#: Run lengths of the climb; each is half the next, rounded down.
LENGTHS = (12, 25, WINDOW)
#: Stands for a missing id, which counts as the smallest.
NO_ID = -(1 << 63)

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _chosen_runs(hashes: np.ndarray) -> np.ndarray:
    """Places of the runs that are the lowest of some window (the first, if equal)."""
    span = WINDOW - LENGTHS[0] + 1
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _profiles(docs: DataFrame) -> DataFrame:
    """Per row of (id, digest, text): word count, digest of the joined words, chosen shortest runs."""
    def rows(batch: dict[str, list]) -> dict[str, list]:
        known = known_words()
        out = {"id": batch["id"], "digest": batch["digest"], "n_words": [], "words_sha256": [], "runs": []}
        for text in batch["text"]:
            words = (text or b"").split()
            out["n_words"].append(len(words))
            out["words_sha256"].append(hashlib.sha256(b" ".join(words)).hexdigest())
            runs = []
            if len(words) >= WINDOW:
                hashes = run_hashes(known.of(words), LENGTHS[0])
                places = _chosen_runs(hashes)
                runs = [{"h": h, "at": at} for h, at in zip(hashes[places].view(np.int64).tolist(), places.tolist())]
            out["runs"].append(runs)
        return out

    return map_batches(docs, "id bigint, digest bigint, n_words bigint, words_sha256 string, "
                             "runs array<struct<h:bigint,at:int>>", rows)


def _shared(runs: DataFrame, key: list[str]) -> DataFrame:
    """The runs whose ``key`` occurs in more than one document, with the smallest id that has it.

    The keys are written first: joined as a table of their own, the rows of a
    passage that very many documents share can be split over several tasks.
    """
    homes = runs.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return runs.join(stored(homes.drop("last"), "homes"), key).drop(*key)


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("id", "digest").agg(F.sort_array(F.collect_set("at")).alias("at"))


def _doubled(texts: DataFrame, length: int, shorter: int) -> DataFrame:
    """Runs of ``length`` words around the shared shorter ones at ``at``: (id, digest, at, h, g).

    Below the full window it is enough to extend each run to either side, as
    one of the two lies in any window that holds the run. The full windows are
    all those that hold a shared run, named by 128 bits of their exact words.
    """
    def rows(batch: dict[str, list]) -> dict[str, list]:
        known = known_words()
        out = {k: [] for k in ("id", "digest", "at", "h", "g")}
        for key, digest, text, at in zip(batch["id"], batch["digest"], batch["text"], batch["at"]):
            words, at = text.split(), np.asarray(at)
            reach = length - shorter
            steps = np.arange(-reach, 1) if length == WINDOW else np.array([-reach, 0])
            starts = np.unique(at[:, None] + steps)
            starts = starts[(starts >= 0) & (starts <= len(words) - length)]
            if length == WINDOW:
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                first = np.concatenate(([0], ends[:-1]))
                digests = [xxhash.xxh3_128_digest(joined[s:e]) for s, e in zip(
                    first[starts].tolist(), (ends[starts + length - 1] - 1).tolist())]
                pair = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                out["h"] += pair[:, 0].tolist()
                out["g"] += pair[:, 1].tolist()
            else:
                out["h"] += run_hashes(known.of(words), length)[starts].view(np.int64).tolist()
                out["g"] += [0] * len(starts)
            out["at"] += starts.tolist()
            out["id"] += [key] * len(starts)
            out["digest"] += [digest] * len(starts)
        return out

    return map_batches(texts, "id bigint, digest bigint, at int, h bigint, g bigint", rows)


def cut(text: bytes, starts: list[int]) -> tuple[bytes, int]:
    """``text`` without the words of the windows at ``starts``, and how many words that are.

    White space stays beside the words that stay.
    """
    spans = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(spans) + 1, np.int64)
    np.add.at(gone, np.asarray(starts), 1)
    np.add.at(gone, np.asarray(starts) + WINDOW, -1)
    gone = np.cumsum(gone[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
    kept, at = [], 0
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:spans[first][0]])
        at = spans[after][0] if after < len(spans) else len(text)
    return b"".join([*kept, text[at:]]), int(gone.sum())


def _cut_texts(texts: DataFrame) -> DataFrame:
    def rows(batch: dict[str, list]) -> dict[str, list]:
        done = [cut(t, at) for t, at in zip(batch["text"], batch["at"])]
        return {"id": batch["id"], "digest": batch["digest"], "n_removed": [n for _, n in done],
                "kept": [t.decode("utf-8", "replace") for t, _ in done],
                "kept_sha256": [hashlib.sha256(b" ".join(t.split())).hexdigest() for t, _ in done]}

    return map_batches(texts, "id bigint, digest bigint, n_removed bigint, kept string, kept_sha256 string", rows)


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as (row, id, digest), and only what the search reads of it: (id, digest, text)."""
    text = F.col("text").cast("binary")
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("digest")]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, *key), docs.select(*key, text.alias("text"))


def find_repeats(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is known of each (id, digest, text), and the texts that lose words.

    The first has (id, digest, n_words, words_sha256, copied), where ``copied``
    texts are whole copies of an earlier one; the second, of the others,
    (id, digest, n_removed, kept, kept_sha256). Equal rows share one row in both.
    """
    profiles = stored(_profiles(texts), "profiles")
    # Written first, as in _shared, so that the copies of one text can be split over several tasks.
    originals = stored(profiles.groupBy("words_sha256").agg(F.min("id").alias("original")), "originals")
    judged = stored(profiles.drop("runs").join(originals, "words_sha256").select(
        "id", "digest", "n_words", "words_sha256",
        ((F.col("id") > F.col("original")) & (F.col("n_words") >= WINDOW)).alias("copied")).distinct(), "judged")
    runs = profiles.select("id", "digest", F.explode("runs").alias("run")).select("id", "digest", "run.h", "run.at")
    places = _by_document(_shared(runs, ["h"])).join(
        judged.where("not copied").select("id", "digest"), ["id", "digest"])
    texts = stored(texts.join(places, ["id", "digest"]).dropDuplicates(["id", "digest"]), "sharing")
    for shorter, length in zip(LENGTHS, LENGTHS[1:]):
        longer = stored(_doubled(texts, length, shorter), "runs")
        shared = _shared(longer, ["h", "g"])
        if length == WINDOW:
            shared = shared.where("id > first")
        texts = texts.drop("at").join(_by_document(shared), ["id", "digest"])
    return judged, stored(_cut_texts(texts), "cut")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text`` and ``n_chars`` brought up to date.

    A window counts as repeated when a document with a smaller id has it, as
    the texts were given. A row without an id counts as the smallest id; rows
    with equal ids do not repeat each other. Null and short texts stay as they
    are, and a text may become empty.
    """
    rows, texts = _keyed(docs)
    judged, changed = find_repeats(texts)
    losses = changed.select("id", "digest", "kept").unionByName(
        judged.where("copied").select("id", "digest", F.lit("").alias("kept")))
    text = F.coalesce("kept", F.col("row.text"))
    out = rows.join(losses, ["id", "digest"], "left").select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("row.text").isNull(), F.col("row.n_chars")).otherwise(F.length("row.text"))
        out = out.select(F.col("row").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)).alias("row"))
    return out.select("row.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already has, and a digest of the rest."""
    rows, texts = _keyed(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    judged, changed = find_repeats(texts)
    found = judged.join(changed.drop("kept"), ["id", "digest"], "left").select(
        "id", "digest", "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(
            F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"))
    return rows.select("row.doc_id", "id", "digest").join(found, ["id", "digest"]).drop("id", "digest")
