"""Stretches of text that repeat themselves word for word, several times in a row.

Generated and scraped text often gets stuck: a sentence, or a single word, comes
again and again. Such a run has a period q: words q apart are the same. Every
run is found exactly, whatever its period, by the suffixes of the document's
words. Neighbours in sorted order share a prefix of some length; joining them by
falling length, as Kruskal's method joins the edges of a tree, brings together
ever larger classes of places where the same words start. Two places that become
neighbours in a class, and lie no further apart than the words they share, are
the start of a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.common import map_batches
from ratinglab.llm.words import run_hashes

#: Words of the shortest run.
SHORTEST = 12
FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _repeated(codes: np.ndarray, length: int) -> np.ndarray:
    """Places whose next ``length`` words start elsewhere too (by their hash, so hardly any others)."""
    hashes = run_hashes(codes.astype(np.uint64), length)
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    return np.sort(order[same[1:] | same[:-1]])


def _prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, the rank of the words from each place among all; the last ranks are all different."""
    n, ranks = len(codes), [np.unique(codes, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        width, last = 1 << (len(ranks) - 1), ranks[-1]
        follows = np.zeros(n, np.int64)
        follows[:n - width] = last[width:] + 1
        ranks.append(np.unique(last * (n + 1) + follows, return_inverse=True)[1])
    return ranks


def _shared_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` (never the same place) have in common."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for bit in range(len(ranks) - 1, -1, -1):
        i, j = a + length, b + length
        same = np.maximum(i, j) < n
        same[same] = ranks[bit][i[same]] == ranks[bit][j[same]]
        length += same.astype(np.int64) << bit
    return length


def find_runs(codes: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run has at least ``shortest`` words and two periods; ``period`` is its
    smallest, and no neighbouring word continues it. Equal words have equal codes.
    """
    least = max(1, (shortest + 1) // 2)
    places = _repeated(codes, least)
    if not len(places):
        return []
    ranks = _prefix_ranks(codes)
    places = places[np.argsort(ranks[-1][places])]
    shared = _shared_prefixes(ranks, places[:-1], places[1:])
    joins = np.argsort(-shared, kind="stable")
    joins = joins[shared[joins] >= least]
    before = np.concatenate(([-1], codes)).tolist()
    parent = list(range(len(places)))
    classes = [[p] for p in places.tolist()]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    runs = set()
    for join, length in zip(joins.tolist(), shared[joins].tolist()):
        small, large = sorted((root(join), root(join + 1)), key=lambda c: len(classes[c]))
        new, old = classes[small], classes[large]
        for k, place in enumerate(new):
            at = bisect_left(old, place)
            pairs = []
            if at and (k == 0 or new[k - 1] < old[at - 1]):
                pairs.append((old[at - 1], place))
            if at < len(old) and (k + 1 == len(new) or new[k + 1] > old[at]):
                pairs.append((place, old[at]))
            for i, j in pairs:
                # A run that the word before continues is found from an earlier place.
                if j - i <= length and before[i] != before[j] and j - i + length >= shortest:
                    runs.add((i, j - i + length, j - i))
        for place in new:
            insort(old, place)
        parent[small], classes[small] = large, []
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with every run cut back to its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``n_words``, all ``runs``, and the ``collapsed`` text.

    ``runs`` has (start, length, period) in words, from 0. ``collapsed`` has the
    words that stay, joined by one space, where every run keeps its first
    period. A null or blank text has no words and no runs. Each row is judged by
    itself, so repeated and missing ids give a row each, and further columns of
    ``docs`` are left out.
    """
    def rows(batch: dict[str, list]) -> dict[str, list]:
        out = {"doc_id": batch["doc_id"], "n_words": [], "runs": [], "collapsed": []}
        for text in batch["text"]:
            words, known = (text or b"").split(), {}
            codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
            runs = find_runs(codes)
            out["n_words"].append(len(words))
            out["runs"].append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            out["collapsed"].append(b" ".join(collapse(words, runs) if runs else words).decode("utf-8", "replace"))
        return out

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")),
                       FOUND, rows)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first one of the greatest length, and null without
    runs. ``exponent_milli`` is how often its period fits into it, in thousandths.
    """
    longest = F.aggregate(
        "runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
        lambda best, run: F.when(best.isNull() | (run.length > best.length), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return periodic_runs(docs).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), longest.alias("longest")).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256", "n_words")
