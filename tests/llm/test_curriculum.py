"""The mix of sources against a plain version, on small invented rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.llm import curriculum
from ratinglab.llm.curriculum import count_words, due, mix_sources, targets


def plain_targets(sizes, weights, repeats=3):
    """Share all words by weight; cut sources at their limit and share the excess again, until none is above."""
    out, left, open_sources = {}, float(sum(sizes.values())), set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / total >= repeats * sizes[s]}
        if not above:
            return out | {s: left * weights[s] / total for s in open_sources}
        out |= {s: repeats * sizes[s] for s in above}
        left -= sum(repeats * sizes[s] for s in above)
        open_sources -= above
    return out


def test_words_are_counted_as_split(spark):
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "a b", "\x0ba  b\r\n", "x\x1cy   z", "a\n", "é b c"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", count_words(F.col("t")))
    want = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert [r[1] for r in sorted(got.collect())] == want


@pytest.mark.parametrize("sizes", [[10_000, 40, 300, 5, 0, 70], [1, 1, 1000], [7], [0, 0], [50] * 9])
def test_targets(spark, sizes):
    names = [None, *"ZaébÄ\U0001F600zyx"][:len(sizes)]
    order = sorted(names, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    given = dict(zip(names, sizes))
    rows = spark.createDataFrame([(s, n, 1) for s, n in given.items()], "source string, source_size bigint, n bigint")
    got = {r.source: r.target for r in targets(rows).collect()}
    want = plain_targets(given, weights)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_demand_is_inverted(spark):
    schedule = ((0.0, 0.0), (0.25, 2.0), (0.5, 0.0), (0.75, 0.0), (1.0, 1.0))
    shares = np.linspace(0, 1, 41)
    times = [r[0] for r in spark.createDataFrame([(float(s),) for s in shares], "s double").select(due(F.col("s"), schedule)).collect()]
    at = np.linspace(0, 1, 100_001)
    weight = np.interp(at, *zip(*schedule))
    demand = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2 * np.diff(at))])
    assert np.all(np.diff(times) >= 0) and np.allclose(np.interp(times, at, demand / demand[-1]), shares, atol=1e-4)


def test_mix_takes_the_targets_in_order(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "CELL", 10)
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "b", "b", "a", "a", "c", None]), rng.choice([0, 3, 20, 90]), "kept") for i in range(300)]
    rows += [(None, "a", 5, "kept"), (7, "a", 5, "kept"), (8, "d", None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, n bigint, taken string")
    uses = mix_sources(docs, F.col("n"), ["doc_id", "n"]).collect()
    positions = [u.position for u in uses if u.position is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    assert all((u.position is None) == (u.words == 0) for u in uses)
    assert sorted(repr((u.doc_id, u.source, u.size)) for u in uses if u["pass"] == 1) == sorted(
        repr((i, s, n or 0)) for i, s, n, _ in rows)
    for source in [*"abcd", None]:
        mine = [u for u in uses if u.source == source]
        first = [u for u in mine if u["pass"] == 1]
        assert sum(u.words for u in mine) == sum(u.taken for u in first) == int(first[0].target)
        assert sum(u.size for u in first) == first[0].source_size and all(u.taken <= 3 * u.size for u in first)
        assert sum(u.taken % u.size > 0 for u in first if u.size) <= 1
    # The first third of the training holds more of the fading source than the last third.
    early, late = (sum(u.words for u in uses if u.source == "a" and u.position is not None and low <= u.position < low + 1 / 3)
                   for low in (0, 2 / 3))
    assert early > late
    assert mix_sources(docs.limit(0), F.col("n"), ["doc_id"]).count() == 0
