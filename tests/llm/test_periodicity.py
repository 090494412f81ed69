"""Periodic runs against every stretch of every period, on small invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from ratinglab.llm.periodicity import collapse, find_runs, periodic_runs, run_summary


def plain(words, shortest):
    """All runs, by following each period from left to right; the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(shortest, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_all_stretches():
    rng = random.Random(5)
    for _ in range(1500):
        words = []
        while len(words) < rng.choice([0, 5, 40, 120]):
            part = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 12))]
            words += part * rng.choice([1, 1, 2, 3, 6])
        for shortest in (2, 5, 12):
            assert find_runs(np.array(words, np.int64), shortest) == plain(words, shortest)


def test_long_stuck_text():
    words = np.concatenate([np.arange(1000) + 10_000, np.tile(np.arange(7000), 5)[:30_000], np.zeros(9000, int)])
    assert find_runs(words) == [(1000, 30_000, 7000), (31_000, 9000, 1)]


def test_odd_documents(spark):
    # Invented texts that get stuck, as generated ones do.
    texts = [None, "", " \n ", "a b " * 6, "x " + "so\tit goes " * 9 + "on", "é " * 40, "all words differ here", "a b " * 6]
    docs = spark.createDataFrame([*[(i, t, "r") for i, t in enumerate(texts)], (None, "b " * 12, "r"), (3, "c " * 11, "r")],
                                 "doc_id bigint, text string, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == 10
    by_id = {r.doc_id: r for r in found if r.doc_id != 3}
    assert [tuple(r) for r in by_id[4].runs] == [(1, 27, 3)] and by_id[4].collapsed == "x so it goes on"
    assert by_id[5].collapsed == "é" and by_id[None].collapsed == "b" and by_id[0].n_words == by_id[1].n_words == 0
    assert sorted(r.collapsed for r in found if r.doc_id == 3) == ["a b", " ".join("c" * 11)]
    assert collapse([b"a"] * 12, [(0, 12, 1)]) == [b"a"]
    summary = {r.doc_id: r for r in run_summary(docs).collect()}
    assert summary[4][1:6] == (1, 1, 27, 3, 9000) and summary[0][1:6] == (0, None, None, None, None)
    assert summary[4].runs_sha256 == hashlib.sha256(b"1,27,3\n").hexdigest()
    assert summary[0].runs_sha256 == summary[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
