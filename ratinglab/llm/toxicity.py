"""Toxicity of texts by a string-kernel support vector machine over short stretches of words.

Two stretches of one to three words are alike when they share subsequences of
four characters, counted less the more characters lie between them. Insults
with inserted, missing or swapped characters, and new forms of a known stem,
therefore stay close to the forms seen in training, and an insult may be made
of words that are harmless alone.

Labels are given for whole texts. Every stretch of a text with label 0 is an
example of harmless language; of a text with label 1, only its most telling
stretches are examples of the other kind. Which ones these are is first read
from word and word-pair counts, and then from the machine itself, which learns
again from its own choice and from the harmless stretches it got wrong.

Nyström landmarks turn the kernel into a short vector for learning. As the
decision is linear in the subsequences as well, it folds into one weight for
each, and running sums give the value of every stretch of a text at once. A
logistic curve, fitted on texts that the machine did not see, turns the values
of a text's most telling stretches into a score between 0 and 1.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.common import read_table

#: Labelled texts learned from at most, chosen by a hash of their id.
SAMPLE = 6_000
#: Words in a stretch at most, landmarks, and buckets of the hashed subsequences.
WORDS, LANDMARKS, BUCKET_BITS = 3, 320, 16
BUCKETS = 1 << BUCKET_BITS
#: How far a subsequence of four characters reaches, and the weight of each character it leaves out.
REACH, DECAY = 5, 0.6
LASTS = range(3, REACH + 1)
#: Times the machine learns; stretches taken from a toxic text and, besides the worst one, from a harmless text.
ROUNDS, TELLING, HARMLESS = 3, 2, 2
#: Texts of the usual share of label 1 added to the counts of a word, so that rare words tell little.
PRIOR = 3
#: Cost of all margins of a class together.
MARGIN_COST = 3000
#: Characters of a text hashed together.
BLOCK = 1 << 14

_DROP = str.maketrans("", "", string.punctuation + string.digits)
_SPELLED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
_LONG = re.compile(r"\S{20}(?=\S)")
_MIX = np.uint32(0x85EBCA6B)


def plain_words(text: str | None) -> str:
    """Lower-case words without punctuation and digits, with a space around each.

    Letters spelled out one by one become a word; a word of over 20 characters is cut into several.
    """
    plain = _SPELLED.sub(lambda m: m.group().replace(" ", ""), (text or "").lower().translate(_DROP))
    return f" {' '.join(_LONG.sub(lambda m: m.group() + ' ', plain).split())} "


def _codes(words: str) -> np.ndarray:
    return np.frombuffer(words.encode("utf-32-le"), "<u4")


def _subsequences(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of the subsequences that start at each character, by how far away their last character is."""
    def mixed(left: np.ndarray) -> np.ndarray:
        return (left ^ left >> np.uint32(15)) * _MIX

    def joined(left: np.ndarray, place: int) -> np.ndarray:
        return left[:max(len(codes) - place, 0)] ^ spread[place:]

    spread = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
    one = mixed(spread)
    for second in range(1, REACH - 1):
        two = mixed(joined(one, second))
        for third in range(second + 1, REACH):
            three = mixed(joined(two, third))
            for last in range(third + 1, REACH + 1):
                yield last, joined(three, last) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BUCKET_BITS)


#: Squared weights of the subsequences that start at a character, by how far away their last character is.
_SQUARES = {last: (last - 1) * (last - 2) / 2 * DECAY ** (2 * (last - 3)) for last in LASTS}


def _vector(words: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a stretch; the weights have length one."""
    found = [(keys, np.full(len(keys), DECAY ** (last - 3))) for last, keys in _subsequences(_codes(words))]
    keys, weights = (np.concatenate(part) for part in zip(*found))
    return keys, weights / max(np.sqrt((weights ** 2).sum()), 1e-6)


class Model(NamedTuple):
    weights: np.ndarray  # of each hashed subsequence
    offset: float
    curve: np.ndarray  # of the text's features

    @property
    def tells_apart(self) -> bool:
        """Whether there were texts of both labels to learn from; otherwise the scores say nothing of a text."""
        return bool(self.weights.any())

    def stretches(self, words: str) -> np.ndarray:
        """Decision value of the stretch of 1, 2, ... words (rows) that starts at each word (columns) of ``plain_words``.

        Positive for stretches that mark toxic texts; stretches that would pass the end have none (-inf).
        """
        codes = _codes(words)
        sums = np.zeros((len(LASTS), len(codes) + 1))
        for start in range(0, len(codes), BLOCK):
            for last, keys in _subsequences(codes[start:start + BLOCK + REACH]):
                keys = keys[:BLOCK]
                sums[last - 3, start + 1:start + 1 + len(keys)] += self.weights.take(keys, mode="wrap") * DECAY ** (last - 3)
        np.cumsum(sums, axis=1, out=sums)
        spaces = np.flatnonzero(codes == 32)
        if len(codes) == 2:  # no word
            return np.empty((WORDS, 0))
        out = np.full((WORDS, len(spaces) - 1), -np.inf)
        for n in range(1, min(WORDS, len(spaces) - 1) + 1):
            first, after = spaces[:-n], spaces[n:] + 1
            total, square = np.zeros(len(first)), np.full(len(first), 1e-6)
            for last in LASTS:
                end = np.maximum(after - last, first)
                total += sums[last - 3, end] - sums[last - 3, first]
                square += (end - first) * _SQUARES[last]
            out[n - 1, :len(first)] = total / np.sqrt(square) + self.offset
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.curve, -30, 30))))

    def features(self, text: str | None) -> np.ndarray:
        """What tells a toxic text: its three most telling places, and how many places are positive."""
        best = self.stretches(plain_words(text)).max(axis=0)
        around = np.concatenate([[-np.inf], best, [-np.inf]])
        peaks = np.sort(best[(best > around[:-2]) & (best >= around[2:])])[::-1]
        top = np.full(3, -2.0)
        top[:len(peaks)] = peaks[:3]
        positive = float((peaks > 0).sum())
        return np.array([1.0, *np.clip(top, -2, 2), np.log1p(positive), np.log1p(60 * positive / (60 + len(best)))])


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        active = y * (x @ w) < 1
        if not active.any():
            break
        a, c = x[active], cost[active]
        new = np.linalg.solve(np.eye(len(w)) + (a * c[:, None]).T @ a, a.T @ (c * y[active]))
        if np.abs(new - w).max() < 1e-4:
            return new
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curved = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curved, x.T @ (y - p) - 0.1 * w)
    return w


def _by_counts(toxic: list[str], harmless: list[str]) -> list[list[str]]:
    """The words and word pairs of each toxic text that most set it apart from harmless texts."""
    def parts(words: str) -> set[str]:
        found = words.split()
        return {*found, *map(" ".join, zip(found, found[1:]))}

    seen = Counter(part for words in toxic for part in parts(words))
    elsewhere = Counter(part for words in harmless for part in parts(words) if part in seen)
    share = len(toxic) / (len(toxic) + len(harmless))

    def telling(part: str) -> tuple[float, str]:
        n = seen[part]
        return -(n + PRIOR * share) / (n + elsewhere[part] + PRIOR) * np.log1p(n), part

    return [[f" {part} " for part in sorted(parts(words), key=telling)[:TELLING]] for words in toxic]


def _most_telling(model: Model, words: str, n: int) -> list[str]:
    """The ``n`` stretches of a text with the highest values, at most one from each starting word."""
    values, found = model.stretches(words), words.split()
    best = values.max(axis=0)
    return [f" {' '.join(found[i:i + 1 + values[:, i].argmax()])} " for i in np.argsort(-best, kind="stable")[:n]]


def _machine(toxic: list[str], harmless: list[str]) -> tuple[np.ndarray, float]:
    """Weight of each subsequence, and the offset, that tell the two kinds of stretches apart."""
    marked, usual = Counter(toxic), Counter(harmless)
    ranked = sorted(marked, key=lambda w: (-marked[w], w))[:LANDMARKS * 2 // 3]
    landmarks = list(dict.fromkeys([*ranked, *sorted(usual, key=lambda w: (-usual[w], w))[:LANDMARKS - len(ranked)]]))
    by_bucket = np.zeros((BUCKETS, len(landmarks)), np.float32)
    for i, words in enumerate(landmarks):
        keys, weights = _vector(words)
        np.add.at(by_bucket[:, i], keys, weights)

    def kernel(batch: list[str]) -> np.ndarray:
        return np.array([weights.astype(np.float32) @ by_bucket[keys] for keys, weights in map(_vector, batch)], float)

    values, vectors = np.linalg.eigh(kernel(landmarks))
    good = values > 1e-4 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.hstack([kernel([*marked, *usual]) @ root, np.ones((len(marked) + len(usual), 1))])
    y = np.repeat([1.0, -1.0], [len(marked), len(usual)])
    cost = np.concatenate([np.log1p(list(c.values())) / np.log1p(list(c.values())).sum() for c in (marked, usual)])
    w = _support_vector_machine(x, y, cost * MARGIN_COST)
    return by_bucket @ (root @ w[:-1]).astype(np.float32), float(w[-1])


def train(texts: list[str | None], labels: list[int]) -> Model:
    """Learn from labelled texts. Without both labels, every text scores the share of label 1."""
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    model = Model(np.zeros(BUCKETS, np.float32), -1.0, np.array([np.log(share / (1 - share)), 0, 0, 0, 0, 0]))
    known = [(plain_words(text), label) for i, (text, label) in enumerate(zip(texts, labels)) if i % 3]
    toxic = [words for words, label in known if label and words.strip()]
    harmless = [words for words, label in known if not label and words.strip()]
    if not toxic or not harmless:
        return model
    rng = random.Random(0)
    examples = []
    for words in harmless:
        found = words.split()
        for _ in range(HARMLESS):
            start = rng.randrange(len(found))
            examples.append(f" {' '.join(found[start:start + rng.randint(1, WORDS)])} ")
    telling = _by_counts(toxic, harmless)
    for turn in range(ROUNDS):
        if turn:
            telling = [_most_telling(model, words, TELLING) for words in toxic]
            examples += [part for words in harmless for part in _most_telling(model, words, 1)]
        weights, offset = _machine([part for parts in telling for part in parts], examples)
        model = model._replace(weights=weights, offset=offset)
    rest = range(0, len(texts), 3)
    features = np.array([model.features(texts[i]) for i in rest])
    return model._replace(curve=_logistic(features, np.array([labels[i] for i in rest], float)))


def toxicity(text: Column, model: Model) -> Column:
    """Score of each text, 0 to 1, by ``model``. A null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Rows kept out of training, about one in five; a missing id is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most ``SAMPLE`` labelled documents that are not held out."""
    chosen = (labels.where("toxic IN (0, 1)").where(~is_held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE).select("doc_id", "toxic"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "toxic", "text"], ignore_index=True)
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more, learned from ``labels`` (doc_id, toxic).

    Labels that do not show both kinds of text give no ground to drop any: all documents stay.
    """
    model = fit(docs, labels)
    return docs.where(toxicity(F.col("text"), model) < 0.5) if model.tells_apart else docs


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels"))
    score = toxicity(F.col("text"), model)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
