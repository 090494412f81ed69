"""Personal data in texts: fixed patterns, and a character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Their
matches in a bounded sample of the texts, shown also in common disguises, train
a character-level tagger. It reads every stretch around digits, @ signs, dots
between letters and a bracketed "at", as each of the four kinds has one of them
even in disguise, in overlapping windows. The windows' scores are averaged where they overlap and one best tagging is
decoded for the whole stretch. What it finds beside the patterns' matches is
added to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import tagger
from ratinglab.llm.common import BATCH, map_batches, read_table

KINDS = ("email", "ip", "card", "phone")
#: Texts learned from at most, characters of each, and windows learned from at most.
SAMPLE, EXCERPT, WINDOWS = 1500, 4000, 1800
#: Characters of a window, and how far a stretch reaches beyond its first and last sign.
WIDTH, REACH = 48, 24
#: Characters tagged together, windows scored together, and characters of a stretch that is decoded by itself.
TOGETHER, SCORED, LONG = 50_000, 2048, 4000
#: Characters that a found span has at least.
SHORTEST = 7

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A digit, an @, a dot between letters, or "at" in brackets.
_SIGN = re.compile(r"[0-9@.(\[{<](?:(?<=[0-9@])|(?<=\w\.)(?=\w)|(?<=[(\[{<])\s*+[aA][tT]\s*+[)\]}>])")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then in the order of ``KINDS``."""
    found = _emails(text)
    if any(d in text for d in "0123456789"):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(
            len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m.group())
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within reach of a sign of personal data."""
    out: list[list[int]] = []
    for m in _SIGN.finditer(text):
        if out and m.start() - REACH <= out[-1][1]:
            out[-1][1] = m.end() + REACH
        else:
            out.append([m.start() - REACH, m.end() + REACH])
    return [(max(a, 0), min(b, len(text))) for a, b in out]


def _host(words: list[str], choice: int) -> str:
    return f"{words[choice % len(words)]}.{('org', 'com', 'de', 'net', 'co.uk', 'es', 'fr')[choice % 7]}"


def _disguised(kind: str, value: str, choice: int, words: list[str]) -> str:
    """A labelled value as people write it to get past a pattern; three of four addresses are made anew from words."""
    if kind == "email":
        if choice % 4:
            name = words[choice * 7 % len(words)] + f".{words[choice * 11 % len(words)]}" * (choice % 4 > 1)
            value = f"{name}@{_host(words, choice * 5)}"
        return value.replace("@", (" @ ", "(at)", " [at] ")[choice % 3])
    if kind == "phone":
        return re.sub("[+()]", "", value).replace(" ", ("-", ".", " ")[choice % 3])
    if kind == "card":
        return (". ", "_", ".")[choice % 3].join(re.findall(".{1,4}", _digits(value)))
    return value.replace(".", (" . ", ",", "[.]")[choice % 3])


def train(texts: list[str], spans: list[list[Span]]) -> tagger.Tagger:
    """A tagger from texts with their labelled spans.

    Each is learned as it stands and disguised, and an address also as the mere
    name of a host, which is no personal data.
    """
    chars, tags = [], []
    for n, (text, labelled) in enumerate(zip(texts, spans)):
        words = re.findall(r"[^\W\d_]{2,12}", text[:2000].lower()) or ["name"]
        for shown in ("as it stands", "disguised", "host"):
            codes = np.zeros(len(text), np.int8)
            for kind, start, end in labelled:
                codes[start:end] = KINDS.index(kind) + 1
            for k, (start, end) in enumerate(stretches(text)):
                part, marks = text[start:end], codes[start:end]
                inside = [s for s in labelled if start <= s[1] and s[2] <= end]
                if shown != "as it stands":
                    if not inside or shown == "host" and inside[0][0] != "email":
                        continue
                    kind, a, b = inside[0]
                    if shown == "host":
                        new, code = ("", "www.", "https://www.")[(n + k) % 3] + _host(words, n + k), 0
                    else:
                        new, code = _disguised(kind, text[a:b], n + k, words), KINDS.index(kind) + 1
                    part = text[start:a] + new + text[b:end]
                    marks = np.concatenate([codes[start:a], np.full(len(new), code), codes[b:end]])
                for at in range(0, max(len(part) - WIDTH // 2, 1), WIDTH // 2):
                    piece = part[at:at + WIDTH]
                    chars.append(np.pad(tagger.encode(piece), (0, WIDTH - len(piece))))
                    tags.append(np.pad(marks[at:at + WIDTH], (0, WIDTH - len(piece))))
    if len(chars) > WINDOWS:
        chosen = np.random.default_rng(3).permutation(len(chars))[:WINDOWS]
        chars, tags = [chars[i] for i in chosen], [tags[i] for i in chosen]
    return tagger.train(np.array(chars, np.int64).reshape(-1, WIDTH), np.array(tags, np.int64).reshape(-1, WIDTH),
                        len(KINDS) + 1)


def _scores(model: tagger.Tagger, chars: np.ndarray) -> np.ndarray:
    """Tag scores of rows of characters, averaged over windows that overlap by half."""
    n, length = chars.shape
    step = WIDTH // 2
    windows = np.lib.stride_tricks.sliding_window_view(chars, WIDTH, axis=1)[:, ::step]
    used = windows[:, :, 0] > 0
    found = np.zeros((*windows.shape, len(KINDS) + 1), np.float32)
    for row, column in zip(*(np.array_split(i, max(-(-len(i) // SCORED), 1)) for i in np.nonzero(used))):
        found[row, column] = model.emissions(windows[row, column])
    scores, seen = np.zeros((n, length, len(KINDS) + 1), np.float32), np.zeros((length, 1), np.float32)
    for first in (0, 1):
        part = found[:, first::2]
        end = first * step + part.shape[1] * WIDTH
        scores[:, first * step:end] += part.reshape(n, -1, len(KINDS) + 1)
        seen[first * step:end] += 1
    return scores / seen


def _tagged(model: tagger.Tagger, parts: list[str]) -> list[np.ndarray]:
    """Tags of each stretch: window scores averaged, then decoded over the whole stretch."""
    out: list[np.ndarray] = [np.empty(0)] * len(parts)
    order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
    while order:
        group, longest = [], 0
        while order and (not group or (len(group) + 1) * len(parts[order[0]]) <= TOGETHER):
            group.append(order.pop(0))
            longest = max(len(parts[group[-1]]), 1)
        step = WIDTH // 2
        length = -(-max(longest - WIDTH, 0) // step) * step + WIDTH
        chars = np.zeros((len(group), length), np.int64)
        for row, i in enumerate(group):
            chars[row, :len(parts[i])] = tagger.encode(parts[i])
        scores = _scores(model, chars)
        tags = tagger.decode(scores, model.steps) if length < LONG else [tagger.decode_long(s, model.steps) for s in scores]
        for row, i in enumerate(group):
            out[i] = tags[row][:len(parts[i])]
    return out


def _whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """The place of an address, grown to the ends of its first and last word."""
    while start and text[start - 1] in _LOCAL_CHARS:
        start -= 1
    while end < len(text) and text[end] in _LOCAL_CHARS:
        end += 1
    return start, end - (text[end - 1] == ".")


def tagged_spans(model: tagger.Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the tagger finds in each text, without what touches a known span."""
    places = [(n, start, text[start:end]) for n, text in enumerate(texts) for start, end in stretches(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for (n, start, part), tags in zip(places, _tagged(model, [p for _, _, p in places])):
        edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
        for a, b in zip(edges, edges[1:]):
            if a == b or not tags[a]:
                continue
            value = part[a:b]
            kind = KINDS[tags[a] - 1]
            a, b = start + a + len(value) - len(value.lstrip()), start + b - len(value) + len(value.rstrip())
            if b - a < SHORTEST:
                continue
            if kind == "email":
                a, b = _whole_words(texts[n], a, b)
            if all(e <= a or s >= b for _, s, e in [*known[n], *out[n][-1:]]):
                out[n].append((kind, a, b))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def fit(docs: DataFrame) -> tagger.Tagger:
    """Train on the pattern matches in at most ``SAMPLE`` texts with digits or @ signs, chosen by a hash.

    Of a longer text, ``EXCERPT`` characters from a place that the hash gives are
    read. Only texts whose hash is low enough are sent at all, about twice the
    sample, so that what reaches the driver does not grow with the table.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("h"))
    spare = F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1
    part = F.substring("text", F.pmod("h", spare).cast("int") + 1, F.lit(EXCERPT))
    shown = hashed.select(part.alias("text"), "h").where(F.col("text").rlike("@|[0-9]{2}"))
    different = shown.agg(F.approx_count_distinct("h")).first()[0]
    highest = int(min(2 * SAMPLE / max(different, 1), 1) * ((1 << 64) - 1)) - (1 << 63)
    rows = (shown.where(F.col("h") <= highest).groupBy("h").agg(F.min("text").alias("text"))
            .orderBy("h").limit(SAMPLE).select("text").toPandas())
    texts = rows["text"].tolist()
    return train(texts, [pattern_spans(t) for t in texts])


def scan(docs: DataFrame, model: tagger.Tagger) -> DataFrame:
    """Per row of (doc_id, text): ``base`` and ``spans`` as kind:start:end lists, and counts of ``base`` by kind.

    Places are code points, the end exclusive. A null text has no spans.
    """
    def rows(batch: dict[str, list]) -> dict[str, list]:
        texts = [t or "" for t in batch["text"]]
        base = [pattern_spans(t) for t in texts]
        more = tagged_spans(model, texts, base)
        both = [sorted(b + m, key=lambda s: (s[1], KINDS.index(s[0]))) for b, m in zip(base, more)]
        counts = {f"n_{k}": [sum(s[0] == k for s in b) for b in base] for k in KINDS}
        return {"doc_id": batch["doc_id"], **counts, "base": list(map(_listed, base)), "spans": list(map(_listed, both))}

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
                       "n_phone bigint, base string, spans string", rows)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars`` brought up to date.

    Every row stays, in place: null and empty texts as they are, and rows with
    equal ids or texts each masked alike.
    """
    model = fit(docs)
    place = docs.columns.index("text")

    def masks(texts: list[str | None]) -> list[str | None]:
        given = [t or "" for t in texts]
        base = [pattern_spans(t) for t in given]
        found = [sorted(b + m, key=lambda s: s[1]) for b, m in zip(base, tagged_spans(model, given, base))]
        return [t and masked(t, s) for t, s in zip(texts, found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                yield part.set_column(place, part.schema.field(place), pa.array(
                    masks(part.column(place).to_pylist()), part.schema.field(place).type))

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    return scan(docs, fit(docs)).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
