"""Operators that give each document a result, against plain versions on small invented rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratinglab.llm import encoding, licenses, packing, pii, repeats, sharding, simhash, sketches, tagger, tokens, toxicity

SCHEMA = "doc_id bigint, text string, row string, kept_id string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [a + b for a in ("ta", "Mo", "é", "ri") for b in ("lo", "n", "ñu", "k.", "x,")]
    prose = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 60, 130, 400]))) for _ in range(24)]
    return [None, "", " \n\t", "one", *prose, prose[5], prose[5], prose[6] + " end", "start " + prose[7],
            prose[8] + "\n" + prose[9], "a" * 30_000, " ".join(words * 900), "x\x1cy <|endoftext|> z  \n w"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a null id, a repeated id, and extra columns named like internal ones."""
    rows = [(i, t, "r", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, "k"), (3, "another three", None, "k")], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_id_once(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    pieces = packing.pack(docs).toPandas()
    assert (pieces.ids.str.len() == 4 * pieces.length).all()
    joined = pieces.sort_values(["sequence_id", "offset"])
    for _, sequence in joined.groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        total = sequence.length.sum()
        assert total <= packing.SEQUENCE and total & (total - 1) == 0
    by_doc = pieces[pieces.doc_id.notna() & (pieces.doc_id != 3)].sort_values("start").groupby("doc_id").ids.agg(b"".join)
    for row in docs.where("doc_id <> 3").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(by_doc[row.doc_id], "<u4").tolist() == [*ids, packing.END]
    assert packing.pack(none).count() == 0


def test_hilbert_curve_visits_neighbours(monkeypatch):
    monkeypatch.setattr(packing, "BITS", 3)
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_chunked_encoding_equals_the_tokenizer(docs, none, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], encoding.TOKENIZER)
    tokenizer, encoder = Tokenizer.from_file(path), encoding.ChunkEncoder(path)
    monkeypatch.setattr(encoding, "MEAN", 12)
    rng = random.Random(2)
    parts = ["a", "Bé", " ", "  ", "\n", "\x1c", "'s", "1", "..", "<|endo", "ftext|>", "<|endoftext|>", "́", "\u0085", "中"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(200)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        n, listed, decoded = encoder.encode(text)
        assert n == len(ids) and listed == b"".join(b"%d," % i for i in ids)
        assert decoded.decode() == tokenizer.decode(ids, skip_special_tokens=False)
    for row in encoding.encode(docs).join(docs, "doc_id").where("doc_id <> 3").collect():
        assert row.decoded == (row.text or "") and row.n_tokens == len([i for i in row.ids.split(",") if i])
    assert encoding.encode(none).count() == 0


def test_fingerprints_follow_the_edited_text(docs, none):
    rows = {r.doc_id: r for r in sketches.fingerprint_documents(docs).collect() if r.doc_id != 3}
    given = docs.where("doc_id > 3").orderBy("doc_id").collect()
    for row, after in zip(given[1:], given):
        text, k = row.text, len(row.text) // 3
        edited = text[:len(text) - k] + after.text[:k]
        found = rows[row.doc_id]
        assert (found.n_chars, found.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found.fingerprint == sketches.as_text(sketches.sketch(text))
        assert 0 <= found.near_next <= 1 and 0 <= found.near_edited <= 1
    assert sketches.fingerprint_documents(none).count() == 0
    a, b = given[20].text, given[21].text
    assert sketches.contained(sketches.sketch(a), sketches.sketch(b + " " + a)) > 0.9


def test_short_texts_keep_their_likeness():
    rng = random.Random(2)
    for _ in range(300):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(8, 25))]
        edited = words[:len(words) * 2 // 3] + [f"v{i}" for i in range(len(words) // 3)]
        shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (words, edited)]
        shared = len(shingles[0] & shingles[1]) / len(shingles[0])
        assert sketches.contained(*(sketches.sketch(" ".join(w)) for w in (words, edited))) == shared


def test_fingerprints_of_parts_merge():
    rng = random.Random(3)
    for size in (3, 40, 90, 2000):
        a, b = ([f"w{rng.randrange(10 ** 6)}" for _ in range(n)] for n in (size, 700))
        # A word that stands alone parts the two texts' runs, which merging cannot know of.
        both = np.unique(np.concatenate([sketches.run_hashes(sketches.known_words().of([w.encode() for w in t]), min(5, len(t)))
                                         for t in (a, b)]))
        merged = sketches.merge(sketches.sketch(" ".join(a)), sketches.sketch(" ".join(b)))
        assert merged.tolist() == sketches._kept(both).tolist()


def test_letters_that_change_before_a_mark_are_encoded_as_a_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    changing = [c for c in map(chr, [*range(0xC0, 0x2000), *range(0xA000, 0xD7FF, 7), *range(0xF900, 0xFFF0)]) if c.isalnum()]
    texts = [f"a{c}. {c}, x" for c in changing]
    known = tokens.Encodings(path, lambda _, ids: ids, lambda parts: sum(parts, []), str.lower)
    for text in texts:
        ids = [i for word in tokens.words(text) for i in known[word]]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_accented_words_and_runs_of_marks_need_only_the_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = ["Équechoi", "größe###", "Straße...", "Àéîõüÿ", "façade,"]
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    known = tokens.Encodings(path, lambda _, ids: ids, lambda parts: sum(parts, []), packing._prepared, tokens.LATIN_END)
    for marks in ("###", "...", ","):
        assert known[marks]
    known.tokenizer = SimpleNamespace(normalizer=None)  # cannot encode
    assert [known[text] for text in texts] == want


def test_patterns_equal_plain_regular_expressions():
    def plain(text):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(p) <= 255 for p in m.group().split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in re.sub(r"\D", "", m.group())][::-1]
            total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
            out += [("card", *m.span())] if 12 <= len(digits) <= 19 and total % 10 == 0 else []
        out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                if 9 <= len(re.sub(r"\D", "", m.group())) <= 15]
        return sorted(out, key=lambda s: (s[1], pii.KINDS.index(s[0])))

    rng = random.Random(6)
    parts = ["1", "22", "@", "a", ".", "-", " ", "+", "(", ")", "_", "b.c", "4111 1111 1111 1111", "9.9.9.9"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(50))
        assert pii.pattern_spans(text) == plain(text)


def test_tagger_finds_disguised_values_and_masks_them(spark, none):
    rng = random.Random(8)  # all addresses and numbers are made up for the test

    plain = "the of and heron tidal maple onto under with river stone light every copper".split()

    def line():
        value = rng.choice([f"jo{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
                            f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"])
        some = [rng.choice(plain) for _ in range(12)]
        return " ".join([*some[:6], value, *some[6:], str(rng.randrange(40))])

    lines = [line() for _ in range(300)]
    model = pii.train(lines, [pii.pattern_spans(t) for t in lines])
    hidden = ["river stone 1-614-555-8001 under maple", "light every jo7 @ mail3.example.com copper"]
    assert [[s[0] for s in f] for f in pii.tagged_spans(model, hidden, [[], []])] == [["phone"], ["email"]]
    rows = [(1, None, "", None), (2, "", "", None), *((i + 3, t, "", None) for i, t in enumerate(lines))]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[1] is None and masked[2] == "" and not any("555" in (t or "") or "@" in (t or "") for t in masked.values())
    assert pii.mask_personal_data(none).count() == 0


def test_long_stretches_are_decoded_as_short_ones():
    rng = np.random.default_rng(1)
    for length in (1, 7, 8, 9, 50):
        scores, steps = rng.normal(0, 1, (length, 5)), rng.normal(0, 1, (5, 5))
        assert (tagger.decode_long(scores, steps, 8) == tagger.decode(scores[None], steps)[0]).all()


def test_disguised_addresses_without_digits_are_masked():
    rng = random.Random(9)  # all addresses are made up for the test
    plain = "the of and heron tidal maple onto under with river stone light every copper".split()

    def line():
        some = [rng.choice(plain) for _ in range(12)]
        return " ".join([*some[:6], f"jo{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", *some[6:]])

    lines = [line() for _ in range(300)]
    model = pii.train(lines, [pii.pattern_spans(t) for t in lines])
    hidden = [f"river stone maria.lopez{at}example.org under maple" for at in (" [at] ", "(at)", " @ ")]
    found = pii.tagged_spans(model, hidden, [[]] * 3)
    assert [pii.masked(t, f) for t, f in zip(hidden, found)] == ["river stone [email] under maple"] * 3
    assert pii.tagged_spans(model, ["river stone www.example.org under maple"], [[]]) == [[]]


def test_notices_need_the_exact_licence(spark, none):
    text = "Ein Text.\nThis software is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0."
    found = licenses.find_notices(text)
    assert [n.license for n in found] == ["GPL-3.0", "CC-BY-NC-4.0"]
    assert text[found[1].start:found[1].end] == "Licensed under CC BY-NC 4.0" and found[0].missing == ["work"]
    assert licenses.find_notices("licensed under the GNU General Public License, version 9") == []
    assert licenses.find_notices("a licence to drive") == licenses.find_notices(None) == []
    assert licenses.scan_licenses(none).count() == 0


def test_notices_over_several_lines_and_side_by_side():
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    for text, expected in [
            (gpl.format(""), ["GPL-3.0"]), (gpl.format("Lesser "), ["LGPL-3.0"]), (gpl.format("Affero "), ["AGPL-3.0"]),
            (bsd, ["BSD-2-Clause"]), (bsd + third, ["BSD-3-Clause"]), (isc, ["ISC"]), (f"{isc}\n\n{bsd}", ["ISC", "BSD-2-Clause"]),
            ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
            ("// SPDX-License-Identifier: EPL-2.0 OR MIT\nint x;", ["EPL-2.0", "MIT"]),
            ("Released under the GPL-3.0.", ["GPL-3.0"]), ("Offered under the terms of the MIT license", ["MIT"]),
            ("understand MIT students under the sun copyright MIT", []),
            ("Lizenz: under way mit License", [])]:
        assert [n.license for n in licenses.find_notices(text)] == expected


def test_whole_licence_texts_are_one_notice():
    for license_id, texts in licenses.NOTICES.items():
        for text in texts:
            shown = "Copyright 2020\n\n" + text.replace("___", "The Example Holders") + "\n\nint main;"
            found = licenses.find_notices(shown)
            assert [n.license for n in found] == [license_id], text
            assert found[0].missing == found[0].added == [] and found[0].bytes_saved > 0
            words = licenses._WORD.findall(shown[found[0].start:found[0].end])
            assert len(words) >= len([w for w in licenses._WORD.findall(text) if w != "___"])


def test_every_notice_of_a_long_line_is_found():
    assert len(licenses.find_notices("Released under the MIT License. Some other words stand here. " * 1000)) == 1000


def test_toxicity_learns_words_and_their_variants(spark, none):
    rng = random.Random(3)
    plain = ["".join(rng.choice("abdefiklnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    marked = ["gromwusel", "zwackelprutz"]  # stand for insults

    def text(toxic):
        words = [rng.choice(plain) for _ in range(60)]
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(marked)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9001, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    held = docs.where(toxicity.is_held_out(docs.doc_id)).join(labels, "doc_id").withColumn(
        "score", toxicity.toxicity(docs.text, model)).collect()
    assert len(held) > 80 and all((r.score >= 0.5) == (r.toxic == 1) for r in held if r.toxic is not None)
    scores = {kind: model.stretches(toxicity.plain_words(word)).max()
              for kind, word in [("same", "gromwusel"), ("inserted", "grommwusxel"), ("plain", plain[0])]}
    assert scores["same"] > 0 and scores["inserted"] > scores["plain"]
    assert toxicity.drop_toxic(docs, labels).where("doc_id IS NULL OR doc_id = 9001").count() == 2
    assert toxicity.drop_toxic(none, labels.limit(0)).count() == 0


def test_toxicity_finds_insults_made_of_harmless_words():
    rng = random.Random(5)
    plain = ["".join(rng.choice("abdefiklnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(300)]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(60)]
        for place in rng.sample(range(0, 60, 3), 3):
            # Stands for an insult of two words; texts of both kinds hold each of the words alone.
            words[place:place + 2] = ["hollow", "pumpkin"] if toxic else rng.choice([["hollow", "tree"], ["ripe", "pumpkin"]])
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(600)]
    model = toxicity.train([text(y) for y in labels], labels)
    assert all((model.score(text(y)) >= 0.5) == y for y in labels[:200])


def test_toxicity_values_equal_the_kernel_of_each_stretch():
    """Running sums against subsequences that are listed one by one."""
    weights = np.random.default_rng(2).normal(size=toxicity.BUCKETS).astype(np.float32)
    model = toxicity.Model(weights, 0.25, np.zeros(6))
    words = toxicity.plain_words("Ab c, d'efgh i j k " + "xyz" * 9 + " été 😀 end " * 3000)
    found = words.split()
    values = model.stretches(words)
    for i in [*range(12), *range(3270, 3285), len(found) - 2, len(found) - 1]:
        for n in range(1, toxicity.WORDS + 1):
            if i + n > len(found):
                assert values[n - 1, i] == -np.inf
                continue
            part = f" {' '.join(found[i:i + n])} "
            total, square = 0.0, 0.0
            for places in itertools.combinations(range(len(part)), 4):
                reach = places[-1] - places[0]
                if reach <= toxicity.REACH:
                    four = toxicity._codes("".join(part[p] for p in places))
                    key = next(keys[0] for last, keys in toxicity._subsequences(four) if last == 3)
                    total += weights[key] * toxicity.DECAY ** (reach - 3)
                    square += toxicity.DECAY ** (2 * (reach - 3))
            assert abs(values[n - 1, i] - 0.25 - total / max(square, 1e-6) ** 0.5) < 1e-4
    assert model.stretches(toxicity.plain_words(None)).shape == (toxicity.WORDS, 0)


@pytest.mark.parametrize("known", [[], [(1, None)], [(70, 1)], [(i, 1) for i in range(9)], [(i, 0) for i in range(9)]])
def test_labels_without_both_kinds_drop_nothing(spark, tmp_path, known):
    docs = spark.createDataFrame([(i, f"some plain words {i}") for i in range(9)], "doc_id bigint, text string")
    labels = spark.createDataFrame(known, "doc_id bigint, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert all(r.predicted == int(r.score >= 0.5) for r in toxicity.document_toxicity(spark, str(tmp_path)).collect())
    assert toxicity.drop_toxic(docs, labels).count() == 9


def test_near_duplicates_equal_all_pairs(spark, docs, none):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}) for p in prints for _ in range(3)]
    signed = spark.createDataFrame([(simhash._signed(p),) for p in set(prints)], "fp bigint")
    kept = {r.fp for width in simhash.BLANKED for r in simhash.with_neighbours(signed, width).collect()}
    links = [(r.a, r.b) for r in simhash.close_links(signed).collect()]
    flat = [simhash._signed(p) for p in set(prints)]
    group = {p: p for p in flat}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= simhash.RADIUS
        group[root(a)] = root(b)
    for i, a in enumerate(flat):
        for b in flat[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= simhash.RADIUS:
                assert root(a) == root(b) and a in kept and b in kept
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[0].component_id == found[1].component_id == found[2].component_id == 0 and found[1].fp == 0
    assert found[28].component_id == found[29].component_id == 9
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id IN (28, 29, 1, 2)").count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0


def test_texts_with_missing_or_repeated_ids_survive_once(spark):
    rng = random.Random(6)
    texts = [" ".join(str(rng.getrandbits(30)) for _ in range(40)) for _ in range(24)]
    rows = [(None if i < 12 else i % 3, t) for i, t in enumerate(texts)]
    copies = [(None, texts[0]), (7, texts[1]), (0, texts[12]), (9, texts[13])]
    left = simhash.drop_near_duplicates(spark.createDataFrame([*rows, *copies], "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in left) == sorted(texts)
    assert {r.text: r.doc_id for r in left} == {t: i for i, t in rows} | {texts[1]: 7}


def test_repeats_equal_all_windows(docs, none):
    size = repeats.WINDOW
    rows = sorted(docs.where("doc_id IS NOT NULL").collect(), key=lambda r: r.doc_id)
    first: dict[bytes, int] = {}
    want = {}
    for row in rows:
        words = (row.text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = b" ".join(words[i:i + size])
            if first.setdefault(window, row.doc_id) < row.doc_id:
                gone[i:i + size] = [True] * size
        want[row.doc_id, row.text] = [w.decode() for w, g in zip(words, gone) if not g]
    assert sum(len((t or "").encode().split()) - len(k) for (_, t), k in want.items()) > 500
    left = repeats.drop_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    kept = {(r.doc_id, r.row): r.text for r in left.where("doc_id IS NOT NULL").collect()}
    for row in rows:
        text = kept[row.doc_id, row.row]
        assert (text or "").encode().split() == [w.encode() for w in want[row.doc_id, row.text]]
    assert repeats.drop_repeats(none).count() == 0


def test_shards_are_full_and_every_row_is_dealt(docs, none):
    dealt = sharding.shuffle_into_shards(docs, 7).toPandas()
    assert len(dealt) == docs.count()
    sizes = dealt.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all()
    assert sharding.shuffle_into_shards(none, 7).count() == 0


def test_matrix_draws_have_the_right_spread(spark):
    from pyspark.sql import functions as F

    u = sharding._uniform(F.lit(1), F.col("id"))
    drawn = spark.range(4000).select(sharding.hypergeometric(F.lit(60), F.lit(20), F.lit(25), u).alias("x")).toPandas().x
    assert abs(drawn.mean() - 25 / 3) < 0.15
    assert abs(drawn.var() - 25 * (1 / 3) * (2 / 3) * 35 / 59) < 0.35
