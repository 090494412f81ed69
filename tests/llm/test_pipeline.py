"""The corpus pipeline from end to end, on small invented documents with odd rows among them."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ratinglab.llm import packing

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize("empty", [False, True])
def test_documents_become_sequences(spark, tmp_path, empty):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdefiklnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    insults = ["gromwusel", "zwackelprutz"]  # stand for insults

    def text(toxic):
        return " ".join(rng.choice(insults) if toxic and i % 9 == 0 else rng.choice(words) for i in range(70))

    texts = [text(i % 4 == 0) for i in range(400)]
    texts[41] = texts[1]  # a whole copy
    texts[42] = f"{text(False)} {texts[2]}"  # a passage of another document
    texts[43] = f"{texts[43]} jo7@mail.example.com"  # a made-up address
    rows = [(i, t, "xx", "web", len(t)) for i, t in enumerate(texts)] + [(500, None, None, None, None), (501, "", None, None, 0)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)] + [(500, None, None)]
    spark.createDataFrame([] if empty else rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([] if empty else labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    if empty:
        assert pieces == []
        return
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    shown: dict[int, list[int]] = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        shown.setdefault(piece.doc_id, []).extend(memoryview(piece.ids).cast("I").tolist())
    # Toxic documents and the copy go; of the two texts without words one stays.
    assert set(shown) == {i for i in range(400) if i % 4 and i != 41} | {500}
    ids = {i: tokenizer.encode(texts[i], add_special_tokens=False).ids + [packing.END] for i in (1, 2, 42, 43)}
    assert shown[1] == ids[1] and shown[2] == ids[2]
    own = " ".join(texts[42].split()[:70])
    assert shown[42] == tokenizer.encode(own, add_special_tokens=False).ids + [packing.END]
    masked = texts[43].replace("jo7@mail.example.com", "[email]")
    assert shown[43] == tokenizer.encode(masked, add_special_tokens=False).ids + [packing.END]
