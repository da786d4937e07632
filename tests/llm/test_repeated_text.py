"""Repeated text against a count of all strings; texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from vidpulse.llm import repeated_text
from vidpulse.llm.repeated_text import LENGTH


def counted(texts):
    """(bytes, removed, spans, digest of the rest) of each text, by counting every string there is."""
    whole = [(text or "").encode() for text in texts]
    seen = Counter(text[start : start + LENGTH] for text in whole for start in range(len(text) - LENGTH + 1))
    found = []
    for text in whole:
        covered = bytearray(len(text))
        for start in range(len(text) - LENGTH + 1):
            if seen[text[start : start + LENGTH]] > 1:
                covered[start : start + LENGTH] = b"\1" * LENGTH
        kept = bytes(byte for byte, gone in zip(text, covered, strict=True) if not gone)
        spans = sum(gone and not before for gone, before in zip(covered, b"\0" + covered, strict=False))
        found.append((len(text), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return found


def odd_texts():
    """Passages of nearly the least length between random text, copies, edits, periods and short texts."""
    rng = random.Random(5)
    noise = lambda size: "".join(rng.choices("abcdé ", k=size))
    passages = [noise(size) for size in (170, 185, 199, 200, 201, 230, 320, 900)]
    texts = [noise(rng.randrange(150)) + rng.choice(passages) + rng.choice(["", noise(90), rng.choice(passages)]) for _ in range(120)]
    long = noise(3000)
    for _ in range(12):
        place = rng.randrange(3000)
        texts.append(long[:place] + rng.choice(["", "X", "YZ"]) + long[place + 1 :])
    shared = noise(260)
    texts += [noise(150) + shared[cut : cut + 215] + noise(150) for cut in range(0, 45, 3)]
    return [*texts, None, "", "x" * 5000, "ab" * 99 + "a", "ab" * 100, "x" * LENGTH, long, long, noise(200)]


@pytest.mark.parametrize("group_rows, run_rows, piece", [(200_000, 50_000, 1 << 20), (200_000, 64, 300), (3, 50_000, 1 << 20)])
def test_matches_counting_all_strings(spark, work_dir, monkeypatch, group_rows, run_rows, piece):
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(repeated_text, "RUN_ROWS", run_rows)
    monkeypatch.setattr(repeated_text, "BUCKET_ROWS", 500)
    monkeypatch.setattr(repeated_text, "PIECE", piece)
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.repartition(5).write.parquet(f"{work_dir}/documents.parquet")
    found = repeated_text.document_repeats(spark, work_dir).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == counted(texts)


def test_other_columns_stay(spark):
    text = "made up " * 40
    docs = spark.createDataFrame([(text, 1, "a"), (text, 2, None), ("short", None, None)], "text string, kept int, `row.number` string")
    found = repeated_text.without_repeats(docs)
    assert found.columns == ["text", "kept", "row.number", "removed", "kept_"]
    assert sorted(bytes(row.kept_) for row in found.collect()) == [b"", b"", b"short"]


def test_empty_table(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
