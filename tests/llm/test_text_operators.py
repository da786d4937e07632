"""The text-preparation operators on small tables, against plain versions of what they compute."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidpulse.llm import (
    exact_dedup, language_id, main_text, mixing, near_dedup, nearest, tables, toxicity, warc, word_bpe,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Odd texts made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "x", "Don't we'll 2024!", "ΑΣ İstanbul é", "<|endoftext|> hi", "a b " * 3000, "x" * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(number, text) for number, text in enumerate(ODD_TEXTS)] * 2 + [(None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_copies_match_plain_grouping(spark, odd):
    docs = odd.unionByName(spark.createDataFrame([(50, "x "), (51, "x y"), (52, "xy")], odd.schema))
    found = exact_dedup.copy_groups(docs)
    rows = docs.collect()
    normal = ["".join(c for c in row.text or "" if c not in " \t\n\x0b\x0c\r") for row in rows]
    assert found.count() == len(rows)
    assert found.where("kept").count() == len(set(normal))
    sizes = {row.text_sha256: row.group_size for row in found.collect()}
    assert sizes == {hashlib.sha256(text.encode()).hexdigest(): normal.count(text) for text in normal}
    assert {row.keep_id for row in found.where("doc_id IN (3, 50)").collect()} == {50}
    assert exact_dedup.drop_copies(docs).count() == len(set(normal))


def test_chunks_join_up_to_the_text(spark):
    texts = spark.createDataFrame([("One. Two! " * 900,), ("x" * 20_000,), ("",)], "text string")
    chunks = texts.select("text", F.array_join(exact_dedup.content_chunks(F.col("text")), "").alias("joined"))
    assert chunks.where("text <> joined").isEmpty()


def components(rows, width):
    """Smallest linked doc_id of each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1)) if words else []
        sets.append({tuple(words[start : start + width]) for start in starts})
    parent = list(range(len(rows)))

    def root(place):
        while parent[place] != place:
            place = parent[place]
        return place

    for a, first in enumerate(sets):
        for b in range(a):
            if first and 100 * len(first & sets[b]) >= 80 * len(first | sets[b]):
                parent[root(a)] = root(b)
    lowest = {}
    for place, (doc_id, _) in enumerate(rows):
        lowest[root(place)] = min(lowest.get(root(place), doc_id), doc_id)
    return sorted((doc_id, len(sets[place]), lowest[root(place)]) for place, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_match_all_pairs(spark, width):
    rng = random.Random(1)

    def edited(length, edits):
        words = [str(number) for number in range(length)]
        for _ in range(edits):
            words[rng.randrange(length)] = str(rng.random())
        return " ".join(words)

    rows = [(number, edited(150, rng.randrange(14))) for number in range(150)]
    rows += [(1000 + number, edited(rng.choice([2, 4, 6, 9, 20]), rng.randrange(2))) for number in range(100)]
    rows += [(2000, None), (2001, ""), (2002, "one"), (2003, "ONE ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_copies(docs, width).collect()
    assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in found) == components(rows, width)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(n, rng.choice(["a", "b", "b", "b", "c", None]), rng.randrange(1, 400), n) for n in range(900)]
    sized = spark.createDataFrame([*rows, (900, "c", 0, 900)], "row_number long, source string, size long, doc_id long")
    mix = mixing.document_copies(sized)
    assert mix.count() == 901 and mix.where("copies > 3 OR copies < 0").isEmpty()
    totals = mix.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(row.taken / row.target - 1) < 0.03 for row in totals.collect())
    assert sorted(mix.collect(), key=str) == sorted(mixing.document_copies(sized).collect(), key=str)


def test_mix_of_few_documents_meets_targets(spark):
    sizes = {"a": [100] * 10, "b": [100] * 40, "c": [310, 250, 240, 130, 120, 90, 70, 40, 20, 10]}
    rows = [(place, name, size) for name, some in sizes.items() for place, size in enumerate(some)]
    sized = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "row_number long, doc_id long, source string, size long")
    mix = mixing.document_copies(sized, (1, 4, 1), 1800)
    totals = mix.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.max("target").alias("target"))
    assert {row.source: row.taken for row in totals.collect()} == {"a": 300, "b": 1200, "c": 300}
    assert mix.count() == len(rows)


def test_bpe_matches_the_library(odd):
    library = Tokenizer.from_file(VOCABULARY)
    texts = {row.doc_id: row.text or "" for row in odd.collect()}
    for row in word_bpe.encode_texts(odd, VOCABULARY).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert bytes(row.token_ids) == b"".join(number.to_bytes(4, "little") for number in ids)


def test_disguised_words_are_restored(spark):
    # Made-up sentences with a harsh word, spelled plainly for learning and disguised for scoring.
    plain = [(n, f"word{n % 7} you moron number {n}" if n % 3 == 0 else f"word{n % 7} fine day {n}", int(n % 3 == 0)) for n in range(90)]
    labelled = spark.createDataFrame(plain, "doc_id long, text string, toxic int")
    disguised = [(0, "you m0r0n"), (1, "m o r o n"), (2, "mooooron!!"), (3, "fine day"), (4, None), (5, "")]
    docs = spark.createDataFrame(disguised, "doc_id long, text string")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text").unionByName(docs), labelled)
    marks = {row.text: row.predicted for row in scored.collect()}
    assert [marks[text] for _, text in disguised] == [1, 1, 1, 0, 0, 0]


def test_toxic_words_count_once_for_each_different_text():
    # Made-up texts that share their commonest word, which also has the smallest CRC-32 of all their words.
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("bcdfgklmnprstv", k=6)) for _ in range(3000)}, key=lambda word: zlib.crc32(word.encode()))
    common, others = words[0], [word for word in words if word[:3] not in ("mor", "zzz")]
    text = lambda *more: " ".join({common, *rng.sample(others, 40), *more})
    copied = text("zzzchance")
    rows = [(text("moron"), 1) for _ in range(20)] + [(f"{copied} {n}", 1) for n in range(20)] + [(text(), 0) for _ in range(200)]
    rows += [(text("mortar"), 0) for _ in range(4)]
    model = toxicity.train_words(rows)
    assert model.score(text("moron")) >= 0.5
    assert max(map(model.score, [text("zzzchance"), text("mortar"), text()])) < 0.5


def test_languages_of_short_texts(spark):
    # Two made-up languages with syllables of their own.
    rng = random.Random(3)
    spell = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    sample = [(spell(parts), name) for name, parts in (("p", ["ka", "mo", "ti"]), ("q", ["sch", "ung", "eit"])) for _ in range(60)]
    network = language_id.train_network(sample, 80)
    texts = [(spell(["ka", "mo", "ti"]),), (spell(["sch", "ung", "eit"]),), (None,), ("12 !",)]
    found = language_id.identify_languages(spark.createDataFrame(texts, "text string"), network)
    assert [row.lang_pred for row in found.collect()] == ["p", "q", "und", "und"]


def test_archive_round_trip(spark):
    long = "é" * 5000
    rows = [(1, "u", long), (2, "u", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", "WARC/1.1\r\n\r\n" * 50)]
    path = tables.new_work_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=999)
    chunks = warc.read_archive(spark, path).collect()
    whole = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.chunk_no):
        whole[chunk.record_id] = whole.get(chunk.record_id, b"") + bytes(chunk.data)
    assert whole == {str(n) if n else "null": b"" if n == 2 else (html or "").encode() for n, _, html in rows}
    last = {chunk.record_id: chunk for chunk in chunks if chunk.is_last}
    assert (last["2"].record_type, last["2"].refers_to, last["2"].payload_bytes) == ("revisit", "1", 10_000)
    assert last["1"].payload_digest == last["2"].payload_digest == hashlib.sha256(long.encode()).hexdigest()


def test_main_text_of_pages(spark):
    html = (
        "<html><head><title>T</title><script>'</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<p>Second.</article><footer>End</footer></body></html>"
    )
    pages = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    found = main_text.extract_main_text(pages, main_text.train_labeller())
    assert [row.text for row in found.collect()] == ["A & B\nFirst bold text.\nSecond.", "", ""]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div><b>", ""])
def test_head_ends_without_its_end_tag(start):
    head = "<html><head><meta charset='utf-8'><title>T</title><style>p {}</style>\n"
    closed = main_text.page_blocks(f"{head}</head>{start}Text.")
    assert main_text.page_blocks(head + start + "Text.") == closed and [block.text for block in closed] == ["Text."]


def test_nearest_recall(spark):
    rng = random.Random(4)
    rows = [(n, [rng.gauss(0, 1) for _ in range(8)]) for n in range(600)]
    odd_rows = [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>").cache()
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()
    points = {row.vec_id: row.embedding for row in vectors.where("vec_id < 600").collect()}
    hits = 0
    for query in range(0, 600, 50):
        score = lambda n, query=query: sum(a * b for a, b in zip(points[query], points[n], strict=True))
        best = sorted((n for n in points if n != query), key=lambda n: (-score(n), n))[:10]
        hits += len({row.vec_id for row in found if row.query_id == query} & set(best))
    assert len(found) == 120 and hits >= 108


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert exact_dedup.drop_copies(docs).isEmpty()
    assert near_dedup.drop_near_copies(docs).isEmpty()
    assert mixing.mix_documents(docs).isEmpty()
    assert word_bpe.encode_texts(docs, VOCABULARY).isEmpty()
    assert toxicity.score_toxicity(docs, docs.withColumn("toxic", F.lit(1))).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(vectors, vectors).isEmpty()


def test_large_records_of_other_archives_are_read_in_chunks():
    # A made-up archive as another program might write it.
    payload = bytes(range(256)) * 10
    record = lambda kind, name, body: b"WARC/1.0\r\nWARC-Type:%s\r\nWARC-Record-ID: <urn:uuid:%s>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, name, len(body), body)
    rows = list(warc.record_chunks(io.BytesIO(record(b"warcinfo", b"a", b"") + record(b"response", b"b", payload)), 1000))
    assert [(row[0], row[1], len(row[2]), row[3], row[5], row[6]) for row in rows] == [
        ("urn:uuid:a", 1, 0, 0, True, "warcinfo"),
        ("urn:uuid:b", 1, 1000, 1000, False, "response"),
        ("urn:uuid:b", 2, 1000, 2000, False, "response"),
        ("urn:uuid:b", 3, 560, 2560, True, "response"),
    ]
    assert b"".join(row[2] for row in rows) == payload and rows[-1][4] == hashlib.sha256(payload).hexdigest()


def test_equal_vectors_rank_by_vec_id(spark):
    rng = np.random.default_rng(3)
    kinds = rng.normal(size=(7, 33))
    rows = [(number, kinds[number % 7].tolist()) for number in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 12, share=1.0).collect()
    score = {(a, b): sum(x * y for x, y in zip(kinds[a], kinds[b], strict=True)) for a in range(7) for b in range(7)}
    for query in range(0, 300, 50):
        others = sorted((other for other in range(300) if other != query), key=lambda other: (-round(score[query % 7, other % 7], 9), other))
        assert [row.vec_id for row in sorted(found, key=lambda row: row.rank) if row.query_id == query] == others[:12]
