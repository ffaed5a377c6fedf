"""Corpus operators against brute force and exact round trips, on small rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tillstar.llm import warc
from tillstar.llm.decontamination import benchmark_overlaps
from tillstar.llm.license_scan import NOTICES, find_licenses
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.near_duplicates import near_duplicate_classes
from tillstar.llm.quality_rules import judge_quality, language_references
from tillstar.llm.secret_scan import CANDIDATE, candidates, find_secrets, train_secret_filter
from tillstar.llm.source_mixing import mix_sources
from tillstar.llm.token_counts import prefix_token_counts, token_counts
from tillstar.llm.toxicity import train_toxicity

DOCS = "doc_id long, text string, lang string, source string, id string, n_dropped int"


def prose(seed: int, words: int = 80) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(words)]


def frame(spark, texts: dict):
    """Documents with odd extra columns whose names clash with those of results."""
    return spark.createDataFrame(
        [(i, t, "en", f"s{(i or 0) % 3}", "x", 7) for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    long = " ".join(prose(1, 30_000))
    return {1: None, 2: "", 3: " \n\t ", 4: "short", 5: "short", 6: long, 7: long, None: "no id " * 9,
            8: " ".join(prose(8)), 9: "ñandú 日本語 😀 " * 20}


def test_token_counts_of_all_prefixes_match_the_library(spark, odd_texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = {**odd_texts, 20: "a  b\r\n c=12.5; aaaaaaa ▁x", 21: "x" * 70}
    rows = frame(spark, texts).select(
        "text", token_counts(F.col("text"), model, 10).alias("c"),
        prefix_token_counts(F.col("text"), model).alias("prefixes")).collect()
    for row in rows:
        text = row.text or ""
        assert row.c.n_tokens == len(library.encode(text))
        if len(text) < 1000:
            assert row.prefixes == [len(library.encode(text[:i + 1])) for i in range(len(text))]
            assert row.c.chars_within == max([i + 1 for i, n in enumerate(row.prefixes) if n <= 10], default=0)


def test_line_dedup_matches_brute_force(spark, odd_texts):
    shared = ["  This line repeats in many documents\t", "this LINE repeats in many documents", "another repeated line, long"]
    rng = random.Random(3)
    texts = {**odd_texts, **{i: "\n".join(rng.choices(shared + [f"own line of document {i}", "", "short"], k=6))
                             for i in range(30, 60)}}
    key = lambda line: line.encode().strip().lower().decode()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    result = drop_repeated_lines(frame(spark, texts))
    assert result.columns == [*DOCS.replace(",", "").split()[::2], "n_lines"]
    for row in result.collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if row.doc_id is None or keeper.get(key(x), row.doc_id) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_near_duplicates_form_classes(spark, odd_texts):
    texts = dict(odd_texts)
    for group in range(4):
        base = prose(100 + group, 200)
        for copy in range(12):
            words = list(base)
            words[copy * 3] = "changed"
            texts[100 + 20 * group + copy] = " ".join(words)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(frame(spark, texts)).collect()}
    assert set(classes) == set(texts)
    for group in range(4):
        assert {classes[100 + 20 * group + copy] for copy in range(12)} == {100 + 20 * group}
    assert classes[5] == 4 and classes[7] == 6 and classes[None] is None
    assert all(classes[i] == i for i in (1, 2, 3, 8, 9))


def test_near_duplicates_are_found_among_texts_with_a_common_passage(spark):
    passage = prose(700, 110)
    texts = {i: passage + prose(1000 + i, 90) for i in range(600)}
    for i in range(4):
        texts[600 + i] = [*texts[i][:150], "changed", *texts[i][151:]]
    docs = frame(spark, {i: " ".join(words) for i, words in texts.items()})
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert classes == {i: i - 600 if i >= 600 else i for i in texts}


def test_benchmark_items_are_found_despite_a_changed_word(spark, odd_texts):
    items = [(i, " ".join(prose(500 + i, 25))) for i in range(5)] + [(9, None), (10, "too short")]
    changed = items[1][1].split()
    changed[12] = "other"
    texts = {**odd_texts, 50: f"{' '.join(prose(7))} {items[0][1].upper()}. more", 51: " ".join(changed) + " end",
             52: " ".join(items[2][1].split()[:12])}
    found = benchmark_overlaps(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, round(r.share, 2)) for r in found} == {(50, 0, 80, 1.0), (51, 1, 0, 0.96)}


def test_benchmark_items_are_found_in_parts(spark):
    item = prose(600, 50)
    own = prose(7, 30)
    texts = {1: own + item[:12] + item[20:], 2: item[:11] + own + item[11:22] + own[:9] + item[22:33] + own[:5] + item[33:44],
             3: own + item[:20] + own, 4: own + item[:9] + own, 5: own + item[:7] + ["other"] + item[8:15] + own}
    docs = frame(spark, {i: " ".join(words) for i, words in texts.items()})
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.share, 2) for r in found} == {1: 0.84, 2: 0.88, 3: 0.4, 5: 0.28}


def test_benchmark_items_are_found_at_both_ends_of_a_document(spark):
    item, own = prose(601, 12), prose(8, 30)
    docs = frame(spark, {1: " ".join(item[2:] + own), 2: " ".join(own + item[:10]), 3: " ".join(item[4:] + own)})
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, round(r.share, 2)) for r in found} == {(1, 0, 0.83), (2, 30, 0.83)}


def test_short_benchmark_items_stand_word_for_word(spark):
    items = {1: "what is the capital of France", 2: "name the largest planet", 3: " ".join(prose(602, 20))}
    docs = frame(spark, {1: "Quiz: What is the capital of France?", 2: "what was the capital of France", 3: "name the largest planet",
                         4: items[3], 5: ""})
    found = benchmark_overlaps(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 1, 1), (4, 3, 0)}


def test_benchmark_items_far_into_a_long_document(spark):
    items = {i: prose(700 + i, 15 + i) for i in range(30)}
    words, places = prose(9, 3000), {}
    for i, item in items.items():
        words += item + prose(800 + i, 7 * i)
        places[i] = len(words) - 7 * i - len(item)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = benchmark_overlaps(frame(spark, {1: " ".join(words)}), benchmark).collect()
    assert {r.item_id: (r.first_word, r.share) for r in found} == {i: (place, 1.0) for i, place in places.items()}


def test_corpus_operators_on_empty_tables(spark):
    docs = frame(spark, {1: "x"}).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(docs, benchmark).count() == benchmark_overlaps(frame(spark, {1: "x"}), benchmark).count() == 0
    assert find_licenses(docs).count() == candidates(docs, ["doc_id"]).count() == 0
    assert near_duplicate_classes(docs).count() == drop_repeated_lines(docs).count() == 0


def test_line_dedup_keeps_columns_with_clashing_names(spark):
    docs = frame(spark, {1: "a\nb"}).withColumn("cleaned", F.lit(3)).withColumn("keys", F.lit(4))
    assert drop_repeated_lines(docs).first().asDict() == {**docs.first().asDict(), "n_lines": 2, "n_dropped": 0}


def test_mixing_meets_its_limit_and_uses_every_document(spark):
    texts = {i: " ".join(prose(i, 50)) for i in range(400)}
    docs = frame(spark, texts).withColumn("source", F.when(F.col("doc_id") < 300, "big").when(F.col("doc_id") < 390, None)
                                          .otherwise("small"))
    rows = mix_sources(docs, max_repeats=3.0, block_tokens=2_000).collect()
    uses = Counter((r.source, r.doc_id) for r in rows)
    assert len(uses) == 400 and max(uses.values()) == 3
    assert {n for (source, _), n in uses.items() if source == "big"} == {1}
    shares = defaultdict(Counter)
    for r in rows:
        shares[r.block][r.source] += r.n_tokens
    assert len(shares) > 5 and all(0.6 < c["big"] / sum(c.values()) < 0.95 for c in shares.values())
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixing_uses_documents_without_words(spark):
    docs = frame(spark, {i: "some words" if i < 5 else "" for i in range(100)}).withColumn("source", F.lit("one"))
    assert {r.doc_id for r in mix_sources(docs).collect()} == set(range(100))


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(5)
    texts = {i: " ".join(prose(i, 60)) + (" you utter blockhead" if i % 4 == 0 else "") for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = frame(spark, {**texts, 900: None, 901: ""})
    model = train_toxicity(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in rng.sample(range(300, 400), 60))
    assert 0 <= scores[900] == scores[901] < 0.5


def test_quality_measures(spark, odd_texts):
    texts = {**odd_texts, 40: "a b c d e f a b c d e g\nx *\n\nx *\n", 41: "one two three four five six seven eight nine ten"}
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in judge_quality(docs, language_references(docs)).collect()}
    assert rows[40][1:7] == (16, 16, 2, 1, 10, True)
    assert rows[41].kept and rows[1][1:7] == (0, 0, 0, 0, 0, True) and not rows[1].kept


def test_licenses_lie_whole_in_a_window(spark, odd_texts):
    notice = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    texts = {**odd_texts, **{100 + n: " ".join(prose(n, n)) + f" {notice} " + " ".join(prose(n, 40)) for n in range(40)}}
    found = find_licenses(frame(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(100, 140)) and {r.license for r in found} == {"MPL-2.0"}


def test_short_notices_and_license_versions(spark):
    lines = {1: "All rights reserved.", 2: "under the GNU General Public License, version 2.", 3: "Licensed under CC BY-SA 4.0.",
             4: "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or later"}
    docs = frame(spark, {i: " ".join(prose(i, 20)) + f" {line} " + " ".join(prose(i, 20)) for i, line in lines.items()})
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {
        (1, "All rights reserved"), (2, "GPL-2.0"), (3, "CC-BY-SA-4.0"), (4, "LGPL-3.0")}


def test_license_notices_in_other_words_and_in_comments(spark):
    permission = next(text for name, text in NOTICES if name == "MIT" and len(text) > 100).split()
    comment = "\n".join("# " + " ".join(permission[i:i + 9]) for i in range(0, len(permission), 9))
    lines = {1: "Released under the MIT License, see the file", 2: comment, 3: "GNU General Public License version 3",
             4: "(licensed under the Apache License, Version 2.0)", 5: "// SPDX-License-Identifier: MIT",
             6: " * SPDX-License-Identifier: BSD-3-Clause", 7: comment.replace("# ", " * ")}
    docs = frame(spark, {**{i: f"{' '.join(prose(i, 20))}\n{line}\n{' '.join(prose(i, 20))}" for i, line in lines.items()},
                         8: "the general public has a license to drive, version 3", 9: "all rights are reserved"})
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {
        (1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (4, "Apache-2.0"), (5, "MIT"), (6, "BSD-3-Clause"), (7, "MIT")}


def test_secret_candidates_have_a_row_for_each_place(spark):
    # Made up for the test.
    value, long = "a1b2c3d4e5f6a7b8c9d0", "k9" * 400
    text = f"é commit {value} and password={value}\n{long}"
    rows = candidates(frame(spark, {1: text, 2: None, 3: ""}), ["doc_id"]).collect()
    assert [(r.place, r.value) for r in rows] == [(10, value), (text.index("=") + 2, value), (text.index(long) + 1, long)]
    assert rows[1].context.endswith("password=")


def test_short_and_digitless_secrets_are_candidates(spark):
    # Made up for the test.
    text = ("password: hunter! api_key='QwErTyUiOpAsDfGh' pwd=\"x@y#z9!k\", aBcDeFgHiJkLmNoPqR "
            "password: no internationalizationwords the secret is out: everybody")
    rows = candidates(frame(spark, {1: text}), ["doc_id"]).orderBy("place").collect()
    assert [r.value for r in rows] == ["hunter!", "QwErTyUiOpAsDfGh", "x@y#z9!k", "aBcDeFgHiJkLmNoPqR"]


def test_secret_candidates_match_brute_force(spark):
    # Made up for the test.
    rng = random.Random(11)
    texts = {i: "".join(rng.choices(["a1b2c3d4e5f6a7b8c9", "0123456789abcdefXYZ", " ", "\n", "key: ", "é ",
                                       "password: ", "hunter!", "pwd=\"", "aBcDeFgHiJkLmNoPqR", "x@y"], k=700))
             for i in range(6)}
    pattern = regex.compile(CANDIDATE)
    expected = {(i, m.start() + 1, m[0], text[max(m.start() - 40, 0):m.start()])
                for i, text in texts.items() for m in pattern.finditer(text)}
    assert len(expected) > 1500 // 2
    assert {tuple(r) for r in candidates(frame(spark, texts), ["doc_id"]).collect()} == expected


def test_secrets_of_a_text_with_very_many_candidates(spark):
    # Made up for the test.
    text = " ".join(f"value{i:012d}" for i in range(60_000))
    last = candidates(frame(spark, {1: text}), ["doc_id"]).orderBy(F.col("place").desc()).first()
    assert text[last.place - 1:] == last.value


def test_secret_filter_rejects_look_alikes(spark):
    # Made up for the test: random values after a password, digests after a commit.
    value = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 24)
    rows = spark.range(600).select("id", (F.col("id") % 2).cast("int").alias("label"), F.concat(
        F.when(F.col("id") % 2 == 1, "the password=").otherwise("see commit "), value).alias("text"))
    model = train_secret_filter(rows.where("id < 400"))
    found = find_secrets(rows.where("id >= 400").withColumnRenamed("id", "doc_id"), model).collect()
    assert len(found) > 190 and all(r.is_secret == (r.doc_id % 2 == 1) for r in found)


def test_archives_return_every_page(spark, tmp_path):
    same = "<p>" + "x" * 200
    pages = {1: same, 2: None, 3: same, 4: "small", 5: "small", 6: "<i>é</i>\r\n\r\n" * 50, 0: same}
    table = spark.createDataFrame([(i, f"http://a/{i}", t) for i, t in pages.items()], "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    rows = {r.page_id: r for r in warc.read_records(warc.write_archives(table, folder), folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: None, 1: 0, 2: None, 3: 0, 4: None, 5: None, 6: None}
    assert all(r.payload == (pages[i] or "") for i, r in rows.items() if r.record_type == "response")
    assert all(r.payload_bytes == len((pages[i] or "").encode()) for i, r in rows.items())
