"""Corpus operators against plain Python versions, on small made-up rows with
nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomkit.llm import (
    contamination, licenses, mixing, page_text, quality_rules, sharding, similar_texts, surrogates, toxicity, web_archive,
    word_hashes,
)

DOCS = "doc_id long, text string, lang string, source string, slot long, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["w%d" % k for k in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = sentence(1, 120)
    edited = lambda *at: " ".join("x%d" % k if k in at else w for k, w in enumerate(base))
    rows = [(3, " ".join(base)), (9, edited(4)), (7, edited(60)), (8, edited(4, 60, 90)), (2, " ".join(base).upper()),
            (20, None), (21, ""), (22, " \n\t "), (23, "a b c"), (24, "A  b\nc"), (25, "a b"), (3, " ".join(base)),
            (None, " ".join(sentence(2, 40))), (30, " ".join(sentence(2, 40))), (31, "é té " * 9)]
    return rows + [(100 + k, " ".join(sentence(50 + k, 30))) for k in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, k, "t") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_match_all_pairs(docs, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and sets[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, texts):
        ids[g] += [i] if i is not None else []
    want = Counter((i, len(s), min(ids[g], default=None)) for g, s, (i, _) in zip(group, sets, texts))
    assert Counter(map(tuple, similar_texts.similar_groups(docs).collect())) == want


def test_similar_groups_of_an_empty_table(docs):
    assert similar_texts.similar_groups(docs.limit(0)).collect() == []


def test_words_of_long_texts_do_not_depend_on_the_block_size(monkeypatch):
    column = pa.array(["aa bb", " ".join(sentence(3, 3000)), None, "x" * 700])
    count = lambda: [len(h) for _, _, h, _ in word_hashes.text_blocks(column)]
    whole = np.concatenate([h for _, _, h, _ in word_hashes.text_blocks(column)])
    monkeypatch.setattr(word_hashes, "BLOCK_BYTES", 500)
    assert sum(count()) == 3003
    assert (np.concatenate([h for _, _, h, _ in word_hashes.text_blocks(column)]) == whole).all()


def test_test_items_are_found_edited_and_clean_texts_kept(spark):
    item = sentence(5, 40)
    edited = [w if k % 7 else "changed" for k, w in enumerate(item)]
    rows = [(1, " ".join(sentence(6, 50) + item + sentence(7, 50))), (2, " ".join(edited)), (3, " ".join(item[:12])),
            (4, " ".join(sentence(8, 200))), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id long, text string")
    found = {(r["id"], r["item_id"]) for r in contamination.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 7), (2, 7)}
    assert {r[0] for r in contamination.without_test_items(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert contamination.leaked_items(docs, benchmark.limit(0)).collect() == []
    for kind in ("string", "int"):
        found = contamination.leaked_items(docs, benchmark.withColumn("item_id", F.col("item_id").cast(kind))).collect()
        assert {(r["id"], str(r["item_id"])) for r in found} == {(1, "7"), (2, "7")}


def test_lone_edited_copies_and_passages_of_test_items_are_found(spark):
    short, long = sentence(11, 40), sentence(12, 100)
    edited = [w if k % 5 != 2 else "changed" for k, w in enumerate(short)]
    rows = [(1, " ".join(sentence(13, 60) + edited + sentence(14, 60))),
            (2, " ".join(sentence(15, 60) + long[35:65] + sentence(16, 60))), (3, " ".join(long[35:60]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(short)), (8, " ".join(long))], "item_id long, text string")
    found = {(r["id"], r["item_id"]) for r in contamination.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 7), (2, 8)}


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)})


def test_quality_counts_match_python(spark):
    values = [None, "", "a b", "a b c d e a b c d e", "x\n\nx\n x \nx", "# a|b $\x0bc", "é à # é", "q " * 30,
              " ".join(sentence(1, 50) * 2 + sentence(2, 9))]
    docs = spark.createDataFrame([(k, v, "mine") for k, v in enumerate(values)], "doc_id long, text string, n_lines string")
    got = quality_rules.with_measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    for k, *counts in got:
        text = values[k] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert counts == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                          len(lines) - len(set(lines)), repeated_words(words)], text


def test_cutoffs_spare_good_documents(spark):
    good = [(k, "en", 0.0, 0.0, 0.0, 5.0) for k in range(3000)]
    few = [(9000 + k, "de", 0.0, 0.0, 0.0, 5.0) for k in range(30)]
    noisy = [(5000 + k, "en", 0.0, 0.9 if k < 100 else 0.0, 0.0, 5.0) for k in range(1000)]
    measured = spark.createDataFrame(good + few + noisy, "doc_id long, lang string, " + ", ".join(f"{m} double" for m in quality_rules.CUTOFFS))
    labels = measured.select("doc_id", F.lit(1).alias("quality"))
    rows = quality_rules.controlled_cutoffs(measured, labels).collect()
    assert [(r["stratum"], r["symbols_a_word"], r["marks_a_word"]) for r in rows] == [("en", 0.8, 1.2)]


def test_cutoffs_follow_the_exact_binomial_bound(spark):
    rng, share, cutoffs = np.random.default_rng(4), quality_rules.MAX_FALSE_REJECTIONS, quality_rules.CUTOFFS
    sizes = {"a": 190, "b": 260, "c": 700, "d": 1500, "e": 5, None: 420}
    rows = [(lang, *(float(rng.exponential(c[-1] / 9)) for c in cutoffs.values())) for lang, n in sizes.items() for _ in range(n)]
    measured = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, lang string, " + ", ".join(f"{m} double" for m in cutoffs))
    got = quality_rules.controlled_cutoffs(measured, measured.select("doc_id", F.lit(1).alias("quality"))).collect()

    want = {}
    for lang, n in sizes.items():
        for k in reversed(range(5)):
            bad = sum(any(v > c[k] for v, c in zip(r[1:], cutoffs.values())) for r in rows if r[0] == lang)
            chance = sum(math.comb(n, j) * share**j * (1 - share) ** (n - j) for j in range(bad + 1))
            if chance > quality_rules.ERROR_CHANCE / len(sizes):
                break
            want[lang] = tuple(c[k] for c in cutoffs.values())
    assert {r["stratum"]: tuple(r)[1:] for r in got} == want and 1 < len(want) < len(sizes)


def test_mix_reaches_targets(docs):
    sized = docs.withColumn("size", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    rows = mixing.with_training_times(sized).collect()
    assert len(rows) == sized.count()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
        assert r["taken"] <= 3 * r["size"] and all(0 <= t <= 1 for t in r["times"])
    total = sum(r["size"] for r in rows)
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    times = [r["time"] for r in mixing.training_order(sized).collect()]
    assert times == sorted(times)
    assert mixing.with_training_times(sized.limit(0)).collect() == []


def test_shards_keep_to_their_limit(spark, docs):
    copies = spark.createDataFrame([(1, "same " * 20, "en", "s", 0, "t")] * 12, DOCS)
    every = docs.unionByName(copies)
    rows = sharding.with_shards(every, 900).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in every.collect())
    held = defaultdict(list)
    for r in rows:
        held[r["shard"], r["shard_bytes"]].append(len((r["text"] or "").encode()))
    assert len(held) == len({name for name, _ in held}) > 5
    for (_, size), parts in held.items():
        assert sum(parts) == size and (size <= 900 or len(parts) == 1)
    assert sharding.with_shards(docs.limit(0)).collect() == []


def test_archives_round_trip(spark, scratch):
    pages = [(4, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (5, "http://b.example/\nx", None),
             (6, "u", ""), (7, "u", "one\r\n\r\ntwo" * 900), (9, "u", "<p>é</p>")]
    got = web_archive.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    page = lambda name: name and int(name.split(":")[2])
    want = {(i, len((h or "").encode()), digest(h), {4: 2, 9: 2, 6: 5}.get(i)) for i, _, h in pages}
    assert {(page(r["record_id"]), r["payload_bytes"], r["payload_digest"], page(r["refers_to"])) for r in got} == want


def test_archived_records_are_indexed_and_have_all_mandatory_fields(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (3, None, None)], "page_id long, url string, html string")
    web_archive.archived_pages(pages, scratch, "2026-03-01T12:00:00Z").collect()
    [archive] = Path(scratch).glob("records/*.warc.gz")
    index = [line.split("\t") for line in Path(f"{archive}.idx").read_text().splitlines()]
    data, end = archive.read_bytes(), 0
    for offset, length, kind, record_id in index:
        assert int(offset) == end
        end += int(length)
        head, _, rest = gzip.decompress(data[int(offset) : end]).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2026-03-01T12:00:00Z"
        assert fields["WARC-Type"] == kind and fields["WARC-Record-ID"] == f"<{record_id}>"
        assert len(rest) == int(fields["Content-Length"]) + 4
    assert end == len(data) and sorted(row[2] for row in index) == ["response", "response", "revisit"]


def test_page_text_leaves_out_furniture_and_template():
    source = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><li>menu</nav>
      <article><h1>Head &amp; more</h1><p>One <b>two<br>three<p>Four</p><aside>side</aside>
      <div class="comments"><p>me too</p></div><form>name</form></article><footer>foot</footer>"""
    assert [t for _, t in page_text.parse_page(source)[1]] == ["Head & more", "One two three", "Four"]
    assert page_text.match_trees(["a", ["x"], ["b"], ["c"]], ["a", ["b"], ["c"]]) == [0, -1, 1, 2]


def test_repeated_text_of_a_host_is_template(spark):
    html = "<article><div><p>Read this first</p></div><section><p>{}</p></section></article>"
    rows = [(k, f"http://h.example/{k}", html.format(f"story {k}")) for k in range(6)] + [(9, None, None), (10, "x", "")]
    got = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {**{k: f"story {k}" for k in range(6)}, 9: "", 10: ""}


def test_deeply_nested_blocks_keep_the_article_open():
    deep = "<div>" * 70 + "<p>deep</p><div class='comments'>me too</div>" + "</div>" * 70
    source = f"<body><div><article><p>One</p>{deep}<p>Two</p></article><p>outside</p></div></body>"
    assert [t for _, t in page_text.parse_page(source)[1]] == ["One", "deep", "Two"]


def test_template_of_a_second_layout_is_found(spark):
    error = "<p>Not found {}</p>"
    page = "<div><div>All our topics</div><section><p>story {}</p></section></div>"
    rows = [(k, f"http://h.example/{k}", (error if k < 8 else page).format(k)) for k in range(13)]
    got = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {k: f"Not found {k}" if k < 8 else f"story {k}" for k in range(13)}


def test_template_text_in_another_place_is_kept(spark):
    html = "<article><section><h2>{}</h2><p>story {}</p></section><div>Contact</div></article>"
    rows = [(k, f"http://h.example/{k}", html.format("Contact" if k == 2 else f"head {k}", k)) for k in range(6)]
    got = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"].split("\n\n") for r in got} == {
        k: ["Contact" if k == 2 else f"head {k}", f"story {k}"] for k in range(6)}


def test_surrogates_are_consistent_and_distinct(spark):
    # All people, numbers and keys here are invented for the test.
    first = "Frau Berta Huber, a.b@x.example, 10.1.2.3, 4111 1111 1111 1111 and a.b@x.example again"
    rows = [(1, first, 5), (2, "Call +1 (202) 555-0147 or a.c@x.example", 5), (3, None, 5), (4, "", 5), (5, "nothing in 2024", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced long")
    got = {r["doc_id"]: r for r in surrogates.without_personal_data(docs, "secret").collect()}
    assert [got[k]["n_replaced"] for k in range(1, 6)] == [5, 2, 0, 0, 0]
    assert (got[3]["text"], got[4]["text"], got[5]["text"]) == (None, "", "nothing in 2024")
    mails = re.findall(r"\S+@[\w.]+\w", got[1]["text"])
    assert mails[0] == mails[1] not in got[2]["text"]
    assert re.fullmatch(r"Frau [A-Z]\w+ [A-Z]\w+, \S+, [\d.]+, 4\d{3} \d{4} \d{4} \d{4} and \S+ again", got[1]["text"])
    assert not any(x in got[1]["text"] for x in ("Huber", "a.b@", "10.1.2.3", "4111 1111 1111 1111"))


def test_later_mentions_of_a_person_get_the_same_surrogate(spark):
    # All people here are invented for the test.
    texts = ["Frau Berta Huber came. Then Berta Huber spoke, and Huber left in Hubers car. The Hubertus hut is old.",
             "Frau Huber called Prof. Dr. Emil J. O'Neil and Dr. Lena von Aalen.", "Lena von Aalen has no title here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.without_personal_data(docs, "secret").collect()}
    first = re.fullmatch(r"Frau (\w+) (\w+) came. Then (\w+) (\w+) spoke, and (\w+) left in (\w+)s car. The Hubertus hut is old.",
                         got[0]["text"]).groups()
    assert first[:2] == first[2:4] and {first[1]} == set(first[4:]) and not {"Berta", "Huber"} & set(first)
    assert re.fullmatch(rf"Frau {first[1]} called Prof. Dr. \w+ [A-Z]. \w+ and Dr. \w+ von \w+.", got[1]["text"])
    assert not any(name in got[1]["text"] for name in ("Emil", "Neil", "Lena", "Aalen"))
    assert [got[k]["n_replaced"] for k in range(3)] == [4, 3, 0]


def test_toxic_texts_score_higher(spark):
    # "grobble" and "snark" stand for insults.
    rude = lambda k: " ".join(w if j % 6 else ("grobble", "snark")[j % 4 // 2] for j, w in enumerate(sentence(k, 60)))
    rows = [(k, rude(k) if k % 3 == 0 else " ".join(sentence(k, 60))) for k in range(400)] + [(900, None), (None, "")]
    docs = spark.createDataFrame(rows, "id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = toxicity.scored_texts(docs, labels).collect()
    held = [(r["id"], r["score"]) for r in scores if r["held_out"] and r["id"] is not None and r["id"] < 400]
    assert len(held) > 40 and all((score >= 0.5) == (k % 3 == 0) for k, score in held)
    assert all(r["score"] < 0.5 for r in scores if r["id"] in (None, 900))


def test_every_letter_sequence_keeps_its_own_evidence(spark, monkeypatch):
    letters = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 300_000))
    numbers = np.arange(len(letters[::2])) % 1000 + 1.0
    table = toxicity.EvidenceTable(letters[::2], np.column_stack([-numbers, numbers]))
    value, held = table.look_up(letters, np.ones(len(letters), dtype=int))
    assert (value[::2] == numbers).all() and held[::2].all()
    assert not value[1::2].any() and not held[1::2].any()

    rows = [(k, " ".join(sentence(k, 30)) + " grobble" * (9 * (k % 2))) for k in range(20)] + [(50, None)]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("model", F.lit(0))
    evidence = toxicity.letter_evidence(docs.where("id < 15").selectExpr("text", "id % 2 as toxic", "id % 4 + 1 as part"))
    evidence = evidence.withColumn("evidence", F.transform("evidence", lambda e: e * 100))
    sent = {r["id"]: (r["overall"], r["clear"]) for r in toxicity.with_evidence(docs, evidence).collect()}
    monkeypatch.setattr(toxicity, "SEQUENCES_TO_SEND", 20)
    joined = {r["id"]: (r["overall"], r["clear"]) for r in toxicity.with_evidence(docs, evidence).collect()}
    assert len(sent) == 21 and any(clear for _, clear in sent.values())
    assert all(joined[k] == pytest.approx(sent[k], rel=1e-4, abs=1e-4) for k in sent)


def test_licences_come_from_notices_or_folders(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "plain"), ("a/b/LICENSE", "no terms"),
            ("d/y.py", "code\nLicensed under the Apache License, Version 2.0.\ncode"), ("d/z.py", None), (None, "t"),
            ("e/x.py", "This file is not licensed under the MIT License."), ("e/y.py", "This is no longer available under the MIT License.")]
    got = licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["basis"]) for r in got} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("MIT", "folder"), "a/b/LICENSE": ("MIT", "folder"),
        "d/y.py": ("Apache-2.0", "notice"), "d/z.py": (None, "none"), None: (None, "none"),
        "e/x.py": (None, "none"), "e/y.py": (None, "none")}


def test_licence_versions_and_whole_texts_are_told_apart():
    finder = licenses.NoticeFinder({"": 1_000_000, "the": 300_000, "of": 200_000, "is": 200_000, "2": 5000, "3": 5000})
    header = ("/*\n * This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} Public"
              " License as published by\n * the Free Software Foundation; either version {} of the License, or\n"
              " * (at your option) any later version.\n *\n * More.\n */\nint x;")
    texts = {header.format("program", "General", "2"): "GPL-2.0", header.format("program", "General", "3"): "GPL-3.0",
             header.format("library", "Lesser General", "3"): "LGPL-3.0",
             "Creative Commons Attribution 4.0 International": "CC-BY-4.0",
             licenses.TEXTS["MIT"].split("\n\n")[0]: "MIT"}
    texts |= {f"Copyright (c) 2020 Somebody\n\n{text}": name for name, text in licenses.TEXTS.items()}
    for text, name in texts.items():
        score, found = finder.best(text)
        assert found == name and score >= licenses.SIMILARITY, text[:200]
