"""Corpus operators on small invented tables, against brute force or an exact round trip."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import (chat_format, fm_index, license_scan, line_dedup, mixing, near_dedup, quality_classifier,
                          quality_rules, substring_dedup, warc_archive)
from tests.conftest import data_dir

DOCS = "doc_id long, text string, source string, n_words string"


def prose(seed: int, n: int) -> str:
    """Invented words; the same seed gives the same text."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


def table(spark, texts):
    """Documents with ids from 0, a null source now and then, and a column whose name clashes."""
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else f"s{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "Éa éa é", "\n".join(["same line here"] * 9)]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(spark, percent):
    r, texts = random.Random(3), list(ODD)
    for seed in range(12):
        words = prose(seed, 80).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[r.randrange(80)] = f"x{r.random()}"
            texts.append(" ".join(changed))
    texts += [prose(1, 80)] * 3
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(table(spark, texts), percent=percent)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in found.collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_training_mix_has_one_of_copies_from_80_percent_on(spark):
    words = prose(1, 104).split()
    # Of 100 shingles each, 90 are shared: a similarity of 0.82.
    copy = [f"new{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    docs = table(spark, [" ".join(words), " ".join(copy), prose(2, 104)])
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 2}
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0, 2}


def test_pruning_keeps_pairs_at_the_threshold():
    needed = near_dedup.least_matches(0.85, 1e-4)
    assert list(needed) == sorted(needed) and all(m < 0.85 * 32 * (k + 1) for k, m in enumerate(needed))


def test_signatures_of_long_unrelated_texts_differ():
    texts = pd.DataFrame({"doc_id": [0, 1], "text": [prose(1, 3000), prose(2, 3000)]})
    a, b = (np.frombuffer(x, np.uint8) for x in next(near_dedup._sign(iter([texts])))["signature"])
    assert (a == b).sum() < 16


@pytest.mark.parametrize("part_bytes, batch", [(1 << 20, 1 << 19), (150, 7)])
def test_test_items_are_found_and_cut(spark, monkeypatch, part_bytes, batch):
    monkeypatch.setattr(fm_index, "PART_BYTES", part_bytes)
    monkeypatch.setattr(fm_index, "BATCH_PHRASES", batch)
    items = [prose(100, 25), "tiny item", None, "", prose(101, 10)]
    texts = [*ODD, "before " + items[0].upper() + ", after", "a tiny-item b", prose(100, 9), items[0] + " " + items[4], prose(102, 300)]
    docs, bench = table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[i:i + 10]): n for n, t in enumerate(items) for w in [cut(t)] for i in range(max(1, len(w) - 9)) if w}
    expected = {}
    for d, t in enumerate(texts):
        w, hit, found = cut(t), set(), set()
        for n in (2, 10):
            for i in range(len(w) - n + 1):
                if (item := windows.get(tuple(w[i:i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        expected[d] = (len(w), hit, sorted(found))
    got = {x.doc_id: (x.n_words, {i for s in x.spans or [] for i in range(s.start, s.stop)}, x["items"] or [])
           for x in fm_index.find_items(docs, bench).collect()}
    assert got == expected
    left = {x.doc_id: x.text for x in fm_index.remove_items(docs, bench).collect()}
    assert left[6] == "before , after" and left[7] == "a  b" and left[0] is None and left[10] == texts[10]


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u3", None), (4, "u4", ""), (5, "u5", "x")],
                                  "page_id long, url string, html string")
    records = warc_archive.page_records(pages)
    warc_archive.write_archive(records, f"{tmp_path}/a")
    got = {r.page_id: bytes(r.record) for r in warc_archive.read_records(spark, f"{tmp_path}/a").collect()}
    assert len(got) == 5 and spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3
    for r in records.collect():
        body = b"" if r.refers_to else bytes(r.payload)
        assert got[r.page_id] == r.header.encode() + body + b"\r\n\r\n"
    assert {r.page_id: r.refers_to for r in records.collect()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}


def test_mix_meets_targets_and_repeats(spark):
    docs = table(spark, [*ODD, *[prose(i, 400) for i in range(60)]])
    rows = mixing.taken_words(docs, block=16).collect()
    assert all(r.taken <= 2 * r.size for r in rows) and sum(r.size for r in rows) > 0
    for target, size in {(r.target, r.source_size) for r in rows}:
        taken = sum(r.taken for r in rows if r.target == target)
        assert abs(taken - target) < 0.03 * target + 16
    assert sorted(rows) == sorted(mixing.taken_words(docs, block=16).collect())
    mix = mixing.mixed_blocks(docs, block=16).collect()
    assert sum(len(r.text.split()) for r in mix) == sum(r.taken for r in rows)


def test_targets_stop_at_twice_the_size():
    assert mixing.targets([100, 1000, 1000]) == pytest.approx([200, 2950 * 2 / 3, 2950 / 3])


def test_quality_measures_match_brute_force(spark):
    loop = " ".join(["a b c d e f g h i"] * 6)
    texts = [*ODD, loop, prose(1, 50) + " $$ #", prose(2, 30) + "\n" + prose(2, 30) + "\nend"]
    for r in quality_rules.judge(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        w, lines = text.split(), [x for x in text.split("\n") if x.split()]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        covered = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_boilerplate_goes_but_copies_stay(spark):
    menu = "home about contact login"
    texts = [f"{prose(i, 30)}\n{menu}\n{prose(i + 500, 30)}" for i in range(12)] + [prose(900, 40) + "\n" + prose(901, 40)] * 12
    docs = table(spark, texts).withColumn("source", F.lit("one"))
    left = {r.doc_id: r.text for r in quality_rules.clean_documents(docs, max_docs=10).collect()}
    assert len(left) == 24 and all(menu not in t for t in left.values()) and left[12] == texts[12]


def test_long_headers_and_footers_go_beside_copies(spark):
    header, footer = [prose(700 + i, 6) for i in range(3)], [prose(710 + i, 45) for i in range(2)]
    bodies = [prose(i, 80) + "\n" + prose(i + 500, 80) for i in range(12)]
    copied = "\n".join([*header, prose(900, 60), prose(901, 60), *footer])
    texts = ["\n".join([*header, b, *footer]) for b in [*bodies, *[prose(i + 600, 40) for i in range(3)]]] + [copied] * 40
    docs = table(spark, texts).withColumn("source", F.lit("one"))
    left = {r.doc_id: r.text for r in quality_rules.clean_documents(docs, max_docs=10).collect()}
    assert [left.get(i) for i in range(12)] == bodies
    # Pages with more template than text are rejected.
    assert not {12, 13, 14} & set(left)


@pytest.mark.parametrize("size", [50, 500])
def test_boilerplate_is_a_share_of_the_host(spark, size):
    often, seldom = "home about contact login", "thank you for reading"
    texts = [prose(i, 40) + (f"\n{often}" if i % 10 == 0 else "") + (f"\n{seldom}" if i % 50 < 2 else "") for i in range(size)]
    docs = table(spark, texts).withColumn("source", F.lit("one"))
    left = [r.text for r in quality_rules.clean_documents(docs).collect()]
    assert len(left) == size and sum(often in t for t in left) == 0 and sum(seldom in t for t in left) == size // 25


@pytest.mark.parametrize("size", [60, 1500])
def test_ordinary_lines_of_large_hosts_are_still_a_page_s_own(spark, size):
    """Each line of the pages stands on several others of a large host, and on hardly any of a small one."""
    r, menu = random.Random(1), "home about contact login"
    pool = [prose(i, 12) for i in range(1000)]
    texts = ["\n".join([*r.sample(pool, 5), *([menu] if i % 10 == 0 else [])]) for i in range(size)]
    left = quality_rules.clean_documents(table(spark, texts).withColumn("source", F.lit("one"))).collect()
    assert len(left) == size and not any(menu in x.text for x in left)


def test_shards_get_all_draws_once(monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 4)
    draws = np.array([5000, 0, 37, 1200])
    dealt = pd.concat([mixing.deal(draws, group, 10, 7) for group in range(3)])
    for source, rows in dealt.groupby("source_no"):
        taken = np.concatenate([np.arange(a, a + n) for a, n in zip(rows["first"], rows["n"])])
        assert sorted(taken) == list(range(draws[source]))
    sizes = dealt.groupby("shard")["n"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= len(draws)
    # Far more draws than one machine could list.
    assert mixing.deal(np.array([10**11, 10**10]), 3, 1_700_000, 7)["n"].sum() == pytest.approx(4 * 1.1e11 / 1_700_000, abs=4)


def test_repeated_lines_and_passages(spark):
    a = [prose(i, 12) for i in range(8)]
    texts = ["\n".join(a), "\n".join(["new start", *a[2:6], "new end"]), "\n".join(a[:2]), *ODD]
    left = [r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert left[:3] == [texts[0], "new start\nnew end", texts[2]] and left[3:8] == ODD[:5]
    assert left[8] == "\n".join(["same line here"] * 3)

    passage = prose(50, 70)
    texts = [prose(51, 40) + " " + passage, prose(52, 40) + " " + passage + " " + prose(53, 40), prose(54, 60), *ODD]
    rows = substring_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows if r.doc_id not in (1, 8)] == [t for i, t in enumerate(texts) if i not in (1, 8)]
    (span,) = rows[1].removed
    assert rows[1].text == texts[1][:span.start] + texts[1][span.stop:] and len(texts[1][span.start:span.stop].split()) > 40
    assert texts[1][span.start:span.stop] in passage


def test_short_repeated_lines_and_copies_go(spark):
    line, short = prose(60, 6), "a short text"
    texts = [f"{prose(61, 30)}\n{line}\n{prose(62, 30)}", f"{prose(63, 30)}\n {line.upper()}\n{prose(64, 30)}", short, short]
    left = [r.text for r in substring_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], f"{prose(63, 30)}\n \n{prose(64, 30)}", short, ""]


def test_license_rules(spark):
    texts = ["Released under the MIT License. Under the MIT license, too", "Apache License, Version 2.0", "see CC-BY-NC 4.0",
             "licensed under the GNU General Public License, version 3", "spdx-license-identifier: BSD-3-Clause", *ODD]
    got = {r.doc_id: r for r in license_scan.scan(table(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 1, 5, "mit")
    assert (got[1].base_labels, got[2].base_labels, got[3].labels) == ("apache-2", "cc-by-nc", "gpl-3")
    assert got[3].n_base == 0 and got[3].first_word is None and got[4].labels.startswith("bsd")
    assert all(got[i].labels == "" and got[i].score == 0 for i in range(5, 5 + len(ODD)))
    assert len(license_scan.rules()) > 200


def test_every_licence_name_is_found_by_itself(spark):
    named = {"Released under Apache 2.0": "apache-2", "Released under MIT": "mit", "Distributed under the BSD 3-Clause": "bsd-3-clause",
             "Published under Creative Commons Attribution 4.0": "cc-by", "Expat license": "mit", "PSF license": "psf-2",
             "placed in the public\n domain": "public-domain", "All  rights\nreserved": "proprietary", "CC -- BY, NC": "cc-by-nc",
             "provided to you\nunder the terms of the ISC": "isc"}
    got = {r.doc_id: r.labels.split(",") for r in license_scan.scan(table(spark, list(named))).collect()}
    assert all(label in got[i] for i, label in enumerate(named.values())), got


def test_only_complete_conversations_are_rendered(spark):
    """The chat turns are made up for the test."""
    turns = [("a", 0, "user", "hi"), ("b", 0, "user", "hi"), ("b", 1, "assistant", "hello"), ("b", 1, "assistant", "hello"),
             ("c", 0, "user", "hi"), ("c", 1, "assistant", "hello"), ("d", 0, None, None), ("e", 0, "user", "hello")]
    got = {r.conv_id: r.text for r in chat_format.rendered(
        spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()}
    assert set(got) == {"b", "d", "e"}
    assert got["b"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"


def test_complete_conversations_match_brute_force(spark):
    """The chat turns are made up for the test: short ones from a few words, so many are prefixes or copies."""
    r = random.Random(4)
    chats = {i: [(n, r.choice(["user", "assistant"]), r.choice("ab")) for n in range(r.randint(1, 4))] for i in range(120)}
    kept = {i for i, c in chats.items() if not any(
        d[:len(c)] == c and (len(d) > len(c) or j < i) for j, d in chats.items() if j != i)}
    turns = [(i, *turn) for i, c in chats.items() for turn in c]
    r.shuffle(turns)
    got = {x.conv_id: x.text for x in chat_format.rendered(
        spark.createDataFrame(turns + turns[:50], "conv_id long, turn int, role string, text string")).collect()}
    assert got == {i: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in chats[i]) for i in kept}


def test_licence_phrases_match_brute_force(spark):
    """Texts of words from the phrases themselves, so places touch, repeat and break off."""
    r, phrases = random.Random(5), license_scan.BASE_PHRASES
    pieces = [*phrases, *{w for p in phrases for w in p.split()}, "other"]
    texts = [r.choice([" ", "-", "\n"]).join(r.choice([str.upper, str])(r.choice(pieces)) for _ in range(r.randint(1, 25))) for _ in range(150)]
    for x in license_scan.scan(table(spark, texts)).collect():
        words = re.findall("[a-z0-9]+", texts[x.doc_id].lower())
        places = [(i, label) for phrase, label in phrases.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(p)] == p]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(x.labels.split(","))


def test_classifier_on_held_out_documents(spark):
    scores = quality_classifier.document_quality_scores(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id").collect()
    good, bad = [[r.score for r in held if r.quality == q] for q in (1, 0)]
    assert sum(r.predicted == r.quality for r in held) > 0.95 * len(held)
    assert sum(g > b for g in good for b in bad) > 0.98 * len(good) * len(bad)


def test_classifier_scores_odd_texts(spark):
    rows = [(i, prose(i, 30) + " $$$" * (i % 2), 9, i % 2) for i in range(40)]
    model = quality_classifier.train(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int"))
    odd = spark.createDataFrame([(None, None), ("", 0), (" ", -1)], "text string, n_chars long")
    assert all(0 <= r.score <= 1 for r in quality_classifier.scored(odd, model).collect())


def test_rows_with_a_null_id_stay(spark, tmp_path):
    """The chat turns are made up for the test."""
    docs = spark.createDataFrame([(None, prose(1, 60), "a", "x"), (None, "too short", "a", "x"), (1, prose(2, 60), None, "x")], DOCS)
    clean = quality_rules.clean_documents(docs)
    assert {r.text for r in clean.collect()} == {prose(1, 60), prose(2, 60)}
    assert corpus_pipeline.one_of_each(spark, clean, "").count() == 2
    turns = spark.createDataFrame([(None, 0, "user", "hi"), ("b", 0, "user", "hello")], "conv_id string, turn int, role string, text string")
    assert {r.conv_id for r in chat_format.rendered(turns).collect()} == {None, "b"}
    pages = spark.createDataFrame([(None, "u1", "x"), (None, "u2", "y"), (3, "u3", "y")], "page_id long, url string, html string")
    warc_archive.write_archive(warc_archive.page_records(pages), f"{tmp_path}/a")
    records = [bytes(r.record) for r in warc_archive.read_records(spark, f"{tmp_path}/a").collect()]
    assert len(records) == 3 and sum(b"WARC-Type: revisit" in r for r in records) == 1


def test_input_columns_may_have_any_names(spark):
    names = ["row", "key", "boilerplate", "kept", "words", "length", "label", "features", "spans", "lines", "n", "cut", "removed_spans", "score"]
    docs = table(spark, [prose(i, 40) for i in range(4)]).select("*", *[F.lit(f"own {c}").alias(c) for c in names])
    items = spark.createDataFrame([(1, prose(2, 12))], "item_id long, text string")
    rows = [(i, prose(i, 30) + " $$$" * (i % 2), 9, i % 2) for i in range(40)]
    model = quality_classifier.train(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int"))
    results = {"": quality_rules.clean_documents(docs), "removed_spans": line_dedup.remove_repeated_lines(docs),
               "none": fm_index.remove_items(docs, items), "score": quality_classifier.scored(docs, model, n_chars="doc_id")}
    for added, result in results.items():
        assert sorted(result.columns) == sorted(docs.columns)
        for row in result.collect():
            assert all(row[c] == f"own {c}" for c in names if c != added)


def test_empty_tables_of_items_and_labels(spark):
    docs = table(spark, ODD)
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.text for r in fm_index.remove_items(docs, none).orderBy("doc_id").collect()] == ODD
    assert fm_index.find_items(docs.limit(0), none).count() == 0
    with pytest.raises(ValueError, match="no labelled rows"):
        quality_classifier.train(spark.createDataFrame([], "doc_id long, text string, n_chars long, label int"))


def test_a_very_long_text_is_handled_whole(spark):
    """Half a million words, the last of which are a test item and a licence."""
    words = prose(5, 5000)
    long = "\n".join(f"{i} {words}" for i in range(100)) + "\n" + prose(7, 12) + "\nunder the MIT license"
    docs = table(spark, [long, prose(6, 50)])
    items = spark.createDataFrame([(1, prose(7, 12))], "item_id long, text string")
    found = fm_index.find_items(docs, items).where("doc_id = 0").first()
    assert [(s.start, s.stop) for s in found.spans] == [(500_100, 500_112)]
    assert license_scan.scan(docs).where("doc_id = 0").first().last_word == 500_112
    assert near_dedup.near_duplicates(docs).where("doc_id = component_id").count() == 2
    assert len(line_dedup.remove_repeated_lines(docs).where("doc_id = 0").first().text) == len(long)


@pytest.mark.parametrize("run", [
    near_dedup.near_duplicates, quality_rules.clean_documents, line_dedup.remove_repeated_lines,
    substring_dedup.remove_repeated_passages, license_scan.scan, mixing.taken_words, mixing.mixed_blocks])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
