"""Exact copies, periodic runs and hard negatives on small invented tables, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import cuckoo_index, hard_negatives, line_dedup, periodic_runs, warc_archive
from quayside.llm.batches import word_hashes

DOCS = "doc_id long, text string, digest string"


def docs(spark, texts, first=0):
    """Documents with a column whose name the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "x") for i, t in enumerate(texts)], DOCS)


# Exact copies ------------------------------------------------------------------

def stored(index):
    return {(r.keep_id, r.copies) for r in index.where("digest <> ''").collect()}


def test_filter_keeps_what_it_is_given_and_grows():
    digests = [f"{random.Random(i).getrandbits(256):064x}" for i in range(5000)]
    small = cuckoo_index.CuckooFilter(bytes(2 * 4 * 16))
    assert not all(small.add(d) for d in digests[:100])
    known = cuckoo_index.CuckooFilter.of(digests[:4000])
    assert all(d in known for d in digests[:4000]) and sum(d in known for d in digests[4000:]) < 5
    for d in digests[:2000]:
        known.remove(d)
    assert all(d in known for d in digests[2000:4000]) and sum(d in known for d in digests[:2000]) < 10


@pytest.mark.parametrize("bucket_rows", [16_384, 4])
def test_copies_are_found_across_additions(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(cuckoo_index, "BUCKET_ROWS", bucket_rows)
    texts = ["a b", "ab", None, "", " \n", "a  b", "c", "é", "a b"] + [f"text {i}" for i in range(20)] + ["hot"] * 40
    rows = cuckoo_index.fingerprints(docs(spark, texts))
    index = cuckoo_index.add(rows)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join((t or "").split(" ")).replace("\n", ""), []).append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in cuckoo_index.members(rows, index).collect()} == want

    later = cuckoo_index.fingerprints(docs(spark, ["h o t", "c", "new"] + [f"more {i}" for i in range(30)], first=100))
    index = cuckoo_index.add(later, index)
    met = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in cuckoo_index.members(later, index).collect()}
    assert (met[100], met[101], met[102]) == ((100, 41, True), (6, 2, False), (102, 1, True))

    gone = cuckoo_index.fingerprints(docs(spark, ["hot", "c", "never there"]))
    left = cuckoo_index.withdraw(gone, index)
    assert stored(index) - stored(left) == {(100, 41), (6, 2)} and len(stored(left)) == len(stored(index)) - 2
    again = cuckoo_index.add(gone, left)
    assert {(0, 1), (1, 1), (2, 1)} <= stored(again)


def test_one_of_repeated_rows_stays_and_null_ids_count(spark):
    rows = cuckoo_index.fingerprints(spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y")], "doc_id long, text string"))
    got = cuckoo_index.members(rows, cuckoo_index.add(rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 3, False), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 2, False), ("None", "None", 2, True)]
    none = cuckoo_index.fingerprints(docs(spark, []))
    assert cuckoo_index.members(none, cuckoo_index.add(none)).count() == 0


# Periodic runs --------------------------------------------------------------------

def plain_runs(w):
    """Every lag by itself, and every shorter period tried."""
    out = []
    for q in range(1, len(w) // 3 + 1):
        i = q
        while i < len(w):
            stop = i
            while stop < len(w) and w[stop] == w[stop - q]:
                stop += 1
            start, size = i - q, stop - i + q
            if size >= max(24, 3 * q) and not any(w[start + d:stop] == w[start:stop - d] for d in range(1, q)):
                out.append([start, size, q])
            i = stop + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    r, texts = random.Random(4), []
    for _ in range(250):
        text = []
        while len(text) < r.randint(1, 250):
            text += ([r.choice([b"a", b"b", b"c"]) for _ in range(r.randint(1, 45))] * r.randint(1, 6))[:r.randint(1, 180)]
        texts.append(text)
    sizes = np.array([len(t) for t in texts])
    firsts = np.cumsum(sizes) - sizes
    want = [[int(firsts[i]) + s, n, q] for i, t in enumerate(texts) for s, n, q in plain_runs(t)]
    assert len(want) > 100 and periodic_runs.runs_of(word_hashes([w for t in texts for w in t]), sizes).tolist() == want


def test_runs_are_cut_to_one_period(spark):
    long = " ".join(f"w{i}" for i in range(120_000))
    texts = ["start\n" + "tick tock\n" * 12 + "end", "tick tock " * 11, "x " * 50_000, long, None, "", " \n"]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs(spark, texts)).collect()}
    assert rows[0].text == "start\ntick tock\nend" and [tuple(r) for r in rows[0].runs] == [(1, 24, 2)]
    assert [rows[i].text for i in (1, 2, 3, 4, 5, 6)] == [texts[1], "x ", *texts[3:]] and rows[2].runs[0].length == 50_000
    report = {r.doc_id: r for r in periodic_runs.run_report(periodic_runs.collapse_runs(docs(spark, texts))).collect()}
    assert (report[0].n_runs, report[0].start, report[0].exponent_milli, report[4].n_runs, report[4].start) == (1, 1, 12000, 0, None)
    assert report[4].runs_sha256 == report[4].collapsed_sha256 == report[6].collapsed_sha256
    assert periodic_runs.collapse_runs(docs(spark, [])).count() == 0


# Hard negatives --------------------------------------------------------------------

@pytest.mark.parametrize("blocks", [(32_768, 4_096), (60, 7)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    g = np.random.default_rng(3)
    centres = g.normal(size=(3, 20)) * 0.2 + 0.3
    rows = [(i, (centres[i % 3] + g.normal(size=20) * 0.1).tolist(), i % 3) for i in range(300)]
    rows[5:8] = [(i, rows[4][1], i % 2) for i in (5, 6, 7)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 20, 1), (903, [float("inf")] * 20, 1), (904, [1.0] * 20, None)]
    short = [(905, [0.5] * 3, 2), (910, [], 0)]
    table = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))

    used = rows + short
    ids, labels = np.array([r[0] for r in used]), np.array([r[2] for r in used])
    whole = np.array([np.floor(256 * np.array(r[1] + [0.0] * (20 - len(r[1])))) for r in used]).astype(int)
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        s = whole @ whole[a]
        order = np.lexsort((ids, -s))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            near = [j for j in order if labels[j] != labels[a] and 80 * s[p] <= 100 * s[j] <= 100 * s[p]][:5]
            want += [(ids[a], ids[p], k + 1, ids[j], s[p], s[j]) for k, j in enumerate(near)]
    assert len(want) > 100 and got == sorted(want)


def test_intervals_hold_the_scores_and_rule_rows_out():
    import pandas as pd
    g = np.random.default_rng(1)
    turn = hard_negatives._rotation(48)
    frame = pd.DataFrame({"vec_id": range(400), "label": 0, "anchor": False, "vector": list(g.normal(size=(400, 48)))})
    (coded,) = hard_negatives._encoder(turn, 256)(iter([frame]))
    block, every = hard_negatives._Block(coded, turn), np.arange(400)
    for v in block.vectors[:50].astype(np.int64):
        low, high = block.intervals(slice(0, 400), v)
        scores = block.scores(every, v)
        assert (low <= scores).all() and (scores <= high).all() and (high < scores.max()).mean() > 0.5


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0


# Null ids and clashing names ----------------------------------------------------------

def test_repeated_lines_go_whatever_the_id(spark):
    text = "\n".join(f"line number {i}" for i in range(5))
    rows = [(None, text, "a"), (1, text, "b"), (2, text + "\nmore", "c"), (None, "other\n" + text, "d")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed_spans string"))
    assert got.columns == ["doc_id", "text", "removed_spans"]
    assert sorted((str(r.doc_id), r.text) for r in got.collect()) in (
        [("1", ""), ("2", "more"), ("None", text), ("None", "other")], [("1", ""), ("2", "more"), ("None", ""), ("None", "other\n" + text)])


def test_headers_state_size_and_digest_of_the_whole_payload(spark):
    import base64
    import hashlib
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 100_000]
    pages = spark.createDataFrame([(i, f"u{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for r in warc_archive.page_records(pages).collect():
        body = (html[r.page_id] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == (html[r.page_id] or ""))
        lines = dict(x.split(": ", 1) for x in r.header.split("\r\n")[1:] if x)
        assert lines["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert lines["WARC-Type"] == ("response" if last == r.page_id else "revisit")
        assert int(lines["Content-Length"]) == (len(body) if last == r.page_id else 0)


# The training mix ------------------------------------------------------------------------

def test_texts_come_back_from_the_mix(spark):
    from quayside.llm import mixing
    r = random.Random(8)
    # No text is longer than a block, so it has two parts at most, and the first one's block begins earlier.
    texts = ["  " * (i % 2) + "".join(f"w{r.randrange(99)}" + r.choice([" ", "\n", "\n\n    ", "\t"]) for _ in range(r.randint(1, 14)))
             + "end" * (i % 3) for i in range(90)]
    docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    parts = {}
    start = {x.doc_id: x.start for x in mixing.laid_out(docs)[0].collect()}
    for b in mixing.mixed_blocks(docs, block=16).collect():
        stops, at = list(b.ends), 0
        for k, i in enumerate(b.doc_ids):
            # All documents of a block end in it, but for the last one perhaps.
            stop = stops[k] if k < len(stops) else len(b.text)
            parts.setdefault(i, set()).add((min(start[j] for j in b.doc_ids), b.text[at:stop]))
            assert k >= len(stops) or b.text[stop] == "\n"
            at = stop + 1
    assert {i: "".join(t for _, t in sorted(p)) for i, p in parts.items()} == dict(enumerate(texts))


# Near copies --------------------------------------------------------------------------------

def test_copies_of_members_grow_with_the_outsiders(spark, monkeypatch):
    from quayside.llm import near_dedup
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    for outsiders in (1, 35):
        rows = [(1, i, 0) for i in range(1000)] + [(1, i, i) for i in range(1000, 1000 + outsiders)]
        dealt = near_dedup._in_blocks(spark.createDataFrame(rows, "key long, doc_id long, component long"))
        counts = {r.outside: r["count"] for r in dealt.groupBy("outside").count().collect()}
        assert counts == {False: len(rows) * (outsiders // 10 + 1), True: outsiders * (len(rows) // 10 + 1)}
        met = dealt.where("outside").alias("o").join(dealt.where("not outside").alias("m"), ["key", "block", "other"])
        assert met.select("o.doc_id", "m.doc_id").distinct().count() == met.count() == outsiders * len(rows)


def test_one_of_near_copies_stays_whatever_the_ids(spark):
    import corpus_pipeline
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text, 5), (1, text, 5), (None, text + " more", 5), (None, "another text of some words", 5), (2, "x" * 500_000, 5)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string, component_id long"), "")
    assert kept.columns == ["doc_id", "text", "component_id"] and sorted(len(r.text) for r in kept.collect()) == [26, len(text), 500_000]
