"""License scan, filter audit and importance resampling against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import jobs
from tidemark.llm.filter_audit import text_counts
from tidemark.llm.importance import crc32_of_all, resampled
from tidemark.llm.license_rules import rules
from tidemark.llm.license_scan import Scanner

# Made-up texts; the license lines among them copy the usual wording.
LINES = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0, cc-by-nc",
         "GNU General Public License, version 3.", "PRICES $5 | 10%", "ÄÖ ß\x00x\x1cy", "DAS IST MIT UNS", "under the\nmit\tlicense"]


def documents(seed=4):
    rnd = random.Random(seed)
    rows = []
    for i in range(160):
        words = rnd.choices([f"w{k}" for k in range(rnd.choice((5, 400)))], k=rnd.choice((3, 30, 250)))
        if i % 3 == 0:
            words.insert(rnd.randrange(len(words)), rnd.choice(LINES))
        rows.append((i * 7 % 1009, " ".join(words), f"s{i % 3}"))
    rows += [(2000 + i, rows[i % 4][1], "s1") for i in range(30)]
    rows += [(3000 + i, t, None) for i, t in enumerate([None, "", " \n", *LINES, "x " * 20_000, "y" * 300])]
    return rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """The documents with an extra column, a benchmark and labels, with nulls among them."""
    path = tmp_path_factory.mktemp("texts")
    ids, texts, sources = zip(*documents())
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": texts, "source": sources, "part": ["clash"] * len(ids)}),
                   os.path.join(path, "documents.parquet"))
    pq.write_table(pa.table({"item_id": [1, 2, 3], "text": ["w1 w2 w3 w3", None, "W7"]}), os.path.join(path, "benchmark.parquet"))
    pq.write_table(pa.table({"doc_id": pa.array([*ids[::2], None], pa.int64()), "quality": [k % 2 for k, _ in enumerate(ids[::2])] + [None],
                             "toxic": [int(k % 5 == 0) for k, _ in enumerate(ids[::2])] + [1]}), os.path.join(path, "labels.parquet"))
    return str(path)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_license_phrases_and_words_match_plain_search(spark, folder):
    got = {r.doc_id: r for r in jobs.document_licenses(spark, folder).collect()}
    assert len(got) == len(documents())
    for i, text, _ in documents():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for phrase, label in jobs.LICENSE_PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        r, starts, labels = got[i], [k for k, _ in places], sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score == 0) == (not r.labels)


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl-2.1"]),
    ("This library is under the GNU Lesser General Public License, version 3.", ["lgpl-3"]),
    ("Apache License 2.0; CC BY-NC-SA 4.0; GPLv3", ["apache-2", "cc-by-nc-sa", "gpl-3"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ["mit"]),
    ("Dual licensed under the BSD 3-Clause license or the Mozilla Public License v2.0", ["bsd-3", "mpl-2"]),
    ("Wir gehen mit dem Hund; general public opinion; boost the apache helicopter", []),
])
def test_signatures_name_the_license(text, labels):
    assert [d[0] for d in Scanner({}).scan(text.encode())[2]] == labels


@pytest.mark.parametrize("part", range(4))
def test_every_match_holds_a_word_of_each_gate(part):
    """The gates never hide a match: texts made from each pattern pass them."""
    for rule in rules()[part::4]:
        @settings(max_examples=5, deadline=None, database=None)
        @given(st.from_regex(rule.pattern.pattern.decode().replace("(?= )", " ").replace("(?! provided)", "").replace("[^ ]", "[a-z]"), fullmatch=True))
        def passes(text):
            assert all(gate & set(text.split()) for gate in rule.gates), (rule.label, text)
        passes()


def test_text_counts_match_python():
    texts = ["", None, "a b", "a", "b ", " B#", *LINES, "é é é", "a\x0bb\x1fc  ", ""]
    words = lambda t: re.findall("[^\x20\x09-\x0D]+", t or "")
    want = [[len(words(t)), len(set(words(t))), len(re.findall("[A-Z]", t or "")), len(re.findall("[#$%&*|]", t or "")), len(t or "")] for t in texts]
    assert text_counts(pa.array(texts)).tolist() == want
    assert text_counts(pa.array(texts).slice(3, 5)).tolist() == want[3:8]
    assert text_counts(pa.array([], pa.string())).tolist() == []


def test_filter_audit_matches_running_every_order(spark, folder):
    labels = {r["doc_id"]: r for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    first, rows = {}, []
    for i, text, source in documents():
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in documents():
        text = text or ""
        w = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        mark = labels.get(i, {})
        rows.append((source or "", {f for f, bad in fails.items() if bad}, mark.get("quality") == 1, mark.get("toxic") == 1))
    want, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {r[0] for r in rows}:
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                failing = [r for r in rows if r[0] == part and f in r[1]]
                here = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removals[part, f] += len(here)
                want[part, order, step] = (len(left), len(here), len(failing) - len(here), sum(r[1] == {f} for r in failing),
                                           sum(r[2] for r in here), sum(r[3] for r in here))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in jobs.filter_audit(spark, folder).collect()}
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_crc_matrices_equal_zlib():
    rnd = random.Random(1)
    features = [rnd.randbytes(rnd.choice((0, 1, 5, 5, 5, 64, 65, 900))) for _ in range(300)]
    assert crc32_of_all(features).tolist() == [zlib.crc32(f) for f in features]
    assert crc32_of_all([]).tolist() == []


def features_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_plain_weights(spark, folder, longest):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    rows = [(i, *features_of(text, longest)) for i, text, _ in documents()]
    corpus = Counter(bucket(f) for _, _, fs in rows for f in fs)
    target = Counter(bucket(f) for t in ("w1 w2 w3 w3", "W7") for f in features_of(t, longest)[1])
    s, t = corpus.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    scored = []
    for i, words, fs in rows:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in fs)
        scored.append((i, len(words), len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:10 * len(able) // 100], 1)}
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    got = jobs.benchmark_like_documents(spark, folder) if longest == 1 else resampled(read("documents"), read("benchmark"), 10)
    assert {tuple(r) for r in got.collect()} == {(i, n, w, x, rank.get(i)) for i, _, n, w, x in scored}
    assert len(rank) > 5


def test_empty_tables_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert resampled(empty, empty, 10).count() == 0
    odd = spark.createDataFrame([(None, "a b", None), (None, "a b", None), (5, "a b", "s"), (5, "a b", "s"), (6, None, "s")], empty.schema)
    assert [r["rank"] for r in resampled(odd, empty, 50, fewest_words=1).orderBy("rank", "doc_id").collect()].count(None) == 3
    from tidemark.llm.filter_audit import audited_filters
    labels = spark.createDataFrame([(5, 1, 0), (5, None, 1)], "doc_id long, quality int, toxic int")
    assert audited_filters(empty, labels).count() == 0
    e_first = {r.part: r for r in audited_filters(odd, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert {p: (r.kept, r.removed) for p, r in e_first.items()} == {"": (2, 0), "s": (3, 0)}
