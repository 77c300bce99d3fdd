"""Exact and near duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import exact_duplicates, near_duplicates, repeated_passages
from tillroll.llm import components
from tillroll.llm.components import connected_components, merged_components

from .rows import corpus, prose, table


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_near(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("leaf", [24, 3])
def test_near_duplicates_match_brute_force(spark, leaf):
    rows = corpus()
    got = near_duplicates.near_duplicates(table(spark, rows), shingle_words=4, leaf=leaf, depth=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_near(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0
    text = prose(1, 30)
    got = near_duplicates.near_duplicates(table(spark, [(None, text), (None, None), (5, text), (5, text), (3, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    docs = table(spark, corpus())
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns and left.filter("doc_id between 160 and 171").count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(80, 70), (70, 90)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {**{i: 1 for i in range(1, 61)}, 70: 70, 80: 70, 90: 70}


def test_links_of_a_dense_group_shrink_to_one_a_node(spark, monkeypatch):
    links = spark.range(100).selectExpr("id % 2 AS part", "id AS a").crossJoin(spark.range(100).toDF("b")).filter("a != b and a % 2 = b % 2").select("a", "b")
    fewer = components._fewer(links.coalesce(1).toDF("u", "v")).collect()
    assert sorted((r.u, r.v) for r in fewer) == [(i, i % 2) for i in range(2, 100)]
    monkeypatch.setattr(components, "LINKS_TOGETHER", 7)
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: i % 2 for i in range(100)}


def test_links_that_one_task_can_hold_take_one_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "saved", lambda df, name, save=components.saved: written.append(name) or save(df, name))
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "a long, b long").repartition(8)
    assert {r.component for r in connected_components(chain).collect()} == {1}
    assert written == ["links", "links", "components"]


def test_sets_of_other_documents_are_not_moved(spark, capsys):
    sets = spark.range(50).select(F.col("id").alias("doc"), F.lit(bytes(8)).alias("hashes"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates._few_confirmed(spark.createDataFrame([(1, 2)], "a long, b long"), sets, 80).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_groups_grow_by_further_links(spark):
    table = lambda links: spark.createDataFrame(links, "a long, b long")
    groups = connected_components(table([(5, 6), (6, 7), (2, 3), (8, 9)]))
    assert {r.node: r.component for r in merged_components(groups, table([(7, 3), (1, 4), (5, 6)])).collect()} == {5: 2, 6: 2, 7: 2, 2: 2, 3: 2, 8: 8, 9: 8, 1: 1, 4: 1}
    assert {r.node: r.component for r in merged_components(groups, table([])).collect()} == {5: 5, 6: 5, 7: 5, 2: 2, 3: 2, 8: 8, 9: 8}


@pytest.mark.parametrize("limit", [1 << 25, 2000])
def test_exact_duplicates_match_brute_force(spark, limit):
    rows = corpus() + [(None, "one two"), (7, prose(7, 40 + 49)), (None, "lonely")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    got = exact_duplicates.exact_duplicates(table(spark, rows), table_bytes=limit).collect()
    want = sorted((i or 0, max(x or 0 for x in groups[lower(t)]), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) and all((r.doc_id or 0) == (r.keep_id or 0) for r in got if r.kept)
    assert exact_duplicates.exact_duplicates(table(spark, [])).count() == 0


def test_keeping_one_exact_copy(spark):
    rows = [(1, "Aa"), (2, "aA"), (2, "aA"), (3, None), (4, ""), (5, "b")]
    docs = table(spark, rows)
    left = exact_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns and sorted((r.doc_id, r.text) for r in left.collect()) == [(2, "aA"), (4, ""), (5, "b")]
    # A doc_id that stands for two texts keeps only the one that is the last of its group.
    left = exact_duplicates.keep_one_of_each(table(spark, [(5, "a"), (5, "b"), (9, "B")]))
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(5, "a"), (9, "B")]


def brute_repeats(rows, length, first_stays):
    seen = defaultdict(list)
    for i, t in sorted(rows):
        raw = (t or "").encode()
        for k in range(len(raw) - length + 1):
            seen[raw[k:k + length]].append((i, k))
    gone = defaultdict(set)
    for places in seen.values():
        for i, k in places[1:] if first_stays else places if len(places) > 1 else []:
            gone[i].update(range(k, k + length))
    return gone


@pytest.mark.parametrize("length,together", [(400, 1 << 19), (64, 1 << 19), (64, 300)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, length, together):
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
    rows = corpus()
    gone = brute_repeats(rows, length, False)
    got = {r.doc_id: r for r in repeated_passages.repeat_digests(table(spark, rows), length).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        raw = (t or "").encode()
        kept = bytes(b for k, b in enumerate(raw) if k not in gone[i])
        spans = sum(k - 1 not in gone[i] for k in gone[i])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(raw), len(gone[i]), spans), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert {k for start, end in got[i].removed for k in range(start, end)} == set(gone[i])


def test_first_copies_of_passages_stay(spark):
    rows = corpus()
    docs = table(spark, rows).withColumns({"repeats": F.lit("own"), "start": F.lit(1)})
    gone = brute_repeats(rows, 200, True)
    left = repeated_passages.without_repeats(docs, 200)
    assert left.columns == docs.columns
    got = {r.doc_id: r for r in left.collect()}
    for i, t in rows:
        raw = (t or "").encode()
        kept = bytes(b for k, b in enumerate(raw) if k not in gone[i])
        if gone[i] and not kept:
            assert i not in got
        elif not gone[i]:
            assert got[i].text == t
        else:
            assert abs(len(got[i].text.encode()) - len(kept)) <= 8 and got[i].n_chars == len(got[i].text)
    assert repeated_passages.without_repeats(table(spark, []), 200).count() == 0
    assert repeated_passages.without_repeats(table(spark, [(None, prose(1, 90)), (None, None), (1, prose(1, 90))]), 200).count() == 3
