"""URL verdicts, shards and fingerprints."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, sharding, url_filter

from .rows import corpus, prose, table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_hosts_paths_and_rules(spark):
    urls = {1: "http://A.Example.NET/en/1?x=/", 2: "https://example.net/de", 3: "http://notexample.com/de/", 4: "x://example.com/de/#a", 5: "x://b.org/fr/", 6: "x://b.org/fr",
            7: None, 8: "", 9: "no-scheme/net/", 10: "http://a.net", 11: "http://a.com?u=http://b.net/", 12: "http://xnet/"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string")
    model = url_filter.fit(pages.select("url").withColumn("label", url_filter.F.lit(0)))
    got = {r.page_id: tuple(r)[1:] for r in url_filter.verdicts(pages, RULES, model).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[2] == ("example.net", "/de", "net/", "block")
    assert [got[i][2] for i in range(3, 13)] == [None, "example.com/de/", "org/fr/", None, None, None, None, None, None, None]
    assert got[7][:2] == got[8][:2] == got[9][:2] == ("", "") and got[11][:2] == ("a.com", "")
    assert {got[i][3] for i in (3, 7, 9)} == {"allow"}


def test_trees_on_held_out_urls(spark):
    """Made-up URLs; unwanted ones are long, with many digits and parameters."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        bad = rng.random() < 0.4
        tail = f"{rng.randrange(10**9)}?a={rng.randrange(10**6)}&b={i}" if bad else rng.choice(["news", "about", "team"])
        rows.append((i, f"https://{'x-' * bad}site{i % 50}.{rng.choice(['com', 'org'])}/{tail}", int(bad)))
    urls = spark.createDataFrame(rows, "page_id long, url string, label int")
    model = url_filter.fit(urls.filter("page_id < 900"))
    judged = model.judge(urls.filter("page_id >= 900")).collect()
    assert len(judged) == 600 and np.mean([r.unwanted == r.label for r in judged]) > 0.97
    assert url_filter.verdicts(urls.filter("false"), {}, url_filter.fit(urls.filter("false"))).count() == 0


def test_suffix_rates_are_those_of_all_labelled_urls(spark, monkeypatch):
    """Made-up URLs, many more than the trees are fitted on."""
    monkeypatch.setattr(url_filter, "MAX_LABELLED", 40)
    rows = [(f"http://site{i}.{'com' if i % 20 else 'rare'}/{i}", int(i % 20 == 0 or i % 3 == 0)) for i in range(600)]
    model = url_filter.fit(spark.createDataFrame(rows, "url string, label int"))
    rate = np.mean([label for _, label in rows])
    got = {r.suffix: r.suffix_rate for r in model.suffixes.collect()}
    assert set(got) == {"com", "rare"}
    for suffix, found in got.items():
        own = [label for url, label in rows if f".{suffix}/" in url]
        assert abs(found - (sum(own) + 10 * rate) / (len(own) + 10)) < 1e-9


def test_shards(spark):
    rows = [(i, t) for i, t in enumerate([None, "", "é"] + ["x" * (i % 9) for i in range(6000)])] + [(None, "a"), (None, None), (5, "again")]
    got = sharding.assign(table(spark, rows), 24).toPandas()
    assert len(got) == len(rows) and set(got.shard) == set(range(24)) and got["size"].sum() == sum(len((t or "").encode()) + 8 for _, t in rows)
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {24} and 0.025 < len(moved) / len(got) < 0.057
    assert max(Counter(got.shard).values()) < 1.35 * len(rows) / 24
    assert sharding.assign(table(spark, []), 3).count() == 0


def test_weights_move_keys_between_changed_subtrees_only(spark):
    tree, heavier = sharding.even_tree(24), sharding.even_tree(24)
    heavier[1][2][9] = 3.0
    keys = spark.range(40_000)
    after = sharding.descend(keys, "id", heavier).select("id", *[F.col(c).alias(f"new_{c}") for c in ("region", "rack", "shard")])
    got = sharding.descend(keys, "id", tree).join(after, "id").toPandas()
    moved = got[got.region != got.new_region]
    assert set(moved.new_region) == {1} and set(moved.new_shard) == set(range(8, 16))
    stayed = got[got.region == got.new_region]
    moved = stayed[stayed["rack"] != stayed.new_rack]
    assert set(moved.new_rack) == {2} and set(moved.new_shard) == {8, 9, 10, 11}
    stayed = stayed[stayed["rack"] == stayed.new_rack]
    assert set(stayed.new_shard[stayed["shard"] != stayed.new_shard]) == {9}
    share = got.new_shard.value_counts(normalize=True)
    assert abs(share[9] - 3 / 26) < 0.01 and abs(share[0] - 1 / 26) < 0.005


def test_fingerprints_find_shared_passages():
    texts = [prose(i, 400).encode() for i in range(6)]
    texts += [b"\xc3\xa9 a new beginning " + texts[0], texts[1][:2000] + texts[2][2000:], b"", b"a", b"ab" * 500, texts[0]]
    prints = fingerprints.fingerprints(*fingerprints._joined(texts))
    like = lambda a, b: fingerprints.likeness(prints[a], prints[b])
    assert like(0, 11) == 1 and like(0, 6) > 0.85 and 0.2 < like(1, 7) < 0.95
    assert max(like(i, j) for i in range(6) for j in range(i)) < 0.15
    alone = [fingerprints.fingerprints(*fingerprints._joined([t]))[0] for t in texts]
    assert (np.array(alone) == prints).all()


def test_edited_texts_and_neighbours(spark):
    rows = corpus() + [(None, "nobody")]
    got = {r.doc_id: r for r in fingerprints.edit_trial(table(spark, rows), parts=4).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    own = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(table(spark, rows)).collect()}
    for (i, t), (j, after) in zip(order, order[1:] + order[:1]):
        t, after, r = t or "", after or "", got[i]
        edited = t[:len(t) - len(t) // 3] + after[:len(t) // 3]
        assert (r.n_chars, r.edited_sha256, r.fingerprint) == (len(t), hashlib.sha256(edited.encode()).hexdigest(), own[i])
        same = np.mean([own[i][k:k + 4] == own[j][k:k + 4] for k in range(0, 256, 4)])
        assert abs(r.near_next - same) < 1e-9
    assert fingerprints.edit_trial(table(spark, []), parts=3).count() == 0
