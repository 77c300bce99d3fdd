"""Fingerprints and their groups against a plain version in Python."""

import random
import re

import pytest
import xxhash

from tillroll.llm import simhash

from .rows import corpus, table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    own = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if own[b] < own[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    own[a], changed = own[b], True
    return own


def test_fingerprints_and_groups_equal_a_plain_version(spark):
    rows = corpus()
    found = simhash.simhash_duplicates(table(spark, rows + [(None, "no id")])).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert len(found) == len(rows) + 1
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], groups[r.doc_id]), r.doc_id


@pytest.mark.parametrize("bucket", [2, 32])
def test_links_join_what_is_near_also_in_crowded_buckets(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(8):
        centre = rng.getrandbits(64)
        for _ in range(60):
            x = centre
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3])):
                x ^= 1 << bit
            values.add(x)
    prints = dict(enumerate(sorted(values, key=lambda _: rng.random())))
    vertices = spark.createDataFrame([(i, x - 2**64 if x >= 2**63 else x) for i, x in prints.items()], "doc long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_links(vertices).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    own = {d: d for d in prints}

    def top(d: int) -> int:
        while own[d] != d:
            d = own[d]
        return d

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        own[b] = a
    assert {d: top(d) for d in prints} == plain_groups(prints)


def test_an_empty_table_has_no_groups(spark):
    assert simhash.simhash_duplicates(table(spark, [(1, "x")]).limit(0)).count() == 0
