"""Periodic runs against a plain search of all periods."""

import random
from hashlib import sha256

from tillroll.llm import periodic_runs as P

from .rows import corpus, table


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            n = i - start + q
            shorter = any(all(words[start + k] == words[start + k + r] for k in range(n - r)) for r in range(1, q))
            if n >= max(6, 4 * q) and not shorter:
                found.append((start, n, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, n, q in runs for i in range(start + q, start + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng: random.Random) -> str:
    """Made-up text of short stretches that repeat."""
    words = []
    while rng.random() < 0.85:
        words += [rng.choice("ab") + rng.choice("xyz") for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 8)
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = corpus() + [(1000 + i, looping(rng)) for i in range(400)] + [(2000, "a " * 5), (2001, "a " * 6), (2002, "A a " * 4), (None, "b b b b b b b")]
    rows += [(2003, " ".join(f"w{i % 997}" for i in range(9000)))]
    found = P.periodic_runs(table(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        words = (texts[r.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        if len(words) < 5000:
            assert [tuple(x) for x in r.runs] == plain_runs(words), r.doc_id
        assert r.collapsed == plain_collapse(words, [tuple(x) for x in r.runs])
    long = next(r for r in found if r.doc_id == 2003)
    assert [tuple(x) for x in long.runs] == [(0, 9000, 997)]


def test_digests_name_the_run_that_repeats_most(spark):
    rows = [(1, "x " + "a b " * 5 + "y " + "c " * 9), (2, "c " * 7 + "y " + "d " * 7), (3, "no run here"), (4, None)]
    found = {r.doc_id: r for r in P.run_digests(P.periodic_runs(table(spark, rows))).collect()}
    assert found[1][1:6] == (2, 12, 9, 1, 9000)
    assert found[2][1:6] == (2, 0, 7, 1, 7000)
    assert found[1].runs_sha256 == sha256(b"1,10,2\n12,9,1\n").hexdigest()
    assert found[1].collapsed_sha256 == sha256(b"x a b y c").hexdigest()
    assert found[3][1:6] == (0, None, None, None, None) and found[3].runs_sha256 == sha256(b"").hexdigest()
    assert found[4].collapsed_sha256 == sha256(b"").hexdigest()


def test_an_empty_table_has_no_runs(spark):
    assert P.periodic_runs(table(spark, [(1, "x")]).limit(0)).count() == 0
