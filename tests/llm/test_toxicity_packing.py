"""Held-out accuracy of toxicity scores, and batches against their laws."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tillroll.llm import packing, toxicity
from tillroll.llm.numbering import numbered

from .rows import prose, table


def labelled(n, seed=1):
    """Made-up texts of which a third hold a made-up insult, some with punctuation."""
    rng, rows, labels = random.Random(seed), [], []
    for i in range(n):
        toxic = rng.random() < 0.33
        words = prose(i + 1000 * seed, rng.randrange(5, 200)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grumbleface", "Nitwhistle,", "DREGLING!", "fopnoodle"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_toxicity_on_held_out_texts(spark):
    rows, labels = labelled(500)
    docs, known = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, known.filter("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == t for i, t in labels[300:]]) > 0.97
    clean = toxicity.without_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(s < 0.5 for s in scores.values())


def test_toxicity_of_pairs_on_held_out_texts(spark):
    """Made-up texts that are toxic only if two made-up words meet; half of the texts with either word are clean."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(900):
        words, held = prose(i, rng.randrange(5, 100)).split(), [w for w in ("glimmerfolk", "thistlewits") if rng.random() < 0.5]
        for w in held:
            words.insert(rng.randrange(len(words)), w)
        rows.append((i, " ".join(words)))
        labels.append((i, int(len(held) == 2)))
    docs = table(spark, rows)
    model = toxicity.fit(docs, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == t for i, t in labels[600:]]) > 0.97


def test_toxicity_of_odd_tables(spark):
    rows = [(1, None), (None, "x"), (2, ""), (2, "y")]
    for labels in ([], [(1, 1), (None, 0), (2, None)], [(1, 1), (2, 0)]):
        model = toxicity.fit(table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score(table(spark, rows), model).count() == 4
        assert toxicity.score(table(spark, []), model).count() == 0


def test_terms_can_act_in_pairs():
    """Two made-up terms that only matter together."""
    model = toxicity.TermModel(np.array([3, 9]), -4.0, np.array([0.0, 0.0]), np.array([[3.0], [3.0]]))
    held = [np.array([0]), np.array([0, 1])]
    x = [model.intercept + model.weights[h].sum() + 0.5 * (model.factors[h].sum() ** 2 - (model.factors[h] ** 2).sum()) for h in held]
    assert x[0] < 0 < x[1]


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(3)
    for n, k in itertools.product((1, 2, 5, 9), (1, 2, 3)):
        longest = np.sort(rng.choice(50, n, replace=False)) + 1
        counts = rng.integers(1, 9, n)
        padded = lambda ends: sum(c * min(e for e in ends if e >= x) for x, c in zip(longest, counts))
        best = min(padded([*e, longest[-1]]) for r in range(k) for e in itertools.combinations(longest[:-1], r))
        ends = packing.optimal_boundaries(longest, counts, k)
        assert len(ends) <= k and ends[-1] == longest[-1] and padded(ends) == best


def test_batches_hold_the_budget(spark):
    lengths = spark.createDataFrame([(i, (i * i) % 700) for i in range(1000)] + [(2000, 9000), (2001, None), (None, 5)], "doc_id long, n_tokens long")
    got = packing.pack(lengths, buckets=5, token_budget=4096).toPandas()
    assert len(got) == 1003 and got.bucket.nunique() <= 5 and (got.n_tokens <= got.padded_to).all()
    for _, b in got.groupby(["bucket", "batch"]):
        assert len(b) * b.padded_to.iloc[0] <= 4096 or len(b) == 1
        assert sorted(b.place) == list(range(len(b)))
    assert packing.pack(lengths.filter("false")).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, null, id % 4) as g")
    for _, part in numbered(rows, "g", "n").toPandas().groupby("g", dropna=False):
        assert sorted(part.n) == list(range(len(part)))
