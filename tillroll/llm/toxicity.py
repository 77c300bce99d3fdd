"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words.  A factorization machine also gives each
term a short vector, and the product of two vectors is the weight of both terms
occurring in one text, as an insult next to the mention of a group.  So the terms that it looks at
are those that mark toxic texts alone, and those that do so beside another term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import buffers, row_groups, saved, utf8, words

#: Labelled documents that a model is fitted on at most, chosen by a hash of their doc_id.
MAX_LABELLED = 20_000
#: Hash values of terms.
TERM_BUCKETS = 1 << 22


@dataclass(frozen=True)
class TermModel:
    """A fitted factorization machine: the hashed terms it looks at, their weights and vectors."""
    terms: np.ndarray
    intercept: float
    weights: np.ndarray
    factors: np.ndarray


def _term_rows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and distinct hashed terms of some texts."""
    for i, j in row_groups(offsets):
        codes, first = words(data, offsets[i:j + 1], letters_only=True)
        row = np.repeat(np.arange(i, j), np.diff(first))
        pairs = np.unique(row * TERM_BUCKETS + (codes % np.uint64(TERM_BUCKETS)).astype(np.int64))
        yield pairs // TERM_BUCKETS, pairs % TERM_BUCKETS


def _labelled_terms(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and distinct ``terms`` of labelled documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[] for _ in range(batch.num_rows)]
            for row, term in _term_rows(*buffers(batch.column(2))):
                at = np.flatnonzero(np.diff(row, prepend=-1))
                for r, t in zip(row[at], np.split(term, at[1:])):
                    terms[r] = t
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(terms, pa.list_(pa.int64()))], ["doc_id", "label", "terms"])

    # The number of labels is bounded by MAX_LABELLED, so the texts needn't be moved.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).join(F.broadcast(labels), "doc_id")
    return rows.select("doc_id", "label", "text").mapInArrow(run, "doc_id long, label double, terms array<long>")


def _xlogx(n: Column) -> Column:
    return F.coalesce(n * F.log(n), F.lit(0.0))


def _paired(texts: DataFrame, terms: np.ndarray, min_documents: int, min_gain: float) -> np.ndarray:
    """Those of the sorted ``terms`` that tell toxic texts from others beside another term.

    Every pair that occurs in ``min_documents`` texts is tested.  In a pair, each
    term must say something that the other doesn't: among the texts with either
    one, the presence of the other explains labels by ``min_gain`` nats or more.
    ``texts`` has ``toxic`` and ascending distinct ``terms``.
    """
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column(1)
                values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
                at = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
                hit = terms[at] == values
                ends = np.concatenate([[0], np.cumsum(hit)])[offsets - offsets[0]]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[hit], pa.int32()))], ["toxic", "terms"])

    # At most MAX_LABELLED texts, as numbers of terms: some ten megabytes, which every task gets.
    held = texts.select("toxic", "terms").mapInArrow(known, "toxic boolean, terms array<int>").toArrow()
    toxic = held["toxic"].to_numpy()
    lists = held["terms"].take(pa.array(np.argsort(~toxic, kind="stable"))).combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    numbers, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    offsets, n, n_toxic = offsets - offsets[0], len(terms), int(toxic.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ends, border = numbers.astype(np.int64), np.repeat(offsets[1:], np.diff(offsets)), offsets[n_toxic]
        places, total, marked = np.argsort(values, kind="stable"), np.bincount(values, minlength=n), np.bincount(values[:border], minlength=n)
        first = np.concatenate([[0], np.cumsum(total)])
        logs = np.arange(len(offsets)) * np.log(np.maximum(np.arange(len(offsets)), 1))
        unsure = lambda count, hits: logs[count] - logs[hits] - logs[count - hits]
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for i in batch.column(0).to_pylist():
                # Early terms have more terms after them, so each task gets early and late ones.
                i = n - 1 - i // 2 if i % 2 else i // 2
                start = places[first[i]:first[i + 1]] + 1
                end = ends[start - 1]
                after = np.concatenate([values[a:b] for a, b in zip(start.tolist(), end.tolist())])
                both, hits = np.bincount(after, minlength=n), np.bincount(after[:(end - start)[start <= border].sum()], minlength=n)
                j = np.flatnonzero(both >= min_documents)
                both, hits = both[j], hits[j]
                gain = lambda t: unsure(total[t], marked[t]) - unsure(both, hits) - unsure(total[t] - both, marked[t] - hits)
                j = j[np.minimum(gain(i), gain(j)) >= min_gain]
                if len(j):
                    found += [np.array([i]), j]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], ["term"])

    pairs = texts.sparkSession.range(0, n, 1, 1 + n // 1000).mapInArrow(run, "term long").distinct().toArrow()
    return terms[pairs["term"].to_numpy()]


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, min_documents: int = 5, min_deviations: float = 6.0) -> TermModel:
    """Fits a model to ``labels`` (``doc_id``, ``toxic`` of 0 or 1).

    At most MAX_LABELLED labels are used; ``usable`` may exclude some.  The
    model looks at terms that occur in ``min_documents`` labelled documents or
    more and whose share of toxic documents, alone or beside some other term, is
    at least ``min_deviations`` standard deviations from what is expected without
    them; other terms would add noise to long texts.  Null labels and doc_ids are left out; without
    any labels the model gives every text a score of 0.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("label")).dropna()
    if usable is not None:
        labels = labels.filter(usable)
    sample = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    rows = saved(_labelled_terms(docs, saved(sample, "labels")), "labelled-terms")
    total, toxic = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    share = (toxic or 0) / max(total, 1)
    none = TermModel(np.zeros(0, np.int64), float(np.log((share + 1e-6) / (1 - share + 1e-6))) if total else -40.0, np.zeros(0), np.zeros((0, 1)))
    if not 0 < share < 1:
        return none
    # Copies of one text say no more than the text itself.
    each = rows.groupBy(F.xxhash64("terms").alias("text")).agg(F.first("terms").alias("terms"), F.avg("label").alias("label"))
    each = saved(each.withColumn("toxic", F.col("label") >= 0.5), "labelled-texts")
    counted = each.select("label", "toxic", F.explode("terms").alias("term")).groupBy("term") \
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"), F.count_if("toxic").alias("hits")).filter(F.col("n") >= min_documents)
    counted = saved(counted, "term-counts")
    deviations = F.abs(F.col("rate") - share) / F.sqrt(F.lit(share * (1 - share)) / F.col("n"))
    # Each document has few terms this far from chance, so this list stays short.
    terms = np.array([r.term for r in counted.filter(deviations >= min_deviations).select("term").collect()], np.int64)
    # A gain of d * d / 2 nats is as unlikely by chance as d deviations.  No other term
    # can explain more about a term's texts than there is to explain.
    min_gain = min_deviations**2 / 2
    unsure = _xlogx(F.col("n")) - _xlogx(F.col("hits")) - _xlogx(F.col("n") - F.col("hits"))
    open_terms = np.sort(counted.filter(unsure >= min_gain).select("term").toArrow()["term"].to_numpy())
    if len(open_terms):
        terms = np.concatenate([terms, _paired(each, open_terms, min_documents, min_gain)])
    terms = np.unique(terms)
    if not len(terms):
        return none
    held = CountVectorizerModel.from_vocabulary([str(t) for t in terms], inputCol="terms", outputCol="features").setBinary(True)
    points = saved(held.transform(rows.select("label", F.col("terms").cast("array<string>").alias("terms"))).select("label", "features"), "term-features")
    fm = FMClassifier(factorSize=4, maxIter=60, stepSize=0.3, regParam=1e-4, seed=3).fit(points)
    return TermModel(terms, float(fm.intercept), fm.linear.toArray(), fm.factors.toArray())


def _scores(model: TermModel, column: pa.Array) -> np.ndarray:
    data, offsets = buffers(column)
    x = np.full(len(column), model.intercept)
    if len(model.terms):
        sums, squares = (np.zeros((len(column), model.factors.shape[1])) for _ in range(2))
        for row, term in _term_rows(data, offsets):
            at = np.minimum(np.searchsorted(model.terms, term), len(model.terms) - 1)
            hit = model.terms[at] == term
            row, at = row[hit], at[hit]
            np.add.at(x, row, model.weights[at])
            np.add.at(sums, row, model.factors[at])
            np.add.at(squares, row, model.factors[at] ** 2)
        x += 0.5 * (sums**2 - squares).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score(docs: DataFrame, model: TermModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1 (likely toxic), of every row of ``docs``.

    Whole texts are read; null and empty ones get the score of a text without
    known terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: TermModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without rows whose score reaches the threshold.  Other rows, also those
    with null texts, stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            kept = batch.filter(pa.array(_scores(model, text) < threshold))
            yield kept.select(range(batch.num_columns - 1))

    return docs.select("*", utf8().alias("_utf8")).mapInArrow(run, docs.schema)
