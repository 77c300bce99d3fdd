"""Removing passages that occur more than once, by longest-previous-factor arrays.

A window of ``min_bytes`` bytes is repeated if the same bytes start anywhere
else.  Sorting every suffix of a large corpus isn't needed to find them: each
window names one of its substrings (of half its length, the one with the least
hash) as its anchor, so equal windows have equal anchors.  Spark counts anchors
and their surroundings, the bytes of all windows that can name them.
Surroundings that recur whole are settled by that count.  Those that share an
anchor but differ are sorted as suffixes: within a run of suffixes that agree on
``min_bytes`` bytes, a previous or next smaller position is an earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import buffers, prefix_codes, row_groups, saved, span_hashes, utf8

#: Bytes whose suffixes are sorted together.  An anchor with more has its windows parted by longer anchors.
SORTED_TOGETHER = 1 << 19


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    rows = np.full((-(-len(values) // width), width), np.uint64(2**64 - 1))
    rows.reshape(-1)[:len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchors(docs: DataFrame, min_bytes: int) -> DataFrame:
    """One row per anchor: the span [start, end) of its surroundings, where in it the
    anchor lies (``lead``), and hashes of the anchor and of its surroundings."""
    size = min_bytes // 2
    reach = min_bytes - size
    low = np.uint64(2**32 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            for i, j in row_groups(offsets):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                sums, starts = prefix_codes(part), np.arange(len(part) - size + 1)
                ranked = (span_hashes(sums, starts, starts + size) & ~low) | starts.astype(np.uint64)
                least = (_window_minima(ranked, reach + 1) & low).astype(np.int64)
                # Windows that lie within one row, of which each anchor is taken once.
                row = np.repeat(np.arange(j - i), np.diff(at))[:len(least)]
                inside = np.arange(len(least)) + min_bytes <= at[row + 1]
                p, row = least[inside], row[inside]
                new = np.concatenate([[True], (p[1:] != p[:-1])])
                p, row = p[new], row[new]
                left, right = np.maximum(at[row], p - reach), np.minimum(at[row + 1], p + min_bytes)
                around = span_hashes(sums, left, right) ^ (p - left).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + i)), *(pa.array(x) for x in (left - at[row], right - at[row], p - left)),
                     *(pa.array(x.view(np.int64)) for x in (span_hashes(sums, p, p + size), around))],
                    ["doc_id", "start", "end", "lead", "anchor", "around"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")) \
               .filter((F.length("text") >= min_bytes) & F.col("doc_id").isNotNull()) \
               .mapInArrow(run, "doc_id long, start long, end long, lead long, anchor long, around long")


def _recurring(rows: DataFrame) -> DataFrame:
    """Rows whose anchor occurs elsewhere, with: ``same``, how many share the
    surroundings; ``first``, whether this is the first of them; ``mixed``, whether
    the anchor has other surroundings too.

    All three are aggregates that are joined back, so that the rows of a passage
    that very many documents share are dealt to several tasks.
    """
    rows, place = saved(rows, "anchors"), F.struct("doc_id", "start")
    again = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("mixed")).filter("n > 1")
    shared = saved(rows.join(again.select("anchor", "mixed"), "anchor"), "recurring-anchors")
    alike = shared.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("same"), F.min(place).alias("_first"))
    return shared.join(alike, ["anchor", "around"]).withColumn("first", F.col("_first") == place) \
                 .drop("_first").filter("same > 1 or mixed").select(*rows.columns, "same", "first", "mixed")


def _settled(rows: DataFrame) -> DataFrame:
    """Spans of surroundings that recur whole; ``earlier``: they also occur before."""
    return rows.filter("same > 1").select("doc_id", "start", "end", (~F.col("first")).alias("earlier"))


def _parted(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Two rows for each row, one per half of the windows that hold its anchor.  The
    windows of a half share more bytes, which become the half's anchor."""
    mid = F.floor((F.col("low") + F.col("high")) / 2)
    halves = F.explode(F.array(F.struct(F.col("low").alias("l"), mid.alias("h")), F.struct((mid + 1).alias("l"), F.col("high").alias("h"))))
    cut = rows.filter("low < high").select("*", halves.alias("half")).select("*", "half.l", "half.h") \
              .withColumn("from", F.greatest(F.lit(0), F.col("lead") - F.col("h"))) \
              .withColumn("to", F.least(F.length("bytes"), F.col("lead") - F.col("l") + min_bytes)) \
              .filter((F.col("lead") >= F.col("l")) & (F.col("to") - F.col("from") >= min_bytes))
    part = lambda a, b: F.substring("bytes", (a + 1).cast("int"), (b - a).cast("int"))
    shared = part(F.col("lead") - F.col("l"), F.col("lead") - F.col("h") + min_bytes)
    inner = part(F.col("from"), F.col("to"))
    return cut.select("doc_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"),
                      (F.col("lead") - F.col("from")).alias("lead"), F.xxhash64("anchor", "l", "h", shared).alias("anchor"),
                      F.xxhash64(inner, F.col("lead") - F.col("from")).alias("around"), F.col("l").alias("low"), F.col("h").alias("high"),
                      inner.alias("bytes"))


def prefix_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``length`` bytes, by prefix doubling, and
    where each run of suffixes with equal such prefixes begins.

    ``length`` is at least 8.  Suffixes that are already alone aren't sorted again.
    """
    n, done = len(data), 7
    key, padded = np.zeros(n, np.uint64), np.concatenate([data, np.zeros(done, np.uint8)])
    for i in range(done):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n + length, np.int64)
    rank[n:] = -1
    while True:
        begins = np.flatnonzero(new)
        rank[order] = np.repeat(begins, np.diff(np.append(begins, n)))
        if done == length:
            return order, begins
        step = min(done, length - done)
        crowded = np.flatnonzero(~new | ~np.append(new[1:], True))
        live = order[crowded]
        after = rank[live + step]
        turn = np.argsort(rank[live] * np.int64(n + 1) + after + 1, kind="stable")
        order[crowded] = live = live[turn]
        after, own = after[turn], rank[live]
        new[crowded] = np.concatenate([[True], (after[1:] != after[:-1]) | (own[1:] != own[:-1])])[:len(crowded)]
        done += step


def matches(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the longest previous factor at each position has ``length`` bytes or
    more, and whether a later position matches as far.

    ``places`` are the positions in the corpus that the bytes come from (-1: no
    window starts here); a place that occurs twice doesn't match itself.
    """
    order, begins = prefix_runs(data, length)
    run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
    there = places[order]
    smallest = np.minimum.reduceat(np.where(there < 0, np.iinfo(np.int64).max, there), begins)
    largest = np.maximum.reduceat(there, begins)
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order], later[order] = (there >= 0) & (smallest[run] < there), (there >= 0) & (largest[run] > there)
    return earlier, later


def _windows_to_spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The union of windows [s, s + length) of sorted starts, as maximal spans."""
    if not len(starts):
        return starts, starts
    cut = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length


def _compared(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Spans of repeated windows in surroundings that share an anchor but differ."""
    def sort_together(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[1:3])
        number = {d: i for i, d in enumerate(dict.fromkeys(r[1] for r in rows))}
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        places = np.full(len(data), -1, np.int64)
        at = 0
        for _, doc, start, text in rows:
            n = len(text) - min_bytes + 1
            places[at:at + n] = (number[doc] << 40) + start + np.arange(n)
            at += len(text)
        earlier, later = matches(data, places, min_bytes)
        ids, out = np.array(list(number)), []
        for kind, hit in ((True, earlier), (False, later & ~earlier)):
            a, b = _windows_to_spans(np.unique(places[hit]), min_bytes)
            out.append(pa.RecordBatch.from_arrays([pa.array(ids[a >> 40]), pa.array(a & (2**40 - 1)), pa.array(b & (2**40 - 1)), pa.array([kind] * len(a), pa.bool_())],
                                                  ["doc_id", "start", "end", "earlier"]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_TOGETHER and row[0] != last:
                    yield from sort_together(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]), row[0]
        if held:
            yield from sort_together(held)

    ordered = rows.select("anchor", "doc_id", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "doc_id long, start long, end long, earlier boolean")


def _with_bytes(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of each row's surroundings, cut from its document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    of = rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "lead", "anchor", "around")).alias("wanted"))
    each = texts.join(of, "doc_id").select("doc_id", "text", F.explode("wanted").alias("w"))
    return each.select("doc_id", "w.*", F.expr("substring(text, int(w.start + 1), int(w.end - w.start))").alias("bytes"))


def repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Spans of bytes covered by windows of ``min_bytes`` bytes that start elsewhere too.

    Returns ``doc_id``, ``start``, ``end`` and ``earlier``: whether the windows
    of this span also occur before it, by doc_id and position.  Spans may
    overlap.  Matches don't cross documents.  Null and short texts have none,
    and rows without a doc_id take no part; a row that repeats another's doc_id
    and text counts as a copy of the same place.
    """
    found = saved(_recurring(anchors(docs, min_bytes)), "shared-anchors")
    spans = _settled(found)
    rows = saved(_with_bytes(found.filter("mixed and first"), docs), "surroundings") \
        .withColumns({"low": F.lit(0).cast("long"), "high": F.lit(min_bytes - min_bytes // 2).cast("long")})
    while True:
        sizes = rows.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size"))
        large = saved(sizes.filter(F.col("size") > 8 * SORTED_TOGETHER).select("anchor"), "large-anchors")
        if large.isEmpty():
            return spans.unionByName(_compared(rows, min_bytes))
        spans = spans.unionByName(_compared(rows.join(large, "anchor", "left_anti"), min_bytes))
        parts = saved(_recurring(_parted(rows.join(large, "anchor"), min_bytes)), "parted-anchors")
        spans = spans.unionByName(_settled(parts))
        rows = parts.filter("mixed and first").drop("same", "first", "mixed")


def _merged(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Maximal spans covered by some spans, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return zip(starts[new].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist())


def mark_repeats(docs: DataFrame, min_bytes: int = 400, keep_first: bool = True, name: str = "repeats") -> DataFrame:
    """``docs`` with a column ``name``, in place of any that it had: per row the spans of
    UTF-8 bytes that repeat a passage, null for none.  With ``keep_first`` a passage's
    first copy isn't among them."""
    spans = repeated_spans(docs, min_bytes)
    if keep_first:
        spans = spans.filter("earlier")
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(name))
    docs = docs.drop(name)
    return docs.join(lists, "doc_id", "left").select(*docs.columns, name)


def without_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``.

    A passage's first copy stays.  Characters that a passage covers only in part
    stay too.  A document of which nothing is left is dropped; ``n_chars``,
    where there is one, is counted anew.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(0).to_pylist(), batch.column(1)):
                if spans.is_valid and len(spans):
                    raw, out, at = text.encode(), [], 0
                    pairs = spans.values
                    for a, b in _merged(*(pairs.field(i).to_numpy() for i in (0, 1))):
                        while a < b and raw[a] & 0xC0 == 0x80:
                            a += 1
                        while a < b < len(raw) and raw[b] & 0xC0 == 0x80:
                            b -= 1
                        out.append(raw[at:a])
                        at = b
                    text = b"".join([*out, raw[at:]]).decode() or None
                texts.append(text)
            rest = [c for c in batch.schema.names if c not in ("_text", "_repeats")]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *(batch.column(c) for c in rest)], ["_text", *rest])

    marked = mark_repeats(docs, min_bytes, name="_repeats")
    own = [c for c in docs.columns if c != "text"]
    rows = marked.select(F.col("text").cast("string").alias("_text"), "_repeats", F.col("_repeats").isNotNull().alias("_cut"), *own)
    cut = rows.mapInArrow(run, rows.drop("_repeats").schema).filter("not _cut or _text is not null")
    if "n_chars" in own:
        cut = cut.withColumn("n_chars", F.when(F.col("_cut"), F.length("_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.withColumnRenamed("_text", "text").select(*docs.columns)


def repeat_digests(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """What removing every copy of repeated passages, the first included, leaves.

    Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    spans), ``kept_sha256`` of the bytes that are left, and ``removed``, the removed
    spans as (start, end).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, at, gone, digest = memoryview(text.as_buffer()), 0, [], sha256()
                if spans.is_valid and len(spans):
                    for a, b in _merged(*(spans.values.field(i).to_numpy() for i in (0, 1))):
                        digest.update(text[at:a])
                        gone.append({"start": a, "end": b})
                        at = b
                digest.update(text[at:])
                rows.append((len(text), sum(g["end"] - g["start"] for g in gone), len(gone), digest.hexdigest(), gone))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    marked = mark_repeats(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_bytes, keep_first=False)
    return marked.select("doc_id", utf8().alias("text"), "repeats") \
                 .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, end: long>>")
