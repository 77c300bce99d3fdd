"""Finding and collapsing periodic runs of words, by suffix automata with link-cut access.

A run repeats a stretch of words over and over, as boilerplate and looping
generators do.  The prefixes of a text are appended one by one.  In the tree of
the text's suffix automaton, the path from a prefix to the root holds all its
suffixes; access recolours it with the prefix's end, segment by segment.  A
segment's old colour is where its suffixes ended last.  If that is no further
back than they are long, they repeat at once: a square, which is extended to its
run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import buffers, mix, prefix_codes, row_groups, span_hashes, utf8, word_spans

#: A run repeats its period so many times at least, and has so many words at least.
MIN_PERIODS, MIN_WORDS = 4, 6


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and lengths of the automaton of ``words``, and the state of each prefix."""
    follow, link, length, prefixes, last = [{}], [-1], [0], [], 0
    for word in words:
        state = len(link)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            to = follow[at][word]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                twin = len(link)
                follow.append(follow[to].copy())
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and follow[at].get(word) == to:
                    follow[at][word] = twin
                    at = link[at]
                link[to] = link[state] = twin
        prefixes.append(state)
        last = state
    return link, length, prefixes


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of squares that end at each word, every run's smallest period among them.

    Each coloured path of the suffix tree is a splay tree ordered by depth; its
    root has the colour.  ``up`` of a root leads to the path above.
    """
    up, length, prefixes = _suffix_tree(words)
    n = len(up)
    left, right, colour = [-1] * n, [-1] * n, [-1] * n

    def splay(x: int) -> None:
        while True:
            p = up[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            turns = (p, x) if inner and (left[g] == p) == (left[p] == x) else (x, x) if inner else (x,)
            for y in turns:
                q = up[y]
                above = up[q]
                if left[q] == y:
                    child = left[q] = right[y]
                    right[y] = q
                else:
                    child = right[q] = left[y]
                    left[y] = q
                if child >= 0:
                    up[child] = q
                up[q], up[y] = y, above
                if above >= 0:
                    if left[above] == q:
                        left[above] = y
                    elif right[above] == q:
                        right[above] = y
                colour[y] = colour[q]

    for i, state in enumerate(prefixes):
        below, x = -1, state
        while x >= 0:
            splay(x)
            ended = colour[x]
            if ended >= 0 and i - ended <= length[x]:
                yield i, i - ended
            if right[x] >= 0:
                colour[right[x]] = ended
            right[x] = below
            below, x = x, up[x]
        colour[below] = i


def _equal_ahead(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` and from ``j`` on agree, going by ``step`` (1 or -1)."""
    total, size = 0, 16
    while True:
        if step > 0:
            x, y = words[i + total:i + total + size], words[j + total:j + total + size]
        else:
            x, y = (words[max(0, k - total - size + 1):max(0, k - total + 1)][::-1] for k in (i, j))
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        if len(differ):
            return total + int(differ[0])
        total += n
        if n < size:
            return total
        size *= 4


def _stretches(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Row and span of stretches that hold all runs: elsewhere, groups of three words don't
    recur soon enough for a period to repeat MIN_PERIODS times."""
    n = len(words) - 2
    if n < 1:
        return
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    odd = np.uint64(0x9E3779B97F4A7C15)
    code = mix((words[:n] * odd ^ words[1:n + 1]) * odd ^ words[2:]) ^ mix(row[:n].astype(np.uint64) * odd)
    order = np.argsort(code, kind="stable")
    gap = np.full(n, n + 3)
    same = code[order[1:]] == code[order[:-1]]
    gap[order[1:][same]] = (order[1:] - order[:-1])[same]
    gap[row[:n] != row[2:]] = n + 3
    held = np.flatnonzero(gap <= n)
    while len(held):
        begins = np.flatnonzero(np.append(True, (np.diff(held) > 1) | np.diff(row[held]).astype(bool)))
        sizes = np.diff(np.append(begins, len(held)))
        # A run of L words and period q leaves L - q - 2 such groups in a row, each at most q after its like.
        fits = (MIN_PERIODS - 1) * gap[held] <= np.repeat(sizes, sizes) + 2
        if fits.all():
            reach = (sizes + 2) // (MIN_PERIODS - 1)
            starts, ends, rows = held[begins], held[begins] + sizes + 2, row[held[begins]]
            yield from _joined(rows, np.maximum(starts - reach, first[rows]), ends)
            return
        held = held[fits]


def _joined(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans of each row, those that overlap as one."""
    open_span = None
    for row, a, b in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        if open_span and open_span[0] == row and a <= open_span[2]:
            open_span = (row, min(a, open_span[1]), max(b, open_span[2]))
            continue
        if open_span:
            yield open_span
        open_span = (row, a, b)
    if open_span:
        yield open_span


def _runs(words: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Per row with any: its runs as (start, length, period), in order."""
    found: dict[int, set[tuple[int, int, int]]] = {}
    for row, a, b in _stretches(words, first):
        own, seen = words[first[row]:first[row + 1]], {}
        base = a - int(first[row])
        for end, period in squares(words[a:b].tolist()):
            end += base
            if seen.get(period, -1) >= end:
                continue
            start = end - 2 * period + 1
            start -= _equal_ahead(own, start - 1, start - 1 + period, -1) if start else 0
            seen[period] = end = end + _equal_ahead(own, end + 1, end + 1 - period, 1)
            if end - start + 1 >= max(MIN_WORDS, MIN_PERIODS * period):
                found.setdefault(row, set()).add((start, end - start + 1, period))
    return {row: sorted(runs, key=lambda r: (r[0], r[2])) for row, runs in found.items()}


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text without those that repeat a run's first period."""
    kept = text.split()
    gone = np.zeros(len(kept) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return b" ".join([kept[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text without their repetitions.

    A run is a stretch of words that repeats its smallest period MIN_PERIODS times
    or more, has MIN_WORDS words or more, and that no neighbouring word extends.
    Words are runs without ASCII white space, numbered from 0.  Returns one row per
    row of ``docs``: ``doc_id``; ``runs``, an array of (start, length, period) by
    start, then period; and ``collapsed``, the words that no run holds after its
    first period, joined by one blank.  Null and empty texts have no runs and
    collapse to an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            runs, texts = [], []
            for i, j in row_groups(offsets):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                starts, ends, first = word_spans(part, at)
                found = _runs(span_hashes(prefix_codes(part), starts, ends), first)
                raw = part.tobytes()
                for row in range(j - i):
                    runs.append(found.get(row, []))
                    texts.append(_collapsed(raw[at[row]:at[row + 1]], runs[-1]))
            named = [[dict(zip(("start", "length", "period"), r)) for r in of] for of in runs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, kind), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")) \
               .mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: how many runs, the one that repeats most, and digests of runs and text.

    ``exponent_milli`` is how often that run repeats its period, in thousandths.
    Ties go to the smaller start, then the smaller period.
    """
    rank = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("turns"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    best = F.array_min(rank)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"_best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * _best.length DIV _best.period").alias("exponent_milli"),
        digest(F.concat_ws("", lines)).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
