"""Runs of words that repeat with a period, in whole texts, and texts without the repeats.

A run is a stretch of consecutive words in which words ``q`` apart are the same, for its smallest period ``q``; it holds
at least two periods and ``MIN_WORDS`` words, and neither neighbouring word continues it.  Loops of a generator, menus
and boilerplate that was pasted over and over show up as runs.

The search is by recursive frequency splitting.  Each word of a run occurs twice in it, and so does each phrase of
``PHRASE_WORDS`` words.  A word that is too rare within its segment therefore belongs to no run and splits the segment;
the words left are counted again in the smaller segments, until nothing changes.  The segments that survive are scanned
lag by lag.  A run with a lag of ``m`` to ``2m`` repeats at least ``m`` words, among them a whole aligned block of half
that length, so only lags at which such a block recurs are followed to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.text import SPACE, Runs, find_runs, lists, mix64, prefix_hashes, slices, substring_hashes, text_buffer

MIN_WORDS = 12
#: A run of at least twelve words repeats at least six of them one period later.
PHRASE_WORDS = MIN_WORDS // 2


@dataclass
class PeriodicRuns:
    """Runs of all texts of a slice, by start and then period; words are numbered through the slice."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _window_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    start = np.arange(max(0, len(prefix) - size))
    return substring_hashes(prefix, start, start + size)


def _frequent(words: np.ndarray, segment: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a phrase of ``size`` words that occurs at least twice within their segment."""
    hashes = words if size == 1 else _window_hashes(prefix_hashes(words), size)
    inside = np.flatnonzero(segment[: len(hashes)] == segment[size - 1 :])
    key = hashes[inside] ^ mix64(segment[inside].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order] = np.append(same, False) | np.append(False, same)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, inside[repeated], 1)
    np.add.at(edges, inside[repeated] + size, -1)
    return np.cumsum(edges[:-1]) > 0


def split_by_frequency(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to runs, in order, and the segment of each.

    ``words`` are hashes, ``text`` numbers the text that each belongs to.
    """
    place, segment = np.arange(len(words)), text
    for size in (1, PHRASE_WORDS):
        while len(place) >= size:
            left = _frequent(words[place], segment, size)
            after, text_of = place[left], segment[left]
            new = np.ones(len(after), bool)
            new[1:] = (np.diff(after) > 1) | (text_of[1:] != text_of[:-1])
            number = np.cumsum(new) - 1
            long_enough = np.bincount(number)[number] >= MIN_WORDS if len(number) else np.zeros(0, bool)
            stable = left.all() and long_enough.all()
            place, segment = after[long_enough], number[long_enough]
            if stable:
                break
    return (place, segment) if len(place) >= MIN_WORDS else (place[:0], segment[:0])


def _common_length(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (``step`` 1) or before them (-1) are the same, ``limit`` at most."""

    def equal(size: np.ndarray) -> np.ndarray:
        if step > 0:
            return substring_hashes(prefix, a, a + size) == substring_hashes(prefix, b, b + size)
        return substring_hashes(prefix, a - size, a) == substring_hashes(prefix, b - size, b)

    low, high = np.zeros(len(a), np.int64), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = equal(middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _inside_known(found: list[np.ndarray], size: int, a: np.ndarray, b: np.ndarray, block: int) -> np.ndarray:
    """Whether a run found at a smaller lag explains why the blocks at ``a`` and ``b`` are the same.

    If that run holds both blocks and its period divides their distance, the longer lag gives the same run again.
    """
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    if not len(start):
        return np.zeros(len(a), bool)
    order = np.argsort(end, kind="stable")
    start, end, period = start[order], end[order], period[order]
    furthest = np.full(size, -1)
    np.maximum.at(furthest, start, np.arange(len(start)))
    run = np.maximum.accumulate(furthest)[a]
    return (run >= 0) & (end[run] >= b + block) & ((b - a) % period[run] == 0)


def scan_lags(words: np.ndarray, segment: np.ndarray) -> PeriodicRuns:
    """All runs within segments of consecutive words."""
    prefix = prefix_hashes(words)
    first = np.searchsorted(segment, segment, side="left")
    last = np.searchsorted(segment, segment, side="right")
    size = last - first
    found = []
    lag = 1
    while len(size) and 2 * lag <= size.max():
        # Lags from ``lag`` to ``2 * lag - 1``: at least ``repeat`` words in a row occur again one lag later.
        repeat = max(lag, MIN_WORDS - 2 * lag + 1)
        block = (repeat + 1) // 2
        hashes = _window_hashes(prefix, block)
        start = np.flatnonzero(size >= max(MIN_WORDS, 2 * lag))
        start = start[start + block <= last[start]]
        key = hashes[start]
        order = np.lexsort((start, key))
        start, key = start[order], key[order]
        # Rank of each block among all, so that one sorted list finds the blocks with the same words in a range.
        group = np.cumsum(np.append(False, key[1:] != key[:-1])) * np.int64(2 * len(words) + 2 * lag)
        sorted_places = group + start
        aligned = np.flatnonzero(start % block == 0)
        low = np.searchsorted(sorted_places, sorted_places[aligned] + lag)
        high = np.searchsorted(sorted_places, sorted_places[aligned] + 2 * lag)
        hits = high - low
        a = np.repeat(start[aligned], hits)
        b = start[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(int(hits.sum()))]
        new = (segment[a] == segment[b]) & ~_inside_known(found, len(words), a, b, block)
        a, b = a[new], b[new]
        left = _common_length(prefix, a, b, a - first[a], -1)
        right = _common_length(prefix, a, b, last[b] - b, 1)
        runs = np.stack([a - left, b + right, b - a])
        found.append(runs[:, runs[1] - runs[0] >= np.maximum(MIN_WORDS, 2 * runs[2])])
        lag *= 2
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Stretches found at a multiple of their period have the same two ends as the run itself.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return PeriodicRuns(start[order], (end - start)[order], period[order])


def periodic_runs(words: np.ndarray, text: np.ndarray) -> PeriodicRuns:
    """All runs of the words (hashes) of many texts."""
    place, segment = split_by_frequency(words, text)
    runs = scan_lags(words[place], segment)
    return PeriodicRuns(place[runs.start], runs.length, runs.period)


def _joined_words(data: np.ndarray, words: Runs, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of all rows, joined by one space within a row, and each row's offset in them."""
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    follows = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)
    edges = np.zeros(len(data) + 1, np.int64)
    edges[start] += 1
    np.add.at(edges, end, -1)
    inside = np.cumsum(edges[:-1]) > 0
    # A word that another one follows has white space after it, which becomes the space between them.
    data = data.copy()
    data[end[follows]] = 0x20
    inside[end[follows]] = True
    size = end - start + follows
    return data[inside], np.append(0, np.cumsum(size))[np.searchsorted(row, np.arange(len(words.offsets)))]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            data, offsets = text_buffer(rows.column("text"))
            words = find_runs(~SPACE[data], offsets)
            runs = periodic_runs(substring_hashes(prefix_hashes(data), words.start, words.end), words.row)
            repeats = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(repeats, runs.start + runs.period, 1)
            np.add.at(repeats, runs.start + runs.length, -1)
            kept, ends = _joined_words(data, words, np.cumsum(repeats[:-1]) == 0)
            row = words.row[runs.start]
            fields = [pa.array(x) for x in (runs.start - words.offsets[row], runs.length, runs.period)]
            found = lists(pa.StructArray.from_arrays(fields, ["start", "length", "period"]), np.bincount(row, minlength=rows.num_rows))
            collapsed = pa.LargeStringArray.from_buffers(rows.num_rows, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found, collapsed], ["doc_id", "runs", "collapsed"])


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row: all runs of its whole text, and the text without repeats.

    ``runs`` holds each run's first word (from 0), length and period in words, by start and then period.  ``collapsed``
    is the text's words joined by one space, without those that lie in a run after its first period.  Null and empty
    texts, and texts of white space alone, have no runs and collapse to the empty string.  Repeated rows and rows
    without an id stay as they are, an empty table gives no rows, and other columns are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """Per text of ``repeated_runs``: the number of runs, the longest one, and checksums of all runs and of the rest.

    Of equally long runs the first counts, then the one of the smallest period.  Without runs its columns are null.
    """
    negative = F.transform("runs", lambda r: F.struct((-r.length).alias("length"), r.start.alias("start"), r.period.alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.col("longest")
    return found.withColumn("longest", F.array_min(negative)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.start.alias("start"),
        (-longest.length).alias("length"),
        longest.period.alias("period"),
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
