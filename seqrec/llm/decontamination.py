"""Benchmark passages in documents: q-gram filtering in diagonal bands, then banded alignment.

Texts are compared as characters in lower case (A-Z) with each run of ASCII white space as one space.  A passage of
``m`` characters that occurs with at most ``k`` edits keeps at least ``m - q + 1 - k * q`` of its q-grams (the q-gram
lemma), and their diagonals (place in the document less place in the passage) differ by at most ``k``.  So shared
q-grams are counted in overlapping bands of diagonals ``2 * (k + 1)`` wide, and only a band that reaches the bound is
aligned.  The alignment is exact within the band and gives the passage's place and number of edits.

Passages are sent to the tasks in blocks of a fixed number of characters, whatever the size of the benchmark; every
block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.tables import corpus_table
from seqrec.llm.text import code_points, prefix_hashes, slices, substring_hashes

#: Length of the shared character runs that are counted.
Q = 10
#: Edits allowed for each 100 characters of a passage.
EDITS_PER_100 = 8
#: Characters of passages that are sent to the tasks at once.
BLOCK_CHARS = 1_000_000
#: Bytes of documents that are searched at once.  A search takes about a hundred bytes of memory for each.
SEARCHED_BYTES = 1 << 19
_FILTER_BITS = 22

SCHEMA = "id long, item_id long, edits long, start long, end long"


def normalized(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters to compare, each row's offset in them, and each character's place in its original text."""
    codes, offsets = code_points(column)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    drop = space.copy()
    drop[1:] &= space[:-1]
    drop[offsets[:-1][offsets[:-1] < len(codes)]] = False
    if len(drop):
        drop[0] = False
    keep = np.flatnonzero(~drop)
    row_start = np.repeat(offsets[:-1], np.diff(offsets))
    return np.where(space, 32, codes)[keep], np.searchsorted(keep, offsets), (np.arange(len(codes)) - row_start)[keep]


@dataclass
class Passages:
    """A block of benchmark passages with an index of their q-grams."""

    ids: list[int]
    codes: list[np.ndarray]
    budget: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @classmethod
    def index(cls, ids: list[int], texts: list[str], edits_per_100: int) -> Passages | None:
        codes, offsets, _ = normalized(pa.array(texts, pa.string()))
        parts = [codes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        parts = [p[int(len(p) > 0 and p[0] == 32) : len(p) - int(len(p) > 1 and p[-1] == 32)] for p in parts]
        kept = [k for k, p in enumerate(parts) if len(p) >= Q]
        if not kept:
            return None
        parts = [parts[k] for k in kept]
        length = np.array([len(p) for p in parts])
        budget = np.minimum(length * edits_per_100 // 100, (length - Q) // Q)
        grams = [gram_hashes(p) for p in parts]
        item = np.repeat(np.arange(len(parts)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls([ids[k] for k in kept], parts, budget, length - Q + 1 - budget * Q, grams[order], item[order], place[order], present)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(codes) - Q + 1))
    return substring_hashes(prefix_hashes(codes), at, at + Q)


def shared_grams(codes: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Each place in ``codes`` whose q-gram a passage has, with that gram's index entry."""
    grams = gram_hashes(codes)
    at = np.flatnonzero(passages.present[grams >> np.uint64(64 - _FILTER_BITS)])
    first, last = (np.searchsorted(passages.grams, grams[at], side) for side in ("left", "right"))
    count = last - first
    entry = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    return np.repeat(at, count), entry


def align(passage: np.ndarray, text: np.ndarray, low: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``passage`` into a part of ``text`` that starts on one of ``width`` diagonals from ``low``.

    Returns the edits and the part's bounds, or None beyond the budget.  Column ``d`` of a row is diagonal ``low + d``.
    A part that equals the passage needs no table, and the table ends at the first row that is beyond the budget as a
    whole, as costs never fall from row to row.
    """
    for start in range(max(low, 0), min(low + width, len(text) - len(passage) + 1)):
        if np.array_equal(text[start : start + len(passage)], passage):
            return 0, start, start + len(passage)
    far = len(passage) + len(text) + 1
    steps = np.arange(width)
    cost = np.where((low + steps >= 0) & (low + steps <= len(text)), 0, far)
    origin = low + steps
    for i, wanted in enumerate(passage):
        at = low + steps + i
        inside = (at >= 0) & (at < len(text))
        same = np.zeros(width, bool)
        same[inside] = text[at[inside]] == wanted
        through = np.where(inside, cost + ~same, far)
        without = np.append(cost[1:] + 1, far)
        best = np.minimum(through, without)
        source = np.where(through <= without, origin, np.append(origin[1:], 0))
        # A character of the text that the passage lacks moves one diagonal up at the cost of one edit.
        run = np.minimum.accumulate((best - steps) * width + steps)
        cost, origin = run // width + steps, source[run % width]
        at_next = at + 1
        cost = np.where((at_next >= 0) & (at_next <= len(text)), cost, far)
        if cost.min() > budget:
            return None
    d = int(np.argmin(cost))
    if cost[d] > budget:
        return None
    return int(cost[d]), int(origin[d]), low + d + len(passage)


def _find(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    passages: Passages = shared.value
    # Added to every diagonal, so that none is negative, nor any band's number.
    shift = max(len(p) for p in passages.codes) + int(passages.budget.max()) + 1
    for batch in batches:
        for part in slices(batch, "text", SEARCHED_BYTES):
            codes, offsets, origin = normalized(part.column("text"))
            at, entry = shared_grams(codes, passages)
            row = np.searchsorted(offsets, at, side="right") - 1
            inside = at + Q <= offsets[row + 1]
            at, entry, row = at[inside], entry[inside], row[inside]
            item = passages.item[entry]
            step = passages.budget[item] + 1
            diagonal = at - offsets[row] - passages.place[entry] + shift
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            bands_each = len(codes) + 2 * shift
            key = (row * len(passages.ids) + item) * bands_each + diagonal // step
            bands, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            item_of = bands // bands_each % len(passages.ids)
            for band in bands[counts >= passages.needed[item_of]].tolist():
                pair, number = divmod(band, bands_each)
                r, k = divmod(pair, len(passages.ids))
                if found.get((r, k), (1,))[0] == 0:
                    continue  # Bands overlap, and nothing is better than no edits.
                step_k = int(passages.budget[k]) + 1
                text = codes[offsets[r] : offsets[r + 1]]
                hit = align(passages.codes[k], text, number * step_k - shift, 2 * step_k, int(passages.budget[k]))
                if hit and hit < found.get((r, k), (len(text) + 1,)):
                    found[r, k] = hit
            ids = part.column("id")
            places = [(r, k, e, origin[offsets[r] + s], origin[offsets[r] + t - 1] + 1) for (r, k), (e, s, t) in found.items()]
            columns = list(zip(*places)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(columns[0], pa.int64())), pa.array([passages.ids[k] for k in columns[1]], pa.int64()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["id", "item_id", "edits", "start", "end"],
            )


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.where("text IS NOT NULL").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits_per_100: int = EDITS_PER_100) -> DataFrame:
    """Every document that holds a whole benchmark passage, up to ``edits_per_100`` edits for each 100 characters.

    Returns one row per document and passage: the id column, ``item_id``, ``edits``, and ``start`` and ``end`` of the
    place with the fewest edits (the first of equal ones) in the original text's characters.

    Null and empty texts on either side match nothing, nor do passages of fewer than ten characters, which say
    nothing about where a text comes from.  Repeated rows give repeated results; a row without an id is reported with
    a null id.  An empty table on either side gives an empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = []
    for ids, passages in _blocks(benchmark.select(F.col("item_id").cast("long"), "text")):
        index = Passages.index(ids, passages, edits_per_100)
        if index:
            parts.append(texts.mapInArrow(partial(_find, shared=spark.sparkContext.broadcast(index)), SCHEMA))
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SCHEMA)
    return found.withColumnRenamed("id", id_column)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark passages that the corpus holds, with their documents and places."""
    return benchmark_passages(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))


def _without_passages(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = np.ones(batch.num_rows, bool)
        numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], ["id", "text"])
        for found in _find(iter([numbered]), shared):
            clean[found.column("id").to_numpy()] = False
        yield batch.filter(pa.array(clean))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; the columns stay as they are.

    Each row is judged by its own text, whatever its id is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs
    for ids, passages in _blocks(benchmark.select(F.col("item_id").cast("long"), "text")):
        index = Passages.index(ids, passages, EDITS_PER_100)
        if index:
            kept = kept.mapInArrow(partial(_without_passages, shared=spark.sparkContext.broadcast(index)), docs.schema)
    return kept
