"""Near-duplicate lines across all documents, by an edit-distance join on segments.

A line is cut into ``edits + 1`` segments.  If another line is within ``edits`` edits, at least one segment occurs in
it unchanged, at a place that the difference of the lengths and the segment's number allow.  So every line is indexed
by its segments, and looks up its own substrings at those places for each length it could be matched with.  Pairs
found are compared by a sketch of their characters, which no pair within the distance fails, and then by a banded
bit-parallel edit distance on the whole lines.

Only hashes travel in the join; the texts of lines are fetched for the pairs that it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.components import connected_components
from seqrec.llm.tables import corpus_table, stored
from seqrec.llm.text import Runs, as_long, code_points, find_runs, mix64, prefix_hashes, slices, substring_hashes

#: Most edits between two lines that count as the same.
EDITS = 2
#: Shorter lines are duplicates only if they are equal: a few edits make another line of them.
FEWEST_CHARACTERS = 20


def lines_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Runs, np.ndarray]:
    """Characters, their running hash, the non-empty lines, and a hash of each line."""
    codes, offsets = code_points(column)
    runs = find_runs(codes != 10, offsets)
    prefix = prefix_hashes(codes)
    return codes, prefix, runs, substring_hashes(prefix, runs.start, runs.end)


def segment(length: np.ndarray, number: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``number`` (from 0) of lines of a length; the last segments take what is left over."""
    size, longer = length // (edits + 1), length % (edits + 1)
    short = edits + 1 - longer
    return number * size + np.maximum(0, number - short), size + (number >= short)


def character_sketch(codes: np.ndarray, runs: Runs) -> np.ndarray:
    """32 bits: whether the characters of each of 32 classes occur an odd number of times.  An edit changes two at most."""
    bits = np.uint32(1) << (codes.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(27))
    if not len(runs.start):
        return np.zeros(0, np.uint32)
    running = np.concatenate([[np.uint32(0)], np.bitwise_xor.accumulate(bits)])
    return running[runs.end] ^ running[runs.start]


def _keys(batches: Iterator[pa.RecordBatch], edits: int, probe: bool) -> Iterator[pa.RecordBatch]:
    """Segment keys of the lines (index side), or those of all lines that they could match (probe side)."""
    for batch in batches:
        for part in slices(batch, "text"):
            codes, prefix, runs, line = lines_of(part.column("text"))
            sketch = character_sketch(codes, runs)
            _, first = np.unique(line, return_index=True)
            first = first[(runs.end - runs.start)[first] >= FEWEST_CHARACTERS]
            start, length = runs.start[first], (runs.end - runs.start)[first]
            found = []
            for less in range(edits + 1) if probe else [0]:
                other = length - less
                for k in range(edits + 1):
                    place, size = segment(other, k, edits)
                    low, high = (max(-k, less - (edits - k)), min(k, less + edits - k)) if probe else (0, 0)
                    for shift in range(low, high + 1):
                        a = place + shift
                        ok = (a >= 0) & (a + size <= length) & (other >= FEWEST_CHARACTERS)
                        at = start[ok] + a[ok]
                        key = mix64(substring_hashes(prefix, at, at + size[ok]) + (other[ok] * (edits + 1) + k).astype(np.uint64))
                        found.append((key, first[ok]))
            key, which = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([as_long(key), as_long(line[which]), pa.array(sketch[which].view(np.int32))], ["key", "line", "sketch"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            codes, _, runs, line = lines_of(part.column("text"))
            breaks = np.concatenate([[0], np.cumsum(codes == 10)])
            _, offsets = code_points(part.column("text"))
            number = breaks[runs.start] - breaks[offsets[runs.row]]
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(runs.row)), pa.array(number.astype(np.int32)), as_long(line)], ["id", "line_no", "line"])


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted lines of each document, as far as it has them."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            lines = (text or "").split("\n")
            rows += [(w["line"], lines[w["line_no"]]) for w in wanted if w["line_no"] < len(lines)]
        line, text = [*zip(*rows)] or [()] * 2
        found = pa.RecordBatch.from_arrays([pa.array(line, pa.int64()), pa.array(text, pa.string())], ["line", "line_text"])
        # Another text with the same id can have another line at that place.
        _, _, runs, hashes = lines_of(found.column("line_text"))
        yield found.take(pa.array(runs.row[hashes.view(np.int64) == found.column("line").to_numpy()[runs.row]]))


def within_edits(left: pa.Array, right: pa.Array, edits: int) -> np.ndarray:
    """Whether each pair of texts is within ``edits`` edits (at most 30).

    All pairs advance by one character of their right text at a time.  A 64-bit word holds the differences between
    neighbouring cells of the column, in a band that moves down by one cell with each character.
    """
    (p, p_at), (t, t_at) = code_points(left), code_points(right)
    m, n = np.diff(p_at), np.diff(t_at)
    swap = m > n
    out = np.abs(m - n) <= edits
    # The pattern is the shorter text of each pair; both sides lie in one array.
    codes = np.concatenate([p, t, [0]])
    a, b = np.where(swap, len(p) + t_at[:-1], p_at[:-1]), np.where(swap, p_at[:-1], len(p) + t_at[:-1])
    m, n = np.minimum(m, n), np.maximum(m, n)
    live = np.flatnonzero(out & (m > 0))
    one, top = np.uint64(1), np.uint64(63)
    plus = np.full(len(m), ~np.uint64(0) << np.uint64(63 - edits))
    minus = np.zeros(len(m), np.uint64)
    cost = np.minimum(m, edits)
    for j in range(int(n[live].max(initial=0))):
        done = n[live] <= j
        out[live[done]] = cost[live[done]] <= edits
        live = live[~done]
        text = codes[b[live] + j]
        match = np.zeros(len(live), np.uint64)
        for d in range(-edits, edits + 1):
            i = j + d
            inside = (i >= 0) & (i < m[live])
            same = inside & (codes[np.where(inside, a[live] + i, 0)] == text)
            match |= same.astype(np.uint64) << np.uint64(63 - edits + d)
        vp, vn = plus[live], minus[live]
        zero = (((match & vp) + vp) ^ vp) | match | vn
        up, down = vn | ~(zero | vp), zero & vp
        past = j - (m[live] - edits)
        bit = np.clip(62 - past, 0, 63).astype(np.uint64)
        along = ((up >> bit) & one).astype(np.int64) - ((down >> bit) & one).astype(np.int64)
        cost[live] += np.where(past < 0, 1 - (zero >> top).astype(np.int64), along)
        zero >>= one
        plus[live], minus[live] = down | ~(zero | up), zero & up
    out[live] = cost[live] <= edits
    return out


def _verified(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = within_edits(batch.column("x"), batch.column("y"), edits)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near))


def similar_lines(texts: DataFrame, places: DataFrame, edits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of different lines, by their hashes, within the edit distance."""
    schema = "key long, line long, sketch int"
    sides = []
    for probe in (False, True):
        keys = texts.mapInArrow(partial(_keys, edits=edits, probe=probe), schema)
        # Copies of a line meet at its keys and are dropped there, before the join.
        sides.append(keys.repartition("key").dropDuplicates(["key", "line"]))
    index, looked_up = (s.toDF("key", x, f"sketch_{x}") for s, x in zip(sides, "ab"))
    close = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= 2 * edits
    pairs = index.join(looked_up, "key").where((F.col("a") != F.col("b")) & close)
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")

    lines = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    first = places.join(lines, "line", "left_semi").groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("at"))
    wanted = first.groupBy("at.id").agg(F.collect_list(F.struct("at.line_no", "line")).alias("wanted"))
    # Of rows that repeat an id, all are searched, and each line is taken where its hash is right.
    found = texts.join(wanted, "id").select("text", "wanted").mapInArrow(_line_texts, "line long, line_text string")
    known = stored(found.dropDuplicates(["line"]), "line-texts")
    x, y = known.toDF("a", "x"), known.toDF("b", "y")
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(partial(_verified, edits=edits), "a long, b long"), "line-links")


def duplicate_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits: int = EDITS) -> DataFrame:
    """For each document, the lines that repeat a line elsewhere, up to ``edits`` edits, links being transitive.

    Of each group of lines the first stays: that of the smallest document id, then of the smallest line number.
    Returns one row per document id: the id column, ``n_lines`` (lines that aren't empty), ``n_links`` (different lines
    that its lines are within the distance of) and ``duplicates`` (numbers of the lines to drop, from 0, in order).

    Null and empty texts have no lines.  Rows that repeat an id are one document whose lines repeat each other.  Rows
    without an id are left out, as nothing could name their lines.  Lines of fewer than 20 characters are duplicates
    only of equal ones.  An empty table gives an empty result.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    places = stored(texts.mapInArrow(_places, "id long, line_no int, line long"), "lines")
    links = similar_lines(texts, places, edits)
    groups = stored(connected_components(links), "line-groups").toDF("line", "group")
    degrees = links.select(F.explode(F.array("a", "b")).alias("line")).groupBy("line").agg(F.count("*").alias("links"))

    distinct = places.groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("first"))
    grouped = distinct.join(groups, "line", "left").join(degrees, "line", "left").withColumn("group", F.coalesce("group", "line"))
    keep = stored(grouped.groupBy("group").agg(F.min("first").alias("kept")), "kept-lines")
    lines = stored(grouped.join(keep, "group").select("line", "kept", F.coalesce("links", F.lit(0)).alias("links")), "line-verdicts")
    judged = places.join(lines, "line")
    repeated = F.when(F.struct("id", "line_no") != F.col("kept"), F.col("line_no"))
    by_document = judged.groupBy("id").agg(F.count("*").alias("n_lines"), F.sum("links").alias("n_links"), F.sort_array(F.collect_list(repeated)).alias("duplicates"))
    everyone = texts.select("id").distinct().join(by_document, "id", "left")
    return everyone.select(F.col("id").alias(id_column), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_links")), F.coalesce("duplicates", F.array().cast("array<int>")).alias("duplicates"))


def document_duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The duplicate lines of every document of the corpus."""
    return duplicate_lines(corpus_table(spark, sf_dir, "documents"))
