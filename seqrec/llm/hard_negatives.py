"""Hard negatives for contrastive training: rows of another label that score high, but clearly below a positive.

Every anchor has a few positives, its best rows of the same label.  A positive allows negatives within a window of
shares of its own score, so an anchor's windows overlap.  Their upper limits cut the scores into disjoint slots.  One
pass over the rows keeps the best few negatives of each slot, first per task, then over all tasks.  In falling order of
score the slots form one short list per anchor, and each window is answered by the part of it that begins at its own
upper limit.

Anchors meet all rows in blocks: one block of anchors at a time goes to all tasks, each task multiplies it with its own
rows, and only the best few of each anchor leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.tables import stored

#: Vector components are cut to whole multiples of 1 / SCALE, so that scores are exact.
SCALE = 256
#: Anchors of one broadcast block: 16 MB of 64 components each.
ANCHORS_PER_BLOCK = 65_536
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE, _BUFFERED = 1024, 2048, 2_000_000


def _whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of whole numbers (shorter ones end with zeros), and which of them are complete and finite."""
    offsets, valid = column.offsets.to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    size = np.where(valid, np.diff(offsets), 0)
    row = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    values = flat[offsets[:-1][row] + within]
    out = np.zeros((len(size), int(size.max(initial=1))))
    out[row, within] = np.floor(SCALE * values)
    valid &= np.bincount(row, ~np.isfinite(values), len(size)) == 0
    return out, valid


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, in the narrowest type that holds them."""
    width = min(anchors.shape[1], rows.shape[1])
    bound = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * width
    if bound < 2**53:
        kind = np.float32 if bound < 2**24 else np.float64
        return anchors[:, :width].astype(kind) @ rows[:, :width].astype(kind).T
    whole = np.frompyfunc(int, 1, 1)
    return whole(anchors[:, :width]) @ whole(rows[:, :width]).T


class Best:
    """The ``keep`` best rows (higher scores, then smaller ids) of each anchor's slots among all rows seen so far."""

    def __init__(self, anchors: int, slots: int, keep: int, floor: np.ndarray):
        self.slots, self.keep = slots, keep
        #: Scores below an anchor's floor can't enter any of its slots, nor those below a slot's own limit that slot.
        self.floor = floor.astype(np.float64)
        self.limit = np.full(anchors * slots, -np.inf)
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        key = anchor * self.slots + slot
        good = score >= self.limit[key]
        self.parts.append((key[good], score[good].astype(np.int64), vec_id[good]))
        self.size += int(good.sum())
        if self.size > _BUFFERED:
            self.shrink()

    def shrink(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.parts:
            return (np.zeros(0, np.int64),) * 3
        key, score, vec_id = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((vec_id, -score, key))
        key, score, vec_id = key[order], score[order], vec_id[order]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        last = rank == self.keep - 1
        self.limit[key[last]] = score[last]
        # What misses the lowest slot's limit misses all slots.
        self.floor = np.maximum(self.floor, self.limit[self.slots - 1 :: self.slots])
        kept = rank < self.keep
        self.parts = [(key[kept], score[kept], vec_id[kept])]
        self.size = int(kept.sum())
        return self.parts[0]


def _positives(block: dict, rows: slice, score: np.ndarray, label: np.ndarray, best: Best):
    found = (score >= best.floor[rows, None]) & (block["label"][rows, None] == label[None, :])
    anchor, row = np.nonzero(found)
    return anchor, row, np.zeros(len(anchor), np.int64)


def _negatives(block: dict, rows: slice, score: np.ndarray, label: np.ndarray, best: Best):
    upper = block["upper"][rows]
    found = (score >= best.floor[rows, None]) & (score <= upper[:, :1]) & (block["label"][rows, None] != label[None, :])
    anchor, row = np.nonzero(found)
    # Slot k lies between the upper limits k and k + 1, which fall from the first to the last.
    return anchor, row, (upper[anchor] >= score[anchor, row][:, None]).sum(axis=1) - 1


def _search(batches: Iterator[pa.RecordBatch], shared, choose: Callable, slots: int, keep: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's slots among one task's rows."""
    block = shared.value
    anchors = len(block["anchor_id"])
    best = Best(anchors, slots, keep, block["floor"])
    shrunk = False
    for batch in batches:
        vectors, valid = _whole_vectors(batch.column("embedding"))
        vec_id, label = batch.column("vec_id").to_numpy()[valid], batch.column("label").to_numpy()[valid]
        vectors = vectors[valid]
        for at in range(0, len(vectors), _ROWS_AT_ONCE):
            part = slice(at, at + _ROWS_AT_ONCE)
            for first in range(0, anchors, _ANCHORS_AT_ONCE):
                rows = slice(first, first + _ANCHORS_AT_ONCE)
                score = _scores(block["vector"][rows], vectors[part])
                anchor, row, slot = choose(block, rows, score, label[part], best)
                other = vec_id[part][row] != block["anchor_id"][rows][anchor]
                anchor, row, slot = anchor[other], row[other], slot[other]
                best.add(anchor + first, slot, score[anchor, row], vec_id[part][row])
            if not shrunk:
                best.shrink()
                shrunk = True
    key, score, vec_id = best.shrink()
    columns = [block["anchor_id"][key // slots], (key % slots).astype(np.int32), vec_id, score]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])


def _best_of_all(vectors: DataFrame, anchors: DataFrame, blocks: int, choose: Callable, slots: int, keep: int, name: str) -> DataFrame:
    """Send one block of anchors after the other to all rows, and keep the best of all tasks' results."""
    context = vectors.sparkSession.sparkContext
    results = []
    for number in range(blocks):
        table = anchors.where(F.col("block") == number).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        whole, valid = _whole_vectors(table.column("embedding").combine_chunks())
        block = {"anchor_id": table.column("anchor_id").to_numpy()[valid], "label": table.column("label").to_numpy()[valid], "vector": whole[valid]}
        if "upper" in table.column_names:
            upper = table.column("upper").combine_chunks().flatten().to_numpy().reshape(-1, slots)[valid]
            block |= {"upper": upper, "floor": table.column("lower").to_numpy()[valid]}
        else:
            block["floor"] = np.full(int(valid.sum()), -np.inf)
        shared = context.broadcast(block)
        search = partial(_search, shared=shared, choose=choose, slots=slots, keep=keep)
        results.append(stored(vectors.mapInArrow(search, "anchor_id long, slot int, vec_id long, score long"), name))
        shared.destroy()
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, slot int, vec_id long, score long, rank int")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _share(score: Column, percent: int) -> Column:
    """The largest whole number up to a percentage of a score."""
    return F.floor(score.cast("decimal(20,0)") * percent / 100).cast("long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its ``positives`` best rows of its label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` chooses the anchors.  A row's score is its
    inner product with the anchor in whole multiples of 1/256 per component; equal scores go by the smaller id.  A
    negative scores ``low_percent`` to ``high_percent`` of its positive.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; pairs without negatives have no row.

    Rows with a null id or label, or a vector that is null or holds a null or non-finite component, take no part.
    Shorter vectors count as ending with zeros.  Repeated rows each take a place, though none is its own positive or
    negative; of anchors that share an id the one with the smallest label and vector counts.  An empty table gives no
    rows, and other columns are left out.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and embedding is not null")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    anchors = rows.where("anchor").where(usable).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = stored(anchors.select("anchor_id", "row.*"), "anchors")
    blocks = math.ceil(anchors.count() / ANCHORS_PER_BLOCK)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(max(blocks, 1))))
    rows = rows.select("vec_id", "label", "embedding")

    best = _best_of_all(rows, anchors, blocks, _positives, 1, positives, "positives")
    best = stored(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Limits as whole scores, the window's ends rounded inwards.
    best = best.withColumn("upper", _share(F.col("positive_score"), high_percent)).withColumn("lower", -_share(-F.col("positive_score"), low_percent))

    limits = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list("upper"), asc=False).alias("upper"), F.min("lower").alias("lower"))
    # An anchor with fewer positives has empty slots below its last limit.
    padded = F.slice(F.concat("upper", F.array_repeat(F.lit(-(2**63)), positives)), 1, positives)
    limited = anchors.join(limits.withColumn("upper", padded), "anchor_id")
    slots = _best_of_all(rows, limited, blocks, _negatives, positives, negatives, "negatives")
    entry = F.struct((-F.col("score")).alias("order"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("slots"))
    window = F.filter("slots", lambda x: (x.negative_score <= F.col("upper")) & (x.negative_score >= F.col("lower")))
    found = best.join(ranked, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(window, 1, negatives)).alias("place", "row"))
    return found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "row.negative_id", "positive_score", "row.negative_score")
