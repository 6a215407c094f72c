"""Near-duplicate documents by one-permutation MinHash, with every link confirmed on the full shingle sets.

A document's set holds the hashes of its distinct runs of ``shingle_words`` words.  One hash of each shingle fills a
signature: its top bits choose a slot, and a slot keeps its least value.  An empty slot takes the value of the first
filled slot in its own fixed random order (optimal densification), so that two documents agree in a slot as often as
their sets overlap.  Slots are grouped in bands; documents that agree in a whole band share a bucket.

Documents with equal sets are one class from the start, so copies cost one row each.  Within a bucket each class is
paired with the bucket's smallest class only: a star, whose size grows with the bucket and not with its square.  What
the stars leave apart is compared in a last step: a bucket that holds classes of different groups is cut into blocks of
bounded size, and every two blocks are held against each other.  So no link between classes of one bucket is lost, and
no list of pairs is made for it.

Full sets travel only where the sizes of two sets and their agreement in short forms of the slots leave a link possible.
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
from seqrec.llm.text import as_long, mix64, slices, word_hashes

SLOTS = 128
#: Slots in a band.  With 32 bands of 4, a pair at similarity 0.8 shares a bucket but for one case in ten million.
BAND_SLOTS = 4
#: Signatures, and bytes of full sets, in a block; two blocks are held against each other in one task.
BLOCK = 1024
BLOCK_BYTES = 8 << 20
#: Parts that the pairs of one class are dealt to.
SPREAD = 64
#: Bucket keys of a signature whose slots are two bytes each.
BAND_KEYS = f"transform(sequence(0, {SLOTS // BAND_SLOTS - 1}), b -> xxhash64(b, substring(slots, b * {2 * BAND_SLOTS} + 1, {2 * BAND_SLOTS})))"
_SLOT_BITS = np.uint64(64 - 7)
#: For each slot, the order in which it looks for a filled one.
_ORDER = np.argsort(mix64(np.arange(SLOTS * SLOTS, dtype=np.uint64)).reshape(SLOTS, SLOTS), axis=1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and each text's offset in them.

    A text with fewer words than ``size`` has its whole sequence as its only shingle; one without words has none.
    """
    hashes, runs = word_hashes(column)
    n_words = np.diff(runs.offsets)
    n_shingles = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.concatenate([[0], np.cumsum(n_shingles)])
    first = np.arange(offsets[-1]) + np.repeat(runs.offsets[:-1] - offsets[:-1], n_shingles)
    left = np.repeat(runs.offsets[1:], n_shingles) - first
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    shingles = np.zeros(len(first), np.uint64)
    for k in range(size):
        shingles = mix64(shingles * np.uint64(3) + np.where(left > k, padded[first + k], np.uint64(k)))
    sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate(sets or [shingles]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values for each non-empty sorted set."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    slot = row * SLOTS + (shingles >> _SLOT_BITS).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    out = np.zeros((len(offsets) - 1) * SLOTS, np.uint64)
    filled = np.zeros(len(out), bool)
    out[slot[first]], filled[slot[first]] = shingles[first], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, SLOTS))
    for k in range(SLOTS):
        if not len(empty):
            break
        source = empty // SLOTS * SLOTS + _ORDER[empty % SLOTS, k]
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(-1, SLOTS)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``id``, size and two fingerprints of the set, and the short forms of its slots."""
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, offsets = shingle_sets(part.column("text"), size)
            counts = np.diff(offsets)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix64(shingles + np.uint64(k)))]) for k in (1, 2)]
            slots = signatures(shingles, offsets).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(counts),
                    *(as_long(s[offsets[1:]] - s[offsets[:-1]]) for s in sums),
                    pa.array([row.tobytes() for row in slots], pa.binary()),
                ],
                ["id", "n_shingles", "print_a", "print_b", "slots"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, offsets = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())], ["id", "shingles"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of the intersection and of the union for each pair of sets."""
    for batch in batches:
        both = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(np.intersect1d(p, q, assume_unique=True))
            both.append((shared, len(p) + len(q) - shared))
        shared, union = np.array(both, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared), pa.array(union)], ["a", "b", "shared", "total"])


def short_slots(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of short slot values for each signature."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SLOTS)


def can_be_similar(n: np.ndarray, m: np.ndarray, agreeing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that agree in so many slots may have the similarity asked for.

    The bound on sizes is exact.  The agreement of sets that fill most slots is as good as never more than six of its
    standard deviations (widened for filled-up slots) below what it should be; smaller sets are not judged by it.
    """
    share = percent / 100
    least = SLOTS * share - 6 * 1.4 * np.sqrt(SLOTS * share * (1 - share))
    small, large = np.minimum(n, m), np.maximum(n, m)
    return (100 * small >= percent * large) & ((small < SLOTS) | (agreeing >= least))


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        agreeing = np.count_nonzero(short_slots(batch.column("x")) == short_slots(batch.column("y")), axis=1)
        keep = can_be_similar(batch.column("n").to_numpy(), batch.column("m").to_numpy(), agreeing, percent)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _beside(pairs: DataFrame, x: DataFrame, y: DataFrame) -> DataFrame:
    """The pairs with the rows of ``x`` for ``a`` and of ``y`` for ``b``.

    A class can be the centre of very many pairs, so they are dealt to parts, and its row goes to the parts it has.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    return dealt.join(dealt.select("a", "part").distinct().join(x, "a"), ["a", "part"]).join(y, "b").drop("part")


def _only(classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Size and signature of the classes of ``nodes``, a stored table, so that Spark knows its size before it moves the rest."""
    return stored(classes.select(F.col("class").alias("id"), "n", "slots").join(nodes, "id", "left_semi"), "signatures")


def _full_sets(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``id`` and the full set of every text of ``nodes``, a stored table."""
    return stored(texts.join(nodes, "id", "left_semi").mapInArrow(partial(_sets, size=size), "id long, shingles binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def nodes(pairs: DataFrame) -> DataFrame:
        return stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-members")

    signed = _only(classes, nodes(pairs))
    x = signed.select(F.col("id").alias("a"), "n", F.col("slots").alias("x"))
    y = signed.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("slots").alias("y"))
    possible = _beside(pairs, x, y).mapInArrow(partial(_possible, percent=percent), "a long, b long")
    pairs = stored(possible.distinct(), "possible-pairs")
    sets = _full_sets(texts, nodes(pairs), size)
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    found = _beside(pairs, x, y).select("a", "b", "x", "y").mapInArrow(_shared, "a long, b long, shared long, total long")
    return stored(found.where(F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("total")).select("a", "b"), "links")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more, links being transitive.

    Returns one row per input row: the id column, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable, itself included) and ``kept`` (it is that id).

    Null texts, empty texts and texts of white space have an empty set; they are linked with nothing and kept.  Rows
    that repeat an id are one document: they are linked, and kept or dropped together.  A row without an id can't be
    linked; its ``component_id`` is null and it is kept.  An empty table gives an empty result.  Other columns are not
    read, so their names don't matter.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_shingles long, print_a long, print_b long, slots binary"
    sketches = stored(texts.mapInArrow(partial(_sketch, size=shingle_words), schema), "sketches")

    prints = ["print_a", "print_b"]
    usable = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    first = F.min_by(F.struct(F.col("n_shingles").alias("n"), "slots"), "id").alias("first")
    classes = stored(usable.groupBy(*prints).agg(F.min("id").alias("class"), first).select(*prints, "class", "first.*"), "classes")
    copies = usable.select("id", *prints).join(classes.select("class", *prints), prints).where("id <> class")
    copies = copies.select(F.col("class").alias("a"), F.col("id").alias("b"))
    rows = classes.select("class", F.posexplode(F.expr(BAND_KEYS)).alias("band", "key"))
    centres = stored(rows.groupBy("key").agg(F.min("class").alias("centre"), F.count("*").alias("in_bucket")).where("in_bucket > 1").select("key", "centre"), "centres")
    buckets = stored(rows.join(centres, "key"), "buckets")

    stars = buckets.where("class <> centre").select(F.col("centre").alias("a"), F.col("class").alias("b"))
    nearest = stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = _confirmed(stored(nearest, "stars"), classes, texts, shingle_words, percent)
    groups = stored(connected_components(links), "groups")
    links = links.unionByName(_confirmed(stored(_across_stars(buckets, groups), "pairs"), classes, texts, shingle_words, percent))
    groups = stored(connected_components(links), "groups")
    links = links.unionByName(_across_groups(buckets, groups, classes, texts, shingle_words, percent))

    groups = connected_components(links.unionByName(copies))
    # A row that is alone needs no join partner; repeated ids make repeated rows on the left side only.
    groups = stored(groups.select(F.col("node").alias("id"), "component"), "components")
    out = sketches.select("id", "n_shingles").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _with_groups(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    known = buckets.join(groups.withColumnRenamed("node", "class"), "class", "left")
    return known.withColumn("component", F.coalesce("component", "class"))


def _across_stars(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Classes and centres of their buckets that are still in different groups."""
    centres = groups.select(F.col("node").alias("centre"), F.col("component").alias("other"))
    both = _with_groups(buckets, groups).join(centres, "centre", "left")
    apart = both.where(F.col("component") != F.coalesce("other", "centre"))
    return apart.select(F.col("centre").alias("a"), F.col("class").alias("b")).distinct()


def _across_groups(buckets: DataFrame, groups: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes that share a bucket but are in different groups still.

    Pairs with a bucket's centre are known already, so only buckets with a class outside the centre's group matter.
    Signatures are compared first, and only classes with a possible partner in the bucket bring their full sets.
    """
    rows = stored(_with_groups(buckets, groups).select("key", "band", "class", "component"), "grouped-buckets")
    members = F.expr("bit_xor(xxhash64(class))").alias("members")
    sides = rows.groupBy("key", "band").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), members)
    # Bands often put the same classes together; the first of such buckets is enough.
    mixed = sides.where("x <> y").groupBy("members", "n").agg(F.min_by("key", "band").alias("key"))
    blocks = mixed.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = stored(_in_blocks(rows, blocks), "mixed-buckets")
    signed = _only(classes, stored(members.select(F.col("class").alias("id")).distinct(), "mixed-members"))
    asked = members.join(signed.withColumnRenamed("id", "class"), "class")
    schema = "key long, class long, component long, n long"
    possible = stored(asked.groupBy("key", "x", "y").applyInArrow(lambda t: _with_partners(t, percent), schema).distinct(), "possible-partners")

    blocks = possible.groupBy("key").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).alias("blocks"))
    nodes = stored(possible.select(F.col("class").alias("id")).distinct(), "partners")
    sets = _full_sets(texts, nodes, size).withColumnRenamed("id", "class")
    held = _in_blocks(possible.select("key", "class", "component").distinct(), blocks).join(sets, "class")
    found = held.groupBy("key", "x", "y").applyInArrow(lambda t: _links_between(t, percent), "a long, b long")
    return stored(found.distinct(), "group-links")


def _in_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deal each bucket's members to its number of ``blocks``, and every two blocks ``x`` and ``y`` to a group."""
    dealt = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    both = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return both.withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")).drop("blocks", "other")


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the first and of the second block of a group; within one block, both are all rows."""
    block = table["block"].to_numpy()
    return np.flatnonzero(block == table["x"][0].as_py()), np.flatnonzero(block == table["y"][0].as_py())


def _with_partners(table: pa.Table, percent: int) -> pa.Table:
    """Classes that may be similar to one of another group in the other block.

    Two classes meet in the first band that they agree in, so that later buckets don't bring their sets again.
    """
    slots, sizes, groups = short_slots(table["slots"]), table["n"].to_numpy(), table["component"].to_numpy()
    band = table["band"][0].as_py()
    asking, held = _sides(table)
    partner = np.zeros(len(slots), bool)
    for k in asking:
        others = held[groups[held] != groups[k]]
        agree = slots[others] == slots[k]
        near = can_be_similar(sizes[others], sizes[k], np.count_nonzero(agree, axis=1), percent)
        near[near] = ~agree[near, : band * BAND_SLOTS].reshape(near.sum(), band, BAND_SLOTS).all(axis=2).any(axis=1)
        partner[others[near]] = True
        partner[k] |= near.any()
    return table.select(["key", "class", "component", "n"]).filter(pa.array(partner))


def _links_between(table: pa.Table, percent: int) -> pa.Table:
    """Similar sets of different groups, one from either block; for each set, one of each other group is enough."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    nodes, groups = table["class"].to_numpy(), table["component"].to_numpy()
    asking, held = _sides(table)
    sizes = np.array([len(sets[k]) for k in held])
    values, owner = np.concatenate([sets[k] for k in held] or [np.zeros(0, np.uint64)]), np.repeat(np.arange(len(held)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    found = []
    for i in asking if len(held) else []:
        x = sets[i]
        first, last = np.searchsorted(values, x), np.searchsorted(values, x, "right")
        count = last - first
        hits = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        shared = np.bincount(owner[hits], minlength=len(held))
        near = held[(100 * shared >= percent * (sizes + len(x) - shared)) & (groups[held] != groups[i])]
        found += [(nodes[i], nodes[near[k]]) for k in np.unique(groups[near], return_index=True)[1]]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles, so that short texts can be linked too."""
    return near_duplicate_groups(corpus_table(spark, sf_dir, "documents"), shingle_words=2)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles); the columns stay as they are."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
