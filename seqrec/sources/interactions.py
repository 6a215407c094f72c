"""Interaction logs in the forms in which they are published, read into one common table.

Text logs hold a user, an item, a rating and epoch seconds per line and differ in separator, header and column names.
Binary logs are ``.npz`` array files whose only array has a row per interaction, with a user and an item id; they carry
neither rating nor time, so both ids stand in for them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package

#: Reader options and column types of each text form.
TEXT_FORMS = {
    "double_colon": ({"sep": "::"}, "user_id long, item_id long, rating double, ts long"),
    "headed": ({"sep": ",", "header": True, "enforceSchema": False}, "userId long, movieId long, rating double, timestamp long"),
    "headless": ({"sep": ","}, "user_id long, item_id long, rating double, ts long"),
}
COMMON_NAMES = {"userId": "user_id", "movieId": "item_id", "timestamp": "ts"}
COLUMNS = ["source", "user_id", "item_id", "rating", "ts"]
PAIRS = "pairs"
_ARRAY = "arr_0"
_PAIRS_AT_ONCE = 1 << 20


def read_interaction_text(spark: SparkSession, path: str, form: str) -> DataFrame:
    """A text log as (source, user_id, item_id, rating, ts), one row per data line; an empty field is null.

    Files of the headed form must have its column names.  ``source`` is the form's name.
    """
    options, schema = TEXT_FORMS[form]
    return spark.read.schema(schema).options(**options).csv(path).withColumnsRenamed(COMMON_NAMES).withColumn("source", F.lit(form)).select(*COLUMNS)


def _pairs_of(content: bytes) -> np.ndarray:
    with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
        pairs = arrays[_ARRAY]
    if pairs.ndim != 2 or pairs.shape[1] != 2 or pairs.dtype.kind not in "iu":
        raise ValueError(f"{_ARRAY} is {pairs.dtype} of shape {pairs.shape}, not two columns of whole numbers")
    return pairs.astype(np.int64)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["shard_id", "file", "user_id", "item_id", "error"]
    for batch in batches:
        for shard, file, content in zip(*(batch.column(c) for c in ("shard_id", "file", "content"))):
            pairs, error = np.zeros((1, 2), np.int64), None
            try:
                raw = content.as_py()
                pairs = _pairs_of(bytes.fromhex(raw) if isinstance(raw, str) else raw)
            # A damaged archive fails in many ways, from its hexadecimal digits to the checksum of its array.
            except Exception as problem:
                error = f"{type(problem).__name__}: {problem}"
            for at in range(0, len(pairs), _PAIRS_AT_ONCE):
                part = pairs[at : at + _PAIRS_AT_ONCE]
                missing = np.full(len(part), error is not None)
                ids = [pa.array(part[:, k], mask=missing) for k in (0, 1)]
                same = [pa.repeat(pa.scalar(v, t), len(part)) for v, t in ((shard.as_py(), pa.int64()), (file.as_py(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*same, *ids, pa.repeat(pa.scalar(error, pa.string()), len(part))], names)


def decode_pair_shards(shards: DataFrame) -> DataFrame:
    """(shard_id, file, user_id, item_id, error): a row per pair, and one row with an error per shard that can't be read.

    ``shards``: (shard_id, file, content), where ``content`` is an ``.npz`` file's bytes, or their hexadecimal digits in
    either case.  An empty shard has no row.
    """
    ship_package(shards.sparkSession)
    rows = shards.select(F.col("shard_id").cast("long").alias("shard_id"), "file", "content")
    return rows.mapInArrow(_decode, "shard_id long, file string, user_id long, item_id long, error string")


def pair_shard_files(spark: SparkSession, path: str, pattern: str = "*.npz") -> DataFrame:
    """Array files under a folder in the form that ``decode_pair_shards`` takes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(F.xxhash64("path").alias("shard_id"), F.col("path").alias("file"), "content")


def pair_interactions(decoded: DataFrame) -> DataFrame:
    """Decoded pairs in the common form: the user id stands in for the rating, the item id for the time."""
    ids = decoded.where("error is null").select(F.lit(PAIRS).alias("source"), "user_id", "item_id")
    return ids.select("*", F.col("user_id").cast("double").alias("rating"), F.col("item_id").alias("ts"))


def import_interactions(texts: dict[str, str], shards: DataFrame, output: str) -> DataFrame:
    """Write all logs to one table ``output/interactions``, by source, and return it.

    ``texts`` maps a form to the path of its files.  Repeats are kept and nothing is filtered.  Shards that can't be read
    are listed with the reason in ``output/unreadable_shards``.
    """
    spark = shards.sparkSession
    decoded = decode_pair_shards(shards)
    parts = [read_interaction_text(spark, path, form) for form, path in texts.items()]
    table = pair_interactions(decoded)
    for part in parts:
        table = table.unionByName(part)
    table.write.partitionBy("source").parquet(f"{output}/interactions")
    decoded.where("error is not null").select("shard_id", "file", "error").write.parquet(f"{output}/unreadable_shards")
    return spark.read.schema(table.schema).parquet(f"{output}/interactions").select(*COLUMNS)


def read_pair_shards(shards: DataFrame) -> DataFrame:
    """All pairs of an expanded log as an interaction table: (user_id, item_id, ts, shard).

    The item id stands in for the time, so that a user's history is in the order of its items.
    """
    pairs = decode_pair_shards(shards).where("error is null")
    return pairs.select("user_id", "item_id", F.col("item_id").alias("ts"), F.col("file").alias("shard"))
