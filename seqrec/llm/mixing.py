"""Mixing sources to target weights: iterative proportional fitting, then sampling by calibrated probabilities.

Documents fall in cells of source, language and topic.  The fit scales the cells' token weights until the totals of
each source, each language and each topic meet their targets together.  A cell's weight relative to its tokens is the
rate at which its documents are sampled.  Only the cells' totals take part in the fit, so its work depends on the
number of cells and not on the number of documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.llm.tables import corpus_table, cut, stored

UNKNOWN = "unknown"
DIMENSIONS = ("source", "lang", "topic")
#: Topics by words of a text, first match first; other texts are "general".
TOPIC_WORDS = {
    "legal": r"(?i)\b(license|licensed|copyright|warranty)\b",
    "accounts": r"(?i)\b(password|passwd|token|api_?key|secret)\b",
    "contact": r"[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[A-Za-z]",
}
#: How the named languages share what the others leave.  Those that aren't named, and texts without one, keep their
#: share of the corpus.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
#: Sources get shares in proportion to their tokens to this power, which lifts small sources.
SOURCE_POWER = 0.7
#: Share of the corpus' tokens that the mix has, if no cell must repeat documents for it.
TOKEN_SHARE = 0.5
#: The fit ends when every total is this close to its target, or after so many passes (targets may contradict).
TOLERANCE = 0.001
MAX_PASSES = 50


def topic_of(text: Column) -> Column:
    """The first topic whose words the text holds."""
    found = reduce(lambda rest, x: F.when(text.rlike(x[1]), x[0]).otherwise(rest), reversed(TOPIC_WORDS.items()), F.lit("general"))
    return F.coalesce(found, F.lit("general"))


def cell_weights(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Rake ``tokens`` of ``cells`` to the ``share`` of each value in ``targets`` and add the result as ``weight``.

    A dimension's shares are scaled to a sum of one over the values that have tokens.  Weights sum to one.
    """
    shares = cells
    for name, share in targets.items():
        shares = shares.join(share.select(name, F.col("share").alias(f"{name}_share")), name, "left")
    whole = Window.partitionBy(F.lit(0))
    now = cut(shares.where("tokens > 0").withColumn("weight", F.col("tokens") / F.sum("tokens").over(whole)))
    first = {}
    for name in targets:
        total = now.groupBy(name).agg(F.first(f"{name}_share").alias("share")).agg(F.sum("share")).first()[0]
        first[name] = float(total or 1.0)
    for _ in range(MAX_PASSES):
        errors = []
        for name in targets:
            share = F.col(f"{name}_share") / F.lit(first[name])
            total = F.sum("weight").over(Window.partitionBy(name))
            # A value whose target is zero has no weight left to scale after the first pass.
            factor = F.when(total > 0, share / total).otherwise(F.lit(1.0))
            now = now.withColumn(f"{name}_factor", factor).withColumn("weight", F.col("weight") * F.col(f"{name}_factor"))
            errors.append(F.max(F.abs(F.col(f"{name}_factor") - 1)))
        now = cut(now)
        if (now.agg(F.greatest(*errors, F.lit(0.0))).first()[0] or 0) <= TOLERANCE:
            break
        now = now.drop(*(f"{name}_factor" for name in targets))
    return now.select(*targets, "tokens", "weight")


def natural_shares(cells: DataFrame, name: str, power: float = 1.0, fixed: dict[str, float] | None = None) -> DataFrame:
    """Target shares of a dimension: its tokens to a power.  Values in ``fixed`` divide their joint share as given there."""
    totals = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    if not fixed:
        return totals.select(name, F.col("size").alias("share"))
    given = F.when(F.col("size") > 0, F.create_map(*(F.lit(x) for pair in fixed.items() for x in pair))[F.col(name)])
    # All rows of a dimension meet here: its values, not documents.
    whole = Window.partitionBy(F.lit(0))
    joint = F.sum(F.when(given.isNotNull(), F.col("size"))).over(whole)
    return totals.select(name, F.coalesce(given / F.sum(given).over(whole) * joint, F.col("size")).alias("share"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", topic: Column | None = None, token_share: float = TOKEN_SHARE, seed: int = 17) -> DataFrame:
    """Decide for each document whether it is in a mix that meets the targets of source, language and topic.

    Returns one row per input row: the id column, ``source``, ``lang``, ``topic``, ``n_tokens`` (words),
    ``probability`` and ``kept``.  The draw depends on the id and the seed alone, so a task that runs again decides
    alike.  Sources are weighted by their tokens to the power 0.7, languages by ``LANGUAGE_SHARES``, topics as they
    are in the corpus.  The mix has ``token_share`` of all tokens; a cell that would need more than it has is kept
    whole, and the others make up for it.

    Null sources and languages are a value of their own, "unknown".  Null and empty texts have no tokens; such
    documents have probability 0, as they add nothing to a mix.  Rows that repeat an id share their draw.  A row
    without an id draws as if its id were 0.  An empty table gives an empty result.  Other columns are not read.
    """
    text = F.col("text")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in DIMENSIONS[:2]),
        (topic_of(text) if topic is None else F.coalesce(topic.cast("string"), F.lit(UNKNOWN))).alias("topic"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"),
    )
    rows = stored(rows, "mix-cells")
    cells = cut(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")))
    targets = {
        "source": natural_shares(cells, "source", SOURCE_POWER),
        "lang": natural_shares(cells, "lang", fixed=LANGUAGE_SHARES),
        "topic": natural_shares(cells, "topic"),
    }
    rates = sampling_rates(cell_weights(cells, targets), token_share)
    joined = rows.join(rates.select(*DIMENSIONS, "probability"), list(DIMENSIONS), "left")
    draw = F.pmod(F.xxhash64(F.coalesce("id", F.lit(0)), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(F.lit(0.0))
    out = joined.withColumn("probability", probability)
    return out.select(F.col("id").alias(id_column), *DIMENSIONS, "n_tokens", "probability", (draw < F.col("probability")).alias("kept"))


def sampling_rates(cells: DataFrame, token_share: float) -> DataFrame:
    """Add ``probability``: weight over tokens, scaled so that the expected tokens are ``token_share`` of all.

    Rates above one are cut to one and the scale is raised for the rest until the expected total is met.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    rate = F.col("weight") / F.col("tokens")
    scale = total * token_share
    for _ in range(MAX_PASSES):
        full = rate * F.lit(scale) >= 1
        whole, open_weight = cells.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        after = (total * token_share - float(whole or 0)) / float(open_weight)
        if after <= scale * (1 + 1e-9):
            break
        scale = after
    return cells.withColumn("probability", F.least(F.lit(1.0), rate * F.lit(scale)))


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sampling decision for every document of the corpus."""
    return mixed_documents(corpus_table(spark, sf_dir, "documents"))


def keep_mixed(docs: DataFrame) -> DataFrame:
    """The documents that are drawn for the mix; the columns stay as they are."""
    kept = mixed_documents(docs).where("kept").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(kept, F.coalesce(docs["doc_id"], F.lit(0)) == F.coalesce(kept["_drawn"], F.lit(0)), "left_semi")
