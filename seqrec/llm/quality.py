"""Document quality by weak supervision: rules vote or abstain, and their accuracies are learnt without labels.

Each rule looks at one property of a text and votes for good, for poor, or not at all.  Expectation-maximisation
finds how often each rule votes either way on good and on poor documents, together with each document's probability
of being good.  A rule that disagrees with the others loses weight, so no single rule decides.

Documents with the same votes are alike to the model.  So the votes are counted by pattern once, and the fit works on
the patterns, of which there are at most three to the power of the number of rules.  All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.llm.tables import corpus_table, cut, stored

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
#: Capitals, symbols or loud marks in a row, and bars, which stand between the cells of a table.
_ODD = r"\||[\p{Lu}#*$%&<>!?]{2,}+"
#: Fewest words of a document, and most of its words in repeated windows, in percent.
FEWEST_WORDS, MOST_REPEATED = 50, 50

#: Each rule: a value, the range in which it votes good (null: never), and the value from which it votes poor.
RULES: dict[str, tuple[str, tuple[float, float] | None, float]] = {
    "symbols": ("n_symbols / n_words", None, 0.25),
    "capitals": ("n_capitals / word_chars", None, 0.4),
    "marks": ("n_marks / n_words", None, 0.9),
    "repeated_words": ("n_repeat_words / n_words", None, 0.3),
    "repeated_lines": ("n_dup_lines / n_lines", None, 0.3),
    "odd_words": ("n_odd / n_words", (0.0, 0.15), 0.4),
    "sentence_length": ("n_words / (n_stops + 1)", (3.0, 40.0), 200.0),
}
PASSES = 30
#: Documents of either class whose votes at the starting rates are added to the real ones; rates stay off zero and one.
PRIOR_DOCUMENTS = 5.0
#: Starting rates of good and of poor votes, on good documents and then on poor ones.
START = (0.8, 0.02, 0.3, 0.3)


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Turn the column ``words`` into ``n_repeat_words``: words in three-word windows that occur twice or more in the list.

    A window's hash moves up to make room for its place.  Sorted, equal windows are neighbours then and still know
    where they are.  Each step is a column of its own, so that it is computed once for a text.
    """
    room = F.length(F.bin(F.size("windows")))
    up = lambda x: F.call_function("shiftleft", x, F.col("room"))
    down = lambda x: F.call_function("shiftright", x, F.col("room"))
    hashed = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    triples = F.transform("hashes", lambda x, i: F.xxhash64(x, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    windows = hashed.withColumn("windows", F.slice(triples, F.lit(1), F.greatest(F.lit(0), F.size("hashes") - 2))).drop("hashes")
    placed = F.transform("windows", lambda x, i: up(x).bitwiseOR(i.cast("long")))
    none = F.array().cast("array<bigint>")
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("room", room).withColumn("ordered", F.when(some, F.sort_array(placed)).otherwise(none)).drop("windows")
    same = lambda x, i: F.coalesce(down(x) == down(F.get("ordered", i)), F.lit(False))
    again = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    places = F.sort_array(F.transform(again, lambda x: x - up(down(x))))
    found = ordered.withColumn("places", places).drop("ordered", "room")
    # Windows that start within three words of each other share words, which count once.
    new_words = F.transform("places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - x, F.lit(3))))
    return found.withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0).cast("long"), lambda total, x: total + x)).drop("places")


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts that the rules look at, one row per input row.  Null texts count as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Plain replacement and splitting at one character are many times faster than a pattern.
    spaced = reduce(lambda x, c: F.replace(x, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", F.col("text"))
    split = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("words", F.array_remove(F.split(spaced, " "), ""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = split.withColumn("lines", lines).select(
        "id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - count(_SPACE)).alias("word_chars"),
        count(_SYMBOL).alias("n_symbols"),
        count("[A-Z]").alias("n_capitals"),
        count("[!?;:,]").alias("n_marks"),
        count("[.!?]").alias("n_stops"),
        count(_ODD).alias("n_odd"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    return with_repeated_words(counted)


def votes() -> list[Column]:
    """Each rule's vote: 1 for good, -1 for poor, 0 where it abstains.  All abstain on a text without words."""

    def vote(name: str) -> Column:
        value, good, poor = RULES[name]
        chosen = F.when(F.col("n_words") == 0, 0).when(F.expr(value) >= poor, -1)
        if good:
            chosen = chosen.when(F.expr(value).between(*good), 1)
        return chosen.otherwise(0).cast("int").alias(name)

    return [vote(name) for name in RULES]


Rates = dict[str, tuple[float, float, float, float]]


def posterior(good_share: float, rates: Rates) -> Column:
    """Probability of being good, from the share of good documents and each rule's rates.

    The rates are those of a good and a poor vote on good documents, then on poor ones; the rest abstain.
    """

    def likelihood(good: bool) -> Column:
        table = []
        for r in rates.values():
            yes, no = r[:2] if good else r[2:]
            table += [no, 1 - yes - no, yes]
        # The share rides on the first rule.  All numbers are data of one array, so that Spark compiles the plan once.
        table[:3] = [x * (good_share if good else 1 - good_share) for x in table[:3]]
        return reduce(mul, (F.get(F.lit(table), F.col(name) + F.lit(3 * k + 1)) for k, name in enumerate(rates)))

    good, poor = likelihood(True), likelihood(False)
    return good / (good + poor)


def fit_rules(patterns: DataFrame) -> tuple[float, Rates]:
    """Share of good documents and each rule's rates, from vote patterns and their ``count``."""
    share, start = 0.8, {name: START if good else (0.001, START[1], 0.001, START[3]) for name, (_, good, _) in RULES.items()}
    rates = start
    for _ in range(PASSES):
        weighted = patterns.withColumn("good", F.col("count") * posterior(share, rates)).withColumn("poor", F.col("count") - F.col("good"))
        sums = [F.sum(F.when(F.col(name) == vote, F.col(side)).otherwise(0.0)) for name in RULES for side in ("good", "poor") for vote in (1, -1)]
        n_good, n_poor, *each = weighted.agg(F.sum("good"), F.sum("poor"), *sums).first()
        if n_good is None:
            break
        before, share = share, (n_good + PRIOR_DOCUMENTS) / (n_good + n_poor + 2 * PRIOR_DOCUMENTS)
        of = (n_good, n_good, n_poor, n_poor)
        rates = {
            name: tuple((x + PRIOR_DOCUMENTS * p) / (n + PRIOR_DOCUMENTS) for x, p, n in zip(each[4 * k : 4 * k + 4], start[name], of))
            for k, name in enumerate(RULES)
        }
        if abs(share - before) < 1e-5:
            break
    return share, rates


def judged_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures of every text, ``base_failed``, the ``quality`` probability and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words, or with over half of their words in repeated three-word
    windows; they are not kept whatever the probability.  Others are kept from a probability of one half.  Null and
    empty texts have no words and fail.  Repeated rows are judged each; null ids stay null.  An empty table gives an
    empty result.  Other columns are not read.
    """
    measured = stored(text_measures(docs, id_column, text_column).select("*", *votes()), "quality-votes")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    patterns = cut(measured.groupBy(*RULES).agg(F.count("*").alias("count")))
    quality = posterior(*fit_rules(patterns))
    out = measured.withColumn("base_failed", failed).withColumn("quality", quality)
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and the verdict for every document of the corpus."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judged_documents(corpus_table(spark, sf_dir, "documents")).select(*columns)
