"""Toxic documents: a learnt lexicon, matched with misspellings, and scored by the context of each hit.

The lexicon is learnt from labelled texts.  It holds word beginnings that occur in toxic texts and hardly in others,
in so many different contexts that neither chance nor a text with many copies explains them.  A word beginning also
catches its inflected forms.  Beginnings that harmless words share are ambiguous; they count for less, by how often
they occur.

All terms form a trie.  The Levenshtein automaton of the trie accepts words that begin with a term, and words that
are one edit from a whole term.  It is compiled to a table, so that all words of a batch advance by one character at
a time, and nearly all of them leave the automaton after three or four.  Every hit is then judged by the window
around it: inside quotation marks it reports abuse rather than being it, and further hits nearby add to it.  A
logistic model over these counts, fitted on the same labelled texts, gives the score.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.tables import corpus_table, stored
from seqrec.llm.text import Runs, letter_runs, slices

#: Labelled texts that the lexicon and the model are fitted on, about; chosen by a hash of their ids.
FIT_TEXTS = 20_000
#: Lengths of word beginnings, and the most terms that the lexicon holds (those in most contexts).
SHORTEST, LONGEST, MOST_TERMS = 4, 12, 256
#: Misspellings are looked for in terms of at least so many characters.
SHORTEST_MISSPELT = 5
#: Characters on either side of a hit that make its context.
WINDOW = 60
QUOTES = "\"“”„«»‹›"


@dataclass
class Automaton:
    """A table of states by character class.

    State 0 is dead, 1 has found a whole term, 2 an ambiguous one, and 3 starts.  ``near`` accepts at a word's end.
    """

    letters: np.ndarray
    table: np.ndarray
    near: np.ndarray

    @classmethod
    def compile(cls, terms: list[str], ambiguous: list[str] = (), shortest_misspelt: int = SHORTEST_MISSPELT) -> Automaton:
        children: list[dict[str, int]] = [{}]
        final: dict[int, int] = {}
        unsure: set[int] = set()
        for term in [*terms, *ambiguous]:
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            if term in ambiguous:
                unsure.add(node)
            else:
                final[node] = len(term)
        alphabet = sorted({c for term in [*terms, *ambiguous] for c in term})

        def closed(reached: dict[int, int]) -> frozenset[tuple[int, int]]:
            """Add the nodes that a missing character leads to."""
            for node, edits in [*reached.items()]:
                if edits == 0:
                    for child in children[node].values():
                        reached.setdefault(child, 1)
            return frozenset(reached.items())

        def step(state: frozenset[tuple[int, int]], c: str | None) -> frozenset[tuple[int, int]]:
            reached: dict[int, int] = {}
            for node, edits in state:
                for letter, child in children[node].items():
                    cost = edits + (letter != c)
                    if cost <= 1:
                        reached[child] = min(cost, reached.get(child, 1))
                if edits == 0:
                    reached.setdefault(node, 1)
            return closed(reached)

        start = closed({0: 0})
        numbers, rows, queue = {frozenset(): 0, "found": 1, "unsure": 2, start: 3}, {k: [k] * (len(alphabet) + 1) for k in range(3)}, deque([start])
        near = {0: False, 1: False, 2: False}
        while queue:
            state = queue.popleft()
            near[numbers[state]] = any(final.get(node, 0) >= shortest_misspelt for node, _ in state)
            row = []
            for c in [None, *alphabet]:
                after = step(state, c)
                if any(edits == 0 and node in final for node, edits in after):
                    after = "found"
                elif any(edits == 0 and node in unsure for node, edits in after):
                    after = "unsure"
                elif after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                row.append(numbers[after])
            rows[numbers[state]] = row
        # The last class stands for all characters beyond the terms' own.
        letters = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        for k, c in enumerate(alphabet):
            letters[ord(c)] = k + 1
        order = range(len(numbers))
        return cls(letters, np.array([rows[k] for k in order], np.int32), np.array([near[k] for k in order]))

    def match(self, codes: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the words that begin with a term, of those one edit from a term, and of the ambiguous ones."""
        kind = self.letters[np.minimum(codes, len(self.letters) - 1)]
        word, state, at = np.arange(len(runs.start)), np.full(len(runs.start), 3, np.int32), runs.start.copy()
        exact, near, unsure = [], [], []
        while len(word):
            state = self.table[state, kind[at]]
            at = at + 1
            exact.append(word[state == 1])
            unsure.append(word[state == 2])
            ended = (at == runs.end[word]) & (state > 2)
            near.append(word[ended & self.near[state]])
            left = (state > 2) & ~ended
            word, state, at = word[left], state[left], at[left]
        join = lambda parts: np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
        return join(exact), join(near), join(unsure)


FEATURES = ["exact", "exact_quoted", "near", "near_quoted", "crowded", "any_exact", "ambiguous", "ambiguous_rate"]


def context_counts(column: pa.Array, automaton: Automaton) -> np.ndarray:
    """One row of ``FEATURES`` for each text: hits by kind, in or out of quotation marks, and hits with others nearby."""
    codes, offsets, runs = letter_runs(column)
    exact, near, unsure = automaton.match(codes, runs)
    hits = np.concatenate([exact, near])
    is_near = np.arange(len(hits)) >= len(exact)
    row = runs.row[hits]
    quotes = np.concatenate([[0], np.cumsum(np.isin(codes, [ord(c) for c in QUOTES]))])
    before = np.maximum(offsets[row], runs.start[hits] - WINDOW)
    after = np.minimum(offsets[row + 1], runs.end[hits] + WINDOW)
    quoted = (quotes[runs.start[hits]] > quotes[before]) & (quotes[after] > quotes[runs.end[hits]])
    places = np.sort(runs.start[exact])
    others = np.searchsorted(places, after) - np.searchsorted(places, before) - ~is_near
    n = len(column)
    count = lambda chosen: np.bincount(row[chosen], minlength=n).astype(float)
    plain = count(~is_near & ~quoted)
    columns = [plain, count(~is_near & quoted), count(is_near & ~quoted), count(is_near & quoted), count((others > 0) & ~quoted)]
    ambiguous = np.bincount(runs.row[unsure], minlength=n)
    return np.column_stack([*(np.log1p(c) for c in columns), plain > 0, np.log1p(ambiguous), np.log1p(1000 * ambiguous / (np.diff(runs.offsets) + 50))])


@dataclass
class ToxicityModel:
    terms: list[str]
    ambiguous: list[str]
    automaton: Automaton
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        counts = context_counts(column, self.automaton)
        return 1 / (1 + np.exp(-(counts @ self.weights[1:] + self.weights[0])))


def _beginnings(words: set[str]) -> set[str]:
    return {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    for part in slices(batch, "text"):
        codes, _, runs = letter_runs(part.column("text"))
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        words = [text[a:b] for a, b in zip(runs.start.tolist(), runs.end.tolist())]
        for k, toxic in enumerate(part.column("toxic").to_pylist()):
            yield toxic, words[runs.offsets[k] : runs.offsets[k + 1]]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold a word beginning, summed over a batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for toxic, words in _texts(batch):
            counts[toxic].update(_beginnings(set(words)))
        terms = [*counts[1]]
        rest = [t for t in counts[0] if t not in counts[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms + rest, pa.string()), pa.array([counts[1][t] for t in terms] + [0] * len(rest), pa.int64()), pa.array([counts[0][t] for t in terms + rest], pa.int64())],
            ["term", "toxic", "clean"],
        )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word beginning with the words on either side of it."""
    for batch in batches:
        found = set()
        for _, words in _texts(batch):
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                found.update((term, before, after) for term in _beginnings({word}))
        columns = [*zip(*found)] or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["term", "before", "after"])


def learn_lexicon(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Word beginnings that mark toxic texts, and ambiguous ones, from rows with ``text`` and ``toxic`` (0 or 1).

    A term occurs in at most one clean text for every fifty toxic ones, an ambiguous term in at most as many clean as
    toxic texts.  Both must occur in too many toxic texts for chance, given the share of toxic texts and the number of
    beginnings that are tried; and in so many different contexts too, which a passage with many copies doesn't give.
    """
    n_texts, n_toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_texts:
        return [], []
    counted = stored(texts.mapInArrow(_occurrences, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word-beginnings")
    needed = math.log(max(2, counted.where("toxic + clean > 1").count()))
    share, rate = n_toxic / n_texts, F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Logarithm of how unlikely the counts are if the term has nothing to do with the label.
    surprise = F.col("toxic") * F.log(rate / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    sure = F.expr("clean * 50 <= toxic")
    marked = counted.where("toxic >= 2 AND clean <= toxic").where(sure | (surprise >= needed)).select("term", sure.alias("sure"))
    contexts = texts.where("toxic = 1").mapInArrow(_contexts, "term string, before string, after string").join(marked, "term").distinct()
    ranked = contexts.groupBy("term", "sure").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= needed / -math.log(share) + 1)
    found = {r["term"]: (r["contexts"], r["sure"]) for r in ranked.orderBy(F.desc("contexts"), "term").limit(20 * MOST_TERMS).collect()}
    chosen: list[str] = []
    for term in sorted(found, key=lambda t: (-found[t][0], t)):
        if len(chosen) == MOST_TERMS:
            break
        if any(term.startswith(c) or c.startswith(term) for c in chosen):
            continue
        # Of the beginnings of the same words, the longest that loses hardly any of them is the most specific.
        chosen.append(max((t for t in found if t.startswith(term) and found[t][0] >= 0.9 * found[term][0]), key=lambda t: (len(t), t)))
    return [t for t in chosen if found[t][1]], [t for t in chosen if not found[t][1]]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Intercept and weights of a logistic model with a small quadratic penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    keep = np.diag([1e-6, *[penalty * 2] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
        w += change * min(1.0, 4.0 / max(1e-12, np.abs(change).max()))
        if np.abs(change).max() < 1e-6:
            break
    return w


def _measure(batches: Iterator[pa.RecordBatch], automaton) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts = context_counts(part.column("text"), automaton.value)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), *(pa.array(c) for c in counts.T)], ["toxic", *FEATURES])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows with ``text`` and ``toxic`` (0 or 1).  Without both labels every score is the share of toxic rows."""
    spark = labelled.sparkSession
    ship_package(spark)
    texts = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")), "labelled-texts")
    terms, ambiguous = learn_lexicon(texts)
    automaton = Automaton.compile(terms, ambiguous)
    schema = "toxic int, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = texts.mapInArrow(partial(_measure, automaton=spark.sparkContext.broadcast(automaton)), schema).toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if terms or ambiguous:
        weights = fit_logistic(rows[FEATURES].to_numpy(float), toxic)
    else:
        share = min(max(toxic.sum() / (len(toxic) + 1), 1e-6), 1 - 1e-6)
        weights = np.array([math.log(share / (1 - share)), *[0.0] * len(FEATURES)])
    return ToxicityModel(terms, ambiguous, automaton, weights)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.value.score(part.column("text")))], ["id", "score"])


def held_out(id_column: Column) -> Column:
    """Rows whose labels are never learnt from: a fifth of the ids."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = FIT_TEXTS) -> DataFrame:
    """About ``most`` texts with labels outside the held-out fifth, the same ones in every run.

    A document with several labels counts as toxic if one says so.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = known.count()
    if n > most:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * most / n)))
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) for every row.

    Null and empty texts have the score of a text without hits.  Repeated rows have equal scores; null ids stay null.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scored = texts.mapInArrow(partial(_score, model=spark.sparkContext.broadcast(model)), "id long, score double")
    return scored.withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that is learnt from the labels outside the held-out fifth."""
    docs = corpus_table(spark, sf_dir, "documents")
    scores = toxicity_scores(docs, fit_toxicity(labelled_texts(docs, corpus_table(spark, sf_dir, "labels"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _without_toxic(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part.filter(pa.array(model.value.score(part.column("text")) < 0.5))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score under one half; the columns stay as they are.

    Each row is judged by its own text, whatever its id is.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(labelled_texts(docs, labels)))
    return docs.mapInArrow(partial(_without_toxic, model=model), docs.schema)
