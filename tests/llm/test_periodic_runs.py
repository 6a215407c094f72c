"""Runs with a period against a search that tries every period at every place."""

import random

from seqrec.llm import periodic_runs


def every_run(words):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looping_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        letters = rng.choice(["a", "ab", "abc", "abcdeé", "abcdefghijklmnopqrstuvwxyz"])
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 30))]
        words += (unit * rng.choice([1, 2, 3, 9]))[: rng.randint(1, 250)]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [looping_text(rng) for _ in range(400)] + ["", None, " \n ", "one", "same " * 11, "same " * 12, " a b c d e f" * 2, "Aa aA " * 9]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, "x " * 20, 1, "x"), (5, "x y " * 20, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.repeated_runs(docs).collect())
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = every_run(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        want.append((str(doc_id), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(want)
    assert periodic_runs.repeated_runs(docs.limit(0)).count() == 0


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "x y z " * 8 + "p q r " * 8), (2, "no run here")], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.run_digest(periodic_runs.repeated_runs(docs)).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 16, 24, 3, 8000)
    assert (got[2].n_runs, got[2].start, got[2].length, got[2].period, got[2].exponent_milli) == (0, None, None, None, None)


def test_a_long_loop_takes_little_time(spark):
    docs = spark.createDataFrame([(1, "a b c " * 150_000)], "doc_id long, text string")
    (row,) = periodic_runs.repeated_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(0, 450_000, 3)] and row.collapsed == "a b c"
