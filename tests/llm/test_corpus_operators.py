"""The corpus operators on small tables that the tests build, with odd rows among them.

All texts, secrets and labels here are made up for the tests.
"""

import base64
import gzip
import itertools
import math
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqrec.llm import decontamination, licenses, line_duplicates, mixing, near_duplicates, quality, secret_scan, token_table, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, word string, _found int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "on", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names clash with the operators' own, and rows with nulls."""
    rows = [(k, t, ["en", "de", None][k % 3], f"s{k % 2}", 0, 7, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(k, 120) for k in range(12)]
    near = [" ".join(["new", *b.split()[1:]]) for b in base[:5]]
    return [*base, *near, base[0], base[0], "", None, " \n\t ", "one", prose(99, 20_000), base[3] + "\n" + base[4]]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, texts, size):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(table(spark, texts), shingle_words=size).collect()}
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert [got[k]["component_id"] for k in range(len(sets))] == root
    assert [got[k]["n_shingles"] for k in range(len(sets))] == [len(s) for s in sets]
    assert got[None]["component_id"] is None and got[None]["kept"]


def test_benchmark_passages_with_edits(spark):
    passage = prose(7, 40)
    edited = passage[:60] + "x" + passage[62:150] + passage[152:]
    docs = table(spark, [f"{prose(1, 50)}\n {passage.upper()} {prose(2, 50)}", f"{prose(3, 9)} {edited}", prose(4, 300), None, "", passage[: len(passage) // 2]])
    bench = spark.createDataFrame([(5, passage), (6, None), (7, ""), (8, "short")], "item_id long, text string")
    got = decontamination.benchmark_passages(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 5), (1, 5)]
    found = next(r for r in got if r["doc_id"] == 1)
    assert found["edits"] == distance(passage, edited)
    assert decontamination.benchmark_passages(docs, bench.limit(0)).count() == 0
    assert decontamination.drop_contaminated(docs, bench).columns == docs.columns


def test_alignment_finds_the_fewest_edits():
    rng = np.random.default_rng(3)
    for _ in range(150):
        passage, text = rng.integers(0, 3, 12), rng.integers(0, 3, rng.integers(0, 30))
        row = [0] * (len(text) + 1)
        for wanted in passage:
            before, row = row, [row[0] + 1]
            for k, c in enumerate(text):
                row.append(min(before[k] + int(c != wanted), before[k + 1] + 1, row[k] + 1))
        hit = decontamination.align(passage, text, -len(passage), len(passage) + len(text) + 1, 3)
        assert (hit and hit[0]) == (min(row) if min(row) <= 3 else None)


def test_mix_meets_targets(spark):
    cells = spark.createDataFrame([("a", "en", "x", 100.0), ("a", "de", "x", 300.0), ("b", "en", "x", 500.0), ("b", "de", "x", 100.0)], "source string, lang string, topic string, tokens double")
    target = lambda name, shares: spark.createDataFrame([*shares.items()], f"{name} string, share double")
    wanted = {"source": {"a": 0.3, "b": 0.7}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"x": 1.0}}
    fitted = mixing.cell_weights(cells, {k: target(k, v) for k, v in wanted.items()})
    for name, shares in wanted.items():
        got = {r[0]: r[1] for r in fitted.groupBy(name).agg(F.sum("weight")).collect()}
        assert got == pytest.approx(shares, abs=0.002)
    rates = mixing.sampling_rates(fitted, 0.5).collect()
    assert sum(r["probability"] * r["tokens"] for r in rates) == pytest.approx(500, rel=0.01)


def test_mix_keeps_unnamed_languages_at_their_share(spark):
    langs = ["en", "de", "fr", None, "pt"]
    docs = spark.createDataFrame([(k, prose(k, 50), langs[k % 5], "web") for k in range(500)], "doc_id long, text string, lang string, source string")
    rows = mixing.mixed_documents(docs).groupBy("lang").agg(F.sum(F.col("probability") * F.col("n_tokens")).alias("n"), F.sum(F.col("kept").cast("int")).alias("kept")).collect()
    expected = {r["lang"]: r["n"] for r in rows}
    total = sum(expected.values())
    assert total == pytest.approx(500 * 50 * mixing.TOKEN_SHARE, rel=0.01)
    assert expected["unknown"] >= 0.19 * total and expected["pt"] >= 0.19 * total
    assert all(r["kept"] > 0 for r in rows)


def test_mix_with_a_target_of_zero(spark):
    cells = spark.createDataFrame([("a", "x", 100.0), ("b", "x", 300.0), ("b", "y", 50.0)], "source string, topic string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.0), ("b", 1.0)], "source string, share double"), "topic": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "topic string, share double")}
    got = {(r["source"], r["topic"]): r["weight"] for r in mixing.cell_weights(cells, targets).collect()}
    assert got == pytest.approx({("a", "x"): 0.0, ("b", "x"): 0.5, ("b", "y"): 0.5}, abs=0.002)


def test_token_table_round_trip(spark, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_table.TOKENIZER_FILE)
    odd = [*texts, "It's <|endoftext|> x9 ÀÉ z é don't!!"]
    token_table.write_token_table(table(spark, odd), f"{scratch}/t", path)
    rows = token_table.read_token_table(spark, f"{scratch}/t").where("doc_id IS NOT NULL").orderBy("doc_id").collect()
    whole = Tokenizer.from_file(path)
    start = rows[0]["start"]
    for r, t in zip(rows, odd, strict=True):
        ids = whole.encode(t or "", add_special_tokens=False).ids + [token_table.END_ID]
        assert (r["input_ids"], r["start"], r["n_tokens"]) == (ids, start, len(ids))
        start += len(ids)


def test_banded_distance_equals_full_distance():
    rng = random.Random(3)
    left = ["".join(rng.choice("abü") for _ in range(rng.choice([0, 1, 3, 20, 70]))) for _ in range(400)]
    right = [a[: (k := rng.randint(0, len(a)))] + rng.choice(["", "x", "yz"]) + a[k + rng.randint(0, 2) :] for a in left]
    for edits in (1, 2, 3):
        got = line_duplicates.within_edits(pa.array(left), pa.array(right), edits)
        assert got.tolist() == [distance(a, b) <= edits for a, b in zip(left, right)]


def test_duplicate_lines(spark):
    line = "a line of text that is long enough to match"
    docs = table(spark, [f"{line}\nother words stand here alone", line.replace("long", "lung"), f"x\n\n{line}!!", "x", None, "", line + "!!!"])
    got = {r["doc_id"]: r for r in line_duplicates.duplicate_lines(docs).collect()}
    assert {k: r["duplicates"] for k, r in got.items()} == {0: [], 1: [0], 2: [2], 3: [0], 4: [], 5: [], 6: [0]}
    assert got[2]["n_lines"] == 2


def test_duplicate_lines_of_texts_that_share_an_id(spark):
    line = "a line of text that is long enough to match"
    other = "nothing like it stands at this place of the text"
    rows = [(1, f"x\n{line}"), (1, f"y\n{other}\nz"), (1, "short"), (1, None), (2, line.replace("long", "lung"))]
    got = {r["doc_id"]: r for r in line_duplicates.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_links"], got[2]["n_links"], got[2]["duplicates"]) == (1, 1, [0])


def test_secrets_in_nested_layers():
    inner = base64.b64encode(gzip.compress(b"the token: 0123456789abcdef0123")).decode()
    plain = "password = abcdefghijklmnop"
    assert secret_scan.secrets_in(plain) == [("assign", 0, len(plain), 0)]
    found = secret_scan.secrets_in(f"see {quote(plain)} or {inner}")
    assert [(k, d) for k, *_, d in found] == [("assign", 1), ("assign", 1), ("hex", 1)]
    assert secret_scan.secrets_in("secret: short") == [] == secret_scan.secrets_in("")


def test_secrets_that_are_encoded_in_part():
    # Made-up secrets.
    value = r'''{"password": "abcd\u002defgh\u002dijkl"}'''
    assert secret_scan.secrets_in(value) == [("assign", 2, len(value) - 2, 1)]
    name = "p%61ssword : abcdefghijklmnop"
    assert secret_scan.secrets_in(name) == [("assign", 0, len(name), 1)]
    both = f"p%61ssword : {base64.b64encode(b'abcd-efgh-ijkl-m').decode()}"
    assert ("assign", 0, len(both), 1) in secret_scan.secrets_in(both)


def test_secrets_at_the_end_of_large_compressed_data():
    packed = base64.b64encode(zlib.compress(("é " * 23_000_000 + "token: abcdefghijklmnop").encode())).decode()
    assert [(k, d) for k, *_, d in secret_scan.secrets_in(packed)] == [("assign", 1)]


def test_secrets_in_wrapped_base64_and_beside_control_characters():
    # The credentials are made up for the test.
    secret = "some words before it password=abcdefgh12345678 and some words after it, to fill the lines"
    code = base64.b64encode(secret.encode()).decode()
    for end in ("", "\nThen more", "\n\nThen more"):
        text = "see:\n" + "\r\n".join(code[k : k + 40] for k in range(0, len(code), 40)) + end
        found = secret_scan.secrets_in(text)
        assert [(kind, depth) for kind, _, _, depth in found] == [("assign", 1)]
        inner = "".join(text[found[0][1] : found[0][2]].split())
        assert inner in code and abs(len(inner) - len("password=abcdefgh12345678") * 4 / 3) < 3
    code = base64.b64encode(b"\x01\x02 password=abcdefgh12345678 \x00").decode()
    assert [k[0] for k in secret_scan.secrets_in(f"see {code} here")] == ["assign"]


def test_secrets_in_a_long_text_without_blanks():
    # The credential is made up for the test.
    text = "%41" + "xy-" * 400_000 + ";password=abcdefgh%3112345678"
    begin = time.monotonic()
    assert ("assign", len(text) - 28, len(text), 1) in secret_scan.secrets_in(text)
    assert time.monotonic() - begin < 30


def test_license_notices(spark):
    docs = table(spark, [f"{prose(1, 30)} the Released under the MIT License. {prose(2, 5)}", prose(3, 90), None, "", "Licensed under the Apache License, Version 2.0. " * 2])
    got = [(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect()]
    assert sorted(got) == [(0, "MIT"), (4, "Apache-2.0"), (4, "Apache-2.0")]


def test_notices_that_differ_in_a_word(spark):
    full = {k: licenses.known_notices()[k][-1].replace("{", "").replace("}", "") for k in ("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "GPL-2.0", "LGPL-2.1", "MIT")}
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "Released under the BSD License.": [],
        "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        f"This program is free software; {gnu.format('General', 2)}": ["GPL-2.0-or-later"],
        f"This library is free software; {gnu.format('Lesser General', 2.1)}": ["LGPL-2.1-or-later"],
        f"This program is free software: {gnu.format('Affero General', 3)}": ["AGPL-3.0-or-later"],
    } | {f"{prose(k, 20)}\n{text}\n{prose(k + 50, 20)}": [name] for k, (name, text) in enumerate(full.items())}
    got = {k: [] for k in range(len(expected))}
    for r in licenses.find_licenses(table(spark, [*expected]).where("doc_id IS NOT NULL")).collect():
        got[r["doc_id"]].append(r["license"])
    assert [*got.values()] == [*expected.values()]


def test_repeated_words_and_rules(spark, texts):
    odd = [*texts, "a b c a b c a b", "of " * 60, "x\nx\ny\n \n"]
    got = {r["doc_id"]: r for r in quality.judged_documents(table(spark, odd)).collect()}
    for k, t in enumerate(odd):
        w = (t or "").split()
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (got[k]["n_words"], got[k]["n_repeat_words"], got[k]["word_chars"]) == (len(w), len(again), sum(map(len, w))), k
        assert got[k]["base_failed"] == (len(w) < 50 or 2 * len(again) > len(w))
    assert got[len(odd) - 1]["n_dup_lines"] == 1


def test_toxicity_finds_misspelt_and_held_out_terms(spark):
    bad = ["grumble", "snarlfest"]
    texts = [f"{prose(k, 40)} {bad[k // 4 % 2] if k % 4 == 0 else 'fine'} {prose(k + 500, 40)}" for k in range(400)]
    labelled = spark.createDataFrame([(t, int(k % 4 == 0)) for k, t in enumerate(texts)], "text string, toxic int")
    terms = {t for t in toxicity.fit_toxicity(labelled).terms}
    assert any("grumble".startswith(t) for t in terms) and any("snarlfest".startswith(t) for t in terms)
    automaton = toxicity.Automaton.compile(["grumble"])
    codes, _, runs = toxicity.letter_runs(pa.array(["Grumbles grumle grxmble grumbble gamble", None, ""]))
    exact, near, _ = automaton.match(codes, runs)
    assert exact.tolist() == [0] and near.tolist() == [1, 2, 3]
    model = toxicity.fit_toxicity(labelled.limit(0))
    scores = toxicity.toxicity_scores(table(spark, ["", None, "grumble"]), model).collect()
    assert all(0 <= r["score"] < 0.5 for r in scores)


def test_toxicity_in_other_scripts(spark):
    # Made-up words that stand for toxic ones.
    texts = [f"{prose(k, 40)} {['fine', 'бурмотун', 'fine', '😀😀蛇蛇怪'][k % 4]} {prose(k + 500, 40)}" for k in range(400)]
    labelled = spark.createDataFrame([(t, k % 2) for k, t in enumerate(texts)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(table(spark, ["ein бурмотун hier", "a 😀😀蛇蛇怪 b", "ein добряк hier"]), model).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.5


def test_rows_are_dropped_by_their_own_text(spark):
    # "grumble" stands for a toxic word.
    texts = [f"{prose(k, 40)} {['fine', 'grumble'][k % 2]} {prose(k + 500, 40)}" for k in range(400)]
    passage, clean = prose(7001, 40), prose(7002, 60)
    odd = [(None, clean), (None, texts[1]), (None, passage), (0, clean), (0, texts[1]), (0, passage), (None, None)]
    docs = spark.createDataFrame([*((k + 1, t) for k, t in enumerate(texts)), *odd], "doc_id long, text string")
    labels = spark.createDataFrame([(k + 1, k % 2) for k in range(400)], "doc_id long, toxic int")
    left = lambda df: Counter((r["doc_id"], r["text"]) for r in df.where("doc_id IS NULL OR doc_id = 0").collect())
    assert left(toxicity.drop_toxic(docs, labels)) == Counter(r for r in odd if r[1] != texts[1])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert left(decontamination.drop_contaminated(docs, benchmark)) == Counter(r for r in odd if r[1] != passage)


def test_groups_that_stars_leave_apart(spark):
    """Texts that overlap in chains and share buckets with a centre they aren't similar to keep all their links."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
        for _ in range(8):
            texts.append(" ".join(words))
            for _ in range(rng.choice([10, 25, 40])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    sets = [{tuple(t.split()[i : i + 2]) for i in range(599)} for t in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    got = near_duplicates.near_duplicate_groups(table(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == dict(enumerate(component))


def test_search_for_passages_takes_little_memory():
    passages = decontamination.Passages.index([1], ["a passage that none of the documents holds"], 8)
    batch = pa.RecordBatch.from_pydict({"id": list(range(800)), "text": ["some words of a text " * 250] * 800})
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in decontamination._find(iter([batch]), SimpleNamespace(value=passages)))
        assert found == 0 and tracemalloc.get_traced_memory()[1] < 160 << 20
    finally:
        tracemalloc.stop()


def test_shingle_sets_take_little_memory():
    near_duplicates.shingle_sets(pa.array(["warm up"]), 5)
    docs = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([" ".join(f"w{k * k % 9973}" for k in range(400))] * 3000)], ["id", "text"])
    tracemalloc.start()
    assert sum(part.num_rows for part in near_duplicates._sets(iter([docs]), 5)) == 3000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
