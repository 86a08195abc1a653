import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import periodic_runs


def brute(words: list, min_words: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods at all places."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= 4 * q:
                best.setdefault((i, j + q), q)
            i = j + 1
    return sorted((b, e - b, q) for (b, e), q in best.items() if e - b >= min_words)


def made_up_words(rng: random.Random, n: int) -> list[str]:
    """Words with repeated phrases of many lengths, some of which hold repeated phrases themselves."""
    words = []
    while len(words) < n:
        kind = rng.random()
        alphabet = "abcdefghijklmnopq"[:rng.choice([1, 2, 3, 17])]
        phrase = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 9, 13, 16, 17, 31, 40, 64, 90]))
        if kind < 0.3:
            phrase = phrase[:3] * rng.randint(1, 12) + phrase
        if kind < 0.7:
            phrase = phrase * rng.randint(2, 6) + phrase[:rng.randrange(len(phrase) + 1)]
        words += phrase
    return words[:n]


@pytest.mark.parametrize("seed", range(6))
def test_finds_the_same_runs_as_trying_all_periods(seed):
    rng = random.Random(seed)
    n = 0
    for _ in range(60):
        words = made_up_words(rng, rng.randint(0, 900))
        coded = np.array([hash(w) & 2**63 - 1 for w in words], np.uint64)
        found = periodic_runs.find_runs(coded, len(words))
        got = [(b, e - b, q) for b, e, q in found.T.tolist() if e - b >= 6]
        assert got == brute(words)
        n += sum(q >= 8 for _, _, q in got)
    assert n > 20


def test_fibonacci_and_thue_morse_words():
    a, b = [1], [1, 2]
    while len(b) < 3000:
        a, b = b, b + a
    morse = [bin(i).count("1") & 1 for i in range(4096)]
    for words in (b, morse, b * 5, morse[:500] * 6):
        found = periodic_runs.find_runs(np.array(words, np.uint64) + np.uint64(7), len(words))
        assert [(x, y - x, q) for x, y, q in found.T.tolist() if y - x >= 6] == brute(words)


def test_texts_in_one_table(spark, monkeypatch):
    rng = random.Random(9)
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", " \t\n", "\r\x0b"]).join(made_up_words(rng, rng.randint(0, 300))) for _ in range(80)]
    texts += [None, "", " \n ", "é" * 3, "é " * 9, "a a a", "x y " * 5000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i % 7 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = sorted(periodic_runs.periodic_runs(docs.withColumn("n", F.col("runs")), "n").collect(), key=lambda r: r.n)
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        runs = [tuple(r) for r in row.runs]
        if len(words) < 1000:
            assert runs == brute(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(r) for r in got[-3].runs] == [(0, 10000, 2)]
    assert periodic_runs.periodic_runs(docs.filter("runs < 0")).count() == 0


def test_digest_names_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a " * 8 + "b c " * 12 + "d " * 12), (2, "a b c"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 8, 24, 2, 12000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
    assert None not in (rows[3].runs_sha256, rows[3].collapsed_sha256)
