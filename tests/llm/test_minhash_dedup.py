import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitrine.llm import minhash_dedup
from vitrine.llm.components import connected_components
from vitrine.llm.minhash_dedup import near_duplicates, run_near_duplicates


def shingles(text, width):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width):
    """Size of each set and least id of each group, by comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            both = len(a & b)
            if both and 100 * both >= 80 * (len(a) + len(b) - both):
                one, other = sorted((root(i), root(j)))
                group[other] = one
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_texts():
    """Random words, exact copies, and chains of copies that drift apart."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefÉ", k=rng.randint(1, 6))) for _ in range(500)]
    out = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(80)]
    for size, edits, copies in ((60, 1, 60), (40, 3, 60), (150, 6, 40)):
        base = rng.choices(words, k=size)
        for i in range(copies):
            if i % 7 == 0:
                base = list(base)
                base[rng.randrange(size)] = rng.choice(words)
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(words)
            out.append("  ".join(copy).upper() if i % 5 == 0 else "\n".join(copy))
    return list(enumerate([*out, *out[:5], None, "", " \t", "One", "one", "one two", "ONE\ttwo"], start=10))


def test_groups_equal_those_from_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for width in (2, 5):
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, width=width).collect()}
        assert got == brute(rows, width)


def test_texts_with_only_a_passage_in_common_are_not_paired(spark):
    """A bucket full of made-up texts that share a passage, and of which few are copies of others."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    words = [passage + [f"w{rng.randrange(10**6)}" for _ in range(70)] for _ in range(280)]
    words += [[*text[:90], f"x{i}", *text[91:]] for i, text in enumerate(words[:20])]
    texts = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(words)], "row long, text string")
    nodes = texts.select("row", F.col("row").alias("node"))
    apart = nodes.select(F.lit(1).alias("bucket"), "node", F.lit(99).alias("n_shingles"), F.lit(True).alias("far"), F.col("node").alias("component"))
    pairs = [(r.x, r.y) for r in minhash_dedup._distant_pairs(apart, nodes, texts, 2, 80).distinct().collect()]
    assert {(i, 280 + i) for i in range(20)} <= set(pairs)
    assert len(pairs) < len(words)


def test_documents_query(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in run_near_duplicates(spark, folder).collect()} == brute(rows, 2)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (4, "a b c", 2), (4, "a b c", 2), (None, "x y z", 3), (None, None, 4)],
                                 "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True)]
    assert near_duplicates(docs.filter(F.lit(False))).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(1, 2), (2, 3), (3, 1), (9, 9), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(20, 60)}, 7: 7, 1: 1, 2: 1, 3: 1}


def test_bounds_on_differences_keep_every_link():
    """Linked texts of one hub meet among their rarest differences, whatever order is used."""
    random = np.random.default_rng(3)
    texts = []
    for i in range(250):  # made-up texts that drift from one another
        words = [f"w{j}" for j in range(60)]
        for j in random.integers(0, 14, random.integers(0, 9)):
            words[j * 4] = f"x{random.integers(0, 2)}"
        texts.append(" ".join(words[:60 - random.integers(0, 6)]))
    texts = sorted(set(texts))
    batch = pa.record_batch([pa.array([0] * len(texts)), pa.array(range(len(texts))), pa.array([texts[0]] * len(texts)), pa.array(texts)],
                            ["a", "b", "text", "other_text"])
    rows = next(minhash_dedup._differences(2, 80)(iter([batch]))).to_pylist()[1:]
    sets = minhash_dedup.shingle_sets(pa.array(texts), 2)
    texts_with = Counter(s for row in rows for s in row["differs"])
    order = {row["b"]: sorted(row["differs"], key=lambda s: (texts_with[s], s)) for row in rows}
    links = 0
    for x in rows:
        for y in rows:
            one, other = set(sets[x["b"]].tolist()), set(sets[y["b"]].tolist())
            if x["linked"] or x["b"] == y["b"] or 100 * len(one & other) < 80 * len(one | other):
                continue
            links += 1
            seen = x["long"] if y["linked"] else x["short"]
            assert set(order[x["b"]][:seen]) & set(order[y["b"]][:y["short"]])
            apart = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(x["odd"], y["odd"]))
            assert 180 * apart <= 20 * (x["n"] + y["n"])
    assert links > 100


def test_only_shingles_that_texts_may_share_become_rows():
    """Made-up sets with a common passage and 500 shingles of their own; the first two share 480 of these."""
    import numpy as np
    import pyarrow as pa
    random = np.random.default_rng(3)
    passage = random.integers(-2**63, 2**63 - 1, 600)
    own = random.integers(-2**63, 2**63 - 1, (40, 500))
    own[1, :480] = own[0, :480]
    batch = pa.record_batch([pa.array(range(40)), pa.array([np.concatenate([passage, s]) for s in own], pa.list_(pa.int64()))], ["node", "shingles"])
    counts = np.zeros((minhash_dedup._SLOT_PARTS, minhash_dedup._SLOTS // minhash_dedup._SLOT_PARTS), np.int64)
    once = [list(minhash_dedup._count_slots(iter([batch.slice(0, 20)])))[0], list(minhash_dedup._count_slots(iter([batch.slice(20)])))[0]]
    for row in next(minhash_dedup._add_slots(iter(once))).to_pylist():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    assert counts.sum() == 40 * 1100
    rarest = next(minhash_dedup._first_shingles(counts.reshape(-1), 80)(iter([batch])))["rarest"].to_pylist()
    assert len(set(rarest[0]) & set(rarest[1])) > 100
    assert sum(map(len, rarest[2:])) < 38 * 20
