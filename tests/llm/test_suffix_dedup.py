import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.llm import suffix_dedup


def brute(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    """Bytes removed and kept of each text, by counting every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                hit[i:i + length] = b"\1" * length
        out.append((sum(hit), bytes(b for b, h in zip(d, hit) if not h)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with copies, shared passages, cut passages and periodic stretches."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(60) for _ in range(4)]
    out = [text(rng.randint(0, 200)) for _ in range(60)]
    for _ in range(60):
        passage = rng.choice(shared)
        cut = rng.randint(0, 80)
        out.append(text(rng.randint(0, 40)) + passage[cut:len(passage) - rng.randint(0, 80)] + text(rng.randint(0, 40)))
    near = text(150).split()
    for _ in range(30):
        copy = list(near)
        copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(" ".join(copy))
    out += [out[3], out[3], out[70], None, "", "short", "ab" * 300, "x" * 199, "y" * 200, "z" * 201, shared[0] + shared[0]]
    return out


@pytest.mark.parametrize("length", [200, 40])
def test_same_bytes_go_as_by_counting_every_string(spark, length):
    texts = made_up_texts(length)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, min_length=length).collect()}
    assert len(got) == len(texts)
    for i, (removed, kept) in enumerate(brute(texts, length)):
        assert (i, sum(s.end - s.begin for s in got[i].spans), bytes(got[i].kept)) == (i, removed, kept)


def test_small_blocks_batches_and_crowded_anchors_change_nothing(spark, monkeypatch):
    texts = made_up_texts(5)
    found = []
    for contexts in (16, 1):
        monkeypatch.setattr(suffix_dedup, "MAX_CONTEXTS", contexts)
        family = suffix_dedup.LevelledIndex()
        import numpy as np
        import pyarrow as pa
        runs = set()
        opened = set()
        for i in range(0, len(texts), 9):
            rows = np.arange(i, min(len(texts), i + 9))
            part = suffix_dedup._stretches(pa.array(texts[i:i + 9], pa.string()), rows, 200)
            index, copied, marked = suffix_dedup._one_per_print(part)
            part = part.by_key()[0]
            repeated, now_open = family.add(index)
            for s, to in ((part.take(copied), runs), (part.take(marked), opened), (repeated, runs), (now_open, opened)):
                to.update(zip(s.rows.tolist(), s.runs.tolist()))
        found.append(runs | opened)
        assert len(family._levels) <= 12
    # Whatever the index repeats or leaves open with one limit, it also does with the other.
    assert found[0] == found[1]


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "a passage that is long enough to count " * 3 + "".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text, 1), (None, text, 2), (5, None, 3), (5, "b", 4)], "doc_id long, text string, n_bytes int")
    got = suffix_dedup.remove_repeats(docs)
    assert got.columns == ["doc_id", "n_bytes", "spans", "kept"]
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.spans), len(r.kept)) for r in got.collect()) == [
        (0, len(text), 1, 0), (0, len(text), 1, 0), (5, 0, 0, 0), (5, 1, 0, 1)]
    assert suffix_dedup.remove_repeats(docs.filter(F.lit(False))).count() == 0


def test_documents_query(spark, sf_dir):
    got = {r.doc_id: r for r in suffix_dedup.run_remove_repeats(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    for doc, (removed, kept) in zip(docs, brute([d.text for d in docs], 200)):
        row = got[doc.doc_id]
        assert (row.n_removed, row.kept_sha256) == (removed, hashlib.sha256(kept).hexdigest())
