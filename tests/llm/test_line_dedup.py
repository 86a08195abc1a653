import hashlib
import random
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from vitrine.llm import line_dedup

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def brute(texts: list[str | None], min_docs: int, min_chars: int = 1) -> list[tuple[int, int, str]]:
    """Lines, dropped lines and the text left of each text."""
    split = [(t or "").split("\n") for t in texts]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    docs = Counter(k for lines in split for k in {key(line) for line in lines} if len(k) >= min_chars)
    out = []
    for lines in split:
        kept = [line for line in lines if docs[key(line)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    lines = ["", " ", " ", "É", "é", "İx", "Menu", "menu\r", "\tMENU ", "a", "A"] + [f"Line {i}" for i in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(n)]
    return texts + [None, "", "\n", "\n\n", "menu\n" * 500, texts[0], texts[0]]


def rows(df) -> list[tuple]:
    return sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in df.collect())


def test_batches_drop_the_same_lines_as_counting_all(spark, tmp_path):
    texts = made_up_texts(1, 150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for fan_out, min_chars in ((2, 1), (3, 5)):
        folder = str(tmp_path / str(fan_out))
        for i in range(7):
            # Opened again for every batch: all that is known is in the folder.
            line_dedup.LineIndex(spark, folder, min_chars, fan_out).add(docs.filter(f"doc_id % 7 = {i}"))
        index = line_dedup.LineIndex(spark, folder, min_chars, fan_out)
        assert [(a, b) for a, b, _ in index.runs()] == {2: [(0, 3), (4, 5), (6, 6)], 3: [(0, 2), (3, 5), (6, 6)]}[fan_out]
        want = [(i, *row) for i, row in enumerate(brute(texts, 20, min_chars))]
        assert rows(index.drop_common(docs, 20)) == want


def test_unfinished_runs_are_left_out(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x"), (2, "x")], "doc_id long, text string")
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"))
    index.add(docs)
    (tmp_path / "index" / "run-0-9-abcd").mkdir()
    assert [r.n_docs for r in index.common(1).collect()] == [2]


def test_null_ids_clashing_columns_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(None, "x\ny", 1), (None, "x\ny", 2), (3, None, 3), (4, "X ", 4)],
                                 "doc_id long, text string, row int")
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"))
    assert rows(index.drop_common(docs.filter("doc_id = 4"), 1)) == [(4, 1, 0, "X ")]
    index.add(docs.filter("row > 9"))
    index.add(docs)
    got = sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept) for r in index.drop_common(docs, 3).collect())
    assert got == [(0, 2, 1, "y"), (0, 2, 1, "y"), (3, 1, 0, ""), (4, 1, 1, "")]
    assert index.drop_common(docs.filter("row > 9"), 3).count() == 0


def test_documents_query(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.run_drop_shared_lines(spark, sf_dir).collect()}
    want = {d.doc_id: (n, k, hashlib.sha256(text.encode()).hexdigest()) for d, (n, k, text) in zip(docs, brute([d.text for d in docs], 10))}
    assert got == want and sum(k for _, k, _ in got.values()) > 0
