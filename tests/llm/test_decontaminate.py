import re

from pyspark.sql import functions as F

from vitrine.llm.decontaminate import benchmark_hits, run_benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, items):
    """Words, hit words and items of each text, by comparing every window."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 13, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_hits_equal_those_of_every_window(spark):
    question = "What, in the YEAR 1789, did the old baker's daughter carry over the narrow bridge to São Tomé?"
    items = [(1, question), (10, "Forty-two"), (2, "the old baker s daughter carry over the narrow bridge to são tomé again"), (3, None), (4, "?!"), (5, "a b a b a")]
    texts = [question.upper(), "x " + question.replace(" ", " -- ") + " y", "forty two", "FORTY\ttwo forty, two", "fortytwo", None, "", "...",
             "a b a b a b a", "in the year 1789 did the old baker s daughter carry over the narrow bridge", question[5:80]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == brute(texts, items)
    for r in got:
        inside = [w for s in r.spans for w in words((texts[r.doc_id].encode()[s.begin:s.end]).decode())]
        assert len(inside) == r.n_hit


def test_large_benchmark_and_very_long_text(spark):
    # Made-up words: 100,000 of them in 500 items, of which every tenth is part of one text.
    items = [(i, " ".join(f"w{i * 200 + j}" for j in range(200))) for i in range(500)]
    text = " -- ".join([f"{t} x{i}" for i, t in items[::10]] * 20)
    docs = spark.createDataFrame([(1, text), (2, "w1 w2")], "doc_id long, text string")
    long, short = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert (long.n_hit, long["items"]) == (20 * 50 * 200, sorted(str(i) for i, _ in items[::10]))
    assert (short.n_words, short.n_hit) == (2, 0)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 9), (1, "a b", 9)], "doc_id long, text string, n_words int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in benchmark_hits(docs, none).collect()] == [(1, 2, 0)] * 2
    assert benchmark_hits(docs.filter(F.lit(False)), none).count() == 0


def test_documents_query(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text").collect()]
    got = run_benchmark_hits(spark, sf_dir).orderBy("doc_id").collect()
    expected = brute([d.text for d in docs], items)
    assert [(r.n_words, r.n_hit, r.n_items) for r in got] == [(n, hit, len(found)) for n, hit, found in expected]
    assert any(r.contaminated for r in got)
