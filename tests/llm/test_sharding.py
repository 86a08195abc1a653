import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.llm.sharding import hilbert_index, run_curve_shards, write_curve_shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_documents_query(spark, sf_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = run_curve_shards(spark, sf_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs.items()}
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_cover_small_boxes_in_every_dimension(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.withColumn("rank", F.percent_rank().over(Window.orderBy("n_chars")))
    out = write_curve_shards(docs, str(tmp_path / "out"), ["source", "n_chars"], shards=16)
    boxes = out.groupBy("shard").agg(F.count_distinct("source").alias("sources"), (F.max("rank") - F.min("rank")).alias("share")).collect()
    assert np.mean([b.sources for b in boxes]) < docs.select("source").distinct().count() / 2
    assert np.mean([b.share for b in boxes]) < 0.5


def test_nulls_few_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, None, None, 1), (None, None, None, 1), (3, "a", "x", 2), (4, "a", "x", 3), (5, "", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    out = write_curve_shards(docs, str(tmp_path / "a"), ["source"])
    assert sorted((r.doc_id or 0) for r in out.collect()) == [0, 0, 3, 4, 5]
    assert write_curve_shards(docs.filter(F.lit(False)), str(tmp_path / "b"), ["source"]).count() == 0


def test_equal_rows_are_shared_out_exactly(spark, tmp_path):
    rows = [(None, None, "x")] * 45 + [(7, "again", "y")] * 38 + [(i, f"text {i}", "xyz"[i % 3]) for i in range(100, 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = write_curve_shards(docs, str(tmp_path / "out"), ["source"], shards=8).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} == {12, 13}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    keys = [(r.curve, r.doc_id or 0, r.shard) for r in got]
    assert max(k[2] for k in keys if k[0] == min(keys)[0]) <= min(k[2] for k in keys if k[0] == max(keys)[0])
