"""Find passages of benchmark questions and answers in training texts.

Every window of ``WINDOW`` words of a benchmark item is one pattern of an
Aho-Corasick automaton; an item of fewer words is one pattern as a whole.
Each text is brought to the same form (lower-case words without what stands
between them) and scanned once, and hits are mapped back to byte positions in
the original text.  A worker process builds the automaton once for all its tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
#: The characters from here on stand for words.
_FIRST_SIGN = 0x10000

_WORD_BYTES = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
#: A-Z to a-z, and every byte outside words to a space.
_NORMAL = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class Passages:
    """An automaton of all windows of the benchmark.

    Every different word of the benchmark is one character to it, and all other
    words are one more.  So it takes one step for each word of a text, and about
    85 bytes of memory for each byte of benchmark text.  It has room for a million different words.
    """

    def __init__(self, items: list[tuple[str, bytes]]):
        self._signs: dict[bytes, str] = {}
        found: dict[str, tuple[int, set[str]]] = {}
        for item, text in items:
            words = "".join([self._signs.setdefault(w, chr(_FIRST_SIGN + len(self._signs))) for w in words_of(text)])
            for i in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
                window = words[i:i + WINDOW]
                found.setdefault(window, (len(window), set()))[1].add(item)
        self._automaton = ahocorasick.Automaton()
        for window, value in found.items():
            self._automaton.add_word(window, value)
        if found:
            self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """Number of the last word, length and items of every window in a text."""
        if not words or not self._automaton:
            return []
        signs = "".join(map(self._signs.get, words, repeat("-")))
        return [(end, *value) for end, value in self._automaton.iter(signs)]


#: The automaton that this worker process has built, by the key of its benchmark.
_built: dict[str, Passages] = {}


def _passages(key: str, items: Broadcast) -> Passages:
    if key not in _built:
        _built.clear()
        _built[key] = Passages(items.value)
    return _built[key]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where benchmark passages occur in each text.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside a passage),
    ``items`` (ids of the items found, as strings in order) and ``spans``
    (begin and end of each hit run of words, in bytes of the original text).
    Null texts and texts without words have no hits; items that are null or
    have no words match nothing, and one without an id is listed as an empty
    string.  The benchmark passes through Spark's driver and must fit into
    each worker's memory as :class:`Passages`.  Repeated rows get equal results.  Other columns are neither read
    nor returned; an empty table gives an empty one.
    """
    rows = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")), F.col(item_text_col).cast("binary"))
    known = docs.sparkSession.sparkContext.broadcast([(item, bytes(text)) for item, text in rows.toLocalIterator() if text is not None])
    key = os.urandom(8).hex()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _passages(key, known)
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            counts, hits = [], {}
            for i, text in enumerate(texts):
                words = words_of(text)
                counts.append(len(words))
                if found := passages.find(words):
                    hits[i] = found
            n_hit, items, spans = [0] * len(texts), [[]] * len(texts), [[]] * len(texts)
            for i, found in hits.items():
                n_hit[i], spans[i] = _map_back(texts[i], found)
                items[i] = sorted(set().union(*(x[2] for x in found)))
            yield pa.record_batch([batch["id"], pa.array(counts, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())),
                                   pa.array(spans, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))],
                                  ["id", "n_words", "n_hit", "items", "spans"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_hit long, items array<string>, "
              "spans array<struct<begin: long, end: long>>")
    return given.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def _map_back(text: bytes, found: list[tuple[int, int, set[str]]]) -> tuple[int, list[dict]]:
    """Number of words hit, and the byte spans of hit runs of words."""
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    last = np.array([end + 1 for end, _, _ in found])
    change = np.zeros(len(begins) + 1, int)
    np.add.at(change, last - [length for _, length, _ in found], 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change[:-1]) > 0
    runs = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    spans = zip(begins[np.flatnonzero(runs == 1)].tolist(), ends[np.flatnonzero(runs == -1) - 1].tolist())
    return int(hit.sum()), [{"begin": a, "end": b} for a, b in spans]


def is_contaminated(min_percent: int = 5):
    """Whether hit words make up at least ``min_percent`` of a text."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def run_benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, and how much of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
