"""Find and remove long byte strings that occur more than once in a corpus.

A byte is repeated when some string of ``min_length`` bytes that covers it
also starts anywhere else, in the same text or another one.  Overlapping
occurrences count, matches never cross texts, and every copy is removed, the
first one too.

A suffix array of every byte position would be many times as large as the
corpus, so the index holds one suffix for each *stretch*: the neighbouring
positions whose next ``min_length`` bytes have the same rarest inner string
(the anchor, chosen by fingerprint).  Equal strings have equal anchors, so two
copies always meet under the same key.

1. Each batch of texts gets its array of stretches, sorted by anchor and by a
   fingerprint of the whole stretch, and is cut into shards by anchor.
2. In each shard the arrays arrive one after the other.  A new one is
   merge-scanned against the levels that the shard holds and then becomes a
   level; levels of like size are merged, so their number stays logarithmic.
   Stretches found again as a whole are repeated.  Those that share only the
   anchor (the ends of copied passages) stay open.
3. Open stretches are resolved position by position in a second family, whose
   keys are fingerprints of ``min_length`` bytes.

Copies inside one batch are settled there and only one of them is sent on, and
an anchor with several contexts in a batch is sent as one marker.  So a
passage that a third of all texts share does not gather in one task.
Fingerprints have 64 bits: among n compared stretches, about n * n / 2**65
pairs agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.rolling_hash import MAX_BYTES, POSITION_BITS, PrefixHash, sliding_min
from vitrine.llm.text_blocks import blocks, ranges, row_key, utf8_views
from vitrine.session import cut_lineage

#: Bytes of text for each shard of the index; a shard is held by one task.
SHARD_BYTES = 32 << 20
#: Prints that the index keeps for one anchor; more are compared position by position.
MAX_CONTEXTS = 16
_ENTRIES = "shard int, kind string, keys binary, prints binary, rows binary, row_numbers binary, runs binary"
_FOUND = "bucket long, open boolean, rows binary, runs binary"
_RUNS = "row long, open boolean, runs binary"
#: Runs that a shard gathers before it sends them to their texts.
_HELD_RUNS = 1 << 20


@dataclass
class Stretches:
    """Parallel arrays: anchor, fingerprint, text and place of each stretch.

    ``runs`` holds ``first start * 256 + number of starts - 1``.
    """

    keys: np.ndarray
    prints: np.ndarray
    rows: np.ndarray
    runs: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def take(self, index: np.ndarray | slice) -> Stretches:
        return Stretches(self.keys[index], self.prints[index], self.rows[index], self.runs[index])

    @staticmethod
    def join(parts: list[Stretches]) -> Stretches:
        return Stretches(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("keys", "prints", "rows", "runs")))

    def by_key(self) -> tuple[Stretches, np.ndarray, np.ndarray]:
        """Sorted, with flags for the first stretch of each anchor and of each print."""
        out = self.take(np.lexsort((self.prints, self.keys)))
        new_key = np.append(True, out.keys[1:] != out.keys[:-1])[:len(out)]
        return out, new_key, new_key | np.append(True, out.prints[1:] != out.prints[:-1])[:len(out)]


def _one_per_print(found: Stretches) -> tuple[Stretches, np.ndarray, np.ndarray]:
    """Keep one stretch for each print, and for each anchor with more than
    ``MAX_CONTEXTS`` prints only a marker, whose print is 0.

    Also returns the sorted positions of all stretches that have a copy here,
    and of those that a marker stands for, as masks over ``found.by_key()``.
    """
    found, new_key, new_print = found.by_key()
    key, print_ = np.cumsum(new_key) - 1, np.cumsum(new_print) - 1
    copied = np.bincount(print_)[print_] > 1 if len(found) else new_key
    crowded = np.bincount(key[new_print])[key] > MAX_CONTEXTS if len(found) else new_key
    crowded = crowded | np.isin(found.keys, found.keys[found.prints == 0])
    kept = np.where(crowded, new_key, new_print)
    index = found.take(kept)
    index.prints[crowded[kept]] = 0
    return index, copied, crowded & new_print


class LevelledIndex:
    """Sorted arrays whose sizes grow geometrically.

    ``add`` scans a new array against all earlier ones and returns the
    stretches, new and old, that are now known as repeated, and those that are
    open: another stretch has the same anchor and a different print.  Of
    several equal stretches only the first becomes open.
    """

    def __init__(self) -> None:
        self._levels: list[tuple[Stretches, np.ndarray]] = []

    def add(self, new: Stretches) -> tuple[Stretches, Stretches]:
        new, new_key, _ = new.by_key()
        key = np.cumsum(new_key) - 1
        known = np.zeros(len(new), bool)
        mixed = np.bincount(key)[key] > 1 if len(new) else known
        repeated, opened, met = [], [], []
        for level, _ in self._levels:
            first = np.searchsorted(level.keys, new.keys, "left")
            count = np.searchsorted(level.keys, new.keys, "right") - first
            mine, theirs = np.repeat(np.arange(len(new)), count), ranges(first, count)
            same = (new.prints[mine] == level.prints[theirs]) & (new.prints[mine] != 0)
            known[mine[same]] = True
            mixed = mixed | (count > 0)
            repeated.append(level.take(np.unique(theirs[same])))
            met.append((mine, theirs))
        for (level, is_open), (mine, theirs) in zip(self._levels, met):
            # An unknown stretch opens those of its anchor, once each.
            theirs = np.unique(theirs[~known[mine]])
            theirs = theirs[~is_open[theirs]]
            is_open[theirs] = True
            opened.append(level.take(theirs))
        fresh = mixed & ~known
        repeated.append(new.take(known))
        opened.append(new.take(fresh))
        self._push(new.take(~known), fresh[~known])
        opened = Stretches.join(opened)
        return Stretches.join(repeated), opened.take(opened.prints != 0)

    def _push(self, new: Stretches, is_open: np.ndarray) -> None:
        self._levels.append((new, is_open))
        while len(self._levels) > 1 and len(self._levels[-2][0]) < 2 * len(self._levels[-1][0]):
            (a, a_open), (b, b_open) = self._levels.pop(), self._levels.pop()
            both = Stretches.join([a, b])
            opened = np.concatenate([a_open, b_open])[np.lexsort((both.prints, both.keys))]
            merged, _, _ = both.by_key()
            _, count = np.unique(merged.keys, return_counts=True)
            crowded = np.repeat(count > MAX_CONTEXTS, count)
            kept = ~crowded | np.append(True, merged.keys[1:] != merged.keys[:-1])[:len(merged)]
            merged.prints[crowded] = 0
            self._levels.append((merged.take(kept), opened[kept]))


def _for_texts(found: list[tuple[bool, Stretches]], buckets: int) -> Iterator[pa.RecordBatch]:
    """What a shard has found, addressed to buckets of texts."""
    for opened in (False, True):
        parts = [part for is_open, part in found if is_open == opened]
        if parts:
            part = Stretches.join(parts)
            bucket = part.rows.view(np.uint64) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)[:len(order)]), len(order))
            for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                piece = part.take(order[i:j])
                yield pa.record_batch([pa.array([int(bucket[order[i]])]), pa.array([opened]), pa.array([piece.rows.tobytes()], pa.binary()),
                                       pa.array([piece.runs.tobytes()], pa.binary())], ["bucket", "open", "rows", "runs"])


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a bucket, with its distinct runs in order."""
    found: dict[bool, list[tuple[bytes, bytes]]] = {False: [], True: []}
    for batch in batches:
        for entry in batch.to_pylist():
            found[entry["open"]].append((entry["rows"], entry["runs"]))
    for opened, parts in found.items():
        if parts:
            rows, runs = (np.frombuffer(b"".join(x), np.int64) for x in zip(*parts))
            order = np.lexsort((runs, rows))
            rows, runs = rows[order], runs[order]
            fresh = np.append(True, (rows[1:] != rows[:-1]) | (runs[1:] != runs[:-1]))
            rows, runs = rows[fresh], runs[fresh]
            begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            texts = [runs[i:j].tobytes() for i, j in zip(begins, np.append(begins[1:], len(runs)))]
            yield pa.record_batch([pa.array(rows[begins]), pa.array(np.full(len(begins), opened)), pa.array(texts, pa.binary())], ["row", "open", "runs"])


def _entries(found: Stretches, shards: int) -> Iterator[pa.RecordBatch]:
    """A batch's array, cut into shards by anchor.

    What the batch settles by itself travels along without keys: stretches
    with a copy in it, and those that a marker stands for.
    """
    index, copied, opened = _one_per_print(found)
    found = found.by_key()[0]
    # The anchor is the least of many fingerprints, so its own bits are not even.
    spread = (index.keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    for kind, part, by in (("index", index, spread), ("repeated", found.take(copied), found.rows[copied].view(np.uint64)),
                           ("open", found.take(opened), found.rows[opened].view(np.uint64))):
        shard = by % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            piece = part.take(order[cuts[i]:cuts[i + 1]])
            rows, numbers = np.unique(piece.rows, return_inverse=True)
            values = [piece.keys, piece.prints] if kind == "index" else [piece.keys[:0]] * 2
            values += [rows, numbers.astype(_number_type(rows)), piece.runs]
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([kind]), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                                  ["shard", "kind", "keys", "prints", "rows", "row_numbers", "runs"])


def _number_type(rows: np.ndarray) -> type:
    return np.uint16 if len(rows) <= 1 << 16 else np.uint32


def _scan_shard(buckets: int):
    """Add a shard's arrays to its index one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, found, size = LevelledIndex(), [], 0
        for batch in batches:
            for entry in batch.to_pylist():
                rows = np.frombuffer(entry["rows"], np.int64)
                numbers = np.frombuffer(entry["row_numbers"], _number_type(rows))
                keys, prints = (np.frombuffer(entry[c], np.uint64) for c in ("keys", "prints"))
                runs = np.frombuffer(entry["runs"], np.int64)
                if entry["kind"] == "index":
                    repeated, opened = family.add(Stretches(keys, prints, rows[numbers], runs))
                    found += [(False, repeated), (True, opened)]
                else:
                    none = np.zeros(len(runs), np.uint64)
                    found.append((entry["kind"] == "open", Stretches(none, none, rows[numbers], runs)))
                size += len(found[-1][1]) + len(found[-2][1] if entry["kind"] == "index" else ())
                if size > _HELD_RUNS:
                    yield from _for_texts(found, buckets)
                    found, size = [], 0
        yield from _for_texts(found, buckets)

    return run


def _stretches(texts: pa.Array, rows: np.ndarray, min_length: int) -> Stretches:
    """All stretches of a batch of texts."""
    window = min(256, 1 << int(np.log2(max(1, 0.65 * min_length))))
    width = min_length - window + 1
    data, offsets = utf8_views(texts)
    parts = [Stretches(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)))]
    mask = np.uint64(MAX_BYTES - 1)
    for numbers, begins, ends in blocks(offsets, MAX_BYTES, min_length - 1):
        block = data[begins[0]:ends[-1]]
        if len(block) < min_length:
            continue
        prefix = PrefixHash(block)
        prints = prefix.windows(width)
        # Position in the low bits: the leftmost of equal anchors wins.
        least = sliding_min((prints & ~mask) | np.arange(len(prints), dtype=np.uint64), window)
        starts, stops = begins - begins[0], ends - begins[0]
        cuts = np.unique(np.concatenate([starts, np.maximum(starts, stops - min_length + 1), np.flatnonzero(least[1:] != least[:-1]) + 1]))
        cuts = cuts[cuts < len(least)]
        last = np.append(cuts[1:], len(least))
        text = np.searchsorted(starts, cuts, "right") - 1
        inside = cuts <= stops[text] - min_length
        cuts, last, text = cuts[inside], last[inside], text[inside]
        place = cuts + begins[0] - offsets[numbers[text]]
        # 0 is the marker of a mixed anchor.
        parts.append(Stretches(prints[(least[cuts] & mask).astype(np.int64)],
                               np.maximum(prefix.stretches(cuts, last + min_length - 1), np.uint64(1)),
                               rows[numbers[text]], place * 256 + (last - cuts - 1)))
    return Stretches.join(parts)


def _open_positions(data: np.ndarray, begins: np.ndarray, rows: np.ndarray, runs: np.ndarray, min_length: int) -> Iterator[Stretches]:
    """Each start of the open runs as a stretch of its own, keyed by its whole string."""
    counts = (runs & 255) + 1
    lengths = counts + min_length - 1
    offsets = np.append(0, np.cumsum(lengths))
    for numbers, first, last in blocks(offsets, MAX_BYTES):
        prefix = PrefixHash(data[ranges(begins[numbers], lengths[numbers])], stream=1)
        starts = ranges(first - first[0], counts[numbers])
        prints = np.maximum(prefix.stretches(starts, starts + min_length), np.uint64(1))
        yield Stretches(prints, prints, np.repeat(rows[numbers], counts[numbers]),
                        ranges(runs[numbers] >> 8, counts[numbers]) << 8)


def _pack(docs: DataFrame, id_col: str, text_col: str, others: Sequence[str] = ()) -> DataFrame:
    """Row key, other columns and compressed text: what has to travel when texts are joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [packer.compress(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["row"], batch["others"], pa.array(packed, pa.binary())], ["row", "others", "packed"])

    given = docs.select(row_key(id_col, text_col).alias("row"), F.struct(id_col, *others).alias("others"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, T.StructType([*given.schema.fields[:2], T.StructField("packed", T.BinaryType())]))


def _shard_count(docs: DataFrame, text_col: str) -> int:
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-size // SHARD_BYTES))


def _merge_scan(entries: DataFrame, shards: int) -> DataFrame:
    found = entries.groupBy("shard").applyInArrow(_scan_shard(shards), _FOUND)
    return found.groupBy("bucket").applyInArrow(_by_text, _RUNS)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 200) -> DataFrame:
    """Where strings of ``min_length`` bytes start that occur more than once.

    Returns a staged table with ``row`` (see :func:`~vitrine.llm.text_blocks.row_key`)
    and ``runs`` (little-endian 64-bit numbers: first start * 256 + further
    starts); a text may have two rows.
    """
    shards = _shard_count(docs, text_col)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _entries(_stretches(batch["text"], batch["row"].to_numpy(), min_length), shards)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            texts, places, rows, runs, size = [], [], [], [], 0
            for row, packed, own in zip(batch["row"].to_pylist(), batch["packed"].to_pylist(), batch["runs"].to_pylist()):
                own = np.frombuffer(own, np.int64)
                texts.append(unpacker.decompress(packed))
                places.append((own >> 8) + size)
                rows.append(np.full(len(own), row))
                runs.append(own)
                size += len(texts[-1])
            data = np.frombuffer(b"".join(texts), np.uint8)
            for part in _open_positions(data, np.concatenate(places), np.concatenate(rows), np.concatenate(runs), min_length):
                yield from _entries(part, shards)

    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    first = cut_lineage(_merge_scan(texts.mapInArrow(index, _ENTRIES), shards))
    opened = first.filter("open").select("row", "runs")
    second = _pack(docs, id_col, text_col).join(opened, "row").mapInArrow(resolve, _ENTRIES)
    second = cut_lineage(_merge_scan(second, shards))
    return first.filter("not open").unionByName(second).select("row", "runs")


def _spans(parts: list[bytes], min_length: int) -> np.ndarray:
    """Begins and ends of the bytes that runs cover, merged and in order."""
    runs = np.unique(np.frombuffer(b"".join(parts), np.int64))
    if not len(runs):
        return np.zeros((0, 2), np.int64)
    begins = runs >> 8
    ends = np.maximum.accumulate(begins + (runs & 255) + min_length)
    new = np.append(True, begins[1:] > ends[:-1])
    return np.stack([begins[new], ends[np.append(new[1:], True)]], axis=1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 200,
                   others: Sequence[str] = ()) -> DataFrame:
    """Cut every repeated byte out of every text.

    Returns for each row its ``id_col`` and the columns ``others``, with ``n_bytes``, ``spans`` (begin and
    end of each removed run, in bytes) and ``kept`` (binary, the other bytes
    in order).  A null text counts as empty; texts under ``min_length`` bytes
    keep everything; an empty table gives an empty one.  Repeated rows are
    copies of each other.  Columns that are not named are neither read nor returned.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, parts in zip(batch["packed"].to_pylist(), batch["parts"].to_pylist()):
                text = unpacker.decompress(packed)
                own = _spans(parts or [], min_length).tolist()
                edges = [0, *(x for span in own for x in span), len(text)]
                sizes.append(len(text))
                spans.append([{"begin": a, "end": b} for a, b in own])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([batch["others"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()}))),
                                   pa.array(kept, pa.binary())], ["others", "n_bytes", "spans", "kept"])

    runs = repeated_runs(docs, id_col, text_col, min_length).groupBy("row").agg(F.collect_list("runs").alias("parts"))
    packed = _pack(docs, id_col, text_col, others)
    found = T.StructType().add("others", packed.schema["others"].dataType).add("n_bytes", "long").add(
        "spans", T.ArrayType(T.StructType().add("begin", "long").add("end", "long"))).add("kept", "binary")
    return packed.join(runs, "row", "left").mapInArrow(cut, found).select("others.*", "n_bytes", "spans", "kept")


def run_remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that occur again are cut out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
