"""Find stretches of a text that repeat the same words over and over.

A run is a longest stretch of words with smallest period ``q``: words ``q``
apart are equal.  Found are all runs that hold their period at least four times.

Periods below eight are found by comparing each word with the one ``q`` places
on.  Longer ones are found at scales 8, 16, 32 and so on.  At scale ``t``, a
synchronising set picks about two of every ``t`` positions by hashes of what
stands there, so equal contexts of ``2 t`` words are either both picked or both
not.  Where such a context comes again ``q`` places on, ``t <= q < 2 t``, it
proposes period ``q``.

Why no run is missed: let a run have period ``q`` and begin at ``a``.  One of
the positions ``a`` to ``a + t - 1`` is picked, and its context comes again
``q`` places on, still inside the run, as that has ``4 q`` words.  It can't come
earlier, or the run had a smaller period.  Positions where ``t`` words have a
period of ``t / 4`` or less are never picked, or long stretches of few words
would fill the set.  Runs of smaller periods hold these positions, and are
known by then.  The same argument gives a picked position in every ``t`` words of a run,
so the proposals of one run form a chain and end less than ``t`` words from both its ends.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rolling_hash import mix, sliding_min, word_hashes
from vitrine.llm.text_blocks import ranges, utf8_views, word_bounds

#: Periods below this are compared directly; scales go on from here.
_FIRST_SCALE = 8
_TIMES = 4
_NONE = np.uint64(2**64 - 1)
#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22


def _equal_stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the longest stretches with this period, where they hold it often enough."""
    equal = np.zeros(len(words) + 2, bool)
    equal[1:len(words) - period + 1] = words[period:] == words[:-period]
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    begins, ends = edges[::2], edges[1::2] + period
    long = ends - begins >= _TIMES * period
    return begins[long], ends[long]


def _picked(prints: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set: where the least hash of ``scale + 1`` successive places stands first or last."""
    periodic = np.zeros(len(prints) + 1, np.int64)
    begins, ends = runs[0], runs[1] - scale + 1
    inner = (ends > begins) & (runs[2] * _TIMES <= scale)
    np.add.at(periodic, begins[inner], 1)
    np.subtract.at(periodic, ends[inner], 1)
    ids = np.where(np.cumsum(periodic[:-1]) > 0, _NONE, prints)
    least = sliding_min(ids, scale + 1)
    return np.flatnonzero((least != _NONE) & ((ids[:len(least)] == least) | (ids[scale:] == least)))


def _proposed(words: np.ndarray, contexts: np.ndarray, picked: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins, ends and periods of the stretches where equal contexts follow each other within two scales."""
    picked = picked[np.argsort(contexts[picked], kind="stable")]
    gaps = np.diff(picked)
    pair = (contexts[picked[1:]] == contexts[picked[:-1]]) & (gaps >= scale) & (gaps < 2 * scale)
    first, period = picked[:-1][pair], gaps[pair]
    if not len(first):
        return first, first, first
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    new = np.append(True, (np.diff(period) != 0) | (np.diff(first) > 2 * scale))
    heads = np.flatnonzero(new)
    period, begins = period[heads], first[heads]
    ends = first[np.append(heads[1:], len(first)) - 1] + period + 2 * scale
    # Both ends of a run are less than a scale away; what is found too short by then is no run of this kind.
    fit = ends - begins + 2 * scale >= _TIMES * period
    begins, ends, period = begins[fit], ends[fit], period[fit]
    left = np.ones(len(begins), bool)
    right = left.copy()
    for _ in range(scale):
        left &= begins > 0
        left[left] = words[begins[left] - 1] == words[begins[left] - 1 + period[left]]
        right &= ends < len(words)
        right[right] = words[ends[right]] == words[ends[right] - period[right]]
        if not (left.any() or right.any()):
            break
        begins = begins - left
        ends = ends + right
    return begins, ends, period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in an array of word hashes, as rows (begins, ends, periods) in order of begin, then period.

    ``longest`` is an upper limit of a run's length, such as that of the longest text in the array.
    """
    found = [np.zeros((3, 0), np.int64)]
    for period in range(1, min(_FIRST_SCALE, longest // _TIMES + 1)):
        begins, ends = _equal_stretches(words, period)
        found.append(np.stack([begins, ends, np.full(len(begins), period)]))
    runs = _smallest_periods(np.concatenate(found, axis=1))
    prints, width = words, 1
    while _TIMES * max(width, _FIRST_SCALE) <= longest:
        # Hashes of twice as many words are made of those of two halves.
        double = mix(mix(prints[:-width] + np.uint64(width)) + prints[width:])
        if width >= _FIRST_SCALE:
            picked = _picked(prints, width, runs)
            more = _proposed(words, double, picked[picked < len(double)], width)
            runs = np.concatenate([runs, np.stack(more)], axis=1)
        prints, width = double, 2 * width
    runs = _smallest_periods(runs)
    return runs[:, runs[1] - runs[0] >= _TIMES * runs[2]]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of stretches that are equal, the one with the smallest period, all in order."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    runs = runs[:, np.append(True, (np.diff(runs[0]) != 0) | (np.diff(runs[1]) != 0))] if runs.shape[1] else runs
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _kept_text(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    counts = np.append(0, np.cumsum(kept))[first]
    begins, ends = begins[kept], ends[kept]
    lengths = ends - begins + 1
    lengths[counts[1:][np.diff(counts) > 0] - 1] -= 1  # no space after a text's last word
    at = np.append(0, np.cumsum(lengths))
    out = np.append(data, np.uint8(32))[ranges(begins, lengths)]
    out[(at[1:] - 1)[lengths > ends - begins]] = 32
    offsets = at[counts].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6) -> DataFrame:
    """Runs of at least ``min_words`` words in every text, and the text without their repeats.

    Returns ``id_col``, ``runs`` (start, length and period in words, ordered by
    start, then period) and ``collapsed``: the words joined by single spaces,
    without those that a run repeats after its first period.  Words are split
    at the space and U+0009 to U+000D.  Null and empty texts have no words.
    Every row is treated for itself, so repeated rows and ids do no harm;
    other columns are neither read nor returned.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _blocks_of_rows(batch):
                data, offsets = utf8_views(rows["text"])
                begins, ends, first = word_bounds(data, offsets)
                counts = np.diff(first)
                texts = np.repeat(np.arange(len(counts)), counts)
                # A word of its own after each text keeps runs from crossing into the next one.
                words = np.arange(len(begins) + len(counts), dtype=np.uint64)
                words[np.arange(len(begins)) + texts] = word_hashes(data, begins, ends)
                found = find_runs(words, int(counts.max(initial=0)))
                start, end, period = found[:, found[1] - found[0] >= min_words]
                text = np.searchsorted(first[1:] + np.arange(len(counts)), start, "right")
                repeats = np.zeros(len(words) + 1, np.int64)
                np.add.at(repeats, start + period, 1)
                np.subtract.at(repeats, end, 1)
                kept = np.cumsum(repeats)[np.arange(len(begins)) + texts] == 0
                spans = pa.StructArray.from_arrays([start - text - first[text], end - start, period], ["start", "length", "period"])
                cuts = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.record_batch([rows["id"], pa.ListArray.from_arrays(pa.array(cuts), spans).cast(run),
                                       _kept_text(data, begins, ends, first, kept)], ["id", "runs", "collapsed"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {given.schema['id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return given.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def _blocks_of_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text, or one longer text, each."""
    sizes = np.diff(utf8_views(batch["text"])[1])
    at = size = 0
    for row, more in enumerate(sizes.tolist()):
        if size and size + more > BLOCK_BYTES:
            yield batch.slice(at, row - at)
            at, size = row, 0
        size += more
    yield batch.slice(at)


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repeated run of each text of ``docs`` (``doc_id``, ``text``), and digests of all runs and of what is left.

    The run with the greatest length for its period comes first; of equal ones
    that with the smallest start, then period.
    """
    found = periodic_runs(docs)
    # Ratios of whole numbers are compared by their products, as quotients could round to the same value.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])), "")
    out = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    milli = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return out.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli, "runs_sha256", "collapsed_sha256")
