"""Encode texts with byte-level BPE ranks and decode them again.

Texts are cut into words by the tokenizer's split pattern, and each distinct
word of a block of texts is encoded once: a fold over its bytes joins, step by
step, the neighbours with the lowest rank.  Texts then gather the ids of their
words, and decoding strings the tokens' bytes together.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_blocks import ranges

#: How a text is cut into words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose words are encoded together.
BLOCK_CHARS = 16 << 20
#: Texts that are returned together.
_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: base64 of the bytes and the rank, one a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: as long as neighbours form a token, join those of the lowest rank, leftmost first.

    Pairs wait in a heap, so the time hardly grows faster than the word.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # A part is known by where it begins; parts that were joined to the one before have no end.
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, begin, end = heappop(pairs)
        middle = ends[begin]
        if not middle or middle == size or ends[middle] != end:
            continue
        ends[begin], ends[middle] = end, 0
        if begin:
            first = before[begin]
            rank = ranks.get(word[first:end])
            if rank is not None:
                heappush(pairs, (rank, first, end))
        if end < size:
            before[end] = begin
            rank = ranks.get(word[begin:ends[end]])
            if rank is not None:
                heappush(pairs, (rank, begin, ends[end]))
    out, begin = [], 0
    while begin < size:
        out.append(ranks[word[begin:ends[begin]]])
        begin = ends[begin]
    return out


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id_col``, ``ids`` (token ids as little-endian unsigned 32-bit
    numbers) and ``decoded`` (the bytes of these tokens).  A null text counts
    as empty and has no tokens.  ``ranks`` must hold every single byte.
    Special tokens are ordinary text.  Repeated rows get equal results.  Other
    columns are neither read nor returned; an empty table gives an empty one.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        pool = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        lengths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, i in ranks.items():
            lengths[i] = len(token)
        places = np.cumsum(lengths) - lengths
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            begin = 0
            while begin < len(texts):
                number: dict[str, int] = defaultdict(count().__next__)
                words, size, end = [], 0, begin
                while end < len(texts) and (end == begin or size + len(texts[end]) <= BLOCK_CHARS):
                    found = find(texts[end])
                    words.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
                    size += len(texts[end])
                    end += 1
                ids, cuts = array("i"), [0]
                for word in number:
                    ids.extend(merge_word(word.encode(), ranks))
                    cuts.append(len(ids))
                ids, cuts = np.frombuffer(ids, np.int32) if ids else np.zeros(0, np.int32), np.array(cuts)
                sizes = np.diff(cuts)
                for at in range(begin, end, _ROWS):
                    own = [ids[ranges(cuts[w], sizes[w])] for w in words[at - begin:at - begin + _ROWS]]
                    decoded = [pool[ranges(places[i], lengths[i])].tobytes() for i in own]
                    yield pa.record_batch([batch["id"].slice(at, len(own)), pa.array([i.astype("<u4").tobytes() for i in own], pa.binary()),
                                           pa.array(decoded, pa.binary())], ["id", "ids", "decoded"])
                begin = end

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, f"id {id_type}, ids binary, decoded binary").withColumnRenamed("id", id_col)


def run_encode(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document, and its text decoded from them, as digests."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
