"""Score text quality with a small byte-level convolutional network.

Each byte becomes a learned vector.  Learned filters look at chunks of 16
bytes that overlap by half and together cover the whole text; the strongest
response of each filter anywhere in the text is kept, and a logistic unit
turns these into one probability.  Everything runs in numpy: training on the
driver over a bounded sample of labelled texts, scoring in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_blocks import blocks, utf8_views

STEP, VECTOR, FILTERS = 8, 8, 64
_PAD = 256
_BLOCK_BYTES = 1 << 18


@dataclass
class ByteNet:
    """Byte vectors, filters for both halves of a chunk with their offsets, and output weights."""

    vectors: np.ndarray
    first: np.ndarray
    second: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def start(seed: int) -> ByteNet:
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        return ByteNet(draw(0.5, _PAD + 1, VECTOR), draw(0.1, STEP * VECTOR, FILTERS), draw(0.1, STEP * VECTOR, FILTERS),
                       np.zeros(FILTERS, np.float32), draw(0.1, FILTERS), np.zeros(1, np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.vectors, self.first, self.second, self.offsets, self.weights, self.bias]


def _steps(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of text as rows of ``STEP`` bytes, padded, and the first row of each piece; at least two rows each."""
    rows = np.maximum(2, -(-(ends - begins) // STEP))
    cuts = np.append(0, np.cumsum(rows))
    out = np.full(cuts[-1] * STEP, _PAD, np.int16)
    for a, b, at in zip(begins.tolist(), ends.tolist(), (cuts[:-1] * STEP).tolist()):
        out[at:at + b - a] = data[a:b]
    return out.reshape(-1, STEP), cuts


def _responses(net: ByteNet, steps: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte vectors of each row, and the filters' responses to each chunk; none across two texts."""
    seen = net.vectors[steps].reshape(len(steps), STEP * VECTOR)
    out = seen @ net.first
    out[:-1] += (seen @ net.second)[1:]
    out[cuts[1:] - 1] = -np.inf
    return seen, out


def score(net: ByteNet, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 for each whole text."""
    data, offsets = utf8_views(texts)
    strongest = np.full((len(texts), FILTERS), -np.inf, np.float32)
    for rows, begins, ends in blocks(offsets, _BLOCK_BYTES, STEP):
        steps, cuts = _steps(data, begins, ends)
        _, out = _responses(net, steps, cuts)
        np.maximum.at(strongest, rows, np.maximum.reduceat(out, cuts[:-1], axis=0))
    sums = np.maximum(strongest + net.offsets, 0) @ net.weights + net.bias
    return 1 / (1 + np.exp(-np.clip(sums.astype(float), -30, 30)))


def train(texts: list[str], labels: np.ndarray, updates: int = 1000, batch: int = 64, rate: float = 0.004, seed: int = 1) -> ByteNet:
    """Fit a network by Adam on the logistic loss, with both labels weighing the same in total.

    Only the strongest chunk of each filter gets a gradient, so a step costs
    little more than scoring.
    """
    net, random = ByteNet.start(seed), np.random.default_rng(seed)
    slopes = [np.zeros_like(a) for a in net.arrays()]
    squares = [np.zeros_like(a) for a in net.arrays()]
    data, offsets = utf8_views(pa.array(texts, pa.string()))
    share = labels.mean() if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / max(share, 0.01), 0.5 / max(1 - share, 0.01))
    taken = 0
    while taken < updates and len(texts):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            steps, cuts = _steps(data, offsets[own], offsets[own + 1])
            seen, out = _responses(net, steps, cuts)
            best = np.stack([a + out[a:b].argmax(0) for a, b in zip(cuts[:-1], cuts[1:])])
            pooled = np.maximum(np.take_along_axis(out, best, 0) + net.offsets, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30)))
            error = ((error - labels[own]) * weight[own] / len(own)).astype(np.float32)
            back = error[:, None] * net.weights * (pooled > 0)
            grown = np.zeros_like(net.vectors)
            slope = [grown]
            for half, filters in ((0, net.first), (1, net.second)):
                slope.append(np.einsum("bf,bfd->df", back, seen[best + half]))
                to_bytes = (back[:, :, None] * filters.T).reshape(-1, VECTOR)
                np.add.at(grown, steps[best + half].reshape(-1), to_bytes)
            slope += [back.sum(0), error @ pooled, error.sum(keepdims=True)]
            taken += 1
            speed = rate * max(0.02, 1 - taken / updates) * (1 - 0.999**taken) ** 0.5 / (1 - 0.9**taken)
            for values, g, m, v in zip(net.arrays(), slope, slopes, squares):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                values -= speed * m / (np.sqrt(v) + 1e-8)
    return net


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, chosen by checksum, whose labels are never learned."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample: int = 8000, longest: int = 20_000) -> ByteNet:
    """Train on at most ``sample`` labelled texts of at most ``longest`` bytes that are not held out.

    The sample is chosen by a hash of the id.  Rows without a label or text
    are not used; without any labelled text the network stays untrained.
    """
    known = labels.filter(~held_out(id_col) & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("_label"))
    # At most ``sample`` ids are broadcast.
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "_label").limit(sample)
    rows = (docs.select(id_col, F.col(text_col).alias("_text")).filter(F.octet_length("_text") <= longest)
            .join(F.broadcast(chosen), id_col).select(id_col, "_text", "_label").toPandas().sort_values([id_col, "_text"]))
    return train(rows["_text"].tolist(), rows["_label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, net: ByteNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text.

    Null and empty texts get the score of a blank text.  Repeated rows get
    equal scores.  Other columns are neither read nor returned; an empty table
    gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(score(net, batch["text"]), pa.float64())], ["id", "score"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def run_score_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from those with labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    net = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, net).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
