"""Judge text quality by rules that vote, without labelled examples.

Each rule looks at one figure of a text and votes good or bad, or abstains.
Expectation-maximisation over the votes of all texts estimates how often each
rule is right for good and for bad texts, and from that the probability that
a text with given votes is good.  A text that misses one limit can so be
outvoted by the rules that find it fine.

Only the counts of distinct vote patterns reach Spark's driver: at most three
to the power of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.rolling_hash import mix, word_hashes
from vitrine.llm.text_blocks import ranges, utf8_views, word_bounds
from vitrine.session import cut_lineage

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper", "n_short_words", "n_loud")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LOUD = np.isin(np.arange(256), list(b"!?"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC2, 0xF5)])
_BLANK = b" \t\r\x0b\x0c"

#: Each rule: a share, and the limits below which it votes good and above which it votes bad.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "loud": ("n_loud / n_words", 0.05, 0.3),
    "upper_case": ("n_upper / word_chars", 0.1, 0.3),
    "no_letters": ("1 - n_letters / word_chars", 0.1, 0.25),
    "repeated_lines": ("n_dup_lines / n_lines", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "few_short_words": ("1 - n_short_words / n_words", 0.85, 0.97),
    "word_length": ("abs(word_chars / n_words - 5.5)", 2.5, 5.0),
}


def _repeated_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, whether a window of three words that holds it is found again in its text."""
    hit = np.zeros(len(begins), bool)
    counts = np.diff(first)
    windows = np.maximum(counts - 2, 0)
    start = ranges(first[:-1], windows)
    if len(start):
        words = word_hashes(data, begins, ends)
        text = np.repeat(np.arange(len(counts), dtype=np.uint64), windows)
        three = mix(mix(mix(words[start] + text) + words[start + 1]) + words[start + 2])
        order = np.argsort(three)
        same = three[order[1:]] == three[order[:-1]]
        again = start[order[np.append(same, False) | np.append(False, same)]]
        for i in range(3):
            hit[again + i] = True
    return hit


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, max(1, whole.num_rows), 1000):
            batch = whole.slice(at, 1000)
            data, offsets = utf8_views(batch["text"])
            begins, ends, first = word_bounds(data, offsets)
            text_sum = lambda flags, cuts: np.diff(np.append(0, np.cumsum(flags))[cuts])
            in_word = np.zeros(len(data) + 1, np.int8)
            in_word[begins] += 1
            np.subtract.at(in_word, ends, 1)
            in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
            lead = (data & 0xC0) != 0x80
            chars = np.append(0, np.cumsum(in_word & lead))
            lines, copies = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                full = [x for x in data[a:b].tobytes().split(b"\n") if x.strip(_BLANK)]
                lines.append(len(full))
                copies.append(len(full) - len(set(full)))
            figures = [np.diff(first), np.diff(chars[offsets]), text_sum(_SYMBOLS[data], offsets), copies,
                       text_sum(_repeated_words(data, begins, ends, first), first), lines,
                       text_sum(_LETTER[data], offsets), text_sum(_UPPER[data], offsets),
                       text_sum(chars[ends] - chars[begins] <= 3, first), text_sum(_LOUD[data], offsets)]
            yield pa.record_batch([batch["id"], *(pa.array(x, pa.int64()) for x in figures)], ["id", *FIGURES])


def text_figures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, characters, lines and repetitions of every whole text.

    Words are split at the space and U+0009 to U+000D.  ``n_repeat_words``
    counts the words in windows of three that are found twice or more in the
    text, ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in FIGURES)
    return given.mapInArrow(_measure, schema).withColumnRenamed("id", id_col)


def votes() -> Column:
    """All votes of a text as one number: a digit of 0 (bad), 1 (abstains) or 2 (good) for each rule."""
    out = F.lit(0)
    for share, good, bad in RULES.values():
        # Texts without words divide by null, and every rule abstains.
        value = F.expr(share.replace("/ n_words", "/ nullif(n_words, 0)").replace("/ word_chars", "/ nullif(word_chars, 0)")
                       .replace("/ n_lines", "/ nullif(n_lines, 0)"))
        out = out * 3 + F.when(value <= good, 2).when(value >= bad, 0).otherwise(1)
    return out.cast("int")


def good_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of being good for each vote pattern, by expectation-maximisation.

    Given the quality of a text its rules are taken to vote independently.
    The first guess is the share of good votes; counts are smoothed by one
    text each, so patterns that no text shows stay possible.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    cast = digits[:, :, None] == np.arange(3)
    good = (1 + (digits == 2).sum(1)) / (2 + (digits != 1).sum(1))
    # A single clear bad vote weighs more than one good one: most junk breaks one rule only.
    good = np.where((digits == 0).any(1), good / 2, good)
    for _ in range(rounds):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            likely = (cast * weight[:, None, None]).sum(0) + 1
            logs.append(np.log(weight.sum() + 1) + (np.log(likely / likely.sum(1, keepdims=True))[None] * cast).sum((1, 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                  max_repeat_percent: int = 50, min_probability: float = 0.5) -> DataFrame:
    """Figures, votes and verdict for every text.

    Returns ``id_col``, the figures, ``base_failed`` (under ``min_words``
    words, or too many of them repeated), ``probability`` of being good and
    ``kept``.  Null and empty texts have no words, so they fail.  Repeated
    rows get equal verdicts.  Other columns are neither read nor returned; an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    figures = cut_lineage(text_figures(docs, id_col, text_col).withColumn("votes", votes()))
    seen = figures.filter("n_words > 0").groupBy("votes").count().toPandas()
    found = good_probability(seen["votes"].to_numpy(np.int64), seen["count"].to_numpy(float))
    known = spark.createDataFrame(list(zip(seen["votes"].tolist(), found.tolist())), "votes int, probability double")
    # At most 3 ** len(RULES) rows.
    out = figures.join(F.broadcast(known), "votes", "left").withColumn("probability", F.coalesce("probability", F.lit(0.0)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return out.select(id_col, *FIGURES, failed.alias("base_failed"), "probability",
                      (~failed & (F.col("probability") >= min_probability)).alias("kept"))


def run_judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the figures behind it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_quality(docs).select(*first, "probability")
