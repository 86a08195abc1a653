"""Drop lines that many documents share: menus, licence notes, footers.

The index is a family of sorted runs.  Each run holds the hash of every line
of some batches of documents, with the number of documents and lines that show
it.  A new batch adds a run of its own, and once ``fan_out`` runs of about the
same size are there, they are merged into one of the next level.  Every line is
so rewritten a logarithmic number of times, and a batch never touches most of
the index.  Lines of documents are dropped by a merge anti-join with the runs.

Lines are compared by 96 bits of hash, white space at both ends and the case of
A-Z left aside.  With a million million different lines, the chance that any
line is taken for another one is about one in a hundred thousand.
"""

from __future__ import annotations

import os
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_blocks import row_key
from vitrine.session import cut_lineage, passing_folder

_BLANK = " \t\n\x0b\x0c\r"
_RUN = re.compile(r"run-(\d+)-(\d+)-\w+")

#: A line with more than this share of all lines is looked up in a broadcast table, which has fewer rows than
#: its denominator.  All others go through a shuffle, where no line then fills a task.
_HOT = 1 / 1000


def line_keys(text: Column) -> Column:
    """What the lines of a text are compared by; null and empty texts have one empty line."""
    return F.transform(_lines(text), lambda line: _trimmed(_lower(line)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANK))


def _lower(line: Column) -> Column:
    """A-Z as a-z; ``lower`` is much faster, but changes other letters too."""
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


def _hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"))


class LineIndex:
    """The lines of all documents added so far, kept in ``folder``.

    A run's folder is named for the first and last batch it covers, so a merged
    run takes the place of its parts as soon as it is complete, and an index
    that is opened again after a crash goes on from its last complete run.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 1, fan_out: int = 4):
        self.spark, self.folder, self.min_chars, self.fan_out = spark, folder, min_chars, fan_out

    def runs(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and path of every run in use, oldest first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = []
        for status in files.listStatus(folder):
            name = _RUN.fullmatch(status.getPath().getName())
            if name and files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(name[1]), int(name[2]), status.getPath().toString()))
        found.sort(key=lambda run: (run[0], -run[1]))
        used: list[tuple[int, int, str]] = []
        for run in found:
            if not used or run[0] > used[-1][1]:
                used.append(run)
        return used

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Add the lines of a new batch of documents, then merge runs where enough of one size are there."""
        runs = self.runs()
        batch = runs[-1][1] + 1 if runs else 0
        self._write(_count_lines(docs, text_col, self.min_chars), batch, batch)
        size = 1
        while True:
            runs = self.runs()
            last = runs[-self.fan_out:]
            if len(last) < self.fan_out or any(end - first + 1 != size for first, end, _ in last):
                return
            self._write(self._merged(last), last[0][0], last[-1][1])
            size *= self.fan_out

    def common(self, min_docs: int) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents."""
        return self._merged(self.runs()).filter(F.col("n_docs") >= min_docs)

    def drop_common(self, docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Every document without its lines that at least ``min_docs`` indexed documents hold.

        Returns ``id_col``, ``n_lines`` (before), ``n_dropped`` and ``kept``,
        the other lines as they were.  Add the documents first if they are to
        count themselves.  A null text is an empty one.  Rows that repeat both
        id and text count as documents of their own and get equal results.  An
        empty table gives an empty one; other columns are neither read nor returned.
        """
        total = self._merged(self.runs()).agg(F.sum("n_lines")).first()[0] or 0
        common = cut_lineage(self.common(min_docs))
        hot = F.col("n_lines") > total * _HOT
        row = row_key(id_col, text_col).alias("row")
        lines = docs.select(row, F.posexplode(F.transform(line_keys(F.col(text_col)), lambda key: F.when(
            F.char_length(key) >= self.min_chars, _hash(key)))).alias("line", "hash")).filter("hash is not null").select("row", "line", "hash.*")
        others = (lines.join(F.broadcast(common.filter(hot).select("h1", "h2")), ["h1", "h2"], "left_anti")
                  .join(common.filter(~hot).select("h1", "h2"), ["h1", "h2"], "left_anti")
                  .groupBy("row").agg(F.collect_set("line").alias("others")))
        # Too short to be compared, so they stay.
        short = F.filter(F.transform(_lines(F.col(text_col)), lambda line, i: F.when(F.char_length(_trimmed(line)) < self.min_chars, i)), F.isnotnull)
        # The lines are split before the join: an expression inside the function below would run again for every line.
        split = docs.select(row, F.col(id_col), short.alias("short"), _lines(F.col(text_col)).alias("lines"))
        kept = F.sort_array(F.concat("short", F.coalesce("others", F.array().cast("array<int>"))))
        out = split.join(others, "row", "left").select(
            id_col, F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(kept)).cast("long").alias("n_dropped"),
            F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n").alias("kept"))
        return out

    def _merged(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        schema = "h1 long, h2 int, n_docs long, n_lines long"
        if not runs:
            return self.spark.createDataFrame([], schema)
        parts = self.spark.read.schema(schema).parquet(*(path for _, _, path in runs))
        return parts.groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_lines").alias("n_lines"))

    def _write(self, lines: DataFrame, first: int, last: int) -> None:
        lines.sortWithinPartitions("h1", "h2").write.parquet(f"{self.folder}/run-{first}-{last}-{os.urandom(4).hex()}")


def _count_lines(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """Each different line's hash, with the number of documents and of lines that show it."""
    hashes = F.sort_array(F.transform(F.filter(line_keys(F.col(text_col)), lambda key: F.char_length(key) >= min_chars), _hash))
    # Next to each hash in order stands the one before, which is equal unless this is the document's first.
    pairs = F.arrays_zip(hashes.alias("hash"), F.concat(F.array(F.lit(None)), hashes).alias("before"))
    seen = docs.select(F.explode(pairs).alias("pair")).filter("pair.hash is not null")
    first = (~F.col("pair.hash").eqNullSafe(F.col("pair.before"))).cast("long")
    return (seen.select("pair.hash.*", first.alias("first")).groupBy("h1", "h2")
            .agg(F.sum("first").alias("n_docs"), F.count("*").alias("n_lines")))


def run_drop_shared_lines(spark: SparkSession, base_dir: str, min_docs: int = 10, batches: int = 5) -> DataFrame:
    """Documents without the lines that ten or more of them share.

    The files of ``documents`` are indexed in up to ``batches`` lots, as if they had come one after the other.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    files = sorted(docs.inputFiles())
    index = LineIndex(spark, passing_folder(spark, "line-index"))
    lot = -(-len(files) // batches)
    for i in range(0, len(files), max(lot, 1)):
        index.add(spark.read.schema(docs.schema).parquet(*files[i:i + lot]))
    return index.drop_common(docs, min_docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
