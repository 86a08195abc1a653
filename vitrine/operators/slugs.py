"""Slug clashes within a log of forms that apply in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slug_clashes(forms: DataFrame, stored: DataFrame, valid: Column) -> DataFrame:
    """Add ``clash``: whether the slug of a form belongs to another row.

    ``forms`` has ``seq``, ``slug`` and ``ref``, the row that the form is
    about; ``stored`` has the slugs in use and their ``ref``.  A slug is taken
    by another stored row, or by an accepted form with a lower seq about
    another row.  Accepted forms with one slug are all about the same row as
    the first of those that are ``valid`` otherwise, so no form has to wait
    for the decision on the one before.
    """
    in_use = stored.groupBy("slug").agg(F.min("ref").alias("_least"), F.max("ref").alias("_most"))
    elsewhere = (F.col("_least") != F.col("ref")) | (F.col("_most") != F.col("ref"))
    rows = forms.join(in_use, "slug", "left").withColumn("_taken", F.coalesce(elsewhere, F.lit(False)))
    first = rows.filter(valid & ~F.col("_taken")).groupBy("slug").agg(F.min(F.struct("seq", "ref")).alias("_first"))
    earlier = (F.col("_first.seq") < F.col("seq")) & (F.col("_first.ref") != F.col("ref"))
    return (rows.join(first, "slug", "left").withColumn("clash", F.col("_taken") | F.coalesce(earlier, F.lit(False)))
            .drop("_least", "_most", "_taken", "_first"))
