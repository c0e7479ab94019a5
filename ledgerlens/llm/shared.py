"""Helpers the text operators share: stored tables, lineage cuts and running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sinks.tables import shared_folder


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: what follows reads the files, so an executor lost later
    costs a reread instead of recomputing ``df``.  Like Spark's own
    checkpoints, the files stay until that folder is cleaned.
    """
    path = f"{shared_folder(df.sparkSession, 'corpus')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of ``group`` before this one.

    Rows are ordered by ``chunk``, then by ``order``.  Totals per (group,
    chunk) are summed first, so no task sees more than one chunk of a group's
    rows, however many rows the group holds.  ``df`` is read twice.
    """
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("_in_chunk"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col(group).alias("_group"),
        F.col(chunk).alias("_chunk"),
        F.coalesce(F.sum("_in_chunk").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = df.withColumn("_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = counted.join(starts, (F.col(group) == F.col("_group")) & (F.col(chunk) == F.col("_chunk")))
    return joined.withColumn(out, F.col("_start") + F.col("_before")).drop("_group", "_chunk", "_start", "_before")
