"""A stored table of invoice lines that takes in one extract after another.

An extract holds the lines entered or changed on some days (the date of
``time_modified``).  Each load adds a folder with its own lines and what they
changed, and then puts its name on the store's list of loads.  Only that last
step makes it count, so a load that was stopped leaves the store as it was, and
the next one does the same work again.  Stored lines are never rewritten:
``stored_lines`` gives each line's newest version over all loads.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import effective_date_sql
from ledgerlens.operators.aggregates import MONEY
from ledgerlens.operators.versions import latest_line_versions
from ledgerlens.sinks.tables import is_published, publish, read_published

VERSION_COLUMNS = ["txn_line_id", "customer_id", "txn_date", "ship_date", "amount", "time_modified"]


def _loads(spark: SparkSession, store: str) -> list[str]:
    """Folders of the loads that count, oldest first; one name for each load ever made."""
    if not is_published(spark, f"{store}/loads"):
        return []
    return [f"{store}/load-{r.name}" for r in read_published(spark, f"{store}/loads").orderBy("place").collect()]


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """Every line once, in its newest loaded version."""
    parts = [f"{load}/lines" for load in _loads(spark, store)]
    if not parts:
        raise FileNotFoundError(f"no lines loaded in {store}")
    return latest_line_versions(spark.read.parquet(*parts).select(*VERSION_COLUMNS))


def loaded_days(spark: SparkSession, store: str) -> DataFrame:
    """Per loaded day: ``load_date, new_lines, changed_lines`` and ``change_<year>``, how it moved each year's total."""
    parts = [f"{load}/days" for load in _loads(spark, store)]
    if not parts:
        raise FileNotFoundError(f"no lines loaded in {store}")
    return spark.read.parquet(*parts)


def _day_changes(versions: DataFrame, before: DataFrame, years: list[int]) -> DataFrame:
    """What each day's versions of lines changed, against the version that each line had until then."""
    every = versions.unionByName(before.withColumn("load_date", F.lit(None).cast("date")))
    d = effective_date_sql()
    figures = f"CASE WHEN customer_id IS NOT NULL THEN year({d}) END AS year, amount"
    version = f"struct({figures})"
    pairs = every.selectExpr("txn_line_id", "load_date", f"{version} AS new").withColumn(
        "old", F.expr("lag(new) OVER (PARTITION BY txn_line_id ORDER BY load_date NULLS FIRST)")
    )
    moved = [
        f"CAST(coalesce(sum(CASE WHEN new.year = {y} THEN new.amount END), 0) - "
        f"coalesce(sum(CASE WHEN old.year = {y} THEN old.amount END), 0) AS {MONEY}) AS change_{y}"
        for y in years
    ]
    counts = ["count_if(old IS NULL) AS new_lines", "count_if(old IS NOT NULL) AS changed_lines"]
    return pairs.where("load_date IS NOT NULL").groupBy("load_date").agg(*[F.expr(e) for e in counts + moved])


def load_days(spark: SparkSession, extract: DataFrame, store: str, years: list[int]) -> DataFrame:
    """Loads the days of ``extract`` that come after the last loaded one; returns ``loaded_days``.

    ``extract`` has ``VERSION_COLUMNS``.  It may hold one day or many, and days
    loaded before, which are skipped.  Within a day only a line's newest version
    counts; rows equal in id and ``time_modified`` are copies.  Of the stored
    lines, only those that the extract names are looked up.  All loads of a store
    follow the same ``years``.
    """
    store = store.rstrip("/")
    loads = _loads(spark, store)
    last = None
    if loads:
        known = loaded_days(spark, store)
        if set(known.columns) != {"load_date", "new_lines", "changed_lines", *(f"change_{y}" for y in years)}:
            raise ValueError(f"{store} follows other years than {years}")
        last = known.agg(F.max("load_date")).first()[0]
    if last is not None:
        extract = extract.where(f"time_modified >= TIMESTAMP_NTZ '{last + timedelta(days=1)} 00:00:00'")
    dated = extract.select(*VERSION_COLUMNS).withColumn("load_date", F.expr("CAST(time_modified AS DATE)"))
    row = f"struct({', '.join(VERSION_COLUMNS[1:])})"
    newest = dated.groupBy("txn_line_id", "load_date").agg(F.expr(f"max_by({row}, time_modified) AS line"))
    name = uuid.uuid4().hex
    folder = f"{store}/load-{name}"
    newest.select("txn_line_id", "load_date", "line.*").write.parquet(f"{folder}/lines")
    versions = spark.read.parquet(f"{folder}/lines")
    if loads and versions.isEmpty():
        return loaded_days(spark, store)

    if loads:
        earlier = spark.read.parquet(*[f"{load}/lines" for load in loads]).select(*VERSION_COLUMNS)
        before = latest_line_versions(earlier.join(versions.select("txn_line_id").distinct(), "txn_line_id", "left_semi"))
    else:
        before = versions.drop("load_date").where("false")
    _day_changes(versions, before, years).write.parquet(f"{folder}/days")
    names = [load.rsplit("/load-", 1)[1] for load in loads] + [name]
    publish(spark.createDataFrame(list(enumerate(names)), "place int, name string").coalesce(1), f"{store}/loads")
    return loaded_days(spark, store)
