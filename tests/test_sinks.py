"""Table writes: delimited-text round trips, replacing versions, and never reading a partial write."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sinks.tables import (
    publish,
    publish_csv,
    read_published,
    read_published_csv,
)
from ledgerlens.sources.files import scan_invoice_lines

SCHEMA = "customer_id string, customer_name string, spacer_1 string, note string"
# Made-up values that are hard to keep intact in delimited text.
ROWS = [
    ("1", "Smith, Jones & Co", "", 'says "hi"'),
    ("2", None, "", ""),
    ("3", " padded ", "", None),
    ("4", "Ünïcødé 名前 Ωμέγα", "", "two\nlines"),
    ("5", "", "", "\\N"),
    ("5", "", "", "\\N"),
]


def test_csv_round_trip_keeps_values_empty_and_null_apart(spark, new_folder):
    folder = new_folder("csv")
    publish_csv(spark.createDataFrame(ROWS, SCHEMA).repartition(3), folder)
    back = read_published_csv(spark, folder)
    assert back.columns == ["customer_id", "customer_name", "spacer_1", "note"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(ROWS)
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "customer_id,customer_name,spacer_1,note"


def test_writing_again_replaces_what_readers_see(spark, new_folder):
    folder = new_folder("tbl")
    publish(spark.createDataFrame([(1,), (2,)], "x int"), folder)
    publish(spark.createDataFrame([(3,)], "x int"), folder)
    publish(spark.createDataFrame([(3,)], "x int"), folder)
    assert [r.x for r in read_published(spark, folder).collect()] == [3]
    assert [r.x for r in spark.read.parquet(folder).collect()] == [3]


def test_a_write_stopped_part_way_is_never_read(spark, new_folder):
    folder = new_folder("tbl")
    publish(spark.createDataFrame([(1,)], "x int"), folder)
    # A new table without the commit marker, as a stopped job leaves it.
    partial = os.path.join(os.path.dirname(folder), f".{os.path.basename(folder)}.new-99999999999999999999-deadbeef")
    spark.createDataFrame([(7,)], "x int").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert [r.x for r in read_published(spark, folder).collect()] == [1]


def test_a_stop_between_the_moves_is_mended(spark, new_folder):
    folder = os.path.join(new_folder("tbl"), "report")
    ready = os.path.join(os.path.dirname(folder), ".report.new-00000000000000000001-deadbeef")
    spark.createDataFrame([(7,)], "x int").write.parquet(ready)
    assert [r.x for r in read_published(spark, folder).collect()] == [7]


def test_reading_a_folder_without_a_table_fails(spark, new_folder):
    with pytest.raises(FileNotFoundError):
        read_published(spark, os.path.join(new_folder("empty"), "nothing"))


def test_scoring_a_saved_report_leaves_it_as_it_is(spark, data_root, new_folder):
    folder, out = os.path.join(data_root, "sf0.001"), new_folder("sheet") + "/saved"
    saved = jobs.sink_report(spark, folder, out)
    order = [r.customer_id for r in saved.collect()]
    assert jobs.highlights_from_saved_labels(spark, folder, out).count() == len(order)
    assert [r.customer_id for r in saved.collect()] == order  # the same files, still in name order


def test_amounts_stored_with_more_decimals_are_refused(spark, data_root, new_folder):
    path = new_folder("lines") + "/invoice_lines.parquet"
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "invoice_lines.parquet")).limit(10)
    finer = stored.withColumn("invoice_line_amount", F.expr("CAST(1.2345 AS decimal(18,4))"))
    finer.write.parquet(path)
    with pytest.raises(ValueError, match="invoice_line_amount is decimal"):
        scan_invoice_lines(spark, path)
    narrower = new_folder("lines") + "/invoice_lines.parquet"
    stored.withColumn("invoice_line_amount", F.expr("CAST(1.5 AS decimal(9,1))")).write.parquet(narrower)
    assert {r.amount for r in scan_invoice_lines(spark, narrower).collect()} == {Decimal("1.50")}
