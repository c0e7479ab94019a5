"""Keeping the report current while invoice lines keep arriving.

Invoice lines are read as a Structured Streaming source: new Parquet files
dropped into a folder.  Each job keeps its running sums in Spark's state
store, keyed the same way the batch report groups (one key for the company
totals, the customer id for per-customer sums), so a line that arrives late
simply adds to its own year -- nothing is dropped for lateness, and no
watermark is needed because the keys are not time windows.

After each micro-batch the full current result is handed to
``foreachBatch`` (complete output mode), finished with the same batch
operators as the report (positive-total filter, customer join, labels,
highlights), and put in the place of the table before.  Progress and state live
in the checkpoint folder: a query stopped part way resumes from the last
committed batch, and a batch that is replayed after a failure publishes the
same rows again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.aggregates import company_period_sums, customer_period_sales, period_sums_by_year
from ledgerlens.plans import report
from ledgerlens.sinks.tables import _fs, publish
from ledgerlens.sources.files import map_invoice_lines, raw_invoice_lines_schema, require_columns
from ledgerlens.spec import PeriodSpec


def invoice_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``source``, as the report's typed columns.

    The schema is explicit, so no file is sampled to infer it.
    Files already there that lack a needed column are refused.
    ``files_per_batch`` bounds how many new files one micro-batch takes.
    """
    schema = raw_invoice_lines_schema()
    fs, path = _fs(spark, source)
    if fs.exists(path) and any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(path)):
        require_columns(spark, source, schema.fieldNames())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return map_invoice_lines(reader.parquet(source))


def _start(result: DataFrame, finish, out: str, checkpoint: str, available_now: bool, name: str, every: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(finish(batch), out)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def start_yearly_summary(
    lines: DataFrame, spec: PeriodSpec, out: str, checkpoint: str, available_now: bool = False, every: str = "30 seconds"
) -> StreamingQuery:
    """Keeps the company-wide yearly summary of ``spec`` current in the table folder ``out``.

    The state is one row of running period sums, whatever the data size.
    """
    sums = company_period_sums(lines, spec)
    return _start(
        sums,
        lambda batch: report.with_summary_line(period_sums_by_year(batch, spec)).coalesce(1),
        out,
        checkpoint,
        available_now,
        "yearly_summary",
        every,
    )


def start_customer_sales(
    lines: DataFrame, customers: Callable[[], DataFrame], spec: PeriodSpec, out: str, checkpoint: str,
    available_now: bool = False, every: str = "30 seconds"
) -> StreamingQuery:
    """Keeps the numeric customer report of ``spec`` current in ``out``.

    Running sums are kept per customer id; each batch's snapshot is filtered
    to positive totals and joined to the customer table, which ``customers``
    reads afresh for every batch, so a customer whose
    total turns non-positive leaves the table and one that turns positive enters.
    """
    sums = customer_period_sales(lines, spec)
    return _start(
        sums,
        lambda batch: report.report_from_sales(batch, customers(), spec),
        out,
        checkpoint,
        available_now,
        "customer_sales",
        every,
    )


def start_report_refresh(
    lines: DataFrame, customers: Callable[[], DataFrame], spec: PeriodSpec, out: str, checkpoint: str,
    available_now: bool = False, every: str = "30 seconds"
) -> StreamingQuery:
    """Replaces the saved highlighted report in ``out`` after every batch of new lines."""
    sums = customer_period_sales(lines, spec)
    return _start(
        sums,
        lambda batch: report.sales_highlighted(report.report_from_sales(batch, customers(), spec), spec),
        out,
        checkpoint,
        available_now,
        "report_refresh",
        every,
    )
