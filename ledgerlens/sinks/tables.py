"""Writing report tables so that a rerun replaces, and a failed run never shows.

A write goes to a hidden folder beside the table's own.  Spark's committer
drops ``_SUCCESS`` into it once every task has committed; only then is the old
table moved aside and the new one put in its place, so the folder always holds
exactly one copy that any Parquet or text reader can open.  A write stopped
part way leaves the old table as it was.  A stop between the two moves is mended
by the next write or read here, which puts the complete new table in place.

Tables of earlier runs are moved to hidden folders named ``.<table>.old-...``
and never deleted; what the same process has written itself is removed when it
is replaced.  As with any overwrite, a DataFrame opened before a write must be
opened again after it.  All moves go through the path's own Hadoop file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
# Names of the marker files in the tables that this process has written.
_written: set[str] = set()

# Delimited-text settings shared by the writer and the reader of saved sheets.
# Values keep their own white space (the writer trims by default), an empty
# string is written as "" and a NULL as nothing, so the two stay distinct in
# the file; quotes inside values are doubled and values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
# The reader tells a quoted empty field from an unquoted one, but Spark then
# compares both with ``nullValue``; a quoted empty field is therefore read as
# a NUL character, which no text column holds, and mapped back to "".
EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _beside(path, kind: str, unique: str):
    """A hidden sibling of the table folder ``path``."""
    return path.getParent().suffix(f"/.{path.getName()}.{kind}-{unique}")


def _finish_replacing(fs, path) -> None:
    """Puts the newest complete new table in place if a stop left the folder without one."""
    parent = path.getParent()
    if fs.exists(path) or not fs.exists(parent):
        return
    prefix = f".{path.getName()}.new-"
    ready = [s.getPath() for s in fs.listStatus(parent) if s.getPath().getName().startswith(prefix)]
    ready = [p for p in ready if fs.exists(p.suffix(f"/{SUCCESS_MARKER}"))]
    if ready:
        fs.rename(max(ready, key=lambda p: p.getName()), path)


def publish(df: DataFrame, folder: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Replaces the table in ``folder`` with ``df``; returns the folder."""
    fs, path = _fs(df.sparkSession, folder.rstrip("/"))
    unique = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    new, old = _beside(path, "new", unique), _beside(path, "old", unique)
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(new.toString())
    fs.create(new.suffix(f"/_written-{unique}")).close()
    own = fs.exists(path) and any(fs.exists(path.suffix(f"/{name}")) for name in _written)
    if fs.exists(path) and not fs.rename(path, old):
        raise OSError(f"can't replace {folder}")
    if not fs.rename(new, path):
        raise OSError(f"can't put the new table in {folder}")
    if own:
        fs.delete(old, True)
    _written.add(f"_written-{unique}")
    return folder


def is_published(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a complete table."""
    fs, path = _fs(spark, folder.rstrip("/"))
    _finish_replacing(fs, path)
    return fs.exists(path.suffix(f"/{SUCCESS_MARKER}"))


def read_published(
    spark: SparkSession, folder: str, fmt: str = "parquet", options: dict[str, str] | None = None, schema=None
) -> DataFrame:
    """The table in ``folder``."""
    if not is_published(spark, folder):
        raise FileNotFoundError(f"no complete table in {folder}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def publish_csv(df: DataFrame, folder: str) -> str:
    """Writes ``df`` as comma-separated text with a header line per file, replacing the table."""
    return publish(df, folder, "csv", CSV_OPTIONS)


def restore_empty_strings(raw: DataFrame) -> DataFrame:
    """Maps the quoted-empty marker of ``CSV_READ_OPTIONS`` back to the empty string."""
    return raw.select(
        *[F.when(F.col(f"`{c}`") == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text written with ``CSV_OPTIONS``: columns named from the header, all text."""
    return restore_empty_strings(spark.read.options(**CSV_READ_OPTIONS).csv(path))


def read_published_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The saved sheet in ``folder``, every column named from its header and read as text."""
    return restore_empty_strings(read_published(spark, folder, "csv", CSV_READ_OPTIONS))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A table folder named ``name`` under the cluster's shared folder.

    The shared folder is the session's ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), which every executor can reach.  Each
    application has its own tables in it, so separate runs never swap results.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{root.rstrip('/')}/ledgerlens/{spark.sparkContext.applicationId}/{name}"
