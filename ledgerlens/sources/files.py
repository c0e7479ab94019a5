"""File scans of the accounting extracts into the report's typed columns.

Each scan fails when a column it needs is missing from the files, or stored in
a type whose values the declared one can't hold (amounts with four decimals
would lose two).  It then reads with an explicit schema, so a file of another
type among the others fails too, and gives every used column its declared type
under the canonical name the operators use.  Only the named columns are read,
so Parquet column pruning applies.  The rename and the casts are one
projection given as SQL expressions, so building it costs one call into the
JVM rather than several per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Stored invoice-line columns: canonical name -> (stored name, type).
INVOICE_LINE_COLUMNS: dict[str, tuple[str, T.DataType]] = {
    "customer_id": ("customer_ref_list_id", T.StringType()),
    "txn_date": ("txn_date", T.DateType()),
    "ship_date": ("ship_date", T.DateType()),
    "amount": ("invoice_line_amount", T.DecimalType(18, 2)),
}

# Further stored invoice-line columns a caller may carry along.
INVOICE_LINE_EXTRAS: dict[str, T.DataType] = {
    "txn_line_id": T.LongType(),
    "txn_id": T.LongType(),
    "time_modified": T.TimestampNTZType(),
    "time_created": T.TimestampNTZType(),
    "is_pending": T.BooleanType(),
    "customer_ref_full_name": T.StringType(),
    "item_ref_full_name": T.StringType(),
}

# Stored customer columns: canonical name -> (stored name, type).
CUSTOMER_COLUMNS: dict[str, tuple[str, T.DataType]] = {
    "customer_id": ("list_id", T.StringType()),
    "name": ("name", T.StringType()),
    "first_name": ("first_name", T.StringType()),
    "last_name": ("last_name", T.StringType()),
    "email": ("email", T.StringType()),
    "phone": ("phone", T.StringType()),
    "addr1": ("bill_address_addr1", T.StringType()),
    "addr2": ("bill_address_addr2", T.StringType()),
    "city": ("bill_address_city", T.StringType()),
    "state": ("bill_address_state", T.StringType()),
    "postal_code": ("bill_address_postal_code", T.StringType()),
}

# Further stored customer columns a caller may carry along.
CUSTOMER_EXTRAS: dict[str, T.DataType] = {
    "is_active": T.BooleanType(),
    "time_created": T.TimestampNTZType(),
    "time_modified": T.TimestampNTZType(),
}

PERIOD_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("full_years", T.ArrayType(T.IntegerType())),
        T.StructField("ytd_only_years", T.ArrayType(T.IntegerType())),
        T.StructField("as_of", T.DateType()),
        T.StructField("threshold", T.DecimalType(18, 2)),
    ]
)

INVOICE_LINES_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in INVOICE_LINE_COLUMNS.values()]
)
CUSTOMERS_SCHEMA = T.StructType([T.StructField(c, t) for c, t in CUSTOMER_COLUMNS.values()])


def sql_name(name: str) -> str:
    """A column name quoted for a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _cast_as(stored: str, t: T.DataType, name: str) -> str:
    return f"CAST({sql_name(stored)} AS {t.simpleString()}) AS {sql_name(name)}"


def check_columns(present: Iterable[str], needed: Iterable[str], path: str) -> None:
    """Raise ``ValueError`` naming every needed column that is not present.

    With an explicit schema alone, Spark would silently return NULLs for a
    missing column.
    """
    have = set(present)
    missing = [c for c in needed if c not in have]
    if missing:
        raise ValueError(f"{path}: missing column(s) {', '.join(missing)}")


def require_columns(spark: SparkSession, path: str, needed: Iterable[str], fmt: str = "parquet") -> None:
    """Raise ``ValueError`` naming every needed column the stored files lack; reads file metadata only."""
    check_columns(spark.read.format(fmt).load(path).columns, needed, path)


def raw_invoice_lines_schema(extras: Iterable[str] = ()) -> T.StructType:
    """Explicit schema of the stored invoice-line columns to read."""
    fields = [T.StructField(c, t) for c, t in INVOICE_LINE_COLUMNS.values()]
    fields += [T.StructField(c, INVOICE_LINE_EXTRAS[c]) for c in extras]
    return T.StructType(fields)


def map_invoice_lines(raw: DataFrame, extras: Iterable[str] = ()) -> DataFrame:
    """Rename and type stored invoice-line columns into the canonical four (plus extras)."""
    exprs = [_cast_as(stored, t, name) for name, (stored, t) in INVOICE_LINE_COLUMNS.items()]
    exprs += [_cast_as(c, INVOICE_LINE_EXTRAS[c], c) for c in extras]
    return raw.selectExpr(*exprs)


def map_customers(raw: DataFrame, extras: Iterable[str] = ()) -> DataFrame:
    """Rename and type stored customer columns into the canonical eleven (plus extras)."""
    exprs = [_cast_as(stored, t, name) for name, (stored, t) in CUSTOMER_COLUMNS.items()]
    exprs += [_cast_as(c, CUSTOMER_EXTRAS[c], c) for c in extras]
    return raw.selectExpr(*exprs)


def holds_all(declared: T.DataType, stored: T.DataType) -> bool:
    """Whether every value of the stored type is also one of the declared type."""
    whole = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    if isinstance(declared, T.DecimalType):
        if type(stored) in whole:
            return whole[type(stored)] <= declared.precision - declared.scale
        return (
            isinstance(stored, T.DecimalType)
            and stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if type(declared) in whole:
        return whole.get(type(stored), 99) <= whole[type(declared)]
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType, T.DateType))
    return declared == stored


def _load_checked(spark: SparkSession, path: str, needed: T.StructType) -> DataFrame:
    """The table's needed columns, read with an explicit schema of their stored types."""
    stored = spark.read.parquet(path).schema
    check_columns(stored.fieldNames(), needed.fieldNames(), path)
    wrong = [
        f"{f.name} is {stored[f.name].dataType.simpleString()}, not {f.dataType.simpleString()}"
        for f in needed
        if not holds_all(f.dataType, stored[f.name].dataType)
    ]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return spark.read.schema(T.StructType([stored[name] for name in needed.fieldNames()])).parquet(path)


def scan_invoice_lines(spark: SparkSession, path: str, extras: Iterable[str] = ()) -> DataFrame:
    """Invoice lines as ``customer_id, txn_date, ship_date, amount`` (+ requested extras).

    Every stored row is returned: repeated and re-extracted lines are kept,
    text is not trimmed, NULLs stay NULL.
    """
    extras = list(extras)
    return map_invoice_lines(_load_checked(spark, path, raw_invoice_lines_schema(extras)), extras)


def scan_customers(spark: SparkSession, path: str, extras: Iterable[str] = ()) -> DataFrame:
    """Customers as the eleven canonical columns (+ requested extras); repeated ids kept, text unchanged."""
    extras = list(extras)
    needed = T.StructType(CUSTOMERS_SCHEMA.fields + [T.StructField(c, CUSTOMER_EXTRAS[c]) for c in extras])
    return map_customers(_load_checked(spark, path, needed), extras)


def read_period_specs(spark: SparkSession, path: str) -> DataFrame:
    """Stored report parameter sets: ``spec_id, full_years, ytd_only_years, as_of, threshold``."""
    require_columns(spark, path, PERIOD_SPEC_SCHEMA.fieldNames())
    return spark.read.schema(PERIOD_SPEC_SCHEMA).parquet(path)


def table_path(folder: str, table: str) -> str:
    """Path of one stored table inside a folder of extracts."""
    return f"{folder.rstrip('/')}/{table}.parquet"
