"""Read and write tables as Parquet or CSV with a header row."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, replace, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from aislerank.functions.times import TIME_TEXT_FORMAT
from aislerank.sources.conforming import (
    quoted_col,
    enforce_schema,
    require_unique_columns,
)
from aislerank.sources.files import exists
from aislerank.sources.schemas import TableSpec

# Strings that represent null in database exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "None", "NULL", "null", "NaN", "nan")

# ``true`` or ``false``: whether CSV fields may contain line breaks. If unset, this is detected by scanning the file.
CSV_MULTILINE_KEY = "spark.aislerank.csv.multiline"

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet_table(
    spark: SparkSession, path: str, spec: TableSpec | None = None
) -> DataFrame:
    """Read Parquet and validate it against ``spec``, if given. Timestamps without a time zone are read as UTC."""
    df = spark.read.parquet(path)
    tz_aware_fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in df.schema
    ]
    if tz_aware_fields != df.schema.fields:
        df = spark.read.schema(StructType(tz_aware_fields)).parquet(path)
    return enforce_schema(df, spec) if spec else df


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline records. Quotes are paired within a record, so a line with an odd count ends mid-field."""
    if configured := spark.conf.get(CSV_MULTILINE_KEY, None):
        return configured.lower() == "true"
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def read_csv_table(
    spark: SparkSession,
    path: str,
    spec: TableSpec | None = None,
    multiline: bool | None = None,
    missing_words: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read CSV with a header row, converting ``missing_words`` to null and leaving all other text unchanged.

    With a ``spec``, headers are normalised and a value that cannot be cast to its type fails the job. Without
    one, numeric columns are inferred in a pass over the data. A file is split across tasks unless ``multiline``
    is enabled, which by default happens only if a field contains a line break.
    """
    if multiline is None:
        multiline = _has_quoted_line_breaks(spark, path)
    options = {**_CSV_OPTIONS, "multiLine": multiline, "mode": "FAILFAST"}
    # Read the header as a data row, because Spark would silently rename duplicate columns.
    header = spark.read.options(**options).csv(path, header=False).first() or ()
    names = [name or f"_c{i}" for i, name in enumerate(header)]
    require_unique_columns([name.strip().lower() for name in names])
    schema = StructType([StructField(name, StringType()) for name in names])
    raw_df = spark.read.options(**options).csv(
        path, schema, enforceSchema=not all(header)
    )
    df = raw_df.select(
        *(
            when(~quoted_col(name).isin(*missing_words), quoted_col(name)).alias(name)
            for name in names
        )
    )
    return enforce_schema(df, spec) if spec else _infer_numeric_types(df)


def _infer_numeric_types(df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest of bigint, double and string that can represent all its values."""
    dtypes = ("bigint", "double", "string")

    def infer_type_index(column: Column) -> Column:
        castable_indices = (
            when(column.try_cast(dtype).isNotNull(), i)
            for i, dtype in enumerate(dtypes)
        )
        return coalesce(F.max(coalesce(*castable_indices)), lit(dtypes.index("string")))

    type_indices = df.agg(
        *(infer_type_index(quoted_col(name)) for name in df.columns)
    ).first()
    return df.select(
        *(
            quoted_col(name).cast(dtypes[i]).alias(name)
            for name, i in zip(df.columns, type_indices)
        )
    )


def find_table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of ``NAME.parquet`` in a folder, falling back to ``NAME.csv``, or None if neither exists."""
    paths = (f"{folder}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in paths if exists(spark, path)), None)


def read_table(spark: SparkSession, folder: str, table: TableSpec | str) -> DataFrame:
    """Read a table from a folder, enforcing its schema only if given a spec rather than a name."""
    name, spec = (table, None) if isinstance(table, str) else (table.name, table)
    path = find_table_path(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")
    return (read_csv_table if path.endswith(".csv") else read_parquet_table)(
        spark, path, spec
    )


def write_parquet_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path and read it back. To replace a table, publish a release."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_table(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write CSV with a header row to a new path, preserving quotes, line breaks, whitespace and microseconds.

    With ``order_by``, the rows are globally sorted when the part files are read in filename order.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    sorted_df.write.options(**_CSV_OPTIONS, timestampFormat=TIME_TEXT_FORMAT).csv(path)


def records_to_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per epoch, in a single partition to preserve order."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
