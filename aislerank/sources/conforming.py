"""Conform column names and types to a declared schema, failing fast on incompatible input."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from aislerank.functions.text import strip
from aislerank.functions.times import TIME_TEXT_FORMAT, parse_timestamp
from aislerank.sources.schemas import TableSpec

# Target type for user IDs stored as strings: ``bigint`` or ``string``. If unset, it is inferred by scanning the column.
USER_ID_TYPE_KEY = "spark.aislerank.userIdType"

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float", "double", "decimal"}

# Map each target type to the source types that can be cast to it.
_CASTABLE_TYPES = {
    "int": _NUMERIC_TYPES | {"string"},
    "bigint": _NUMERIC_TYPES | {"string"},
    "double": _NUMERIC_TYPES | {"string"},
    "timestamp": {"string", "date", "timestamp_ntz"},
    "string": _INTEGER_TYPES | {"date", "timestamp", "timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a column is missing, duplicated or of an incompatible type."""


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``SchemaError`` if any of the given columns are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"Missing columns {missing}; the table has {df.columns}")


def require_unique_columns(names: Sequence[str]) -> None:
    """Raise ``SchemaError`` if any column name is duplicated."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"Several headers collide as {duplicates}")


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    require_unique_columns(names)
    return df if names == df.columns else df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``SchemaError`` if this produces duplicates."""
    return _rename_columns(df, [name.strip().lower() for name in df.columns])


def rename_and_select_columns(
    df: DataFrame, renames: Mapping[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Rename the columns that are present, then select only those in ``keep``, if given."""
    renamed = _rename_columns(df, [renames.get(name, name) for name in df.columns])
    if keep is None:
        return renamed
    require_columns(renamed, keep)
    return renamed.select(*keep)


def _cast_column(
    name: str, source_type: str, target_type: str, required: bool = False
) -> Column:
    """Cast a column to the target type. An invalid value, such as an ID of 1.5, fails the job."""
    value = col(name)
    if source_type == target_type:
        result = value
    elif source_type.partition("(")[0] not in _CASTABLE_TYPES.get(target_type, ()):
        raise SchemaError(
            f"Column {name} is stored as {source_type}, which cannot be read as {target_type}"
        )
    elif target_type in _INTEGER_TYPES:
        decimal_value = value.try_cast("decimal(38, 18)")
        result = when(
            decimal_value == decimal_value.try_cast(target_type),
            decimal_value.try_cast(target_type),
        )
        if source_type == "string":
            result = coalesce(
                regexp_replace(value, r"\.0*$", "").try_cast(target_type), result
            )
    elif target_type == "timestamp":
        result = parse_timestamp(value.cast("string"))
    elif source_type == "timestamp":
        result = date_format(value, TIME_TEXT_FORMAT)
    else:
        result = value.try_cast(target_type)
    display_value = coalesce(value.cast("string"), lit("a missing value"))
    cast_error = raise_error(
        concat(lit(f"Column {name} needs a {target_type} but holds "), display_value)
    )
    return coalesce(
        result, cast_error if required else when(value.isNotNull(), cast_error)
    )


def cast_keys(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast join keys to integers or trimmed strings. ``12.0`` becomes 12; a fractional or null key fails the job."""
    dtypes = dict(df.dtypes)
    keys = {
        name: _cast_column(name, dtypes[name], target, required=True)
        for name, target in types.items()
    }
    return df.withColumns(
        {
            name: strip(key) if types[name] == "string" else key
            for name, key in keys.items()
        }
    )


def _infer_key_type(df: DataFrame, name: str) -> str:
    """Return the configured type for a string key, or infer it: ``bigint`` only if all IDs are canonical integers."""
    if configured_type := df.sparkSession.conf.get(USER_ID_TYPE_KEY, None):
        return configured_type
    digits = regexp_replace(name, r"\.0*$", "")
    non_integer_rows = df.filter(
        ~digits.try_cast("bigint").cast("string").eqNullSafe(digits)
    )
    return "bigint" if non_integer_rows.isEmpty() else "string"


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns in ``spec`` and cast them to their declared types.

    Columns that already have the correct type are left unchanged to preserve predicate pushdown.
    """
    renamed = rename_and_select_columns(normalize_headers(df), spec.aliases)
    require_columns(
        renamed, [name for name in spec.columns if name not in spec.optional]
    )
    dtypes = dict(renamed.dtypes)
    inferred_key_types = {
        name: _infer_key_type(renamed, name)
        for name in spec.opaque
        if dtypes[name] == "string"
    }
    return renamed.select(
        *(
            (
                name
                if dtypes[name] == target
                else _cast_column(name, dtypes[name], target, name in spec.keys).alias(
                    name
                )
            )
            for name, target in {**spec.columns, **inferred_key_types}.items()
            if name in dtypes
        )
    )
