"""Stream files from a landing folder, and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, StructField, StructType

from aislerank.sources.schemas import TableSpec
from aislerank.sources.scratch import WorkTable
from aislerank.sources.table_sets import TableSet

# Per-type sentinels that never occur in the data. Spark's reader returns them instead of null for missing columns.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "string": "'(no such column)'",
    "timestamp": "TIMESTAMP '1583-01-01 00:00:00.000001Z'",
}


def read_landing_stream(
    spark: SparkSession, folder: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first, using the declared schema.

    Each file may use the spec's column aliases. If a column the stream uses is missing from a file, or is a key or
    the row ID and contains a null, the stream fails before writing the batch. The error names the file and column.
    """
    source_names = {name: [name] for name in spec.columns}
    for alias, name in spec.aliases.items():
        source_names[name].append(alias)
    fields = [
        StructField(
            source_name,
            DataType.fromDDL(dtype),
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
        )
        for name, dtype in spec.columns.items()
        for source_name in source_names[name]
    ]

    def build_file_error(message: str) -> Column:
        return raise_error(concat("_metadata.file_path", lit(f" {message}")))

    def resolve_column(name: str, dtype: str) -> Column:
        value = build_file_error(f"lacks the column {name}")
        for source_name in reversed(source_names[name]):
            value = when(
                col(source_name).eqNullSafe(expr(_MISSING_COLUMN_SENTINELS[dtype])),
                value,
            ).otherwise(col(source_name))
        is_required = name in (*spec.keys, spec.row_id)
        return (
            coalesce(value, build_file_error(f"has a row without {name}"))
            if is_required
            else value
        ).alias(name)

    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return (
        reader.schema(StructType(fields))
        .parquet(str(folder))
        .select(*starmap(resolve_column, spec.columns.items()))
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key in a stream, using Spark's state store.

    Streaming deduplication shuffles every row, so exact duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def build_batch_writer(
    stream: DataFrame, folder: str, apply_batch: Callable[[TableSet, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that materialises each micro-batch once and passes it to ``apply_batch``.

    The batch ID is committed with the tables, so a committed batch that Spark replays after a restart is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialising the batch also commits Spark's state store, so it is required even for a replayed batch.
        staged_batch = WorkTable(batch_df, reader=stream.sparkSession)
        tables = TableSet(stream.sparkSession, folder)
        try:
            last_batch_id = tables.notes.get("batch", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The tables in {folder} are ahead of the stream's checkpoint"
                )
            if batch_id > last_batch_id:
                with tables.batch():
                    apply_batch(tables, staged_batch.rows)
                    tables.notes["batch"] = batch_id
        finally:
            staged_batch.drop()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return writer.foreachBatch(process_batch)
