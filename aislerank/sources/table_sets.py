"""Parquet tables that an incremental or streaming job updates one batch at a time.

A batch writes only its own rows, as a new part of each table, and then records the parts of all tables in a single
commit log entry. Commits are therefore atomic across tables, and write cost scales with batch size.
Where a table format with ``MERGE`` is available, this class is the only place that needs to change to adopt it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from aislerank.sources.files import Journal, generate_unique_name
from aislerank.sources.scratch import checkpoint

# Number of same-generation parts that are compacted into one part of the next generation, to limit the part count.
PARTS_PER_GENERATION = 8
# Maximum number of lookup keys to broadcast. Broadcasting filters the stored rows without a shuffle.
BROADCAST_KEYS = 1_000_000


def _null_safe_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(f"own.{key}").eqNullSafe(col(f"other.{key}")) for key in keys]


def _null_safe_filter_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join with null-safe equality on the join keys."""
    return rows.alias("own").join(
        other_df.alias("other"), _null_safe_join_conditions(keys), how
    )


class TableSet:
    """The stored tables of one job, plus metadata in ``notes``, such as the last committed batch ID.

    Modify tables inside ``batch()``. Each write method returns the rows it wrote.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._journal = Journal(spark, self.folder)
        self._load()

    def _load(self) -> None:
        entry = self._journal.last() or {"tables": {}, "notes": {}}
        self._tables, self.notes = entry["tables"], entry["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Commit the changes made in the block atomically, or roll them back on error."""
        try:
            yield
            self._journal.append({"tables": self._tables, "notes": self.notes})
        except BaseException:
            self._load()
            raise

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame with the schema of ``like`` if it does not exist."""
        if name in self:
            return self._live_rows(name, self._tables[name]["parts"])
        if like is None:
            raise FileNotFoundError(f"{self.folder} holds no table {name} yet")
        return like.limit(0)

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys``, a materialised DataFrame of some or all key columns.

        Each part is filtered at scan time, so only the requested rows are shuffled. If the first key column
        increases over time, older files are skipped as well.
        """
        first_key = col(keys.columns[0])
        key_count, min_key, max_key = keys.agg(
            count("*"), F.min(first_key), F.max(first_key)
        ).first()
        lookup_keys = broadcast(keys) if key_count <= BROADCAST_KEYS else keys

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            in_range = rows.filter(
                first_key.between(min_key, max_key) | first_key.isNull()
            )
            return _null_safe_filter_join(
                in_range, lookup_keys, keys.columns, "left_semi"
            )

        return self._live_rows(name, self._tables[name]["parts"], filter_by_keys)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self.upsert(name, rows, keys=())

    def append_new(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose keys are not already in the table."""
        if name in self:
            rows = checkpoint(rows)
            rows = _null_safe_filter_join(
                rows, self.read_keys(name, rows.select(*keys)), keys, "left_anti"
            )
        return self.append(name, rows)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with the given rows."""
        self._tables.pop(name, None)
        return self.append(name, rows)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        stale: DataFrame | None = None,
    ) -> DataFrame:
        """Insert rows, replacing any existing rows with the same keys.

        If ``stale`` is given, it lists the keys whose existing rows are deleted, whether or not they are replaced.
        """
        table = self._tables.setdefault(name, {"parts": []})
        table.update(schema=rows.schema.jsonValue(), keys=list(keys))
        written_df = self._add_part(name, rows, stale, generation=0)
        self._compact(name)
        return written_df

    def merge(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert rows with unique keys, using ``combine`` to reduce new and existing rows to one per key."""
        if name in self:
            rows = checkpoint(rows)
            rows = combine(self.read_keys(name, rows.select(*keys)).unionByName(rows))
        return self.upsert(name, rows, keys)

    def _scan(self, name: str, parts: list[dict], kind: str = "rows") -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(*(f"{self.folder}/{part[kind]}" for part in parts))

    def _live_rows(
        self, name: str, parts: list[dict], key_filter: Callable = lambda rows: rows
    ) -> DataFrame:
        """Return the rows in ``parts`` that pass ``key_filter`` and are not superseded by a later part in the list."""
        keys = self._tables[name]["keys"]
        if not keys or len(parts) == 1:
            return key_filter(self._scan(name, parts))

        def scan_indexed(kind: str, start: int) -> DataFrame:
            scans = (
                self._scan(name, [parts[i]], kind).withColumn("_part", lit(i))
                for i in range(start, len(parts))
            )
            return key_filter(reduce(lambda left, right: left.union(right), scans))

        rows = scan_indexed("rows", 0).alias("own")
        replaced = scan_indexed("replaces", 1).alias("other")
        is_later = col("other._part") > col("own._part")
        return rows.join(
            replaced, [*_null_safe_join_conditions(keys), is_later], "left_anti"
        ).drop("_part")

    def _write(self, subfolder: str, rows: DataFrame) -> str:
        path = f"{subfolder}/{generate_unique_name()}"
        rows.write.parquet(f"{self.folder}/{path}")
        return path

    def _add_part(
        self, name: str, rows: DataFrame, stale: DataFrame | None, generation: int
    ) -> DataFrame:
        keys = self._tables[name]["keys"]
        parts = self._tables[name]["parts"]
        rows_path = replaced_keys_path = self._write(name, rows)
        if parts and keys and stale is not None:
            replaced_keys_path = self._write(
                f"{name}_replaced", stale.select(*keys).distinct()
            )
        parts.append(
            {
                "rows": rows_path,
                "replaces": replaced_keys_path,
                "generation": generation,
            }
        )
        return self._scan(name, parts[-1:])

    def _compact(self, name: str) -> None:
        parts = self._tables[name]["parts"]
        while len(parts) >= PARTS_PER_GENERATION:
            latest_parts = parts[-PARTS_PER_GENERATION:]
            generation = parts[-1]["generation"]
            if latest_parts[0]["generation"] != generation:
                break
            del parts[-PARTS_PER_GENERATION:]
            self._add_part(
                name,
                self._live_rows(name, latest_parts),
                self._scan(name, latest_parts, "replaces"),
                generation + 1,
            )
