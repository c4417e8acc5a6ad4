"""Publish all outputs of a job atomically.

Each run writes to ``OUTPUT/<run id>/`` and finishes by recording that directory in the commit log of ``OUTPUT``.
Readers therefore always see the complete outputs of a single run and are unaffected by interrupted runs.
Earlier releases remain on disk until explicitly deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from aislerank.session import run_concurrently
from aislerank.sources.files import Journal, read_json, generate_unique_name, write_json
from aislerank.sources.scratch import new_scratch_path
from aislerank.sources.tables import read_table, write_csv_table, write_parquet_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The outputs of a single job run."""

    spark: SparkSession
    output_dir: str
    run_id: str

    @property
    def folder(self) -> str:
        """The release directory, which downstream jobs use as their input directory."""
        return f"{self.output_dir}/{self.run_id}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return the written data."""
        return write_parquet_table(df, f"{self.folder}/{name}.parquet")

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write Parquet tables concurrently and return the written data by table name."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_csv(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> None:
        """Write a table as CSV with a header row."""
        write_csv_table(df, f"{self.folder}/{name}.csv", order_by)

    def write_record(self, name: str, record: dict) -> None:
        """Write a run's parameters and summary metrics to a JSON file."""
        write_json(self.spark, f"{self.folder}/{name}.json", record)
        log.info("%s: %s", name, record)

    def read(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return read_table(self.spark, self.folder, name)

    def read_record(self, name: str) -> dict:
        """Read a JSON record from this release."""
        return read_json(self.spark, f"{self.folder}/{name}.json")


@contextmanager
def publishing(spark: SparkSession, output_dir: str | None) -> Iterator[Release]:
    """Yield a new release and commit it as current if the block exits without an error.

    Without ``output_dir``, the release is written to the shared scratch directory.
    """
    release = Release(
        spark, str(output_dir or new_scratch_path(spark)), generate_unique_name()
    )
    yield release
    Journal(spark, release.output_dir).append({"run_id": release.run_id})
    log.info("Published %s", release.folder)


def resolve_published_dir(spark: SparkSession, base_dir: str) -> str:
    """Return the current release directory under ``base_dir``, or ``base_dir`` itself if there is no release."""
    release = get_current_release(spark, base_dir)
    return release.folder if release else str(base_dir)


def get_current_release(spark: SparkSession, output_dir: str) -> Release | None:
    """Return the latest committed release in ``output_dir``, or None if there is none."""
    entry = Journal(spark, output_dir).last()
    return Release(spark, str(output_dir), entry["run_id"]) if entry else None
