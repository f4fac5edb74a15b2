"""Persist a run's intermediate tables so that it can resume after a restart."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.tables import WriteResult, read_written_table, replace_table

log = logging.getLogger(__name__)

Reporter = Callable[[str, int], None]


def log_stage(name: str, row_count: int) -> None:
    """Log a stage's row count. This is the default reporter."""
    log.info("stage %s holds %d rows", name, row_count)


def overwrite_tables(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, WriteResult]:
    """Write independent tables concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(replace_table),
                df,
                f"{folder}/{name}",
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


class StageStore:
    """Stores named stage outputs in one directory and reports their row counts.

    `run_fingerprint` identifies the run's arguments and inputs. A stage is reused only if a run
    with the same fingerprint finished writing it. Without a fingerprint, nothing is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_fingerprint: str | None = None,
        report: Reporter = log_stage,
    ):
        self.spark = spark
        self.folder = folder
        self.row_counts: dict[str, int] = {}
        self._report = report
        self._marker = (
            run_fingerprint
            and f"_FINISHED-{hashlib.sha256(run_fingerprint.encode()).hexdigest()}-"
        )

    def keep(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write one stage and read it back. `build_fn` is not called if the stage is reused."""
        result = self._finished(name) or replace_table(
            build_fn(), f"{self.folder}/{name}"
        )
        return self._close(name, result)

    def keep_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent stages concurrently and read them back."""
        results = {
            name: existing for name in tables if (existing := self._finished(name))
        }
        missing = {name: df for name, df in tables.items() if name not in results}
        results |= overwrite_tables(self.folder, missing)
        return {name: self._close(name, results[name]) for name in tables}

    def record(self, name: str, row_count: int) -> None:
        """Record and report a stage's row count."""
        self.row_counts[name] = row_count
        self._report(name, row_count)

    def _close(self, name: str, result: WriteResult) -> DataFrame:
        if self._marker:
            files.touch(
                self.spark, f"{self.folder}/{name}/{self._marker}{result.count}"
            )
        self.record(name, result.count)
        return result.rows

    def _finished(self, name: str) -> WriteResult | None:
        path = f"{self.folder}/{name}"
        counts = self._marker and files.list_name_suffixes(
            self.spark, path, self._marker
        )
        return (
            WriteResult(read_written_table(self.spark, path), int(counts[0]), {})
            if counts
            else None
        )
