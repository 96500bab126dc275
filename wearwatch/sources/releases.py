"""Atomic commits of job output on plain Parquet.

Every run writes to a new numbered subdirectory of its output directory, then creates an empty commit marker with the
same name in `_committed`. Readers see only committed subdirectories, so a rerun replaces the previous output
atomically, an interrupted run changes nothing, and no job ever has to delete or rename a file.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.errors import MissingInputError
from wearwatch.runtime import run_concurrently, create_local_df, new_scratch_path
from wearwatch.sources import files

COMMIT_MARKER_DIR = "_committed"

# Release numbers per marker subdirectory. Paging means a long-running stream never has to list every marker.
MARKERS_PER_PAGE = 1000


def table_path(folder: str, table: str) -> str:
    """Return the path of a table within a data directory."""
    return files.join(folder, f"{table}.parquet")


@dataclass(frozen=True)
class Release:
    """The tables written by one run: a full snapshot or, if `since` is set, the changes from `since` to `number`."""

    spark: SparkSession
    path: str
    number: int
    since: int | None

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.parquet(table_path(self.path, table))
        return self.spark.read.schema(df.schema).parquet(table_path(self.path, table))

    def write_rows(
        self, table: str, rows: Iterable[Sequence], schema: str
    ) -> DataFrame:
        """Write a few summary rows to a single file and return a DataFrame that reads it."""
        return self.write(table, create_local_df(self.spark, rows, schema).coalesce(1))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames that read them, keyed by table name."""
        written_dfs = run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )
        return dict(zip(tables, written_dfs))

    def read(self, table: str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.parquet(table_path(self.path, table))


def iter_active_releases(
    spark: SparkSession, folder: str, before: int | None = None
) -> Iterator[Release]:
    """Yield the releases that make up the directory's state, from the newest back to the last full snapshot.

    If `before` is set, only releases with lower numbers are considered. When several releases share a number, the one
    that covers the most history takes precedence.
    """
    upper_bound = math.inf if before is None else before
    for page in reversed(
        files.list_names(spark, files.join(folder, COMMIT_MARKER_DIR))
    ):
        for release in (
            _list_committed_releases(spark, folder, page)
            if int(page) < upper_bound
            else ()
        ):
            if release.number < upper_bound:
                yield release
                if release.since is None:
                    return
                upper_bound = release.since


def _list_committed_releases(
    spark: SparkSession, folder: str, page: str
) -> list[Release]:
    releases = []
    for marker_name in files.list_names(
        spark, files.join(folder, COMMIT_MARKER_DIR, page)
    ):
        number, release_type, _ = marker_name.split("-")
        since = (
            None if release_type == "full" else int(release_type.removeprefix("since"))
        )
        releases.append(
            Release(spark, files.join(folder, marker_name), int(number), since)
        )
    return sorted(
        releases,
        key=lambda release: (
            -release.number,
            -1 if release.since is None else release.since,
        ),
    )


def get_next_release_number(spark: SparkSession, folder: str) -> int:
    """Return the number after that of the latest committed release, or 0 if there is none."""
    return next(
        (release.number + 1 for release in iter_active_releases(spark, folder)), 0
    )


def get_current_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest committed release."""
    if latest_release := next(iter_active_releases(spark, folder), None):
        return latest_release
    raise MissingInputError(f"No finished output in {folder}.")


def resolve_data_folder(spark: SparkSession, source: str) -> str:
    """Return the latest release's path if `source` is a job's output directory, otherwise `source` itself."""
    return next(
        (release.path for release in iter_active_releases(spark, source)), str(source)
    )


@contextmanager
def publish(
    spark: SparkSession,
    folder: str | None,
    number: int | None = None,
    since: int | None = None,
) -> Iterator[Release]:
    """Yield a new release and commit it if the block exits without an error.

    If no `folder` is given, the release is written to a new directory under `spark.checkpoint.dir`.
    """
    folder = folder or new_scratch_path(spark, "output")
    if number is None:
        number = get_next_release_number(spark, folder)
    release_name = f"{number:010d}-{'full' if since is None else f'since{since}'}-{uuid.uuid4().hex[:12]}"
    yield Release(spark, files.join(folder, release_name), number, since)
    files.touch(
        spark,
        files.join(
            folder,
            COMMIT_MARKER_DIR,
            f"{number - number % MARKERS_PER_PAGE:010d}",
            release_name,
        ),
    )
