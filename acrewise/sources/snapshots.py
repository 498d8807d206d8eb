"""A versioned Parquet table with atomic updates."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.filesystem import SUCCESS_MARKER_OPTIONS, is_complete, list_names
from acrewise.operators.lookup import LookupTable
from acrewise.schemas import FARM_RECORDS

REPLACES_COLUMN = "_replaces"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(-delta)?")


@dataclass(frozen=True)
class SnapshotTable:
    """A directory of numbered versions: a full snapshot, then deltas that replace rows by `key`.

    Versions are immutable and visible only once committed, so an interrupted job leaves the table
    unchanged. Assumes one writer at a time.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = FARM_RECORDS.key

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if no version has been committed."""
        history_df = self.history()
        if history_df is None:
            return None
        latest_replacements = (
            history_df.where(REPLACES_COLUMN)
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_since"))
        )
        joined_df = LookupTable.store(latest_replacements, self.key).attach(
            history_df, match_nulls=True
        )
        current_df = joined_df.where("_since IS NULL OR _version >= _since")
        return current_df.drop(REPLACES_COLUMN, "_version", "_since")

    def history(self) -> DataFrame | None:
        """Return a plain scan of the latest snapshot and its deltas, including superseded rows."""
        paths = self._in_use()
        if not paths:
            return None
        latest_schema = (
            self.spark.read.parquet(paths[0]).drop(REPLACES_COLUMN, "_version").schema
        )
        schema = latest_schema.add(REPLACES_COLUMN, "boolean").add(
            "_version", "integer"
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame) -> None:
        """Write `df` as a new full snapshot. It may be derived from the current rows."""
        self._add(df.withColumn(REPLACES_COLUMN, F.lit(False)), "")

    def write_delta(self, df: DataFrame) -> None:
        """Append a delta. Rows flagged in `REPLACES_COLUMN` supersede earlier rows with their key."""
        self._add(df, "-delta")

    def compact(self) -> list[str]:
        """Merge the deltas into a full snapshot and return the obsolete directories.

        Active readers may still need them, so deletion is left to the table's owner.
        """
        if len(self._in_use()) > 1:
            self.write(self.read())
        active_paths = self._in_use()
        return [path for _, path in self._versions() if path not in active_paths]

    def _add(self, df: DataFrame, suffix: str) -> None:
        version = max((number for number, _ in self._versions()), default=0) + 1
        writer = df.withColumn("_version", F.lit(version)).write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.folder}/v{version:06d}{suffix}")

    def _in_use(self) -> list[str]:
        """Return committed version paths, from the newest back to the latest full snapshot."""
        paths = []
        for _, path in reversed(self._versions()):
            if is_complete(self.spark, path):
                paths.append(path)
                if not path.endswith("-delta"):
                    break
        return paths

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, list_names(self.spark, self.folder)
        )
        return sorted(
            (int(match[1]), f"{self.folder}/{match[0]}") for match in matches if match
        )
