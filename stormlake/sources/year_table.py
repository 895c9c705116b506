"""A table whose files are listed per UTC year, so that parts of it can be replaced at once.

Every version is a short list of (strike_year, file). Appending, replacing
years and merging small files write new files and then publish a new list.
Readers see all of a change or none, and unchanged files stay where they are.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from .store import VersionedTables, listed, with_strike_year, write_year_partitioned

#: Files are merged towards this size.
TARGET_BYTES = 128 << 20
#: Years whose files are merged at the same time.
YEARS_AT_ONCE = 16
_LISTED = StructType([StructField("strike_year", IntegerType()), StructField("file", StringType())])


class YearTable:
    """One named table of a set of versioned tables, with a column ``timestamp``. One writer at a time."""

    def __init__(self, tables: VersionedTables, name: str) -> None:
        self.tables, self.name, self.spark = tables, name, tables.spark

    def files(self) -> list[tuple[int, str]]:
        """Year and path of each file of the published version."""
        path = self.tables.current_path(self.name)
        return [] if path is None else sorted(map(tuple, self.spark.read.schema(_LISTED).json(path).collect()))

    def read(self, years: list[int] | None = None) -> DataFrame:
        """The published rows, of some years or all."""
        paths = [file for year, file in self.files() if years is None or year in years]
        if paths:
            return self.spark.read.parquet(*paths)
        return self.spark.read.parquet(self.files()[0][1]).limit(0)

    def _write(self, rows: DataFrame) -> list[tuple[int, str]]:
        path = self.tables.new_path(f"{self.name}-files")
        write_year_partitioned(rows.drop("strike_year"), path)
        written = self.spark.read.parquet(path).inputFiles()
        return [(int(re.search(r"/strike_year=(-?\d+)/", file)[1]), file) for file in written]

    def _publish(self, files: list[tuple[int, str]]) -> None:
        path = self.tables.new_path(f"{self.name}-lists")
        listed(self.spark, files, _LISTED).coalesce(1).write.json(path)
        self.tables.publish({self.name: path})

    def append(self, rows: DataFrame) -> None:
        """Add rows in files of their own."""
        self._publish(self.files() + self._write(rows))

    def replace_years(self, years: list[int], rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``years``; other years keep their files."""
        self._publish([(year, file) for year, file in self.files() if year not in years] + self._write(rows))

    def merge_small_files(self, target: int = TARGET_BYTES) -> None:
        """Merge each year's files of under half the target size, if it has more than one of them.

        Only these files are read and written again, so a second run finds
        nothing to do. A year gives few tasks, so years are merged side by side.
        """
        files = self.files()
        if not files:
            return
        sizes = self.spark.read.format("binaryFile").load([file for _, file in files]).select("path", "length").collect()
        plain = lambda file: re.sub("^file:/+", "file:/", file)
        size = {plain(row.path): row.length for row in sizes}

        def merged(year: int) -> list[tuple[int, str]]:
            """The year's files after its merge."""
            own = [file for at, file in files if at == year]
            small = {file for file in own if size[plain(file)] < target / 2}
            if len(small) < 2:
                return [(year, file) for file in own]
            path = self.tables.new_path(f"{self.name}-merged")
            count = max(1, sum(size[plain(file)] for file in small) // target)
            rows = self.spark.read.parquet(*small)
            order = ["timestamp", "event_id"]
            (rows.repartition(1) if count == 1 else rows.repartitionByRange(count, *order)).sortWithinPartitions(*order).write.parquet(path)
            return [(year, file) for file in own if file not in small] + [(year, file) for file in self.spark.read.parquet(path).inputFiles()]

        with ThreadPoolExecutor(YEARS_AT_ONCE) as pool:
            kept = [entry for entries in pool.map(merged, sorted({year for year, _ in files})) for entry in entries]
        if kept != files:
            self._publish(kept)


def files_per_year(table: YearTable) -> DataFrame:
    """Number of files of each year."""
    return listed(table.spark, table.files(), _LISTED).groupBy("strike_year").agg(F.count("*").alias("files"))


def rows_per_year(table: YearTable) -> DataFrame:
    """Number of rows of each year."""
    return with_strike_year(table.read()).groupBy("strike_year").agg(F.count("*").alias("strikes"))
