"""Outputs with one partition directory per slice, such as ``feature_level=class/soar_no=105/season1=fw``."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfkin.concurrency import side_by_side
from shelfkin.session import configured
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import observe_metrics, new_scratch_path
from shelfkin.sources.storage import Folder, check_replaceable

# Quotes are escaped by doubling. With Spark's defaults, whitespace, carriage returns and NUL would not round-trip.
# Multiline CSV files aren't splittable across tasks, so part files are kept small.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "maxRecordsPerFile": "2000000",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# A task that writes to more slices than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@dataclass(frozen=True)
class Layout:
    """The file format, schema and partitioning of an output dataset.

    Attributes:
        file_format: The format of the part files.
        columns: The name and type of each data column.
        folders: The name and type of each partition column. Partition values are never null.
        has_line_breaks: Whether CSV values may contain line breaks. If not, large files can be split across tasks.
        gzip: Whether to compress part files with gzip on write. Reads accept compressed and uncompressed files.
        line_end: The line separator for reading CSV files. If unset, it is detected from one file's header.
        keeps_order: Whether tasks preserve row order by keeping one file open per slice. Otherwise each task
            sorts its rows by slice first, which may spill to disk.
    """

    file_format: Literal["csv", "parquet"]
    columns: dict[str, str]
    folders: dict[str, str]
    has_line_breaks: bool = True
    gzip: bool = False
    line_end: str | None = None
    keeps_order: bool = False

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all slices. Filters on the partition columns benefit from partition pruning.

        Files outside the partition directories are rejected, because their rows would be silently dropped.
        """
        root, partition_dirs = Folder(spark, path), ["."]
        for column in self.folders:
            entries = [
                (parent, name)
                for parent in partition_dirs
                for name in root.names(parent)
                if name[0] not in "._"
            ]
            if unexpected_name := next(
                (name for _, name in entries if not name.startswith(f"{column}=")), None
            ):
                raise ValueError(
                    f"{path} holds {unexpected_name} in place of a folder {column}=...; give its slice with it"
                )
            partition_dirs = [f"{parent}/{name}" for parent, name in entries]
        df = (
            self._reader(
                spark, f"{path}/{partition_dirs[0]}" if partition_dirs else None
            )
            .schema(self._schema)
            .load(path)
        )
        # Spark writes empty strings and nulls to the same default partition.
        string_partition_columns = [
            name for name, dtype in self.folders.items() if dtype == "string"
        ]
        return df.fillna("", string_partition_columns).select(
            *self.folders, *self.columns
        )

    def read_paths(
        self, spark: SparkSession, paths: Mapping[str, Sequence[object]]
    ) -> DataFrame:
        """Read arbitrarily named files or directories. ``paths`` maps each one to its partition values."""

        def read_slice(path: str, key: Sequence[object]) -> DataFrame:
            if len(key) != len(self.folders) or None in key:
                raise ValueError(
                    f"{path} needs a value for each of {', '.join(self.folders)}"
                )
            partition_values = [
                lit(value).cast(dtype)
                for value, dtype in zip(key, self.folders.values(), strict=True)
            ]
            return (
                self._reader(spark, path)
                .schema(_to_ddl(self.columns))
                .load(path)
                .select(*partition_values, *self.columns)
            )

        slice_dfs = side_by_side(
            spark, *(partial(read_slice, path, key) for path, key in paths.items())
        )
        return reduce(DataFrame.union, slice_dfs, self.empty(spark))

    def write_paths(self, df: DataFrame, paths: Mapping[str, Sequence[object]]) -> None:
        """Overwrite each arbitrarily named directory in ``paths`` with the rows of the slice it maps to."""
        spark = df.sparkSession
        staging_layout = Layout("parquet", self.columns, self.folders)
        for path in paths:
            check_replaceable(spark, path, [])
        staging_layout.write(df, staging_path := new_scratch_path(spark, "slices"))
        staged_df = staging_layout.read(spark, staging_path)

        def write_slice(path: str) -> None:
            partition_filters = [
                col(name) == value
                for name, value in zip(self.folders, paths[path], strict=True)
            ]
            self._writer(
                staged_df.where(reduce(operator.and_, partition_filters)).select(
                    *self.columns
                )
            ).save(path)

        side_by_side(spark, *(partial(write_slice, path) for path in paths))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the same schema as ``read``."""
        return create_literal_df(spark, [], self._schema)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so small slices get one task and large ones many. Writes do this unless ``is_balanced`` is set."""
        return df.hint("rebalance", *self.folders)

    def write(self, df: DataFrame, path: str, is_balanced: bool = False) -> int:
        """Overwrite all slices at ``path`` with ``df`` and return the number of rows written."""
        check_replaceable(df.sparkSession, path, list(self.folders))
        return self._save(df, path, "static", is_balanced)

    def replace(
        self,
        df: DataFrame,
        path: str,
        keys: Iterable[Sequence[object]] = (),
        is_balanced: bool = False,
    ) -> int:
        """Overwrite only the slices present in ``df`` or ``keys`` and return the number of rows written.

        Dynamic partition overwrite only touches partitions that receive rows. If a partition in ``keys`` still
        contains an old part file after the write, it received none and is overwritten with an empty file.
        """
        root = Folder(df.sparkSession, path)
        existing_files = {}
        for key in keys if root.names() else ():
            partition_dir = "/".join(
                f"{name}={value}" for name, value in zip(self.folders, key, strict=True)
            )
            if part_file := next(
                (name for name in root.names(partition_dir) if name[0] not in "._"),
                None,
            ):
                existing_files[partition_dir] = part_file

        row_count = self._save(df, path, "dynamic", is_balanced)
        for partition_dir, part_file in existing_files.items():
            if root.holds(f"{partition_dir}/{part_file}"):
                self._writer(df.select(*self.columns).where(lit(False))).save(
                    f"{path}/{partition_dir}"
                )
        return row_count

    def _save(
        self, df: DataFrame, path: str, overwrite_mode: str, is_balanced: bool
    ) -> int:
        df = df.select(*self.folders, *self.columns)
        observed_df, observation = observe_metrics(
            df if is_balanced else self.balanced(df), rows=count("*")
        )
        with configured(
            df.sparkSession, _CONCURRENT_WRITER_SETTINGS if self.keeps_order else {}
        ):
            self._writer(observed_df).option(
                "partitionOverwriteMode", overwrite_mode
            ).partitionBy(*self.folders).save(path)
        return observation.get["rows"]

    def _reader(self, spark: SparkSession, sample_path: str | None) -> DataFrameReader:
        """Build a reader, detecting the CSV line separator from the header at ``sample_path`` if needed.

        Spark's own detection is avoided because it also normalizes line breaks inside quoted values.
        """
        reader = spark.read.format(self.file_format).options(**self._options)
        if self.file_format != "csv" or not self.has_line_breaks:
            return reader
        if self.line_end:
            return reader.options(multiLine=True, lineSep=self.line_end)
        header = sample_path and spark.read.text(sample_path, lineSep="\n").first()
        return reader.options(
            multiLine=True,
            lineSep="\r\n" if header and header.value.endswith("\r") else "\n",
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = self._options | (_GZIP_OPTIONS if self.gzip else {})
        return (
            df.write.format(self.file_format)
            .options(**options, lineSep="\n")
            .mode("overwrite")
        )

    @property
    def _schema(self) -> str:
        return _to_ddl(self.folders | self.columns)

    @property
    def _options(self) -> dict[str, str]:
        return _CSV_OPTIONS if self.file_format == "csv" else {}


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
