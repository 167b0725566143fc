"""The landing zone: CSV files delivered by the shop, exposed as a table of raw records.

A record has a `drop_folder`, a `file_name`, a `record_no` (0 is the header) and its `record_text`.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat_ws,
    count,
    element_at,
    greatest,
    left,
    length,
    lit,
    lower,
    replace,
    size,
    split,
    translate,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from marketlake.files import FileSystemClient, escape_glob
from marketlake.session import apply_defaults
from marketlake.sources.csv_files import lines_to_records
from marketlake.sources.schemas import CSV_RECORDS

# Table T lands as `<prefix>T<suffix>.csv`. The category translation file is the only exception.
FILE_PREFIX = "shop_"
FILE_SUFFIX = "_dataset"
TRANSLATION_FILE = "product_category_name_translation.csv"

Reader = DataFrameReader | DataStreamReader

# A file's drop folder and name.
FileKey = tuple[str, str]


class LandingZone(ABC):
    """The files that have landed at `location`, in any number of drop folders."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = FILE_PREFIX):
        self.spark = apply_defaults(spark)
        self.prefix = prefix
        self._files = FileSystemClient(spark, str(location))
        self.location = self._files.qualified(str(location))

    @abstractmethod
    def scan(self, reader: Reader, file_name: str | None = None) -> DataFrame:
        """Read all files, or only those named `file_name`, as a batch or a stream."""

    @abstractmethod
    def scan_files(self, file_keys: Sequence[FileKey]) -> DataFrame:
        """Read only the given files. `file_keys` must not be empty."""

    @abstractmethod
    def to_records(self, scanned_df: DataFrame) -> DataFrame:
        """Convert the output of `scan`, or one micro-batch of it, to records. May trigger Spark jobs."""

    @abstractmethod
    def file_places(self) -> DataFrame:
        """Return the `drop_folder` and `file_name` of every non-empty file. May contain duplicates."""

    def file_name(self, table: str) -> str:
        return (
            TRANSLATION_FILE
            if table == "category_translation"
            else f"{self.prefix}{table}{FILE_SUFFIX}.csv"
        )

    def records(self, table: str | None = None) -> DataFrame:
        """Return the records of all files, or of one table's files, including headers."""
        return self.to_records(
            self.scan(self.spark.read, table and self.file_name(table))
        )

    def data_records(self, table: str) -> DataFrame:
        """Return one table's records from all drop folders, excluding headers."""
        return self.records(table).filter(is_data_record())

    def has_csv(self) -> bool:
        """Return whether any CSV file has landed, regardless of its position in the listing."""
        return (
            self._files.exists(self.location)
            and not self.file_places().filter(is_csv_name()).isEmpty()
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only file metadata."""
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return "{}/{}".format(*self._listing().agg(count("*"), digest).first())

    def task_of_file(self) -> Column:
        """Map `file_name` to its load task: `orders`, `products`, `others` or null.

        Only names ending in lowercase `.csv` are loaded. Geolocation files and product files other than the
        product catalog itself have no task.
        """
        name = col("file_name")
        lower_name = lower("file_name")
        return when(
            name.endswith(".csv"),
            when(lower_name.contains("order"), "orders")
            .when(name == self.file_name("products"), "products")
            .when(
                ~lower_name.contains("product") & ~lower_name.contains("geolocation"),
                "others",
            ),
        )

    def table_of_file(self) -> Column:
        """Map `file_name` to its target lake table; null if the file has no load task."""
        stem = left("file_name", length("file_name") - len(".csv"))
        table = replace(replace(stem, lit(self.prefix)), lit(FILE_SUFFIX))
        return when(self.task_of_file().isNotNull(), table)

    def _listing(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.location)
        )


class FileLandingZone(LandingZone):
    """A landing zone backed by a directory tree of CSV files."""

    def scan(self, reader: Reader, file_name: str | None = None) -> DataFrame:
        pattern = "*" if file_name is None else escape_glob(file_name)
        return self._lines(
            reader.options(recursiveFileLookup=True, pathGlobFilter=pattern),
            self.location,
        )

    def scan_files(self, file_keys: Sequence[FileKey]) -> DataFrame:
        return self._lines(
            self.spark.read,
            [escape_glob("/".join([self.location, *key])) for key in file_keys],
        )

    def to_records(self, scanned_df: DataFrame) -> DataFrame:
        return lines_to_records(scanned_df)

    def file_places(self) -> DataFrame:
        return self._listing().select(*self._place())

    def _lines(self, reader: Reader, paths: str | list[str]) -> DataFrame:
        split_offset = col("_metadata.file_block_start").alias("split")
        return (
            reader.option("lineSep", "\n")
            .text(paths)
            .select(*self._place(), split_offset, col("value").alias("line"))
        )

    def _place(self) -> tuple[Column, Column]:
        """Return columns for a scanned file's folder, relative to `location`, and its name."""
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        parts = split(path, "/+")
        depth = len(re.split("/+", self.location))
        folders = F.slice(parts, depth + 1, greatest(size(parts) - depth - 1, lit(0)))
        return array_join(folders, "/").alias("drop_folder"), element_at(
            parts, -1
        ).alias("file_name")


class TableLandingZone(LandingZone):
    """A landing zone backed by a Parquet table with one row per CSV record."""

    def scan(self, reader: Reader, file_name: str | None = None) -> DataFrame:
        records = (
            reader.schema(CSV_RECORDS)
            .option("recursiveFileLookup", True)
            .parquet(self.location)
        )
        return (
            records
            if file_name is None
            else records.filter(col("file_name") == file_name)
        )

    def scan_files(self, file_keys: Sequence[FileKey]) -> DataFrame:
        """Read the given files' records. The folder and name predicates are pushed down to enable data skipping."""
        folders, names = map(set, zip(*file_keys))
        is_requested = concat_ws("/", "drop_folder", "file_name").isin(
            {"/".join(key) for key in file_keys}
        )
        return self.records().filter(
            col("drop_folder").isin(folders)
            & col("file_name").isin(names)
            & is_requested
        )

    def to_records(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df

    def file_places(self) -> DataFrame:
        return self.records().select("drop_folder", "file_name")


def open_landing_zone(
    spark: SparkSession, location: LandingZone | str, prefix: str = FILE_PREFIX
) -> LandingZone:
    """Open the landing zone at `location`: table-backed if the path ends in `.parquet`, otherwise file-backed."""
    if isinstance(location, LandingZone):
        return location
    zone_class = (
        TableLandingZone
        if str(location).rstrip("/").endswith(".parquet")
        else FileLandingZone
    )
    return zone_class(spark, location, prefix)


def open_extract_landing_zone(
    spark: SparkSession, location: str, table: str = "csv_records"
) -> LandingZone:
    """Open a landing zone stored as an extract table: `csv_records`, or `csv_later_records` for the later drops."""
    return TableLandingZone(spark, f"{location}/{table}.parquet")


def is_csv_name() -> Column:
    """Check that `file_name` ends in `.csv`, ignoring case."""
    return lower("file_name").endswith(".csv")


def is_data_record() -> Column:
    return col("record_no") > 0


def header_text() -> Column:
    """Return the header text with quotes and byte order mark stripped; null for data records."""
    return when(col("record_no") == 0, translate("record_text", '"\ufeff', ""))
