"""Export tables as CSV files that other tools can read back losslessly."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.files import FileSystemClient, escape_glob
from marketlake.session import new_work_folder
from marketlake.sources.csv_records import CSV_OPTIONS
from marketlake.sources.market import read_market
from marketlake.sources.schemas import ORDER_REVIEWS

# An explicit `lineSep` prevents the reader from normalizing carriage returns inside quoted values.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 1_000_000

_MARKER_FILE = "_EXPORT"


def export_csv(df: DataFrame, export_dir: str) -> None:
    """Overwrite `export_dir` with the contents of `df` as CSV files.

    Files are staged under `<export_dir>.versions` and moved into place only when complete. The previous export
    is archived there. Raises `FileExistsError` if the directory is non-empty and is not a previous export.
    """
    fs = FileSystemClient(df.sparkSession, export_dir)
    export_dir = fs.qualified(export_dir)
    timestamp_ns = time.time_ns()
    if fs.count(f"{escape_glob(export_dir)}/*") and not fs.exists(
        f"{export_dir}/{_MARKER_FILE}"
    ):
        raise FileExistsError(
            f"{export_dir} holds files that are not an earlier export"
        )
    staging_dir = f"{export_dir}.versions/draft-{timestamp_ns}"
    df.write.options(
        **_CSV_OPTIONS,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(staging_dir)
    fs.create_text(f"{staging_dir}/{_MARKER_FILE}", "")
    if fs.exists(export_dir):
        fs.rename(export_dir, f"{export_dir}.versions/until-{timestamp_ns}")
    fs.rename(staging_dir, export_dir)


def read_export(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read a CSV export. CSV does not distinguish null from empty strings, so both are returned as ''."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(export_dir).fillna("")


def reviews_csv_export(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Export all reviews to CSV and return the rows read back from the export."""
    folder = folder or new_work_folder(spark, "reviews")
    export_csv(read_market(spark, location).reviews, folder)
    return read_export(spark, folder, ORDER_REVIEWS)
