"""Lake or warehouse storage backed by a Spark catalog database, for tables already registered in the catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import apply_defaults
from marketlake.sources.database import quoted


class Catalog:
    """Reads and replaces the tables and views of one catalog database, in the same way as `Database`.

    Each write goes to a new snapshot directory before the table location is updated. Files are never deleted.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = apply_defaults(spark)
        self._database = ".".join(map(quoted, database.split(".")))

    def create(self) -> "Catalog":
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        return self

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._full_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and read it back. If the write fails, the previous version is preserved."""
        table = self._full_name(name)
        snapshot_id = uuid.uuid4().hex
        snapshot_dir = f"{self.spark.catalog.getDatabase(self._database).locationUri}/{name}.snapshots/{snapshot_id}"
        df.write.parquet(snapshot_dir)
        location = "'{}'".format(snapshot_dir.replace("'", r"\'"))
        if self._is_own(name) and self.read(name).dtypes == df.dtypes:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            self._retire(name, snapshot_id)
            columns = ", ".join(
                f"{quoted(column)} {dtype}" for column, dtype in df.dtypes
            )
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {location} TBLPROPERTIES (marketlake = true)"
            )
        self.spark.catalog.refreshTable(table)
        return self.read(name)

    def _is_own(self, name: str) -> bool:
        if not self.exists(name):
            return False
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._full_name(name)}"
        ).collect()
        return any(entry.key == "marketlake" for entry in properties)

    def _retire(self, name: str, suffix: str) -> None:
        """Free `name` by renaming any existing view, non-marketlake table or table with a different schema."""
        if self.exists(name):
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(self._full_name(name)).tableType
                == "VIEW"
                else "TABLE"
            )
            archived_name = self._full_name(f"{name}_superseded_{suffix}")
            self.spark.sql(
                f"ALTER {object_type} {self._full_name(name)} RENAME TO {archived_name}"
            )

    def _full_name(self, name: str) -> str:
        return f"{self._database}.{quoted(name)}"
