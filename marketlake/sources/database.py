"""A folder of versioned Parquet tables, used for both the lake and the warehouse.

Overwriting a Parquet folder in place loses the table if the job fails midway. Instead, every write is
staged in a new `snapshot=...` folder and then committed by a small version file::

    <root>/<table>/snapshot=<id>/part-*.parquet
    <root>/<table>/_versions/<n>.json

Commits are atomic: readers see either the old version or the new one. A table has a single writer at a
time, which may delete the snapshots it wrote; nothing else is ever deleted.
"""

import json
import re
from bisect import bisect
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from marketlake.files import FileSystemClient, OwnedDirectory
from marketlake.session import apply_defaults, new_work_folder

# This many appended folders of the same tier are compacted into one, so n appends leave about log n folders.
COMPACTION_FAN_IN = 6


class TableNotFoundError(LookupError):
    """The database has no committed table with the given name."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table. Folders are relative to the database root.

    `view` is an optional query applied on read, where `{rows}` refers to the stored rows.
    `appends` is the number of appends contained in each of the trailing folders.
    """

    schema: dict
    folders: list[str]
    partition_by: str | None = None
    notes: dict = field(default_factory=dict)
    view: str | None = None
    appends: list[int] = field(default_factory=list)

    def snapshots(self) -> set[str]:
        """Return the snapshots referenced by `folders` or by the `files` entry in `notes`."""
        return {
            "/".join(folder.split("/")[:2])
            for folder in [*self.folders, *self.notes.get("files", [])]
        }


class Database:
    """Reads and writes the versioned tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.files = FileSystemClient(spark, str(root))
        self.root = self.files.qualified(str(root))
        self._staged: dict[str, OwnedDirectory] = {}
        # For each table, the snapshots referenced by each of this writer's commits.
        self._used: dict[str, list[set[str]]] = {}

    def create(self) -> "Database":
        """Create the database if it is missing."""
        self.files.make_folder(self.root)
        return self

    def path(self, name: str) -> str:
        """Return the folder containing a table's data and metadata."""
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{name}"

    def tables(self) -> list[str]:
        return [
            path.split("/")[-3]
            for path in self.files.matching(f"{self.root}/*/_versions/1.json")
        ]

    def version_number(self, name: str) -> int:
        """Return the latest version number, or 0 if none. Uses binary search, since streams commit many versions."""
        upper_bound = 1
        while not self._lacks_version(name, upper_bound):
            upper_bound *= 2
        return (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=partial(self._lacks_version, name),
            )
            - 1
        )

    def exists(self, name: str) -> bool:
        return not self._lacks_version(name, 1)

    def current(self, name: str) -> TableVersion:
        version_number = self.version_number(name)
        if not version_number:
            raise TableNotFoundError(f"no table {name} in {self.root}")
        return TableVersion(
            **json.loads(self.files.read_text(self._version_file(name, version_number)))
        )

    def notes(self, name: str) -> dict:
        """Return the custom metadata of the latest commit; empty if the table does not exist."""
        return self.current(name).notes if self.exists(name) else {}

    def read(self, name: str) -> DataFrame:
        """Read the table's current version. Later writes do not affect the returned DataFrame."""
        version = self.current(name)
        df = self._rows(name, version)
        return self.spark.sql(version.view, rows=df) if version.view else df

    def read_stored(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the stored rows without applying the view, optionally from `folders` only. Intended for the table's writer."""
        version = self.current(name)
        return self._rows(
            name,
            version if folders is None else replace(version, folders=list(folders)),
        )

    def read_staged(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Create or replace a table and return it as stored. `df` may read from the same table."""
        self.commit(
            name, df.schema, self.stage(name, df, partition_by), partition_by, notes
        )
        return self.read(name)

    def append(self, name: str, folders: Sequence[str], notes: dict) -> None:
        """Atomically append staged folders to a table and merge `notes` into its metadata."""
        version = self.current(name)
        folders, appends = [*version.folders, *folders], [
            *version.appends,
            *[1] * len(folders),
        ]
        new_version = replace(
            version, folders=folders, appends=appends, notes=version.notes | notes
        )
        self._commit(name, self._compacted(name, new_version))
        self._used[name][-1] |= new_version.snapshots()

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_values: Collection[str],
        notes: dict | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with `df`. Any that receive no rows are dropped."""
        version = self.current(name)
        if not version.partition_by:
            raise ValueError(f"table {name} is not partitioned")
        staged_folders = self.stage(name, df, version.partition_by)
        unexpected_partitions = {
            partition_value(folder) for folder in staged_folders
        } - set(partition_values)
        if unexpected_partitions:
            raise ValueError(
                f"rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        retained_folders = [
            folder
            for folder in version.folders
            if partition_value(folder) not in partition_values
        ]
        self._commit(
            name,
            replace(
                version,
                folders=retained_folders + staged_folders,
                notes=version.notes | (notes or {}),
            ),
        )

    def stage(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        """Write `df` to an uncommitted snapshot and return its folders, one per partition."""
        snapshot = self.files.make_new_folder(self.path(name), "snapshot=s")
        self._staged[snapshot.path.removeprefix(f"{self.root}/")] = snapshot
        df.write.parquet(snapshot.path, mode="append", partitionBy=partition_by)
        paths = (
            self.files.matching(f"{snapshot.path}/{partition_by}=*")
            if partition_by
            else [snapshot.path]
        )
        if not paths:
            snapshot.release()
        return [path.removeprefix(f"{self.root}/") for path in paths]

    def commit(
        self,
        name: str,
        schema: StructType,
        folders: Sequence[str],
        partition_by: str | None = None,
        notes: dict | None = None,
        view: str | None = None,
    ) -> None:
        """Commit staged folders as a new version, replacing the table's contents."""
        self._commit(
            name,
            TableVersion(
                schema.jsonValue(), list(folders), partition_by, notes or {}, view
            ),
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's current folders; empty if the table does not exist."""
        return self.current(name).folders if self.exists(name) else []

    def release_superseded(self, name: str, retained_versions: int) -> None:
        """Delete snapshots staged by this writer that the table's last `retained_versions` no longer reference.

        Snapshots from other writers or earlier runs are preserved, as are those shared with another table.
        """
        commits = self._used.get(name, [])
        expired_count = max(0, len(commits) - max(1, retained_versions))
        self._used[name] = commits[expired_count:]
        referenced_snapshots = set().union(*chain(*self._used.values()))
        for snapshot in set().union(*commits[:expired_count]) - referenced_snapshots:
            if owned_directory := self._staged.pop(snapshot, None):
                owned_directory.release()

    def superseded_snapshots(self) -> list[str]:
        """List snapshots that no current table version references. They can be expired while no job is running."""
        referenced_snapshots = set().union(
            *(self.current(name).snapshots() for name in self.tables())
        )
        snapshots = self.files.matching(f"{self.root}/*/snapshot=*")
        return [
            path
            for path in snapshots
            if path.removeprefix(f"{self.root}/") not in referenced_snapshots
        ]

    def create_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view named `<prefix><table>` in this session."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(prefix + name)

    def register(
        self, catalog_database: str, tables: Sequence[str] | None = None
    ) -> None:
        """Register `tables` (all by default) in a Spark catalog database, creating it if missing.

        Each is registered as a view over its files, so no data is copied. Every later write to the table,
        by any job that uses the same catalog, updates the view atomically.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(catalog_database)}")
        for name in self.tables() if tables is None else tables:
            self._point_view(catalog_database, name, self.current(name))
            self.files.make_folder(f"{self.path(name)}/_registered/{catalog_database}")

    def _commit(self, name: str, version: TableVersion) -> None:
        self.files.create_text(
            self._version_file(name, self.version_number(name) + 1),
            json.dumps(asdict(version)),
        )
        self._used.setdefault(name, []).append(version.snapshots())
        for marker in self.files.matching(f"{self.path(name)}/_registered/*"):
            if self.spark.catalog.databaseExists(
                quoted(catalog_database := marker.rsplit("/", 1)[1])
            ):
                self._point_view(catalog_database, name, version)

    def _compacted(self, name: str, version: TableVersion) -> TableVersion:
        appends = list(version.appends)
        tail = slice(-COMPACTION_FAN_IN, None)
        while appends and appends[tail] == appends[-1:] * COMPACTION_FAN_IN:
            appends[tail] = [sum(appends[tail])]
        if appends == version.appends:
            return version
        num_to_compact = len(version.appends) - len(appends) + 1
        compacted_folders = self.stage(
            name, self.read_stored(name, version.folders[-num_to_compact:])
        )
        return replace(
            version,
            folders=version.folders[:-num_to_compact] + compacted_folders,
            appends=appends,
        )

    def _point_view(
        self, catalog_database: str, name: str, version: TableVersion
    ) -> None:
        schema = StructType.fromJson(version.schema)

        def build_column_sql(column: StructField, folder: str | None) -> str:
            value = quoted(column.name) if folder else "NULL"
            if folder and column.name == version.partition_by:
                value = f"CAST(X'{partition_value(folder).encode().hex()}' AS STRING)"
            return f"CAST({value} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"

        def build_select_sql(folder: str | None) -> str:
            source = (
                f"FROM parquet.{quoted(f'{self.root}/{folder}')}"
                if folder
                else "WHERE false"
            )
            return f"SELECT {', '.join(build_column_sql(column, folder) for column in schema)} {source}"

        union_sql = " UNION ALL ".join(map(build_select_sql, version.folders or [None]))
        query = (
            version.view.format(rows=f"({union_sql})") if version.view else union_sql
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(catalog_database)}.{quoted(name)} AS {query}"
        )

    def _rows(self, name: str, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        if version.partition_by:
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(
            *(f"{self.root}/{folder}" for folder in version.folders)
        ).select(schema.names)

    def _lacks_version(self, name: str, version_number: int) -> bool:
        return not self.files.exists(self._version_file(name, version_number))

    def _version_file(self, name: str, version_number: int) -> str:
        return f"{self.path(name)}/_versions/{version_number}.json"


def quoted(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def partition_value(folder: str) -> str:
    """Extract the partition value from a `column=value` folder name."""
    return unquote(folder.rsplit("=", 1)[1])


def open_database(
    spark: SparkSession, location: Database | str | None, purpose: str = "lake"
) -> Database:
    """Open the database at `location`, creating it if missing. For `None`, create one in the shared work folder."""
    if isinstance(location, Database):
        return location.create()
    return Database(spark, location or new_work_folder(spark, purpose)).create()
