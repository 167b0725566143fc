"""A keyed lake table maintained by streaming upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.operators.frames import create_local_df
from marketlake.operators.lineage import materialize
from marketlake.sources.database import Database
from marketlake.streaming.feed import Pace, commit_batch, create_if_missing, start

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per `key`, upserted per micro-batch. Reading it by name returns the current rows.

    IDs are random, so any batch touches every file of a large table, and copy-on-write would rewrite
    the whole table each time. Instead, each batch is appended as a delta and merged by the table's view; deltas are
    compacted every `fold_every` batches. A newer row replaces the existing row for its key or, if
    `adds_up` is set, is summed with it. `view` is the query applied to the `{merged}` rows on read.
    """

    name: str
    key: tuple[str, ...]
    adds_up: bool = False
    view: str = "SELECT * FROM {merged}"
    fold_every: int = 16

    def follow(
        self,
        stream_df: DataFrame,
        lake: Database,
        config: Pace,
        transform: Transform | None = None,
    ) -> StreamingQuery:
        """Upsert each micro-batch of the stream, applying `transform` first if given.

        `transform` receives the batch materialized in the lake's own session. Unlike in a stateful
        stream, its joins are then planned using the batch's actual size, and hot keys are split.
        """
        template_df = (
            transform(create_local_df(lake.spark, [], stream_df.schema.toDDL()))
            if transform
            else stream_df
        )
        merge_sql = self._merge(template_df.schema)
        view = self.view.format(merged=f"({merge_sql})")
        schema = _with_batch_id(template_df, 0).schema
        create_if_missing(lake, self.name, schema, view)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = (
                transform(materialize(batch_df, lake.spark)) if transform else batch_df
            )
            commit_batch(
                lake,
                self.name,
                lake.stage(self.name, _with_batch_id(updates_df, batch_id)),
                batch_id,
                config,
            )
            if sum(lake.current(self.name).appends) >= self.fold_every:
                compacted_df = _with_batch_id(
                    lake.spark.sql(merge_sql, rows=lake.read_stored(self.name)),
                    batch_id,
                )
                lake.commit(
                    self.name,
                    schema,
                    lake.stage(self.name, compacted_df),
                    notes=lake.notes(self.name),
                    view=view,
                )

        return start(stream_df, lake, self.name, upsert_batch, config)

    def _merge(self, schema: StructType) -> str:
        """Build the query that merges the stored `{rows}` of all batches into one row per key."""
        key_sql = ", ".join(self.key)
        if not self.adds_up:
            ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {key_sql} ORDER BY _batch DESC) AS _age FROM {{rows}}"
            return (
                f"SELECT {', '.join(schema.names)} FROM ({ranked_sql}) WHERE _age = 1"
            )
        measures = [field for field in schema if field.name not in self.key]
        sum_exprs = [
            f"CAST(sum({field.name}) AS {field.dataType.simpleString()}) AS {field.name}"
            for field in measures
        ]
        return (
            f"SELECT {key_sql}, {', '.join(sum_exprs)} FROM {{rows}} GROUP BY {key_sql}"
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", lit(batch_id).cast("long"))
