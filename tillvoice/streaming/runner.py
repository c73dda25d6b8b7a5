"""Helpers for running streaming queries with idempotent micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.shaping import last_per_key, union_all
from tillvoice.sources.tables import Table


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a given checkpoint location and trigger.

    With an ``interval`` such as ``"30 seconds"``, it runs until stopped; otherwise it processes available data and exits.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_fn`` with each micro-batch and its name, and await termination. Source and write errors propagate.

        A batch replayed after a restart keeps its name. The name includes the checkpoint's query ID, so a stream
        started from a new checkpoint is not mistaken for a replay.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_fn(batch_df, f"{query_id}.{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
        )
        writer.option("checkpointLocation", self.checkpoint).start().awaitTermination()

    def keep_aggregate(
        self, aggregate_df: DataFrame, keys: Sequence[str], location: str
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a small table, and return it when the stream ends."""
        table = Table(aggregate_df.sparkSession, location, aggregate_df.schema)

        def upsert(updates_df: DataFrame, batch: str) -> None:
            if table.holds(batch):
                # Spark commits a batch's state only once all its rows are consumed, even on replay.
                updates_df.write.format("noop").mode("append").save()
            else:
                combined_df = union_all(
                    [table.read(), updates_df.withColumn("changed", F.lit(True))]
                )
                table.replace(last_per_key(combined_df, keys, ["changed"]), batch)

        self.for_each_batch(aggregate_df, upsert, "update")
        return table.read()


def batch_time_range_filter(df: DataFrame, timestamp_col: str) -> Column:
    """Build a filter for the batch's time range, so table reads can skip files outside it."""
    micros = F.unix_micros(timestamp_col)
    start, end = df.agg(F.min(micros), F.max(micros)).first()
    if start is None:
        return F.lit(False)
    return F.col(timestamp_col).between(
        F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
    )
