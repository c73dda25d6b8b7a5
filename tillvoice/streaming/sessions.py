"""Sessionization of messages by user.

``session_window`` would drop messages behind its watermark and send all of a user's messages to one task. Instead, each
batch is pre-aggregated into time buckets. A bucket is as long as the inactivity gap, so it never spans two sessions.
The buckets are then merged with the stored sessions they could extend: those for the batch's users within one gap of
its time range. Superseded sessions are retracted by writing rows with negative counts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillvoice.functions.times import floor_time, to_microseconds
from tillvoice.operators.messages import parse_messages
from tillvoice.operators.skew import lookup_join
from tillvoice.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillvoice.sources.merging import RunningTable
from tillvoice.sources.scratch import cached
from tillvoice.sources.tables import Table
from tillvoice.streaming.runner import StreamRunner

SESSION_WINDOW = build_schema(
    username=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP
)
SESSION_ACTIVITY = build_schema(SESSION_WINDOW, campaign_id=STRING, messages=LONG)
CURRENT_ACTIVITY_SQL = """
    SELECT username, session_start, session_end, campaign_id, sum(facts.messages) AS messages
    FROM {rows} AS facts GROUP BY username, session_start, session_end, campaign_id HAVING sum(facts.messages) != 0
"""
SESSIONS_SQL = """
    SELECT username, session_start, session_end, sum(messages) AS messages, count(campaign_id) AS campaigns
    FROM {rows} GROUP BY username, session_start, session_end
"""


class UserSessions:
    """User sessions that end when inactivity exceeds ``gap``. Always use the same gap for a given location."""

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=30)
    ):
        self._gap = gap
        self.table = RunningTable(
            Table(spark, location, SESSION_ACTIVITY, sort_by=["session_end"]),
            CURRENT_ACTIVITY_SQL,
            SESSIONS_SQL,
        )

    def follow(self, messages: DataFrame, runner: StreamRunner) -> None:
        """Sessionize the message stream, skipping messages without a username."""
        parsed_df = parse_messages(messages, ["username", "campaign_id"]).filter(
            F.col("username").isNotNull()
        )
        runner.for_each_batch(
            parsed_df.select("username", "campaign_id", "published_at"), self._add
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, with their message and distinct campaign counts."""
        return self.table.read()

    def _add(self, messages: DataFrame, batch: str) -> None:
        buckets = messages.groupBy(
            "username", "campaign_id", floor_time("published_at", self._gap)
        ).agg(
            F.min("published_at").alias("session_start"),
            F.max("published_at").alias("session_end"),
            F.count("*").alias("messages"),
        )
        with cached(buckets.select(*SESSION_ACTIVITY.names)) as new_df, cached(
            self._within_reach(new_df)
        ) as stored_df:
            retractions_df = stored_df.withColumn("messages", -F.col("messages"))
            self.table.merge(
                self._chained(new_df.unionByName(stored_df)).unionByName(
                    retractions_df
                ),
                batch,
            )

    def _within_reach(self, new_df: DataFrame) -> DataFrame:
        start, end = new_df.agg(
            F.min(F.unix_micros("session_start")), F.max(F.unix_micros("session_end"))
        ).first()
        gap = to_microseconds(self._gap)
        earliest, latest = (
            F.timestamp_micros(F.lit(micros))
            for micros in ((start or 0) - gap, (end or 0) + gap)
        )
        candidates_df = self.table.combined(
            (F.col("session_end") >= earliest) & (F.col("session_start") <= latest)
        )
        return candidates_df.join(
            new_df.select("username").distinct(), "username", "left_semi"
        )

    def _chained(self, activity_df: DataFrame) -> DataFrame:
        """Merge activity intervals into sessions and assign each row its session's start and end."""
        user_window = Window.partitionBy("username").orderBy(
            "session_start", "session_end"
        )
        prev_max_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = F.unix_micros("session_start") - F.unix_micros(
            prev_max_end
        ) <= to_microseconds(self._gap)
        sessions_df = (
            activity_df.select(*SESSION_WINDOW.names)
            .distinct()
            .withColumn(
                "opens", F.when(~within_gap.eqNullSafe(True), F.col("session_start"))
            )
            .withColumn("opened", F.max("opens").over(user_window))
            .withColumn(
                "closed",
                F.max("session_end").over(Window.partitionBy("username", "opened")),
            )
        )
        joined_df = lookup_join(activity_df, sessions_df, SESSION_WINDOW.names)
        return joined_df.select(
            "username", "opened", "closed", "campaign_id", "messages"
        ).toDF(*SESSION_ACTIVITY.names)
