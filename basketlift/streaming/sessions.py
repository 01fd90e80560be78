"""Sessionization of each device's search clicks with a 30-minute inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import (
    MINUTE,
    mondays_between,
    shift_timestamp,
    utc_date,
    utc_week_start,
)
from basketlift.operators.reduction import filter_by_keys
from basketlift.operators.spans import join_points_to_spans, assign_merged_periods
from basketlift.sources.scratch import materialize
from basketlift.streaming.clicks import CLEAN_CLICKS_SCHEMA, clean_click_feed
from basketlift.streaming.job import StreamJob
from basketlift.streaming.tables import ChangelogTable

SESSION_GAP = 30 * MINUTE

_SESSION_COLUMNS = [
    "user_id",
    "session_start",
    "session_end",
    "click_count",
    "segments",
]


def sessionize_clicks(clicks: DataFrame) -> DataFrame:
    """Group already deduplicated clicks into sessions per device."""
    spans = clicks.selectExpr(
        "*", "unix_micros(event_time) AS opens", "opens AS closes"
    )
    return (
        assign_merged_periods(spans, ["user_id"], SESSION_GAP)
        .groupBy(
            "user_id",
            F.timestamp_micros("period_opens").alias("session_start"),
            F.timestamp_micros("period_closes").alias("session_end"),
        )
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct("segment_value_1").alias("segments"),
        )
    )


class ClickSessionsJob(StreamJob):
    """Incrementally updates the sessions table. A late click can extend a session or merge two sessions.

    Sessions within the gap of a batch's new clicks are retracted with rows of weight -1 and rebuilt from their
    stored clicks. A session is written to every week partition it overlaps, so a lookup by click time finds it.
    """

    table = "click_sessions"
    schema = (
        "user_id string, session_start timestamp, session_end timestamp, "
        "click_count bigint, segments bigint"
    )
    feeds = ("ad_click",)

    @property
    def ledgers(self) -> list[ChangelogTable]:
        changelog_schema = f"{self.schema}, weight bigint, ref_dt date"
        return [
            ChangelogTable(
                self.dataset,
                self.table,
                changelog_schema,
                merges={"weight": F.sum},
                keep="weight > 0",
            ),
            ChangelogTable(
                self.dataset, f"{self.table}_clicks", CLEAN_CLICKS_SCHEMA, "event_time"
            ),
        ]

    def stream(self) -> DataFrame:
        return clean_click_feed(self.feed("ad_click"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sessions_table, clicks_table = self.ledgers
        new_clicks = clicks_table.add_new(batch, batch_id)
        devices = new_clicks.select("user_id").distinct()

        lookup_ranges = new_clicks.select(
            shift_timestamp("event_time", -SESSION_GAP),
            shift_timestamp("event_time", SESSION_GAP),
        )
        candidate_sessions = sessions_table.around(lookup_ranges, through=batch_id - 1)
        stale_sessions = materialize(
            _join_clicks_to_sessions(
                new_clicks, filter_by_keys(candidate_sessions, devices), SESSION_GAP
            )
            .select(_SESSION_COLUMNS)
            .distinct()
        )
        stored_clicks = filter_by_keys(
            clicks_table.around(
                stale_sessions.select("session_start", "session_end"), batch_id
            ),
            devices,
        )
        session_clicks = materialize(
            _join_clicks_to_sessions(stored_clicks, stale_sessions, 0)
            .select(new_clicks.columns)
            .union(new_clicks)
            .distinct()
        )

        rebuilt_sessions = sessionize_clicks(session_clicks).selectExpr(
            "*", "1L AS weight"
        )
        changes = rebuilt_sessions.union(stale_sessions.selectExpr("*", "-1L"))
        weeks = mondays_between(utc_date("session_start"), utc_date("session_end"))
        sessions_table.add(changes.withColumn("ref_dt", F.explode(weeks)), batch_id)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(F.col("ref_dt") == utc_week_start("session_start"))
            .select(_SESSION_COLUMNS)
        )


def stream_click_sessions(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored click feed and return each device's search sessions."""
    return ClickSessionsJob.replay(spark, data_dir, dataset)


def _join_clicks_to_sessions(
    clicks: DataFrame, sessions: DataFrame, margin: int
) -> DataFrame:
    """Range join each click to its device's sessions, with the session bounds extended by `margin`."""
    bound_exprs = (
        f"unix_micros(session_start) - {margin} AS opens",
        f"unix_micros(session_end) + {margin} AS closes",
    )
    timestamped_clicks = clicks.withColumn("at", F.unix_micros("event_time"))
    return join_points_to_spans(
        timestamped_clicks,
        sessions.selectExpr(*_SESSION_COLUMNS, *bound_exprs),
        ["user_id"],
    )
