"""Streaming jobs on the click feed: ingestion, daily exposure per customer, and burst alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import (
    MINUTE,
    shift_timestamp,
    slot_start,
    utc_date,
    week_of,
)
from basketlift.operators.reduction import filter_by_keys
from basketlift.sources.schemas import SOURCE_SCHEMAS, UNKNOWN_ID
from basketlift.sources.scratch import materialize
from basketlift.stages.clicks import (
    CLICK_KEY,
    get_click_rejection_reason,
    flag_product_clicks,
    resolve_clicks,
    filter_valid_clicks,
)
from basketlift.streaming.job import StreamJob
from basketlift.streaming.tables import ChangelogTable

CLEAN_CLICKS_SCHEMA = (
    "user_id string, event_time timestamp, segment_value_1 string, click_date date"
)


def clean_click_feed(feed: DataFrame) -> DataFrame:
    """Return valid clicks with their `click_date`, dropping columns that change on redelivery."""
    return filter_valid_clicks(feed).select(
        *CLICK_KEY, utc_date("event_time").alias("click_date")
    )


class ClickIngestJob(StreamJob):
    """Deduplicates and stores valid clicks, however late they arrive, and quarantines invalid rows."""

    table = "clean_clicks"
    quarantine = "rejected_clicks"
    schema = CLEAN_CLICKS_SCHEMA
    feeds = ("ad_click",)

    @property
    def ledgers(self) -> list[ChangelogTable]:
        quarantine_schema = f"{SOURCE_SCHEMAS['ad_click']}, reason string, ref_dt date"
        return [
            ChangelogTable(self.dataset, self.table, self.schema, "event_time"),
            ChangelogTable(self.dataset, self.quarantine, quarantine_schema),
        ]

    def stream(self) -> DataFrame:
        return self.feed("ad_click").withColumn("reason", get_click_rejection_reason())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        clicks_table, quarantine_table = self.ledgers
        quarantine_table.add(
            batch.filter("reason IS NOT NULL").withColumn(
                "ref_dt", week_of("load_date")
            ),
            batch_id,
        )
        clicks_table.add_new(clean_click_feed(batch), batch_id)


class CustomerClicksJob(StreamJob):
    """Maintains daily click aggregates per customer, using the identity valid at click time."""

    table = "customer_click_days"
    schema = (
        "crn string, click_date date, click_count bigint, product_clicks bigint, "
        "first_click timestamp, last_click timestamp"
    )
    feeds = ("ad_click",)
    lookups = ("ad_product_group", "identity_map", "product_advertised")

    @property
    def ledgers(self) -> list[ChangelogTable]:
        merges = {
            "click_count": F.sum,
            "product_clicks": F.sum,
            "first_click": F.min,
            "last_click": F.max,
        }
        return [
            ChangelogTable(
                self.dataset, self.table, self.schema, "first_click", merges
            ),
            ChangelogTable(
                self.dataset, f"{self.table}_clicks", CLEAN_CLICKS_SCHEMA, "event_time"
            ),
        ]

    def stream(self) -> DataFrame:
        return clean_click_feed(self.feed("ad_click"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_table, clicks_table = self.ledgers
        resolved_clicks = resolve_clicks(
            clicks_table.add_new(batch, batch_id), self.study.sources["identity_map"]
        )
        daily_counts = (
            flag_product_clicks(resolved_clicks, self.study.group_ids)
            .groupBy("crn", utc_date("time_utc").alias("click_date"))
            .agg(
                F.count("*").alias("click_count"),
                F.count_if("is_product").alias("product_clicks"),
                F.min("time_utc").alias("first_click"),
                F.max("time_utc").alias("last_click"),
            )
        )
        daily_table.add(daily_counts, batch_id)


@dataclass
class ClickBurstsJob(StreamJob):
    """Maintains an alert for each device and `minutes`-long window with at least `threshold` clicks.

    Windows slide by one minute. Click counts per device and minute are stored in a table, and each
    batch recomputes only the windows it affects, so the streaming query itself is stateless.
    """

    threshold: int = 15
    minutes: int = 5

    table = "click_bursts"
    schema = "user_id string, window_start timestamp, window_end timestamp, click_count bigint"
    feeds = ("ad_click",)

    @property
    def ledgers(self) -> list[ChangelogTable]:
        counts_schema = "user_id string, minute timestamp, clicks bigint"
        return [
            ChangelogTable(
                self.dataset,
                self.table,
                self.schema,
                "window_start",
                {"click_count": F.max},
            ),
            ChangelogTable(
                self.dataset,
                f"{self.table}_minutes",
                counts_schema,
                "minute",
                {"clicks": F.sum},
            ),
        ]

    def stream(self) -> DataFrame:
        return self.feed("ad_click").filter(
            (F.col("user_id") != UNKNOWN_ID) & F.col("event_time").isNotNull()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        alerts_table, counts_table = self.ledgers
        minute = F.timestamp_micros(
            slot_start(F.unix_micros("event_time"), MINUTE)
        ).alias("minute")
        batch_counts = materialize(
            batch.groupBy("user_id", minute).agg(F.count("*").alias("clicks"))
        )
        counts_table.add(batch_counts, batch_id)

        window_size = self.minutes * MINUTE
        window_key = ["user_id", "window_start"]
        stored_counts = counts_table.around(
            batch_counts.select(
                shift_timestamp("minute", -window_size),
                shift_timestamp("minute", window_size),
            ),
            batch_id,
        )
        window_starts = F.explode(
            F.array(
                *[
                    shift_timestamp("minute", -offset * MINUTE)
                    for offset in range(self.minutes)
                ]
            )
        )
        bursts = (
            filter_by_keys(stored_counts, batch_counts.select("user_id").distinct())
            .withColumn("window_start", window_starts)
            .groupBy(*window_key)
            .agg(F.sum("clicks").alias("click_count"))
            .filter(F.col("click_count") >= self.threshold)
            .join(
                batch_counts.withColumn("window_start", window_starts),
                window_key,
                "left_semi",
            )
        )
        alerts_table.add(
            bursts.withColumn(
                "window_end", shift_timestamp("window_start", window_size)
            ),
            batch_id,
        )


def stream_click_ingest(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored click feed and return the clean click table."""
    return ClickIngestJob.replay(spark, data_dir, dataset)


def stream_customer_clicks(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored click feed and return each customer's daily ad exposure."""
    return CustomerClicksJob.replay(spark, data_dir, dataset)


def stream_click_bursts(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored click feed and return alerts for devices with suspiciously high click rates."""
    return ClickBurstsJob.replay(spark, data_dir, dataset)
