"""Streaming jobs on the sales feed: weekly spend per customer and week-to-date lift."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.functions.money import cast_decimals_to_double, exact
from basketlift.sources.dataset import collect_weeks
from basketlift.sources.scratch import materialize
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.matching import get_pair_members
from basketlift.stages.spend import (
    filter_eligible_spend,
    aggregate_daily_spend,
    spend_by_week,
)
from basketlift.streaming.job import StreamJob
from basketlift.streaming.tables import ChangelogTable


class SalesJob(StreamJob):
    """Base class for jobs that aggregate the retail banner's sales lines."""

    feeds = ("article_sales",)
    lookups = ("card_detail",)

    def stream(self) -> DataFrame:
        return self.feed("article_sales").drop(
            "start_txn_time", "prod_nbr", "load_date"
        )

    def daily_spend(self, batch: DataFrame) -> DataFrame:
        return aggregate_daily_spend(
            batch, self.study.sources["card_detail"], self.study.settings.divisions
        )


class WeekChannelSpendJob(SalesJob):
    """Adds each batch to the customers' weekly totals. Late-arriving lines update their transaction week."""

    table = "live_week_spend"
    schema = (
        "ref_dt date, crn string, online_spend decimal(28,2), offline_spend decimal(28,2), "
        "total_spend decimal(28,2), lines bigint"
    )

    @property
    def ledgers(self) -> list[ChangelogTable]:
        spend_merges = dict.fromkeys(
            ["online_spend", "offline_spend", "total_spend"],
            lambda column: exact(F.sum(column)),
        )
        return [
            ChangelogTable(
                self.dataset,
                self.table,
                self.schema,
                merges={**spend_merges, "lines": F.sum},
            )
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.ledgers[0].add(spend_by_week(self.daily_spend(batch)), batch_id)


class RunningLiftJob(SalesJob):
    """Maintains the week-to-date spend of the study's matched pairs for every day of their weeks."""

    table = "running_lift"
    schema = "ref_dt date, txn_date date, target_spend double, control_spend double, running_gap double"

    @property
    def ledgers(self) -> list[ChangelogTable]:
        daily_schema = "ref_dt date, txn_date date, is_target boolean, cents bigint"
        return [
            ChangelogTable(
                self.dataset,
                f"{self.table}_days",
                daily_schema,
                merges={"cents": F.sum},
            )
        ]

    @cached_property
    def members(self) -> DataFrame:
        """The target and control customers of the matched pairs."""
        return materialize(get_pair_members(self.study.pairs))

    def stream(self) -> DataFrame:
        # Run matching eagerly so that an invalid source fails the job before its first batch.
        self._paired_weeks = set(collect_weeks(self.members))
        return super().stream()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (spend_table,) = self.ledgers
        batch_spend = materialize(
            filter_eligible_spend(self.daily_spend(batch))
            .join(self.members, CUSTOMER_WEEK_KEY)
            .groupBy("ref_dt", F.col("day").alias("txn_date"), "is_target")
            .agg(F.expr("sum(bigint(net * 100) * uses) AS cents"))
        )
        spend_table.add(batch_spend, batch_id)

        weeks_to_refresh = set(collect_weeks(batch_spend)) | (
            self._paired_weeks - set(self.dataset.weeks(self.table))
        )
        week_starts = self.dataset.spark.range(1).select(
            F.explode(F.lit(sorted(weeks_to_refresh)).cast("array<date>"))
        )
        date_spine = week_starts.toDF("ref_dt").selectExpr(
            "ref_dt",
            "explode(transform(sequence(0, 6), n -> date_add(ref_dt, n))) AS txn_date",
        )
        week_to_date = Window.partitionBy("ref_dt").orderBy("txn_date")
        target_cents, control_cents = (
            F.sum(F.sum(F.expr(f"coalesce(if({condition}, cents, 0), 0)"))).over(
                week_to_date
            )
            for condition in ("is_target", "NOT is_target")
        )
        running_totals = (
            date_spine.join(spend_table.read(), ["ref_dt", "txn_date"], "left")
            .groupBy("ref_dt", "txn_date")
            .agg(
                (target_cents / 100).alias("target_spend"),
                (control_cents / 100).alias("control_spend"),
                ((target_cents - control_cents) / 100).alias("running_gap"),
            )
        )
        self.dataset.replace_weeks(self.table, running_totals)

    def result(self) -> DataFrame:
        return self.dataset.read(self.table)


def stream_week_channel_spend(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored sales and return each customer's weekly online and offline spend."""
    return cast_decimals_to_double(WeekChannelSpendJob.replay(spark, data_dir, dataset))


def stream_running_lift(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored sales and return the week-to-date target minus control spend for each day."""
    return RunningLiftJob.replay(spark, data_dir, dataset)
