"""Incremental responder classification from the combined click and sales streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import shift_timestamp, utc_week_start
from basketlift.operators.reduction import filter_by_keys
from basketlift.sources.scratch import materialize
from basketlift.stages.attribution import (
    RESPONDER_CLASSES,
    add_click_instant,
    classify_responders,
    filter_to_attribution_range,
)
from basketlift.stages.clicks import flag_product_clicks, resolve_clicks
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.journeys import find_attributed_purchases
from basketlift.stages.purchases import BASKET_KEY, get_purchase_lines
from basketlift.streaming.job import StreamJob
from basketlift.streaming.tables import ChangelogTable


class ResponderClassesJob(StreamJob):
    """Attributes purchases to clicks regardless of arrival order or delay.

    Both are stored by event time. For its own customers, each batch reads the stored purchases and clicks
    within the attribution window of its new rows, and classifies them with the weekly job's rule. A
    stream-stream join would pair every click with every purchase.
    """

    table = "live_responders"
    schema = "ref_dt date, crn string, responder_class string, first_purchase timestamp"
    feeds = ("ad_click", "article_sales")
    lookups = (
        "ad_product_group",
        "article_master",
        "card_detail",
        "identity_map",
        "product_advertised",
    )

    @property
    def ledgers(self) -> list[ChangelogTable]:
        merges = {
            "responder_class": _get_highest_priority_class,
            "first_purchase": F.min,
        }
        clicks_schema = "crn string, user_id string, time_utc timestamp, segment string, is_product boolean"
        lines_schema = (
            "lylty_card_nbr string, start_txn_time timestamp, article_nbr string"
        )
        return [
            ChangelogTable(self.dataset, self.table, self.schema, merges=merges),
            ChangelogTable(
                self.dataset, f"{self.table}_clicks", clicks_schema, "time_utc"
            ),
            ChangelogTable(
                self.dataset, f"{self.table}_lines", lines_schema, "start_txn_time"
            ),
        ]

    def stream(self) -> DataFrame:
        return self.feed("ad_click").unionByName(
            self.feed("article_sales"), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (responders_table, clicks_table, lines_table), study = self.ledgers, self.study
        # Sales rows have a null device and click rows a null division, so each branch filters out the other feed.
        resolved_clicks = resolve_clicks(batch, study.sources["identity_map"])
        new_clicks = materialize(flag_product_clicks(resolved_clicks, study.group_ids))
        purchase_lines = get_purchase_lines(
            batch, study.sources["article_master"], study.settings.divisions
        )
        new_lines = materialize(purchase_lines.select(*BASKET_KEY, "article_nbr"))

        max_lag = study.band.closes
        prev_batch_id = batch_id - 1
        lookback_ranges = new_lines.select(
            shift_timestamp("start_txn_time", -max_lag), "start_txn_time"
        )
        stored_clicks = clicks_table.around(lookback_ranges, prev_batch_id)
        stored_lines = lines_table.around(
            new_clicks.select("time_utc", shift_timestamp("time_utc", max_lag)),
            prev_batch_id,
        )
        buyers = study.holders.join(
            new_lines.select("lylty_card_nbr").distinct(), "lylty_card_nbr", "semi"
        )
        clickers = study.holders.join(
            new_clicks.select("crn").distinct(), "crn", "semi"
        )
        responders = self._classify(
            materialize(
                filter_by_keys(stored_clicks, buyers.select("crn")).unionByName(
                    new_clicks
                )
            ),
            filter_by_keys(stored_lines, clickers.select("lylty_card_nbr")).unionByName(
                new_lines
            ),
        )
        for changelog, rows in (
            (responders_table, responders),
            (clicks_table, new_clicks),
            (lines_table, new_lines),
        ):
            changelog.add(rows, batch_id)

    def _classify(self, clicks: DataFrame, lines: DataFrame) -> DataFrame:
        study = self.study
        timestamped_clicks = add_click_instant(clicks)
        cards = study.holders.join(
            clicks.select("crn").distinct(), "crn", "semi"
        ).select("lylty_card_nbr")
        lines = materialize(
            filter_by_keys(
                filter_to_attribution_range(lines, timestamped_clicks, study.band),
                cards,
            )
        )
        baskets = (
            lines.drop("article_nbr").distinct().join(study.holders, "lylty_card_nbr")
        )
        first_purchases = (
            find_attributed_purchases(baskets, timestamped_clicks, study.band)
            .groupBy(utc_week_start("start_txn_time").alias("ref_dt"), "crn")
            .agg(F.min("start_txn_time").alias("first_purchase"))
        )
        responder_classes = classify_responders(
            clicks, lines, study.holders, study.group_articles, study.band
        )
        return responder_classes.join(first_purchases, CUSTOMER_WEEK_KEY)


def stream_responder_classes(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Replay the stored clicks and sales and return each week's responders with their class."""
    return ResponderClassesJob.replay(spark, data_dir, dataset)


def _get_highest_priority_class(responder_class: str) -> Column:
    precedence = F.array_position(
        F.lit(list(RESPONDER_CLASSES)), F.col(responder_class)
    )
    return F.min_by(responder_class, precedence)
