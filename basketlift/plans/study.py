"""Studies that connect the stages of a lift measurement to the source tables.

Every result is a lazily evaluated property, so a job computes only what it uses. Results with several
downstream consumers are materialized. Assigning to a property substitutes a stored table for that step,
which is how a weekly run resumes.
"""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from operator import attrgetter
from threading import Lock
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.config import Settings, load_settings
from basketlift.functions.money import cast_decimals_to_double
from basketlift.functions.timeline import DAY, WEEK, utc_week_start
from basketlift.operators.bands import Band
from basketlift.operators.salting import hint_shuffle_hash
from basketlift.plans.spend_store import SpendSnapshot, filter_loaded_after
from basketlift.session import map_concurrently
from basketlift.sources.scratch import materialize, materialize_table
from basketlift.sources.tables import Sources
from basketlift.sources.tally import ObservedMetrics
from basketlift.stages.arrivals import (
    BOUGHT,
    CLICKED,
    TRADED,
    InputWindow,
    WeeklyInputs,
    count_click_arrivals,
    sales_arrivals,
)
from basketlift.stages.attribution import (
    add_click_instant,
    classify_responders,
    filter_to_attribution_range,
)
from basketlift.stages.catalog import (
    expand_groups,
    invalid_patterns,
    get_listing_paths,
    parse_groups,
)
from basketlift.stages.checksums import WeeklyChecksums
from basketlift.stages.clicks import (
    build_click_details,
    flag_product_clicks,
    resolve_clicks,
)
from basketlift.stages.cohorts import (
    CUSTOMER_WEEK_KEY,
    MAX_LOOKBACK_DAYS,
    get_campaign_weeks,
    select_control_members,
    hint_member_hash_join,
    held_out_weeks,
    filter_to_matching_weeks,
    select_target_members,
    get_weekly_scores,
    get_weekly_segments,
    window_features,
    with_earlier_spend,
    with_segment,
    add_window_features,
)
from basketlift.stages.lift import (
    compute_lift_per_customer,
    paired_spend,
    get_reported_match_rates,
    build_weekly_report,
)
from basketlift.stages.matching import (
    match_nearest,
    get_pair_members,
    get_rank_columns,
    build_ranked_pool,
    count_unknown_segments,
)
from basketlift.stages.purchases import (
    get_active_cardholders,
    get_click_weeks,
    compute_clicker_spend,
    aggregate_by_customer,
    get_purchase_lines,
)
from basketlift.stages.spend import (
    aggregate_daily_spend_bounded,
    materialize_daily_spend,
    aggregate_daily_spend,
    spend_by_week,
)
from basketlift.weeks import ALL_WEEKS, Weeks

log = logging.getLogger(__name__)

SPEND_SOURCES = ("article_sales", "card_detail")
COHORT_SOURCES = (*SPEND_SOURCES, "customer_value", "control_group", "campaign_sales")


class step(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block.

    A step marked with `Study.share` is also materialized. A step delegated to another study is computed
    and cached on that study, the first time either one accesses it.
    """

    def __get__(self, study, owner=None):
        if study is None:
            return self
        if self.attrname in study._lenders:
            return getattr(study._lenders[self.attrname], self.attrname)
        with vars(study).setdefault(f"_{self.attrname}_lock", Lock()):
            result = super().__get__(study, owner)
            if self.attrname in study._shared:
                result = vars(study)[self.attrname] = materialize_table(result)
            return result


@dataclass
class Study(ABC):
    """Base class for comparing treated customers with matched controls.

    Subclasses define the `treated` customers, the `report` that aggregates their lift, the sources those
    two read, and `working_tables`, which maps table names to the steps stored for analysts to inspect.
    `shared_steps` feed both the working tables and `treated`, and are computed once when all are stored.

    With `stored_spend`, spend is computed from raw sales only for loads after its watermark. `bucketed`
    indicates that stored stages are bucketed by customer, and enables joins that avoid a shuffle.

    `labels` name groups of divisions whose sales are measured separately in the same passes. They are
    propagated as far as the search-ad `cohorts`; see `plans.banners`.
    """

    sources: Sources
    settings: Settings
    weeks: Weeks = ALL_WEEKS
    stored_spend: SpendSnapshot | None = None
    bucketed: bool = False
    labels: Mapping[str, Column] = field(default_factory=dict, compare=False)
    _shared: frozenset[str] = field(default=frozenset(), init=False, repr=False)
    _lenders: Mapping[str, Study] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    name: ClassVar[str]
    treatment_sources: ClassVar[tuple[str, ...]]
    treatment_settings: ClassVar[tuple[str, ...]] = ()
    report_sources: ClassVar[tuple[str, ...]] = ("campaign_sales",)
    shared_steps: ClassVar[tuple[str, ...]] = ()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        weeks: Weeks = ALL_WEEKS,
        settings: Settings | None = None,
    ) -> Self:
        """Create a study over the tables in `data_dir` without reading any data."""
        settings = settings or load_settings()
        return cls(Sources.open(spark, data_dir, settings), settings, weeks)

    def sibling(self, kind: type[Study]) -> Study:
        """Create a study of type `kind` over the same sources and weeks, reusing this one's spend aggregates."""
        other = kind(self.sources, self.settings, self.weeks, self.stored_spend)
        other.spend_history = self.spend_history
        for name in filter(self.holds, ("week_spend", "scored_held_out")):
            setattr(other, name, getattr(self, name))
        return other

    @property
    @abstractmethod
    def treated(self) -> DataFrame:
        """One row per treated (`ref_dt`, `crn`); any extra columns are passed through to `history`."""

    @property
    @abstractmethod
    def report(self) -> DataFrame:
        """The metrics to publish, by `ref_dt`."""

    @property
    def treatment_reach(self) -> list[InputWindow]:
        """The input windows of clicks and sales that determine who is treated in a week."""
        return [InputWindow(BOUGHT)]

    @property
    def working_tables(self) -> Mapping[str, str]:
        return {}

    @property
    def feeds(self) -> list[str]:
        """The study's sources that can have late-arriving rows."""
        return ["article_sales", *{"ad_click"}.intersection(self.treatment_sources)]

    @property
    def tracked(self) -> list[str]:
        """The study's sources that are configured for change detection."""
        used_sources = {*self.treatment_sources, *COHORT_SOURCES, *self.report_sources}
        return sorted(used_sources.intersection(self.settings.tracked_sources))

    def holds(self, name: str) -> bool:
        """Return whether a step has already been computed or assigned."""
        return name in vars(self)

    def share(self, name: str) -> None:
        """Mark a normally single-use step to be materialized on first access, so that it can be reused."""
        self._shared |= {name}

    def describe_cohorts_together(self) -> None:
        """Derive `targets` and `controls` from `cohorts`, which saves a pass when both are needed."""
        self.targets = self.cohorts.filter("is_target").drop("is_target")
        self.controls = self.cohorts.filter("NOT is_target").drop("is_target")

    def together(self, *steps: str) -> list[DataFrame]:
        """Compute the named steps concurrently and return their results."""
        return map_concurrently(
            self.sources.spark, lambda name: getattr(self, name), steps
        )

    @property
    def band(self) -> Band:
        """The attribution window: how long after a click or session a purchase is attributed to it."""
        return Band.hours(self.settings.attribution_hours)

    @property
    def lead_days(self) -> int:
        """The number of days before a week in which a click or session can still affect its attribution."""
        return math.ceil(self.settings.attribution_hours / 24)

    @step
    def inputs(self) -> WeeklyInputs:
        """The `feeds` rows that each week depends on for its treatment, lookback window and in-week spend."""
        txn_time_filter = self.weeks.spans_time("start_txn_time")
        txn_date_filter = self.weeks.spans_date("start_txn_date", MAX_LOOKBACK_DAYS)
        arrivals = sales_arrivals(
            self._unstored_sales.filter(txn_time_filter | txn_date_filter)
        )
        if self.stored_spend:
            arrivals = arrivals.union(self.stored_spend.arrivals)
        if "ad_click" in self.feeds:
            arrivals = arrivals.unionByName(
                count_click_arrivals(self.click_feed), allowMissingColumns=True
            )
        input_windows = (
            self.treatment_reach,
            [InputWindow(TRADED, -MAX_LOOKBACK_DAYS, -1)],
            [InputWindow(TRADED)],
        )
        return WeeklyInputs(arrivals, input_windows, self.weeks)

    @step
    def checksums(self) -> WeeklyChecksums:
        """Checksums of the rows that each week reads from the `tracked` sources."""
        lead_days = (
            self.lead_days if "attribution_hours" in self.treatment_settings else 0
        )
        return WeeklyChecksums(
            {name: self.sources[name] for name in self.tracked}, lead_days
        )

    @step
    def holders(self) -> DataFrame:
        """The mapping of active cards to customers."""
        return get_active_cardholders(self.sources["card_detail"])

    @step
    def lines(self) -> DataFrame:
        """The purchase lines in the study's weeks."""
        sales = self.sources["article_sales"].filter(
            self.weeks.spans_time("start_txn_time")
        )
        articles = self.sources["article_master"]
        return get_purchase_lines(sales, articles, self.settings.divisions)

    @step
    def baskets(self) -> DataFrame:
        """`lines` aggregated by customer and transaction time."""
        return aggregate_by_customer(self.lines, self.holders, "start_txn_time")

    @step
    def spend_history(self) -> DataFrame:
        """Daily spend for the study's weeks and, in a separate partition, their lookback window."""
        in_weeks = self.weeks.spans_date("ref_dt").alias("in_weeks")
        sales = self._unstored_sales.filter(
            self.weeks.spans_date("start_txn_date", MAX_LOOKBACK_DAYS)
        )
        daily_spend = aggregate_daily_spend_bounded(
            sales, self.sources["card_detail"], self.settings.divisions, **self.labels
        )
        # `ALL_WEEKS` has no separate lookback window, so a partitioned write would only add a needless sort.
        partition_by = [] if self.weeks == ALL_WEEKS else ["in_weeks"]
        if not self.stored_spend:
            return materialize_daily_spend(
                daily_spend.select("*", in_weeks), *partition_by
            )
        metrics = ObservedMetrics(daily_spend, rows=F.count("*"))
        new_spend = materialize_daily_spend(
            metrics.rows.select("*", in_weeks), *partition_by
        )
        stored_spend = self.stored_spend.days_before(
            self.weeks, MAX_LOOKBACK_DAYS
        ).select("*", in_weeks)
        # Skip the union when there are no new rows, because it would lose the stored table's bucketing.
        return stored_spend.union(new_spend) if metrics["rows"] else stored_spend

    def daily_spend(self, lead_days: int = 0) -> DataFrame:
        """Return daily spend for the weeks and the `lead_days` before them, reusing `spend_history` if possible."""
        if self.holds("spend_history") and not lead_days:
            return self.spend_history.filter("in_weeks")
        new_spend = self._unstored_spend(lead_days)
        snapshot = self.stored_spend
        return (
            new_spend.union(snapshot.days_before(self.weeks, lead_days))
            if snapshot
            else new_spend
        )

    @step
    def own_days(self) -> DataFrame:
        """`spend_history` filtered to the study's weeks."""
        return self.spend_history.filter("in_weeks").filter(self.weeks.selects())

    @step
    def week_spend(self) -> DataFrame:
        """Spend per customer, week and channel."""
        return materialize_table(spend_by_week(self.daily_spend()))

    def spend_of(self, customer_weeks: DataFrame) -> DataFrame:
        """Return `week_spend` for the given (`ref_dt`, `crn`) keys only, without aggregating other weeks."""
        weekly_spend = (
            self.week_spend
            if self.holds("week_spend")
            else spend_by_week(self.daily_spend())
        )
        return materialize_table(
            filter_to_matching_weeks(weekly_spend, customer_weeks).join(
                customer_weeks, CUSTOMER_WEEK_KEY, "left_semi"
            )
        )

    @step
    def segments(self) -> DataFrame:
        """Each scored customer's value segment per week."""
        return get_weekly_segments(self._scores)

    @step
    def campaigns(self) -> DataFrame:
        """The customers reached by other campaigns, with the sales attributed to those campaigns."""
        campaign_sales = self.sources["campaign_sales"].filter(
            self.weeks.spans_date("fw_start_date")
        )
        return get_campaign_weeks(campaign_sales)

    @step
    def held_out(self) -> DataFrame:
        """The customers who made a purchase while in the marketing holdout group."""
        return held_out_weeks(self.own_days, self.sources["control_group"])

    @step
    def scored_held_out(self) -> DataFrame:
        """The (`ref_dt`, `crn`) keys of `held_out` in weeks with segment data; other weeks have no controls."""
        daily_spend = filter_to_matching_weeks(self.own_days, self._codes)
        held_out = held_out_weeks(
            daily_spend, self.sources["control_group"], *self.labels
        )
        return materialize_table(held_out.select(*CUSTOMER_WEEK_KEY, *self.labels))

    @step
    def targets(self) -> DataFrame:
        """The treated customers with their segment and prior-spend features."""
        treated, _ = self.together("treated", "spend_history")
        return self._describe(select_target_members(treated), self.bucketed).drop(
            "is_target"
        )

    @step
    def controls(self) -> DataFrame:
        """The holdout buyers who were neither treated nor in another campaign, with features as for `targets`."""
        treated_step = "targets" if self.holds("targets") else "treated"
        held_out, treated = self.together("scored_held_out", treated_step)
        members = select_control_members(held_out, treated, self.campaigns)
        return self._describe(members, self.bucketed).drop("is_target")

    @step
    def members(self) -> DataFrame:
        """The union of treated customers and unexposed holdout buyers, flagged by `is_target`."""
        held_out, treated = self.together("scored_held_out", "treated")
        return select_target_members(treated).union(
            select_control_members(held_out, treated, self.campaigns)
        )

    @step
    def cohorts(self) -> DataFrame:
        """`targets` and `controls` flagged by `is_target`, computed in a single pass over the spend data."""
        return materialize_table(self._describe(self.members))

    @step
    def pool(self) -> DataFrame:
        """The matching input: aligned cohorts with exact feature ranks."""
        ranked = build_ranked_pool(self.cohorts, self.settings.matching)
        if "cvm" not in ranked.columns:
            return materialize_table(ranked)
        metrics = ObservedMetrics(ranked, unknown=count_unknown_segments())
        pool = materialize_table(metrics.rows)
        unknown_count = metrics["unknown"]
        level = logging.WARNING if unknown_count else logging.INFO
        log.log(level, "%d segment codes could not be encoded", unknown_count)
        return pool

    @step
    def ranks(self) -> DataFrame:
        """`pool` with its feature ranks as named numeric columns."""
        rank_columns = get_rank_columns(self.settings.matching.features)
        return self.pool.select("ref_dt", "crn", "is_target", "cvm", *rank_columns)

    @step
    def pairs(self) -> DataFrame:
        """Each target matched to its nearest control."""
        return materialize(match_nearest(self.pool, self.settings.matching))

    @step
    def pair_spend(self) -> DataFrame:
        """`week_spend` for the targets and controls in `pairs`."""
        return self.spend_of(get_pair_members(self.pairs))

    @step
    def history(self) -> DataFrame:
        """Target and control spend for each matched pair."""
        return paired_spend(self.pairs, self.pair_spend, self.treated, self.bucketed)

    @step
    def lift(self) -> DataFrame:
        """Each treated customer's incremental spend over their matched control."""
        return compute_lift_per_customer(self.history, self.campaigns, self.bucketed)

    def _describe(self, members: DataFrame, bucketed: bool = False) -> DataFrame:
        wide_condition = "false" if self.settings.uniform_features else "is_target"
        segmented = with_segment(members, self._codes, bucketed)
        features = with_earlier_spend(
            hint_member_hash_join(segmented, bucketed),
            self.spend_history,
            wide_condition,
            *self.labels,
        )
        if windows := window_features(self.settings.matching.features):
            return add_window_features(
                features, spend_by_week(self.spend_history), windows
            )
        return features

    @property
    def _scores(self) -> DataFrame:
        return self.sources["customer_value"].filter(
            self.weeks.spans_date("pw_end_date")
        )

    @property
    def _codes(self) -> DataFrame:
        return (
            self.segments if self.holds("segments") else get_weekly_scores(self._scores)
        )

    @property
    def _unstored_sales(self) -> DataFrame:
        watermark = self.stored_spend.loaded_through if self.stored_spend else None
        return filter_loaded_after(self.sources["article_sales"], watermark)

    def _unstored_spend(self, lead_days: int) -> DataFrame:
        sales = self._unstored_sales.filter(
            self.weeks.spans_date("start_txn_date", lead_days)
        )
        return aggregate_daily_spend(
            sales, self.sources["card_detail"], self.settings.divisions
        )


class SearchAdStudy(Study):
    """A lift study of search ads, where treated customers are those who purchased after clicking an ad."""

    name = "search"
    treatment_sources = (
        "ad_click",
        "ad_product_group",
        "article_master",
        "article_sales",
        "card_detail",
        "identity_map",
        "product_advertised",
    )
    treatment_settings = ("attribution_hours", "group_matching")
    report_sources = ("campaign_sales", "advertiser_match_rate")
    shared_steps = ("clicker_lines",)

    @property
    def treatment_reach(self) -> list[InputWindow]:
        return [InputWindow(CLICKED, -self.lead_days), InputWindow(BOUGHT)]

    @property
    def working_tables(self) -> Mapping[str, str]:
        tables = ["group_paths", "advertised_paths", "group_products", "product_spend"]
        if self.settings.group_matching == "pattern":
            tables.append("invalid_patterns")
        return {
            "click_products": "weekly_click_products",
            **{name: name for name in tables},
        }

    def take_clicks_from(self, other: SearchAdStudy) -> None:
        """Reuse another study's product catalog, clicks and `inputs` where identical, as for most banners."""
        get_reuse_key = attrgetter(
            "sources", "weeks", "lead_days", "settings.group_matching"
        )
        if other is not self and get_reuse_key(other) == get_reuse_key(self):
            click_steps = [
                "clicks",
                "resolved_clicks",
                "group_products",
                "group_articles",
            ]
            # Stored spend has its own banner-specific arrival counts, so `inputs` cannot be reused with it.
            input_steps = [] if self.stored_spend or other.stored_spend else ["inputs"]
            self._lenders = dict.fromkeys(click_steps + input_steps, other)

    @step
    def group_paths(self) -> DataFrame:
        """The ad product groups with their parsed conditions."""
        return materialize_table(parse_groups(self.sources["ad_product_group"]))

    @step
    def advertised_paths(self) -> DataFrame:
        """The advertised products with their paths."""
        return get_listing_paths(self.sources["product_advertised"])

    @step
    def group_matches(self) -> DataFrame:
        """The products matched by each group definition, with one row per matching path."""
        match_mode = self.settings.group_matching
        return expand_groups(
            self.group_paths, self.advertised_paths, match_mode, distinct=False
        )

    @step
    def group_products(self) -> DataFrame:
        """The deduplicated `group_matches`."""
        return materialize_table(self.group_matches.distinct())

    @step
    def invalid_patterns(self) -> DataFrame:
        """The group paths that match nothing because they are invalid regular expressions."""
        return invalid_patterns(self.group_paths)

    @step
    def group_articles(self) -> DataFrame:
        """The group-to-product mapping as (`group_id`, `article_nbr`), named to join with purchases.

        May contain duplicates. The rows compress so well that Spark may underestimate their size and
        broadcast too much data, so joins need an explicit hint.
        """
        select_exprs = "group_id", "product_id AS article_nbr"
        if self.holds("group_products"):
            return self.group_products.selectExpr(*select_exprs)
        return materialize_table(self.group_matches.selectExpr(*select_exprs))

    @step
    def group_ids(self) -> DataFrame:
        """The IDs of groups that match at least one product."""
        return self.group_articles.select("group_id").distinct()

    @step
    def click_feed(self) -> DataFrame:
        """The raw clicks in the study's weeks and the `lead_days` before them."""
        return self.sources["ad_click"].filter(
            self.weeks.spans_time("event_time", self.lead_days)
        )

    @step
    def resolved_clicks(self) -> DataFrame:
        """The deduplicated clicks, resolved to customers."""
        return materialize_table(
            resolve_clicks(self.click_feed, self.sources["identity_map"])
        )

    @step
    def clicker_cards(self) -> DataFrame:
        """`holders` filtered to customers who clicked."""
        clickers = self.resolved_clicks.select("crn").distinct()
        return materialize_table(
            self.holders.join(hint_shuffle_hash(clickers), "crn", "left_semi")
        )

    @step
    def clicker_lines(self) -> DataFrame:
        """The `lines` of customers who clicked, in the weeks that overlap the clicks' attribution range."""
        sales = self.sources["article_sales"].filter(
            self.weeks.spans_time("start_txn_time")
        )
        if self.weeks == ALL_WEEKS:
            padded_band = Band(-WEEK, self.lead_days * DAY + WEEK)
            sales = filter_to_attribution_range(
                sales, add_click_instant(self.resolved_clicks), padded_band
            )
        articles = self.sources["article_master"]
        return get_purchase_lines(
            sales, articles, self.settings.divisions, self.clicker_cards, **self.labels
        )

    @step
    def clicker_baskets(self) -> DataFrame:
        """`clicker_lines` aggregated by customer and transaction time."""
        return aggregate_by_customer(self.clicker_lines, self.holders, "start_txn_time")

    @step
    def clicker_articles(self) -> DataFrame:
        """`clicker_lines` aggregated by customer, transaction time and article."""
        return aggregate_by_customer(
            self.clicker_lines, self.holders, "start_txn_time", "article_nbr"
        )

    @step
    def clicks(self) -> DataFrame:
        """`resolved_clicks` with an `is_product` flag."""
        return materialize_table(
            flag_product_clicks(*self.together("resolved_clicks", "group_ids"))
        )

    @step
    def click_products(self) -> DataFrame:
        """Each click joined to every product in its group, for all weeks that overlap `click_feed`."""
        full_weeks_filter = self.weeks.spans_time(
            "event_time", 7 * math.ceil(self.lead_days / 7)
        )
        return build_click_details(
            self.sources["ad_click"].filter(full_weeks_filter),
            self.sources["identity_map"],
            self.group_products,
            self.sources["article_master"],
            self.settings.divisions,
        )

    @step
    def weekly_click_products(self) -> DataFrame:
        """`click_products` with the week of the click as `ref_dt`."""
        return self.click_products.withColumn("ref_dt", utc_week_start("time_utc"))

    @step
    def product_spend(self) -> DataFrame:
        """Customers' spend in the weeks around their product clicks."""
        click_weeks = get_click_weeks(self.clicks.filter("is_product"), self.lead_days)
        return cast_decimals_to_double(
            compute_clicker_spend(self.clicker_lines, self.holders, click_weeks)
        )

    @step
    def treated(self) -> DataFrame:
        clicks, lines = self.together("clicks", "clicker_lines")
        responders = classify_responders(
            clicks,
            lines,
            self.clicker_cards,
            self.group_articles,
            self.band,
            *self.labels,
        )
        return materialize_table(responders.filter(self.weeks.selects()))

    @step
    def match_rates(self) -> DataFrame:
        """The share of the audience that the ad platform identified, per week."""
        return get_reported_match_rates(
            self.sources["advertiser_match_rate"], self.settings.advertiser
        )

    @step
    def report(self) -> DataFrame:
        return build_weekly_report(self.lift, self.match_rates)
