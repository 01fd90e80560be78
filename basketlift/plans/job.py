"""The weekly job: seven study stages, each writing a week-partitioned table for downstream stages."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.config import MatchSettings
from basketlift.functions.money import cast_decimals_to_double
from basketlift.plans.builds import (
    BuildRecord,
    BuildManifest,
    StageStatus,
    require_fresh,
)
from basketlift.plans.spend_store import SpendStore
from basketlift.plans.study import COHORT_SOURCES, SPEND_SOURCES, Study
from basketlift.session import map_concurrently
from basketlift.sources.csv_files import read_csv_header, read_csv
from basketlift.sources.dataset import Dataset, MissingTableError, collect_weeks
from basketlift.sources.scratch import materialize
from basketlift.stages.cohorts import window_features
from basketlift.stages.matching import combine_cohorts, export_columns
from basketlift.weeks import ALL_WEEKS, Weeks

log = logging.getLogger(__name__)

# Tables at customer-week grain, bucketed by customer when stored in a database.
_BUCKETED_TABLES = ("attribution", "target", "control", "match", "history")
# Large detail tables that are already evenly partitioned, so they are written without another shuffle.
_REBALANCED_TABLES = ("click_products", "product_spend")
# Every click on a group repeats its product list, and Snappy compresses such long repeats poorly.
_CODECS = {"click_products": "zstd"}


@dataclass(frozen=True)
class Stage:
    """A stage definition: the study property it stores, its upstream stages, sources and input layer."""

    result: str
    needs: Sequence[str] = ()
    sources: Sequence[str] = ()
    layer: int = 2


STAGES = {
    "attribution": Stage("treated", layer=0),
    "target": Stage(
        "targets", ["attribution"], [*SPEND_SOURCES, "customer_value"], layer=1
    ),
    "control": Stage("controls", ["target"], COHORT_SOURCES),
    "match": Stage("pairs", ["target", "control"]),
    "history": Stage("history", ["attribution", "match"], SPEND_SOURCES),
    "report": Stage("report", ["history"]),
    "publish": Stage("report", ["report"]),
}


@dataclass(frozen=True)
class LiftJob:
    """Writes a study to a dataset. Each stage overwrites only the partitions for the study's weeks.

    `run` executes stages in order from stored tables. The `store_*` methods execute one stage and
    compute any dependencies that the study has not cached. All validate their sources first and record
    build metadata for each week.
    """

    study: Study
    dataset: Dataset

    def __post_init__(self) -> None:
        self.study.bucketed = self.dataset.database is not None
        if self.study.settings.stored_spend and not self.study.stored_spend:
            self.study.stored_spend = SpendStore(
                self.dataset, self.study.settings
            ).read()

    def run(self, skip: Collection[str] = ()) -> dict[str, DataFrame]:
        """Run all stages except those in `skip`, and return their output tables by stage name.

        Skipping trailing stages stops the run early. Any other skipped stage must be stored and fresh for
        every week. Freshness, stage names and source columns are validated before anything is written. A
        failed stage aborts the run and leaves the earlier tables in place so it can be resumed.
        """
        pending = get_stages_to_run(STAGES, skip)
        order = list(STAGES)
        self.reuse(
            *[
                stage
                for stage in order[: order.index(pending[-1]) if pending else 0]
                if stage in skip
            ]
        )
        return self.store(pending)

    def run_only(self, stage: str) -> DataFrame:
        """Run a single stage from its stored upstream tables, which must be fresh."""
        self.reuse(*STAGES[stage].needs)
        return self.store([stage])[stage]

    def reuse(self, *stages: str) -> None:
        """Load stored stage outputs into the study; raise, naming stage and week, if any is missing or stale."""
        if stages:
            require_fresh(self.audit(*stages))
        for stage in stages:
            self._hand_over(
                stage,
                self.dataset.read(self.table(stage)).filter(self.study.weeks.selects()),
            )

    def audit(self, *roles: str, weeks: Sequence[date] = ()) -> list[StageStatus]:
        """Return each table's status for `weeks`, defaulting to the study's weeks or every week with sales.

        For a week that was never built, late rows are those loaded after these tables' latest watermark.
        """
        inputs = self.study.inputs
        records_by_role = {role: self.builds(role).finished for role in roles}
        watermarks = (
            record.built_through
            for records in records_by_role.values()
            for record in records.values()
        )
        max_watermark = max(filter(None, watermarks), default=date.min)
        statuses = []
        for role, records in records_by_role.items():
            stage = self._stage_of(role)
            for week in weeks or self.study.weeks.mondays or sorted(inputs.sold_weeks):
                load_counts = inputs.by_load_date(week, STAGES[stage].layer)
                if week not in records:
                    load_counts = Counter(
                        {
                            day: count
                            for day, count in load_counts.items()
                            if day > max_watermark
                        }
                    )
                current_state = (
                    self._settings_of(stage),
                    load_counts,
                    self._checksums_of(stage, week),
                )
                statuses.append(
                    StageStatus.of(week, role, records.get(week), *current_state)
                )
        return statuses

    def store(self, stages: Collection[str]) -> dict[str, DataFrame]:
        """Write the given stages in pipeline order, computing any uncached intermediate stages."""
        self.check_sources(*stages)
        concurrent_steps = ["spend_history"] if "target" in stages else []
        actions = {
            "attribution": lambda: self.store_treated(concurrent_steps),
            "target": self.store_targets,
            "control": self.store_controls,
            "match": self._match_own_cohorts,
            "history": self.store_history,
            "report": self.store_report,
            "publish": lambda: self.publish(self.study.report),
        }
        # Combining the cohorts in one table would lose the bucketing that avoids shuffling stored spend.
        needs_buckets = self.study.bucketed and self.study.stored_spend
        tables = {}
        for stage in (stage for stage in STAGES if stage in stages):
            log.info("running stage %s", stage)
            if stage == "target" and "control" in stages and not needs_buckets:
                self.study.describe_cohorts_together()
            tables[stage] = actions[stage]()
        return tables

    def restore(self) -> Study:
        """Load every stage output that is stored for the study's weeks into the study, and return it."""
        tables = {
            stage: self.stored(stage)
            for stage in STAGES
            if stage != "publish" and self.covers(stage)
        }
        for stage, df in tables.items():
            self._hand_over(stage, df)
        if {"target", "control"} <= set(tables):
            self.study.cohorts = combine_cohorts(
                tables["target"], tables["control"], self._matching
            )
        return self.study

    def check_sources(self, *stages: str) -> None:
        """Validate that the sources these stages would read have their declared columns."""
        audited_sources = [*self.study.feeds, *self.study.tracked]
        source_names = {
            name
            for stage in stages
            for name in (*self._sources_of(stage), *audited_sources)
        }
        self.study.sources.check(sorted(source_names))

    def table(self, role: str) -> str:
        """Return the name of a stage or working table, namespaced by banner and study type."""
        settings = self.study.settings
        return f"{settings.table_prefix}_{self.study.name}_{settings.tables.get(role, role)}"

    def builds(self, role: str) -> BuildManifest:
        """Load a table's build manifest."""
        return BuildManifest.of(self.dataset, self.table(role))

    def covered(self, role: str) -> Weeks | None:
        """Return a table's completed weeks, including empty ones, or None if there are none."""
        finished = self.builds(role).finished
        return Weeks.of(finished) if finished else None

    def covers(self, role: str) -> bool:
        """Return whether a table has all the study's weeks. `ALL_WEEKS` requires a completed full run."""
        manifest = self.builds(role)
        if self.study.weeks == ALL_WEEKS:
            return manifest.has_all_weeks and manifest.finished == manifest.weeks
        return set(self.study.weeks.mondays) <= set(manifest.finished)

    def stored(self, role: str) -> DataFrame:
        """Read the study's weeks from a stage table; raise `MissingTableError` if they are not all stored."""
        name = self.table(role)
        if not self.covers(role):
            raise MissingTableError(
                f"stage '{role}' has not stored these weeks in {self.dataset.path(name)}"
            )
        return self.dataset.read(name).filter(self.study.weeks.selects())

    def store_treated(self, concurrent_steps: Sequence[str] = ()) -> DataFrame:
        """Stage 1: write the treated customers and working tables, building `concurrent_steps` in parallel."""
        self.check_sources("attribution")
        for name in self.study.shared_steps:
            self.study.share(name)

        def compute_or_write(role: str) -> DataFrame:
            if role not in self.study.working_tables:
                return getattr(self.study, role)
            df = getattr(self.study, self.study.working_tables[role])
            if "ref_dt" in df.columns:
                return self.replace_weeks(role, df)
            return self.dataset.replace(self.table(role), df)

        roles = ["treated", *self.study.working_tables, *concurrent_steps, "inputs"]
        map_concurrently(self.dataset.spark, compute_or_write, roles)
        return self._store("attribution", self.study.treated)

    def store_targets(self) -> DataFrame:
        """Stage 2: write and export the target cohort."""
        return self._export("target", self._store("target", self._result("target")))

    def store_controls(self) -> DataFrame:
        """Stage 3: write and export the control cohort."""
        return self._export("control", self._store("control", self._result("control")))

    def match(
        self, targets: DataFrame | str, controls: DataFrame | str, role: str = "match"
    ) -> DataFrame:
        """Run stage 4 on caller-supplied cohorts, each a DataFrame or the path of a CSV export.

        No source is read, so late-arriving rows never make these pairs stale.
        """
        cohort_dfs = [self._cohort(cohort) for cohort in (targets, controls)]
        self.study.cohorts = combine_cohorts(*cohort_dfs, self._matching)
        return self._store_pairs(role, from_feeds=False)

    def store_pairs(self) -> DataFrame:
        """Stage 4: write the matched pairs and export their configured columns."""
        self._result("match")
        return self._store_pairs("match")

    def store_history(self) -> DataFrame:
        """Stage 5: write the matched pairs' spend and return the full history table."""
        history = self.replace_weeks(
            "history",
            _add_last_updated(cast_decimals_to_double(self._result("history"))),
        )
        self._hand_over("history", history.filter(self.study.weeks.selects()))
        return history

    def store_report(self) -> DataFrame:
        """Stage 6: write and export the report."""
        return self._export("report", self._store("report", self._result("report")))

    def publish(self, report: DataFrame, weeks: Weeks | None = None) -> DataFrame:
        """Stage 7: overwrite `weeks` (by default the study's) in the results table and return the table."""
        job = self.for_weeks(weeks) if weeks else self
        return job.replace_weeks(
            "publish", _add_last_updated(report.filter(job.study.weeks.selects()))
        )

    def for_weeks(self, weeks: Weeks) -> LiftJob:
        """Return a copy of this job for other weeks, with no cached results."""
        return LiftJob(replace(self.study, weeks=weeks), self.dataset)

    def continued_for(self, weeks: Weeks) -> LiftJob:
        """Like `for_weeks`, but reuse this run's input counts, checksums and pair spend if it includes `weeks`."""
        job = self.for_weeks(weeks)
        if weeks.mondays and all(week in self.study.weeks for week in weeks.mondays):
            for name in filter(self.study.holds, ("inputs", "checksums")):
                setattr(job.study, name, getattr(self.study, name))
            if self.study.holds("pair_spend"):
                job.study.pair_spend = self.study.pair_spend.filter(weeks.selects())
        return job

    def replace_weeks(self, role: str, rows: DataFrame, **options: object) -> DataFrame:
        """Overwrite the study's weekly partitions in one of the job's tables and return the full table.

        `options` are saved in each week's build record for use in rebuilds.
        """
        self._write(role, rows, options=options)
        return self.dataset.read(self.table(role), rows.schema)

    def _write(
        self,
        role: str,
        rows: DataFrame,
        from_feeds: bool = True,
        options: dict | None = None,
    ) -> int:
        """Overwrite the study's weekly partitions, update the manifest and return the number of rows written.

        A run over all weeks builds those that have sales or output rows, and preserves older partitions.
        """
        manifest = self.builds(role)
        stage = self._stage_of(role)
        is_full_run = self.study.weeks == ALL_WEEKS
        weeks = set(
            self.study.weeks.mondays or self._still_spanned(manifest.weeks, from_feeds)
        )
        if existing_weeks := weeks & set(manifest.weeks):
            manifest.save(
                {
                    week: replace(manifest.weeks[week], finished=False)
                    for week in existing_weeks
                }
            )

        write_options = {
            "bucket_by": "crn" if role in _BUCKETED_TABLES else None,
            "is_balanced": role in _REBALANCED_TABLES,
            "codec": _CODECS.get(role),
        }
        tasks = [
            lambda: self.dataset.replace_weeks(
                manifest.table, rows, weeks, **write_options
            ),
            lambda: self.study.inputs if from_feeds else None,
            lambda: self.study.checksums if from_feeds else None,
        ]
        write_result, inputs, _ = map_concurrently(self.dataset.spark, call, tasks)
        if is_full_run:
            weeks |= {
                *map(date.fromisoformat, write_result.partitions),
                *(inputs.sold_weeks if inputs else ()),
            }

        settings = self._settings_of(stage)

        def create_record(week: date) -> BuildRecord:
            if not inputs:
                return BuildRecord(settings)
            counts = inputs.by_load_date(week, STAGES[stage].layer)
            checksums = self._checksums_of(stage, week)
            return BuildRecord(
                settings,
                counts.total(),
                max(counts, default=None),
                options or {},
                checksums=checksums,
            )

        manifest.save({week: create_record(week) for week in weeks}, is_full_run)
        return write_result.rows

    def _result(self, stage: str) -> DataFrame:
        """Validate a stage's sources, then compute its output while counting its input rows concurrently."""
        self.check_sources(stage)
        return self.study.together(STAGES[stage].result, "inputs")[0]

    def _stage_of(self, role: str) -> str:
        """Return the stage whose settings and inputs apply to a table."""
        return (
            role
            if role in STAGES
            else "attribution" if role in self.study.working_tables else "report"
        )

    def _settings_of(self, stage: str) -> dict[str, object]:
        """Return the settings that affect a stage or any upstream stage, as JSON-serializable values."""
        settings = self.study.settings
        matching = self._matching
        search_params = ("neighbours", "slack", "recall", "tolerance", "seed")
        by_stage = {
            "attribution": {
                "divisions": sorted(settings.divisions),
                **{
                    name: getattr(settings, name)
                    for name in self.study.treatment_settings
                },
            },
            "target": {
                "uniform_features": settings.uniform_features,
                "window_features": sorted(window_features(matching.features)),
            },
            "match": {
                "weights": dict(
                    zip(matching.features, map(str, matching.feature_weights))
                ),
                "block_by": list(matching.block_by),
                **{name: getattr(matching, name) for name in search_params},
            },
            "report": {"advertiser": settings.advertiser},
        }
        return {
            name: value
            for upstream in _get_stages_through(stage)
            for name, value in by_stage.get(upstream, {}).items()
        }

    def _checksums_of(self, stage: str, week: date) -> dict[str, str]:
        """Return the checksums of the tracked sources read by a stage or any upstream stage."""
        source_names = {
            name
            for upstream in _get_stages_through(stage)
            for name in self._own_sources(upstream)
        }
        return self.study.checksums.of(week, source_names)

    def _match_own_cohorts(self) -> DataFrame:
        self.study.cohorts = combine_cohorts(
            self.study.targets, self.study.controls, self._matching
        )
        return self._store_pairs("match")

    def _store_pairs(self, role: str, from_feeds: bool = True) -> DataFrame:
        columns = export_columns(self.study.pairs, self._matching)
        pair_count = self._write(role, self.study.pairs, from_feeds)
        pairs = self.dataset.read(self.table(role), self.study.pairs.schema).filter(
            self.study.weeks.selects()
        )
        self._hand_over("match", pairs)
        self.dataset.export_csv(
            self.table(role), pairs.select(columns), header=self._matching.export_header
        )
        log.info("stored %d pairs", pair_count)
        return pairs

    @property
    def _matching(self) -> MatchSettings:
        return self.study.settings.matching

    def _sources_of(self, stage: str) -> Iterator[str]:
        """Yield the sources needed to compute a stage and its uncached upstream stages."""
        if self.study.holds(STAGES[stage].result) or (
            stage == "match" and self.study.holds("cohorts")
        ):
            return
        yield from self._own_sources(stage)
        for upstream in STAGES[stage].needs:
            yield from self._sources_of(upstream)

    def _own_sources(self, stage: str) -> Sequence[str]:
        study_sources = {
            "attribution": self.study.treatment_sources,
            "report": self.study.report_sources,
        }
        return study_sources.get(stage, STAGES[stage].sources)

    def _store(self, stage: str, rows: DataFrame) -> DataFrame:
        stored_df = self.replace_weeks(stage, rows).filter(self.study.weeks.selects())
        self._hand_over(stage, stored_df)
        return stored_df

    def _still_spanned(self, weeks: Collection[date], from_feeds: bool) -> list[date]:
        """Filter `weeks` to the date range of the sales feed, or of the cohorts if `from_feeds` is False."""
        if not weeks:
            return []
        input_weeks = (
            self.study.inputs.sold_weeks
            if from_feeds
            else collect_weeks(self.study.cohorts)
        )
        return [
            week
            for week in weeks
            if input_weeks and min(input_weeks) <= week <= max(input_weeks)
        ]

    def _hand_over(self, stage: str, df: DataFrame) -> None:
        setattr(self.study, STAGES[stage].result, df)

    def _export(self, stage: str, df: DataFrame) -> DataFrame:
        sort_cols = [column for column in ("ref_dt", "crn") if column in df.columns]
        self.dataset.export_csv(self.table(stage), df, sort_cols)
        return df

    def _cohort(self, cohort: DataFrame | str) -> DataFrame:
        if isinstance(cohort, str):
            spark = self.dataset.spark
            column_types = dict.fromkeys(self._matching.features, "double") | {
                "ref_dt": "date"
            }
            fields = [
                f"`{name}` {column_types.get(name, 'string')}"
                for name in read_csv_header(spark, cohort)
            ]
            cohort = materialize(read_csv(spark, cohort, ", ".join(fields)))
        return cohort.filter(self.study.weeks.selects())


def get_stages_to_run(stages: Collection[str], skip: Collection[str]) -> list[str]:
    """Return the stages not in `skip`; raise `ValueError` if `skip` names an unknown stage."""
    if unknown := sorted(set(skip) - set(stages)):
        raise ValueError(f"unknown stages {unknown}; choose from {list(stages)}")
    return [stage for stage in stages if stage not in skip]


def _get_stages_through(stage: str) -> list[str]:
    return list(STAGES)[: list(STAGES).index(stage) + 1]


def _add_last_updated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("last_updated", F.current_timestamp())
