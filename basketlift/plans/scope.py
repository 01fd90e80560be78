"""What a report, an audit or a model looks at."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from basketlift.config import Settings, load_settings
from basketlift.functions.timeline import utc_week_start
from basketlift.plans.job import LiftJob
from basketlift.plans.study import SearchAdStudy
from basketlift.sources.dataset import Dataset
from basketlift.sources.tables import Sources
from basketlift.weeks import ALL_WEEKS, Weeks


@dataclass(frozen=True)
class Scope:
    """Some weeks, one banner's settings and, in `stored_in`, the dataset of finished runs if any.

    With a dataset, its stage tables are read and not computed again, and all weeks means those that it
    has pairs for. A report is either `by_week` or of the `whole_period`.
    """

    weeks: Weeks = ALL_WEEKS
    settings: Settings = field(default_factory=load_settings)
    stored_in: str | None = None

    def sources(self, spark: SparkSession, data_dir: str) -> Sources:
        """The whole source tables, at the locations that the settings give."""
        return Sources.open(spark, data_dir, self.settings)

    def study(self, spark: SparkSession, data_dir: str) -> SearchAdStudy:
        """The search-ad study; fails if the dataset lacks the pairs of its weeks."""
        study = SearchAdStudy.open(
            spark, data_dir, self.narrowed(spark).weeks, self.settings
        )
        if self.stored_in is None:
            return study
        job = LiftJob(study, Dataset.at(spark, self.stored_in))
        study.pairs = job.stored("match")
        return job.restore()

    def narrowed(self, spark: SparkSession) -> Scope:
        """The scope with the weeks of its dataset in place of all weeks, unless a run has stored all."""
        if self.stored_in is None or self.weeks != ALL_WEEKS:
            return self
        study = SearchAdStudy(self.sources(spark, self.stored_in), self.settings)
        job = LiftJob(study, Dataset.at(spark, self.stored_in))
        return (
            self
            if job.covers("match")
            else replace(self, weeks=job.covered("match") or ALL_WEEKS)
        )

    def unstored(self) -> Scope:
        """The scope without its dataset, for a report that uses no stage and must not be cut to its weeks."""
        return replace(self, stored_in=None)

    def widened(self, before: int = 0, after: int = 0) -> Scope:
        """The scope with some more weeks to look back on or ahead to, all read from the sources."""
        return Scope(self.weeks.widened(before, after), self.settings)

    def with_settings(self, **changes: object) -> Scope:
        """The scope under other rules, to which stored stages do not apply."""
        return Scope(self.weeks, replace(self.settings, **changes))


FULL_SCOPE = Scope()

Report = Callable[..., DataFrame]


def scoped_by_week(time: str | None = None) -> Callable[[Report], Report]:
    """Marks a report whose rows belong to the week in `ref_dt`, or to that of the timestamp `time`.

    For some weeks, it returns just the rows that it has for them among all weeks. One that needs other
    weeks' data for that reads them through a wider scope, and the rows of those weeks are dropped here.
    """

    def with_week(rows: DataFrame) -> DataFrame:
        return rows.withColumn("ref_dt", utc_week_start(time)) if time else rows

    def decorate(report: Report) -> Report:
        @wraps(report)
        def scoped(spark: SparkSession, *args, **kwargs) -> DataFrame:
            given = inspect.signature(report).bind(spark, *args, **kwargs).arguments
            scope = given.get("scope", FULL_SCOPE).narrowed(spark)
            rows = report(**{**given, "scope": scope})
            return with_week(rows).filter(scope.weeks.selects()).select(rows.columns)

        scoped.with_week = with_week
        return scoped

    return decorate


def whole_period(report: Report) -> Report:
    """Marks a report that has no meaning for single weeks, and has it refuse them."""

    @wraps(report)
    def scoped(*args, **kwargs) -> DataFrame:
        if (
            inspect.signature(report)
            .bind(*args, **kwargs)
            .arguments.get("scope", FULL_SCOPE)
            .weeks.mondays
        ):
            raise ValueError(
                f"{report.__name__} covers the whole period and takes no week"
            )
        return report(*args, **kwargs)

    scoped.with_week = None
    return scoped


def store_report(
    report: Report, data_dir: str, dataset: Dataset, scope: Scope
) -> DataFrame:
    """Store a report in a table of its name, and return that. Weeks outside the scope stay as they are."""
    options = (
        {"dataset": dataset.root}
        if "dataset" in inspect.signature(report).parameters
        else {}
    )
    name = report.__name__
    rows = report(dataset.spark, data_dir, scope=scope, **options)
    if report.with_week is None:
        return dataset.replace(name, rows)
    dataset.replace_weeks(
        name, report.with_week(rows), scope.weeks.mondays or dataset.weeks(name)
    )
    return dataset.read(name)
