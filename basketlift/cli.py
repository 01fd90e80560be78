"""Measure the extra sales that search ads and digital channels cause."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import SparkSession

from basketlift.config import ENVIRONMENTS, load_settings
from basketlift.models.scoring import score_weeks, train_models
from basketlift.plans.digital import DIGITAL_STAGES, DigitalJob
from basketlift.plans.freshness import audit_stages
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.restatement import STUDIES, restate_dataset
from basketlift.plans.scope import Scope, store_report
from basketlift.plans.spend_store import SpendStore
from basketlift.plans.study import SearchAdStudy
from basketlift.plans.weekly import create_search_ad_job
from basketlift.reports.diagnostics import diagnose
from basketlift.session import start_session
from basketlift.sources.catalog import validate_name
from basketlift.sources.dataset import Dataset
from basketlift.sources.tables import Sources
from basketlift.streaming.clicks import (
    ClickBurstsJob,
    ClickIngestJob,
    CustomerClicksJob,
)
from basketlift.streaming.responders import ResponderClassesJob
from basketlift.streaming.sales import RunningLiftJob, WeekChannelSpendJob
from basketlift.streaming.sessions import ClickSessionsJob
from basketlift.weeks import ALL_WEEKS, Weeks

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    job.table: job
    for job in (
        ClickIngestJob,
        CustomerClicksJob,
        ClickSessionsJob,
        ClickBurstsJob,
        WeekChannelSpendJob,
        ResponderClassesJob,
        RunningLiftJob,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments exit with status 2 before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = load_settings(
            args.environment,
            banner=args.banner,
            matching=args.matching,
            config_dir=args.config_dir,
        )
        args.weeks = (
            Weeks.parse(*args.week) if getattr(args, "week", None) else ALL_WEEKS
        )
        if args.database is not None:
            validate_name(args.database, "database")
    except (ValueError, OSError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or start_session(__package__), args)


def _run_measure(spark: SparkSession, args: argparse.Namespace) -> None:
    study = STUDIES[args.study].open(spark, args.sources, args.weeks, args.settings)
    job = LiftJob(study, _build_dataset(spark, args))
    if args.match_csv:
        job.match(*args.match_csv)
    elif args.only:
        job.run_only(args.only)
    else:
        job.run(args.skip)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    study = STUDIES[args.study].open(spark, args.sources, args.weeks, args.settings)
    findings_df = audit_stages(LiftJob(study, _build_dataset(spark, args)))
    print(*findings_df.columns, sep="\t")
    for finding in sorted(
        findings_df.collect(),
        key=lambda row: (row.ref_dt, list(STAGES).index(row.stage)),
    ):
        print(*["" if value is None else value for value in finding], sep="\t")


def _run_spend(spark: SparkSession, args: argparse.Namespace) -> None:
    store = SpendStore(_build_dataset(spark, args), args.settings)
    store.update(Sources.open(spark, args.sources, args.settings), args.through)


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = Sources.open(spark, args.sources, args.settings)
    if not restate_dataset(
        sources, _build_dataset(spark, args), args.settings, args.known_on
    ):
        log.info("every stored week is up to date")


def _run_digital(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = _build_dataset(spark, args)
    job = DigitalJob.open(
        spark, args.sources, dataset, args.weeks, args.settings, args.sales_cap
    )
    job.run(
        set(DIGITAL_STAGES) - {args.only} if args.only else args.skip, args.allow_stale
    )


def _run_diagnose(spark: SparkSession, args: argparse.Namespace) -> None:
    job = create_search_ad_job(
        spark, args.dataset, args.weeks, args.dataset, args.settings
    )
    if args.all_weeks:
        job.study.weeks = job.covered("match") or ALL_WEEKS
    log.info("stored %s", ", ".join(map(job.table, diagnose(job))))


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    train_models(
        _build_scope(args).study(spark, args.sources),
        args.before,
        _build_dataset(spark, args),
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    score_weeks(
        _build_scope(args).study(spark, args.sources),
        _build_dataset(spark, args),
        args.since,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    study = SearchAdStudy.open(spark, args.sources, settings=args.settings)
    job = STREAMING_JOBS[args.table](study, args.landing, _build_dataset(spark, args))
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    store_report(
        args.report, args.sources, _build_dataset(spark, args), _build_scope(args)
    )


def _build_dataset(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    dataset = Dataset.at(spark, args.dataset)
    return (
        dataset.named(args.database, args.settings.buckets)
        if args.database
        else dataset
    )


def _build_scope(args: argparse.Namespace) -> Scope:
    return Scope(args.weeks, args.settings, args.stored_in)


def _resolve_report_function(name: str) -> Callable:
    try:
        report_fn = pkgutil.resolve_name(f"{__package__}.{name}")
    except (ImportError, AttributeError):
        report_fn = None
    if not hasattr(report_fn, "with_week"):
        raise argparse.ArgumentTypeError(f"{__package__} has no report {name}")
    return report_fn


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, sources: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        if sources:
            subparser.add_argument(
                "--sources", required=True, help="folder of the source tables"
            )
        subparser.add_argument(
            "--dataset", required=True, help="folder of the output tables"
        )
        subparser.add_argument(
            "--database",
            help="name under which a new dataset's tables are queried in SQL",
        )
        subparser.add_argument("--environment", required=True, choices=ENVIRONMENTS)
        subparser.add_argument(
            "--config-dir", help="folder with your own <environment>.json"
        )
        subparser.add_argument(
            "--banner", default="supermarket", help="a banner of the configuration"
        )
        subparser.add_argument(
            "--matching", default="standard", help="a configured matching profile"
        )
        return subparser

    measure = add_command("measure", _run_measure, "run the weekly job")
    measure.add_argument("--study", choices=STUDIES, default=SearchAdStudy.name)
    _add_period_arguments(measure)
    _add_stage_arguments(measure, STAGES).add_argument(
        "--match-csv",
        nargs=2,
        metavar=("TARGETS", "CONTROLS"),
        help="only match two CSV cohorts",
    )

    digital = add_command(
        "digital",
        _run_digital,
        "split site and app lift, and add that of digital shoppers",
    )
    digital.add_argument(
        "--sales-cap",
        type=float,
        default=0.0,
        help="scale weeks with lower sales up to it",
    )
    digital.add_argument(
        "--allow-stale", action="store_true", help="combine stored results as they are"
    )
    _add_period_arguments(digital)
    _add_stage_arguments(digital, DIGITAL_STAGES)

    audit = add_command(
        "audit", _run_audit, "list which stored stages and weeks can still be trusted"
    )
    audit.add_argument("--study", choices=STUDIES, default=SearchAdStudy.name)
    _add_period_arguments(audit)

    restate = add_command(
        "restate",
        _run_restate,
        "redo the weeks of every study and banner that late rows affect",
    )
    restate.add_argument(
        "--known-on",
        type=date.fromisoformat,
        help="also redo all that later loads reach",
    )

    spend = add_command(
        "spend", _run_spend, "add newly loaded sales to the table of daily spend"
    )
    spend.add_argument(
        "--through",
        required=True,
        type=date.fromisoformat,
        help="last complete load date",
    )

    stream = add_command("stream", _run_stream, "keep a live table current")
    stream.add_argument("table", choices=STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder with one sub-folder per feed"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    _add_period_arguments(
        add_command(
            "diagnose",
            _run_diagnose,
            "profile the stored cohorts and pairs",
            sources=False,
        )
    )

    report = add_command(
        "report", _run_report, "store a report, an audit or a model's output"
    )
    report.add_argument(
        "report",
        type=_resolve_report_function,
        help="like reports.breakdowns.lift_trend",
    )
    _add_week_argument(report)

    train = add_command("train", _run_train, "fit and store the scoring models")
    train.add_argument(
        "--before", required=True, type=date.fromisoformat, help="first day left out"
    )

    score = add_command("score", _run_score, "score weeks from the stored models")
    period_group = score.add_mutually_exclusive_group(required=True)
    _add_week_argument(period_group)
    period_group.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="all weeks from this day",
    )

    for subparser in (report, train, score):
        subparser.add_argument(
            "--stored-in",
            metavar="DATASET",
            help="read the stages of finished runs there",
        )
    return parser


def _add_week_argument(parser) -> None:
    parser.add_argument(
        "--week", nargs=2, metavar=("MONDAY", "SUNDAY"), help="as YYYY-MM-DD"
    )


def _add_period_arguments(parser: argparse.ArgumentParser) -> None:
    period_group = parser.add_mutually_exclusive_group(required=True)
    _add_week_argument(period_group)
    period_group.add_argument(
        "--all-weeks", action="store_true", help="every week at once"
    )


def _add_stage_arguments(parser: argparse.ArgumentParser, stages: Collection[str]):
    stage_group = parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--skip", nargs="+", choices=stages, default=(), help="reuse their tables"
    )
    stage_group.add_argument(
        "--only", choices=stages, help="run one stage from stored tables"
    )
    return stage_group
