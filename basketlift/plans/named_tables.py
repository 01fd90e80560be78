"""Run the weekly job with its outputs registered as catalog tables, and query across them in SQL."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.study import SearchAdStudy
from basketlift.sources.dataset import Dataset
from basketlift.weeks import ALL_WEEKS, Weeks

# Comparing weeks with datediff leaves `crn` as the only equi-join key, so the joins can use the tables' buckets.
# The published results have one row per week, so they are small enough to broadcast.
RESPONDER_AUDIT_SQL = """
SELECT r.ref_dt, r.crn, r.responder_class, t.cvm, t.spend_26wk, m.crn_0, m.dist_0,
       c.cvm AS cvm_0, c.spend_26wk AS spend_26wk_0, h.crn_total_spend, h.crn0_total_spend,
       p.ref_dt IS NOT NULL AS is_published, p.all_inc_sale AS week_inc_sale
FROM {attribution} r
LEFT JOIN {target} t ON t.crn = r.crn AND datediff(t.ref_dt, r.ref_dt) = 0
LEFT JOIN {match} m ON m.crn = r.crn AND datediff(m.ref_dt, r.ref_dt) = 0
LEFT JOIN {history} h ON h.crn = r.crn AND datediff(h.ref_dt, r.ref_dt) = 0
LEFT JOIN {control} c ON c.crn = m.crn_0 AND c.ref_dt = r.ref_dt
LEFT JOIN (SELECT /*+ BROADCAST */ * FROM {publish}) p ON p.ref_dt = r.ref_dt
"""


def query_responder_audit(job: LiftJob) -> DataFrame:
    """Query the catalog tables for each responder's features, matched control, spend and published results."""
    table_names = {
        stage: f"`{job.dataset.database.name}`.`{job.table(stage)}`" for stage in STAGES
    }
    return job.dataset.spark.sql(RESPONDER_AUDIT_SQL.format(**table_names))


def named_tables_run(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    database: str | None = None,
    dataset: str | None = None,
    rewrite_week: date = date(2025, 1, 6),
    unpublish_week: date = date(2025, 1, 27),
) -> DataFrame:
    """Run the job into a database, rewrite one week, unpublish another, and return the responder audit.

    If `database` is omitted, a new one is created. Its files are stored in the `dataset` directory.
    """
    study = SearchAdStudy.open(spark, data_dir, weeks)
    output = Dataset.at(spark, dataset).named(
        database or f"lift_{uuid.uuid4().hex}", study.settings.buckets
    )
    job = LiftJob(study, output)
    job.check_sources(*STAGES)
    # Build the product catalog tables first so attribution reuses them instead of expanding the groups again.
    study.share("advertised_paths")
    study.together("group_products", "resolved_clicks", "spend_history")
    report = job.run()["report"]
    if rewrite_week in job.builds("match").finished:
        job.continued_for(Weeks.of([rewrite_week])).run(
            skip=["attribution", "target", "control", "match"]
        )
    job.continued_for(Weeks.of([unpublish_week])).publish(report.limit(0))
    return query_responder_audit(job)
