"""Publish weekly editions of the dashboard and executive findings from cleaned tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tendermill.jobs.cleaning import read_normalized
from tendermill.operators import briefings
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import EVALUATIONS, LISTINGS
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.flat_files import read_flat, write_flat
from tendermill.sources.releases import new_release
from tendermill.workspace import materialize, run_concurrently

DASHBOARDS = "weekly_dashboards"
FINDINGS = "weekly_findings"


def validate_editions(
    weeks: DataFrame, dashboards: DataFrame, findings: DataFrame
) -> None:
    """Raise ``ValueError`` unless each expected week has one dashboard row and three verdicts, with no extra weeks."""
    dfs = [
        weeks.selectExpr("week", "true AS is_due"),
        dashboards.selectExpr("week", "anomaly_risk_level"),
        findings.select("week", "verdict"),
    ]
    is_complete = expr(
        "count(is_due) = 1 AND count(anomaly_risk_level) = 1 AND count(verdict) = 3 AS is_complete"
    )
    if (
        invalid_row := union_by_name(dfs)
        .groupBy("week")
        .agg(is_complete)
        .where("NOT is_complete")
        .first()
    ):
        raise ValueError(
            f"the edition of the week of {invalid_row.week} is not complete"
        )


def publish_briefings(
    spark: SparkSession,
    cleaned_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all editions as a single release and return the findings joined with weekly bid and vendor counts."""
    listings, evaluations = (
        read_normalized(spark, cleaned_dir, dataset).rows
        for dataset in (LISTINGS, EVALUATIONS)
    )
    weeks = briefings.edition_weeks(listings, evaluations)
    report = materialize(
        briefings.weekly_reports(listings, evaluations, weeks, settings)
    )
    outputs = {
        DASHBOARDS: briefings.dashboard_rows(report, ["week"]),
        FINDINGS: briefings.with_previous_edition(
            briefings.finding_rows(report, ["week", "edition"])
        ).drop("edition"),
    }
    with new_release(spark, output_dir) as release:
        run_concurrently(
            spark,
            [
                partial(write_flat, df, release, name, "json")
                for name, df in outputs.items()
            ],
        )
        dashboards, findings = (
            read_flat(spark, df.schema, release, name, "json")
            for name, df in outputs.items()
        )
        validate_editions(weeks, dashboards, findings)
    return findings.join(
        dashboards.select("week", "total_bids_analyzed", "total_unique_vendors"), "week"
    )
