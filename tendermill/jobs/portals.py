"""End-to-end pipeline from scraped pages to reports, for one portal or for several in isolation."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tendermill.jobs.cleaning import RawTable, clean_tables
from tendermill.jobs.ingest import RawStore, ingest_pages
from tendermill.jobs.publishing import load_report_inputs, publish
from tendermill.operators import quality
from tendermill.operators.reports import spread_metric
from tendermill.operators.shaping import (
    combine_single_rows,
    union_by_name,
    cast_decimals_to_double,
)
from tendermill.schemas import EXTRACTED_DATASETS, MEASURED_EVALUATIONS
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.tables import read_table
from tendermill.workspace import run_concurrently


class Portal(NamedTuple):
    """A portal's name, input directory (containing ``portal_pages`` and ``header_synonyms``) and settings."""

    name: str
    data_dir: str
    settings: Settings = DEFAULTS


def _build_summary_metrics(
    report: DataFrame,
    quality_report: DataFrame,
    evaluations: DataFrame,
    settings: Settings,
) -> DataFrame:
    def pivot_counts(*metrics: str) -> list[str]:
        return [
            f"bigint(max(value) FILTER (WHERE metric = '{metric}')) AS {metric}"
            for metric in metrics
        ]

    return combine_single_rows(
        report.selectExpr(
            *pivot_counts(
                "total_bids_analyzed",
                "total_results_available",
                "total_vendor_evaluation_rows",
            ),
            *pivot_counts("total_unique_vendors", "total_awarded_contracts"),
        ),
        quality_report.selectExpr(*pivot_counts(quality.ORPHAN_EVALUATIONS_CHECK)),
        spread_metric(evaluations, settings.spread_per_bid),
        report.selectExpr(
            *pivot_counts("total_anomaly_flags"),
            "max(value_text) FILTER (WHERE metric = 'anomaly_risk_level') AS anomaly_risk_level",
            "max(label) FILTER (WHERE metric = 'top_winning_vendors' AND rank = 1) AS top_winner",
        ),
        evaluations.selectExpr("count_if(technically_qualified) AS qualified_rows"),
    )


def run_portal_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write the ``raw``, ``cleaned`` and ``reports`` layers, each from the previous layer's files; return summary metrics."""
    pages, synonyms = (
        read_table(spark, data_dir, name)
        for name in ("portal_pages", "header_synonyms")
    )
    store = RawStore(spark, f"{output_dir}/raw")
    ingest_pages(store, store.next_batch(), pages, synonyms, settings)

    raw_tables = [
        RawTable(dataset, store.tables[dataset.name].read())
        for dataset in EXTRACTED_DATASETS
    ]
    quality_report = clean_tables(
        raw_tables, f"{output_dir}/cleaned", generated_at, settings
    )

    listings, results, evaluations = load_report_inputs(
        spark, f"{output_dir}/cleaned", MEASURED_EVALUATIONS, settings
    )
    report = publish(
        listings, results, evaluations, f"{output_dir}/reports", generated_at, settings
    )
    return cast_decimals_to_double(
        _build_summary_metrics(report, quality_report, evaluations, settings)
    )


def run_portal_pipelines(
    spark: SparkSession,
    portals: Sequence[Portal],
    output_dir: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Run ``run_portal_pipeline`` concurrently, in a subdirectory named after each portal; return one row per ``portal``."""
    names = [portal.name for portal in portals]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(name.replace("-", "_").isidentifier() for name in names)
    ):
        raise ValueError(
            f"portals need different names that can serve as folder names, not {names}"
        )

    def run_portal(portal: Portal) -> DataFrame:
        summary = run_portal_pipeline(
            spark,
            portal.data_dir,
            f"{output_dir}/{portal.name}",
            portal.settings,
            generated_at,
        )
        return summary.select(lit(portal.name).alias("portal"), "*")

    return union_by_name(
        run_concurrently(spark, [partial(run_portal, portal) for portal in portals])
    )
