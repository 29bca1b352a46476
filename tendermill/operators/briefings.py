"""Derive the dashboard row and executive findings from a long-format report, and build weekly snapshots of that report.

A weekly *edition* is a cumulative snapshot of all rows scraped through its Sunday. Rows are not duplicated per edition:
each metric is a running sum of weekly deltas, and top-N lists are computed from a small candidate set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from tendermill.functions.numbers import rounded_ratio, total
from tendermill.operators import pricing
from tendermill.operators.normalize import curate, curate_bids
from tendermill.operators.reports import (
    TOP_FINDINGS,
    TOP_LABELS,
    category_label,
    finalists,
    risk_level,
    verdicts,
)
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.settings import DEFAULTS, Settings
from tendermill.workspace import materialize

_TOTAL_METRICS = (
    "total_bids_analyzed",
    "total_vendor_evaluation_rows",
    "total_unique_vendors",
    "total_awarded_contracts",
    "total_anomaly_flags",
)
# Map each dashboard list to its report metric, and each ranked finding to its metric and row limit.
_TOP_LIST_METRICS = {
    "top_winners": "top_winning_vendors",
    "top_participants": "top_vendors_by_participation",
    "top_ministries": "top_ministries_by_bid_count",
    "top_categories": "top_categories_by_bid_count",
}
_FINDINGS = {
    "top_winner": (_TOP_LIST_METRICS["top_winners"], TOP_FINDINGS),
    "top_participant": (_TOP_LIST_METRICS["top_participants"], TOP_FINDINGS),
    "top_ministry": (_TOP_LIST_METRICS["top_ministries"], 1),
}


def _metric_value(metric: str, column: str = "value") -> Column:
    return F.max(when(col("metric") == metric, col(column)))


def dashboard_rows(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the ``reports.dashboard`` row from a long-format report, optionally per ``by`` group."""
    top_labels_template = "sort_array(collect_list(struct(rank, label)) FILTER (WHERE metric = '{}' AND rank <= {})).label"
    return report.groupBy(*by).agg(
        *[
            _metric_value(metric).cast("long").alias(metric)
            for metric in _TOTAL_METRICS
        ],
        _metric_value("anomaly_risk_level", "value_text").alias("anomaly_risk_level"),
        *[
            expr(top_labels_template.format(metric, TOP_LABELS)).alias(name)
            for name, metric in _TOP_LIST_METRICS.items()
        ],
    )


def finding_rows(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the ``reports.executive_findings`` rows from a long-format report, optionally per ``by`` group."""
    cases = [
        f"WHEN metric = '{metric}' AND rank <= {limit} THEN '{name}'"
        for name, (metric, limit) in _FINDINGS.items()
    ]
    ranked_findings = report.selectExpr(
        *by,
        f"CASE {' '.join(cases)} END AS finding",
        "rank",
        "label AS subject",
        "value",
    )
    metric_values = map(
        _metric_value,
        ("avg_competition_per_bid", "avg_price_spread_pct", "total_anomaly_flags"),
    )
    verdicts_df = report.groupBy(*by).agg(
        verdicts(
            *metric_values, _metric_value("anomaly_risk_level", "value_text")
        ).alias("verdicts")
    )
    return union_by_name(
        [
            ranked_findings.where("finding IS NOT NULL"),
            verdicts_df.select(*by, inline("verdicts")),
        ]
    )


def _scrape_week() -> Column:
    return trunc(to_date("scraped_at"), "week")


def edition_weeks(*tables: DataFrame) -> DataFrame:
    """Return the Monday of each scrape ``week`` with its 1-based ``edition``. One row per week keeps the result small."""
    weeks = (
        union_by_name(df.select(_scrape_week().alias("week")) for df in tables)
        .dropna()
        .distinct()
    )
    return materialize(
        weeks.withColumn("edition", row_number().over(Window.orderBy("week")))
    )


def _cumulative_window(*keys: str) -> Window:
    """Return a window ordered by edition. Inputs are pre-aggregated to one row per key and edition, which avoids skew."""
    return Window.partitionBy(*keys).orderBy("edition")


def _bid_deltas(evaluations: DataFrame, settings: Settings) -> DataFrame:
    """Return the change in each bid's contribution to the overall totals for every edition in which it gains rows."""
    price = pricing.priced_quote().alias("price")
    bid_window = _cumulative_window("bid_id")
    aggregates = alias_columns(
        rows=count("*"),
        finalists=finalists(),
        has_winning_rank=pricing.has_winning_rank(),
        **pricing.price_aggregates(),
    )
    price_stats = evaluations.groupBy("bid_id", price, "edition").agg(*aggregates)
    with_tie_flag = price_stats.withColumn(
        "has_tie", F.sum("vendor_count").over(_cumulative_window("bid_id", "price")) > 1
    )

    agg_funcs = dict.fromkeys(
        ("rows", "finalists", "vendor_count", "quote_total"), F.sum
    )
    agg_funcs |= dict.fromkeys(("max_quote", "has_tie", "has_winning_rank"), F.max) | {
        "min_quote": F.min
    }
    weekly_stats = with_tie_flag.groupBy("bid_id", "edition").agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    cumulative_stats = weekly_stats.withColumns(
        {name: func(name).over(bid_window) for name, func in agg_funcs.items()}
    )
    flagged = pricing.with_flag_count(
        pricing.with_anomaly_flags(
            pricing.with_price_measures(cumulative_stats), settings.limits
        )
    )

    weight = lit(1) if settings.spread_per_bid else col("rows")
    contribution_cols = alias_columns(
        total_anomaly_flags=col("flag_count"),
        finalists=zeroifnull("finalists"),
        contests=isnotnull("finalists").cast("int"),
        spreads=col("price_spread_pct") * weight,
        weights=weight,
    )
    contributions = flagged.select("bid_id", "edition", *contribution_cols)
    deltas = {
        name: col(name) - zeroifnull(lag(name).over(bid_window))
        for name in contributions.columns[2:]
    }
    return contributions.withColumns(deltas).drop("bid_id")


def _cumulative_label_counts(listings: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Return each label's cumulative count (``value``) for every edition where it grows, and the ``next`` such edition."""
    winner = when(col("awarded_flag"), col("vendor_name"))
    wide_dfs = [
        evaluations.select(
            "edition",
            *alias_columns(top_winners=winner, top_participants=col("vendor_name")),
        ),
        listings.select(
            "edition",
            *alias_columns(
                top_ministries=col("ministry"), top_categories=category_label()
            ),
        ),
    ]
    labels = union_by_name(
        df.withColumnsRenamed(_TOP_LIST_METRICS).unpivot(
            "edition", None, "metric", "label"
        )
        for df in wide_dfs
    )
    weekly_counts = labels.dropna().groupBy("metric", "label", "edition").count()
    label_window = _cumulative_window("metric", "label")
    return weekly_counts.withColumns(
        {
            "value": F.sum("count").over(label_window),
            "next": lead("edition").over(label_window),
        }
    )


def _top_labels_per_edition(counts: DataFrame, last_edition: Column) -> DataFrame:
    """Return each edition's top N labels. Counts never decrease, so only labels in the top N when last updated qualify."""
    rank = row_number().over(
        Window.partitionBy("metric", "edition").orderBy(desc("value"), "label")
    )

    def select_top_n(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", rank).where(col("rank") <= TOP_LABELS)

    candidates = select_top_n(counts).withColumn(
        "last", coalesce(col("next") - 1, last_edition)
    )
    return select_top_n(
        candidates.selectExpr(
            "metric", "label", "value", "explode(sequence(edition, last)) AS edition"
        )
    )


def weekly_reports(
    listings: DataFrame,
    evaluations: DataFrame,
    weeks: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the report rows a briefing needs for each ``week`` of ``edition_weeks``, over the rows scraped by then.

    Takes normalized rows so that bucketed bids need no shuffle. Rows without a scrape timestamp count in every edition.
    """

    def with_edition(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("week", _scrape_week())
            .join(broadcast(weeks), "week", "left")
            .fillna(1, ["edition"])
        )

    bid_deltas = _bid_deltas(with_edition(curate_bids(evaluations)), settings)
    listings = with_edition(curate(listings))
    evaluations = with_edition(curate(evaluations))
    counts = _cumulative_label_counts(listings, evaluations)
    new_vendors = counts.where(
        col("metric") == _TOP_LIST_METRICS["top_participants"]
    ).where("value = count")
    deltas = union_by_name(
        [
            listings.selectExpr("edition", "1 AS total_bids_analyzed"),
            evaluations.withColumn(
                "quotes", pricing.is_priced().cast("int")
            ).selectExpr(
                "edition",
                "quotes",
                "1 AS total_vendor_evaluation_rows",
                "int(awarded_flag) AS total_awarded_contracts",
            ),
            new_vendors.selectExpr("edition", "1 AS total_unique_vendors"),
            bid_deltas,
        ]
    )
    weekly_deltas = deltas.groupBy("edition").agg(
        *[total(name).alias(name) for name in deltas.columns[1:]]
    )
    running_totals = weekly_deltas.withColumns(
        {name: F.sum(name).over(_cumulative_window()) for name in deltas.columns[1:]}
    )
    metrics = {name: col(name) for name in _TOTAL_METRICS} | {
        "avg_competition_per_bid": rounded_ratio(col("finalists"), col("contests")),
        "avg_price_spread_pct": when(
            col("quotes") > 0, rounded_ratio(col("spreads"), col("weights"))
        ),
        "anomaly_risk_level": lit(None),
    }
    level = risk_level(col("total_anomaly_flags"), settings.risk_limits).alias("level")
    wide_df = running_totals.select(
        "edition",
        level,
        *[value.cast("double").alias(name) for name, value in metrics.items()],
    )
    long_df = wide_df.unpivot(["edition", "level"], None, "metric", "value").selectExpr(
        "edition",
        "metric",
        "value",
        "if(metric = 'anomaly_risk_level', level, NULL) AS value_text",
    )
    return union_by_name(
        [long_df, _top_labels_per_edition(counts, weeks.agg(F.max("edition")).scalar())]
    ).join(broadcast(weeks), "edition")


def with_previous_edition(findings: DataFrame) -> DataFrame:
    """Add each subject's ``previous_rank`` and ``previous_value`` from the immediately preceding ``edition``."""
    lagged = lag(struct("edition", "rank", "value")).over(
        _cumulative_window("finding", "subject")
    )
    previous = when(lagged["edition"] == col("edition") - 1, lagged)
    return findings.withColumns(
        {"previous_rank": previous["rank"], "previous_value": previous["value"]}
    )
