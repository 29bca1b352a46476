"""The sections of the procurement report, computed from curated rows.

``enriched`` arguments are evaluations that also include their bid's price metrics and anomaly flags, either from
``pricing.with_bid_flags`` or as stored at extraction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    negative,
    posexplode,
    struct,
    substring,
    when,
    zeroifnull,
)

from tendermill.functions.numbers import percent, rounded_mean, rounded_ratio, total
from tendermill.operators.pricing import bid_flags, priced_quote
from tendermill.operators.ranking import highest_totals, most_frequent
from tendermill.operators.shaping import (
    alias_columns,
    combine_single_rows,
    union_by_name,
)
from tendermill.schemas import ANOMALY_FLAGS, STRING, columns_of_type
from tendermill.settings import DEFAULTS, Settings

TOP_VENDORS = 15
TOP_LABELS = 10
TOP_FINDINGS = 5
CATEGORY_LABEL_LENGTH = 60

# Executive summary thresholds: minimum vendors per bid and exclusive upper bound on the mean spread.
HEALTHY_COMPETITION = 3
COMPETITIVE_SPREAD_PCT = 50

# Maps each bid count in the anomaly report to the flag column it counts.
FLAG_COUNTERS = {
    "single_vendor_bids": "anomaly_single_vendor",
    "abnormal_price_spreads": "anomaly_abnormal_spread",
    "missing_l1_mappings": "anomaly_missing_rank",
    "duplicate_quoted_prices": "anomaly_duplicate_price",
    "low_participation_bids": "anomaly_low_participation",
}


def category_label() -> Column:
    """Truncate a listing's free-text category to the label that reports group by."""
    return substring("item_category", 1, CATEGORY_LABEL_LENGTH)


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame: numbers go in ``value``, strings in ``value_text``, and labels are empty."""
    string_cols = columns_of_type(metrics.schema, STRING)
    stack_args = [
        (
            f"'{name}', double(NULL), {name}"
            if name in string_cols
            else f"'{name}', double({name}), string(NULL)"
        )
        for name in metrics.columns
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (metric, value, value_text)"
    return metrics.selectExpr(stack_expr, "'' AS label")


def _union_section(*parts: DataFrame) -> DataFrame:
    return union_by_name(parts).selectExpr(
        "metric", "label", "rank", "double(value) AS value"
    )


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(count("*").alias(name))


def evaluation_totals(evaluations: DataFrame) -> DataFrame:
    """Return one row with the counts of distinct vendors, evaluations and awards."""
    return evaluations.agg(
        count_distinct("vendor_name").alias("total_unique_vendors"),
        count("*").alias("total_vendor_evaluation_rows"),
        count_if("awarded_flag").alias("total_awarded_contracts"),
    )


def summary(
    listings: DataFrame, results: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """Return one row of overall totals, counting each table independently."""
    return combine_single_rows(
        _row_count(listings, "total_bids_analyzed"),
        _row_count(results, "total_results_available"),
        evaluation_totals(evaluations),
    )


def vendor_totals(evaluations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate ``participations``, ``wins`` and any ``extra_aggs`` per non-null vendor."""
    by_vendor = evaluations.where("vendor_name IS NOT NULL").groupBy("vendor_name")
    return by_vendor.agg(
        *alias_columns(
            participations=count("*"), wins=count_if("awarded_flag"), **extra_aggs
        )
    )


def win_rates(evaluations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return ``vendor_totals`` and ``win_rate_pct`` for every vendor with at least one win."""
    rate = percent(col("wins"), col("participations")).alias("win_rate_pct")
    winners = vendor_totals(evaluations, **extra_aggs).where("wins > 0")
    return winners.select("vendor_name", "participations", "wins", rate, *extra_aggs)


def winner_scorecard(enriched: DataFrame, top_n: int = TOP_VENDORS) -> DataFrame:
    """Rank the top vendors by wins, with counts of the anomaly flags on their bids and of their flagged wins."""
    flagged_wins = count_if(expr("awarded_flag AND flag_count > 0"))
    winners = win_rates(
        enriched, anomaly_flags=total("flag_count"), flagged_wins=flagged_wins
    )
    top_winners = winners.orderBy(desc("wins"), "vendor_name").limit(top_n)
    sorted_winners = array_sort(
        collect_list(struct(negative("wins").alias("order"), *winners.columns))
    )
    ranked = top_winners.agg(sorted_winners.alias("leaders")).select(
        posexplode("leaders")
    )
    return ranked.selectExpr("pos + 1 AS rank", "col.*").drop("order")


def vendor_section(enriched: DataFrame) -> DataFrame:
    """Report the top vendors by participations, wins and anomaly flags, and the mean awarded price."""
    metrics = {
        "top_vendors_by_participation": "participations",
        "top_winning_vendors": "wins",
        "vendors_with_anomaly_flags": "flags",
    }
    totals = vendor_totals(enriched, flags=total("flag_count"))
    max_rank = when(
        col("metric") == "vendors_with_anomaly_flags", TOP_LABELS
    ).otherwise(TOP_VENDORS)
    top_vendors = highest_totals(totals, "vendor_name", metrics, TOP_VENDORS).where(
        col("rank") <= max_rank
    )
    mean_award = rounded_mean(col("quoted_price")).alias("average_awarded_value_inr")
    return _union_section(
        top_vendors.where("value > 0"),
        unpivot_metrics(enriched.where("awarded_flag").agg(mean_award)),
    )


def finalists() -> Column:
    """Count the non-null vendors that are financially qualified, regardless of quote; null if no row qualifies."""
    return F.sum(
        when(col("financially_qualified"), isnotnull("vendor_name").cast("int"))
    )


def competition_metrics(evaluations: DataFrame) -> DataFrame:
    """Return one row with the mean, maximum and minimum number of finalists per bid."""
    per_bid = (
        evaluations.where("bid_id IS NOT NULL")
        .groupBy("bid_id")
        .agg(finalists().alias("vendors"))
    )
    return per_bid.agg(
        rounded_mean(col("vendors")).alias("avg_competition_per_bid"),
        F.max("vendors").alias("max_competition_per_bid"),
        F.min("vendors").alias("min_competition_per_bid"),
    )


def ministry_section(listings: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Report the top buyers by bid count, the top ministry's share of listings with a ministry, and vendors per bid."""
    buyers = {
        "top_ministries_by_bid_count": col("ministry"),
        "top_departments_by_bid_count": col("department"),
    }
    per_ministry = listings.where("ministry IS NOT NULL").groupBy("ministry").count()
    top_share = when(count("*") > 0, percent(F.max("count"), F.sum("count")))
    return _union_section(
        most_frequent(listings, buyers, TOP_LABELS),
        unpivot_metrics(
            per_ministry.agg(top_share.alias("top_ministry_concentration_pct"))
        ),
        unpivot_metrics(competition_metrics(evaluations)),
    ).where("value IS NOT NULL")


def _mean_spread() -> Column:
    return zeroifnull(rounded_mean(col("price_spread_pct"))).alias(
        "avg_price_spread_pct"
    )


def spread_metric(enriched: DataFrame, per_bid: bool = False) -> DataFrame:
    """Return the mean price spread, weighting bids by row count, or using only their first row if ``per_bid``."""
    if per_bid:
        bid_spread = (
            min_by("price_spread_pct", "seq")
            if "seq" in enriched.columns
            else F.max("price_spread_pct")
        )
        enriched = (
            enriched.where("bid_id IS NOT NULL")
            .groupBy("bid_id")
            .agg(bid_spread.alias("price_spread_pct"))
        )
    return enriched.agg(_mean_spread())


def pricing_metrics(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row of quote, spread and L1-to-L2 gap metrics, or no rows if there are no priced quotes.

    ``bids_with_abnormal_spread`` counts vendor rows, not bids. See ``anomaly_metrics`` for the bid count.
    """
    price = priced_quote()
    runner_up_gap = when(col("vendor_rank") == "L2", col("l1_vs_vendor_pct"))
    metrics = enriched.agg(
        rounded_mean(price).alias("avg_quoted_price_inr"),
        F.max(price).alias("max_quoted_price_inr"),
        F.min(price).alias("min_quoted_price_inr"),
        _mean_spread(),
        zeroifnull(rounded_mean(runner_up_gap)).alias("avg_l1_vs_l2_gap_pct"),
        count_if(col("price_spread_pct") > settings.limits.max_spread_pct).alias(
            "bids_with_abnormal_spread"
        ),
    ).where("min_quoted_price_inr IS NOT NULL")
    if settings.spread_per_bid:
        return metrics.withColumn(
            "avg_price_spread_pct", spread_metric(enriched, per_bid=True).scalar()
        )
    return metrics


def flags_per_bid(enriched: DataFrame) -> DataFrame:
    """Return one row per bid, with each anomaly flag set if it is set on any of the bid's rows."""
    by_bid = enriched.where("bid_id IS NOT NULL").groupBy("bid_id")
    return by_bid.agg(*[bool_or(flag).alias(flag) for flag in ANOMALY_FLAGS.names])


def risk_level(flag_count: Column, risk_limits: Sequence[int]) -> Column:
    """Map a count of anomaly flags to a risk level."""
    medium, high = risk_limits
    return (
        when(flag_count > high, "HIGH")
        .when(flag_count > medium, "MEDIUM")
        .otherwise("LOW")
    )


def anomaly_metrics(
    bids: DataFrame,
    by: Sequence[str] = (),
    risk_limits: Sequence[int] = DEFAULTS.risk_limits,
    **extra_aggs: Column,
) -> DataFrame:
    """Count bids per flag and add the total and risk level, overall or per ``by`` group. Expects one row per bid."""
    counters = {counter: count_if(flag) for counter, flag in FLAG_COUNTERS.items()}
    total_flags = expr(" + ".join(FLAG_COUNTERS))
    counts = bids.groupBy(*by).agg(*alias_columns(**counters, **extra_aggs))
    return counts.withColumns(
        {
            "total_anomaly_flags": total_flags,
            "anomaly_risk_level": risk_level(total_flags, risk_limits),
        }
    )


def category_section(listings: DataFrame) -> DataFrame:
    """Report the top categories by bid count and by total quantity."""
    by_category = listings.groupBy(category_label().alias("category"))
    totals = by_category.agg(
        *alias_columns(
            bids=count("*"), quantity=total(col("quantity").cast("decimal(20,0)"))
        )
    )
    metrics = {
        "top_categories_by_bid_count": "bids",
        "top_categories_by_total_quantity": "quantity",
    }
    return _union_section(highest_totals(totals, "category", metrics, TOP_LABELS))


def master_report(
    listings: DataFrame,
    results: DataFrame,
    enriched: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Combine all six sections in long format: ``section, metric, label, rank, value, value_text``."""
    rates = win_rates(enriched).selectExpr(
        "'vendor_win_rates_pct' AS metric",
        "vendor_name AS label",
        "double(win_rate_pct) AS value",
    )
    sections = {
        "summary": unpivot_metrics(summary(listings, results, enriched)),
        "vendor": union_by_name([vendor_section(enriched), rates]),
        "ministry": ministry_section(listings, enriched),
        "pricing": unpivot_metrics(pricing_metrics(enriched, settings)),
        "anomalies": unpivot_metrics(
            anomaly_metrics(flags_per_bid(enriched), risk_limits=settings.risk_limits)
        ),
        "category": category_section(listings),
    }
    report = union_by_name(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    return report.select("section", "metric", "label", "rank", "value", "value_text")


def dashboard(
    listings: DataFrame, evaluations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the dashboard's totals, risk level and four top-ten lists of labels."""
    vendor_metrics = {"top_winners": "wins", "top_participants": "participations"}
    listing_metrics = {
        "top_ministries": col("ministry"),
        "top_categories": category_label(),
    }
    top_vendors = highest_totals(
        vendor_totals(evaluations), "vendor_name", vendor_metrics, TOP_LABELS
    )
    rankings = union_by_name(
        [
            top_vendors.where("value > 0"),
            most_frequent(listings, listing_metrics, TOP_LABELS),
        ]
    )

    def collect_labels(metric: str) -> Column:
        entries = collect_list(when(col("metric") == metric, struct("rank", "label")))
        return array_sort(entries).getField("label").alias(metric)

    total_cols = (
        "total_vendor_evaluation_rows",
        "total_unique_vendors",
        "total_awarded_contracts",
    )
    anomalies = anomaly_metrics(
        bid_flags(evaluations, settings.limits), risk_limits=settings.risk_limits
    )
    # Count listings by ministry to reuse the rankings' scan; with a plain count, column pruning causes a second scan.
    return combine_single_rows(
        listings.groupBy("ministry")
        .count()
        .agg(total("count").alias("total_bids_analyzed")),
        evaluation_totals(evaluations).select(*total_cols),
        anomalies.select("total_anomaly_flags", "anomaly_risk_level"),
        rankings.agg(
            *[collect_labels(metric) for metric in (*vendor_metrics, *listing_metrics)]
        ),
    )


def verdicts(
    avg_vendors: Column, spread: Column, flag_count: Column, level: Column
) -> Column:
    """Build an array of competition, pricing and risk findings. A null metric gets the unfavourable verdict."""

    def build_finding(finding: str, value: Column, verdict: Column) -> Column:
        return struct(
            *alias_columns(
                finding=lit(finding),
                rank=lit(1),
                value=value.cast("double"),
                verdict=verdict,
            )
        )

    return array(
        build_finding(
            "competition",
            avg_vendors,
            when(avg_vendors >= HEALTHY_COMPETITION, "healthy").otherwise("low"),
        ),
        build_finding(
            "pricing",
            spread,
            when(spread < COMPETITIVE_SPREAD_PCT, "competitive").otherwise("abnormal"),
        ),
        build_finding("risk", flag_count, level),
    )


def _verdict_rows(evaluations: DataFrame, settings: Settings) -> DataFrame:
    """Compute the ``verdicts`` as rows, in a single pass over the bids."""
    weight = lit(1) if settings.spread_per_bid else col("participant_count")
    mean_spread = zeroifnull(
        rounded_ratio(F.sum(col("price_spread_pct") * weight), F.sum(weight))
    )
    bids = bid_flags(evaluations, settings.limits, finalists=finalists())
    metrics = combine_single_rows(
        anomaly_metrics(
            bids,
            (),
            settings.risk_limits,
            rivals=rounded_mean(col("finalists")),
            spread=mean_spread,
        ),
        evaluations.agg(count(priced_quote()).alias("quotes")),
    )
    verdict_inputs = (
        "rivals",
        "if(quotes > 0, spread, NULL)",
        "total_anomaly_flags",
        "anomaly_risk_level",
    )
    return metrics.select(inline(verdicts(*map(expr, verdict_inputs))))


def executive_findings(
    listings: DataFrame, evaluations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top vendors, the top ministry, and the competition, pricing and risk verdicts."""
    vendor_metrics = {"top_winner": "wins", "top_participant": "participations"}
    top_vendors = highest_totals(
        vendor_totals(evaluations), "vendor_name", vendor_metrics, TOP_FINDINGS
    )
    top_ministry = most_frequent(listings, {"top_ministry": col("ministry")}, 1)
    rankings = union_by_name([top_vendors.where("value > 0"), top_ministry]).selectExpr(
        "metric AS finding", "rank", "label AS subject", "double(value) AS value"
    )
    return union_by_name([rankings, _verdict_rows(evaluations, settings)])
