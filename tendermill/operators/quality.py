"""What cleaning found, and whether the three tables agree with each other. No check removes a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tendermill.functions.dates import is_unreadable_date
from tendermill.functions.numbers import total
from tendermill.functions.text import strip
from tendermill.operators.dedup import first_per_key
from tendermill.operators.joins import Join, lookup
from tendermill.operators.normalize import clean, output_columns
from tendermill.operators.shaping import (
    labels,
    alias_columns,
    combine_single_rows,
    union_by_name,
)
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS, Dataset

ORPHAN_EVALUATIONS_CHECK = "orphan_vendor_evaluations"
INCONSISTENT_WINNERS_CHECK = "inconsistent_awarded_vendors"
MISSING_RESULTS_CHECK = "listings_without_results"

NUM_SAMPLE_IDS = 5


def date_warnings(
    raw: DataFrame, dataset: Dataset, position: Sequence[str] = ("seq",)
) -> DataFrame:
    """One row per raw date that no known form can read, with the ``position`` columns of its record."""
    dates = raw.unpivot(list(position), dataset.dates, "field_name", "raw_text")
    text = col("raw_text")
    return dates.where(is_unreadable_date(text)).select(
        lit(dataset.name).alias("dataset"),
        *position,
        "field_name",
        strip(text).alias("raw_text"),
    )


def _tallies(dataset: Dataset) -> dict[str, Column]:
    nulls = ", ".join(
        f"count_if({name} IS NULL) AS {name}" for name in dataset.cleaned.names
    )
    return {"input_rows": count("*"), "input_nulls": expr(f"struct({nulls})")}


def normalize_with_counts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Like ``normalize``, counting in the same pass each key's ``input_rows`` and their ``input_nulls`` by field."""
    return first_per_key(
        clean(raw, dataset, output_columns(dataset, None, ["seq"])),
        dataset.key,
        **_tallies(dataset),
    )


def normalize_with_warnings(
    raw: DataFrame,
    dataset: Dataset,
    columns: Sequence[str] | None,
    order: Sequence[str],
    amount_places: int,
) -> DataFrame:
    """Like ``normalize_with_tallies``, with one more row for each of the ``date_warnings``, held in ``warning``."""
    raw_dates = {f"raw_{name}": col(name) for name in dataset.dates}
    needed = [*output_columns(dataset, None, order), *raw_dates]
    rows = clean(raw.withColumns(raw_dates), dataset, needed, amount_places)
    keys = dataset.key
    kept = output_columns(dataset, columns, order)

    def warning(name: str) -> Column:
        text = col(f"raw_{name}")
        details = alias_columns(field_name=lit(name), raw_text=strip(text))
        described = struct(lit(dataset.name).alias("dataset"), *order, *details)
        return when(is_unreadable_date(text, col(name)), described)

    if not dataset.dates:
        return first_per_key(rows, keys, order, kept, **_tallies(dataset)).withColumn(
            "warning", lit(None)
        )
    spread = rows.select(
        "*",
        posexplode(array(lit(None), *map(warning, dataset.dates))).alias(
            "pos", "warning"
        ),
    )
    found = spread.where("pos = 0 OR warning IS NOT NULL")
    return first_per_key(
        found, [*keys, "warning"], order, [*kept, "warning"], **_tallies(dataset)
    )


def profile_columns(tallied: DataFrame, dataset: Dataset) -> DataFrame:
    """Per cleaned column: rows and nulls before and after deduplication, and exact distinct values."""
    fields = dataset.cleaned.names
    cells = ", ".join(
        f"'{name}', string({name}), input_nulls.{name}" for name in fields
    )
    values = (
        tallied.selectExpr(
            "input_rows", f"stack({len(fields)}, {cells}) AS (field_name, value, nulls)"
        )
        .groupBy("field_name", "value")
        .agg(
            *alias_columns(
                input_rows=F.sum("input_rows"),
                input_nulls=F.sum("nulls"),
                output_rows=count("*"),
            )
        )
    )
    every_field = union_by_name(
        [labels(tallied.sparkSession, "field_name", fields), values]
    )
    counted = every_field.groupBy(lit(dataset.name).alias("dataset"), "field_name").agg(
        *[
            total(name).alias(name)
            for name in ("input_rows", "input_nulls", "output_rows")
        ],
        total(expr("if(value IS NULL, output_rows, 0)")).alias("output_nulls"),
        count("value").alias("distinct_values"),
    )
    return counted.withColumn("table_is_valid", col("output_rows") > 0)


def orphan_evaluations(
    evaluations: DataFrame, results: DataFrame, join: Join = lookup
) -> DataFrame:
    """Evaluations whose bid has no result; those without a bid id always count."""
    return join(evaluations, results.select("bid_id"), "bid_id", "left_anti").select(
        *evaluations.columns
    )


def inconsistent_winners(
    evaluations: DataFrame, results: DataFrame, join: Join = lookup
) -> DataFrame:
    """Awarded evaluations, with ``winner_name``, whose bid's result names somebody else."""
    winners = results.where("winner_name IS NOT NULL").select("bid_id", "winner_name")
    awards = join(evaluations.where("awarded_flag"), winners, "bid_id", "inner")
    return awards.where("vendor_name IS DISTINCT FROM winner_name")


def mismatched_awards(evaluations: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose awarded value is missing or is not the price that their winner quoted."""
    quotes = evaluations.where("quoted_price > 0").selectExpr(
        "bid_id", "vendor_name AS winner_name", "quoted_price"
    )
    compared = lookup(
        quotes,
        results.select("bid_id", "winner_name", "awarded_value"),
        ["bid_id", "winner_name"],
    )
    misstated = compared.where("awarded_value IS DISTINCT FROM quoted_price")
    return misstated.withColumn("difference", expr("awarded_value - quoted_price"))


def listings_without_results(
    listings: DataFrame, results: DataFrame, join: Join = DataFrame.join
) -> DataFrame:
    """Listings with a bid id that no result has."""
    return join(
        listings.where("bid_id IS NOT NULL"),
        results.select("bid_id"),
        "bid_id",
        "left_anti",
    )


def integrity_findings(
    listings: DataFrame, results: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """What the three cross-checks find: their ``metric``, a ``bid_id`` and the ``count`` of rows concerned."""
    # Before any result has been crawled, a listing without one is nothing to report.
    has_results = results.agg(count("bid_id") > 0).scalar()
    checks = {
        ORPHAN_EVALUATIONS_CHECK: orphan_evaluations(
            evaluations.groupBy("bid_id").count(), results
        ),
        INCONSISTENT_WINNERS_CHECK: inconsistent_winners(evaluations, results).select(
            "bid_id", "vendor_name", "winner_name"
        ),
        MISSING_RESULTS_CHECK: listings_without_results(
            listings.select("bid_id"), results
        ).where(has_results),
    }
    return union_by_name(
        rows.withColumn("metric", lit(metric)) for metric, rows in checks.items()
    ).fillna(1, ["count"])


def integrity_section(findings: DataFrame) -> DataFrame:
    """A report row per cross-check: the number of its findings and their smallest bid ids."""
    # The limit on the row number is applied before the shuffle, so each task sends only its smallest ids.
    place = row_number().over(Window.partitionBy("metric").orderBy("bid_id"))
    ids = findings.select("metric", "bid_id").dropna().distinct()
    parts = [
        labels(
            findings.sparkSession,
            "metric",
            (
                ORPHAN_EVALUATIONS_CHECK,
                INCONSISTENT_WINNERS_CHECK,
                MISSING_RESULTS_CHECK,
            ),
        ),
        findings.select("metric", "count"),
        ids.withColumn("place", place).where(col("place") <= NUM_SAMPLE_IDS),
    ]
    samples = sort_array(collect_list("bid_id"))
    checks = (
        union_by_name(parts)
        .groupBy("metric")
        .agg(*alias_columns(value=total("count"), sample_ids=samples))
    )
    return checks.selectExpr(
        "'integrity' AS section", "metric", "'' AS label", "value", "sample_ids"
    )


def dataset_section(
    tallied: DataFrame,
    dataset: Dataset,
    warnings: DataFrame,
    malformed: DataFrame | None = None,
) -> DataFrame:
    """A dataset's report rows: what came in and was kept, its date warnings, and nulls per field that has any."""
    fields = dataset.cleaned.names
    counters = [
        tallied.selectExpr(
            "zeroifnull(sum(input_rows)) AS records",
            "count(*) AS output_count",
            *[f"sum(input_nulls.{name}) AS {name}" for name in fields],
        ),
        warnings.where(col("dataset") == dataset.name).selectExpr(
            "count(*) AS warnings"
        ),
    ]
    metrics = {
        "input_count": "records",
        "output_count": "output_count",
        "duplicates_removed": "records - output_count",
        "normalization_warnings": "warnings",
    }
    if malformed is not None:
        counters.append(malformed.selectExpr("count(*) AS malformed"))
        metrics |= {"input_count": "records + malformed", "malformed_rows": "malformed"}
    cells = [f"'{metric}', '', {value}" for metric, value in metrics.items()]
    cells += [f"'missing_field_counts', '{name}', {name}" for name in fields]
    rows = combine_single_rows(*counters).selectExpr(
        f"'{dataset.name}' AS section",
        f"stack({len(cells)}, {', '.join(cells)}) AS (metric, label, value)",
    )
    return rows.where("label = '' OR value > 0")


def counts_by_dataset(report: DataFrame) -> DataFrame:
    """A quality report as one row per dataset, in which each cross-check counts against the table it questions."""
    questioned = {
        MISSING_RESULTS_CHECK: LISTINGS.name,
        INCONSISTENT_WINNERS_CHECK: RESULTS.name,
        ORPHAN_EVALUATIONS_CHECK: EVALUATIONS.name,
    }
    cells = report.selectExpr(
        "if(section = 'integrity', metric, section) AS dataset",
        "if(section = 'integrity', 'integrity_findings', metric) AS metric",
        "value",
    ).replace({**questioned, "normalization_warnings": "date_warnings"})
    counts = ["input_count", "malformed_rows", "duplicates_removed", "output_count"]
    return (
        cells.groupBy("dataset")
        .pivot("metric", [*counts, "date_warnings", "integrity_findings"])
        .sum("value")
    )


def conflicting_duplicates(cleaned: DataFrame) -> DataFrame:
    """Vendor entries that came again with another price, rank or award, with their first and last copy."""
    keyed = cleaned.where("bid_id IS NOT NULL AND vendor_name IS NOT NULL")
    versions = keyed.groupBy(
        "bid_id", "vendor_name", "quoted_price", "vendor_rank", "awarded_flag"
    ).agg(
        *alias_columns(copies=count("*"), kept_seq=F.min("seq"), last_seq=F.max("seq"))
    )
    entries = versions.groupBy("bid_id", "vendor_name").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("kept_seq").alias("kept_seq"),
        min_by("quoted_price", "kept_seq").alias("kept_price"),
        F.max("last_seq").alias("last_seq"),
        max_by("quoted_price", "last_seq").alias("last_price"),
    )
    return entries.where("versions > 1")
