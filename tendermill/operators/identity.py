"""Entity resolution: find the vendor names and registrations that refer to the same vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    length,
    lower,
    regexp_replace,
    when,
)

from tendermill.functions.numbers import percent
from tendermill.functions.text import EMAIL_PATTERN, NA_VALUES, clean_text, null_if_in
from tendermill.operators.components import connected_components
from tendermill.operators.joins import lookup, skew_safe_join, with_group_totals
from tendermill.operators.reports import vendor_totals
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

# Shorter names produce too many false matches at edit distance 1.
MIN_NORMALIZED_NAME_LENGTH = 8


def clean_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Clean each profile's id and name, and lowercase its email address, setting it to null if malformed."""
    cleaned_columns = [
        clean_text(col(name)).alias(name)
        for name in ("vendor_id", "vendor_name", "contact_email")
    ]
    email = col("contact_email")
    return raw_profiles.select("seq", *cleaned_columns).withColumns(
        {
            "vendor_id": null_if_in(col("vendor_id"), NA_VALUES),
            "contact_email": when(email.rlike(EMAIL_PATTERN), lower(email)),
        }
    )


def registration_clusters(profiles: DataFrame) -> DataFrame:
    """Assign each profile to a cluster, linking profiles that share a vendor id or contact email.

    Ids and emails are the nodes and profiles are the edges, which avoids pairwise comparison of profiles.
    """
    edges = materialize(
        profiles.selectExpr(
            "seq", "'id:' || vendor_id AS a", "'email:' || contact_email AS b"
        )
    )
    components = connected_components(edges.select("a", "b").dropna())
    profile_nodes = edges.selectExpr(
        "seq", "a AS vendor_id", "coalesce(a, b, 'row:' || seq) AS node"
    )
    clustered = lookup(profile_nodes, components, "node", "left").selectExpr(
        "seq", "vendor_id", "coalesce(component, node) AS cluster"
    )
    return with_group_totals(
        clustered,
        ["cluster"],
        cluster_id=F.min("seq"),
        cluster_rows=count("*"),
        cluster_vendor_ids=count_distinct("vendor_id"),
    ).drop("cluster", "vendor_id")


def _with_normalized_names(names: DataFrame, min_length: int) -> DataFrame:
    """Add each distinct name's normalized ``form`` (null if too short) and ``form_id``, that form's lowest ``seq``."""
    normalized_name = regexp_replace(lower("vendor_name"), r"[^\p{L}\p{M}\p{Nd}]+", "")
    normalized = materialize(
        names.withColumn(
            "form", when(length(normalized_name) >= min_length, normalized_name)
        )
    )
    with_ids = with_group_totals(normalized, ["form"], form_id=F.min("seq"))
    return materialize(with_ids.withColumn("form_id", coalesce("form_id", "seq")))


def _pairs_one_edit_apart(names: DataFrame) -> DataFrame:
    """Find form id pairs ``a < b`` at edit distance 1, using single code point deletions as join keys.

    Two forms that match after a deletion at the same position differ by a substitution; if a deletion turns one into
    the other, they differ by an insertion. Apart from hash collisions every candidate is a true match, so the cost
    scales with the output size.
    """
    distinct_forms = names.where("seq = form_id AND form IS NOT NULL").select(
        "form_id", "form"
    )
    # Position 0 deletes nothing, so it represents the unmodified form.
    deletions = distinct_forms.selectExpr(
        "*", "explode(sequence(0, length(form))) AS place"
    ).selectExpr(
        "form_id", "place", "xxhash64(left(form, place - 1) || substr(form, place + 1))"
    )
    pairs = (
        lookup(
            deletions.toDF("a", "place_a", "rest"),
            deletions.toDF("b", "place_b", "rest"),
            "rest",
        )
        .where("a < b AND (place_a = place_b OR least(place_a, place_b) = 0)")
        .select("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, distinct_forms.toDF(side, f"form_{side}"), side)
    return pairs.where("levenshtein(form_a, form_b, 1) = 1").select("a", "b")


def name_variants(
    cleaned: DataFrame, min_length: int = MIN_NORMALIZED_NAME_LENGTH
) -> DataFrame:
    """Find vendor name pairs whose normalized forms (lowercase letters, marks, digits) are within edit distance 1."""
    names = _with_normalized_names(
        cleaned.groupBy("vendor_name").agg(
            *alias_columns(rows=count("*"), seq=F.min("seq"))
        ),
        min_length,
    )
    same_form_pairs = (
        names.where("seq != form_id")
        .selectExpr("form_id AS a", "form_id AS b")
        .distinct()
    )
    pairs = union_by_name([same_form_pairs, _pairs_one_edit_apart(names)])
    names_a, names_b = (
        names.selectExpr(
            f"form_id AS {side}", f"struct(vendor_name, rows) AS of_{side}"
        )
        for side in "ab"
    )
    name_pairs = skew_safe_join(materialize(lookup(pairs, names_a, "a")), names_b, "b")
    return name_pairs.where("a != b OR of_a < of_b").selectExpr(
        "least(of_a, of_b).vendor_name AS name_a",
        "greatest(of_a, of_b).vendor_name AS name_b",
        "int(a != b) AS distance",
        "least(of_a, of_b).rows AS rows_a",
        "greatest(of_a, of_b).rows AS rows_b",
    )


def merged_win_rates(
    evaluations: DataFrame, min_length: int = MIN_NORMALIZED_NAME_LENGTH
) -> DataFrame:
    """Compute participations, wins and win rate per connected component of ``name_variants``, under its most common spelling."""
    names = _with_normalized_names(
        vendor_totals(evaluations, seq=F.min("seq")), min_length
    )
    components = connected_components(_pairs_one_edit_apart(names)).withColumnRenamed(
        "node", "form_id"
    )
    by_vendor = lookup(names, components, "form_id", "left").groupBy(
        coalesce("component", "form_id").alias("vendor")
    )
    return by_vendor.agg(
        expr(
            "min_by(vendor_name, struct(-participations, vendor_name)) AS vendor_name"
        ),
        count("*").alias("spellings"),
        F.sum("participations").alias("participations"),
        F.sum("wins").alias("wins"),
        percent(F.sum("wins"), F.sum("participations")).alias("win_rate_pct"),
    ).drop("vendor")
