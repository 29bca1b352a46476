"""Skew-handling operators return exact results and distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    expr,
    lit,
    median,
    spark_partition_id,
    zeroifnull,
)

from tendermill.operators import collusion, markets
from tendermill.operators.components import connected_components
from tendermill.operators.dominance import dominance_scores
from tendermill.operators.joins import lookup, skew_safe_join, with_group_totals
from tendermill.operators.matching import match_results
from tendermill.operators.ordered import (
    running_max,
    exact_medians,
    ordered,
    running_sum,
)
from tendermill.operators.pairs import GroupSizeThresholds, frequent_pairs
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows

# Self-joining a group of this size would produce billions of rows, so the test would never finish.
LARGE_ROW_COUNT = 100_000


def make_skewed_df(spark, num_rows):
    """Create a DataFrame in which half of the rows have key 0 and some have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN 1 + id % 501 END AS key"
    )
    return spark.range(num_rows).selectExpr(
        "id", key_expr, "pmod(hash(id), 1000) AS value"
    )


def test_consecutive_joins_on_hot_key_both_use_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    totals_df = with_group_totals(
        make_skewed_df(spark, 30_000), ["key"], size=count("*")
    )
    joined_df = lookup(totals_df, spark.range(600).toDF("key"), "key")
    assert get_executed_plan(joined_df).count("SortMergeJoin(skew=true)") == 2
    assert totals_df.where("key = 0").first()["size"] == 15_000


def test_running_aggregates_match_window_functions_and_slices_are_balanced(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 10})
    df = make_skewed_df(spark, 3000)
    sequence = ordered(df, ["key"], [desc("id")]).with_preceding(
        sum=running_sum("value"), most=running_max("value")
    )
    window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            "sum": zeroifnull(F.sum("value").over(window)),
            "most": F.max("value").over(window),
        }
    )
    assert_same_rows(sequence.rows, collect_rows(expected))
    assert (
        sequence.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 450
    )


def test_medians_are_exact(spark):
    df = make_skewed_df(spark, 3000).dropna()
    expected = df.groupBy("key").agg(
        count("*").alias("value_count"), median("value").alias("median")
    )
    assert_same_rows(exact_medians(df, ["key"], "value"), collect_rows(expected))


def test_many_to_many_join_on_hot_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 8})
    sides = [
        spark.range(2000).selectExpr("int(id = 0) AS key", f"id AS {name}")
        for name in "ab"
    ]
    partition_sizes = [
        size
        for _, size in skew_safe_join(*sides, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 1999**2 + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize(
    ("min_shared", "sizes"),
    [(1, (0, 128)), (2, (0, 2)), (3, (0, 1000)), (3, (16, 19)), (4, (1000, 1000))],
)
def test_frequent_pairs_match_brute_force(spark, min_shared, sizes):
    rng = random.Random(min_shared)
    groups = [
        sorted(rng.sample(range(150), size))
        for size in (150, 140, 70, 70, 20, 17, 16, 1, *[5] * 60)
    ]
    expected = Counter(pair for members in groups for pair in combinations(members, 2))
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    df = spark.createDataFrame(memberships, "group int, member int")
    pairs = frequent_pairs(df, min_shared, sizes=GroupSizeThresholds(*sizes)).collect()
    actual = sorted((min(a, b), max(a, b), shared) for a, b, shared in pairs)
    assert actual == sorted(
        (*pair, shared) for pair, shared in expected.items() if shared >= min_shared
    )


@pytest.mark.parametrize("min_shared", [1, 3, 10])
def test_pair_measures_match_brute_force_for_members_of_many_large_groups(
    spark, min_shared
):
    rng = random.Random(min_shared)
    rows = []
    expected = {}
    for group in range(70):
        # Members 2n and 2n + 1 belong to the same large groups, ranging from almost none to most as n grows.
        # Some of these pairs also have identical values in those groups.
        large_group = [
            2 * n + offset
            for n in range(20)
            if rng.random() < n / 22
            for offset in (0, 1)
        ]
        members = (
            large_group
            if group < 24
            else sorted(rng.sample(range(40), rng.randint(2, 6)))
        )
        values = {
            member: group + member // 2 if member // 2 % 2 else rng.randrange(9)
            for member in members
        }
        rows += [(group, *entry) for entry in values.items()]
        for a, b in combinations(members, 2):
            shared, sum_a, sum_b = expected.get((a, b), (0, 0, 0))
            expected[a, b] = shared + 1, sum_a + values[a], sum_b + values[b]
    memberships = spark.createDataFrame(rows, "group int, member int, value int")
    measures = {"of_a": lambda a, b: a["value"], "of_b": lambda a, b: b["value"]}
    pairs = frequent_pairs(
        memberships, min_shared, measures, GroupSizeThresholds(3, 6)
    ).collect()
    actual = sorted(
        (a, b, shared, x, y) if a < b else (b, a, shared, y, x)
        for a, b, shared, x, y in pairs
    )
    assert actual == sorted(
        (*pair, *sums) for pair, sums in expected.items() if sums[0] >= min_shared
    )


def test_item_demand_avoids_lookup_per_pair_and_set_for_many_large_sets(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = random.Random(1)
    lookup_row_counts = []

    def lookup_spy(df, *args):
        if df.sparkSession is session:
            lookup_row_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr("tendermill.operators.pairs.lookup", lookup_spy)
    item_sets = [
        (n, 1 + n % 3, sorted(rng.sample(range(160), 130 if n < 30 else 4)))
        for n in range(200)
    ]
    demand = markets.item_demand(
        session.createDataFrame(item_sets, "set_id long, bids long, items array<int>")
    ).collect()
    assert len(demand) == 160 and max(lookup_row_counts) < 160**2
    for row in demand:
        cooccurrences = Counter(
            item
            for _, bids, items in item_sets
            if row.item_name in items
            for item in items * bids
        )
        assert row.bid_count == cooccurrences.pop(row.item_name)
        assert (-row.companion_bids, row.top_companion) == min(
            (-bids, item) for item, bids in cooccurrences.items()
        )


def test_connected_components_of_long_path_star_and_self_loop(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        }
    )
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(1000, 1000 + leaf) for leaf in range(400)]
        + [(2000, 2000)]
    )
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_at_once=300
    )
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert sorted(map(tuple, component_stats.collect())) == [
        (0, 400, 401),
        (1000, 1399, 400),
        (2000, 2000, 1),
    ]


@pytest.fixture
def quotes(spark):
    """Quotes for one large bid where all vendors quote the same price and half win, plus two bids with vendors 0 and 1."""
    entries = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id", "explode(if(id < 2, array('big', 'b', 'c'), array('big'))) AS bid_id"
    )
    return entries.selectExpr(
        "bid_id", "string(id) AS vendor_name", "1 AS quoted_price", "id % 2 = 0 AS won"
    )


def test_co_bidders_counts_large_bid_without_pair_explosion(quotes):
    assert [tuple(row) for row in collusion.co_bidders(quotes).collect()] == [
        ("0", "1", 3, 3, 0, 3, 1.0)
    ]


def test_dominance_scores_propagate_through_large_bid_without_pairwise_edges(quotes):
    scores = dominance_scores(quotes, iterations=2)
    total_score, vendor_count, max_rivals_beaten = scores.agg(
        F.sum("score"), count("*"), F.max("rivals_beaten")
    ).first()
    assert (total_score, vendor_count, max_rivals_beaten) == (
        pytest.approx(1),
        LARGE_ROW_COUNT,
        LARGE_ROW_COUNT // 2,
    )


def test_propagating_scores_through_bids_matches_direct_edges(spark):
    entries = spark.range(400).selectExpr(
        "string(id % 23) AS bid_id", "string(pmod(hash(id), 60)) AS vendor_name"
    )
    quotes = entries.distinct().withColumn(
        "won", expr("hash(bid_id, vendor_name) % 5 = 0")
    )
    direct_scores, indirect_scores = (
        dominance_scores(quotes, iterations=3, direct_link_limit=limit)
        for limit in (1000, 0)
    )
    assert_same_rows(indirect_scores, collect_rows(direct_scores))


def test_large_group_tied_in_two_bids_forms_price_ring_without_pair_explosion(quotes):
    tied_quotes = quotes.union(
        quotes.where("bid_id = 'big'").withColumn("bid_id", lit("bigger"))
    )
    rings = (
        collusion.price_rings(tied_quotes)
        .groupBy("ring_id", "ring_size", "partner_count")
        .count()
    )
    assert [tuple(row) for row in rings.collect()] == [
        ("0", LARGE_ROW_COUNT, LARGE_ROW_COUNT - 1, LARGE_ROW_COUNT)
    ]


def test_item_demand_counts_large_overlapping_sets_without_pair_explosion(spark):
    items_expr = f"array(sequence(1, {LARGE_ROW_COUNT}), sequence(2, {LARGE_ROW_COUNT}), array(5, 6))[id] AS items"
    item_sets = spark.range(3).selectExpr("id AS set_id", "1L AS bids", items_expr)
    companions = (
        markets.item_demand(item_sets)
        .groupBy("top_companion", "companion_bids")
        .count()
    )
    assert sorted(map(tuple, companions.collect())) == [
        (2, 1, 1),
        (2, 2, LARGE_ROW_COUNT - 4),
        (3, 2, 1),
        (5, 3, 1),
        (6, 3, 1),
    ]


def test_shared_contacts_avoids_join_explosion_for_hot_vendor_with_many_emails(spark):
    base_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "string(id) AS number", "explode(array('busy', 'firm' || id)) AS vendor_name"
    )
    evaluations = base_df.selectExpr(
        "number AS bid_id", "vendor_name", "vendor_name = 'busy' AS awarded_flag"
    )
    contacts_df = collusion.shared_contacts(
        evaluations, base_df.withColumnRenamed("number", "contact_email")
    )
    is_expected_pair = expr(
        "bid_id = contact_email AND includes_winner AND size(vendor_names) = 2"
    )
    assert tuple(contacts_df.agg(count("*"), bool_and(is_expected_pair)).first()) == (
        LARGE_ROW_COUNT,
        True,
    )


def test_item_demand_avoids_pair_explosion_when_large_sets_overlap_singletons_and_pairs(
    spark,
):
    items_expr = f"array_append(sequence(1L, {LARGE_ROW_COUNT}), {LARGE_ROW_COUNT} + 1 + id) AS items"
    large_sets = spark.range(2).selectExpr("-1 - id AS set_id", items_expr)
    singleton_sets = spark.range(1, LARGE_ROW_COUNT + 1).selectExpr(
        "id AS set_id", "array(id) AS items"
    )
    pair_sets = spark.range(1001, LARGE_ROW_COUNT, 2).selectExpr(
        f"{LARGE_ROW_COUNT} + id AS set_id", "array(id, id + 1) AS items"
    )
    demand = markets.item_demand(
        large_sets.union(singleton_sets).union(pair_sets).withColumn("bids", lit(1))
    )
    companion = expr(
        "if(companion_bids = 3, abs(top_companion - item_name), top_companion)"
    )
    actual = sorted(
        map(tuple, demand.groupBy("companion_bids", companion).count().collect())
    )
    assert actual == [(1, 1, 2), (2, 1, 999), (2, 2, 1), (3, 1, LARGE_ROW_COUNT - 1000)]


def test_price_rings_avoids_pair_explosion_when_large_group_also_ties_in_pairs(spark):
    bids_expr = "explode(array('big', 'bigger', string(id div 2))) AS bid_id"
    quotes = spark.range(LARGE_ROW_COUNT).selectExpr(
        bids_expr, "string(id) AS vendor_name", "1 AS quoted_price"
    )
    rings = (
        collusion.price_rings(quotes)
        .groupBy("ring_id", "ring_size", "partner_count")
        .count()
    )
    assert [tuple(row) for row in rings.collect()] == [
        ("0", LARGE_ROW_COUNT, LARGE_ROW_COUNT - 1, LARGE_ROW_COUNT)
    ]


def test_frequent_pairs_avoids_pair_explosion_for_large_groups_overlapping_in_a_grid(
    spark,
):
    bids_expr = "array('x' || id % 2, 'y' || id div 2 % 2, 'z' || id div 4 % 2, 'w' || id div 8 % 200, 'v' || id div 1600)"
    memberships = spark.range(LARGE_ROW_COUNT + 1).selectExpr(
        "id AS member", f"id % {LARGE_ROW_COUNT} AS id"
    )
    pairs = frequent_pairs(
        memberships.selectExpr("member", f"explode({bids_expr}) AS group"), 5
    )
    assert [(min(a, b), max(a, b), shared) for a, b, shared in pairs.collect()] == [
        (0, LARGE_ROW_COUNT, 5)
    ]


def test_counts_rivals_across_two_large_bids_without_enumerating_them(spark):
    outcomes_expr = "stack(3, 'a', id % 2 = 0, 'b', id % 4 < 2, string(id div 4), id % 4 = 3) AS (bid_id, won)"
    scores = dominance_scores(
        spark.range(LARGE_ROW_COUNT).selectExpr(
            "string(id) AS vendor_name", outcomes_expr
        ),
        iterations=1,
    )
    rival_counts = scores.groupBy(expr("int(vendor_name) % 4"), "rivals_beaten").count()
    expected = [3 * LARGE_ROW_COUNT // 4, LARGE_ROW_COUNT // 2, LARGE_ROW_COUNT // 2, 3]
    assert sorted(map(tuple, rival_counts.collect())) == [
        (group, rivals, LARGE_ROW_COUNT // 4) for group, rivals in enumerate(expected)
    ]


def test_shared_contacts_avoids_join_explosion_for_two_hot_vendors_with_many_emails(
    spark,
):
    vendors_expr = "stack(4, 'left', 'l' || id, 'right', 'r' || id, 'a' || id, 'l' || id, 'b' || id, 'r' || id)"
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "string(id) AS bid_id", f"{vendors_expr} AS (vendor_name, contact_email)"
    )
    profiles = df.drop("bid_id").union(
        spark.sql("VALUES ('left', 'both'), ('right', 'both')")
    )
    contacts_df = collusion.shared_contacts(
        df.withColumn("awarded_flag", lit(False)), profiles
    )
    counts_df = contacts_df.groupBy(
        expr("left(contact_email, 1)"), col("vendor_names")[1]
    ).count()
    assert sorted(map(tuple, counts_df.collect())) == [
        ("b", "right", LARGE_ROW_COUNT),
        ("l", "left", LARGE_ROW_COUNT),
        ("r", "right", LARGE_ROW_COUNT),
    ]


def test_handling_vendors_with_many_emails_separately_gives_same_result(spark):
    def make_hash_expr(name, cardinality):
        return f"string(pmod(hash(id, '{name}'), {cardinality})) AS {name}"

    entries = spark.range(300).selectExpr(
        make_hash_expr("bid_id", 70),
        make_hash_expr("vendor_name", 20),
        "id % 5 = 0 AS awarded_flag",
    )
    profiles = spark.range(70).selectExpr(
        make_hash_expr("vendor_name", 22), make_hash_expr("contact_email", 15)
    )
    baseline_df, split_df = (
        collusion.shared_contacts(entries, profiles, few_addresses=threshold)
        for threshold in (100, 2)
    )
    assert_same_rows(split_df, collect_rows(baseline_df))


def test_match_results_avoids_pair_explosion_for_many_observations_of_one_bid(spark):
    observations = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id AS seq",
        "'B' AS bid_id",
        "timestamp_ntz'2025-01-01' AS scraped_at",
        "id % 2 = 1 AS is_result",
    )
    counts_df = (
        match_results(observations)
        .groupBy("match_count", "result_seq", "wait_seconds")
        .count()
    )
    assert [tuple(row) for row in counts_df.collect()] == [
        (LARGE_ROW_COUNT // 2, 1, 0.0, LARGE_ROW_COUNT // 2)
    ]
