"""Test operators on skewed data and long chains against Python reference results, and check their query plans."""

from __future__ import annotations

from itertools import accumulate, pairwise, product
from random import Random
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from billferry import Records, Source
from billferry.operators import skew
from billferry.operators.addresses import address_dimensions
from billferry.operators.graph import resolve_hierarchy_roots, connected_components
from billferry.operators.id_ranges import PAGE_ROWS, compute_id_ranges
from billferry.operators.ledger import fee_history, select_payments, resolve_target_keys
from billferry.operators.matching import fuzzy_match_logins
from billferry.operators.ordered import (
    Max,
    Latest,
    Sum,
    with_running_aggregate,
    number_rows,
)
from billferry.operators.picking import last_per_key
from billferry.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    KeySizes,
    heavy_keys,
    flag_heavy_keys,
    salted_join,
)
from billferry.plans import lookups
from billferry.sinks.html_table import render_html_document
from tests.support import get_final_plan, rows_of


@pytest.fixture
def like_a_cluster(configure):
    """Simulate a cluster: many shuffle partitions, no automatic broadcast joins, and a 100-row skew threshold."""
    configure(
        {
            SKEW_THRESHOLD_SETTING: "100",
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half of which have key 0."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 500) AS key", "IF(id % 700 < 3, id, NULL) AS rare"
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_detects_heavy_keys(skewed, like_a_cluster):
    flagged_df = flag_heavy_keys(skewed, ["key"], heavy_keys(skewed, ["key"]))
    assert rows_of(flagged_df.filter("_is_heavy").select("key").distinct()) == [(0,)]
    assert heavy_keys(skewed, ["id"]) is None


def test_key_is_heavy_when_larger_than_average_partition(spark, configure):
    df = spark.range(0, 300_000, 1, 2).selectExpr("IF(id >= 280000, -1, id) AS key")
    assert heavy_keys(df, ["key"]) is None
    configure({"spark.sql.shuffle.partitions": "100"})
    heavy_df = heavy_keys(df, ["key"])
    assert rows_of(
        flag_heavy_keys(df, ["key"], heavy_df)
        .filter("_is_heavy")
        .select("key")
        .distinct()
    ) == [(-1,)]
    # The key would fill 7 of the 100 partitions, so its matching rows need not be replicated to all of them.
    assert 7 <= heavy_df.first()["_salts"] <= 20


def test_detects_heavy_keys_by_byte_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    df = spark.range(3_000).selectExpr(
        "id % 300 AS key", "IF(id % 300 = 7, 100000, 10) AS bytes"
    )
    assert heavy_keys(df, ["key"]) is None
    flagged_df = flag_heavy_keys(df, ["key"], heavy_keys(df, ["key"], F.col("bytes")))
    assert rows_of(flagged_df.filter("_is_heavy").select("key").distinct()) == [(7,)]


def test_shared_key_sizes_are_computed_once(skewed, like_a_cluster, monkeypatch):
    heavy_keys_spy = MagicMock(wraps=heavy_keys)
    monkeypatch.setattr(skew, "heavy_keys", heavy_keys_spy)
    sizes = KeySizes(skewed, ["key"])
    summed_df = with_running_aggregate(
        skewed, ["key"], ["id"], "before", Sum("id"), sized_by=sizes
    )
    assert (
        salted_join(
            summed_df,
            skewed.groupBy("key").count(),
            "key",
            spread_by="id",
            sized_by=sizes,
        ).count()
        == 3_000
    )
    heavy_keys_spy.assert_called_once()


@pytest.mark.parametrize("broadcast_keys", [100, 100_000])
def test_heavy_key_count_is_not_capped(spark, configure, monkeypatch, broadcast_keys):
    configure({SKEW_THRESHOLD_SETTING: "2"})
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_keys)
    assert (
        heavy_keys(spark.range(4_500).selectExpr("id % 1500 AS key"), ["key"]).count()
        == 1_500
    )


def test_salted_join_distributes_heavy_key_across_partitions(skewed, like_a_cluster):
    counts_df = skewed.groupBy(F.col("key").cast("int").alias("key")).count()
    joined_df = salted_join(skewed, counts_df, "key", spread_by="id")
    assert sorted(rows_of(joined_df)) == sorted(
        rows_of(skewed.join(counts_df, "key", "left"))
    )
    assert largest_partition_share(joined_df) < 0.3


def test_running_aggregates_carry_across_partitions(skewed, like_a_cluster):
    sum_df = with_running_aggregate(skewed, ["key"], ["id"], "before", Sum("id"))
    assert largest_partition_share(sum_df) < 0.3
    ids = range(0, 3000, 2)
    assert rows_of(sum_df.filter("key = 0").orderBy("id").select("before")) == [
        (n,) for n in accumulate([0, *ids[:-1]])
    ]

    latest_df = with_running_aggregate(
        skewed, ["key"], ["id"], "before", Latest("rare")
    ).filter("key = 0")
    expected = [
        (
            n,
            max(
                (prev_id for prev_id in range(0, n, 2) if prev_id % 700 < 3),
                default=None,
            ),
        )
        for n in ids
    ]
    assert sorted(rows_of(latest_df.select("id", "before"))) == expected

    max_df = with_running_aggregate(
        skewed, ["key"], ["id"], "before", Max("rare")
    ).filter("key = 0")
    assert sorted(rows_of(max_df.select("id", "before"))) == expected


def test_rows_are_numbered_across_partitions(spark, like_a_cluster):
    numbered_df = number_rows(
        spark.range(1000).selectExpr("string(id) AS text"), ["text"], "position"
    )
    assert largest_partition_share(numbered_df) < 0.5
    assert sorted(rows_of(numbered_df.select("position", "text"))) == list(
        enumerate(sorted(map(str, range(1000))), 1)
    )


def test_ordered_results_are_deterministic_after_shuffle_output_loss(
    spark, skewed, like_a_cluster
):
    numbered_df = number_rows(skewed, ["key", "id"], "position")
    summed_df = with_running_aggregate(
        numbered_df, ["key"], ["id"], "before", Sum("position")
    )
    initial_rows = summed_df.collect()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert set(summed_df.collect()) == set(initial_rows)


def test_last_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_final_plan(last_per_key(skewed, "key", "id"))
    assert "row_number(), 1, Partial" in plan.split("Exchange hashpartitioning")[1]


def test_running_balances_shuffle_and_sort_ledger_once(spark, small_data):
    plan = get_final_plan(fee_history(Source.of(spark, small_data)["ledger"]))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_id_ranges_cover_all_ids_in_numeric_and_string_order(frame):
    rng = Random(0)
    ids = [
        -(2**63),
        -10,
        -9,
        0,
        9,
        10,
        2**63 - 1,
        *(rng.randrange(-(10**n), 10**n) for n in [*range(1, 18)] * 30),
    ]
    ranges = compute_id_ranges(
        frame("id bigint", *zip(ids), (None,)), "id", most_gaps=31
    )
    assert len(ranges) < 80
    for cast in (int, str):
        bounds = [sorted(map(cast, id_range)) for id_range in ranges]
        assert all(
            any(low <= cast(value) <= high for low, high in bounds) for value in ids
        )


@pytest.mark.parametrize("most_gaps", [0, 5, 128])
def test_id_ranges_split_at_largest_gaps(frame, like_a_cluster, most_gaps):
    rng = Random(most_gaps)
    ids = list(
        accumulate(
            rng.sample([*range(1, 200), *range(300, 30_000, 300)], 290), initial=10**12
        )
    )
    gaps = sorted(
        (high - low, low, high) for low, high in pairwise(ids) if high - low > PAGE_ROWS
    )[::-1][:most_gaps]
    bounds = sorted(
        [ids[0], ids[-1], *(bound for _, *gap_bounds in gaps for bound in gap_bounds)]
    )
    expected = list(zip(bounds[::2], bounds[1::2], strict=True))
    assert (
        compute_id_ranges(frame("id bigint", *zip(ids * 2)), "id", most_gaps)
        == expected
    )
    assert compute_id_ranges(frame("id bigint", (None,)), "id", most_gaps) == []


def test_payment_join_uses_aqe_skew_join_for_heavy_account(
    spark, small_data, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    source = Source.of(spark, small_data)
    ledger_df = spark.range(30_000).selectExpr(
        "id AS pay_id",
        "IF(id % 5 > 0, 1, id % 97) AS uid",
        "3L AS type_code",
        "1 AS amount",
        "NULL AS paid_at",
    )
    payers_df = resolve_target_keys(source["subscribers"], source["target_users"])
    assert "skew=true" in get_final_plan(
        select_payments(ledger_df, payers_df, F.broadcast(source.codes("pay_type")))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(lookups.scheduled_tariff_changes(spark, small_data))
    assert "EqualTo(category,431)" in plan
    assert "ReadSchema: struct<uid:bigint,next_tariff_code:bigint>" in plan


def test_hierarchy_resolution_handles_long_chains_orphans_and_cycles(frame):
    chain = [(uid, uid - 1) for uid in range(1, 71)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    roots_df = resolve_hierarchy_roots(
        frame(
            "uid bigint, parent_id bigint",
            *chain,
            *cycles,
            (0, 70),
            (200, 404),
            (201, 200),
        )
    )
    assert sorted(rows_of(roots_df)) == [
        (0, "rooted", 1, 70),
        *((uid, "rooted", 1, uid - 1) for uid, _ in chain),
        *((uid, "loop", None, None) for uid, _ in cycles),
        (200, "orphaned", 200, 0),
        (201, "orphaned", 200, 1),
    ]


def test_connected_components_of_paths_with_random_node_order(frame):
    nodes = Random(0).sample(range(300), 300)
    paths = [nodes[:200], nodes[200:298], nodes[298:]]
    edges_df = frame(
        "high bigint, low bigint",
        *((max(pair), min(pair)) for path in paths for pair in pairwise(path)),
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert sorted(rows_of(connected_components(edges_df))) == sorted(expected)


def test_connected_components_of_deep_trees_with_duplicate_edges(frame):
    edges = [(node, node - 1) for node in range(1, 40)] + [
        (100 + node, 100 + node // 2) for node in range(1, 40)
    ]
    components_df = connected_components(
        frame("high bigint, low bigint", *edges, *edges[::3])
    )
    assert sorted(rows_of(components_df)) == [
        (node, node // 100 * 100) for node, _ in edges
    ]


@pytest.mark.parametrize(
    ("rows", "wide_bytes", "tasks"),
    [(0, 0, 4), (950_000, 0, 10), (1, 256_000_000, 11), (3_000_000, 0, 40)],
)
def test_narrowed_partition_count_scales_with_input_size(
    spark, configure, rows, wide_bytes, tasks
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result_df = skew.narrowed(spark.range(200).repartition("id"), rows, wide_bytes)
    assert result_df.rdd.getNumPartitions() == tasks
    assert sorted(rows_of(result_df)) == [(row_id,) for row_id in range(200)]


def test_fuzzy_match_logins_counts_each_candidate_once(frame):
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("ж😀", repeat=size)
    ]
    users = list(enumerate([word.upper() for word in words[::2]] + words[::3]))
    expected = []
    for word in words:
        matches = sorted(
            (edits, uid, login)
            for uid, login in users
            if (edits := levenshtein(word, login.lower())) <= 1
        )
        expected += [
            (word, uid, login, edits, len(matches)) for edits, uid, login in matches[:1]
        ]
    matches_df = fuzzy_match_logins(
        frame("login string", *zip(words)),
        frame("target_uid bigint, login string", *users),
    )
    assert sorted(rows_of(matches_df)) == sorted(expected)


def test_html_rendering_uses_one_shuffle(frame, like_a_cluster):
    df = frame(
        "login string, password string, fio string",
        ("bob", "b", "Bob"),
        ("ann", "a", "Ann"),
    )
    assert (
        get_final_plan(render_html_document(Records(df, {"3.FIO": "fio"}))).count(
            "Exchange"
        )
        == 1
    )


def test_street_and_building_ids_each_start_at_one(frame, like_a_cluster):
    addresses = [
        ("Oak", "2"),
        ("Oak", "2"),
        ("Oak", ""),
        ("Elm", None),
        ("", "7"),
        (None, "9"),
        ("Unused", "1"),
    ]
    houses_df = frame(
        "house_id bigint, street string, building string",
        *((n, *addr) for n, addr in enumerate(addresses)),
    )
    accounts_df = frame("house_id bigint", *((house_id,) for house_id in range(6)))
    dimensions = address_dimensions(accounts_df, houses_df)
    assert sorted(rows_of(dimensions.streets)) == [
        (1, "", 1),
        (2, "Elm", 1),
        (3, "Oak", 1),
    ]
    assert sorted(rows_of(dimensions.builds)) == [(1, 1, "7"), (2, 3, ""), (3, 3, "2")]
    locations_df = (
        dimensions.locate(accounts_df)
        .orderBy("house_id")
        .select("street_id", "location_id")
    )
    assert rows_of(locations_df) == [(3, 3), (3, 3), (3, 2), (2, 0), (1, 1), (None, 0)]
