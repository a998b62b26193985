"""Test the skew-safe operators against brute-force implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    event,
    make_flat_events_df,
    rows_of,
    count_shuffled_rows,
)
from tunelens.functions.columns import row_digest
from tunelens.operators.copies import merge_local_duplicates
from tunelens.operators.graph import (
    connected_components,
    find_nearest_sources,
    with_components,
)
from tunelens.operators.joins import (
    find_hot_keys,
    estimate_key_counts,
    skew_aware_join,
    tiled_join,
)
from tunelens.operators.nearest import find_nearest_events
from tunelens.operators.ordered import with_running_sums, find_consecutive_runs
from tunelens.plans.enrichment import enrich_tunes
from tunelens.schemas import PROFILES
from tunelens.session import settings
from tunelens.sources.literals import create_local_dataframe

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    keys = ["hot"] * 60 + [None] * 40 + ["lonely"] * 40 + [f"k{n}" for n in range(30)]
    facts_df = create_local_dataframe(
        spark, [(n % 7, key) for n, key in enumerate(keys)], "n int, key string"
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("k1", None),
        ("other", 4),
    ]
    lookup_df = create_local_dataframe(spark, lookup_rows, "key string, value int")
    result_df = skew_aware_join(facts_df, lookup_df, ["key"], how)
    expected_df = facts_df.join(lookup_df, ["key"], how)
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "identical copies"]
)
def test_hot_fact_key_is_distributed_across_partitions(spark, payload):
    facts_df = spark.range(0, 9000, 1, 64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", payload
    )
    joined_df = skew_aware_join(facts_df, spark.range(9000).toDF("key"), ["key"])
    key_partitions = rows_of(joined_df.select("key", F.spark_partition_id()))
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert partition_counts.total() == 3000
    assert max(partition_counts.values()) < 9000 / 8


def test_hot_lookup_keys_are_distributed_across_partitions(spark):
    facts_df = spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS fact")
    lookup_df = spark.range(0, 900, 1, 64).selectExpr(
        "if(id % 3 = 2, id, id % 3) AS key"
    )
    joined_df = skew_aware_join(
        facts_df, lookup_df, ["key"], lookup_load=lookup_df.groupBy("key").count()
    )
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key"))
    key_partitions = rows_of(joined_df.select("key", F.spark_partition_id()))
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 1
            ).values()
        )
        < 300 / 2
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_tiled_join_limits_output_rows_per_partition(spark, threshold):
    def make_join_input(name, n_square, n_tall, n_wide):
        keys = (
            ["square"] * n_square
            + ["tall"] * n_tall
            + ["wide"] * n_wide
            + [None, name] * 20
        )
        keys += [f"k{n % 200}" for n in range(1000)]
        return create_local_dataframe(
            spark, [*enumerate(keys), (0, "square")], f"{name} int, key string"
        )

    left_df = make_join_input("a", 150, 2000, 2)
    right_df = make_join_input("b", 150, 2, 2000)
    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, aqe_conf):
        joined_df = tiled_join(left_df, right_df, ["key"], rows_per_task=2000)
        rows_with_partition = rows_of(joined_df.select("*", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in rows_with_partition], left_df.join(right_df, "key")
    )
    assert max(Counter(row[-1] for row in rows_with_partition).values()) < 2 * 2000


def test_tunes_are_deduplicated_and_joined_in_one_shuffle(spark):
    pairs = [(f"R{n % 200}", n) for n in range(2000)] + [
        ("rig", n % 50) for n in range(1000)
    ]
    tunes_df = make_flat_events_df(
        spark, [event(receiver_id, latency=n) for receiver_id, n in pairs + pairs[:20]]
    )
    profile_rows = [
        (None, receiver_id, *[None] * 16) for receiver_id in [*dict(pairs), "R1", "rig"]
    ]
    enriched_df = enrich_tunes(
        tunes_df, create_local_dataframe(spark, profile_rows, PROFILES.schema)
    )
    result_df = enriched_df.select("receiver_id", "latency")
    assert_same_rows(result_df, list(set(pairs)))
    assert 2000 < count_shuffled_rows(result_df) < 3500


def test_hot_key_is_detected_from_estimated_counts(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, 0, id % 1000) AS key")
    key_counts_df = estimate_key_counts(df, ["key"])
    assert key_counts_df.selectExpr("sum(count)").first()[0] < 2_000_000
    assert len(find_hot_keys(key_counts_df, ["key"])) == 1


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(1000).groupBy("id").count(), ["id"]) == {}


def test_running_sums_continue_across_partition_boundaries(spark):
    rng = random.Random(1)
    group_sizes = {"a": 90, None: 40, "": 1}
    amounts = {
        key: [rng.randrange(5) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, n, amount)
        for key, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, n int, amount int"
    )
    expected = [
        (key, n, values[n], running_sum, sum(values))
        for key, values in amounts.items()
        for n, running_sum in enumerate(accumulate(values))
    ]
    assert_same_rows(with_running_sums(df, ["key"], ["n"], {"sum": "amount"}), expected)


def test_consecutive_runs_merge_across_partition_boundaries(spark):
    rng = random.Random(2)
    sequences = {
        "long runs": "a" * 100 + "b" + "a" * 60,
        "alternating": "ab" * 40,
        "random": "".join(rng.choices("aab", k=120)),
        "single": "b",
    }
    rows = [
        (key, *time_value)
        for key, values in sequences.items()
        for time_value in enumerate(values)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, time int, value string"
    )

    expected = []
    for key, values in sequences.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            previous_value = values[start - 1] if start else None
            next_start = end if values[end:] else None
            expected.append(
                (
                    key,
                    run_no,
                    value,
                    previous_value,
                    start,
                    end - 1,
                    next_start,
                    end - start,
                )
            )
            start = end
    result_df = find_consecutive_runs(
        df, "key", ["time"], "value", "time", {"length": "1"}
    )
    assert_same_rows(result_df.drop("slice_no"), expected)


def test_nearest_events_match_brute_force_search(spark):
    rng = random.Random(3)
    events = [
        (
            rng.choice("ab"),
            at(seconds=rng.randrange(-160, 160) / 4),
            rng.choice([None, 1, 2]),
        )
        for _ in range(70)
    ]
    probes = [(key, at(seconds=second)) for key in "abc" for second in range(-50, 50)]

    expected = []
    for key, probe_time in probes:
        ranked = sorted(
            (
                abs(event_time - probe_time).total_seconds(),
                event_time,
                tie_breaker is None,
                tie_breaker,
            )
            for event_key, event_time, tie_breaker in events
            if event_key == key
        )
        if ranked and ranked[0][0] <= 2:
            expected.append((key, probe_time, ranked[0][1], ranked[0][3]))
    result_df = find_nearest_events(
        create_local_dataframe(spark, probes * 2, "key string, moment timestamp_ntz"),
        create_local_dataframe(
            spark, events * 2, "key string, time timestamp_ntz, tie int"
        ),
        key="key",
        moment="moment",
        time="time",
        tie_breakers=["tie"],
        within_seconds=2,
    )
    assert_same_rows(result_df, expected)


def distances_from(source, memberships):
    distances, frontier = {source: 0}, {source}
    while frontier:
        hops = max(distances.values()) + 1
        links = {link for node, link in memberships if node in frontier}
        frontier = {
            node for node, link in memberships if link in links
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def make_mixed_graph(chain_length):
    """Build a graph with a randomly ordered chain, a large star and small random components."""
    rng = random.Random(4)
    chain = [f"c{n}" for n in rng.sample(range(chain_length), chain_length)]
    memberships = {
        (node, f"step{n + offset}") for n, node in enumerate(chain) for offset in (0, 1)
    }
    memberships |= {(f"s{n}", "hotel") for n in range(60)}
    memberships |= {
        (f"r{rng.randrange(60)}", f"l{rng.randrange(50)}") for _ in range(50)
    }
    return chain, sorted(memberships)


def test_connected_components_span_long_chains(spark):
    _, memberships = make_mixed_graph(300)
    nodes = sorted({node for node, _ in memberships} | {"alone"})
    labelled_df = with_components(
        create_local_dataframe(spark, zip(nodes), "node string"),
        create_local_dataframe(spark, memberships, "node string, link string"),
    )
    components = rows_of(labelled_df.groupBy("component").agg(F.collect_list("node")))
    assert sorted(node for _, members in components for node in members) == nodes
    for _, members in components:
        assert set(members) == distances_from(members[0], memberships).keys()


@pytest.mark.parametrize("max_per_task", [1000, 8], ids=["one block", "many blocks"])
def test_nearest_sources_match_bfs_from_each_source(spark, max_per_task):
    chain, memberships = make_mixed_graph(7)
    sources = [chain[0], chain[-1], "s5", "s40", *(f"r{n}" for n in range(0, 60, 5))]
    nearest_by_node = {}
    for source in {node for node, _ in memberships}.intersection(sources):
        for node, hops in distances_from(source, memberships).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )

    result_df = find_nearest_sources(
        create_local_dataframe(spark, memberships, "node string, link string"),
        create_local_dataframe(spark, zip(sources), "node string"),
        max_per_task=max_per_task,
    )
    assert_same_rows(
        result_df, [(node, *nearest) for node, nearest in nearest_by_node.items()]
    )


def test_long_chain_converges_in_far_fewer_iterations_than_hops(spark, caplog):
    length = 110_000
    chain_df = spark.range(length).selectExpr(
        "string(id) AS node", "explode(array(string(id), string(id + 1))) AS link"
    )
    with caplog.at_level("INFO", "tunelens.operators.graph"):
        result_df = find_nearest_sources(
            chain_df, create_local_dataframe(spark, [("0",)], "node string")
        )
    assert_same_rows(result_df, [(str(hops), hops, "0") for hops in range(length)])
    assert 1 < caplog.text.count("round") < length / 3000


def test_component_id_is_minimum_node_id(spark):
    chain = [(n, n + 1) for n in range(5, 200)]
    star = [(300, n) for n in range(250, 400)]
    edges_df = create_local_dataframe(
        spark, [*chain, *star, *star, (1, 1)], "a long, b long"
    )
    expected = [
        (1, 1),
        *((n, 5) for n in range(5, 201)),
        *((n, 250) for n in range(250, 400)),
    ]
    assert_same_rows(connected_components(edges_df, max_per_task=16), expected)


def test_duplicates_are_merged_within_each_partition(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 2)) AS text"
    )
    merged_df = merge_local_duplicates(df)
    assert merged_df.count() == 3 * 4
    assert_same_rows(
        merged_df.groupBy("text").sum("copies"), df.groupBy("text").count()
    )


def test_row_digest_distinguishes_null_empty_and_shifted_values(spark):
    values = [None, "", "-", "a", "1:a", "ab", "b", "0:"]
    rows = [(a, b, at(microseconds=n)) for a in values for b in values for n in (0, 1)]
    df = create_local_dataframe(
        spark, rows * 2, "a string, b string, time timestamp_ntz"
    )
    assert df.selectExpr(row_digest(df.columns)).distinct().count() == len(rows)
