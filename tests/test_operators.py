"""Tests for merges, joins, graph traversals and pair counts against brute-force implementations on random data."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.support import create_df, sort_rows, collect_sorted_rows
from tillhouse.operators.graph import connected_components, shortest_paths
from tillhouse.operators.joins import semi_join, join_as_of, lookup, find_orphans
from tillhouse.operators.merge import detect_changes, first_per_key, latest_first_order
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Scratch
from tillhouse.sources.tables import Table

START = datetime(2024, 1, 1)
RECORDS_SCHEMA = "id STRING, changed_at TIMESTAMP_NTZ, record_no BIGINT"


def test_upsert_newer_is_independent_of_batching(spark, tmp_path):
    rng = Random(1)
    timestamps = [None, START, START + timedelta(microseconds=1)]
    records = [
        (rng.choice("abcdefghij"), rng.choice(timestamps), record_no)
        for record_no in range(30)
    ]
    latest_by_id = {record[0]: record for record in sort_rows(records)}
    assert collect_sorted_rows(
        first_per_key(
            create_df(spark, RECORDS_SCHEMA, records), ["id"], latest_first_order()
        )
    ) == sort_rows(latest_by_id.values())
    table = Table(spark, str(tmp_path), key=["id"])
    for batch in (records[20:], records[:10], records[5:25], records[:10]):
        table.upsert_newer(create_df(spark, RECORDS_SCHEMA, batch), "changed_at")
    assert collect_sorted_rows(table.read()) == sort_rows(latest_by_id.values())


def test_detect_changes_uses_null_safe_equality(spark):
    stored_df = create_df(
        spark, "id STRING, value INT", [("same", None), ("emptied", 1), ("gone", 2)]
    )
    incoming_df = create_df(
        spark,
        "id STRING, value INT",
        [("same", None), ("emptied", None), ("new", None)],
    )
    assert collect_sorted_rows(detect_changes(stored_df, incoming_df, ["id"])) == [
        ("emptied", None, "update"),
        ("new", None, "insert"),
    ]


def test_join_keys_match_exactly_and_nulls_never_match(spark):
    df = create_df(spark, "key STRING", [("a",), ("A",), ("a ",), ("",), (None,)])
    lookup_df = create_df(
        spark, "key STRING, value INT", [("a", 1), ("", 2), (None, 3)]
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "key")) == [
        (None, None),
        ("", 2),
        ("A", None),
        ("a", 1),
        ("a ", None),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df, "key")) == [("",), ("a",)]
    assert collect_sorted_rows(find_orphans(df, lookup_df, "key")) == [
        (None,),
        ("A",),
        ("a ",),
    ]


@pytest.mark.parametrize("few_versions", [0, 16, 1000])
def test_join_as_of_matches_version_valid_at_event_time(spark, few_versions):
    rng = Random(2)
    offsets_by_key = {
        "once": [500],
        "even": rng.sample(range(1000), 60),
        "burst": [0, *(400 + step / 1000 for step in range(50)), 10**8],
    }
    starts = {
        key: sorted(START + timedelta(seconds=offset) for offset in offsets)
        for key, offsets in offsets_by_key.items()
    }
    versions = [
        (key, start, end)
        for key, times in starts.items()
        for start, end in pairwise([*times, None])
    ]
    event_times = [
        start + timedelta(microseconds=shift)
        for _, start, _ in versions
        for shift in (-1, 0)
    ]
    events = [
        (key, ts) for key in (*starts, "unknown", None) for ts in (*event_times, None)
    ]

    def find_validity_interval(key, ts):
        candidates = [
            (start, end)
            for version_key, start, end in versions
            if version_key == key and ts and start <= ts
        ]
        return candidates[-1] if candidates else (None, None)

    joined_df = join_as_of(
        create_df(spark, "key STRING, time TIMESTAMP_NTZ", events),
        create_df(
            spark,
            "key STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
            versions,
        ),
        "key",
        "time",
        few_versions,
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*event, *find_validity_interval(*event)) for event in events
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = Random(3)
    chain = [f"c{i}" for i in rng.sample(range(10_000), 300)]
    random_edges = [
        (f"t{rng.randrange(80)}", f"t{rng.randrange(80)}") for _ in range(60)
    ]
    edges = [
        *pairwise(chain),
        *((f"s{i}", "s~") for i in range(50)),
        *random_edges,
        ("", "\U0001d4d0"),
        ("x", "x"),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a STRING, b STRING", edges))
    ) == sort_rows(expected)


def test_shortest_paths_matches_breadth_first_search(spark):
    rng = Random(4)
    random_edges = [
        (f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(90)
    ]
    cycle_edges = [("l0", "l1"), ("l1", "l2"), ("l2", "l0"), ("l2", "tail")]
    edges = [*pairwise(f"c{i}" for i in range(400)), *random_edges, *cycle_edges]
    sources = [("c0", 1), ("n0", 7), ("n0", 5), ("n1", 3), ("n2", 9)]
    visited, frontier, hops = {}, sources, 0
    while frontier := [
        (node, origin) for node, origin in frontier if node not in visited
    ]:
        visited.update(
            (node, (hops, origin)) for node, origin in sorted(frontier, reverse=True)
        )
        frontier = [
            (child, visited[node][1])
            for node in dict(frontier)
            for parent, child in edges
            if parent == node
        ]
        hops += 1
    paths_df = shortest_paths(
        create_df(
            spark,
            "parent STRING, node STRING, preference INT",
            [(*edge, i) for i, edge in enumerate(edges)],
        ),
        create_df(spark, "node STRING, origin INT", sources),
    )
    assert collect_sorted_rows(paths_df, "node", "hops", "origin") == sort_rows(
        (node, *path) for node, path in visited.items()
    )


def test_shortest_paths_converges_quickly_on_long_chain_with_cycles_and_unreachable_nodes(
    spark, monkeypatch
):
    chain = [(f"c{i}", f"c{i + 1}", 2) for i in range(1000)]
    back_edges = [(f"c{i + 3}", f"c{i}", 1) for i in range(5, 1000, 10)]
    unreachable_edges = [(f"lost {i}", f"c{i}", 1) for i in range(10, 1000, 10)]
    keep_calls, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: keep_calls.append(df) or original_keep(scratch, df),
    )
    edges_df = create_df(
        spark,
        "parent STRING, node STRING, preference INT",
        [*chain, *back_edges, *unreachable_edges],
    )
    paths_df = shortest_paths(
        edges_df, create_df(spark, "node STRING, origin INT", [("c0", 1)])
    )
    assert dict(collect_sorted_rows(paths_df, "node", "hops")) == {
        f"c{i}": i for i in range(1001)
    }
    assert len(keep_calls) < 15


def test_shortest_paths_converges_quickly_on_long_branching_chain(spark, monkeypatch):
    detour_edges = [
        edge
        for i in range(1000)
        for edge in ((f"c{i}", f"d{i}", 1), (f"d{i}", f"c{i + 1}", 1))
    ]
    direct_edges = [(f"c{i}", f"c{i + 1}", 2) for i in range(1000)]
    keep_calls, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: keep_calls.append(df) or original_keep(scratch, df),
    )
    edges_df = create_df(
        spark, "parent STRING, node STRING, preference INT", detour_edges + direct_edges
    )
    paths_df = shortest_paths(
        edges_df, create_df(spark, "node STRING, origin INT", [("c0", 1)])
    )
    expected = {f"c{i}": i for i in range(1001)} | {f"d{i}": i + 1 for i in range(1000)}
    assert (
        dict(collect_sorted_rows(paths_df, "node", "hops")) == expected
        and len(keep_calls) < 12
    )


@pytest.mark.parametrize("min_baskets, block_size", [(1, 4), (3, 4), (5, 64)])
def test_frequent_pair_counts_are_exact_with_large_baskets(
    spark, min_baskets, block_size
):
    rng = Random(5)
    items = [f"p{i}" for i in range(90)]
    baskets = [rng.sample(items[:12], rng.randint(1, 4)) for _ in range(60)]
    baskets += [rng.sample(items, size) for size in (90, 90, 80, 70, 70, 30, 20, 9)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (str(i), item) for i, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        create_df(spark, "basket STRING, item STRING", basket_items),
        min_baskets,
        block_size,
    )
    assert collect_sorted_rows(pairs_df) == sort_rows(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_run_concurrently_finishes_all_jobs_before_raising(spark):
    results = []

    def job(item):
        results.append(1 / item)

    with pytest.raises(ZeroDivisionError, match="while processing 0"):
        run_concurrently(spark, job, [0, 1, 2])
    assert sorted(results) == [0.5, 1]
