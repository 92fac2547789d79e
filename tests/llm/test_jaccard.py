import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.llm.support import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from tillhouse.llm.shingles import build_shingle_sets


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width: int, threshold: str) -> dict[int, tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    min_similarity = Fraction(threshold)
    adjacency = {
        doc_id: [
            other_id
            for other_id, b in shingle_sets.items()
            if other_id != doc_id and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for doc_id, a in shingle_sets.items()
    }
    components = {}
    for component_id in sorted(shingle_sets):
        stack = [component_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = component_id
                stack += adjacency[doc_id]
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in shingle_sets
    }


def collect_components(df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.n_links)
        for row in df.collect()
    }


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build edited, truncated and exact copies of varying length, a transitive chain, and boilerplate-heavy texts."""
    rng = random.Random(5)
    texts = [
        "",
        "one",
        "ONE",
        "one two",
        "É b",
        "é b",
        "a b c d a b c d",
        "a b c d a b c d a",
    ]
    for seed in range(40):
        base_text = generate_text(seed, length := rng.choice((6, 12, 25, 40, 90, 300)))
        for _ in range(rng.choice((1, 2, 3, 8))):
            edited_text = replace_words(
                base_text, *rng.sample(range(length), rng.randrange(length // 30 + 2))
            )
            texts.append(" ".join(edited_text.split()[: length - rng.randrange(3)]))
    texts += [
        replace_words(generate_text(50, 100), *rng.sample(range(100), rng.randrange(3)))
        for _ in range(60)
    ]
    texts += [
        " ".join(generate_text(51, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text(52, 60)} {generate_text(60 + suffix_len, suffix_len)}"
        for suffix_len in range(1, 25)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "parts"),
    [(4, "0.85", None, 1), (5, "0.8", 0, 5), (2, "0.5", 1000, 2)],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, width, threshold, boundary, parts
):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 16)
    docs = documents(spark, make_near_duplicate_rows()).repartition(parts)
    expected = brute_force_components(make_near_duplicate_rows(), width, threshold)
    assert (
        collect_components(jaccard_components(docs, width, float(threshold), boundary))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(41)]
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[:17])),
        (3, " ".join(words[20:])),
        (4, " ".join(words[24:])),
    ]
    expected = {1: (20, 1, 1), 2: (17, 1, 1), 3: (21, 3, 0), 4: (17, 4, 0)}
    assert (
        collect_components(
            jaccard_components(documents(spark, rows), 1, 0.85, boundary=99)
        )
        == expected
    )


def test_shingle_counts_use_ascii_whitespace_and_case_folding():
    texts = [row[1] or "" for row in make_edge_case_rows()] + [
        "A a A a A a",
        "a\x1cb\x85c d",
        "\x0ba\x0cb ",
    ]
    sizes = [
        len(shingle_set)
        for shingle_set in build_shingle_sets(pa.array(["skipped", *texts])[1:], 4)
    ]
    assert sizes == [len(shingles(text, 4)) for text in texts]


def test_size_boundary_is_where_subset_enumeration_stops_reducing_scan_cost():
    assert (
        choose_size_boundary([])
        == choose_size_boundary([(2, 10, 40), (9, 10, 200)])
        == 0
    )
    assert (
        choose_size_boundary(
            [(40, 10, 9000), (2, 10, 9000), (3, 10, 1000), (4, 10, 9000)]
        )
        == 4
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(None, replace_words(generate_text(7, 80), 0))]
    results = jaccard_components(documents(spark, rows, clashing=True)).collect()
    assert_columns_preserved(results)
    expected = [
        (1, 76, 1, 1),
        (2, 76, 1, 1),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (7, 76, 7, 1),
        (None, 76, 7, 1),
    ]
    expected += (
        [(8, 76, 8, 0)] * 2
        + [(9, 76, 9, 0)] * 2
        + [(None, 76, None, 0), (None, 0, None, 0), (-3, 1, -3, 0)]
    )
    expected.append((6, len(shingles(generate_text(6, 60_000), 5)), 6, 0))
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in results
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows() + [
        (20, replace_words(generate_text(6, 60_000), 7, 30_000))
    ]
    deduped_rows = drop_near_duplicates(documents(spark, rows, clashing=True)).collect()
    assert_columns_preserved(deduped_rows)
    assert sorted((row.doc_id for row in deduped_rows), key=repr) == [
        -3,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_deduplicates_large_cluster_including_transitive_matches(spark):
    text = generate_text(1, 200)
    cluster_rows = [(10 + n, f"{text} end{n}") for n in range(1200)]
    direct_match = replace_words(text, 10, 20, 30, 40)
    non_match = replace_words(text, 100, 110, 120, 130, 140, 150)
    transitive_match = replace_words(direct_match, 50, 60, 70)
    # Both excerpts contain only shingles found in the cluster, and the short one matches only the long one.
    long_excerpt, short_excerpt = (
        " ".join(text.split()[:n_words]) for n_words in (175, 145)
    )
    docs = documents(
        spark,
        cluster_rows
        + [
            (1, transitive_match),
            (2, direct_match),
            (3, non_match),
            (4, long_excerpt),
            (5, short_excerpt),
            (6, text),
        ],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [1, 3]
