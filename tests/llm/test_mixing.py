import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    documents,
    make_edge_case_rows,
    split_words,
)
from tillhouse.llm.mixing import (
    MixConfig,
    apportion,
    cyclic_weights,
    sample_blocks,
    mix_documents,
)

MIX = MixConfig(budget=1.5, max_epochs=2, block_words=10, shards=4)
# 12,000 words are allocated by weights 5, 2, 1, 5. Sources "a" and None hit the two-epoch cap; the rest is split 2:1.
SOURCE_SIZES = {"a": 500, "b": 3000, "c": 3500, None: 1000}
TARGETS = {"a": 1000, "b": 6000, "c": 3000, None: 2000}


@pytest.fixture(scope="module")
def docs(spark):
    lengths = [
        (source, n_words)
        for source, size in SOURCE_SIZES.items()
        for n_words in (3, 17, 30) * (size // 50)
    ]
    return documents(
        spark,
        [
            (n, "w " * n_words, "aa", source)
            for n, (source, n_words) in enumerate(lengths)
        ],
    )


@pytest.fixture(scope="module")
def drawn(docs):
    sampled_df = sample_blocks(docs, cyclic_weights(docs, (5, 2, 1)), MIX)
    assert_native_plan(sampled_df)
    return sampled_df.collect()


@pytest.mark.parametrize("spread", [1, 3, 3000])
def test_quotas_match_sequential_sainte_lague_apportionment(spark, spread):
    rng = random.Random(spread)
    votes = {
        f"s{n:02}": rng.choice((0.0, 0.75, rng.random() * spread)) for n in range(25)
    }
    quotas_df = apportion(
        spark.createDataFrame(
            pa.table({"group": list(votes), "votes": list(votes.values())})
        ),
        7,
    )
    seats, expected = Counter(), Counter()
    for shard in range(7):
        while seats.total() < round(sum(votes.values())) * (shard + 1) // 7:
            winner = max(votes, key=lambda group: votes[group] / (2 * seats[group] + 1))
            seats[winner] += 1
            expected[winner, shard] += 1
    assert {
        (row.group, row.shard): row.quota for row in quotas_df.collect() if row.quota
    } == expected


def test_sources_reach_their_capped_targets(drawn):
    assert {row.source: row.source_size for row in drawn} == SOURCE_SIZES
    assert {row.source: row.target for row in drawn} == pytest.approx(TARGETS)
    assert {
        source: sum(row.taken for row in drawn if row.source == source)
        for source in SOURCE_SIZES
    } == TARGETS
    assert all(row.taken <= (1 if row.source == "c" else 2) * row.size for row in drawn)


def test_blocks_have_equal_size_and_shards_have_same_source_mix(drawn):
    block_sizes = Counter()
    for row in drawn:
        for span in row.draws:
            block_sizes[span.shard, row.source, span.block, span.epoch] += (
                span.end - span.start
            )
    assert set(block_sizes.values()) == {10}
    quotas = Counter((shard, source) for shard, source, _, _ in block_sizes)
    assert quotas == {
        (shard, source): target // 40
        for shard in range(4)
        for source, target in TARGETS.items()
    }


def test_sampling_depends_on_seed_not_partitioning(docs, drawn):
    def count_sampled_words(df, config):
        return {
            row.doc_id: row.taken
            for row in sample_blocks(
                df, cyclic_weights(docs, (5, 2, 1)), config
            ).collect()
        }

    baseline = {row.doc_id: row.taken for row in drawn}
    assert (
        count_sampled_words(docs.repartition(3), MIX)
        == baseline
        != count_sampled_words(docs, MixConfig(1.5, 2, 10, 4, seed=1))
    )


def test_document_level_sampling_is_within_one_document_of_target(docs):
    mixed_df = mix_documents(docs, cyclic_weights(docs, (5, 2, 1)), MIX)
    rows = mixed_df.collect()
    assert (
        mixed_df.dtypes == docs.dtypes
        and max(Counter(row.doc_id for row in rows).values()) == 2
    )
    for source, target in TARGETS.items():
        assert (
            abs(
                sum(len(row.text.split()) for row in rows if row.source == source)
                - target
            )
            <= 30
        )


def test_handles_edge_case_rows_and_sources_without_weight_or_words(spark):
    rows = make_edge_case_rows() + [
        (20, "", "aa", "blank"),
        (21, "a b", "aa", "unwanted"),
        (22, "a b", "aa", "unlisted"),
    ]
    weights = pa.table(
        {
            "source": ["web", "books", None, "blank", "unwanted"],
            "weight": [1, 1, 1, 1, 0],
        }
    )
    results = sample_blocks(
        documents(spark, rows, clashing=True),
        spark.createDataFrame(weights),
        MixConfig(budget=9),
    ).collect()
    assert_columns_preserved(results)
    assert len(results) == len(rows)
    for row in results:
        epochs = 0 if row.source in ("unwanted", "unlisted") else 2
        assert (row.size, row.taken) == (len(split_words(row.text)), epochs * row.size)
        assert row.target == epochs * row.source_size


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert sample_blocks(empty_df, cyclic_weights(empty_df, (1,))).collect() == []
