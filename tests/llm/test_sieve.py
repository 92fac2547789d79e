import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_native_plan, get_physical_plan
from tillhouse.llm.sieve import apply_bloom_filter


def make_hashed_df(spark, num_rows: int):
    return spark.range(num_rows).withColumn("hash", F.xxhash64("id"))


@pytest.mark.parametrize(
    ("word_bits", "most_others"), [(21, 5), (10, 1000), (1, 95_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, word_bits, most_others
):
    candidate_ids = [
        row.id
        for row in apply_bloom_filter(
            make_hashed_df(spark, 100_000),
            make_hashed_df(spark, 5000),
            "hash",
            word_bits,
        ).collect()
    ]
    assert (
        sorted(candidate_ids)[:5000] == list(range(5000))
        and len(candidate_ids) <= 5000 + most_others
    )


def test_only_bloom_filter_is_shuffled(spark):
    filtered_df = apply_bloom_filter(
        make_hashed_df(spark, 1000), make_hashed_df(spark, 100), "hash"
    )
    assert_native_plan(filtered_df)
    assert get_physical_plan(filtered_df).count(
        "hashpartitioning"
    ) == 1 and filtered_df.columns == ["id", "hash"]


def test_null_keys_or_empty_build_side_return_no_rows(spark):
    null_keys_df = spark.range(3).withColumn("hash", F.lit(None).cast("long"))
    assert (
        apply_bloom_filter(null_keys_df, null_keys_df, "hash").isEmpty()
        and apply_bloom_filter(
            make_hashed_df(spark, 10), make_hashed_df(spark, 0), "hash"
        ).isEmpty()
    )
