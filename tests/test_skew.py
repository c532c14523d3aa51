from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from kilnbook.operators.skew import (
    skew_aware_join,
    exact_medians,
    find_hot_keys,
    with_descending_cumulative_sums,
)
from tests.support.by_hand import group_by_key
from tests.support.frames import to_multiset


@pytest.fixture
def skewed(spark):
    return spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    )


def test_detects_only_hot_keys(skewed):
    assert skewed.filter(find_hot_keys(skewed, ["key"])).select(
        "key"
    ).distinct().collect() == [(0,)]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies"]
)
def test_skew_aware_join_spreads_hot_key_across_partitions(spark, skewed, columns):
    df = skewed.select(*columns)
    lookup_df = spark.range(5_000).withColumnRenamed("id", "key").hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = (
            skew_aware_join(df, lookup_df, ["key"], "inner")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(size for _, size in partition_sizes) == 90_000
    assert max(size for _, size in partition_sizes) < 1.5 * 90_000 / 8


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(frame, how):
    df = frame(
        enumerate([None, "hot", "unmatched"] * 40 + ["a", "b"]), "id int, key string"
    )
    lookup_df = frame(
        [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "key string, value int"
    )
    assert to_multiset(skew_aware_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_rejects_mismatched_join_key_types(frame):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            frame([(1, 1)], "id int, key int"),
            frame([(1,)], "key long"),
            ["key"],
            "inner",
        )


@pytest.mark.parametrize("hot_rows", [60_000, 60_001])
def test_medians_are_exact_for_hot_and_small_groups(frame, hot_rows):
    rng = Random(hot_rows)
    rows = [("distinct", rng.gauss(0, 1)) for _ in range(hot_rows)]
    rows += [("two values", float(i % 2)) for i in range(hot_rows)]
    rows += [
        (f"small {size}", rng.random()) for size in range(1, 6) for _ in range(size)
    ]
    actual = dict(
        exact_medians(
            frame(rows, "key string, value double"), ["key"], "value"
        ).collect()
    )
    assert actual == pytest.approx(
        {key: median(values) for key, values in group_by_key(rows).items()}, abs=1e-15
    )


def test_cumulative_sums_carry_across_blocks(frame):
    histogram = [
        (value, i + 1)
        for i, value in enumerate([-(2**31), -1, 0, 65_535, 65_536, 2**31 - 1])
    ]
    totals_df = with_descending_cumulative_sums(
        frame(histogram, "value int, amount long"), "value", {"reached": "amount"}
    )
    assert to_multiset(
        totals_df.select("value", "reached", "reached_overall")
    ) == to_multiset(
        (
            value,
            sum(amount for other_value, amount in histogram if other_value >= value),
            21,
        )
        for value, _ in histogram
    )
