"""Compare the skew-resistant operators with their standard equivalents."""

import random
import statistics
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.aggregates import median_and_sums
from starledger.operators.joins import lookup
from starledger.operators.latest import latest_per_key
from starledger.operators.ranking import ranking_order, top_k
from starledger.operators.sequences import (
    lead_value,
    max_before,
    previous,
    with_running_columns,
    sum_before,
    with_previous,
)
from tests.comparison import assert_same_table
from tests.made_up_data import make_df

ROW_SCHEMA = "key STRING, tick INT, id BIGINT, amount BIGINT"


def make_skewed_rows(count: int) -> list[dict]:
    rng = random.Random(count)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cold{rng.randrange(200)}"]),
            "tick": rng.choice([None, 0, 0, 0, rng.randrange(50)]),
            "id": id,
            "amount": rng.choice([None, None, 0, rng.randrange(-100, 10_000)]),
        }
        for id in rng.sample(range(count), count)
    ]


def largest_partition_share(df) -> float:
    partitions = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(entry["counts"].as_py() for entry in partitions.value_counts()) / len(
        partitions
    )


@pytest.fixture
def wide_spark(spark):
    """Return a session with 32 shuffle partitions and with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 1, 3_000])
def test_running_columns_match_window_functions(spark, keys, count):
    df = make_df(spark, make_skewed_rows(count), ROW_SCHEMA)
    amount = F.col("amount")
    window = Window.partitionBy(*keys).orderBy("tick", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    result_df = with_running_columns(
        df,
        keys,
        ["tick", "id"],
        before=previous(amount),
        after=lead_value(amount),
        high=max_before(amount),
        total=sum_before(amount),
    )
    expected_columns = {
        "before": F.lag(amount).over(window),
        "after": F.lead(amount).over(window),
        "high": F.max(amount).over(preceding_window),
        "total": F.zeroifnull(F.sum(amount).over(preceding_window)),
    }
    assert_same_table(result_df, df.withColumns(expected_columns))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_distribute_hot_key_across_partitions(wide_spark, keys):
    df = make_df(wide_spark, make_skewed_rows(20_000), ROW_SCHEMA)
    assert (
        largest_partition_share(
            with_running_columns(df, keys, ["tick", "id"], before=previous("id"))
        )
        < 0.1
    )


@pytest.mark.parametrize("copies_in_sample", [0, 1, 40])
def test_with_previous_matches_lag_regardless_of_sample(spark, copies_in_sample):
    df = make_df(spark, make_skewed_rows(3_000), ROW_SCHEMA)
    sample_df = make_df(
        spark, make_skewed_rows(3_000)[:500] * copies_in_sample, ROW_SCHEMA
    )
    lag = F.lag("amount").over(Window.partitionBy("key").orderBy("tick", "id"))
    lagged_df = with_previous(df, ["key"], ["tick", "id"], "amount", sample_df)
    assert_same_table(lagged_df, df.withColumn("previous", lag))


def test_with_previous_distributes_hot_key_across_partitions(wide_spark):
    df = make_df(wide_spark, make_skewed_rows(20_000), ROW_SCHEMA)
    assert (
        largest_partition_share(with_previous(df, ["key"], ["tick", "id"], "id")) < 0.1
    )


def test_running_columns_plan_stays_small_with_thousands_of_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(300_000).withColumn("key", F.col("id") < 10)
    result_df = with_running_columns(df, ["key"], ["id"], before=previous("id"))
    start = time.monotonic()
    assert len(result_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert time.monotonic() - start < 10
    assert result_df.filter(F.col("before") == F.col("id") - 1).count() == 300_000 - 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_join_and_distributes_hot_key(wide_spark, how):
    df = make_df(wide_spark, make_skewed_rows(20_000), ROW_SCHEMA)
    lookup_rows = [
        {"key": key, "found": key.upper()} for key in ("hot", "cold1", "unused")
    ]
    lookup_df = make_df(wide_spark, lookup_rows, "key STRING, found STRING")
    joined_df = lookup(df, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_table(joined_df, df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("groups", [["key"], []])
@pytest.mark.parametrize("k", [0, 3, 1_200])
def test_top_k_matches_full_ranking(spark, groups, k):
    extremes = [{"id": -1, "amount": -(2**63)}, {"id": -2, "amount": 2**63 - 1}]
    df = make_df(spark, make_skewed_rows(3_000) + extremes, ROW_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy(*groups).orderBy(*ranking_order("amount"))
    )
    expected_df = df.withColumn("place", rank).filter(F.col("place") <= k)
    assert_same_table(top_k(df, "amount", k, groups), expected_df)


def test_latest_per_key_returns_entire_latest_row(spark):
    versions = [(1, 2, None), (1, 1, 900), (1, None, 7), (1, 2, None), (2, None, 5)]
    rows = [dict(zip(("id", "seq", "stars"), version)) for version in versions]
    latest_df = latest_per_key(make_df(spark, rows, "id INT, seq INT, stars INT"))
    assert sorted(map(tuple, latest_df.collect())) == [(1, 2, None), (2, None, 5)]


def test_median_is_exact(spark):
    rows = make_skewed_rows(1_000)
    amounts = {row["key"]: [] for row in rows}
    for row in rows:
        if row["amount"] is not None:
            amounts[row["key"]].append(row["amount"])
    expected = {
        key: statistics.median(values) if values else None
        for key, values in amounts.items()
    }
    assert (
        dict(
            median_and_sums(
                make_df(spark, rows, ROW_SCHEMA), ["key"], "amount"
            ).collect()
        )
        == expected
    )
