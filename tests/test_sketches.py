"""Compare sketch estimates with exact counts, including on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from starledger.operators.messages import decode
from starledger.plans.sketches import distinct, frequency
from starledger.sources.tables import CATALOG, MESSAGES, SIGHTINGS


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory) -> str:
    """Write a high-cardinality dataset with 300 hot ids over five weeks, one of which has no polls."""
    output_dir = tmp_path_factory.mktemp("crowded")
    row_id = F.col("id")
    week = F.get(F.lit([0, 1, 2, 4]), (row_id / 75_000).cast("int"))
    hot_id = F.floor(F.pow(300, F.rand(1)))
    df = spark.range(300_000).select(
        row_id.alias("seq"),
        F.when(F.rand(2) < 0.3, hot_id).otherwise(row_id - week * 40_000).alias("id"),
        F.timestamp_seconds(1_704_067_200 + week * 604_800).alias("polled_at"),
        F.when(F.rand(3) < 0.9, "Go").alias("language"),
        F.floor(F.pow(1e6, F.rand(4))).alias("stargazers_count"),
    )
    df = df.withColumn("value", F.to_json(F.struct("id")).cast("binary"))
    for table in (CATALOG, MESSAGES, SIGHTINGS):
        df.write.parquet(table.path(output_dir))
    return str(output_dir)


@pytest.fixture(params=["sample_data", "awkward_data", "crowded_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def columns(df, *names):
    return zip(*df.select(*names).toArrow().to_pydict().values())


def test_approx_distinct_repos_is_within_tolerance_and_idempotent(
    foreign_spark, data_dir, tmp_path
):
    ids_by_group = defaultdict(set)
    sightings_df = SIGHTINGS.read(foreign_spark, data_dir)
    for id, polled_at, language in columns(sightings_df, "id", "polled_at", "language"):
        if language not in (None, "Unknown", "null"):
            for group in product([polled_at.date(), None], [language, None]):
                ids_by_group[group].add(id)
    distinct.approx_distinct_repos(foreign_spark, data_dir, folder=str(tmp_path))
    rows = distinct.approx_distinct_repos(
        foreign_spark, data_dir, folder=str(tmp_path)
    ).collect()
    expected = {
        group: pytest.approx(len(ids), rel=0.05, abs=1)
        for group, ids in ids_by_group.items()
    }
    assert {(row.poll_date, row.language): row.repos for row in rows} == expected


def test_approx_weekly_overlap_is_within_tolerance(foreign_spark, data_dir):
    ids = defaultdict(set)
    for id, polled_at in columns(
        SIGHTINGS.read(foreign_spark, data_dir), "id", "polled_at"
    ):
        ids[polled_at.date() - timedelta(polled_at.weekday())].add(id)
    rows = sorted(distinct.approx_weekly_overlap(foreign_spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(ids), 2))
    for week_a, week_b, approx_union, approx_overlap in rows:
        union = len(ids[week_a] | ids[week_b])
        overlap = len(ids[week_a] & ids[week_b])
        assert 0 <= approx_overlap <= approx_union
        assert (approx_union, approx_overlap) == pytest.approx(
            (union, overlap), abs=max(2, 0.05 * union)
        )


def test_star_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    stars_by_language = defaultdict(list)
    catalog_df = CATALOG.read(spark, data_dir).orderBy("stargazers_count")
    for language, count in columns(catalog_df, "language", "stargazers_count"):
        stars_by_language[language].append(count)
    rows = frequency.approx_star_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == set(product(stars_by_language, [50, 90, 99]))
    for language, pct, repo_count, estimate in rows:
        lower_rank = bisect_left(stars_by_language[language], estimate)
        upper_rank = bisect_right(stars_by_language[language], estimate)
        assert (
            repo_count == len(stars_by_language[language]) and lower_rank < upper_rank
        )
        assert (
            lower_rank <= (pct / 100 + 0.005) * repo_count
            and upper_rank >= (pct / 100 - 0.005) * repo_count
        )


def test_approx_heavy_repos_finds_all_heavy_hitters_and_excludes_rare_ids(
    spark, data_dir
):
    records_df = decode(MESSAGES.read(spark, data_dir)).filter("id IS NOT NULL")
    counts = Counter(id for (id,) in columns(records_df, "id"))
    total = counts.total()
    rows = frequency.approx_heavy_repos(spark, data_dir).collect()
    assert {row.id for row in rows} >= {
        id for id, n in counts.items() if n >= 0.002 * total
    }
    for row in rows:
        assert row.total == total and counts[row.id] >= 0.001 * total
        assert row.messages == pytest.approx(counts[row.id], abs=0.001 * total)
