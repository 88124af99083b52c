"""Test the physical plan properties that determine how the jobs scale."""

import pytest

from starledger.defaults import FIRST_DAY
from starledger.jobs import all_jobs
from starledger.models.language_guess import predict_languages
from starledger.operators.joins import split_by_bitmap_filter
from starledger.operators.messages import parse_accepted_records
from starledger.schemas import CATALOG_ENTRY_SCHEMA
from starledger.sources.journal import Journal
from starledger.sources.keyed_table import open_job_table
from starledger.sources.scratch import materialize
from starledger.sources.tables import MESSAGES, STORED_REPOS
from starledger.streaming.state import split_by_ids, filter_unseen_rows
from tests.made_up_data import make_catalog_entry, make_df

JOBS = all_jobs()


def get_query_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_bytes(df) -> int:
    """Execute `df` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_payload_is_parsed_once_despite_filters(spark, sample_data):
    assert (
        get_query_plan(parse_accepted_records(MESSAGES.read(spark, sample_data))).count(
            "from_json("
        )
        == 1
    )


def test_keyed_table_read_avoids_shuffle_and_prunes_columns(
    spark, sample_data, tmp_path
):
    table = open_job_table(spark, tmp_path).create(
        STORED_REPOS.read(spark, sample_data)
    )
    plan = get_query_plan(table.read().select("language"))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<id:bigint,language:string,seq:bigint,revision:" in plan


def test_stream_state_read_pushes_down_batch_date_filter(spark, tmp_path):
    batch_df = make_df(spark, [{"day": FIRST_DAY, "id": 1}], "day DATE, id BIGINT")
    seen_journal = Journal(spark, str(tmp_path), batch_df.schema)
    seen_journal.append(0, batch_df)
    assert "EqualTo(day,2024-01-01)" in get_query_plan(
        filter_unseen_rows(batch_df, ["id"], seen_journal, batch_id=1)
    )


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("top_languages", "ReadSchema: struct<language:string>"),
        ("top_languages", "TakeOrderedAndProject"),
        ("recent_language_trends", "GreaterThanOrEqual(created_at,2023-12-01)"),
        ("popular_recent_repos", "GreaterThan(stargazers_count,500)"),
        ("popular_recent_repos", "GreaterThanOrEqual(created_at,"),
        ("top_repos_per_language", "row_number(), 10, Partial"),
        ("trending_streaks", "row_number(), 10, Partial"),
        ("daily_star_series", "partial_max_by"),
    ],
)
def test_data_is_reduced_before_shuffle(spark, sample_data, name, wanted):
    assert wanted in get_query_plan(JOBS[name](spark, sample_data))


@pytest.mark.parametrize(
    "name",
    [
        "approx_weekly_overlap",
        "days_to_popularity",
        "language_pairs_by_owner",
        "poll_coverage_gaps",
        "saved_search_results",
    ],
)
def test_range_and_pairwise_jobs_avoid_cross_joins(spark, sample_data, name):
    plan = get_query_plan(JOBS[name](spark, sample_data))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_small_batch_pushes_down_id_filter_without_shuffling_state(foreign_spark):
    state_df = materialize(foreign_spark.range(50_000), "state")
    matched_df, unmatched_df = split_by_ids(state_df, foreign_spark.range(7, 9))
    assert "In(id, [7,8])" in get_query_plan(matched_df)
    assert "Exchange" not in get_query_plan(matched_df) + get_query_plan(unmatched_df)
    assert (matched_df.count(), unmatched_df.count()) == (2, 49_998)


def test_large_batch_prefilters_state_before_shuffle(foreign_spark):
    state_df = materialize(foreign_spark.range(200_000), "state")
    batch_df = foreign_spark.range(5_000)
    matched_df, unmatched_df = split_by_ids(state_df, batch_df)
    assert (matched_df.count(), unmatched_df.count()) == (5_000, 195_000)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(matched_df)
    assert (
        5_000 <= split_by_bitmap_filter(state_df, batch_df, ["id"])[0].count() < 5_100
    )


@pytest.mark.parametrize("name", ["decode_messages", "repo_renames"])
def test_jobs_have_no_redundant_shuffles(foreign_spark, large_sample_data, name):
    shuffle_count = get_query_plan(JOBS[name](foreign_spark, large_sample_data)).count(
        ") Exchange"
    )
    assert shuffle_count == (name == "repo_renames")


def test_common_term_weights_are_not_shuffled_per_entry(foreign_spark):
    def measure_prediction_shuffle(count: int) -> int:
        shared_fields = {"full_name": "a/b", "description": "a tool for the web"}
        entries = [
            make_catalog_entry(5 * n + 1, language=f"L{n}", **shared_fields)
            for n in range(100)
        ]
        entries += [
            make_catalog_entry(5 * n, language=None, **shared_fields)
            for n in range(count)
        ]
        return measure_shuffle_bytes(
            predict_languages(make_df(foreign_spark, entries, CATALOG_ENTRY_SCHEMA))
        )

    bytes_per_entry = (
        measure_prediction_shuffle(4_000) - measure_prediction_shuffle(2_000)
    ) / 2_000
    assert 0 < bytes_per_entry < 500
