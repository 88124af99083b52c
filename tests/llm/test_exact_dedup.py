from collections import Counter

import pytest
from pyspark.sql import functions as F

from starledger.expected_sql import load_expected_sql
from starledger.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    find_frequent_digests,
)
from starledger.llm.queries import exact_duplicate_groups
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import documents, make_edge_case_rows, uses_python_workers

ROWS = [
    *(
        (doc_id, "hot  text" if doc_id % 2 else "hot\n\ttext")
        for doc_id in range(100, 400)
    ),
    *((doc_id, f"text {doc_id // 2}") for doc_id in range(400, 700)),
    *[(100, "hot\n\ttext"), (None, "hot text"), (1, " hot text"), (2, "Hot text")],
    *make_edge_case_rows(10),
]


@pytest.mark.parametrize("counters", [1, 16, None])
def test_duplicate_flags_are_independent_of_sketch_size(spark, counters):
    result = flag_exact_duplicates(documents(spark, ROWS), counters)
    rows = result.collect()
    assert not uses_python_workers(result)
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    group_sizes = {
        100: 302,
        1: 1,
        2: 1,
        10: 2,
        12: 1,
        13: 1,
        14: 1,
        15: 1,
        -7: 2,
        None: 1,
    }
    group_sizes |= dict.fromkeys(range(400, 700, 2), 2)
    assert Counter(row.keep_id for row in rows) == group_sizes
    assert all(row.group_size == group_sizes[row.keep_id] for row in rows)
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        group_sizes.keys()
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs, counters=16)
    assert deduplicated.columns == docs.columns
    expected_ids = [100, 1, 2, 10, 12, 13, 14, 15, -7, None, *range(400, 700, 2)]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected_ids
    )


def test_sketch_finds_all_frequent_digests_within_size_limit(spark):
    value = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 12 == 1, -2)
        .otherwise(F.col("id"))
    )
    digests = spark.range(60_000, numPartitions=7).select(
        value.cast("string").alias("text_sha256")
    )
    frequent_digests = {
        row.text_sha256 for row in find_frequent_digests(digests, 128).collect()
    }
    assert {"-1", "-2"} <= frequent_digests and len(frequent_digests) <= 128


def test_query_matches_expected_sql(spark, sample_data):
    expected = run_sql(sample_data, load_expected_sql(exact_duplicate_groups))
    assert_same_table(exact_duplicate_groups(spark, sample_data), expected)
