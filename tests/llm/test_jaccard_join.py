import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm import tiles
from starledger.llm.arrays import lengths_to_offsets
from starledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from starledger.llm.partenum import SimilarityConfig
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_rows,
    split_words,
)


def shingles(text: str | None, n: int) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n]) for start in starts)


def reference_jaccard_pairs(sets: dict, percent: int) -> dict:
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sorted(key for key in sets if sets[key]), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near-duplicates through successive small edits, plus texts sharing one passage."""
    rng, texts = random.Random(11), []
    for length in (3, 8, 12, 20, 28, 45, 60, 95, 140, 400):
        variants = [generate_words(rng, length)]
        for _ in range(25):
            words = list(rng.choice(variants))
            index = rng.randrange(length)
            num_removed, num_added = rng.choices(range(2 + length // 15), k=2)
            words[index : index + num_removed] = generate_words(rng, num_added)
            variants.append(words)
        texts += variants
    passage = generate_words(rng, 100)
    texts += [passage + generate_words(rng, rng.randint(5, 40)) for _ in range(80)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (900, " ".join(texts[0]).upper()),
        *make_edge_case_rows(1000),
    ]


@settings(max_examples=1_000, deadline=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 80, 85, 100]),
    st.integers(0),
)
def test_sets_at_the_threshold_share_a_signature(
    num_shared, left_fraction, percent, seed
):
    num_differences = num_shared * 100 // percent - num_shared
    num_left_only = round(left_fraction * num_differences)
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + num_differences, np.uint64
    )
    sets = [hashes[: num_left_only + num_shared], hashes[num_left_only:]]
    signatures, set_indices = SimilarityConfig(percent=percent).signatures(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
    assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


@pytest.mark.parametrize(
    "session, n, percent", [("spark", 4, 85), ("foreign_spark", 5, 80)]
)
def test_groups_match_brute_force_comparison(request, monkeypatch, session, n, percent):
    monkeypatch.setattr(tiles, "CHUNK_SHINGLES", 4_000)
    rows = make_near_duplicate_rows()
    shingle_sets = {
        doc_id: shingles(text, n) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in [*shingle_sets, None]}
    for a, b in reference_jaccard_pairs(shingle_sets, percent):
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    docs = documents(request.getfixturevalue(session), rows)
    actual = (
        find_similar_groups(docs, SimilarityConfig(n, percent))
        .drop("class_id")
        .collect()
    )
    expected = [
        (doc_id, len(shingles(text, n)), min(groups[doc_id])) for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_returns_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CHUNK_SHINGLES", 4_000)
    rows = [row for row in make_near_duplicate_rows() if row[0] is not None]
    first_id_by_set = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    expected = reference_jaccard_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in first_id_by_set.items()}, 80
    )
    pairs, members = find_similar_pairs(documents(spark, rows))
    assert sorted(((a, b), jaccard) for a, b, jaccard in pairs.collect()) == [
        *expected.items()
    ]
    text_by_id = dict(rows)
    for row in members.filter("n_shingles > 0").collect():
        assert row.class_id == first_id_by_set[shingles(text_by_id[row.doc_id], 5)]


def test_deduplication_keeps_one_row_per_group(spark):
    words = generate_words(random.Random(2), 200)
    near_duplicates = [
        (doc_id, " ".join([*words, str(doc_id)])) for doc_id in range(100, 1_100)
    ]
    docs = documents(
        spark,
        [
            *near_duplicates,
            near_duplicates[0],
            (101, "same id"),
            *make_edge_case_rows(10),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [100, *range(10, 16), -7, None]
    )
