import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    local_alignment,
)
from tests.llm.corpora import documents, generate_words, make_edge_case_rows, table

ITEM_SCHEMA = "item_id long, text string"
WORDS = generate_words(random.Random(4), 5_000)
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def reference_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in itertools.product(range(len(item)), range(len(passage))):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def within_prose(words: list[str]) -> str:
    return " ".join([*WORDS[1000:1100], *words, *WORDS[1100:1200]])


@given(SEQUENCES, SEQUENCES)
def test_local_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_detects_edited_copies_and_ignores_short_quotes(foreign_spark):
    item = WORDS[:30]
    # Deliberately corrupted copies of the benchmark item.
    copies = {
        1: item,
        2: [f"“{word.upper()}”, |" for word in item],
        3: ["other" if index % 5 == 2 else word for index, word in enumerate(item)],
        4: item[:10] + ["three", "more", "words"] + item[10:20] + item[22:],
        5: item[:15],
        6: item[:14],
        7: item[::-1],
        8: item[:8] + WORDS[200:300] + item[8:16],
    }
    rows = [
        (doc_id, within_prose(words)) for doc_id, words in copies.items()
    ] + make_edge_case_rows(20)
    benchmark_rows = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, None),
        (3, "?!"),
        (None, "No ID"),
    ]
    leaks = find_leaks(
        documents(foreign_spark, rows),
        table(foreign_spark, benchmark_rows, ITEM_SCHEMA),
    )
    actual = leaks.select(
        "doc_id", "item_id", "similarity", "first_word", "end_word"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (1, 1, 1.0, 100, 130),
        (2, 1, 1.0, 100, 130),
        (3, 1, pytest.approx(42 / 60), 100, 130),
        (4, 1, pytest.approx(51 / 60), 100, 131),
        (5, 1, 0.5, 100, 115),
        (None, None, 1.0, 0, 2),
    ]


def test_detects_frequent_item_and_ignores_template_only_match(spark):
    template = WORDS[:20]
    items = [template + WORDS[start : start + 10] for start in range(100, 300, 10)]
    rows = [(doc_id, within_prose(items[0] + [str(doc_id)])) for doc_id in range(200)]
    rows += [(200, within_prose(template)), (201, within_prose(items[1] + items[2]))]
    benchmark = table(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    flags = flag_contaminated(documents(spark, rows), benchmark).collect()
    expected = dict.fromkeys(range(200), [0]) | {200: [], 201: [1, 2]}
    assert {row.doc_id: row.item_ids for row in flags} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in flags)


def test_detects_text_shared_by_many_items(spark):
    problem = WORDS[:39]
    passage = WORDS[100:160]
    short_problem = WORDS[200:215]
    template = WORDS[300:320]
    questions = [WORDS[start : start + 10] for start in range(400, 580, 10)]
    items = [[*problem[:20], str(number), *problem[20:]] for number in range(9)]
    items += [passage + question for question in questions[:9]]
    items += [
        [*short_problem[:8], str(number), *short_problem[8:]] for number in range(9)
    ]
    items += [template + question for question in questions[9:]]
    # Synthetic copies that are deliberately corrupted or partial.
    copies = [
        [*problem[:20], "77", *problem[20:]],
        passage,
        [*short_problem[:8], "77", *short_problem[8:]],
        template
        + [word if index % 3 else "other" for index, word in enumerate(questions[9])],
        template,
    ]
    docs = documents(spark, list(enumerate(map(within_prose, copies))))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    flags = sorted(flag_contaminated(docs, benchmark).collect())
    item_groups = [list(range(first_id, first_id + 9)) for first_id in (0, 9, 18)]
    assert [row.item_ids for row in flags] == [*item_groups, [27], []]
    assert flags[0].similarity == pytest.approx(77 / 80)


def test_detects_edited_copy_of_frequently_leaked_item(spark):
    item = WORDS[:40]
    # A synthetic copy, deliberately corrupted so that only two seeds remain intact.
    edited = [
        "other" if index in range(4, 40, 3) else word for index, word in enumerate(item)
    ]
    docs = documents(spark, list(enumerate(map(within_prose, [edited] + [item] * 30))))
    leaks = find_leaks(docs, table(spark, [(1, " ".join(item))], ITEM_SCHEMA))
    assert sorted(row.doc_id for row in leaks.collect()) == list(range(31))


@pytest.mark.parametrize("items", [[], [(1, " ".join(WORDS[:20]))]])
def test_drops_only_contaminated_rows(spark, items):
    clean_rows = [(1, within_prose([])), *make_edge_case_rows(10)]
    contaminated_rows = [
        (1, within_prose(WORDS[:20])),
        (None, within_prose(WORDS[:20]) * 100),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    decontaminated = drop_contaminated(docs, table(spark, items, ITEM_SCHEMA))
    assert decontaminated.columns == docs.columns
    expected = clean_rows if items else clean_rows + contaminated_rows
    assert Counter(
        (row.doc_id, row.text) for row in decontaminated.collect()
    ) == Counter(expected)
