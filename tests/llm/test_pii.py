"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starledger.llm.pii import RedactionPolicy, find_disclosing_terms, sanitise
from starledger.llm.queries import personal_data_spans
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_rows,
    uses_python_workers,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(x, 10)) for x in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "😀",
        "1.2.3.4",
        "256",
        "007",
        "\n",
        "(",
        "5",
    ]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199", "+378282246310005"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(600)
    ] + make_edge_case_rows(600)
    result = sanitise(documents(spark, rows), RedactionPolicy(max_disclosure=2))
    assert not uses_python_workers(result)
    actual = Counter((row.doc_id, *map(tuple, row.spans)) for row in result.collect())
    assert actual == Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)


def test_redaction_handles_overlapping_matches_and_long_inputs(spark):
    cases = {
        "😀 mail a.b@c.org, or 10.0.0.255 but 10.0.0.256": "😀 mail [EMAIL], or [IP] but 10.0.0.256",
        "call +378282246310005 now": "call [PHONE] now",
        "4111111111111111@c.org!": "[EMAIL]!",
        "1 " * 100_000: "1 " * 100_000,
        "x" * 200_000 + " @": "x" * 200_000 + " @",
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "a@b.c " * 2_000: "[EMAIL] " * 2_000,
    }
    result = sanitise(documents(spark, list(enumerate(cases)))).orderBy("doc_id")
    assert [row.sanitised_text for row in result.collect()] == list(cases.values())


def test_redacts_disclosing_terms_in_all_documents(foreign_spark):
    filler = iter(generate_words(random.Random(5), 2_000))
    texts = [
        f"the Zorblat of Quuxton {next(filler)} is ann@example.org" for _ in range(12)
    ]
    texts += [f"the {next(filler)} Bob Vance and his gizmo" for _ in range(4)]
    texts += ["the onetime word near 10.1.1.1"] * 6
    texts += [f"the {next(filler)} of and is his near word" for _ in range(300)]
    texts += ["ZORBLAT, not zorblats, was here"]
    docs = documents(foreign_spark, list(enumerate(texts)))
    broader_terms = {"quuxton": "a town", "gizmo": "Zorblat"}
    policy = RedactionPolicy(names=["Bob Vance"], broader_terms=broader_terms)

    disclosure_scores = dict(find_disclosing_terms(docs, policy).collect())
    assert disclosure_scores.keys() == {"zorblat", "quuxton", "gizmo"}
    assert 0.95 < disclosure_scores["zorblat"] < disclosure_scores["quuxton"] == 1
    sanitised = dict(
        sanitise(docs, policy).select("doc_id", "sanitised_text").collect()
    )
    assert re.fullmatch(r"the \[REDACTED] of a town \w+ is \[EMAIL]", sanitised[0])
    assert sanitised[12].endswith(" [NAME] and his [REDACTED]")
    assert sanitised[16] == "the onetime word near [IP]"
    assert sanitised[322] == "[REDACTED], not zorblats, was here"
    assert all(sanitised[doc_id] == texts[doc_id] for doc_id in range(22, 322))


def test_disclosure_score_is_the_same_for_distinct_and_duplicate_ids(spark):
    texts = [f"zorblat {word} ann@example.org" for word in ("one", "two", "six")] * 4
    texts += ["zorblat alone"] + ["nothing here"] * 107
    expected = 1 + math.log(12 / 13) / math.log(120 / 12)
    for rows in (list(enumerate(texts)), [(None, text) for text in texts]):
        actual = dict(find_disclosing_terms(documents(spark, rows)).collect())
        assert actual == {"zorblat": pytest.approx(expected)}


def test_redacts_names_far_from_identifier_or_in_repeated_footer(spark):
    padding = "plain words " * 30
    texts = [f"Zorblat {padding} n{i} ann@example.org" for i in range(10)]
    texts += [f"m{i} {padding} regards Quuxton bob@example.org" for i in range(10)]
    texts += [f"Gizmo {padding} eve@example.org"] * 10
    texts += ["plain words regards"] * 100
    docs = documents(spark, list(enumerate(texts)))
    sanitised = dict(sanitise(docs).select("doc_id", "sanitised_text").collect())
    assert sanitised[0] == f"[REDACTED] {padding} n0 [EMAIL]"
    assert sanitised[10] == f"m0 {padding} regards [REDACTED] [EMAIL]"
    assert sanitised[20] == f"Gizmo {padding} [EMAIL]"
    assert sanitised[30] == texts[30]


def test_query_span_hashes_and_counts_match_reference_on_sample_data(
    spark, sample_data
):
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_data).collect()
    }
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        spans, row = reference_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert spans or (row.spans, row.sanitised_text) == ("", text)
