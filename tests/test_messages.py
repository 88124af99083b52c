"""Tests for message encoding and decoding. All corrupt payloads are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.operators.messages import parse_clean_records, decode, encode
from starledger.plans.audits.log import profile_field_types
from starledger.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, RECORD_FIELDS
from tests.made_up_data import MALFORMED_PAYLOADS, START, make_df, make_message, record

NULL_RECORD = dict.fromkeys(RECORD_FIELDS)

records = st.fixed_dictionaries(
    {
        name: st.none()
        | (st.integers(-(2**63), 2**63 - 1) if type(value) is int else st.text())
        for name, value in record().items()
    }
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=4,
)


def make_message_log(spark, payloads):
    return make_df(
        spark,
        [{"seq": 1, "sent_at": START, "value": raw} for raw in payloads],
        MESSAGE_SCHEMA,
    )


def decoded(spark, payloads) -> list[dict]:
    return (
        decode(make_message_log(spark, payloads))
        .select(*RECORD_FIELDS)
        .toArrow()
        .to_pylist()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(records, min_size=10, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    payloads = (
        encode(make_df(spark, rows, RECORD_SCHEMA)).toArrow()["value"].to_pylist()
    )
    assert [json.loads(payload) for payload in payloads] == rows
    assert (
        decoded(spark, payloads + [json.dumps(row).encode() for row in rows])
        == rows + rows
    )


def test_truncated_payloads_decode_to_nulls(spark):
    payload = json.dumps(record(stars="many", forks={"id": [2]}, name='a\\"é')).encode()
    truncated_payloads = [payload[:length] for length in range(len(payload))]
    assert decoded(spark, truncated_payloads) == [NULL_RECORD] * len(truncated_payloads)


def test_malformed_and_non_object_payloads_decode_to_nulls(spark):
    invalid_objects = [
        b'{"id": 01}',
        b'{"id": 1,}',
        b'{"name": "a\t, "id": 1}',
        b'[{"id": 1}]',
    ]
    payloads = MALFORMED_PAYLOADS + invalid_objects
    assert decoded(spark, payloads) == [NULL_RECORD] * len(payloads)


def test_well_formed_flag_matches_python_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    valid_json = json.dumps(
        {"id": "7", "stars": [1.5, {}], "name": 'a"\\', "language": None}
    )
    fuzzed_texts = []
    for index in rng.choices(range(1, len(valid_json) - 1), k=3_000):
        mutation = rng.choice(["", *'{[]":,\\ \t0-.e'])
        fuzzed_texts.append(
            valid_json[:index] + mutation + valid_json[index + rng.randrange(2) :]
        )

    def is_parseable(text: str) -> bool:
        try:
            return bool(json.JSONDecoder().raw_decode(text))
        except json.JSONDecodeError:
            return False

    well_formed = decode(
        make_message_log(spark, [text.encode() for text in fuzzed_texts])
    ).toArrow()["well_formed"]
    assert well_formed.to_pylist() == list(map(is_parseable, fuzzed_texts))


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = ["11", "", "NaN", 1.5, 1.0, True, 2**63, [1], {"stars": 1}]
    payloads = [make_message(1, stars=stars)["value"] for stars in invalid_values]
    assert decoded(spark, payloads) == [record(stars=None)] * len(invalid_values)


def test_decode_reads_only_top_level_fields_with_exact_names(spark):
    payload = b'{"owner": {"id": 9}, "Language": "Go", "\\u0069d": 4, "name": 5, "url": false}'
    assert decoded(spark, [payload]) == [
        NULL_RECORD | {"id": 4, "name": "5", "url": "false"}
    ]


def test_language_filter_drops_only_nulls_and_exact_placeholders(spark):
    valid_languages = ["Go", "", "unknown", "NULL", " Unknown"]
    rows = [
        make_message(1, None, language=language)
        for language in [None, "Unknown", "null", *valid_languages]
    ]
    assert [
        row.language
        for row in parse_clean_records(make_df(spark, rows, MESSAGE_SCHEMA)).collect()
    ] == valid_languages


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(fields=st.dictionaries(st.text(), json_values, min_size=15))
def test_profiled_field_types_match_python_json_types(spark, fields):
    fields |= {"long": '\\"' * 50_000, "huge": 10**60, "whole": 1e20}
    type_names = {
        bool: "boolean",
        int: "integer",
        float: "decimal",
        str: "string",
        list: "array",
    }
    type_names |= {dict: "object", type(None): "null"}
    expected = dict.fromkeys(RECORD_FIELDS, "missing")
    expected |= {name: type_names[type(value)] for name, value in fields.items()}
    profile = profile_field_types(
        make_message_log(spark, [json.dumps(fields).encode()])
    ).collect()
    assert {row.field: row.json_type for row in profile} == expected
