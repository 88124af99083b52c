"""Test data builders. All names, URLs and deliberately corrupted payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.schemas import RECORD_FIELDS
from starledger.sources.tables import (
    CATALOG,
    MESSAGES,
    SAVED_SEARCHES,
    SIGHTINGS,
    STORED_REPOS,
)

INPUT_TABLES = (CATALOG, SIGHTINGS, MESSAGES, STORED_REPOS, SAVED_SEARCHES)

START = datetime(2024, 1, 1, tzinfo=UTC)

# The last two sort differently by UTF-16 and code point; the two before are NFC/NFD variants.
LANGUAGES = [
    *(
        "Go",
        "Go",
        "Rust",
        "Rust",
        "rust",
        "C",
        "Zig",
        None,
        "Unknown",
        "null",
        "",
        "unknown",
    ),
    *(
        "NULL",
        " Go",
        "Qel'Script",
        "Br\u00e9vo",
        "Bre\u0301vo",
        "\uff27o",
        "\U0001f40d",
    ),
]
COUNTS = [
    None,
    -1,
    0,
    0,
    7,
    120,
    499,
    500,
    500,
    501,
    501,
    1000,
    1001,
    5001,
    10_001,
    2**40,
]
TIME_TEXTS = [
    *(
        None,
        "",
        "n/a",
        "1704067200",
        "2023-02-30T00:00:00Z",
        "2023-12-20x",
        "2023-12-20\n",
    ),
    *(
        "2023-12-20",
        "2023-12-20 08:00:00",
        "2023-12-20T24:00:00",
        "2023-12-20T08:00:60Z",
    ),
    *(
        "2023-12-20T08:00:00+18:01",
        "2023-12-20T08:00:00.1234567Z",
        "2023-12-20T08:00:00-18:00",
    ),
    *(
        "2023-12-01T00:00:00+00:00",
        "2023-11-30T23:30:00-08:00",
        "2023-12-02T00:00:00.5",
    ),
    *("2023-10-31T12:00:00Z", "2023-10-30T12:00:00Z", "2023-12-29T23:59:59Z"),
    *("2023-12-30T00:00:00+05:30", "2024-01-01T00:00:00", "2024-01-01T05:29:59+05:30"),
    *("2024-01-10T08:00:00.000001Z", "2024-01-10T08:00:00Z", "2031-05-05T05:05:05Z"),
]
NAMES = [
    *(
        None,
        "",
        "no-owner",
        "/",
        "acme/",
        "/widgets",
        "acme/a/b",
        "Acme/widgets",
        "zeta/widgets",
    ),
    *("acme/widgets", "acme/gadgets", 'quo"te/back\\slash', "墨/雲\t\U0001f40d"),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"ping",
    b"\x8b\xc0{z",
    b"null",
    b"17",
    b'"a"',
    b"[]",
    b"{}",
]
SECONDS_INTO_DAY = [
    0,
    0,
    0.5,
    59.999999,
    60,
    120,
    180.000001,
    600,
    3599.9,
    3600,
    43_200,
    86_399.9,
]


def record(id=1, **fields) -> dict:
    """Return a valid repository record with optional field overrides."""
    defaults = {
        "id": id,
        "name": f"acme/repo{id}",
        "stars": 600,
        "forks": 40,
        "language": "Go",
        "created_at": "2023-12-20T08:00:00+00:00",
        "updated_at": "2023-12-30T17:30:00+00:00",
        "url": f"https://example.org/acme/repo{id}",
    }
    return defaults | fields


def make_sighting(seq, id=1, day=0, seconds=0, **fields) -> dict:
    return {
        "seq": seq,
        "polled_at": START + timedelta(day, seconds),
        **record(id, **fields),
    }


def make_message(seq, id=1, day=0, seconds=0, **fields) -> dict:
    payload = json.dumps(record(id, **fields)).encode()
    return {"seq": seq, "sent_at": START + timedelta(day, seconds), "value": payload}


def make_catalog_entry(id=1, **fields) -> dict:
    defaults = {
        "id": id,
        "full_name": f"acme/repo{id}",
        "stargazers_count": 600,
        "forks_count": 40,
        "language": "Go",
        "created_at": datetime(2023, 12, 20, 8, tzinfo=UTC),
        "updated_at": datetime(2023, 12, 30, 17, 30, tzinfo=UTC),
        "html_url": f"https://example.org/acme/repo{id}",
    }
    return defaults | fields


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table under `folder`, split round-robin across three Parquet files."""
    for table in INPUT_TABLES:
        rows = tables.get(table.name, [])
        for part in range(3):
            write_file(
                Path(table.path(folder)) / f"{part}.parquet",
                rows[part::3],
                table.schema,
            )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build small tables with boundary values, dirty data, duplicates, late rows and a hot key."""
    rng = random.Random(seed)
    ids = [-5, 0, 2**31, 2**63 - 1, *range(1, 57)]
    sightings = _random_sightings(rng, ids, 2_000)
    tables = {
        "repo_catalog": [
            _random_catalog_entry(rng, id) for id in rng.sample(ids, 50) + [900, 901]
        ],
        "stored_repos": [
            _random_record(rng, id) for id in rng.sample(ids, 40) + [*range(901, 990)]
        ],
        "repo_sightings": sightings
        + rng.choices(sightings, k=100)
        + sightings[:1] * 300,
        "repo_messages": [
            _random_message(rng, row) for row in _random_sightings(rng, ids, 1_500)
        ],
        "saved_searches": [
            _random_saved_search(rng, search_id) for search_id in range(30)
        ],
    }
    tables["repo_catalog"].append(make_catalog_entry(999))
    tables["stored_repos"].append(record(999))
    tables["repo_sightings"].append(make_sighting(10**12, 999))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_record(rng: random.Random, id: int) -> dict:
    return record(
        id,
        name=(
            rng.choice(NAMES)
            if id % 3 == 0
            else f"owner{id % 7}/r{id + rng.randrange(2)}"
        ),
        stars=rng.choice(COUNTS),
        forks=rng.choice(COUNTS),
        language=rng.choice(LANGUAGES),
        created_at=rng.choice(TIME_TEXTS),
        updated_at=rng.choice(TIME_TEXTS),
        url=rng.choice([None, "", "https://example.org/elsewhere"]),
    )


def _random_sightings(rng: random.Random, ids: list[int], count: int) -> list[dict]:
    """Generate sightings from late December to late January, with none on January 11."""
    current_records = {id: _random_record(rng, id) for id in ids}
    rows = []
    for index in range(count):
        id = ids[2] if rng.random() < 1 / 3 else rng.choice(ids)
        for field in rng.sample(RECORD_FIELDS, rng.randrange(3)):
            current_records[id][field] = _random_record(rng, id)[field]
        day = 32 * index // count - 2 - (rng.randrange(6) if rng.random() < 0.05 else 0)
        polled_at = START + timedelta(
            9 if day == 10 else day, rng.choice(SECONDS_INTO_DAY)
        )
        rows.append(
            {"seq": index**2 - 1_000, "polled_at": polled_at, **current_records[id]}
        )
    return rows


def _random_message(rng: random.Random, sighting: dict) -> dict:
    fields = {name: sighting[name] for name in RECORD_FIELDS}
    edge_case_overrides = [
        {"id": str(fields["id"])},
        {"id": 2**63},
        {"id": None},
        {"stars": 1.0, "forks": "many"},
        {"stars": [1], "forks": {"id": 3}},
        {"language": 5, "name": True},
        {"owner": {"id": 3, "language": "Nested"}, "topics": ["s"], "Language": "Go"},
        {"a.b": 1e-7, "": False, 'k"e\\y': "x" * 5_000, "big": 10**30},
    ]
    if rng.random() < 0.12:
        fields |= rng.choice(edge_case_overrides)
    if rng.random() < 0.03:
        del fields[rng.choice(RECORD_FIELDS)]
    use_default_format = rng.random() < 0.9
    value = json.dumps(
        fields,
        ensure_ascii=use_default_format,
        indent=None if use_default_format else 1,
    ).encode()
    if rng.random() < 0.08:
        truncated = value[: rng.randrange(1, len(value))]
        value = rng.choice(
            [*MALFORMED_PAYLOADS, truncated, truncated, truncated, b"[" + value + b"]"]
        )
    return {"seq": sighting["seq"], "sent_at": sighting["polled_at"], "value": value}


def _random_catalog_entry(rng: random.Random, id: int) -> dict:
    day_offset = rng.choice(
        [-3_000, -400, -61, -31, -3, -3, -2, -2, -1, 0, 5, 26, 27, 40]
    )
    return make_catalog_entry(
        id,
        full_name=rng.choice(NAMES[1:]),
        stargazers_count=rng.choice(COUNTS[1:]),
        language=rng.choice(LANGUAGES),
        created_at=START + timedelta(day_offset, rng.choice(SECONDS_INTO_DAY)),
        # This wall-clock time falls in the North American daylight saving time gap.
        updated_at=datetime(
            2023, 3, 12, 2, 30, 0, rng.choice([0, 999_999]), tzinfo=UTC
        ),
        description=rng.choice([None, "", "A tool ✨\nfor widgets"]),
        topics=rng.choice([None, [], ["cli", None]]),
    )


def _random_saved_search(rng: random.Random, search_id: int) -> dict:
    return {
        "search_id": search_id,
        "min_stars": rng.choice([-2, 0, 500, 2**50]),
        "window_days": rng.choice([-1, 0, 1, 30, 31, 2**31 - 1]),
        "top_k": rng.choice([-1, 0, 1, 2, 5]),
        "language": rng.choice([None, None, None, "Go", "Rust", "", "Unknown"]),
    }
