"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Äß 日本語 😀\u00a0y\x1cz",
    "long " * 30_000 + "z" * 30_000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "rank",
    "count",
    "digest",
    "text_hash",
    "host",
    "item",
    "part",
    "a.b",
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering null, blank, short and very long texts, a duplicate and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(-7, "the same row twice")] * 2,
        (None, "no id"),
    ]


def generate_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list:
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def uses_python_workers(rows: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", rows._jdf.queryExecution().toString()))
