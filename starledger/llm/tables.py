"""Schemas of the corpus input tables in a data directory."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starledger.sources.tables import InputTable

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()


def _define_table(name: str, **columns: DataType) -> InputTable:
    return InputTable(
        name, StructType([StructField(*column) for column in columns.items()])
    )


DOCUMENTS = _define_table(
    "documents", doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
)
PAGES = _define_table("pages", page_id=_LONG, url=_TEXT, html=_TEXT)
BENCHMARK = _define_table("benchmark", item_id=_LONG, text=_TEXT)
LABELS = _define_table("labels", doc_id=_LONG, quality=_INT, toxic=_INT)
CONVERSATIONS = _define_table(
    "conversations", conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT
)
