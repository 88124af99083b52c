"""Explicit schemas. Inputs are always read with these, never with an inferred schema."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def as_ddl(schema: StructType) -> str:
    """Format a schema as a DDL column list. Unlike `StructType.toDDL`, this needs no session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


# A snapshot of one repository. Integers are 64-bit because new ids no longer fit in 32 bits.
# Timestamps are kept as strings, exactly as the producer wrote them.
RECORD_SCHEMA = StructType(
    _fields(
        id=LongType(),
        name=StringType(),
        stars=LongType(),
        forks=LongType(),
        language=StringType(),
        created_at=StringType(),
        updated_at=StringType(),
        url=StringType(),
    )
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)

# A record with its log position. `seq` is null for rows that did not come from the log.
KEYED_ROW_SCHEMA = StructType(RECORD_SCHEMA.fields + _fields(seq=LongType()))

# A record from a multi-partition log, where ordering messages requires all three extra columns.
PARTITIONED_ROW_SCHEMA = StructType(
    RECORD_SCHEMA.fields
    + _fields(
        sent_at=TimestampType(), log_partition=IntegerType(), log_offset=LongType()
    )
)

# A record observed by a poller. `seq` is the arrival order; rows with equal `seq` are duplicates.
SIGHTING_SCHEMA = StructType(
    _fields(seq=LongType(), polled_at=TimestampType()) + RECORD_SCHEMA.fields
)

# A message log entry. `value` is expected to contain one record as UTF-8 JSON.
MESSAGE_SCHEMA = StructType(
    _fields(seq=LongType(), sent_at=TimestampType(), value=BinaryType())
)

# Repository metadata as provided by the code host.
CATALOG_ENTRY_SCHEMA = StructType(
    _fields(
        id=LongType(),
        full_name=StringType(),
        stargazers_count=LongType(),
        forks_count=LongType(),
        language=StringType(),
        created_at=TimestampType(),
        updated_at=TimestampType(),
        html_url=StringType(),
        description=StringType(),
        topics=ArrayType(StringType()),
    )
)

# Parameters of a saved search. A null language matches any language.
SAVED_SEARCH_SCHEMA = StructType(
    _fields(
        search_id=LongType(),
        min_stars=LongType(),
        window_days=IntegerType(),
        top_k=IntegerType(),
        language=StringType(),
    )
)


def get_position_fields(schema: StructType) -> list[str]:
    """Return the non-record columns, which determine the order of rows with the same id."""
    return [name for name in schema.names if name not in RECORD_FIELDS]
