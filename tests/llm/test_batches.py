import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starledger.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, in_small_batches

TEXT_BYTES = 1 << 20


@in_small_batches
def rows_per_batch(docs) -> list[int]:
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    return [
        num_rows for (num_rows,) in docs.mapInArrow(count_rows, "rows long").collect()
    ]


@pytest.fixture
def docs(spark):
    ids = spark.newSession().range(20, numPartitions=1)
    return ids.select(F.lpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text"))


def test_limits_batch_size_and_restores_session_config(docs):
    counts = rows_per_batch(docs=docs)
    assert sum(counts) == 20 and max(counts) * TEXT_BYTES <= BATCH_BYTES
    assert docs.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_respects_session_batch_limit_without_splitting_texts(docs):
    docs.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    assert rows_per_batch(docs) == [1] * 20
    assert docs.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"


def test_restores_session_config_when_operator_fails(docs):
    with pytest.raises(ZeroDivisionError):
        in_small_batches(lambda _: 1 / 0)(docs)
    assert docs.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
