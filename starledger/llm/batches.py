"""Limit the size of the Arrow batches that send text to Python workers."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def in_small_batches[**P, R](operator: Callable[P, R]) -> Callable[P, R]:
    """Limit the Arrow batch size for Spark jobs that a DataFrame operator runs before returning.

    Spark puts up to 10,000 rows in a batch and keeps several copies in off-heap memory pools that
    never shrink. A limit already set on the session takes precedence, and the session config is
    restored afterwards.
    """

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        conf = df.sparkSession.conf
        if conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None:
            return operator(*args, **kwargs)
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
        try:
            return operator(*args, **kwargs)
        finally:
            conf.unset(BATCH_BYTES_CONFIG_KEY)

    return wrapper
