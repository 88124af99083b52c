"""Report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

from starledger.sources.outputs import write_table

logger = logging.getLogger(__name__)


def report_quality(metrics: DataFrame, folder: str) -> None:
    """Write a single-row metrics table to `<folder>/quality` and log it."""
    logger.info(
        "%s: %s", folder, write_table(metrics, f"{folder}/quality").first().asDict()
    )
