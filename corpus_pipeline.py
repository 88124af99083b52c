"""Filter, deduplicate and pack raw documents into a training sequence layout.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output and the data directory. The four
filter stages return retained rows unchanged, including any extra columns. Null text is treated as
empty, and empty input produces empty output. See each operator's docstring for how it handles
ties, duplicate rows and null ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.decontamination import drop_contaminated
from starledger.llm.exact_dedup import drop_exact_duplicates
from starledger.llm.jaccard_join import drop_near_duplicates
from starledger.llm.language_id import drop_unidentified, fit_text_model
from starledger.llm.queries import packing_layout
from starledger.llm.tables import BENCHMARK, DOCUMENTS
from starledger.session import build_session
from starledger.sources.outputs import write_table
from starledger.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language labeled in the documents table."""
    return drop_unidentified(docs, fit_text_model(DOCUMENTS.read(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared scratch space."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the result")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.out)
