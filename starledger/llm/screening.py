"""Filter out rejected documents without shuffling the text of the whole corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import text_hash
from starledger.operators.joins import split_by_bitmap_filter


def drop_rejected_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose (`doc_id`, `text_hash`) key is in `rejected`, preserving all columns."""
    candidates, unmatched = split_by_bitmap_filter(docs, rejected, ["doc_id"])
    rejected_keys = rejected.select(F.struct("doc_id", "text_hash").alias("key"))
    same_id = candidates["doc_id"].eqNullSafe(rejected_keys["key"].doc_id)
    same_text = text_hash(candidates["text"]) == rejected_keys["key"].text_hash
    return unmatched.union(candidates.join(rejected_keys, same_id & same_text, "anti"))
