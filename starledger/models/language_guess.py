"""Naive Bayes prediction of a repository's language from its name, description and topics.

The model is a table with one row per vocabulary term, and is applied with a join. Common terms
have a weight for nearly every language, so entries are grouped into blocks before the join: each
block receives a term's weights once, regardless of how many of its entries contain that term.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.records import has_usable_language, owner, short_name
from starledger.jobs import job
from starledger.models.evaluation import report_quality
from starledger.operators.joins import lookup
from starledger.sources.outputs import write_table
from starledger.sources.scratch import materialize, new_scratch_path, scratch_scope
from starledger.sources.tables import CATALOG

# Additive smoothing applied to every (term, language) count.
SMOOTHING = 0.3
HOLDOUT_MODULUS = 5
# Approximate number of terms in a block that one task scores. Does not affect predictions.
TERMS_PER_BLOCK = 500_000

_PREDICTIONS_SCHEMA = (
    "id long, held_out boolean, predicted_language string, confidence double"
)


def terms() -> Column:
    """Return an entry's distinct tokens, plus its owner and name suffix (as in `-rs` or `4j`)."""
    text = F.lower(F.concat_ws(" ", short_name("full_name"), "description", "topics"))
    name_features = F.array(
        F.concat(F.lit("owner:"), owner("full_name")),
        F.concat(F.lit("ending:"), F.right("full_name", F.lit(2))),
    )
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_union(tokens, name_features)


def train_language_classifier(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train the classifier and return its per-term and per-language tables, in log space.

    Each language has a `prior` and a `floor`, the log-likelihood of a term unseen in that language.
    Each term has `lifts`: its `weight` above the floor for every language in which it occurs.
    """
    occurrences = labelled.select("language", F.explode(terms()).alias("term"))
    counts = materialize(occurrences.groupBy("term", "language").count(), "term-counts")
    lift = F.struct("language", F.log1p(F.col("count") / SMOOTHING).alias("weight"))
    by_term = materialize(
        counts.groupBy("term").agg(F.collect_list(lift).alias("lifts")), "lifts"
    )

    term_totals = counts.groupBy("language").agg(F.sum("count").alias("terms"))
    floor = F.log(SMOOTHING / (F.col("terms") + SMOOTHING * by_term.count()))
    stats = labelled.groupBy("language").count().join(term_totals, "language")
    return by_term, stats.select(
        "language", F.log("count").alias("prior"), floor.alias("floor")
    )


def predict_languages(catalog: DataFrame) -> DataFrame:
    """Predict the language of entries without a usable one, and of a labelled holdout set.

    Each entry is used for either training or prediction; ids divisible by five are held out.
    Out-of-vocabulary terms are ignored, and ties go to the language that sorts first.
    """
    is_holdout = has_usable_language() & (F.col("id") % HOLDOUT_MODULUS == 0)
    is_training = has_usable_language() & ~is_holdout
    by_term, by_language = train_language_classifier(catalog.filter(is_training))
    to_predict = (
        catalog.filter(~is_training)
        .select("id", is_holdout.alias("held_out"), terms().alias("terms"))
        .groupBy("id", "held_out")
        .agg(F.flatten(F.collect_list("terms")).alias("terms"))
    )
    entries = _assign_blocks(materialize(to_predict, "entries"))
    block_terms = entries.select("block", F.explode("terms").alias("term")).distinct()
    weights = lookup(
        materialize(block_terms, "block-terms"), by_term, ["term"], spread_by="block"
    )
    return _predict_top_language(entries, weights, by_language)


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Add a hashed `block` id: one block per core, or more if they would exceed the target size."""
    total_terms = entries.agg(F.sum(F.size("terms"))).first()[0] or 0
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_terms / TERMS_PER_BLOCK), parallelism)
    return entries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))


def _predict_top_language(
    entries: DataFrame, weights: DataFrame, by_language: DataFrame
) -> DataFrame:
    """Return each entry's most likely language and its probability, using its block's `weights`."""
    languages = by_language.toArrow().sort_by("language")
    labels = languages["language"].combine_chunks()
    priors = languages["prior"].to_numpy()
    floors = languages["floor"].to_numpy()

    def predict_block(block: pa.Table, model: pa.Table) -> pa.Table:
        matches = pc.index_in(pc.list_flatten(block["terms"]), model["term"])
        entry_idx = (
            pc.list_parent_indices(block["terms"]).filter(matches.is_valid()).to_numpy()
        )
        term_idx = matches.drop_null().to_numpy().astype(np.intp)
        match_counts = np.bincount(entry_idx, minlength=len(block))

        lifts = pc.list_flatten(model["lifts"])
        lift_term_idx = pc.list_parent_indices(model["lifts"]).to_numpy()
        lift_label_idx = pc.index_in(
            pc.struct_field(lifts, "language"), labels
        ).to_numpy()
        lift_weights = pc.struct_field(lifts, "weight").to_numpy()

        # Score one language at a time to avoid allocating an entry-by-language matrix.
        best_idx = np.zeros(len(block), int)
        max_score = np.full(len(block), -np.inf)
        sum_exp = np.zeros(len(block))
        for label_idx, (prior, floor) in enumerate(zip(priors, floors)):
            lift_idx = np.flatnonzero(lift_label_idx == label_idx)
            lift = np.bincount(
                lift_term_idx[lift_idx], lift_weights[lift_idx], len(model)
            )
            # Round so that floating-point summation order does not affect tie-breaking.
            score = np.round(
                prior
                + match_counts * floor
                + np.bincount(entry_idx, lift[term_idx], len(block)),
                9,
            )
            best_idx[score > max_score] = label_idx
            previous_max = max_score
            max_score = np.maximum(max_score, score)
            sum_exp = sum_exp * np.exp(previous_max - max_score) + np.exp(
                score - max_score
            )
        columns = [block["id"], block["held_out"], labels.take(best_idx), 1 / sum_exp]
        return pa.table(
            columns, names=["id", "held_out", "predicted_language", "confidence"]
        )

    cogrouped = entries.groupBy("block").cogroup(weights.groupBy("block"))
    predictions = cogrouped.applyInArrow(predict_block, _PREDICTIONS_SCHEMA)
    return predictions if len(labels) else predictions.limit(0)


def compute_holdout_accuracy(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the size of the holdout set and the prediction accuracy on it."""
    is_correct = F.col("predicted_language") == F.col("language")
    holdout = predictions.filter("held_out").join(catalog, "id")
    return holdout.agg(
        F.count("*").alias("repos"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


@job
def predict_missing_language(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Predict the language of repositories that lack one, and report the holdout accuracy."""
    folder = folder or new_scratch_path(spark, "language-guesses")
    catalog = CATALOG.read(spark, data_dir)
    with scratch_scope(spark):
        predictions = write_table(predict_languages(catalog), f"{folder}/predictions")
    report_quality(compute_holdout_accuracy(predictions, catalog), folder)
    return predictions
