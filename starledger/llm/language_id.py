"""Language identification that combines a text model with page and host metadata.

The posterior of a language is proportional to the product of four factors: the likelihoods of the
text's byte trigrams, the language declared in the HTML and the URL's top-level domain (TLD), and a
prior from the host's other pages. Priors are smoothed hierarchically: a small host backs off to its
registered domain, then to its public suffix, then to the whole corpus. The trigram likelihood
dominates for long texts; the other signals disambiguate short ones.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import lengths_to_offsets
from starledger.llm.batches import in_small_batches
from starledger.llm.hosts import last_labels, sum_by_host_level, url_host
from starledger.llm.markup import extract_declared_language, extract_main_text
from starledger.llm.screening import drop_rejected_documents
from starledger.llm.texts import let, text_hash, text_or_empty
from starledger.llm.words import iter_text_blocks
from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize

UNDETERMINED = "und"
# The model takes 4 bytes per language and bucket, so this caps its size at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
# Probability mass spread uniformly over all buckets to smooth a language's unseen trigrams.
_UNSEEN_PROBABILITY_MASS = 0.01
# Each byte appears in three trigrams, so weights are scaled down to avoid triple counting.
_OVERLAP = 3
# Keep blocks small: trigram extraction uses about 30 bytes of memory per byte of text.
_BLOCK_BYTES = 1 << 20

# Country-code TLDs whose pages are mostly in a single language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class FusionConfig:
    """Weights for the metadata signals and criteria for accepting a prediction.

    The odds are likelihood ratios for a declared language or TLD that matches the true language.
    `prior_pages` is the smoothing strength: the page count at which a level of the host hierarchy
    has the same weight as its parent.
    `wanted` lists the languages to accept; None accepts every language in the model.
    """

    declared_odds: float = 30.0
    suffix_odds: float = 8.0
    prior_pages: float = 10.0
    min_confidence: float = 0.5
    wanted: Collection[str] | None = None


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against a uniform baseline, per language and trigram bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray


@in_small_batches
def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit a trigram model on `labelled` (`text`, `lang`), ignoring null and `und` labels."""
    training_df = labelled.filter(F.col("lang") != UNDETERMINED)
    labels = training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(label for (label,) in labels))
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    num_cells = counts.size

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(num_cells, np.int64)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            buckets, offsets = _trigram_buckets(block["text"])
            row_starts = (
                pc.index_in(block["lang"], pa.array(languages)).to_numpy()
                << _BUCKET_BITS
            )
            np.add.at(histogram, np.repeat(row_starts, np.diff(offsets)) + buckets, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
        )

    texts = training_df.select(text_or_empty().alias("text"), "lang")
    totals = (
        texts.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cell_indices, cell_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    counts.flat[cell_indices] = cell_counts
    lift = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * counts.shape[1]
    weights = (
        np.log((1 - _UNSEEN_PROBABILITY_MASS) * lift + _UNSEEN_PROBABILITY_MASS)
        / _OVERLAP
    )
    return TextModel(languages, weights.astype(np.float32))


def identify_page_languages(
    pages: DataFrame, model: TextModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Identify the language of each page (`page_id`, `url`, `html`); see `identify_languages`."""
    features = pages.select(
        "page_id",
        extract_main_text("html").alias("text"),
        extract_declared_language("html").alias("declared"),
        url_host("url").alias("host"),
    )
    return identify_languages(features, ["page_id"], model, fusion)


def identify_document_languages(
    docs: DataFrame, model: TextModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Identify the languages of `docs` (`doc_id`, `text`, `source`), using `source` as the host."""
    features = docs.select(
        "doc_id",
        text_hash().alias("text_hash"),
        "text",
        F.lit(None).cast("string").alias("declared"),
        F.col("source").alias("host"),
    )
    return identify_languages(features, ["doc_id", "text_hash"], model, fusion)


def drop_unidentified(
    docs: DataFrame, model: TextModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the documents accepted by `identify_document_languages`, preserving all columns."""
    rejected = identify_document_languages(docs, model, fusion).filter("not accepted")
    return drop_rejected_documents(
        docs, materialize(rejected.select("doc_id", "text_hash"), "rejected")
    )


@in_small_batches
def identify_languages(
    rows: DataFrame,
    keys: Sequence[str],
    model: TextModel,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Identify the language of each row (`text`, `declared`, `host`), including duplicates.

    Returns the `keys`, `language`, its posterior as `confidence`, `text_language` (predicted from
    the text alone) and `accepted`. Text that has no letters or matches no known language is
    labelled `und` and rejected. Rows without a host are grouped as one host. Ties are broken in
    favour of `und`, then alphabetically.
    """
    languages = (UNDETERMINED, *model.languages)
    features = rows.select(
        F.struct(*keys).alias("key"),
        "declared",
        text_or_empty("host").alias("host"),
        text_or_empty().alias("text"),
    )
    scored = _with_text_evidence(features, model)
    scored = scored.withColumn("evidence", _page_log_likelihoods(languages, fusion))
    soft_counts = F.transform(
        _softmax("evidence"), lambda p: p * F.col("has_letters").cast("int")
    )
    scored = materialize(scored.withColumn("counts", soft_counts), "language-evidence")

    host_priors = materialize(
        _compute_host_priors(scored, len(languages), fusion), "host-priors"
    )
    prior = _smooth_votes("host_counts", "counts", F.col("domain_prior"), fusion)
    log_posterior = F.zip_with("evidence", prior, lambda score, p: score + F.log(p))
    posteriors = lookup(scored, host_priors, ["host"], spread_by="key").withColumn(
        "fused", log_posterior
    )

    def predict_language(scores_col: str) -> Column:
        position = F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        language = F.element_at(F.lit(list(languages)), position)
        return F.when(F.col("has_letters"), language).otherwise(UNDETERMINED)

    confidence = F.when(F.col("has_letters"), F.array_max(_softmax("fused"))).otherwise(
        0.0
    )
    predictions = posteriors.select(
        "key.*",
        predict_language("fused").alias("language"),
        confidence.alias("confidence"),
        predict_language("text_evidence").alias("text_language"),
    )
    is_allowed = F.col("language").isin(
        list(model.languages if fusion.wanted is None else fusion.wanted)
    )
    is_confident = F.col("confidence") >= fusion.min_confidence
    return predictions.withColumn("accepted", is_allowed & is_confident)


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    letters = b" ".join([b"", *lowered, b""]).translate(_LETTERS_ONLY)
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    positions = np.flatnonzero(data[1:-1] != _SPACE)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[positions]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    offsets = np.searchsorted(
        positions, lengths_to_offsets([len(text) + 1 for text in lowered])
    )
    return buckets.astype(np.intp), offsets


def _with_text_evidence(rows: DataFrame, model: TextModel) -> DataFrame:
    """Replace `text` with `has_letters` and `text_evidence`; `und` is the uniform baseline."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            buckets, offsets = _trigram_buckets(block["text"])
            has_letters = np.diff(offsets) > 0
            scores = np.zeros((len(block), 1 + len(broadcast_weights.value)))
            for language_index, weights in enumerate(broadcast_weights.value, 1):
                sums = np.add.reduceat(
                    weights[buckets], offsets[:-1][has_letters], dtype=float
                )
                scores[has_letters, language_index] = sums
            output = block.drop_columns("text").append_column(
                "has_letters", pa.array(has_letters)
            )
            yield output.append_column("text_evidence", pa.array(list(scores)))

    base_schema = rows.drop("text").schema.toDDL()
    return rows.mapInArrow(
        score_batches,
        f"{base_schema}, has_letters boolean, text_evidence array<double>",
    )


def _page_log_likelihoods(languages: Sequence[str], fusion: FusionConfig) -> Column:
    """Compute per-language log-likelihoods from a page's text, declared language and TLD."""

    def log_odds_if(matches: Column, odds: float) -> Column:
        return F.when(matches, math.log(odds)).otherwise(0.0)

    tld = last_labels("host", 1)
    return F.array(
        *(
            F.col("text_evidence")[index]
            + log_odds_if(F.col("declared") == language, fusion.declared_odds)
            + log_odds_if(
                tld.isin(*SUFFIXES_BY_LANGUAGE.get(language, ())), fusion.suffix_odds
            )
            for index, language in enumerate(languages)
        )
    )


def _compute_host_priors(
    scored: DataFrame, num_languages: int, fusion: FusionConfig
) -> DataFrame:
    """Return each host's soft counts and a prior from the other hosts in its domain and suffix."""
    totals = scored.agg(
        *(F.sum(F.col("counts")[index]) for index in range(num_languages))
    ).first()
    global_prior = _normalise(F.lit([(count or 0.0) + 1 for count in totals]))
    suffix_prior = _smooth_votes("suffix_counts", "domain_counts", global_prior, fusion)
    domain_prior = _smooth_votes("domain_counts", "host_counts", suffix_prior, fusion)
    level_counts = sum_by_host_level(scored, num_languages)
    return level_counts.select(
        "host", "host_counts", domain_prior.alias("domain_prior")
    )


def _smooth_votes(
    counts_col: str, child_col: str, parent_prior: Column, fusion: FusionConfig
) -> Column:
    """Return a level's Dirichlet mean, excluding `child_col` counts to avoid double counting."""
    sibling_counts = F.zip_with(
        counts_col,
        child_col,
        lambda total, child: F.greatest(total - child, F.lit(0.0)),
    )
    weight = fusion.prior_pages
    return _normalise(
        F.zip_with(sibling_counts, parent_prior, lambda count, p: count + weight * p)
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, value: acc + value,
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(weights, divide_by_sum)


def _softmax(scores_col: str) -> Column:
    return _normalise(
        F.transform(scores_col, lambda score: F.exp(score - F.array_max(scores_col)))
    )
