"""A word n-gram language model with Katz backoff, trained on and applied to a whole corpus.

An n-gram seen r times has the discounted count d(r) r, where d is the Good-Turing discount (Katz,
IEEE ASSP 1987). The leftover probability mass is redistributed to unseen words, in proportion to
their probability under the lower-order model:

    P(w | h) = d(r) r / c(h)            if r = c(h, w) > 0
    P(w | h) = backoff(h) P(w | h')     otherwise, where h' is h without its first word

The backoff weight normalizes each context's distribution to exactly 1. If discounting leaves no
mass for a context, its count is incremented so that no text has zero probability. Leftover unigram
mass is split evenly among out-of-vocabulary words, whose number is estimated from the counts of
rare words (Chao, 1984).

All n-grams are stored without pruning, in tables sharded across the cluster. Tokens are a text's
ASCII-lowercased words followed by an end token. Words are identified by 64-bit hashes.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import lengths_to_offsets, concat_ranges
from starledger.llm.batches import in_small_batches
from starledger.llm.count_tables import (
    Columns,
    CountTable,
    map_blocks,
    map_with_lookups,
    compute_partial_sums,
    merge_partial_sums,
)
from starledger.llm.parcels import PAYLOAD_SCHEMA, pack_columns, choose_shard_count
from starledger.llm.texts import select_id_and_text
from starledger.llm.words import Words, iter_text_blocks, hash_words
from starledger.sources.scratch import materialize_and_release, temporary_table

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

# Id 0 is reserved for out-of-vocabulary words.
_START, _END, _FIRST_WORD = 1, 2, 3
_BLOCK_BYTES = 8 << 20
_BLOCKS_SCHEMA = "part long, payload binary, doc_ids array<long>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramLevel:
    """Statistics for the n-grams of a single order.

    `spectrum[r]` is the number of n-grams seen r times; its last entry counts those seen more than
    `MAX_DISCOUNTED_COUNT` + 1 times. `contexts` holds each context's count and backoff weight.
    """

    counts: CountTable
    spectrum: np.ndarray
    contexts: CountTable | None


@dataclass(frozen=True)
class KatzModel:
    """A trained model: word ids by hash, levels from unigrams up, and the training token count."""

    vocabulary: CountTable
    levels: list[NgramLevel]
    train_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs` (`doc_id`, `text`), including duplicates and null ids.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the log10
        probability of the text) and `base_score` (the same under a smoothed unigram model). An
        empty text has only the end token. A model trained on no data scores every text as 0.
        """
        with temporary_table(_build_word_blocks(docs, F.lit(False)), "words") as blocks:
            return _score_blocks(self, _encode(blocks, self.vocabulary))


@in_small_batches
def train_and_score(
    docs: DataFrame, learn_from: Column | None = None, order: int = 2
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where `learn_from` is true (all rows by default), then score every row.

    `order` is the maximum n-gram length. See `KatzModel.score` for the output columns.
    """
    is_train = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    with temporary_table(_build_word_blocks(docs, is_train), "words") as blocks:
        totals = blocks.agg(F.sum("tokens"), F.sum("train_tokens")).first()
        total_tokens, train_tokens = (total or 0 for total in totals)
        vocabulary = _build_vocabulary(
            blocks, choose_shard_count(docs.sparkSession, total_tokens)
        )
        encoded = _encode(blocks, vocabulary)

    levels = []
    for length in range(1, order + 1):
        counts = _count_ngrams(encoded, length, vocabulary.shards)
        count_of_counts = _compute_count_of_counts(counts)
        contexts = (
            _compute_backoff_weights(counts, count_of_counts, levels[-1], train_tokens)
            if levels
            else None
        )
        levels.append(NgramLevel(counts, count_of_counts, contexts))
    model = KatzModel(vocabulary, levels, train_tokens)
    return model, _score_blocks(model, encoded)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the Katz discount factors d(r) for r from 0 to `MAX_DISCOUNTED_COUNT` + 1.

    Factors outside (0, 1], which a small corpus can produce, fall back to 1 (no discount).
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    counts = np.arange(1, cutoff)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = cutoff * count_of_counts[cutoff] / count_of_counts[1]
        turing_ratios = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
        )
        factors = (turing_ratios - correction) / (1 - correction)
    is_valid = (correction < 1) & (factors > 0) & (factors <= 1)
    return np.array([1.0, *np.where(is_valid, factors, 1.0), 1.0])


def _discount_counts(counts: np.ndarray, count_of_counts: np.ndarray) -> np.ndarray:
    return (
        counts
        * good_turing_discounts(count_of_counts)[
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
        ]
    )


def _compute_unigram_normalization(
    count_of_counts: np.ndarray, train_tokens: int
) -> tuple[int, float]:
    """Return the unigram denominator and the probability of a single out-of-vocabulary word."""
    counts = np.arange(len(count_of_counts))
    leftover_mass = float(
        count_of_counts @ (counts - _discount_counts(counts, count_of_counts))
    )
    total = train_tokens + (leftover_mass == 0)
    num_unseen = max(
        1.0,
        float(count_of_counts[1])
        * (count_of_counts[1] - 1)
        / (2 * count_of_counts[2] + 2),
    )
    return total, (leftover_mass or 1) / total / num_unseen


def _build_word_blocks(docs: DataFrame, is_train: Column) -> DataFrame:
    """Tokenize `docs` into blocks of words per text, training flags, word codes and word hashes."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = Words.of(block["text"])
            lengths = np.diff(words.bounds)
            train_mask = np.asarray(block["learns"])
            columns = [lengths, train_mask, words.codes, hash_words(words.vocabulary)]
            yield pa.record_batch(
                {
                    "payload": [pack_columns(columns)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "tokens": [(lengths + 1).sum()],
                    "train_tokens": [(lengths + 1)[train_mask].sum()],
                }
            )

    schema = "payload binary, doc_ids array<long>, tokens long, train_tokens long"
    blocks = select_id_and_text(docs, is_train.alias("learns")).mapInArrow(
        tokenize, schema
    )
    return blocks.withColumn("part", F.monotonically_increasing_id())


def _build_vocabulary(blocks: DataFrame, num_shards: int) -> CountTable:
    """Assign an id to each training word. Frequent words get small ids, which compress well."""

    def count_words(_: int, block: Columns) -> pa.RecordBatch:
        lengths, train_mask, codes, hashes = block
        counts = np.bincount(
            codes[np.repeat(train_mask > 0, lengths)], minlength=len(hashes)
        )
        return compute_partial_sums(
            [hashes[counts > 0]], [counts[counts > 0]], num_shards
        )

    def assign_ids(shard_id: int, sums: Columns) -> Columns:
        rank = np.argsort(np.argsort(-sums[0], kind="stable"))
        return [_FIRST_WORD + rank * num_shards + shard_id]

    return CountTable(
        merge_partial_sums(map_blocks(blocks, count_words), 1, assign_ids),
        1,
        1,
        num_shards,
    )


def _encode(blocks: DataFrame, vocabulary: CountTable) -> DataFrame:
    """Encode word blocks as three columns: tokens per text, training flags and token ids."""

    def encode_block(row: pa.Table, block: Columns, vocab_ids: Columns) -> pa.Table:
        lengths, train_mask, codes, _ = block
        token_ids = np.insert(
            vocab_ids[0][codes], lengths_to_offsets(lengths)[1:], _END
        )
        return row.set_column(
            1, "payload", [[pack_columns([lengths + 1, train_mask, token_ids])]]
        )

    parts = blocks.select("part", "payload", "doc_ids")
    encoded = map_with_lookups(
        parts, [(vocabulary, lambda block: block[3:])], encode_block, _BLOCKS_SCHEMA
    )
    return materialize_and_release(encoded, "token-ids")


def _extract_ngrams(block: Columns, length: int, skip: int = 0) -> Columns:
    """Return the `length`-gram ending `skip` positions before each token, padded with `_START`."""
    lengths, _, token_ids = block
    starts = lengths_to_offsets(lengths)[:-1]
    columns = []
    for lag in reversed(range(skip, skip + length)):
        shifted_ids = np.roll(token_ids, lag)
        shifted_ids[concat_ranges(starts, np.minimum(lengths, lag))] = _START
        columns.append(shifted_ids)
    return columns


def _count_ngrams(encoded: DataFrame, length: int, num_shards: int) -> CountTable:
    def count_block(_: int, block: Columns) -> pa.RecordBatch:
        train_mask = np.repeat(block[1] > 0, block[0])
        keys = [column[train_mask] for column in _extract_ngrams(block, length)]
        return compute_partial_sums(keys, [np.ones_like(keys[0])], num_shards)

    return CountTable(
        merge_partial_sums(map_blocks(encoded, count_block), length),
        length,
        1,
        num_shards,
    )


def _compute_count_of_counts(counts: CountTable) -> np.ndarray:
    num_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histogram(_: int, shard: Columns) -> pa.RecordBatch:
        histogram = np.bincount(np.minimum(shard[-1], num_bins - 1), minlength=num_bins)
        return pa.record_batch({"count": np.arange(num_bins), "ngrams": histogram})

    histograms = map_blocks(counts.parts, build_histogram, "count long, ngrams long")
    totals = dict(histograms.groupBy("count").sum("ngrams").collect())
    return np.array([totals.get(count, 0) for count in range(num_bins)])


def _compute_backoff_weights(
    counts: CountTable,
    count_of_counts: np.ndarray,
    lower_level: NgramLevel,
    train_tokens: int,
) -> CountTable:
    """Compute each context's count and backoff weight.

    The weight is the context's leftover mass divided by the lower-order mass of its unseen words.
    """
    num_shards = counts.shards
    context_length = counts.key_width - 1
    lower_count_of_counts = lower_level.spectrum
    lookups = [(lower_level.counts, lambda shard: shard[1:-1])]
    if lower_level.contexts:
        lookups.append((lower_level.contexts, lambda shard: shard[1:-2]))

    def sum_by_context(
        _: pa.Table, shard: Columns, lower_counts: Columns, *lower_contexts: Columns
    ) -> pa.Table:
        lower_total = (
            lower_contexts[0][0]
            if lower_contexts
            else _compute_unigram_normalization(lower_count_of_counts, train_tokens)[0]
        )
        lower_probs = (
            _discount_counts(lower_counts[0], lower_count_of_counts) / lower_total
        )
        count = shard[-1]
        sums = [count, count - _discount_counts(count, count_of_counts), lower_probs]
        return pa.table(compute_partial_sums(shard[:context_length], sums, num_shards))

    def compute_weights(_: int, sums: Columns) -> Columns:
        count, leftover_mass, lower_seen_mass = sums
        total = count + (leftover_mass == 0)
        return [
            total,
            np.where(leftover_mass == 0, 1, leftover_mass)
            / total
            / (1 - lower_seen_mass),
        ]

    partial_sums = map_with_lookups(
        counts.parts, lookups, sum_by_context, PAYLOAD_SCHEMA
    )
    return CountTable(
        merge_partial_sums(partial_sums, context_length, compute_weights),
        context_length,
        2,
        num_shards,
    )


def _score_blocks(model: KatzModel, encoded: DataFrame) -> DataFrame:
    spectra = [level.spectrum for level in model.levels]
    unigram_total, oov_prob = _compute_unigram_normalization(
        spectra[0], model.train_tokens
    )
    baseline_total = model.train_tokens + BASELINE_SMOOTHING * (spectra[0].sum() + 1)
    lookups = []
    for length, level in enumerate(model.levels, 1):
        lookups.append(
            (level.counts, functools.partial(_extract_ngrams, length=length))
        )
        if level.contexts:
            lookups.append(
                (
                    level.contexts,
                    functools.partial(_extract_ngrams, length=length - 1, skip=1),
                )
            )

    def score_block(
        row: pa.Table, block: Columns, unigrams: Columns, *higher_orders: Columns
    ) -> pa.Table:
        (unigram_counts,) = unigrams
        probs = np.where(
            unigram_counts > 0,
            _discount_counts(unigram_counts, spectra[0]) / unigram_total,
            oov_prob,
        )
        for count_of_counts, (count,), (total, backoff) in zip(
            spectra[1:], higher_orders[::2], higher_orders[1::2]
        ):
            backoff_probs = np.where(total > 0, backoff, 1.0) * probs
            discounted_probs = _discount_counts(count, count_of_counts) / np.maximum(
                total, 1
            )
            probs = np.where(count > 0, discounted_probs, backoff_probs)
        sum_by_doc = functools.partial(
            np.add.reduceat, indices=lengths_to_offsets(block[0])[:-1]
        )
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_tokens": block[0],
                "n_known": sum_by_doc(np.minimum(unigram_counts, 1)),
                "base_score": sum_by_doc(
                    np.log10((unigram_counts + BASELINE_SMOOTHING) / baseline_total)
                ),
                "score": sum_by_doc(np.log10(probs)),
            }
        )

    return map_with_lookups(encoded, lookups, score_block, _SCORES_SCHEMA)
