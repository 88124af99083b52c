"""Detect benchmark contamination in training documents, including edited copies of items.

Uses seed-and-extend, as in sequence search: cheap seed matches generate candidates and an alignment
verifies them. The items' word n-grams (seeds) are joined to the documents. A passage containing two
nearby seeds of an item is aligned with that item using the Smith-Waterman algorithm. Seeds are not
filtered by corpus frequency, because a widely leaked item has no rare seeds.

Every seed is searched for, no matter how many items share it. Template-only matches are filtered
out after alignment: these match short boilerplate common to many items, but no item-specific text.

Word comparison ignores case and non-alphanumeric characters.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from starledger.llm.batches import in_small_batches
from starledger.llm.screening import drop_rejected_documents
from starledger.llm.texts import select_id_and_text, text_hash, text_or_empty
from starledger.llm.words import Words, hash_ngrams, iter_text_blocks
from starledger.operators.joins import lookup, split_by_bitmap_filter
from starledger.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
# Seeds in more items than this, and their words, count as shared. The rest are item-specific.
_TEMPLATE_ITEMS = 8
# A single seed triggers an alignment if it makes up at least this fraction of its item's seeds.
_HIGH_SEED_RATIO = 0.2
_ALIGNMENT_CACHE_SIZE = 256
# The broadcast bitmap that prefilters n-grams is 2 MB to 64 MB. An exact join follows it.
_BITS_PER_SEED = 1024
_FEWEST_BITS = 1 << 24
_MOST_BITS = 1 << 29


@dataclass(frozen=True)
class ContaminationThresholds:
    """Leak detection thresholds, measured in words (alignment score divided by `MATCH`).

    A leak must score at least `min_share` of the item's word count. That threshold is capped at
    `sure_words` and is at least `min_words`, or the whole item if it is shorter. `seed_words` is
    the seed n-gram length.
    """

    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 25
    seed_words: int = 3

    def needed_score(self, item_length: Column) -> Column:
        """Return the minimum alignment score for a leak of an item with `item_length` words."""
        required_words = F.least(self.min_share * item_length, F.lit(self.sure_words))
        return MATCH * F.least(
            F.greatest(required_words, F.lit(self.min_words)), item_length
        )


@in_small_batches
def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Find the items (`item_id`, `text`) contained in each distinct document (`doc_id`, `text`).

    Returns one row per document and item: `doc_id`, `text_hash`, `item_id`, `similarity` (1 for a
    full copy), and the `first_word` and `end_word` of the best alignment (the earliest on ties).
    An item with no words never matches. An item shorter than a seed only matches a document
    consisting of exactly the same words.
    """
    tokenized_items = materialize(
        _tokenize_items(items, sensitivity.seed_words), "items"
    )
    seeds = materialize(_build_seed_index(tokenized_items), "seeds")
    distinct_items = materialize(
        _deduplicate_items(tokenized_items, seeds, sensitivity.seed_words),
        "distinct-items",
    )
    hashed_docs = select_id_and_text(docs, text_hash().alias("text_hash"))
    hits = materialize(
        _find_candidate_ngrams(hashed_docs, seeds, sensitivity.seed_words), "hits"
    )

    seed_matches = lookup(hits, seeds, ["seed"], spread_by="doc_id")
    regions = materialize(_find_candidate_regions(seed_matches), "places")
    passages = materialize(_extract_passages(hashed_docs, regions), "passages")
    aligned = _align_pairs(
        lookup(passages, distinct_items, ["item"], spread_by="doc_id")
    )

    leaks = aligned.filter(
        F.col("score") >= sensitivity.needed_score(F.col("item_words"))
    )
    leaks = leaks.filter(~_is_template_only(sensitivity))
    distance = (1 - F.col("score") / (MATCH * F.col("item_words"))).alias("shortfall")
    best_alignment = F.min(F.struct(distance, "first_word", "end_word")).alias("best")
    leaks = materialize(
        leaks.groupBy(*_DOCUMENT_KEYS, "item").agg(best_alignment), "leaks"
    )
    item_ids = tokenized_items.select("item", "item_id").distinct()
    return lookup(leaks, item_ids, ["item"], spread_by="doc_id").select(
        *_DOCUMENT_KEYS,
        "item_id",
        (1 - F.col("best.shortfall")).alias("similarity"),
        *("best.first_word", "best.end_word"),
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the best `similarity` per row of `docs`."""
    leaks = find_leaks(docs, items, sensitivity)
    leaks = leaks.groupBy(F.struct(*_DOCUMENT_KEYS).alias("document")).agg(
        F.sort_array(F.collect_list("item_id")).alias("ids"),
        F.max("similarity").alias("best"),
    )
    hashed_docs = select_id_and_text(docs, text_hash().alias("text_hash"))
    doc_keys = hashed_docs.select(F.struct(*_DOCUMENT_KEYS).alias("document"))
    return doc_keys.join(leaks, "document", "left").select(
        "document.doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, preserving all columns."""
    contaminated_keys = find_leaks(docs, items, sensitivity).select(*_DOCUMENT_KEYS)
    return drop_rejected_documents(docs, materialize(contaminated_keys, "leaking"))


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and the alignment's start and end in `passage`."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # The gap penalty is linear, so skipping passage words reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best


def _split_alphanumeric_words(texts: pa.Array) -> Words:
    def normalize_words(words: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")

    return Words.of(texts, normalize_words)


def _tokenize_items(items: DataFrame, seed_length: int) -> DataFrame:
    """Return each item's hashed `words` and `seeds`, and an `item` key shared by duplicates."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = _split_alphanumeric_words(block["text"])
            hashes = words.hashes()
            seeds = to_list_array(*hash_ngrams(hashes, words.bounds, seed_length))
            columns = [block["item_id"], to_list_array(hashes, words.bounds), seeds]
            yield pa.record_batch(columns, ["item_id", "words", "seeds"])

    item_texts = items.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    hashed = item_texts.mapInArrow(
        tokenize, "item_id long, words array<long>, seeds array<long>"
    )
    return hashed.withColumn("item", F.xxhash64("words"))


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Return one row per `seed` and `item`, with `is_shared`, `item_words` and `item_seeds`."""
    unique_seeds = F.array_distinct("seeds")
    sizes = F.size("words").alias("item_words"), F.size(unique_seeds).alias(
        "item_seeds"
    )
    exploded = items.select("item", *sizes, unique_seeds.alias("seed")).withColumn(
        "seed", F.explode("seed")
    )
    seeds = materialize(exploded.distinct(), "all-seeds")
    shared_flags = seeds.groupBy("seed").agg(
        (F.count("*") > _TEMPLATE_ITEMS).alias("is_shared")
    )
    return lookup(seeds, shared_flags, ["seed"], spread_by="item")


def _deduplicate_items(
    items: DataFrame, seeds: DataFrame, seed_length: int
) -> DataFrame:
    """Return one row per `item`, with its `words` and the positions of its `shared` words."""
    distinct_items = items.drop("item_id").dropDuplicates(["item"])
    seed_positions = distinct_items.select(
        "item", F.posexplode("seeds").alias("position", "seed")
    )
    last_position = F.least(F.col("position") + seed_length, F.col("item_words")) - 1
    covered_positions = seed_positions.join(
        seeds.filter("is_shared"), ["item", "seed"]
    ).select("item", F.explode(F.sequence("position", last_position)).alias("position"))
    shared = covered_positions.groupBy("item").agg(
        F.collect_set("position").alias("shared")
    )
    return distinct_items.join(shared, "item", "left").select(
        "item", "words", F.coalesce("shared", F.array()).alias("shared")
    )


def _is_template_only(sensitivity: ContaminationThresholds) -> Column:
    """Return whether a match covers only a short shared template and no item-specific text.

    Shared text still counts as a leak if it reaches `sure_words` (e.g. a reading passage), or if
    the item has too few item-specific words to identify it. A single item-specific word next to a
    template may match by chance.
    """
    return (
        (F.col("score") < MATCH * sensitivity.sure_words)
        & (F.col("own_words") >= sensitivity.min_words)
        & (F.col("own_seeds") <= 1)
        & (F.col("shared_score") > 0)
        & (F.col("score") - F.col("shared_score") <= MATCH)
    )


def _find_candidate_ngrams(
    docs: DataFrame, seeds: DataFrame, seed_length: int
) -> DataFrame:
    """Return the `position` of each document n-gram matching a `seed`, plus some false positives."""
    target_bits = 1 << (seeds.count() * _BITS_PER_SEED).bit_length()
    num_bits = min(max(target_bits, _FEWEST_BITS), _MOST_BITS)
    bitmap_index = F.shiftright(F.col("seed").bitwiseAND(num_bits - 1), 6).alias("cell")
    masks = (
        seeds.groupBy(bitmap_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = _split_alphanumeric_words(block["text"])
            ngrams, offsets = hash_ngrams(words.hashes(), words.bounds, seed_length)
            ngrams = ngrams.view(np.int64)
            hit_indices = np.flatnonzero(
                bitmap_bc.value[(ngrams & num_bits - 1) >> 6] >> (ngrams & 63) & 1
            )
            doc_indices = np.searchsorted(offsets, hit_indices, "right") - 1
            hits = block.select(_DOCUMENT_KEYS).take(doc_indices)
            hits = hits.append_column("seed", pa.array(ngrams[hit_indices]))
            yield hits.append_column(
                "position", pa.array(hit_indices - offsets[doc_indices])
            )

    return docs.mapInArrow(
        probe_bitmap, "doc_id long, text_hash long, seed long, position long"
    )


def _find_candidate_regions(hits: DataFrame) -> DataFrame:
    """Return each `document` with its candidate regions (`places`): an item and a word range."""
    item_length = F.col("item_words")
    window = Window.partitionBy(*_DOCUMENT_KEYS, "item").orderBy("position")
    is_new_passage = F.col("position") - F.lag("position").over(window) > item_length
    numbered = hits.withColumn("passage", F.count_if(is_new_passage).over(window))
    passages = numbered.groupBy(
        *_DOCUMENT_KEYS, "item", "item_words", "item_seeds", "passage"
    ).agg(
        F.greatest(F.min("position") - item_length, F.lit(0)).alias("start"),
        (F.max("position") + 2 * item_length).alias("end"),
        F.size(F.collect_set("seed")).alias("seeds"),
        F.size(F.collect_set(F.when(~F.col("is_shared"), F.col("seed")))).alias(
            "own_seeds"
        ),
    )
    num_seeds = F.col("seeds")
    candidates = passages.filter(
        (num_seeds > 1) | (num_seeds >= _HIGH_SEED_RATIO * F.col("item_seeds"))
    )
    regions = F.collect_list(F.struct("item", "own_seeds", "start", "end")).alias(
        "places"
    )
    regions_by_doc = candidates.groupBy(*_DOCUMENT_KEYS).agg(regions)
    return regions_by_doc.select(F.struct(*_DOCUMENT_KEYS).alias("document"), "places")


def _extract_passages(docs: DataFrame, regions: DataFrame) -> DataFrame:
    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = _split_alphanumeric_words(block["text"])
            doc_indices = np.repeat(
                np.arange(len(block)), block["places"].value_lengths()
            )
            fields = block["places"].flatten().flatten()
            item, own_seeds, start, end = (column.to_numpy() for column in fields)
            lengths = np.minimum(end, np.diff(words.bounds)[doc_indices]) - start
            hashes = words.hashes()[
                concat_ranges(words.bounds[doc_indices] + start, lengths)
            ]
            keys = block.select(_DOCUMENT_KEYS).take(doc_indices).columns
            columns = [
                *keys,
                item,
                own_seeds,
                start,
                to_list_array(hashes, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                columns, [*_DOCUMENT_KEYS, "item", "own_seeds", "start", "passage"]
            )

    prefiltered, _ = split_by_bitmap_filter(
        docs, regions.select("document.doc_id"), ["doc_id"]
    )
    matched_docs = prefiltered.withColumn("document", F.struct(*_DOCUMENT_KEYS)).join(
        regions, "document"
    )
    schema = "doc_id long, text_hash long, item long, own_seeds int, start long, passage array<long>"
    return matched_docs.drop("document").mapInArrow(slice_passages, schema)


def _align_pairs(pairs: DataFrame) -> DataFrame:
    @F.arrow_udf("array<long>")
    def align_batch(
        items: pa.Array, shared_positions: pa.Array, passages: pa.Array
    ) -> pa.Array:
        @functools.lru_cache(_ALIGNMENT_CACHE_SIZE)
        def align_cached(item: bytes, passage: bytes) -> tuple[int, int, int]:
            return local_alignment(
                np.frombuffer(item, np.int64), np.frombuffer(passage, np.int64)
            )

        def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
            # Items that differ only in words absent from the passage have the same alignment,
            # so mask those words to reuse the cached result.
            masked_item = np.trim_zeros(np.where(np.isin(item, passage), item, 0))
            return align_cached(masked_item.tobytes(), passage.tobytes())

        results = []
        for row in zip(items, shared_positions, passages):
            item, positions, passage = (field.values.to_numpy() for field in row)
            template = np.zeros_like(item)
            template[positions] = item[positions]
            shared_score = align(template, passage)[0] if len(positions) else 0
            results.append((*align(item, passage), shared_score))
        return pa.array(results, pa.list_(pa.int64()))

    result = F.col("alignment")
    return pairs.withColumn(
        "alignment", align_batch("words", "shared", "passage")
    ).select(
        *_DOCUMENT_KEYS,
        *("item", "own_seeds"),
        F.size("words").alias("item_words"),
        (F.size("words") - F.size("shared")).alias("own_words"),
        # A single-row generator blocks predicate pushdown, which would evaluate the UDF twice.
        F.inline(
            F.array(F.struct(result[0].alias("score"), result[3].alias("shared_score")))
        ),
        (F.col("start") + result[1]).alias("first_word"),
        (F.col("start") + result[2]).alias("end_word"),
    )
