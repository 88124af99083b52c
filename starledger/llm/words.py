"""Split blocks of text into words and word n-grams without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starledger.llm.arrays import lengths_to_offsets, concat_ranges, hash_rows, runs

BLOCK_BYTES = 4 << 20


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `block_bytes` of `text`."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in runs(offsets // block_bytes):
            yield batch.slice(start, end - start)
            _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory to the OS, as allocators would otherwise keep a worker at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalise: Callable = pc.ascii_lower) -> "Words":
        """Split on ASCII whitespace, apply `normalise` and drop words that become empty."""
        split = pc.ascii_split_whitespace(texts)
        raw_words = split.flatten().dictionary_encode()
        normalised = normalise(raw_words.dictionary)
        words = pc.if_else(
            pc.equal(normalised, ""), None, normalised
        ).dictionary_encode()
        codes = words.indices.fill_null(-1).to_numpy()[raw_words.indices.to_numpy()]
        offsets = split.offsets.to_numpy().astype(np.int64)
        bounds = offsets - np.searchsorted(np.flatnonzero(codes < 0), offsets)
        return cls(words.dictionary, codes[codes >= 0], bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in each text."""
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def hash_ngrams(
    word_hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered n-gram hashes and their per-text bounds, given word hashes and bounds.

    A text with fewer than `n` words yields one n-gram of all its words; one with no words yields none.
    """
    lengths = np.diff(bounds)
    padded = np.insert(word_hashes, np.repeat(bounds[1:], n - 1), 0)
    window_hashes = hash_rows(
        padded[shift : len(padded) - n + 1 + shift] for shift in range(n)
    )
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    starts = bounds[:-1] + (n - 1) * np.arange(len(lengths))
    return window_hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
