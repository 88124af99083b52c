"""Batch text encoding with a `tokenizers` file, caching the tokens of each distinct word.

The library spends microseconds on every word, even though most words in a corpus are repeats. A
tokenizer that never merges across the start of a word produces the same ids word by word, so each
Python worker caches the tokens of the words it has seen.
"""

import itertools
import os
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from starledger.llm.arrays import lengths_to_offsets
from starledger.llm.words import hash_words

# A worker clears its cache when the cached words and tokens exceed this size.
MAX_REMEMBERED_BYTES = 64 << 20
# Pass texts to `Encoder.encode` in blocks of about this size.
ENCODING_BLOCK_BYTES = 3 << 20

_WORDS_PER_CALL = 200
_SPACE = ord(" ")
_BYTES = np.arange(256)
# Control tokens start with "<"; the other excluded values are UTF-8 lead bytes of Unicode whitespace.
_STARTS_VISIBLE = (_BYTES > _SPACE) & ~np.isin(
    _BYTES, [ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?#$%&*)"))
_TOKEN_WITH_SPAN = np.dtype([("id", "<i4"), ("start", "<i4"), ("end", "<i4")])
_PROBE_TEXTS = [
    " It's  3.14,\n\n  naïve\t \u0301x (日本語) ΟΔΟΣ! we'll stop... 😀 \x1c end ",
    "",
    "a b. One of the, i.e. www.a.com; f(x) C# R&D: a*b a% a$ why?",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, overriding the file's settings."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts as little-endian unsigned token ids of `id_bytes` bytes, followed by `end_id`.

    The tokenizer is loaded on the driver and broadcast. It adds no special tokens and treats
    special-token strings in the input as ordinary text. Falls back to whole-text encoding if
    word-by-word encoding gives different results on the edge-case probe texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = load_tokenizer(path)
        self.id_bytes = (
            2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = end_id.to_bytes(self.id_bytes, "little")
        cache = self._new_memory(tokenizer)
        self.by_word = cache.by_word(pa.array(_PROBE_TEXTS)) == cache.whole(
            _PROBE_TEXTS
        )
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        self._state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        state = self._state.value
        if "memory" not in state:
            state["memory"] = self._new_memory(state["tokenizer"])
        cache = state["memory"]
        encoded = (
            cache.by_word(texts) if self.by_word else cache.whole(texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]

    def _new_memory(self, tokenizer: Tokenizer) -> "_WordMemory":
        tokenizer.encode_special_tokens = True
        return _WordMemory(tokenizer, np.dtype([("id", f"<u{self.id_bytes}")]))


class OffsetEncoder:
    """Encodes texts as tokens with the offsets reported by the `tokenizers` library.

    Special-token strings are parsed as special tokens. Broadcast the encoder so that workers reuse
    its word cache across tasks. Falls back to whole-text encoding if the probe-text check fails.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._memory = _WordMemory(tokenizer, _TOKEN_WITH_SPAN)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [*_PROBE_TEXTS, *(f"a.{token}b \n  {token}  c" for token in added_tokens)]
        )
        self.by_word = np.array_equal(
            self._encode(probe, True)[0], self._encode(probe, False)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of tokens (`id`, `start`, `end`) and each text's bounds within it.

        Offsets count code points in the concatenated texts, so they are non-decreasing.
        """
        return self._encode(texts, self.by_word)

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        if by_word:
            segments, bounds = _pretokenize(texts)
            packed = self._memory.recall(segments)
        else:
            segments = texts
            bounds = np.arange(len(texts) + 1)
            packed = pa.array(self._memory.whole(texts.to_pylist()), pa.binary())
        counts = pc.binary_length(packed).to_numpy() // _TOKEN_WITH_SPAN.itemsize
        tokens = np.frombuffer(
            packed.buffers()[2], _TOKEN_WITH_SPAN, counts.sum()
        ).copy()
        base_offsets = np.repeat(
            lengths_to_offsets(pc.utf8_length(segments).to_numpy())[:-1], counts
        )
        tokens["start"] += base_offsets
        tokens["end"] += base_offsets
        return tokens, lengths_to_offsets(counts)[bounds]


class _WordMemory:
    """A word-to-tokens cache. Lookups binary-search sorted hashes, then compare the full word.

    Tokens are packed `token_type` records: an `id` and, optionally, word-relative `start` and `end`.
    """

    def __init__(self, tokenizer: Tokenizer, token_type: np.dtype):
        self._tokenizer = tokenizer
        self._token_type = token_type
        self._forget()

    def whole(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return list(map(self._pack, encodings))

    def by_word(self, texts: pa.Array) -> list[bytes]:
        words, bounds = _pretokenize(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, self.recall(words)), b""
        ).to_pylist()

    def recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._tokens.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        return self._tokens.take(cache_indices).take(dict_encoded.indices)

    def _pack(self, encoding: Encoding, base_offsets: np.ndarray | int = 0) -> bytes:
        tokens = np.empty(len(encoding), self._token_type)
        tokens["id"] = encoding.ids
        if "start" in self._token_type.names:
            offsets = np.fromiter(
                itertools.chain.from_iterable(encoding.offsets), np.int32
            )
            tokens["start"], tokens["end"] = (
                offsets[::2] - base_offsets,
                offsets[1::2] - base_offsets,
            )
        return tokens.tobytes()

    def _forget(self) -> None:
        self._words, self._tokens = pa.array([""]), pa.array([b""])
        self._hashes, self._by_hash = hash_words(self._words), np.zeros(1, np.int32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting misses. Words must be distinct."""
        hashes = hash_words(words)
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._by_hash.take(insertion_points, mode="clip")
        is_miss = np.asarray(pc.not_equal(self._words.take(cache_indices), words))[
            order
        ]
        misses = order[is_miss]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(
            self._hashes, insertion_points[is_miss], hashes[misses]
        )
        self._by_hash = np.insert(
            self._by_hash, insertion_points[is_miss], cache_indices[misses]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        encoded = self._encode_words(words.take(misses).to_pylist())
        self._tokens = pa.concat_arrays([self._tokens, encoded])
        return cache_indices

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode each word, concatenating space-prefixed words to reduce tokenizer calls."""
        space_prefixed = (
            word for word in words if word[0] == " " and word[1:2].strip()
        )
        tokens_by_word = {}
        for batch in itertools.batched(space_prefixed, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            token_ends = [end for _, end in encoding.offsets]
            starts = lengths_to_offsets(list(map(len, batch)))
            token_bounds = np.searchsorted(token_ends, starts, "right")
            spans = itertools.pairwise(
                (token_bounds * self._token_type.itemsize).tolist()
            )
            tokens = self._pack(encoding, np.repeat(starts[:-1], np.diff(token_bounds)))
            tokens_by_word.update(
                zip(batch, [tokens[start:end] for start, end in spans])
            )
        remaining = [word for word in words if word not in tokens_by_word]
        tokens_by_word.update(zip(remaining, self.whole(remaining)))
        return pa.array([tokens_by_word[word] for word in words], pa.binary())


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space, and before punctuation after an ASCII letter."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    starts = lengths_to_offsets(list(map(len, text_bytes)))
    data = np.frombuffer(b"".join([*text_bytes, b"\0"]), np.uint8)
    is_boundary = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data == _SPACE)
    punctuation = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary[spaces] = _STARTS_VISIBLE[data[spaces + 1]]
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    # A text's trailing space must not be treated as the leading space of the next text's first word.
    is_boundary[starts - 1] = False
    is_boundary[starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, starts).astype(np.int32)


def ids_crc32(ids: Column | str, id_bytes: int) -> Column:
    """Compute the CRC-32 of packed ids as little-endian uint32, regardless of their stored width."""

    @F.arrow_udf("long")
    def checksums(packed: pa.Array) -> pa.Array:
        id_arrays = (
            np.frombuffer(value.as_buffer(), f"<u{id_bytes}") for value in packed
        )
        return pa.array(
            [zlib.crc32(values.astype("<u4")) for values in id_arrays], pa.int64()
        )

    return checksums(ids)
