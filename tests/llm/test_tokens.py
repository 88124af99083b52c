"""Tests for encoding, token files and packing, using whole-text tokenization as the reference."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starledger.llm import tokenizing
from starledger.llm.packing import (
    assemble_sequences,
    allocate_buckets_by_length,
    pack_documents,
    plan_slots,
)
from starledger.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    packed_pieces,
    token_file_index,
)
from starledger.llm.token_files import open_shard, read_token_files, write_token_files
from starledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import documents, generate_words, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2028\u0301.,'=<1aAsΣİé日😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u2").tolist()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_cached_word_encoding_matches_whole_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100_000)
    encoder = Encoder(spark, resolve_tokenizer_path(name), end_id=2)
    assert encoder.by_word
    texts = []
    settings(max_examples=500)(given(TEXTS)(lambda text: texts.append(text)))()
    rng = random.Random(0)
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=25)) for _ in range(5_000)]
    batches = (
        encoder.encode(pa.array(batch)) for batch in itertools.batched(texts, 300)
    )
    assert [
        unpack_token_ids(ids) for batch in batches for ids in batch
    ] == reference_token_ids(name, texts, 2)
    assert encoder.encode(pa.array(["", ""])) == [b"\2\0"] * 2


def test_encoder_supports_cross_word_merges_and_32_bit_ids(spark, tmp_path):
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(
        str(tmp_path / "t.json")
    )
    encoder = Encoder(spark, str(tmp_path / "t.json"), end_id=70_000)
    (ids,) = encoder.encode(pa.array(["a b b"]))
    assert np.frombuffer(ids, "<u4").tolist() == [4, 1, 2, 70_000]


def test_token_files_round_trip_in_order_across_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starledger.llm.token_files.ENCODING_BLOCK_BYTES", 100_000)
    rng = random.Random(1)
    rows = [
        (rng.getrandbits(62), " ".join(generate_words(rng, 9)) * 900) for _ in range(50)
    ]
    rows += make_edge_case_rows(0)
    encoder = Encoder(spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    folder = str(tmp_path / "with space")
    manifest = write_token_files(
        documents(spark, rows), folder, encoder, shard_bytes=1
    ).collect()
    assert len(manifest) > 8
    (tmp_path / "with space" / "shard-of-a-lost-attempt.ids").write_bytes(b"cut off")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    expected = reference_token_ids(WORD_TOKENIZER, [text for _, text in rows], 2)
    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(map(len, expected[:-1])),
    ]

    first_shard = min(manifest, key=lambda entry: entry.base)
    mapped_ids = np.memmap(f"{folder}/{first_shard.name}.ids", "<u2", "r")
    assert mapped_ids[: len(expected[0])].tolist() == expected[0]
    with pytest.raises(ValueError):
        open_shard(folder, first_shard.name, id_bytes=1)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), folder, encoder)


def test_queries_match_reference_tokenizer_on_sample_data(spark, sample_data):
    docs = (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    checksums = [
        zlib.crc32(np.array(ids, "<u4"))
        for ids in reference_token_ids(WORD_TOKENIZER, docs["text"], 2)
    ]
    index = token_file_index(spark, sample_data).orderBy("start").collect()
    assert [(row.doc_id, row.ids_crc32) for row in index] == list(
        zip(docs["doc_id"], checksums)
    )

    ids = dict(
        zip(docs["doc_id"], reference_token_ids(BYTE_TOKENIZER, docs["text"], 0))
    )
    pieces = packed_pieces(spark, sample_data).collect()
    for row in pieces:
        expected_ids = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= 1.01 * total_tokens / 2048


def reference_packing(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack the pieces one at a time and return the sorted sequence lengths."""
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large:
        loads.append(large.pop(0))
        if paired_length := next(
            (length for length in large if loads[-1] + length <= capacity), None
        ):
            large.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_reference_packing(histogram):
    loads = Counter()
    for slots in plan_slots(histogram, 30):
        for slot in range(slots.pieces):
            sequence_id, position = divmod(slot, slots.per_sequence)
            sequence_id += slots.first_sequence
            assert loads[sequence_id] == slots.first_offset + position * slots.length
            loads[sequence_id] += slots.length
    assert sorted(loads.values()) == reference_packing(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(2)
    assert (
        len(plan_slots({n: rng.getrandbits(30) for n in range(1, 2049)}, 2048)) < 20_000
    )


def test_packed_sequences_preserve_documents_without_gaps(foreign_spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 40))))
        for doc_id in range(200)
    ]
    rows += [(200, "a" + " a" * 62), (201, "a" + " a" * 63), *make_edge_case_rows(300)]
    encoder = Encoder(foreign_spark, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    packed = pack_documents(documents(foreign_spark, rows), encoder, capacity=64)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    pieces = packed.orderBy("piece").collect()
    reconstructed = defaultdict(list)
    for row in pieces:
        assert row.length == 64 or row.piece == 0
        reconstructed[row.doc_id][row.start :] = sequences[row.sequence_id][
            row.offset :
        ][: row.length]
    texts = dict(rows)
    assert reconstructed == dict(
        zip(texts, reference_token_ids(BYTE_TOKENIZER, list(texts.values()), 0))
    )
    assert [
        sum(row.doc_id == doc_id for row in pieces) for doc_id in (200, 201, -7)
    ] == [1, 2, 2]
    assert sorted(map(len, sequences.values())) == reference_packing(
        [row.length for row in pieces], 64
    )


def test_allocates_more_buckets_to_few_long_pieces_than_many_short_ones():
    assert allocate_buckets_by_length({1: 10_000, 7: 1, 2_048: 1_000}, 100) == {
        1: 14,
        7: 1,
        2_048: 87,
    }
    assert allocate_buckets_by_length({}, 100) == {}
