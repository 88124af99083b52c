r"""Apply a chat template to conversations and build loss masks from token offsets.

Each conversation is rendered in full, with turns as `<|im_start|>role<|im_sep|>text<|im_end|>`, and
tokenized once with offsets. Binary search maps the assistant's character spans to tokens. Roles
and texts are delimited by special tokens, so no token crosses a span boundary.

Within roles and texts, `\` is escaped as `\\` and `<|` as `<\|`. This prevents user input from
injecting special tokens, and `unescape` restores the original text exactly.
"""

import hashlib
import itertools
import operator
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from starledger.llm.arrays import lengths_to_offsets, concat_ranges
from starledger.llm.texts import text_or_empty
from starledger.llm.tokenizing import OffsetEncoder, load_tokenizer
from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

_TURN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END))), re.DOTALL
)
_ESCAPED = re.compile(r"\\([\\|])")
_ROWS_PER_BATCH = 64
_CHARS_PER_BLOCK = 2 << 20
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_CONTENTS_SCHEMA = pa.schema(
    [
        *_AUDIT_SCHEMA,
        ("part", pa.int64()),
        ("turns", pa.binary()),
        ("loss_text", pa.binary()),
    ]
)


class _RenderedPart(NamedTuple):
    """All or part of a rendered conversation, with the character `spans` included in the loss."""

    conv_id: int | None
    part: int
    is_whole: bool
    text: str
    spans: list[tuple[int, int]]


@dataclass(frozen=True)
class ChatFormat:
    """Tokenizer and loss mask configuration. The three special tokens are added to the tokenizer.

    With `train_on_turn_end`, the loss mask also covers the end-of-turn token for `trained_roles`.
    Conversations longer than `part_chars` characters are split into parts at turn boundaries.
    Concatenating the parts gives the same token ids as tokenizing the full conversation.
    """

    tokenizer_path: str
    trained_roles: Collection[str] = ("assistant",)
    train_on_turn_end: bool = False
    part_chars: int = 1 << 19

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer and add the special tokens. Its offsets include whitespace."""
        tokenizer = load_tokenizer(self.tokenizer_path)
        tokenizer.post_processor = None
        tokenizer.add_special_tokens([TURN_START, ROLE_END, TURN_END])
        return tokenizer


def escape(text: str) -> str:
    """Escape backslashes and special token prefixes so the text is safe in the chat template."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation back into its `(role, text)` pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(turns_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Render and tokenize the conversations in `turns_df` (`conv_id`, `turn`, `role`, `text`).

    Returns one row per conversation, or per part of a very long one: `conv_id`, `part` (ascending,
    with gaps), `is_whole` (known to be the only part), `formatted`, `input_ids` and `loss_mask`.
    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and all rows with a null `conv_id` form
    one conversation.
    """
    broadcast_encoder = turns_df.sparkSession.sparkContext.broadcast(
        OffsetEncoder(chat_format.tokenizer())
    )

    def render_rows(rows: Iterable[dict]) -> Iterator[_RenderedPart]:
        group_key = operator.itemgetter("conv_id", "stretch", "is_short")
        for (conv_id, range_id, is_short), turns in itertools.groupby(rows, group_key):
            for part_index, (text, spans, is_last) in enumerate(
                _render_parts(turns, chat_format)
            ):
                is_whole = is_short and part_index == 0 and is_last
                yield _RenderedPart(
                    conv_id, range_id << 32 | part_index, is_whole, text, spans
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _batch_parts(render_rows(_rows(batches))):
            yield _encode(broadcast_encoder.value, parts)

    partitioned_df = _with_turn_ranges(turns_df, chat_format.part_chars).repartition(
        "conv_id", "stretch"
    )
    sort_keys = ["conv_id", "stretch", F.asc_nulls_last("turn"), "role", "text"]
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop("turn")
    return sorted_df.mapInArrow(encode_partition, from_arrow_schema(_FORMATTED_SCHEMA))


def audit_chats(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute checksums of the `format_chats` output for reconciliation with the source.

    Returns one row per conversation: `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text,
    newline for each turn), `loss_chars` and `loss_sha256` (over the decoded tokens selected by the
    loss mask) and `formatted_chars`. The tokenizer must decode losslessly. Rows marked `is_whole`
    are hashed before the shuffle. Partial SHA-256 digests cannot be merged, so the parts of any
    other conversation are shuffled to a single task.
    """
    broadcast_tokenizer = formatted_df.sparkSession.sparkContext.broadcast(
        chat_format.tokenizer()
    )

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, loss_ids in itertools.chain.from_iterable(
            map(_with_loss_ids, batches)
        ):
            turns = parse_turns(row["formatted"])
            turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
            loss_text = unescape(
                broadcast_tokenizer.value.decode(loss_ids, skip_special_tokens=False)
            )
            part = {
                "conv_id": row["conv_id"],
                "part": row["part"],
                "n_turns": len(turns),
                "loss_chars": len(loss_text),
                "formatted_chars": len(row["formatted"]),
                "turns": turns_text.encode(),
                "loss_text": loss_text.encode(),
            }
            yield (
                _digest_conversation(row["conv_id"], [part])
                if row["is_whole"]
                else part
            )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        grouped = itertools.groupby(
            _rows(batches), operator.itemgetter("conv_id", "turns_sha256")
        )
        for (conv_id, existing_digest), parts in grouped:
            yield from (
                parts if existing_digest else [_digest_conversation(conv_id, parts)]
            )

    decoded_df = _map_to_rows(
        formatted_df.select(_FORMATTED_SCHEMA.names), decode_parts, _CONTENTS_SCHEMA
    )
    sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_to_rows(sorted_df, compute_digests, _AUDIT_SCHEMA)


def _with_turn_ranges(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Bucket turns into ranges, adding the range id as `stretch` (0 where `is_short` is true)."""
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
    )
    position = F.col("turn").cast("double")
    turn_chars = (
        F.length("role") + F.length("text") + len(TURN_START + ROLE_END + TURN_END)
    )
    stats_df = normalized_df.groupBy("conversation").agg(
        F.ceil(F.sum(turn_chars) / part_chars).alias("stretches"),
        F.min(position).alias("first"),
        (F.max(position) - F.min(position) + 1).alias("span"),
    )
    long_chats_df = materialize(stats_df.where("stretches > 1"), "long-conversations")
    range_id = F.floor((position - F.col("first")) / F.col("span") * F.col("stretches"))
    return lookup(
        normalized_df, long_chats_df, ["conversation"], spread_by="turn", how="left"
    ).select(
        "conv_id",
        F.coalesce(range_id, "stretches", F.lit(0)).alias("stretch"),
        F.isnull("stretches").alias("is_short"),
        *("turn", "role", "text"),
    )


def _render_parts(
    turns: Iterable[dict], chat_format: ChatFormat
) -> Iterator[tuple[str, list, bool]]:
    """Apply the chat template and yield `(text, loss_spans, is_last)` for each part."""
    fragments, loss_spans, num_chars = [], [], 0
    for turn in turns:
        if num_chars > chat_format.part_chars:
            yield "".join(fragments), loss_spans, False
            fragments, loss_spans, num_chars = [], [], 0
        header = f"{TURN_START}{escape(turn['role'])}{ROLE_END}"
        text = escape(turn["text"])
        start = num_chars + len(header)
        num_chars = start + len(text) + len(TURN_END)
        if turn["role"] in chat_format.trained_roles:
            loss_spans.append(
                (
                    start,
                    num_chars if chat_format.train_on_turn_end else start + len(text),
                )
            )
        fragments += [header, text, TURN_END]
    yield "".join(fragments), loss_spans, True


def _batch_parts(parts: Iterable[_RenderedPart]) -> Iterator[list[_RenderedPart]]:
    """Batch parts for tokenization, flushing once a batch reaches `_CHARS_PER_BLOCK` characters."""
    batch, num_chars = [], 0
    for part in parts:
        batch.append(part)
        num_chars += len(part.text)
        if num_chars >= _CHARS_PER_BLOCK:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _encode(encoder: OffsetEncoder, parts: list[_RenderedPart]) -> pa.RecordBatch:
    """Tokenize the parts and build a loss mask selecting the tokens that overlap a loss span."""
    conv_ids, part_ids, is_whole, texts, spans = map(list, zip(*parts))
    formatted = pa.array(texts)
    tokens, token_offsets = encoder.encode(formatted)

    text_offsets = np.repeat(
        lengths_to_offsets(list(map(len, texts)))[:-1], list(map(len, spans))
    )
    starts, ends = (
        np.array(list(itertools.chain(*spans)), np.int64).reshape(-1, 2).T
        + text_offsets
    )
    start_indices = np.searchsorted(tokens["end"], starts, "right")
    token_counts = np.searchsorted(tokens["start"], ends, "left") - start_indices
    mask = np.zeros(len(tokens), bool)
    mask[concat_ranges(start_indices, np.maximum(token_counts, 0))] = True

    list_arrays = [
        pa.ListArray.from_arrays(token_offsets, values)
        for values in (tokens["id"], mask)
    ]
    return pa.record_batch(
        [conv_ids, part_ids, is_whole, formatted, *list_arrays],
        schema=_FORMATTED_SCHEMA,
    )


def _with_loss_ids(batch: pa.RecordBatch) -> Iterator[tuple[dict, list[int]]]:
    """Yield each row without its token columns, paired with the ids selected by its loss mask."""
    ids, mask = (
        np.asarray(batch[name].flatten()) for name in ("input_ids", "loss_mask")
    )
    spans = itertools.pairwise(
        lengths_to_offsets(batch["input_ids"].value_lengths().to_numpy()).tolist()
    )
    for row, (start, end) in zip(
        _rows([batch.drop_columns(["input_ids", "loss_mask"])]), spans
    ):
        yield row, ids[start:end][mask[start:end]].tolist()


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Build a conversation's audit record from its decoded parts, which must be in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss_text"])
        for name in totals:
            totals[name] += part[name]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _map_to_rows(df: DataFrame, transform: Callable, schema: pa.Schema) -> DataFrame:
    """Apply a generator of row dicts to each partition's batches. Missing columns become null."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(transform(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
