"""Token-level formatting of conversations for training, with a loss mask over assistant messages.

A turn becomes `<s>` role `[TEXT]` text `</s>`. Role and text are encoded separately and the markers
are inserted as reserved ids, so no token spans a boundary and no content can produce a marker's id.
Control strings inside content are escaped as well, which keeps the decoded text unambiguous.

Rows are ordered by `turn`, nulls first, and then by role and text. Duplicate rows are preserved. A null
role or text is treated as empty, and rows with a null `conv_id` form one conversation. Texts are never
truncated. Empty input produces empty output. Only `conv_id`, `turn`, `role` and `text` are read.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retail_marts.functions.frames import broadcast_if_few
from retail_marts.llm.batches import (
    Batches,
    list_array,
    unpack_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_group,
)
from retail_marts.llm.bpe import BpeTokenizer
from retail_marts.sources.paths import materialize

BYTES_PER_PIECE = 2**23
# Estimated overhead per turn, in addition to its role and text.
BYTES_PER_TURN = 32
DIGESTS_PER_BATCH = 10_000

KEY_COLUMNS = ("conv_id", "part", "piece")
FORMATTED_SCHEMA = "conv_id bigint, part bigint, piece bigint, input_ids array<int>, loss_mask array<boolean>, text string"
PARSED_SCHEMA = """conv_id bigint, part bigint, piece bigint, turns array<struct<role: string, text: string>>,
    loss_text string, formatted_chars int"""
DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format whose `markers` (turn start, role/text separator, turn end) get the ids following the vocabulary.

    Markers and `foreign` control strings from other templates are escaped by a backslash after their
    first character, as are their already escaped forms. All other content, including backslashes, is unchanged.
    """

    markers: tuple[str, str, str] = ("<s>", "[TEXT]", "</s>")
    foreign: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.foreign)
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string needs a first character that occurs inside none, and no backslash"
            )

    def escape(self, texts: pa.Array) -> pa.Array:
        for control in dict.fromkeys((*self.markers, *self.foreign)):
            texts = pc.replace_substring_regex(
                texts, rf"(\Q{control[0]}\E)(\\*\Q{control[1:]}\E)", r"\1\\\2"
            )
        return texts

    def unescape(self, texts: pa.Array) -> pa.Array:
        for control in dict.fromkeys((*self.markers, *self.foreign)):
            texts = pc.replace_substring_regex(
                texts, rf"(\Q{control[0]}\E)\\(\\*\Q{control[1:]}\E)", r"\1\2"
            )
        return texts


def format_conversations(
    conversations: DataFrame,
    tokenizer: BpeTokenizer,
    template: ChatTemplate = ChatTemplate(),
    bytes_per_piece: int = BYTES_PER_PIECE,
) -> DataFrame:
    """Return one row per conversation with its `input_ids`, `loss_mask` and formatted `text`.

    A conversation larger than `bytes_per_piece` spans multiple rows, ordered by `part` (1-based) and `piece`;
    both are 0 for other conversations. Its turns are range-partitioned in sort order, which also spreads out
    skew from tied or duplicate turns. Each partition forms a part, which is split into pieces at turn boundaries.
    """
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    size_bytes = F.sum(
        octet_length("role") + octet_length("text") + BYTES_PER_TURN
    ).alias("size")
    sizes = turns.groupBy(col("conv_id").alias("large_id")).agg(size_bytes)
    large_ids = materialize(
        sizes.where(col("size") > bytes_per_piece).select("large_id"),
        "large-conversations",
    )

    def format_partitions(
        partitioned: DataFrame, part: Column, max_bytes: float
    ) -> DataFrame:
        ordered = partitioned.sortWithinPartitions(*turns.columns).withColumn(
            "part", part.cast("bigint")
        )
        projected = ordered.select("conv_id", "part", "role", "text")
        return map_batches(
            projected,
            partial(_format_batches, tokenizer, template, max_bytes),
            FORMATTED_SCHEMA,
        )

    if large_ids.isEmpty():
        return format_partitions(turns.repartition("conv_id"), lit(0), math.inf)
    is_large = expr("conv_id <=> large_id")
    large_ids = broadcast_if_few(large_ids)
    small_conv_turns = turns.join(large_ids, is_large, "anti").repartition("conv_id")
    # Duplicate rows are interchangeable, so a nondeterministic id is a safe tiebreaker.
    large_conv_turns = turns.join(large_ids, is_large, "semi").withColumn(
        "number", monotonically_increasing_id()
    )
    large_formatted = format_partitions(
        large_conv_turns.repartitionByRange(*large_conv_turns.columns),
        spark_partition_id() + 1,
        bytes_per_piece,
    )
    return format_partitions(small_conv_turns, lit(0), math.inf).union(large_formatted)


def parse_formatted(
    formatted: DataFrame,
    tokenizer: BpeTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each row's ids into unescaped `turns`, the `loss_text` selected by its mask, and `formatted_chars`."""
    return map_batches(
        formatted.select(*KEY_COLUMNS, "input_ids", "loss_mask"),
        partial(_parse_batches, tokenizer, template),
        PARSED_SCHEMA,
    )


def digest_conversations(parsed: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, to verify formatted data against its source.

    `turns_sha256` covers role, newline, text, newline of each turn. Unsplit conversations are hashed
    map-side, so their text is not shuffled. A digest cannot be computed across tasks, so the rows of a
    split conversation are shuffled to one partition and hashed incrementally, in constant memory.
    """
    lines = expr(
        "concat_ws('', transform(turns, turn -> turn.role || '\n' || turn.text || '\n'))"
    )
    pieces = parsed.withColumn("lines", lines).selectExpr(
        *KEY_COLUMNS,
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "formatted_chars",
        *(
            f"if(part = 0, sha2({column}, 256), {column}) AS {column}"
            for column in ("lines", "loss_text")
        ),
    )
    ordered = pieces.repartition("conv_id").sortWithinPartitions(*KEY_COLUMNS)
    return map_batches(
        ordered,
        partial(_digest_batches, to_arrow_schema(StructType.fromDDL(DIGESTS_SCHEMA))),
        DIGESTS_SCHEMA,
    )


def _format_batches(
    tokenizer: BpeTokenizer,
    template: ChatTemplate,
    bytes_per_piece: int,
    batches: Batches,
) -> Batches:
    last_key, last_piece = None, 0
    for turns, group_offsets in rebatch_by_group(
        batches, ("conv_id", "part"), bytes_per_piece
    ):
        roles, texts = (
            template.escape(turns[name].cast(pa.string())) for name in ("role", "text")
        )
        is_target = pc.is_in(
            turns["role"], pa.array(template.learned_roles, pa.string())
        ).to_numpy(zero_copy_only=False)
        offsets, ids, mask = _encode_turns(
            tokenizer, roles, texts, is_target, template.learn_turn_end
        )
        start_marker, separator, end_marker = template.markers
        formatted_turns = pc.binary_join_element_wise(
            start_marker, roles, separator, texts, end_marker, ""
        )

        keys = turns.select(["conv_id", "part"]).take(group_offsets[:-1])
        piece_indices = np.zeros(keys.num_rows, np.int64)
        piece_indices[0] = last_piece + 1 if keys[:1] == last_key else 0
        last_key = keys[-1:]
        last_piece = piece_indices[-1]
        yield pa.record_batch(
            {
                "conv_id": keys["conv_id"],
                "part": keys["part"],
                "piece": piece_indices,
                "input_ids": list_array(offsets[group_offsets], ids),
                "loss_mask": list_array(offsets[group_offsets], mask),
                "text": pc.binary_join(list_array(group_offsets, formatted_turns), ""),
            }
        )


def _encode_turns(
    tokenizer: BpeTokenizer,
    roles: pa.Array,
    texts: pa.Array,
    is_target: np.ndarray,
    learn_turn_end: bool,
):
    """Return the turn offsets, and the concatenated token ids and loss mask of all turns."""
    codec = tokenizer.codec()
    content_offsets, content_ids = unpack_list_array(
        codec.encode_plain(pa.concat_arrays([roles, texts]))
    )
    role_lengths, text_lengths = lengths = np.diff(content_offsets).reshape(2, -1)
    offsets = lengths_to_offsets(role_lengths + text_lengths + 3)
    role_starts = offsets[:-1] + 1
    text_starts = role_starts + role_lengths + 1
    text_ends = offsets[1:] - 1

    ids = np.empty(offsets[-1], np.int32)
    ids[concat_ranges(np.concatenate([role_starts, text_starts]), lengths.ravel())] = (
        content_ids
    )
    for marker, positions in enumerate((role_starts - 1, text_starts - 1, text_ends)):
        ids[positions] = codec.size + marker

    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_starts[is_target]] += 1
    mask_deltas[text_ends[is_target] + learn_turn_end] -= 1
    return offsets, ids, np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0


def _parse_batches(
    tokenizer: BpeTokenizer, template: ChatTemplate, batches: Batches
) -> Batches:
    for batch in batches:
        codec = tokenizer.codec()
        offsets, ids = unpack_list_array(batch["input_ids"])
        turn_starts, separators, turn_ends = (
            np.flatnonzero(ids == codec.size + marker) for marker in range(3)
        )
        is_loss_token = unpack_list_array(batch["loss_mask"])[1] & (ids < codec.size)
        loss_starts, loss_ends = (
            np.flatnonzero(np.diff(is_loss_token, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        roles, texts, loss_texts = (
            codec.decode(
                list_array(
                    lengths_to_offsets(ends - starts),
                    ids[concat_ranges(starts, ends - starts)],
                )
            )
            for starts, ends in (
                (turn_starts + 1, separators),
                (separators + 1, turn_ends),
                (loss_starts, loss_ends),
            )
        )

        turn_offsets = np.searchsorted(turn_starts, offsets)
        loss_offsets = np.searchsorted(loss_starts, offsets)
        turns = pa.StructArray.from_arrays(
            [template.unescape(roles), template.unescape(texts)], ["role", "text"]
        )
        char_counts = pc.add(
            pc.utf8_length(roles), pc.utf8_length(texts)
        ).to_numpy() + len("".join(template.markers))
        parsed = {
            "turns": list_array(turn_offsets, turns),
            "loss_text": pc.binary_join(
                list_array(loss_offsets, template.unescape(loss_texts)), ""
            ),
            "formatted_chars": np.diff(
                lengths_to_offsets(char_counts)[turn_offsets]
            ).astype(np.int32),
        }
        yield pa.record_batch({name: batch[name] for name in KEY_COLUMNS} | parsed)


def _digest_batches(schema: pa.Schema, batches: Batches) -> Batches:
    """Aggregate sorted pieces into one digest row per conversation. The text columns of part 0 are already hashed."""

    def summarize_conversation(conv_id: int | None, pieces: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for piece in pieces:
            counts.update(
                {
                    name: piece[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
            if piece["part"] == 0:
                return {
                    "conv_id": conv_id,
                    "turns_sha256": piece["lines"],
                    "loss_sha256": piece["loss_text"],
                    **counts,
                }
            turns_hash.update(piece["lines"].encode())
            loss_hash.update(piece["loss_text"].encode())
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }

    rows = (row for batch in batches for row in batch.to_pylist())
    summaries = (
        summarize_conversation(conv_id, pieces)
        for conv_id, pieces in groupby(rows, lambda row: row["conv_id"])
    )
    while chunk := list(islice(summaries, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
