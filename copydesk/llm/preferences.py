"""Format conversation pairs for preference training.

The common prefix of the chosen and rejected conversations is rendered and tokenized once, as the
prompt. The remaining turns on each side form its completion, with a loss mask that is 1 only for
assistant content and its end-of-turn marker. Markers are special tokens with reserved ids, so a
literal marker string in the text is never encoded as one.

Turns are numbered from 0 on both sides. Rows are deduplicated, turns with the same number are
ordered by role and text, and null turn numbers sort first. A null text is treated as empty and a
null role as ``unknown``, and all null pair ids are grouped into one pair. Rows with any other side
are ignored, as are other columns. Texts are never truncated. Empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from copydesk.llm import arrays, frames
from copydesk.llm.tokens import Tokenizer
from copydesk.operators.sizing import configure_arrow_batch_size, split_by_bloom_filter

SIDES = ("chosen", "rejected")

_FORMATTED_SCHEMA = (
    "status string, n_prompt_turns int, prompt string, prompt_ids array<int>,"
    " chosen string, chosen_ids array<int>, chosen_mask array<tinyint>,"
    " rejected string, rejected_ids array<int>, rejected_mask array<tinyint>"
)

# Each turn has five segments: start marker, role line, text, end marker and newline.
_IS_HEADER = np.array([True, True, False, False, False])
_IS_CONTENT = np.array([False, False, True, True, False])


@dataclass(frozen=True)
class _Turns:
    """Flattened turns for a batch, each with its pair's row index and its conversation position."""

    rows: np.ndarray
    places: np.ndarray
    roles: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, conversations: pa.Array) -> _Turns:
        rows, positions = arrays.enumerate_lists(
            conversations.value_lengths().to_numpy()
        )
        turns = conversations.flatten()
        return cls(
            rows,
            positions,
            *(turns.field(name).cast("string") for name in ("role", "text")),
        )

    def where(self, mask: np.ndarray) -> _Turns:
        return _Turns(
            self.rows[mask],
            self.places[mask],
            self.roles.filter(mask),
            self.texts.filter(mask),
        )

    def are_by(self, role: str) -> np.ndarray:
        return pc.equal(self.roles, role).to_numpy(zero_copy_only=False)

    def per_pair(
        self, n_pairs: int, mask: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(self.rows[mask], minlength=n_pairs)


def _count_common_prefix_turns(
    chosen: _Turns, rejected: _Turns, has_diverged: np.ndarray
) -> np.ndarray:
    """Count the leading turns that are identical on both sides of each pair."""
    lengths = (side.per_pair(len(has_diverged)) for side in (chosen, rejected))
    n_common = np.minimum(*lengths) * ~has_diverged
    left, right = (
        side.where(side.places < n_common[side.rows]) for side in (chosen, rejected)
    )
    differs = pc.or_(
        pc.not_equal(left.roles, right.roles), pc.not_equal(left.texts, right.texts)
    )
    mismatch_indices = np.flatnonzero(differs.to_numpy(zero_copy_only=False))
    np.minimum.at(n_common, left.rows[mismatch_indices], left.places[mismatch_indices])
    return n_common


@dataclass(frozen=True)
class _TurnSegments:
    """Dictionary-encoded turns. ``numbers`` has five indices per turn into ``texts`` and ``ids``."""

    rows: np.ndarray
    numbers: np.ndarray
    is_learned: np.ndarray
    texts: pa.Array
    ids: pa.ListArray

    def join(
        self, is_selected: np.ndarray, n_pairs: int
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Concatenate the selected segments into each pair's text, token ids and loss mask."""
        rows = self.rows[np.nonzero(is_selected)[0]]
        segment_indices = self.numbers[is_selected]
        texts = arrays.to_lists(
            self.texts.take(segment_indices), np.bincount(rows, minlength=n_pairs)
        )
        ids = self.ids.take(segment_indices)
        lengths = ids.value_lengths().to_numpy()
        loss_mask = np.repeat(self.is_learned[is_selected].astype(np.int8), lengths)
        n_ids = arrays.sum_by(rows, lengths, n_pairs)
        list_columns = (
            arrays.to_lists(values, n_ids) for values in (ids.flatten(), loss_mask)
        )
        return pc.binary_join(texts, ""), *list_columns


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, newline, text, ``end`` and newline.

    The markers use the two ids after the tokenizer's end-of-text id.
    """

    tokenizer: Tokenizer
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"

    def format(
        self, chosen: pa.Array, rejected: pa.Array, has_diverged: pa.Array
    ) -> arrays.Columns:
        """Format a batch of pairs. Where ``has_diverged`` is set, all turns go to the completions."""
        n_pairs = len(has_diverged)
        sides = [_Turns.of(chosen), _Turns.of(rejected)]
        diverged = has_diverged.to_numpy(zero_copy_only=False)
        n_common = _count_common_prefix_turns(*sides, diverged)
        # The prompt is rendered from the chosen side only.
        sides[1] = sides[1].where(sides[1].places >= n_common[sides[1].rows])
        completion_offsets = [side.places - n_common[side.rows] for side in sides]

        # If both completions start with an assistant turn, its header ends the prompt, as at inference.
        add_generation_prompt, is_answered, differs = (
            ~diverged,
            np.ones(n_pairs, bool),
            np.zeros(n_pairs, bool),
        )
        for side, offset in zip(sides, completion_offsets):
            is_assistant = side.are_by(self.assistant)
            add_generation_prompt &= (
                side.per_pair(n_pairs, is_assistant & (offset == 0)) > 0
            )
            is_answered &= side.per_pair(n_pairs, is_assistant & (offset >= 0)) > 0
            differs |= side.per_pair(n_pairs, offset >= 0) > 0
        status = np.select([is_answered, differs], ["ok", "unanswered"], "identical")

        segments = [self._pieces(side) for side in sides]
        prompt_masks = [
            (offset < 0)[:, None]
            | np.outer((offset == 0) & add_generation_prompt[side.rows], _IS_HEADER)
            for side, offset in zip(sides, completion_offsets)
        ]
        columns = [status, n_common, *segments[0].join(prompt_masks[0], n_pairs)[:2]]
        for side_segments, is_prompt in zip(segments, prompt_masks):
            columns += side_segments.join(~is_prompt, n_pairs)
        return columns

    def _pieces(self, turns: _Turns) -> _TurnSegments:
        roles = turns.roles.dictionary_encode()
        role_lines = pc.binary_join_element_wise(roles.dictionary, "\n", "")
        plain_texts = pa.concat_arrays([turns.texts, role_lines, pa.array(["\n"])])
        ids, counts = self.tokenizer.encode_column(plain_texts)
        marker_ids = self.tokenizer.n_ordinary + np.array([1, 2])

        newline_idx, start_idx, end_idx = range(
            len(plain_texts) - 1, len(plain_texts) + 2
        )
        text_idx = np.arange(len(turns.rows))
        role_idx = len(turns.rows) + roles.indices.to_numpy()
        return _TurnSegments(
            turns.rows,
            np.column_stack(
                np.broadcast_arrays(start_idx, role_idx, text_idx, end_idx, newline_idx)
            ),
            np.outer(turns.are_by(self.assistant), _IS_CONTENT),
            pa.concat_arrays([plain_texts, pa.array([self.start, self.end])]),
            arrays.to_lists(
                np.append(ids, marker_ids).astype(np.int32), np.append(counts, [1, 1])
            ),
        )


def format_preferences(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1_000
) -> DataFrame:
    """Format preference pairs from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    Each pair produces a row with its ``prompt``, ``chosen`` and ``rejected`` texts, their token
    ids, the completion loss masks and a ``status``: ``ok``, ``identical``, or ``unanswered`` if a
    completion has no assistant turn. To bound memory per task, long conversations are split into
    one row per ``turns_per_part`` turn numbers. Concatenating these rows' columns in ``part`` order
    reconstructs the full pair.
    """
    turns_df = turns.where(col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        struct(
            "turn",
            coalesce(frames.to_valid_utf8("role"), lit("unknown")).alias("role"),
            coalesce(frames.to_valid_utf8(), lit("")).alias("text"),
        ).alias("said"),
    )
    parts_df = turns_df.groupBy("pair_id", "part").agg(
        *(_collect_side(side, col("said")) for side in SIDES)
    )
    first_parts_df = parts_df.where(col("part") == 0).withColumn(
        "has_forked", lit(False)
    )
    later_parts_df = parts_df.where(col("part") > 0).join(
        _find_divergence_points(turns_df),
        col("pair_id").eqNullSafe(col("forked_id")),
        "left",
    )
    has_diverged = coalesce(col("fork") < col("part"), lit(False))
    flagged_df = first_parts_df.union(
        later_parts_df.select(*parts_df.columns, has_diverged)
    )

    key_fields = parts_df.select("pair_id", "part").schema.toNullable().fields
    schema = StructType(key_fields + StructType.fromDDL(_FORMATTED_SCHEMA).fields)
    arrow_schema = to_arrow_schema(schema)

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = template.format(*batch.select([*SIDES, "has_forked"]).columns)
            yield arrays.to_batch(
                [batch["pair_id"], batch["part"], *formatted], arrow_schema
            )

    configure_arrow_batch_size(turns.sparkSession)
    return flagged_df.mapInArrow(format_batches, schema)


def _collect_side(side: str, value: Column) -> Column:
    return sort_array(collect_set(when(col("side") == side, value))).alias(side)


def _find_divergence_points(turns_df: DataFrame) -> DataFrame:
    """Find the first part where the sides of each multi-part pair differ, using turn hashes."""
    long_pairs_df, _ = split_by_bloom_filter(
        turns_df, turns_df.where(col("part") > 0), "pair_id"
    )
    hashed_df = long_pairs_df.groupBy("pair_id", "part").agg(
        *(_collect_side(side, xxhash64("said")) for side in SIDES)
    )
    mismatched_df = hashed_df.where(col("chosen") != col("rejected"))
    return mismatched_df.groupBy(col("pair_id").alias("forked_id")).agg(
        F.min("part").alias("fork")
    )
