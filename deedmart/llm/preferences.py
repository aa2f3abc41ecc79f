"""Format preference pairs for training: one shared prompt and two completions with loss masks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from deedmart.llm.arrays import list_array, counts_to_offsets
from deedmart.llm.bpe import Tokenizer
from deedmart.llm.frames import with_arrow_columns

_PARTS = ("prompt", "chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,"
    " rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def segments(self, turns: Column) -> Column:
        """Render each turn's header and body as structs of ``text`` and ``trained``."""

        def render_turn(turn: Column) -> Column:
            header = concat(lit(self.before_role), turn.role, lit(self.after_role))
            body = concat(turn.text, lit(self.after_text))
            return array(
                struct(header.alias("text"), lit(False).alias("trained")),
                struct(
                    body.alias("text"),
                    (turn.role == self.trained_role).alias("trained"),
                ),
            )

        return flatten(transform(turns, render_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build one training row per ``conv_id`` from two tables of ``turn``, ``role`` and ``text``.

    The longest common prefix of turns, compared by role and text (``shared_turns``), is rendered
    once as ``prompt``; the remaining turns become ``chosen`` and ``rejected``. All three are also
    returned as token ids, and the completions have loss masks that are true for the trained role's
    texts and closing delimiters. Headers and bodies are encoded separately, so no token crosses a
    mask boundary and delimiters embedded in a text cannot shift one.

    ``usable`` is true only if both completions have something to train on, so it is false when the
    sides are equal, one is a prefix of the other, or one is missing. Rows with a null ``conv_id``
    are dropped, and duplicate rows count once. Null roles become "unknown", null texts become
    empty, null turn numbers sort last, and ties are broken by role and text. Other columns are
    ignored.
    """
    all_turns = _select_turns(chosen, True).union(_select_turns(rejected, False))
    # Deduplicate turns present on both sides so they are shuffled as one row.
    turns = all_turns.groupBy("conv_id", "turn").agg(
        bool_or("is_chosen").alias("chosen"),
        bool_or(~col("is_chosen")).alias("rejected"),
    )
    pairs = turns.groupBy("conv_id").agg(
        *(_ordered_turns(side).alias(side) for side in _PARTS[1:])
    )
    matches_expr = "array_append(zip_with(chosen, rejected, (ours, theirs) -> ours <=> theirs), false)"
    with_prefix_len = pairs.selectExpr(
        "*", f"int(array_position({matches_expr}, false) - 1) AS shared_turns"
    )

    prefix_len = col("shared_turns")
    parts = {
        "prompt": F.slice("chosen", 1, prefix_len),
        **{side: F.slice(side, prefix_len + 1, size(side)) for side in _PARTS[1:]},
    }
    segmented = with_prefix_len.withColumns(
        {name: template.segments(part) for name, part in parts.items()}
    )
    rendered = segmented.selectExpr(
        "conv_id",
        "shared_turns",
        "array_contains(chosen.trained, true) AND array_contains(rejected.trained, true) AS usable",
        *(f"array_join({name}.text, '') AS {name}" for name in _PARTS),
        *(f"{name} AS {name}_segments" for name in _PARTS),
    )

    def tokenize(*segments: pa.ListArray) -> list[pa.Array]:
        prompts, chosen, rejected = (
            _encode_with_mask(part, tokenizer) for part in segments
        )
        return [prompts[0], *chosen, *rejected]

    input_cols = [f"{name}_segments" for name in _PARTS]
    return with_arrow_columns(
        rendered, tokenize, input_cols, _TOKENS_SCHEMA, drop=input_cols
    )


def _select_turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").alias("number"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    valid_rows = conversations.where("conv_id IS NOT NULL")
    return valid_rows.select(
        "conv_id", turn.alias("turn"), lit(is_chosen).alias("is_chosen")
    )


def _ordered_turns(side: str) -> Column:
    """Collect one side's roles and texts in turn order."""
    turns = sort_array(collect_list(when(col(side), col("turn"))))
    return transform(turns, lambda turn: turn.dropFields("unnumbered", "number"))


def _encode_with_mask(
    segments: pa.ListArray, tokenizer: Tokenizer
) -> list[pa.ListArray]:
    texts, trained = segments.flatten().flatten()
    encoded = tokenizer.encode(texts)
    lengths = encoded.value_lengths().to_numpy()
    counts = np.diff(
        counts_to_offsets(lengths)[
            counts_to_offsets(segments.value_lengths().to_numpy())
        ]
    )
    loss_mask = np.repeat(trained.to_numpy(zero_copy_only=False), lengths)
    return [list_array(encoded.flatten(), counts), list_array(loss_mask, counts)]
