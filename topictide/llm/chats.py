"""Convert a chat log into training texts using only Spark SQL functions.

A service that logs the full history with every request stores many snapshots of one conversation,
each a prefix of the next. Every turn gets a rolling hash of the conversation up to that turn. A
conversation whose final hash appears partway through another is removed with an anti-join.

Conversations are processed in parts of consecutive turn numbers, so no task has to hold an entire
conversation. Snapshots are detected from digests, and the text is shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from topictide.llm.columns import text_digest, text_or_empty
from topictide.session import stage

_PART_KEYS = ["conv_id", "part"]
# The two 64-bit halves of a rolling hash.
_HASH_COLUMNS = ["high", "low"]
_PREFIX_KEYS = ["length", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed around the role and text of each turn."""

    before_role: str
    after_role: str
    after_text: str

    def render(self, turn: Column) -> Column:
        """Render a turn from a struct with `role` and `text` fields."""
        header = concat(lit(self.before_role), turn["role"], lit(self.after_role))
        return concat(header, turn["text"], lit(self.after_text))


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    chat_log: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Deduplicate and render the conversations in `chat_log` (conv_id, turn, role, text).

    Conversations that are a prefix of a longer one are dropped. Among identical conversations, the
    smallest `conv_id` is kept and `n_copies` holds their count. The output schema is
    (conv_id, part, n_turns, n_copies, text), where `n_turns` covers the entire conversation and
    `part` is the turn number divided by `turns_per_part`. Most conversations fit in one row; for
    longer ones, concatenating the parts in order gives the full text. Other columns are ignored.

    Comparison depends only on the order of turn numbers. Duplicate rows count once. Ties are broken
    by role and text digest, and turns with a null number sort first in part 0. A null role becomes
    `unknown` and a null text becomes empty. Rows with a null `conv_id` are dropped.
    """
    turns = chat_log.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        zeroifnull(call_function("div", col("turn"), lit(turns_per_part))).alias(
            "part"
        ),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_digest(text_or_empty("text")).alias("digest"),
        text_or_empty("text").alias("text"),
    )
    prefixes = stage(_hash_prefixes(turns.drop("text").distinct()))
    deduped_parts = (
        prefixes.select(*_PART_KEYS)
        .distinct()
        .join(_select_maximal_conversations(prefixes), "conv_id")
    )
    sorted_turns = sort_array(
        collect_set(struct("turn", "role", F.hex("digest"), "text"))
    )
    return (
        turns.join(deduped_parts, _PART_KEYS)
        .groupBy(*_PART_KEYS, col("length").alias("n_turns"), "n_copies")
        .agg(array_join(transform(sorted_turns, template.render), "").alias("text"))
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Compute the length and hash of the prefix ending at each turn; `whole` flags the last turn.

    The hash is a cumulative XOR of (position, role, text) hashes, so it is computed within each
    part and then combined with the XOR of all preceding parts.
    """
    conv_window = Window.partitionBy("conv_id")
    prior_parts = conv_window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "digest")
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    part_sizes = turns.groupBy(*_PART_KEYS).count()
    offsets = part_sizes.select(
        *_PART_KEYS,
        zeroifnull(F.sum("count").over(prior_parts)).alias("offset"),
        F.sum("count").over(conv_window).alias("total"),
    )
    hashed_turns = (
        turns.join(offsets, _PART_KEYS)
        .withColumn("length", col("offset") + row_number().over(part_window))
        .withColumns(
            {h: xxhash64(lit(h), "length", "role", "digest") for h in _HASH_COLUMNS}
        )
    )
    part_hashes = hashed_turns.groupBy(*_PART_KEYS).agg(
        *(bit_xor(h).alias(h) for h in _HASH_COLUMNS)
    )
    prior_hashes = part_hashes.select(
        *_PART_KEYS,
        *(
            zeroifnull(bit_xor(h).over(prior_parts)).alias(f"carried_{h}")
            for h in _HASH_COLUMNS
        ),
    )
    return hashed_turns.join(prior_hashes, _PART_KEYS).select(
        *_PART_KEYS,
        "length",
        *(
            bit_xor(h).over(running_window).bitwiseXOR(col(f"carried_{h}")).alias(h)
            for h in _HASH_COLUMNS
        ),
        (col("length") == col("total")).alias("whole"),
    )


def _select_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Select one conversation per distinct history that is not a prefix of a longer one."""
    histories = (
        prefixes.filter("whole")
        .groupBy(*_PREFIX_KEYS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter(~col("whole")).select(*_PREFIX_KEYS).distinct()
    return histories.join(proper_prefixes, _PREFIX_KEYS, "left_anti").select(
        "conv_id", "length", "n_copies"
    )
