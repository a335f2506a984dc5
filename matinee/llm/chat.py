"""Expand conversations into one training example per assistant reply, using only built-in Spark functions.

Each example contains a reply and all preceding turns, and the loss mask covers only that reply. Every
reply is therefore trained on exactly once, in its original context.

Output size is quadratic in the number of turns, so long conversations are not collected as a single group.
They are split into chunks, and each chunk builds its own examples, prefixed with the text of earlier chunks.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    first,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from matinee.operators.joins import (
    skew_aware_join,
    get_shuffle_partitions,
    union_by_name,
)
from matinee.sources.scratch import stage

REPLY_ROLE = "assistant"
# Conversations over LONG_TURNS turns are split into chunks of about half that size, capped at MAX_RUNS chunks.
LONG_TURNS, MAX_RUNS = 256, 256
# The last example contains the whole conversation, and a Spark row must be smaller than 2 GiB.
MAX_EXAMPLE_BYTES = 1 << 29


class ChatTemplate(NamedTuple):
    """Template that formats each turn as ``begin``, role, ``separator``, text, ``end``.

    These markers and the ``reserved`` strings are escaped in roles and texts by inserting a backslash after
    their first character, in addition to any already there. This prevents text from injecting a turn, is
    reversible, and leaves all other text unchanged.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def _control_pattern(self, middle: str) -> str:
        control_tokens = (self.begin, self.separator, self.end, *self.reserved)
        leading_chars = {token[0] for token in control_tokens} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or leading_chars & set(token[1:])
            for token in control_tokens
        ):
            raise ValueError(
                "A control string must open with a character that none has inside, and lack backslashes."
            )
        suffix_pattern = "|".join(
            rf"(?<={re.escape(text[0])}{middle})\\*{re.escape(text[1:])}"
            for text in control_tokens
        )
        leading_class = re.escape("".join(sorted(leading_chars - {"\\"})))
        return f"([{leading_class}]){middle}(?={suffix_pattern})"

    def escape(self, text: Column) -> Column:
        """The text with its control strings broken up."""
        return regexp_replace(text, self._control_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, self._control_pattern(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            parts = split(turn, f"{re.escape(self.separator)}|{re.escape(self.end)}")
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.begin)), ""), parse_turn
        )


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per assistant row in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    The output columns are ``conv_id``, ``n_turns`` (turns in the example), ``is_whole`` (whether it covers
    the entire conversation), ``text``, and the loss mask as the code point range ``[loss_start, loss_end)``.
    With ``keep_unanswered``, a conversation that does not end in a reply produces one extra example, with
    all of its turns and an empty mask.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output. Raises a ``ValueError`` identifying the conversation if its last
    example would exceed 512 MiB.
    """
    return union_by_name(expand_replies_by_length(turns_df, template, keep_unanswered))


def expand_replies_by_length(
    turns_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> list[DataFrame]:
    """Return the output of :func:`expand_replies` as separate DataFrames: short conversations, then any long ones.

    The first DataFrame is partitioned by ``conv_id``, so grouping by that key needs no shuffle.
    """
    df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    long_df, chunk_dfs = _find_long_conversations(df, template), []
    if long_df is not None:
        joined_df = skew_aware_join(df, long_df, "conv_id", null_safe=True)
        df, chunk_dfs = joined_df.filter("n_rows IS NULL"), [
            _chunk_conversations(joined_df.filter("n_rows IS NOT NULL"), template)
        ]
    short_df = _collect_turns(df, template, "conv_id")
    short_df = short_df.selectExpr(
        "*", "size(replies) AS n_rows", "0 AS n_before", "'' AS context"
    )
    return [
        _build_examples(part_df, template, keep_unanswered)
        for part_df in (short_df, *chunk_dfs)
    ]


def _find_long_conversations(df: DataFrame, template: ChatTemplate) -> DataFrame | None:
    """Return ``n_rows`` and the ``first`` and ``last`` turn of each long conversation, or ``None`` if none exist."""
    turn_bytes = (
        octet_length("role")
        + octet_length("text")
        + len("".join(template[:3]).encode())
    )
    agg_exprs = map(
        expr,
        (
            "count(*) AS n_rows",
            "double(min(turn)) AS first",
            "double(max(turn)) AS last",
        ),
    )
    stats_df = df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"), *agg_exprs)
    long_df = stage(
        stats_df.filter(
            (col("n_rows") > LONG_TURNS) | (col("size") > MAX_EXAMPLE_BYTES)
        )
    )
    largest = long_df.orderBy(desc("size")).first()
    if largest and largest.size > MAX_EXAMPLE_BYTES:
        raise ValueError(
            f"Conversation {largest.conv_id} takes {largest.size} bytes, and no example can have over "
            f"{MAX_EXAMPLE_BYTES}. Divide it into several."
        )
    return long_df if largest else None


def _collect_turns(df: DataFrame, template: ChatTemplate, *keys: str) -> DataFrame:
    """Group by ``keys`` into ordered arrays of formatted turns (``marked``) and reply flags (``replies``)."""

    def format_turn(turn: Column) -> Column:
        begin, separator, end = map(lit, template[:3])
        return concat(
            begin,
            template.escape(turn.role),
            separator,
            template.escape(turn.text),
            end,
        )

    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", "role", "text"))
    )
    reply_flags = transform("turns", lambda turn: turn.role == REPLY_ROLE)
    grouped_df = df.groupBy(*keys).agg(sorted_turns.alias("turns"))
    return grouped_df.select(
        *keys,
        transform("turns", format_turn).alias("marked"),
        reply_flags.alias("replies"),
    )


def _chunk_conversations(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Split conversations into equal-width turn ranges, each with its ``n_before`` earlier turns as ``context``."""
    n_chunks_sql = f"least(ceil(2 * n_rows / {LONG_TURNS}), {MAX_RUNS})"
    chunk_id = expr(
        f"coalesce(floor((double(turn) - first) / (last - first + 1) * {n_chunks_sql}), {n_chunks_sql})"
    )
    chunks_df = _collect_turns(
        df.withColumn("run", chunk_id), template, "conv_id", "n_rows", "run"
    )
    replicated_df = chunks_df.withColumn(
        "receiver", explode(expr(f"sequence(run, {n_chunks_sql})"))
    )
    partitioned_df = replicated_df.repartition(
        get_shuffle_partitions(df.sparkSession), "conv_id", "receiver"
    )

    is_current = col("run") == col("receiver")
    previous_chunks = collect_list(
        when(~is_current, struct("run", array_join("marked", "").alias("text")))
    )
    return partitioned_df.groupBy("conv_id", "n_rows", "receiver").agg(
        *(
            first(when(is_current, col(name)), ignorenulls=True).alias(name)
            for name in ("marked", "replies")
        ),
        F.sum(when(is_current, 0).otherwise(size("marked")))
        .cast("int")
        .alias("n_before"),
        array_join(sort_array(previous_chunks).text, "").alias("context"),
    )


def _build_examples(
    chunks_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    def build_target(is_reply: Column, index: Column) -> Column:
        is_whole = col("n_before") + index + 1 == col("n_rows")
        return struct(
            (index + 1).alias("n_own"),
            is_reply.alias("is_reply"),
            is_whole.alias("is_whole"),
        )

    def is_example_end(target: Column) -> Column:
        return target.is_reply | (target.is_whole & lit(keep_unanswered))

    targets_df = chunks_df.select(
        "*", inline(F.filter(transform("replies", build_target), is_example_end))
    )
    examples_df = targets_df.withColumn(
        "text", concat("context", array_join(F.slice("marked", 1, col("n_own")), ""))
    )

    template_chars = len(
        template.begin + REPLY_ROLE + template.separator + template.end
    )
    reply_chars = when(
        col("is_reply"), length(element_at("marked", col("n_own"))) - template_chars
    ).otherwise(0)
    loss_end = length("text") - len(template.end)
    mask_cols = [
        (loss_end - reply_chars).alias("loss_start"),
        loss_end.alias("loss_end"),
    ]
    return examples_df.select(
        "conv_id", expr("n_before + n_own AS n_turns"), "is_whole", "text", *mask_cols
    )


def masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask of an :func:`expand_replies` example."""
    return template.unescape(
        expr("substring(text, loss_start + 1, loss_end - loss_start)")
    )
