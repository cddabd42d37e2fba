"""Format rows of chat turns as training texts with a loss mask, using only built-in Spark functions.

Consecutive turns with the same role are merged into one message:

    <s>[ROLE]user[/ROLE]first turn[NEXT]second turn</s><s>[ROLE]assistant[/ROLE]answer</s>

A control string inside a role or text is escaped by inserting a backslash after its first character, even if it
already has backslashes there. This prevents text from injecting a turn, leaves all other text unchanged, and lets
`parse_turns` recover every turn exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.llm.columns import let, prefix_sums
from boxledger.operators.ordering import with_ordered_blocks, with_running_totals
from boxledger.workspace import materialize, materialize_with_count

BEGIN = "<s>"
END = "</s>"
ROLE_BEGIN = "[ROLE]"
ROLE_END = "[/ROLE]"
NEXT_TURN = "[NEXT]"
# This template's markers, plus special tokens reserved by common tokenizers and instruction formats.
CONTROL_STRINGS = (
    BEGIN,
    END,
    ROLE_BEGIN,
    ROLE_END,
    NEXT_TURN,
    "[INST]",
    "[/INST]",
    "<unk>",
    "<|endoftext|>",
)

_CONTROL_SUFFIX_PATTERN = "|".join(
    rf"(?<={re.escape(marker[0])})\\*+{re.escape(marker[1:])}"
    for marker in CONTROL_STRINGS
)
# Matches the first character of a control string, regardless of how many backslashes follow it.
_ESCAPE_PATTERN = f"[{re.escape(''.join(sorted({marker[0] for marker in CONTROL_STRINGS})))}](?={_CONTROL_SUFFIX_PATTERN})"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_PAGE_CHARS = 1024


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
    separate_parts: bool = False,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans) training examples.

    `loss_spans` holds the (start, end) of every `loss_role` turn as zero-based code point offsets within the part, end
    exclusive. Conversations with more than `turns_per_part` rows are split into parts, so that millions of turns can be
    distributed across tasks. Concatenating the parts in order gives the same text and mask regardless of part size.
    With `separate_parts`, each part is instead a self-contained training example.

    A null role or text is treated as empty, and long texts are never split. Rows with a null `turn` sort first. Ties in
    `turn` are broken by role, then text, and duplicate rows are preserved. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored, and empty input gives an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive.")
    turn = F.struct(
        "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    parts_df = _collect_parts(
        turns.select("conv_id", turn.alias("turn")), int(turns_per_part)
    )
    if separate_parts:
        parts_df = parts_df.withColumns(_default_boundary_columns())

    messages = _merge_turns(F.col("turns"))
    segments_df = parts_df.select(
        "conv_id", "part", _render_segments(messages, loss_role).alias("pieces")
    )
    end_offsets = prefix_sums(
        F.transform("pieces", lambda segment: F.length(segment["text"]))
    )

    def to_loss_span(segment: Column, end: Column) -> Column:
        return F.when(
            segment["has_loss"],
            F.struct(
                (end - F.length(segment["text"])).alias("start"), end.alias("end")
            ),
        )

    text = F.array_join(F.col("pieces.text"), "")
    loss_spans = F.array_compact(F.zip_with("pieces", end_offsets, to_loss_span))
    return segments_df.select(
        "conv_id", "part", text.alias("text"), loss_spans.alias("loss_spans")
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted text back into its original (role, text) turns, reversing merging and escaping."""

    def parse_message(message: Column) -> Column:
        texts = F.split(F.substring_index(message, ROLE_END, -1), re.escape(NEXT_TURN))

        def attach_role(role: Column) -> Column:
            return F.transform(
                texts,
                lambda turn: F.struct(role.alias("role"), unescape(turn).alias("text")),
            )

        return let(unescape(F.substring_index(message, ROLE_END, 1)), attach_role)

    message_pattern = f"(?s){re.escape(BEGIN + ROLE_BEGIN)}(.*?){re.escape(END)}"
    return F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(message_pattern), 1), parse_message
        )
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def extract_span(pages: Column, span: Column) -> Column:
        page_index = F.floor(span["start"] / _PAGE_CHARS)
        length = span["end"] - span["start"]
        page_text = F.array_join(
            F.slice(pages, page_index + 1, F.floor(length / _PAGE_CHARS) + 2), ""
        )
        return unescape(page_text.substr(span["start"] % _PAGE_CHARS + 1, length))

    # `substr` scans from the start of the string, so extract spans from short pages instead of the full text.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return F.array_join(
        let(
            pages,
            lambda bound: F.transform(
                loss_spans, lambda span: extract_span(bound, span)
            ),
        ),
        "",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from formatted examples, for reconciliation with their source.

    Returns conv_id, n_turns, turns_sha256 (over every turn's role and text, each followed by a line feed),
    loss_chars, loss_sha256 and formatted_chars. SHA-256 digests of parts cannot be combined, so unlike formatting,
    this check requires each conversation to fit in one row.
    """
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss")
    # Only multi-part conversations are shuffled again.
    long_ids = materialize(
        examples.where("part > 0").selectExpr("conv_id AS long_id").distinct()
    )
    short_df, long_df = _split_short_and_long(examples, long_ids)
    parts = F.sort_array(F.collect_list(F.struct("part", "text", loss_text)))
    merged_df = long_df.groupBy("conv_id").agg(
        *(F.array_join(parts[name], "").alias(name) for name in ("text", "loss"))
    )
    turns = parse_turns(F.col("text"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return (
        merged_df.union(short_df.select("conv_id", "text", loss_text))
        .withColumn("lines", lines)
        .select(
            "conv_id",
            F.size("lines").cast("long").alias("n_turns"),
            F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
        )
    )


def escape(text: Column) -> Column:
    """Escape every control string in `text` by inserting a backslash after its first character."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"({_ESCAPE_PATTERN})\\", "$1")


def _split_short_and_long(df: DataFrame, long_ids: DataFrame) -> list[DataFrame]:
    return [
        df.join(long_ids, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    ]


def _default_boundary_columns() -> dict[str, Column]:
    return {"role_before": F.lit(None).cast("string"), "is_last": F.lit(True)}


def _collect_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Group turns into (conv_id, part, turns, role_before, is_last) rows of at most `part_size` sorted turns.

    `role_before` is the last role in the previous part. Only conversations longer than `part_size` need ranking.
    """

    def collect_single_part(short_df: DataFrame) -> DataFrame:
        turns = F.sort_array(F.collect_list("turn")).alias("turns")
        return (
            short_df.groupBy("conv_id")
            .agg(F.expr("0L AS part"), turns)
            .withColumns(_default_boundary_columns())
        )

    turn_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, long_count = materialize_with_count(
        turn_counts.where(F.col("count") > part_size).select("long_id")
    )
    if not long_count:
        return collect_single_part(df)
    short_df, long_df = _split_short_and_long(df, long_ids)
    return collect_single_part(short_df).union(
        _collect_long_conversations(long_df, part_size)
    )


def _collect_long_conversations(df: DataFrame, part_size: int) -> DataFrame:
    """Split conversations every `part_size` turns. Duplicate rows are shuffled as one row with a `copies` count."""
    # Wrap the id in a struct to make joins on it null-safe.
    deduped_df = df.groupBy(F.struct("conv_id").alias("conversation"), "turn").count()
    blocks_df = with_ordered_blocks(deduped_df, ["conversation", "turn"])
    ranked_df = with_running_totals(
        blocks_df, ["conversation"], "turn", {"turns": "count"}
    )

    # A row's duplicates occupy positions [first, end), which may span several parts.
    ranges_df = ranked_df.withColumns(
        {"first": F.expr("running_turns - count"), "end": F.col("running_turns")}
    )
    exploded_df = ranges_df.withColumn(
        "part",
        F.explode(
            F.expr(f"sequence(first div {part_size}, (end - 1) div {part_size})")
        ),
    )
    copies = F.expr(
        f"int(least(end, (part + 1) * {part_size}) - greatest(first, part * {part_size}))"
    ).alias("copies")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", copies)))
    turns = F.flatten(
        F.transform(
            sorted_turns, lambda row: F.array_repeat(row["turn"], row["copies"])
        )
    )
    is_last = F.expr(f"(part + 1) * {part_size} >= max(total_turns)").alias("is_last")
    parts_df = materialize(
        exploded_df.groupBy("conversation", "part").agg(turns.alias("turns"), is_last)
    )
    prev_roles_df = parts_df.selectExpr(
        "conversation", "part + 1 AS part", "element_at(turns, -1).role AS role_before"
    )
    joined_df = parts_df.join(prev_roles_df, ["conversation", "part"], "left")
    return joined_df.select(
        "conversation.conv_id", "part", "turns", "role_before", "is_last"
    )


def _merge_turns(turns: Column) -> Column:
    """Merge turns into messages. Each fold step copies its array, so fold sqrt(n) batches, then fold their results."""

    def build_message(role: Column, texts: Column) -> Column:
        return F.array(F.struct(role, texts)).cast(_MESSAGES_TYPE)

    def concat_messages(left: Column, right: Column) -> Column:
        last = F.try_element_at(left, F.lit(-1))
        first = right[0]
        boundary_message = build_message(
            first["role"], F.concat(last["texts"], first["texts"])
        )
        merged = F.concat(
            F.slice(left, 1, F.size(left) - 1),
            boundary_message,
            F.slice(right, 2, F.size(right)),
        )
        return F.when(last["role"] == first["role"], merged).otherwise(
            F.concat(left, right)
        )

    def fold(message_arrays: Column) -> Column:
        return F.aggregate(
            message_arrays, F.array().cast(_MESSAGES_TYPE), concat_messages
        )

    def fold_batch(start: Column) -> Column:
        return fold(
            F.transform(
                F.slice(turns, start, batch_size),
                lambda turn: build_message(turn["role"], F.array(turn["text"])),
            )
        )

    batch_size = F.sqrt(F.size(turns)).cast("int") + 1
    return fold(
        F.transform(F.sequence(F.lit(1), F.size(turns), batch_size), fold_batch)
    )


def _render_segments(messages: Column, loss_role: str) -> Column:
    """Render messages as an ordered array of (text, has_loss) segments, one per marker or escaped text."""

    def build_segment(text: Column | str, has_loss: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(has_loss).alias("has_loss"))

    def render_message(message: Column, message_index: Column) -> Column:
        """Render a message, deferring its end marker because the message may continue in the next part."""
        header = F.concat(
            F.lit(BEGIN + ROLE_BEGIN), escape(message["role"]), F.lit(ROLE_END)
        )
        prefix = (
            F.when((message_index == 0) & F.isnull("role_before"), header)
            .when(
                (message_index == 0) & (F.col("role_before") == message["role"]),
                NEXT_TURN,
            )
            .otherwise(F.concat(F.lit(END), header))
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            marker = F.when(turn_index == 0, prefix).otherwise(NEXT_TURN)
            return F.array(
                build_segment(marker),
                build_segment(escape(text), message["role"] == loss_role),
            )

        return F.flatten(F.transform(message["texts"], render_turn))

    end_segment = build_segment(F.when(F.col("is_last"), END).otherwise(""))
    return F.concat(
        F.flatten(F.transform(messages, render_message)), F.array(end_segment)
    )
