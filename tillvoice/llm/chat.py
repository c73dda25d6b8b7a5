"""Format conversations as training text with a loss mask, using only Spark expressions.

The chat template renders consecutive turns from the same role as one message::

    <|start|>user<|text|>first turn<|more|>second turn by the same role<|end|>

Control strings inside a role or text are escaped, so the turns can always be parsed back losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.corpus import broadcast_if_small, text_or_empty
from tillvoice.operators.skew import lookup_join, running_total
from tillvoice.sources.scratch import materialize

START = "<|start|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>\n"
# Matches what follows the opening bracket in this template's markers, and in <s>, </s>, [INST], [/INST] and <<SYS>>.
CONTROL_SUFFIX_PATTERN = r"(?=\\*+(?:\||/?s>|/?INST\]|/?SYS>>))"
SEGMENT_KEYS = ["conv_id", "segment"]
ROW_KEYS = [*SEGMENT_KEYS, "part"]


def escape(text: Column) -> Column:
    """Escape control strings with a backslash after the opening bracket. Already escaped ones get another backslash."""
    return F.regexp_replace(text, r"([<\[])" + CONTROL_SUFFIX_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\" + CONTROL_SUFFIX_PATTERN, "$1")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", segment_turns: int = 256
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, segment, part, n_rows, formatted, loss_spans`` rows.

    Each output row holds at most ``segment_turns`` turns. A segment covers that many turn numbers, and has parts
    beyond 0 only if duplicate or null turn numbers push it over the limit. A typical conversation is one row, while a
    very long one is distributed across tasks; concatenating its ``n_rows`` rows in order gives the full text.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` text.
    If a message continues in the next row, its end marker is deferred and that row starts with ``MORE``.

    A null text or role is treated as empty. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    segment = F.floor(F.col("turn") / segment_turns).alias("segment")
    segmented = turns.select("conv_id", segment, turn.alias("turn"))
    part_counts = materialize(
        segmented.groupBy(*SEGMENT_KEYS).agg(
            F.ceil(F.count("*") / segment_turns).alias("parts")
        )
    )
    multi_row_convs = materialize(
        part_counts.groupBy("conv_id")
        .agg(F.sum("parts").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )

    turns_with_parts = _with_parts(segmented, part_counts, segment_turns)
    grouped = turns_with_parts.groupBy(*ROW_KEYS).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    with_context = _with_adjacent_roles(
        lookup_join(grouped, broadcast_if_small(multi_row_convs), ["conv_id"]),
        turns_with_parts,
        multi_row_convs,
    )

    def render_message(message: Column, index: Column) -> Column:
        is_continuation = (index == 0) & message.role.eqNullSafe(F.col("role_before"))
        has_continuation = (index == F.size("messages") - 1) & message.role.eqNullSafe(
            F.col("role_after")
        )
        return _pieces(message, trained_role, is_continuation, has_continuation)

    merged = with_context.withColumn("messages", _merge_adjacent_turns(F.col("turns")))
    return merged.withColumn(
        "pieces", F.flatten(F.transform("messages", render_message))
    ).select(
        *SEGMENT_KEYS,
        "part",
        F.coalesce("n_rows", F.lit(1)).alias("n_rows"),
        F.array_join("pieces.text", "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``. The role is null if its header is in an earlier row."""

    def parse_message(message: Column) -> Column:
        is_continuation = message.startswith(MORE)
        role = F.when(
            ~is_continuation,
            unescape(
                F.substr(F.substring_index(message, TEXT, 1), F.lit(len(START) + 1))
            ),
        )
        body = F.when(
            is_continuation, F.substr(message, F.lit(len(MORE) + 1))
        ).otherwise(F.substring_index(message, TEXT, -1))
        texts = F.split(body, re.escape(MORE))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(END)), ""), parse_message
        )
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and return each conversation's counts and the digests of its turns and masked text.

    SHA-256 cannot be combined from partial digests, so unlike formatting, this audit collects a whole conversation
    into one row. Single-row conversations are hashed before the shuffle, so only multi-row ones shuffle their text.
    """
    loss_text = masked_text(F.col("formatted"), F.col("loss_spans"))
    payload = F.struct("segment", "part", "formatted", loss_text.alias("loss"))
    is_single_row = F.col("n_rows") == 1
    rows = segments.withColumn("read", payload).select(
        "conv_id",
        F.when(is_single_row, _digest(F.array("read"))).alias("digest"),
        F.when(~is_single_row, F.col("read")).alias("read"),
        F.length("formatted").alias("chars"),
    )
    digest = F.coalesce(
        F.first("digest"), _digest(F.sort_array(F.collect_list("read")))
    )
    conversations = rows.groupBy("conv_id").agg(
        digest.alias("digest"), F.sum("chars").alias("formatted_chars")
    )
    return conversations.select("conv_id", "digest.*", "formatted_chars")


def _digest(payloads: Column) -> Column:
    """Compute a conversation's counts and digests from the ``formatted`` and ``loss`` text of its ordered rows."""
    parsed = parse_turns(F.array_join(payloads["formatted"], ""))
    turns = F.transform(
        parsed, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(payloads["loss"], "")
    return F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )


def _with_parts(
    segmented: DataFrame, part_counts: DataFrame, part_size: int
) -> DataFrame:
    """Add ``part``: each turn's rank in its segment divided by ``part_size``. Only oversized segments are ranked."""
    oversized = materialize(part_counts.filter(F.col("parts") > 1).drop("parts"))
    unsplit = segmented.withColumn("part", F.lit(0).cast("long"))
    if oversized.isEmpty():
        return unsplit

    # Collapse duplicate turns into one row for ranking, then expand them again after repartitioning by part.
    turn_counts = (
        lookup_join(segmented, oversized, SEGMENT_KEYS, "semi")
        .groupBy(*SEGMENT_KEYS, "turn")
        .count()
    )
    start = F.col("running_total") - F.col("count")
    end = F.col("running_total")
    parts = F.explode(
        F.sequence(F.floor(start / part_size), F.floor((end - 1) / part_size))
    )
    repartitioned = (
        running_total(turn_counts, SEGMENT_KEYS, "turn", "count")
        .withColumn("part", parts)
        .repartition(*SEGMENT_KEYS, "part")
    )
    num_copies = F.least(end, (F.col("part") + 1) * part_size) - F.greatest(
        start, F.col("part") * part_size
    )
    split = repartitioned.select(
        *SEGMENT_KEYS,
        "part",
        F.explode(F.array_repeat("turn", num_copies.cast("int"))).alias("turn"),
    )
    return lookup_join(unsplit, oversized, SEGMENT_KEYS, "anti").unionByName(split)


def _with_adjacent_roles(
    df: DataFrame, turns_with_parts: DataFrame, multi_row_convs: DataFrame
) -> DataFrame:
    """Add the previous row's last role (``role_before``) and the next row's first (``role_after``), or null if none."""
    if multi_row_convs.isEmpty():
        return df.withColumns(
            dict.fromkeys(["role_before", "role_after"], F.lit(None).cast("string"))
        )

    speakers = turns_with_parts.select(
        *ROW_KEYS, F.struct("turn.turn", "turn.role").alias("speaker")
    )
    grouped = lookup_join(
        speakers, broadcast_if_small(multi_row_convs), ["conv_id"], "semi"
    ).groupBy(*ROW_KEYS)
    boundary_roles = grouped.agg(
        F.min("speaker").role.alias("opening"), F.max("speaker").role.alias("closing")
    )
    with_sort_key = boundary_roles.withColumns(
        {"place": F.struct("segment", "part"), "one": F.lit(1)}
    )
    numbered = materialize(running_total(with_sort_key, ["conv_id"], "place", "one"))

    join_keys = ["conv_id", "running_total"]
    row_number = F.col("running_total")
    previous_roles = numbered.select("conv_id", row_number + 1, "closing").toDF(
        *join_keys, "role_before"
    )
    next_roles = numbered.select("conv_id", row_number - 1, "opening").toDF(
        *join_keys, "role_after"
    )
    adjacent_roles = lookup_join(
        lookup_join(numbered, previous_roles, join_keys), next_roles, join_keys
    ).select(*ROW_KEYS, "role_before", "role_after")
    return lookup_join(df, materialize(adjacent_roles), ROW_KEYS)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns from the same role into one message struct of ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        extended_message = last_message.withField(
            "texts", F.array_append(last_message.texts, turn.text)
        )
        new_message = F.struct(
            turn.role.alias("role"), F.array(turn.text).alias("texts")
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended_message
        )
        return F.when(last_message.role == turn.role, merged).otherwise(
            F.concat(messages, F.array(new_message))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _pieces(
    message: Column,
    trained_role: str,
    is_continuation: Column,
    has_continuation: Column,
) -> Column:
    """Return a message's markers and texts in order, each with a ``trained`` flag for the loss mask."""

    def make_piece(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = F.concat(F.lit(START), escape(message.role), F.lit(TEXT))
        marker = F.when((index == 0) & ~is_continuation, header).otherwise(MORE)
        return F.array(
            make_piece(marker, F.lit(False)),
            make_piece(escape(text), message.role == trained_role),
        )

    end_marker = make_piece(F.when(has_continuation, "").otherwise(END), F.lit(False))
    return F.concat(
        F.flatten(F.transform(message.texts, render_turn)), F.array(end_marker)
    )


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        span = F.struct(
            acc.written.alias("start"), F.length(piece.text).alias("length")
        )
        spans = F.when(piece.trained, F.concat(acc.spans, F.array(span))).otherwise(
            acc.spans
        )
        return F.struct(
            (acc.written + F.length(piece.text)).alias("written"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("written"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
