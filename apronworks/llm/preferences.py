"""Format chosen/rejected conversation pairs for preference training using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from apronworks.llm.work import with_join_hint, stored
from apronworks.operators.reshape import union_all

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    The loss mask covers the text and ``closing`` of every ``trained_role`` turn. Defaults to ChatML.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.separator))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        return concat_ws(
            "",
            transform(turns, lambda turn: concat(self.header(turn), self.body(turn))),
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as (``start``, ``stop``) code point spans in the output of :meth:`render`.

        Spans are computed from lengths only, so template markers inside a message cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.position + length(self.header(turn))
            stop = start + length(self.body(turn))
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), stop.alias("stop"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct(stop.alias("position"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, stop: int>>")
        return aggregate(
            turns,
            struct(lit(0).alias("position"), empty_spans.alias("spans")),
            accumulate_spans,
        )["spans"]


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format pairs from turn rows: ``conv_id``, ``side`` ('chosen' or 'rejected'), ``turn``, ``role``, ``text``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``, with
    its length in ``n_prompt_turns``. The remaining turns become ``chosen`` and ``rejected``, with loss
    masks in ``chosen_mask`` and ``rejected_mask``. ``usable`` is true if both have a turn to train on.

    Each output row holds one ``part`` of ``turns_per_part`` turn numbers, so a conversation need not fit
    in a single task. A typical pair has only part 0 and is shuffled once. For longer pairs, concatenating
    the parts in order gives the three full texts; both sides must use the same numbers for their shared
    turns. ``usable`` is computed over the whole pair and is the same in every part.

    Turns are sorted by number (nulls first), role and text, and exact duplicates are dropped. A null
    role becomes 'unknown', null text becomes empty, and null is a valid ``conv_id``. Turns with any other
    ``side`` are ignored, a missing side is an empty conversation, and identical sides yield only a prompt.
    """
    message = struct(
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    # Structs compare null fields as equal, so wrapping the id makes the join key null-safe.
    keyed_turns = turns.filter(col("side").isin(*_SIDES)).select(
        struct("conv_id").alias("pair"),
        greatest(expr(f"turn DIV {turns_per_part}"), lit(0)).alias("part"),
        *(
            when(col("side") == side, struct("turn", message.alias("said"))).alias(side)
            for side in _SIDES
        ),
    )

    # Only multi-part pairs need cross-part state: the divergence point and the usable flag.
    later_turns = keyed_turns.filter("part > 0")
    multipart_turns = keyed_turns.join(
        stored(later_turns.select("pair").distinct()), "pair", "left_semi"
    )
    divergences = with_join_hint(
        stored(
            _find_divergence(
                _parts(multipart_turns, "pair", "part"), template.trained_role
            )
        )
    )
    # Group first parts by pair only, so the join with the divergences needs no second shuffle.
    first_parts = _parts(keyed_turns.filter("part = 0"), "pair").withColumn(
        "part", lit(0).cast("long")
    )
    parts = union_all(
        [
            df.join(divergences, "pair", "left")
            for df in (first_parts, stored(_parts(later_turns, "pair", "part")))
        ]
    )
    n_prompt_turns = (
        when(col("part") > col("fork"), 0)
        .when(col("difference") > 0, col("difference") - 1)
        .otherwise(size("chosen"))
    )
    with_prompt_length = parts.withColumn("n_prompt_turns", n_prompt_turns)

    completions = {
        side: F.slice(side, col("n_prompt_turns") + 1, size(side)) for side in _SIDES
    }
    formatted = with_prompt_length.select(
        "pair.conv_id",
        "part",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, col("n_prompt_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in _SIDES),
        "usable",
    )
    is_part_usable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return formatted.withColumn("usable", coalesce("usable", is_part_usable))


def _find_divergence(parts: DataFrame, trained_role: str) -> DataFrame:
    """Find the part where each pair first diverges (``fork``) and whether both sides are ``usable`` from there."""

    def global_position(local_position: Column) -> Column:
        return when(local_position > 0, struct("part", local_position.alias("place")))

    def last_trained_position(side: str) -> Column:
        positions = transform(
            side, lambda turn, index: when(turn["role"] == trained_role, index + 1)
        )
        return F.max(global_position(array_max(positions)))

    divergence = F.min(global_position(col("difference")))
    is_usable = coalesce(
        (last_trained_position("chosen") >= divergence)
        & (last_trained_position("rejected") >= divergence),
        lit(False),
    )
    return parts.groupBy("pair").agg(
        divergence["part"].alias("fork"), is_usable.alias("usable")
    )


def _parts(keyed_turns: DataFrame, *group_keys: str) -> DataFrame:
    """Collect each part's turns per side, with the 1-based position of their first ``difference`` (0 if none)."""
    sorted_turns = [
        sort_array(collect_set(side))["said"].alias(side) for side in _SIDES
    ]
    grouped = keyed_turns.groupBy(*group_keys).agg(*sorted_turns)
    matches = zip_with(*_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    return grouped.withColumn("difference", array_position(matches, False).cast("int"))
