"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source is a stream of its documents in seeded order, repeated for additional epochs and split into
blocks. The mix's blocks (the apportionment's seats) are allocated one at a time to the source with the
highest quotient ``target / (2 * allocated blocks + 1)``. A shard is a contiguous range of allocations,
so it matches the mix's proportions to within about one block per source. Each shard fills its quota
from each source's next blocks.

The implementation uses only DataFrame functions and never expands the mix to one row per block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from apronworks.llm.work import (
    WORD_PATTERN,
    compute_bucket_totals,
    stored,
    row_struct,
    with_prefix_sum,
)
from apronworks.operators.segments import with_running_totals, with_row_numbers


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, using each source at most ``max_epochs`` times."""

    scale: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 64
    shards: int = 16
    seed: int = 0


def assign_cyclic_weights(
    documents_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources_df = documents_df.select(
        "source", col("source").isNull().alias("unnamed")
    ).distinct()
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    weight = get(lit([float(value) for value in weight_cycle]), weight_index)
    return with_row_numbers(sources_df, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``target`` word count to rows of ``source`` and ``source_size``.

    Targets are proportional to weight and capped at ``max_epochs`` times the source size, with the excess
    redistributed by weight. Sources without a positive weight get 0. Multiple weights per source are summed.
    """
    sources_df = (
        sizes_df.unionByName(
            weights_df.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("source_size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("most", config.max_epochs * col("source_size").cast("double"))
    )
    sources_df = stored(sources_df)
    word_budget = config.scale * (sources_df.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: for each source, compute words per unit of weight assuming all sources that
    # reach their cap earlier are capped. The maximum of these candidates is the true level.
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "full_at", col("most") / col("weight")
    )
    cumulative_df = with_running_totals(
        weighted_df,
        [],
        ["full_at", "source"],
        {"words": col("most"), "weights": col("weight")},
    )
    uncapped_weight = col("weights_total") - col("weights") + col("weight")
    words_per_weight = (
        cumulative_df.agg(
            F.max((word_budget - col("words") + col("most")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources_df.select(
        "source",
        "source_size",
        least("most", words_per_weight * col("weight")).alias("target"),
    )


def allocate_shard_quotas(targets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the block ``quota`` and starting ``first_block`` for each ``source`` and ``shard``.

    Tied quotients are broken by source order. Sources without a positive target are omitted.
    """
    active_sources_df = targets_df.filter("target > 0")
    total_words, source_count = active_sources_df.agg(
        F.sum(col("target").cast("decimal(38,6)")), F.count("*")
    ).first()
    total_words = float(total_words or 1)
    total_blocks = round(total_words / config.block_words)

    # Rounded shares miss the cumulative block count ("house") by at most half a block per source.
    # Blocks allocated at that count minus the margin are therefore guaranteed, and only candidates
    # up to the count plus the margin need to be ranked.
    def compute_rounded_share(margin: float) -> Column:
        return floor(
            greatest(col("house") + margin, lit(0)) * col("target") / total_words + 0.5
        )

    candidates_df = (
        active_sources_df.withColumn(
            "shard", explode(sequence(lit(0), lit(config.shards - 1)))
        )
        .withColumn("house", expr(f"(shard + 1) * {total_blocks}L DIV {config.shards}"))
        .withColumn("sure", compute_rounded_share(-source_count / 2 - 1))
        .withColumn(
            "seat",
            explode(
                sequence(
                    col("sure") + 1, compute_rounded_share(source_count / 2 + 1) + 1
                )
            ),
        )
        .withColumn("inverse_quotient", (2 * col("seat") - 1) / col("target"))
    )
    sum_exprs = {
        "rank": lit(1),
        "given": when(col("seat") == col("sure") + 1, col("sure")).otherwise(0),
    }
    ranked_df = with_running_totals(
        candidates_df, ["shard"], ["inverse_quotient", "source"], sum_exprs
    )
    cumulative_blocks = F.min("sure") + count_if(
        col("rank") <= col("house") - col("given_total")
    )
    previous_blocks = lag("won", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        ranked_df.groupBy("source", "shard")
        .agg(cumulative_blocks.alias("won"))
        .select(
            "source",
            "shard",
            previous_blocks.alias("first_block"),
            (col("won") - previous_blocks).alias("quota"),
        )
    )


def plan_mix(
    documents_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Plan which slices of each document to include, given ``weights_df`` with ``source`` and ``weight`` columns.

    Returns the full input ``row``, its ``size`` in words, its source's ``source_size`` and ``target``,
    the number of words ``taken`` across all epochs, and the corresponding ``slices``: (``shard``,
    ``epoch``, ``start``, ``stop``), with word offsets relative to the document.

    A null source is treated as its own source. Texts that are null or have no words get size 0 and are
    never selected. Duplicate rows count separately, and empty input returns no rows. The result depends
    on the seed but not on the partitioning.
    """
    # Null struct fields compare as equal, so wrapping the source makes the join key null-safe.
    source_key = struct("source").alias("origin")
    sized_df = documents_df.select(
        source_key,
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
        row_struct(documents_df),
    )
    totals_df = compute_bucket_totals(sized_df, "origin", col("size"))
    targets_df = compute_source_targets(
        totals_df.select("origin.source", col("total").alias("source_size")),
        weights_df,
        config,
    )

    start_block = col("first_block")
    stop_block = col("first_block") + col("quota")
    shard_span = struct(
        "shard",
        (start_block * config.block_words).alias("start"),
        (stop_block * config.block_words).alias("stop"),
    )
    quotas_by_source = (
        allocate_shard_quotas(targets_df, config)
        .filter("quota > 0")
        .groupBy(source_key)
    )
    sources_df = targets_df.select(source_key, "source_size", "target").join(
        quotas_by_source.agg(sort_array(collect_list(shard_span)).alias("runs")),
        "origin",
        "left",
    )
    offsets_df = with_prefix_sum(sized_df, totals_df, "origin", col("size")).join(
        stored(sources_df), "origin"
    )

    def build_epoch_slices(epoch: int) -> Column:
        offset = epoch * col("source_size") + col("preceding")
        usable_words = least(
            "size", floor(config.max_epochs * col("source_size")) - offset
        )
        overlapping_spans = F.filter(
            "runs",
            lambda span: greatest(span.start, offset)
            < least(span.stop, offset + usable_words),
        )
        return transform(
            overlapping_spans,
            lambda span: struct(
                span.shard.alias("shard"),
                lit(epoch).alias("epoch"),
                greatest(span.start - offset, lit(0)).alias("start"),
                least(span.stop - offset, usable_words).alias("stop"),
            ),
        )

    slices = coalesce(
        concat(*map(build_epoch_slices, range(math.ceil(config.max_epochs)))), array()
    )
    selected_words = aggregate(
        "slices", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return offsets_df.withColumn("slices", slices).select(
        "row", "size", "source_size", "target", selected_words.alias("taken"), "slices"
    )


def mix_documents(
    documents_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the documents selected by :func:`plan_mix`, with one row per epoch in which each is used.

    The document containing the end of a source's last block is truncated there. All others are complete.
    """
    plan_df = plan_mix(documents_df, weights_df, config)
    epochs = range(math.ceil(config.max_epochs))
    words_per_epoch = array(
        *(least("size", col("taken") - epoch * col("size")) for epoch in epochs)
    )
    selected_df = plan_df.select(
        "row",
        "size",
        explode(F.filter(words_per_epoch, lambda count: count > 0)).alias("words"),
    )
    words_with_whitespace = regexp_extract_all(
        "row.text", lit(rf"\G\s*{WORD_PATTERN}"), 0
    )
    truncated_text = concat_ws(
        "", F.slice(words_with_whitespace, 1, col("words").cast("int"))
    )
    text = when(col("words") < col("size"), truncated_text).otherwise(col("row.text"))
    return selected_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
