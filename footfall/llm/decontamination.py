"""Detect benchmark passages in training documents, including passages with substituted words.

A *spaced seed* hashes the tokens at the 1 positions of a fixed mask and ignores those at the 0 positions. Document
seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding tokens. The masks are
validated to be lossless: wherever the substitutions fall in a window, some mask placement avoids them all.

Only built-in functions are used. The corpus is never shuffled: the benchmark is broadcast, in size-bounded blocks if
it is large, and unmatched seeds are discarded within the codegen stage that produced them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import row_key, filter_by_row_key
from footfall.operators.columns import with_pushdown_barrier
from footfall.storage.scratch import materialize, release

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
BLOCK_TOKENS = 1_000_000


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive tokens with at most ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("111111", "11001010011")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per row of ``docs``, flagging whether it shares a passage with ``benchmark``.

    Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace. An item too
    short for a window must match in full. Items shorter than every mask are ignored as too common.

    Returns ``doc_id``, ``contaminated``, the number of distinct item texts matched (``n_items``), their minimum
    ``item_id``, the ``spans`` they cover (0-based token positions, end exclusive) and ``n_overlap_tokens``.
    Null and empty texts never match. Each row is evaluated on its own text regardless of its id, and other columns
    are ignored.
    """
    overlaps = _find_overlaps(docs, benchmark, config, block_tokens)
    spans = F.coalesce("spans", F.array().cast(overlaps.schema["spans"].dataType))
    n_covered = F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return (
        docs.select(row_key())
        .join(overlaps, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            n_covered.alias("n_overlap_tokens"),
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_contaminated` does not flag, keeping all columns."""
    return filter_by_row_key(
        docs,
        _find_overlaps(docs, benchmark, config, block_tokens).select("row_key"),
        "anti",
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, block_tokens: int
) -> DataFrame:
    items = materialize(
        benchmark.groupBy(_hash_tokens("text").alias("item_tokens"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    doc_seeds = _with_seeds(
        docs.select(row_key(), _hash_tokens("text").alias("tokens")),
        "tokens",
        "position",
        config,
    )
    hits = reduce(
        DataFrame.union,
        (
            _find_seed_hits(doc_seeds, block, config)
            for block in _split_into_blocks(items, block_tokens)
        ),
    )
    overlaps = materialize(
        _verify_hits(hits, config)
        .groupBy("row_key")
        .agg(
            F.count_distinct("item").alias("n_items"),
            F.min("item_id").alias("item_id"),
            _merge_spans(F.sort_array(F.collect_set("span"))).alias("spans"),
        )
    )
    release(items)
    return overlaps


def _hash_tokens(text_col: str) -> Column:
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _split_into_blocks(items: DataFrame, block_tokens: int) -> list[DataFrame]:
    """Hash-partition the items, doubling the block count until each has at most ``block_tokens`` tokens or one item."""
    n_blocks = 1
    while True:
        block_expr = F.pmod(F.xxhash64("item"), F.lit(n_blocks))
        sizes = (
            items.groupBy(block_expr)
            .agg(F.count("*"), F.sum(F.size("item_tokens") + 1))
            .collect()
        )
        if all(
            n_items == 1 or n_tokens <= block_tokens for _, n_items, n_tokens in sizes
        ):
            return [items.where(block_expr == block_id) for block_id, *_ in sizes] or [
                items
            ]
        n_blocks *= 2


def _with_seeds(
    df: DataFrame, tokens_col: str, position_col: str, config: OverlapConfig
) -> DataFrame:
    """Explode to one row per position and mask. ``seed`` is null where the mask extends past the last token."""
    pos = F.col(position_col)
    size = F.size(tokens_col)
    seeds = [
        F.when(
            pos + len(mask) <= size,
            F.xxhash64(
                F.lit(mask_id),
                *(F.get(tokens_col, pos + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(config.masks)
    ]
    positions = F.sequence(F.lit(0), F.greatest(size - config.shortest_mask, F.lit(0)))
    return df.withColumn(position_col, F.explode(positions)).withColumn(
        "seed", F.explode(F.array(*seeds))
    )


def _find_seed_hits(
    doc_seeds: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Join on seed and slice the document and item tokens around each hit. ``origin`` is the document slice's start."""
    item_seeds = _with_seeds(items, "item_tokens", "item_position", config).select(
        "seed", "item", "item_position"
    )
    lookback = F.least(
        "position", "item_position", F.lit(config.window - config.shortest_mask)
    )
    return (
        doc_seeds.join(F.broadcast(item_seeds), "seed")
        .join(F.broadcast(items), "item")
        .select(
            "row_key",
            "item",
            "item_id",
            "position",
            (F.col("position") - lookback).alias("origin"),
            F.slice(
                "tokens", F.col("position") - lookback + 1, lookback + config.window
            ).alias("ours"),
            F.slice(
                "item_tokens",
                F.col("item_position") - lookback + 1,
                lookback + config.window,
            ).alias("theirs"),
            F.least(
                F.size("item_tokens"), F.lit(config.window - config.substitutions)
            ).alias("needed"),
        )
    )


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep hits that fall in a window with enough matching tokens, each with the ``span`` of all such windows."""
    origin = F.col("origin")
    matches = F.transform(
        "ours",
        lambda token, offset: F.when(token == F.get("theirs", offset), origin + offset),
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.col("position") - origin + 1),
        lambda start: F.array_compact(F.slice("equal", start, config.window)),
    )
    verified_matches = F.flatten(
        F.filter(windows, lambda window: F.size(window) >= F.col("needed"))
    )
    compared = with_pushdown_barrier(
        with_pushdown_barrier(hits, "equal", matches), "agreed", verified_matches
    )
    span = F.struct(
        F.array_min("agreed").alias("start"), (F.array_max("agreed") + 1).alias("end")
    )
    return compared.where(F.size("agreed") > 0).select(
        "row_key", "item", "item_id", span.alias("span")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.element_at(acc, -1)
        merged = last.withField("end", F.greatest(last.end, span.end))
        return F.when(span.start > last.end, F.array_append(acc, span)).otherwise(
            F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        )

    return F.aggregate(spans, F.slice(spans, 1, 1), merge_span)
