"""Exact substring deduplication across a corpus, using one FM-index per shard.

Searching every shard for every document would cost O(documents * shards), so the data is sharded by content. The
*anchor* of a word window is its minimizer: the minimum hash of the short n-grams inside it. Identical windows have the
same anchor, and adjacent windows usually do too. A run of windows with the same anchor forms a *passage*. Passages are
partitioned by anchor, which co-locates all windows that could be identical.

1. Count the anchors. A passage whose anchor occurs only once in the corpus cannot be a duplicate and is not shuffled.
2. Extract the remaining passages and combine identical ones before the shuffle. To avoid skew, passages with a
   frequent anchor are split into single windows, each partitioned by its own hash.
3. Index each shard and stream its passages through the index. Matching statistics at or above the threshold give
   the duplicate intervals, which are joined back to the documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    as_lists,
    as_structs,
    run_start_mask,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    extract_positions,
    concat_ranges,
    embed_positions,
)
from footfall.llm.fm_index import FmIndex
from footfall.llm.tables import row_key
from footfall.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    iter_text_chunks,
    hash_ngrams,
    hash_words,
    split_words,
)
from footfall.storage.scratch import materialize, release

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs_df: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 100_000,
    frequent_anchor: int = 5_000,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and words are compared exactly. Returns one row
    per row of ``docs_df``: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word positions,
    end exclusive) and ``text``, the remaining words joined by single spaces.

    A null text has no words. Duplicate rows count as duplicate text, and ids may be null or non-unique. Other columns
    are ignored. ``shard_words`` (the target shard size) and ``frequent_anchor`` (the count at which an anchor is
    treated as skewed and split) affect only the execution plan, not the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs_df = docs_df.select(row_key(), "text")
    passages_df = _find_candidate_passages(docs_df, min_words, frequent_anchor)
    intervals_df = materialize(
        _find_duplicate_intervals(passages_df, min_words, shard_words)
    )
    doc_span = F.struct(
        *((F.col("first") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    spans_df = materialize(
        passages_df.join(intervals_df, ["route", "digest"])
        .groupBy("row_key")
        .agg(F.collect_set(doc_span).alias("spans"))
    )
    release(passages_df, intervals_df)
    deduped_df = docs_df.join(spans_df, "row_key", "left").select(
        "row_key.doc_id", _remove_spans("text", "spans").alias("cut")
    )
    return deduped_df.select("doc_id", "cut.*")


def _find_candidate_passages(
    docs_df: DataFrame, min_words: int, frequent_anchor: int
) -> DataFrame:
    """Return each candidate passage occurrence with its row key, ``first`` word position, ``route`` key and text."""
    runs_df = materialize(
        docs_df.select("row_key", F.inline(_anchor_runs("text", min_words)))
    )
    repeated_anchors_df = materialize(
        runs_df.groupBy("anchor")
        .agg(F.sum("n_places").alias("n_places"))
        .where(F.col("n_places") > 1)
        .select("anchor", (F.col("n_places") >= frequent_anchor).alias("frequent"))
    )
    run = F.struct("anchor", "frequent", "first", "n_windows")
    # Duplicate rows share a row key, so collect_set deduplicates their runs down to those of a single row.
    candidate_runs_df = materialize(
        runs_df.join(repeated_anchors_df, "anchor")
        .groupBy("row_key")
        .agg(F.collect_set(run).alias("runs"))
    )
    release(runs_df, repeated_anchors_df)

    n_splits = F.when(F.col("frequent"), F.col("n_windows")).otherwise(1)
    passages_df = materialize(
        docs_df.join(candidate_runs_df, "row_key")
        .select("row_key", "runs", split_words("text").alias("words"))
        .select("row_key", "words", F.inline("runs"))
        .withColumn("n_words", F.col("n_windows") - n_splits + min_words)
        .withColumn(
            "first", F.explode(F.sequence("first", F.col("first") + n_splits - 1))
        )
        .withColumn(
            "passage",
            F.concat_ws(" ", F.slice("words", F.col("first") + 1, F.col("n_words"))),
        )
        .select(
            "row_key",
            "first",
            "n_words",
            "passage",
            F.xxhash64("passage").alias("digest"),
            F.when(F.col("frequent"), F.xxhash64("anchor", "passage"))
            .otherwise(F.col("anchor"))
            .alias("route"),
        )
    )
    release(candidate_runs_df)
    return passages_df


def _anchor_runs(text_col: str, min_words: int) -> Column:
    """Group consecutive windows by anchor. ``n_places`` is 2 if the anchor has several positions in the run, else 1."""
    anchor_words = min_words // 3 + 1
    ngrams_per_window = min_words - anchor_words + 1

    @F.arrow_udf(
        "array<struct<anchor: bigint, first: bigint, n_windows: bigint, n_places: bigint>>"
    )
    def find_anchor_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(TokenizedTexts, iter_text_chunks(batches)):
            ngram_hashes = hash_ngrams(hash_words(words.flat), anchor_words)
            n_windows = np.maximum(words.counts - min_words + 1, 0)
            window_starts = concat_ranges(words.offsets[:-1], n_windows)
            doc_indices = parent_indices(n_windows)
            anchor_positions = extract_positions(
                _sliding_minimum(embed_positions(ngram_hashes), ngrams_per_window)[
                    window_starts
                ]
            )
            anchors = ngram_hashes[anchor_positions].view(np.int64)

            # Only periodic text has runs longer than ngrams_per_window. Split those runs at that length.
            full_run_lengths = np.diff(
                np.flatnonzero(run_start_mask(anchors) | run_start_mask(doc_indices)),
                append=len(window_starts),
            )
            starts = np.flatnonzero(
                concat_ranges(0, full_run_lengths) % ngrams_per_window == 0
            )
            lengths = np.diff(starts, append=len(window_starts))
            runs = as_structs(
                anchor=anchors[starts],
                first=window_starts[starts] - words.offsets[doc_indices[starts]],
                n_windows=lengths,
                n_places=1
                + (anchor_positions[starts] != anchor_positions[starts + lengths - 1]),
            )
            yield as_lists(np.searchsorted(starts, lengths_to_offsets(n_windows)), runs)

    return find_anchor_runs(text_col)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _find_duplicate_intervals(
    passages_df: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return the duplicate ``[start, end)`` intervals of each distinct passage, keyed by ``route`` and ``digest``."""
    estimated_words = (
        passages_df.agg(F.approx_count_distinct("digest") * F.avg("n_words")).first()[0]
        or 0
    )
    n_shards = int(estimated_words // shard_words) + 1

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, min_words)

    return (
        passages_df.groupBy("route", "digest", "passage")
        .agg(F.count("*").alias("copies"))
        .withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(search, "route bigint, digest bigint, start bigint, end bigint")
    )


def _search_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Find the duplicate intervals in one shard using an FM-index.

    Every passage matches itself, so a duplicate needs two occurrences. Indexing at most two copies is enough.
    """
    words = TokenizedTexts(shard["passage"].combine_chunks())
    symbols = words.flat.dictionary_encode().indices.to_numpy() + 1
    indexed_rows = parent_indices(np.minimum(shard["copies"].to_numpy(), 2))
    index = FmIndex(
        symbols[concat_ranges(words.offsets[indexed_rows], words.counts[indexed_rows])],
        lengths_to_offsets(words.counts[indexed_rows]),
    )

    match_lengths = index.matching_statistics(symbols, words.offsets, occurrences=2)
    match_starts = np.flatnonzero(match_lengths >= min_words)
    passage_indices, starts, ends = _merge_intervals(
        match_starts, match_starts + match_lengths[match_starts], words.offsets
    )
    return (
        shard.select(["route", "digest"])
        .take(passage_indices)
        .append_column("start", [starts])
        .append_column("end", [ends])
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each text. The intervals must be sorted by start.

    Returns each merged interval's text index, and its start and end relative to that text.
    """
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_start = run_start_mask(text_indices)
    is_start[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    text_indices = text_indices[is_start]
    starts = starts[is_start]
    ends = np.maximum.reduceat(ends, np.flatnonzero(is_start))
    return text_indices, starts - offsets[text_indices], ends - offsets[text_indices]


def _remove_spans(text_col: str, spans_col: str) -> Column:
    @F.arrow_udf(
        f"struct<n_words: bigint, n_removed: bigint, removed: {SPANS_TYPE}, text: string>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield _remove_spans_batch(
                    TokenizedTexts(texts[chunk_slice]), spans[chunk_slice]
                )

    return remove_spans_udf(text_col, spans_col)


def _remove_spans_batch(words: TokenizedTexts, spans: pa.ListArray) -> pa.StructArray:
    doc_offsets = np.repeat(words.offsets[:-1], list_lengths(spans))
    starts, ends = (
        bound.to_numpy() + doc_offsets for bound in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    doc_indices, starts, ends = _merge_intervals(
        starts[order], ends[order], words.offsets
    )

    keep_mask = np.ones(len(words.flat), bool)
    keep_mask[concat_ranges(starts + words.offsets[doc_indices], ends - starts)] = False
    output_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    return as_structs(
        n_words=words.counts,
        n_removed=words.counts - np.diff(output_offsets),
        removed=as_lists(
            np.searchsorted(doc_indices, np.arange(len(words.offsets))),
            as_structs(start=starts, end=ends),
        ),
        text=pc.binary_join(
            as_lists(output_offsets, words.flat.filter(keep_mask)),
            pa.scalar(" ", words.flat.type),
        ),
    )
