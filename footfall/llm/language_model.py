"""Score documents with a distributed n-gram language model trained on the corpus itself.

Documents are packed into *blocks* of a few megabytes. For each order, from highest to lowest, every block sends its
distinct n-grams and their counts to hash-partitioned shards and receives the corpus-wide totals. Each word is shuffled
once per block, regardless of its frequency. One of the blocks containing an n-gram is chosen as its *reporter*, and
counts it in the next pass as a follower of its history. Each block then builds only the part of the backoff automaton
needed to score its own texts, so no machine holds the full model. N-grams are identified by 64-bit hashes and are
never pruned.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    as_binaries,
    as_lists,
    get_byte_buffers,
    run_start_mask,
    lengths_to_offsets,
    encode_varints,
    extract_positions,
    segment_sums,
    decode_varints,
    embed_positions,
)
from footfall.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGrams,
    NGramCounts,
    extract_ngrams,
    unigram_probabilities,
)
from footfall.llm.words import TokenizedTexts, iter_chunk_slices, hash_words
from footfall.session import temporary_settings
from footfall.storage.scratch import materialize, release

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1_500_000
# Block and reply rows are several megabytes each, so keep batches small. Packed integers have few repeated sequences
# and only compress under a codec with entropy coding.
PACKED_ROW_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
BLOCK_SCHEMA = "trains array<boolean>, word_keys binary, tokens binary, n_tokens bigint, n_training bigint"
COUNT_FIELDS = "counts binary, followers binary"
REQUEST_SCHEMA = f"shard bigint, block bigint, n_grams bigint, key_gaps binary, key_ends binary, {COUNT_FIELDS}"
REPLY_SCHEMA = f"shard bigint, block bigint, n_reported bigint, {COUNT_FIELDS}"
SCORE_SCHEMA = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row. Other rows are marked ``held_out``.

    Tokens are the ASCII-lowercased words plus one end token. ``n_known`` counts the tokens seen in training, and
    ``train_tokens`` is the total number of training tokens. ``score`` is the log10 probability of the whole text, and
    ``base_score`` is the same under the unigram model alone.

    Null text is treated as empty, so only its end token is scored. Duplicate rows are counted each time, ids are passed
    through, and other columns are ignored. With no training rows, every token is unknown and all scores are 0.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 1, and the discount between 0 and 1"
        )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(
        "doc_id", F.coalesce(is_training, F.lit(False)).alias("trains"), "text"
    )
    packed = rows.mapInArrow(
        partial(_pack_blocks, limit=block_bytes),
        f"doc_ids array<{id_type}>, {BLOCK_SCHEMA}",
    )

    with temporary_settings(docs.sparkSession, PACKED_ROW_CONF):
        blocks = materialize(
            packed.withColumn("block", F.monotonically_increasing_id())
        )
        n_tokens, n_training = (
            total or 0
            for total in blocks.agg(F.sum("n_tokens"), F.sum("n_training")).first()
        )
        n_shards = max(
            n_tokens // SHARD_TOKENS + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        replies = []
        for length in range(order, 0, -1):
            input_blocks = _with_replies(blocks, replies[-1:])
            requests = input_blocks.mapInArrow(
                partial(_build_requests, length=length, n_shards=n_shards),
                REQUEST_SCHEMA,
            )
            aggregated = requests.groupBy("shard").applyInArrow(
                _aggregate_shard, REPLY_SCHEMA
            )
            replies.append(materialize(aggregated.withColumn("length", F.lit(length))))
        n_words = replies[-1].agg(F.sum("n_reported")).first()[0] or 0
        score_fn = partial(
            _score_blocks,
            order=order,
            discount=discount,
            n_training=n_training,
            n_words=n_words,
        )
        scores = materialize(
            _with_replies(blocks, replies).mapInArrow(
                score_fn, f"doc_id {id_type}, {SCORE_SCHEMA}"
            )
        )
    release(blocks, *replies)
    return scores


def _with_replies(blocks: DataFrame, replies: list[DataFrame]) -> DataFrame:
    if not replies:
        return blocks
    sorted_replies = F.sort_array(
        F.collect_list(F.struct("length", "shard", "counts", "followers"))
    )
    replies_by_block = (
        reduce(DataFrame.union, replies)
        .groupBy("block")
        .agg(sorted_replies.alias("replies"))
    )
    return blocks.join(replies_by_block.hint("merge"), "block")


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks. Frequent words get the lowest ids in a block, so most tokens take 1-2 bytes."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], limit):
            docs = batch[chunk_slice]
            words = TokenizedTexts(docs["text"], fold_case=True)
            encoded = words.flat.dictionary_encode()
            by_frequency = np.argsort(
                -np.bincount(encoded.indices.to_numpy()), kind="stable"
            )
            word_ids = np.argsort(by_frequency)[encoded.indices.to_numpy()] + 1
            tokens = np.insert(word_ids, words.offsets, END_TOKEN)
            word_keys = np.append(
                np.uint64(1), hash_words(encoded.dictionary)[by_frequency]
            )
            yield pa.record_batch(
                {
                    "doc_ids": as_lists([0, len(docs)], docs["doc_id"]),
                    "trains": as_lists([0, len(docs)], docs["trains"]),
                    "word_keys": [word_keys.tobytes()],
                    "tokens": encode_varints(np.array([0, len(tokens)]), tokens),
                    "n_tokens": [len(tokens) - 1],
                    "n_training": [
                        (words.counts + 1)[docs["trains"].to_numpy(False)].sum()
                    ],
                }
            )


class _Block:
    """A decoded row of the blocks table, with its n-grams up to the given order."""

    def __init__(self, row: pa.RecordBatch, order: int):
        self.row = row
        self.tokens = decode_varints(row["tokens"]).astype(np.int32)
        self.trains = row["trains"].flatten().to_numpy(False)
        # The leading end token only provides context. With it removed, these offsets delimit the texts.
        self.offsets = np.flatnonzero(self.tokens == END_TOKEN)
        self.levels = extract_ngrams(
            self.tokens, np.frombuffer(row["word_keys"][0].as_py(), np.uint64), order
        )

    def reply(self, length: int) -> tuple[NGramCounts, np.ndarray]:
        """Return the corpus-wide counts for n-grams of one order, and a mask of those this block reports."""
        replies = self.row["replies"].flatten()
        replies = replies.filter(replies.field("length").to_numpy() == length)
        request_order = _request_order(self.levels[length - 1])
        flagged_counts, followers = np.zeros((2, len(request_order)), np.int64)
        flagged_counts[request_order] = decode_varints(replies.field("counts"))
        counts = flagged_counts >> 1
        followers[request_order[counts[request_order] > 1]] = decode_varints(
            replies.field("followers")
        )
        return (
            NGramCounts(counts, np.where(counts > 1, followers, counts)),
            flagged_counts & 1 == 1,
        )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _request_order(ngrams: NGrams) -> np.ndarray:
    """Return indices that sort n-grams by the upper half of their keys. Replies keep this order and omit the keys."""
    return extract_positions(np.sort(embed_positions(ngrams.keys)))


def _build_requests(
    batches: Iterable[pa.RecordBatch], length: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Build one request row per block and shard. The upper half of each key is delta-encoded."""
    for row in _iter_blocks(batches):
        has_higher_order = "replies" in row.schema.names
        block = _Block(row, length + has_higher_order)
        ngrams = block.levels[length - 1]
        training_ids = ngrams.at[1:][np.repeat(block.trains, np.diff(block.offsets))]
        counts = np.bincount(
            training_ids[training_ids >= 0], minlength=len(ngrams.keys)
        )
        reported_histories = (
            block.levels[length].history[block.reply(length + 1)[1]]
            if has_higher_order
            else np.zeros(0, int)
        )
        followers = np.bincount(reported_histories, minlength=len(ngrams.keys))

        request_order = _request_order(ngrams)
        keys = ngrams.keys[request_order]
        high_bits = (keys >> 32).view(np.int64)
        shards = high_bits * n_shards >> 32
        is_shard_start = run_start_mask(shards)
        offsets = np.append(np.flatnonzero(is_shard_start), len(keys))
        has_followers = followers[request_order] > 0
        yield pa.record_batch(
            {
                "shard": shards[is_shard_start],
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "n_grams": np.diff(offsets),
                "key_gaps": encode_varints(
                    offsets,
                    np.where(is_shard_start, high_bits, np.diff(high_bits, prepend=0)),
                ),
                "key_ends": as_binaries(offsets, keys.astype(np.uint32)),
                "counts": encode_varints(
                    offsets, counts[request_order] << 1 | has_followers
                ),
                "followers": encode_varints(
                    lengths_to_offsets(has_followers)[offsets],
                    followers[request_order[has_followers]],
                ),
            }
        )


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's counts. An n-gram's reporter is its lowest block id, so retries are deterministic.

    An n-gram seen once has exactly one follower, so follower counts are returned only for those seen more often.
    """
    requests = requests.sort_by("block").combine_chunks().to_batches()[0]
    n_grams = requests["n_grams"].to_numpy()
    offsets = lengths_to_offsets(n_grams)
    cumulative_gaps = lengths_to_offsets(decode_varints(requests["key_gaps"]))
    high_bits = cumulative_gaps[1:] - np.repeat(cumulative_gaps[offsets[:-1]], n_grams)
    keys = high_bits.view(np.uint64) << 32 | get_byte_buffers(requests["key_ends"])[
        0
    ].view(np.uint32)
    _, first_indices, ngram_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )

    flagged_counts = decode_varints(requests["counts"])
    counts, followers = np.zeros((2, len(first_indices)), np.int64)
    np.add.at(counts, ngram_ids, flagged_counts >> 1)
    np.add.at(
        followers,
        ngram_ids[flagged_counts & 1 == 1],
        decode_varints(requests["followers"]),
    )
    is_reporter = np.zeros(len(keys), bool)
    is_reporter[first_indices[counts > 0]] = True
    counts = counts[ngram_ids]
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "n_reported": segment_sums(is_reporter, offsets),
            "counts": encode_varints(offsets, counts << 1 | is_reporter),
            "followers": encode_varints(
                lengths_to_offsets(counts > 1)[offsets],
                followers[ngram_ids[counts > 1]],
            ),
        }
    )


def _score_blocks(
    batches: Iterable[pa.RecordBatch],
    order: int,
    discount: float,
    n_training: int,
    n_words: int,
) -> Iterator[pa.RecordBatch]:
    def score_block(block: _Block) -> pa.RecordBatch:
        totals = [block.reply(length + 1)[0] for length in range(order)]
        unigram_probs = unigram_probabilities(totals[0].counts, n_training, n_words)
        scores = BackoffAutomaton(
            block.levels, totals, unigram_probs, discount
        ).traverse(block.tokens)
        return pa.record_batch(
            {
                "doc_id": block.row["doc_ids"].flatten(),
                "held_out": ~block.trains,
                "n_tokens": np.diff(block.offsets),
                "n_known": segment_sums(
                    totals[0].counts[block.tokens[1:]] > 0, block.offsets
                ),
                "train_tokens": np.full(len(block.trains), n_training),
                "base_score": segment_sums(
                    np.log10(unigram_probs)[block.tokens[1:]], block.offsets
                ),
                "score": segment_sums(scores[1:], block.offsets),
            }
        )

    return (score_block(_Block(row, order)) for row in _iter_blocks(batches))
