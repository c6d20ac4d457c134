"""Format conversations for training by running a chat template's state machine over their turns.

Each conversation is split into *parts* with a bounded number of turns, so it never has to be collected in full. Each
part is summarized as a small transition table from entry state to exit state. Composing those tables gives the entry
state of every part, and all parts are then validated and formatted independently.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.chat_template import (
    ESCAPE,
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    extract_loss_text,
)
from footfall.llm.words import iter_chunk_slices
from footfall.operators.ranking import rank_within_groups
from footfall.storage.scratch import materialize, release

TURNS_PER_PART = 256
BROKEN = "broken"
DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("in_order", pa.bool_()),
        ("complete", pa.bool_()),
    ]
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per ``part`` of ``n_parts``.

    ``segments`` holds the spans of ``text``, each with its ``loss`` flag. ``state`` is the state machine's state after
    the part, ``in_order`` means the role sequence is valid so far, and ``complete`` means the conversation could end
    here. Conversations with an invalid role order are still formatted; the caller decides how to handle them.

    Turns are sorted by number (nulls last), then by role and text. A null text or role is treated as empty, duplicate
    rows count as separate turns, and rows with a null id form one conversation. Other columns are ignored. Parts are
    numbered from 0 and have at most ``turns_per_part`` turns, even when many turns share a number.
    """
    machine = _StateMachine(template)
    keyed_df = _with_part_keys(turns_df, turns_per_part)

    def group_by_part(*fields: str) -> DataFrame:
        return keyed_df.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("turn", *fields))).alias("turns")
        )

    transitions_df = group_by_part("role").select(
        "key", machine.effect_of(F.col("turns.role")).alias("effect")
    )
    parts_df = group_by_part("role", "text").join(_chain_parts(transitions_df), "key")
    formatted_df = parts_df.select(
        "key.conv_id",
        "part",
        "n_parts",
        F.flatten(
            F.transform("turns", lambda turn: _build_segments(turn, template))
        ).alias("segments"),
        machine.name_of(machine.after_roles(F.col("entry"), F.col("turns.role"))).alias(
            "state"
        ),
    )
    status_flags = {
        "in_order": F.col("state") != BROKEN,
        "complete": F.col("state").isin(*template.final_states),
    }
    return formatted_df.withColumns(
        {"text": F.concat_ws("", "segments.text"), **status_flags}
    )


def _with_part_keys(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a part key by bucketing turn numbers (``stretch``). Buckets oversized by ties are range-sorted and split."""

    def to_bucket(index: Column) -> Column:
        return F.call_function("div", index, F.lit(turns_per_part))

    turn = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1))
    keyed_df = turns_df.select(
        F.struct(
            "conv_id",
            to_bucket(turn).alias("stretch"),
            F.lit(0).cast("long").alias("piece"),
        ).alias("key"),
        turn.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    skewed_keys_df = materialize(
        keyed_df.groupBy("key")
        .count()
        .where(F.col("count") > turns_per_part)
        .select("key")
    )
    if skewed_keys_df.isEmpty():
        release(skewed_keys_df)
        return keyed_df
    # Salt with the input partition id so that even exact duplicates spread across range partitions.
    skewed_df = keyed_df.withColumn("split", F.spark_partition_id()).join(
        skewed_keys_df, "key", "semi"
    )
    ranked_df = rank_within_groups(
        skewed_df, ["key"], ["turn", "role", "text", "split"]
    )
    rekeyed_df = ranked_df.withColumn(
        "key", F.col("key").withField("piece", to_bucket(F.col("rank") - 1))
    )
    return keyed_df.join(skewed_keys_df, "key", "anti").union(
        rekeyed_df.select(*keyed_df.columns)
    )


def _chain_parts(transitions_df: DataFrame) -> DataFrame:
    """Number each conversation's parts and compute their ``entry`` states in one pass over the transition tables."""
    conv_window = Window.partitionBy("key.conv_id").orderBy("key")
    unbounded_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = transitions_df.withColumns(
        {
            "part": F.row_number().over(conv_window).cast("long") - 1,
            "n_parts": F.count("*").over(unbounded_window),
        }
    )
    # The join key must keep its exact type: a cast in the downstream join would shuffle the text again.
    schema = numbered_df.drop("effect").withColumn("entry", F.lit(0)).schema
    return numbered_df.sortWithinPartitions("key").mapInArrow(
        _with_entry_states, schema
    )


def _with_entry_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = 0
    for batch in batches:
        entry_states = []
        for part, transitions in zip(
            batch["part"].to_pylist(), batch["effect"].to_pylist()
        ):
            entry_states.append(state if part else 0)
            state = transitions[entry_states[-1]]
        yield batch.drop_columns(["effect"]).append_column(
            "entry", pa.array(entry_states, pa.int32())
        )


class _StateMachine:
    """A template's transitions as column expressions. State 0 is the start; the last is an absorbing error state."""

    def __init__(self, template: ChatTemplate):
        self.states = [*template.transitions, BROKEN]
        self.roles = sorted(
            {
                role
                for transitions in template.transitions.values()
                for role in transitions
            }
        )
        self.table = [
            self.states.index(template.transitions.get(state, {}).get(role, BROKEN))
            for state in self.states
            for role in (None, *self.roles)
        ]

    def after_roles(self, state: Column, roles: Column) -> Column:
        def step(state: Column, role: Column) -> Column:
            role_index = F.array_position(F.lit(self.roles), role).cast("int")
            return F.get(F.lit(self.table), state * (len(self.roles) + 1) + role_index)

        return F.aggregate(roles, state, step)

    def effect_of(self, roles: Column) -> Column:
        """Return the transition table of a role sequence: the exit state for each entry state."""
        return F.transform(
            F.lit(list(range(len(self.states)))),
            lambda state: self.after_roles(state, roles),
        )

    def name_of(self, state: Column) -> Column:
        return F.get(F.lit(self.states), state)


def _escape(text: Column, template: ChatTemplate) -> Column:
    first_char_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in template.controls
    )
    return F.regexp_replace(
        F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE)),
        first_char_pattern,
        f"$0{2 * ESCAPE}",
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    def to_segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    text = _escape(turn["text"], template)
    opening, separator, closing = template.named_role
    segments = F.array(
        *map(
            to_segment,
            (opening, _escape(turn["role"], template), separator, text, closing),
        )
    )
    for role, fmt in template.formats.items():
        role_segments = F.array(
            to_segment(fmt.opening),
            to_segment(text, fmt.loss),
            to_segment(fmt.closing, fmt.closing_loss),
        )
        segments = F.when(turn["role"] == role, role_segments).otherwise(segments)
    return segments


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Audit the output of :func:`format_conversations` by re-parsing it into one row of digests per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed, and ``loss_sha256`` covers
    the unescaped text included in the loss. Hashing is order-dependent, so a single task streams each conversation,
    one part at a time. Only multi-part conversations need a shuffle.
    """
    single_part_df = formatted_df.where(F.col("n_parts") == 1)
    multi_part_df = (
        formatted_df.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(multi_part_df).mapInArrow(
        partial(_digest_batches, template=template), from_arrow_schema(DIGEST_SCHEMA)
    )


def _digest_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    )
    digests = (
        _digest_conversation(conv_parts, template)
        for _, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)
        for rows in batched(digests, 10_000)
    )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_text = extract_loss_text(part["segments"])
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
    return (
        part
        | totals
        | {"turns_sha256": turns_hash.hexdigest(), "loss_sha256": loss_hash.hexdigest()}
    )
