"""Byte-pair encoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, which forces a token boundary between
them. The fragments between these boundaries are independent, so all fragments in a batch are merged at once with
vectorized operations and then concatenated. Each distinct word in a batch is encoded once. No shuffle is needed.
"""

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    as_lists,
    as_structs,
    get_byte_buffers,
    run_start_mask,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.words import TokenizedTexts, iter_text_chunks

CHUNK_BYTES = 6 << 20
NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from 256 upward.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Characters below this code point never compose, and all Unicode versions agree on their classes and case.
FIRST_COMBINING = "\u0300"
# The normalizers that a supported tokenizer applies before splitting: NFC, whitespace collapsing and lowercasing.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _byte_characters() -> list[str]:
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if byte in VISIBLE_BYTES else next(substitutes) for byte in range(256)
    ]


class MergeTable:
    """The merge table of a vocabulary. A base *symbol* (or letter) is a byte, plus 256 if it ends its piece of text."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        characters = _byte_characters()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.letter_ids = np.array(
            [vocab[character + end] for end in ("", suffix) for character in characters]
        )
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype=np.int64
        )
        self.results = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(pairs)}
        if any(
            merge_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(pairs)
            for part in pair
        ):
            raise ValueError("a merge must come after the merges that make its parts")

        char_to_byte = {character: byte for byte, character in enumerate(characters)}
        self.side_by_side = np.zeros((512, 512), bool)
        for token in merge_ranks:
            symbols = [
                char_to_byte[character] for character in token.removesuffix(suffix)
            ]
            symbols[-1] += 256 * token.endswith(suffix)
            for pair in pairwise(symbols):
                self.side_by_side[pair] = True

    def fragments(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the base symbols of the pieces and a mask of the symbols followed by a forced boundary."""
        data, offsets = get_byte_buffers(pieces)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += 256
        return symbols, ~self.side_by_side[symbols, np.roll(symbols, -1)]

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Each pass applies the lowest-rank merge in every unfinished fragment."""
        symbols, is_boundary = self.fragments(pieces)
        ids = self.letter_ids[symbols]
        indices = np.arange(len(symbols))
        keep_mask = np.ones(len(ids), bool)
        ranks = self._ranks(ids, np.roll(ids, -1), is_boundary)
        while len(indices):
            lengths = np.diff(np.flatnonzero(is_boundary), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            is_active = min_ranks < NO_MERGE
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )

            ids[indices[left]] = self.results[ranks[left]]
            keep_mask[indices[left + 1]] = is_active[left + 1] = False
            is_boundary[left] = is_boundary[left + 1]
            ranks[left] = ranks[left - 1] = -1
            indices = indices[is_active]
            is_boundary = is_boundary[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(
                ids[indices[stale]],
                ids[indices.take(stale + 1, mode="wrap")],
                is_boundary[stale],
            )
        piece_offsets = np.append(0, np.flatnonzero(symbols > 255) + 1)
        return as_lists(
            lengths_to_offsets(keep_mask)[piece_offsets],
            ids[keep_mask].astype(np.int32),
        )

    def _ranks(
        self, left_ids: np.ndarray, right_ids: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        ranks = self.pairs.get_indexer(left_ids << 32 | right_ids).astype(np.int32)
        ranks[is_boundary | (ranks < 0)] = NO_MERGE
        return ranks


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, since overlapping pairs (as in ``aaaa``) cannot all merge."""
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(positions - np.arange(len(positions)))),
        append=len(positions),
    )
    return positions[concat_ranges(0, run_lengths) % 2 == 0]


class PreTokenizer:
    """Handles special tokens, normalizes words and splits them into pieces before merges are applied."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.piece = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.needs_care = re.compile(
            f"[{FIRST_COMBINING}-\U0010ffff]|{self.special.pattern}"
        ).search

    def pieces(self, word: str) -> list[str]:
        """Split a word into pieces. Special tokens are marked with a leading space, which no other piece can have."""
        if not self.needs_care(word):
            return self.piece.findall(word.lower())
        pieces = []
        for i, part in enumerate(self.special.split(word)):
            if i % 2:
                pieces.append(f" {part}")
            else:
                part = self.normalizer.normalize_str(part)
                pieces += [
                    part[start:end]
                    for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(part)
                ]
        return pieces


class WordBpe:
    """A byte-level BPE tokenizer that marks word ends and drops whitespace, loaded from a ``tokenizers`` JSON file.

    Token ids and decoded text match that library's output, without added special tokens, truncation or padding.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        self.splitter = PreTokenizer(config, Tokenizer.from_str(tokenizer_json))
        self.merges = MergeTable(config["model"])
        self.suffix = config["model"]["end_of_word_suffix"]

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_pieces = pa.array(
            [f" {content}" for content in special_tokens], pa.string()
        )
        self.special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | special_tokens).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = TokenizedTexts(texts)
        encoded = words.flat.dictionary_encode()
        word_pieces = pa.array(
            map(self.splitter.pieces, encoded.dictionary.to_numpy(False)),
            pa.list_(pa.string()),
        )
        pieces = pa.concat_arrays(
            [self.special_pieces, word_pieces.values]
        ).dictionary_encode()

        n_special = len(self.special_pieces)
        piece_ids = pa.concat_arrays(
            [self.special_ids, self.merges.encode(pieces.dictionary[n_special:])]
        )
        word_ids = _concat_lists(
            piece_ids.take(pieces.indices[n_special:]), word_pieces.offsets.to_numpy()
        )
        return _concat_lists(word_ids.take(encoded.indices), words.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, as ``tokenizers`` does when no decoder is configured.

        Unknown ids are skipped, and a null list is treated as empty.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(list_lengths(ids))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        return pc.binary_join(as_lists(offsets, tokens), " ")

    def readable(self, decoded: pa.Array) -> pa.Array:
        """Convert the output of :meth:`decode` to plain text: the normalized pieces, separated by single spaces."""
        to_bytes = {
            ord(character): byte for byte, character in enumerate(_byte_characters())
        }
        for special in self.special_pieces.to_pylist():
            decoded = pc.replace_substring(
                decoded, special[1:], special[1:] + self.suffix
            )
        texts = (
            " ".join(piece.replace(" ", "") for piece in text.split(self.suffix))
            for text in decoded.to_pylist()
        )
        plain = (
            text.rstrip(" ")
            .translate(to_bytes)
            .encode("latin-1")
            .decode(errors="replace")
            for text in texts
        )
        return pa.array(plain, pa.string())


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    token_options = ("single_word", "normalized")
    if not (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "expected a lower-casing, byte-level BPE tokenizer that marks word ends"
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return as_lists(lists.offsets.to_numpy()[offsets], lists.values)


def load_tokenizer(spark: SparkSession, path: str) -> WordBpe:
    """Load a tokenizer file. A path without a URI scheme is read from the driver's local filesystem."""
    if "://" in path:
        return WordBpe(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode_text(text: Column | str, tokenizer: WordBpe) -> Column:
    """Encode text as token ids; empty for null text. A special token in the text is encoded as that token's id."""

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.encode, iter_text_chunks(batches, CHUNK_BYTES))

    return encode_udf(text)


def decode_ids(ids: Column | str, tokenizer: WordBpe, readable: bool = False) -> Column:
    """Decode token ids with :meth:`WordBpe.decode`, converting the result to plain text if ``readable`` is set."""

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        texts = tokenizer.decode(id_lists)
        return tokenizer.readable(texts) if readable else texts

    return decode_udf(ids)


def encode_documents(docs_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``n_tokens``, the token ``ids`` and their ``decoded`` text.

    Null text is treated as empty. Rows are encoded independently, regardless of id, and other columns are ignored.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(tokenizer.encode, iter_text_chunks(batches, CHUNK_BYTES)):
            yield as_structs(ids=ids, decoded=tokenizer.decode(ids))

    tokens_df = docs_df.select("doc_id", round_trip_udf("text").alias("tokens"))
    return tokens_df.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.*"
    )
