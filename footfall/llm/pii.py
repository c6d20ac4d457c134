"""Detect and mask personally identifiable information (PII) by expanding anchors into spans.

One Aho-Corasick automaton finds the anchors for all PII kinds in a single pass over the text: at-signs, digits, the
``://`` of a URL scheme, and cues such as ``IBAN`` or ``password``. The parsers in ``pii_parsers`` run only at those
positions. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.pii_parsers import BASE_KINDS, CUED_KINDS, PiiKind
from footfall.llm.words import iter_text_chunks

ALL_KINDS = (*BASE_KINDS, *CUED_KINDS)
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


class PiiScanner:
    """Scans text for the given PII kinds using an Aho-Corasick automaton over their anchors."""

    def __init__(self, kinds: Sequence[PiiKind]):
        self.kinds = kinds
        kind_ids_by_anchor = defaultdict(list)
        for kind_id, kind in enumerate(kinds):
            for anchor in kind.anchors:
                kind_ids_by_anchor[anchor].append(kind_id)
        self.automaton = ahocorasick.Automaton()
        for anchor, kind_ids in kind_ids_by_anchor.items():
            self.automaton.add_word(anchor, (len(anchor), kind_ids))
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with its PII spans, ordered by kind and then by start offset."""
        for text, lowercased in zip(
            texts.to_pylist(), pc.ascii_lower(texts).to_pylist()
        ):
            min_starts, matches = [0] * len(self.kinds), []
            for last_index, (length, kind_ids) in self.automaton.iter(lowercased):
                start = last_index + 1 - length
                for kind_id in kind_ids:
                    kind = self.kinds[kind_id]
                    min_start = min_starts[kind_id]
                    if start >= min_start and (
                        bounds := kind.expand(text, start, last_index + 1, min_start)
                    ):
                        min_starts[kind_id] = bounds[1]
                        if kind.is_valid(text[slice(*bounds)]):
                            matches.append((kind_id, *bounds))
            yield text, [
                (self.kinds[kind_id].name, start, end)
                for kind_id, start, end in sorted(matches)
            ]


def pii_spans(text: Column | str, kinds: Sequence[PiiKind] = ALL_KINDS) -> Column:
    """Return an array of PII spans (``kind``, ``start``, ``end``), or an empty array for null text.

    Offsets are zero-based code points and ``end`` is exclusive. Spans of the same kind are the leftmost
    non-overlapping matches. Spans of different kinds may overlap.
    """

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(kinds)
        for texts in iter_text_chunks(batches):
            yield pa.array([spans for _, spans in scanner.scan(texts)], SPANS_TYPE)

    return find_spans(text)


def find_pii(docs: DataFrame, kinds: Sequence[PiiKind] = ALL_KINDS) -> DataFrame:
    """Return ``doc_id`` and :func:`pii_spans` as ``spans`` for each row independently. Other columns are ignored."""
    return docs.select("doc_id", pii_spans("text", kinds).alias("spans"))


def mask_pii(docs: DataFrame, kinds: Sequence[PiiKind] = ALL_KINDS) -> DataFrame:
    """Return all rows of ``docs`` with each PII span in ``text`` replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans share the placeholder of the earliest span, or the longest if several start at the same offset.
    Null text stays null, and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(kinds)
        for texts in iter_text_chunks(batches):
            masked = [
                _mask_spans(text, spans) if spans else None
                for text, spans in scanner.scan(texts)
            ]
            yield pa.array(masked, pa.string())

    # The UDF returns null for unchanged texts, so only the few masked ones are serialized back from Python.
    return docs.withColumn("text", F.coalesce(mask_texts("text"), "text"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
