"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, and a linear scan finds the token span with the maximum sum. A
word's score is the probability that a word of its class is content. A tag's penalty is proportional to the probability
that a tag of its class is not. Probabilities are estimated from labelled pages. Only the token counts are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.sampling import in_sample
from footfall.llm.html_tokens import (
    ARTICLE,
    INLINE,
    KINDS,
    LINK_WORD,
    PARAGRAPH,
    UNMARKED,
    ZONES,
    Page,
    parse_page,
)
from footfall.llm.words import iter_chunk_slices, iter_text_chunks

# Penalty, in words, for a tag that never appears inside content.
TAG_COST = 12
# Prior content probability of each kind on pages without landmarks, and the prior's pseudocount in tokens.
PRIOR_PROBABILITIES = dict(
    zip(KINDS, (0.9, 0.1, 0.995, 0.995, 0.98, 0.7, 0.15, 0.85, 0.3))
)
PRIOR_TOKENS = 50


@dataclass(frozen=True)
class Weights:
    """Per-token scores, indexed by zone and kind."""

    scores: Sequence[Sequence[float]]

    @classmethod
    def from_counts(
        cls, counts: Mapping[tuple[int, int], tuple[int, int]]
    ) -> "Weights":
        """Build weights from ``counts``, which maps (zone, kind) to (content tokens, total labelled tokens)."""
        scores = [[] for _ in ZONES]
        for zone, kind in product(range(len(ZONES)), range(len(KINDS))):
            prior = {UNMARKED: PRIOR_PROBABILITIES[KINDS[kind]], ARTICLE: 0.999}.get(
                zone, 0.001
            )
            n_content, n_tokens = counts.get((zone, kind), (0, 0))
            probability = (n_content + prior * PRIOR_TOKENS) / (n_tokens + PRIOR_TOKENS)
            scores[zone].append(
                probability if kind <= LINK_WORD else -TAG_COST * (1 - probability)
            )
        return cls(scores)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the contiguous slice with the maximum sum, the earliest on ties; empty if no score is positive."""
    best = slice(0, 0)
    best_sum = 0
    start = 0
    running_sum = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0
        running_sum += score
        if running_sum > best_sum:
            best = slice(start, position + 1)
            best_sum = running_sum
    return best


def _extract_page_text(page: Page, weights: Weights) -> str:
    """Return the full text of every block that has a word in the highest-scoring span."""
    span = page.tokens[
        find_max_subarray(
            weights.scores[zone][kind] * count for zone, kind, count, _ in page.tokens
        )
    ]
    block_ids = [token.block for token in span if token.kind <= LINK_WORD]
    return "\n".join(page.blocks[block_ids[0] : block_ids[-1] + 1]) if block_ids else ""


def main_text(html_col: Column | str, weights: Weights) -> Column:
    """Extract a page's main text, one block per line, decoded and whitespace-normalized; empty for a null page."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in iter_text_chunks(batches):
            yield pa.array(
                [
                    _extract_page_text(parse_page(page), weights)
                    for page in pages.to_pylist()
                ],
                pa.string(),
            )

    return extract(html_col)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``page_id``, ``url``, the :func:`main_text` of ``html`` and ``n_chars`` for each row of ``pages``.

    Each row is parsed independently and in full, regardless of its id. Other columns are ignored.
    """
    texts = pages.select("page_id", "url", main_text("html", weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def label_by_landmarks(pages: DataFrame, max_labelled: int = 2_000) -> DataFrame:
    """Derive weak labels for an unlabelled crawl: ``html``, with the text of its ``<article>`` as ``main_text``.

    About ``max_labelled`` pages are sampled by hash. Those without an article landmark are dropped.
    """

    @F.arrow_udf("string")
    def extract_article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_chunks(batches):
            yield pa.array(
                [_extract_article_text(parse_page(page)) for page in batch.to_pylist()],
                pa.string(),
            )

    sampled = pages.where(
        in_sample(max_labelled / max(pages.count(), 1), "page_id", "html")
    )
    return sampled.select(
        "html", extract_article.asNondeterministic()("html").alias("main_text")
    ).dropna()


def _extract_article_text(page: Page) -> str | None:
    block_ids = sorted(
        {
            token.block
            for token in page.tokens
            if token.zone == ARTICLE and token.kind <= LINK_WORD
        }
    )
    return "\n".join(page.blocks[block_id] for block_id in block_ids) or None


def fit_weights(labelled: DataFrame) -> Weights:
    """Fit weights on pages with ``html`` and ``main_text`` (one block per line). Empty input falls back to the priors.

    Every token is also counted in the unmarked zone, so pages with landmarks provide training data for those without.
    """
    counts = (
        labelled.select("html", "main_text")
        .dropna()
        .mapInArrow(
            _count_tokens, "zone bigint, kind bigint, n_content bigint, n_tokens bigint"
        )
        .groupBy("zone", "kind")
        .sum("n_content", "n_tokens")
    )
    return Weights.from_counts(
        {(zone, kind): tuple(totals) for zone, kind, *totals in counts.collect()}
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {
        (zone, kind): {"zone": zone, "kind": kind, "n_content": 0, "n_tokens": 0}
        for zone, kind in product(range(len(ZONES)), range(len(KINDS)))
    }
    for batch in batches:
        for bounds in iter_chunk_slices(batch["html"]):
            for row in batch[bounds].to_pylist():
                page = parse_page(row["html"])
                content_range = _align_label(page, set(row["main_text"].split("\n")))
                for position, token in enumerate(page.tokens):
                    for zone in {token.zone, UNMARKED}:
                        counts[zone, token.kind]["n_tokens"] += token.count
                        counts[zone, token.kind]["n_content"] += token.count * (
                            position in content_range
                        )
    yield pa.RecordBatch.from_pylist(list(counts.values()))


def _align_label(page: Page, label_lines: set[str]) -> range:
    """Return the token range that best matches a label, extended over adjacent inline and paragraph tags."""
    signs = [1 if block in label_lines else -1 for block in page.blocks]
    span = find_max_subarray(
        signs[block] * count if kind <= LINK_WORD else 0
        for _, kind, count, block in page.tokens
    )
    start, stop = span.start, span.stop
    while 0 < start < stop and page.tokens[start - 1].kind in (INLINE, PARAGRAPH):
        start -= 1
    while start < stop < len(page.tokens) and page.tokens[stop].kind in (
        INLINE,
        PARAGRAPH,
    ):
        stop += 1
    return range(start, stop)
