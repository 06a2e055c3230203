"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is the probability that a word in its context is content. A tag's score is the log probability that
such a tag occurs within the content. Words therefore raise a region's score and tags lower it, with a small penalty
for a paragraph break and a large one for the start of a footer. A single linear scan finds the best region.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.llm.markup import BLOCK_TAGS, CONTAINER_TAGS, Page, Token
from shirepulse.llm.texts import coalesce_to_empty, map_arrow_slices

# Prior probability that a word in each zone is content, and the strength of the prior as a token pseudo-count.
_WORD_PRIORS = dict(
    marked=0.98,
    core=0.9,
    beside=0.5,
    rest=0.03,
    outside=0.02,
    furniture=1e-5,
    inset=1e-5,
)
_PRIOR_TOKENS = 20
_TAG_PROBABILITY_RANGE = (0.02, 0.999)
_WORD_KINDS = ("text", "link", "headline")

Feature = tuple[str, str]


def _get_token_feature(token: Token) -> Feature:
    """Return a token's ``(zone, kind)`` feature. There are only a few hundred features, regardless of the input."""
    element = token.element
    if not token.tag:
        return element.zone, (
            "link"
            if element.linked
            else "headline" if element.block.name == "h1" else "text"
        )
    zone = element.zone if element.is_furniture else element.parent.zone
    if zone == "rest" and element.zone != "rest":
        # Boundary tags of the core and its adjacent elements.
        zone = "beside"
    return zone, token.tag if element.name in BLOCK_TAGS else "inline"


def _compute_feature_weight(
    zone: str, kind: str, total_count: int = 0, content_count: int = 0
) -> float:
    if kind in _WORD_KINDS:
        prior = 0.9 if (zone, kind) == ("beside", "headline") else _WORD_PRIORS[zone]
    elif zone in ("marked", "core", "inset"):
        prior = 0.99
    else:
        prior = (
            0.02
            if zone != "beside"
            else 0.2 if kind.lstrip("/") in CONTAINER_TAGS else 0.9
        )
    probability = (content_count + _PRIOR_TOKENS * prior) / (
        total_count + _PRIOR_TOKENS
    )
    min_prob, max_prob = _TAG_PROBABILITY_RANGE
    return (
        probability
        if kind in _WORD_KINDS
        else math.log(min(max(probability, min_prob), max_prob))
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, position + 1)
            best_sum = running_sum
    return best_region


def _align_tokens(tokens: Sequence[Token], main_text: str) -> set[int]:
    """Return the positions of the text tokens that make up ``main_text``, aligning outwards from the longest match."""
    target = "".join(main_text.split())
    text_tokens = [
        (position, "".join(token.text.split()))
        for position, token in enumerate(tokens)
        if token.words
    ]
    longest_first = sorted(
        range(len(text_tokens)), key=lambda index: -len(text_tokens[index][1])
    )
    anchor = next(
        (index for index in longest_first if text_tokens[index][1] in target), None
    )
    if anchor is None:
        return set()
    start = end = target.index(text_tokens[anchor][1])
    matched = set()
    for position, text in text_tokens[anchor:]:
        if target.startswith(text, end):
            matched.add(position)
            end += len(text)
    for position, text in reversed(text_tokens[:anchor]):
        if target.endswith(text, 0, start):
            matched.add(position)
            start -= len(text)
    return matched


def _count_features(labelled: pa.Array) -> list:
    """Count the total tokens and content tokens for each feature in a batch of labelled pages."""
    total_counts = Counter()
    content_counts = Counter()
    for html, main_text in labelled.to_pylist():
        page = Page(html)
        article = page.marked_article()
        page.assign_zones(article)
        marked_positions = {
            index
            for index, token in enumerate(page.tokens)
            if token.words and token.element.zone == "marked"
        }
        if not (
            content_positions := (
                marked_positions
                if main_text is None
                else _align_tokens(page.tokens, main_text)
            )
        ):
            continue
        content_span = range(min(content_positions), max(content_positions))
        # Also count each page with its article markup ignored, so the weights generalise to pages without it.
        for article_root in {article, None}:
            page.assign_zones(article_root)
            for position, token in enumerate(page.tokens):
                feature, count = _get_token_feature(token), (
                    1 if token.tag else token.words
                )
                total_counts[feature] += count
                if position in (content_span if token.tag else content_positions):
                    content_counts[feature] += count
    zones, kinds = ([feature[i] for feature in total_counts] for i in range(2))
    return [
        zones,
        kinds,
        list(total_counts.values()),
        [content_counts[feature] for feature in total_counts],
    ]


def learn_weights(
    pages: DataFrame, label_column: str | None = None
) -> dict[Feature, float]:
    """Learn feature weights from token counts across all labelled pages.

    A page's label is its ground-truth main text in ``label_column``. If there is none, the label is inferred from
    the page's ``<article>`` or ``<main>`` element. Pages with neither a label nor such an element are skipped.
    """
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    counts = map_arrow_slices(
        pages,
        F.array(coalesce_to_empty("html"), label),
        _count_features,
        "zone string, kind string, seen long, content long",
    )
    return {
        (row[0], row[1]): _compute_feature_weight(*row)
        for row in counts.groupBy("zone", "kind").sum("seen", "content").collect()
    }


def extract_page_text(html: str, weights: Mapping[Feature, float]) -> str:
    """Extract the text of a page's best region, excluding boilerplate. Blocks and words are joined by single spaces."""
    page = Page(html)
    page.assign_zones(page.marked_article())
    features = map(_get_token_feature, page.tokens)
    scores = (
        (weights.get(feature) or _compute_feature_weight(*feature))
        * (1 if token.tag else token.words)
        for token, feature in zip(page.tokens, features, strict=True)
    )
    fragments = (
        (
            " "
            if token.tag and token.element.name in BLOCK_TAGS
            else "" if token.element.is_furniture else token.text
        )
        for token in page.tokens[find_best_region(scores)]
    )
    return " ".join("".join(fragments).split())


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each row, including duplicates.

    The text is empty if the HTML is null or contains no words.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [[extract_page_text(html, weights) for html in html_batch.to_pylist()]]

    return map_arrow_slices(
        pages,
        coalesce_to_empty("html"),
        extract_batch,
        "text string",
        ["page_id", "url"],
    )
