"""Main-text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Each word is scored by its probability of being in the article, and each tag is penalized in proportion
to its probability of being outside it. The probabilities are estimated per token type from labelled
pages. A single linear scan then finds the contiguous token span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import configure_arrow_batch_size, deterministic_uniform
from bestiary.llm.html_tokens import INLINE_TAGS, PROSE_TAGS, Token, tokenize
from bestiary.sources.scratch import materialize

# Penalty for a tag that is certain to be outside the article, measured in article words.
_TAG_COST = 3.25
_PRIOR_TOKENS = 2
_ANCHOR_CHARS = 40


@dataclass(frozen=True)
class ContentModel:
    """Token scoring model that maps each (zone, kind, element) to its (in-article, total) training counts."""

    counts: Mapping[tuple[str, str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return a positive score for words and a negative one for tags, smoothing rare types towards the prior."""
        inside, total = self.counts.get(token[:3], (0, 0))
        probability = (inside + _PRIOR_TOKENS * _prior_probability(token)) / (
            total + _PRIOR_TOKENS
        )
        return (
            -_TAG_COST * (1 - probability)
            if _is_tag(token)
            else token.words * probability
        )


def label_by_markup(pages: DataFrame, *, max_pages: int = 2_000) -> DataFrame:
    """Return (html, article) labels for pages whose markup identifies the article, e.g. `<article>` or `<main>`.

    Samples at most `max_pages` distinct pages by hash.
    """
    candidates = pages.select(
        F.col("html").cast("string"), deterministic_uniform("html").alias("draw")
    )
    candidates = candidates.filter(
        F.col("draw") < max_pages / max(pages.count(), 1)
    ).distinct()
    cutoff = (
        candidates.select("draw")
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )

    @F.arrow_udf("string")
    def extract_article(html_batch: pa.Array) -> pa.Array:
        articles = (
            [token for token in tokenize(html.as_py() or "") if token.zone == "inside"]
            for html in html_batch
        )
        return pa.array(map(_tokens_to_text, articles), pa.string())

    sample = candidates.filter(F.col("draw") <= F.lit(cutoff))
    return materialize(
        sample.select("html", extract_article("html").alias("article"))
    ).filter("article <> ''")


def fit_content_model(labelled_pages: DataFrame) -> ContentModel:
    """Fit a model on all `labelled_pages` (html, article), labelled either manually or by `label_by_markup`.

    Every token is also counted in the `unmarked` zone, so the model generalizes to pages without article
    markup. A page is skipped if either column is null or the article text isn't found in its HTML. The
    set of token types is fixed, so the model size is bounded regardless of the input.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside_counts, total_counts = Counter(), Counter()
        for batch in batches:
            for html, article in zip(batch["html"], batch["article"]):
                tokens = tokenize(html.as_py())
                article_span = _find_article_span(tokens, article.as_py())
                for index, token in enumerate(tokens if article_span else ()):
                    weight = 1 if _is_tag(token) else token.words
                    for zone in {token.zone, "unmarked"}:
                        total_counts[zone, token.kind, token.element] += weight
                        inside_counts[zone, token.kind, token.element] += weight * (
                            index in article_span
                        )
        if total_counts:
            rows = [
                (*key, inside_counts[key], total_counts[key]) for key in total_counts
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))),
                ["zone", "kind", "element", "inside", "total"],
            )

    pages = labelled_pages.selectExpr(
        "string(html) AS html", "string(article) AS article"
    ).dropna()
    counts = pages.mapInArrow(
        count_tokens,
        "zone string, kind string, element string, inside bigint, total bigint",
    )
    totals = counts.groupBy("zone", "kind", "element").sum("inside", "total").collect()
    return ContentModel({row[:3]: row[3:] for row in totals})


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add or replace the `text` column with the article extracted from each page's full `html`.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments,
    even inside the article. Decodes character references and collapses whitespace and block boundaries
    to a single space. Null or empty pages, and pages without an article, produce ''. Score ties resolve
    to the first span. Runs in linear time for any page length, including on malformed markup. Duplicate
    rows get the same text, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract_texts(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", model) for html in html_batch),
            pa.string(),
        )

    return configure_arrow_batch_size(pages).withColumn(
        "text", extract_texts(F.col("html").cast("string"))
    )


def extract_page_text(html: str, model: ContentModel) -> str:
    """Extract the article text from a single page."""
    tokens = tokenize(html)
    return _tokens_to_text(tokens[max_sum_subarray(map(model.score, tokens))])


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no sum is positive."""
    best_slice, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def _prior_probability(token: Token) -> float:
    """Return the prior probability that `token` is in the article.

    Article markup is trusted when present. Otherwise, unlinked words and inline or prose tags get a high prior.
    """
    if token.zone != "unmarked":
        return 0.999 if token.zone == "inside" else 0.001
    if token.kind == "tag":
        return (
            0.9 if token.element in INLINE_TAGS or token.element in PROSE_TAGS else 0.2
        )
    return 0.8 if token.kind == "words" else 0.2


def _find_article_span(tokens: Sequence[Token], article: str) -> range:
    """Return the token range covering `article`. A non-contiguous label is matched by its prefix and suffix."""
    token_texts = ["".join(token.text.split()) for token in tokens]
    page_text = "".join(token_texts)
    target = "".join(article.split())
    prefix, suffix = (
        (target, target)
        if target in page_text
        else (target[:_ANCHOR_CHARS], target[-_ANCHOR_CHARS:])
    )
    start = page_text.find(prefix)
    suffix_start = page_text.find(suffix, max(start, 0) + len(target) - len(suffix))
    if not target or start < 0 or suffix_start < 0:
        return range(0)
    indices, position = [], 0
    for index, token_text in enumerate(token_texts):
        if (
            token_text
            and position < suffix_start + len(suffix)
            and position + len(token_text) > start
        ):
            indices.append(index)
        position += len(token_text)
    return range(
        _expand_to_enclosing_markup(tokens, indices[0], -1),
        _expand_to_enclosing_markup(tokens, indices[-1], 1) + 1,
    )


def _expand_to_enclosing_markup(tokens: Sequence[Token], index: int, step: int) -> int:
    """Return the index of the outermost markup token enclosing the text at `index`, scanning in direction `step`."""
    block = tokens[index].element
    while 0 <= index + step < len(tokens):
        adjacent = tokens[index + step]
        if adjacent.words or (adjacent.zone != "inside" and adjacent.element != block):
            break
        index += step
    return index


def _is_tag(token: Token) -> bool:
    return token.kind in ("tag", "furniture")


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    return " ".join("".join(token.text for token in tokens).split())
