"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013 and 2016).

Article blocks are long, rich in punctuation and concentrated in a few tag paths, while menus, notices and ads are
short and scattered. Each tag path is therefore scored, and blocks are selected by the score of their path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from trialframe.llm.corpus import null_to_empty
from trialframe.llm.tag_paths import TagPath, scan_blocks
from trialframe.llm.tasks import chunked_udf

# Score multipliers for paths inside an article element, inside an element labelled as content, and next to a headline.
_ARTICLE_WEIGHT = 50
_CONTENT_WEIGHT = 3
_HEADLINE_WEIGHT = 3
# Proximity scores relative to the best path's region: the same region, its parent or any descendant, and a sibling.
_SAME, _NESTED, _BESIDE = 1.0, 0.65, 0.2
_MAX_LINK_SHARE = 0.6


def extract_main_text(pages: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Extract each page's main ``text`` from ``html``, joining the selected blocks in page order with blank lines.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are excluded. A lower
    ``threshold`` includes more of the content around the article. No shuffle is required.

    Returns one row per input row. Each page is parsed independently and in full, even if its markup is malformed.
    Null pages and pages containing only boilerplate produce an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        chunked_udf(extract_batch, "string")(make_valid_utf8(null_to_empty("html"))),
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page."""
    blocks = scan_blocks(html)
    scores = _smooth_scores(
        {
            path: _score_path(path)
            for path in dict.fromkeys(block.path for block in blocks)
        }
    )
    selected = [
        i for i, block in enumerate(blocks) if scores.get(block.path, 0) >= threshold
    ]
    if selected and not any(blocks[i].path.tag == "h1" for i in selected):
        # The headline is often outside the region that contains the article's paragraphs.
        headlines = [i for i in range(selected[0]) if blocks[i].path.tag == "h1"]
        selected[:0] = [i for i in headlines[-1:] if blocks[i].path in scores]
    return "\n\n".join(blocks[i].text for i in selected)


def _score_path(path: TagPath) -> float:
    """Return the geometric mean of a path's text and punctuation density per block and region, weighted by its labels.

    Dividing by the region's element count distinguishes an article (many paragraphs in one element) from a comment list.
    """
    if path.furniture_signs or path.link_chars > _MAX_LINK_SHARE * path.chars:
        return 0
    text_chars = path.chars - path.link_chars
    punctuation = path.punctuation
    ratio_product = 1.0
    for count in (path.blocks, path.region.elements):
        ratio_product *= text_chars / count * (1 + punctuation / count)
    weight = (
        _ARTICLE_WEIGHT
        if path.in_article
        else _CONTENT_WEIGHT if path.hints_content else 1
    )
    return (
        ratio_product**0.25
        * weight
        * (_HEADLINE_WEIGHT if _follows_headline(path) else 1)
    )


def _smooth_scores(scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Average each path's normalized score with its proximity to the best path, dropping paths that score 0.

    This lets nearby paragraphs boost headings and short list items without boosting distant text.
    """
    best = max(scores, key=scores.get, default=None)
    if best is None or not scores[best]:
        return {}
    best_region = best.region
    parent_region = best_region.parent.region if best_region.parent else None
    proximity = (
        dict.fromkeys(_iter_subregions(parent_region), _BESIDE)
        if parent_region and not _follows_headline(best)
        else {}
    )
    proximity |= dict.fromkeys(
        [parent_region, *_iter_subregions(best_region)], _NESTED
    ) | {best_region: _SAME}
    if _is_paragraph_div(best_region):
        proximity |= dict.fromkeys(
            [
                parent_region,
                *filter(_is_paragraph_div, best_region.parent.children.values()),
            ],
            _SAME,
        )
    return {
        path: (score / scores[best] + proximity.get(path.region, 0)) / 2
        for path, score in scores.items()
        if score
    }


def _follows_headline(path: TagPath) -> bool:
    """Check for multiple paragraphs next to a headline. A single one may only be the lead of an article elsewhere."""
    return path.region.has_headline and path.tag == "p" and path.blocks > 1


def _is_paragraph_div(path: TagPath) -> bool:
    """Check for a bare ``div`` with a single block, which some editors generate for each paragraph."""
    return (
        path.tag == "div"
        and path.is_numbered
        and path.blocks == 1
        and not path.children
    )


def _iter_subregions(root: TagPath) -> Iterator[TagPath]:
    """Yield the regions of ``root`` and its descendants, skipping nested article elements, which are separate texts."""
    stack = [root]
    while stack:
        path = stack.pop()
        stack.extend(
            child for child in path.children.values() if child.tag != "article"
        )
        yield path.region
