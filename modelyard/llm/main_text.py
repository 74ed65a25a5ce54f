"""Extract the main text of web pages with two-pass block classification, based on Pomikálek (2011).

The first pass classifies each block by link density, length and stop word density. In the second, uncertain
blocks (mostly short ones) inherit the class of their nearest classified neighbours. These rules alone cannot
distinguish an article from other prose such as comments or notices, so they are applied only to the article
region, after removing elements marked up as menus, ads or other boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.llm.columns import apply_string_udf
from modelyard.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    TEXT_TAGS,
    Block,
    Page,
    parse_page,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his in is it not of on or she that the their they
    this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht sich sie und von
    war wie wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se son sur un une
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)

# Comment section headings in the same languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses|leave a (comment|reply)"
    r"|kommentare|commentaires|comentarios)\W*\d*\W*",
    re.IGNORECASE,
)

GOOD, BAD, IN_DOUBT = True, False, None


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters and densities are fractions.

    Attributes:
        max_link_density: Blocks with a higher fraction of link text are bad.
        max_article_link_density: Link density threshold for blocks that the markup places in the article.
        short_length: Shorter blocks are uncertain.
        long_length, good_stop_density: Blocks that meet both thresholds are good.
        min_stop_density: Blocks with a lower stop word density are bad, or uncertain if marked up as article text.
    """

    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    short_length: int = 70
    long_length: int = 150
    good_stop_density: float = 0.2
    min_stop_density: float = 0.1
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> bool | None:
        """Classify a block without considering its neighbours."""
        if block.tag == "h1":
            return GOOD if in_article or not block.link_density else BAD
        if block.link_density > (
            self.max_article_link_density if in_article else self.max_link_density
        ):
            return BAD
        if len(block.text) < self.short_length:
            return IN_DOUBT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            len(block.text) >= self.long_length
            and stop_density >= self.good_stop_density
        ):
            return GOOD
        return (
            IN_DOUBT
            if in_article
            or block.tag in TEXT_TAGS
            or stop_density >= self.min_stop_density
            else BAD
        )


DEFAULT_RULES = BlockRules()


def extract_main_text(pages: DataFrame, rules: BlockRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. A single ``<br>`` counts as
    whitespace, while two in a row end the block. Null pages and pages without an article produce an empty
    string. No shuffle is required.
    """
    return pages.withColumn(
        "text",
        apply_string_udf(
            lambda source: extract_page_text(source, rules), pa.string(), "html"
        ),
    )


def extract_page_text(source: str, rules: BlockRules = DEFAULT_RULES) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    page = parse_page(source.removeprefix("\N{BYTE ORDER MARK}"))
    indices, has_article_markup, article_path = _select_article_blocks(page, rules)
    blocks = [page.blocks[index] for index in indices]
    depths = [
        min(block.shared_depth for block in page.blocks[before + 1 : after + 1])
        for before, after in pairwise(indices)
    ]
    in_article = [has_article_markup or block.path == article_path for block in blocks]
    classes = list(map(rules.classify, blocks, in_article))

    # Treat both boundaries as good neighbours if the region is marked up as the article or has no good block.
    boundary_class = has_article_markup or GOOD not in classes
    min_depth = min(depths, default=0)
    before = _find_nearest_classified(classes, [min_depth, *depths], boundary_class)
    after = reversed(
        list(
            _find_nearest_classified(
                classes[::-1], [min_depth, *depths[::-1]], boundary_class
            )
        )
    )
    return "\n".join(
        block.text
        for block, block_class, is_article_block, *neighbours in zip(
            blocks, classes, in_article, before, after
        )
        if (
            _inherit_neighbour_class(block, is_article_block, *neighbours)
            if block_class is IN_DOUBT
            else block_class
        )
    )


def _find_nearest_classified(
    classes: Sequence[bool | None], depths: Sequence[int], boundary_class: bool
) -> Iterator[tuple[float, bool]]:
    """For each block, yield the shared ancestor count and class of the nearest preceding classified block."""
    shared_depth = float("inf")
    nearest_class = boundary_class
    for block_class, depth in zip(classes, depths):
        shared_depth = min(shared_depth, depth)
        yield shared_depth, nearest_class
        if block_class is not IN_DOUBT:
            shared_depth = float("inf")
            nearest_class = block_class


def _inherit_neighbour_class(
    block: Block,
    in_article: bool,
    before: tuple[float, bool],
    after: tuple[float, bool],
) -> bool:
    """Return the class of the closer neighbour in the DOM tree. On a tie, headings use the following neighbour."""
    if before[0] != after[0] or before[1] == after[1]:
        return max(before, after)[1]
    return after[1] if block.tag in HEADINGS else in_article or block.tag in TEXT_TAGS


def _select_article_blocks(
    page: Page, rules: BlockRules
) -> tuple[list[int], bool, int | None]:
    """Return candidate block indices, whether they are marked up as the article and, if not, its inferred path."""
    blocks = page.blocks
    title_sums = _prefix_sums(block.tag == "h1" for block in blocks)
    weights = [
        len(block.text) * (block.link_density <= rules.max_article_link_density)
        for block in blocks
    ]
    is_boilerplate = _flag_boilerplate(page, _prefix_sums(weights), title_sums)
    weights = [
        0 if excluded else weight for weight, excluded in zip(weights, is_boilerplate)
    ]
    weight_sums = _prefix_sums(weights)

    def score_region(region: range) -> tuple[bool, int]:
        return _range_sum(title_sums, region) > 0 and _range_sum(
            weight_sums, region
        ) > 0, _range_sum(weight_sums, region)

    for role in (ARTICLE, MAIN):
        region = max(page.regions[role], key=score_region, default=range(0))
        if (
            score_region(region)[0]
            or 4 * _range_sum(weight_sums, region) > weight_sums[-1]
        ):
            title_above = (
                region.start > 0
                and blocks[region.start - 1].tag == "h1"
                and not score_region(region)[0]
            )
            return (
                [
                    i
                    for i in range(region.start - title_above, region.stop)
                    if not is_boilerplate[i]
                ],
                True,
                None,
            )

    # Without semantic markup, detect comments by their heading and copyright lines by a symbol near the start.
    def is_comments_heading(index: int) -> bool:
        text = blocks[index].text
        return weight_sums[index] >= rules.long_length > len(text) and bool(
            weights[index] and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        )

    end = next(filter(is_comments_heading, range(len(blocks))), len(blocks))
    region, path = _infer_article_region(blocks[:end], weights[:end])
    return (
        [
            i
            for i in region
            if not is_boilerplate[i] and "©" not in blocks[i].text[: rules.short_length]
        ],
        False,
        path,
    )


def _flag_boilerplate(
    page: Page, weight_sums: list[int], title_sums: list[int]
) -> list[bool]:
    """Return a mask of the blocks that the markup identifies as boilerplate."""

    def compute_coverage(regions: Iterable[range]) -> list[int]:
        deltas = [0] * (len(page.blocks) + 1)
        for region in regions:
            deltas[region.start] += 1
            deltas[region.stop] -= 1
        return list(accumulate(deltas))

    main = max(
        page.regions[MAIN],
        key=lambda region: _range_sum(weight_sums, region),
        default=range(0),
    )

    # A page-level wrapper can look like boilerplate, e.g. a form or an element with class "content-sidebar-wrap".
    def is_wrapper(region: range) -> bool:
        contains_main = (
            region != main and region.start <= main.start < main.stop <= region.stop
        )
        return (
            contains_main
            or _range_sum(title_sums, region) == title_sums[-1] > 0
            and 2 * _range_sum(weight_sums, region) > weight_sums[-1]
        )

    in_boilerplate, in_header = (
        compute_coverage(r for r in page.regions[role] if not is_wrapper(r))
        for role in (FURNITURE, HEADER)
    )
    in_content = compute_coverage([*page.regions[ARTICLE], *page.regions[MAIN]])
    return [
        bool(boilerplate or header and not (content and block.tag in HEADINGS))
        for block, boilerplate, header, content in zip(
            page.blocks, in_boilerplate, in_header, in_content
        )
    ]


def _infer_article_region(
    blocks: list[Block], weights: list[int]
) -> tuple[range, int | None]:
    """Return the block range of the smallest element containing the title and article paragraphs, and their path.

    Use the first DOM path after the title with at least a third of the maximum weight, to avoid selecting long
    comments. Without a title, use the path with the highest weight.
    """
    weight_by_path: Counter[int] = Counter()
    for block, weight in zip(blocks, weights):
        weight_by_path[block.path] += weight
    if not any(weights):
        return range(0), None
    path, max_weight = weight_by_path.most_common(1)[0]
    start = next(
        i for i, block in enumerate(blocks) if block.path == path and weights[i]
    )
    title_index = next(
        (i for i in range(start - 1, -1, -1) if blocks[i].tag == "h1" and weights[i]),
        start,
    )
    if title_index < start:
        path = next(
            block.path
            for block in blocks[title_index + 1 :]
            if 3 * weight_by_path[block.path] >= max_weight
        )
    article_indices = [
        title_index,
        *(i for i, block in enumerate(blocks) if block.path == path and weights[i]),
    ]
    first, stop = min(article_indices), max(article_indices) + 1
    shared_depths = [block.shared_depth for block in blocks[first : stop + 1]]
    depth = min(shared_depths[1 : stop - first], default=max(shared_depths))
    while first > 0 and blocks[first].shared_depth >= depth:
        first -= 1
    while stop < len(blocks) and blocks[stop].shared_depth >= depth:
        stop += 1
    # If the page is a flat sequence of generic containers, a shared path does not identify article blocks.
    is_informative = blocks[article_indices[-1]].tag in TEXT_TAGS or stop - first < len(
        blocks
    )
    return range(first, stop), path if is_informative else None


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))


def _range_sum(prefix_sums: list[int], region: range) -> int:
    return prefix_sums[region.stop] - prefix_sums[region.start]
