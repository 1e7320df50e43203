"""Extract the main text of web pages by removing content shared across a host's pages.

The token streams (markup and words) of a host's pages are concatenated, and a suffix array finds long
substrings shared by distinct pages. Blocks covered by those substrings are boilerplate. The article is the run
of unique blocks in the container with the most unique text. Element names are also considered, since a
reader's comment is as unique as the article, and a host may have only one page.

Large hosts are partitioned into groups of bounded size, each with its own suffix array, so no task holds a whole
host. Page counts of suffix prefixes are summed across all of a host's groups, so the extracted text does not
depend on how the host is partitioned.
"""

import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.host_counts import (
    HostCounts,
    Prefixes,
    group_by_host_part,
    compute_host_counts,
)
from fraudlens.llm.markup import HEADINGS, TEXT_TAGS, Block, Element, Page, parse_page
from fraudlens.llm.rows import (
    COPIES_PER_RUN,
    join_lookup,
    deduplicate_with_counts,
    replicate_rows,
    stage_side_table,
    text_or_empty,
    valid_utf8_text,
    with_computed_columns,
)
from fraudlens.llm.suffixes import (
    token_page_frequencies,
    prefix_hashes,
    prefix_minimizers,
    max_covering_frequency,
)
from fraudlens.session import get_shuffle_partitions

# Pages take far longer to parse than to shuffle, so tasks are sized by group count.
GROUPS_PER_TASK = 6

_HOST = r"\A\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Headings that mark the end of an article.
_TRAILING_SECTION_HEADING = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments|responses|replies|leave a \w+|related \w+s)[ (:\d)]*"
)

# Number of markup tokens before a block's words: one for its element and one each for its parent and grandparent.
_MARKUP_TOKENS = 3

# Limits on the search depth for a block's container and on the blocks between a headline and its article.
_MAX_NESTING_DEPTH = 32
_MAX_LEAD_IN_LENGTH = 4


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A block's page frequency is the number of pages sharing ``covered_share`` of its words, in substrings of at
    least ``min_tokens`` tokens. Outside the article's paragraphs, any repeated block is boilerplate. Articles
    quote each other, so an article paragraph is boilerplate only if it appears on at least ``template_pages``
    pages and on ``template_share`` of the pages compared.
    """

    min_tokens: int = 8
    covered_share: float = 0.7
    template_pages: int = 4
    template_share: float = 0.6
    group_pages: int = 256
    group_bytes: int = 8 * 2**20


class PageFrequency(NamedTuple):
    """The number of distinct pages containing a block, and that number as a fraction of the pages compared."""

    pages: int
    share: float


def _token_stream(block: Block) -> str:
    element = block.box
    return f"{element.parent.parent.signature} {element.parent.signature} {element.signature} {block.text} </>"


def _hash(stream: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(stream.encode()), signed=True)


def _page_token_streams(page: Page) -> tuple[str, ...]:
    return tuple(map(_token_stream, page.blocks))


class _Tokens:
    """The concatenated token streams of distinct pages, with each token's vocabulary id, block and page."""

    def __init__(self, contents: Collection[tuple[str, ...]]):
        self.block_counts = list(map(len, contents))
        block_tokens = pc.split_pattern(
            pa.array(
                [stream for streams in contents for stream in streams],
                pa.large_string(),
            ),
            " ",
        )
        encoded = block_tokens.flatten().dictionary_encode()
        self.block_lengths = block_tokens.value_lengths().to_numpy()
        self.numbers = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        self.blocks = np.repeat(np.arange(len(block_tokens)), self.block_lengths)
        self.pages = np.repeat(np.arange(len(contents)), self.block_counts)[self.blocks]

    def hashes(self) -> np.ndarray:
        """Return a hash of each token. Unlike vocabulary ids, hashes are consistent across groups."""
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )[self.numbers]

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of all spans of ``length`` tokens that lie within a single page."""
        end_pages = self.pages[length - 1 :]
        return np.flatnonzero(self.pages[: len(end_pages)] == end_pages)


def _build_prefixes(htmls: list[str], length: int) -> Prefixes:
    contents = dict.fromkeys(_page_token_streams(parse_page(html)) for html in htmls)
    tokens = _Tokens(contents)
    content_hashes = np.array(
        [_hash("\n".join(streams)) for streams in contents], np.int64
    )
    hashes = tokens.hashes()
    starts = tokens.starts(length)
    keys = prefix_hashes(hashes, length)
    minimizers = prefix_minimizers(hashes, length)
    return Prefixes(
        content_hashes, tokens.pages[starts], keys[starts], minimizers[starts]
    )


def compute_block_frequencies(
    contents: Collection[tuple[str, ...]],
    config: BoilerplateConfig,
    host_counts: HostCounts | None = None,
) -> list[list[int]]:
    """Return the host-wide page count of each block in each of the given distinct pages."""
    tokens = _Tokens(contents)
    length = config.min_tokens
    token_frequencies = token_page_frequencies(tokens.numbers, tokens.pages, length)
    if host_counts:
        starts = tokens.starts(length)
        host_frequencies = host_counts.of(
            prefix_hashes(tokens.hashes(), length)[starts]
        )
        token_frequencies = np.maximum(
            token_frequencies,
            max_covering_frequency(
                len(token_frequencies),
                starts[host_frequencies > 0],
                host_frequencies[host_frequencies > 0],
                length,
            ),
        )

    block_indices = tokens.blocks
    block_lengths = tokens.block_lengths
    word_counts = block_lengths - _MARKUP_TOKENS - 1
    word_offsets = (
        np.arange(len(token_frequencies))
        - (np.cumsum(block_lengths) - block_lengths)[block_indices]
        - _MARKUP_TOKENS
    )
    is_word = (word_offsets >= 0) & (word_offsets < word_counts[block_indices])
    scale = token_frequencies.max(initial=0) + 1
    sorted_frequencies = (
        np.sort((block_indices * scale + token_frequencies)[is_word]) % scale
    )
    block_frequencies = sorted_frequencies[
        np.cumsum(word_counts)
        - np.ceil(config.covered_share * word_counts).astype(np.int64)
    ]
    return [
        frequencies.tolist()
        for frequencies in np.split(
            block_frequencies, np.cumsum(tokens.block_counts)[:-1]
        )
    ]


def _non_boilerplate_mask(page: Page, weights: list[float]) -> list[bool]:
    """Flag blocks outside menus, comments and similar elements. Article wrappers are exempt regardless of their name."""
    cumulative_weights = [0, *accumulate(weights)]
    depth_deltas = [0] * (len(weights) + 1)
    landmark_starts = Counter(
        landmark.first for landmark in page.landmarks if landmark.stop > landmark.first
    )
    cumulative_landmarks = [
        0,
        *accumulate(landmark_starts[index] for index in range(len(weights))),
    ]
    for element in page.chrome:
        first, stop = element.first, element.stop
        is_large = (
            stop - first > 1
            and cumulative_weights[stop] - cumulative_weights[first]
            > 0.4 * cumulative_weights[-1]
        )
        has_landmark = (
            cumulative_landmarks[stop] > cumulative_landmarks[first]
            or stop - first == len(weights) > 2
        )
        is_wrapper = has_landmark and (is_large or element.article is element)
        if not is_wrapper or element.tag in ("nav", "header", "footer", "aside"):
            depth_deltas[first] += 1
            depth_deltas[stop] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


class _Paragraph(NamedTuple):
    """A candidate article block. ``home`` is the container it shares with others; ``wrappers`` enclose only this block."""

    place: int
    block: Block
    spread: PageFrequency
    weight: float
    home: Element
    wrappers: tuple[str, ...]


def _find_container(block: Block) -> tuple[Element, tuple[str, ...]]:
    """Return a block's container and wrapper signatures.

    Lists, quotes and data tables count as body text, while a table cell with several blocks counts as layout.
    """
    container, wrappers = block.box, []
    for _ in range(_MAX_NESTING_DEPTH):
        has_single_block = container.stop - container.first == 1
        is_text = container.tag in TEXT_TAGS
        if (
            container.parent is container
            or container.tag == "article"
            or not (has_single_block or (is_text and container.tag != "td"))
        ):
            break
        wrappers += [] if is_text else [container.signature]
        container = container.parent
    return container, tuple(wrappers)


def _candidate_paragraphs(
    page: Page, frequencies: list[PageFrequency], common_share: float
) -> list[_Paragraph]:
    """Return blocks outside page chrome and link lists, weighted by length with linked and common text discounted."""
    weights = [
        len(block.text)
        * (1.01 - block.link_share)
        * (0.02 if frequency.pages > 1 and frequency.share >= common_share else 1)
        for block, frequency in zip(page.blocks, frequencies)
    ]
    return [
        _Paragraph(
            index, block, frequencies[index], weights[index], *_find_container(block)
        )
        for index, (block, is_content) in enumerate(
            zip(page.blocks, _non_boilerplate_mask(page, weights))
        )
        if is_content
        and (
            block.box.tag in HEADINGS
            or block.link_share < (0.9 if block.box.tag == "p" else 0.6)
        )
    ]


def _find_main_paragraph(
    paragraphs: list[_Paragraph], headline: _Paragraph | None
) -> _Paragraph:
    """Return the highest-weight paragraph in the container with the most unique text.

    Text that follows the headline is weighted 4x.
    """
    scores = Counter()
    for para in paragraphs:
        follows_headline = (
            headline and para.home.first - 3 <= headline.place <= para.place
        )
        scores[para.home, para.wrappers] += (
            para.weight
            * (4 if follows_headline else 1)
            * (3 if para.home.article else 1)
        )
    return max(
        paragraphs, key=lambda para: (scores[para.home, para.wrappers], para.weight)
    )


def _find_article_containers(
    paragraphs: list[_Paragraph], main_para: _Paragraph, headline: _Paragraph | None
) -> set[Element]:
    """Return the containers that hold the article.

    These are the main paragraph's container, its siblings with the same signature, and the unique parts of an
    element that starts with the headline.
    """
    body = main_para.home
    first_paragraphs = {para.home: para for para in reversed(paragraphs)}
    containers = {body}
    if body.label or body.tag == "section":
        containers |= {
            container
            for container in first_paragraphs
            if container.parent is body.parent and container.signature == body.signature
        }
    article_root = body if headline and body.first <= headline.place else body.parent
    if (
        headline
        and 0 <= headline.place - article_root.first <= 1
        and article_root.tag not in ("page", "body")
    ):
        section_starts = sorted(
            para
            for container, para in first_paragraphs.items()
            if container.parent is article_root and container.first == para.place
        )
        containers |= {
            article_root,
            *(
                para.home
                for para in takewhile(
                    lambda para: para.spread.pages <= main_para.spread.pages,
                    section_starts,
                )
            ),
        }
    return containers


def extract_article_text(
    page: Page, frequencies: list[PageFrequency], config: BoilerplateConfig
) -> str:
    """Join the blocks of a page's article, given each block's page frequency across the host."""
    if not (
        paragraphs := _candidate_paragraphs(
            page, frequencies, common_share=config.template_share / 2
        )
    ):
        return ""
    headline = max(
        (para for para in paragraphs if para.block.box.tag == "h1"),
        key=lambda para: para.weight,
        default=None,
    )
    article = headline and headline.home.article
    main_para = _find_main_paragraph(
        [para for para in paragraphs if not article or para.home.article is article],
        headline,
    )
    containers = _find_article_containers(paragraphs, main_para, headline)

    def is_body_text(para: _Paragraph) -> bool:
        return para.home in containers and para.wrappers in ((), main_para.wrappers)

    def is_boilerplate(para: _Paragraph) -> bool:
        """Check frequency relative to the main paragraph, so an article published in several versions is kept."""
        element = para.block.box
        is_plain = element.tag in HEADINGS or (
            is_body_text(para) and element.label in ("", main_para.block.box.label)
        )
        is_template = (
            para.spread.pages >= config.template_pages
            and para.spread.share >= config.template_share
        )
        return para.spread.pages > main_para.spread.pages and (
            is_template or not is_plain
        )

    def continues_article(para: _Paragraph) -> bool:
        return para.place <= main_para.place or not (
            para.block.box.tag in HEADINGS
            and _TRAILING_SECTION_HEADING.fullmatch(para.block.text)
        )

    if main_para.home.article:
        article_paragraphs = [
            para for para in paragraphs if para.home.article is main_para.home.article
        ]
    else:
        body_positions = [para.place for para in paragraphs if is_body_text(para)]
        article_paragraphs = [
            para
            for para in paragraphs
            if body_positions[0] <= para.place <= body_positions[-1]
        ]
    lead_in = [
        para
        for para in paragraphs
        if headline and headline.place <= para.place < article_paragraphs[0].place
    ]
    if len(lead_in) <= _MAX_LEAD_IN_LENGTH and not any(
        map(is_boilerplate, lead_in[:1])
    ):
        article_paragraphs = lead_in + article_paragraphs
    return "\n".join(
        para.block.text
        for para in takewhile(continues_article, article_paragraphs)
        if not is_boilerplate(para)
    )


def extract_group(
    htmls: list[str], config: BoilerplateConfig, host_counts: HostCounts | None = None
) -> list[str]:
    """Extract the main text of a group of pages from one host. Pages with identical blocks are counted once.

    ``host_counts`` provides host-wide substring counts when the group is only a subset of the host's pages.
    """
    pages = [parse_page(html) for html in htmls]
    contents = list(map(_page_token_streams, pages))
    distinct_contents = dict.fromkeys(contents)
    num_pages = max(len(distinct_contents), host_counts.size if host_counts else 0)
    content_counts = zip(
        distinct_contents,
        compute_block_frequencies(distinct_contents, config, host_counts),
    )
    frequencies = {
        content: [PageFrequency(count, count / num_pages) for count in counts]
        for content, counts in content_counts
    }
    return [
        extract_article_text(page, frequencies[content], config)
        for page, content in zip(pages, contents)
    ]


def _compress_html(htmls: pa.Array) -> list[pa.Array]:
    """Compress HTML with zstd. It dominates shuffle size, and Spark's default codec compresses it far less."""
    codec = pa.Codec("zstd")
    raw = htmls.cast(pa.large_binary()).to_pylist()
    compressed = [codec.compress(html, asbytes=True) for html in raw]
    return [pa.array(compressed, pa.binary()), pa.array(map(len, raw), pa.int64())]


def _decompress_html(group_rows: pa.Table) -> list[str]:
    codec = pa.Codec("zstd")
    htmls_with_sizes = zip(
        group_rows["html"].to_pylist(), group_rows["bytes"].to_pylist()
    )
    return [
        codec.decompress(html, size, asbytes=True).decode()
        for html, size in htmls_with_sizes
    ]


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    The text contains the article's blocks in page order, one per line, and is empty if there is no article or
    the HTML is null. Pages without a parseable host are treated as one host. Duplicate rows are preserved, but
    are extracted only once and get the same text. Other columns are ignored. Empty input produces empty output.
    """
    host = F.regexp_extract(F.lower(text_or_empty("url")), _HOST, 1)
    page_key = F.xxhash64("page_id", "url").alias("address")
    keyed_pages = pages.select(
        "page_id",
        "url",
        valid_utf8_text("html").alias("html"),
        host.alias("host"),
        page_key,
    )
    distinct_pages = deduplicate_with_counts(keyed_pages, "address").drop("address")
    groups_needed = F.greatest(
        F.count("*") / config.group_pages,
        F.sum(F.octet_length("html")) / config.group_bytes,
    )
    host_stats = stage_side_table(
        distinct_pages.groupBy("host").agg(
            groups_needed.alias("needed"), F.max("twins").alias("twins")
        ),
        "hosts",
    )
    total_groups_needed, max_copies = host_stats.agg(
        F.zeroifnull(F.sum("needed")), F.zeroifnull(F.max("twins"))
    ).first()
    large_hosts = host_stats.filter(F.col("needed") > 1).select(
        "host", F.ceil("needed").alias("groups")
    )
    with_group_count = join_lookup(distinct_pages, large_hosts, "host").fillna(
        1, "groups"
    )
    with_group = with_group_count.withColumn(
        "group", F.pmod(F.xxhash64("page_id", "url", "html"), F.col("groups"))
    )
    grouped_pages = with_computed_columns(
        with_group, F.col("html"), "html binary, bytes bigint", _compress_html
    )
    num_partitions = max(
        math.ceil(total_groups_needed / GROUPS_PER_TASK),
        get_shuffle_partitions(pages.sparkSession),
    )
    # The counts are not materialized: within one plan, all passes over the pages reuse the same shuffle.
    host_counts = compute_host_counts(
        grouped_pages,
        lambda group_rows: _build_prefixes(
            _decompress_html(group_rows), config.min_tokens
        ),
        num_partitions,
    )

    def extract_texts(group_rows: pa.Table, parcels: pa.Table) -> pa.Table:
        texts = extract_group(
            _decompress_html(group_rows),
            config,
            HostCounts(parcels) if len(parcels) else None,
        )
        return group_rows.select(["page_id", "url", "twins"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    schema = grouped_pages.select("page_id", "url", "twins").schema.add(
        "text", "string"
    )
    extracted = (
        group_by_host_part(grouped_pages, "group", num_partitions)
        .cogroup(group_by_host_part(host_counts, "group", num_partitions))
        .applyInArrow(extract_texts, schema)
    )
    partition_columns = (
        ["page_id", "url", "text"] if max_copies > COPIES_PER_RUN else []
    )
    return replicate_rows(extracted, "twins", "twin", partition_columns).drop(
        "twins", "twin"
    )
