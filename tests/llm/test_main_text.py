"""All pages in these tests are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.llm import rows as row_helpers
from fraudlens.llm.main_text import BoilerplateConfig, extract_group, extract_main_text
from fraudlens.llm.markup import parse_page
from fraudlens.llm.suffixes import token_page_frequencies
from tests.comparison import assert_same_rows
from tests.llm.texts import make_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LINKS = "".join(f'<a href="/{i}">{make_text(i, 2)}</a> | ' for i in range(6))
NOTICE = make_text("notice", 25)
ABOUT = make_text("about", 150)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>
        {opening}<div class="ad-slot">{advert}</div>{rest}<p>{notice}</p><footer>{advert}</footer>
        <article><p>{comment}</p></article></article></main><aside><p>{about}</p></aside><form>{advert}</form>""",
    "named": """<div class="page has-sidebar"><div id="mainMenu">{links}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{opening}{rest}</div></div><div id="comments"><p>{comment}</p></div>
        <div class="cookie-banner">{notice}</div></div>""",
    "nameless": """<div class="q1">{links}</div><div class="q2"><p>{about}</p></div><div class="q3"><h1>{title}</h1>
        {opening}<div class="q4">Advertisement</div>{rest}<div class="q5">{notice}</div></div><div class="q6">
        <h3>Readers say</h3><div class="q7"><b>{advert}</b><p>{comment}</p></div></div><div>{advert}</div>""",
    "sections": """<form><div>{links}</div><h1>{title}</h1><div class="t">{opening}</div><div class="u">{notice}</div>
        <div class="t">{rest}</div><div><p>{about}</p></div></form>""",
    "parts": """<div>{links}</div><div><h1>{title}</h1><div class="a">{opening}</div><div class="b">{rest}</div>
        <div class="c"><p>Join in</p><p>{comment}</p></div></div><div>{advert}</div><p>{notice}</p>""",
    "afterword": """<h1>{title}</h1><article>{opening}{rest}<h2>3 Comments</h2><div><p>{advert}</p></div></article>""",
    "table": """<table><tr><td>{links}<td><h2>{title}</h2>{opening}{rest}<td><p>{about}<p>{advert}
        <tr><td>{notice}</table>""",
}


def page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    title = make_text(f"title {seed}", 6)
    paragraphs = [
        make_text(f"{seed} {i}", size) for i, size in enumerate((40, 3, 30, 2))
    ]
    html_paragraphs = [f"<p>{text}</p>" for text in paragraphs]
    parts = {"links": LINKS, "notice": NOTICE, "about": ABOUT}
    parts |= {
        "advert": make_text(f"ad {seed}", 8),
        "comment": make_text(f"comment {seed}", 90),
    }
    html = LAYOUTS[layout].format(
        title=title,
        opening="".join(html_paragraphs[:2]),
        rest="".join(html_paragraphs[2:]),
        **parts,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *paragraphs]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=20), max_size=5), st.integers(1, 7)
)
def test_suffix_array_matches_brute_force_search(streams, length):
    ngrams = [
        {tuple(stream[i : i + length]) for i in range(len(stream) - length + 1)}
        for stream in streams
    ]

    def max_page_frequency(stream, position):
        starts = range(
            max(position - length + 1, 0), min(position, len(stream) - length) + 1
        )
        return max(
            (
                sum(
                    tuple(stream[i : i + length]) in page_ngrams
                    for page_ngrams in ngrams
                )
                for i in starts
            ),
            default=1,
        )

    tokens = np.array(sum(streams, []), int)
    pages = np.repeat(np.arange(len(streams)), list(map(len, streams)) or 0)
    expected = [
        max_page_frequency(stream, position)
        for stream in streams
        for position in range(len(stream))
    ]
    assert token_page_frequencies(tokens, pages, length).tolist() == expected


def test_parses_blocks_from_malformed_html():
    html = """<!DOCTYPE html><script>x = "</p><p>no"</script><!-- <p>no -->
        <P title='a>b'> One <b>t</b>wo\n &amp;lt; &#x1F642;
        <p><i>a < b<br>c<ul><li>d<li hidden>no<li>e</i>f</ul></span><button>no</button>g<div style="display: none">no"""
    assert [block.text for block in parse_page(html).blocks] == [
        "One two &lt; 🙂",
        "a < b",
        "c",
        "d",
        "ef",
        "g",
    ]


HTML_FRAGMENTS = '< > / p td div h1 page a x y &# " = <p> <td> </ <h1> <div> </div> <nav> <article> </article>'.split()


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10).map("".join))
def test_extraction_handles_arbitrary_markup(html):
    assert len(extract_group([html, html[1:], ""], BoilerplateConfig())) == 3


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    htmls, articles = zip(*(page(layout, seed) for seed in range(1, 7)))
    assert extract_group(list(htmls), BoilerplateConfig()) == list(articles)


@pytest.mark.parametrize(
    ("opening", "closing"),
    [("<div><p>", "</p></div>"), ("<div>", "</div>"), ("", "<br><br>")],
)
def test_supports_alternative_paragraph_markup(opening, closing):
    htmls, articles = zip(*(page("nameless", seed) for seed in range(1, 7)))
    retagged_htmls = [
        html.replace("<p>", opening).replace("</p>", closing) for html in htmls
    ]
    assert extract_group(retagged_htmls, BoilerplateConfig()) == list(articles)


def test_unlabeled_boilerplate_is_not_detected_from_a_single_page():
    assert (
        "Advertisement"
        in extract_group([page("nameless", 1)[0]], BoilerplateConfig())[0]
    )


def test_duplicate_articles_and_shared_quotes_are_not_boilerplate():
    html, article = page("nameless", 1)
    last_paragraph = article.rpartition("\n")[2]
    quote = make_text("quote", 20)
    versions = [
        (html.replace(last_paragraph, ending), article.replace(last_paragraph, ending))
        for ending in "xyz"
    ]
    quote_pages = [
        [
            part.replace(make_text(f"{seed} 1", 3), quote)
            for part in page("nameless", seed)
        ]
        for seed in (2, 3, 4)
    ]
    pages = [
        *[(html, article)] * 30,
        *versions,
        *quote_pages,
        *(page("nameless", seed) for seed in range(5, 15)),
    ]
    assert extract_group([markup for markup, _ in pages], BoilerplateConfig()) == [
        text for _, text in pages
    ]


@pytest.mark.parametrize(
    ("group_pages", "broadcast_bytes"), [(1000, 10**7), (20, 10**7), (20, 0)]
)
def test_removes_notice_shared_by_two_pages_for_any_group_size(
    table, monkeypatch, group_pages, broadcast_bytes
):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", broadcast_bytes)

    def make_page_with_notice(seed, notice):
        html, article = page("nameless", seed)
        return html.replace("</h1>", f'</h1><div class="q8">{notice}</div>'), article

    pages = [
        (
            seed,
            "//big.example",
            *make_page_with_notice(seed, make_text(f"pair {seed // 2}", 20)),
        )
        for seed in range(120)
    ]
    # Duplicate pages count once, and notices on other hosts do not count.
    html, article = make_page_with_notice(500, unique_note := make_text("own note", 20))
    pages += [
        (key, "//big.example", html, article.replace("\n", f"\n{unique_note}\n", 1))
        for key in range(500, 510)
    ]
    pages += [
        (seed, "//other.example", *make_page_with_notice(seed, unique_note))
        for seed in range(600, 660)
    ]
    extracted_df = extract_main_text(
        table(PAGE_SCHEMA, [row[:3] for row in pages]),
        BoilerplateConfig(group_pages=group_pages),
    )
    assert_same_rows(extracted_df, [(key, url, text) for key, url, _, text in pages])


@pytest.mark.parametrize("group_pages", [1000, 20])
def test_preserves_lead_of_edited_versions_for_any_group_size(table, group_pages):
    def make_version(seed, word):
        html, article = page("nameless", seed)
        lead = make_text(f"lead {seed}", 12)
        longest_paragraph = make_text(f"{seed} 0", 40)
        parts = html.replace(
            "</h1>", f'</h1><p class="lead">{lead}</p>'
        ), article.replace("\n", f"\n{lead}\n", 1)
        return [
            part.replace(longest_paragraph, f"{longest_paragraph} {word}")
            for part in parts
        ]

    pages = [
        (key, "//big.example", *make_version(key // 2, ("today", "yesterday")[key % 2]))
        for key in range(120)
    ]
    extracted_df = extract_main_text(
        table(PAGE_SCHEMA, [row[:3] for row in pages]),
        BoilerplateConfig(group_pages=group_pages),
    )
    assert_same_rows(extracted_df, [(key, url, text) for key, url, _, text in pages])


@pytest.mark.parametrize("group_pages", [1000, 20])
def test_removes_dated_notice_for_any_group_size(table, group_pages):
    def make_page_with_notice(seed):
        (html, article), notice = page("nameless", seed), make_text(
            f"pair {seed // 2}", 20
        )
        return (
            html.replace("</h1>", f'</h1><div class="q8">{notice} day-{seed}</div>'),
            article,
        )

    pages = [
        (seed, "//big.example", *make_page_with_notice(seed)) for seed in range(120)
    ]
    extracted_df = extract_main_text(
        table(PAGE_SCHEMA, [row[:3] for row in pages]),
        BoilerplateConfig(group_pages=group_pages),
    )
    assert_same_rows(extracted_df, [(key, url, text) for key, url, _, text in pages])


@pytest.mark.parametrize("min_tokens", [5, 8])
def test_small_groups_match_single_suffix_array_result(table, min_tokens):
    rng = Random(3)
    config = BoilerplateConfig(min_tokens, template_share=0.05, group_pages=3)

    def make_block():
        words = rng.choices("abc", k=rng.randint(1, 14))
        return f"<p class='{rng.choice(['', '', 'lead'])}'>{' '.join(words)}"

    html_pool = [
        "".join(make_block() for _ in range(rng.randint(0, 7))) for _ in range(120)
    ]
    htmls = rng.choices(html_pool, k=240)
    extracted_df = extract_main_text(
        table(
            PAGE_SCHEMA,
            [(key, "//big.example", html) for key, html in enumerate(htmls)],
        ),
        config,
    )
    assert_same_rows(
        extracted_df.drop("url"), list(enumerate(extract_group(htmls, config)))
    )


def test_heavily_duplicated_row_is_extracted_without_partition_skew(
    spark, table, many_tasks
):
    pages = [(seed, "//big.example", *page("nameless", seed)) for seed in range(1, 9)]
    key, url, html, article = pages[0]
    duplicates_df = spark.range(4000).select(F.lit(key), F.lit(url), F.lit(html))
    extracted_df = extract_main_text(
        table(PAGE_SCHEMA, [row[:3] for row in pages]).union(duplicates_df)
    )
    rows = extracted_df.withColumn("task", F.spark_partition_id()).collect()
    expected = Counter((*row[:2], row[3]) for row in pages) + Counter(
        {(key, url, article): 4000}
    )
    assert Counter(row[:3] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 0.5 * len(rows)


def test_handles_large_host_edge_cases_and_conflicting_columns(table):
    pages = [
        (seed, f"https://WWW.big.example:80/{seed}", *page("nameless", seed))
        for seed in range(1, 200)
    ]
    long_text = make_text(1, 200_000)
    edge_cases = [
        (None, None, None, ""),
        (300, "::", "", ""),
        (301, "//x.example", "<nav>menu</nav>", ""),
    ]
    edge_cases += [
        (302, "https://y.example", "<div>" * 20_000 + long_text, long_text),
        pages[0],
    ]
    df = with_conflicting_columns(
        table(PAGE_SCHEMA, [row[:3] for row in pages + edge_cases]),
        "host",
        "text",
        "group",
    )
    extracted_df = extract_main_text(df, BoilerplateConfig(group_pages=40))
    assert_same_rows(
        extracted_df, [(key, url, text) for key, url, _, text in pages + edge_cases]
    )
    assert extract_main_text(df.limit(0)).count() == 0
