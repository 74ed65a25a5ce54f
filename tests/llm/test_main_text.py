"""All HTML pages in this module, including the malformed ones, are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import reports
from modelyard.llm.html_blocks import parse_page
from modelyard.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import (
    collect_sorted_by_id,
    preserves_conflicting_columns,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def make_paragraph(subject):
    return " ".join(
        [
            f"The {subject} was the first thing that they saw when the road came out of the woods."
        ]
        * 3
    )


BLOCKS = [
    "A Title",
    make_paragraph("river"),
    "Short one.",
    "Further on",
    make_paragraph("mill"),
    "an item",
    "The end.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</ul><p>{}</p>".format(
    *BLOCKS
)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
COMMENTS = f"<div><p>{make_paragraph('comment')}</p></div>" * 4
NOTICE = make_paragraph("notice")
ADVERT = "<div class='ad'>Buy it</div><p hidden>Unseen"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}<footer>Tags</footer></article>"
    f"<section id=comments><article>{COMMENTS}</article></section></main><aside>{NOTICE}</aside><footer>Legal</footer>",
    "named": f"<div class='page with-sidebar'><div class=cookieBar>{NOTICE}</div>{MENU}<div>{BODY}{'<p> ' * 3}</div>"
    "<div class=sidebar>Weather</div></div>",
    "nameless": f"<div class=a>{NOTICE}</div><div class=b>{MENU}</div><div class=c>{BODY}</div>"
    f"<div class=d>{COMMENTS}</div><div class=e>Imprint</div>",
    "classless": f"<div>{MENU}</div><div>{BODY}</div><div><p>&copy; Somebody</div><h3>4 Comments</h3>{COMMENTS}",
    "only ids": f"<div id=top><p>{NOTICE}</div><div id=mid>{BODY}</div><div id=low><p>{NOTICE}</div>",
    "table": f"<table><tr><td class=l>{MENU}<td class=m>{BODY}<tr><td>&copy; Somebody</table>",
    "flat": f"<div>Welcome</div>{MENU}{BODY}{MENU}<div>Imprint</div>",
    "in a form": f"<form><input value='a>b'>{MENU}<div>{BODY}</div><button>Send</button></form>",
    "interrupted": f"<article>{BODY.replace('<p>', ADVERT + '<p>')}<h3>More</h3>{MENU}</article>",
    "tagged": f"<header><h1>Site</h1></header><article class='post tag-cookies has-comments'>{BODY}</article>",
    "wrapped": f"<header><h1>Site</h1></header><div class=content-sidebar-wrap><main>{BODY}</main>"
    f"<aside>{NOTICE}</aside></div>",
    "article header": "<article><header>"
    + BODY.replace("</h1>", "</h1><p>By somebody</header>")
    + "</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n") == BLOCKS


def test_keeps_paragraph_that_mentions_copyright():
    paragraph = make_paragraph("river") + " Its picture is © a neighbour."
    assert (
        extract_page_text(f"<div><p>{paragraph}<p>Copyright © Somebody</div>")
        == paragraph
    )


def test_short_block_is_classified_by_adjacent_blocks():
    content = f"<div>{make_paragraph('river')}</div>"
    keywords = "<div>" + "cheap flights hotels " * 9 + "</div>"
    page = f"{content}<div>between good</div>{content}{MENU}<div>between bad</div>{keywords}{content}"
    assert extract_page_text(page).split("\n") == [
        make_paragraph("river"),
        "between good",
        make_paragraph("river"),
        make_paragraph("river"),
    ]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "a<b>b</b>\n\t c&nbsp;&amp;lt; &#233;&#x1F600; 1 < 2",
            ["ab c &lt; é\U0001f600 1 < 2"],
        ),
        ("a<br>b<BR/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<script>x="</p><!--"</SCRIPT >a<!-- <p>b -->c<svg/>d<svg><text>e</text></svg>',
            ["acd"],
        ),
        (
            "<p title='>'>a</span></div><p style='display: none'>b<p>c<!-- open",
            ["a", "c"],
        ),
        ("a&#" + "9" * 5000 + ";<script>open", ["a\ufffd"]),
    ],
    ids=range(5),
)
def test_html_parsing_matches_browser_behavior(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


HTML_FRAGMENTS = """<p> </p> <div> </div> <article> </article> <main> <nav> <header> <h1> </h1> <li> <td> <br> </a>
    < > " word &copy;"""


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", "<a href=x>", make_paragraph("river")]
        ),
        max_size=25,
    )
)
def test_arbitrary_html_yields_subsequence_of_blocks(fragments):
    source = "".join(fragments)
    blocks = iter(block.text for block in parse_page(source).blocks)
    assert all(line in blocks for line in extract_page_text(source).splitlines())


def test_handles_edge_case_and_very_long_pages(spark):
    sources = [
        None,
        "",
        MENU,
        "Bare text",
        "<article><p>Tiny.",
        "<div>" * 30_000 + "<article>" + "<p><b>Line" * 30_000,
    ]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", enumerate(sources)), "text"
    )
    rows = collect_sorted_by_id(extract_main_text(pages))
    assert preserves_conflicting_columns(rows)
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        "Bare text",
        "Tiny.",
        "\n".join(["Line"] * 30_000),
    ]


def test_sample_page_text_matches_article_element(spark, medium_dir):
    def extract_article_text(source):
        parts = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(medium_dir, "pages")
    }
    rows = reports.page_texts(spark, medium_dir).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in rows} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
