import html
import re

import pytest

from crashline.llm.html_extraction import extract_main_text
from crashline.llm.page_layout import PageLayout
from crashline.llm.queries import main_texts
from crashline.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import make_df, values

LONG_BOILERPLATE = make_prose("furniture", 200)
STORY = make_prose("story", 40)
COMMENT_THREAD = "".join(
    f'<div class="d"><b>reader {i}</b><p>{make_prose(i, 40)}</div>' for i in range(6)
)

# Synthetic HTML pages mapped to their expected main text.
PAGES = {
    "<article><h1>Title</h1><p><b>one<br><p>t<i>w</i>o \n &amp;&nbsp;&#x41;&lt;</p></article>": "Title\none\ntwo & A<",
    f"<title>{LONG_BOILERPLATE}</title><script>'</p>{LONG_BOILERPLATE}'</script><style>p{{}}</style><!-- {LONG_BOILERPLATE} --><p>kept": "kept",
    f"<header>{LONG_BOILERPLATE}</header><nav>{LONG_BOILERPLATE}</nav><main>kept</main><aside>{LONG_BOILERPLATE}</aside><footer>{LONG_BOILERPLATE}": "kept",
    f'<div class="cookieNotice">{LONG_BOILERPLATE}</div><div><p>kept</div><div id="comments"><article>{LONG_BOILERPLATE}</article>': "kept",
    f'<article>a<div class="ad-2">{LONG_BOILERPLATE}</div>b<form>{LONG_BOILERPLATE}</form><span class="share">x</span></article>': "a\nb",
    f'<div class="has-sidebar"><p>a<p hidden>{LONG_BOILERPLATE}<p style="display: none">{LONG_BOILERPLATE}<p class="lead shadow">b': "a\nb",
    f"<article><header><h1>Title</h1></header><div><div><div><p>{LONG_BOILERPLATE}</div></div></div></article>": f"Title\n{LONG_BOILERPLATE}",
    "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table></article>": "a\nb\nc\nd\ne\nf",
    f'<div><a href="/">{make_prose(1, 20)}</a></div><section><p>{make_prose(2, 20)}</p></section>': make_prose(
        2, 20
    ),
    '<form><nav>menu</nav><div id="content"><p>kept</p></div></form>': "kept",
    "<nav>menu</nav><article></article><footer><p>small print</p></footer>": "",
    f'<a href="#">Skip</a><div class="left-sidebar"><div><h1>Title</h1><p>{LONG_BOILERPLATE}</div></div>': f"Title\n{LONG_BOILERPLATE}",
    f'<div><h1>Title</h1><div class="x9ad3f"><p>{LONG_BOILERPLATE}</div><ul><li><a>one</a><li><a>two</a></ul>': f"Title\n{LONG_BOILERPLATE}",
    # An article body split across containers, and teasers with similar markup.
    f'<div class="story">{LONG_BOILERPLATE}</div><div class="ad">buy</div><div class="story">end</div><div>x': f"{LONG_BOILERPLATE}\nend",
    f'<div class="post"><h1>Title</h1><p>{STORY}</div><div class="post"><p>teaser</div>': f"Title\n{STORY}",
    # Headlines outside the body container, and site names marked up as headlines.
    f'<h1>Title</h1><div class="content"><p>{STORY}</div><div>small print</div>': f"Title\n{STORY}",
    f'<div class="post-header"><h1>Title</h1></div><div class="post-body"><p>{STORY}': f"Title\n{STORY}",
    f'<div class="post"><h2>Title</h2><div class="entry"><p>{STORY}': f"Title\n{STORY}",
    f'<div><h1><a href="/">Site</a></h1></div><div><p>{STORY}': STORY,
    f"<header><h1>Site</h1></header><div><p>{STORY}": STORY,
    f"<div><h1>Site</h1></div><div><h2>Title</h2><p>{STORY}": f"Title\n{STORY}",
    # Comment sections without an identifying CSS class.
    f'<div><div class="b"><h1>Title</h1><p>{STORY}</div><div class="c">{COMMENT_THREAD}': f"Title\n{STORY}",
    f"<main><article><h1>Title</h1><p>{STORY}</article><div><p>{LONG_BOILERPLATE}<p>{LONG_BOILERPLATE}": f"Title\n{STORY}",
    f"<main><p>{STORY}</p><section><h3>2 Comments</h3><p>{LONG_BOILERPLATE}<p>{LONG_BOILERPLATE}": STORY,
    f'<article><p>{STORY}<section><article>{LONG_BOILERPLATE}</article></section><p itemprop="comment">nice': STORY,
    # Article content that could be mistaken for boilerplate.
    "<div><div>a<br>verse</div><div>in<br>three</div><div>short<br>parts</div>": "a\nverse\nin\nthree\nshort\nparts",
    '<article><p>a<h2 id="related-work">Related work</h2><p>b<h2>Comments</h2><p>c': "a\nRelated work\nb\nComments\nc",
    '<article><pre>x = 1 <span class="comment"># one</span></pre></article>': "x = 1 # one",
    "plain </b></div> text": "plain text",
    "<div>" * 20_000 + "deep": "deep",
}


def pages(spark, *rows):
    return make_df(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def make_site_page(page_number: int, story: str, comments: str) -> str:
    return f'<div class="wrap"><div class="text-{page_number}"><p>{story}</div><div class="talk"><p>{comments}</div></div>'


@pytest.mark.parametrize(("page", "expected"), PAGES.items(), ids=range(len(PAGES)))
def test_extracts_main_text_from_single_page(page, expected):
    layout = PageLayout(page.encode())
    assert layout.text_of(layout.best_container()) == expected


@pytest.mark.parametrize("sizing", ["spark", "as_if_large"])
def test_host_consensus_overrides_page_heuristic(spark, request, sizing):
    request.getfixturevalue(sizing)
    misleading_page = make_site_page(99, "short story", LONG_BOILERPLATE)
    rows = [
        ("HTTPS://WWW.News.example:443/x", misleading_page),
        ("https://other.example/x", misleading_page),
        ("https://news.example/new-design", "<main>another template</main>"),
        *(
            (f"https://news.example/{i}", make_site_page(i, make_prose(i), "nice"))
            for i in range(20)
        ),
    ]
    result = values(
        extract_main_text(pages(spark, *rows)),
        "page_id",
        "text",
        "content_path",
        "by_consensus",
    )
    assert len(result) == 23 and result[:4] == [
        (0, "short story", "/div.wrap/div.text-*", True),
        (1, LONG_BOILERPLATE, "/div.wrap/div.talk", False),
        (2, "another template", "/main", False),
        (3, make_prose(0), "/div.wrap/div.text-*", True),
    ]


@pytest.mark.parametrize("sizing", ["spark", "as_if_large"])
def test_consensus_is_computed_per_host_template(spark, request, sizing):
    request.getfixturevalue(sizing)
    rows, expected = [], []
    for template_index, template in enumerate("abcdefghijkl"):
        for story, comments in [
            ("short story", LONG_BOILERPLATE),
            *((make_prose(i), "nice") for i in range(template_index + 2)),
        ]:
            expected.append((len(rows), story, True))
            rows.append(
                (
                    f"http://a.example/{len(rows)}",
                    f'<div class="{template}">{make_site_page(0, story, comments)}',
                )
            )
    assert (
        values(
            extract_main_text(pages(spark, *rows)), "page_id", "text", "by_consensus"
        )
        == expected
    )


def test_single_page_without_containers_does_not_form_consensus(spark):
    rows = [
        ("http://a.example", page)
        for page in ("plain text", f"<main>{STORY}</main><div>small print</div>")
    ]
    result = values(
        extract_main_text(pages(spark, *rows)), "page_id", "text", "by_consensus"
    )
    assert result == [(0, "plain text", False), (1, STORY, False)]


def test_distinguishes_classless_table_cells_by_position(spark):
    texts = [
        ("short story", LONG_BOILERPLATE),
        *((make_prose(i), "nice") for i in range(3)),
    ]
    rows = [
        (
            "http://a.example",
            "<table><tr><td>about us<td>{}<td>{}</table>".format(*pair),
        )
        for pair in texts
    ]
    assert values(extract_main_text(pages(spark, *rows)), "text") == sorted(
        story for story, _ in texts
    )


def test_tied_vote_falls_back_to_page_heuristic(spark):
    rows = [
        ("http://a.example", make_site_page(0, *texts))
        for texts in [("story", LONG_BOILERPLATE), (LONG_BOILERPLATE, "chatter")] * 2
    ]
    assert (
        values(extract_main_text(pages(spark, *rows)), "text") == [LONG_BOILERPLATE] * 4
    )


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = make_prose(1, 200_000)
    rows = [
        {},
        (1, "nonsense", ""),
        *[(2, None, "<p>twice")] * 2,
        (3, "http://a.example", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"]), "text")
    )
    assert_conflicting_columns_preserved(result_df)
    assert values(result_df, "page_id", "text") == [
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, long_text),
        (None, ""),
    ]
    assert extract_main_text(pages(spark)).isEmpty()


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_stored_rows(sample_dir, "pages")
    }
    expected = sorted((page_id, text, len(text)) for page_id, text in texts.items())
    assert (
        values(main_texts(spark, sample_dir), "page_id", "text", "n_chars") == expected
    )
