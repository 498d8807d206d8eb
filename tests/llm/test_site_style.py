"""Tests for main text extraction, using synthetic sites with known article text."""

import html
import random
import re

import pytest

from acrewise.llm import queries
from acrewise.llm.page_tree import parse_page
from acrewise.llm.site_style import extract_main_text
from acrewise.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# {title} and {body} form the article. {fixed} is constant across a site; {varied} differs per page.
UNMARKED_TEMPLATES = [
    """<div class=k1><p>{fixed} {fixed} {fixed}</p></div><div class=k2><h1>{title}</h1>
    <div class=q>Posted on {no} May, read {no} times</div>{body}<p class=z>Sign up!</p></div>""",
    "<div><p>{fixed}</p></div><div><h1>{title}</h1>{body}</div><div><p>{varied}</p></div>",
    """<table><tr><td><a href=a>{varied}</a><td><h1>{title}</h1>{body}<td>{fixed}
    <tr><td>{fixed}</table>""",
    """<div id=top><h1>The site</h1></div><div id=page-{no}><div class=a><h1>{title}</h1></div>
    <div class=b>{body}<ul><li><a href=x>{varied}</a></ul></div><div class=c><div class=d>
    <b>Reader</b><p>{varied}</div><div class=d><p>{varied} too</div></div></div>""",
    "<div><p>We use biscuits.<h1>{title}</h1>{body}<p>Copyright 200{no} by the site</div>",
    """<div class=w><header><h1>{title}</h1></header><div class=x>{body}</div><div class=y>{fixed}
    </div></div><div class=v><p>{varied}</div>""",
    "<div><h1>{title}</h1>{body}</div><div>"
    + "".join(f"<p>{n} {{varied}}" for n in "abcdefghij"),
    "<div class=t><h1>The site</h1></div><div class=w><h2>{title}</h2><div class=b>{body}</div>",
    "<div class={hashed}><h1>{title}</h1>{body}<div class=x{hashed}>{fixed}</div></div>",
    "<div class=z><p>{varied}</div><h1>{title}</h1>{body}<div class=f>{fixed}</div>",
]
MARKED_TEMPLATES = [
    """<header><h1>{varied}</h1></header><nav>{varied}</nav><main><article><header><h1>{title}</h1>
    </header><div class=adSlot>{varied}</div><section>{body}</section><footer>{varied}</footer>
    <section id=comments><article><p>{varied} {fixed} {fixed}</p></article></section></article>
    </main><aside><p>{fixed}</aside><form><label>{varied}</label><button>Send</button></form>""",
    """<body class=has-sidebar><form><div class="layout-sidebar">
    <div class=cookie-bar>{varied}</div><div class="post has-comments">
    <h1 class=t>{title}</h1>{body}<p hidden>{varied}</p></div></div>""",
]
LABELLED_TEMPLATES = [
    """<article><h1>{title}</h1>{body}<section><h3>Comments</h3><div><b>Reader</b><p>{varied}</div>
    </section></article>""",
    """<div><h1>{title}</h1>{body}<div class=x><div class=h>{no} responses</div><div class=y>
    <p>{varied}</div></div></div>""",
    "<div><h1>{title}</h1>{body}<h3>Comments ({no})</h3><div class=y><p>{varied}</div></div>",
    "<div><h1>{title}</h1>{body}<div class=y><p>{varied}</p><a href=r>Reply</a></div></div>",
    "<article><h1>{title}</h1>{body}<div><small>Advertisement</small><p>{varied}</div></article>",
    """<article><h1>{title}</h1><span class=ad>{varied}</span>{body}<div role=alert>{varied}</div>
    <a class=share href=x>{varied}</a><ol class=commentlist><li>{varied}</ol></article>""",
    """<div class=post><header><h1><a href=x>{title}</a></h1><div class=share>{varied}</div>
    </header><div class=b>{body}</div></div>""",
]
WRAPPED_TEMPLATES = [
    "<form><div class=layout-sidebar><div><h1>{title}</h1>{body}</form><div class=f>{varied}</div>",
    "<form><div class=a><h2>{title}</h2>{body}</div></form>",
    """<div class=content-sidebar-wrap><div class=content><h2>{title}</h2>{body}</div>
    <div class=sidebar><p>{varied}</div></div>""",
    """<div class=layout-sidebar><div><h1>{title}</h1>{body}</div></div>
    <div id=comments><p>{long}</div>""",
    "<table><tr><td><a href=x>{varied}</a><td><b>{title}</b><br><br>{lines}<td>{varied}</table>",
]
# Unlabelled comment threads that are longer than the article.
THREAD_TEMPLATES = [
    "<div class=b><h1>{title}</h1>{body}</div><div class=s><ol><li>{long}<li>{long} too</ol></div>",
    """<div class=w><h1>{title}</h1><div class=b>{body}</div></div><div class=s><div class=k>
    <p>{long}</div><div class=k><p>{long} too</div></div>""",
    """<div class=w><h1>{title}</h1><div class=b>{body}</div><div><div><p>{long}</div><div>
    <p>{long} too</div></div></div>""",
]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices("aeioustné", k=5)) for _ in range(n_words))


def make_site_pages(
    template: str, host: str, n_pages: int
) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML, article text) tuple for each page of a synthetic site."""
    rng, pages = random.Random(host), []
    fixed = random_sentence(rng, 60)
    for page_index in range(n_pages):
        title = random_sentence(rng, 4)
        varied = random_sentence(rng, 12)
        paragraphs = [
            f"{random_sentence(rng, 25)} <&>" for _ in range(rng.randrange(1, 5))
        ]
        body = "\n".join(f"<p> {html.escape(text)}</p>" for text in paragraphs)
        markup = template.format(
            title=title,
            body=body,
            lines="<br><br>".join(map(html.escape, paragraphs)),
            fixed=fixed,
            varied=varied,
            long=" ".join([varied] * 20),
            hashed=f"c{page_index}{chr(ord('a') + page_index)}",
            no=page_index,
        )
        pages.append(
            (f"https://{host}/{page_index}", markup, "\n".join([title, *paragraphs]))
        )
    return pages


def assert_extracts_main_text(spark, pages: list[tuple]) -> None:
    rows = [(i // 2 or None, *page) for i, page in enumerate(pages)]
    df = with_clashing_columns(
        make_documents(spark, [row[:3] for row in rows], schema=PAGE_SCHEMA)
    )
    assert_same_rows(
        extract_main_text(df), [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_entropy_detects_boilerplate_without_semantic_markup(spark, shuffled):
    sites = [
        make_site_pages(template, f"s{i}.example", 8)
        for i, template in enumerate(UNMARKED_TEMPLATES)
    ]
    assert_extracts_main_text(spark, [page for pages in sites for page in pages])


def test_extracts_article_spanning_multiple_containers(spark):
    template = """<div class=w><h1>{title}</h1><div class=l>{title} lead</div><div>{body}</div>
    <div class=p>{fixed}</div><ul><li>{title} item</ul><div><p>{title} end</div></div>"""
    pages = []
    for url, markup, text in make_site_pages(template, "parts.example", 6):
        title, body = text.split("\n", 1)
        pages.append(
            (url, markup, f"{title}\n{title} lead\n{body}\n{title} item\n{title} end")
        )
    assert_extracts_main_text(spark, pages)


def test_templates_are_learned_per_host(spark):
    pages = make_site_pages(UNMARKED_TEMPLATES[0], "one.example", 4)
    rows = [
        (i, f"http://host{i}.example/", markup)
        for i, (_, markup, _) in enumerate(pages)
    ]
    result = extract_main_text(
        make_documents(spark, rows, schema=PAGE_SCHEMA)
    ).collect()
    assert all(row.text != pages[row.page_id][2] for row in result)


def test_removes_marked_boilerplate_regardless_of_variation_or_site_size(spark):
    sites = [
        make_site_pages(template, f"s{i}-{n_pages}.example", n_pages)
        for i, template in enumerate(MARKED_TEMPLATES)
        for n_pages in (1, 2, 9)
    ]
    assert_extracts_main_text(spark, [page for pages in sites for page in pages])


@pytest.mark.parametrize(
    ("templates", "site_sizes"),
    [
        (LABELLED_TEMPLATES, (1, 2, 9)),
        (WRAPPED_TEMPLATES, (1, 2, 9)),
        (THREAD_TEMPLATES, (9,)),
    ],
    ids=["labelled furniture", "wrapped articles", "long threads"],
)
def test_distinguishes_articles_from_other_varying_text(spark, templates, site_sizes):
    sites = [
        make_site_pages(template, f"s{i}-{n_pages}.example", n_pages)
        for i, template in enumerate(templates)
        for n_pages in site_sizes
    ]
    assert_extracts_main_text(spark, [page for pages in sites for page in pages])


def test_preserves_article_content_that_resembles_boilerplate(spark):
    endings = [
        ("<h2>Comments</h2><p>on the text</p>", "Comments\non the text"),
        ("<div>Advertisement</div><p>goes on</p>", "goes on"),
        ("<table><tr><th>Comments<tr><td>none</table>", "Comments\nnone"),
        ("<pre><code><span class=comment># why</span></code></pre>", "# why"),
        ("<p>a <span class=related>kindred</span> word</p>", "a kindred word"),
    ]
    pages = []
    for i, (ending, expected_ending) in enumerate(endings):
        template = "<article><h1>{title}</h1>{body}" + ending
        [(url, markup, text)] = make_site_pages(template, f"s{i}.example", 1)
        pages.append((url, markup, f"{text}\n{expected_ending}"))
    assert_extracts_main_text(spark, pages)


@pytest.mark.parametrize("tag", ["div", "section"])
def test_extracts_article_split_by_an_ad(spark, tag):
    template = """<main><h1>{title}</h1><X id=one>{body}</X><div class=ad>{varied}</div>
    <X id=two>{body}</X></main>""".replace("X", tag)
    pages = make_site_pages(template, "split.example", 5)
    assert_extracts_main_text(
        spark, [(*page, text + text[text.index("\n") :]) for *page, text in pages]
    )


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    pages, [single_page] = make_site_pages(
        UNMARKED_TEMPLATES[0], "a.example", 5
    ), make_site_pages("{body}", "b.example", 1)
    duplicate_page = (*single_page[:2], single_page[2].partition("\n")[2])
    assert_extracts_main_text(
        spark, [*pages, *pages[:1] * 200, duplicate_page, duplicate_page]
    )


def test_boilerplate_only_page_produces_empty_text(spark):
    pages = make_site_pages(
        "<div class=a><h1>{title}</h1>{body}</div><div class=f>{fixed}", "a.example", 8
    )
    url, markup, _ = pages[0]
    assert_extracts_main_text(
        spark, [*pages, (url, markup[markup.index("<div class=f>") :], "")]
    )


def test_prefers_repeated_article_over_varying_sidebar(spark):
    [(url, markup, text)] = make_site_pages(
        "<div class=a><h1>{title}</h1>{body}</div>", "a.example", 1
    )
    sidebars = (
        f"<div class=s><p>{teaser}</div>" for teaser in ("one teaser", "another teaser")
    )
    assert_extracts_main_text(
        spark, [(url, markup + sidebar, text) for sidebar in sidebars]
    )


def test_handles_edge_case_pages(spark):
    long_text = "word " * 200_000
    cases = [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("<div>" * 3000 + "deep", "deep"),
        (f"<article><p>{long_text}<p>end", f"{long_text.strip()}\nend"),
        (
            "<![if x]><![?]></p></div><p>a < b &#x1F600; &nonsense;<p",
            "a < b 😀 &nonsense;",
        ),
    ]
    pages = [(f"//odd{i}.example", *case) for i, case in enumerate(cases)]
    assert_extracts_main_text(
        spark, [*pages, *((None, *case) for case in cases), ("", "<p>x", "x")]
    )


def test_empty_input_produces_no_rows(spark):
    assert_extracts_main_text(spark, [])


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<title>t</title><style>p{}</style><script>'</p>'</script><!-- c -->a", ["a"]),
        (
            "<p><b>one<br><p>t<i>w</i>o\n &amp;&nbsp; x</p>three",
            ["one", "two & x", "three"],
        ),
        ("<a name=top>a&#" + "9" * 5000 + ";", ["a\N{REPLACEMENT CHARACTER}"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        ("<p>a<br>b</p><div>c<br/>d</div>", ["a b", "c", "d"]),
        (
            "<p>a<span style='display: none'>b<div>c</div></span>d<svg><g>e</g></svg>",
            ["ad"],
        ),
        ("<p hidden>a<p>b<a href=x>c<div>d</a>e</div>", ["bc", "de"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parser_returns_visible_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_page_articles_query_returns_exact_article_text(spark, data_dir):
    expected = []
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, data_dir), expected)
