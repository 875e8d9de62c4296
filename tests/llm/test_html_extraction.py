"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import math
import random
import re

import pytest

from laketrail.llm.html_extraction import (
    extract_main_text,
    extract_main_blocks,
    find_noisy_nodes,
    build_style_trees,
)
from laketrail.llm.html_pages import Page
from laketrail.llm.queries import main_texts
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import random_text, sample_rows, with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
SLOGAN = "The finest news from the valley, every day since the mill was built"


def unmarked_page(title, paragraphs, visitors):
    """Build a page with no tag or class that distinguishes the boilerplate from the article."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div><div>{SLOGAN}</div><div><h2>{title}</h2>{body}<div>Tell your friends</div></div>"
        f"<div><div>{visitors} visitors. All our pages are printed on recycled pixels.</div>{title[:3]}</div></div>"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;\n\t b&#33; <b>c</b>d<p>e<br>f", ["a & b! cd", "e f"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>&lt;p&gt; 1 < 2",
            ["<p> 1 < 2"],
        ),
        (
            '<p title="a > b" data-x=it\'s>kept</i></div><p hidden>no<p style="display: none">no<p>too',
            ["kept", "too"],
        ),
        (
            "<nav>n</nav><div class='top-ad'>x</div>a<ul><li>b<li>c</ul><form>f</form><footer>z",
            ["a", "b", "c"],
        ),
        (
            "<div>out</div><article><header><h1>h</h1></header>a<div id=comments><p>c</div></article>",
            ["h", "a"],
        ),
        (
            "<form><div class='has-sidebar'><h1>h</h1><p>long text</div><aside>s</aside></form>",
            ["h", "long text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div><p><a href=/y>a link</a><button>Go",
            ["a link"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<p>cut off <a href='x",
            ["a", "b", "c", "d", "cut off"],
        ),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=[
        "blocks",
        "raw",
        "broken",
        "furniture",
        "article",
        "wrapper",
        "links",
        "table",
        "deep",
    ],
)
def test_extracts_main_blocks_using_markup_only(page, expected):
    assert extract_main_blocks(Page(page, root=1), noisy=()) == expected


def test_detects_boilerplate_per_host(frame, any_size):
    rng, rows, expected = random.Random(1), [], {}
    for page_id in range(12):
        blocks = [
            random_text(rng, 4),
            *(random_text(rng, 30) for _ in range(1 + page_id % 3)),
            "A line that all articles quote",
        ]
        url = f"http{'s' * (page_id % 2)}://Valley.example:80/{page_id}"
        rows.append(
            (page_id, url, unmarked_page(blocks[0], blocks[1:], visitors=page_id * 37))
        )
        expected[page_id] = "\n".join(blocks)
    rows += [(100 + i, "http://valley.example/copy", rows[0][2]) for i in range(30)]
    expected |= {100 + i: expected[0] for i in range(30)}
    rows.append((200, "http://hills.example/", f"<div><div>{SLOGAN}</div></div>"))
    expected[200] = SLOGAN
    assert (
        dict(collect_rows(extract_main_text(frame(SCHEMA, rows)), "page_id", "text"))
        == expected
    )


def test_removes_boilerplate_from_small_section_of_large_host(frame):
    rng = random.Random(3)
    articles = [
        [random_text(rng, 4), random_text(rng, 30), random_text(rng, 30)]
        for _ in range(12)
    ]
    other_texts = [random_text(rng, 20) for _ in range(1300)]
    pages = [
        unmarked_page(title, paragraphs, visitors=7) for title, *paragraphs in articles
    ]
    pages += [f"<section><p>{text}</section>" for text in other_texts]
    rows = [
        (page_id, f"http://valley.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    expected = dict(enumerate([*map("\n".join, articles), *other_texts]))
    assert (
        dict(collect_rows(extract_main_text(frame(SCHEMA, rows)), "page_id", "text"))
        == expected
    )


def test_deep_tree_importance_matches_bottom_up_traversal(frame):
    rng, num_nodes = random.Random(4), 40
    parents = [
        None,
        *(max(0, node - rng.randint(1, 4)) for node in range(1, num_nodes)),
    ]
    rows = []
    chars = {}
    varying_chars = {}
    importance = {}
    for node in reversed(range(num_nodes)):
        children = [child for child in range(num_nodes) if parents[child] == node]
        own_chars = rng.randint(1, 99)
        styles = rng.randint(1, 3)
        presentation = rng.random()
        content = rng.random()
        chars[node] = own_chars + sum(chars[child] for child in children)
        varying_chars[node] = own_chars * content + sum(
            varying_chars[child] for child in children
        )
        mean = (
            own_chars * content
            + sum(chars[child] * importance[child] for child in children)
        ) / chars[node]
        weight = 0.9**styles if children else 1
        importance[node] = (1 - weight) * presentation + weight * mean
        rows.append(
            (
                0,
                node,
                parents[node],
                styles,
                chars[node],
                own_chars,
                presentation,
                content,
            )
        )
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("site", "node", "parent", "styles", "chars", "own_chars")
    )
    trees = frame(f"{bigint_fields}, presentation double, content double", rows)
    protected_nodes = {
        node for node in parents[1:] if varying_chars[node] >= 0.2 * varying_chars[0]
    }
    expected = [
        (0, node)
        for node in range(num_nodes)
        if importance[node] < 0.5 and node not in protected_nodes
    ]
    assert_rows(find_noisy_nodes(trees, min_importance=0.5), expected)


def test_importance_is_computed_from_entropy(frame):
    layouts = [
        "<p>one",
        "<p>two",
        "<h2>three</h2>",
        "<h2>four</h2>",
        "<h3>five</h3>",
        "<h3>six</h3>",
    ]
    rows = [
        (page_id, "http://a.example/", f"<div>same</div>{layout}")
        for page_id, layout in enumerate(layouts)
    ]
    nodes = collect_rows(
        build_style_trees(frame(SCHEMA, rows)).filter("pages = 6").orderBy("styles"),
        "presentation",
        "content",
    )
    assert nodes == [
        pytest.approx((0, 1 - math.log(6, 8))),
        pytest.approx((math.log(3, 8), 1)),
    ]


def test_handles_nulls_duplicates_and_long_pages(frame):
    long_text = random_text(random.Random(2), 200_000)
    pages = {
        (1, None): "<p>no host",
        (None, "http://a.example"): None,
        (3, "::"): f"<p>{long_text}",
    }
    pages |= {(10 + i, "http://b.example"): f"<div>edition {i}</div>" for i in range(9)}
    rows = [(*key, page) for key, page in pages.items()] + [(1, None, "<p>no host")]
    expected = [
        (page_id, url, re.sub("<.*?>", "", page or "")) for page_id, url, page in rows
    ]
    assert_rows(extract_main_text(with_clashing_columns(frame(SCHEMA, rows))), expected)


def test_empty_input(frame):
    assert extract_main_text(frame(SCHEMA, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows(main_texts(spark, sample_dir), expected)
