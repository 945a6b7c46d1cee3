"""Tests for HTML text extraction. All sites, articles and reader comments are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from evenshelf.llm import dom, queries
from evenshelf.llm.html_text import extract_main_text
from tests.llm.corpus import collect_sorted, replace_random_words, generate_prose
from tests.support import create_df

STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "plain  text": "plain text",
    "<p>a &amp; b&nbsp;&#233;\n\t c<p>d<b>e</b> <i>f<br>g": "a & b é c\nde f g",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>&lt;b&gt;": "<b>",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table><p>end": "one\ntwo\na\nb\nc\nend",
    "<nav>menu</nav><div class='ad'>buy now</div><article></article><footer>f</footer>": "",
    "<header><h1>Site</h1></header><div class='page has-sidebar'><article><header><h1>Title</h1>"
    "</header><p>Body <span class=ad>buy</span>text.<form><label>Mail<input></form><p hidden>h</p>"
    "<section id=comments><article><p>A reader's much longer remark.</article></section></article>"
    "<aside>More</aside></div><div class=cookie-notice>We use cookies</div>": "Title\nBody text.",
    "<form><div>Log in</div><main><p>All in one form.</main></form>": "All in one form.",
    "<article><p>same<p>same<p>cut off in the mid": "same\nsame\ncut off in the mid",
    "<app-sidebar><p>More</app-sidebar><h2 id=related-work>Related work</h2><p>At <x-time>noon"
    "</x-time>.<pre>x <span class=comment># why</span></pre>": "Related work\nAt noon.\nx # why",
    "<p>cut off in a <a hre": "cut off in a",
    "<div><h2>Title</h2><div>The longer part of the text.</div><div>End.</div></div>": (
        "Title\nThe longer part of the text.\nEnd."
    ),
    "<div>" * 3000 + "deep": "deep",
    "<div>wide</div>" * 20_000: "\n".join(["wide"] * 20_000),
}


def article(seed):
    return [
        f"Headline {seed}",
        *(generate_prose((seed, index), 25) for index in range(1 + seed % 3)),
    ]


def make_non_semantic_page(seed, blocks):
    """Build a page that is mostly boilerplate, with no tag or class identifying the article."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    offer = f"<div class='k0'>Offer {seed}</div>" if seed % 2 else ""
    return (
        f"{offer}<div class='k1'><a href=/>Home</a> <a href=/{seed}>Topic {seed}</a></div>"
        f"<div class='k2'><div class='left'><p>{generate_prose('about us', 300)}</p></div>"
        f"<div class='right'><h1>{blocks[0]}</h1><div class='tools'>Print this page</div>"
        f"{paragraphs}<p>Thank you for reading.</p></div></div><div>Since 1999</div>"
    )


def make_semantic_page(blocks):
    paragraphs = "".join(f"<p>{block}" for block in blocks[1:])
    return f"<nav>Home</nav><article><h1>{blocks[0]}</h1>{paragraphs}</article>"


def build_test_cases():
    """Return lists of (url, html, expected text) tuples, keyed by scenario name."""
    original = article(2)
    near_duplicates = [
        [*original[:-1], replace_random_words(original[-1] * 2, seed, 1)]
        for seed in range(4)
    ]
    shared_line_articles = [
        [*article(seed), "All rights reserved."][: 4 + seed % 2] for seed in range(12)
    ]
    return {
        "pages_without_a_host": [
            (None, page, text) for page, text in STANDALONE_PAGE_CASES.items()
        ],
        "an_unmarked_template": [
            (
                f"https://A.example/{n}",
                make_non_semantic_page(n, article(n)),
                "\n".join(article(n)),
            )
            for n in [*range(8), *[0] * 20]
        ],
        "copies_of_one_article": [
            ("http://b.example", make_semantic_page(blocks), "\n".join(blocks))
            for blocks in near_duplicates * 3
        ],
        "a_refrain_within_one_article": [
            ("http://d.example", make_semantic_page(blocks), "\n".join(blocks))
            for blocks in (article(1), article(2) + ["La la."] * 9)
        ],
        "a_line_that_some_articles_share": [
            ("//c.example?x", make_semantic_page(blocks), "\n".join(blocks))
            for blocks in shared_line_articles
        ],
    }


def test_extracts_full_articles_without_boilerplate(spark, either_plan):
    rows = [
        (name, *page) for name, pages in build_test_cases().items() for page in pages
    ]
    pages = create_df(
        spark, rows, "site string, url string, html string, expected string"
    )
    extracted = extract_main_text(pages.repartition(3)).collect()
    assert len(extracted) == len(rows)
    assert [
        (row.site, row.text[:200]) for row in extracted if row.text != row.expected
    ] == []


def find_extraction_mismatches(spark, rows):
    pages = create_df(
        spark, rows, "name string, url string, html string, expected string"
    )
    extracted = extract_main_text(pages).collect()
    assert len(extracted) == len(rows)
    return [(row.name, row.url) for row in extracted if row.text != row.expected]


def test_extracts_any_number_of_siblings_with_class_or_id(spark):
    templates = [
        ("<main>{}</main>", "<article class=entry><p>{text}</p></article>"),
        ("<div class=body>{}</div>", "<div class=para>{text}</div>"),
        ("<div class=body>{}</div>", "<section class=x>{text}</section>"),
        ("<div class=body>{}</div>", "<div id=para{place}>{text}</div>"),
    ]
    rows = []
    for template_id, (outer, inner) in enumerate(templates):
        for n in (48, 49, 60, 200, 400):
            texts = [generate_prose((n, index), 12) for index in range(n)]
            body = "".join(
                inner.format(place=index, text=text) for index, text in enumerate(texts)
            )
            page = f"<nav>Home</nav>{outer.format(body)}<footer>Page {n}</footer>"
            for url in (None, f"//site{template_id}.example/{n}"):
                rows.append((f"{n} of {inner}", url, page, "\n".join(texts)))
    assert find_extraction_mismatches(spark, rows) == []


def test_removes_boilerplate_at_any_nesting_depth(spark):
    rows = []
    for depth in (10, 100, 3000):
        for n in range(2):
            page = (
                f"{'<div>' * (depth + n)}<nav>Menu {n}</nav>{make_semantic_page(article(n))}"
                f"<div class=ad>Offer {n}</div><p hidden>Hint {n}</p>"
                f"<div id=comments>Remark {n}</div><footer>Page {n}</footer>"
            )
            for url in (None, f"//depth{depth}.example/{n}"):
                rows.append((f"depth {depth}", url, page, "\n".join(article(n))))
    assert find_extraction_mismatches(spark, rows) == []


# {h} is the headline, {a}, {b} and {c} are the article body, and {x} is page-specific boilerplate.
PAGE_TEMPLATES = [
    "<article class='post comments-allowed'><h1>{h}</h1><p>{a}<p>{b}<p>{c}</article>",
    "<div class='post comments-allowed'><h2>{h}</h2><p>{a}<p>{b}<p>{c}</div>",
    "<article class='post sponsored'><h1>{h}</h1><p>{a}<p>{b}<p>{c}</article>",
    "<article><div><h1>{h}</h1><p>{a}<p>{b}</div><div class=sponsored-content>{x}</div>"
    "<ul><li><a href=/>{c}</a></ul></article>",
    "<div><h2>{h}</h2><p>{a}<p>{b}<p>{c}</div><div class=discussion><p>{b} {b} {x}</div>",
    "<article><h1>{h}</h1><p>{a}</p><div class='content ad-free'><p>{b}<p>{c}</div></article>",
    "<article><header><h1>{h}</h1><p>{a}</p><div>{x}</div></header><p>{b}<p>{c}</article>",
    "<main><div class=lead><h1>{h}</h1><p>{a}</div><article><p>{b}<p>{c}</article></main>",
    "<div class=header-fixed><h1>{h}</h1><p>{a}<p>{b}<p>{c}</div><div>{x}</div>",
    "<div class=page-header><h1>{h}</h1><p>{a}<p>{b}<p>{c}</div>",
    "<p>{h}<h1>{a}</h1><p>{b}<ul><li>{c}</ul>",
    "<div class=content-sidebar-wrap><div><h1>{h}</h1><p>{a}<p>{b}<p>{c}</div>"
    "<div class=sidebar><p>{x}</div></div>",
    "<form id=aspnetForm><div><h1>{h}</h1><p>{a}<p>{b}<p>{c}</div></form><div>{x}</div>",
    "<form id=aspnetForm><div>{h}</div><div>{a}</div><div>{b}</div><div>{c}</div></form>",
    "<article><h1>{h}</h1><div class=text-widget><p>{a}<p>{b}<p>{c}</div></article>",
    "<article><h1>{h}</h1><div class=widget><p>{a}<p>{b}<p>{c}</div></article>",
    "<article><h1>{h}</h1><p>{a}<section id=related-work><p>{b}</section>"
    "<section id=discussion><p>{c}</section><div class=related-posts><p>{x}</div></article>",
    "<article><h1>{h}</h1><p>{a}<p>{b}<p><span class=share-price>{c}</span></article>",
    "<main><h1>{h}</h1><p>{a}<p>{b}<p>{c}</p><div class=discussion><p>{x}</div></main>",
    "<main><div class=lead><h1>{h}</h1><p>{a}</div><div class=body><p>{b}<p>{c}</div></main>",
    "<div class=lead><h1>{h}</h1><p>{a}</div><div class=rest><p>{b}<p>{c}</div>",
    "<div class=lead><h1>{h}</h1><p>{a}<p>{b}</div><div class=body><p>{c}</div><div>{x}</div>",
    "<div><a href=/>{x}</a></div><div><h1>{h}</h1><p>{a}<p>{b}<ol><li><a href=/>{c}</a></ol></div>",
    "<div><h1>{h}</h1>{a}<hr>{b}<hr>{c}</div><div><article><p>{x}</article></div>",
]


def test_preserves_article_text_regardless_of_element_names_and_sizes(spark):
    rows = []
    for template_id, template in enumerate(PAGE_TEMPLATES):
        for n in range(12):
            word_counts = {"h": 4, "a": 20, "b": 300, "c": 9, "x": 15}
            texts = {
                field: generate_prose((field, n), n_words)
                for field, n_words in word_counts.items()
            }
            expected = "\n".join(texts[field] for field in "habc")
            for url in (f"//site{template_id}.example/{n}", None):
                rows.append((template, url, template.format(**texts), expected))
    assert (
        sorted({template for template, _ in find_extraction_mismatches(spark, rows)})
        == []
    )


def test_extracts_any_number_of_blocks_without_class_or_id(spark):
    rows = []
    for n_blocks in (2, 3, 8, 9):
        for n in range(3):
            texts = [
                generate_prose((n, index), 400 if index == 1 else 8)
                for index in range(n_blocks)
            ]
            for block in ("<div>{}</div>", "<div><p>{}</div>"):
                page = "<nav>Home</nav>" + "".join(map(block.format, texts))
                url = f"//{n_blocks}-{len(block)}.example"
                rows.append((f"{n_blocks} of {block}", url, page, "\n".join(texts)))
    assert find_extraction_mismatches(spark, rows) == []


def test_preserves_article_text_across_repeated_fetches(spark):
    body = "".join(f"<p>{block}" for block in article(2)[1:])
    layouts = [
        make_semantic_page(article(2)),
        f"<div><h1>{article(2)[0]}</h1>{body}</div>",
    ]
    rows = [
        (
            f"{n} fetches",
            f"//{n}-{layout_id}.example",
            f"{layout}<div>Visitor {visit}</div>",
            text,
        )
        for text in ["\n".join(article(2))]
        for layout_id, layout in enumerate(layouts)
        for n in (2, 4, 5, 30)
        for visit in range(n)
    ]
    assert find_extraction_mismatches(spark, rows) == []


@pytest.mark.parametrize("n_pages", [2, 4, 5, 20])
def test_detected_template_matches_blocks_common_to_all_pages(spark, n_pages):
    """Half of the pages use a second layout, creating a tie for the most common layout."""
    template = (
        "<article><h1>{}</h1><div>Print this</div>{}<p>{}<p>Sign up today.</article>"
    )
    pages = [
        template.format(
            f"Headline {n}",
            f"<h2>{generate_prose(n, 3)}</h2>" * (n % 2),
            generate_prose(n, 60),
        )
        for n in range(n_pages)
    ]
    blocks_by_page = [list(filter(None, re.split("<[^>]*>", page))) for page in pages]
    boilerplate = set.intersection(*map(set, blocks_by_page))
    expected = [
        "\n".join(block for block in blocks if block not in boilerplate)
        for blocks in blocks_by_page
    ]
    rows = [("compared", "//a.example", *case) for case in zip(pages, expected)]
    rows += [
        ("alone", None, page, "\n".join(blocks))
        for page, blocks in zip(pages, blocks_by_page)
    ]
    assert len(boilerplate) == 2 and find_extraction_mismatches(spark, rows) == []


def test_tree_matching_agrees_with_recursive_reference():
    def compute_max_matching_size(left, right, a, b):
        if left[a][1:3] != right[b][1:3]:
            return 0
        left_children = dom.build_child_lists(left)[a]
        right_children = dom.build_child_lists(right)[b]
        dp = [[0] * (len(right_children) + 1) for _ in range(len(left_children) + 1)]
        for i, left_child in enumerate(left_children):
            for j, right_child in enumerate(right_children):
                match_size = dp[i][j] + compute_max_matching_size(
                    left, right, left_child, right_child
                )
                dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], match_size)
        return 1 + dp[-1][-1]

    rng = random.Random(0)
    tags = ["<div>", "<div class=a>", "<section>", "</div>", "</div>", "</section>"]
    for _ in range(300):
        left, right = (
            dom.read_page("".join(rng.choices(tags, k=25)))[0] for _ in range(2)
        )
        assert len(dom.match_trees(left, right)) == compute_max_matching_size(
            left, right, 0, 0
        )


def test_tree_matching_pairs_thousands_of_siblings():
    lines = "<div class=line><p></div>" * 5000
    page_tree, seed_tree = (
        dom.read_page(page)[0] for page in ("<nav></nav>" + lines, lines)
    )
    assert dom.match_trees(page_tree, seed_tree) == {0: 0} | {
        n + 1: n for n in range(1, 10_001)
    }


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<nav></nav><div><h1></h1><p></div>", {0: 0, 1: 1, 2: 2, 3: 3, 4: 4}),
        ("<div></div><nav></nav><div><p></div>", {0: 0, 2: 1, 3: 2, 4: 4}),
        ("<div><h1></h1><p></div><nav></nav>", {0: 0, 1: 2, 2: 3, 3: 4}),
        ("<section><h1></h1><p></section>", {0: 0}),
    ],
)
def test_tree_matching_is_maximum_and_preserves_order(page, expected):
    seed_tree, _ = dom.read_page("<nav></nav><div><h1></h1><p><p></div>")
    assert dom.match_trees(dom.read_page(page)[0], seed_tree) == expected


def test_report_contains_article_text_for_every_generated_page(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    for row, page in zip(
        collect_sorted(queries.page_texts(spark, data_dir)), pages, strict=True
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        assert row == (page["page_id"], page["url"], text, len(text))
