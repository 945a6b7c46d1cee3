import pytest

from evenshelf.functions import markup
from evenshelf.operators import links
from tests.support import at, evaluate_column_function, create_df, collect_sorted_rows

SITE = "https://site.example"


def extract_links_from_html(spark, html, url="page"):
    return links.extract_links(
        create_df(spark, [(url, html)], "page_url string, html string")
    )


def test_current_pages_keeps_latest_successful_fetch(spark):
    fetches = [
        ("u", at(0), "old"),
        ("u", at(1), "new"),
        ("u", at(1), "new"),
        ("u", at(2), None),
    ]
    pages_df = links.current_pages(
        create_df(spark, [*fetches, ("dead", at(0), None)], "wiki_pages")
    )
    assert collect_sorted_rows(pages_df) == [("u", "new")]


def test_parses_attributes_regardless_of_order_case_and_quoting(spark):
    anchors = {
        '<a href="/x" title="t">c</a>': ("/x", "t"),
        "<A\nTITLE = 't > \"u\"' HREF=/it's/>c</A >": ("/it's/", 't > "u"'),
        '<a data-title="no" alt=" title=no href=no" hreflang=no checked>c</a>': (
            None,
            None,
        ),
        '<a title=""href="?a=1&amp;b=2" href="second">c</a>': ("?a=1&b=2", ""),
        "<a>c</a>": (None, None),
    }
    actual = collect_sorted_rows(
        extract_links_from_html(spark, " ".join(anchors)), "pos", "href", "title"
    )
    assert actual == [(pos, *expected) for pos, expected in enumerate(anchors.values())]


def test_link_content_is_text_of_first_child_node(spark):
    expected_content = {
        "": None,
        " two\nlines ": " two\nlines ",
        "1 < 2 <b>bold</b>": "1 < 2 ",
        "<I>a <b>b</b></i> after": "a b",
        "<span><span>a</span><span/>b</span>c": "ab",
        '<img alt="a > b">after': "",
        "<x/>after": "",
        "&lt;i&gt;text": "<i>text",
    }
    links_df = extract_links_from_html(
        spark, "".join(f"<a>{inner}</a>" for inner in expected_content)
    )
    assert collect_sorted_rows(links_df, "pos", "content") == list(
        enumerate(expected_content.values())
    )


def test_ignores_unclosed_anchors_and_anchors_in_comments_or_scripts(spark):
    html = (
        "<!-- <script> <a>no</a> --><a>first</a><SCRIPT x>'<!-- <a>no</a>'</script >"
        "<abbr>no</abbr><a>sec<!-- -->ond</a><a>cut off <a>too"
    )
    assert collect_sorted_rows(
        extract_links_from_html(spark, html), "pos", "content"
    ) == [(0, "first"), (1, "second")]


def test_entities_are_decoded_once(spark):
    texts = {
        "&amp;lt; &#38;amp;": "&lt; &amp;",
        "&quot;&apos;&nbsp;&gt;": "\"'\xa0>",
        "&#233;&#xE9;&#X01f600;&#65279;": "éé😀\N{ZERO WIDTH NO-BREAK SPACE}",
        "&#0;&#xD800;&#99999999999;&#x110000000;": "\N{REPLACEMENT CHARACTER}" * 4,
        "&copy; & &amp &#;": "&copy; & &amp &#;",
        None: None,
    }
    assert evaluate_column_function(spark, markup.decode_entities, texts) == list(
        texts.values()
    )


@pytest.mark.parametrize(
    "anchor, expected", [('<a href="x">t</a>', 20_000), ("<a x>open", 0)]
)
def test_handles_very_long_pages(spark, anchor, expected):
    assert extract_links_from_html(spark, anchor * 20_000).count() == expected


def test_extracts_category_and_shelf_links(spark):
    hrefs = [
        "/wiki/Category:Art",
        "/wiki/Category:FR_Genre",
        "/wiki/category:art",
        "/wiki/Art_(Bookshelf)#top",
        "/wiki/(Bookshelf)",
        "/wiki/A\nB_(Bookshelf)",
        f"{SITE}/wiki/Art_(Bookshelf)",
        "/wiki/Art_(Bookshelf)#top",
    ]
    html = "".join(f'<a href="{href}">x</a>' for href in hrefs)
    index_links_df = extract_links_from_html(spark, html, "Category:Bookshelf")
    categories_df = links.extract_category_links(index_links_df, SITE)
    assert collect_sorted_rows(categories_df, "pos", "category_url") == [
        (0, SITE + hrefs[0])
    ]
    shelves_df = links.extract_shelf_links(
        index_links_df.union(extract_links_from_html(spark, html)), SITE
    )
    assert collect_sorted_rows(shelves_df, "pos", "shelf_url") == [
        (3, SITE + hrefs[3]),
        (7, SITE + hrefs[3]),
    ]


def test_book_ref_positions_exclude_other_links(spark):
    titles = [
        "ebook:soon",
        "ebook:007",
        "Ebook:1",
        f"ebook:{'1' * 19}",
        "ebook:x ebook:8 ebook:9",
    ]
    html = (
        "".join(f'<a title="{title}">T</a>' for title in titles)
        + '<a title="ebook:7"></a>'
    )
    refs_df = links.extract_book_refs(extract_links_from_html(spark, html))
    assert collect_sorted_rows(refs_df, "pos", "book_id", "title") == [
        (0, 7, "T"),
        (1, 8, "T"),
        (2, 7, None),
    ]
