"""DuckDB SQL for the catalogue reports."""

from evenshelf.queries.shared_sql import (
    ID_LISTS,
    build_file_resolution_ctes,
    build_query,
)

_QUOTED_VALUE_PATTERN = """(?:"[^"]*"|''[^'']*'')"""
_ANCHOR_TAG_PATTERN = rf"<a(?:\s(?:=\s*{_QUOTED_VALUE_PATTERN}|[^>])*)?>"
_ATTRIBUTE_PATTERN = rf"([^\s=<>]+)\s*=\s*({_QUOTED_VALUE_PATTERN}|[^\s>]*)"


def _html_unescape_sql(expr: str) -> str:
    return rf"""CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string(list_transform(
        regexp_extract_all({expr}, '&#?\w+;|[^&]+|&'),
        lambda piece: CASE
            WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
            WHEN piece = '&nbsp;' THEN chr(160)
            WHEN regexp_full_match(piece, '&#([0-9]+|[xX][0-9a-fA-F]+);')
                THEN chr(('0' || lower(piece[3:-2]))::INT)
            ELSE piece END), ''), '') END"""


def _extract_attribute_sql(name: str) -> str:
    return rf"""regexp_replace(regexp_extract(
        list_filter(attributes, lambda pair: regexp_matches(pair, '(?i)^{name}\s*='))[1],
        '{_ATTRIBUTE_PATTERN}', 2), '(?s)^["''](.*)["'']$', '\1')"""


_LINK_CTES = rf"""
current_pages AS (
    SELECT url AS page_url, arg_max(html, fetched_at) AS html FROM wiki_pages
    WHERE html IS NOT NULL GROUP BY url),
anchors AS (
    SELECT page_url, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS anchor
    FROM (SELECT page_url, regexp_extract_all(
              regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g'),
              '(?is)({_ANCHOR_TAG_PATTERN}.*?)</a\s*>', 1) AS found
          FROM current_pages)),
written_links AS (
    SELECT page_url, pos, {_extract_attribute_sql("href")} AS href, {_extract_attribute_sql("title")} AS title,
        CASE WHEN inside = '' THEN NULL
            WHEN tag = '' THEN regexp_replace(inside, '(?s)</?[A-Za-z].*', '')
            WHEN tag IN ('img', 'br') THEN ''
            ELSE regexp_replace(
                regexp_replace(inside, '(?is)</' || tag || '\s*>.*', ''), '<[^>]*>', '', 'g')
        END AS content
    FROM (SELECT *, regexp_replace(anchor, '(?i)^{_ANCHOR_TAG_PATTERN}', '') AS inside,
              lower(regexp_extract(inside, '^<([A-Za-z]\w*)', 1)) AS tag,
              regexp_extract_all(regexp_extract(anchor, '(?i)^{_ANCHOR_TAG_PATTERN}'), '{_ATTRIBUTE_PATTERN}')
                  AS attributes
          FROM anchors)),
links AS (
    SELECT page_url, pos, {_html_unescape_sql("href")} AS href, {_html_unescape_sql("title")} AS title,
        {_html_unescape_sql("content")} AS content
    FROM written_links),
to_categories AS (
    SELECT page_url, pos, 'https://books.example' || href AS category_url FROM links
    WHERE starts_with(href, '/wiki/Category') AND href[15:] NOT IN (':Bookshelf', ':Categories',
        ':DE_B%C3%BCcherregal', ':FR_Genre', ':IT_Biblioteca', ':PT_Prateleira')),
to_shelves AS (
    SELECT page_url, pos, 'https://books.example' || href AS shelf_url FROM links
    WHERE regexp_matches(href, '^/wiki/[^\r\n]+\(Bookshelf\)')),
index_links AS (SELECT * FROM to_shelves WHERE contains(page_url, 'Category:Bookshelf')),
refs AS (
    SELECT page_url, (row_number() OVER (PARTITION BY page_url ORDER BY pos) - 1)::INT AS pos,
        digits::BIGINT AS book_id, content AS title
    FROM (SELECT *, regexp_extract(title, 'ebook:([0-9]+)', 1) AS digits FROM links)
    WHERE length(digits) BETWEEN 1 AND 18),
members AS (
    SELECT shelf_url, n_links, pos, book_id, title
    FROM (SELECT shelf_url, count(*) AS n_links FROM index_links GROUP BY shelf_url)
    JOIN refs ON page_url = shelf_url)"""

CATALOG_ENTRIES = f"""{_LINK_CTES}, {build_file_resolution_ctes("members")},
catalog AS (SELECT * FROM members LEFT JOIN files USING (book_id) WHERE title IS NOT NULL)"""

PAGE_LINKS = build_query(_LINK_CTES, "SELECT * FROM links")
CATEGORY_LINKS = build_query(_LINK_CTES, "SELECT * FROM to_categories")
SHELF_LINKS = build_query(_LINK_CTES, "SELECT * FROM index_links")
BOOK_REFS = build_query(_LINK_CTES, "SELECT * FROM refs")

REACHABLE_PAGES = build_query(
    _LINK_CTES,
    """
levels(depth, frontier, seen) AS (
    SELECT 0, list(page_url), list(page_url) FROM current_pages
    WHERE contains(page_url, 'Category:Bookshelf')
    UNION ALL
    SELECT depth + 1, list(DISTINCT category_url), seen || list(DISTINCT category_url)
    FROM levels JOIN to_categories ON list_contains(frontier, page_url)
    WHERE NOT list_contains(seen, category_url) GROUP BY depth, seen),
followed AS (SELECT unnest(frontier) AS url, depth FROM levels),
reached AS (
    SELECT url, if(depth = 0, 'index', 'category') AS kind, depth FROM followed
    UNION ALL
    SELECT shelf_url, 'shelf', depth + 1 FROM followed JOIN to_shelves ON url = page_url)""",
    """
SELECT url, min(kind) AS page_kind, min(depth) AS depth,
    url IN (SELECT page_url FROM current_pages) AS has_page
FROM reached GROUP BY url""",
)

CANDIDATE_URLS = build_query(
    ID_LISTS,
    build_file_resolution_ctes("listed_ids"),
    """
SELECT book_id, priority, url, checked_at, http_status
FROM candidates LEFT JOIN probes USING (url)""",
)

RESOLVED_FILES = build_query(
    ID_LISTS, build_file_resolution_ctes("listed_ids"), "SELECT * FROM files"
)

PROBED_CATALOG = build_query(
    _LINK_CTES,
    build_file_resolution_ctes(
        "members",
        """probes AS (SELECT url, 200 AS http_status, octet_length(raw_bytes) AS n_bytes
                      FROM book_files WHERE raw_bytes IS NOT NULL)""",
    ),
    """
SELECT shelf_url, (row_number() OVER (PARTITION BY shelf_url ORDER BY pos) - 1)::INT AS pos,
    book_id, title, file_url, n_bytes
FROM members LEFT JOIN files USING (book_id) WHERE title IS NOT NULL""",
)

CATALOG_LINES = build_query(
    CATALOG_ENTRIES,
    r"""
SELECT shelf_url, n_links, count(*) AS n_refs, count(file_url) AS n_books,
    coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes,
    '["' || shelf_url || '" {:ebooks (' || coalesce(string_agg(
        '[[' || book_id || ' "'
        || title.replace('\', '\\').replace('"', '\"')
            .replace(chr(10), '\n').replace(chr(9), '\t').replace(chr(13), '\r')
        || '"] "' || file_url || '"]', ' ' ORDER BY pos), '')
    || '), :size ' || coalesce(sum(n_bytes), 0) || '}]' AS line_text
FROM catalog GROUP BY shelf_url, n_links""",
)

ID_LIST_LINES = build_query(
    _LINK_CTES,
    """
SELECT shelf_url, count(*) AS n_ids,
    '["' || shelf_url || '" (' || string_agg(book_id, ' ' ORDER BY pos) || ')]' AS line_text
FROM members GROUP BY shelf_url""",
)

RESOLVED_ID_LISTS = build_query(
    ID_LISTS,
    build_file_resolution_ctes("listed_ids"),
    """
SELECT shelf_url, coalesce(found_ids, []) AS book_ids, coalesce(found_urls, []) AS file_urls,
    len(ids) - len(book_ids) AS n_unresolved, coalesce(size, 0)::BIGINT AS n_bytes
FROM id_lists LEFT JOIN (
    SELECT line_id, list(book_id ORDER BY pos) AS found_ids,
        list(file_url ORDER BY pos) AS found_urls, sum(n_bytes) AS size
    FROM listed_ids JOIN files USING (book_id) GROUP BY line_id) USING (line_id)""",
)

CATALOG_DRIFT = build_query(
    _LINK_CTES,
    ID_LISTS,
    """
SELECT shelf_url, book_id, coalesce(was, 0) AS n_saved, coalesce(has, 0) AS n_current,
    CASE WHEN was IS NULL THEN 'added' WHEN has IS NULL THEN 'removed' ELSE 'recounted' END
        AS change
FROM (SELECT shelf_url, book_id, count(*) AS was FROM listed_ids GROUP BY ALL)
FULL JOIN (SELECT shelf_url, book_id, count(*) AS has FROM members GROUP BY ALL)
    USING (shelf_url, book_id)
WHERE was IS DISTINCT FROM has""",
)
