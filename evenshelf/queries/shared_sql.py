"""Shared fragments of the DuckDB reference SQL that defines each query's expected output.

Each fragment is a list of CTEs over views named after the input tables. The SQL is written for
readability on small datasets, shares no logic with the Spark code, and is used only in tests.
"""

LIBRARY_SPLIT_TIME = "TIMESTAMPTZ '2024-03-08 00:00:00+00'"
METER_SPLIT_TIME = "TIMESTAMPTZ '2024-03-09 00:00:00+00'"


def build_query(*parts: str) -> str:
    """Build a query from CTE fragments followed by the final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


_ESCAPED_TEXT_PATTERN = r'(?:[^"\\\r\n]|\\["\\ntr])*'
_URL_PATTERN = r'[^"\\\r\n]+'
_ENTRY_PATTERN = (
    rf'\[\[([0-9]{{1,18}}) (?:"({_ESCAPED_TEXT_PATTERN})"|\{{:tag :i, :attrs nil, :content \("({_ESCAPED_TEXT_PATTERN})"\)\}})\] '
    rf'"({_URL_PATTERN})"\]'
)

MANIFEST = rf"""
manifest AS (
    SELECT line_id, file_name, split_part(line_text, '"', 2) AS shelf_url,
        regexp_extract(line_text, '([0-9]+)\}}\]$', 1)::BIGINT AS line_bytes,
        regexp_extract_all(regexp_replace(line_text, '^\["[^"]*"', ''), '{_ENTRY_PATTERN}') AS written
    FROM manifest_lines
    WHERE regexp_full_match(line_text,
        '\["{_URL_PATTERN}" \{{:ebooks \((?:{_ENTRY_PATTERN}(?: {_ENTRY_PATTERN})*)?\), :size [0-9]{{1,18}}\}}\]')),
entries AS (
    SELECT line_id, shelf_url, line_bytes, pos::INT AS pos, field.id::BIGINT AS book_id,
        field.url AS file_url,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(field.plain || field.italic, '\\.|[^\\]+'),
            lambda piece: CASE piece WHEN '\n' THEN chr(10) WHEN '\t' THEN chr(9)
                WHEN '\r' THEN chr(13) WHEN '\"' THEN '"' WHEN '\\' THEN '\' ELSE piece END),
            ''), '') AS title
    FROM (SELECT *, generate_subscripts(written, 1) - 1 AS pos,
              regexp_extract(unnest(written), '{_ENTRY_PATTERN}', ['id', 'plain', 'italic', 'url']) AS field
          FROM manifest)),
manifest_shelves AS (
    SELECT shelf_url, count(*) AS n_lines, sum(len(written))::BIGINT AS n_books,
        sum(line_bytes)::BIGINT AS n_bytes
    FROM manifest GROUP BY shelf_url)"""

ID_LISTS = rf"""
id_lists AS (
    SELECT line_id, split_part(line_text, '"', 2) AS shelf_url,
        regexp_extract_all(split_part(line_text, '"', 3), '[0-9]+')::BIGINT[] AS ids
    FROM id_list_lines
    WHERE regexp_full_match(line_text, '\["{_URL_PATTERN}" \((?:[0-9]{{1,18}}(?: [0-9]{{1,18}})*)?\)\]')),
listed_ids AS (
    SELECT line_id, shelf_url, (generate_subscripts(ids, 1) - 1)::INT AS pos, unnest(ids) AS book_id
    FROM id_lists)"""

LATEST_PROBES = """
probes AS (
    SELECT * FROM mirror_listing
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC) = 1)"""


def build_file_resolution_ctes(
    books_relation: str, probes_cte: str = LATEST_PROBES
) -> str:
    """Build the ``candidates`` and resolved ``files`` CTEs for a relation's book IDs."""
    return rf"""{probes_cte},
candidates AS (
    SELECT book_id, priority, 'http://mirror.example/'
        || CASE WHEN book_id < 10 THEN '0'
            ELSE array_to_string(string_split((book_id // 10)::VARCHAR, ''), '/') END
        || '/' || book_id || '/' || book_id || suffix AS url
    FROM (SELECT book_id, unnest([0, 1, 2]) AS priority,
              unnest(['.txt', '-8.txt', '-0.txt']) AS suffix
          FROM (SELECT DISTINCT book_id FROM {books_relation}))),
files AS (
    SELECT book_id, url AS file_url, n_bytes FROM candidates JOIN probes USING (url)
    WHERE http_status = 200 QUALIFY priority = min(priority) OVER (PARTITION BY book_id))"""


# Patterns over hex-encoded bytes that match valid UTF-8 characters and truncated sequences.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[123]{_CONTINUATION_BYTE})"
_UTF8_CHAR_PATTERN = f"(?:[0-7].|(?:C[2-9A-F]|D.|{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}){_CONTINUATION_BYTE})"

DECODED_FILES = rf"""
decoded AS (
    SELECT url, CASE WHEN raw_bytes IS NOT NULL THEN coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(raw_bytes),
            '{_UTF8_CHAR_PATTERN}+|{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|..'),
        lambda run: decode(unhex(if(regexp_matches(run, '^{_UTF8_CHAR_PATTERN}'), run, 'EFBFBD')))),
        ''), '') END AS raw_text
    FROM book_files)"""

STRIPPED_FILES = rf"""{DECODED_FILES},
file_lines AS (
    SELECT url, generate_subscripts(pieces, 1) AS number, unnest(pieces) AS line
    FROM (SELECT url, regexp_split_to_array(
              regexp_replace(raw_text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS pieces
          FROM decoded WHERE raw_text <> '')),
marked AS (
    SELECT url, number, rule_kind FROM file_lines JOIN text_rules ON starts_with(line, rule_text)),
starts AS (
    SELECT url, min(number) AS opens FROM marked WHERE rule_kind = 'start_marker' GROUP BY url),
ends AS (
    SELECT url, min(number) AS closes FROM marked JOIN starts USING (url)
    WHERE rule_kind = 'end_marker' AND number > opens GROUP BY url),
bodies AS (
    SELECT url, string_agg(line, ' ' ORDER BY number) AS kept
    FROM file_lines JOIN starts USING (url) LEFT JOIN ends USING (url)
    WHERE number > opens AND (closes IS NULL OR number < closes) GROUP BY url),
stripped AS (
    SELECT url, CASE WHEN raw_text IS NOT NULL THEN coalesce(kept, '') END AS body,
        opens IS NOT NULL AS has_start, closes IS NOT NULL AS has_end
    FROM decoded
    LEFT JOIN starts USING (url) LEFT JOIN ends USING (url) LEFT JOIN bodies USING (url))"""


def build_term_count_ctes(name: str, documents_sql: str) -> str:
    """Build ``NAME_docs`` and ``NAME_counts`` (term, n, tf) from a SELECT of scope, doc, body."""
    return f"""
{name}_docs(scope, doc, body) AS ({documents_sql}),
{name}_counts AS (
    SELECT scope, doc, term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY doc) AS tf
    FROM (SELECT scope, doc, lower(unnest(regexp_extract_all(body, '[A-Za-z0-9_]+'))) AS term
          FROM {name}_docs)
    WHERE term NOT IN (SELECT rule_text FROM text_rules WHERE rule_kind = 'stop_word')
    GROUP BY scope, doc, term)"""


def index(name: str, documents_sql: str, corpus: str | None = None) -> str:
    """Build the term count CTEs plus ``NAME``, with the top 500 TF-IDF weights per document.

    IDF is computed over ``corpus``, which defaults to the indexed documents.
    """
    corpus = corpus or name
    return f"""{build_term_count_ctes(name, documents_sql)},
{name} AS (
    SELECT scope, doc, term, df, tf * ln(n_docs / (1 + coalesce(df, 0))) AS weight,
        row_number() OVER (PARTITION BY doc ORDER BY round(weight, 12) DESC, term)::INT AS rank
    FROM {name}_counts
    JOIN (SELECT scope, count(*) AS n_docs FROM {corpus}_docs GROUP BY ALL) USING (scope)
    LEFT JOIN (SELECT scope, term, count(*) AS df FROM {corpus}_counts GROUP BY ALL)
        USING (scope, term)
    QUALIFY rank <= 500)"""


_SELECT_BODIES = "SELECT 0, entry_id, body FROM shelf_texts"

CORPUS_INDEX = index("corpus", _SELECT_BODIES)
BOOK_INDEX = index("books", "SELECT shelf_url, entry_id, body FROM shelf_texts")
SHELF_INDEX = index(
    "shelves",
    "SELECT 0, shelf_url, string_agg(body, ' ') FROM shelf_texts GROUP BY shelf_url",
)
NEW_TEXT_INDEX = ",".join(
    [
        build_term_count_ctes(
            "old", f"{_SELECT_BODIES} WHERE loaded_at < {LIBRARY_SPLIT_TIME}"
        ),
        index(
            "later",
            f"{_SELECT_BODIES} WHERE loaded_at >= {LIBRARY_SPLIT_TIME}",
            corpus="old",
        ),
    ]
)
QUERY_TERMS = build_term_count_ctes(
    "query", "SELECT 0, query_id, query_text FROM search_queries"
)


def scores(name: str) -> str:
    """Build ``NAME_scores``, which scores each document in index ``NAME`` for each saved search."""
    return f"""
{name}_scores AS (
    SELECT query_id, scope, doc, coalesce(summed, 0) AS score,
        coalesce(matched, 0)::INT AS n_matched,
        row_number() OVER (
            PARTITION BY query_id, scope ORDER BY round(score, 9) DESC, doc)::INT AS rank
    FROM (SELECT scope, doc, unnest((SELECT list(query_id) FROM search_queries)) AS query_id
          FROM {name}_docs)
    LEFT JOIN (SELECT q.doc AS query_id, w.doc, sum(w.weight * q.n) AS summed, count(*) AS matched
               FROM {name} w JOIN query_counts q USING (term) GROUP BY ALL)
        USING (query_id, doc))"""


CHANGED_TEXTS = """
winners AS (
    SELECT * FROM text_changes
    WHERE change_kind = 'delete' OR (change_kind = 'put' AND shelf_url IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1),
changed_texts AS (
    SELECT entry_id, shelf_url, pos, book_id, title, body, 'kept' AS origin
    FROM shelf_texts ANTI JOIN winners USING (entry_id)
    UNION ALL
    SELECT entry_id, shelf_url, pos, book_id, title, body,
        if(entry_id IN (SELECT entry_id FROM shelf_texts), 'updated', 'inserted')
    FROM winners WHERE change_kind = 'put')"""

VALID_READINGS = """
readings AS (
    SELECT * FROM (
        SELECT * FROM meter_readings
        QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC) = 1)
    WHERE transformer_id IS NOT NULL AND wh >= 0)"""

QUEUED_ITEMS = """
    SELECT queue_name AS scope, item_id AS item, weight, queued_at FROM weighted_items
    WHERE queue_name IS NOT NULL AND weight >= 0"""


def packing(
    items: str,
    order: str = "weight DESC, item",
    capacity: str = "NULL",
    max_bins: str = "NULL",
) -> str:
    """Build first-fit bin packing CTEs from a SELECT of scope, item and weight.

    The ``packed`` CTE contains each item's ``bin`` and that bin's running load, ``load_after``.
    """
    return f"""
queue AS (
    SELECT scope, item, weight, {max_bins} AS max_bins, row_number() OVER in_order AS step,
        coalesce({capacity}, first(weight) OVER in_order) AS capacity
    FROM ({items}) WINDOW in_order AS (PARTITION BY scope ORDER BY {order})),
walk(scope, step, bin, loads) AS (
    SELECT scope, 0::BIGINT, 0::BIGINT, [weight - weight] FROM queue WHERE step = 1
    UNION ALL
    SELECT scope, step, chosen - 1,
        loads[:chosen - 1] || [coalesce(loads[chosen], 0) + weight] || loads[chosen + 1:]
    FROM (SELECT q.scope, q.step, weight, loads, coalesce(
              list_position(list_transform(loads, lambda held: held + weight <= capacity), true),
              CASE WHEN max_bins IS NULL OR len(loads) < max_bins THEN len(loads) + 1 END,
              len(loads) + 1 - list_position(list_reverse(loads), list_min(loads))) AS chosen
          FROM walk w JOIN queue q ON q.scope = w.scope AND q.step = w.step + 1)),
packed AS (
    SELECT scope, step, item, weight, bin::INT AS bin, loads[bin + 1] AS load_after
    FROM walk JOIN queue USING (scope, step))"""
