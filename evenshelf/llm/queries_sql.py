"""DuckDB reference queries for the reports in ``queries`` that can be expressed in SQL."""

from evenshelf.llm.quality import STOP_WORDS

_STOP_WORDS_SQL = ", ".join(
    f"'{word}', '{word.title()}', '{word.upper()}'" for word in sorted(STOP_WORDS)
)

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text
        AS phrase
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY doc_id
), stopped AS (
    SELECT doc_id, count(*) AS n_stopped FROM placed WHERE word IN ({_STOP_WORDS_SQL}) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        coalesce(n_stopped, 0) AS n_stop_words,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]'))) AS n_bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\s\v]*$'))) AS n_cut_off
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stopped USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'odd_word_length', NULL),
        if(10 * n_symbols > n_words, 'many_symbols', NULL),
        if(50 * n_stop_words < greatest(n_words, 1), 'few_stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * n_bullets > 9 * n_lines, 'mostly_bullets', NULL),
        if(10 * n_cut_off > 3 * n_lines, 'cut_off_lines', NULL)) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT source, target
    FROM shared JOIN sizes one ON one.doc_id = source JOIN sizes other ON other.doc_id = target
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.target FROM reached JOIN links ON reached.target = source
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
    WHERE NOT contains(filter_order, letter)
), split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM split LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, coalesce(list_position(list_transform(string_split(filter_order, ''),
        lambda letter: contains(failed, letter)), true), 6) AS gone_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY part, quality, toxic, failed), orders
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INT AS step,
        sum(if(gone_at > step, n, 0))::BIGINT AS kept,
        sum(if(gone_at = step, n, 0))::BIGINT AS removed,
        sum(if(gone_at < step AND contains(failed, filter_order[step]), n, 0))::BIGINT AS redundant,
        sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(gone_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(gone_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates, range(1, 6) AS steps(step) GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted"""
