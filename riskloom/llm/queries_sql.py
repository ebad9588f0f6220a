"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from riskloom.llm.queries import URL_RULES

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TRIMMED_LINE_SQL = "trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))"

_LINES_SQL = """
SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
"""

LINE_DEDUP = f"""
WITH lines AS (SELECT *, {_TRIMMED_LINE_SQL} AS form FROM ({_LINES_SQL})),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, form) AS pages,
        count(DISTINCT doc_id) OVER (PARTITION BY source) AS host_pages
    FROM lines
),
judged AS (SELECT *, form != '' AND pages >= 3 AND 100 * pages > host_pages AS removed FROM counted),
rebuilt AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed) AS remaining,
        count(*) FILTER (removed) AS n_removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS text, n_removed_lines
FROM documents JOIN rebuilt USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_VERDICTS = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words FROM documents
),
windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER next AS second, lead(word, 2) OVER next AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1)
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *, len(regexp_extract_all(line, '{_WORD_PATTERN}')) AS line_words,
        CASE
            WHEN regexp_matches(line, '\pL')
                THEN lower(regexp_replace(regexp_replace(line, '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g'))
            WHEN line_words > 0 THEN {_TRIMMED_LINE_SQL}
        END AS form
    FROM ({_LINES_SQL})
),
judged AS (
    SELECT *, line_words > 0 AND count(DISTINCT doc_id) OVER (PARTITION BY source, form)
        > least(greatest(0.05 * count(DISTINCT doc_id) OVER (PARTITION BY source), 4), 1000) AS removed
    FROM lines
),
by_line AS (
    SELECT doc_id, count(form) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (removed), 0)::BIGINT AS removed_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, n_removed_lines, removed_words,
    removed_words > 0 AND (n_words - removed_words < 25 OR 2 * removed_words > n_words) AS depleted,
    NOT (base_failed OR depleted) AS kept
FROM worded JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

CHAT_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        speaker IN ('system', 'user', 'assistant') AS has_marks,
        CASE speaker WHEN 'system' THEN 17 WHEN 'user' THEN 13 WHEN 'assistant' THEN 11 ELSE 19 END AS mark_chars,
        row_number() OVER (PARTITION BY conv_id, greatest(floor(turn / 1024), 0)) % 1024 = 1 AS opens,
        replace(replace(replace(if(has_marks, said, speaker || said), '&', '&amp;'), '<', '&lt;'), '[', '&#91;') AS body
    FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns, sum(3 * opens::INT + mark_chars + length(body))::BIGINT AS formatted_chars,
        string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn NULLS FIRST, speaker, said) AS transcript,
        string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn NULLS FIRST, speaker, said) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    formatted_chars
FROM joined
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_PATTERN}'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
),
reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
