"""Naive DuckDB reference implementations of the queries in `queries`."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# Unnest `texts(doc_id, words)` into one row per word, with its index and the `total` word count.
_WORD_POSITIONS = """
SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total
FROM texts
"""

# Label each id with the smallest id reachable through the edges in `links(id, other)`.
_CONNECTED_COMPONENTS = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
lowest AS (SELECT id, min(other) AS other FROM reached GROUP BY id)
"""


def _lookahead_window(num_words: int) -> str:
    return f"PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {num_words} FOLLOWING"


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ({_lookahead_window(2)}) AS shingle
        FROM ({_WORD_POSITIONS}) QUALIFY place < greatest(total - 2, 1)
    )
),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, least(doc_id, other) AS component_id,
    count(*) OVER (PARTITION BY least(doc_id, other)) AS component_size
FROM texts
LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
LEFT JOIN lowest ON id = doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words,
        least(len(words), 13) AS size
    FROM benchmark
),
item_windows AS (
    SELECT item, size,
        unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS run
    FROM items WHERE size > 0
),
text_windows AS (
    SELECT doc_id, place, onward[:size] AS run
    FROM (SELECT *, list(word) OVER ({_lookahead_window(12)}) AS onward FROM ({_WORD_POSITIONS})),
        (SELECT DISTINCT size FROM item_windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(place, place + size)) AS word
        FROM text_windows JOIN item_windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

MAXIMAL_CHATS = """
WITH
turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
histories AS (
    SELECT history, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (
        SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, md5(text)) AS history
        FROM turns GROUP BY conv_id
    )
    GROUP BY history
),
maximal AS (
    SELECT * FROM histories own WHERE NOT EXISTS (
        SELECT 1 FROM histories longer
        WHERE len(longer.history) > len(own.history)
            AND longer.history[:len(own.history)] = own.history
    )
)
SELECT conv_id, coalesce(turn // 1024, 0) AS part, len(history) AS n_turns, n_copies,
    string_agg(
        '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
        ORDER BY turn NULLS FIRST, role, md5(text)
    ) AS text
FROM maximal JOIN turns USING (conv_id)
GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words FROM documents
),
places AS (
    SELECT *, if(place + 35 <= total, string_agg(word, ' ') OVER ({_lookahead_window(34)}), NULL) AS run
    FROM ({_WORD_POSITIONS})
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM places)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
