"""DuckDB SQL equivalents of the queries in `producer`."""

SELECTED_POSTS = """
WITH targets(split_name, category, target) AS (VALUES
    ('train', 'alt.atheism', 0), ('train', 'rec.sport.hockey', 1), ('train', 'sci.med', 2),
    ('train', 'talk.politics.guns', 3),
    ('test', 'alt.atheism', 0), ('test', 'comp.graphics', 1), ('test', 'rec.sport.hockey', 2),
    ('test', 'sci.med', 3), ('test', 'talk.politics.guns', 4)
)
SELECT post_id, split_name, category, target, text
FROM posts JOIN targets USING (split_name, category)
"""

FIRST_POSTS = f"""
SELECT post_id, row_number() OVER (ORDER BY post_id)::INT AS place, category, text
FROM ({SELECTED_POSTS}) WHERE split_name = 'train' QUALIFY place <= 10
"""

TRUNCATED_TEXTS = """
SELECT doc_id, left(text, 140) AS text,
    length(documents.text) - length(left(documents.text, 140)) AS n_cut
FROM documents
"""

FLATTENED_TEXTS = "SELECT doc_id, replace(text, chr(10), ' ') AS text FROM documents"

SAVED_DOCUMENT_MESSAGES = """
SELECT *, encode(text) AS data
FROM (SELECT first_seq, uuid, replace(text, chr(10), ' ') AS text FROM saved_docs)
"""
