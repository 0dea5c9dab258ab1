"""DuckDB reference SQL for the queries in `insight`."""

EXEMPLARS = """
WITH coordinates AS (
    SELECT first_seq, feed, cluster_id, unnest(vector)::DOUBLE AS x,
        generate_subscripts(vector, 1) AS axis
    FROM saved_docs WHERE cluster_id IS NOT NULL
),
offsets AS (
    SELECT first_seq, x - avg(x) OVER (PARTITION BY feed, cluster_id, axis) AS gap FROM coordinates
),
distances AS (
    SELECT first_seq, round(sqrt(sum(gap * gap)), 6) AS distance FROM offsets GROUP BY ALL
)
SELECT feed, cluster_id, row_number() OVER (cluster ORDER BY distance, first_seq)::INT AS place,
    uuid, text, distance, count(*) OVER cluster AS n_documents
FROM saved_docs JOIN distances USING (first_seq)
WINDOW cluster AS (PARTITION BY feed, cluster_id) QUALIFY place <= 3
"""

KEYWORDS = r"""
WITH words AS (
    SELECT feed, cluster_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term
    FROM saved_docs WHERE cluster_id IS NOT NULL
),
feeds AS (SELECT feed, count(DISTINCT cluster_id) AS clusters FROM saved_docs GROUP BY ALL),
scored AS (
    SELECT feed, cluster_id, term, count(*) AS occurrences,
        round(count(*) * ln(1 + clusters / count(*) OVER (PARTITION BY feed, term)), 6) AS score
    FROM words JOIN feeds USING (feed) GROUP BY feed, cluster_id, term, clusters
)
SELECT *, row_number() OVER (PARTITION BY feed, cluster_id ORDER BY score DESC, term)::INT AS place
FROM scored QUALIFY place <= 5
"""

LABEL_QUALITY = """
WITH majority AS (
    SELECT feed, uuid, category FROM doc_labels WHERE category IS NOT NULL
    GROUP BY feed, uuid, category
    QUALIFY row_number() OVER (PARTITION BY feed, uuid ORDER BY count(*) DESC, category) = 1
),
labelled AS (
    SELECT feed, cluster_id, category, count(*) OVER (PARTITION BY feed) AS total,
        count(*) OVER (PARTITION BY feed, cluster_id) AS in_cluster,
        count(*) OVER (PARTITION BY feed, category) AS in_category,
        count(*) OVER (PARTITION BY feed, cluster_id, category) AS in_both
    FROM saved_docs JOIN majority USING (feed, uuid) WHERE cluster_id IS NOT NULL
),
feeds AS (
    SELECT feed, count(*) AS n_documents, count(DISTINCT cluster_id) AS n_clusters,
        count(DISTINCT category) AS n_categories, round(avg(commonest / in_cluster), 6) AS purity,
        avg(ln(in_both * total / (in_cluster * in_category))) AS information,
        avg(ln(total / in_cluster) + ln(total / in_category)) / 2 AS entropy
    FROM (SELECT *, max(in_both) OVER (PARTITION BY feed, cluster_id) AS commonest FROM labelled)
    GROUP BY feed
)
SELECT * EXCLUDE (information, entropy), if(entropy = 0, 1, round(information / entropy, 6)) AS nmi
FROM feeds
"""
