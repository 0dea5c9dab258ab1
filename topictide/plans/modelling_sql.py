"""DuckDB reference SQL for the queries in `modelling` that search per-feed models."""

from topictide.plans.inputs_sql import VALIDATED_ARRIVALS, FEED_MEANS

_NEAREST_IN_FEED_CTES = f"""
{VALIDATED_ARRIVALS}, {FEED_MEANS},
nearest AS (
    SELECT *, list_distance(vector, mean) AS distance
    FROM arrivals LEFT JOIN feed_means USING (feed)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance, cf_id) = 1
)"""

NEAREST_SUMMARIES = f"""
WITH {_NEAREST_IN_FEED_CTES}
SELECT seq, feed, uuid, cf_id, round(distance, 6) AS distance FROM nearest
"""

NOVEL_ARRIVALS = f"""
WITH {_NEAREST_IN_FEED_CTES},
absorbed AS (
    SELECT *, list_transform(linear_sum, lambda x, i: (x + vector[i]) / (n + 1)) AS moved,
        sqrt(abs((squared_sum + 1) / (n + 1) - list_dot_product(moved, moved))) AS radius_after
    FROM nearest
)
SELECT seq, feed, uuid, cf_id, radius_after FROM absorbed WHERE cf_id IS NULL OR radius_after > 0.7
"""

SUMMARY_MEMBER_COUNTS = f"""
WITH {FEED_MEANS},
nearest AS (
    SELECT first_seq, cf_id FROM saved_docs JOIN feed_means USING (feed)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY first_seq ORDER BY list_distance(vector::DOUBLE[], mean), cf_id
    )
)
SELECT cf_id, feed, n, count(first_seq) AS n_documents, count(first_seq) > 0 AS kept
FROM saved_features LEFT JOIN nearest USING (cf_id) GROUP BY ALL
"""
