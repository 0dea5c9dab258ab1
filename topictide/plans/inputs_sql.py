"""Common table expressions shared by the DuckDB reference queries."""

VALIDATED_ARRIVALS = """
measured AS (
    SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) AS norm,
        CASE WHEN embedding IS NULL THEN 'missing'
             WHEN len(embedding) <> 64 THEN 'wrong_size'
             WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
             WHEN norm = 0 THEN 'zero'
             ELSE 'ok' END AS status
    FROM embedded_docs
),
arrivals AS MATERIALIZED (
    SELECT *, list_transform(embedding, lambda x: x::DOUBLE / norm) AS vector
    FROM measured WHERE status = 'ok'
)"""

FEED_MEANS = """
feed_means AS MATERIALIZED (
    SELECT *, list_transform(linear_sum, lambda x: x / n) AS mean FROM saved_features
)"""
