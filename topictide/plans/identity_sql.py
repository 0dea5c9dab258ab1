"""DuckDB reference SQL for the queries in `identity`, using direct member list comparisons."""

CURRENT_CLUSTERS = """
SELECT feed, model_label, list(uuid ORDER BY uuid) AS members, count(*) AS n_documents,
    min(first_seq) AS first_seq
FROM model_labels GROUP BY ALL
"""

_MATCH_CTES = f"""
matches AS (
    SELECT c.*, r.cluster_id AS inherited_id, r.updates, r.members = c.members AS is_equal,
        count(r.cluster_id) OVER cluster AS n_candidates
    FROM ({CURRENT_CLUSTERS}) c
    LEFT JOIN saved_registry r ON r.feed = c.feed AND list_has_all(c.members, r.members)
    WINDOW cluster AS (PARTITION BY c.feed, model_label)
    QUALIFY row_number() OVER (cluster ORDER BY is_equal DESC, stored_order) = 1
),
compared AS (
    SELECT feed, model_label, inherited_id, updates, n_documents,
        count(*) FILTER (d.cluster_id IS NULL) AS n_new,
        count(d.cluster_id) FILTER (d.cluster_id IS DISTINCT FROM inherited_id) AS n_moved,
        list(struct_pack(uuid, text) ORDER BY l.first_seq) AS documents
    FROM matches JOIN model_labels l USING (feed, model_label)
    LEFT JOIN saved_docs d USING (feed, uuid)
    GROUP BY ALL
)"""

MATCHED_CLUSTERS = f"""
WITH {_MATCH_CTES}
SELECT feed, model_label,
    CASE WHEN is_equal THEN 'equal' WHEN NOT is_equal THEN 'subset' ELSE 'none' END AS match_kind,
    inherited_id AS cluster_id, n_candidates
FROM matches
"""

CHANGED_CLUSTERS = f"""
WITH {_MATCH_CTES}
SELECT feed, model_label, inherited_id, n_documents, n_new, n_moved
FROM compared WHERE n_new + n_moved > 0
"""

ADVANCED_COUNTERS = f"""
WITH {_MATCH_CTES}
SELECT cluster_id, r.feed, inherited_id IS NOT NULL AS live,
    coalesce(n_new + n_moved > 0, false) AS emitted, r.updates + emitted::INT AS updates
FROM saved_registry r LEFT JOIN compared ON inherited_id = cluster_id
"""

UPDATE_RECORDS = f"""
WITH {_MATCH_CTES}
SELECT feed, model_label, inherited_id, coalesce(updates, 0) + 1 AS updates, documents
FROM compared WHERE n_new + n_moved > 0
"""

STATE_PROBLEMS = """
SELECT feed, if(r.members IS NULL, 'unknown_cluster', 'not_listed') AS problem, uuid AS subject
FROM saved_docs d LEFT JOIN saved_registry r USING (feed, cluster_id)
WHERE d.cluster_id IS NOT NULL AND list_contains(r.members, uuid) IS NOT TRUE
UNION
SELECT feed, 'unknown_member', cluster_id
FROM (SELECT feed, cluster_id, unnest(members) AS uuid FROM saved_registry)
ANTI JOIN saved_docs USING (feed, uuid)
UNION
SELECT feed, 'equal_sets', cluster_id FROM saved_registry
QUALIFY stored_order > min(stored_order) OVER (PARTITION BY feed, members)
UNION
SELECT feed, 'too_wide', cf_id::VARCHAR FROM saved_features
WHERE squared_sum / n - list_dot_product(linear_sum, linear_sum) / n / n > 0.490001
UNION
SELECT feed, 'no_model', feed FROM saved_docs ANTI JOIN saved_features USING (feed)
"""

STATE_SIZES = """
WITH entries AS (
    SELECT feed, len(members) AS size,
        NOT EXISTS (FROM saved_docs d WHERE d.feed = r.feed AND d.cluster_id = r.cluster_id) AS dead
    FROM saved_registry r
)
SELECT feed, coalesce(COLUMNS(* EXCLUDE feed), 0)::BIGINT AS "\\0"
FROM (
    SELECT feed, count(*) AS n_documents, count(*) - count(cluster_id) AS n_unassigned,
        sum(strlen(text)) AS text_bytes
    FROM saved_docs GROUP BY feed
) FULL JOIN (
    SELECT feed, count(*) AS n_summaries, sum(n) AS n_fitted FROM saved_features GROUP BY feed
) USING (feed) FULL JOIN (
    SELECT feed, count(*) AS n_entries, count(*) FILTER (dead) AS n_dead, sum(size) AS n_listed,
        sum(size) FILTER (dead) AS n_listed_dead
    FROM entries GROUP BY feed
) USING (feed)
"""
