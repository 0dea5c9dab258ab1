"""DuckDB reference SQL for the queries in `feed`."""

_FEED_CTES = """
emissions AS (
    SELECT *, list_transform(documents, lambda d: d.uuid) AS uuids,
        (emitted_at AT TIME ZONE 'UTC')::DATE AS day,
        lag(step) OVER (PARTITION BY cluster_id ORDER BY step) AS previous_step
    FROM (SELECT DISTINCT * FROM update_log)
),
listings AS (
    SELECT feed, cluster_id, step, day, unnest(documents, recursive := true) FROM emissions
),
placements AS (
    SELECT *, lag(cluster_id) OVER (PARTITION BY feed, uuid ORDER BY step) AS from_id
    FROM (SELECT feed, uuid, step, min(cluster_id) AS cluster_id FROM listings GROUP BY ALL)
),
homes AS (
    SELECT feed, uuid, cluster_id, step, min(step) OVER document AS first_step, text
    FROM listings WINDOW document AS (PARTITION BY feed, uuid)
    QUALIFY row_number() OVER (document ORDER BY step DESC, cluster_id) = 1
)"""

FORMATTED_UPDATES = """
SELECT cluster_id, step, updates,
    rpad(if(updates > 1, 'Update:', 'New cluster:'), 13, ' ') || cluster_id AS heading, documents
FROM update_log
"""

DELIVERED_UPDATES = """
SELECT DISTINCT cluster_id, step, feed, emitted_at, updates, len(documents) AS n_documents,
    documents
FROM update_log
"""

CURRENT_MEMBERSHIP = f"WITH {_FEED_CTES} SELECT * FROM homes"

BURSTS = f"""
WITH {_FEED_CTES},
gaps AS (
    SELECT *, emitted_at - lag(emitted_at) OVER (PARTITION BY cluster_id ORDER BY emitted_at) AS gap
    FROM emissions
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY cluster_id ORDER BY emitted_at) AS burst
    FROM gaps
)
SELECT cluster_id, min(emitted_at) AS started_at, feed, max(emitted_at) AS ended_at,
    count(*) AS n_emissions, max(step) AS last_step, max(len(documents)) AS largest
FROM numbered GROUP BY cluster_id, feed, burst
"""

LIFECYCLES = f"""
WITH {_FEED_CTES},
clusters AS (
    SELECT cluster_id, feed, min(step) AS born_step, max(step) AS last_step,
        count(*) AS n_emissions, arg_max(uuids, step) AS uuids
    FROM emissions GROUP BY ALL
)
SELECT * EXCLUDE uuids, len(uuids) AS last_size,
    (SELECT count(*) FROM homes WHERE homes.cluster_id = c.cluster_id) AS n_current,
    if(retired_step IS NULL, 'live', 'retired') AS status
FROM clusters c, LATERAL (
    SELECT min(step) AS retired_step FROM listings l
    WHERE l.feed = c.feed AND step > last_step AND list_contains(uuids, uuid)
)
"""

REVIVALS = f"""
WITH {_FEED_CTES}
SELECT e.cluster_id, e.step, e.feed, e.previous_step, min(other.step) AS retired_step,
    count(DISTINCT other.cluster_id) AS n_interim_ids
FROM emissions e
JOIN listings own ON own.cluster_id = e.cluster_id AND own.step = e.previous_step
JOIN listings other ON other.feed = e.feed AND other.uuid = own.uuid
WHERE other.step > e.previous_step AND other.step < e.step
GROUP BY ALL
"""

DELTAS = f"""
WITH {_FEED_CTES},
earlier AS (
    SELECT e.cluster_id, e.step, uuid, text
    FROM emissions e JOIN listings l ON l.cluster_id = e.cluster_id AND l.step = e.previous_step
)
SELECT cluster_id, step, uuid,
    CASE WHEN earlier.text IS NULL THEN 'added'
         WHEN listings.text IS NULL THEN 'removed'
         ELSE 'edited' END AS kind,
    listings.text
FROM listings FULL JOIN earlier USING (cluster_id, step, uuid)
WHERE listings.text IS DISTINCT FROM earlier.text
"""

REBUILT_REGISTRY = f"""
WITH {_FEED_CTES},
sets AS (
    SELECT *, list_sort(uuids) AS sorted,
        lag(list_sort(uuids)) OVER (PARTITION BY cluster_id ORDER BY step) AS earlier
    FROM emissions
),
entries AS (
    SELECT cluster_id, feed, max(step) FILTER (sorted IS DISTINCT FROM earlier) AS stored_step,
        max(updates) AS updates, arg_max(sorted, step) AS members
    FROM sets GROUP BY ALL
)
SELECT e.*, row_number() OVER (PARTITION BY feed ORDER BY stored_step, debut, cluster_id) AS place
FROM entries e, LATERAL (
    SELECT min(step) AS debut FROM listings l WHERE l.feed = e.feed AND list_contains(members, uuid)
)
"""

LOG_PROBLEMS = f"""
WITH {_FEED_CTES},
amounts AS (
    SELECT cluster_id, step, 'repeated' AS problem, feed, count(*) - 1 AS amount
    FROM update_log GROUP BY ALL
    UNION ALL
    SELECT cluster_id, step, 'counter', feed,
        updates - 1 - lag(updates, 1, 0) OVER (PARTITION BY cluster_id ORDER BY step)
    FROM emissions
    UNION ALL
    SELECT e.cluster_id, e.step, 'shrunk', e.feed, count(*)
    FROM emissions e JOIN listings l ON l.cluster_id = e.cluster_id AND l.step = e.previous_step
    WHERE NOT list_contains(uuids, uuid) GROUP BY ALL
)
SELECT * FROM amounts WHERE amount <> 0
"""

MEMBERSHIP_INTERVALS = f"""
WITH {_FEED_CTES}
SELECT feed, uuid, step AS from_step,
    lead(step) OVER (PARTITION BY feed, uuid ORDER BY step) AS to_step, cluster_id
FROM placements WHERE cluster_id IS DISTINCT FROM from_id
"""

LINEAGE = f"""
WITH {_FEED_CTES}
SELECT step, from_id, cluster_id AS to_id, feed, count(*) AS n_documents,
    count(*) OVER (PARTITION BY step, from_id) > 1 AS is_split,
    count(*) OVER (PARTITION BY step, cluster_id) > 1 AS is_merge
FROM placements WHERE cluster_id <> from_id GROUP BY step, from_id, cluster_id, feed
"""

FAMILIES = f"""
WITH RECURSIVE {_FEED_CTES},
listed AS (SELECT DISTINCT feed, uuid, cluster_id FROM listings),
links AS MATERIALIZED (
    SELECT DISTINCT a.cluster_id AS here, b.cluster_id AS there
    FROM listed a JOIN listed b USING (feed, uuid)
),
reached(origin, cluster_id) AS (
    SELECT here, here FROM links
    UNION
    SELECT origin, there FROM reached JOIN links ON here = cluster_id WHERE origin < there
),
named AS (SELECT cluster_id, min(origin) AS family_id FROM reached GROUP BY ALL),
families AS (
    SELECT feed, family_id, count(DISTINCT cluster_id) AS n_clusters,
        count(DISTINCT uuid) AS n_documents
    FROM named JOIN listed USING (cluster_id) GROUP BY ALL
)
SELECT * FROM named JOIN families USING (family_id)
"""

TRENDING = f"""
WITH {_FEED_CTES},
debuts AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY feed, uuid ORDER BY step, cluster_id) = 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, cluster_id)::INT AS place,
    feed, cluster_id, count(*) AS n_new
FROM debuts GROUP BY day, feed, cluster_id QUALIFY place <= 10
"""

DAILY_CENSUS = f"""
WITH {_FEED_CTES},
calendar AS (
    SELECT feed,
        unnest(generate_series(min(day), (SELECT max(day) FROM emissions), INTERVAL 1 DAY))::DATE
        AS day
    FROM emissions GROUP BY feed
),
daily_homes AS (
    SELECT c.feed, c.day, cluster_id
    FROM calendar c JOIN listings l ON l.feed = c.feed AND l.day <= c.day
    QUALIFY row_number() OVER (PARTITION BY c.feed, c.day, uuid ORDER BY step DESC, cluster_id) = 1
)
SELECT feed, day, sum(size)::BIGINT AS n_documents, count(*) AS n_clusters,
    count(*) FILTER (size = 1) AS n_singletons, max(size) AS largest
FROM (SELECT *, count(*) AS size FROM daily_homes GROUP BY ALL) GROUP BY ALL
"""
