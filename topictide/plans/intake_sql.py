"""DuckDB reference SQL for the queries in `intake`."""

from topictide.plans.inputs_sql import VALIDATED_ARRIVALS

_DELIVERIES_CTE = """
deliveries AS (SELECT *, attributes['uuid'] AS uuid, attributes['text'] AS text FROM messages)"""

LANDED_MESSAGES = """
SELECT seq, message_id, feed, channel, publish_time, received_at, data,
    list_sort(map_entries(attributes)) AS attributes
FROM messages
"""

DECODED_MESSAGES = f"""
WITH {_DELIVERIES_CTE}
SELECT seq, feed,
    CASE WHEN text IS NULL THEN 'no_text' WHEN uuid IS NULL THEN 'no_uuid' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN uuid END AS uuid,
    CASE WHEN status = 'ok' THEN replace(text, chr(10), ' ') END AS text
FROM deliveries
"""

FIRST_DELIVERIES = f"""
WITH {_DELIVERIES_CTE}
SELECT message_id, seq, feed, received_at, uuid, text
FROM deliveries QUALIFY seq = min(seq) OVER (PARTITION BY message_id)
"""

PAYLOAD_VALIDATION_RESULTS = f"""
WITH {_DELIVERIES_CTE}
SELECT feed,
    CASE WHEN text IS NULL THEN 'no_text'
         WHEN data IS NULL THEN 'no_data'
         WHEN data = encode(text) THEN 'equal'
         WHEN try(decode(data)) IS NULL THEN 'not_utf8'
         ELSE 'different' END AS verdict,
    count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages, min(seq) AS first_seq
FROM deliveries GROUP BY ALL
"""

HOURLY_THROUGHPUT = f"""
WITH {_DELIVERIES_CTE}
SELECT feed, to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS hour_start,
    count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
    count(*) FILTER (text IS NULL OR uuid IS NULL) AS n_invalid,
    max(epoch_us(received_at) - epoch_us(publish_time)) AS max_lag_us
FROM deliveries GROUP BY ALL
"""

NORMALIZED_EMBEDDINGS = f"""
WITH {VALIDATED_ARRIVALS}
SELECT seq, measured.uuid, measured.status, arrivals.norm, vector AS normalized_text_embedding
FROM measured LEFT JOIN arrivals USING (seq)
"""

UPSERTED_DOCUMENTS = f"""
WITH {VALIDATED_ARRIVALS},
latest AS (
    SELECT feed, uuid, min(seq) AS first_seq, arg_max(text, seq) AS text,
        arg_max(vector, seq) AS vector
    FROM arrivals GROUP BY ALL
)
SELECT feed, uuid, coalesce(s.first_seq, a.first_seq) AS first_seq,
    coalesce(a.text, s.text) AS text, coalesce(a.vector, s.vector::DOUBLE[]) AS vector, cluster_id,
    CASE WHEN s.first_seq IS NULL THEN 'inserted'
         WHEN a.first_seq IS NULL THEN 'kept'
         ELSE 'updated' END AS outcome
FROM saved_docs s FULL JOIN latest a USING (feed, uuid)
"""
