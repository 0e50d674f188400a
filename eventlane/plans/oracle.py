"""DuckDB SQL stating what some jobs return, for testing them.

Each statement runs over the input tables registered as views under their
table names. Jobs whose result SQL cannot state exactly (decoding that
follows Spark's permissive JSON reader, streaming jobs that write folders,
estimates) have no statement here and are tested otherwise.
"""

from __future__ import annotations

# Distinct records of the device-events topic.
_DEVICE_EVENT_RECORDS = """
r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM topic_records WHERE topic = 'device-events'
)"""

# Each landing folder's effective commit log replayed: the files it holds.
_COMMITTED_LOG = r"""
logs AS (
  SELECT regexp_extract(path, '^(.*)/_spark_metadata/[^/]*$', 1) AS folder,
         CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\d+)', 1) AS BIGINT) AS batch,
         ends_with(path, '.compact') AS compact,
         decode(content) AS txt
  FROM sink_files
  WHERE path LIKE '%/_spark_metadata/%'
    AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^\d+(\.compact)?$')
),
newest_compact AS (SELECT folder, max(batch) AS n FROM logs WHERE compact GROUP BY folder),
effective AS (
  SELECT l.* FROM logs l LEFT JOIN newest_compact c USING (folder)
  WHERE c.n IS NULL OR l.batch > c.n OR (l.compact AND l.batch = c.n)
),
log_lines AS (
  SELECT folder, batch, unnest(string_split(txt, chr(10))) AS t,
         generate_subscripts(string_split(txt, chr(10)), 1) AS i
  FROM effective
),
entries AS (
  SELECT folder, batch, i,
         regexp_replace(json_extract_string(t, '$.path'), '^file:///', 'file:/') AS path,
         CAST(json_extract(t, '$.size') AS BIGINT) AS size,
         CAST(json_extract(t, '$.modificationTime') AS BIGINT) AS modification_ms,
         json_extract_string(t, '$.action') AS action
  FROM log_lines WHERE i > 1 AND trim(t) <> ''
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY batch DESC, i DESC) AS rn FROM entries
  WHERE path IS NOT NULL
),
committed_log AS (SELECT folder, path, size, modification_ms FROM latest WHERE rn = 1 AND action = 'add'),
data_files AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM sink_files
  WHERE ends_with(regexp_extract(path, '([^/]*)$', 1), '.json')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND path NOT LIKE '%/_spark_metadata/%'
),
committed_files AS (
  SELECT * FROM data_files WHERE regexp_replace(path, '^file:///', 'file:/') IN (SELECT path FROM committed_log)
)"""

# Committed files, one per name: the latest modificationTime, then greatest path.
_ONE_PER_NAME = """
per_name AS (
  SELECT *, md5(content) AS md5 FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY modificationTime DESC, path DESC) AS k
    FROM committed_files
  ) WHERE k = 1
),
objects AS (SELECT DISTINCT ON (container, name) * FROM object_listing WHERE container = 'device-landing')"""

# Each stopped query's checkpoint: committed and pending batches per partition.
_CHECKPOINT_STATE = r"""
ck AS (
  SELECT regexp_extract(path, '^(.*)/(metadata|sources/\d+/\d+|offsets/\d+|commits/\d+)$', 1) AS folder,
         regexp_extract(path, '^(.*)/(metadata|sources/\d+/\d+|offsets/\d+|commits/\d+)$', 2) AS rel,
         content
  FROM checkpoint_files
  WHERE regexp_matches(path, '^(.*)/(metadata|sources/\d+/\d+|offsets/\d+|commits/\d+)$')
),
ids AS (SELECT folder, json_extract_string(content, '$.id') AS query_id FROM ck WHERE rel = 'metadata'),
offs AS (SELECT folder, CAST(regexp_extract(rel, '(\d+)$', 1) AS BIGINT) AS batch FROM ck WHERE rel LIKE 'offsets/%'),
coms AS (SELECT folder, CAST(regexp_extract(rel, '(\d+)$', 1) AS BIGINT) AS batch FROM ck WHERE rel LIKE 'commits/%'),
cb AS (SELECT folder, max(batch) AS committed_batch FROM offs SEMI JOIN coms USING (folder, batch) GROUP BY folder),
pb AS (SELECT folder, max(batch) AS pending_batch FROM offs ANTI JOIN coms USING (folder, batch) GROUP BY folder),
last_lines AS (
  SELECT folder, rel,
         CASE WHEN rel LIKE 'offsets/%' THEN CAST(regexp_extract(rel, '(\d+)$', 1) AS BIGINT) END AS batch,
         list_filter(string_split(content, chr(10)), lambda x: trim(x) <> '')[-1] AS line
  FROM ck WHERE rel LIKE 'offsets/%' OR rel = 'sources/0/0'
),
topics AS (SELECT folder, rel, batch, line, unnest(json_keys(line)) AS topic FROM last_lines),
parts AS (
  SELECT folder, rel, batch, line, topic,
         unnest(json_keys(json_extract(line, '$."' || topic || '"'))) AS part
  FROM topics
),
vals AS (
  SELECT folder, rel, batch, topic, CAST(part AS INTEGER) AS "partition",
         CAST(json_extract(line, '$."' || topic || '"."' || part || '"') AS BIGINT) AS "offset"
  FROM parts
),
named AS (
  SELECT v.*, cb.committed_batch, pb.pending_batch
  FROM vals v LEFT JOIN cb USING (folder) LEFT JOIN pb USING (folder)
  WHERE v.rel = 'sources/0/0' OR v.batch = cb.committed_batch OR v.batch = pb.pending_batch
),
per_part AS (
  SELECT folder, topic, "partition",
         max(CASE WHEN rel <> 'sources/0/0' AND batch = committed_batch THEN "offset" END) AS c,
         max(CASE WHEN rel <> 'sources/0/0' AND batch = pending_batch THEN "offset" END) AS pending_offset,
         max(CASE WHEN rel = 'sources/0/0' THEN "offset" END) AS s
  FROM named GROUP BY folder, topic, "partition"
),
checkpoint_state AS (
  SELECT p.folder, ids.query_id, p.topic, p."partition", cb.committed_batch,
         CASE WHEN cb.committed_batch IS NULL THEN p.s ELSE p.c END AS committed_offset,
         pb.pending_batch, p.pending_offset
  FROM per_part p LEFT JOIN cb USING (folder) LEFT JOIN pb USING (folder) LEFT JOIN ids USING (folder)
)"""

# The producer's event id: md5 hex laid out 8-4-4-4-12, version 4, variant 8.
_EVENT_ID = """concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), '4' || substr(h, 14, 3),
                 '8' || substr(h, 18, 3), substr(h, 21, 12))"""

# Event-time text with six fraction digits, dropping an all-zero fraction.
_EVENT_TIME = r"""regexp_replace(strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', '')"""

PARTITION_OFFSET_SUMMARY = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM r GROUP BY topic, "partition"
"""

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM o
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS size
FROM n WHERE nxt > "offset" + 1
"""

EVENTS_PER_MINUTE = f"""
WITH {_DEVICE_EVENT_RECORDS}
SELECT to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
       count(*) AS records,
       CAST(coalesce(sum(coalesce(octet_length(value), 0)), 0) AS BIGINT) AS bytes
FROM r GROUP BY 1
"""

HOT_KEY_REPORT = f"""
WITH {_DEVICE_EVENT_RECORDS},
g AS (SELECT key, count(*) AS records, count(DISTINCT "partition") AS partitions FROM r GROUP BY key),
t AS (SELECT sum(records) AS total FROM g)
SELECT CAST(row_number() OVER (ORDER BY records DESC, decode(key) ASC NULLS LAST, key ASC NULLS LAST) AS INTEGER) AS rank,
       decode(key) AS key_text, records, records / total AS share, partitions
FROM g, t
ORDER BY rank LIMIT 10
"""

SINK_LOG_FILES = f"""
WITH {_COMMITTED_LOG}
SELECT folder, path, size, modification_ms FROM committed_log
"""

LANDED_FILE_SCAN = f"""
WITH {_COMMITTED_LOG}
SELECT path, name, length, content FROM committed_files
"""

ORPHAN_FILES_REPORT = f"""
WITH {_COMMITTED_LOG}
SELECT path, length, modificationTime, length = 0 AS is_empty
FROM data_files WHERE regexp_replace(path, '^file:///', 'file:/') NOT IN (SELECT path FROM committed_log)
"""

KEYS_SPANNING_PARTITIONS = f"""
WITH {_DEVICE_EVENT_RECORDS}
SELECT decode(key) AS key_text, count(DISTINCT "partition") AS partitions, count(*) AS records,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r WHERE key IS NOT NULL
GROUP BY key HAVING count(DISTINCT "partition") > 1
"""

LANDING_FOLDER_SUMMARY = f"""
WITH {_COMMITTED_LOG},
c AS (
  SELECT folder, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes,
         min(modification_ms) AS first_commit_ms, max(modification_ms) AS last_commit_ms
  FROM committed_log GROUP BY folder
),
o AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS orphans
  FROM data_files WHERE regexp_replace(path, '^file:///', 'file:/') NOT IN (SELECT path FROM committed_log)
  GROUP BY 1
)
SELECT coalesce(c.folder, o.folder) AS folder, coalesce(c.files, 0) AS files, coalesce(c.bytes, 0) AS bytes,
       c.first_commit_ms, c.last_commit_ms, coalesce(o.orphans, 0) AS orphans
FROM c FULL OUTER JOIN o ON c.folder = o.folder
"""

SINK_INTEGRITY_CHECK = f"""
WITH {_COMMITTED_LOG}
SELECT c.path, c.size AS logged_size, s.length AS listed_length,
       CASE WHEN s.length IS NULL THEN 'missing' WHEN s.length = c.size THEN 'ok' ELSE 'size_mismatch' END AS status
FROM committed_log c LEFT JOIN sink_files s ON s.path = c.path
"""

LANDED_FILE_STATS = f"""
WITH {_COMMITTED_LOG},
all_lines AS (SELECT path, unnest(string_split(decode(content), chr(10))) AS t FROM committed_files),
lines AS (SELECT path, t FROM all_lines WHERE t <> ''),
per_line AS (
  SELECT path,
         coalesce(json_extract_string(t, '$.eventId'), json_extract_string(t, '$.eventOffset'),
                  json_extract_string(t, '$.eventPublisher'), CAST(json_extract(t, '$.data') AS VARCHAR),
                  json_extract_string(t, '$.eventTime')) IS NULL AS all_null,
         coalesce(json_array_length(json_extract(t, '$.data.devices')), 0) AS elements
  FROM lines
)
SELECT f.path,
       count(p.path) AS lines,
       count(*) FILTER (WHERE p.all_null) AS empty_events,
       CAST(coalesce(sum(p.elements), 0) AS BIGINT) AS device_elements
FROM committed_files f LEFT JOIN per_line p ON p.path = f.path
GROUP BY f.path
"""

RECONCILE_DELIVERY = f"""
WITH {_COMMITTED_LOG}, {_ONE_PER_NAME}
SELECT coalesce(f.name, o.name) AS name,
       CASE WHEN o.name IS NULL THEN 'missing'
            WHEN f.name IS NULL THEN 'extra'
            WHEN f.length = o.bytes AND lower(f.md5) = lower(o.hash) THEN 'ok'
            ELSE 'differs' END AS status,
       f.length AS file_bytes, o.bytes AS object_bytes
FROM per_name f FULL OUTER JOIN objects o ON f.name = o.name
"""

DELIVER_MISSING_FILES = f"""
WITH {_COMMITTED_LOG}, {_ONE_PER_NAME}
SELECT f.path, f.name, f.length AS bytes, f.md5,
       CASE WHEN o.name IS NULL THEN 'missing' ELSE 'differs' END AS reason
FROM per_name f LEFT JOIN objects o ON f.name = o.name
WHERE o.name IS NULL OR o.bytes <> f.length OR lower(o.hash) <> lower(f.md5)
"""

CHECKPOINT_STATE = f"""
WITH {_CHECKPOINT_STATE}
SELECT * FROM checkpoint_state
"""

CONSUMER_LAG = f"""
WITH {_CHECKPOINT_STATE},
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY topic, "partition")
SELECT s.folder, s.topic, s."partition", s.committed_offset, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL AND s.committed_offset IS NOT NULL
            THEN greatest(e.end_offset - s.committed_offset, 0) END AS offset_lag,
       CASE WHEN s.committed_offset IS NOT NULL THEN
         (SELECT count(*) FROM recs x WHERE x.topic = s.topic AND x."partition" = s."partition"
            AND x."offset" >= s.committed_offset) END AS record_lag
FROM checkpoint_state s LEFT JOIN ends e USING (topic, "partition")
"""

INGEST_EVENTS_TABLE = f"""
SELECT {_EVENT_ID} AS eventId,
       CAST(event_id + 100 AS VARCHAR) AS eventOffset,
       'device' AS eventPublisher,
       CAST(user_id % 5 + 1 AS VARCHAR) AS deviceId,
       ['jeong', 'ba', 'mi', 'ji', 'won'][event_id % 5 + 1] AS name,
       [23, 3, 7, 35, 37][(event_id // 5) % 5 + 1] AS age,
       {_EVENT_TIME.format(ts="ts")} AS eventTime
FROM (SELECT *, md5(CAST(event_id AS VARCHAR)) AS h FROM events)
"""

_READINGS_MESSAGES = f"""
SELECT {{key}} AS key,
       {_EVENT_ID} AS eventId,
       99 + row_number() OVER (ORDER BY reading_id) AS eventOffset,
       'device' AS eventPublisher,
       device_id AS deviceId,
       device_name AS name,
       age,
       {_EVENT_TIME.format(ts="read_at")} AS eventTime
FROM (SELECT *, md5(CAST(reading_id AS VARCHAR)) AS h FROM device_readings)
"""

PRODUCE_DEVICE_EVENTS = _READINGS_MESSAGES.format(key="'device'")
PRODUCE_KEYED_BY_DEVICE = _READINGS_MESSAGES.format(key="CAST(device_id AS VARCHAR)")


def statements() -> dict[str, str]:
    """Job name to DuckDB SQL for the jobs whose result SQL states exactly."""
    return {
        "partition_offset_summary": PARTITION_OFFSET_SUMMARY,
        "offset_gaps": OFFSET_GAPS,
        "events_per_minute": EVENTS_PER_MINUTE,
        "hot_key_report": HOT_KEY_REPORT,
        "sink_log_files": SINK_LOG_FILES,
        "landed_file_scan": LANDED_FILE_SCAN,
        "orphan_files_report": ORPHAN_FILES_REPORT,
        "sink_integrity_check": SINK_INTEGRITY_CHECK,
        "keys_spanning_partitions": KEYS_SPANNING_PARTITIONS,
        "landing_folder_summary": LANDING_FOLDER_SUMMARY,
        "landed_file_stats": LANDED_FILE_STATS,
        "reconcile_delivery": RECONCILE_DELIVERY,
        "deliver_missing_files": DELIVER_MISSING_FILES,
        "checkpoint_state": CHECKPOINT_STATE,
        "consumer_lag": CONSUMER_LAG,
        "ingest_events_table": INGEST_EVENTS_TABLE,
        "produce_device_events": PRODUCE_DEVICE_EVENTS,
        "produce_keyed_by_device": PRODUCE_KEYED_BY_DEVICE,
    }
