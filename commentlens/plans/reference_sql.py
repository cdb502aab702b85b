"""Reference SQL (DuckDB dialect) stating what each job returns.

Each query runs over the input tables registered as views under their own names
and is an independent formulation of the job: joins and string functions where
the jobs use arrays and VARIANT parsing. Tests compare every job with its query.
"""

from __future__ import annotations

_FIELDS = "'id','name','author','body','community','upvotes','downvotes','over_18','timestamp','permalink'"

# Every message with its lower-cased value and the first reason it is rejected
# (null when accepted).
CLASSIFIED_MESSAGES = f"""
classified AS (
  SELECT "partition", "offset", key, lv, published_at,
    CASE
      WHEN key IS NULL THEN 'null_key'
      WHEN lv IS NULL OR NOT json_valid(lv) OR json_type(lv) <> 'OBJECT' THEN 'bad_json'
      WHEN len(list_filter(json_keys(lv), lambda k: k NOT IN ({_FIELDS}))) > 0 THEN 'unknown_field'
      WHEN coalesce(json_type(lv, '$.author'), 'MISSING') <> 'VARCHAR' THEN 'no_author'
      WHEN NOT (
        coalesce(json_type(lv, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(lv, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(lv, '$.body'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(lv, '$.community'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(lv, '$.permalink'), 'NULL') IN ('VARCHAR', 'NULL')
        AND (coalesce(json_type(lv, '$.upvotes'), 'NULL') = 'NULL'
             OR (json_type(lv, '$.upvotes') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                 AND TRY_CAST(json_extract_string(lv, '$.upvotes') AS INTEGER) IS NOT NULL))
        AND (coalesce(json_type(lv, '$.downvotes'), 'NULL') = 'NULL'
             OR (json_type(lv, '$.downvotes') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                 AND TRY_CAST(json_extract_string(lv, '$.downvotes') AS INTEGER) IS NOT NULL))
        AND coalesce(json_type(lv, '$.over_18'), 'NULL') IN ('BOOLEAN', 'NULL')
        AND coalesce(json_type(lv, '$.timestamp'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
      ) THEN 'bad_type'
    END AS reason
  FROM (SELECT "partition", "offset", key, lower(value) AS lv, published_at FROM messages)
)"""

# Accepted messages with their ten typed fields.
PARSED_MESSAGES = f"""
{CLASSIFIED_MESSAGES},
parsed AS (
  SELECT "partition", "offset", key, lv, published_at,
    json_extract_string(lv, '$.id') AS id,
    json_extract_string(lv, '$.name') AS name,
    json_extract_string(lv, '$.author') AS author,
    json_extract_string(lv, '$.body') AS body,
    json_extract_string(lv, '$.community') AS community,
    coalesce(TRY_CAST(json_extract_string(lv, '$.upvotes') AS INTEGER), 0) AS upvotes,
    coalesce(TRY_CAST(json_extract_string(lv, '$.downvotes') AS INTEGER), 0) AS downvotes,
    coalesce(TRY_CAST(json_extract_string(lv, '$.over_18') AS BOOLEAN), false) AS over_18,
    coalesce(TRY_CAST(json_extract_string(lv, '$.timestamp') AS DOUBLE), 0.0) AS "timestamp",
    json_extract_string(lv, '$.permalink') AS permalink
  FROM classified WHERE reason IS NULL
)"""

DICTIONARY_TERMS_CTE = """
terms AS (
  SELECT ord, category, term_pos, term FROM (
    SELECT ord, category,
           unnest(range(1, len(parts) + 1)) AS term_pos, unnest(parts) AS term
    FROM (SELECT ord, category, string_split(coalesce(keywords, ''), ',') AS parts
          FROM keyword_dictionary)
  ) WHERE term <> ''
)"""

# One row per accepted message and match, with the (General, general) fallback.
MATCHES_CTE = f"""
{PARSED_MESSAGES},
{DICTIONARY_TERMS_CTE},
hits AS (
  SELECT p."partition", p."offset", t.ord, t.term_pos, t.category, t.term AS keyword
  FROM parsed p JOIN terms t ON contains(p.lv, lower(t.term))
),
matches AS (
  SELECT p."partition", p."offset", p.key AS comment_id, p.author AS username, p.community AS forum,
         p."timestamp", h.ord, h.term_pos,
         coalesce(h.category, 'General') AS category, coalesce(h.keyword, 'general') AS keyword,
         row_number() OVER (PARTITION BY p."partition", p."offset" ORDER BY h.ord, h.term_pos) AS match_pos
  FROM parsed p LEFT JOIN hits h ON p."partition" = h."partition" AND p."offset" = h."offset"
)"""

KEYWORD_TAGS = f"""
WITH {MATCHES_CTE}
SELECT "partition", "offset", CAST(match_pos AS INTEGER) AS match_pos, comment_id, username,
       category, keyword, "timestamp"
FROM matches"""

MESSAGE_PARSE = f"""
WITH {PARSED_MESSAGES}
SELECT "partition", "offset", id, name, author, body, community, upvotes, downvotes, over_18,
       "timestamp", permalink
FROM parsed"""

MESSAGE_REJECTS = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT "partition", "offset", key, reason FROM classified WHERE reason IS NOT NULL"""

DICTIONARY_TERMS = f"""
WITH {DICTIONARY_TERMS_CTE}
SELECT ord, category, CAST(term_pos AS INTEGER) AS term_pos, term FROM terms"""

DICTIONARY_MERGE = """
SELECT category, string_agg(coalesce(keywords, ''), ',' ORDER BY ord) AS keywords,
       count(*) AS row_count
FROM keyword_dictionary GROUP BY category"""

DICTIONARY_COVERAGE = f"""
WITH {MATCHES_CTE}
SELECT t.ord, CAST(t.term_pos AS INTEGER) AS term_pos, t.category, t.term,
       count(m.ord) AS message_count
FROM terms t LEFT JOIN matches m ON m.ord = t.ord AND m.term_pos = t.term_pos
GROUP BY t.ord, t.term_pos, t.category, t.term"""

FORUM_CATEGORY_COUNTS = f"""
WITH {MATCHES_CTE}
SELECT forum, category, count(*) AS match_count FROM matches GROUP BY forum, category"""

AUTHOR_KEYWORD_COUNTS = f"""
WITH {MATCHES_CTE}
SELECT username, keyword, count(*) AS match_count FROM matches GROUP BY username, keyword"""

TOP_AUTHORS_PER_CATEGORY = f"""
WITH {MATCHES_CTE},
counts AS (SELECT category, username, count(*) AS match_count FROM matches GROUP BY 1, 2),
ranked AS (
  SELECT category, username, match_count,
         row_number() OVER (PARTITION BY category ORDER BY match_count DESC, username) AS rank
  FROM counts)
SELECT category, CAST(rank AS INTEGER) AS rank, username, match_count FROM ranked WHERE rank <= 10"""

VOTE_STATS_BY_CATEGORY = f"""
WITH {MATCHES_CTE},
per_message AS (SELECT DISTINCT "partition", "offset", category FROM matches)
SELECT pm.category, count(*) AS messages, avg(p.upvotes) AS avg_upvotes,
       avg(p.downvotes) AS avg_downvotes
FROM per_message pm JOIN parsed p ON p."partition" = pm."partition" AND p."offset" = pm."offset"
GROUP BY pm.category"""

KEYWORD_COOCCURRENCE = f"""
WITH {MATCHES_CTE},
kw AS (SELECT DISTINCT "partition", "offset", keyword FROM matches WHERE ord IS NOT NULL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS message_count
FROM kw a JOIN kw b ON a."partition" = b."partition" AND a."offset" = b."offset"
 AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword"""

COMMENT_DEDUP = f"""
WITH {CLASSIFIED_MESSAGES},
acc AS (SELECT lower(key) AS comment_key, "partition", "offset", published_at
        FROM classified WHERE reason IS NULL)
SELECT comment_key,
       arg_min("partition", (epoch_us(published_at), "partition", "offset")) AS "partition",
       arg_min("offset", (epoch_us(published_at), "partition", "offset")) AS "offset",
       count(*) AS deliveries
FROM acc GROUP BY comment_key"""

LATE_MESSAGES = f"""
WITH {PARSED_MESSAGES}
SELECT "partition", "offset", epoch_us(published_at) / 1000000.0 - "timestamp" AS lateness_seconds
FROM parsed
WHERE "timestamp" > 0 AND epoch_us(published_at) / 1000000.0 - "timestamp" > 600"""

REJECT_SUMMARY = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT to_timestamp((epoch_us(published_at) // 3600000000) * 3600) AS hour, reason,
       count(*) AS reject_count
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2"""

STREAM_RESUME = """
WITH pos AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS resume
  FROM offset_commits WHERE group_id = 'tagger-main' GROUP BY "partition")
SELECT m."partition", m."offset", m.key
FROM messages m LEFT JOIN pos ON m."partition" = pos."partition"
WHERE m."offset" >= coalesce(pos.resume, 0)"""

KEY_RUNS = """
WITH keyed AS (
  SELECT "partition", "offset", key, lower(key) AS lk,
         lag(lower(key)) OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
  FROM messages WHERE key IS NOT NULL),
starts AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> lk THEN 1 ELSE 0 END)
              OVER (PARTITION BY "partition" ORDER BY "offset") AS run_no
  FROM keyed)
SELECT "partition", "offset", CAST(run_no AS BIGINT) AS run_no,
       first_value(key) OVER (PARTITION BY "partition", run_no ORDER BY "offset") AS run_key,
       count(*) OVER (PARTITION BY "partition", run_no) AS run_size
FROM starts"""

# ---- the tag store --------------------------------------------------------------

CELL_ROWS_CTE = """
named AS (
  SELECT row_key, value, version,
    CASE
      WHEN lower(family) = 'key_family' AND lower(qualifier) = 'key' THEN 'key'
      WHEN lower(family) = 'key_family' AND lower(qualifier) = 'user' THEN 'user'
      WHEN lower(family) = 'key_family' AND lower(qualifier) = 'timestamp' THEN 'timestamp'
      WHEN lower(family) = 'comment_family' AND lower(qualifier) = 'comment_analysis' THEN 'comment_analysis'
      WHEN lower(family) = 'comment_family' AND lower(qualifier) = 'keyword' THEN 'keyword'
    END AS field
  FROM analysis_cells),
newest AS (
  SELECT row_key, field, arg_max(value, (version, value)) AS value
  FROM named WHERE field IS NOT NULL GROUP BY row_key, field),
keys AS (SELECT DISTINCT row_key FROM analysis_cells),
cell_rows AS (
  SELECT k.row_key,
    coalesce(max(CASE WHEN n.field = 'key' THEN n.value END), '') AS key,
    coalesce(max(CASE WHEN n.field = 'user' THEN n.value END), '') AS "user",
    coalesce(max(CASE WHEN n.field = 'timestamp' THEN n.value END), '') AS "timestamp",
    coalesce(max(CASE WHEN n.field = 'comment_analysis' THEN n.value END), '') AS comment_analysis,
    coalesce(max(CASE WHEN n.field = 'keyword' THEN n.value END), '') AS keyword
  FROM keys k LEFT JOIN newest n ON n.row_key = k.row_key GROUP BY k.row_key)"""

# Pairs of a stored row: lists split dropping trailing empty items, padded with ''.
TAG_PAIRS_CTE = f"""
{CELL_ROWS_CTE},
lists AS (
  SELECT row_key,
    CASE WHEN rtrim(comment_analysis, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(comment_analysis, ','), ',') END AS cats,
    CASE WHEN rtrim(keyword, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(keyword, ','), ',') END AS kws,
    comment_analysis = '' OR keyword = '' AS no_pairs
  FROM cell_rows),
pairs AS (
  SELECT row_key, i AS pair_no, coalesce(cats[i], '') AS category, coalesce(kws[i], '') AS keyword
  FROM (SELECT row_key, cats, kws, unnest(range(1, greatest(len(cats), len(kws)) + 1)) AS i
        FROM lists WHERE NOT no_pairs))"""

VIEW_CTE = f"""
{TAG_PAIRS_CTE},
joined AS (
  SELECT row_key, string_agg(category, ',' ORDER BY pair_no) AS cats,
         string_agg(keyword, ',' ORDER BY pair_no) AS kws
  FROM pairs GROUP BY row_key),
view AS (
  SELECT r.row_key, r.key, r."user", coalesce(j.cats, 'General') AS comment_analysis,
         coalesce(j.kws, '') AS keyword, r."timestamp"
  FROM cell_rows r LEFT JOIN joined j ON j.row_key = r.row_key
  WHERE r.key <> '' AND r."user" <> '')"""

RESULTS_CTE = f"""
{VIEW_CTE},
results AS (
  SELECT key AS comment_id, "user" AS username, comment_analysis AS category,
         unnest(string_split(keyword, ',')) AS tags, TRY_CAST("timestamp" AS DOUBLE) AS "timestamp"
  FROM view)"""

CELLS_TO_ROWS = f"""
WITH {CELL_ROWS_CTE}
SELECT row_key, key, "user", "timestamp", comment_analysis, keyword FROM cell_rows"""

TAG_PAIRS = f"""
WITH {TAG_PAIRS_CTE}
SELECT row_key, CAST(pair_no AS INTEGER) AS pair_no, category, keyword FROM pairs"""

ANALYSIS_VIEW = f"""
WITH {VIEW_CTE}
SELECT row_key, key, "user", comment_analysis, keyword, "timestamp" FROM view"""

SUMMARY_LINES = f"""
WITH {VIEW_CTE}
SELECT v.row_key, concat_ws('|', v."user", coalesce(j.cats, ''), coalesce(j.kws, ''), v."timestamp") AS line
FROM view v LEFT JOIN joined j ON j.row_key = v.row_key"""

COMMENT_RESULTS = f"""
WITH {RESULTS_CTE}
SELECT comment_id, username, category, tags, "timestamp" FROM results"""

CATEGORY_COUNTS = f"""
WITH {VIEW_CTE}
SELECT category, count(*) AS comment_count
FROM (SELECT unnest(string_split(comment_analysis, ',')) AS category FROM view)
GROUP BY category ORDER BY comment_count DESC, category"""

TOP_CATEGORIES = f"""
{CATEGORY_COUNTS}
LIMIT 50"""

KEYWORD_TREND = f"""
WITH {RESULTS_CTE}
SELECT to_timestamp(floor("timestamp" / 60) * 60) AS time, tags, count(*) AS comment_count
FROM results GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

# ---- the raw feed -----------------------------------------------------------------

COMMENT_PROJECT = """
SELECT id, name, author.name AS author, body, community.display_name AS community,
       ups AS upvotes, downs AS downvotes, over_18, created_utc AS "timestamp", permalink
FROM api_comments WHERE author IS NOT NULL"""

COMMUNITY_FILTER = """
SELECT id, community.display_name AS forum, created_utc, fetched_at
FROM api_comments a
WHERE EXISTS (SELECT 1 FROM watched_forums w WHERE lower(w.forum) = lower(a.community.display_name))"""

NEW_COMMENTS = """
SELECT id, created_utc, fetched_at FROM api_comments WHERE created_utc >= 1777852800"""

DAILY_ACTIVE_AUTHORS = """
SELECT community.display_name AS forum,
       CAST(to_timestamp(floor(created_utc / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT author.name) AS authors, count(*) AS row_count
FROM api_comments GROUP BY 1, 2"""

FEED_DELAY_STATS = """
WITH d AS (SELECT community.display_name AS forum,
                  epoch_us(fetched_at) / 1000000.0 - created_utc AS delay FROM api_comments),
r AS (SELECT forum, delay, row_number() OVER (PARTITION BY forum ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY forum) AS n FROM d)
SELECT forum, max(n) AS row_count, min(delay) AS min_delay,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN delay END) AS median_delay,
       max(delay) AS max_delay
FROM r GROUP BY forum"""

LATEST_COMMENT_STATE = """
SELECT id,
  arg_min_null(community.display_name, (-epoch_us(fetched_at), -CAST(ups AS BIGINT), body IS NOT NULL, body, author.name IS NOT NULL, author.name, community.display_name, over_18, created_utc)) AS forum,
  arg_min_null(author.name, (-epoch_us(fetched_at), -CAST(ups AS BIGINT), body IS NOT NULL, body, author.name IS NOT NULL, author.name, community.display_name, over_18, created_utc)) AS author,
  arg_min_null(body, (-epoch_us(fetched_at), -CAST(ups AS BIGINT), body IS NOT NULL, body, author.name IS NOT NULL, author.name, community.display_name, over_18, created_utc)) AS body,
  arg_min_null(ups, (-epoch_us(fetched_at), -CAST(ups AS BIGINT), body IS NOT NULL, body, author.name IS NOT NULL, author.name, community.display_name, over_18, created_utc)) AS ups,
  arg_min_null(over_18, (-epoch_us(fetched_at), -CAST(ups AS BIGINT), body IS NOT NULL, body, author.name IS NOT NULL, author.name, community.display_name, over_18, created_utc)) AS over_18,
  arg_min_null(created_utc, (-epoch_us(fetched_at), -CAST(ups AS BIGINT), body IS NOT NULL, body, author.name IS NOT NULL, author.name, community.display_name, over_18, created_utc)) AS created_utc,
  max(fetched_at) AS fetched_at,
  count(*) AS fetches
FROM api_comments GROUP BY id"""

COMMENT_EDIT_HISTORY = """
WITH v AS (SELECT id, body, min(fetched_at) AS first_fetched_at FROM api_comments GROUP BY id, body),
m AS (SELECT id FROM v GROUP BY id HAVING count(*) > 1)
SELECT v.id, CAST(row_number() OVER (PARTITION BY v.id ORDER BY first_fetched_at, body NULLS FIRST)
                  AS INTEGER) AS version_no, v.body, v.first_fetched_at
FROM v JOIN m ON m.id = v.id"""

CONSUMER_LAG = """
WITH hours AS (SELECT unnest(generate_series(date_trunc('hour', min(published_at)), date_trunc('hour', max(published_at)),
                                             INTERVAL 1 HOUR)) AS hour FROM messages),
grid AS (SELECT * FROM (SELECT DISTINCT group_id FROM offset_commits), (SELECT DISTINCT partition FROM messages), hours),
ends AS (SELECT g.group_id, g.partition, g.hour, coalesce(max("offset") + 1, 0) AS end_offset
         FROM grid g LEFT JOIN messages m ON m.partition = g.partition AND m.published_at < g.hour + INTERVAL 1 HOUR GROUP BY ALL),
commits AS (SELECT g.group_id, g.partition, g.hour,
                   coalesce(last(committed_offset ORDER BY committed_at, committed_offset), 0) AS committed_offset
            FROM grid g LEFT JOIN offset_commits c ON c.group_id = g.group_id AND c.partition = g.partition
                 AND c.committed_at < g.hour + INTERVAL 1 HOUR GROUP BY ALL)
SELECT e.group_id, e.partition, e.hour, end_offset, committed_offset, end_offset - committed_offset AS lag,
       min(m.published_at) AS waiting_since
FROM ends e JOIN commits c USING (group_id, partition, hour)
LEFT JOIN messages m ON m.partition = e.partition AND m."offset" >= c.committed_offset AND m.published_at < e.hour + INTERVAL 1 HOUR
GROUP BY ALL"""

STORE_RECOVERY = f"""
WITH {CELL_ROWS_CTE},
fields AS (SELECT row_key, version, lower(family) || ':' || lower(qualifier) AS field, max(value) AS value
           FROM analysis_cells GROUP BY ALL),
writes AS (SELECT row_key, version,
    coalesce(max(value) FILTER (field = 'key_family:key'), '') AS key, coalesce(max(value) FILTER (field = 'key_family:user'), '') AS "user",
    coalesce(max(value) FILTER (field = 'key_family:timestamp'), '') AS "timestamp",
    coalesce(max(value) FILTER (field = 'comment_family:comment_analysis'), '') AS comment_analysis,
    coalesce(max(value) FILTER (field = 'comment_family:keyword'), '') AS keyword FROM fields GROUP BY ALL),
lost AS (SELECT * FROM writes WHERE key <> '' AND "user" <> '' AND key NOT IN (SELECT key FROM cell_rows)
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY version DESC, row_key) = 1),
top AS (SELECT coalesce(max(CAST(row_key AS HUGEINT)), 0) AS last_key FROM analysis_cells WHERE regexp_full_match(row_key, '[0-9]+'))
SELECT CAST(last_key + row_number() OVER (ORDER BY version, key) AS VARCHAR) AS row_key, key, "user", "timestamp",
       comment_analysis, keyword, row_key AS old_row_key, version FROM lost, top"""

STREAM_AUTHOR_SESSIONS = """
WITH rows AS (SELECT id, author.name AS author, created_utc, epoch_us(fetched_at) / 1e6 - created_utc BETWEEN 0 AND 86400 AS live
              FROM api_comments WHERE author.name IS NOT NULL),
comments AS (SELECT DISTINCT 'batch' AS side, id, author, created_utc FROM rows
             UNION ALL SELECT DISTINCT 'stream', id, author, created_utc FROM rows WHERE live),
starts AS (SELECT *, coalesce(created_utc - lag(created_utc) OVER w > 1800, true) AS fresh
           FROM comments WINDOW w AS (PARTITION BY side, author ORDER BY created_utc, id)),
numbered AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY side, author ORDER BY created_utc, id ROWS UNBOUNDED PRECEDING) AS n
             FROM starts),
sessions AS (SELECT side, author, n, min(created_utc) AS session_start, max(created_utc) AS session_end, count(*) AS comments
             FROM numbered GROUP BY ALL)
SELECT author, session_start, max(session_end) FILTER (side = 'stream') AS stream_end, max(comments) FILTER (side = 'stream') AS stream_count,
       max(session_end) FILTER (side = 'batch') AS batch_end, max(comments) FILTER (side = 'batch') AS batch_count
FROM sessions GROUP BY author, session_start"""

# ---- the tag store against the message log, and what the feed talks about -----------------

TAGGED_VIEW_CTE = VIEW_CTE.replace("analysis_cells", "tagged_cells")

STORE_AUDIT = f"""
WITH {CLASSIFIED_MESSAGES},
{TAGGED_VIEW_CTE},
pos AS (SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS resume
        FROM offset_commits WHERE group_id = 'tagger-main' GROUP BY "partition"),
sent AS (SELECT lower(key) AS comment_key, count(*) AS n FROM classified JOIN pos USING ("partition")
         WHERE reason IS NULL AND "offset" < resume GROUP BY 1),
held AS (SELECT lower(key) AS comment_key, count(*) AS n FROM cell_rows WHERE key <> '' GROUP BY 1)
SELECT comment_key, coalesce(sent.n, 0) AS deliveries, coalesce(held.n, 0) AS stored_rows
FROM sent FULL JOIN held USING (comment_key) WHERE coalesce(sent.n, 0) <> coalesce(held.n, 0)"""

TAG_DRIFT = f"""
WITH {MATCHES_CTE},
{TAGGED_VIEW_CTE},
first AS (SELECT lower(key) AS comment_key, arg_min("partition", (published_at, "partition", "offset")) AS "partition",
                 arg_min("offset", (published_at, "partition", "offset")) AS "offset" FROM parsed GROUP BY 1),
sides AS (SELECT 'stored' AS side, unnest(string_split(v.comment_analysis, ',')) AS category
         FROM view v JOIN first f ON lower(v.key) = f.comment_key
         UNION ALL SELECT 'fresh', m.category FROM view v JOIN first f ON lower(v.key) = f.comment_key
         JOIN matches m ON m."partition" = f."partition" AND m."offset" = f."offset"),
counts AS (SELECT category, count(*) FILTER (side = 'stored') AS stored_matches, count(*) FILTER (side = 'fresh') AS fresh_matches
           FROM sides GROUP BY category),
shares AS (SELECT *, stored_matches / sum(stored_matches) OVER () AS stored_share, fresh_matches / sum(fresh_matches) OVER () AS fresh_share
           FROM counts)
SELECT *, fresh_share - stored_share AS drift FROM shares"""

# The whole store as it was at each hour's end, its row keys told apart by the hour.
CATEGORY_HISTORY = f"""
WITH hours AS (SELECT DISTINCT version // 3600000 AS h FROM analysis_cells),
cells_then AS (SELECT h || ':' || row_key AS row_key, family, qualifier, value, version
               FROM hours JOIN analysis_cells ON version < (h + 1) * 3600000),
{VIEW_CTE.replace("analysis_cells", "cells_then")}
SELECT to_timestamp(h * 3600) AS hour, category, count(*) AS comment_count
FROM (SELECT CAST(split_part(row_key, ':', 1) AS BIGINT) AS h, unnest(string_split(comment_analysis, ',')) AS category FROM view)
GROUP BY ALL"""

ERASE_DELETED_COMMENTS = f"""
WITH {PARSED_MESSAGES},
{TAGGED_VIEW_CTE}
SELECT row_key, key, "user", (SELECT count(*) FROM tagged_cells c WHERE c.row_key = r.row_key) AS cells
FROM cell_rows r WHERE key <> '' AND lower(key) IN (SELECT lower(key) FROM parsed WHERE body IN ('[deleted]', '[removed]'))"""

TICKER_ECHOES = f"""
WITH state AS ({LATEST_COMMENT_STATE}),
pieces AS (SELECT id, author, created_utc, unnest(regexp_extract_all(body, '[$\\pL\\pN]+')) AS piece FROM state WHERE author IS NOT NULL),
mentions AS (SELECT DISTINCT id, author, created_utc, upper(regexp_extract(piece, '^\\$([A-Za-z]{{1,5}})$', 1)) AS ticker
             FROM pieces WHERE regexp_full_match(piece, '\\$[A-Za-z]{{1,5}}')),
echoes AS (SELECT b.author AS leader, a.author AS follower, a.ticker, a.created_utc - b.created_utc AS delay
           FROM mentions a JOIN mentions b ON a.ticker = b.ticker AND a.author <> b.author AND (b.created_utc, b.id) < (a.created_utc, a.id)
           QUALIFY row_number() OVER (PARTITION BY a.ticker, a.id ORDER BY b.created_utc DESC, b.id DESC) = 1)
SELECT leader, follower, count(*) AS echoes, count(DISTINCT ticker) AS tickers, avg(delay) AS mean_delay
FROM echoes WHERE delay <= 600 GROUP BY leader, follower HAVING count(*) >= 3"""

REFERENCE_SQL = {
    "consumer_lag": CONSUMER_LAG,
    "store_recovery": STORE_RECOVERY,
    "stream_author_sessions": STREAM_AUTHOR_SESSIONS,
    "keyword_tags": KEYWORD_TAGS,
    "message_parse": MESSAGE_PARSE,
    "message_rejects": MESSAGE_REJECTS,
    "dictionary_terms": DICTIONARY_TERMS,
    "dictionary_merge": DICTIONARY_MERGE,
    "dictionary_coverage": DICTIONARY_COVERAGE,
    "forum_category_counts": FORUM_CATEGORY_COUNTS,
    "author_keyword_counts": AUTHOR_KEYWORD_COUNTS,
    "top_authors_per_category": TOP_AUTHORS_PER_CATEGORY,
    "vote_stats_by_category": VOTE_STATS_BY_CATEGORY,
    "keyword_cooccurrence": KEYWORD_COOCCURRENCE,
    "comment_dedup": COMMENT_DEDUP,
    "late_messages": LATE_MESSAGES,
    "reject_summary": REJECT_SUMMARY,
    "stream_resume": STREAM_RESUME,
    "key_runs": KEY_RUNS,
    "cells_to_rows": CELLS_TO_ROWS,
    "tag_pairs": TAG_PAIRS,
    "analysis_view": ANALYSIS_VIEW,
    "summary_lines": SUMMARY_LINES,
    "comment_results": COMMENT_RESULTS,
    "category_counts": CATEGORY_COUNTS,
    "top_categories": TOP_CATEGORIES,
    "keyword_trend": KEYWORD_TREND,
    "comment_project": COMMENT_PROJECT,
    "community_filter": COMMUNITY_FILTER,
    "new_comments": NEW_COMMENTS,
    "daily_active_authors": DAILY_ACTIVE_AUTHORS,
    "feed_delay_stats": FEED_DELAY_STATS,
    "latest_comment_state": LATEST_COMMENT_STATE,
    "comment_edit_history": COMMENT_EDIT_HISTORY,
}
