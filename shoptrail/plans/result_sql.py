"""DuckDB SQL stating what several queries return, over the raw tables as views.

Each constant is a complete query over the views ``track_lines``,
``replay_lines``, ``products`` and ``engagement_totals``.  They restate the
rules in plain SQL, independently of the Spark plans, and the tests compare
the two.  DuckDB's JSON reader accepts NaN inside objects and repeated keys,
which Spark rejects; the comparison holds for logs without them.
"""

# Characters trimmed from both ends of a line before it is read as JSON.
_WHITE_SPACE = (
    "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31)"
    " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
    " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288)"
)

_SCALAR = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"


def _text(path: str) -> str:
    return f"CASE WHEN json_type(t, '{path}') IN {_SCALAR} THEN json_extract_string(t, '{path}') END"


def _events_cte(source: str) -> str:
    pid = "$.properties.product_id"
    return f"""
lines AS (
  SELECT file_name, line_no, ingested_at, line, trim(line, {_WHITE_SPACE}) AS t FROM {source}
),
classified AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN 'accepted'
                 ELSE 'rejected' END AS line_class
  FROM lines
),
parsed AS (
  SELECT file_name, line_no, ingested_at, line,
         {_text('$.anonymousId')} AS anonymous_id,
         {_text('$.userId')} AS user_id,
         {_text('$.receivedAt')} AS received_at_text,
         {_text('$.event')} AS event,
         {_text('$.properties.section')} AS section,
         {_text(pid)} AS product_id,
         CASE WHEN json_type(t, '{pid}') = 'ARRAY' THEN
           list_transform(CAST(json_extract(t, '{pid}') AS JSON[]),
                          lambda x: CASE WHEN json_type(x) IN {_SCALAR} THEN json_extract_string(x, '$') END)
         END AS product_list,
         {_text('$.properties.product_type')} AS product_type,
         {_text('$.messageId')} AS message_id
  FROM classified WHERE line_class = 'accepted'
),
events AS (
  SELECT *, CASE WHEN regexp_full_match(received_at_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,6}}Z')
                 THEN try_cast(received_at_text AS TIMESTAMPTZ) END AS received_at
  FROM parsed
)"""


TRACK_EVENTS = _events_cte("track_lines")

INGEST_EVENT_LOG_SQL = f"""WITH {TRACK_EVENTS}
SELECT file_name, line_no, anonymous_id, user_id, received_at, event, section, product_id, product_list, product_type
FROM events"""

EVENT_LOG_QUARANTINE_SQL = f"""WITH {TRACK_EVENTS}
SELECT file_name, line_no, line FROM classified WHERE line_class = 'rejected'"""

RECEIVED_AT_VALIDATION_SQL = f"""WITH {TRACK_EVENTS}
SELECT file_name, line_no, received_at_text AS raw,
       CASE WHEN received_at_text IS NULL THEN 'missing' ELSE 'bad_format' END AS problem
FROM events WHERE received_at IS NULL"""

_SECTION_PATHS = """
kept AS (
  SELECT * FROM events WHERE section IS NOT NULL AND received_at IS NOT NULL
),
numbered AS (
  SELECT *, coalesce(count(*) FILTER (WHERE event IS DISTINCT FROM 'product_viewed') OVER (
             PARTITION BY anonymous_id ORDER BY received_at, file_name, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment
  FROM kept
),
paths AS (
  SELECT anonymous_id, segment,
         list({'product_id': product_id, 'product_type': product_type, 'in_cart': event = 'product_added_to_cart'}
              ORDER BY received_at, file_name, line_no) AS steps,
         min(received_at) AS first_at, max(received_at) AS last_at
  FROM numbered WHERE event IN ('product_viewed', 'product_added_to_cart')
  GROUP BY anonymous_id, segment
)"""

SECTION_PATH_FREQUENCY_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}
SELECT steps, count(*) AS frequency FROM paths GROUP BY steps"""

_VIEW_ANCHORED_PATHS = """
kept AS (
  SELECT * FROM events WHERE received_at IS NOT NULL
),
numbered AS (
  SELECT *, coalesce(count(*) FILTER (WHERE event IS DISTINCT FROM 'product_viewed') OVER (
             PARTITION BY anonymous_id ORDER BY received_at, file_name, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment
  FROM kept
),
paths AS (
  SELECT anonymous_id, segment,
         list({'product_id': product_id, 'product_type': product_type, 'in_cart': event = 'product_added_to_cart'}
              ORDER BY received_at, file_name, line_no) AS steps
  FROM numbered WHERE event IN ('product_viewed', 'product_added_to_cart')
  GROUP BY anonymous_id, segment
  HAVING bool_or(event = 'product_viewed')
)"""

VIEW_ANCHORED_PATH_FREQUENCY_EXACT_SQL = f"""WITH {TRACK_EVENTS}, {_VIEW_ANCHORED_PATHS}
SELECT steps, count(*) AS frequency FROM paths GROUP BY steps"""

_ATTRIBUTED = """
attributed AS (
  SELECT e.file_name, e.line_no, e.user_id, e.event, e.received_at, u.element_no, u.product_id
  FROM events e,
       LATERAL (SELECT generate_subscripts(ids, 1) AS element_no, unnest(ids) AS product_id
                FROM (SELECT CASE WHEN e.event = 'plp_scrolled' THEN e.product_list
                                  WHEN e.event IN ('product_viewed', 'product_added_to_cart', 'product_ordered')
                                       AND e.product_id IS NOT NULL AND e.product_id <> '' THEN [e.product_id]
                             END AS ids)) u
  WHERE e.user_id IS NOT NULL
),
counts AS (
  SELECT user_id, product_id,
         count(*) FILTER (WHERE event = 'plp_scrolled') AS impression_count,
         count(*) FILTER (WHERE event = 'product_viewed') AS product_view_count,
         count(*) FILTER (WHERE event = 'product_added_to_cart') AS added_to_cart_count,
         count(*) FILTER (WHERE event = 'product_ordered') AS product_order_count
  FROM attributed GROUP BY user_id, product_id
)"""

USER_PRODUCT_ENGAGEMENT_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT * FROM counts"""

ATTRIBUTABLE_PRODUCT_EVENTS_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT file_name, line_no, CAST(element_no AS BIGINT) AS element_no, user_id, product_id, event FROM attributed"""

ENGAGEMENT_BY_PRODUCT_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT product_id, count(*) AS users, sum(impression_count)::BIGINT AS impression_count,
       sum(product_view_count)::BIGINT AS product_view_count, sum(added_to_cart_count)::BIGINT AS added_to_cart_count,
       sum(product_order_count)::BIGINT AS product_order_count
FROM counts GROUP BY product_id"""

ENGAGEMENT_BY_USER_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT user_id, count(*) AS products, sum(impression_count)::BIGINT AS impression_count,
       sum(product_view_count)::BIGINT AS product_view_count, sum(added_to_cart_count)::BIGINT AS added_to_cart_count,
       sum(product_order_count)::BIGINT AS product_order_count
FROM counts GROUP BY user_id"""

HOURLY_EVENT_COUNTS_SQL = f"""WITH {TRACK_EVENTS}
SELECT date_trunc('hour', received_at) AS hour_start, event, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(received_at) > 3600000000) AS late_events
FROM events WHERE received_at IS NOT NULL GROUP BY ALL"""

EVENT_NAME_PROFILE_SQL = f"""WITH {TRACK_EVENTS}
SELECT event, count(*) AS events, count(DISTINCT anonymous_id) AS visitors,
       coalesce(event IN ('product_viewed', 'product_added_to_cart', 'product_ordered', 'plp_scrolled'), false) AS known
FROM events GROUP BY event"""

EVENTS_BY_SECTION_SQL = f"""WITH {TRACK_EVENTS}
SELECT section, count(*) AS events, count(*) FILTER (WHERE event = 'product_viewed') AS views,
       count(*) FILTER (WHERE event = 'product_added_to_cart') AS cart_adds, count(DISTINCT anonymous_id) AS visitors
FROM events GROUP BY section"""

UNSEEN_CATALOG_PRODUCTS_SQL = f"""WITH {TRACK_EVENTS},
refs AS (
  SELECT product_id AS id FROM events WHERE product_id IS NOT NULL
  UNION SELECT unnest(product_list) FROM events
)
SELECT product_id, product_type, title, listed_at FROM products
WHERE product_id NOT IN (SELECT id FROM refs WHERE id IS NOT NULL)"""

ALL_EVENTS = _events_cte("(SELECT * FROM track_lines UNION ALL SELECT * FROM replay_lines)")

LATE_ARRIVAL_REPORT_SQL = f"""WITH {ALL_EVENTS}
SELECT l.file_name, count(e.file_name) AS lines, count(received_at) AS timed,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(received_at) > 3600000000) AS late,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(received_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM (SELECT file_name FROM track_lines UNION SELECT file_name FROM replay_lines) l
LEFT JOIN events e ON e.file_name = l.file_name GROUP BY l.file_name"""

EVENT_LOG_QUALITY_REPORT_SQL = f"""WITH {TRACK_EVENTS}
SELECT 'blank' AS "check", count(*) FILTER (WHERE line_class = 'blank') AS lines FROM classified
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE line_class = 'rejected') FROM classified
UNION ALL SELECT 'no_received_at', count(*) FILTER (WHERE received_at IS NULL) FROM events
UNION ALL SELECT 'no_anonymous_id', count(*) FILTER (WHERE anonymous_id IS NULL) FROM events
UNION ALL SELECT 'no_event', count(*) FILTER (WHERE event IS NULL) FROM events
UNION ALL SELECT 'unknown_event', count(*) FILTER (WHERE event IS NOT NULL AND event NOT IN
    ('product_viewed', 'product_added_to_cart', 'product_ordered', 'plp_scrolled')) FROM events
UNION ALL SELECT 'no_section', count(*) FILTER (WHERE section IS NULL) FROM events
UNION ALL SELECT 'view_cart_order_without_id', count(*) FILTER (WHERE event IN
    ('product_viewed', 'product_added_to_cart', 'product_ordered') AND (product_id IS NULL OR product_id = '')) FROM events
UNION ALL SELECT 'scroll_without_list', count(*) FILTER (WHERE event = 'plp_scrolled'
    AND (product_list IS NULL OR len(product_list) = 0)) FROM events"""

_SUMS = """sum(impression_count)::BIGINT AS impression_count, sum(product_view_count)::BIGINT AS product_view_count,
       sum(added_to_cart_count)::BIGINT AS added_to_cart_count, sum(product_order_count)::BIGINT AS product_order_count"""

ENGAGEMENT_BY_PRODUCT_TYPE_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT p.product_type, count(DISTINCT c.product_id) AS products, count(DISTINCT c.user_id) AS users, {_SUMS}
FROM counts c LEFT JOIN products p ON c.product_id = p.product_id GROUP BY p.product_type"""

ENGAGEMENT_ROLLUP_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT 'pair' AS level, user_id, product_id, impression_count, product_view_count, added_to_cart_count, product_order_count
FROM counts
UNION ALL SELECT 'product', NULL, product_id, {_SUMS} FROM counts GROUP BY product_id
UNION ALL SELECT 'all', NULL, NULL, {_SUMS} FROM counts"""

TOP_PRODUCTS_PER_USER_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT user_id, rank, product_id, product_view_count, added_to_cart_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY product_view_count DESC, added_to_cart_count DESC, product_id) AS rank
  FROM counts WHERE product_view_count > 0) WHERE rank <= 5"""

PRODUCT_FUNNEL_RATES_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED},
per_product AS (SELECT product_id, {_SUMS} FROM counts GROUP BY product_id)
SELECT product_id,
       CASE WHEN impression_count <> 0 THEN product_view_count / impression_count END AS view_rate,
       CASE WHEN product_view_count <> 0 THEN added_to_cart_count / product_view_count END AS cart_rate,
       CASE WHEN added_to_cart_count <> 0 THEN product_order_count / added_to_cart_count END AS order_rate
FROM per_product"""

DAILY_USER_PRODUCT_ENGAGEMENT_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, user_id, product_id,
       count(*) FILTER (WHERE event = 'plp_scrolled') AS impression_count,
       count(*) FILTER (WHERE event = 'product_viewed') AS product_view_count,
       count(*) FILTER (WHERE event = 'product_added_to_cart') AS added_to_cart_count,
       count(*) FILTER (WHERE event = 'product_ordered') AS product_order_count
FROM attributed WHERE received_at IS NOT NULL GROUP BY ALL"""

UNKNOWN_PRODUCT_REFERENCES_SQL = f"""WITH {TRACK_EVENTS},
refs AS (
  SELECT file_name, line_no, received_at, product_id AS ref FROM events
  UNION ALL SELECT file_name, line_no, received_at, unnest(product_list) FROM events
)
SELECT ref AS product_id, count(*) AS "references", count(DISTINCT {{'f': file_name, 'n': line_no}}) AS events,
       min(received_at) AS first_seen
FROM refs WHERE ref IS NOT NULL AND ref <> '' AND ref NOT IN (SELECT product_id FROM products)
GROUP BY ref"""

PRODUCT_TYPE_MISMATCH_SQL = f"""WITH {TRACK_EVENTS}
SELECT e.product_id, e.product_type AS sent_type, p.product_type AS catalog_type, count(*) AS events,
       lower(trim(e.product_type, {_WHITE_SPACE})) = lower(trim(p.product_type, {_WHITE_SPACE})) AS same_ignoring_case
FROM events e JOIN products p ON e.product_id = p.product_id
WHERE e.product_type IS NOT NULL AND e.product_type <> p.product_type
GROUP BY e.product_id, e.product_type, p.product_type"""

_TIMELINE = """
timed AS (
  SELECT *, lag(event) OVER w AS prev_event, lag(received_at) OVER w AS prev_at,
         row_number() OVER w AS position
  FROM events WHERE received_at IS NOT NULL
  WINDOW w AS (PARTITION BY anonymous_id ORDER BY received_at, file_name, line_no)
)"""

VISITOR_EVENT_TIMELINE_SQL = f"""WITH {TRACK_EVENTS}, {_TIMELINE}
SELECT file_name, line_no, anonymous_id, position, received_at, event FROM timed"""

ORPHAN_CART_ADDS_SQL = f"""WITH {TRACK_EVENTS}, {_TIMELINE}
SELECT product_id, count(*) AS cart_adds,
       count(*) FILTER (WHERE prev_event IS DISTINCT FROM 'product_viewed') AS orphans
FROM timed WHERE event = 'product_added_to_cart' GROUP BY product_id"""

VISITOR_SESSIONS_SQL = f"""WITH {TRACK_EVENTS}, {_TIMELINE},
starts AS (
  SELECT *, CASE WHEN prev_at IS NULL OR epoch_us(received_at) - epoch_us(prev_at) > 1800000000 THEN 1 ELSE 0 END AS start
  FROM timed
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY anonymous_id ORDER BY received_at, file_name, line_no
                             ROWS UNBOUNDED PRECEDING) AS session_no
  FROM starts
)
SELECT anonymous_id, CAST(session_no AS BIGINT) AS session_no, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE event = 'product_viewed') AS views,
       count(*) FILTER (WHERE event = 'product_added_to_cart') AS cart_adds
FROM numbered GROUP BY anonymous_id, session_no"""

HEAVY_VISITORS_SQL = f"""WITH {TRACK_EVENTS},
per_visitor AS (SELECT anonymous_id, count(*) AS events FROM events GROUP BY anonymous_id),
named AS (SELECT * FROM per_visitor WHERE anonymous_id IS NOT NULL),
ranked AS (SELECT *, rank() OVER (ORDER BY events DESC) AS rank FROM named)
SELECT anonymous_id, rank, events, events / (SELECT sum(events) FROM per_visitor) AS share
FROM ranked WHERE events >= (SELECT min(events) FROM (SELECT events FROM named ORDER BY events DESC LIMIT 20))"""

DEDUPE_EVENT_LOG_SQL = f"""WITH {ALL_EVENTS},
copies AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingested_at, file_name, line_no) AS n,
         count(*) OVER (PARTITION BY message_id) AS copies,
         count(DISTINCT line) OVER (PARTITION BY message_id) > 1 AS differing
  FROM events WHERE message_id IS NOT NULL
)
SELECT message_id, file_name, line_no, copies, differing FROM copies WHERE n = 1"""

CO_VIEWED_PRODUCT_PAIRS_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED},
viewed AS (SELECT user_id, product_id FROM counts WHERE product_view_count > 0 AND product_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS users
FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2"""

PATH_LENGTH_DISTRIBUTION_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}
SELECT CAST(len(steps) AS BIGINT) AS length, steps[-1].in_cart AS ends_in_cart, count(*) AS paths,
       count(DISTINCT anonymous_id) + max(CASE WHEN anonymous_id IS NULL THEN 1 ELSE 0 END) AS visitors
FROM paths GROUP BY ALL"""

_STEP_TEXT = ("'[' || coalesce(s.product_id, 'None') || ', ' || coalesce(s.product_type, 'None')"
              " || CASE WHEN s.in_cart THEN ', Cart]' ELSE ']' END")

SECTION_PATH_REPORT_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}
SELECT array_to_string(list_transform(steps, lambda s: {_STEP_TEXT}), ' -> ') || ' : ' || CAST(count(*) AS VARCHAR) AS line
FROM paths GROUP BY steps"""

SECTION_PATH_RECORDS_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}
SELECT 'ProductSeqFrequency(List(' || array_to_string(list_transform(steps, lambda s: {_STEP_TEXT}), ', ')
       || '),' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM paths GROUP BY steps"""

USER_PRODUCT_ENGAGEMENT_REPORT_SQL = f"""WITH {TRACK_EVENTS}, {_ATTRIBUTED}
SELECT 'UserProductCount(' || user_id || ',' || product_id || ',ImpressionCount: ' || impression_count
       || ' ProductViewCount: ' || product_view_count || ' ATCCount: ' || added_to_cart_count
       || ' ProductOrderCount: ' || product_order_count || ')' AS line
FROM counts"""

_TRANSITIONS = """
transitions AS (
  SELECT steps[i].product_id AS from_product_id, steps[i + 1].product_id AS to_product_id, steps[i + 1].in_cart AS to_in_cart
  FROM paths, range(1, len(steps)) AS t(i)
),
pairs AS (
  SELECT from_product_id, to_product_id, count(*) AS transitions FROM transitions
  WHERE from_product_id IS NOT NULL AND to_product_id IS NOT NULL GROUP BY ALL
),
probabilities AS (
  SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_product_id) AS probability FROM pairs
)"""

PRODUCT_VIEW_TRANSITIONS_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}, {_TRANSITIONS}
SELECT from_product_id, to_product_id, to_in_cart, count(*) AS transitions FROM transitions GROUP BY ALL"""

PRODUCT_TRANSITION_PROBABILITIES_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}, {_TRANSITIONS}
SELECT from_product_id, to_product_id, transitions, probability FROM probabilities"""

NEXT_PRODUCT_TOP3_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}, {_TRANSITIONS}
SELECT from_product_id, rank, to_product_id, transitions, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY from_product_id ORDER BY transitions DESC, to_product_id) AS rank
  FROM probabilities) WHERE rank <= 3"""

PRODUCT_PATH_CONVERSION_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS},
per_path AS (
  SELECT p.anonymous_id, p.segment, s.product_id,
         bool_or(NOT s.in_cart) AS viewed,
         bool_or(p.steps[-1].in_cart AND p.steps[-1].product_id = s.product_id) AS carted
  FROM paths p, (SELECT unnest(p.steps) AS s) u(s)
  WHERE s.product_id IS NOT NULL
  GROUP BY p.anonymous_id, p.segment, s.product_id
)
SELECT product_id, count(*) FILTER (WHERE viewed) AS viewed_paths, count(*) FILTER (WHERE carted) AS carted_paths,
       count(*) FILTER (WHERE viewed AND carted) AS viewed_then_carted
FROM per_path GROUP BY product_id"""

VISITOR_PATH_SUMMARY_SQL = f"""WITH {TRACK_EVENTS}, {_SECTION_PATHS}
SELECT anonymous_id, count(*) AS paths, count(*) FILTER (WHERE steps[-1].in_cart) AS cart_paths,
       CAST(sum(len(steps)) AS BIGINT) AS step_count, CAST(max(len(steps)) AS BIGINT) AS longest,
       min(first_at) AS first_at, max(last_at) AS last_at
FROM paths GROUP BY anonymous_id"""

HOURLY_COVERAGE_REPORT_SQL = f"""WITH {_events_cte("track_lines")},
live AS (SELECT message_id, received_at FROM events),
{_events_cte("replay_lines").replace("lines AS (", "replay_raw AS (", 1).replace("FROM lines", "FROM replay_raw").replace("classified AS (", "replay_classified AS (").replace("FROM classified", "FROM replay_classified").replace("parsed AS (", "replay_parsed AS (").replace("FROM parsed", "FROM replay_parsed").replace("events AS (", "replay_events AS (")},
hours AS (
  SELECT date_trunc('hour', received_at) AS hour_start, 1 AS live, 0 AS replayed, 0 AS replayed_known
  FROM live WHERE received_at IS NOT NULL
  UNION ALL
  SELECT date_trunc('hour', r.received_at), 0, 1,
         CASE WHEN r.message_id IN (SELECT message_id FROM live WHERE message_id IS NOT NULL) THEN 1 ELSE 0 END
  FROM replay_events r WHERE r.received_at IS NOT NULL
)
SELECT hour_start, CAST(sum(live) AS BIGINT) AS live, CAST(sum(replayed) AS BIGINT) AS replayed,
       CAST(sum(replayed_known) AS BIGINT) AS replayed_known
FROM hours GROUP BY hour_start"""

USER_PRODUCT_ENGAGEMENT_DEDUPED_SQL = f"""WITH {ALL_EVENTS},
deduped AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingested_at, file_name, line_no) AS n
    FROM events WHERE message_id IS NOT NULL) WHERE n = 1
  UNION ALL SELECT * FROM events WHERE message_id IS NULL
), {_ATTRIBUTED.replace("FROM events e,", "FROM deduped e,")}
SELECT * FROM counts"""

# Queries whose result these statements fix, by query name.
BY_QUERY = {
    "ingest_event_log": INGEST_EVENT_LOG_SQL,
    "event_log_quarantine": EVENT_LOG_QUARANTINE_SQL,
    "received_at_validation": RECEIVED_AT_VALIDATION_SQL,
    "section_path_frequency": SECTION_PATH_FREQUENCY_SQL,
    "view_anchored_path_frequency_exact": VIEW_ANCHORED_PATH_FREQUENCY_EXACT_SQL,
    "visitor_event_timeline": VISITOR_EVENT_TIMELINE_SQL,
    "orphan_cart_adds": ORPHAN_CART_ADDS_SQL,
    "visitor_sessions": VISITOR_SESSIONS_SQL,
    "heavy_visitors": HEAVY_VISITORS_SQL,
    "path_length_distribution": PATH_LENGTH_DISTRIBUTION_SQL,
    "section_path_report": SECTION_PATH_REPORT_SQL,
    "section_path_records": SECTION_PATH_RECORDS_SQL,
    "product_view_transitions": PRODUCT_VIEW_TRANSITIONS_SQL,
    "product_transition_probabilities": PRODUCT_TRANSITION_PROBABILITIES_SQL,
    "next_product_top3": NEXT_PRODUCT_TOP3_SQL,
    "product_path_conversion": PRODUCT_PATH_CONVERSION_SQL,
    "visitor_path_summary": VISITOR_PATH_SUMMARY_SQL,
}
