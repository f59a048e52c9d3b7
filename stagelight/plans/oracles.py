"""DuckDB SQL stating what some jobs return, over the landed tables registered as views.

Each constant is an independent statement of a job's answer in plain SQL
over the raw tables (row-by-row where that is clearest); the tests run it in
DuckDB and compare it with the Spark job.
"""

# Usable payload bodies of one kind: HTTP 200 and a whole JSON array; copies once.
_USABLE = """
SELECT DISTINCT poll_id, performance_id, fetched_at, body FROM api_payloads
WHERE kind = '{kind}' AND http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
"""

# Per usable seats poll: record count, free seats, null statuses, changed seats.
AVAILABILITY_TIMELINE_SQL = f"""
WITH p AS ({_USABLE.format(kind='seats')}),
r AS (SELECT poll_id, performance_id, fetched_at,
             from_json(body, '[{{"SeatStatusId":"INTEGER","StatusChangedAt":"VARCHAR"}}]') AS a FROM p)
SELECT performance_id AS PerformanceId, poll_id, fetched_at,
       len(a)::BIGINT AS seats,
       len(list_filter(a, lambda x: x.SeatStatusId = 0))::BIGINT AS available,
       len(list_filter(a, lambda x: x.SeatStatusId IS NULL))::BIGINT AS null_status,
       len(list_filter(a, lambda x: x.StatusChangedAt IS NOT NULL))::BIGINT AS sold_since_open
FROM r
"""

# Seat records joined to price records of the same poll and zone; lowest enabled price per seat.
CHEAPEST_PRICE_PER_SEAT_SQL = f"""
WITH s AS ({_USABLE.format(kind='seats')}),
p AS ({_USABLE.format(kind='prices')}),
sr AS (SELECT poll_id, performance_id,
              unnest(from_json(body, '[{{"Id":"BIGINT","SectionId":"BIGINT","ZoneId":"BIGINT"}}]'), recursive := true)
       FROM s),
pr AS (SELECT poll_id,
              unnest(from_json(body, '[{{"ZoneId":"BIGINT","PriceTypeId":"BIGINT","Price":"DOUBLE","Enabled":"BOOLEAN"}}]'),
                     recursive := true)
       FROM p),
j AS (SELECT sr.poll_id, sr.Id AS SeatId, sr.SectionId, sr.performance_id AS PerformanceId, sr.ZoneId,
             pr.PriceTypeId, CASE WHEN pr.Enabled THEN pr.Price END AS Price
      FROM sr JOIN pr ON sr.poll_id = pr.poll_id AND sr.ZoneId = pr.ZoneId)
SELECT poll_id, SeatId, SectionId, PerformanceId, ZoneId, PriceTypeId, Price FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id, SeatId, SectionId
                               ORDER BY Price ASC NULLS LAST, PriceTypeId ASC NULLS LAST) AS rn FROM j)
WHERE rn = 1
"""

# Usable prices payloads without any enabled, non-null price.
UNPRICED_PERFORMANCES_SQL = f"""
WITH p AS ({_USABLE.format(kind='prices')}),
r AS (SELECT poll_id, performance_id, fetched_at,
             from_json(body, '[{{"Price":"DOUBLE","Enabled":"BOOLEAN"}}]') AS a FROM p)
SELECT poll_id, performance_id, fetched_at, CASE WHEN len(a) = 0 THEN 'empty' ELSE 'none enabled' END AS reason
FROM r WHERE len(list_filter(a, lambda x: x.Enabled AND x.Price IS NOT NULL)) = 0
"""

# Price types with descriptions from the latest payload listing each.
PRICE_TYPE_LIST_SQL = f"""
WITH p AS ({_USABLE.format(kind='price_types')}),
r AS (SELECT poll_id, fetched_at,
             unnest(from_json(body, '[{{"Id":"BIGINT","Description":"VARCHAR","ShortDescription":"VARCHAR"}}]'),
                    recursive := true)
      FROM p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY fetched_at DESC, poll_id DESC,
                                        Description DESC NULLS LAST, ShortDescription DESC NULLS LAST) AS rn,
                  count(DISTINCT poll_id) OVER (PARTITION BY Id) AS polls
           FROM r WHERE Id IS NOT NULL)
SELECT Id, Description, ShortDescription, polls FROM ranked WHERE rn = 1
"""

# Rows, distinct whole rows and repeats per source and kind.
DUPLICATE_PAYLOAD_AUDIT_SQL = """
WITH a AS (SELECT kind, count(*) AS n FROM api_payloads GROUP BY kind),
ad AS (SELECT kind, count(*) AS d FROM (SELECT DISTINCT * FROM api_payloads) GROUP BY kind),
l AS (SELECT count(*) AS n FROM listing_pages),
ld AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM listing_pages))
SELECT 'api_payloads' AS source, a.kind, a.n AS rows, ad.d AS distinct_rows, a.n - ad.d AS repeated
FROM a JOIN ad ON a.kind = ad.kind
UNION ALL
SELECT 'listing_pages', 'page', l.n, ld.d, l.n - ld.d FROM l, ld
"""

# Seats polls: lateness, and whether a newer poll of the performance landed earlier.
LATE_LANDING_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT poll_id, performance_id, fetched_at, landed_at FROM api_payloads WHERE kind = 'seats')
SELECT s.poll_id, s.performance_id, s.fetched_at, s.landed_at,
       floor((epoch_us(s.landed_at) - epoch_us(s.fetched_at)) / 1000000)::BIGINT AS lateness_s,
       EXISTS (SELECT 1 FROM s o WHERE o.performance_id = s.performance_id
               AND o.fetched_at > s.fetched_at AND o.landed_at < s.landed_at) AS out_of_order
FROM s
"""

# Status changes of each seat between consecutive polls in which it appears.
SEAT_STATUS_TRANSITIONS_SQL = f"""
WITH p AS ({_USABLE.format(kind='seats')}),
r AS (SELECT poll_id, performance_id, fetched_at,
             unnest(from_json(body, '[{{"Id":"BIGINT","SeatStatusId":"INTEGER"}}]')) AS s,
             generate_subscripts(from_json(body, '[{{"Id":"BIGINT","SeatStatusId":"INTEGER"}}]'), 1) AS pos
      FROM p),
f AS (SELECT * FROM (SELECT poll_id, performance_id, fetched_at, s.Id AS SeatId, s.SeatStatusId AS status,
                            row_number() OVER (PARTITION BY poll_id, s.Id ORDER BY pos) AS k FROM r) WHERE k = 1),
l AS (SELECT *, lag(poll_id) OVER w AS prev_poll_id, lag(status) OVER w AS from_status FROM f
      WINDOW w AS (PARTITION BY performance_id, SeatId ORDER BY fetched_at, poll_id))
SELECT performance_id AS PerformanceId, SeatId, poll_id, fetched_at, prev_poll_id, from_status, status AS to_status
FROM l WHERE prev_poll_id IS NOT NULL AND status IS DISTINCT FROM from_status
"""

# Effective zone price changes between consecutive price polls listing the key.
PRICE_CHANGE_LOG_SQL = f"""
WITH p AS ({_USABLE.format(kind='prices')}),
r AS (SELECT poll_id, performance_id, fetched_at,
             unnest(from_json(body, '[{{"ZoneId":"BIGINT","PriceTypeId":"BIGINT","Price":"DOUBLE","Enabled":"BOOLEAN"}}]'),
                    recursive := true)
      FROM p),
e AS (SELECT poll_id, performance_id, fetched_at, ZoneId, PriceTypeId, CASE WHEN Enabled THEN Price END AS price FROM r),
k AS (SELECT performance_id, ZoneId, PriceTypeId, poll_id, fetched_at,
             min(price) AS price
      FROM e GROUP BY ALL),
l AS (SELECT *, lag(poll_id) OVER w AS prev_poll, lag(price) OVER w AS old_price FROM k
      WINDOW w AS (PARTITION BY performance_id, ZoneId, PriceTypeId ORDER BY fetched_at, poll_id))
SELECT performance_id AS PerformanceId, ZoneId, PriceTypeId, poll_id, fetched_at, old_price, price AS new_price
FROM l WHERE prev_poll IS NOT NULL AND price IS DISTINCT FROM old_price
"""

# Seat names and view-from-seat links; a repeated seat id keeps its first record.
DERIVE_SEAT_COLUMNS_SQL = f"""
WITH p AS ({_USABLE.format(kind='seats')}),
r AS (SELECT poll_id, performance_id,
             unnest(from_json(body, '[{{"Id":"BIGINT","SeatRow":"VARCHAR","SeatNumber":"VARCHAR","ScreenId":"BIGINT"}}]')) AS s,
             generate_subscripts(from_json(body, '[{{"Id":"BIGINT"}}]'), 1) AS pos
      FROM p),
f AS (SELECT *, row_number() OVER (PARTITION BY poll_id, s.Id ORDER BY pos) AS k FROM r)
SELECT poll_id, s.Id AS SeatId, performance_id AS PerformanceId, s.SeatRow || s.SeatNumber AS SeatName,
       'https://static.house.example/view-from-seat/seat-'
         || replace(s.SeatNumber || '-' || s.SeatRow || '-' || CAST(s.ScreenId AS VARCHAR), ' ', '_') || '.jpg'
         AS seat_view_url
FROM f WHERE k = 1
"""

# The seat-status list with its display label.
SEAT_STATUS_LOAD_SQL = """
SELECT Id, StatusCode, Description, CAST(Id AS VARCHAR) || ' (' || StatusCode || ')' AS SeatStatusStr
FROM seat_statuses
"""

# Performances whose parseable cast documents never list a cast member.
MISSING_CAST_IDS_SQL = """
WITH d AS (SELECT performance_id, fetched_at, body FROM cast_docs WHERE json_valid(body)),
f AS (SELECT performance_id, fetched_at,
             coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
                      AND json_array_length(body, '$.data') > 0
                      AND json_type(body, '$.included') = 'ARRAY'
                      AND len(list_filter(from_json(json_extract(body, '$.included'), '[{"type":"VARCHAR"}]'),
                                          lambda x: x.type = 'accountCast')) > 0, false) AS has_cast
      FROM d)
SELECT performance_id, max(fetched_at) AS fetched_at FROM f GROUP BY performance_id HAVING NOT bool_or(has_cast)
"""

# Unusable landed rows with their reason.
QUARANTINE_BAD_PAYLOADS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'api_payloads' AS source, CAST(poll_id AS VARCHAR) || ':' || kind AS ref, fetched_at,
         CASE WHEN http_status <> 200 THEN 'http' WHEN body IS NULL THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'parse' END AS reason
  FROM api_payloads
  UNION ALL
  SELECT 'listing_pages', CAST(poll_id AS VARCHAR) || ':' || CAST(page AS VARCHAR), fetched_at,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'parse' END
  FROM listing_pages
  UNION ALL
  SELECT 'cast_docs', performance_id, fetched_at, CASE WHEN NOT json_valid(body) THEN 'parse' END FROM cast_docs
) WHERE reason IS NOT NULL
"""

# Listing pages flattened to one row per production, performance and location id.
_LISTING_FLAT = """
pages AS (
  SELECT DISTINCT poll_id, page, body FROM listing_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
doc AS (
  SELECT poll_id, page, from_json(body, '{"data":[{"type":"VARCHAR","id":"VARCHAR","attributes":{"title":"VARCHAR",
    "slug":"VARCHAR","isCancelled":"BOOLEAN","performances":[{"date":"VARCHAR","performanceType":"VARCHAR"}]},
    "relationships":{"locations":{"data":[{"id":"VARCHAR"}]}}}],
    "included":[{"type":"VARCHAR","id":"VARCHAR","attributes":{"title":"VARCHAR"}}]}') AS d
  FROM pages
),
items AS (
  SELECT poll_id, page, d.included AS inc, unnest(d.data) AS it, generate_subscripts(d.data, 1) - 1 AS item_pos
  FROM doc
),
perfs AS (
  SELECT poll_id, page, inc, item_pos, it, unnest(it.attributes.performances) AS pf,
         generate_subscripts(it.attributes.performances, 1) - 1 AS perf_pos
  FROM items
  WHERE it.attributes.isCancelled IS DISTINCT FROM true AND coalesce(len(it.attributes.performances), 0) > 0
    AND regexp_full_match(it.id, '[0-9]+')
),
locs AS (
  SELECT poll_id, page, inc, item_pos, perf_pos, it, pf,
         unnest(CASE WHEN coalesce(len(it.relationships.locations.data), 0) = 0 THEN [NULL]
                     ELSE list_transform(it.relationships.locations.data, lambda l: l.id) END) AS location_id
  FROM perfs
),
flat AS (
  SELECT poll_id, page, CAST(item_pos AS INTEGER) AS item_pos, CAST(perf_pos AS INTEGER) AS perf_pos, location_id,
         it.type AS type, CAST(it.id AS BIGINT) AS productionId, it.attributes.title AS title,
         it.attributes.slug AS slug, pf.performanceType AS performanceType,
         (SELECT i.attributes.title FROM (SELECT unnest(inc) AS i) WHERE i.type = 'locations' AND i.id = location_id
          LIMIT 1) AS location,
         TRY_CAST(pf.date AS TIMESTAMPTZ) AS timestamp,
         CAST(timezone('Europe/London', TRY_CAST(pf.date AS TIMESTAMPTZ)) AS DATE) AS date,
         strftime(timezone('Europe/London', TRY_CAST(pf.date AS TIMESTAMPTZ)), '%H:%M:%S') AS time,
         dayname(timezone('Europe/London', TRY_CAST(pf.date AS TIMESTAMPTZ))) AS day,
         'https://www.house.example/tickets-and-events/' || it.attributes.slug || '-dates' AS url
  FROM locs
)
"""

# Every parseable listing page flattened.
FLATTEN_EVENTS_SQL = "WITH " + _LISTING_FLAT + "SELECT DISTINCT * FROM flat"

# One row per poll, type, production, location and start: lowest page, item, performance, location id.
_DEDUP = _LISTING_FLAT + """,
dedup AS (
  SELECT * EXCLUDE (rn, location_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id, type, productionId, location, timestamp
                                 ORDER BY page, item_pos, perf_pos, location_id NULLS FIRST) AS rn FROM flat)
  WHERE rn = 1
),
polls AS (SELECT poll_id, min(fetched_at) AS fetched_at FROM listing_pages GROUP BY poll_id)
"""

DEDUP_EVENTS_SQL = "WITH " + _DEDUP + """
SELECT poll_id, type, productionId, location, timestamp, page, item_pos, perf_pos, title, slug, performanceType,
       date, time, day, url FROM dedup
"""

# Per poll, productions that no earlier poll listed (row by row: no earlier poll exists with the id).
NEW_PRODUCTIONS_SQL = "WITH " + _DEDUP + """,
per AS (SELECT d.poll_id, p.fetched_at, d.productionId, min(d.timestamp) AS first_timestamp, count(*) AS events
        FROM dedup d JOIN polls p USING (poll_id) GROUP BY ALL)
SELECT poll_id, productionId, first_timestamp, events FROM per a
WHERE NOT EXISTS (SELECT 1 FROM per b WHERE b.productionId = a.productionId
                  AND (b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.poll_id < a.poll_id)))
"""

# Per poll, (production, local date, local time) keys no earlier poll listed.
NEW_PERFORMANCES_SQL = "WITH " + _DEDUP + """,
per AS (SELECT d.poll_id, p.fetched_at, d.productionId, d.date, d.time, min(d.title) AS title
        FROM dedup d JOIN polls p USING (poll_id) GROUP BY ALL)
SELECT poll_id, productionId, date, time, title FROM per a
WHERE NOT EXISTS (SELECT 1 FROM per b WHERE b.productionId = a.productionId AND b.date = a.date AND b.time = a.time
                  AND (b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.poll_id < a.poll_id)))
"""

# One production page per url.
PRODUCTION_PAGE_TARGETS_SQL = "WITH " + _DEDUP + """
SELECT url, min(productionId) AS productionId, min(timestamp) AS first_timestamp, count(DISTINCT poll_id) AS polls
FROM dedup WHERE url IS NOT NULL GROUP BY url
"""

# Performances embedded in production pages: latest fetch per url that carries a decodable state object.
_ACTIVITIES = """
st AS (
  SELECT url, fetched_at, url_decode(regexp_extract(html, '__INITIAL_STATE__[^=]*=\\s*"([^"]*)"', 1)) AS dec
  FROM production_pages WHERE regexp_matches(html, '__INITIAL_STATE__[^=]*=\\s*"')
),
ok AS (SELECT * FROM st WHERE json_valid(dec) AND json_type(dec) = 'OBJECT'),
latest_page AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn
                               FROM ok) WHERE rn = 1),
s AS (SELECT url, from_json(dec, '{"production":{"id":"VARCHAR","title":"VARCHAR","slug":"VARCHAR"},
        "activities":[{"id":"VARCHAR","date":"VARCHAR","title":"VARCHAR","performanceType":"VARCHAR"}]}') AS j
      FROM latest_page),
a AS (SELECT url, j.production AS prod, unnest(j.activities) AS act, generate_subscripts(j.activities, 1) AS pos FROM s),
acts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT url, act.id AS performance_id,
           CASE WHEN regexp_full_match(prod.id, '[0-9]+') THEN TRY_CAST(prod.id AS BIGINT) END AS production_id,
           prod.title AS title, prod.slug AS slug, TRY_CAST(act.date AS TIMESTAMPTZ) AS timestamp,
           act.performanceType AS performanceType,
           row_number() OVER (PARTITION BY url, act.id ORDER BY TRY_CAST(act.date AS TIMESTAMPTZ) NULLS LAST, pos) AS rn
    FROM a)
  WHERE rn = 1
)
"""

PRODUCTION_ACTIVITIES_SQL = "WITH " + _ACTIVITIES + """
SELECT url, performance_id, production_id, title, slug, timestamp,
       CAST(timezone('Europe/London', timestamp) AS DATE) AS date,
       strftime(timezone('Europe/London', timestamp), '%H:%M:%S') AS time,
       dayname(timezone('Europe/London', timestamp)) AS day, performanceType
FROM acts
"""

# Every de-duplicated calendar row with the numerically smallest matching performance id.
JOIN_EVENT_PERFORMANCES_SQL = "WITH " + _DEDUP + "," + _ACTIVITIES + """,
ad AS (SELECT *, CAST(timezone('Europe/London', timestamp) AS DATE) AS d,
              strftime(timezone('Europe/London', timestamp), '%H:%M:%S') AS t FROM acts)
SELECT e.poll_id, e.type, e.productionId, e.location, e.timestamp, e.title,
       (SELECT ad.performance_id FROM ad
        WHERE ad.production_id = e.productionId AND ad.title = e.title AND ad.d = e.date AND ad.t = e.time
        ORDER BY TRY_CAST(ad.performance_id AS DECIMAL(38, 0)) NULLS LAST, ad.performance_id LIMIT 1) AS performanceId
FROM dedup e
"""

# Cast entries of each performance's latest usable cast document, names trimmed of Unicode white space.
_CAST_FLAT = """
d AS (SELECT performance_id, fetched_at, body FROM cast_docs
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
        AND json_array_length(body, '$.data') > 0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY performance_id ORDER BY fetched_at DESC) AS rn
                          FROM d) WHERE rn = 1),
j AS (SELECT performance_id, fetched_at,
             from_json(body, '{"included":[{"type":"VARCHAR","id":"VARCHAR",
                               "attributes":{"name":"VARCHAR","role":"VARCHAR","slug":"VARCHAR"}}]}').included AS inc
      FROM latest),
cf AS (
  SELECT performance_id, c.id AS cast_id,
         regexp_replace(c.attributes.name, '^[\\s\\pZ\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\pZ\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+$', '', 'g')
           AS name,
         c.attributes.role AS role,
         (list_filter(inc, lambda x: x.type = 'accountEvent'))[1].attributes.slug AS event_slug, fetched_at
  FROM (SELECT performance_id, fetched_at, inc, unnest(list_filter(inc, lambda x: x.type = 'accountCast')) AS c FROM j)
)
"""

FLATTEN_CAST_DOCS_SQL = "WITH " + _CAST_FLAT + "SELECT * FROM cf"

# Stand-ins paired with the outgoing artist of the same role; plain entries pass unchanged.
CAST_REPLACEMENTS_SQL = "WITH " + _CAST_FLAT + """,
plain AS (SELECT performance_id, event_slug, role, name, CAST(NULL AS VARCHAR) AS replaced_name, false AS is_replacing
          FROM cf WHERE cast_id NOT LIKE '%replaced%' AND cast_id NOT LIKE '%-replacement%'),
outgoing AS (SELECT * FROM cf WHERE cast_id LIKE '%replaced%'),
standins AS (SELECT performance_id, replace(role, 'R ', '') AS role, name FROM cf WHERE cast_id LIKE '%-replacement%'),
pairs AS (SELECT o.performance_id, o.event_slug, o.role, s.name, o.name AS replaced_name, true AS is_replacing
          FROM outgoing o LEFT JOIN standins s ON s.performance_id = o.performance_id AND s.role = o.role)
SELECT CAST(NULL AS VARCHAR) AS season_id, performance_id, event_slug AS slug, role, name, replaced_name, is_replacing,
       'https://www.house.example/api/account-activities?ids=' || performance_id AS url
FROM (SELECT * FROM plain UNION ALL SELECT * FROM pairs)
"""

# Every event ever listed, with the values of the earliest poll listing it.
_STORED = _DEDUP + "," + _ACTIVITIES + """,
ad AS (SELECT *, CAST(timezone('Europe/London', timestamp) AS DATE) AS d,
              strftime(timezone('Europe/London', timestamp), '%H:%M:%S') AS t FROM acts),
joined AS (
  SELECT e.*, p.fetched_at,
         (SELECT ad.performance_id FROM ad
          WHERE ad.production_id = e.productionId AND ad.title = e.title AND ad.d = e.date AND ad.t = e.time
          ORDER BY TRY_CAST(ad.performance_id AS DECIMAL(38, 0)) NULLS LAST, ad.performance_id LIMIT 1) AS performanceId
  FROM dedup e JOIN polls p USING (poll_id)
),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY type, productionId, location, timestamp
                                 ORDER BY fetched_at, poll_id) AS rn FROM joined)
  WHERE rn = 1
),
last_poll AS (SELECT poll_id FROM polls ORDER BY fetched_at DESC, poll_id DESC LIMIT 1),
cal AS (
  SELECT j.*,
         NOT EXISTS (SELECT 1 FROM joined b WHERE b.productionId = j.productionId AND b.date = j.date
                     AND b.time = j.time AND (b.fetched_at < j.fetched_at
                     OR (b.fetched_at = j.fetched_at AND b.poll_id < j.poll_id))) AS is_new
  FROM joined j WHERE j.poll_id = (SELECT poll_id FROM last_poll)
)
"""

_NOW = "TIMESTAMPTZ '2026-03-01 12:00:00+00'"

STORED_EVENTS_SQL = "WITH " + _STORED + """
SELECT type, productionId, location, timestamp, poll_id AS first_poll_id, title, slug, performanceType, date, time,
       day, url, performanceId FROM stored
"""

# The latest poll's calendar at the default clock reading.
EVENT_CALENDAR_SQL = "WITH " + _STORED + f"""
SELECT type, productionId, location, timestamp, title, slug, performanceType, date, time, day, url, performanceId,
       timestamp > {_NOW} - INTERVAL 1 HOUR AND timestamp <= {_NOW} + INTERVAL 23 HOUR AS in_next_24h,
       timestamp > {_NOW} - INTERVAL 1 HOUR AND timestamp <= {_NOW} - INTERVAL 1 HOUR + INTERVAL 7 DAY AS in_next_7d,
       is_new
FROM cal
"""

UPCOMING_HORIZONS_SQL = "WITH " + _STORED + f"""
SELECT type, productionId, location, timestamp, title, performanceId,
       timestamp <= {_NOW} - INTERVAL 1 HOUR + INTERVAL 24 HOUR AS horizon_24h
FROM cal
WHERE timestamp > {_NOW} - INTERVAL 1 HOUR AND timestamp <= {_NOW} - INTERVAL 1 HOUR + INTERVAL 7 DAY
"""

SOONEST_PERFORMANCES_SQL = "WITH " + _STORED + f""",
per AS (SELECT performanceId, min(timestamp) AS timestamp FROM cal
        WHERE location = 'Main Hall' AND title IS DISTINCT FROM 'Members'' Open Rehearsal'
          AND performanceId IS NOT NULL AND timestamp > {_NOW} - INTERVAL 1 HOUR
        GROUP BY performanceId)
SELECT CAST(row_number() OVER (ORDER BY timestamp, performanceId) - 1 AS INTEGER) AS rank, performanceId, timestamp
FROM per ORDER BY timestamp, performanceId LIMIT 10
"""

PERFORMANCE_LOOKUP_SQL = "WITH " + _STORED + """,
ids AS (SELECT DISTINCT performance_id FROM api_payloads),
m AS (SELECT i.performance_id, s.location, s.title, s.timestamp,
             row_number() OVER (PARTITION BY i.performance_id, s.location ORDER BY s.timestamp, s.title) AS rn
      FROM ids i JOIN stored s ON TRY_CAST(s.performanceId AS BIGINT) = i.performance_id)
SELECT performance_id, location, title, timestamp, CAST(timezone('Europe/London', timestamp) AS DATE) AS date,
       strftime(timezone('Europe/London', timestamp), '%H:%M:%S') AS time
FROM m WHERE rn = 1
"""

# Attended start minutes matched to main-stage performances: largest id per minute, rehearsals dropped.
SEEN_EVENTS_SQL = "WITH " + _STORED + """,
ev AS (SELECT strftime(timezone('Europe/London', timestamp), '%Y-%m-%d %H:%M') AS timestamp_str, performanceId, title,
              timestamp
       FROM stored WHERE location = 'Main Hall' AND performanceId IS NOT NULL),
att AS (SELECT DISTINCT viewer_id, timestamp_str FROM attendance),
pm AS (SELECT * EXCLUDE (rn) FROM (
         SELECT a.viewer_id, a.timestamp_str, e.performanceId, e.title, e.timestamp,
                row_number() OVER (PARTITION BY a.viewer_id, a.timestamp_str
                                   ORDER BY TRY_CAST(e.performanceId AS DECIMAL(38, 0)) DESC NULLS LAST,
                                            e.performanceId DESC, e.title DESC NULLS LAST, e.timestamp DESC) AS rn
         FROM att a JOIN ev e USING (timestamp_str))
       WHERE rn = 1),
kept AS (SELECT * FROM pm WHERE title IS DISTINCT FROM 'Members'' Open Rehearsal')
SELECT viewer_id, performanceId, timestamp_str, title, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY viewer_id, performanceId ORDER BY timestamp_str, title, timestamp) AS rn
  FROM kept) WHERE rn = 1
"""

# Per production page, its first performance at least an hour from the default clock reading.
SOONEST_PER_PRODUCTION_SQL = "WITH " + _ACTIVITIES + f"""
SELECT url, performance_id, timestamp FROM (
  SELECT url, performance_id, timestamp,
         row_number() OVER (PARTITION BY url ORDER BY timestamp,
                            TRY_CAST(performance_id AS DECIMAL(38, 0)) NULLS LAST, performance_id) AS rn
  FROM acts WHERE timestamp >= {_NOW} + INTERVAL 1 HOUR)
WHERE rn = 1
"""

# The stored ranking's first three ids.
RESOLVE_SOONEST_SQL = "WITH " + _STORED + f""",
per AS (SELECT performanceId, min(timestamp) AS timestamp FROM cal
        WHERE location = 'Main Hall' AND title IS DISTINCT FROM 'Members'' Open Rehearsal'
          AND performanceId IS NOT NULL AND timestamp > {_NOW} - INTERVAL 1 HOUR
        GROUP BY performanceId),
ranked AS (SELECT performanceId, row_number() OVER (ORDER BY timestamp, performanceId) - 1 AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS position, performanceId AS performance_id FROM ranked WHERE rank < 3
"""

# Previous and next performance of the same title, from 48 hours before the clock reading on.
PREV_NEXT_PERFORMANCE_SQL = "WITH " + _STORED + f""",
d AS (SELECT DISTINCT title, performanceId, timestamp FROM cal
      WHERE performanceId IS NOT NULL AND timestamp >= {_NOW} - INTERVAL 48 HOUR)
SELECT title, performanceId, timestamp,
       lag(performanceId) OVER w AS prev_performanceId, lag(timestamp) OVER w AS prev_timestamp,
       lead(performanceId) OVER w AS next_performanceId, lead(timestamp) OVER w AS next_timestamp
FROM d WINDOW w AS (PARTITION BY title ORDER BY timestamp, performanceId)
"""

# Every distinct activity date text of any page's state, with its instant and London local parts.
LOCAL_TIME_PARTS_SQL = """
WITH st AS (
  SELECT url_decode(regexp_extract(html, '__INITIAL_STATE__[^=]*=\\s*"([^"]*)"', 1)) AS dec
  FROM production_pages WHERE regexp_matches(html, '__INITIAL_STATE__[^=]*=\\s*"')
),
ok AS (SELECT dec FROM st WHERE json_valid(dec) AND json_type(dec) = 'OBJECT'),
t AS (SELECT DISTINCT unnest(from_json(dec, '{"activities":[{"date":"VARCHAR"}]}').activities).date AS date_text FROM ok)
SELECT date_text, TRY_CAST(date_text AS TIMESTAMPTZ) AS timestamp,
       CAST(timezone('Europe/London', TRY_CAST(date_text AS TIMESTAMPTZ)) AS DATE) AS date,
       strftime(timezone('Europe/London', TRY_CAST(date_text AS TIMESTAMPTZ)), '%H:%M:%S') AS time,
       dayname(timezone('Europe/London', TRY_CAST(date_text AS TIMESTAMPTZ))) AS day
FROM t WHERE date_text IS NOT NULL
"""

# Main-stage bars of the latest calendar from 48 hours before the clock reading, one local day each.
TIMELINE_BARS_SQL = "WITH " + _STORED + f""",
loc AS (SELECT *, CAST(timezone('Europe/London', timestamp) AS DATE) AS ld FROM cal
        WHERE location = 'Main Hall' AND timestamp >= {_NOW} - INTERVAL 48 HOUR)
SELECT type, productionId, location, timestamp, title,
       timezone('Europe/London', CAST(ld AS TIMESTAMP)) + INTERVAL 1 HOUR AS bar_start,
       timezone('Europe/London', CAST(ld + 1 AS TIMESTAMP)) - INTERVAL 1 HOUR AS bar_end
FROM loc
"""

# Day and time display labels of the latest calendar, unpadded day and hour.
DATE_LABELS_SQL = "WITH " + _STORED + """
SELECT type, productionId, location, timestamp,
       strftime(timezone('Europe/London', timestamp), '%A, %b %-d, %Y') AS day_label,
       strftime(timezone('Europe/London', timestamp), '%a %B %-d, %-I:%M%p') AS time_label
FROM cal
"""

# Event, cast-list, booking and seat-map links of the latest calendar.
BUILD_URLS_SQL = "WITH " + _STORED + """,
seasoned AS (SELECT *, CASE WHEN month(date) >= 8 THEN year(date) ELSE year(date) - 1 END AS y FROM cal)
SELECT type, productionId, location, timestamp,
       'https://www.house.example/tickets-and-events/' || slug || '-dates' AS event_url,
       CASE WHEN performanceId IS NOT NULL THEN
         'https://www.house.example/tickets-and-events/' || CAST(y AS VARCHAR) || '-'
         || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') || '/' || slug || '/cast-list/' || performanceId END AS cast_url,
       CASE WHEN performanceId IS NOT NULL THEN
         'https://www.house.example/booking/performance/' || performanceId END AS booking_url,
       CASE WHEN performanceId IS NOT NULL THEN
         'https://www.house.example/booking/performance/' || performanceId || '/seatmap' END AS seatmap_url
FROM seasoned
"""

# Per poll, performance ids no earlier poll listed, outside that poll's new productions.
UNSEEN_EVENTS_SQL = "WITH " + _STORED + """,
newprod AS (
  SELECT a.poll_id, a.productionId FROM (SELECT DISTINCT poll_id, fetched_at, productionId FROM joined) a
  WHERE NOT EXISTS (SELECT 1 FROM joined b WHERE b.productionId = a.productionId
                    AND (b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.poll_id < a.poll_id)))
),
per AS (
  SELECT poll_id, fetched_at, performanceId, timestamp, productionId FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id, performanceId ORDER BY timestamp, productionId) AS rn
    FROM joined WHERE performanceId IS NOT NULL) WHERE rn = 1
)
SELECT a.poll_id, a.performanceId, a.productionId, a.timestamp FROM per a
WHERE NOT EXISTS (SELECT 1 FROM joined b WHERE b.performanceId = a.performanceId
                  AND (b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.poll_id < a.poll_id)))
  AND NOT EXISTS (SELECT 1 FROM newprod n WHERE n.poll_id = a.poll_id AND n.productionId = a.productionId)
"""

# Per poll, new titles labelled as a new production or new performances only.
CLASSIFY_NEW_TITLES_SQL = "WITH " + _STORED + """,
newprod AS (
  SELECT a.poll_id, a.productionId FROM (SELECT DISTINCT poll_id, fetched_at, productionId FROM joined) a
  WHERE NOT EXISTS (SELECT 1 FROM joined b WHERE b.productionId = a.productionId
                    AND (b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.poll_id < a.poll_id)))
),
perf AS (SELECT poll_id, fetched_at, productionId, date, time, min(title) AS title FROM joined GROUP BY ALL),
newperf AS (
  SELECT a.poll_id, a.title FROM perf a
  WHERE NOT EXISTS (SELECT 1 FROM perf b WHERE b.productionId = a.productionId AND b.date = a.date
                    AND b.time = a.time
                    AND (b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.poll_id < a.poll_id)))
),
p AS (SELECT DISTINCT j.poll_id, j.title FROM joined j JOIN newprod n USING (poll_id, productionId))
SELECT DISTINCT q.poll_id, q.title,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.poll_id = q.poll_id AND p.title IS NOT DISTINCT FROM q.title)
            THEN 'production' ELSE 'performance' END AS kind
FROM newperf q
"""

# Seats sold per performance between its first and last usable seats poll, with its title.
PERFORMANCE_SELL_THROUGH_SQL = "WITH " + _STORED + "," + """
tp AS (""" + _USABLE.format(kind='seats') + """),
tl AS (SELECT performance_id AS PerformanceId, poll_id, fetched_at,
              len(list_filter(from_json(body, '[{"SeatStatusId":"INTEGER"}]'), lambda x: x.SeatStatusId = 0)) AS available
       FROM tp),
fl AS (SELECT PerformanceId, count(*) AS polls,
              arg_min(fetched_at, (fetched_at, poll_id)) AS first_fetched_at,
              arg_max(fetched_at, (fetched_at, poll_id)) AS last_fetched_at,
              arg_min(available, (fetched_at, poll_id)) AS available_first,
              arg_max(available, (fetched_at, poll_id)) AS available_last
       FROM tl GROUP BY PerformanceId),
titles AS (SELECT TRY_CAST(performanceId AS BIGINT) AS PerformanceId, min(title) AS title FROM stored
           WHERE TRY_CAST(performanceId AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT fl.PerformanceId, titles.title, fl.polls, first_fetched_at, last_fetched_at,
       CAST(available_first AS BIGINT) AS available_first, CAST(available_last AS BIGINT) AS available_last,
       CAST(available_first - available_last AS BIGINT) AS sold_between
FROM fl LEFT JOIN titles USING (PerformanceId)
"""

# Stored events at the main stage that are not rehearsals (a null title does not pass).
FILTERED_EVENT_SCAN_SQL = "WITH " + _STORED + """
SELECT performanceId, title, timestamp, productionId, location FROM stored
WHERE location = 'Main Hall' AND title <> 'Members'' Open Rehearsal'
"""

# Stored events as the typed view shows them: invalid times of day become null.
EVENTS_VIEW_SQL = "WITH " + _STORED + """
SELECT type, productionId, location, timestamp, title, date,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN time END AS time,
       performanceId, url
FROM stored
"""

# The latest calendar written and read back: the same rows and columns.
EVENTS_STORE_ROUNDTRIP_SQL = "WITH " + _STORED + """
SELECT type, productionId, location, timestamp, title, slug, performanceType, date, time, day, url, performanceId
FROM cal
"""

# Axis data of the default bars: distinct start times, titles by first start, and the time range.
TIMELINE_AXES_SQL = "WITH " + _STORED + f""",
bars AS (SELECT title, timestamp, timezone('Europe/London', CAST(CAST(timezone('Europe/London', timestamp) AS DATE) + 1
                                                                 AS TIMESTAMP)) - INTERVAL 1 HOUR AS bar_end
         FROM cal WHERE location = 'Main Hall' AND timestamp >= {_NOW} - INTERVAL 48 HOUR),
per_title AS (SELECT title, min(timestamp) AS first FROM bars GROUP BY title)
SELECT coalesce((SELECT list_sort(list_distinct(list(strftime(timezone('Europe/London', timestamp), '%H:%M'))))
                 FROM bars), []) AS start_times,
       coalesce((SELECT list(title ORDER BY first, title) FROM per_title), []) AS titles,
       {_NOW} - INTERVAL 6 HOUR AS range_start,
       (SELECT max(bar_end) FROM bars) + INTERVAL 1 DAY AS range_end
"""

ZONE_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT ON (kind, poll_id) * FROM api_payloads WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
s AS (SELECT poll_id, performance_id, fetched_at, unnest(from_json(body, '[{"ZoneId":"BIGINT","SeatStatusId":"INTEGER"}]')) AS r
      FROM p WHERE kind = 'seats'),
z AS (SELECT poll_id, r.Zone.Id AS zone, min(r.Zone.ZoneGroup.AliasDescription) AS name
      FROM (SELECT poll_id, unnest(from_json(body, '[{"Zone":{"Id":"BIGINT","ZoneGroup":{"AliasDescription":"VARCHAR"}}}]')) AS r
            FROM p WHERE kind = 'zones') GROUP BY ALL),
c AS (SELECT poll_id, r.ZoneId AS zone, min(r.Price) FILTER (r.Enabled) AS price
      FROM (SELECT poll_id, unnest(from_json(body, '[{"ZoneId":"BIGINT","Price":"DOUBLE","Enabled":"BOOLEAN"}]')) AS r
            FROM p WHERE kind = 'prices') GROUP BY ALL),
g AS (SELECT poll_id, r.ZoneId AS ZoneId, min(performance_id) AS PerformanceId, min(fetched_at) AS fetched_at, count(*) AS seats,
             count(*) FILTER (r.SeatStatusId = 0) AS free_seats FROM s GROUP BY 1, 2)
SELECT g.*, z.name AS ZoneName, c.price AS min_price FROM g
LEFT JOIN z ON g.poll_id = z.poll_id AND g.ZoneId = z.zone LEFT JOIN c ON g.poll_id = c.poll_id AND g.ZoneId = c.zone
"""

# First record of each seat in each usable poll, and each poll's cheapest enabled price by zone.
_READINGS = """
up AS (""" + _USABLE.format(kind='seats') + """),
pr AS (""" + _USABLE.format(kind='prices') + """),
recs AS (SELECT performance_id, poll_id, fetched_at, unnest(from_json(body, '[{"Id":"BIGINT","ZoneId":"BIGINT","SeatStatusId":"INTEGER"}]')) AS r,
                generate_subscripts(from_json(body, '[{"Id":"BIGINT"}]'), 1) AS pos FROM up),
seat AS (SELECT DISTINCT ON (poll_id, r.Id) performance_id AS perf, poll_id, fetched_at, r.Id AS id, r.ZoneId AS zone, r.SeatStatusId AS status
         FROM recs WHERE r.Id IS NOT NULL ORDER BY poll_id, r.Id, pos),
zp AS (SELECT poll_id, r.ZoneId AS zone, min(r.Price) AS price
       FROM (SELECT poll_id, unnest(from_json(body, '[{"ZoneId":"BIGINT","Price":"DOUBLE","Enabled":"BOOLEAN"}]')) AS r FROM pr)
       WHERE r.Enabled AND r.Price IS NOT NULL GROUP BY ALL)
"""

# Sold seats valued at their zone's price when last seen free, else at the zone's first known price.
TAKINGS_ESTIMATE_SQL = "WITH " + _STORED + "," + _READINGS + """,
lastp AS (SELECT performance_id AS perf, arg_max(poll_id, (fetched_at, poll_id)) AS poll_id FROM up GROUP BY 1),
sold AS (SELECT s.* FROM seat s JOIN lastp l ON s.perf = l.perf AND s.poll_id = l.poll_id WHERE s.status IN (3, 13)),
worth AS (
  SELECT s.perf, s.id,
    (SELECT arg_max(zp.price, (f.fetched_at, f.poll_id)) FROM seat f JOIN zp ON zp.poll_id = f.poll_id
     WHERE f.perf = s.perf AND f.id = s.id AND f.status = 0 AND zp.zone = s.zone) AS seen,
    (SELECT arg_min(zp.price, (u.fetched_at, u.poll_id)) FROM up u JOIN zp ON zp.poll_id = u.poll_id
     WHERE u.performance_id = s.perf AND zp.zone = s.zone) AS first
  FROM sold s),
titles AS (SELECT TRY_CAST(performanceId AS BIGINT) AS perf, min(title) AS title FROM stored GROUP BY 1)
SELECT l.perf AS PerformanceId, any_value(t.title) AS title, count(w.perf) AS sold_seats, count(w.seen) AS seen_free,
       count(*) FILTER (w.perf IS NOT NULL AND w.seen IS NULL AND w.first IS NULL) AS unpriced,
       coalesce(sum(coalesce(w.seen, w.first)), 0.0) AS takings
FROM lastp l LEFT JOIN worth w ON w.perf = l.perf LEFT JOIN titles t ON t.perf = l.perf GROUP BY l.perf
"""

# Runs of complete polls that list an event under one title.
CALENDAR_HISTORY_SQL = "WITH " + _DEDUP + """,
extent AS (SELECT poll_id, page, fetched_at, json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data'), '') = 'ARRAY' AS ok,
                  CASE WHEN json_valid(body) THEN CAST(body ->> '$.meta.of' AS INTEGER) END AS n FROM listing_pages),
whole AS (SELECT poll_id, max(fetched_at) AS time FROM extent GROUP BY poll_id
          HAVING bool_and(ok) AND min(page) = 1 AND max(page) = max(n) AND count(DISTINCT page) = max(n)),
numbered AS (SELECT *, row_number() OVER (ORDER BY time, poll_id) AS seq FROM whole),
seen AS (SELECT type, productionId, location, timestamp, title, seq FROM dedup JOIN numbered USING (poll_id)),
cut AS (SELECT *, coalesce(NOT (lag(seq) OVER w = seq - 1 AND lag(title) OVER w IS NOT DISTINCT FROM title), true) AS new
        FROM seen WINDOW w AS (PARTITION BY type, productionId, location, timestamp ORDER BY seq)),
part AS (SELECT *, CAST(sum(CAST(new AS INTEGER)) OVER (PARTITION BY type, productionId, location, timestamp ORDER BY seq) AS INTEGER) AS version FROM cut),
runs AS (SELECT type, productionId, location, timestamp, version, any_value(title) AS title, count(*) AS polls, min(seq) AS a, max(seq) AS b FROM part GROUP BY ALL)
SELECT r.type, r.productionId, r.location, r.timestamp, version, title, polls, f.time AS listed_from, t.time AS listed_to,
       CASE WHEN t.time IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM seen s WHERE s.seq = r.b + 1 AND s.type IS NOT DISTINCT FROM r.type AND s.productionId = r.productionId
                         AND s.location IS NOT DISTINCT FROM r.location AND s.timestamp IS NOT DISTINCT FROM r.timestamp) THEN 'retitled'
            WHEN t.time >= r.timestamp THEN 'past' ELSE 'withdrawn' END AS ended
FROM runs r JOIN numbered f ON f.seq = r.a LEFT JOIN numbered t ON t.seq = r.b + 1
"""
