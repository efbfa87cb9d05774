"""Warehouse models: flattened payloads, de-duplicated events, session
statistics, ordered sessions, cart sessions and their purchase labels.

Lineage: ``browsing_train_raw → browsing_flattened → distinct_events →
session_stats / sessions → cart_sessions → cart labels``. A session is the
pair (session_id_hash, organization_id): one id logged by two tenants is two
sessions.

Partitioning: the de-duplication window is keyed by (session, tenant, time),
so even a very large session is spread over many tasks; the per-session
aggregates combine map-side before the shuffle. Only the ordered ``events``
array of :func:`sessions` gathers one session into one task, because that
array is the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.actions import WAREHOUSE_LABEL_TOKEN_IDS, normalized_action
from ..functions.payloads import read_payload
from .labelling import label_sessions, label_sql, unknown_action_sessions

SESSION_KEYS = ["session_id_hash", "organization_id"]
PAYLOAD_FIELDS = ["event_type", "product_action", "product_sku_hash", "hashed_url"]


def parse_payload(raw: Column) -> Column:
    """The four event fields of a raw payload; see :func:`read_payload`."""
    return read_payload(raw, ", ".join(f"{field} string" for field in PAYLOAD_FIELDS))


def payload_parsed(raw: Column) -> Column:
    """True when the payload is an object in JSON or Python-literal form."""
    p = parse_payload(raw)
    return raw.isNotNull() & p.isNotNull() & p["_corrupt_record"].isNull()


def browsing_flattened(raw: DataFrame) -> DataFrame:
    """Lift the four event fields out of each raw payload, one row per input row.

    A payload that does not parse gives null in all four fields; the row stays.
    """
    # Parse into one struct column first: Catalyst keeps an expensive
    # expression that is referenced several times in its own projection
    # instead of inlining it once per field.
    parsed = raw.select("session_id_hash", "organization_id", "server_timestamp",
                        parse_payload(F.col("raw_browsing_event")).alias("_p"))
    ok = F.col("_p._corrupt_record").isNull()
    return parsed.select(
        "session_id_hash", "organization_id", "server_timestamp",
        *[F.when(ok, F.col(f"_p.{f}")).alias(f) for f in PAYLOAD_FIELDS])


def distinct_events(flat: DataFrame) -> DataFrame:
    """Drop events whose type loses to a simultaneous event of the same session.

    Within (session, tenant, time) the smallest event type in byte order wins
    (``event_product`` beats ``pageview``); every row of the winning type is
    kept, exact copies included. Rows without session, time or type are dropped.
    """
    group = Window.partitionBy("session_id_hash", "organization_id", "server_timestamp")
    # Rows without a type never equal the winner (``min`` skips nulls), so the
    # type test happens after the window; a filter on the parsed type before
    # it would be pushed below the projection and parse the payload again.
    return (flat
            .where(F.col("session_id_hash").isNotNull() & F.col("server_timestamp").isNotNull())
            .withColumn("_winner", F.min("event_type").over(group))
            .where(F.col("event_type") == F.col("_winner"))
            .select("session_id_hash", "server_timestamp", "organization_id", *PAYLOAD_FIELDS,
                    normalized_action(F.col("event_type"), F.col("product_action"))
                    .alias("normalized_action")))


def epoch_second(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1000000))) / F.lit(1000000)).cast("bigint")


def _stats_aggregates() -> list[Column]:
    return [
        F.min("server_timestamp").alias("start_time"),
        F.max("server_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("session_action_count"),
        F.count_if(F.coalesce(F.col("normalized_action").contains("add"), F.lit(False)))
        .alias("add_action_count"),
    ]


def session_stats(events: DataFrame) -> DataFrame:
    """Per session: start, end, whole-second boundaries crossed, rows and adds.

    ``add_action_count`` counts rows whose normalized action contains the
    lower-case text ``add``.
    """
    return (events.groupBy(*SESSION_KEYS).agg(*_stats_aggregates())
            .select(*SESSION_KEYS, "start_time", "end_time",
                    (epoch_second(F.col("end_time")) - epoch_second(F.col("start_time")))
                    .alias("session_time"),
                    "session_action_count", "add_action_count"))


EVENT_FIELDS = ["normalized_action", "event_type", "product_action", "product_sku_hash",
                "hashed_url", "server_timestamp"]


def sessions(events: DataFrame) -> DataFrame:
    """Per session: its events ordered by time, with start time and counters.

    Equal times are ordered by the remaining fields, nulls first. The counters
    come from the same aggregate as the array, so they always agree with
    :func:`session_stats` without a join back.
    """
    keyed = F.struct("server_timestamp", "normalized_action", "event_type", "product_action",
                     "product_sku_hash", "hashed_url")
    agg = events.groupBy(*SESSION_KEYS).agg(
        F.sort_array(F.collect_list(keyed)).alias("_ordered"), *_stats_aggregates())
    ordered = F.transform(F.col("_ordered"), lambda e: F.struct(*[e[f].alias(f) for f in EVENT_FIELDS]))
    return agg.select(*SESSION_KEYS, ordered.alias("events"), "start_time",
                      "add_action_count", "session_action_count")


def cart_sessions(sessions_df: DataFrame) -> DataFrame:
    """Sessions that put something in the cart."""
    return sessions_df.where(F.col("add_action_count") > 0)


def _session_actions(df: DataFrame) -> DataFrame:
    actions = F.filter(F.transform(F.col("events"), lambda e: e["normalized_action"]),
                       lambda x: x.isNotNull() & (x != ""))
    return df.withColumn("_actions", actions)


def cart_labels(cart: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Purchase (1) / abandon (0) labels of cart sessions with their token ids."""
    return label_sessions(_session_actions(cart), "_actions", WAREHOUSE_LABEL_TOKEN_IDS,
                          SESSION_KEYS, carry=carry)


def cart_sessions_left_out(cart: DataFrame) -> DataFrame:
    """Cart sessions skipped because an action is outside the vocabulary."""
    return unknown_action_sessions(_session_actions(cart), "_actions",
                                   WAREHOUSE_LABEL_TOKEN_IDS, SESSION_KEYS)


def warehouse_models(raw: DataFrame) -> dict[str, DataFrame]:
    """All browsing models of one raw table, sharing their subplans."""
    flat = browsing_flattened(raw)
    events = distinct_events(flat)
    sess = sessions(events)
    cart = cart_sessions(sess)
    return {"browsing_flattened": flat, "distinct_events": events,
            "session_stats": session_stats(events), "sessions": sess,
            "cart_sessions": cart, "cart_labels": cart_labels(cart)}


# Reference SQL (DuckDB) for the models above, over the raw table
# ``browsing_train_raw``. The de-duplication and the sessions are written as
# joins, independently of the window/fused-aggregate plans used in Spark.
BROWSING_FLATTENED_SQL = r"""
WITH src AS (
  SELECT *, CASE WHEN raw_browsing_event LIKE '{''%'
      THEN regexp_replace(replace(raw_browsing_event, '''', '"'),
                          '([:,\[]\s*)None(\s*[,}\]])', '\1null\2', 'g')
      ELSE raw_browsing_event END AS j
  FROM browsing_train_raw),
ok AS (SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS good FROM src)
SELECT session_id_hash, organization_id, server_timestamp,
  CASE WHEN good THEN json_extract_string(j, '$.event_type') END AS event_type,
  CASE WHEN good THEN json_extract_string(j, '$.product_action') END AS product_action,
  CASE WHEN good THEN json_extract_string(j, '$.product_sku_hash') END AS product_sku_hash,
  CASE WHEN good THEN json_extract_string(j, '$.hashed_url') END AS hashed_url
FROM ok
"""

DISTINCT_EVENTS_SQL = f"""
WITH flat AS ({BROWSING_FLATTENED_SQL}),
f AS (SELECT * FROM flat WHERE session_id_hash IS NOT NULL AND server_timestamp IS NOT NULL
      AND event_type IS NOT NULL),
w AS (SELECT session_id_hash, organization_id, server_timestamp, min(event_type) AS winner
      FROM f GROUP BY 1, 2, 3)
SELECT f.session_id_hash, f.server_timestamp, f.organization_id, f.event_type, f.product_action,
  f.product_sku_hash, f.hashed_url,
  CASE WHEN f.event_type = 'pageview' THEN 'pageview' ELSE f.product_action END AS normalized_action
FROM f JOIN w ON f.session_id_hash = w.session_id_hash AND f.organization_id = w.organization_id
  AND f.server_timestamp = w.server_timestamp AND f.event_type = w.winner
"""

SESSION_STATS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL})
SELECT session_id_hash, organization_id, min(server_timestamp) AS start_time,
  max(server_timestamp) AS end_time,
  CAST(floor(epoch_us(max(server_timestamp)) / 1000000) - floor(epoch_us(min(server_timestamp)) / 1000000) AS BIGINT) AS session_time,
  count(*) AS session_action_count,
  count(*) FILTER (WHERE contains(normalized_action, 'add')) AS add_action_count
FROM d GROUP BY 1, 2
"""

SESSIONS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
s AS ({SESSION_STATS_SQL}),
arr AS (
  SELECT session_id_hash, organization_id,
    list(struct_pack(normalized_action := normalized_action, event_type := event_type,
                     product_action := product_action, product_sku_hash := product_sku_hash,
                     hashed_url := hashed_url, server_timestamp := server_timestamp)
         ORDER BY server_timestamp, normalized_action NULLS FIRST, event_type NULLS FIRST,
                  product_action NULLS FIRST, product_sku_hash NULLS FIRST, hashed_url NULLS FIRST) AS events
  FROM d GROUP BY 1, 2)
SELECT arr.session_id_hash, arr.organization_id, arr.events, s.start_time, s.add_action_count,
  s.session_action_count
FROM arr JOIN s ON arr.session_id_hash = s.session_id_hash AND arr.organization_id = s.organization_id
"""

CART_SESSIONS_SQL = f"""
SELECT * FROM ({SESSIONS_SQL}) WHERE add_action_count > 0
"""

CART_LABELS_SQL = label_sql(
    f"""SELECT session_id_hash, organization_id,
          list_filter(list_transform(events, lambda e: e.normalized_action),
                      lambda x: x IS NOT NULL AND x <> '') AS acts
        FROM ({CART_SESSIONS_SQL})""",
    "session_id_hash, organization_id", WAREHOUSE_LABEL_TOKEN_IDS)

ABANDONMENT_BY_DAY_SQL = f"""
WITH l AS ({CART_LABELS_SQL}), s AS ({SESSION_STATS_SQL})
SELECT CAST(s.start_time AT TIME ZONE 'UTC' AS DATE) AS day, l.organization_id,
  count(*) AS labelled, count(*) FILTER (WHERE label = 1) AS purchased,
  count(*) FILTER (WHERE label = 0) AS abandoned,
  count(*) FILTER (WHERE label = 0) / count(*) AS abandon_rate
FROM l JOIN s ON l.session_id_hash = s.session_id_hash AND l.organization_id = s.organization_id
GROUP BY 1, 2
"""

TENANT_SUMMARY_SQL = f"""
WITH r AS (SELECT organization_id, count(*) AS raw_rows FROM browsing_train_raw GROUP BY 1),
d AS (SELECT organization_id, count(*) AS events FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1),
s AS (SELECT organization_id, count(*) AS sessions, count(*) FILTER (WHERE add_action_count > 0) AS cart_sessions
      FROM ({SESSION_STATS_SQL}) GROUP BY 1),
l AS (SELECT organization_id, count(*) FILTER (WHERE label = 1) AS purchased,
        count(*) FILTER (WHERE label = 0) AS abandoned FROM ({CART_LABELS_SQL}) GROUP BY 1)
SELECT r.organization_id, r.raw_rows, coalesce(d.events, 0) AS events, coalesce(s.sessions, 0) AS sessions,
  coalesce(s.cart_sessions, 0) AS cart_sessions, coalesce(l.purchased, 0) AS purchased,
  coalesce(l.abandoned, 0) AS abandoned,
  CASE WHEN coalesce(s.sessions, 0) = 0 THEN NULL ELSE d.events / s.sessions END AS mean_actions
FROM r LEFT JOIN d USING (organization_id) LEFT JOIN s USING (organization_id)
  LEFT JOIN l USING (organization_id)
"""

RAW_PAYLOAD_CHECKS_SQL = r"""
WITH src AS (
  SELECT *, CASE WHEN raw_browsing_event LIKE '{''%'
      THEN regexp_replace(replace(raw_browsing_event, '''', '"'),
                          '([:,\[]\s*)None(\s*[,}\]])', '\1null\2', 'g')
      ELSE raw_browsing_event END AS j
  FROM browsing_train_raw),
ok AS (SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS good FROM src),
pairs AS (SELECT DISTINCT session_id_hash, organization_id FROM browsing_train_raw
          WHERE session_id_hash IS NOT NULL),
shared AS (SELECT session_id_hash FROM pairs GROUP BY 1 HAVING count(*) > 1),
sh AS (SELECT organization_id, count(*) AS shared_sessions FROM pairs
       WHERE session_id_hash IN (SELECT session_id_hash FROM shared) GROUP BY 1),
c AS (SELECT organization_id, count(*) AS rows, count(*) FILTER (WHERE NOT good) AS unparsed,
        count(*) FILTER (WHERE good AND (CASE WHEN good THEN json_extract_string(j, '$.event_type') END) IS NULL)
          AS no_event_type,
        count(*) FILTER (WHERE session_id_hash IS NULL) AS null_session
      FROM ok GROUP BY 1)
SELECT c.*, coalesce(sh.shared_sessions, 0) AS shared_sessions FROM c LEFT JOIN sh USING (organization_id)
"""
