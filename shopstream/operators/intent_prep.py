"""Local intent flow: prepared events, action sequences, labelled sessions,
repeatable split and model-ready tensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.actions import (LABEL_TOKEN_IDS, PAD_ID, START_ID, local_action_token, lookup_id,
                                 one_hot)
from ..functions.text import md5_fraction, seeded_key
from .labelling import label_sessions, label_sql

INTENT_EVENT_COLUMNS = ["session_id_hash", "event_type", "product_action", "server_timestamp_epoch_ms"]


def intent_events(browsing: DataFrame) -> DataFrame:
    """Four columns in fixed order, a missing action as ``''``; every row kept.

    Use :func:`shopstream.sources.writers.replace_table` with
    ``sort_by=["session_id_hash", "server_timestamp_epoch_ms"]`` for the
    session-then-time ordered files; the range partitioner splits even a very
    large session over several tasks because the time is part of the key.
    """
    return browsing.select("session_id_hash", "event_type",
                           F.coalesce(F.col("product_action"), F.lit("")).alias("product_action"),
                           "server_timestamp_epoch_ms")


def action_sequences(browsing: DataFrame) -> DataFrame:
    """Per session, the ordered action tokens the intent model reads.

    A row's token is its action when present and not empty, else ``view`` for
    a pageview, else none. Order: time, then event type, then action (nulls
    first); copies repeat tokens. Sessions without any token have no row.
    """
    token = local_action_token(F.col("product_action"), F.col("event_type"))
    rows = (browsing.where(F.col("session_id_hash").isNotNull())
            .select("session_id_hash", "server_timestamp_epoch_ms", "event_type", "product_action",
                    token.alias("token"))
            .where(F.col("token").isNotNull()))
    keyed = F.struct("server_timestamp_epoch_ms", "event_type", "product_action", "token")
    return (rows.groupBy("session_id_hash")
            .agg(F.sort_array(F.collect_list(keyed)).alias("_ordered"))
            .select("session_id_hash", F.transform("_ordered", lambda e: e["token"]).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens")))


def labelled_intent_set(sequences: DataFrame) -> DataFrame:
    """Purchase (1) / abandon (0) label and start/end-framed token ids per session."""
    return label_sessions(sequences, "tokens", LABEL_TOKEN_IDS, ["session_id_hash"])


def labelled_from_browsing(browsing: DataFrame) -> DataFrame:
    """:func:`labelled_intent_set` of :func:`action_sequences`, collecting only
    sessions that can be labelled.

    A session needs an ``add`` token and no token outside the vocabulary; both
    are per-session flags combined map-side, so sessions that would be dropped
    (for example long bot sessions without adds) are never gathered into lists.
    """
    token = local_action_token(F.col("product_action"), F.col("event_type"))
    rows = browsing.where(F.col("session_id_hash").isNotNull()).withColumn("_t", token)
    known = list(LABEL_TOKEN_IDS)
    candidates = (rows.where(F.col("_t").isNotNull()).groupBy("session_id_hash")
                  .agg(F.max((F.col("_t") == "add").cast("int")).alias("_add"),
                       F.max((~F.col("_t").isin(known)).cast("int")).alias("_unknown"))
                  .where((F.col("_add") == 1) & (F.col("_unknown") == 0)).select("session_id_hash"))
    kept = browsing.join(candidates, "session_id_hash", "left_semi")
    return labelled_intent_set(action_sequences(kept))


def sessions_with_unknown_tokens(browsing: DataFrame) -> DataFrame:
    """Sessions left out of the labelled set because of tokens such as ``click``.

    Only those tokens are gathered, in order, so long sessions stay small.
    """
    token = local_action_token(F.col("product_action"), F.col("event_type"))
    unknown = action_sequences(browsing.where(~token.isin(list(LABEL_TOKEN_IDS))))
    return unknown.select("session_id_hash", F.col("tokens").alias("unknown_actions"))


def sequences_to_first_add(browsing: DataFrame) -> DataFrame:
    """What a session did up to its first ``add``, and whether it bought something later.

    The order is that of :func:`action_sequences`. Sessions that bought before
    they added are left out. The ids have no end id, as the session is still
    open, and tokens outside the vocabulary are skipped. Events after the first
    ``add`` only set the label and are never gathered into lists.
    """
    token = local_action_token(F.col("product_action"), F.col("event_type"))
    events = (browsing.where("session_id_hash is not null")
              .select("session_id_hash", token.alias("token"),
                      F.struct("server_timestamp_epoch_ms", "event_type", "product_action").alias("at"))
              .where("token is not null"))
    bought_at = F.when(F.col("token") == "purchase", F.col("at"))
    carts = (events.groupBy("session_id_hash")
             .agg(F.min(F.when(F.col("token") == "add", F.col("at"))).alias("added"),
                  F.min(bought_at).alias("bought"))
             .where("added is not null and (bought is null or bought > added)")
             .select("session_id_hash", "added", F.col("bought").isNotNull().cast("int").alias("label")))
    token_id = lookup_id(LABEL_TOKEN_IDS, F.col("token"))
    step = F.when((F.col("at") < F.col("added")) & token_id.isNotNull(), F.struct("at", token_id.alias("id")))
    return (events.join(carts, "session_id_hash").where("at <= added")
            .groupBy("session_id_hash", "label").agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .select("session_id_hash", "label",
                    F.concat(F.array(F.lit(START_ID)), F.transform("steps", lambda s: s["id"]),
                             F.array(F.lit(LABEL_TOKEN_IDS["add"]))).cast("array<int>").alias("tokens")))


def random_split(df: DataFrame, key: F.Column | None = None, seed: str = "0",
                 test_share: float = 0.25) -> DataFrame:
    """Repeatable split: ``test`` when the seeded MD5 fraction of the key is below
    ``test_share``. Row order and partitioning do not change the outcome."""
    k = F.col("session_id_hash") if key is None else key
    return df.withColumn("split", F.when(md5_fraction(seeded_key(seed, k)) < test_share,
                                         F.lit("test")).otherwise(F.lit("train")))


def padded_one_hot(labelled: DataFrame, length: int | None = None) -> DataFrame:
    """Right-pad token ids with 7 to the longest sequence and one-hot them.

    ``length`` defaults to the longest sequence (one scalar aggregate). Longer
    input keeps its last ``length`` ids.
    """
    if length is None:
        length = labelled.agg(F.max(F.size("tokens"))).first()[0] or 0
    ids = F.col("tokens")
    kept = F.when(F.size(ids) > length, F.slice(ids, F.size(ids) - length + 1, length)).otherwise(ids)
    padded = F.concat(kept, F.array_repeat(F.lit(PAD_ID), F.greatest(F.lit(length) - F.size(kept),
                                                                     F.lit(0))))
    return (labelled.select("session_id_hash", "label", padded.cast("array<int>").alias("padded"))
            .withColumn("one_hot", one_hot(F.col("padded")))
            .withColumn("mask", F.transform("padded", lambda x: F.when(x != PAD_ID, 1).otherwise(0))))


def intent_tensor_shapes(padded: DataFrame) -> DataFrame:
    """Model-input invariants: one label per row, one padded length, and no
    purchase id left in a positive."""
    length = F.max(F.size("padded"))
    return padded.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("label") == 1).alias("positives"),
        length.cast("int").alias("padded_length"),
        (F.coalesce(F.min(F.size("padded")) == length, F.lit(True))).alias("all_equal_length"),
        F.count_if((F.col("label") == 1) & F.array_contains("padded", 4)).alias("purchase_in_positive"))


# Reference SQL (DuckDB) over the export ``browsing_train``.
INTENT_EVENTS_SQL = """
SELECT session_id_hash, event_type, coalesce(product_action, '') AS product_action,
  server_timestamp_epoch_ms
FROM browsing_train
"""

ACTION_SEQUENCES_SQL = """
WITH t AS (
  SELECT session_id_hash, server_timestamp_epoch_ms, event_type, product_action,
    CASE WHEN product_action IS NOT NULL AND product_action <> '' THEN product_action
         WHEN event_type = 'pageview' THEN 'view' END AS token
  FROM browsing_train WHERE session_id_hash IS NOT NULL)
SELECT session_id_hash,
  list(token ORDER BY server_timestamp_epoch_ms, event_type NULLS FIRST, product_action NULLS FIRST) AS tokens,
  CAST(count(*) AS INTEGER) AS n_tokens
FROM t WHERE token IS NOT NULL GROUP BY session_id_hash
"""
LABELLED_INTENT_SET_SQL = label_sql(
    f"SELECT session_id_hash, tokens AS acts FROM ({ACTION_SEQUENCES_SQL})",
    "session_id_hash", LABEL_TOKEN_IDS)

RANDOM_SPLIT_SQL = f"""
SELECT session_id_hash, label, tokens,
  CASE WHEN CAST(('0x' || substr(md5('0:' || session_id_hash), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.25
       THEN 'test' ELSE 'train' END AS split
FROM ({LABELLED_INTENT_SET_SQL})
"""

SEQUENCES_TO_FIRST_ADD_SQL = f"""
WITH s AS (SELECT session_id_hash, tokens, list_position(tokens, 'add') AS a, list_position(tokens, 'purchase') AS p
           FROM ({ACTION_SEQUENCES_SQL}))
SELECT session_id_hash, CASE WHEN p > 0 THEN 1 ELSE 0 END AS label,
  [0] || list_filter(list_transform(tokens[1:a], lambda x: CASE x WHEN 'add' THEN 2 WHEN 'remove' THEN 3
    WHEN 'detail' THEN 5 WHEN 'view' THEN 6 END), lambda i: i IS NOT NULL) AS tokens
FROM s WHERE a > 0 AND (coalesce(p, 0) = 0 OR p > a)
"""

INTENT_TENSOR_SHAPES_SQL = f"""
WITH l AS ({LABELLED_INTENT_SET_SQL})
SELECT count(*) AS sessions, count(*) FILTER (WHERE label = 1) AS positives,
  CAST(max(len(tokens)) AS INTEGER) AS padded_length, true AS all_equal_length,
  count(*) FILTER (WHERE label = 1 AND list_contains(tokens, 4)) AS purchase_in_positive
FROM l
"""

PADDED_ONE_HOT_SQL = f"""
WITH l AS ({LABELLED_INTENT_SET_SQL}), m AS (SELECT max(len(tokens)) AS n FROM l),
p AS (SELECT session_id_hash, label,
        tokens || list_transform(range((SELECT n FROM m) - len(tokens)), lambda x: 7) AS padded FROM l)
SELECT session_id_hash, label, CAST(padded AS INTEGER[]) AS padded,
  CAST(list_transform(padded, lambda i: list_transform(range(7), lambda j: CASE WHEN i = j THEN 1 ELSE 0 END))
       AS INTEGER[][]) AS one_hot,
  CAST(list_transform(padded, lambda i: CASE WHEN i <> 7 THEN 1 ELSE 0 END) AS INTEGER[]) AS mask
FROM p
"""
