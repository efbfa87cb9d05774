"""Encoders for scoring input: event-object queries and comma-separated action
sessions, turned into the token ids and one-hot steps of the intent model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.actions import (END_ID, INTENT_ACTION_IDS, LABEL_TOKEN_IDS, START_ID,
                                 local_action_token, lookup_id, one_hot)
from ..functions.text import split_list

# Request tokens: the intent ids plus 'pageview' as a view.
REQUEST_TOKEN_IDS = {**INTENT_ACTION_IDS, "pageview": 6}


def intent_query_tokens(queries: DataFrame) -> DataFrame:
    """Per query, the action tokens of its events and their framed ids.

    Search events and events without a type give no token; tokens outside the
    vocabulary are skipped in ``ids``.
    """
    tokens = F.filter(F.transform("query", lambda e: local_action_token(e["product_action"],
                                                                        e["event_type"])),
                      lambda t: t.isNotNull())
    q = queries.select("query_id", F.coalesce(tokens, F.array().cast("array<string>")).alias("tokens"))
    ids = F.filter(F.transform("tokens", lambda t: lookup_id(LABEL_TOKEN_IDS, t)),
                   lambda i: i.isNotNull())
    return q.withColumn("ids", F.concat(F.array(F.lit(START_ID)), ids, F.array(F.lit(END_ID)))
                        .cast("array<int>"))


def request_tokens(requests: DataFrame, form: str = "local") -> DataFrame:
    """Tokens of comma-separated action sessions; ``local`` frames them with
    start/end unless they already begin with start and end with end."""
    if form not in ("local", "remote"):
        raise ValueError("form must be 'local' or 'remote'")
    tokens = split_list(F.col("session"), ",")
    if form == "local":
        framed = (F.coalesce(F.try_element_at(tokens, F.lit(1)) == "start", F.lit(False))
                  & F.coalesce(F.try_element_at(tokens, F.lit(-1)) == "end", F.lit(False)))
        tokens = F.when(framed, tokens).otherwise(
            F.concat(F.array(F.lit("start")), tokens, F.array(F.lit("end"))))
    return requests.select("request_id", tokens.alias("tokens"))


def intent_request_encoding(requests: DataFrame, form: str = "local") -> DataFrame:
    """One-hot steps of each request; an unknown token is seven zeros."""
    tok = request_tokens(requests, form)
    ids = F.transform("tokens", lambda t: lookup_id(REQUEST_TOKEN_IDS, t))
    return tok.select("request_id", one_hot(ids).alias("one_hot"),
                      F.size("tokens").alias("n_steps"),
                      F.size(F.filter(ids, lambda i: i.isNull())).alias("unknown"))


# Reference SQL (DuckDB) over ``intent_queries``.
INTENT_QUERY_TOKENS_SQL = """
WITH t AS (
  SELECT query_id, list_filter(list_transform(query, lambda e: CASE
      WHEN e.product_action IS NOT NULL AND e.product_action <> '' THEN e.product_action
      WHEN e.event_type = 'pageview' THEN 'view' END), lambda x: x IS NOT NULL) AS tokens
  FROM intent_queries)
SELECT query_id, coalesce(tokens, []::VARCHAR[]) AS tokens,
  CAST(list_concat([0], list_filter(list_transform(coalesce(tokens, []::VARCHAR[]), lambda x: CASE x
      WHEN 'add' THEN 2 WHEN 'remove' THEN 3 WHEN 'purchase' THEN 4 WHEN 'detail' THEN 5
      WHEN 'view' THEN 6 END), lambda i: i IS NOT NULL), [1]) AS INTEGER[]) AS ids
FROM t
"""

INTENT_REQUEST_ENCODING_SQL = """
WITH t AS (SELECT request_id, CASE WHEN session IS NULL OR session = '' THEN []::VARCHAR[]
                                   ELSE string_split(session, ',') END AS tk FROM intent_requests),
f AS (SELECT request_id, CASE WHEN len(tk) > 0 AND tk[1] = 'start' AND tk[len(tk)] = 'end' THEN tk
                              ELSE ['start'] || tk || ['end'] END AS tk FROM t),
i AS (SELECT request_id, tk, list_transform(tk, lambda x: CASE x WHEN 'start' THEN 0 WHEN 'end' THEN 1
        WHEN 'add' THEN 2 WHEN 'remove' THEN 3 WHEN 'purchase' THEN 4 WHEN 'detail' THEN 5
        WHEN 'view' THEN 6 WHEN 'pageview' THEN 6 END) AS ids FROM f)
SELECT request_id,
  CAST(list_transform(ids, lambda i: list_transform(range(7), lambda j: CASE WHEN i = j THEN 1 ELSE 0 END))
       AS INTEGER[][]) AS one_hot,
  CAST(len(tk) AS INTEGER) AS n_steps,
  CAST(len(list_filter(ids, lambda i: i IS NULL)) AS INTEGER) AS unknown
FROM i
"""
