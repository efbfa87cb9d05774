"""Purchase/abandon labelling of cart sessions, shared by both flows.

A session is labelled from its ordered action list:

* it has a purchase and an add before the first purchase → label 1; the list is
  cut just before a second purchase (if any) and the first purchase removed;
* it has an add and no purchase → label 0, list unchanged;
* anything else (no add, or a purchase before the first add) is dropped.

Events after the first purchase stay in the features of a positive, as in the
original flow; they can leak the outcome and a user may want to cut them.
The tokens are mapped to ids and framed by the start (0) and end (1) ids; a
session holding any action outside the vocabulary is left out and can be
reported separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.actions import END_ID, START_ID, id_map


def _positive_tokens(actions: Column, p: Column) -> Column:
    after_first = F.slice(actions, p + 1, F.greatest(F.size(actions) - p, F.lit(0)))
    p2 = F.array_position(after_first, "purchase")
    cut = F.when(p2 > 0, F.slice(actions, 1, p + p2 - 1)).otherwise(actions)
    return F.concat(F.slice(cut, 1, F.greatest(p - 1, F.lit(0))),
                    F.slice(cut, p + 1, F.greatest(F.size(cut) - p, F.lit(0))))


def label_columns(actions: Column) -> tuple[Column, Column]:
    """(label, kept action list) for an ordered action array; label null = drop."""
    a = F.array_position(actions, "add")
    p = F.array_position(actions, "purchase")
    label = (F.when((p > 0) & (a > 0) & (p > a), F.lit(1))
             .when((p == 0) & (a > 0), F.lit(0)))
    kept = F.when(label == 1, _positive_tokens(actions, p)).otherwise(actions)
    return label.cast("int"), kept


def all_known(actions: Column, vocabulary: dict[str, int]) -> Column:
    known = list(vocabulary)
    return F.forall(actions, lambda x: x.isin(known))


def encode_tokens(actions: Column, vocabulary: dict[str, int]) -> Column:
    """``[start] + ids + [end]`` as ``array<int>``."""
    ids = F.transform(actions, lambda x: F.try_element_at(id_map(vocabulary), x))
    return F.concat(F.array(F.lit(START_ID)), ids, F.array(F.lit(END_ID))).cast("array<int>")


def label_sessions(df: DataFrame, actions_col: str, vocabulary: dict[str, int],
                   keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Labelled rows ``keys + [label, tokens] + carry`` of sessions with known actions."""
    actions = F.col(actions_col)
    label, kept = label_columns(actions)
    return (df.where(all_known(actions, vocabulary))
            .select(*keys, label.alias("label"), encode_tokens(kept, vocabulary).alias("tokens"),
                    *(carry or []))
            .where(F.col("label").isNotNull()))


def unknown_action_sessions(df: DataFrame, actions_col: str, vocabulary: dict[str, int],
                            keys: list[str]) -> DataFrame:
    """Sessions left out because they hold an action outside the vocabulary."""
    actions = F.col(actions_col)
    known = list(vocabulary)
    return (df.where(~all_known(actions, vocabulary))
            .select(*keys, F.filter(actions, lambda x: ~x.isin(known)).alias("unknown_actions")))


def label_sql(actions_sql: str, keys: str, vocabulary: dict[str, int]) -> str:
    """Reference SQL (DuckDB) of the labelling rule over a relation with
    ``keys`` and an ordered ``acts`` list."""
    known = ", ".join(f"'{k}'" for k in vocabulary)
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in vocabulary.items())
    return f"""
WITH a AS ({actions_sql}),
k AS (SELECT *, coalesce(list_position(acts, 'add'), 0) AS pa,
        coalesce(list_position(acts, 'purchase'), 0) AS pp FROM a
      WHERE coalesce(list_bool_and(list_transform(acts, lambda x: x IN ({known}))), true)),
l AS (SELECT *, CASE WHEN pp > 0 AND pa > 0 AND pp > pa THEN 1 WHEN pp = 0 AND pa > 0 THEN 0 END AS label
      FROM k),
p AS (SELECT *, coalesce(list_position(list_slice(acts, pp + 1, len(acts)), 'purchase'), 0) AS p2
      FROM l WHERE label IS NOT NULL),
c AS (SELECT *, CASE WHEN p2 > 0 THEN list_slice(acts, 1, pp + p2 - 1) ELSE acts END AS cut FROM p)
SELECT {keys}, label,
  CAST(list_concat([0], list_transform(
    CASE WHEN label = 1 THEN list_concat(list_slice(cut, 1, pp - 1), list_slice(cut, pp + 1, len(cut)))
         ELSE acts END, lambda x: CASE x {cases} END), [1]) AS INTEGER[]) AS tokens
FROM c
"""
