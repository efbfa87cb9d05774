"""Action vocabularies and token rules of the intent model."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action ids of the intent model: session start and end markers, then the
# product actions; 7 is the padding id.
INTENT_ACTION_IDS = {"start": 0, "end": 1, "add": 2, "remove": 3, "purchase": 4,
                     "detail": 5, "view": 6}
# The warehouse flow also maps its normalized 'pageview' action to the view id.
WAREHOUSE_ACTION_IDS = {**INTENT_ACTION_IDS, "pageview": 6}
# Tokens a labelled session may hold (start/end are added around them).
LABEL_TOKEN_IDS = {"add": 2, "remove": 3, "purchase": 4, "detail": 5, "view": 6}
WAREHOUSE_LABEL_TOKEN_IDS = {**LABEL_TOKEN_IDS, "pageview": 6}
START_ID = 0
END_ID = 1
PAD_ID = 7
ONE_HOT_DEPTH = 7


def id_map(mapping: dict[str, int]) -> Column:
    """A literal ``map<string,int>`` column for ``try_element_at`` lookups."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def lookup_id(mapping: dict[str, int], token: Column) -> Column:
    """Id of ``token`` or null when the token is unknown."""
    return F.try_element_at(id_map(mapping), token)


def local_action_token(product_action: Column, event_type: Column) -> Column:
    """Token of one browsing row for the local intent flow.

    The action when it is present and not empty, else ``'view'`` for a
    pageview, else null (no token). Text is compared exactly.
    """
    return (F.when(product_action.isNotNull() & (product_action != ""), product_action)
            .when(event_type == "pageview", F.lit("view")))


def normalized_action(event_type: Column, product_action: Column) -> Column:
    """Warehouse rule: ``'pageview'`` for a pageview, else the action unchanged."""
    return F.when(event_type == "pageview", F.lit("pageview")).otherwise(product_action)


def one_hot(ids: Column, depth: int = ONE_HOT_DEPTH) -> Column:
    """One ``depth``-wide 0/1 vector per id; ids outside 0..depth-1 (pad, null)
    give all zeros."""
    return F.transform(ids, lambda x: F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda j: F.when(F.coalesce(x == j, F.lit(False)), F.lit(1)).otherwise(F.lit(0))))
