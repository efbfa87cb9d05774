import re

from shopstream.operators.merchandising import search_to_purchase
from shopstream.sources.tables import BROWSING_SCHEMA, SEARCH_SCHEMA


def test_repeated_searches_count_each_and_result_lists_stay_behind(spark):
    search = spark.createDataFrame(
        [("s", "[1.0]", "['a', 'b', 'a']", 10)] * 3 + [("s", "[1.0]", "['a', 'c']", 10), ("s", "[1.0]", "['a']", 30),
         ("t", "[1.0]", "['a']", 10), ("s", "[2.0]", "[]", 10), ("s", "[2.0]", None, 10)], SEARCH_SCHEMA)
    browsing = spark.createDataFrame(
        [("s", "event_product", "purchase", sku, 20, "url") for sku in ("a", "b", "b")], BROWSING_SCHEMA)
    result = search_to_purchase(search, browsing)
    assert sorted((row.searches, row.purchased, row.purchase_rate) for row in result.collect()) == [
        (2, 0, 0.0), (6, 4, 4 / 6)]
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^\]]*\bresults#", plan)
