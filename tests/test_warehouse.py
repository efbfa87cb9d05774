import datetime as dt

import pytest

from shopstream.operators import warehouse as wh
from shopstream.sources.tables import RAW_BROWSING_SCHEMA, read_table
from tests.conftest import assert_same, duck

MODELS = [("browsing_flattened", wh.BROWSING_FLATTENED_SQL), ("distinct_events", wh.DISTINCT_EVENTS_SQL),
          ("session_stats", wh.SESSION_STATS_SQL), ("sessions", wh.SESSIONS_SQL),
          ("cart_sessions", wh.CART_SESSIONS_SQL)]


@pytest.mark.parametrize("name,sql", MODELS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_models_match_reference_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    models = wh.warehouse_models(read_table(spark, root, "browsing_train_raw"))
    assert_same(models[name], duck(root), sql)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_BROWSING_SCHEMA)


def ts(ms):
    return dt.datetime(2019, 1, 15, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def payload(event_type, action=None, sku=None, url="u"):
    def q(v):
        return "null" if v is None else f'"{v}"'
    return ('{"event_type": %s, "product_action": %s, "product_sku_hash": %s, "hashed_url": %s}'
            % (q(event_type), q(action), q(sku), q(url)))


def test_simultaneous_pageview_loses_and_copies_stay(spark):
    rows = [("s", ts(0), "o1", payload("pageview")),
            ("s", ts(0), "o1", payload("event_product", "detail", "k")),
            ("s", ts(5), "o1", payload("event_product", "add", "k")),
            ("s", ts(5), "o1", payload("event_product", "add", "k")),
            ("s", ts(9), "o1", payload("pageview"))]
    events = wh.distinct_events(wh.browsing_flattened(_raw(spark, rows)))
    got = sorted((r.event_type, r.product_action or "") for r in events.collect())
    assert got == [("event_product", "add"), ("event_product", "add"), ("event_product", "detail"),
                   ("pageview", "")]


def test_one_id_under_two_tenants_is_two_sessions(spark):
    rows = [("s", ts(0), "o1", payload("event_product", "add", "k")),
            ("s", ts(0), "o2", payload("pageview"))]
    stats = wh.session_stats(wh.distinct_events(wh.browsing_flattened(_raw(spark, rows))))
    assert sorted((r.organization_id, r.session_action_count) for r in stats.collect()) == [
        ("o1", 1), ("o2", 1)]


def test_duration_counts_second_boundaries(spark):
    rows = [("s", ts(900), "o", payload("pageview")), ("s", ts(1100), "o", payload("pageview"))]
    stats = wh.session_stats(wh.distinct_events(wh.browsing_flattened(_raw(spark, rows)))).first()
    assert stats.session_time == 1


def test_python_literal_and_broken_payloads(spark):
    # Payload text below is made up for the test.
    rows = [("s", ts(0), "o", "{'event_type': 'pageview', 'product_action': None, 'hashed_url': 'x'}"),
            ("s", ts(1), "o", '{"event_type": "pageview", "product_act'),
            ("s", ts(2), "o", "[1, 2]")]
    flat = wh.browsing_flattened(_raw(spark, rows)).orderBy("server_timestamp").collect()
    assert (flat[0].event_type, flat[0].product_action, flat[0].hashed_url) == ("pageview", None, "x")
    assert all(r.event_type is None and r.hashed_url is None for r in flat[1:])


def test_sessions_order_equal_times_by_remaining_fields(spark):
    rows = [("s", ts(0), "o", payload("event_product", "remove", "b")),
            ("s", ts(0), "o", payload("event_product", "add", "a")),
            ("s", ts(-5), "o", payload("event_product", "detail", "c"))]
    sess = wh.sessions(wh.distinct_events(wh.browsing_flattened(_raw(spark, rows)))).first()
    assert [e.product_action for e in sess.events] == ["detail", "add", "remove"]
    assert sess.session_action_count == 3 and sess.add_action_count == 1


def test_cart_labels_follow_the_rule(spark):
    seq = ["pageview", "add", "purchase", "detail"]
    rows = [("s", ts(i), "o", payload("pageview") if a == "pageview" else
             payload("event_product", a, "k")) for i, a in enumerate(seq)]
    rows += [("t", ts(i), "o", payload("event_product", a, "k"))
             for i, a in enumerate(["add", "click"])]
    raw = _raw(spark, rows)
    labels = wh.cart_labels(wh.cart_sessions(wh.sessions(wh.distinct_events(wh.browsing_flattened(raw)))))
    got = {r.session_id_hash: (r.label, list(r.tokens)) for r in labels.collect()}
    assert got == {"s": (1, [0, 6, 2, 5, 1])}


def test_python_literal_payloads_keep_their_text(spark):
    # Made-up values with what could be mistaken for syntax.
    values = ["x: None, y", "it's", 'say "hi"', "both ' and \"", "back\\slash \\x41", "\x07\xa0end", None, "None", "[None]",
              "u" * 9000, "\n\t", "é 😀"]
    rows = [(str(i), repr({"event_type": "pageview", "product_action": None, "product_sku_hash": v, "hashed_url": v}))
            for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "session_id_hash string, raw_browsing_event string").selectExpr(
        "session_id_hash", "'org' organization_id", "timestamp'2019-01-01' server_timestamp", "raw_browsing_event")
    got = {int(r.session_id_hash): r for r in wh.browsing_flattened(raw).collect()}
    assert [got[i].hashed_url for i in range(len(values))] == values
    assert all(r.event_type == "pageview" and r.product_action is None for r in got.values())
