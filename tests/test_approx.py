import bisect

from pyspark.sql import functions as F

from shopstream.operators import approx
from shopstream.operators import warehouse as wh
from shopstream.sources.tables import read_table
from shopstream.sources.writers import event_date


def test_daily_distinct_estimates_within_five_percent(spark, sf001):
    b = read_table(spark, sf001, "browsing_train")
    exact = {r.day: (r.s, r.p) for r in b.groupBy(event_date(F.col("server_timestamp_epoch_ms")).alias("day"))
             .agg(F.count_distinct("session_id_hash").alias("s"), F.count_distinct("product_sku_hash").alias("p"))
             .collect()}
    got = approx.approx_daily_sessions(b).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        s, p = exact[r.day]
        assert abs(r.sessions - s) <= 0.05 * s and abs(r.products - p) <= 0.05 * p


def test_top_skus_within_bound(spark, sf001):
    b = read_table(spark, sf001, "browsing_train")
    det = b.where((F.col("product_action") == "detail") & F.col("product_sku_hash").isNotNull())
    total = det.count()
    exact = {r.product_sku_hash: r["count"] for r in det.groupBy("product_sku_hash").count().collect()}
    got = approx.approx_top_skus(b).orderBy("rank").collect()
    margin = 0.001 * total
    assert all(abs(r["count"] - exact[r.product_sku_hash]) <= margin for r in got)
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    must = {k for k, v in exact.items() if v > kth + margin}
    assert must <= {r.product_sku_hash for r in got}
    assert [r["count"] for r in got] == sorted((r["count"] for r in got), reverse=True)


def test_session_length_quantiles_rank_error(spark, sf001):
    stats = wh.session_stats(wh.distinct_events(wh.browsing_flattened(
        read_table(spark, sf001, "browsing_train_raw")))).cache()
    rows = stats.collect()
    n = len(rows)
    for col, out in [("session_action_count", "actions"), ("session_time", "seconds")]:
        values = sorted(r[col] for r in rows)
        for r in approx.approx_session_length_quantiles(stats).collect():
            lo, hi = bisect.bisect_left(values, r[out]), bisect.bisect_right(values, r[out])
            assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_days_do_not_depend_on_session_time_zone(spark, sf001):
    from shopstream.plans import warehouse_job
    before = sorted(map(tuple, warehouse_job.daily_funnel(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, warehouse_job.daily_funnel(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
