import tempfile

from pyspark.sql import functions as F

from shopstream.operators import warehouse as wh
from shopstream.sources.ingest import content_flattened
from shopstream.sources.tables import read_table
from shopstream.streaming import jobs, upserts
from tests.conftest import rows_of_spark


def _split_into_files(spark, root, folder, parts):
    """Write the raw table as ``parts`` arrival-ordered files; returns their paths."""
    raw = read_table(spark, root, "browsing_train_raw").withColumn("_a", F.monotonically_increasing_id())
    cuts = raw.approxQuantile("_a", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_a") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_a") <= edges[i + 1])
        tmp = f"{folder}/staging{i}"
        raw.where(cond).drop("_a").coalesce(1).write.parquet(tmp)
        paths.append(tmp)
    return paths


def _publish(spark, staging, folder, i):
    files = [f for f in spark.sparkContext.wholeTextFiles(staging).keys().collect() if f.endswith(".parquet")]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(files[0])
    fs = src.getFileSystem(conf)
    fs.rename(src, jvm.org.apache.hadoop.fs.Path(f"{folder}/browsing_train_raw_{i:03d}.parquet"))


def test_session_stream_restarts_and_ends_equal_to_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{base}/inbox"
    staging = _split_into_files(spark, odd, base, 3)
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    for i in range(2):
        _publish(spark, staging[i], inbox, i)
    jobs.session_stream(spark, inbox, out, ckpt, max_files=1)
    _publish(spark, staging[2], inbox, 2)
    jobs.session_stream(spark, inbox, out, ckpt, max_files=1)
    got = jobs.current_models(spark, out)
    batch = wh.warehouse_models(read_table(spark, odd, "browsing_train_raw"))
    assert rows_of_spark(got["distinct_events"]) == rows_of_spark(batch["distinct_events"])
    assert rows_of_spark(got["session_stats"]) == rows_of_spark(batch["session_stats"])
    assert rows_of_spark(got["sessions"]) == rows_of_spark(batch["sessions"])
    assert rows_of_spark(got["cart_labels"]) == rows_of_spark(batch["cart_labels"])
    flat = jobs.flatten_stream(spark, inbox, f"{base}/flat", f"{base}/flat_ckpt")
    assert rows_of_spark(flat) == rows_of_spark(batch["browsing_flattened"])


def test_session_merges_are_idempotent(spark, odd):
    table = tempfile.mkdtemp(prefix="upsert-") + "/sessions"
    raw = read_table(spark, odd, "browsing_train_raw").withColumn("_h", F.abs(F.xxhash64("raw_browsing_event")) % 3)
    for b in [0, 1, 1, 2]:
        upserts.merge_raw_events(spark, table, raw.where(F.col("_h") == b).drop("_h"), b)
    batch = wh.sessions(wh.distinct_events(wh.browsing_flattened(read_table(spark, odd, "browsing_train_raw"))))
    assert rows_of_spark(upserts.stored_sessions(spark, table)) == rows_of_spark(batch)
    assert sorted(r.batch_id for r in upserts.applied_batches(spark, table).collect()) == [0, 1, 2]


def test_catalog_merge_keeps_one_input_row_per_sku(spark, odd):
    table = tempfile.mkdtemp(prefix="catalog-") + "/catalog"
    content = content_flattened(read_table(spark, odd, "sku_to_content"))
    upserts.merge_catalog(spark, table, content, 0)
    first = rows_of_spark(upserts.stored_catalog(spark, table))
    upserts.merge_catalog(spark, table, content, 1)
    assert rows_of_spark(upserts.stored_catalog(spark, table)) == first
    inputs = set(rows_of_spark(content.select("product_sku_hash", "item_vector", "image_vector", "price_bucket")))
    assert set(first) <= inputs
    assert len(first) == content.select("product_sku_hash").distinct().count()


def test_session_stream_keeps_events_of_long_sessions_in_part_files(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    payload = '{"event_type": "pageview", "product_action": null, "product_sku_hash": null, "hashed_url": "u"}'
    for day in (1, 23):
        (spark.createDataFrame([("s", "org", payload)], "session_id_hash string, organization_id string, p string")
         .select("session_id_hash", F.make_timestamp(F.lit(2019), F.lit(1), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
                 .alias("server_timestamp"), "organization_id", F.col("p").alias("raw_browsing_event"))
         .write.mode("append").parquet(f"{base}/in/browsing_train_raw.parquet"))
        jobs.session_stream(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint")
    got = jobs.current_models(spark, f"{base}/out")
    assert got["distinct_events"].count() == 2
    assert got["session_stats"].first().session_action_count == 2


def test_catalog_without_conflicts_merges(spark):
    table = tempfile.mkdtemp(prefix="catalog-") + "/catalog"
    content = spark.createDataFrame([("a", [1.0], [2.0], 3)], "product_sku_hash string, item_vector array<double>, "
                                    "image_vector array<double>, price_bucket int")
    content = content.withColumn("price_bucket", F.col("price_bucket").cast("decimal(38,0)"))
    assert upserts.merge_catalog(spark, table, content, 0).count() == 0
    assert upserts.stored_catalog(spark, table).count() == 1
