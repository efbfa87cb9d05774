"""Recommendation flow preparation: detail events, item sequences, the time
split, the item vocabulary and model inputs (held-out targets, id windows and
masked-item text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import md5_fraction, seeded_key, split_list
from .ranking import with_global_rank, with_position_in_group

DETAIL_EVENT_COLUMNS = ["session_id_hash", "product_sku_hash", "server_timestamp_epoch_ms"]
CONTEXT_LENGTH = 19
WINDOW_LENGTH = 20


def detail_events(browsing: DataFrame) -> DataFrame:
    """Rows whose action is exactly ``detail`` (pageviews carrying it included)."""
    return browsing.where(F.col("product_action") == "detail").select(*DETAIL_EVENT_COLUMNS)


def item_sequences(details: DataFrame) -> DataFrame:
    """Per session, SKUs ordered by time then SKU, with the first view time."""
    rows = details.where(F.col("session_id_hash").isNotNull() & F.col("product_sku_hash").isNotNull())
    keyed = F.struct("server_timestamp_epoch_ms", "product_sku_hash")
    return (rows.groupBy("session_id_hash")
            .agg(F.min("server_timestamp_epoch_ms").alias("start_time"),
                 F.sort_array(F.collect_list(keyed)).alias("_ordered"))
            .select("session_id_hash", "start_time",
                    F.transform("_ordered", lambda e: e["product_sku_hash"]).alias("items"))
            .withColumn("n_items", F.size("items")))


def bounded_item_sequences(details: DataFrame, min_items: int = 3, max_items: int = 20) -> DataFrame:
    """:func:`item_sequences` of the sessions with ``min_items``..``max_items``
    items only.

    Item counts per session are combined map-side first and out-of-range
    sessions are dropped before any list is collected, so a bot session with
    millions of views is never gathered into one task.
    """
    rows = details.where(F.col("session_id_hash").isNotNull() & F.col("product_sku_hash").isNotNull())
    sizes = (rows.groupBy("session_id_hash").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n").between(min_items, max_items)).select("session_id_hash"))
    return item_sequences(rows.join(sizes, "session_id_hash", "left_semi"))


def training_sessions(sequences: DataFrame, min_items: int = 3, max_items: int = 20,
                      train_share: float = 0.95) -> DataFrame:
    """Sessions of ``min_items``..``max_items`` items split in time.

    The first ``floor(n * train_share)`` by (start_time, session id) train, the
    rest validate. The rank is exact and computed without a single-task window.
    """
    kept = sequences.where(F.col("n_items").between(min_items, max_items))
    n = kept.count()
    cut = int(n * train_share)
    ranked = with_global_rank(kept, [F.col("start_time"), F.col("session_id_hash")], "_order")
    return ranked.select("session_id_hash", "start_time", "items",
                         F.when(F.col("_order") <= cut, F.lit("train")).otherwise(F.lit("valid"))
                         .alias("split"))


def item_vocabulary(training: DataFrame, min_count: int = 3) -> DataFrame:
    """SKUs seen at least ``min_count`` times in training sessions, numbered from
    1 by falling count then SKU; id 0 is the padding id."""
    counts = (training.where(F.col("split") == "train")
              .select(F.explode("items").alias("product_sku_hash"))
              .groupBy("product_sku_hash").agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") >= min_count))
    ranked = with_global_rank(counts, [F.col("count").desc(), F.col("product_sku_hash")], "id")
    return ranked.select("product_sku_hash", "count", F.col("id").cast("int"))


def corpus_stats(labelled: DataFrame, training: DataFrame) -> DataFrame:
    """Sessions, longest sequence and exact distinct items of both corpora.

    Sequences are never empty (token ids are framed by start/end; training
    sessions hold at least three items), so one aggregate over the exploded
    rows gives all three measures.
    """
    def stats(df, key, seq, name):
        return (df.select(key, F.size(seq).alias("_len"), F.explode(seq).alias("_item"))
                .agg(F.count_distinct(key).alias("sessions"),
                     F.max("_len").cast("int").alias("max_length"),
                     F.count_distinct("_item").alias("distinct_items"))
                .select(F.lit(name).alias("corpus"), "sessions", "max_length", "distinct_items"))

    return stats(labelled, "session_id_hash", "tokens", "intent").unionByName(
        stats(training.where(F.col("split") == "train"), "session_id_hash", "items",
              "recommendation"))


def _encode_ordered(df: DataFrame, key: str, items_col: str, vocabulary: DataFrame,
                    out: str, unknown_id: int | None = None) -> DataFrame:
    """Per ``key``, the vocabulary ids of ``items_col`` in order.

    Unknown SKUs take ``unknown_id``; without one they are dropped, which
    leaves an empty array when none is known.
    """
    exploded = df.select(key, F.posexplode(items_col).alias("_pos", "product_sku_hash"))
    ids = vocabulary.select("product_sku_hash", "id")
    if unknown_id is None:
        known = exploded.join(ids, "product_sku_hash")
    else:
        known = exploded.join(ids, "product_sku_hash", "left").fillna({"id": unknown_id})
    ordered = (known.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct("_pos", "id"))).alias("_o"))
               .select(key, F.transform("_o", lambda e: e["id"]).alias(out)))
    return (df.select(key).join(ordered, key, "left")
            .select(key, F.coalesce(F.col(out), F.array().cast("array<int>")).alias(out)))


def leave_last_out(training: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Validation sessions as (context ids, held-out last SKU, whether it is known)."""
    valid = (training.where(F.col("split") == "valid")
             .select("session_id_hash", F.element_at("items", -1).alias("target"),
                     F.slice("items", 1, F.size("items") - 1).alias("_context")))
    context = _encode_ordered(valid, "session_id_hash", "_context", vocabulary, "context")
    vocab_keys = vocabulary.select(F.col("product_sku_hash").alias("target"),
                                   F.lit(True).alias("_known"))
    return (valid.join(context, "session_id_hash")
            .join(vocab_keys, "target", "left")
            .select("session_id_hash", "context", "target",
                    F.coalesce("_known", F.lit(False)).alias("known_target")))


def masked_eval_windows(training: DataFrame, vocabulary: DataFrame, unknown_id: int | None = None,
                        mask_id: int | None = None) -> DataFrame:
    """Validation sessions as windows that end in a mask where the last product stood.

    Products outside the vocabulary stay as ``unknown_id`` (by default the id
    after the last one, ``mask_id`` the next). A session whose last product is
    unknown has no target and counts as a miss.
    """
    if unknown_id is None or mask_id is None:
        size = vocabulary.count()
        unknown_id = size + 1 if unknown_id is None else unknown_id
        mask_id = size + 2 if mask_id is None else mask_id
    valid = (training.where("split = 'valid'")
             .select("session_id_hash", F.element_at("items", -1).alias("_last"),
                     F.slice("items", 1, F.size("items") - 1).alias("_earlier")))
    ids = _encode_ordered(valid, "session_id_hash", "_earlier", vocabulary, "ids", unknown_id)
    targets = vocabulary.select(F.col("product_sku_hash").alias("_last"), F.col("id").alias("target_id"))
    window = context_window(F.col("ids"), mask_id).cast("array<int>")
    return (valid.select("session_id_hash", "_last").join(ids, "session_id_hash").join(targets, "_last", "left")
            .withColumn("window", window)
            .select("session_id_hash", "window",
                    F.size(F.filter("window", lambda i: i == unknown_id)).alias("n_unknown"), "target_id"))


def request_items(requests: DataFrame) -> DataFrame:
    """SKUs of comma-separated requests, trimmed, empty entries dropped."""
    return requests.select("request_id", F.filter(split_list(F.col("session"), ",", trim=True),
                                                  lambda x: x != "").alias("items"))


def context_window(ids, mask_id: int | None = None,
                   context: int = CONTEXT_LENGTH, width: int = WINDOW_LENGTH):
    """Last ``context`` ids, then ``mask_id`` if given, right-padded with 0."""
    size = F.size(ids)
    last = F.slice(ids, F.greatest(size - (context - 1), F.lit(1)), context)
    head = F.concat(last, F.array(F.lit(mask_id))) if mask_id is not None else last
    return F.concat(head, F.array_repeat(F.lit(0), F.greatest(F.lit(width) - F.size(head), F.lit(0))))


def rec_context_windows(requests: DataFrame, vocabulary: DataFrame,
                        mask_id: int | None = None, unknown_id: int | None = None) -> DataFrame:
    """Fixed-length id windows of each request's recent items.

    ``unknown_id`` is the model's id for items outside the vocabulary, if it
    has one; otherwise such items are left out.
    """
    items = request_items(requests)
    ids = _encode_ordered(items, "request_id", "items", vocabulary, "ids", unknown_id)
    return ids.select("request_id", context_window(F.col("ids"), mask_id).cast("array<int>")
                      .alias("window"), F.size("ids").alias("n_context"))


def masked_item_corpus(training: DataFrame, copies: int = 1, probability: float = 0.25,
                       seed: str = "0") -> DataFrame:
    """Training sessions repeated ``copies`` times with items hidden at random.

    Item ``i`` (1-based) of copy ``c`` is masked when the seeded MD5 fraction of
    ``seed:session:c:i`` is below ``probability``, so the corpus is repeatable.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    train = (training.where(F.col("split") == "train")
             .select("session_id_hash", "items", F.explode(F.sequence(F.lit(1), F.lit(copies)))
                     .alias("copy")))
    flags = F.transform("items", lambda x, i: md5_fraction(
        seeded_key(seed, F.col("session_id_hash"), F.col("copy"), i + 1)) < probability)
    with_flags = train.withColumn("_masked", flags)
    text = F.array_join(F.zip_with("items", "_masked",
                                   lambda x, m: F.when(m, F.lit("[MASK]")).otherwise(x)), " ")
    return with_flags.select("session_id_hash", F.col("copy").cast("int"), text.alias("text"),
                             F.array_join("items", " ").alias("target"),
                             F.size(F.filter("_masked", lambda m: m)).alias("n_masked"))


def event_positions(browsing: DataFrame) -> DataFrame:
    """Each event numbered 1..n within its session by time, then the other
    columns ascending with nulls first; copies get consecutive numbers."""
    order = [F.col(c).asc_nulls_first() for c in
             ["server_timestamp_epoch_ms", "event_type", "product_action", "product_sku_hash",
              "hashed_url"]]
    return with_position_in_group(browsing, "session_id_hash", order).select(
        *browsing.columns, "position")


# Reference SQL (DuckDB) over the export ``browsing_train``.
DETAIL_EVENTS_SQL = """
SELECT session_id_hash, product_sku_hash, server_timestamp_epoch_ms
FROM browsing_train WHERE product_action = 'detail'
"""

ITEM_SEQUENCES_SQL = """
SELECT session_id_hash, min(server_timestamp_epoch_ms) AS start_time,
  list(product_sku_hash ORDER BY server_timestamp_epoch_ms, product_sku_hash) AS items,
  CAST(count(*) AS INTEGER) AS n_items
FROM browsing_train
WHERE product_action = 'detail' AND session_id_hash IS NOT NULL AND product_sku_hash IS NOT NULL
GROUP BY session_id_hash
"""

TRAINING_SESSIONS_SQL = f"""
WITH s AS ({ITEM_SEQUENCES_SQL}), k AS (SELECT * FROM s WHERE n_items BETWEEN 3 AND 20),
r AS (SELECT *, row_number() OVER (ORDER BY start_time, session_id_hash) AS rn,
             count(*) OVER () AS n FROM k)
SELECT session_id_hash, start_time, items,
  CASE WHEN rn <= floor(n * 0.95) THEN 'train' ELSE 'valid' END AS split
FROM r
"""

ITEM_VOCABULARY_SQL = f"""
WITH t AS ({TRAINING_SESSIONS_SQL}),
c AS (SELECT item AS product_sku_hash, count(*) AS count
      FROM (SELECT unnest(items) AS item FROM t WHERE split = 'train') GROUP BY 1)
SELECT product_sku_hash, count,
  CAST(row_number() OVER (ORDER BY count DESC, product_sku_hash) AS INTEGER) AS id
FROM c WHERE count >= 3
"""

MASKED_ITEM_CORPUS_SQL = f"""
WITH t AS ({TRAINING_SESSIONS_SQL}),
x AS (SELECT session_id_hash, items, 1 AS copy FROM t WHERE split = 'train'),
e AS (SELECT session_id_hash, copy, items, i, items[i] AS item,
        CAST(('0x' || substr(md5('0:' || session_id_hash || ':' || copy || ':' || i), 1, 8)) AS UBIGINT)
          / 4294967296.0 < 0.25 AS masked
      FROM x, range(1, len(items) + 1) r(i))
SELECT session_id_hash, copy,
  string_agg(CASE WHEN masked THEN '[MASK]' ELSE item END, ' ' ORDER BY i) AS text,
  string_agg(item, ' ' ORDER BY i) AS target,
  CAST(count(*) FILTER (WHERE masked) AS INTEGER) AS n_masked
FROM e GROUP BY session_id_hash, copy
"""

EVENT_POSITIONS_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY session_id_hash ORDER BY server_timestamp_epoch_ms,
    event_type NULLS FIRST, product_action NULLS FIRST, product_sku_hash NULLS FIRST,
    hashed_url NULLS FIRST) AS INTEGER) AS position
FROM browsing_train WHERE session_id_hash IS NOT NULL
"""

_REQUEST_ITEMS_SQL = """
SELECT request_id, trim(s) AS sku, i FROM rec_requests,
  unnest(string_split(CASE WHEN session IS NULL OR session = '' THEN NULL ELSE session END, ','))
  WITH ORDINALITY AS t(s, i)
"""

REC_CONTEXT_WINDOWS_SQL = f"""
WITH v AS ({ITEM_VOCABULARY_SQL}), r AS ({_REQUEST_ITEMS_SQL}),
k AS (SELECT r.request_id, list(v.id ORDER BY r.i) AS ids FROM r JOIN v ON r.sku = v.product_sku_hash
      WHERE r.sku <> '' GROUP BY 1),
a AS (SELECT q.request_id, coalesce(k.ids, []::INTEGER[]) AS ids FROM rec_requests q LEFT JOIN k USING (request_id)),
w AS (SELECT request_id, ids, ids[greatest(len(ids) - 18, 1):] AS last FROM a)
SELECT request_id, CAST(last || list_transform(range(20 - len(last)), lambda x: 0) AS INTEGER[]) AS window,
  CAST(len(ids) AS INTEGER) AS n_context
FROM w
"""

LEAVE_LAST_OUT_SQL = f"""
WITH t AS ({TRAINING_SESSIONS_SQL}), v AS ({ITEM_VOCABULARY_SQL}),
val AS (SELECT session_id_hash, items FROM t WHERE split = 'valid'),
e AS (SELECT session_id_hash, unnest(items[1:len(items) - 1]) AS sku,
        generate_subscripts(items[1:len(items) - 1], 1) AS i FROM val),
c AS (SELECT e.session_id_hash, list(v.id ORDER BY e.i) AS ctx FROM e JOIN v ON e.sku = v.product_sku_hash GROUP BY 1)
SELECT val.session_id_hash, CAST(coalesce(c.ctx, []) AS INTEGER[]) AS context, val.items[len(val.items)] AS target,
  val.items[len(val.items)] IN (SELECT product_sku_hash FROM v) AS known_target
FROM val LEFT JOIN c USING (session_id_hash)
"""

MASKED_EVAL_WINDOWS_SQL = f"""
WITH v AS ({ITEM_VOCABULARY_SQL}), n AS (SELECT count(*) AS n FROM v),
t AS (SELECT session_id_hash, items FROM ({TRAINING_SESSIONS_SQL}) WHERE split = 'valid'),
u AS (SELECT session_id_hash, unnest(items) AS sku, generate_subscripts(items, 1) AS i, len(items) AS last FROM t),
w AS (SELECT session_id_hash, list(coalesce(v.id, n.n + 1) ORDER BY i) FILTER (WHERE i < last) AS ids,
        max(v.id) FILTER (WHERE i = last) AS target_id
      FROM u LEFT JOIN v ON v.product_sku_hash = u.sku CROSS JOIN n GROUP BY 1)
SELECT session_id_hash, CAST(ids || [n.n + 2] || list_transform(range(19 - len(ids)), lambda x: 0) AS INTEGER[]) AS window,
  CAST(len(list_filter(ids, lambda x: x = n.n + 1)) AS INTEGER) AS n_unknown, target_id
FROM w CROSS JOIN n
"""
