"""Loading the CSV-shaped exports into the warehouse raw and flattened forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fingerprint import vector_fingerprint
from ..functions.payloads import read_payload
from ..functions.text import parse_float_array, parse_string_array

# Ingestion time stamped on catalog rows: epoch second 1622855987
# (2021-06-05 01:19:47 UTC).
DEFAULT_INGESTION_TIME = dt.datetime(2021, 6, 5, 1, 19, 47, tzinfo=dt.timezone.utc)
DEFAULT_ORG = "org0"


def warehouse_raw_load(browsing: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Browsing export → raw warehouse rows: UTC timestamp, tenant stamp and a
    JSON payload with exactly the four event keys (nulls kept as JSON null)."""
    payload = F.to_json(F.struct("event_type", "product_action", "product_sku_hash", "hashed_url"),
                        {"ignoreNullFields": "false"})
    return browsing.select(
        "session_id_hash",
        F.timestamp_millis("server_timestamp_epoch_ms").alias("server_timestamp"),
        F.lit(org).alias("organization_id"),
        payload.alias("raw_browsing_event"))


def whole_price(bucket: Column) -> Column:
    return F.round(F.btrim(bucket).try_cast("decimal(38,10)"), 0).cast("decimal(38,0)")


def content_flattened(catalog: DataFrame, org: str = DEFAULT_ORG,
                      ingestion_time: dt.datetime = DEFAULT_INGESTION_TIME) -> DataFrame:
    """Catalog rows with parsed vectors and a whole-number price bucket.

    ``'7.5'`` rounds half away from zero to 8; empty, null or non-numeric
    buckets are null. Copies and repeated SKUs are kept.
    """
    return catalog.select(
        "product_sku_hash", F.lit(org).alias("organization_id"),
        F.lit(ingestion_time).cast("timestamp").alias("ingestion_timestamp"),
        parse_float_array(F.col("description_vector")).alias("item_vector"),
        parse_float_array(F.col("image_vector")).alias("image_vector"),
        whole_price(F.col("price_bucket")).alias("price_bucket"))


def catalog_raw_table(catalog: DataFrame, org: str = DEFAULT_ORG,
                      ingestion_time: dt.datetime = DEFAULT_INGESTION_TIME) -> DataFrame:
    """Catalog rows in the warehouse raw form: one JSON metadata object with
    both vectors (the description vector as ``item_vector``) and the price bucket."""
    metadata = F.to_json(F.struct(parse_float_array(F.col("description_vector")).alias("item_vector"),
                                  parse_float_array(F.col("image_vector")).alias("image_vector"),
                                  F.col("price_bucket")), {"ignoreNullFields": "false"})
    return catalog.select("product_sku_hash", F.lit(org).alias("organization_id"),
                          F.lit(ingestion_time).cast("timestamp").alias("ingestion_timestamp"),
                          metadata.alias("metadata"))


def search_raw_table(search: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Searches in the warehouse raw form: one row per ranked result, and one for a
    search without results, with a JSON payload of SKU, rank, query fingerprint
    and query vector. All four are text; the vector is the export's own text."""
    ranked = search.select("session_id_hash", "server_timestamp_epoch_ms", "query_vector",
                           vector_fingerprint(parse_float_array(F.col("query_vector"))).alias("query_string"),
                           F.posexplode_outer(parse_string_array(F.col("product_skus_hash"))).alias("_pos", "_sku"))
    payload = F.to_json(F.struct(F.coalesce("_sku", F.lit("")).alias("product_sku_hash"),
                                 F.coalesce((F.col("_pos") + 1).cast("string"), F.lit("")).alias("rank"),
                                 F.col("query_string").alias("query"), "query_vector"),
                        {"ignoreNullFields": "false"})
    return ranked.select("session_id_hash", F.lit(org).alias("organization_id"),
                         F.timestamp_millis("server_timestamp_epoch_ms").alias("server_timestamp"),
                         "query_string", payload.alias("raw_search_event"))


def _numbers(text: Column) -> Column:
    """A vector from a payload, where it is text or an array whose NaN may be quoted."""
    return parse_float_array(F.translate(text, "\"'", ""))


def with_search_fields(raw: DataFrame) -> DataFrame:
    """A raw search table with the SKU, rank and query vector of each payload.

    Rank and vector may be text or JSON numbers. A payload that can't be read gives
    a null SKU and rank and an empty vector.
    """
    fields = "product_sku_hash string, rank string, query_vector string"
    return (raw.withColumn("_event", read_payload(F.col("raw_search_event"), fields))
            .withColumns({"product_sku_hash": F.col("_event.product_sku_hash"),
                          "rank": F.col("_event.rank").try_cast("int"),
                          "query_vector": _numbers(F.col("_event.query_vector"))}).drop("_event"))


def with_catalog_fields(raw: DataFrame) -> DataFrame:
    """A raw catalog table with both vectors and the whole-number price of each payload."""
    fields = "item_vector string, image_vector string, price_bucket string"
    return (raw.withColumn("_metadata", read_payload(F.col("metadata"), fields))
            .withColumns({"item_vector": _numbers(F.col("_metadata.item_vector")),
                          "image_vector": _numbers(F.col("_metadata.image_vector")),
                          "price_bucket": whole_price(F.col("_metadata.price_bucket"))}).drop("_metadata"))


def search_raw(search: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """One row per search with its fingerprint, parsed vector and result list."""
    vector = parse_float_array(F.col("query_vector"))
    return search.select(
        "session_id_hash", F.lit(org).alias("organization_id"),
        F.timestamp_millis("server_timestamp_epoch_ms").alias("server_timestamp"),
        vector.alias("query_vector"),
        parse_string_array(F.col("product_skus_hash")).alias("results"),
    ).withColumn("query_string", vector_fingerprint(F.col("query_vector")))


def search_results_flat(search: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """One row per ranked result (1-based); a search without results gives one
    row with an empty SKU and a null rank."""
    raw = search_raw(search, org)
    return raw.select(
        "session_id_hash", "organization_id", "server_timestamp", "query_string",
        F.posexplode_outer("results").alias("_pos", "_sku"), "query_vector"
    ).select("session_id_hash", "organization_id", "server_timestamp", "query_string",
             F.coalesce(F.col("_sku"), F.lit("")).alias("product_sku_hash"),
             (F.col("_pos") + 1).cast("int").alias("rank"), "query_vector")


# Reference SQL (DuckDB) over ``sku_to_content``, with the default tenant and time.
CONTENT_FLATTENED_SQL = """
SELECT product_sku_hash, 'org0' AS organization_id,
  TIMESTAMPTZ '2021-06-05 01:19:47+00' AS ingestion_timestamp,
  CASE WHEN description_vector IS NULL OR trim(description_vector, '[] ') = '' THEN []::DOUBLE[]
       ELSE list_transform(string_split(trim(description_vector, '[] '), ','),
              lambda x: CASE WHEN trim(x) = '' THEN 'NaN'::DOUBLE ELSE TRY_CAST(trim(x) AS DOUBLE) END) END AS item_vector,
  CASE WHEN image_vector IS NULL OR trim(image_vector, '[] ') = '' THEN []::DOUBLE[]
       ELSE list_transform(string_split(trim(image_vector, '[] '), ','),
              lambda x: CASE WHEN trim(x) = '' THEN 'NaN'::DOUBLE ELSE TRY_CAST(trim(x) AS DOUBLE) END) END AS image_vector,
  CAST(round(TRY_CAST(trim(price_bucket) AS DECIMAL(38, 10))) AS DECIMAL(38, 0)) AS price_bucket
FROM sku_to_content
"""

# Reference SQL (DuckDB) of the query fingerprint: the IEEE-754 bits of each
# element rebuilt arithmetically (NaN and unreadable values as the canonical NaN),
# written little-endian, hashed with SHA-256.
_EXPONENT_SQL = ("(floor(log2(abs(x))) + CASE WHEN abs(x) / pow(2.0, floor(log2(abs(x)))) >= 2 THEN 1 "
                 "WHEN abs(x) / pow(2.0, floor(log2(abs(x)))) < 1 THEN -1 ELSE 0 END)")
_BITS_SQL = (f"CASE WHEN x IS NULL OR isnan(x) THEN 9221120237041090560::UBIGINT WHEN x = 0 THEN 0::UBIGINT "
             f"ELSE (CASE WHEN x < 0 THEN 9223372036854775808::UBIGINT ELSE 0::UBIGINT END) "
             f"+ (CAST({_EXPONENT_SQL} + 1023 AS UBIGINT) << 52) "
             f"+ CAST((abs(x) / pow(2.0, {_EXPONENT_SQL}) - 1.0) * 4503599627370496.0 AS UBIGINT) END")
_LITTLE_ENDIAN_SQL = "lambda h: " + " || ".join(f"substr(h, {15 - 2 * k}, 2)" for k in range(8))
FINGERPRINT_SQL = (f"sha256(unhex(array_to_string(list_transform(list_transform(qv, "
                   f"lambda x: lpad(lower(hex({_BITS_SQL})), 16, '0')), {_LITTLE_ENDIAN_SQL}), '')))")

PARSED_SEARCH_SQL = f"""
SELECT session_id_hash, server_timestamp_epoch_ms, query_vector, qv, {FINGERPRINT_SQL} AS query_string, res,
  len(res) = 0 AS empty
FROM (
  SELECT session_id_hash, server_timestamp_epoch_ms, query_vector,
    CASE WHEN query_vector IS NULL OR trim(query_vector, '[] ') = '' THEN []::DOUBLE[]
         ELSE list_transform(string_split(trim(query_vector, '[] '), ','), lambda x: CASE
           WHEN trim(x) = '' THEN 'NaN'::DOUBLE ELSE TRY_CAST(trim(x) AS DOUBLE) END) END AS qv,
    CASE WHEN product_skus_hash IS NULL OR trim(product_skus_hash, '[] ') = '' THEN []::VARCHAR[]
         ELSE list_transform(string_split(trim(product_skus_hash, '[] '), ','), lambda x: trim(x, ' '''))
    END AS res
  FROM search_train)
"""

SEARCH_RESULTS_FLAT_SQL = f"""
WITH p AS ({PARSED_SEARCH_SQL}),
u AS (SELECT *, unnest(CASE WHEN empty THEN [NULL]::VARCHAR[] ELSE res END) AS sku,
        generate_subscripts(CASE WHEN empty THEN [NULL]::VARCHAR[] ELSE res END, 1) AS i FROM p)
SELECT session_id_hash, 'org0' AS organization_id,
  TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(server_timestamp_epoch_ms) AS server_timestamp,
  query_string, coalesce(sku, '') AS product_sku_hash,
  CAST(CASE WHEN empty THEN NULL ELSE i END AS INTEGER) AS rank, qv AS query_vector
FROM u
"""

SEARCH_RAW_LOAD_SQL = f"""
WITH p AS ({PARSED_SEARCH_SQL}),
u AS (SELECT *, unnest(CASE WHEN empty THEN [NULL]::VARCHAR[] ELSE res END) AS sku,
        generate_subscripts(CASE WHEN empty THEN [NULL]::VARCHAR[] ELSE res END, 1) AS i FROM p)
SELECT session_id_hash, 'org0' AS organization_id,
  TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(server_timestamp_epoch_ms) AS server_timestamp,
  query_string,
  CAST(json_object('product_sku_hash', coalesce(sku, ''), 'rank', CASE WHEN empty THEN '' ELSE CAST(i AS VARCHAR) END,
                   'query', query_string, 'query_vector', query_vector) AS VARCHAR) AS raw_search_event,
  coalesce(sku, '') AS product_sku_hash, CAST(CASE WHEN empty THEN NULL ELSE i END AS INTEGER) AS rank, qv AS query_vector
FROM u
"""

WAREHOUSE_RAW_LOAD_SQL = """
SELECT session_id_hash,
  TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(server_timestamp_epoch_ms) AS server_timestamp,
  'org0' AS organization_id,
  CAST(json_object('event_type', event_type, 'product_action', product_action,
                   'product_sku_hash', product_sku_hash, 'hashed_url', hashed_url) AS VARCHAR) AS raw_browsing_event
FROM browsing_train
"""
