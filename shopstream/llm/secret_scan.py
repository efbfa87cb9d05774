"""Finding secrets: known patterns, and strings that look random.

Assignments, access keys and long hexadecimal strings are found by pattern. A
battery of tests then looks at every long run of key characters: from its
characters the encoding is inferred, and a chi-squared test of even use, a runs
test and a test of serial correlation ask whether it could be random text in
that encoding. Ordinary long words, paths and repeated characters could not.
UUIDs are tested without their dashes, which stand at fixed places.
As short strings say less, a string is only compared with others of its length
class: there, the strings called not random are chosen so that at most
``FALSE_SHARE`` of them are expected to be random after all (Benjamini-
Hochberg). What is left is reported as ``random``.

Spans are in code points, end exclusive, and cover the whole match. Defined
results: null and empty texts have no spans; repeated rows are reported each;
spans of different kinds may overlap; spans of a text are ordered by start,
then kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern, group whose length counts, and its least length.
KINDS = (("assign", ASSIGN, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32),
         ("random", "[A-Za-z0-9+/_-]{24,}", 0, 24))
_HEX, _UPPER, _LOWER, _DIGIT = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
_LETTERS_DIGITS = _UPPER + _LOWER + _DIGIT
# The first that fits counts; the last is for text that mixes both variants of base64.
ALPHABETS = (("^[0-9a-f]+$", _HEX), ("^[0-9A-F]+$", _HEX.upper()), ("^[A-Z2-7]+$", _UPPER + "234567"),
             ("^[A-Z0-9]+$", _UPPER + _DIGIT), ("^[a-z0-9]+$", _LOWER + _DIGIT), ("^[A-Za-z0-9]+$", _LETTERS_DIGITS),
             ("^[A-Za-z0-9+/]+$", _LETTERS_DIGITS + "+/"), ("^[A-Za-z0-9_-]+$", _LETTERS_DIGITS + "-_"),
             (".", _LETTERS_DIGITS + "+/-_"))
UUID = "^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
FALSE_SHARE = 0.05
_STEPS = 20  # p-values are compared in steps of 1 / 20 of a power of ten
_MOST = 400


def matches(text: Column, order: int) -> Column:
    """Every match of a kind, with the length of the text since the match before."""
    kind, pattern, group, least = KINDS[order]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.arrays_zip(gaps.alias("gap"), found.alias("found"), counted.alias("counted"))
    rows = F.transform(zipped, lambda m, i: F.struct(
        F.lit(order).alias("order"), F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"),
        m["found"].alias("found"), (F.length(m["counted"]) >= least).alias("long_enough")))
    return F.when(text.rlike(pattern), rows)


def find_spans(docs: DataFrame) -> DataFrame:
    """One row per match (or one without a kind): _row_id, doc_id, kind, start, end, found."""
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = F.array().cast("array<struct<order:int,kind:string,i:int,gap:int,found:string,long_enough:boolean>>")
    lists = [F.coalesce(matches(text, order), nothing) for order in range(len(KINDS))]
    running = (Window.partitionBy("_row_id", "order").orderBy("i")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (docs.select(F.monotonically_increasing_id().alias("_row_id"), "doc_id", F.concat(*lists).alias("m"))
            .select("_row_id", "doc_id", F.explode_outer("m").alias("m")).select("_row_id", "doc_id", "m.*")
            .withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("found"), F.lit(0))).over(running))
            .withColumn("start", F.col("end") - F.length("found"))
            .withColumn("kind", F.when(F.col("long_enough"), F.col("kind"))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _upper_tail(z: Column) -> Column:
    """Probability that a normal value exceeds ``z``, as its negative power of ten.

    Uses exp(-0.717 z - 0.416 z * z) / 2 for positive z, which is within a few
    per cent of the exact tail where it matters here.
    """
    above = F.greatest(z, F.lit(0.0))
    return (F.lit(0.30103) + (above * 0.717 + above * above * 0.416) * 0.4342945)


def key_characters(found: Column) -> Column:
    """The characters of a string that could be random: all, but for a UUID's dashes."""
    return F.when(found.rlike(UUID), F.replace(found, F.lit("-"), F.lit(""))).otherwise(found)


def encoding(found: Column) -> Column:
    """The alphabet of the encoding that a string seems to be in."""
    choice = F
    for pattern, alphabet in ALPHABETS:
        choice = choice.when(found.rlike(pattern), F.lit(alphabet))
    return choice


def evidence_against_randomness(found: Column, alphabet: Column) -> Column:
    """How surely a string is not random in its encoding, as -log10 of a p-value.

    The three tests' smallest p-value counts, times three.
    """
    k, n = F.length(alphabet).cast("double"), F.length(found).cast("double")
    squares = _total(F.transform(F.split(alphabet, ""), lambda c: F.pow(
        n - F.length(F.replace(found, c, F.lit(""))), F.lit(2.0))))
    # The cube root of chi-squared over its degrees of freedom is close to normal (Wilson-Hilferty).
    narrow = F.lit(2.0) / ((k - 1) * 9)
    chi = (F.cbrt((squares * k / n - n) / (k - 1)) - (F.lit(1.0) - narrow)) / F.sqrt(narrow)
    middle, spread = (k - 1) / 2, (k * k - 1) / 12
    shifted = F.transform(F.split(found, ""), lambda c: F.instr(alphabet, c) - 1 - middle)
    following = F.slice(shifted, F.lit(2), F.greatest(F.length(found) - 1, F.lit(0)))
    leading = F.slice(shifted, F.lit(1), F.greatest(F.length(found) - 1, F.lit(0)))
    serial = _total(F.zip_with(leading, following, lambda a, b: a * b)) / (spread * F.sqrt(n - 1))
    changes = _total(F.zip_with(leading, following, lambda a, b: F.when(a * b < 0, 1.0).otherwise(0.0)))
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    return F.greatest(_upper_tail(chi) - 0.47712, _upper_tail(F.abs(serial)) - 0.77815,
                      _upper_tail(F.abs(runs)) - 0.77815, F.lit(0.0))


def not_random(tested: DataFrame) -> DataFrame:
    """For each length class, the evidence from which strings are taken as not random.

    Candidates are counted by rounded evidence, so the ranks that the procedure
    needs come from one small table with at most ``_MOST`` rows a class.
    """
    counts = tested.groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("n"))
    at_least = Window.partitionBy("length_class").orderBy(F.col("step").desc())
    return (counts.withColumn("rank", F.sum("n").over(at_least))
            .withColumn("all", F.sum("n").over(Window.partitionBy("length_class")))
            .where(F.pow(F.lit(10.0), -F.col("step") / _STEPS) <= FALSE_SHARE * F.col("rank") / F.col("all"))
            .groupBy("length_class").agg(F.min("step").alias("from_step")))


def scan(docs: DataFrame) -> DataFrame:
    """Spans of every document: _row_id, doc_id, spans (start, order, kind, end)."""
    path = work_path(docs.sparkSession, "secret-scan", unique=True)
    evidence = F.when(F.col("kind") == "random", evidence_against_randomness(F.col("key"), F.col("alphabet")))
    (find_spans(docs).withColumn("key", key_characters(F.col("found")))
     .withColumn("alphabet", encoding(F.col("key"))).withColumn("step", F.least(F.floor(evidence * _STEPS), F.lit(_MOST)))
     .withColumn("length_class", F.floor(F.log2(F.length("found")) * 2))
     .select("_row_id", "doc_id", "kind", "order", "start", "end", "step", "length_class").write.parquet(path))
    spans = docs.sparkSession.read.parquet(path)
    # Lengths have at most two classes for each doubling, so the limits are a few dozen rows.
    limits = not_random(spans.where("kind = 'random'"))
    kept = (F.col("kind").isNotNull()
            & ((F.col("kind") != "random") | F.col("from_step").isNull() | (F.col("step") < F.col("from_step"))))
    return (spans.join(F.broadcast(limits), "length_class", "left")
            .groupBy("_row_id", "doc_id")
            .agg(F.sort_array(F.collect_list(F.when(kept, F.struct("start", "order", "kind", "end")))).alias("spans")))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random-looking strings in every document."""
    spans = F.col("spans")
    known = F.filter(spans, lambda span: span["kind"] != "random")
    return scan(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *[F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(spans).alias("spans"))
