"""Mixing sources to target weights.

The words of each source, document after document, are packed into blocks of a
fixed length. Output shards of ``SHARD`` slots draw how many blocks each source
gives from a multinomial distribution; draws beyond what a source's target
allows are void, and a last shard makes up for what the draws leave short. Of the
block that a source gives last, the mix takes only the words still owed. The
n-th draw of a source is mapped to a block by a pseudorandom permutation of its
block numbers, so that no block comes again before all others have come once.

The seed decides every draw, and documents are packed by their ids, so reruns agree,
also on the same documents in other files. Defined results: null texts and
texts without words have size 0 and are never taken; documents without a source
are a source of their own, last in order; repeated rows are separate documents;
an empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from .exact_dedup import with_positions

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARD = 1024
_PARTS = 1024
_CELLS = 4096
_ROUNDS = 24


@dataclass
class Mix:
    """Sized documents, per-source targets, and the word ranges that the mix takes."""

    sized: DataFrame  # _file, _row, doc_id, source_no, size, start (first word's place in the source)
    sources: DataFrame  # source_no, source, source_size, target, blocks, quota, last_words
    taken: DataFrame  # shard, draw, pass, source_no, block, start, from_word, n_words


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """How many words each source should give.

    ``share`` times all words are split by weight; no source gives more than
    ``most`` times its own words, and what others can't give is split again.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    everything = Window.partitionBy()
    given_before = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("room", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * share - given_before) / weight_left)
            .withColumn("full", F.col("room") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level")))
            .select("source_no", "source", "source_size", "target"))


def _with_starts(sized: DataFrame) -> DataFrame:
    """Adds the place of each document's first word among its source's words.

    A source's running total is taken in ``_PARTS`` parts, so no window holds a
    whole source.
    """
    order = Window.partitionBy("source_no", "part").orderBy("doc_id", "_file", "_row")
    parts = sized.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("base"))
    return (sized.withColumn("within", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .join(bases, ["source_no", "part"])
            .withColumn("start", F.col("base") + F.col("within") - F.col("size"))
            .drop("part", "base", "within"))


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. count - 1, by swap-or-not rounds."""
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), count) - x, count)
        chosen = F.pmod(F.xxhash64(*key, i, F.greatest(x, partner)), F.lit(2)) == 1
        return F.when(chosen, partner).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number.cast("long"), swap)


def _draws(sources: DataFrame, slots: int, seed: int) -> DataFrame:
    """Numbers of the draws of each source, by output shard."""
    spark = sources.sparkSession
    upto = F.sum("quota").over(Window.orderBy("source_no")) / F.lit(float(max(1, slots)))
    cells = (sources.where("quota > 0").withColumn("high", upto)
             .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
             .select("source_no", "low", "high", "cell"))
    point = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    counts = (spark.range(slots).select(F.floor(F.col("id") / SHARD).alias("shard"), point.alias("point"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS))
              .join(cells, "cell").where("point >= low and point < high")
              .groupBy("source_no", "shard").agg(F.count(F.lit(1)).alias("n")))
    rest = (sources.join(counts.groupBy("source_no").agg(F.sum("n").alias("drawn")), "source_no", "left")
            .select("source_no", F.lit(slots // SHARD + 1).cast("long").alias("shard"),
                    F.greatest(F.col("quota") - F.coalesce("drawn", F.lit(0)), F.lit(0)).alias("n")))
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.unionByName(rest)
            .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .join(sources.select("source_no", "blocks", "quota", "last_words"), "source_no")
            .withColumn("last", F.least(F.col("first") + F.col("n"), F.col("quota")) - 1)
            .where("n > 0 and first <= last")
            .withColumn("draw", F.explode(F.sequence("first", "last")))
            .withColumn("words", F.when(F.col("draw") == F.col("quota") - 1, F.col("last_words")))
            .select("source_no", "shard", "draw", "blocks", "words"))


def mix_sources(docs: DataFrame, block_words: int = 128, share: float = 1.5, most: float = 2.0,
                weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> Mix:
    """Draws blocks of ``block_words`` words until every source has given its target."""
    spark = docs.sparkSession
    folder = work_path(spark, "source-mix", unique=True)
    sizes = with_positions(docs.select("doc_id", "source", "text")).select(
        "_file", "_row", "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes.write.parquet(folder + "/sizes")
    sizes = spark.read.parquet(folder + "/sizes")
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    owed = F.round("target").cast("long") - passes * F.col("source_size")
    (source_targets(sizes, share, most, weights)
     .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
     .withColumn("quota", (passes * F.col("blocks") + F.ceil(owed / block_words)).cast("long"))
     .withColumn("last_words", F.when(owed > 0, (owed - 1) % block_words + 1).otherwise(block_words))
     .write.parquet(folder + "/sources"))
    sources = spark.read.parquet(folder + "/sources")
    numbered = sources.select("source_no", F.col("source").alias("_source"))
    (_with_starts(sizes.join(numbered, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
                  .withColumn("part", F.pmod(F.xxhash64(F.coalesce("doc_id", "_row")), F.lit(_PARTS))))
     .write.parquet(folder + "/sized"))
    sized = spark.read.parquet(folder + "/sized")

    slots = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    drawn = _draws(sources, slots, seed).select(
        "source_no", "shard", "draw", F.coalesce("words", F.lit(block_words)).alias("words"),
        F.floor(F.col("draw") / F.col("blocks")).alias("pass"),
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no")).alias("block"))
    end = F.col("start") + F.col("size")
    pieces = (sized.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((end - 1) / block_words))))
              .withColumn("from_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
              .select("source_no", "block", "start", "from_word",
                      (F.least((F.col("block") + 1) * block_words, end) - F.col("start") - F.col("from_word"))
                      .alias("n_words")))
    left = F.col("block") * block_words + F.col("words") - F.col("start") - F.col("from_word")
    taken = (drawn.join(pieces, ["source_no", "block"])
             .withColumn("n_words", F.least("n_words", left)).where("n_words > 0").drop("words"))
    return Mix(sized, sources, taken)


def mixed_documents(docs: DataFrame, block_words: int = 1024, **settings) -> DataFrame:
    """The mix as documents: what each pass takes of a document is one row.

    ``docs`` keeps its columns. A document taken whole keeps its text; of others
    the taken words remain, joined by single spaces.
    """
    placed = with_positions(docs)
    mix = mix_sources(placed.drop("_file", "_row"), block_words, **settings)
    ranges = (mix.taken.groupBy("source_no", "start", "pass")
              .agg(F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("_ranges"),
                   F.sum("n_words").alias("_n_taken"))
              .join(mix.sized.where("size > 0"), ["source_no", "start"])
              .select("_file", "_row", "_ranges", (F.col("_n_taken") == F.col("size")).alias("_whole")))
    words = F.filter(F.split("text", SPACE), lambda word: word != "")
    cut = F.array_join(F.flatten(F.transform(
        "_ranges", lambda r: F.slice(words, r["from_word"].cast("int") + 1, r["n_words"].cast("int")))), " ")
    return (placed.join(ranges, ["_file", "_row"])
            .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(cut))
            .select(*docs.columns))


def mixture_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = mix.taken.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    return (mix.sized.join(mix.sources.select("source_no", "source_size", "target"), "source_no")
            .join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))
