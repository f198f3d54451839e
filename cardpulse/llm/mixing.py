"""Mixing sources of documents to target weights.

Every source gets a budget of words in proportion to its weight.  Its documents are
put in a random but repeatable order by a hash; the order is cut into ranges, and sums
of the ranges before and within a range say where each document lies among the words of
its source.  The mix takes all of a source as often as the budget allows and then its
first documents up to the exact word, so one document per source may be cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.session import run_folder
from cardpulse.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
#: Documents of a range of the random order, on average over all sources.
RANGE_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null.  Each is replaced by its
    first character, so that long texts need no list of words."""
    starts = F.regexp_replace(text, rf"[{SPACE}]*+([^{SPACE}])[^{SPACE}]*+|[{SPACE}]++", "$1")
    return F.coalesce(F.char_length(starts), F.lit(0)).cast("long")


def _numbered(sources: DataFrame, folder: str) -> DataFrame:
    """Add ``number``, the place of each source in the order of names, null last.

    Sorted parts number their rows themselves; only the parts' sizes are summed.
    """
    sources.orderBy("missing", "name").withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sources")
    rows = sources.sparkSession.read.parquet(f"{folder}/sources").withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    return rows.join(parts, "part").withColumn("number", F.col("before") + F.col("at").bitwiseAND(2**33 - 1)).drop(
        "part", "before", "at"
    )


def source_budgets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add ``target`` and ``budget`` (whole words) to sources with ``words`` and ``number``.

    The words of all sources are shared out by weight.  A source whose share exceeds
    ``most`` times its words gets just that, and the others share the rest.
    """
    sources = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(w) for w in weights]), (F.col("number") % len(weights) + 1).cast("int")
    ).cast("long"))
    total, weight = (int(v or 0) for v in sources.agg(F.sum("words"), F.sum("weight")).first())
    left, open_weight = total, weight
    while True:
        # Full when most * words <= left * weight / open_weight, in exact numbers.
        full = (F.col("words") * most).cast("decimal(19,0)") * F.lit(open_weight).cast("decimal(18,0)") <= (
            F.lit(left).cast("decimal(19,0)") * F.col("weight").cast("decimal(18,0)")
        )
        spent, still = sources.agg(F.sum(F.when(full, F.col("words") * most)), F.sum(F.when(~full, F.col("weight")))).first()
        if total - int(spent or 0) == left and int(still or 0) == open_weight or not still:
            break
        left, open_weight = total - int(spent or 0), int(still)
    share, budget = F.lit(None).cast("double"), F.lit(None).cast("long")
    for w in set(weights):
        share = F.when(F.col("weight") == w, F.lit(left * w / max(open_weight, 1))).otherwise(share)
        budget = F.when(F.col("weight") == w, F.lit(left * w // max(open_weight, 1)).cast("long")).otherwise(budget)
    return sources.select(
        "missing", "name", "words", F.when(full, (F.col("words") * most).cast("double")).otherwise(share).alias("target"),
        F.when(full, F.col("words") * most).otherwise(budget).alias("budget"),
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """How many words of every document a mix takes.

    ``weights`` are given to the sources in the order of their names, null last, and
    repeat.  The mix has as many words as all documents; no source gives more than
    ``most`` times its words.  Returns doc_id, ``size`` in words, ``source_size``, the
    source's ``target``, ``taken`` (repeats counted), source and ``body``, a hash of id
    and text.  Documents without words give none.  Repeated rows count one by one.  The
    result depends on the rows and ``seed`` alone.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    body = F.xxhash64("doc_id", "text")
    docs.select(
        "doc_id", F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"),
        word_count(F.col("text")).alias("size"), body.alias("body"), F.xxhash64(body, F.lit(seed)).alias("place"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    bits = max(1, (sizes.count() // RANGE_ROWS).bit_length())
    sizes = sizes.withColumn("range", F.shiftrightunsigned("place", 64 - bits))

    sums = sizes.groupBy("missing", "name", "range").agg(F.sum("size").alias("words"))
    sources = _numbered(sums.groupBy("missing", "name").agg(F.sum("words").alias("words")), folder)
    budgets = source_budgets(sources, weights, most)
    earlier = Window.partitionBy("missing", "name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select("missing", "name", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    ranges = ranges.join(budgets, ["missing", "name"])

    within = Window.partitionBy("missing", "name", "range").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = sizes.withColumn("ends", F.sum("size").over(within)).join(ranges, ["missing", "name", "range"])
    times = F.when(F.col("words") > 0, F.floor(F.expr("budget div words"))).otherwise(0)
    rest = F.col("budget") - times * F.col("words")
    last = F.greatest(F.lit(0), F.least("size", rest - (F.col("before") + F.col("ends") - F.col("size"))))
    return placed.select(
        "doc_id", "size", F.col("words").alias("source_size"), "target", (times * F.col("size") + last).cast("long").alias("taken"),
        F.when(~F.col("missing"), F.col("name")).alias("source"), "body",
    )


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of a mix: doc_id, ``copy`` from 0 and text, the last copy cut if need be."""
    taken = mix.filter("taken > 0").groupBy("body").agg(F.sum("taken").alias("taken"), F.max("size").alias("size"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("body")).dropDuplicates(["body"])
    copies = texts.join(taken, "body").withColumn("copy", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
    words = F.regexp_extract_all("text", F.lit(rf"[{SPACE}]*+[^{SPACE}]++"), F.lit(0))
    left = F.col("taken") - F.col("copy") * F.col("size")
    cut = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return copies.select("doc_id", "copy", F.when(left < F.col("size"), cut).otherwise(F.col("text")).alias("text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 takes of each of ``documents``."""
    return mix_sources(read_table(spark, folder, "documents"))
