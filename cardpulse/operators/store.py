"""The transaction store: one row per transaction_id, last write wins.

The table lies in buckets by transaction_id
(:class:`~cardpulse.sources.buckets.BucketedTable`).  An upsert writes new
versions of the buckets it touches next to the old ones, so readers of the
current version are not disturbed and replaying a batch yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.schemas import TX_FIELDS
from cardpulse.sources.buckets import BucketedTable


def latest_per_id(batch: DataFrame, order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per transaction_id (null ids
    dropped), amount null stored as 0.0."""
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in TX_FIELDS])
    last = (
        batch.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(payload, ordering).alias("_r"))
        .select("_r.*")
    )
    return last.withColumn("amount", F.coalesce("amount", F.lit(0.0)))


# Order of the write that produced each stored row, kept next to the twelve
# fields so that the last write wins across batches too; rows of the initial
# table have none and lose to any write.
WRITE_ORDER = "_write_order"


def store_table(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    return BucketedTable(spark, root, "transaction_id", buckets)


def _last_writes(rows: DataFrame) -> DataFrame:
    """Per id, the row with the greatest write order."""
    rank = F.struct(F.col(WRITE_ORDER).isNotNull(), F.col(WRITE_ORDER))
    last = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*TX_FIELDS, WRITE_ORDER), rank).alias("_r"))
    return last.select("_r.*")


def upsert(table: BucketedTable, initial: DataFrame, rows: DataFrame, order: list[str], batch: int | None = None) -> None:
    """Write the last version of every id in ``rows``, by ``order``, into the store.

    A new store takes in the ``initial`` table at the same time; later upserts
    rewrite only the buckets that hold ids of ``rows``.  Rows without an id are
    ignored and an amount of null is stored as 0.0.  With ``batch``, a batch that
    was applied before changes nothing.
    """
    writes = rows.filter("transaction_id IS NOT NULL").select(*TX_FIELDS, F.struct(*order).alias(WRITE_ORDER)).withColumn(
        "amount", F.coalesce("amount", F.lit(0.0))
    )
    if table.is_new():
        stored = initial.select(*TX_FIELDS).withColumn(WRITE_ORDER, F.lit(None).cast(writes.schema[WRITE_ORDER].dataType))
        table.create(_last_writes(stored.unionByName(writes)), batch)
    else:
        table.change(writes, lambda current, new: _last_writes(current.unionByName(new)), batch)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The twelve fields of every stored transaction."""
    return store_table(spark, root).read().select(*TX_FIELDS)


def version_history(stored: DataFrame, writes: DataFrame, order: list[str]) -> DataFrame:
    """Every version that each transaction has had, and from when to when it held.

    A transaction starts with its ``stored`` row, if any, valid from null, and takes
    its ``writes`` by ``order``, whose first column is their time.  A write that
    changes no field opens no version; one that brings back older values does.
    """
    first = stored.select(*TX_FIELDS, *[F.lit(None).cast(writes.schema[c].dataType).alias(c) for c in order])
    rows = first.unionByName(writes.select(*TX_FIELDS, *order)).withColumn("_fields", F.struct(*TX_FIELDS))
    in_order = Window.partitionBy("transaction_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    opens = (F.row_number().over(in_order) == 1) | ~F.col("_fields").eqNullSafe(F.lag("_fields").over(in_order))
    return rows.withColumn("_opens", opens).filter("_opens").select(
        "transaction_id", F.row_number().over(in_order).cast("long").alias("version"), F.col(order[0]).alias("valid_from"),
        F.lead(order[0]).over(in_order).alias("valid_to"), *[f for f in TX_FIELDS if f != "transaction_id"],
    )
