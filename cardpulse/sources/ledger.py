"""What an ingest has handled, remembered across runs and restarts.

Feeds deliver a record more than once, and files land in any order, so the last
position alone does not say what is new.  A ledger keeps the handled positions of
every stream (a topic partition, an uploaded file) as merged ranges, one row per
stream and million positions, in a :class:`~cardpulse.sources.buckets.BucketedTable`:
a batch reads and rewrites only the buckets of the positions it brings, and its
commit is atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.dates import floor_div
from cardpulse.sources.buckets import BucketedTable

BLOCK = 1 << 20


class Ledger:
    """Handled ``position`` values per stream, which the columns ``stream`` name.

    Neither may be null.  Rows that agree in all of these columns are deliveries
    of the same record.
    """

    def __init__(self, spark: SparkSession, root: str, stream: list[str], position: str, buckets: int = 16):
        self.stream, self.position = stream, position
        self.table = BucketedTable(spark, root, "block", buckets)

    def _block(self) -> F.Column:
        return F.to_json(F.array(*[F.col(c).cast("string") for c in self.stream], floor_div(
            F.col(self.position).cast("long"), BLOCK
        ).cast("string")))

    def has_batch(self, batch: int) -> bool:
        """Whether this or a later batch was committed."""
        return batch <= self.table.manifest()["batch"]

    def new(self, rows: DataFrame) -> DataFrame:
        """One row for each record of ``rows`` that was not handled before."""
        rows = rows.dropDuplicates([*self.stream, self.position]).withColumn("block", self._block())
        handled = self.table.touched(rows.select("block"))
        if handled is None:
            return rows.drop("block")
        position = F.col(self.position)
        known = F.exists("ranges", lambda r: position.between(r["first"], r["last"]))
        return rows.join(handled, "block", "left").filter(~F.coalesce(known, F.lit(False))).drop("block", "ranges")

    def commit(self, rows: DataFrame, batch: int | None = None) -> None:
        """Remember the records of ``rows`` as handled, all or none of them.

        With ``batch``, a batch that was committed before changes nothing.
        """
        positions = rows.select(self._block().alias("block"), F.col(self.position).cast("long").alias("p")).distinct()
        # Neighbouring positions differ from their rank by the same number.
        rank = F.row_number().over(Window.partitionBy("block").orderBy("p"))
        ranges = positions.withColumn("run", F.col("p") - rank).groupBy("block", "run").agg(
            F.min("p").alias("first"), F.max("p").alias("last")
        ).drop("run")
        self.table.change(ranges, _merged, batch)


def _merged(current: DataFrame | None, ranges: DataFrame) -> DataFrame:
    """Ranges per block, joined where they touch or overlap."""
    if current is not None:
        ranges = ranges.unionByName(current.select("block", F.inline("ranges")))
    order = Window.partitionBy("block").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
    runs = ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    joined = runs.groupBy("block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
