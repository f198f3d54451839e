"""How far a model's inputs have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.schemas import COUNT_COLS


def feature_drift(history: DataFrame, trained_until: str) -> DataFrame:
    """Distance of each later day's window counts from the training period's.

    ``history`` holds the five counts as of each payment.  The distance is the
    greatest difference between the shares of payments whose count is at most some
    value, over all values; null without payments to train on.  Payments are first
    combined by day and value, so only distinct values are put in order.
    """
    later = F.col("record_ts") >= F.lit(trained_until).cast("timestamp")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in COUNT_COLS]))
    cells = history.select(F.when(later, F.to_date("record_ts")).alias("day"), values.alias("v")).groupBy(
        "day", "v.feature", "v.value"
    ).agg(F.count("*").alias("n"))
    now = cells.filter("day IS NOT NULL").withColumnRenamed("n", "now")
    trained = cells.filter("day IS NULL").select("feature", "value", F.col("n").alias("trained"))
    both = now.unionByName(
        trained.join(now.select("day", "feature").distinct(), "feature"), allowMissingColumns=True
    ).fillna(0, ["now", "trained"])
    whole = Window.partitionBy("day", "feature")
    up_to = whole.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def share(count: str) -> F.Column:
        total = F.sum(count).over(whole)
        return F.when(total > 0, F.sum(count).over(up_to) / F.when(total > 0, total))

    apart = both.withColumn("apart", F.abs(share("now") - share("trained")))
    return apart.groupBy("day", "feature").agg(F.sum("now").alias("payments"), F.max("apart").alias("distance"))
