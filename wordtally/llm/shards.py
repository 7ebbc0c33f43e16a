"""Contiguous shards of equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.tables import stored


def contiguous_shards(rows: DataFrame, n_shards: int, order_col: str = "doc_id",
                      size_col: str = "size") -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0, without gaps).

    Rows stand in the order of ``order_col`` and each shard is one contiguous range of them.
    A row goes to the shard in which the middle of its bytes falls when the total size is
    cut into ``n_shards`` equal parts, so no shard is off its target by more than the rows at
    its two ends.

    Pass narrow rows (ids and sizes, not texts). They are dealt by ranges of ``order_col``
    and stored, then every range sums its own rows; only one total per range is summed
    globally. A null size counts as 0, null keys come first, and equal keys stand in the
    order of their size and other columns. If every size is 0, rows count as one byte each.
    Without rows the result is empty. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    order = [F.col(order_col), F.col(size_col), F.xxhash64(*[F.col(c) for c in columns])]
    dealt = stored(rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()),
                   "shard-sizes")
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    everything = dealt.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"),
                           F.count("*").alias("rows")).first()
    weight = size if everything["bytes"] else F.lit(1)
    total = everything["bytes"] or everything["rows"] or 1

    ranges = dealt.groupBy("__range").agg(F.sum(weight).alias("__bytes"),
                                          F.count("*").alias("__rows"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("__range",
                            F.coalesce(F.sum("__bytes").over(before), F.lit(0)).alias("__bytes"),
                            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows"))
    inside = Window.partitionBy("__range").orderBy(*order)
    placed = (
        dealt.withColumn("__row", F.row_number().over(inside) - 1)
        .withColumn("__end", F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(offsets), "__range")  # one row per range of the shuffle
        .withColumn("__middle", F.col("__bytes") + F.col("__end") - weight / 2)
        .withColumn("shard", F.least(F.lit(n_shards - 1),
                                     F.floor(F.col("__middle") * n_shards / total)).cast("int"))
        .withColumn("__row", F.col("__row") + F.col("__rows"))
    )
    firsts = placed.groupBy("shard").agg(F.min("__row").alias("__first"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row per shard
            .select(*columns, "shard", (F.col("__row") - F.col("__first")).alias("slot")))
