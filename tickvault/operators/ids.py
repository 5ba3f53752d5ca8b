"""Consecutive, deterministic integer keys without a single-partition ranking.

``row_number()`` over a window without ``PARTITION BY`` moves every row to one
task, and ``PARTITION BY symbol`` moves a hot ticker to one task. Instead rows
are range-partitioned on the full ordering key, numbered inside each range
partition, and shifted by the number of rows (of the same group) in all lower
partitions. The per-partition counts have one row per partition and group, so
they stay small: with no group they have one row per partition and are
broadcast. The result equals a global (or per-group) ranking whenever the
ordering key is unique, whatever the range bounds are.

The range-partitioned rows are checkpointed to the shared folder before they
are counted and numbered: both uses then read the same partitions, whatever
adaptive execution does to later shuffles, and a lost executor recomputes
nothing upstream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import shared_dir


def number_rows(
    df: DataFrame,
    order: list,
    name: str,
    base=0,
    within: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = ``base`` + 1, 2, ... in ascending ``order``.

    ``order`` holds column names or sort expressions. With ``within`` the
    numbering restarts for each group and ``order`` should start with the group
    columns. ``base`` is an int or a column (for example the greatest stored key).
    """
    spark = df.sparkSession
    groups = list(within or [])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order))
    )
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = (
        Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *groups, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    if not groups:
        offsets = F.broadcast(offsets)
    base_col: Column = base if isinstance(base, Column) else F.lit(base)
    out = local.join(offsets, ["_part", *groups]).withColumn(
        name, (base_col + F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return out.drop("_part", "_local", "_offset")
