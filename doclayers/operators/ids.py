"""Dense row numbers 1..n per group without a single-partition window.

``row_number()`` over a window partitioned only by the group sends a whole
group to one task; one view may hold a large share of all rows. Instead the
rows are range-partitioned on (group, order) and numbered inside each range.
The ranges are then written down: every row carries the number of its range as
a value. The counts per range, and the rows they shift, read that one table, so
they can't disagree about where a range ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclayers.staging import stage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_number(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` numbering the rows of each group 1..n in ``order``.

    ``order`` must be a total order within the group for the numbers to be
    reproducible. NULL is a group of its own. Without ``group`` all rows are
    numbered together.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    sort_cols = [F.col(g) for g in group] + [F.col(f"_o{i}") for i in range(len(order))]
    mid = F.monotonically_increasing_id()
    ranged = stage(
        keyed.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *df.columns,
            F.shiftright(mid, _LOCAL_BITS).alias("_part"),
            mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
        ),
        "ranges",
    )
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A range holds contiguous runs of groups: there are at most (ranges + groups) offsets.
    # They are sent to the rows, which stay in the order of their ranges.
    offsets = counts.select(
        F.col("_part").alias("_range"),
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same = F.col("_part") == F.col("_range")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return ranged.join(F.broadcast(offsets), same).select(*df.columns, (F.col("_shift") + F.col("_local")).cast("long").alias(name))
