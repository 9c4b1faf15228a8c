"""Global ordering helpers that never funnel rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root, stored


def dense_sequence(df: DataFrame, order: Sequence[Column], seq_col: str = "seq") -> DataFrame:
    """Number rows 1..n in the total order ``order`` without a single-partition window.

    The rows are range-partitioned and sorted by Spark, the sorted result is
    checkpointed to the shared checkpoint folder (so its partitioning is fixed
    and survives executor loss), then each row's number is its partition's
    offset plus its position inside the partition.  Only one count per
    partition reaches the driver.  ``order`` should be a total order (end it
    with a unique key) for reproducible numbering.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = {}, 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    places = [offsets.get(pid, 0) for pid in range(max(offsets, default=0) + 1)]
    offset = F.element_at(F.lit(places).cast("array<bigint>"), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.withColumn(seq_col, (offset + local + 1).cast("bigint"))
            .drop("_pid", "_mid"))


def consecutive_rows(numbered: DataFrame, seq_col: str, chunk: int = 1024) -> DataFrame:
    """Every row but the first with the one before it, as structs ``row`` and ``previous``.

    Rows numbered 1..n are gathered in chunks of neighbours, and a chunk's last row also goes to the next one, so
    a step holds ``chunk`` rows at a time, whatever group they belong to, and no row is joined with another.
    """
    at = F.floor((F.col(seq_col) - 1) / chunk)
    chunks = F.when(F.col(seq_col) % chunk == 0, F.array(at, at + 1)).otherwise(F.array(at))
    row = F.struct(seq_col, *[c for c in numbered.columns if c != seq_col])
    rows = (numbered.select(F.explode(chunks).alias("_chunk"), row.alias("_row")).groupBy("_chunk")
            .agg(F.sort_array(F.collect_list("_row")).alias("_rows")))
    pairs = F.transform(F.slice("_rows", 2, chunk), lambda x, i: F.struct(x.alias("row"), F.get("_rows", i).alias("previous")))
    return rows.select(F.explode(pairs).alias("_pair")).select("_pair.*")


def carried_forward(df: DataFrame, by: Sequence[str], order: Sequence[str], last: Sequence[str] = (),
                    greatest: Sequence[str] = (), total: Sequence[str] = ()) -> DataFrame:
    """What earlier rows of the same ``by`` group hold, in ascending ``order``.

    Adds ``prev_<c>``, the previous row's value, for each column in ``last``, ``most_<c>``, the greatest value of all
    earlier rows, for each in ``greatest``, and ``sum_<c>``, their sum, for each in ``total``; all are null in a group's
    first row.  End ``order`` with a unique key.

    The rows are cut into sorted ranges, each range is scanned on its own, and what it ends with is carried into
    the next one.  So a group with most of the rows fills many tasks, and no row is joined with another.
    """
    ranged = stored(df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy(*by, "_part").orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    here = {"_first": F.row_number().over(inside) == 1, **{f"prev_{c}": F.lag(c).over(inside) for c in last},
            **{f"most_{c}": F.max(c).over(before) for c in greatest}, **{f"sum_{c}": F.sum(c).over(before) for c in total}}
    ends = ranged.groupBy(*by, "_part").agg(
        F.max_by(F.struct(F.lit(1), *last), F.struct(*order)).alias("_last"),
        *[F.max(c).alias(f"_most_{c}") for c in greatest], *[F.sum(c).alias(f"_sum_{c}") for c in total])
    parts = Window.partitionBy(*by).orderBy("_part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *[F.col(c).alias(f"_by_{c}") for c in by], F.col("_part").alias("_of"), F.lag("_last").over(parts).alias("_last"),
        *[F.max(f"_most_{c}").over(earlier).alias(f"_most_{c}") for c in greatest],
        *[F.sum(f"_sum_{c}").over(earlier).alias(f"_sum_{c}") for c in total])
    same = F.col("_part") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return (ranged.withColumns(here).join(carried.filter("_last IS NOT NULL"), same, "left")
            .withColumns({**{f"prev_{c}": F.when(F.col("_first"), F.col(f"_last.{c}")).otherwise(F.col(f"prev_{c}")) for c in last},
                          **{f"most_{c}": F.greatest(f"most_{c}", f"_most_{c}") for c in greatest},
                          **{f"sum_{c}": F.coalesce(F.col(f"sum_{c}") + F.col(f"_sum_{c}"), f"sum_{c}", f"_sum_{c}") for c in total}})
            .select(*df.columns, *[f"prev_{c}" for c in last], *[f"most_{c}" for c in greatest], *[f"sum_{c}" for c in total]))
