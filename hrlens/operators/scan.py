"""Running totals and neighbours within ordered groups, without one task per group.

A window ``PARTITION BY department ORDER BY salary`` sends a whole department to
one task; when one department holds a third of the staff, that task holds a
third of the data. ``scan_groups`` computes the same running values by splitting
every group into blocks:

1. ``repartitionByRange`` on (group, order) cuts the ordered rows into blocks of
   similar size (sized by adaptive execution unless a count is given), so a
   large group spans many blocks and many tasks.
2. A window over (block, group) gives each row its running sum and neighbours
   inside its block; a block never holds more than one range partition.
3. One summary row per (block, group) -- at most ``blocks + groups`` rows -- gets
   the totals of the earlier blocks of its group from a window over that small
   table; adaptive execution broadcasts it when its measured size is small.
4. Joining the summary back on (block, group) adds those offsets to each row.

The per-block results are materialised once as a Parquet table in the
session's shared folder (spark.checkpoint.dir): the summary and the rows then
read the very same block assignment (range bounds come from sampling, so two
separate exchanges could cut differently), and a lost executor never re-cuts
the blocks. The ordering must be unique within a group for positions and
neighbours to be deterministic; running sums over pre-aggregated distinct keys
are unique by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlens.session import materialize

_BLOCK = "_scan_block"
_POS = "_scan_local_pos"
_ROWS = "_scan_block_rows"


def scan_groups(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    sums: dict[str, Column] | None = None,
    neighbours: list[str] | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Adds running values within each group, in the given order.

    For each ``name -> weight`` in ``sums``: ``<name>_before`` is the sum of the
    weight over the rows strictly before this one in its group, and
    ``<name>_total`` the sum over the whole group. For each column ``c`` in
    ``neighbours``: ``prev_<c>`` and ``next_<c>`` are its values on the rows just
    before and after (NULL at the ends of the group).
    """
    sums = sums or {}
    neighbours = neighbours or []

    group_order = [F.col(g).asc_nulls_first() for g in group]
    # Without a fixed count, adaptive execution starts from its initial partition
    # number and merges adjacent ranges up to the advisory partition size, so
    # blocks follow the data volume; merged ranges stay contiguous.
    if blocks:
        ranged = df.repartitionByRange(blocks, *group_order, *order)
    else:
        ranged = df.repartitionByRange(*group_order, *order)
    ranged = ranged.withColumn(_BLOCK, F.spark_partition_id())

    in_block = Window.partitionBy(_BLOCK, *group).orderBy(*order)
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)

    local = ranged.withColumn(_POS, F.row_number().over(in_block) - 1).withColumn(
        _ROWS, F.count(F.lit(1)).over(whole_block)
    )
    for name, weight in sums.items():
        local = (
            local.withColumn(f"_w_{name}", weight)
            .withColumn(f"_lb_{name}", F.coalesce(F.sum(f"_w_{name}").over(earlier), F.lit(0)))
            .withColumn(f"_bt_{name}", F.sum(f"_w_{name}").over(whole_block))
        )
    for c in neighbours:
        local = (
            local.withColumn(f"_lp_{c}", F.lag(c).over(in_block))
            .withColumn(f"_ln_{c}", F.lead(c).over(in_block))
            .withColumn(f"_bf_{c}", F.first(c).over(whole_block))
            .withColumn(f"_bl_{c}", F.last(c).over(whole_block))
        )

    local = materialize(local, "scan")

    # One row per (block, group): its totals and its first and last values.
    summary_cols = [_BLOCK, *group]
    summary_cols += [f"_bt_{name}" for name in sums]
    summary_cols += [col for c in neighbours for col in (f"_bf_{c}", f"_bl_{c}")]
    summary = local.where(F.col(_POS) == 0).select(*summary_cols)

    across = Window.partitionBy(*group).orderBy(_BLOCK)
    before_block = across.rowsBetween(Window.unboundedPreceding, -1)
    whole_group = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = summary
    for name in sums:
        offsets = offsets.withColumn(
            f"_off_{name}", F.coalesce(F.sum(f"_bt_{name}").over(before_block), F.lit(0))
        ).withColumn(f"_tot_{name}", F.sum(f"_bt_{name}").over(whole_group))
    for c in neighbours:
        offsets = offsets.withColumn(f"_pbl_{c}", F.lag(f"_bl_{c}").over(across)).withColumn(
            f"_nbf_{c}", F.lead(f"_bf_{c}").over(across)
        )
    offsets = offsets.select(
        F.col(_BLOCK).alias("_o_block"),
        *[F.col(g).alias(f"_o_{g}") for g in group],
        *[F.col(f"_off_{name}") for name in sums],
        *[F.col(f"_tot_{name}") for name in sums],
        *[F.col(f"_pbl_{c}") for c in neighbours],
        *[F.col(f"_nbf_{c}") for c in neighbours],
    )

    cond = local[_BLOCK] == offsets["_o_block"]
    for g in group:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = local.join(offsets, cond, "inner")

    out = joined
    for name in sums:
        out = out.withColumn(f"{name}_before", F.col(f"_off_{name}") + F.col(f"_lb_{name}")).withColumn(
            f"{name}_total", F.col(f"_tot_{name}")
        )
    for c in neighbours:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col(_POS) == 0, F.col(f"_pbl_{c}")).otherwise(F.col(f"_lp_{c}"))
        ).withColumn(
            f"next_{c}",
            F.when(F.col(_POS) == F.col(_ROWS) - 1, F.col(f"_nbf_{c}")).otherwise(F.col(f"_ln_{c}")),
        )
    keep = [*df.columns]
    keep += [col for name in sums for col in (f"{name}_before", f"{name}_total")]
    keep += [col for c in neighbours for col in (f"prev_{c}", f"next_{c}")]
    return out.select(*keep)
