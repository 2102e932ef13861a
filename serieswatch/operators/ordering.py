"""Dense positions and windows over series of any length.

A window with ``partitionBy(series)`` runs each series in one task.  That is
fine for the many short series but not for a hot one that may hold a third of
all rows.  This module numbers rows and evaluates windows over *parts*:

* Rows are shuffled once, by key.  A key with more than ``block_rows`` rows is cut
  by ranges of its order columns.  Spark measures where to cut, so the parts are
  alike in size whatever the spread of times or the number of equal values.  Each
  part is a contiguous run of positions; short series form a single one.
* The place of a row in its sorted partition gives its local position; a small
  table of part sizes gives each part its offset, and both give the exact dense
  position ``t``.
* Window operators that look ``before`` rows back or ``after`` rows ahead get
  *halo* copies of the neighbouring rows of adjacent parts.  Rows and halo are
  then shuffled by ``(keys, part)`` for the windows.

The results never depend on how the parts are cut; ``block_rows`` only
balances the work.  Key columns must be non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieswatch.session import broadcast_if_small, checkpoint

PART = "_part"
OFF = "_off"
CNT = "_cnt"
HALO = "_halo"

# A task sorts and windows about this many rows.
DEFAULT_BLOCK_ROWS = 1_000_000


@dataclass
class Ordered:
    """A frame with a dense position column, split into ordered parts.

    ``frame`` holds the keys, ``PART``, the position column and the payload.
    ``parts`` holds one row per part: the keys, ``PART``, its first position
    ``OFF`` and its row count ``CNT``.
    """

    frame: DataFrame
    parts: DataFrame
    keys: list[str]
    pos: str

    def rows(self) -> DataFrame:
        """The numbered rows without the internal part column."""
        return self.frame.drop(PART)


def _shuffled(df: DataFrame, keys: list[str], order: list[str], block_rows: int) -> tuple[DataFrame, list[str]]:
    """The rows with every key in one partition, or cut by ranges of ``order`` if it has
    more than ``block_rows`` rows, and the names of the columns they are shuffled by."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = checkpoint(sizes.where(F.col("_n") > block_rows))
    blocks = hot.agg(F.sum(F.ceil(F.col("_n") / F.lit(block_rows)))).first()[0]
    if not blocks:
        return df.repartition(*keys), keys
    # A key that is not cut has the same NULLs in all of its rows.
    cut = [f"_cut{i}" for i in range(len(order))]
    flagged = df.join(broadcast_if_small(hot.withColumn("_n", F.lit(True))), keys, "left")
    flagged = flagged.withColumns({name: F.when(F.col("_n"), F.col(c)) for name, c in zip(cut, order)}).drop("_n")
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return flagged.repartitionByRange(usual + int(blocks), *keys, *cut), [*keys, *cut]


def number_rows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    pos: str = "t",
    *,
    dedup_on: list[str] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Ordered:
    """Number rows ``0..n-1`` within each key by ``order``.

    ``order`` must be a total order within a key (add a tie-breaker).  When
    ``dedup_on`` is given, rows equal on ``keys + dedup_on`` count once; such
    copies must agree on the order columns, which holds for repeated
    deliveries of one reading.
    """
    staged, shuffled_by = _shuffled(df, keys, order, block_rows)
    if dedup_on:
        staged = staged.dropDuplicates([*shuffled_by, *dedup_on])
    staged = staged.select(*df.columns).sortWithinPartitions(*keys, *order)
    # The number of a row's partition and, in the lower 33 bits, its place there.
    staged = staged.withColumn("_id", F.monotonically_increasing_id())
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    # Checkpointed once: the part sizes and the rows both read this copy.
    staged = checkpoint(staged.withColumn(PART, F.shiftright("_id", 33)).withColumn("_place", place).drop("_id"))
    sizes = staged.groupBy(*keys, PART).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).cast("long").alias(CNT)
    )
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = checkpoint(sizes.withColumn(OFF, F.coalesce(F.sum(CNT).over(before), F.lit(0)).cast("long")))
    shift = parts.select(*keys, PART, (F.col(OFF) - F.col("_first")).alias("_shift"))
    frame = staged.join(broadcast_if_small(shift), [*keys, PART])
    frame = frame.withColumn(pos, F.col("_place") + F.col("_shift")).drop("_place", "_shift")
    return Ordered(frame, parts.drop("_first"), keys, pos)


def materialize(o: Ordered) -> Ordered:
    """Checkpoint the numbered rows in the shared folder and rebuild the part
    table from them.

    Cuts the lineage, so later operators that read the rows several times do
    not repeat the numbering, and a lost executor recovers from the written
    copy.  Rows read back have no known partitioning, so the next window
    shuffles them once.
    """
    frame = checkpoint(o.frame)
    parts = frame.groupBy(*o.keys, PART).agg(
        F.min(o.pos).cast("long").alias(OFF), F.count(F.lit(1)).cast("long").alias(CNT)
    )
    return Ordered(frame, checkpoint(parts), o.keys, o.pos)


def with_halo(o: Ordered, before: int, after: int = 0) -> DataFrame:
    """Each part's rows plus copies of the ``before`` rows that precede it and
    the ``after`` rows that follow it in the series.

    Copies carry ``HALO = true`` and the ``PART`` of the part they serve.
    Window operators compute over ``(keys, PART)`` and then drop halo rows.
    Parts may be shorter than the halo; every part whose range lies within
    reach is served.
    """
    keys, pos = o.keys, o.pos
    home = o.frame.withColumn(HALO, F.lit(False))
    if before <= 0 and after <= 0:
        return home
    by_part = Window.partitionBy(*keys).orderBy(PART)
    reach = o.parts.select(
        *keys,
        PART,
        F.collect_list(F.struct(F.col(PART).alias("p"), F.col(OFF).alias("start"))).over(
            by_part.rowsBetween(1, max(before, 0))
        ).alias("_next"),
        F.collect_list(
            F.struct(F.col(PART).alias("p"), (F.col(OFF) + F.col(CNT)).alias("end"))
        ).over(by_part.rowsBetween(-max(after, 0), -1)).alias("_prev"),
        F.col(OFF).alias("_start"),
        (F.col(OFF) + F.col(CNT)).alias("_end"),
    ).where((F.size("_next") > 0) | (F.size("_prev") > 0))
    t = F.col(pos)
    near = o.frame.join(reach, [*keys, PART]).where(
        (t >= F.col("_end") - before) | (t < F.col("_start") + after)
    )
    targets = F.concat(
        F.transform(
            F.filter("_next", lambda s: (s["start"] > t) & (s["start"] <= t + before)),
            lambda s: s["p"],
        ),
        F.transform(
            F.filter("_prev", lambda s: (s["end"] <= t) & (t < s["end"] + after)),
            lambda s: s["p"],
        ),
    )
    payload = [c for c in o.frame.columns if c != PART]
    halo = (
        near.select(*payload, F.explode(targets).alias(PART))
        .withColumn(HALO, F.lit(True))
        .repartition(*keys, PART)
    )
    return home.unionByName(halo.select(*home.columns))


def part_window(o: Ordered) -> Window:
    """The window spec over one part, ordered by position."""
    return Window.partitionBy(*o.keys, PART).orderBy(o.pos)


def running_sums(o: Ordered, sums: dict[str, str]) -> Ordered:
    """Inclusive running sums over each series in position order.

    ``sums`` maps an output name to the column summed.  Each part sums its own
    rows; a small table of part totals supplies what the earlier parts add.
    """
    keys = o.keys
    grow = part_window(o).rowsBetween(Window.unboundedPreceding, 0)
    df = o.frame.select("*", *[F.sum(c).over(grow).alias(f"_loc_{n}") for n, c in sums.items()])
    tot = o.frame.groupBy(*keys, PART).agg(*[F.sum(c).alias(f"_tot_{n}") for n, c in sums.items()])
    prior = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    pref = tot.select(
        *keys, PART, *[F.sum(f"_tot_{n}").over(prior).alias(f"_pre_{n}") for n in sums]
    ).where(F.coalesce(*[F.col(f"_pre_{n}").isNotNull() for n in sums]))
    df = df.join(pref, [*keys, PART], "left")
    for n in sums:
        df = df.withColumn(n, F.col(f"_loc_{n}") + F.coalesce(F.col(f"_pre_{n}"), F.lit(0)))
        df = df.drop(f"_loc_{n}", f"_pre_{n}")
    return Ordered(df, o.parts, keys, o.pos)
