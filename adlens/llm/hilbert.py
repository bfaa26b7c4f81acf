"""Sharding by position on a Hilbert curve over several metadata columns.

Neighbours on the curve are close in every dimension, so a shard covers a small range
of each column, and a query that filters on any of them can skip most files. Columns
are quantised to cells of nearly equal row counts, rows are sorted by the curve index
of their cell, and the sorted rows are cut into shards.

Everything here is DataFrame expressions; only row counts are summed outside the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.columns import free_names
from adlens.llm.ordering import with_position, with_total_before
from adlens.workspace import cut_lineage, run_dir


def _curve_tables(n: int) -> tuple[list[int], list[int], list[int]]:
    """For each corner of an ``n``-cube: its place on the Gray-code path, and the entry corner and turn of a place."""
    corners = 1 << n
    gray = [i ^ i >> 1 for i in range(corners)]
    place = [gray.index(c) for c in range(corners)]
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, corners)]
    trailing_ones = lambda i: (~i & i + 1).bit_length() - 1
    turn = [0] + [trailing_ones(i if i % 2 else i - 1) % n for i in range(1, corners)]
    return place, entry, turn


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Index on the Hilbert curve of a cell whose coordinates have ``bits`` bits each.

    Follows Hamilton's "Compact Hilbert Indices" (2006): from the highest bit down,
    the cell's corner is turned into the frame of the curve's current direction.
    """
    n = len(cells)
    place, entry, turn = (F.lit(t) for t in _curve_tables(n))
    full = (1 << n) - 1

    def rotated(x: Column, by: Column, left: bool) -> Column:
        up, down = (by, n - by) if left else (n - by, by)
        return F.call_function("shiftleft", x, up).bitwiseOR(F.call_function("shiftright", x, down)).bitwiseAND(F.lit(full))

    def deeper(state: Column, corner: Column) -> Column:
        by = (state["turn"] + 1) % n
        at = F.get(place, rotated(corner.bitwiseXOR(state["entry"]), by, left=False))
        return F.struct(
            (state["index"] * (full + 1) + at).alias("index"),
            state["entry"].bitwiseXOR(rotated(F.get(entry, at), by, left=True)).alias("entry"),
            ((state["turn"] + F.get(turn, at) + 1) % n).cast("int").alias("turn"),
        )

    def corner(level: int) -> Column:
        out = F.lit(0)
        for i, c in enumerate(cells):
            out = out + F.shiftright(c.cast("int"), level).bitwiseAND(F.lit(1)) * (1 << i)
        return out.cast("int")

    corners = F.array(*[corner(level) for level in reversed(range(bits))])
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    return F.aggregate(corners, start, deeper, lambda s: s["index"])


def _cell_table(rows: DataFrame, column: str, bits: int, total: int, folder: str) -> DataFrame:
    """Each value of ``column`` with its cell: values in order, cut where the rows before them pass equal shares.

    ``total`` is the number of ``rows``; a null is the first value.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ordered = with_total_before(counts, [F.col("value").asc_nulls_first()], "n", folder, "before")
    middle = F.col("before") + F.col("n") / 2
    return ordered.select("value", F.floor(middle * (1 << bits) / total).cast("int").alias("cell"))


def curve_order(rows: DataFrame, dimensions: list[str], bits: int, total: int, folder: str, name: str) -> DataFrame:
    """Adds ``name``: the Hilbert index of the row's cell over ``dimensions``. ``total`` is the number of ``rows``."""
    cells = []
    for i, column in enumerate(dimensions):
        table = cut_lineage(_cell_table(rows, column, bits, total, folder), folder)
        rows = rows.join(table.select(F.col("value").alias(f"_v{i}"), F.col("cell").alias(f"_c{i}")),
                         F.col(column).eqNullSafe(F.col(f"_v{i}"))).drop(f"_v{i}")
        cells.append(F.col(f"_c{i}"))
    return rows.withColumn(name, hilbert_index(cells, bits)).drop(*[f"_c{i}" for i in range(len(cells))])


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 5) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the row's place in it, from 0) by position on the curve.

    Shards differ by at most one row. Rows of one cell are ordered by ``ties``, which
    should tell rows apart. Nulls in ``dimensions`` form cells of their own. Where ``rows``
    have a column of such a name, it stays, and the new one gets an underscore at its end.
    """
    folder = run_dir(rows.sparkSession, "hilbert")
    stored = cut_lineage(rows, folder)
    total = max(1, stored.count())
    shard, slot, curve, position = free_names(rows, "shard", "slot", "curve", "position")
    ordered = curve_order(stored, dimensions, bits, total, folder, curve)
    placed = with_position(ordered, [F.col(c) for c in (curve, *ties)], folder, position)
    # Whole-number division: row p goes to the shard that holds the p-th of ``total`` equal steps.
    placed = placed.withColumn(shard, F.expr(f"CAST({position} * {shards} DIV {total} AS INT)"))
    first = F.expr(f"({shard} * {total} + {shards - 1}) DIV {shards}")
    return placed.withColumn(slot, F.col(position) - first).select(*rows.columns, shard, slot)


def write_shards(docs: DataFrame, dimensions: list[str], shards: int, ties: list[str], path: str, files: int = 1) -> None:
    """Write ``docs`` to new Parquet folders ``path/shard=N``, sorted along the curve so that file statistics are narrow.

    The folders' name follows ``assign_shards`` if ``docs`` have a column ``shard``.
    """
    placed = assign_shards(docs, dimensions, shards, ties)
    shard, slot = placed.columns[-2:]
    ranged = placed.repartitionByRange(shards * files, shard, slot).sortWithinPartitions(shard, slot)
    ranged.drop(slot).write.partitionBy(shard).parquet(path)
