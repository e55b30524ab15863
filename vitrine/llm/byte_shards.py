"""Shards of near-equal bytes by histogram sort, in DataFrame operations only.

Rows are ordered by hashes of their group, then of their unit.  The driver
searches the borders between shards in that order: each round counts the exact
bytes between evenly spaced probes around every open border and narrows it to
one interval, until the bytes below it are close enough to their target.

Shards are dealt to tasks in parts: ranges of keys, and inside a group larger
than a part ranges of its units.  The rows of every part are counted from the
keys alone, so the first slot of each part is known before the rows move, once,
and they are numbered on the way to wherever the result is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

SPAN_BITS = 62
PROBE_BITS = 10
KEYS = ("k0", "k1")
#: Bytes that one task sorts.
PART_BYTES = 128 << 20
PART = ("shard", "range", "large", "piece")


def _hashed(column: Column) -> Column:
    """A hash from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - SPAN_BITS)


def _cells(keyed: DataFrame, brackets: list[tuple]) -> dict[tuple, list]:
    """For each bracket (key prefix, low, bits, bytes below) its non-empty cells, in order.

    A cell has its place, its bytes and its least and greatest key.
    """
    cell = F.lit(None)
    for n, (prefix, low, bits, _) in enumerate(brackets):
        key = F.col(KEYS[len(prefix)])
        inside = key.between(low, low + (1 << bits) - 1)
        for name, value in zip(KEYS, prefix, strict=False):
            inside &= F.col(name) == value
        place = F.shiftright(key - low, max(0, bits - PROBE_BITS))
        cell = F.when(inside, F.struct(F.lit(n).alias("n"), place.alias("place"))).otherwise(cell)
    keys = F.struct(*KEYS)
    sums = (
        keyed.select(cell.alias("cell"), "size", keys.alias("key"))
        .where("cell is not null")
        .groupBy("cell")
        .agg(F.sum("size").alias("bytes"), F.min("key").alias("least"), F.max("key").alias("greatest"))
    )
    out: dict[tuple, list] = {b: [] for b in brackets}
    for row in sorted(sums.collect()):
        out[brackets[row.cell.n]].append((row.cell.place, row.bytes, tuple(row.least), tuple(row.greatest)))
    return out


def shard_borders(keyed: DataFrame, shards: int, tolerance: float) -> list[tuple[int, ...]]:
    """The smallest key of each shard but the first, as tuples of one or two keys.

    `keyed` has size and both keys.  The driver receives at most 2^PROBE_BITS
    sums per border and round.  A border is settled as soon as the bytes below it
    are within `tolerance` of a shard's share, which leaves groups whole where
    that is possible; otherwise it goes on into the group, and in the end to the
    nearest border between two units.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    targets = {i: total * i / shards for i in range(1, shards)} if total else {}
    searching = dict.fromkeys(targets, ((), 0, SPAN_BITS, 0))
    borders: list[tuple[int, ...]] = []
    while searching:
        cells = _cells(keyed, sorted(set(searching.values())))
        for i, bracket in list(searching.items()):
            prefix, low, bits, below = bracket
            for place, size, least, greatest in cells[bracket]:
                if below + size >= targets[i]:
                    break
                below += size
            level, step_bits = len(prefix), max(0, bits - PROBE_BITS)
            start = low + (place << step_bits)
            short, over = targets[i] - below, below + size - targets[i]
            if min(short, over) <= slack or least == greatest:
                after = (*greatest[:-1], greatest[-1] + 1) if least == greatest else (*prefix, start + (1 << step_bits))
                borders.append(least if short <= over else after)
                del searching[i]
            elif least[level] == greatest[level]:
                searching[i] = ((*prefix, least[level]), 0, SPAN_BITS, below)
            else:
                searching[i] = (prefix, start, step_bits, below)
    return sorted(borders)


def shard_by_bytes(
    rows: DataFrame, size: Column, group: Column, unit: Column, shards: int = 24, tolerance: float = 0.002
) -> DataFrame:
    """The rows with the columns shard (0 to shards - 1) and slot (0, 1, 2... within the shard).

    The sums of `size` are near equal over the shards; rows of one `group` follow
    each other and share a shard unless a border has to cut them.  Rows equal in
    both group and `unit` always share a shard, in any order.  Null groups and
    units are values like others; an empty input gives an empty result.  Columns
    of the input named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    keyed = rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"), _hashed(group).alias("k0"), _hashed(unit).alias("k1"))
    keys = stored(keyed.select("size", *KEYS), "shard-keys")
    borders = shard_borders(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    # Fewer rows than there are parts, so it always fits a broadcast.
    large = keys.groupBy("k0").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > PART_BYTES)
    large = stored(large.select("k0", F.ceil(F.col("bytes") / PART_BYTES).alias("pieces")), "large-groups")

    def dealt(keyed: DataFrame) -> DataFrame:
        """The rows with the columns of PART."""
        shard = F.lit(0)
        for border in borders:
            least = F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(KEYS, (*border, 0), strict=False)))
            shard = shard + (F.struct(*KEYS) >= least).cast("int")
        range_bits = (total // PART_BYTES).bit_length()
        own_piece = F.floor(F.col("k1") / 2.0**SPAN_BITS * F.col("pieces"))
        return keyed.join(F.broadcast(large), "k0", "left").select(
            *keyed.columns,
            shard.alias("shard"),
            F.shiftright("k0", SPAN_BITS - range_bits).alias("range"),
            F.when(F.col("pieces").isNotNull(), F.col("k0")).otherwise(-1).alias("large"),
            F.coalesce(own_piece, F.lit(0)).cast("long").alias("piece"),
        )

    counts = dealt(keys).groupBy(*PART).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy(*PART[1:]).rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.select(*PART, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "shard-parts")
    within = F.row_number().over(Window.partitionBy(*PART).orderBy(*KEYS)) - 1
    # A row per task, so it always fits a broadcast.
    placed = dealt(keyed).withColumn("within", within).join(F.broadcast(firsts), list(PART))
    return placed.select("row.*", "shard", (F.col("first") + F.col("within")).cast("long").alias("slot"))
