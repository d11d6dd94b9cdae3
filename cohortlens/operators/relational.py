"""Relational building blocks with bag or set semantics made explicit.

Every grouping in the request only removes duplicates, and every union removes them
too, so these helpers spell out which columns a deduplication compares and where a
semi join replaces a join followed by a deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dedupe_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of exactly ``columns``; NULLs group together."""
    return df.select(*columns).distinct()


def dedupe_hidden_key(df: DataFrame, columns: list[str], hidden: str) -> DataFrame:
    """Group by ``columns`` plus ``hidden`` and output only ``columns``.

    Rows equal in ``columns`` but different in ``hidden`` stay repeated.
    """
    return df.select(*columns, hidden).distinct().drop(hidden)


def union_distinct(*branches: DataFrame) -> DataFrame:
    """Distinct union of branches with the same column names, matched by name."""
    return reduce(DataFrame.unionByName, branches).distinct()


def union_positional(*branches: DataFrame) -> DataFrame:
    """Distinct union by position: the first branch names the columns, types widen."""
    return reduce(DataFrame.union, branches).distinct()


def hash_sum(hashes: Column) -> Column:
    """Exact sum of 64-bit hashes, which tells one bag of rows from another in any order.

    Each hash is summed in three parts, which stay within a long for 2**41 rows; summing decimals
    would make an object for every row.
    """
    low = F.lit(2 ** 22 - 1)
    parts = {44: F.shiftright(hashes, 44), 22: F.shiftright(hashes, 22).bitwiseAND(low), 0: hashes.bitwiseAND(low)}
    sums = [F.sum(part).cast("decimal(20,0)") * F.lit(2 ** bits).cast("decimal(15,0)") for bits, part in parts.items()]
    return (sums[0] + sums[1] + sums[2]).cast("decimal(38,0)")


def null_column(name: str, dtype: T.DataType | str) -> Column:
    """A typed NULL column, so union branches line up and files can be written."""
    return F.lit(None).cast(dtype).alias(name)


def with_parameter(df: DataFrame, name: str, value: object) -> DataFrame:
    """Stamp a run parameter on each row, replacing any column of that name in place."""
    if name in df.columns:
        return df.select(*[F.lit(value).alias(c) if c == name else F.col(c) for c in df.columns])
    return df.withColumn(name, F.lit(value))


def project_star(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner equi-join keeping every column of ``left`` and none of ``right``."""
    joined = left.alias("l").join(right.select(on).alias("r"),
                                  F.col(f"l.{on}") == F.col(f"r.{on}"), "inner")
    return joined.select("l.*")


def key_side(keys: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """The side of a join that holds the persons or visits of a cohort, one row for each.

    ``broadcast=True`` (a proven bound on its size) broadcasts it. Otherwise both sides are
    shuffled, and Spark may drop event rows before that by a Bloom filter of the keys. It does so
    only for a side with a comparison in it, so this adds one that every non-null id passes.
    """
    if broadcast:
        return F.broadcast(keys)
    if isinstance(keys.schema[key].dataType, T.LongType):
        return keys.where(F.col(key) >= F.lit(-2 ** 63))
    return keys


def restrict(df: DataFrame, keys: DataFrame, on: str | list[str],
             key_column: str | None = None, broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``; NULL keys never match.

    Written as an inner join with the distinct keys, which keeps the bag of ``df`` rows
    exactly as a semi join would. Unlike a semi join, Catalyst does not push it below an
    earlier join, so a selective broadcast join (a code set) still runs first and only
    its output is shuffled. The key side's partial aggregation runs before its shuffle,
    and its output is already partitioned for the join. ``broadcast=True`` broadcasts the
    keys; pass it only when their size is proven small.
    """
    if key_column is not None and isinstance(on, str):
        keys = keys.select(F.col(key_column).alias(on))
    cols = [on] if isinstance(on, str) else list(on)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    keys = keys.select(*cols).where(present).distinct()
    return df.join(key_side(keys, cols[0], broadcast), cols, "inner").select(*df.columns)


DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# Largest estimated in-memory size of one broadcast side. Every executor holds a copy,
# so this stays far below executor memory (and below Spark's hard 8 GB limit).
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Estimated size of a row of at most three fixed-width columns (ids, dates, counts),
# the shape of every key set derived from a cohort.
KEY_ROW_BYTES = 32


def row_bytes(df: DataFrame) -> Column:
    """Estimated in-memory size of each row of ``df`` as Spark stores it.

    A null bitmap, one 8-byte slot per column, and the text or bytes of variable-length
    columns rounded up to whole 8-byte words. Nested columns count through their
    serialised JSON, which is an upper bound on their binary size.
    """
    fields = df.schema.fields
    size = F.lit(8 * ((len(fields) + 63) // 64) + 8 * len(fields)).cast("bigint")
    for field in fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            data = F.octet_length(col)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            data = F.octet_length(F.to_json(col))
        else:
            continue
        size = size + F.coalesce(F.ceil(data / F.lit(8)) * F.lit(8), F.lit(0)).cast("bigint")
    return size


def all_fit_broadcast(frames: list[DataFrame],
                      max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """Whether every DataFrame has at most ``max_rows`` rows and ``max_bytes`` estimated
    bytes (see :func:`row_bytes`), checked in one job.

    Each frame is read only up to ``max_rows + 1`` rows, so the check itself is bounded
    however large a frame turns out to be.
    """
    sizes = [df.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes"))
             for df in frames]
    return all(row["rows"] <= max_rows and row["bytes"] <= max_bytes
               for row in reduce(DataFrame.union, sizes).collect())


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` estimated bytes."""
    return all_fit_broadcast([df], max_rows, max_bytes)


def keys_fit_broadcast(rows: int, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """Whether a key set of at most ``rows`` fixed-width rows may be broadcast."""
    return rows <= max_rows and rows * KEY_ROW_BYTES <= max_bytes


def small_side(df: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The small side of a join, hinted for broadcast only when its size is proven.

    ``broadcast=True`` means the caller has already checked the size (a study checks
    its code sets once); ``None`` checks it here with :func:`fits_broadcast`, by rows
    and by estimated bytes. Otherwise the plain DataFrame is returned and adaptive
    execution picks the join from runtime sizes.
    """
    if broadcast is None:
        broadcast = fits_broadcast(df)
    return F.broadcast(df) if broadcast else df


def on_or_after_first(events: DataFrame, first_dates: DataFrame, date_column: str,
                      broadcast: bool = False) -> DataFrame:
    """Events dated on or after their person's first date; NULL dates never qualify.

    ``first_dates`` has one row per person (``person_id``, ``first_date``). Being on or
    after any of a person's dates is the same as being on or after the earliest, so
    the range join becomes an equi-join on person plus a filter.
    """
    joined = events.join(key_side(first_dates, "person_id", broadcast), "person_id", "inner")
    return joined.where(F.col(date_column) >= F.col("first_date")).select(*events.columns)
