"""Bloom filters as small tables, built and read with SQL functions.

A filter is a table of 4 KB bitmaps keyed by their number. Its size follows
the number of rows up to ``MAX_BITS`` (128 MB), so it may be broadcast; past
that it lets more rows through by mistake, never fewer by right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per row, which keeps false hits near one in a hundred.
BITS_PER_ROW = 16
#: Largest filter: 2^30 bits are 128 MB.
MAX_BITS = 1 << 30
_CHUNK = 15


def filter_bits(rows: int) -> int:
    """The filter size for ``rows`` rows: a power of two."""
    return min(MAX_BITS, 1 << max(_CHUNK, (max(1, rows) * BITS_PER_ROW - 1).bit_length()))


def _positions(hashed: Column, bits: int) -> tuple[Column, Column]:
    return hashed.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(hashed, 32).bitwiseAND(F.lit(bits - 1))


def _bitmaps(positions: DataFrame) -> DataFrame:
    return positions.groupBy(F.shiftright("_bit", _CHUNK).alias("_map")).agg(
        F.bitmap_construct_agg(F.col("_bit").bitwiseAND(F.lit((1 << _CHUNK) - 1))).alias("_bits")
    )


def filter_of(hashes: DataFrame, name: str, bits: int) -> DataFrame:
    """A filter that holds every value of the long column ``name``."""
    return _bitmaps(hashes.select(F.explode(F.array(*_positions(F.col(name), bits))).alias("_bit")))


def filter_of_repeated(hashes: DataFrame, name: str, bits: int) -> DataFrame:
    """A filter that holds every value that the long column ``name`` has more than once.

    The first pass counts how many rows hit each bit (combined before the
    shuffle); bits hit at least twice make the second filter.
    """
    hits = hashes.select(F.explode(F.array(*_positions(F.col(name), bits))).alias("_bit")).groupBy("_bit").agg(F.count(F.lit(1)).alias("_hits"))
    return _bitmaps(hits.where(F.col("_hits") > 1))


def might_hold(rows: DataFrame, name: str, held: DataFrame, bits: int, flag: str) -> DataFrame:
    """Add the boolean ``flag``: false only where the filter surely lacks the value of column ``name``."""
    found = F.lit(True)
    for i, position in enumerate(_positions(F.col(name), bits)):
        maps = held.select(F.col("_map").alias(f"_map{i}"), F.col("_bits").alias(f"_bits{i}"))
        rows = rows.withColumn(f"_at{i}", position)
        rows = rows.join(F.broadcast(maps), F.shiftright(f"_at{i}", _CHUNK) == F.col(f"_map{i}"), "left")
        inner = F.col(f"_at{i}").bitwiseAND(F.lit((1 << _CHUNK) - 1))
        byte = F.conv(F.hex(F.substring(F.col(f"_bits{i}"), (F.shiftright(inner, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found = found & (F.call_function("getbit", byte, inner.bitwiseAND(F.lit(7)).cast("int")) == 1)
    return rows.withColumn(flag, F.coalesce(found, F.lit(False))).drop(*[f"{c}{i}" for i in range(2) for c in ("_map", "_bits", "_at")])
