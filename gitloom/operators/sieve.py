"""Rows that cannot match a long list of ids are told apart before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of a sieve for each of its ids, and bits of the largest one (32 MB).
BITS_PER_ID = 16
MOST_BITS = 1 << 28


def sieved(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``possible``: false where ``column`` is surely none of ``ids`` (one column).

    An exact join shuffles whole rows. This first look needs two to four bytes for each id,
    in bitmaps that are broadcast, and lets one in sixteen others through at most; so only
    the rows that matter are left to join. Beyond ``MOST_BITS`` it lets more through.
    """
    ids = ids.toDF("_id").select(F.col("_id").try_cast(rows.schema[column].dataType)).toDF("_id").where("_id is not null")
    bits = min(MOST_BITS, max(1 << 15, 1 << (ids.count() * BITS_PER_ID).bit_length()))

    def bit(value: str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits)) + 1

    bitmaps = ids.groupBy(F.bitmap_bucket_number(bit("_id")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit("_id"))).alias("_bitmap")
    )
    place = F.bitmap_bit_position(bit(column))
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.col(column).isNotNull() & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return (
        rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit(column)) == F.col("_bucket"), "left")
        .withColumn("possible", F.coalesce(found, F.lit(False)))
        .drop("_bucket", "_bitmap")
    )
