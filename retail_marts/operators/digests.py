"""Checksums and order-sensitive digests for detecting changed or reordered records in an export.

The checksum is the sum of all record hashes. The order digest is a polynomial hash: the record at
position i contributes its hash times `BASE ** i`, modulo `PRIME`. No global row numbering is needed.
Each file split is aggregated using local row numbers, and its sum is then multiplied by `BASE` raised
to the split's offset, so the result does not depend on how the files are split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    ifnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from retail_marts.functions.columns import quoted
from retail_marts.sources.csv_export import FILE_ORDER

# The product of two residues fits in a bigint, and BASE is a primitive root, so its powers have a full period.
PRIME, BASE = 2**31 - 1, 48271
# Spark stores the per-partition row number in the lower 33 bits of an ID. Powers are looked up per 5-bit digit.
ROW_BITS, DIGIT_BITS = 33, 5


class Digests(NamedTuple):
    """An export's checksum and order digest. `order` is None if it was not computed."""

    checksum: int
    order: int | None


def record_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*(ifnull(quoted(name), lit("")) for name in columns))


def sum_hashes(hash_col: str) -> Column:
    return F.sum(col(hash_col).cast("decimal(20, 0)")).alias("checksum")


def compute_digests(df: DataFrame, columns: Sequence[str]) -> tuple[int, Digests]:
    """Return the record count and the digests of the given string columns. Collects one row per split."""
    hashed = df.select(record_hash_struct(df, columns).alias("record"))
    splits = [
        sums
        for _, sums in sorted(
            hashed.groupBy("record.split")
            .agg(aggregate_split_hashes("record"))
            .collect()
        )
    ]
    return sum(split.records for split in splits), combine_split_digests(splits)


def record_hash_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the (`split`, `row`, `hash`) struct for `aggregate_split_hashes`, hashing the given string columns.

    `FILE_ORDER` must be contiguous within each split. If the column is missing, partition order is used.
    """
    if FILE_ORDER in df.columns:
        split = struct(f"{FILE_ORDER}.file", f"{FILE_ORDER}.block")
        row_id = col(f"{FILE_ORDER}.row")
    else:
        split = struct(spark_partition_id())
        row_id = monotonically_increasing_id()
    return struct(
        split.alias("split"),
        (row_id % 2**ROW_BITS).alias("row"),
        record_hash(columns).alias("hash"),
    )


def aggregate_split_hashes(record_col: str) -> Column:
    """Aggregate a `record_hash_struct` column into a struct of partial digests for one split."""
    weighted_hash_sql = f"pmod({record_col}.hash, {PRIME}) * ({_mod_pow_sql(f'{record_col}.row')}) % {PRIME}"
    return struct(
        count(record_col).alias("records"),
        F.min(f"{record_col}.row").alias("first_row"),
        sum_hashes(f"{record_col}.hash"),
        expr(f"sum({weighted_hash_sql})").alias("weighted"),
    )


def combine_split_digests(splits: Iterable[Row]) -> Digests:
    """Combine `aggregate_split_hashes` results, given in file order, into the digests of the whole export."""
    checksum = order_digest = offset = 0
    for split in splits:
        checksum += int(split.checksum)
        order_digest = (
            order_digest + split.weighted * pow(BASE, offset - split.first_row, PRIME)
        ) % PRIME
        offset += split.records
    return Digests(checksum, order_digest)


def _mod_pow_sql(exponent: str) -> str:
    """Build SQL for `BASE ** exponent` modulo `PRIME`. The exponent must be below `2 ** ROW_BITS`."""

    def power_lookup_sql(shift: int) -> str:
        powers = ", ".join(
            f"{pow(BASE, digit << shift, PRIME)}L" for digit in range(2**DIGIT_BITS)
        )
        return f"array({powers})[int(shiftright({exponent}, {shift}) & {2**DIGIT_BITS - 1})]"

    return reduce(
        lambda acc, term: f"{acc} * {term} % {PRIME}",
        map(power_lookup_sql, range(0, ROW_BITS, DIGIT_BITS)),
    )
