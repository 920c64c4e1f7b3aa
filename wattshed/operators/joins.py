"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattshed.functions.time import is_in_dates
from wattshed.session import get_shuffle_partitions

# Maximum size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20

# The equivalent row limit for keys made of a few fixed-width columns, used when the count is known.
BROADCAST_KEYS = 500_000

# A key is salted only if its row count exceeds both this and the average per shuffle partition.
MIN_ROWS_PER_SALT = 10_000

_WORD_BYTES = 8
_KEY_BUCKETS = 2**16

# Salted keys hash to arbitrary partitions, so several small groups balance better than one per partition.
_SALTS_PER_SHARE = 4


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a broadcast row."""
    if isinstance(kind, StringType | BinaryType):
        return _WORD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return _WORD_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType) and isinstance(
        item_bytes := _estimate_value_bytes(value[0], kind.elementType), int
    ):
        return _WORD_BYTES + item_bytes * F.coalesce(F.array_size(value), F.lit(0))
    if isinstance(kind, ArrayType | MapType):
        return _estimate_value_bytes(value.cast("string"), StringType())
    return _WORD_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` to check whether it is small enough to broadcast.

    Spark's own estimate is based on compressed file size and can be far too low.
    """
    row_bytes = _WORD_BYTES + sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in table.schema
    )
    return (table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row per key. ``how`` is 'inner' or 'left'.

    A small table is broadcast to avoid shuffling ``rows``. A larger one is joined with hot keys salted.
    The size check scans the table, so it should be materialized; pass ``fits`` to skip the check if
    the result of ``fits_broadcast`` is already known.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if fits is None:
        fits = fits_broadcast(table)
    if fits:
        return rows.join(F.broadcast(table), list(keys), how)
    return _salted_join(rows, table, list(keys), how)


def key_bucket(*keys: Column | str) -> Column:
    """Hash a key into one of a fixed number of buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))


def find_hot_buckets(rows: DataFrame, bucket: Column) -> dict[int, float]:
    """Map each ``key_bucket`` whose row count exceeds the skew threshold to its ratio to that threshold.

    The threshold is the average row count per shuffle partition, but at least ``MIN_ROWS_PER_SALT``, so
    there are always fewer hot buckets than partitions. Only partial counts are shuffled, not input rows.
    """
    counts = rows.groupBy(bucket.alias("bucket")).count()
    total = counts.agg(F.sum("count")).scalar()
    skew = F.col("count") / F.greatest(
        total / get_shuffle_partitions(rows.sparkSession), F.lit(MIN_ROWS_PER_SALT)
    )
    return dict(counts.filter(skew > 1).select("bucket", skew).collect())


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted in proportion to their skew, replicating the lookup row for each salt.

    The salt is derived from the input partition ID, so even exact duplicates are distributed, and a
    retried task assigns each row the same salt.
    """
    bucket = key_bucket(
        *(F.col(key).cast(rows.schema.toNullable()[key].dataType) for key in keys)
    )
    salt_counts = {
        bucket_id: math.ceil(skew * _SALTS_PER_SHARE)
        for bucket_id, skew in find_hot_buckets(rows, bucket).items()
    }
    # The table is too large to broadcast. The merge hint stops Spark from doing so based on its own estimate.
    if not salt_counts:
        return rows.join(table.hint("merge"), keys, how)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.coalesce(
        F.try_element_at(salt_count_map, bucket.cast("int")), F.lit(1)
    )
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def rows_per_date(rows: DataFrame, day: Column | str) -> dict[date, int]:
    """Collect the row count per date. The result size is bounded by the number of distinct dates."""
    return dict(rows.groupBy(day).count().collect())


def prune_to_candidate_matches(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    date_column: str,
    date_counts: Mapping[date, int],
) -> DataFrame:
    """Prune a large ``target``, without shuffling it, to a superset of the rows whose key is in ``batch``.

    ``date_counts`` is the batch's ``rows_per_date``; other dates are not read. A batch typically has one
    or two dense dates of new rows, plus late-arriving rows across many sparse dates. Keys for the sparse
    dates are broadcast, so a single late reading doesn't pull an entire date partition into the join.
    """
    dates_by_size = sorted(date_counts, key=date_counts.get)
    cumulative_counts = accumulate(date_counts[day] for day in dates_by_size)
    split = sum(total <= BROADCAST_KEYS for total in cumulative_counts)
    is_sparse = is_in_dates(date_column, dates_by_size[:split])
    is_dense = is_in_dates(date_column, dates_by_size[split:])
    matched = target.filter(is_sparse).join(
        F.broadcast(batch.filter(is_sparse).select(*keys)), list(keys), "left_semi"
    )
    return matched.unionByName(target.filter(is_dense))
