"""Joins on grouping keys, where keys may be null and either side may be large."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns, text_columns

BROADCAST_BYTES = 32 * 2**20
# Any key outside the N most frequent accounts for less than 1/N of the rows.
MAX_SALTED_KEYS = 100_000
ROWS_PER_SALT = 100


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of numeric, date and string data."""
    fixed_bytes = F.lit(8 * (len(df.columns) + 2)).cast("bigint")
    string_bytes = [
        F.coalesce(F.octet_length(column(name)), F.lit(0)) for name in text_columns(df)
    ]
    return F.coalesce(F.sum(reduce(operator.add, string_bytes, fixed_bytes)), F.lit(0))


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small DataFrame, estimating its size unless ``n_bytes`` is given.

    A larger DataFrame is left to a shuffle join, where adaptive query execution splits hot keys.
    """
    if n_bytes is None:
        n_bytes = df.agg(estimate_size_in_bytes(df)).first()[0]
    return F.broadcast(df) if n_bytes <= BROADCAST_BYTES else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str] = (),
    how: str = "inner",
    n_bytes: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table by broadcast if it is small, else via ``join_salted`` (batch only)."""
    if n_bytes is None:
        n_bytes = lookup.agg(estimate_size_in_bytes(lookup)).first()[0]
    if n_bytes <= BROADCAST_BYTES or df.isStreaming:
        return df.join(broadcast_if_small(lookup, n_bytes), list(on), how)
    return join_salted(df, lookup, on, salt_by, how, keys)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str] = (),
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join so that no key of ``df``, including null, overloads one task.

    Rows with a hot key are salted by the hash of ``salt_by``, or by their input partition id if it
    is empty, and the matching lookup row is replicated for each salt. This does not rely on
    adaptive query execution. Counting the keys takes an extra scan, of ``keys`` if that cheaper
    source is given and of ``df`` otherwise.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*columns(on))
    hot_keys = F.broadcast(
        (df if keys is None else keys)
        .groupBy(key_hash.alias("_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            "_key",
            f"least(ceil(count / {ROWS_PER_SALT}), {4 * n_partitions}) AS _salts",
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    salt_source = F.xxhash64(*salt_by) if salt_by else F.spark_partition_id()
    salted_df = add_salt(df, F.pmod(salt_source, n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join in which null keys match, as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, prepending a ``table_name`` column that identifies the source."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
