"""Queries for the raw data explorer: top rows, pagination, text search and sampling for charts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns, text_columns
from sideline.functions.splits import key_digest
from sideline.operators.joins import join_null_safe
from sideline.operators.ordering import with_row_number, top_k_per_group

MAX_TOP_K_ROWS = 1_000


def get_top_rows(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a leading 1-based row number ``place``.

    A small ``n`` uses a per-partition top-k. A large ``n`` uses distributed row numbering.
    """
    if n <= MAX_TOP_K_ROWS:
        top_df = df.orderBy(*order_by).limit(n)
        numbered_df = top_df.withColumn(
            "place", F.row_number().over(Window.orderBy(*order_by))
        )
    else:
        numbered_df = with_row_number(df, order_by).filter(F.col("place") <= n)
    return numbered_df.select(F.col("place").cast("bigint"), *columns(df.columns))


def get_page(
    df: DataFrame,
    order_by: Sequence[Column],
    where: Column | str = "true",
    page: int = 1,
    page_size: int = 25,
) -> DataFrame:
    """Return one page of filtered rows, with row number ``place`` and total count ``n_matches``.

    ``order_by`` should break all ties between distinct rows, or pages may overlap.
    """
    if page < 1 or page_size < 1:
        raise ValueError(
            f"Pages and their size count from 1, unlike {page} and {page_size}."
        )
    filtered_df = df.filter(where)
    return (
        get_top_rows(filtered_df, order_by, page * page_size)
        .filter(F.col("place") > (page - 1) * page_size)
        .withColumn("n_matches", filtered_df.agg(F.count("*")).scalar())
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column], page_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add the row number ``place`` and ``page_no``, both starting at 1 within each ``by`` group."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one row, not {page_size}.")
    numbered_df = with_row_number(df, order_by, by)
    return numbered_df.withColumn("page_no", F.expr(f"(place - 1) div {page_size} + 1"))


def build_page_index(pages_df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Return the row count and the first and last sort keys of each page from :func:`paginate`."""
    return pages_df.groupBy("page_no").agg(
        F.count("*").cast("int").alias("n_rows"),
        *[F.min_by(column(key), "place").alias(f"first_{key}") for key in sort_keys],
        *[F.max_by(column(key), "place").alias(f"last_{key}") for key in sort_keys],
    )


def search(df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return the rows where every word occurs in some string column, ignoring ASCII case.

    Adds ``matched_columns``, the sorted names of the columns that contain at least one word.
    """
    if isinstance(words, str) or not words:
        raise ValueError(f"Give a list of words to search for, not {words!r}.")
    string_cols = sorted(text_columns(df))
    patterns = [f"(?i:{re.escape(word)})" for word in words]
    # Searching the concatenated columns is cheaper than searching each one. The separator occurs
    # in no search word, so a match cannot span columns.
    separator = next(chr(code) for code in count() if chr(code) not in "".join(words))
    for pattern in patterns:
        df = df.filter(F.concat_ws(separator, *columns(string_cols)).rlike(pattern))
    matched_cols = [
        F.when(column(name).rlike("|".join(patterns)), name) for name in string_cols
    ]
    return df.withColumn("matched_columns", F.concat_ws(",", *matched_cols))


def stratified_sample(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: str = "chart"
) -> DataFrame:
    """Deterministically sample up to ``size`` rows per group by hashing the unique ``key``.

    Adds the sampling weight ``stands_for``, the number of rows that each sampled row represents.
    """
    hashed_df = df.withColumn("_lot", key_digest(key, seed))
    sampled_df = top_k_per_group(hashed_df, by, columns(["_lot", key]), size, "_place")
    weights_df = df.groupBy(*columns(by)).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("stands_for")
    )
    return join_null_safe(sampled_df.drop("_lot", "_place"), weights_df, by)
