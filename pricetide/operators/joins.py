"""Join helpers that handle skewed keys and inputs of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    last,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from pricetide.sources.scratch import checkpoint

# Broadcast size limits, measured as compressed files and as plain text respectively.
BROADCAST_FILE_LIMIT_BYTES = 10 * 1024 * 1024
BROADCAST_TEXT_LIMIT_BYTES = 64 * 1024 * 1024
# Maximum number of rows in the Bloom filter table, each holding one 64-bit word.
BLOOM_FILTER_WORDS = 2**20


def broadcast_table_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_FILE_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored table if its total file size is within the limit.

    A small lookup table has few join keys, so shuffling the large side on them would cause heavy
    skew. Above the limit, the join falls back to a regular shuffle join.
    """
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(table) if size_bytes <= limit_bytes else table


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_TEXT_LIMIT_BYTES
) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is within the limit.

    Spark cannot predict an aggregate's size and would shuffle the large side before it is known.
    Above the limit, the join falls back to a regular shuffle join.
    """
    checkpointed_df = checkpoint(rows)
    (size_bytes,) = checkpointed_df.agg(
        F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return (
        broadcast(checkpointed_df)
        if (size_bytes or 0) <= limit_bytes
        else checkpointed_df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from the left side.

    Also useful for joining rows to their own aggregate. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution splits a skewed key only if both sides are shuffled.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_bloom_filter_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for rows whose key is in ``lookup_df``, with possible false positives.

    ``rows`` is not shuffled. The Bloom filter has a bounded size, so additional keys only raise the
    false positive rate. The key columns must have the same data types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), BLOOM_FILTER_WORDS).alias("_word")
    bit_index = pmod(key_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter_df = checkpoint(
        lookup_df.groupBy(word_index).agg(bit_or(mask).alias("_marks"))
    )
    joined_df = rows.select("*", word_index).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    might_contain = coalesce(bit_get("_marks", bit_index) == 1, lit(False))
    return joined_df.select(*rows.columns, might_contain.alias(flag_col))


def latest_snapshot(
    rows: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the latest date, either overall or per group if ``by`` is given."""
    dated_df = rows.filter(col(date_col).isNotNull())
    max_dates_df = dated_df.groupBy(*by).agg(F.max(date_col).alias(date_col))
    if not by:
        return dated_df.filter(col(date_col) == max_dates_df.scalar())
    return join_null_safe(
        dated_df, broadcast_if_small(max_dates_df), [*by, date_col], "left_semi"
    )


def join_as_of(
    rows: DataFrame, history_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the latest ``value_col`` from ``history_df`` for each row's key, on or before its date.

    Both sides must first be aggregated to one row per key and date. Each window partition is then
    bounded by the number of dates, and a single sort replaces a range join.
    """
    timeline_df = history_df.select(key, date_col, value_col).unionByName(
        rows.withColumn("_is_wanted", lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(date_col)
    filled_df = timeline_df.withColumn(
        value_col, last(value_col, ignorenulls=True).over(window)
    )
    return filled_df.filter("_is_wanted").select(*rows.columns, value_col)
