"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from ticklake.sources.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text().cast("binary")


def normalised_words() -> Column:
    """Normalise the text to lowercase letter sequences separated by spaces, or an empty string if it has no letters."""
    return when(
        text().rlike(r"\p{L}"), regexp_replace(lower(text()), r"[^\p{L}\p{M} ]+", " ")
    ).otherwise("")


def row_key() -> Column:
    """Build a non-null key from the ID and text hash. Only exact duplicates share it, even with null or reused IDs."""
    return struct(col("doc_id").alias("doc_id"), xxhash64(text()).alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ID modulo ``num_folds`` equals ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``join_key`` to the unique first column of ``lookup_df``, adding its other columns (null if unmatched).

    The lookup table is materialized first. This gives Spark accurate size statistics and leaves a plain shuffle on
    both sides of the join, which adaptive query execution needs to split a skewed key across tasks.
    """
    key_col = unique_column_name(df, "lookup_key")
    value_cols = lookup_df.columns[1:]
    keyed_df = df.withColumn(key_col, join_key).drop(*value_cols)
    return keyed_df.join(
        materialize(lookup_df.toDF(key_col, *value_cols)), key_col, "left"
    ).drop(key_col)
