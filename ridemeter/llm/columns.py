"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.operators.evaluation import with_pushdown_barrier


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split on each ASCII whitespace character, keeping empty strings."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def document_key() -> Column:
    """Build a non-null composite key from the document id and text.

    The key sorts by id with nulls last, and breaks ties by text hash.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = with_pushdown_barrier(df, temp_col, struct_expr)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
