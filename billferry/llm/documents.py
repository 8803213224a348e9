"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.operators.picking import first_per_key


def text_of(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string and invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_to_bytes(column: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the value's SHA-256 hash, for use as a compact shuffle key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that tolerates null or duplicate ids."""
    return digest(
        F.concat(F.concat_ws("", "doc_id", F.lit(":")).cast("binary"), text_to_bytes())
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column with the same name."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return distinct (text, label) rows for at most ``max_rows`` documents labelled 0 or 1.

    Sampling depends only on the ids, so it is deterministic. Other labels and null ids are ignored.
    If an id has multiple texts, the one that sorts first is used. Only the sampled ids are broadcast.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_rows)
    texts = docs.select("doc_id", text_of().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        first_per_key(texts, ["doc_id", "label"], "text")
        .select("text", "label")
        .distinct()
    )
