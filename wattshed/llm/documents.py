"""Helpers for document keys, text columns and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.joins import lookup_join
from wattshed.session import setting
from wattshed.workspace import materialize

DOC_KEY_FIELD = "doc struct<doc_id: bigint, digest: bigint>"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build the ``doc`` join key, which sorts by id and uses a text hash to disambiguate null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and sanitized ``text`` of each row."""
    return docs.select(document_key(), sanitized_text())


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc`` key is not in ``excluded_df`` (an anti join).

    The text is shuffled only if the excluded key set is measured to be too large to broadcast.
    """
    excluded_keys_df = stored(
        excluded_df.select("doc", F.lit(True).alias("unwanted")).distinct()
    )
    return (
        lookup_join(wrap_rows(docs), excluded_keys_df, ["doc"], how="left")
        .filter("unwanted IS NULL")
        .select("row.*")
    )


def unwrap_with_text(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` (if present) where ``new_text`` is not null."""
    row_schema = wrapped_df.schema["row"].dataType
    updated_row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length("new_text").cast(row_schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("new_text").isNull(), F.col("row")).otherwise(updated_row)
    return (
        wrapped_df.select("row", new_text.alias("new_text"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, cleaning up its shuffle files immediately."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)
