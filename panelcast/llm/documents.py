"""Document keys, deduplication, annotation joins and materialization of intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.names import unique_column_name
from panelcast.llm.sieve import join_sifted
from panelcast.operators.balance import join_lookup
from panelcast.session import using_settings
from panelcast.sources import files
from panelcast.sources.scratch import materialize, create_scratch_dir, scratch_scope
from panelcast.sources.tables import WriteResult, read_written_table, replace_table

MATERIALIZE_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
SUCCESS_MARKER_PREFIX = "_FINISHED-"


def store(df: DataFrame, **metrics: Column) -> WriteResult:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with using_settings(df.sparkSession, MATERIALIZE_SETTINGS):
        return materialize(df, **metrics)


def _materialize_at(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    with scratch_scope(spark):
        df = build()
        with using_settings(spark, MATERIALIZE_SETTINGS):
            return replace_table(df, path).rows


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build`, then delete its intermediate results."""
    return _materialize_at(spark, f"{create_scratch_dir(spark)}/rows", build)


def load_or_materialize(
    spark: SparkSession, checkpoint_dir: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from `checkpoint_dir`, or build and materialize it there.

    Intermediate results are deleted as in `materialize_with_cleanup`. Each attempt writes to its
    own subdirectory, so nothing in `checkpoint_dir` is overwritten or deleted.
    """
    if completed_attempts := files.list_name_suffixes(
        spark, checkpoint_dir, SUCCESS_MARKER_PREFIX
    ):
        return read_written_table(spark, f"{checkpoint_dir}/{completed_attempts[0]}")
    attempt_id = uuid.uuid4().hex
    df = _materialize_at(spark, f"{checkpoint_dir}/{attempt_id}", build)
    files.touch(spark, f"{checkpoint_dir}/{SUCCESS_MARKER_PREFIX}{attempt_id}")
    return df


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a null-safe join key made of the document id and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once."""
    struct_col = unique_column_name(docs, "_result")
    with_struct = docs.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, keeping the row whose other columns sort first as JSON."""
    rank_col = unique_column_name(docs, "_rank")
    return (
        docs.withColumn(rank_col, F.to_json(F.struct("*").dropFields("text")))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(document_key()).orderBy(rank_col)),
        )
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to annotations whose `document` column holds a `document_key`.

    The annotations are materialized to measure their size. If they can be broadcast, no texts are
    shuffled. If only a filter of their keys can be, just the texts that pass it are shuffled.
    """
    join_key = unique_column_name(docs, "_document")
    annotation_cols = [name for name in annotations_df.columns if name != "document"]
    keyed = docs.withColumn(join_key, document_key()).drop(*annotation_cols)
    lookup = annotations_df.withColumnRenamed("document", join_key)
    with using_settings(docs.sparkSession, MATERIALIZE_SETTINGS):
        return join_lookup(keyed, lookup, [join_key], how, if_large=join_sifted).drop(
            join_key
        )
