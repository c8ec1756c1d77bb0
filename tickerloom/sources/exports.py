"""Exports for downstream systems: CSV for spreadsheets, JSON Lines for vector stores."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from tickerloom.sources.files import read_files, write_files
from tickerloom.sources.schemas import VECTOR_RECORD


def export_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header row.

    Nulls and empty strings are both written as empty fields, and nested values are serialized as
    JSON. Duplicate column names are suffixed with their 1-based position.
    """
    name_counts = Counter(name.lower() for name in df.columns)
    output_names, output_cols = [], []
    for index, field in enumerate(df.schema):
        is_duplicate = name_counts[field.name.lower()] > 1
        output_names.append(f"{field.name}_{index + 1}" if is_duplicate else field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        string_col = (
            to_json(f"c{index}") if is_nested else col(f"c{index}").cast("string")
        )
        output_cols.append(nullif(string_col, lit("")))
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(output_names))))
    write_files(renamed_df.select(output_cols).toDF(*output_names), path, "csv")


def export_vector_records(chunks_df: DataFrame, path: str) -> None:
    """Write chunks that have an embedding as JSON Lines with `id`, `values` and `metadata`."""
    records_df = chunks_df.filter(col("embedding").isNotNull()).select(
        col("chunk_id").alias("id"),
        col("embedding").alias("values"),
        struct(*VECTOR_RECORD["metadata"].dataType.names).alias("metadata"),
    )
    write_files(records_df, path, "json")


def read_vector_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported vector records and restore the collection's column names."""
    return read_files(spark, path, VECTOR_RECORD, "json").select(
        col("id").alias("chunk_id"), col("values").alias("embedding"), "metadata.*"
    )
