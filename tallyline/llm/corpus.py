"""Corpus table access and conventions shared by all document operators.

Operators require an integer ``doc_id`` and a ``text``, with null text treated as empty. Other
columns may have any name: they pass through unchanged unless an output column replaces them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import table_path

TEXT = "coalesce(text, '')"

# Distinguishes documents even with duplicate or null ids, and sorts by id first. Nulls inside a
# struct compare equal, so this is a null-safe join key. It is cast to the type it has once
# stored; otherwise a join with a stored key would add an implicit cast and reshuffle the texts.
DOCUMENT_KEY = f"CAST(struct(doc_id, xxhash64({TEXT})) AS struct<doc_id: bigint, text_hash: bigint>)"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def pack_row(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct alongside ``working_columns`` to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *working_columns)


def unpack_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_row`, with ``added_columns`` replacing by name or appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name: F.col(name) for name in added_columns}).values()
    )
