"""The staged extract: one row of text fields per JSON record already read from deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.config import SOURCE_FIELDS

# Text columns of a staged row besides the nine source fields.
STAGED_EXTRA = ("channel",)
LINEAGE = ("_source_file", "_source_line", "_extracted_at")


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform_staged(df: DataFrame) -> DataFrame:
    """Select the staged columns in a fixed order; a field absent from the input reads as null."""
    present = set(df.columns)

    def pick(name: str, dtype: str) -> F.Column:
        if name in present:
            return F.col(name).cast(dtype).alias(name)
        return F.lit(None).cast(dtype).alias(name)

    cols = [pick(c, "string") for c in SOURCE_FIELDS + STAGED_EXTRA]
    cols += [pick("_source_file", "string"), pick("_source_line", "long"), pick("_extracted_at", "string")]
    return df.select(*cols)


def read_staged_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged extract written as Parquet (all fields text, plus lineage)."""
    return conform_staged(spark.read.parquet(path))
