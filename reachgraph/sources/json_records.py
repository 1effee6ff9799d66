"""Read and write results as JSON Lines: one object per row, encoded once, with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct, to_json
from pyspark.sql.types import StructType

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in a single ``record`` column."""
    return df.select(to_json(struct("*"), JSON_OPTIONS).alias("record"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder. Reading the files in name order preserves its sort order."""
    df.write.options(**JSON_OPTIONS).json(path)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read each line as a raw ``record`` plus its parsed fields, failing on malformed lines."""
    lines = spark.read.schema("record string").text(path)
    fields = from_json("record", schema, {"mode": "FAILFAST"})
    return lines.select("record", inline(array(fields)))


def export_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back to avoid recomputing it."""
    write_json_records(df, path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")
