"""Read the input tables of a folder, one Parquet data set per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.functions.numeric import nan_to_null
from climate_spark.schema import MEASURES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet data set ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def measures_without_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every measure column the frame has."""
    present = {m: nan_to_null(m) for m in MEASURES if m in df.columns}
    return df.withColumns(present) if present else df


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """weather_master with NaN measures as NULL."""
    return measures_without_nan(read_table(spark, folder, "weather_master"))


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """observations as landed (NaN kept)."""
    return read_table(spark, folder, "observations")


def daily_rows(master: DataFrame) -> DataFrame:
    """Master rows usable by the reports: NaN as NULL, city and date present,
    with calendar ``year`` and ``month`` columns added."""
    return (
        measures_without_nan(master)
        .where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .withColumns({"year": F.year("date"), "month": F.month("date")})
    )
