"""Readers for the population tables kept as Parquet in a data folder.

``padron`` holds every line of every yearly file and revision file as it was
delivered; the helpers here select the yearly files (``poblacion<yr>.csv``) that
the audit jobs work on. Selections are plain column predicates, so they reach
the Parquet scan as pushed filters and prune row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PADRON_KEY = ("provincia", "municipio", "sexo")
CATEGORIES = ("Ambos sexos", "Hombres", "Mujeres")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def yearly_file_name(year: int) -> str:
    """File name of a year's main delivery."""
    return f"poblacion{int(year)}.csv"


def is_yearly_file() -> Column:
    """True for lines of a main yearly file, false for revision files."""
    return F.col("fichero") == F.concat(F.lit("poblacion"), F.col("yr").cast("string"), F.lit(".csv"))


def yearly_file(padron: DataFrame, year: int) -> DataFrame:
    """Lines delivered in the main file of one year (revisions excluded)."""
    return padron.filter(F.col("fichero") == yearly_file_name(year))


def yearly_files(padron: DataFrame) -> DataFrame:
    """Lines of every main yearly file (revisions excluded)."""
    return padron.filter(is_yearly_file())


def padron_years(padron: DataFrame) -> list[int]:
    """The distinct years of a lines table, ascending (a small aggregate: one row per year)."""
    return [r[0] for r in padron.select("yr").distinct().orderBy("yr").collect()]
