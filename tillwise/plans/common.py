"""Default dates and input helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise.operators.sales import filter_valid_sales
from tillwise.runtime import union_all
from tillwise.sources.csv_files import read_lines
from tillwise.sources.warehouse import Warehouse

# Results are stamped with the run date and replace published rows dated on or after the cutoff.
# Both defaults are fixed so that jobs are reproducible; the CLI uses today as the run date.
RUN_DATE = date(2011, 12, 14)
CUTOFF_DATE = date(2011, 12, 1)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the warehouse at ``data_dir``."""
    return Warehouse(spark, data_dir).read(table)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table and filter it to valid sales."""
    return filter_valid_sales(read_table(spark, data_dir, "fact_ventas"))


def read_export_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    """Read raw CSV lines from ``csv_folder`` if given, otherwise from the ``csv_lines`` table."""
    return (
        read_lines(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "csv_lines")
    )


def open_model_store(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    """Open the warehouse that trained models are saved to.

    If ``target`` is given, it is initialized with the input's models, as it is for scoring.
    """
    return Warehouse(spark, data_dir).copy_to(target) if target else Warehouse(spark)


def count_table_rows(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Read each table and return its ``row_count``, or 0 if the table does not exist."""
    return union_all(
        warehouse.read_or_empty(table).agg(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )
