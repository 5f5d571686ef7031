"""What the columns of the stored tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.schemas import REQUIRED_COLUMNS, TABLES


def _value_counts(name: str, table: DataFrame) -> DataFrame:
    """Rows of each value of each column, all values as text."""
    values = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            # Adding zero makes the two zeros of floating-point numbers one.
            (F.col(field.name) + F.lit(0.0) if field.dataType.typeName() == "double" else F.col(field.name)).cast("string").alias("value"),
        )
        for field in TABLES[name].fields
    ]
    cells = table.select(F.explode(F.array(*values)).alias("cell")).select("cell.*")
    counts = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return counts.select(F.lit(name).alias("table_name"), "*")


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared type, rows, NULLs and exact distinct values of every column of every table."""
    counts = None
    for name, table in tables.items():
        part = _value_counts(name, table)
        counts = counts.unionByName(part) if counts else part
    found = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )
    declared = [
        (name, place, field.name, field.dataType.simpleString(), (name, field.name) in REQUIRED_COLUMNS)
        for name in tables
        for place, field in enumerate(TABLES[name].fields, 1)
    ]
    spark = found.sparkSession
    columns = spark.createDataFrame(declared, "table_name string, position int, column_name string, data_type string, required boolean")
    described = columns.join(found, ["table_name", "column_name"], "left").fillna(0, ["row_count", "null_rows", "distinct_values"])
    return described.select(*columns.columns, "row_count", "null_rows", "distinct_values")
