"""Conform DataFrames to a table's declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from adtally.schemas import Schema


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select exactly the schema's columns and cast them to its types.

    Missing columns are filled with their SQL expression from ``defaults``, or null if there is none.
    Nulls in existing columns are preserved.
    """
    column_exprs = {**(defaults or {}), **{name: name for name in df.columns}}
    return df.selectExpr(
        *(
            f"cast({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.sql("SELECT 0 AS placeholder WHERE false"), schema)
