"""Ad hoc SQL queries over the loaded tables."""

from pyspark.sql import DataFrame, SparkSession


def adhoc_sql(spark: SparkSession, statement: str, /, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view named after its keyword, then run the statement."""
    if not statement or statement.isspace():
        raise ValueError("the statement is empty")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
