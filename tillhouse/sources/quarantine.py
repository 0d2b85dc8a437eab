"""Quarantine tables for input rejected by jobs outside the warehouse."""

from pyspark.sql import DataFrame

from tillhouse import storage


def add_to_quarantine(df: DataFrame, output_dir: str, table_name: str) -> None:
    """Append distinct rows to the Parquet table ``output_dir/quarantine/<table_name>``, skipping existing ones."""
    spark = df.sparkSession
    path = f"{output_dir}/quarantine/{table_name}"
    new_df = df.distinct()
    if storage.exists(spark, path):
        new_df = new_df.subtract(
            spark.read.schema(df.schema).parquet(path).select(*df.columns)
        )
    new_df.write.parquet(f"{path}/run_id={storage.new_run_id()}")
