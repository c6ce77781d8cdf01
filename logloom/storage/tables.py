"""Plain Parquet outputs."""

from pyspark.sql import DataFrame


def store_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back.

    ``split_by`` partitions the output by a column. No shuffle is involved: each task writes its
    own rows, so a skewed partition value does not become a bottleneck.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
