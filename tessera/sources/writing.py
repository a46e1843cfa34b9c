"""Writing tables in partitions of a bounded number of files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, columns: str | list[str], dynamic: bool = False) -> None:
    """Overwrite ``path`` partitioned by ``columns``, rebalanced first.

    The rebalance lets adaptive execution pack small partitions into few
    files and split a hot partition value across tasks.  With ``dynamic``
    only the partitions present in ``df`` are replaced.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    writer = df.hint("rebalance", *columns).write.mode("overwrite").option("compression", "zstd")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)
