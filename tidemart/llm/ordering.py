"""Global row numbering without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from tidemart.sources.workspace import materialize


def with_rank(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a zero-based global `rank` ordered by `sort_key`, which must have no ties."""
    partitioned = df.repartitionByRange(sort_key).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    # One row per shuffle partition: small enough to sum in a single task and broadcast.
    partition_counts = partitioned.groupBy("_range").count()
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = partition_counts.select("_range", preceding_count.alias("_before"))
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(sort_key)) - 1
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn("rank", col("_before") + local_rank)
        .drop("_range", "_before")
    )
