"""Running streaming queries and writing per-batch output idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = "10 seconds"


def with_trigger(writer: DataStreamWriter, available_now: bool,
                 interval: str = DEFAULT_TRIGGER) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/b{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders of ``root`` as one table (empty when nothing was written)."""
    try:
        return (spark.read.schema(schema).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(root))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def changelog_sink(root: str, batch_column: str = "_batch") -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending updated rows tagged with their batch id."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df.withColumn(batch_column, F.lit(batch_id).cast("long")), root, batch_id)

    return write


def latest_per_key(changes: DataFrame, keys: list[str], batch_column: str = "_batch") -> DataFrame:
    """The current value of every key in a changelog: its row from the latest batch.

    A ``max_by`` aggregate reduces map-side, so a key updated in every
    micro-batch of a long-running stream still costs one row per task.
    """
    values = [c for c in changes.columns if c not in keys and c != batch_column]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), batch_column).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])
