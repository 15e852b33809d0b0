"""Read landing directories as streams and apply each micro-batch to a lake exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from carelake.session import scratch_scope
from carelake.sources.csv_files import READ_OPTIONS, to_string_schema, cast_to_schema
from carelake.sources.lake import Lake, Transaction
from carelake.sources.schemas import SCHEMAS
from carelake.streaming.live_table import LiveTable

BatchAction = Callable[[Transaction, DataFrame], None]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``landing_dir`` using the declared schema for input ``name``."""
    reader = spark.readStream.format(file_format)
    schema = SCHEMAS[name]
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        raw_df = (
            reader.schema(to_string_schema(schema))
            .options(**READ_OPTIONS)
            .load(landing_dir)
        )
        return cast_to_schema(raw_df, schema)
    return reader.schema(schema).load(landing_dir)


def build_lake_writer(
    stream_df: DataFrame, lake: Lake, name: str, apply_batch: BatchAction
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch in one transaction, checkpointed as ``name``.

    The batch id is committed atomically with the batch's writes. This makes writes idempotent: a
    batch that Spark replays after a crash is detected by its id and not applied again.
    """
    marker = f"stream/{name}"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = lake.marker(marker, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of {name} is behind the lake; it has been lost"
            )
        if batch_id == last_committed_id:
            # Upstream stateful operators must still process a replayed batch to update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(lake.spark), lake.transaction() as transaction:
            apply_batch(transaction, batch_df)
            transaction.mark(marker, batch_id)

    checkpoint_path = f"{lake.root}/_streams/{name}"
    return stream_df.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", checkpoint_path
    )


def build_upsert_writer(
    aggregated_df: DataFrame, lake: Lake, table: LiveTable
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregate rows into ``table``."""
    return build_lake_writer(aggregated_df, lake, table.name, table.upsert).outputMode(
        "update"
    )
