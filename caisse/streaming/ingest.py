"""Streaming ingestion of landed files: order lines once each, weather by day.

``lines_stream_dedup`` keeps every line id it has written in the streaming
state store (``dropDuplicates`` without a watermark, so a reloaded copy is
dropped however late it arrives) and appends new lines with the exactly-once
Parquet file sink.

``weather_stream_ingest`` expands each micro-batch of responses to hours and
appends the days the weather table does not hold yet; the check reads the
table as it stands, so days written by earlier batches count, and a retried
batch finds its days present and adds nothing.  Of several responses for a
day the first to arrive wins, by the time its file landed and its row there,
so the table doesn't depend on how many files a batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.sources.weather import first_of_each_day
from caisse.streaming.keyed import stream_state_settings


def lines_stream_dedup(stream: DataFrame, path: str, checkpoint: str):
    """Start a query appending each line id once to the Parquet table at
    ``path``; returns the started query (``availableNow`` trigger)."""
    stream_state_settings(stream.sparkSession)
    return (stream.dropDuplicates(["id_order_line"])
            .writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start())


def append_new_weather_days(spark: SparkSession, responses: DataFrame, path: str) -> None:
    """Append the hours of days the weather table at ``path`` lacks, each day
    whole from its first response by ``_arrival``."""
    new_hours = first_of_each_day(responses, spark.read.parquet(path), arrival="_arrival")
    new_hours.write.mode("append").parquet(path)


def weather_stream_ingest(stream: DataFrame, path: str, checkpoint: str):
    """Start a query that appends each landed response's missing days to the
    weather table at ``path`` (which must exist); returns the query.

    ``stream`` reads landed Parquet files.
    """
    spark = stream.sparkSession
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_name",
                       "_metadata.row_index")
    return (stream.select("*", arrival.alias("_arrival"))
            .writeStream
            .foreachBatch(lambda df, _batch_id: append_new_weather_days(spark, df, path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
