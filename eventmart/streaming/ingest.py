"""Continuous ingestion of layoff reports with Structured Streaming.

Reports land as Parquet files in a folder. ``ingest_reports`` cleans each arrival
with profile B (every profile-B step acts row by row, so the batch plan runs on a
stream unchanged) and appends it to a stored Parquet table. The file sink and the
checkpoint together give exactly-once output: a stopped job restarts from its
checkpoint, and no file is read twice or lost.

``monthly_totals`` keeps people laid off and events per *event* month current as
reports arrive. There is deliberately no watermark: a report arriving years late
still updates its own month. State holds one row per calendar month, so it stays
small however long the stream runs. Each micro-batch writes a complete snapshot
keyed by its batch id; rewriting a batch after a failure overwrites the same
snapshot, and readers take the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventmart.operators.clean import clean_for_export
from eventmart.sources.readers import RAW_REPORT_SCHEMA, REPORT_NUMERIC, type_raw_text


def read_report_stream(spark: SparkSession, landing_dir: str,
                       file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reports arriving as Parquet files under ``landing_dir``, typed like ``scan_reports``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each arrival.
    """
    reader = (spark.readStream.schema(RAW_REPORT_SCHEMA)
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return type_raw_text(reader.parquet(landing_dir), REPORT_NUMERIC)


def ingest_reports(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                   run_until_caught_up: bool = True):
    """Clean arriving reports with profile B and append them to the table at ``table_dir``.

    With ``run_until_caught_up`` the query processes everything available and stops
    (an ``availableNow`` trigger); otherwise it keeps running and the started query
    is returned for the caller to manage.
    """
    cleaned = clean_for_export(read_report_stream(spark, landing_dir, file_glob,
                                                  max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    if run_until_caught_up:
        query = writer.trigger(availableNow=True).start(table_dir)
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start(table_dir)


def _empty_clean(spark: SparkSession) -> DataFrame:
    return clean_for_export(type_raw_text(
        spark.createDataFrame([], RAW_REPORT_SCHEMA), REPORT_NUMERIC))


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table written by ``ingest_reports`` (only committed files are read).

    Empty, with the cleaned schema, when nothing has arrived yet.
    """
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return _empty_clean(spark)


def _write_snapshot(snapshot_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.repartition(1).write.mode("overwrite")
         .parquet(f"{snapshot_dir}/batch_id={batch_id}"))
    return write


def monthly_totals(spark: SparkSession, landing_dir: str, snapshot_dir: str,
                   checkpoint_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None, run_until_caught_up: bool = True):
    """Keep per-month totals and event counts current as reports arrive.

    Months are those of the event date, not of arrival; late reports update their
    own month. Snapshots land under ``snapshot_dir``; see ``read_monthly_totals``.
    """
    cleaned = clean_for_export(read_report_stream(spark, landing_dir, file_glob,
                                                  max_files_per_trigger))
    totals = cleaned.groupBy("year_month").agg(
        F.sum("total_laid_off").alias("total_laid_off"),
        F.count(F.lit(1)).alias("layoff_events"),
    )
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_snapshot(snapshot_dir)))
    if run_until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start()


def read_monthly_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The latest complete snapshot of monthly totals; empty when nothing has arrived yet."""
    try:
        snapshots = spark.read.parquet(snapshot_dir)
    except AnalysisException:
        return _empty_clean(spark).groupBy("year_month").agg(
            F.sum("total_laid_off").alias("total_laid_off"),
            F.count(F.lit(1)).alias("layoff_events"))
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == latest).select(
        "year_month", "total_laid_off", "layoff_events")
