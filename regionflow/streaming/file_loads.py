"""Structured Streaming jobs over landing folders of feed files.

Each job reads new files from a landing folder with the file stream source,
which records every file it has taken in the query's checkpoint: a restart
resumes after the last committed batch, a file is loaded once, and a file
rewritten in place under the same name is not read again. Each micro-batch
is handled in ``foreachBatch`` with ordinary DataFrame code and written so
that replaying the same batch id after a failure gives the same tables:

* appends go to ``batch=<id>`` partitions, replaced as a whole on replay;
* snapshots and totals are merged with an idempotent maximum, so a replayed
  or late batch cannot double count.

``trigger(availableNow=True)`` processes everything that has landed and
stops, which suits scheduled runs; a long-running query works the same way
with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionflow.operators.reports import AREA_KEYS, REPORT_COLUMNS, area_rows
from regionflow.plans.upserts import CURRENT_COLUMNS, merge_reports
from regionflow.sinks.tables import upsert_by_partition
from regionflow.sources.headed_files import HeadedFiles, landed_files, plain_path
from regionflow.sources.report_lines import accepted_case_rows, classify_lines


# Files are new until a checkpoint has them, however old their modification time is.
ANY_AGE = {"maxFileAge": "36500d"}


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _landing_stream(spark: SparkSession, landing: str, schema: StructType | str,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _write_batch(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Replace partition ``batch=<id>`` of ``path`` with ``df`` (idempotent on replay)."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", *within).parquet(path))


def incremental_file_load(spark: SparkSession, landing: str, schema: StructType | str, target: str,
                          checkpoint: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the rows of CSV files landing in ``landing`` to ``target``, each file once and by its own header.

    The stream only takes the files' paths. Each batch then reads its files and binds
    their columns to ``schema`` by name, so headers may differ between files, and plain
    and gzipped files may land together. ``transform`` shapes each batch before it is
    written. Rerunning after a stop picks up only files not yet committed in ``checkpoint``.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {f.name: (f.dataType.simpleString(), [f.name]) for f in fields}
    reader = (spark.readStream.format("binaryFile").options(**ANY_AGE).option("recursiveFileLookup", "true")
              .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing).select("path")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = HeadedFiles(spark, [plain_path(r["path"]) for r in batch.collect()]).select(columns)
        _write_batch(transform(rows) if transform else rows, target, batch_id)

    _run(stream, checkpoint, handle)
    return spark.read.parquet(target).drop("batch")


def incremental_report_load(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Load report lines landed as files (each holding whole report files) into the case table.

    ``target`` holds every line in a partition for its kind, rejected ones with their
    reasons. Returns the accepted lines, the case table, after the run.
    """
    stream = _landing_stream(spark, landing, "file_name string, line_no bigint, line string",
                             max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(classify_lines(batch), target, batch_id, "kind")

    _run(stream, checkpoint, handle)
    return accepted_case_rows(spark.read.parquet(target))


CASE_REPORTS_DDL = (
    "source_file string, fips string, admin2 string, province_state string, "
    "country_region string, last_update timestamp_ntz, lat double, long_ double, "
    "confirmed bigint, deaths bigint, recovered bigint, active bigint, combined_key string, "
    "incident_rate double, case_fatality_ratio double")

SNAPSHOT_COLUMNS = (*AREA_KEYS, "report_date", *REPORT_COLUMNS)


def _latest_of(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(*AREA_KEYS).agg(
        F.max(F.struct("report_date", *REPORT_COLUMNS)).alias("b"))
    return best.select(*AREA_KEYS, *[F.col("b." + c).alias(c) for c in ("report_date", *REPORT_COLUMNS)])


def streaming_latest_snapshot(spark: SparkSession, landing: str, target: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``target``/snapshot holding each area's newest report as case rows stream in.

    Each batch's per-area best report is merged with the stored snapshot by
    the same maximum (report day first), so late rows for old days change
    nothing unless they win. Every batch writes its own copy and reads the one
    before, so a stop during a write loses nothing, and a missing copy fails the run.
    """
    path = os.path.join(target, "snapshot")
    stream = _landing_stream(spark, landing, CASE_REPORTS_DDL, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _latest_of(area_rows(batch))
        if batch_id:
            stored = spark.read.parquet(os.path.join(path, f"batch={batch_id - 1}"))
            fresh = _latest_of(stored.unionByName(fresh))
        fresh.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    _run(stream, checkpoint, handle)
    newest = landed_files(spark, path).agg(F.max(F.regexp_extract("path", "/batch=([0-9]+)/", 1).cast("int"))).first()[0]
    return spark.read.parquet(os.path.join(path, f"batch={newest}")).select(*SNAPSHOT_COLUMNS)


def streaming_country_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-country daily totals over streamed case rows, right even when old days arrive late.

    Two tables are kept. The resolved report per area and day is partitioned
    by report day and merged by maximum, so a late row rewrites only its day.
    The country totals (one row per country and day, small at any scale) are
    partitioned by month and recomputed only for the months a batch touched;
    the months' days are read back with a partition filter, not a full scan.
    """
    reports_path = os.path.join(target, "area_reports")
    totals_path = os.path.join(target, "country_totals")
    stream = _landing_stream(spark, landing, CASE_REPORTS_DDL, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = merge_reports(None, area_rows(batch)).select(*CURRENT_COLUMNS)
        current = upsert_by_partition(resolved, reports_path, "report_date", merge_reports)
        month = F.trunc("report_date", "month")
        months = [r[0] for r in resolved.select(month).distinct().collect()]
        days = current.where(month.isin(months))
        totals = days.groupBy("country_region", "report_date").agg(
            F.count(F.lit(1)).alias("areas"), F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths")).withColumn("report_month", month)
        (totals.hint("rebalance", "report_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_month").parquet(totals_path))

    _run(stream, checkpoint, handle)
    return spark.read.parquet(totals_path).select("country_region", "report_date", "areas",
                                                   "confirmed", "deaths")
