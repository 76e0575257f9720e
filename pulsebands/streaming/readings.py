"""Readings that arrive over time: batch merges and Structured Streaming.

Typed lines are appended to a Parquet table partitioned by reading month, and the
first-line-wins rule is applied on reading. So a late line, or a repeated line with a lower
number that arrives after the one it replaces, gives the result of a full reload. Lines
that the table already holds are not added again: repeating a batch, resuming
after a stop or starting a stream with a new checkpoint changes nothing.

All lines of a dedup key share their date, so a month can be read by itself. The monthly
exceedance table replaces the partitions of the months that a batch touches.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsebands import config as C
from pulsebands.operators import clean as CL
from pulsebands.operators import ingest as I
from pulsebands.operators import scoring as S
from pulsebands.sources.extracts import extract_schema

READINGS, MONTHLY = "readings", "monthly"

READING_COLUMNS = (
    "observation_id", "patient_id", "encounter_id", "observation_date", "loinc_code", "value_numeric",
    "value_categorical", "observation_type",
)
MONTHLY_COLUMNS = ("patient_id", "loinc_code", "score_month", "mean_x_month", "mean_i_month", "reading_count")


MONTH = "_month"
NO_MONTH = "none"

def reading_month() -> F.Column:
    return F.coalesce(F.date_format("observation_date", "yyyy-MM"), F.lit(NO_MONTH))


def month_after(month: str, step: int = 1) -> str:
    """The month ``step`` months after ``month``; readings without a date stay on their own."""
    if month == NO_MONTH:
        return month
    year, index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + step, 12)
    return f"{year:04d}-{index + 1:02d}"


READING_SCHEMA = T.StructType(
    [
        T.StructField("observation_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("encounter_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("loinc_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_numeric", T.DoubleType()),
        T.StructField("value_categorical", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("observation_type", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("loinc_code", T.StringType()),
        T.StructField("score_month", T.StringType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("mean_x_month", T.DoubleType()),
        T.StructField("mean_i_month", T.DoubleType()),
        T.StructField("reading_count", T.IntegerType()),
    ]
)


def _read_months(spark: SparkSession, path: str, schema: T.StructType, months: Iterable[str] | None) -> DataFrame:
    """Rows of a table partitioned by month, of all or some months; a table not yet written is empty."""
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if months is None else rows.filter(F.col(MONTH).isin(*months))).drop(MONTH)


def stored_lines(spark: SparkSession, path: str, months: Iterable[str] | None = None) -> DataFrame:
    return _read_months(spark, os.path.join(path, READINGS), READING_SCHEMA, months)


def kept_readings(spark: SparkSession, path: str, months: Iterable[str] | None = None) -> DataFrame:
    """The typed readings as a full load of all lines so far would keep them."""
    return I.dedup_observations(stored_lines(spark, path, months))


def line_digest() -> F.Column:
    """A digest of all fields of a line, to tell lines of one number apart without moving the stored ones whole."""
    names = READING_SCHEMA.fieldNames()
    return F.xxhash64(*names, *[F.col(name).isNull() for name in names])


def add_reading_lines(spark: SparkSession, path: str, lines: DataFrame) -> list[str]:
    """Append the raw reading lines that the table doesn't hold yet; return the months of all given lines."""
    typed = I.type_observations(lines).select(*READING_SCHEMA.fieldNames())
    months = sorted(r[0] for r in typed.select(reading_month()).distinct().collect())
    held = stored_lines(spark, path, months).select(F.col("observation_id").alias("held_id"), line_digest().alias("held"))
    is_held = (F.col("observation_id") == F.col("held_id")) & (line_digest() == F.col("held"))
    # Rebalancing gives each month few files, and splits a month too large for one task.
    fresh = typed.join(held, is_held, "left_anti").withColumn(MONTH, reading_month()).hint("rebalance", MONTH)
    fresh.write.mode("append").partitionBy(MONTH).parquet(os.path.join(path, READINGS))
    return months


def monthly_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_months(spark, os.path.join(path, MONTHLY), MONTHLY_SCHEMA, None).filter(F.col("patient_id").isNotNull())


def rebuild_months(spark: SparkSession, path: str, months: Iterable[str], derive: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the monthly rows of the months that hold, or follow on, the given reading months.

    ``derive`` makes monthly rows from kept readings. It may move a reading to the
    next day, so the month after each is rebuilt too, from its own readings and those of the month before.
    """
    rebuilt = sorted({*months, *map(month_after, months)} - {NO_MONTH})
    if not rebuilt:
        return
    readings = kept_readings(spark, path, {*rebuilt, *(month_after(m, -1) for m in rebuilt)})
    rows = derive(readings).filter(F.col("score_month").isin(rebuilt)).withColumn(MONTH, F.col("score_month"))
    # A row without patient for each month replaces the partition of a month that has no rows any more.
    markers = spark.createDataFrame([(month,) for month in rebuilt], f"{MONTH} string")
    rows = rows.unionByName(markers, allowMissingColumns=True).hint("rebalance", MONTH)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(os.path.join(path, MONTHLY))


# -- batches cut by arrival time ------------------------------------------------------


def arrival_batches(lines: DataFrame, cut_points: Sequence[dt.datetime]) -> list[DataFrame]:
    """Lines with extracted_at in (previous cut, next cut]; the last batch is open-ended.

    Lines without an arrival time go into the last batch.
    """
    cuts = sorted(cut_points)
    at = F.col("extracted_at")
    out = []
    for i in range(len(cuts) + 1):
        if i == len(cuts):
            cond = (at.isNull() | (at > F.lit(cuts[-1]))) if cuts else F.lit(True)
        elif i == 0:
            cond = at <= F.lit(cuts[0])
        else:
            cond = (at > F.lit(cuts[i - 1])) & (at <= F.lit(cuts[i]))
        out.append(lines.filter(cond))
    return out


def incremental_observation_merge(
    spark: SparkSession, lines: DataFrame, table_path: str, cut_points: Sequence[dt.datetime]
) -> DataFrame:
    """Add the reading lines batch by batch in arrival order.

    Batch ``i`` holds the lines that arrived after cut point ``i - 1`` and up
    to cut point ``i``. A later delivery, or one cut at other points, adds what
    is new. Returns the kept readings after the last batch.
    """
    for batch in arrival_batches(lines, cut_points):
        add_reading_lines(spark, table_path, batch)
    return kept_readings(spark, table_path).select(*READING_COLUMNS)


# -- Structured Streaming -------------------------------------------------------------


def _stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """Extract files as they land, oldest first, read with the all-text extract schema."""
    return (
        spark.readStream.schema(extract_schema("observations"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_reading_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the deduplicated typed readings table from extract files landing over time.

    The stream resumes from its checkpoint after a stop. Lines that the table
    holds already change nothing, so neither a repeated batch nor a new checkpoint
    adds any twice. Runs until the files present have been consumed
    and returns the kept readings.
    """
    _run(_stream(spark, landing, files_per_batch), checkpoint, lambda df, _: add_reading_lines(spark, table_path, df))
    return kept_readings(spark, table_path).select(*READING_COLUMNS)


def monthly_rows(
    readings: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    cohort: DataFrame,
    thresholds: DataFrame,
    cfg: C.RiskConfig = C.DEFAULT,
) -> DataFrame:
    """Monthly exceedance rows from kept (typed, deduplicated) readings: the batch rules, row for row."""
    # Only lines that can fall in the window are read, deduplicated and joined.
    cleaned = CL.clean_observations(CL.redated_observations(S.window_candidates(readings, cfg), patients))
    flagged = S.acute_encounter_flag(S.window_readings(cleaned, cfg), encounters, cfg)
    return S.monthly_exceedance(S.cohort_months(S.month_rollup(flagged), cohort, thresholds))


def monthly_exceedance_stream(
    spark: SparkSession,
    landing: str,
    state_path: str,
    checkpoint: str,
    patients: DataFrame,
    encounters: DataFrame,
    cohort: DataFrame,
    thresholds: DataFrame,
    cfg: C.RiskConfig = C.DEFAULT,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the monthly exceedance table up to date from reading files landing over time.

    Each micro-batch adds its lines to the readings table and rebuilds the
    monthly rows of the months it touched, so a line arriving long after its
    date updates its month, and a repeated line is resolved as in a full load.
    Patients, encounters, cohort and thresholds are batch tables.
    """

    def derive(kept: DataFrame) -> DataFrame:
        return monthly_rows(kept, patients, encounters, cohort, thresholds, cfg)

    def update(lines: DataFrame, _: int) -> None:
        rebuild_months(spark, state_path, add_reading_lines(spark, state_path, lines), derive)

    _run(_stream(spark, landing, files_per_batch), checkpoint, update)
    return monthly_table(spark, state_path).select(*MONTHLY_COLUMNS)
