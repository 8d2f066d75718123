"""Streaming upserts of observation lines into a keyed table of current values.

Lines are read as an append-only stream of Parquet files. Each micro-batch is
judged by the curation rules (trimmed exact codes, registered scenarios, years
inside the horizon, NaN as missing) and reduced to its own winner per cell,
which is appended to the target; rejected lines are appended to a quarantine.

The current value of a cell is the winner among all appended rows: the latest
``loaded_at``, ties to the larger ``obs_id``. :func:`read_current` picks it when
the table is read, so a late line older than another changes nothing, and a
batch that is replayed after a stop only repeats rows that count once. A batch
costs as much as its own lines, however large the table is. :func:`compact`
writes the current values to a new folder, which can take the old one's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from debtflow.sources.curation import CURATED_COLUMNS, classify_lines, latest_revision

CURRENT_SCHEMA = (
    "entity string, scenario string, variable string, year int, value double, loaded_at timestamp, obs_id long"
)
REJECTED_SCHEMA = "obs_id long, reason string, entity string, scenario string, variable string, year int"


def file_status(spark: SparkSession, path: str):
    """What Spark's file system knows about ``path``."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(named)


class ObservationUpserts:
    """The ``foreachBatch`` sink: append a batch's winners to the target, and its rejected lines to the quarantine."""

    def __init__(self, scenarios: DataFrame, series_catalog: DataFrame, target: str, quarantine: str):
        self.scenarios, self.series_catalog = scenarios, series_catalog
        self.target, self.quarantine = target, quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = classify_lines(batch, self.scenarios, self.series_catalog)
        rejected = lines.filter(F.col("reason").isNotNull()).select(
            "obs_id", "reason", "entity", "scenario", F.col("raw_variable").alias("variable"), "year"
        )
        rejected.write.mode("append").parquet(self.quarantine)
        winners = latest_revision(lines.filter(F.col("reason").isNull()))
        winners.select(*CURATED_COLUMNS).write.mode("append").parquet(self.target)


def start_observation_upserts(
    spark: SparkSession,
    source: str,
    scenarios: DataFrame,
    series_catalog: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int = 256,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source``, a Parquet file or a folder of part files."""
    for folder, schema in ((target, CURRENT_SCHEMA), (quarantine, REJECTED_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", max_files_per_trigger)
    status = file_status(spark, source)
    if status.isFile():
        # Streams read folders, so a single file is picked by name from its own.
        named = status.getPath()
        stream = reader.option("pathGlobFilter", named.getName()).parquet(named.getParent().toString())
    else:
        stream = reader.parquet(source)
    sink = ObservationUpserts(scenarios, series_catalog, target, quarantine)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """One current value per ``(entity, scenario, variable, year)``."""
    return latest_revision(spark.read.parquet(target)).select(*CURATED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected lines appended so far, one row per ``obs_id``."""
    return spark.read.parquet(quarantine).dropDuplicates(["obs_id"])


def compact(spark: SparkSession, target: str, into: str) -> None:
    """Write the current values of ``target`` to the new folder ``into``, from which a stopped stream can go on."""
    read_current(spark, target).write.parquet(into)
