"""Curating the observation feed.

The feed is a long table of delivered cells: one line per
``(entity, scenario, variable, year)`` delivery, with re-delivered copies,
revisions, blank or NaN values and stray codes. Curation keeps one current
value per cell and rejects lines that cannot belong to the model:

* ``unknown_variable``: the code, trimmed of white space, is not exactly a
  catalog code (case matters);
* ``unregistered_scenario``: the ``(entity, scenario)`` pair has no settings;
* ``outside_horizon``: the year lies outside the scenario's first..last year.

Among the kept lines of one cell the latest ``loaded_at`` wins and ties go to
the larger ``obs_id``. The winner's value is taken even when blank, and NaN
is read as missing. The result does not depend on row order or repeats.

Plan shape: lines are hash-partitioned by the scenario key once, before the
scenario join; the winner aggregation and every later step of the model
(pivot, spine join, windows) reuse that partitioning. The catalog is a fixed
dimension and is broadcast; scenarios grow with the data, so their join is
left to the planner (AQE broadcasts them only when measured small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.functions.series import KEY

CELL = (*KEY, "variable", "year")
CURATED_COLUMNS = ("entity", "scenario", "variable", "year", "value", "loaded_at", "obs_id")


def trim_code(c: Column) -> Column:
    """A series code without leading or trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_value(c: Column) -> Column:
    """NaN read as missing."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def classify_lines(observations: DataFrame, scenarios: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Every observation line with its trimmed code, horizon and rejection reason (null if kept)."""
    lines = observations.select(
        "obs_id",
        "entity",
        "scenario",
        F.col("variable").alias("raw_variable"),
        trim_code(F.col("variable")).alias("variable"),
        "year",
        clean_value(F.col("value")).alias("value"),
        "loaded_at",
    ).repartition(*KEY)
    known = F.broadcast(
        series_catalog.select("variable", F.lit(True).alias("known_variable")).distinct()
    )
    horizons = scenarios.select(
        *KEY, "first_year", "last_year", F.lit(True).alias("registered")
    )
    joined = lines.join(known, "variable", "left").join(horizons, list(KEY), "left")
    reason = (
        F.when(F.col("known_variable").isNull(), F.lit("unknown_variable"))
        .when(F.col("registered").isNull(), F.lit("unregistered_scenario"))
        .when(
            (F.col("year") < F.col("first_year")) | (F.col("year") > F.col("last_year")),
            F.lit("outside_horizon"),
        )
    )
    return joined.withColumn("reason", reason)


def valid_lines(observations: DataFrame, scenarios: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """The lines that curation keeps, with all revisions of a cell."""
    return classify_lines(observations, scenarios, series_catalog).filter(F.col("reason").isNull())


def current_value() -> Column:
    """Aggregates the lines of one cell to the value of its latest revision."""
    return F.max_by("value", F.struct("loaded_at", "obs_id"))


def latest_revision(lines: DataFrame) -> DataFrame:
    """One row per cell: the line with the latest ``loaded_at``, ties to the larger ``obs_id``."""
    winner = F.max_by(
        F.struct("value", "loaded_at", "obs_id"), F.struct("loaded_at", "obs_id")
    ).alias("w")
    return lines.groupBy(*CELL).agg(winner).select(
        *CELL, "w.value", "w.loaded_at", "w.obs_id"
    )


def curate_observations(
    observations: DataFrame, scenarios: DataFrame, series_catalog: DataFrame
) -> DataFrame:
    """Curated values: one current value per ``(entity, scenario, variable, year)``."""
    return latest_revision(valid_lines(observations, scenarios, series_catalog)).select(*CURATED_COLUMNS)


def quarantined_observations(
    observations: DataFrame, scenarios: DataFrame, series_catalog: DataFrame
) -> DataFrame:
    """Rejected lines, one per ``obs_id``, with the first reason that applies.

    Lines with equal ``obs_id`` are copies, so looking within a scenario finds them all.
    """
    classified = classify_lines(observations, scenarios, series_catalog)
    rejected = classified.filter(F.col("reason").isNotNull()).dropDuplicates([*KEY, "obs_id"])
    return rejected.select("obs_id", "reason", *KEY, F.col("raw_variable").alias("variable"), "year")


def first_and_current_values(
    observations: DataFrame, scenarios: DataFrame, series_catalog: DataFrame
) -> DataFrame:
    """Per cell, ``first`` and ``current``: the value first delivered (ties to the smaller ``obs_id``) and the curated one."""
    order, line = F.struct("loaded_at", "obs_id"), F.struct("value")
    versions = F.min_by(line, order).alias("first"), F.max_by(line, order).alias("current")
    kept = valid_lines(observations, scenarios, series_catalog).groupBy(*CELL).agg(*versions)
    return kept.select(*CELL, F.col("first.value").alias("first"), F.col("current.value").alias("current"))
