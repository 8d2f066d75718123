"""Ingesting wide input sheets.

Some borrowers deliver their inputs as spreadsheet lines: a series label and
one text cell per year, in columns ``y<year>``. Ingestion turns them into
long rows shaped like the curated values:

* only the latest delivered file of each ``(entity, scenario)`` counts (ties
  go to the larger file name);
* a line counts only if its label, trimmed of white space, is exactly a
  catalog code; within the file, the last line of a series (largest line
  number) wins, even where its cells are blank;
* a cell is a value when, trimmed, it is a decimal number (scientific
  notation allowed); anything else is missing and yields no row.

Plan shape: lines are partitioned by the scenario key once; choosing the file
and the line are windows over that partitioning, and the year cells are
unpivoted in place. The catalog is a broadcast dimension.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtflow.functions.series import KEY
from debtflow.sources.curation import trim_code

YEAR_COLUMN = re.compile(r"^y(\d{4})$")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def year_columns(sheet_rows: DataFrame) -> list[tuple[str, int]]:
    out = []
    for name in sheet_rows.columns:
        m = YEAR_COLUMN.match(name)
        if m:
            out.append((name, int(m.group(1))))
    return out


def parsed_number(cell: Column) -> Column:
    """The decimal number that a text cell holds once trimmed, or null."""
    trimmed = trim_code(cell)
    return F.when(trimmed.rlike(NUMBER), trimmed).cast("double")


def current_lines(sheet_rows: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """The line that counts for each scenario and series, with its file and raw year cells."""
    lines = sheet_rows.select(
        *KEY,
        "file_name",
        "delivered_at",
        "line_no",
        trim_code(F.col("variable")).alias("variable"),
        *[F.col(c) for c, _ in year_columns(sheet_rows)],
    ).repartition(*KEY)
    latest_file = F.max(F.struct("delivered_at", "file_name")).over(Window.partitionBy(*KEY))
    current = lines.withColumn("_latest", latest_file).filter(
        F.struct("delivered_at", "file_name") == F.col("_latest")
    )
    known = F.broadcast(series_catalog.select("variable").distinct())
    current = current.join(known, "variable", "left_semi")
    last_line = F.max("line_no").over(Window.partitionBy(*KEY, "variable"))
    return current.withColumn("_last", last_line).filter(F.col("line_no") == F.col("_last")).drop("_latest", "_last")


def line_values(lines: DataFrame) -> DataFrame:
    """Long rows ``(entity, scenario, variable, year, value, file_name)`` of wide lines."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(y).alias("year"), F.col(c).alias("cell")) for c, y in year_columns(lines)])
    ).alias("c")
    return lines.select(*KEY, "variable", cells, "file_name").select(
        *KEY, "variable", "c.year", parsed_number(F.col("c.cell")).alias("value"), "file_name"
    ).filter(F.col("value").isNotNull())


def ingest_input_sheets(sheet_rows: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Long rows ``(entity, scenario, variable, year, value, file_name)`` from wide sheets."""
    return line_values(current_lines(sheet_rows, series_catalog))
