"""Reading a folder of CSV input sheets.

Each file is one sheet: a header with ``variable`` and the years that this sheet
has, and one line per series. The year columns differ from file to file, so no
schema holds for the folder. Files are read whole, a few hundred lines each, and
every cell takes its year from its own file's header, whatever its position.

As with sheets delivered as a table, labels are catalog codes once trimmed of
white space, the last line of a series counts even where it is blank, and cells
that are no decimal numbers give no row.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.sources.sheets import parsed_number

WHITE_SPACE = " \t\n\r\v\f"
LABEL = "variable"


def sheet_cells(text: str) -> Iterator[tuple[str, int, str]]:
    """``(label, year, cell)`` of each series' last line in one CSV sheet; empty without a ``variable`` column."""
    lines = csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))
    header = [name.strip(WHITE_SPACE) for name in next(lines, [])]
    if LABEL not in header:
        return
    label = header.index(LABEL)
    years = {int(name): i for i, name in enumerate(header) if len(name) == 4 and name.isascii() and name.isdigit()}
    last = {line[label].strip(WHITE_SPACE): line for line in lines if len(line) > label}
    for name, line in last.items():
        for year, i in years.items():
            if i < len(line):
                yield name, year, line[i]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"file_name": pa.string(), "variable": pa.string(), "year": pa.int32(), "cell": pa.string()})
    for batch in batches:
        for name, text in zip(*(batch.column(c).to_pylist() for c in ("file_name", "value")), strict=True):
            rows = [dict(zip(schema.names, (name, *cell), strict=True)) for cell in sheet_cells(text or "")]
            yield pa.RecordBatch.from_pylist(rows, schema)


def parse_sheet_files(files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """``file_name, variable, year, value`` from files with their whole content as ``value``."""
    cells = files.select("file_name", "value").mapInArrow(_cells, "file_name string, variable string, year int, cell string")
    known = cells.join(F.broadcast(series_catalog.select("variable").distinct()), "variable", "left_semi")
    return known.select("file_name", "variable", "year", parsed_number(F.col("cell")).alias("value")).where("value is not null")


def read_sheet_files(spark: SparkSession, folder: str, series_catalog: DataFrame) -> DataFrame:
    """Annual values of all CSV sheets in ``folder`` and the folders below it, by file path."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    return parse_sheet_files(files.select(F.col("_metadata.file_path").alias("file_name"), "value"), series_catalog)
