"""CSV folders whose files name their columns differently: every file is read by its own header.

A plain read of a folder takes the columns of one file for all. Here the files' first
lines are gathered into one row per file, and each record is joined to the header of
its file. The Spark driver only gets the distinct headers, never a list of files.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.text import BOM, strip_line
from regionflow.sources.csv import CSV_READ_OPTIONS


def plain_path(path: str) -> str:
    """A file's path for a reader that takes patterns: signs with a meaning in patterns are escaped."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def file_name(path: str) -> Column:
    """The name of a file, the same whether it is gzipped or not."""
    return F.regexp_extract(path, r"([^/]*?)(\.gz)?$", 1)


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Path and name of every file in and below a folder; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    return files.select("path", file_name("path").alias("source_file"))


def file_headers(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per file: its path and its first line, without byte-order mark and carriage return.

    Of large plain files only the first block is read. Row numbers grow within a
    block, so the smallest one marks the first line.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"), "value")
    numbered = lines.where("start = 0").withColumn("row", F.monotonically_increasing_id())
    return numbered.groupBy("file_path").agg(strip_line(F.min_by("value", "row"), drop_bom=True).alias("header"))


def header_names(header: str) -> list[str]:
    """The lower-case column names of a header line."""
    return [name.lower() for name in next(csv.reader([header.removeprefix(BOM)]), [])]


class HeadedFiles:
    """Records of a folder of CSV files, plain or gzipped, with the header of the file that each came from.

    ``line_breaks`` lets quoted fields hold line breaks; a file is then read by one
    task, while without it large plain files are split.
    """

    def __init__(self, spark: SparkSession, path: str | Sequence[str], line_breaks: bool = True):
        headers = file_headers(spark, path)
        self.layouts = {r["header"]: header_names(r["header"]) for r in headers.select("header").distinct().collect()}
        self.names = sorted({name for names in self.layouts.values() for name in names if name})
        width = max((len(names) for names in self.layouts.values()), default=1)
        fields = [f"c{i}" for i in range(width)]
        records = (spark.read.schema(", ".join(f"{c} string" for c in fields)).options(**CSV_READ_OPTIONS)
                   .option("enforceSchema", "true").option("multiLine", str(line_breaks).lower())
                   .option("recursiveFileLookup", "true").csv(path))
        self._records = (records.select(F.col("_metadata.file_path").alias("file_path"), F.array(*fields).alias("fields"))
                         .join(headers, "file_path"))

    def _field(self, name: str) -> Column:
        """The field under ``name``, by the position that each layout gives it; the first of equal names counts."""
        at = {header: names.index(name) for header, names in self.layouts.items() if name in names}
        if not at:
            return F.lit(None).cast("string")
        place = F.create_map(*[F.lit(x) for pair in at.items() for x in pair])
        return F.nullif(F.get("fields", F.try_element_at(place, F.col("header"))), F.lit(""))

    def select(self, columns: Mapping[str, tuple[str, Sequence[str]]] | None = None, file_path: bool = False) -> DataFrame:
        """Records as typed columns: ``{target: (type, names)}``; of several names the first with a value counts.

        Names are matched without regard to case. A column that a file lacks and an
        empty field are NULL; text is kept as it is otherwise. Without ``columns``, every
        name of any header becomes a text column. A value that doesn't convert ends the load.
        """
        columns = columns or {name: ("string", [name]) for name in self.names}
        found = [F.coalesce(*[self._field(n.lower()) for n in names]).cast(kind).alias(target)
                 for target, (kind, names) in columns.items()]
        return self._records.select(*(["file_path"] if file_path else []), *found)
