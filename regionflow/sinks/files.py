"""File exports: CSV extracts, gzip landing areas and one extract per key value."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Writer options that keep text as given: quotes escaped by doubling, blanks kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def csv_export(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header and no index column.

    Spark writes a folder of part files, one per task, in parallel; readers
    take the folder as one table.
    """
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def gzip_landing(df: DataFrame, path: str) -> None:
    """Put rows in a landing folder as gzipped CSV parts (distributed write).

    Gzip is not splittable, so each part is read back by one task; keep parts
    moderate in size by the number of write tasks.
    """
    csv_export(df, path, compression="gzip")


def split_export(df: DataFrame, key: str, chosen: DataFrame, path: str) -> None:
    """Write one CSV extract per chosen ``key`` value, without the key column.

    One pass: rows of the chosen values (a semi join, checked broadcast of the
    chosen list by adaptive execution) are written partitioned by ``key``, so
    the value moves into the folder name ``key=value`` and out of the files.
    Rows are rebalanced by ``key`` first, so each value gets few files while
    a value holding a large share of rows is still split over several tasks.
    A chosen value without rows gets an extract that holds only the header; one job
    writes those of all such values, each as a single line of text.
    """
    wanted = chosen.select(key).where(F.col(key).isNotNull()).distinct()
    picked = df.join(wanted, key, "left_semi")
    (picked.hint("rebalance", key).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
     .partitionBy(key).csv(path))
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow([c for c in df.columns if c != key])
    empty = wanted.join(df.select(key).distinct(), key, "left_anti")
    (empty.hint("rebalance", key).select(key, F.lit(header.getvalue()).alias("header"))
     .write.mode("append").partitionBy(key).option("sep", "\u0001").option("escapeQuotes", "false").csv(path))
