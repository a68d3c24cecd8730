"""Loading raw daily report files, given as one row per text line.

A landing area of daily report files arrives as a table of
``(file_name, line_no, line)``. Files drift between header layouts (6, 12 and
14 columns, sometimes with the last two swapped), may start with a byte-order
mark, use CRLF endings, repeat their header, contain blank, short or long
lines, quote fields holding commas, and carry counts such as ``x`` or
``1,234`` that cannot be loaded.

The loader binds fields **by header name, per file**: each file's line 1 is
normalised (case, '/', ' ' and '_' ignored) and turned into one position per
target column. Lines are joined to their file's header row (one row per
file, broadcast by adaptive execution when small), split by Spark's CSV parser
(a doubled quote is a quote) and converted column by column with non-failing casts. A line is rejected, with
its reason, when any non-empty field fails to convert; short lines get NULLs
and extra fields are ignored. Nothing leaves the JVM: no Python runs per
line.
"""

from __future__ import annotations

from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionflow.functions.casts import parse_count, parse_double
from regionflow.functions.dates import parse_report_timestamp
from regionflow.functions.text import BOM, csv_fields, header_key, strip_line
from regionflow.session import run_folder

# Target columns of the case table and their types, in table order.
CASE_COLUMNS = (
    ("fips", "string"),
    ("admin2", "string"),
    ("province_state", "string"),
    ("country_region", "string"),
    ("last_update", "timestamp_ntz"),
    ("lat", "double"),
    ("long_", "double"),
    ("confirmed", "bigint"),
    ("deaths", "bigint"),
    ("recovered", "bigint"),
    ("active", "bigint"),
    ("combined_key", "string"),
    ("incident_rate", "double"),
    ("case_fatality_ratio", "double"),
)

CASE_TABLE_DDL = "source_file string, line_no bigint, " + ", ".join(
    f"{n} {t}" for n, t in CASE_COLUMNS)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all plain and gzipped files in and below a folder: file_name, line_no and line.

    ``file_name`` is the path below the folder without ``.gz``.
    Line numbers count every line of a file from 1, also when several tasks read
    its parts: rows are numbered within their part, and the lines of the parts
    before are added. The text is written once to the shared checkpoint folder,
    as row ids may differ when files are read again.
    """
    path, above = run_folder(spark, "report-text"), quote(urlsplit(folder).path.rstrip("/") + "/")
    below = F.col("_metadata.file_path").substr(F.instr(F.col("_metadata.file_path"), above) + len(above), F.lit(1 << 30))
    (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
     .select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file"), F.col("_metadata.file_block_start").alias("part"),
             F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
     .write.parquet(path))
    text = spark.read.parquet(path)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (text.groupBy("file", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select("file", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    return text.join(parts, ["file", "part"]).select(
        F.regexp_replace("file", r"\.gz$", "").alias("file_name"), (F.col("row") + F.col("shift")).alias("line_no"), "line")


def _key_of(name: str) -> str:
    return name.lower().replace("_", "").replace("/", "").replace(" ", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its cleaned header text and the position of each target column.

    Positions are 1-based; 0 means the file lacks that column.
    """
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", strip_line("line", drop_bom=True).alias("header"))
    keys = F.transform(F.split("header", ","), lambda x: header_key(x))
    return first.select(
        "file_name", "header",
        *[F.array_position(keys, F.lit(_key_of(n))).cast("int").alias(f"_pos_{n}")
          for n, _ in CASE_COLUMNS])


def _convert(text: Column, type_name: str) -> Column:
    if type_name == "bigint":
        return parse_count(text)
    if type_name == "double":
        return parse_double(text)
    if type_name == "timestamp_ntz":
        return parse_report_timestamp(text)
    return text


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind (header, blank, accepted, rejected), reason and typed fields.

    Columns: file_name, line_no, kind, reason, then the target columns. The
    work is split into successive projections (split, pick, convert, mark),
    each referring to the previous one's columns, so every conversion is
    evaluated once per line.
    """
    text = strip_line("line", drop_bom=F.col("line_no") == 1)
    clean = lines.select("file_name", "line_no", text.alias("text"))
    headers = file_headers(lines)
    joined = clean.join(headers, "file_name", "left")

    fields = csv_fields("text")
    split = joined.select("file_name", "line_no", "text", "header",
                          *[F.col(f"_pos_{n}") for n, _ in CASE_COLUMNS], fields.alias("_a"))
    picked = split.select(
        "file_name", "line_no", "text", "header",
        *[F.when(F.col(f"_pos_{n}") > 0,
                 F.nullif(F.try_element_at(F.col("_a"), F.col(f"_pos_{n}")), F.lit("")))
          .alias(f"_raw_{n}") for n, _ in CASE_COLUMNS])
    typed = picked.select(
        "file_name", "line_no", "text", "header",
        *[F.col(f"_raw_{n}") for n, t in CASE_COLUMNS if t != "string"],
        *[_convert(F.col(f"_raw_{n}"), t).alias(n) for n, t in CASE_COLUMNS])

    failures = [F.when(F.col(f"_raw_{n}").isNotNull() & F.col(n).isNull(),
                       F.concat(F.lit(f"bad {n}: "), F.col(f"_raw_{n}")))
                for n, t in CASE_COLUMNS if t != "string"]
    marked = typed.withColumn("_why", F.concat_ws("; ", *failures))
    kind = (F.when(F.col("header").isNull(), "rejected")
            .when((F.col("line_no") == 1) | (F.col("text") == F.col("header")), "header")
            .when(F.trim(F.col("text")) == "", "blank")
            .when(F.col("_why") != "", "rejected")
            .otherwise("accepted"))
    why = (F.when(F.col("header").isNull(), F.lit("file has no header line"))
           .when(kind == "rejected", F.col("_why")))
    return marked.select("file_name", "line_no", kind.alias("kind"), why.alias("reason"),
                         *[n for n, _ in CASE_COLUMNS])


def accepted_case_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as case table rows: source_file, line_no and the target columns."""
    return classified.where(F.col("kind") == "accepted").select(
        F.col("file_name").alias("source_file"), "line_no", *[n for n, _ in CASE_COLUMNS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number and reason."""
    return classified.where(F.col("kind") == "rejected").select(
        "file_name", "line_no", "reason")


def line_accounting(classified: DataFrame) -> DataFrame:
    """Per file: all lines, header lines, blank lines, accepted and rejected."""
    def n(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).alias(
            {"header": "header_lines", "blank": "blank_lines"}.get(kind, kind))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), n("header"), n("blank"), n("accepted"), n("rejected"))


def header_layouts(lines: DataFrame) -> DataFrame:
    """Per file: cleaned header, its column count, BOM and CRLF flags, and data lines."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        strip_line("line", drop_bom=True).alias("header"),
        F.startswith(F.col("line"), F.lit(BOM)).alias("bom"),
        F.endswith(F.col("line"), F.lit("\r")).alias("crlf"))
    body = lines.where(F.col("line_no") > 1).select("file_name", strip_line("line").alias("text"))
    counted = body.join(headers.select("file_name", "header"), "file_name").groupBy("file_name").agg(
        F.count_if((F.trim("text") != "") & (F.col("text") != F.col("header"))).alias("data_lines"))
    return headers.join(counted, "file_name", "left").select(
        "file_name", "header", F.size(F.split("header", ",")).cast("int").alias("columns"),
        "bom", "crlf", F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))
