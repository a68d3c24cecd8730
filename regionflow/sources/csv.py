"""Reading CSV landing areas: single files, globs, fixed layouts, quoting, ragged and bad rows.

Readers take an explicit schema wherever the layout is known; inference is
opt-in, since it costs an extra pass and changes types as data drifts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionflow.functions.casts import parse_count
from regionflow.functions.text import BOM, csv_field_count, header_key, strip_line

# Reader options: a header line, RFC 4180 quoting with doubled quotes, text kept as given.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER_TYPES = {"bigint", "int", "smallint", "tinyint"}


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = False, partitioned: bool = False, **options: str) -> DataFrame:
    """Read CSV file(s) with a header; explicit schema preferred, inference opt-in.

    A UTF-8 byte-order mark and CRLF endings are handled by the reader. With
    ``partitioned``, ``key=value`` folder names become columns, kept as text.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).options(**options)
    if schema is not None:
        reader = reader.schema(_schema(schema))
    elif infer:
        reader = reader.option("inferSchema", "true")
    if partitioned:
        reader = reader.option("basePath", path)
    return reader.csv(path)


def csv_glob_scan(spark: SparkSession, pattern: str, schema: StructType | str | None = None) -> DataFrame:
    """Read every file matching a wildcard as one table (files must share one header)."""
    return csv_scan(spark, pattern, schema)


def csv_positional_load(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Skip the header and bind comma-separated fields to ``schema`` by position, no quoting."""
    return csv_scan(spark, path, schema, quote="", escape="\\", enforceSchema="true")


def csv_quoted_load(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """As the positional load, but fields may be double-quoted and hold commas."""
    return csv_scan(spark, path, schema, enforceSchema="true")


def csv_ragged_load(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read lines whose field count differs: short rows get NULLs, long rows are cut.

    All fields are read as text so no row fails on type; convert afterwards.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return csv_scan(spark, path, schema, enforceSchema="true")


def csv_gzip_pattern_scan(spark: SparkSession, folder: str, name_regex: str | None = None,
                          schema: StructType | str | None = None) -> DataFrame:
    """Read gzipped (or plain) CSV files of a landing folder, optionally only names matching a regex.

    The codec follows the file extension. The regex is applied to the
    hidden ``_metadata.file_name`` column, which Spark uses to skip
    non-matching files before reading them.
    """
    df = csv_scan(spark, folder, schema)
    if name_regex is not None:
        df = df.where(F.col("_metadata.file_name").rlike(f"^(?:{name_regex})$"))
    return df


def csv_bom_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV that starts with a UTF-8 byte-order mark (handled by the reader)."""
    return csv_scan(spark, path, schema)


def csv_skip_bad_rows(spark: SparkSession, path: str, schema: StructType | str,
                      ragged: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load the rows that convert and keep the others apart, with file and reason.

    Lines are read as text and parsed with ``from_csv`` (stable whatever
    columns are selected later, unlike a malformed-row reader mode). Header
    lines (the schema's names, case and '/', ' ', '_' ignored) and blank lines
    are removed. A line is rejected when a non-empty field fails to convert
    or, unless ``ragged``, when its field count differs from the schema.
    Returns ``(accepted, rejected)``; rejected has file_name, line, reason.
    """
    st = _schema(schema)
    names = [f.name for f in st.fields]
    text_schema = ", ".join(f"c{i} string" for i in range(len(names)))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace(strip_line("value"), "^" + BOM, "").alias("line"))
    header_keys = F.array(*[F.lit(n.lower().replace("_", "").replace("/", "").replace(" ", "")) for n in names])
    line_keys = F.transform(F.split("line", ","), lambda x: header_key(x))
    body = lines.where((F.trim("line") != "") & (line_keys != header_keys))
    fields = F.from_csv(F.col("line"), text_schema, {"quote": '"', "escape": '"'})
    count = csv_field_count("line")
    parsed = body.select("file_name", "line", fields.alias("_f"), count.alias("_n"))
    raw = [F.nullif(F.col(f"_f.c{i}"), F.lit("")) for i in range(len(names))]
    typed = []
    for r, f in zip(raw, st.fields):
        t = f.dataType.simpleString()
        typed.append(parse_count(r).try_cast(t) if t in _INTEGER_TYPES else r.try_cast(f.dataType))
    staged = parsed.select("file_name", "line", "_n",
                           *[r.alias(f"_raw{i}") for i, r in enumerate(raw)],
                           *[t.alias(n) for t, n in zip(typed, names)])
    problems = [F.when(F.col(f"_raw{i}").isNotNull() & F.col(n).isNull(), F.lit(f"bad {n}"))
                for i, n in enumerate(names)]
    if not ragged:
        problems.append(F.when(F.col("_n") != len(names), F.lit("field count")))
    marked = staged.withColumn("reason", F.concat_ws("; ", *problems))
    accepted = marked.where(F.col("reason") == "").select(*names)
    rejected = marked.where(F.col("reason") != "").select("file_name", "line", "reason")
    return accepted, rejected
