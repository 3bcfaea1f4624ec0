"""CSV exports of the text report.

Each part file starts with the header line. Fields holding a comma, a double
quote, a line break or an outer space are enclosed in double quotes with inner
quotes doubled; a null is an empty field and an empty string is ``""``.

Spark's CSV writer never quotes a field for its outer spaces, so the records
are put together here and the writer, told not to quote, writes each as it is.
It can't do that with line breaks: an export that holds one is quoted by the
writer, which leaves outer spaces bare. Either way the same values come back.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.schemas import REPORT, REPORT_COLUMNS
from wxrollup.sources.scratch import materialize

HEADER = ",".join(REPORT_COLUMNS)

_COMMON = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}
_WRITE_OPTIONS = {**_COMMON, "header": "true", "nullValue": "", "emptyValue": '""'}
# Control characters that no report holds stand in for what would make the writer quote.
_RECORD_OPTIONS = {**_WRITE_OPTIONS, "sep": "\u0001", "quote": "", "escape": "\u0002", "comment": "\u0003", "escapeQuotes": "false"}
# An unquoted empty field is null; the reader is told a sentinel as its null
# text so that a quoted empty field stays an empty string.
_NULL_SENTINEL = "\u0000"
_READ_OPTIONS = {**_COMMON, "header": "true", "multiLine": "true", "mode": "FAILFAST",
                 "enforceSchema": "false", "nullValue": _NULL_SENTINEL, "emptyValue": ""}
_PARSE_OPTIONS = {**_COMMON, "mode": "PERMISSIVE"}


def record(columns: list[str]) -> Column:
    """The columns, strings without line breaks, as one CSV record."""
    def field(c: str) -> Column:
        value = F.col(c)
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike(r'[,"]|^\s|\s$|^$'), quoted).otherwise(value), F.lit(""))
    return F.concat_ws(",", *map(field, columns))


def export_csv(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes the report to folder ``path`` (replacing it), a header in every part file.

    ``single_file`` writes one part file; that funnels the whole report
    through one task, so it is meant for small, per-run exports.
    """
    out = materialize(report.select(*REPORT_COLUMNS))
    broken = reduce(Column.__or__, (F.coalesce(F.col(c).rlike(r"[\r\n]"), F.lit(False)) for c in REPORT_COLUMNS))
    options = _WRITE_OPTIONS
    if out.where(broken).isEmpty():
        out, options = out.select(record(REPORT_COLUMNS).alias(HEADER)), _RECORD_OPTIONS
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**options).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads every ``part-*.csv`` of an export folder with the declared schema.

    The header must name the seven columns in order (a reordered header
    fails the read), and a folder without part files raises PATH_NOT_FOUND.
    """
    return spark.read.schema(REPORT).options(**_READ_OPTIONS).csv(f"{path.rstrip('/')}/part-*.csv")


def parse_record(line: Column) -> Column:
    """A CSV record line -> struct of the seven report strings (empty field = null)."""
    return F.from_csv(line, REPORT.simpleString()[len("struct<"):-1].replace(":", " "), _PARSE_OPTIONS)


def scan_export_lines(lines: DataFrame, require_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """Validates export folders given as lines (export_dir, file_name, line_no, line).

    A folder fails when it has no ``part-*.csv`` file, when a part file's
    first line is not exactly the header, or (``require_keys``) when a
    record has a null Date or City. Returns ``(records, failures)``:
    records of the folders that pass (export_dir plus the seven columns)
    and one row per failed folder with its reason.
    """
    is_part = F.col("file_name").rlike(r"^part-.*\.csv$")
    parts = lines.where(is_part)
    records = (parts.where(F.col("line_no") > 1)
               .select("export_dir", parse_record(F.col("line")).alias("r"))
               .select("export_dir", *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS]))
    per_file = parts.groupBy("export_dir", "file_name").agg(
        F.max((F.col("line_no") == 1) & (F.col("line") == HEADER)).alias("header_ok"))
    per_dir = per_file.groupBy("export_dir").agg(F.min("header_ok").alias("headers_ok"))
    dirs = lines.select("export_dir").distinct().join(per_dir, "export_dir", "left")
    if require_keys:
        null_keys = (records.where(F.col("Date").isNull() | F.col("City").isNull())
                     .select("export_dir").distinct().withColumn("null_key", F.lit(True)))
        dirs = dirs.join(null_keys, "export_dir", "left")
    else:
        dirs = dirs.withColumn("null_key", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("headers_ok").isNull(), F.lit("no_part_files"))
              .when(~F.col("headers_ok"), F.lit("bad_header"))
              .when(F.coalesce(F.col("null_key"), F.lit(False)), F.lit("missing_key")))
    dirs = dirs.select("export_dir", reason.alias("reason"))
    failures = dirs.where(F.col("reason").isNotNull())
    good = dirs.where(F.col("reason").isNull()).select("export_dir")
    return records.join(good, "export_dir", "left_semi"), failures
