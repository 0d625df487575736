"""Customer extract CSV files: typed records plus a quarantine of malformed lines.

Files are read as text, and fields are split by Spark's CSV parser
(``from_csv``: quoting, whitespace trimming, empty as null) and then validated
against the column types; a record with a wrong field count or a field that
does not parse is malformed. So is a header; as line 1 it is not reported.

One pass writes all lines into one Parquet table partitioned by
``record_status``, so the accepted rows and the quarantine always come from
the same parse. Malformed records are reported by file and line number, which
come from the place of each line in its file split: no file is gathered in one
task, and the text of accepted records is never shuffled.

A record is one line: extract files do not quote line breaks, and a line
holding an unterminated quote is reported as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Snapshot extract columns and their types, in file order.
EXTRACT_FIELDS = [("user_id", "string"), ("gender", "int"), ("age", "int"), ("last_pay_time", "string"),
                  ("pay_num", "double"), ("pay_times", "int")]
EXTRACT_COLUMNS = [n for n, _ in EXTRACT_FIELDS]

# Valid text of typed fields: an optionally signed integer; a decimal or
# exponent-notation number, or NaN.
INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"

EXTRACT_SCHEMA = ", ".join(f"{n} {t.upper()}" for n, t in EXTRACT_FIELDS)

CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "nullValue": "",
               "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
ACCEPTED, MALFORMED, BLANK = "accepted", "malformed", "blank"


def _field_ok(text: Column, kind: str) -> Column:
    if kind == "string":
        return F.lit(True)
    pattern = INT_PATTERN if kind == "int" else DOUBLE_PATTERN
    typed = F.try_cast(text, kind) if hasattr(F, "try_cast") else text.try_cast(kind)
    return text.isNull() | (text.rlike(pattern) & typed.isNotNull())


def parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: its place, its status and the typed fields of accepted records.

    The place is the file, the start of the split in which the line was read and a number that
    rises along the split. Only malformed records keep their text. Partition columns of the folder layout, if any, are kept.
    """
    raw = spark.read.text(path)
    places = [*[F.col(c) for c in raw.columns if c != "value"], F.col("_metadata.file_path").alias("file_path"),
              F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("position")]
    schema = ", ".join(f"{n} STRING" for n in EXTRACT_COLUMNS) + ", _corrupt STRING"
    parsed = raw.select(*places, F.col("value").alias("line"), F.from_csv("value", schema, CSV_OPTIONS).alias("_f"))
    ok = F.col("_f._corrupt").isNull()
    for name, kind in EXTRACT_FIELDS:
        ok = ok & _field_ok(F.col(f"_f.{name}"), kind)
    status = F.when(F.btrim("line") == "", BLANK).when(ok, ACCEPTED).otherwise(MALFORMED)
    parsed = parsed.withColumn("record_status", status)
    accepted, malformed = (F.col("record_status") == s for s in (ACCEPTED, MALFORMED))
    return parsed.select(*[c for c in parsed.columns if c not in ("line", "_f", "record_status")],
                         F.when(malformed, F.col("line")).alias("line"),
                         *[F.when(accepted, F.col(f"_f.{n}").cast(k)).alias(n) for n, k in EXTRACT_FIELDS], "record_status")


def ingest_extracts(spark: SparkSession, path: str, out_dir: str) -> str:
    """Parse the extract files under ``path`` once and write ``out_dir`` partitioned by ``record_status``.

    ``out_dir`` must be a new folder; nothing existing is replaced.
    """
    parsed_lines(spark, path).write.mode("errorifexists").partitionBy("record_status").parquet(out_dir)
    return out_dir


def accepted_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The well-formed records of an ingest, typed with the extract schema."""
    return _status(spark, out_dir, ACCEPTED).select(*EXTRACT_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed record lines of an ingest, with their file and line number (original text).

    Lines are numbered from the number of lines in each split, so only malformed lines meet another table.
    """
    written = spark.read.parquet(out_dir)
    splits = written.groupBy("file_path", "split").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("position") - F.col("_first") + F.col("_before") + 1
    numbered = _status(spark, out_dir, MALFORMED).join(splits, ["file_path", "split"]).withColumn("line_no", number.cast("int"))
    places = [c for c in written.columns if c not in (*EXTRACT_COLUMNS, "record_status", "split", "position", "line")]
    return numbered.filter(F.col("line_no") > 1).select(*places, "line_no", "line")


def _status(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    df = spark.read.parquet(out_dir)
    if "record_status" not in df.columns:
        return df.limit(0)
    return df.filter(F.col("record_status") == status)


def scan_csv(spark: SparkSession, path: str, schema: str | None = EXTRACT_SCHEMA) -> DataFrame:
    """Spark's CSV reader with the extract conventions: header, trimmed fields, empty as null.

    With ``schema=None`` the column types are inferred (an extra pass over the
    files). Records Spark cannot parse are dropped. This is the quick path for
    files that need no quarantine; ``ingest_extracts`` keeps the malformed
    records with their file and line and applies stricter number rules.
    """
    reader = (spark.read.option("header", "true").option("nullValue", "").option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
              .option("mode", "DROPMALFORMED"))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)
