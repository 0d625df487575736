"""Segment table storage: CSV export and re-import, catalog tables, display names.

An export goes to a new version folder under an export root. Spark writes
``_SUCCESS`` only when the write job commits, and readers take the newest
version that has it -- so the previous export stays the current one until a
new write has fully succeeded, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.sources.workspace import run_id

SEGMENT_SCHEMA = ("user_id STRING, gender INT, age INT, R INT, F DOUBLE, M DOUBLE, cluster_label INT, "
                  "segment STRING, R_score INT, F_score INT, M_score INT, rfm_total_score INT, "
                  "customer_value_level STRING, is_repeat_customer INT")

# Largest display-label table accepted for inlining into a plan.
MAX_LABELS = 10_000


def display_name_map(labels: DataFrame, kind: str) -> dict[str, str]:
    """``code -> display_name`` of one label kind (a small lookup table, size-checked)."""
    rows = (labels.filter(F.col("kind") == kind).select("code", "display_name")
            .limit(MAX_LABELS + 1).collect())
    if len(rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} display labels of kind {kind!r}")
    return {r["code"]: r["display_name"] for r in rows}


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Replace codes by display names; codes without a name are kept."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[col], col)


def with_display_names(seg: DataFrame, labels: DataFrame) -> DataFrame:
    """Segment and tier codes replaced by their display names."""
    return seg.withColumns({
        "segment": recode(F.col("segment"), display_name_map(labels, "segment")),
        "customer_value_level": recode(F.col("customer_value_level"), display_name_map(labels, "tier")),
    })


# Standard quoting (a quote is doubled), and no trimming of padded text.
CSV_FORMAT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _one_line(text: str) -> Column:
    """Text on one line: line breaks as \\n and \\r, a backslash doubled, and empty text as \\e (null is an empty field).

    Every record stays one line, so readers can split large files.
    """
    escaped = F.col(text)
    for plain, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(plain), F.lit(code))
    return F.when(F.col(text) == "", "\\e").otherwise(escaped).alias(text)


def _restored(text: str) -> Column:
    """The inverse of :func:`_one_line`."""
    def plain(part: Column) -> Column:
        for code, char in (("\\n", "\n"), ("\\r", "\r"), ("\\e", "")):
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\").alias(text)


def _texts_as(df: DataFrame, change) -> DataFrame:
    return df.select(*(change(name) if kind == "string" else name for name, kind in df.dtypes))


def export_csv(df: DataFrame, export_root: str, num_files: int | None = None) -> str:
    """Write ``df`` as UTF-8 CSV with a header into a new version folder; return that folder.

    ``num_files`` fixes the number of output files (1 funnels every row
    through one task, so use it only for small tables); by default the write
    is as parallel as the data.
    """
    target = f"{export_root.rstrip('/')}/{run_id()}"
    out = df.repartition(num_files) if num_files else df
    _texts_as(out, _one_line).write.mode("errorifexists").options(**CSV_FORMAT).csv(target)
    return target


def committed_versions(spark: SparkSession, export_root: str) -> list[str]:
    """Version folders of an export root whose write committed, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(export_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            versions.append(path.toString())
    return sorted(versions)


def latest_export(spark: SparkSession, export_root: str) -> str:
    versions = committed_versions(spark, export_root)
    if not versions:
        raise FileNotFoundError(f"no committed export under {export_root}")
    return versions[-1]


def load_segments(spark: SparkSession, path: str, schema: str = SEGMENT_SCHEMA) -> DataFrame:
    """Read an exported segment table back with an explicit schema (no type inference)."""
    return _texts_as(spark.read.schema(schema).options(**CSV_FORMAT).option("mode", "FAILFAST").csv(path), _restored)


def save_catalog_table(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Save ``df`` as managed table ``name`` in the session catalog, replacing any table of that name; read it back.

    The rows are written first, as a table with a name of its own. Only after that
    has succeeded do the names change, so a failed write leaves the old table in place.
    """
    spark = df.sparkSession
    suffix = run_id().replace("-", "_")
    new, old = f"{name}_new_{suffix}", f"{name}_old_{suffix}"
    df.select(*(columns or df.columns)).write.format("parquet").saveAsTable(new)
    replaced = spark.catalog.tableExists(name)
    if replaced:
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(old)}")
    spark.sql(f"ALTER TABLE {_quoted(new)} RENAME TO {_quoted(name)}")
    if replaced:
        spark.sql(f"DROP TABLE {_quoted(old)}")
    return spark.table(name)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))
