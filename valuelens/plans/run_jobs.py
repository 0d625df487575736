"""End-to-end runs: segmentation with its own k-means fit and export, and the report over an export."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import RfmRules, SegmentRules
from valuelens.functions.money import half_up_ratio, pct_half_up
from valuelens.operators import churn, cleaning, clustering, features, payments, reports, rfm
from valuelens.operators.clustering import SEGMENT_COLUMNS
from valuelens.operators.ranking import with_rank
from valuelens.plans.segment_jobs import segment_table_given_centroids
from valuelens.plans.snapshot_jobs import rfm_scored_customers
from valuelens.sources import extract_csv, segment_store
from valuelens.sources.tables import churn_labels, display_labels, payment_log, snapshot
from valuelens.sources.workspace import new_dir, reliable

SEGMENTS = SegmentRules()
PROFILE_COLUMNS = ["user_id", "gender", "age", "R", "F", "M", "segment", "customer_value_level", "is_repeat_customer",
                   "risk", "alert", "trend", "payments", "main_channel"]
CONTACT_COLUMNS = ["contact_rank", "user_id", "segment", "M", "main_channel", "churn_probability", "spend_at_risk"]


def _check_names(rules: SegmentRules) -> None:
    if rules.k > len(rules.rank_names):
        raise ValueError(f"{rules.k} segments need as many rank_names, not {len(rules.rank_names)}")


def customer_value_segmentation(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                export_root: str | None = None,
                                window_start: dt.date = RfmRules.window_start,
                                cutoff: dt.date = RfmRules.cutoff,
                                rules: SegmentRules = SEGMENTS) -> DataFrame:
    """Segment the customers of the snapshot table; see :func:`segment_customers`."""
    _check_names(rules)  # before anything is read
    return segment_customers(snapshot(spark, data_dir), run_dir, export_root, window_start, cutoff, rules)


def segment_customers(raw: DataFrame, run_dir: str | None = None, export_root: str | None = None,
                      window_start: dt.date = RfmRules.window_start, cutoff: dt.date = RfmRules.cutoff,
                      rules: SegmentRules = SEGMENTS) -> DataFrame:
    """Audit, clean, score, fit four segments and export the segment table; return the export.

    Kept with the run (under ``run_dir``): one summary row with the quality
    audit, the cleaning summary and the repeat rate over cleaned customers;
    the fitted model; and its named centres. The scored customers are checkpointed once to the shared
    checkpoint folder and feed the summaries, the fit and the export. Errors
    propagate to the caller; the export becomes the current one only when its
    write has committed.
    """
    _check_names(rules)
    spark, r_rules = raw.sparkSession, replace(RfmRules(), window_start=window_start, cutoff=cutoff)
    run_dir = run_dir or new_dir(spark, "customer_value_runs")
    export_root = export_root or f"{run_dir}/export"

    audit = cleaning.quality_audit(raw).collect()[0]
    scored = reliable(rfm.score_customers(cleaning.clean_customers(raw, r_rules, keep_pay_date=True), r_rules))
    rate = rfm.repeat_rate(scored).collect()[0]
    # One summary row per run: the quality audit, the cleaning summary and the repeat rate.
    counts = spark.createDataFrame(
        [(audit["total_rows"], audit["bad_id"], audit["null_date"], audit["bad_amount"], audit["bad_count"],
          rate["repeat_customers"], rate["cleaned_customers"], rate["repeat_pct"])],
        "total_rows BIGINT, bad_id BIGINT, null_date BIGINT, bad_amount BIGINT, bad_count BIGINT, "
        "repeat_customers BIGINT, cleaned_customers BIGINT, repeat_pct DOUBLE")
    summary = counts.select(
        "total_rows", "bad_id", "null_date", "bad_amount", "bad_count",
        F.col("total_rows").alias("raw_rows"),
        (F.col("total_rows") - F.col("cleaned_customers")).alias("removed_rows"),
        F.col("cleaned_customers").alias("kept_rows"),
        pct_half_up(F.col("cleaned_customers"), F.col("total_rows")).alias("kept_pct"),
        "repeat_customers", "cleaned_customers", "repeat_pct")
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/summary")

    model = clustering.fit_kmeans(features.rfm_minmax(scored), rules=rules)
    model.save(f"{run_dir}/kmeans_model")
    centres = clustering.with_rank_names(spark, clustering.model_centres(model), rules)
    (clustering.centres_frame(spark, centres)
     .withColumn("segment", clustering.segment_name(F.col("cluster_id"), centres))
     .coalesce(1).write.parquet(f"{run_dir}/centres"))
    export = segment_store.export_csv(clustering.segment_table(scored, centres), export_root)
    return segment_store.load_segments(spark, export)


def segmentation_from_extracts(spark: SparkSession, extracts_path: str, run_dir: str | None = None) -> DataFrame:
    """The whole run from raw files: read the customer extract CSV files, segment the customers and report on them.

    Returns the exported segment table. Kept under ``run_dir``: the accepted and the malformed
    records (``records``, with file and line), all that :func:`segment_customers` keeps, and the
    ``report`` over this export. Errors propagate to the caller.
    """
    run_dir = run_dir or new_dir(spark, "customer_value_runs")
    records = extract_csv.ingest_extracts(spark, extracts_path, f"{run_dir}/records")
    segments = segment_customers(extract_csv.accepted_records(spark, records), run_dir)
    value_report(segments).write.parquet(f"{run_dir}/report")
    return segments


def segment_csv_export_roundtrip(spark: SparkSession, data_dir: str, export_root: str | None = None,
                                 num_files: int | None = None) -> DataFrame:
    """Export the segment table with display names as CSV, then read it back with an explicit schema."""
    seg = segment_store.with_display_names(segment_table_given_centroids(spark, data_dir),
                                           display_labels(spark, data_dir))
    path = segment_store.export_csv(seg, export_root or new_dir(spark, "segment_exports"), num_files)
    return segment_store.load_segments(spark, path)


def segment_catalog_table(spark: SparkSession, data_dir: str, name: str = "customer_segments") -> DataFrame:
    """Save the segment table as a catalog table (replacing it) and read it back by name."""
    return segment_store.save_catalog_table(segment_table_given_centroids(spark, data_dir), name, SEGMENT_COLUMNS)


def customer_profile_table(spark: SparkSession, data_dir: str, name: str = "customer_profiles") -> DataFrame:
    """Save one profile row per segmented customer as a catalog table (replacing it) and read it back.

    For choosing whom to address and how: value tier, segment, churn risk, spending trend and main
    payment channel. Customers without payments keep their row, with 0 ``payments``.
    """
    return segment_store.save_catalog_table(customer_profiles(spark, data_dir), name, PROFILE_COLUMNS)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment table with churn risk, spending trend, number of payments and main channel."""
    log = payment_log(spark, data_dir)
    return (reports.churn_risk(segment_table_given_centroids(spark, data_dir))
            .join(payments.value_trend(log).select("user_id", "trend"), "user_id", "left")
            .join(payments.main_channel(log), "user_id", "left")
            .withColumn("payments", F.coalesce("payments", F.lit(0).cast("long"))))


def retention_contact_list(spark: SparkSession, data_dir: str, name: str = "retention_contacts") -> DataFrame:
    """Save all segmented customers, ranked by the monthly spend that is likely lost if they leave, as a catalog table.

    ``spend_at_risk`` is the churn probability times monthly spend; ties go to the smaller id.
    """
    scores = churn.score_unseen(churn.churn_features(rfm_scored_customers(spark, data_dir)), churn_labels(spark, data_dir))
    at_risk = (customer_profiles(spark, data_dir).join(scores, "user_id")
               .withColumn("spend_at_risk", F.col("churn_probability") * F.col("M")))
    ranked = with_rank(at_risk, F.desc("spend_at_risk"), F.asc("user_id"), name="contact_rank")
    return segment_store.save_catalog_table(ranked, name, CONTACT_COLUMNS)


def headline_kpis(seg: DataFrame) -> DataFrame:
    """The seven headline KPIs in one pass: customers, mean age, male and female shares,
    repeat share, mean monthly spend and the high tier's mean monthly spend."""
    n = F.count(F.lit(1))
    high = F.col("customer_value_level") == "high"
    high_cents = F.sum(F.when(high, F.round(F.col("M") * 100).cast("long")))
    return seg.agg(n.alias("customers"),
                   half_up_ratio(F.sum("age"), n, 1).alias("avg_age"),
                   pct_half_up(F.count_if(F.col("gender") == 1), n).alias("male_pct"),
                   pct_half_up(F.count_if(F.col("gender") == 2), n).alias("female_pct"),
                   pct_half_up(F.sum("is_repeat_customer"), n).alias("repeat_pct"),
                   reports.mean_yuan_half_up(F.col("M"), n).alias("avg_m"),
                   (half_up_ratio(high_cents, F.count_if(high), 0) / F.lit(100.0)).alias("high_tier_avg_m"))


def report_tables(spark: SparkSession, seg: DataFrame) -> dict[str, DataFrame]:
    """The headline KPIs and the data behind the eight report charts, as separate tables."""
    return {
        "kpis": headline_kpis(seg),
        "tier_distribution": reports.tier_distribution(seg),
        "segment_distribution": reports.segment_distribution(seg),
        "repeat_distribution": reports.repeat_distribution(seg),
        "age_histogram": reports.age_histogram(spark, seg),
        "gender_distribution": reports.gender_distribution(seg),
        "tier_avg_spend": reports.tier_avg_spend(seg),
        "cluster_sizes": reports.cluster_sizes(seg),
        "tier_profile_normalized": reports.tier_profile_normalized(reports.tier_profile(seg)),
    }


def _long(section: str, df: DataFrame, label: str | None) -> DataFrame:
    """One report table as (section, label, metric, value) rows."""
    metrics = [c for c in df.columns if c != label]
    lab = F.col(label).cast("string") if label else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), lab.alias("label"), F.inline(pairs))


# Label column of each report table (None for the one-row KPI table).
REPORT_LABELS = {"kpis": None, "tier_distribution": "customer_value_level", "segment_distribution": "segment",
                 "repeat_distribution": "label", "age_histogram": "bin", "gender_distribution": "label",
                 "tier_avg_spend": "customer_value_level", "cluster_sizes": "name",
                 "tier_profile_normalized": "customer_value_level"}


def customer_value_report(spark: SparkSession, data_dir: str, export_path: str | None = None,
                          export_root: str | None = None) -> DataFrame:
    """The report over an exported segment table, in long form (section, label, metric, value).

    Reports on ``export_path``, or else on the latest committed export under
    ``export_root``. With neither, a segmentation run is made first and its export is
    reported on. The exported CSV is parsed once into a checkpoint, and the
    report's nine small aggregates read that copy.
    """
    if export_path is None and export_root is not None:
        export_path = segment_store.latest_export(spark, export_root)
    if export_path is None:
        seg = customer_value_segmentation(spark, data_dir)
    else:
        seg = segment_store.load_segments(spark, export_path)
    return value_report(seg)


def value_report(seg: DataFrame) -> DataFrame:
    """All report tables over a segment table, in long form."""
    tables = report_tables(seg.sparkSession, reliable(seg))
    parts = []
    for section, df in tables.items():
        label = REPORT_LABELS[section]
        if section == "cluster_sizes":
            df = df.drop("cluster_label")
        parts.append(_long(section, df, label))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
