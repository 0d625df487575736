"""Model fits, estimates and end-to-end runs on the sf0.01 tables, checked against exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from valuelens.config import PaymentRules
from valuelens.operators import churn, clustering, features, forecast, payments, ranking
from valuelens.plans import (model_jobs, payment_jobs, run_jobs, segment_jobs, snapshot_jobs)
from valuelens.sources import extract_csv
from valuelens.sources.tables import churn_labels, payment_log


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pairs = sorted(pairs)
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(label for _, label in pairs)
    neg = len(pairs) - pos
    return (sum(r for r, (_, label) in zip(ranks, pairs) if label) - pos * (pos + 1) / 2) / (pos * neg)


def _check_fit(points, centres, cols=("r_norm", "f_norm", "m_norm")):
    labelled = clustering.assign_nearest(points, centres, list(cols), distance=None).collect()
    for c in centres:
        members = np.array([[r[x] for x in cols] for r in labelled if r["cluster_label"] == c.cluster_id])
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), c.coords, atol=1e-3)
    return labelled


def test_kmeans_fit_invariants(spark, sf_dir):
    points = segment_jobs.rfm_minmax_scaled(spark, sf_dir)
    fit = segment_jobs.kmeans_fit_segments(spark, sf_dir).collect()
    assert 1 <= len(fit) <= 4 and sum(r["size"] for r in fit) == points.count()
    centres = [clustering.Centre(r["cluster_id"], (r["r_norm"], r["f_norm"], r["m_norm"])) for r in fit]
    labelled = _check_fit(points, centres)
    sizes = {r["cluster_id"]: r["size"] for r in fit}
    for c in centres:
        assert sizes[c.cluster_id] == sum(1 for r in labelled if r["cluster_label"] == c.cluster_id)


def test_cost_by_k_is_the_recomputed_cost(spark, sf_dir, tmp_path):
    rows = {r["k"]: r for r in segment_jobs.kmeans_cost_by_k(spark, sf_dir, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(2, 9))
    points = np.array([tuple(r)[1:] for r in segment_jobs.rfm_minmax_scaled(spark, sf_dir).select("user_id", *features.NORM_COLUMNS).collect()])
    saved = spark.read.parquet(str(tmp_path / "centres")).collect()
    for k, row in rows.items():
        centres = np.array([[r[c] for c in features.NORM_COLUMNS] for r in saved if r["k"] == k])
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        assert row["cost"] == pytest.approx(distances.min(axis=1).sum(), rel=1e-6)
        assert row["clusters"] == len(set(nearest))
        for i in set(nearest):
            assert np.abs(points[nearest == i].mean(axis=0) - centres[i]).max() < 1e-3


def test_spend_forecast_beats_repeating_the_last_period(spark, sf_dir, tmp_path):
    rows = model_jobs.spend_forecast(spark, sf_dir, str(tmp_path)).collect()
    assert len(rows) >= 200 and all(r["user_id"][-1] in "01" and r["predicted_spend"] >= 0 for r in rows)
    error = sum(abs(r["predicted_spend"] - r["actual_spend"]) for r in rows)
    assert error <= 0.9 * sum(abs(r["early_spend"] - r["actual_spend"]) for r in rows)
    trend = {r["user_id"]: (r["early_spend"], r["late_spend"]) for r in payment_jobs.value_trend_classes(spark, sf_dir).collect()}
    assert all(trend[r["user_id"]] == (r["early_spend"], r["actual_spend"]) for r in rows)
    coming = spark.read.parquet(str(tmp_path / "next_period"))
    assert coming.count() == sum(late > 0 for _, late in trend.values())
    again = forecast.forecast_spend(PipelineModel.load(str(tmp_path / "model")), forecast.spend_features(
        payment_log(spark, sf_dir), PaymentRules().late_start, PaymentRules().late_end))
    assert sorted(again.select("user_id", "predicted_spend").collect()) == sorted(coming.collect())


def test_contact_list_ranks_by_spend_at_risk_and_tells_churners_apart(spark, sf_dir):
    rows = [r.asDict() for r in run_jobs.retention_contact_list(spark, sf_dir).collect()]
    rows.sort(key=lambda r: r["contact_rank"])
    assert [r["contact_rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r["spend_at_risk"], r["user_id"]))
    assert all(r["spend_at_risk"] == r["churn_probability"] * r["M"] and 0 <= r["churn_probability"] <= 1 for r in rows)
    assert len(rows) == segment_jobs.segment_table_given_centroids(spark, sf_dir).count()
    churned = {r["user_id"]: r["churned"] for r in churn_labels(spark, sf_dir).collect()}
    assert _auc([(r["churn_probability"], churned[r["user_id"]]) for r in rows if r["user_id"] in churned]) >= 0.65


def test_no_customer_is_scored_from_their_own_label(spark):
    """Made-up customers: turning one label around changes others' probabilities, never the customer's own."""
    features_of = lambda i: (f"U{i}", *(float(x) for x in (i % 60, i % 7, i * 3, 1 + i % 5, 1 + i % 3, 1 + i % 4, 20 + i, 1 + i % 2, i % 2)))
    schema = "user_id string, " + ", ".join(f"{c} double" for c in churn.CHURN_FEATURES)
    rows = spark.createDataFrame([features_of(i) for i in range(80)], schema)
    scores = []
    for turned in (False, True):
        labels = [(f"U{i}", (i % 3 == 0) != (turned and i == 5)) for i in range(70)]
        labels = spark.createDataFrame([(u, int(c)) for u, c in labels], "user_id string, churned int")
        scores.append({r["user_id"]: r["churn_probability"] for r in churn.score_unseen(rows, labels).collect()})
    assert len(scores[0]) == 80 and scores[0]["U5"] == pytest.approx(scores[1]["U5"], abs=1e-12)
    assert any(abs(scores[0][u] - scores[1][u]) > 1e-6 for u in scores[0])


def test_ranks_have_no_gaps_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n"), (F.col("id") % 3).alias("rank_of"))
    got = ranking.with_rank(rows, F.desc("n")).collect()
    assert all(r["rank"] == 5000 - r["n"] for r in got) and len(got) == 5000


def test_one_run_from_extract_files_to_the_report(spark, tmp_path):
    header = "user_id,gender,age,last_pay_time,pay_num,pay_times"
    # Extract records made up for the test.
    good = [f"U{i},{1 + i % 2},{20 + i},2016/7/{1 + i % 20},{10.5 * i},{1 + i % 9}" for i in range(1, 41)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([header, *good[:20], "U99,1,abc,2016/7/1,5,1"]), encoding="utf-8")
    (tmp_path / "in" / "b.csv").write_text("\n".join([header, *good[20:], good[20], "U98,1,30,2016/7/1,NaN,1"]), encoding="utf-8")
    run = tmp_path / "run"
    segments = run_jobs.segmentation_from_extracts(spark, str(tmp_path / "in"), str(run)).collect()
    assert sorted(r["user_id"] for r in segments) == sorted(line.split(",")[0] for line in good)
    bad = extract_csv.quarantined_lines(spark, str(run / "records")).collect()
    assert [(r["line_no"], r["line"]) for r in bad] == [(22, "U99,1,abc,2016/7/1,5,1")]
    summary = spark.read.parquet(str(run / "summary")).first()
    assert (summary["raw_rows"], summary["kept_rows"]) == (42, 40)
    report = {(r["section"], r["label"], r["metric"]): r["value"] for r in spark.read.parquet(str(run / "report")).collect()}
    assert report["kpis", None, "customers"] == 40
    sizes = {r["cluster_id"]: 0 for r in spark.read.parquet(str(run / "centres")).collect()}
    assert {r["cluster_label"] for r in segments} <= set(sizes)


def test_segmentation_run_labels_customers_by_their_own_fit(spark, sf_dir):
    seg = run_jobs.customer_value_segmentation(spark, sf_dir)
    given = segment_jobs.segment_table_given_centroids(spark, sf_dir)
    cols = ["user_id", "gender", "age", "R", "F", "M", "R_score", "F_score", "M_score", "rfm_total_score",
            "customer_value_level", "is_repeat_customer"]
    assert sorted(seg.select(*cols).collect()) == sorted(given.select(*cols).collect())
    assert {r["cluster_label"] for r in seg.collect()} <= {0, 1, 2, 3}
    assert {r["segment"] for r in seg.collect()} <= {"high_value", "core", "general", "at_risk"}


def test_segmentation_from_payments_labels_are_nearest_centres(spark, sf_dir):
    seg = model_jobs.segmentation_from_payments(spark, sf_dir)
    rows = seg.collect()
    assert len(rows) == payment_jobs.customer_snapshot_from_payments(spark, sf_dir).count()
    means = {}
    for r in rows:
        means.setdefault(r["cluster_label"], []).append((r["r_norm"], r["f_norm"], r["m_norm"]))
    centres = [clustering.Centre(k, tuple(np.mean(v, axis=0))) for k, v in means.items()]
    df = seg.select("user_id", "r_norm", "f_norm", "m_norm")
    reassigned = {r["user_id"]: r["cluster_label"] for r in clustering.assign_nearest(df, centres, distance=None).collect()}
    moved = sum(1 for r in rows if reassigned[r["user_id"]] != r["cluster_label"])
    assert moved <= len(rows) * 0.001


def test_churn_models_reach_the_quality_bar(spark, sf_dir):
    held_out = model_jobs.churn_model_train(spark, sf_dir).collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in held_out)
    assert all(r["user_id"][-1] in "01" for r in held_out)
    if sum(r["churned"] for r in held_out) >= 50:
        assert _auc([(r["churn_probability"], r["churned"]) for r in held_out]) >= 0.65
    scores = model_jobs.churn_model_score(spark, sf_dir)
    labels = {r["user_id"]: r["churned"] for r in spark.read.parquet(f"{sf_dir}/churn_labels.parquet").collect()}
    pairs = [(r["churn_probability"], labels[r["user_id"]]) for r in scores.collect() if r["labelled"] == 1]
    assert len(pairs) == sum(1 for r in scores.collect() if r["user_id"] in labels)
    assert _auc(pairs) >= 0.65


def test_estimates_stay_within_their_bounds(spark, sf_dir):
    log = payment_log(spark, sf_dir)
    paid = payments.distinct_payments(log.filter((F.col("status") == "success") & F.col("user_id").isNotNull()))
    exact = {r["d"]: r["n"] for r in paid.groupBy(F.to_date("pay_ts").alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r["pay_date"]: r["payers_est"] for r in payment_jobs.approx_distinct_payers_daily(spark, sf_dir).collect()}
    assert set(est) == set(exact) and all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    counts = {r["user_id"]: r["n"] for r in paid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    heavy = {r["user_id"]: r for r in payment_jobs.approx_heavy_payers(spark, sf_dir).collect()}
    assert "U0000000007" in heavy
    assert {u for u, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    for u, r in heavy.items():
        assert counts[u] >= 0.009 * total and counts[u] <= r["payments_est"] <= counts[u] + 0.001 * total

    scored = snapshot_jobs.rfm_scored_customers(spark, sf_dir).dropna(subset=["R", "F", "M"]).collect()
    n = len(scored)
    for row in snapshot_jobs.approx_rfm_quantiles(spark, sf_dir).collect():
        target = math.ceil(row["q"] * n)
        for col, est_col in (("R", "r_q"), ("F", "f_q"), ("M", "m_q")):
            values = sorted(float(r[col]) for r in scored)
            lo = values.index(row[est_col]) + 1
            hi = len(values) - values[::-1].index(row[est_col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_churn_model_evaluation_matches_a_brute_force_auc(spark, sf_dir):
    row = model_jobs.churn_model_evaluation(spark, sf_dir).collect()[0]
    held_out = model_jobs.churn_model_train(spark, sf_dir).collect()
    assert row["customers"] == len(held_out) and row["churned"] == sum(r["churned"] for r in held_out)
    assert math.isclose(row["auc"], _auc([(r["churn_probability"], r["churned"]) for r in held_out]), rel_tol=1e-9)
    tp = sum(1 for r in held_out if r["churn_probability"] >= 0.5 and r["churned"] == 1)
    pp = sum(1 for r in held_out if r["churn_probability"] >= 0.5)
    assert row["precision"] == (tp / pp if pp else None)
    assert row["recall"] == (tp / row["churned"] if row["churned"] else None)


def test_saved_model_assigns_like_the_fit(spark, sf_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    fit = segment_jobs.kmeans_fit_segments(spark, sf_dir, model_dir).collect()
    assigned = segment_jobs.assign_segments_with_saved_model(spark, sf_dir, model_dir).collect()
    sizes = {}
    for r in assigned:
        sizes[r["cluster_label"]] = sizes.get(r["cluster_label"], 0) + 1
    assert sizes == {r["cluster_id"]: r["size"] for r in fit}
    assert {r["segment"] for r in assigned} <= {"high_value", "core", "general", "at_risk"}
    points = {r["user_id"]: r for r in segment_jobs.rfm_minmax_scaled(spark, sf_dir).collect()}
    centres = {r["cluster_id"]: np.array([r["r_norm"], r["f_norm"], r["m_norm"]]) for r in fit}
    for r in assigned[:200]:
        p = points[r["user_id"]]
        x = np.array([p["r_norm"], p["f_norm"], p["m_norm"]])
        assert math.isclose(r["distance"], float(((x - centres[r["cluster_label"]]) ** 2).sum()), rel_tol=1e-9, abs_tol=1e-12)


def test_segmentation_run_keeps_its_centres_and_labels_are_nearest(spark, sf_dir, tmp_path):
    run_dir = str(tmp_path / "run")
    seg = run_jobs.customer_value_segmentation(spark, sf_dir, run_dir=run_dir).collect()
    saved = spark.read.parquet(f"{run_dir}/centres").collect()
    centres = [clustering.Centre(r["cluster_id"], (r["r_norm"], r["f_norm"], r["m_norm"]), r["segment"]) for r in saved]
    points = segment_jobs.rfm_minmax_scaled(spark, sf_dir)
    labelled = {r["user_id"]: r["cluster_label"] for r in _check_fit(points, centres)}
    names = {c.cluster_id: c.segment for c in centres}
    assert all(labelled[r["user_id"]] == r["cluster_label"] and names[r["cluster_label"]] == r["segment"] for r in seg)
    summary = spark.read.parquet(f"{run_dir}/summary").collect()[0]
    assert summary["kept_rows"] == snapshot_jobs.clean_snapshot(spark, sf_dir).count()
    assert summary["raw_rows"] == summary["total_rows"] == summary["kept_rows"] + summary["removed_rows"]
    assert summary["repeat_customers"] <= summary["cleaned_customers"] == summary["kept_rows"]
    assert (tmp_path / "run" / "kmeans_model").exists()
