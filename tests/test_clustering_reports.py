"""Segment assignment, k-means, silhouette and reports, checked by brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from valuelens.config import SegmentRules
from valuelens.operators import clustering, reports
from valuelens.operators.clustering import Centre
from valuelens.plans import run_jobs

SEG_SCHEMA = ("user_id STRING, gender INT, age INT, R INT, F DOUBLE, M DOUBLE, cluster_label INT, segment STRING, "
              "R_score INT, F_score INT, M_score INT, rfm_total_score INT, customer_value_level STRING, "
              "is_repeat_customer INT")


def _points(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = [(f"u{i}", rng.random(), rng.random(), rng.random()) for i in range(n)]
    return rows, spark.createDataFrame(rows, "user_id STRING, r_norm DOUBLE, f_norm DOUBLE, m_norm DOUBLE")


CENTRES = [Centre(0, (0.2, 0.2, 0.2)), Centre(1, (0.8, 0.2, 0.5)), Centre(2, (0.5, 0.9, 0.1)),
           Centre(3, (0.5, 0.5, 0.5))]


def test_assignment_is_the_nearest_centre(spark):
    rows, df = _points(spark)
    got = {r["user_id"]: (r["cluster_label"], r["distance"]) for r in clustering.assign_nearest(df, CENTRES).collect()}
    for uid, *x in rows:
        d = [sum((a - b) ** 2 for a, b in zip(x, c.coords)) for c in CENTRES]
        best = min(range(len(d)), key=lambda i: (d[i], i))
        assert got[uid][0] == best
        assert math.isclose(got[uid][1], d[best], rel_tol=1e-12)


def test_ties_go_to_the_lower_id(spark):
    df = spark.createDataFrame([("t", 0.5, 0.5, 0.5)], "user_id STRING, r_norm DOUBLE, f_norm DOUBLE, m_norm DOUBLE")
    twins = [Centre(5, (0.4, 0.5, 0.5)), Centre(2, (0.6, 0.5, 0.5))]
    assert clustering.assign_nearest(df, twins).collect()[0]["cluster_label"] == 2


def test_names_follow_value_rank(spark):
    named = clustering.name_centres_by_rank(clustering.centres_frame(spark, CENTRES)).collect()
    by_id = {r["cluster_id"]: r["segment"] for r in named}
    # rank scores: 0 -> 1.2, 1 -> 0.9, 2 -> 1.5, 3 -> 1.5 (tie: lower id first)
    assert by_id == {2: "high_value", 3: "core", 0: "general", 1: "at_risk"}


def test_silhouette_matches_pairwise_computation(spark):
    rows, df = _points(spark, n=120, seed=11)
    labelled = clustering.assign_nearest(df, CENTRES, distance=None)
    got = clustering.silhouette(labelled).collect()[0]
    pts = {r["user_id"]: (np.array([r["r_norm"], r["f_norm"], r["m_norm"]]), r["cluster_label"])
           for r in labelled.collect()}
    ids = list(pts)
    xs = np.array([pts[i][0] for i in ids])
    labels = np.array([pts[i][1] for i in ids])
    d = ((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(ids)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    assert got["points"] == len(ids) and got["clusters"] == len(set(labels))
    assert math.isclose(got["silhouette"], float(np.mean(s)), rel_tol=1e-9)


def test_kmeans_recovers_separated_groups_and_repeats(spark):
    rng = random.Random(5)
    centres = [(0.1, 0.1, 0.1), (0.9, 0.1, 0.1), (0.1, 0.9, 0.9), (0.9, 0.9, 0.5)]
    rows = [(f"g{g}_{i}", *(c + rng.uniform(-0.03, 0.03) for c in centres[g])) for g in range(4) for i in range(60)]
    df = spark.createDataFrame(rows, "user_id STRING, r_norm DOUBLE, f_norm DOUBLE, m_norm DOUBLE")
    model = clustering.fit_kmeans(df, rules=SegmentRules())
    found = clustering.model_centres(model)
    again = clustering.model_centres(clustering.fit_kmeans(df, rules=SegmentRules()))
    assert found == again
    labelled = clustering.assign_nearest(df, found, distance=None).collect()
    groups = {}
    for r in labelled:
        groups.setdefault(r["user_id"].split("_")[0], set()).add(r["cluster_label"])
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 4
    for c in found:
        members = np.array([[r["r_norm"], r["f_norm"], r["m_norm"]] for r in labelled if r["cluster_label"] == c.cluster_id])
        assert np.allclose(members.mean(axis=0), c.coords, atol=1e-3)


def _seg_rows(ages, genders=None, tiers=None, ms=None, repeats=None):
    out = []
    for i, age in enumerate(ages):
        out.append((f"c{i:04d}", (genders or [1])[i % len(genders or [1])], age, 10, 1.0,
                    (ms or [10.0])[i % len(ms or [10.0])], i % 4, "core", 3, 2, 1, 6,
                    (tiers or ["general"])[i % len(tiers or ["general"])], (repeats or [1])[i % len(repeats or [1])]))
    return out


def test_age_histogram_matches_numpy(spark):
    ages = [random.Random(2).randint(15, 80) for _ in range(500)]
    seg = spark.createDataFrame(_seg_rows(ages), SEG_SCHEMA)
    got = sorted(reports.age_histogram(spark, seg).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(ages, bins=15)
    assert [r["n"] for r in got] == counts.tolist()
    assert np.allclose([r["lo"] for r in got], edges[:-1]) and np.allclose([r["hi"] for r in got], edges[1:])
    assert math.isclose(got[0]["mean_age"], float(np.mean(ages)))


def test_age_histogram_of_one_age_and_of_nothing(spark):
    seg = spark.createDataFrame(_seg_rows([40] * 7), SEG_SCHEMA)
    got = sorted(reports.age_histogram(spark, seg).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram([40] * 7, bins=15)
    assert [r["n"] for r in got] == counts.tolist() and np.allclose([r["lo"] for r in got], edges[:-1])
    assert reports.age_histogram(spark, spark.createDataFrame([], SEG_SCHEMA)).count() == 0


def test_shares_with_a_missing_gender_and_empty_input(spark):
    seg = spark.createDataFrame(_seg_rows([30, 31, 32], genders=[2]), SEG_SCHEMA)
    assert reports.gender_share(seg).collect()[0].asDict() == {"male_pct": 0.0, "female_pct": 100.0}
    empty = spark.createDataFrame([], SEG_SCHEMA)
    assert reports.gender_share(empty).collect()[0].asDict() == {"male_pct": None, "female_pct": None}
    k = reports.kpi_summary(empty).collect()[0].asDict()
    assert k == {"customers": 0, "avg_age": None, "repeat_pct": None, "avg_m": None}


def test_kpis_round_half_up_exactly(spark):
    # mean M = 0.125 exactly; repeat share = 1/8 = 12.5 %
    seg = spark.createDataFrame(_seg_rows([30] * 8, ms=[0.25, 0.0], repeats=[1, 0, 0, 0, 0, 0, 0, 0]), SEG_SCHEMA)
    k = reports.kpi_summary(seg).collect()[0]
    assert k["avg_m"] == 0.13 and k["repeat_pct"] == 12.5 and k["avg_age"] == 30.0


def test_tier_profile_normalized_divides_by_the_maximum(spark):
    seg = spark.createDataFrame(_seg_rows([20, 40, 30, 60], tiers=["high", "medium", "general", "low"],
                                          ms=[100.0, 50.0, 0.0, 10.0], repeats=[1, 0, 0, 1]), SEG_SCHEMA)
    prof = reports.tier_profile(seg)
    assert {r["customer_value_level"] for r in prof.collect()} == {"high", "medium", "general"}
    got = {r["customer_value_level"]: r for r in reports.tier_profile_normalized(prof).collect()}
    assert got["high"]["m_norm"] == 1.0 and got["medium"]["m_norm"] == 0.5 and got["general"]["m_norm"] == 0.0
    assert got["medium"]["age_norm"] == 1.0 and got["medium"]["repeat_norm"] == 0.0
    zero = spark.createDataFrame(_seg_rows([20], tiers=["high"], repeats=[0]), SEG_SCHEMA)
    assert reports.tier_profile_normalized(reports.tier_profile(zero)).collect()[0]["repeat_norm"] is None


def test_distribution_shares_add_up(spark):
    seg = spark.createDataFrame(_seg_rows(list(range(20, 53)), tiers=["high", "medium", "general"]), SEG_SCHEMA)
    rows = reports.tier_distribution(seg).collect()
    assert sum(r["n"] for r in rows) == 33
    assert abs(sum(r["pct"] for r in rows) - 100) <= 0.01 * len(rows)
    cube = reports.tier_gender_cube(seg).collect()
    assert [r["n"] for r in cube if r["customer_value_level"] is None and r["gender"] is None] == [33]


def test_fitting_no_points_is_a_clear_error(spark):
    empty = spark.createDataFrame([], "user_id STRING, r_norm DOUBLE, f_norm DOUBLE, m_norm DOUBLE")
    with pytest.raises(ValueError, match="no points"):
        clustering.fit_kmeans(empty)


def test_report_has_seven_kpis_and_eight_charts(spark, tmp_path):
    from valuelens.sources import segment_store
    rows = _seg_rows(list(range(20, 60)), genders=[1, 2], tiers=["high", "medium", "general", "low"],
                     ms=[10.0, 600.0], repeats=[1, 0, 1])
    seg = spark.createDataFrame(rows, SEG_SCHEMA)
    export = segment_store.export_csv(seg, str(tmp_path / "exports"))
    report = run_jobs.customer_value_report(spark, "unused", export_path=export).collect()
    sections = {r["section"] for r in report}
    assert sections == set(run_jobs.REPORT_LABELS)
    kpis = {r["metric"]: r["value"] for r in report if r["section"] == "kpis"}
    assert set(kpis) == {"customers", "avg_age", "male_pct", "female_pct", "repeat_pct", "avg_m", "high_tier_avg_m"}
    assert kpis["customers"] == 40 and kpis["male_pct"] + kpis["female_pct"] == 100.0
    bins = [r for r in report if r["section"] == "age_histogram" and r["metric"] == "n"]
    assert len(bins) == 15 and sum(r["value"] for r in bins) == 40


def test_every_centre_needs_a_name(spark):
    five = [*CENTRES, Centre(4, (0.1, 0.1, 0.9))]
    with pytest.raises(Exception, match="more centres than the 4 segment names"):
        clustering.with_rank_names(spark, five)
    names = ("a", "b", "c", "d", "e")
    assert {c.segment for c in clustering.with_rank_names(spark, five, SegmentRules(rank_names=names))} == set(names)
    with pytest.raises(ValueError, match="rank_names"):
        run_jobs.customer_value_segmentation(spark, "unread", rules=SegmentRules(k=5))


def test_too_many_centres_are_refused_before_fitting(spark):
    _, df = _points(spark, n=5)
    with pytest.raises(ValueError, match="max_centroids"):
        clustering.fit_kmeans(df, k=65)


def test_report_uses_the_latest_export(spark, tmp_path):
    from valuelens.sources import segment_store
    root = str(tmp_path / "exports")
    for n in (5, 7):
        segment_store.export_csv(spark.createDataFrame(_seg_rows([30] * n), SEG_SCHEMA), root)
    report = run_jobs.customer_value_report(spark, "unused", export_root=root)
    assert report.where("metric = 'customers' AND section = 'kpis'").first()["value"] == 7


def test_churn_risk_at_its_limits(spark):
    cases = {("a", 30, 5): ("low", False), ("b", 31, 4): ("medium", True), ("c", 60, 3): ("medium", False),
             ("d", 61, 4): ("high", True), ("e", 61, 3): ("high", False), ("f", 0, 1): ("low", False)}
    rows = [(user, 1, 40, days, 1.0, 10.0, 0, "core", 3, 2, spend, 8, "general", 1) for user, days, spend in cases]
    seg = spark.createDataFrame(rows, SEG_SCHEMA)
    flags = {(r["user_id"], r["R"], r["M_score"]): (r["risk"], r["alert"]) for r in reports.churn_risk_flags(seg).collect()}
    assert flags == cases
    profile = {r["risk"]: (r["alerts"], r["n"], r["avg_r"]) for r in reports.churn_risk_profile(seg).collect()}
    assert profile == {"low": (0, 2, 15.0), "medium": (1, 2, 45.5), "high": (1, 2, 61.0)}
    labels = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1), ("x", 1)], "user_id STRING, churned INT")
    judged = reports.churn_rule_vs_labels(reports.churn_risk_flags(seg), labels).collect()
    assert {(r["risk"], r["churned"], r["n"]) for r in judged} == {("low", 0, 1), ("medium", 1, 2)}
