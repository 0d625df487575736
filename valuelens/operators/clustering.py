"""K-means segmentation of the scaled RFM measures.

Fitting uses MLlib's ``KMeans``. Everything after the fit works from the
centres alone: they are a model of at most ``max_centroids`` rows, collected
once (behind a size check) and inlined into the plan as literals, so
assigning customers is a projection -- no join, no shuffle, whole-stage
codegen -- and ties go to the lower centre id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.config import SegmentRules
from valuelens.operators.features import NORM_COLUMNS, rfm_minmax
from valuelens.operators.rfm import SCORED_COLUMNS
from valuelens.sources.workspace import reliable

SEGMENT_COLUMNS = ["user_id", "gender", "age", "R", "F", "M", "cluster_label", "segment",
                   "R_score", "F_score", "M_score", "rfm_total_score", "customer_value_level",
                   "is_repeat_customer"]


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    coords: tuple[float, ...]
    segment: str | None = None


def collect_centres(centres: DataFrame, cols: Sequence[str] = NORM_COLUMNS,
                    rules: SegmentRules = SegmentRules(), name_col: str | None = None) -> list[Centre]:
    """Bring a centre table (``cluster_id`` + coordinates) to the driver, checking its size."""
    wanted = ["cluster_id", *cols] + ([name_col] if name_col else [])
    rows = centres.select(*wanted).limit(rules.max_centroids + 1).collect()
    if len(rows) > rules.max_centroids:
        raise ValueError(f"more than {rules.max_centroids} centres; refusing to inline them")
    if not rows:
        raise ValueError("no centres given")
    return sorted((Centre(int(r["cluster_id"]), tuple(float(r[c]) for c in cols),
                          r[name_col] if name_col else None) for r in rows),
                  key=lambda c: c.cluster_id)


def _double(v: float) -> str:
    """A SQL double literal that reads back as exactly ``v``."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def squared_distance_sql(cols: Sequence[str], coords: Sequence[float]) -> str:
    """SQL text of the squared Euclidean distance from ``cols`` to a point."""
    return " + ".join(f"(`{c}` - {_double(v)}) * (`{c}` - {_double(v)})" for c, v in zip(cols, coords))


def squared_distance(cols: Sequence[str], coords: Sequence[float]) -> Column:
    return F.expr(squared_distance_sql(cols, coords))


def nearest(cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Struct (d, id) of the nearest centre by squared distance, ties to the lower id.

    Built as one SQL expression: ``least`` over (distance, id) structs.
    """
    options = [f"named_struct('d', {squared_distance_sql(cols, c.coords)}, 'id', {int(c.cluster_id)})"
               for c in centres]
    return F.expr(options[0] if len(options) == 1 else f"least({', '.join(options)})")


def assign_nearest(df: DataFrame, centres: Sequence[Centre], cols: Sequence[str] = NORM_COLUMNS,
                   label: str = "cluster_label", distance: str | None = "distance") -> DataFrame:
    """Add the nearest centre's id (and optionally the squared distance to it)."""
    best = nearest(cols, centres)
    extra = [best["id"].alias(label)] + ([best["d"].alias(distance)] if distance else [])
    return df.select(*[c for c in df.columns if c not in (label, distance)], *extra)


def rank_score(cols: Sequence[str] = NORM_COLUMNS) -> Column:
    """Value of a centre: low recency is good, high frequency and spend are good."""
    r, f, m = (F.col(c) for c in cols)
    return (F.lit(1.0) - r) + f + m


def name_centres_by_rank(centres: DataFrame, rules: SegmentRules = SegmentRules(),
                         cols: Sequence[str] = NORM_COLUMNS) -> DataFrame:
    """``cluster_id``, ``rank_score`` and the name of each centre by value rank.

    The window has no partition key on purpose: it orders the centre table,
    which holds k rows. It fails if there are more centres than names.
    """
    scored = centres.select("cluster_id", *cols, rank_score(cols).alias("rank_score"))
    order = Window.orderBy(F.col("rank_score").desc(), F.col("cluster_id").asc())
    names = F.array(*[F.lit(n) for n in rules.rank_names])
    unnamed = F.raise_error(F.lit(f"more centres than the {len(rules.rank_names)} segment names"))
    return scored.withColumn("segment", F.coalesce(F.try_element_at(names, F.row_number().over(order)), unnamed))


def segment_by_id(label: Column, rules: SegmentRules = SegmentRules()) -> Column:
    """The original job's fixed id -> name mapping (it ignores what the centre holds)."""
    expr = None
    for i, name in enumerate(rules.id_names):
        expr = F.when(label == i, F.lit(name)) if expr is None else expr.when(label == i, F.lit(name))
    return expr.otherwise(F.lit(rules.id_default_name))


def segment_name(label: Column, centres: Sequence[Centre]) -> Column:
    expr = None
    for c in centres:
        expr = (F.when(label == c.cluster_id, F.lit(c.segment)) if expr is None
                else expr.when(label == c.cluster_id, F.lit(c.segment)))
    return expr


def segment_table(scored: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """The 14-column segment table from scored customers and named centres.

    Scaling uses every customer with complete measures (negative recency
    included); only afterwards are rows with a negative R, F or M removed.
    """
    scaled = rfm_minmax(scored, keep=SCORED_COLUMNS)
    label = nearest(NORM_COLUMNS, centres)["id"]
    cols = [label.alias("cluster_label") if c == "cluster_label"
            else segment_name(label, centres).alias("segment") if c == "segment" else F.col(c)
            for c in SEGMENT_COLUMNS]
    return scaled.filter((F.col("R") >= 0) & (F.col("F") >= 0) & (F.col("M") >= 0)).select(*cols)


def fit_kmeans(points: DataFrame, cols: Sequence[str] = NORM_COLUMNS, rules: SegmentRules = SegmentRules(),
               k: int | None = None, key: str = "user_id") -> KMeansModel:
    """Fit k-means on ``cols`` of ``points``.

    MLlib's result depends on how the points are partitioned, so the points
    are first laid out by a hash of ``key`` into a fixed number of partitions
    (``rules.fit_partitions``, default the session's shuffle partitions) and
    sorted within partitions: the same input and settings then always give
    the same centres.
    """
    if points.limit(1).count() == 0:
        raise ValueError("no points to cluster: no customer has complete measures")
    return _fit(_laid_out(points, cols, rules, key), k or rules.k, rules)


def _laid_out(points: DataFrame, cols: Sequence[str], rules: SegmentRules, key: str = "user_id") -> DataFrame:
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points.select(key, *cols))
    parts = rules.fit_partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return assembled.repartition(parts, key).sortWithinPartitions(key)


def _fit(laid_out: DataFrame, k: int, rules: SegmentRules) -> KMeansModel:
    if k > rules.max_centroids:
        raise ValueError(f"k = {k} is above max_centroids = {rules.max_centroids}")
    return KMeans(k=k, maxIter=rules.max_iter, seed=rules.seed, tol=rules.tol, featuresCol="_features",
                  predictionCol="_cluster").fit(laid_out)


def model_centres(model: KMeansModel) -> list[Centre]:
    return [Centre(i, tuple(float(v) for v in c)) for i, c in enumerate(model.clusterCenters())]


def centres_frame(spark: SparkSession, centres: Sequence[Centre], cols: Sequence[str] = NORM_COLUMNS) -> DataFrame:
    """A (small) DataFrame of centres: ``cluster_id`` and coordinates."""
    schema = "cluster_id INT, " + ", ".join(f"{c} DOUBLE" for c in cols)
    return spark.createDataFrame([(c.cluster_id, *c.coords) for c in centres], schema)


def with_rank_names(spark: SparkSession, centres: Sequence[Centre], rules: SegmentRules = SegmentRules(),
                    cols: Sequence[str] = NORM_COLUMNS) -> list[Centre]:
    """Centres named by value rank (same rule as ``name_centres_by_rank``)."""
    named = name_centres_by_rank(centres_frame(spark, centres, cols), rules, cols)
    return collect_centres(named, cols, rules, name_col="segment")


def cluster_sizes_with_centres(points: DataFrame, centres: Sequence[Centre], spark: SparkSession,
                               cols: Sequence[str] = NORM_COLUMNS) -> DataFrame:
    """Centre coordinates with the number of points nearest to each (empty centres omitted)."""
    sizes = (assign_nearest(points, centres, cols, distance=None)
             .groupBy("cluster_label").agg(F.count(F.lit(1)).alias("size")))
    return (centres_frame(spark, centres, cols)
            .join(F.broadcast(sizes), F.col("cluster_id") == F.col("cluster_label"))
            .select("cluster_id", *cols, "size"))


def fits_by_k(points: DataFrame, ks: Sequence[int], rules: SegmentRules = SegmentRules(),
              cols: Sequence[str] = NORM_COLUMNS) -> dict[int, list[Centre]]:
    """The centres of a k-means fit per k; the points are laid out once and kept for all fits."""
    laid_out = reliable(_laid_out(points, cols, rules))
    return {k: model_centres(_fit(laid_out, k, rules)) for k in ks}


def cost_by_k(points: DataFrame, fits: dict[int, list[Centre]], cols: Sequence[str] = NORM_COLUMNS) -> DataFrame:
    """Within-cluster cost and non-empty cluster count of every fit, from its centres, in one pass over the points."""
    aggs = []
    for k, centres in fits.items():
        best = nearest(cols, centres)
        aggs.append(F.sum(best["d"]).alias(f"cost_{k}"))
        for c in centres:
            aggs.append(F.count_if(best["id"] == c.cluster_id).alias(f"n_{k}_{c.cluster_id}"))
    totals = points.agg(*aggs)
    rows = []
    for k, centres in fits.items():
        non_empty = sum((F.col(f"n_{k}_{c.cluster_id}") > 0).cast("int") for c in centres)
        rows.append(F.struct(F.lit(k).alias("k"), F.col(f"cost_{k}").alias("cost"),
                             non_empty.cast("int").alias("clusters")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def silhouette(points: DataFrame, label: str = "cluster_label", cols: Sequence[str] = NORM_COLUMNS) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, computed exactly in one pass.

    The mean squared distance from a point x to the members of a cluster C is
    ``|x|^2 - 2 x.S_C / n_C + Q_C / n_C`` with S_C the coordinate sums and Q_C
    the sum of squared norms, so per-cluster sums (one row per cluster) replace
    all pairwise distances.
    """
    norm2 = None
    for c in cols:
        norm2 = F.col(c) * F.col(c) if norm2 is None else norm2 + F.col(c) * F.col(c)
    pts = points.select(F.col(label).alias("_c"), *cols).withColumn("_q", norm2)
    per_cluster = pts.groupBy("_c").agg(F.count(F.lit(1)).alias("n"), F.sum("_q").alias("q"),
                                        *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)])
    stats = per_cluster.agg(F.array_sort(F.collect_list(F.struct(
        F.col("_c").alias("c"), "n", "q", *[f"s{i}" for i in range(len(cols))]))).alias("a")).scalar()
    x = pts.withColumn("_stats", stats)

    def total_d(s):
        dot = None
        for i, c in enumerate(cols):
            term = F.col(c) * s[f"s{i}"]
            dot = term if dot is None else dot + term
        return s["n"] * F.col("_q") - F.lit(2.0) * dot + s["q"]

    own = F.filter("_stats", lambda s: s["c"] == F.col("_c"))[0]
    others = F.filter("_stats", lambda s: s["c"] != F.col("_c"))
    a = F.try_divide(total_d(own), own["n"] - F.lit(1))
    b = F.array_min(F.transform(others, lambda s: F.try_divide(total_d(s), s["n"])))
    s_i = (F.when(own["n"] <= 1, F.lit(0.0))
           .when(F.greatest(a, b) == 0, F.lit(0.0))
           .otherwise((b - a) / F.greatest(a, b)))
    scored = x.select(s_i.alias("s"), F.size(F.col("_stats")).alias("k"))
    return scored.agg(F.count(F.lit(1)).alias("points"),
                      F.coalesce(F.max("k"), F.lit(0)).cast("int").alias("clusters"),
                      F.when(F.max("k") >= 2, F.avg("s")).alias("silhouette"))
