"""Pattern analysis: seven-day customer features, standard scaling, isolation
forest, random-forest and boosted-tree classifiers, the blended prediction,
k-means clusters, trailing time series, the merchant link graph, drift and
run metrics.

Models are fitted on the data of the run with MLlib (forest, boosted trees,
k-means, logistic regression). MLlib has no isolation forest, so its trees are
grown in ``applyInPandas`` (one group per tree, each a bounded sub-sample)
and the small fitted forest is broadcast to score every customer.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import (
    as_date, as_datetime, date_lit, epoch_micros, hour_floor, on_day, ts_lit,
)
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.frames import trailing_sums
from ledgerwatch.plans import payments as pay
from ledgerwatch.plans.fraud import is_foreign, is_risky_merchant, with_home_country
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2024, 3, 31)
BASE_AS_OF = dt.datetime(2024, 3, 24)
FEATURES = [
    "avg_transaction_amount_7d", "transaction_frequency_7d", "unique_merchants_7d",
    "weekend_activity_ratio", "high_risk_merchant_ratio", "cross_border_transaction_ratio",
    "customer_tenure_days",
]
SCALED = [f"{f}_scaled" for f in FEATURES]
ISOLATION_THRESHOLD, FOREST_THRESHOLD, BOOSTED_THRESHOLD = 0.7, 0.75, 0.8
BLEND = (0.3, 0.4, 0.3)
ANOMALY_THRESHOLD = 0.85
FRAME_MINUTES = [10, 30, 60, 240]
HUB_CUSTOMERS = 50


def feature_window(clean: DataFrame, as_of) -> DataFrame:
    t = as_datetime(as_of)
    return clean.filter((F.col("transaction_timestamp") > ts_lit(t - dt.timedelta(days=7)))
                        & (F.col("transaction_timestamp") <= ts_lit(t)))


def customer_features(clean: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Seven-day behaviour features per customer active in (as_of − 7 days, as_of]."""
    t = as_datetime(as_of)
    window = with_home_country(feature_window(clean, t), customers)
    per = (window.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"),
                (F.sum("transaction_amount").cast("double") / F.count(F.lit(1))).alias("avg_transaction_amount_7d"),
                F.count_distinct("merchant_id").cast("int").alias("unique_merchants_7d"),
                F.count_if(F.dayofweek("transaction_timestamp").isin(1, 7)).alias("weekend"),
                F.count_if(is_risky_merchant()).alias("risky"),
                F.count_if(is_foreign()).alias("foreign")))
    tenure = customers.select("customer_id", F.datediff(date_lit(t.date()), F.col("opened_date"))
                              .cast("int").alias("customer_tenure_days"))
    return (per.join(tenure, "customer_id", "left")
            .select("customer_id", ts_lit(t).alias("feature_timestamp"), "avg_transaction_amount_7d",
                    (F.col("n") / 7.0).alias("transaction_frequency_7d"), "unique_merchants_7d",
                    (F.col("weekend") / F.col("n")).alias("weekend_activity_ratio"),
                    (F.col("risky") / F.col("n")).alias("high_risk_merchant_ratio"),
                    (F.col("foreign") / F.col("n")).alias("cross_border_transaction_ratio"),
                    "customer_tenure_days"))


def scale_features(features: DataFrame, cols=None) -> DataFrame:
    """(x − mean) / sample deviation per feature over non-NULL values; 0 when the
    deviation is 0 or undefined; NULL stays NULL. The statistics are one row."""
    cols = cols or FEATURES
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                         *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])
    scaled = [F.when(F.col(c).isNull(), F.lit(None).cast("double"))
              .when(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0, F.lit(0.0))
              .otherwise((F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(f"{c}_scaled") for c in cols]
    return features.crossJoin(F.broadcast(stats)).select("customer_id", *scaled)


def customer_labels(clean: DataFrame, as_of) -> DataFrame:
    """Confirmed-fraud label per customer from chargebacks in the feature window:
    true if any, false if all known flags are false, absent if all unknown."""
    return (feature_window(clean, as_of).groupBy("customer_id")
            .agg(F.max(F.col("chargeback_flag").cast("int")).alias("label"))
            .filter(F.col("label").isNotNull()))


def _is_training(col="customer_id"):
    return F.substring(F.col(col), -1, 1).isin(*[str(i) for i in range(8)])


def _assembled(scaled: DataFrame) -> DataFrame:
    filled = scaled.fillna(0.0, subset=SCALED)
    return VectorAssembler(inputCols=SCALED, outputCol="features").transform(filled)


def _probability(df: DataFrame, col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def _only_label(train: DataFrame) -> float | None:
    """The label that all training rows share, if they don't hold both; 0 without rows."""
    found = [r["label"] for r in train.select("label").distinct().collect()]
    return None if len(found) > 1 else float(found[0]) if found else 0.0


def classifier_scores(scaled: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """Random-forest and boosted-tree fraud probabilities for every customer, fitted
    on labelled customers whose id ends in 0-7, with the forest's feature importances.

    Where the week's labels are all alike there is nothing to tell apart: every customer
    gets that label as probability, and all features have an equal share of importance."""
    data = _assembled(scaled)
    train = data.join(labels, "customer_id").filter(_is_training()) \
        .withColumn("label", F.col("label").cast("double")).persist()
    only = _only_label(train)
    if only is not None:
        train.unpersist()
        return data.select(
            "customer_id", F.lit(only).alias("forest_score"), F.lit(only).alias("boosted_score"),
            F.lit(only >= FOREST_THRESHOLD).alias("forest_flag"), F.lit(only >= BOOSTED_THRESHOLD).alias("boosted_flag"),
            F.create_map(*[F.lit(x) for name in FEATURES for x in (name, 1 / len(FEATURES))]).alias("feature_importance"))
    forest = RandomForestClassifier(numTrees=60, maxDepth=6, seed=seed, labelCol="label",
                                    probabilityCol="p_rf", rawPredictionCol="raw_rf",
                                    predictionCol="pred_rf").fit(train)
    boosted = (GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=seed, labelCol="label")
               .setProbabilityCol("p_gb").setRawPredictionCol("raw_gb").setPredictionCol("pred_gb")
               .fit(train))
    train.unpersist()
    importances = forest.featureImportances.toArray()
    total = float(importances.sum()) or 1.0
    imp_map = F.create_map(*[x for name, v in zip(FEATURES, importances)
                             for x in (F.lit(name), F.lit(float(v) / total))])
    scored = boosted.transform(forest.transform(data))
    return scored.select(
        "customer_id",
        _probability(scored, "p_rf").alias("forest_score"),
        _probability(scored, "p_gb").alias("boosted_score"),
        (_probability(scored, "p_rf") >= FOREST_THRESHOLD).alias("forest_flag"),
        (_probability(scored, "p_gb") >= BOOSTED_THRESHOLD).alias("boosted_flag"),
        imp_map.alias("feature_importance"))


def logistic_scores(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    data = _assembled(scaled)
    train = data.join(labels, "customer_id").filter(_is_training()) \
        .withColumn("label", F.col("label").cast("double")).persist()
    only = _only_label(train)
    if only is not None:
        train.unpersist()
        return data.select("customer_id", F.lit(only).alias("logistic_score"))
    model = LogisticRegression(maxIter=100, regParam=0.01, labelCol="label").fit(train)
    train.unpersist()
    out = model.transform(data)
    return out.select("customer_id", _probability(out).alias("logistic_score"))


# ---------------------------------------------------------------- isolation forest

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (np.log(n - 1.0) + 0.5772156649) - 2.0 * (n - 1.0) / n


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; nodes as parallel lists (feature, split, left, right, size)."""
    feat, split, left, right, size = [], [], [], [], []

    def grow(idx, depth):
        node = len(feat)
        feat.append(-1); split.append(0.0); left.append(-1); right.append(-1); size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            return node
        pts = x[idx]
        lo, hi = pts.min(axis=0), pts.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node
        f = int(rng.choice(usable))
        s = float(rng.uniform(lo[f], hi[f]))
        go_left = pts[:, f] < s
        feat[node], split[node] = f, s
        l_node = grow(idx[go_left], depth + 1)
        r_node = grow(idx[~go_left], depth + 1)
        left[node], right[node] = l_node, r_node
        return node

    grow(np.arange(len(x)), 0)
    return feat, split, left, right, size


def _path_length(tree, x: np.ndarray) -> np.ndarray:
    feat, split, left, right, size = (np.asarray(a) for a in tree)
    rest = np.array([_c(s) for s in size])  # per node, not per row
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        f = feat[node[active]]
        go_left = x[active, f] < split[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        depth[active] += 1
        active = feat[node] >= 0
    return depth + rest[node]


def isolation_scores(scaled: DataFrame, trees: int = 100, sample_size: int = 256,
                     seed: int = 11, threshold: float = ISOLATION_THRESHOLD) -> DataFrame:
    """Isolation-forest anomaly score 2^(−E[h(x)] / c(ψ)) per customer (Liu, Ting
    and Zhou, 2008). Each tree sees a hash-chosen sub-sample of about ψ rows."""
    spark = scaled.sparkSession
    data = scaled.fillna(0.0, subset=SCALED)
    n = data.count()
    if n == 0:
        return spark.createDataFrame([], "customer_id string, isolation_score double, isolation_flag boolean")
    psi = min(sample_size, n)
    rate = min(1.0, 1.5 * psi / n)
    sampled = (data.select("customer_id", *SCALED,
                           F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
               .withColumn("h", F.xxhash64("customer_id", "tree", F.lit(seed)))
               .filter((F.abs(F.col("h") % 1_000_000) / 1e6) < rate))
    max_depth = int(np.ceil(np.log2(max(psi, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["h", "customer_id"]).head(psi)
        tree_id = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100_003 + tree_id)
        f, s, l, r, z = _grow_tree(pdf[SCALED].to_numpy(dtype=float), rng, max_depth)
        return pd.DataFrame({"tree": [tree_id], "feat": [f], "split": [s], "left": [l],
                             "right": [r], "size": [z], "n": [len(pdf)]})

    forest_schema = ("tree int, feat array<int>, split array<double>, left array<int>, "
                     "right array<int>, size array<int>, n int")
    forest = sampled.groupBy("tree").applyInPandas(fit, forest_schema).collect()
    model = spark.sparkContext.broadcast([(list(t.feat), list(t.split), list(t.left), list(t.right),
                                           list(t.size)) for t in forest])
    norm = _c(psi)

    def score(batches):
        for pdf in batches:
            x = pdf[SCALED].to_numpy(dtype=float)
            depth = np.mean([_path_length(t, x) for t in model.value], axis=0) if model.value else np.zeros(len(x))
            s = np.power(2.0, -depth / norm) if norm > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({"customer_id": pdf["customer_id"], "isolation_score": s,
                                "isolation_flag": s >= threshold})

    return data.select("customer_id", *SCALED).mapInPandas(
        score, "customer_id string, isolation_score double, isolation_flag boolean")


# ---------------------------------------------------------------- blend

def blend_predictions(iso: DataFrame, clf: DataFrame, as_of, model_version: str = "v1") -> DataFrame:
    """Fraud probability 0.3 × isolation + 0.4 × forest + 0.3 × boosted, with
    confidence, risk factors and pattern type."""
    w_iso, w_rf, w_gb = BLEND
    j = iso.select("customer_id", "isolation_score").join(
        clf.select("customer_id", "forest_score", "boosted_score"), "customer_id")
    scores = [F.col("isolation_score"), F.col("forest_score"), F.col("boosted_score")]
    factors = F.array_compact(F.array(
        F.when(F.col("isolation_score") >= ISOLATION_THRESHOLD, F.lit("ISOLATION_FOREST")),
        F.when(F.col("forest_score") >= FOREST_THRESHOLD, F.lit("RANDOM_FOREST")),
        F.when(F.col("boosted_score") >= BOOSTED_THRESHOLD, F.lit("GRADIENT_BOOSTING"))))
    return (j.filter(F.col("isolation_score").isNotNull() & F.col("forest_score").isNotNull()
                     & F.col("boosted_score").isNotNull())
            .withColumn("risk_factors", factors)
            .select("customer_id", date_lit(as_datetime(as_of).date()).alias("prediction_date"),
                    F.lit(model_version).alias("model_version"), "isolation_score", "forest_score",
                    "boosted_score",
                    (w_iso * scores[0] + w_rf * scores[1] + w_gb * scores[2]).alias("fraud_probability"),
                    F.col("isolation_score").alias("anomaly_score"),
                    (F.col("isolation_score") >= ANOMALY_THRESHOLD).alias("anomaly_flag"),
                    (F.lit(1.0) - (F.greatest(*scores) - F.least(*scores))).alias("confidence_score"),
                    "risk_factors",
                    F.coalesce(F.get(F.col("risk_factors"), 0), F.lit("NORMAL")).alias("pattern_type")))


def pattern_run_metrics(predictions: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (predictions.filter(F.col("prediction_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("total_predictions"),
                 F.count_distinct(F.when(F.col("confidence_score") >= 0.7, F.col("pattern_type")))
                 .alias("confident_pattern_types"),
                 F.count_if(F.col("fraud_probability") >= 0.8).alias("high_risk_predictions"),
                 F.round(F.avg("confidence_score"), 3).alias("mean_confidence"))
            .select(date_lit(d).alias("process_date"), "*"))


# ---------------------------------------------------------------- clusters

def kmeans_clusters(scaled: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """k-means on the seven scaled features, refined with Lloyd steps until every
    centre is its members' mean and every customer sits at its nearest centre."""
    complete = scaled.dropna(subset=SCALED)
    data = VectorAssembler(inputCols=SCALED, outputCol="features").transform(complete).persist()
    try:
        if data.isEmpty():
            return complete.sparkSession.createDataFrame([], "customer_id string, cluster_id int, distance double")
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(data)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        vec = F.array(*[F.col(c) for c in SCALED])
        while True:
            assigned = _nearest(data, vec, centres)
            means = (assigned.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in SCALED])
                     .orderBy("cluster_id").collect())
            new = {int(r["cluster_id"]): [float(r[c]) for c in SCALED] for r in means}
            updated = [new.get(i, centres[i]) for i in range(len(centres))]
            if np.allclose(np.array(updated), np.array(centres), rtol=0, atol=1e-12):
                break
            centres = updated
        return _nearest(data, vec, centres).select("customer_id", "cluster_id", "distance")
    finally:
        data.unpersist()


def _nearest(data: DataFrame, vec, centres) -> DataFrame:
    dists = [F.sqrt(F.aggregate(F.zip_with(vec, F.array(*[F.lit(v) for v in c]),
                                           lambda a, b: (a - b) * (a - b)),
                                F.lit(0.0), lambda acc, x: acc + x)) for c in centres]
    pairs = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    best = F.array_min(pairs)
    return data.select("*", best["i"].cast("int").alias("cluster_id"), best["d"].alias("distance"))


# ---------------------------------------------------------------- time series

def time_series(clean: DataFrame, day, frames=None) -> DataFrame:
    """Trailing count, sum and the amount's z-score against the other payments of
    each frame (t − w, t], from any day, for the payments of ``day``."""
    frames = frames or FRAME_MINUTES
    d = as_date(day)
    rows = clean.filter((F.col("transaction_timestamp") >= ts_lit(as_datetime(d) - dt.timedelta(minutes=max(frames))))
                        & (F.col("transaction_timestamp") < ts_lit(d + dt.timedelta(days=1)))) \
        .select("transaction_id", "customer_id", "transaction_timestamp", "transaction_amount") \
        .withColumn("sq", (F.col("transaction_amount") * F.col("transaction_amount")).cast("decimal(38,4)"))
    framed = trailing_sums(rows, "customer_id", "transaction_timestamp", {str(m): m * 60_000_000 for m in frames},
                           {"n": F.lit(1), "s": F.col("transaction_amount"), "q": F.col("sq")}) \
        .filter(on_day("transaction_timestamp", d))
    per_frame = F.explode(F.array(*[F.struct(F.lit(m).alias("frame_minutes"), F.col(f"n{m}").alias("n"),
                                             F.col(f"s{m}").alias("s"), F.col(f"q{m}").alias("q"))
                                    for m in frames])).alias("f")
    flat = framed.select("transaction_id", "customer_id", "transaction_amount", "sq", per_frame) \
        .select("*", "f.*").drop("f")
    x = F.col("transaction_amount")
    others = F.col("n") - 1
    o_sum = F.col("s") - x
    # Exact in decimals: n'·Σx² − (Σx)² over the other rows is zero exactly when they are equal.
    spread = others.cast("decimal(20,0)") * (F.col("q") - F.col("sq")) - o_sum * o_sum
    var = spread.cast("double") / (others * (others - 1)).cast("double")
    z = F.when((others >= 2) & (spread > 0),
               (x.cast("double") - o_sum.cast("double") / others) / F.sqrt(var))
    return flat.select("transaction_id", F.col("frame_minutes").cast("int").alias("frame_minutes"), "customer_id",
                       F.col("n").cast("long").alias("trailing_count"),
                       F.col("s").cast("decimal(15,2)").alias("trailing_sum"),
                       z.alias("z_score"))


# ---------------------------------------------------------------- graph

def merchant_links(clean: DataFrame, day, hub_customers: int = HUB_CUSTOMERS) -> DataFrame:
    """Customers linked by paying one non-hub merchant in the same UTC hour:
    degree, connected component (smallest member id) and component size.

    Hubs (more than ``hub_customers`` distinct customers on the day) are left out,
    which bounds every (merchant, hour) group and so the pairs it can emit.
    """
    visits = (clean.filter(on_day("transaction_timestamp", day) & F.col("merchant_id").isNotNull())
              .select("merchant_id", hour_floor("transaction_timestamp").alias("hour"), "customer_id")
              .distinct())
    hubs = (visits.groupBy("merchant_id").agg(F.count_distinct("customer_id").alias("c"))
            .filter(F.col("c") > hub_customers).select("merchant_id"))
    kept = visits.join(hubs, "merchant_id", "left_anti")
    a, b = kept.alias("a"), kept.alias("b")
    edges = (a.join(b, (F.col("a.merchant_id") == F.col("b.merchant_id")) & (F.col("a.hour") == F.col("b.hour"))
                    & (F.col("a.customer_id") < F.col("b.customer_id")))
             .select(F.col("a.customer_id").alias("src"), F.col("b.customer_id").alias("dst")).distinct())
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = both.groupBy(F.col("src").alias("customer_id")).agg(F.count(F.lit(1)).alias("degree"))
    comp = connected_components(edges, "src", "dst")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (degree.join(comp, "customer_id").join(sizes, "component_id")
            .select("customer_id", F.col("degree").cast("long"), "component_id",
                    F.col("component_size").cast("long")))


# ---------------------------------------------------------------- drift

def drift_psi(base: DataFrame, current: DataFrame, labels: DataFrame, as_of,
              psi_limit: float = 0.1, accuracy_limit: float = 0.85, bins: int = 10) -> DataFrame:
    """Population stability index of fraud_probability over fixed bins, and the
    accuracy of (p >= 0.5) against the labels."""
    spark = base.sparkSession
    bin_of = F.least(F.floor(F.col("fraud_probability") * bins), F.lit(bins - 1)).cast("int")
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))

    def shares(df, name):
        total = df.agg(F.count(F.lit(1)).alias("t"))
        counts = df.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("c"))
        return (grid.join(counts, "bin", "left").crossJoin(total)
                .select("bin", F.greatest(F.lit(0.0001), F.coalesce(F.col("c"), F.lit(0)) / F.col("t"))
                        .alias(name)))

    psi = (shares(base, "b").join(shares(current, "c"), "bin")
           .agg(F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi")))
    acc = (current.join(labels, "customer_id")
           .agg(F.avg(((F.col("fraud_probability") >= 0.5).cast("int") == F.col("label")).cast("double"))
                .alias("accuracy")))
    return psi.crossJoin(acc).select(
        ts_lit(as_of).alias("as_of"), "psi", "accuracy",
        (F.col("psi") > psi_limit).alias("drift_flag"),
        F.coalesce(F.col("accuracy") < accuracy_limit, F.lit(False)).alias("low_accuracy_flag"))


# ---------------------------------------------------------------- queries

class PatternRun:
    """The chain for one as_of: features, scaled features, labels and model scores."""

    def __init__(self, clean: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF):
        self.as_of = as_datetime(as_of)
        self.clean = clean
        # Scaling reads the features twice; the payments are cleaned for them once.
        self.features = customer_features(clean, customers, self.as_of).persist()
        self.scaled = scale_features(self.features).persist()
        self.labels = customer_labels(clean, self.as_of).persist()
        self._iso = self._clf = None

    @property
    def isolation(self) -> DataFrame:
        if self._iso is None:
            self._iso = isolation_scores(self.scaled).persist()
        return self._iso

    @property
    def classifiers(self) -> DataFrame:
        if self._clf is None:
            self._clf = classifier_scores(self.scaled, self.labels).persist()
        return self._clf

    def predictions(self, model_version: str = "v1") -> DataFrame:
        return blend_predictions(self.isolation, self.classifiers, self.as_of, model_version)


def _run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> PatternRun:
    return PatternRun(_window_clean(spark, root, as_of), read_table(spark, root, "bank_customers"), as_of)


def _window_clean(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Clean payments of the seven-day feature window (as_of − 7 days, as_of]."""
    t = as_datetime(as_of)
    return pay.load_clean(spark, root, t - dt.timedelta(days=7), t + dt.timedelta(microseconds=1))


def run_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_features(_window_clean(spark, root, as_of), read_table(spark, root, "bank_customers"), as_of)


def run_scaled(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scale_features(run_features(spark, root, as_of))


def run_isolation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, root, as_of).isolation


def run_classifiers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, root, as_of).classifiers


def run_predictions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, root, as_of).predictions()


def run_clusters(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kmeans_clusters(run_scaled(spark, root, as_of))


def run_time_series(spark: SparkSession, root: str, day=DEFAULT_AS_OF.date()) -> DataFrame:
    d = as_date(day)
    start = as_datetime(d) - dt.timedelta(minutes=max(FRAME_MINUTES))
    return time_series(pay.load_clean(spark, root, start, d + dt.timedelta(days=1)), d)


def run_merchant_graph(spark: SparkSession, root: str, day=DEFAULT_AS_OF.date()) -> DataFrame:
    d = as_date(day)
    return merchant_links(pay.load_clean(spark, root, d, d + dt.timedelta(days=1)), d)


def run_pattern_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pattern_run_metrics(run_predictions(spark, root, as_of), as_datetime(as_of).date())


def run_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, base_as_of=BASE_AS_OF) -> DataFrame:
    customers = read_table(spark, root, "bank_customers")
    current = PatternRun(_window_clean(spark, root, as_of), customers, as_of)
    base = PatternRun(_window_clean(spark, root, base_as_of), customers, base_as_of)
    return drift_psi(base.predictions(), current.predictions(), current.labels, as_of)


def analysis_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model_version: str = "v1",
                 out: str | None = None, now=None) -> DataFrame:
    """The whole pattern job for ``as_of``; returns the prediction rows.

    Writes the feature table, predictions partitioned by prediction_date and
    model_version, clusters, time series, the merchant graph, run metrics, drift
    against the previous week and the next queue state (lag 3 minutes)."""
    t = as_datetime(as_of)
    out = out or run_folder(spark, "pattern")
    # Every step below reads payments of this fortnight or of the day itself, so they are cleaned once.
    stage = run_folder(spark, "pattern_payments")
    pay.load_clean(spark, root, t - dt.timedelta(days=14), t.date() + dt.timedelta(days=1)).write.parquet(stage)
    clean = spark.read.parquet(stage)
    customers = read_table(spark, root, "bank_customers")
    run = PatternRun(clean, customers, t)
    sinks.write_snapshot(run.features, out, "feature_store")
    preds_path = os.path.join(out, "pattern_predictions")
    sinks.append_partitioned(run.predictions(model_version), preds_path, ["prediction_date", "model_version"])
    preds = spark.read.parquet(preds_path).filter(F.col("prediction_date") == date_lit(t.date()))
    kmeans_clusters(run.scaled).write.mode("overwrite").parquet(os.path.join(out, "pattern_clusters"))
    time_series(clean, t.date()).write.mode("overwrite").parquet(os.path.join(out, "pattern_time_series"))
    merchant_links(clean, t.date()).write.mode("overwrite").parquet(os.path.join(out, "merchant_link_graph"))
    sinks.write_daily(pattern_run_metrics(preds, t.date()), os.path.join(out, "pattern_run_metrics"), days=[t.date()])
    base = PatternRun(clean, customers, t - dt.timedelta(days=7))
    drift_psi(base.predictions(model_version), preds, run.labels, t) \
        .write.mode("overwrite").parquet(os.path.join(out, "model_drift"))
    sinks.write_snapshot(pay.advance_pending(read_table(spark, root, "payment_events"), now or t, 3), out,
                         "payment_queue_next")
    return preds.select(*blend_predictions(run.isolation, run.classifiers, t, model_version).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), as_of = 2024-03-31 00:00

_FEATURES_CTE = f"""{pay.CLEAN_PAYMENTS_CTE},
w AS (SELECT c.*, b.home_country AS home FROM clean c LEFT JOIN bank_customers b USING (customer_id)
      WHERE c.transaction_timestamp > TIMESTAMP '2024-03-24' AND c.transaction_timestamp <= TIMESTAMP '2024-03-31'),
features AS (
  SELECT w.customer_id, TIMESTAMP '2024-03-31' AS feature_timestamp,
    sum(transaction_amount)::DOUBLE / count(*) AS avg_transaction_amount_7d, count(*) / 7.0 AS transaction_frequency_7d,
    count(DISTINCT merchant_id)::INT AS unique_merchants_7d,
    count(*) FILTER (WHERE dayofweek(transaction_timestamp) IN (0, 6)) / count(*) AS weekend_activity_ratio,
    count(*) FILTER (WHERE upper(trim(merchant_category)) IN ('GAMBLING', 'CRYPTO', 'JEWELRY', 'MONEY_TRANSFER'))
      / count(*) AS high_risk_merchant_ratio,
    count(*) FILTER (WHERE location_country <> upper(trim(home))) / count(*) AS cross_border_transaction_ratio,
    datediff('day', any_value(b.opened_date), DATE '2024-03-31')::INT AS customer_tenure_days
  FROM w LEFT JOIN bank_customers b USING (customer_id) GROUP BY w.customer_id)"""

FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"

_SCALED_COLS = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS {c}_scaled" for c in FEATURES)
SCALED_SQL = f"WITH {_FEATURES_CTE} SELECT customer_id, {_SCALED_COLS} FROM features"

# Trailing frames by self-join; the z-score uses the frame without the payment itself.
TIME_SERIES_SQL = f"""WITH {pay.CLEAN_PAYMENTS_CTE},
p AS (SELECT * FROM clean WHERE transaction_timestamp >= TIMESTAMP '2024-03-31'
      AND transaction_timestamp < TIMESTAMP '2024-04-01'),
f AS (SELECT unnest([10, 30, 60, 240]) AS m)
SELECT p.transaction_id, f.m::INT AS frame_minutes, p.customer_id, count(*) AS trailing_count,
  CAST(sum(o.transaction_amount) AS DECIMAL(15,2)) AS trailing_sum,
  CASE WHEN count(*) FILTER (WHERE o.transaction_id <> p.transaction_id) >= 2
        AND stddev_samp(o.transaction_amount::DOUBLE) FILTER (WHERE o.transaction_id <> p.transaction_id) > 0
       THEN (any_value(p.transaction_amount)::DOUBLE
             - avg(o.transaction_amount::DOUBLE) FILTER (WHERE o.transaction_id <> p.transaction_id))
            / stddev_samp(o.transaction_amount::DOUBLE) FILTER (WHERE o.transaction_id <> p.transaction_id) END
    AS z_score
FROM p CROSS JOIN f JOIN clean o ON o.customer_id = p.customer_id
  AND o.transaction_timestamp > p.transaction_timestamp - to_minutes(f.m)
  AND o.transaction_timestamp <= p.transaction_timestamp
GROUP BY p.transaction_id, f.m, p.customer_id"""

# Links by self-join, components by recursive label spreading.
MERCHANT_GRAPH_SQL = f"""WITH RECURSIVE {pay.CLEAN_PAYMENTS_CTE},
visits AS (SELECT DISTINCT merchant_id, date_trunc('hour', transaction_timestamp) AS h, customer_id FROM clean
           WHERE transaction_timestamp >= TIMESTAMP '2024-03-31' AND transaction_timestamp < TIMESTAMP '2024-04-01'
             AND merchant_id IS NOT NULL),
kept AS (SELECT * FROM visits WHERE merchant_id NOT IN (
  SELECT merchant_id FROM visits GROUP BY merchant_id HAVING count(DISTINCT customer_id) > 50)),
edges AS (SELECT DISTINCT a.customer_id AS v, b.customer_id AS u FROM kept a JOIN kept b
          ON a.merchant_id = b.merchant_id AND a.h = b.h AND a.customer_id <> b.customer_id),
reach(v, l) AS (SELECT DISTINCT v, v FROM edges UNION SELECT e.u, r.l FROM reach r JOIN edges e ON e.v = r.v),
comp AS (SELECT v, min(l) AS component_id FROM reach GROUP BY v),
deg AS (SELECT v, count(*) AS degree FROM edges GROUP BY v),
size AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY component_id)
SELECT d.v AS customer_id, d.degree, c.component_id, s.component_size
FROM deg d JOIN comp c USING (v) JOIN size s USING (component_id)"""
