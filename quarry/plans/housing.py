"""House-value models over districts: the end-to-end forest, its tuning and scoring, and linear models.

The linear models (least squares, ridge, lasso, gradient descent, learning
curve) need only the count, mean and scatter matrix of
``[features…, label]``: one pass over the rows builds them (mergeable
moments), and the solves happen on that (d+1)×(d+1) summary.
"""

from __future__ import annotations

import json
import math
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core.keyed import uniform
from ..core.moments import scatter_summary
from ..core.position import position_within, prefix_sums
from ..core.session import job_path, path_exists
from ..operators import features as fe
from ..operators import models as mo
from ..operators import sgd
from ..operators.factor import tall_qr
from ..operators.margins import fit_support_vectors
from ..operators.split import id_hash_test, stratified_split
from ..sources.tables import table_identity
from . import districts as ds

SEED = 42
# Every task of a forest fit counts all open nodes of all trees, so few large partitions cost less than many small ones.
ROWS_PER_PARTITION = 50_000
LABEL = "median_house_value"
RAW_NUMERIC = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population",
               "households", "median_income"]
RATIOS = ["rooms_per_household", "bedrooms_per_room", "population_per_household"]
LINEAR_FEATURES = ["longitude", "latitude", "housing_median_age", "total_rooms", "bedrooms_filled", "population",
                   "households", "median_income", "rooms_per_household", "bedrooms_per_room", "population_per_household"]

_RATIO_SQL = ("SELECT *, total_rooms / nullif(households, 0) AS rooms_per_household, "
              "total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room, "
              "population / nullif(households, 0) AS population_per_household, "
              "upper(trim(ocean_proximity)) AS level FROM __THIS__")


# ---------------------------------------------------------------- end-to-end forest

def split_districts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct districts with the stratified 80/20 ``is_test`` flag by income category."""
    d = ds.distinct_districts(spark, root).withColumn("income_cat", ds.income_category())
    out, _ = stratified_split(d, "district_id", "income_cat", 0.2, SEED)
    return out.withColumn("label", F.col(LABEL).cast("double"))


def fit_preparation(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Medians of raw numeric columns and of the ratios, proximity levels — all from ``train``."""
    med = fe.exact_medians(train, RAW_NUMERIC)
    fill_raw = fe.FillValues(state=json.dumps(med))
    ratios = SQLTransformer(statement=_RATIO_SQL)
    staged = ratios.transform(fill_raw.transform(train))
    rmed = fe.exact_medians(staged, RATIOS)
    fill_ratio = fe.FillValues(state=json.dumps(rmed))
    levels = sorted(r[0] for r in staged.select("level").filter(F.col("level").isNotNull()).distinct().collect())
    spec = {"level": {"levels": levels, "names": [f"prox_{fe.safe_name(v)}" for v in levels]}}
    ind = fe.LevelIndicators(state=json.dumps(spec))
    names = RAW_NUMERIC + RATIOS + ind.output_names()
    asm = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[fill_raw, ratios, fill_ratio, ind, asm]), names


def for_forests(rows: DataFrame) -> DataFrame:
    """The rows that forests learn from, cached in partitions whose number depends on their count."""
    return rows.repartition(-(-rows.count() // ROWS_PER_PARTITION) or 1, "district_id").cache()


def forest(n_trees: int, max_features: int, bootstrap: bool, seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=int(n_trees),
                                 featureSubsetStrategy=str(int(max_features)), bootstrap=bool(bootstrap),
                                 maxDepth=10, seed=seed, subsamplingRate=1.0)


def _errors(pred: DataFrame) -> DataFrame:
    r = F.col("prediction") - F.col("label")
    return pred.agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.sqrt(F.avg(r * r)).alias("rmse"),
                    F.avg(F.abs(r)).alias("mae"))


def housing_value_model(spark: SparkSession, root: str) -> DataFrame:
    """Forest of 80 trees (6 features per split, no bootstrap): training and held-out error.

    Preparation is learned on training rows only; the fitted pipeline and
    the test predictions are written.
    """
    d = split_districts(spark, root).cache()
    train = d.filter(~F.col("is_test"))
    test = d.filter(F.col("is_test"))
    prep, _ = fit_preparation(train)
    x = for_forests(prep.transform(train))
    rf = forest(80, 6, False).fit(x)
    model = fe.pipeline_of(prep, rf)
    learned_from = table_identity(spark, root, "districts")
    model.write().overwrite().save(job_path(spark, "housing_value_model", learned_from, "model"))
    pt = model.transform(test).cache()
    pt.select("district_id", "prediction").write.mode("overwrite") \
        .parquet(job_path(spark, "housing_value_model", learned_from, "test_predictions"))
    a = _errors(rf.transform(x)).select(F.lit("train").alias("split"), "*")
    b = _errors(pt).select(F.lit("test").alias("split"), "*")
    return a.unionByName(b)


def _saved_model(spark: SparkSession, root: str) -> PipelineModel:
    """The model learned from these districts; it is trained first if there is none."""
    path = job_path(spark, "housing_value_model", table_identity(spark, root, "districts"), "model")
    if not path_exists(spark, path):
        housing_value_model(spark, root).collect()
    return PipelineModel.load(path)


def housing_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every distinct district with the saved house-value model and write the predictions."""
    model = _saved_model(spark, root)
    d = ds.distinct_districts(spark, root)
    out = model.transform(d).select("district_id", F.col("prediction").cast("double"))
    path = job_path(spark, "housing_batch_scoring", "predictions")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _cv_rmse(x: DataFrame, candidates: list[tuple], k: int = 5) -> list[list[float]]:
    """Per-candidate list of k fold RMSEs; folds are keyed by district id and shared by all candidates."""
    data = x.withColumn("_fold", F.floor(uniform(SEED, "district_id", F.lit("fold")) * k).cast("int")) \
        .select("_fold", "features", "label").cache()
    data.count()
    jobs = []
    for ci, (n_trees, max_f, boot) in enumerate(candidates):
        for f in range(k):
            def run(ci=ci, f=f, n_trees=n_trees, max_f=max_f, boot=boot):
                m = forest(n_trees, max_f, boot).fit(data.filter(F.col("_fold") != f))
                r = m.transform(data.filter(F.col("_fold") == f)) \
                    .agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
                return ci, f, float(r)
            jobs.append(run)
    res = mo.parallel(jobs, workers=x.sparkSession.sparkContext.defaultParallelism)
    out = [[0.0] * k for _ in candidates]
    for ci, f, r in res:
        out[ci][f] = r
    data.unpersist()
    return out


def _prepared_training(spark: SparkSession, root: str):
    train = split_districts(spark, root).filter(~F.col("is_test")).cache()
    prep, _ = fit_preparation(train)
    return prep, for_forests(prep.transform(train))


def housing_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validated grid over forest size, features per split and bootstrap; best refit and saved."""
    prep, x = _prepared_training(spark, root)
    grid = [(t, f, True) for t in (3, 10, 30) for f in (2, 4, 6, 8)] + [(t, f, False) for t in (3, 10) for f in (2, 3, 4)]
    folds = _cv_rmse(x, grid)
    rows = [(t, f, b, float(np.mean(s)), float(np.std(s))) for (t, f, b), s in zip(grid, folds)]
    ranked = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    rank = {(r[0], r[1], r[2]): i + 1 for i, r in enumerate(ranked)}
    best = ranked[0]
    model = fe.pipeline_of(prep, forest(best[0], best[1], best[2]).fit(x))
    model.write().overwrite().save(job_path(spark, "housing_grid_search", "best_model"))
    out = spark.createDataFrame([r + (rank[(r[0], r[1], r[2])],) for r in rows],
                                "n_trees int, max_features int, bootstrap boolean, mean_rmse double, std_rmse double, rank int")
    out.write.mode("overwrite").parquet(job_path(spark, "housing_grid_search", "results"))
    return out


def housing_random_search(spark: SparkSession, root: str) -> DataFrame:
    """Ten seeded draws of (trees 1–199, features 1–7) scored by five-fold CV; best refit and saved."""
    prep, x = _prepared_training(spark, root)
    draws = []
    for i in range(1, 11):
        a = np.random.default_rng([SEED, i])
        draws.append((int(a.integers(1, 200)), int(a.integers(1, 8))))
    folds = _cv_rmse(x, [(t, f, True) for t, f in draws])
    rows = [(i + 1, t, f, float(np.mean(s))) for i, ((t, f), s) in enumerate(zip(draws, folds))]
    ranked = sorted(rows, key=lambda r: (r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    best = ranked[0]
    model = fe.pipeline_of(prep, forest(best[1], best[2], True).fit(x))
    model.write().overwrite().save(job_path(spark, "housing_random_search", "best_model"))
    return spark.createDataFrame([r + (rank[r[0]],) for r in rows],
                                 "draw int, n_trees int, max_features int, mean_rmse double, rank int")


# ---------------------------------------------------------------- linear models

def linear_rows(spark: SparkSession, root: str) -> DataFrame:
    """Prepared features joined to districts; rows with any null feature are left out."""
    f = ds.district_features(spark, root)
    d = ds.distinct_districts(spark, root).select("district_id", *[c for c in RAW_NUMERIC if c != "total_bedrooms"], LABEL)
    j = f.join(d, "district_id")
    cond = F.lit(True)
    for c in LINEAR_FEATURES + [LABEL]:
        cond = cond & F.col(c).isNotNull()
    return j.filter(cond).select("district_id", *[F.col(c).cast("double").alias(c) for c in LINEAR_FEATURES],
                                 F.col(LABEL).cast("double").alias(LABEL))


def _summary(df: DataFrame, group: str | None = None):
    z = df.withColumn("_z", F.array(*[F.col(c) for c in LINEAR_FEATURES + [LABEL]]))
    return scatter_summary(z, "_z", group)


def _ols(n, mean, s):
    d = len(mean) - 1
    w = np.linalg.pinv(s[:d, :d]) @ s[:d, d]
    b = mean[d] - mean[:d] @ w
    sse = s[d, d] - 2 * w @ s[:d, d] + w @ s[:d, :d] @ w
    return w, b, math.sqrt(max(sse, 0.0) / n) if n else float("nan")


def district_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients (minimum norm when collinear) and the training RMSE."""
    n, mean, s = _summary(linear_rows(spark, root))[0]
    w, b, rmse = _ols(n, mean, s)
    rows = [("intercept", float(b))] + [(c, float(v)) for c, v in zip(LINEAR_FEATURES, w)] + [("rmse", rmse)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _standardized(n, mean, s):
    d = len(mean) - 1
    std = np.sqrt(np.maximum(np.diag(s)[:d] / n, 0.0))
    std[std == 0] = 1.0
    sxx = s[:d, :d] / np.outer(std, std)
    sxy = s[:d, d] / std
    return sxx, sxy, std


def district_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge (penalty 1, intercept free) on standardised features; coefficients in standardised units."""
    n, mean, s = _summary(linear_rows(spark, root))[0]
    sxx, sxy, _ = _standardized(n, mean, s)
    w = np.linalg.solve(sxx + np.eye(len(sxy)), sxy)
    rows = [("intercept", float(mean[-1]))] + [(c, float(v)) for c, v in zip(LINEAR_FEATURES, w)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def lasso_cd(c: np.ndarray, r: np.ndarray, lam: float, tol: float = 1e-13, max_iter: int = 100_000, ridge: float = 0.0) -> np.ndarray:
    """Coordinate descent for (1/2)wᵀCw - rᵀw + λ|w|₁ + (ridge/2)|w|² (C the feature covariance, r the covariance with y)."""
    w = np.zeros(len(r))
    for _ in range(max_iter):
        delta = 0.0
        for j in range(len(r)):
            if c[j, j] <= 0:
                continue
            rho = r[j] - c[j] @ w + c[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / (c[j, j] + ridge)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w


def district_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (penalty 0.1) of standardised value on standardised features; which coefficients vanish."""
    n, mean, s = _summary(linear_rows(spark, root))[0]
    sxx, sxy, _ = _standardized(n, mean, s)
    sy = math.sqrt(s[-1, -1] / n) or 1.0
    w = lasso_cd(sxx / n, sxy / (n * sy), 0.1)
    rows = [("intercept", 0.0, True)] + [(c, float(v), bool(abs(v) < 1e-8)) for c, v in zip(LINEAR_FEATURES, w)]
    return spark.createDataFrame(rows, "term string, coefficient double, is_zero boolean")


def district_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic net (penalty 0.1, half on absolute and half on squared weights) of standardised value on standardised features."""
    n, mean, s = _summary(linear_rows(spark, root))[0]
    sxx, sxy, _ = _standardized(n, mean, s)
    sy = math.sqrt(s[-1, -1] / n) or 1.0
    w = lasso_cd(sxx / n, sxy / (n * sy), 0.05, ridge=0.05)
    rows = [("intercept", 0.0, True)] + [(c, float(v), bool(v == 0)) for c, v in zip(LINEAR_FEATURES, w)]
    return spark.createDataFrame(rows, "term string, coefficient double, is_zero boolean")


def district_gradient_descent(spark: SparkSession, root: str) -> DataFrame:
    """1,000 full-batch gradient steps (rate 0.1) on standardised features and label, from the moments."""
    n, mean, s = _summary(linear_rows(spark, root))[0]
    sxx, sxy, _ = _standardized(n, mean, s)
    sy = math.sqrt(s[-1, -1] / n) or 1.0
    d = len(sxy)
    xtx = np.zeros((d + 1, d + 1))
    xtx[0, 0] = n
    xtx[1:, 1:] = sxx
    xty = np.concatenate([[0.0], sxy / sy])
    yty = n * 1.0 if s[-1, -1] > 0 else 0.0
    theta = np.zeros(d + 1)
    rows = []
    for step in range(1, 1001):
        theta = theta - 0.1 * (2.0 / n) * (xtx @ theta - xty)
        mse = (theta @ xtx @ theta - 2 * theta @ xty + yty) / n
        rows.append((step, [float(v) for v in theta], float(mse)))
    return spark.createDataFrame(rows, "step int, theta array<double>, mse double")


def district_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation RMSE of least squares on the first m training rows (by id), m = k/10 of them."""
    rows = linear_rows(spark, root).withColumn("is_test", id_hash_test(F.col("district_id"), 0.2)).cache()
    train = rows.filter(~F.col("is_test"))
    n_train = train.count()
    ms = [int(math.floor(k * n_train / 10 + 0.5)) for k in range(1, 11)]
    pos = position_within(train.withColumn("_id", F.col("district_id").cast("double")), [], [F.col("district_id")],
                          "_id", out="pos", n_rows=n_train)
    bucket = F.lit(10)
    for k in range(10, 0, -1):
        bucket = F.when(F.col("pos") < ms[k - 1], F.lit(k)).otherwise(bucket)
    per = _summary(pos.withColumn("k0", bucket), group="k0")
    test = _summary(rows.filter("is_test"))
    tn, tmean, ts = test.get(0, (0.0, None, None))
    out = []
    acc = None
    for k in range(1, 11):
        if k in per:
            nb, mb, sb = per[k]
            if acc is None:
                acc = (nb, mb.copy(), sb.copy())
            else:
                na, ma, sa = acc
                nn = na + nb
                dl = mb - ma
                acc = (nn, ma + dl * nb / nn, sa + sb + np.outer(dl, dl) * na * nb / nn)
        if acc is None:
            out.append((k, ms[k - 1], None, None))
            continue
        n, mean, s = acc
        w, b, tr = _ols(n, mean, s)
        if tn:
            d = len(w)
            off = tmean[d] - b - tmean[:d] @ w
            sse = ts[d, d] - 2 * w @ ts[:d, d] + w @ ts[:d, :d] @ w + tn * off * off
            va = math.sqrt(max(sse, 0.0) / tn)
        else:
            va = None
        out.append((k, ms[k - 1], tr, va))
    return spark.createDataFrame(out, "k int, m long, train_rmse double, valid_rmse double")


def tree_rule(tree, features: list[str]) -> str:
    """A fitted regression tree over continuous features as a SQL expression of its columns."""
    def rule(node) -> str:
        if node.getClass().getSimpleName() == "LeafNode":
            return f"{node.prediction()!r}D"
        split = node.split()
        return f"CASE WHEN {features[split.featureIndex()]} <= {split.threshold()!r}D THEN {rule(node.leftChild())} ELSE {rule(node.rightChild())} END"

    return rule(tree._java_obj.rootNode())


def district_boosting_stages(spark: SparkSession, root: str, stages: int = 120, rate: float = 0.1) -> DataFrame:
    """Validation MSE after each boosting stage (depth-2 trees) and the best stage.

    Boosting starts from the training mean; each tree is fitted to what is left
    of the label and adds ``rate`` times its prediction. Trees up to the best
    stage are saved as SQL expressions, which are the model refitted with that
    many stages, as a stage does not depend on later ones.
    """
    rows = linear_rows(spark, root).withColumn("is_test", id_hash_test(F.col("district_id"), 0.2))
    data = VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="features").transform(rows).cache()
    mean = data.filter(~F.col("is_test")).agg(F.avg(LABEL)).first()[0]
    current, rules, errors = data.withColumn("fitted", F.lit(mean)), [], []
    learner = DecisionTreeRegressor(featuresCol="features", labelCol="left", maxDepth=2, seed=SEED)
    for stage in range(stages):
        tree = learner.fit(current.filter(~F.col("is_test")).select("features", (F.col(LABEL) - F.col("fitted")).alias("left")))
        rules.append(tree_rule(tree, LINEAR_FEATURES))
        current = current.withColumn("fitted", F.col("fitted") + F.lit(rate) * F.expr(rules[-1]))
        if stage % 10 == 9:
            current = current.checkpoint()
        errors.append(current.filter("is_test").agg(F.avg((F.col(LABEL) - F.col("fitted")) ** 2)).first()[0])
    best = int(np.argmin(errors)) + 1
    spark.createDataFrame([(0, float(mean), None)] + [(k + 1, rate, r) for k, r in enumerate(rules[:best])], "stage int, weight double, rule string") \
        .write.mode("overwrite").parquet(job_path(spark, "district_boosting_stages", "best_model"))
    return spark.createDataFrame([(i + 1, float(e), i + 1 == best) for i, e in enumerate(errors)],
                                 "stage int, valid_mse double, is_best boolean")


def grow_price_tree(rows: DataFrame, features: list[str], depth: int) -> list[dict]:
    """Nodes of a regression tree of ``y`` with exact thresholds; only the best split of each node reaches the driver.

    A split leaves the least squared deviation from the means of its sides;
    near-equal ones go to the earlier feature, then to the smaller threshold.
    """
    centre = rows.agg(F.avg("y")).first()[0] or 0.0
    rows = rows.select(*features, (F.col("y") - F.lit(centre)).alias("y"), F.lit(0).alias("node")).cache()
    nodes = {}
    for level in range(depth + 1):
        total = rows.groupBy("node").agg(F.count("*").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") ** 2).alias("q"), (F.min("y") == F.max("y")).alias("even"))
        here = [r for r in total.collect() if r["node"] >= 2 ** level - 1]
        nodes.update({r["node"]: {"n": r["n"], "mean": r["s"] / r["n"] + centre, "feature": None, "threshold": None} for r in here})
        if level == depth:
            break
        values = F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), F.col(f).cast("double").alias("value")) for k, f in enumerate(features)]))
        cells = rows.filter(F.col("node") >= 2 ** level - 1).select("node", "y", values.alias("v")).groupBy("node", "v.feature", "v.value").agg(F.count("*").alias("c"), F.sum("y").alias("t")).cache()
        left = prefix_sums(cells, ["node", "feature"], [F.col("value")], "value", {"nl": F.col("c"), "sl": F.col("t")}).join(F.broadcast(total.filter("NOT even")), "node").filter("nl < n")
        error = F.col("q") - F.col("sl") ** 2 / F.col("nl") - (F.col("s") - F.col("sl")) ** 2 / (F.col("n") - F.col("nl"))
        left = left.select("node", "feature", "value", error.alias("error")).cache()
        least = left.groupBy("node").agg(F.min("error").alias("least"))
        best = left.join(F.broadcast(least), "node").filter(F.col("error") <= F.col("least") + 1e-9 * F.abs("least")).groupBy("node").agg(F.min(F.struct("feature", "value")).alias("b")).select("node", "b.*")
        after = cells.select("node", "feature", F.col("value").alias("next")).join(F.broadcast(best), ["node", "feature"]).filter("next > value").groupBy("node", "feature", "value").agg(F.min("next").alias("next"))
        side = F.lit(None).cast("int")
        for r in after.collect():
            nodes[r["node"]] |= {"feature": r["feature"], "threshold": (r["value"] + r["next"]) / 2}
            side = F.when(F.col("node") == r["node"], F.when(F.col(features[r["feature"]]) <= nodes[r["node"]]["threshold"], 2 * r["node"] + 1).otherwise(2 * r["node"] + 2)).otherwise(side)
        rows = rows.withColumn("node", F.coalesce(side, F.col("node")))
    return [{"node": k} | v for k, v in sorted(nodes.items())]


def district_price_tree(spark: SparkSession, root: str) -> DataFrame:
    """Price segments of districts: a regression tree of depth 3 with proximity levels spelled out; the level codes are saved."""
    features = ["longitude", "latitude", "housing_median_age", "total_rooms", "bedrooms_filled", "population", "households", "median_income", "level"]
    known = ds.district_features(spark, root).select("district_id", "bedrooms_filled", "level")
    rows = ds.distinct_districts(spark, root).join(known, "district_id")
    levels = sorted(r[0] for r in known.select("level").filter("level IS NOT NULL").distinct().collect())
    codes = F.create_map(*[F.lit(x) for k, v in enumerate(levels) for x in (v, float(k))]) if levels else F.create_map().cast("map<string,double>")
    coded = rows.withColumn("level", F.coalesce(F.try_element_at(codes, F.col("level")), F.lit(-1.0))).withColumn("y", F.col(LABEL).cast("double"))
    tree = grow_price_tree(coded, features, 3)
    spark.createDataFrame([(-1, None)] + list(enumerate(levels)), "code int, level string").write.mode("overwrite").parquet(job_path(spark, "district_price_tree", "levels"))
    out = []
    for node in tree:
        name = None if node["feature"] is None else features[node["feature"]]
        below = [v for k, v in enumerate(levels) if k <= node["threshold"]] if name == "level" else None
        out.append((node["node"], name, node["threshold"], below, node["n"], float(node["mean"])))
    return spark.createDataFrame(out, "node_id int, feature string, threshold double, left_levels array<string>, n_districts long, mean_value double")


def district_svr(spark: SparkSession, root: str) -> DataFrame:
    """Linear support-vector regression (ε = 0, C = 1) on standardised features, scored on held-out districts."""
    rows = linear_rows(spark, root).withColumn("is_test", id_hash_test(F.col("district_id"), 0.2)).cache()
    train = rows.filter(~F.col("is_test"))
    stand = fe.fit_standardizer(train, LINEAR_FEATURES + [LABEL])
    st = json.loads(stand.getOrDefault(stand.state))
    y_mean, y_std = st[LABEL]
    y_std = y_std or 1.0
    z = stand.transform(rows).withColumn("x", F.array(*LINEAR_FEATURES))
    n_train = train.count()
    w = fit_support_vectors(z.filter(~F.col("is_test")), "x", LABEL, C=1.0, epsilon=0.0).weights[None, :]
    sc = sgd.scores(z.filter("is_test").withColumn("truth", F.col(LABEL) * F.lit(y_std) + F.lit(y_mean)), "x", w,
                    ["district_id", "truth"])
    pred = F.element_at("scores", 1) * F.lit(y_std) + F.lit(y_mean)
    return sc.agg(F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).cast("long").alias("n_test"),
                  F.sqrt(F.avg((pred - F.col("truth")) ** 2)).alias("test_rmse"))


def district_collinearity(spark: SparkSession, root: str) -> DataFrame:
    """Singular values of the standardised features, largest first; the loadings of small ones name features that repeat each other."""
    finite = [F.abs(F.col(c)) < float("inf") for c in LINEAR_FEATURES]
    rows = linear_rows(spark, root).where(reduce(Column.__and__, finite)).cache()
    stats = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in LINEAR_FEATURES for f in (F.mean, F.stddev_pop, F.min, F.max)]).first()
    scaled = [(F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"stddev_pop_{c}"] if stats[f"min_{c}"] != stats[f"max_{c}"] else 1.0) for c in LINEAR_FEATURES]
    factor = tall_qr(rows.select(F.array(*scaled).alias("x")), "x")
    _, values, right = np.linalg.svd(factor if factor.size else np.zeros((1, len(LINEAR_FEATURES))))
    values = np.append(values, np.zeros(len(right) - len(values)))
    out = [(k, float(v), dict(zip(LINEAR_FEATURES, row.tolist()))) for k, (v, row) in enumerate(zip(values, right), 1)]
    return spark.createDataFrame(out, "component int, singular_value double, loadings map<string,double>")
