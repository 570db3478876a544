"""Digit decompositions, neighbour searches and classifiers.

All jobs start from the validated images of ``digits.ingest``. Dense
summaries (covariance, scatter, sketches) are dimension-sized; neighbour
searches run block against block (``core.neighbours``); classifiers are
MLlib estimators fitted on executors.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..core.keyed import uniform
from ..core.neighbours import nearest, packed
from ..core.position import position_within, prefix_sums
from ..core.session import job_path
from ..operators import decompose as dc
from ..operators import sgd
from ..operators.pairwise import fit_pairs
from ..operators.split import stratified_folds
from . import digits as dg

SEED = 42
VARIANCE_KEPT = 0.95
ROWS_PER_PARTITION = 8192


def _scaled(df: DataFrame, out: str = "features") -> DataFrame:
    """Pixels divided by 255 as an MLlib vector."""
    return df.withColumn(out, array_to_vector(F.transform("pixels", lambda x: x.cast("double") / 255.0)))


# ---------------------------------------------------------------- decompositions

def digit_pca(spark: SparkSession, root: str) -> DataFrame:
    """Explained variance of each principal component up to 95% of the variance; mean and basis saved."""
    t = dg.images(spark, root)
    res = dc.pca(t, "pixels")
    k = res.n_for(VARIANCE_KEPT)
    res.save(spark, job_path(spark, "digit_pca", "basis"), k)
    return res.table(spark, k)


def digit_pca_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Squared error of each training image restored from the 95%-variance components."""
    t = dg.images(spark, root).cache()
    res = dc.pca(t, "pixels")
    k = res.n_for(VARIANCE_KEPT)
    return dc.reconstruction_errors(t, "image_id", "pixels", res, k)


def digit_randomized_pca(spark: SparkSession, root: str) -> DataFrame:
    """Leading 50 components by a seeded randomised range finder."""
    t = dg.images(spark, root).cache()
    res = dc.randomized_pca(t, "pixels", 50, SEED)
    k = min(50, len(res.eigenvalues))
    rows = [(i + 1, float(res.eigenvalues[i]), float(res.eigenvalues[i] / res.trace)) for i in range(k)]
    return spark.createDataFrame(rows, "component int, explained_variance double, explained_ratio double")


def digit_incremental_pca(spark: SparkSession, root: str) -> DataFrame:
    """Components from moments merged over 100 keyed batches, equal to the batch decomposition."""
    t = dg.images(spark, root).withColumn("batch", F.floor(uniform(SEED, "image_id", F.lit("batch")) * 100).cast("long"))
    res = dc.incremental_pca(t, "pixels", "batch")
    nonzero = int(np.sum(res.eigenvalues > 1e-9 * max(res.eigenvalues[0], 1.0)))
    k = min(154, nonzero)
    return res.table(spark, k, cumulative=False)


def digit_lda_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Between-class variance share of each discriminant axis (at most nine)."""
    t = dg.images(spark, root)
    vals, ratios = dc.lda_ratios(t, "pixels", "label", 9)
    rows = [(i + 1, float(v), float(r)) for i, (v, r) in enumerate(zip(vals, ratios))]
    return spark.createDataFrame(rows, "axis int, eigenvalue double, explained_ratio double")


# ---------------------------------------------------------------- neighbours

def similar_digits(spark: SparkSession, root: str) -> DataFrame:
    """Five most cosine-similar other images of every valid image (blank images excluded)."""
    d = dg.images(spark, root, split=None).filter(F.exists("pixels", lambda x: x != 0)).cache()
    nn = nearest(d, d, 5, metric="cosine", query_id="image_id", query_vec="pixels", corpus_id="image_id",
                 corpus_vec="pixels", exclude_same_id=True)
    return nn.select(F.col("qid").alias("image_id"), "rank", F.col("cid").alias("neighbour_id"),
                     F.col("distance").alias("similarity"))


def digit_knn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Distance-weighted vote of the four nearest training images for each test image."""
    train = dg.images(spark, root, "train").cache()
    test = dg.images(spark, root, "test")
    nn = nearest(test, train, 4, query_id="image_id", query_vec="pixels", corpus_id="image_id", corpus_vec="pixels")
    labels = train.select(F.col("image_id").alias("cid"), F.col("label").alias("nlabel"))
    votes = nn.join(labels, "cid")
    any_zero = F.max((F.col("distance") == 0).cast("int")).over(Window.partitionBy("qid"))
    votes = votes.withColumn("_z", any_zero).withColumn(
        "w", F.when(F.col("_z") == 1, F.when(F.col("distance") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) / F.col("distance")))
    tally = votes.groupBy("qid", "nlabel").agg(F.sum("w").alias("w"))
    best = tally.groupBy("qid").agg(F.max(F.struct("w", (-F.col("nlabel")).alias("neg"))).alias("b")) \
        .select(F.col("qid").alias("image_id"), (-F.col("b.neg")).cast("int").alias("predicted"))
    return test.select("image_id", "label").join(best, "image_id", "left") \
        .select("image_id", "label", "predicted", (F.col("label") == F.col("predicted")).alias("correct"))


def digit_denoise_knn(spark: SparkSession, root: str) -> DataFrame:
    """Per-pixel majority of the four clean training images nearest to each noisy copy."""
    noisy = dg.noisy_copies(spark, root).cache()
    nn = nearest(noisy, noisy, 4, query_id="image_id", query_vec="noisy", corpus_id="image_id", corpus_vec="clean")
    clean = noisy.select(F.col("image_id").alias("cid"), packed("clean", "u1").alias("px"))
    grouped = nn.join(clean, "cid").groupBy("qid").agg(F.collect_list("px").alias("neigh"))

    def vote(it):
        for pdf in it:
            out = []
            for arrs in pdf["neigh"]:
                v = np.vstack([np.frombuffer(a, dtype=np.uint8) for a in arrs]).astype(np.int64)
                cnt = (v[:, None, :] == v[None, :, :]).sum(1)
                score = cnt * 1024 - v
                out.append(v[np.argmax(score, axis=0), np.arange(v.shape[1])].astype(np.int32))
            yield pd.DataFrame({"image_id": pdf["qid"].to_numpy(np.int64), "denoised": out})

    return grouped.mapInPandas(vote, "image_id long, denoised array<int>")


def digit_lle_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights (summing to one) rebuilding each training image from its ten nearest other images."""
    t = dg.images(spark, root).cache()
    nn = nearest(t, t, 10, query_id="image_id", query_vec="pixels", corpus_id="image_id", corpus_vec="pixels",
                 exclude_same_id=True)
    px = t.select(F.col("image_id").alias("cid"), packed("pixels", "u1").alias("npx"))
    grouped = nn.join(px, "cid").groupBy("qid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "cid", "npx"))).alias("nb"))
    rows = grouped.join(t.select(F.col("image_id").alias("qid"), packed("pixels", "u1").alias("px")), "qid")

    def solve(it):
        for pdf in it:
            ids, ranks, nbs, ws = [], [], [], []
            for qid, nb, x in zip(pdf["qid"], pdf["nb"], pdf["px"]):
                xv = np.frombuffer(x, dtype=np.uint8).astype(np.float64)
                z = np.vstack([np.frombuffer(e["npx"], dtype=np.uint8) for e in nb]) - xv
                g = z @ z.T
                tr = np.trace(g)
                g = g + np.eye(len(g)) * (0.001 * tr if tr > 0 else 0.001)
                w = np.linalg.solve(g, np.ones(len(g)))
                w = w / w.sum()
                for e, wi in zip(nb, w):
                    ids.append(int(qid))
                    ranks.append(int(e["rank"]))
                    nbs.append(int(e["cid"]))
                    ws.append(float(wi))
            yield pd.DataFrame({"image_id": np.asarray(ids, dtype=np.int64),
                                "neighbour_rank": np.asarray(ranks, dtype=np.int32),
                                "neighbour_id": np.asarray(nbs, dtype=np.int64), "weight": ws})

    return rows.mapInPandas(solve, "image_id long, neighbour_rank int, neighbour_id long, weight double")


# ---------------------------------------------------------------- classifiers

def _folds(spark: SparkSession, root: str) -> DataFrame:
    """Training images in three stratified folds, in partitions that one task can hold as doubles.

    Scans compress so well that a partition sized by its shuffled bytes may
    hold gigabytes once they are widened.
    """
    t = dg.images(spark, root)
    folds = stratified_folds(t, "image_id", "label", 3, SEED)
    n_parts = -(-t.count() // ROWS_PER_PARTITION)
    return folds.repartition(n_parts, "image_id") if n_parts > 1 else folds


def five_detector_scores(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold decision scores of a hinge-loss linear 'is it a 5' detector trained by SGD (3 folds).

    The three fold models train together: each row updates the models of
    the folds it is not held out of, in one pass per epoch.
    """
    data = _folds(spark, root).withColumn("x", F.transform("pixels", lambda v: v.cast("double") / 255.0)) \
        .withColumn("t", F.when(F.col("label") == 5, 1.0).otherwise(-1.0)).cache()
    y = F.array(*[F.col("t") for _ in range(3)])
    m = F.array(*[F.col("fold") != k for k in range(3)])
    w = sgd.sgd_train(data.withColumn("y", y).withColumn("m", m), "x", "y", "m", 3, loss="hinge",
                      alpha=1e-4, rounds=6, seed=SEED, order_key="image_id")
    sc = sgd.scores(data, "x", w, ["image_id", "label", "fold"])
    return sc.select("image_id", (F.col("label") == 5).cast("double").alias("target"),
                     F.element_at("scores", F.col("fold") + 1).alias("score"))


def digit_five_detector(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold precision, recall, F1 and accuracy of the 5-detector; scores written per image."""
    scores = five_detector_scores(spark, root)
    path = job_path(spark, "digit_five_detector", "oof_scores")
    scores.write.mode("overwrite").parquet(path)
    s = spark.read.parquet(path)
    pred = (F.col("score") > 0).cast("double")
    c = s.agg(F.sum((pred * F.col("target"))).alias("tp"), F.sum(pred * (1 - F.col("target"))).alias("fp"),
              F.sum((1 - pred) * F.col("target")).alias("fn"), F.sum((1 - pred) * (1 - F.col("target"))).alias("tn"))
    tp, fp, fn, tn = [F.col(x).cast("long") for x in ("tp", "fp", "fn", "tn")]
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    return c.select(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"), prec.alias("precision"),
                    rec.alias("recall"), f1.alias("f1"), ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"))


def curves(scores: DataFrame, score: str, target: str) -> DataFrame:
    """PR and ROC points at every distinct score (ties grouped; positive when score ≥ threshold) and ROC area."""
    per = scores.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(target)).alias("p"), F.sum(1 - F.col(target)).alias("q")).withColumn("_neg", -F.col("threshold"))
    tot = per.agg(F.sum("p"), F.sum("q")).first()
    pos, neg = float(tot[0] or 0.0), float(tot[1] or 0.0)
    cum = prefix_sums(per, [], [F.col("_neg")], "_neg", {"tp": F.col("p"), "fp": F.col("q")})
    pts = cum.select("threshold", "_neg",
                     F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(1.0).alias("precision"),
                     (F.col("tp") / F.lit(pos) if pos else F.lit(0.0)).alias("recall"),
                     (F.col("fp") / F.lit(neg) if neg else F.lit(0.0)).alias("fpr"))
    ranked = position_within(pts, [], [F.col("_neg")], "_neg", out="_pos").cache()
    prev = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col("recall").alias("_pr"), F.col("fpr").alias("_pf"))
    seg = ranked.join(prev, "_pos", "left").select(
        ((F.col("fpr") - F.coalesce("_pf", F.lit(0.0))) * (F.col("recall") + F.coalesce("_pr", F.lit(0.0))) / 2).alias("a"))
    last = ranked.agg(F.max_by(F.struct("recall", "fpr"), "_pos").alias("l")).first()["l"]
    tail = (1.0 - last["fpr"]) * (1.0 + last["recall"]) / 2 if last is not None else 0.5
    auc = (seg.agg(F.sum("a")).first()[0] or 0.0) + tail
    return ranked.select("threshold", "precision", "recall", "fpr", F.lit(float(auc)).alias("auc"))


def detector_curves(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall and ROC curves and ROC area of the 5-detector's out-of-fold scores."""
    return curves(five_detector_scores(spark, root), "score", "target")


def detector_operating_points(spark: SparkSession, root: str, precision: float = 0.9) -> DataFrame:
    """A linear and a forest 'is it a 5' detector at the lowest threshold that reaches ``precision``, from out-of-fold scores."""
    data = _folds(spark, root).select("image_id", "fold", (F.col("label") == 5).cast("double").alias("target"), array_to_vector(F.col("pixels").cast("array<double>")).alias("features")).cache()
    parts = [five_detector_scores(spark, root).select(F.lit("linear").alias("detector"), "image_id", "target", "score")]
    for k in range(3):
        forest = RandomForestClassifier(featuresCol="features", labelCol="target", numTrees=30, maxDepth=10, seed=SEED).fit(data.filter(F.col("fold") != k))
        parts.append(forest.transform(data.filter(F.col("fold") == k)).select(F.lit("forest").alias("detector"), "image_id", "target", vector_to_array("probability")[1].alias("score")))
    path = job_path(spark, "detector_operating_points", "scores")
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(path)
    return reduce(DataFrame.unionByName, [operating_point(spark.read.parquet(path).filter(F.col("detector") == d), precision).select(F.lit(d).alias("detector"), "*") for d in ("linear", "forest")])


def operating_point(scores: DataFrame, precision: float) -> DataFrame:
    """Area under the ROC curve, and counts and rates at the smallest score whose precision is at least ``precision``."""
    points = curves(scores, "score", "target")
    limit = points.agg(F.max("auc").alias("auc"), F.min(F.when(F.col("precision") >= precision, F.col("threshold"))).alias("threshold"))
    hit, five = F.col("score") >= F.col("threshold"), F.col("target") == 1
    counts = scores.join(F.broadcast(limit), F.lit(True)).groupBy("auc", "threshold").agg(
        *[F.when(F.col("threshold").isNotNull(), F.count_if(c)).alias(n) for n, c in (("tp", hit & five), ("fp", hit & ~five), ("fn", ~hit & five), ("tn", ~hit & ~five))])
    return counts.select("*", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"), (F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def digit_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold confusion matrix of a one-versus-rest linear classifier on standardised pixels."""
    folds = _folds(spark, root).cache()
    stats = folds.select(F.posexplode(F.col("pixels").cast("array<double>")).alias("j", "x")) \
        .groupBy("j").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).orderBy("j").collect()
    mean = np.array([r["m"] for r in stats])
    std = np.array([r["s"] if r["s"] else 1.0 for r in stats])
    std[std == 0] = 1.0
    m_arr = F.array(*[F.lit(float(v)) for v in mean])
    s_arr = F.array(*[F.lit(float(v)) for v in std])
    z = F.zip_with(F.col("pixels").cast("array<double>"), F.arrays_zip(m_arr, s_arr),
                   lambda x, ms: (x - ms["0"]) / ms["1"])
    data = folds.withColumn("x", z).cache()
    classes = list(range(10))
    specs = [(k, c) for k in range(3) for c in classes]
    y = F.array(*[F.when(F.col("label") == c, 1.0).otherwise(-1.0) for _, c in specs])
    msk = F.array(*[F.col("fold") != k for k, _ in specs])
    w = sgd.sgd_train(data.withColumn("y", y).withColumn("m", msk), "x", "y", "m", len(specs), loss="hinge",
                      alpha=1e-4, rounds=6, seed=SEED, order_key="image_id")
    sc = sgd.scores(data, "x", w, ["image_id", "label", "fold"])
    own = F.slice("scores", F.col("fold") * len(classes) + 1, len(classes))
    pred = sc.select("image_id", F.col("label").cast("double").alias("y"),
                     (F.array_position(own, F.array_max(own)) - 1).cast("double").alias("prediction"))
    counts = pred.groupBy(F.col("y").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(10).select(F.col("id").cast("int").alias("actual")) \
        .withColumn("predicted", F.explode(F.sequence(F.lit(0), F.lit(9))))
    m = spine.join(counts, ["actual", "predicted"], "left").withColumn("n_images", F.coalesce("n", F.lit(0)).cast("long"))
    per = F.sum("n_images").over(Window.partitionBy("actual"))
    share = F.when(F.col("actual") == F.col("predicted"), F.lit(0.0)) \
        .otherwise(F.when(per > 0, F.col("n_images") / per).otherwise(0.0))
    return m.select("actual", "predicted", "n_images", share.alias("error_share"))


def digit_softmax_regression(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression on pixels/255; test accuracy and clipped log loss.

    The per-image class probabilities of the test set are written as a table.
    """
    train = _scaled(dg.images(spark, root, "train")).withColumn("y", F.col("label").cast("double")).cache()
    test = _scaled(dg.images(spark, root, "test")).withColumn("y", F.col("label").cast("double"))
    n = train.count()
    model = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                               regParam=1.0 / (10.0 * max(n, 1)), maxIter=100).fit(train)
    scored = model.transform(test).select("image_id", "label", "prediction",
                                          vector_to_array("probability").alias("probabilities")).cache()
    scored.write.mode("overwrite").parquet(job_path(spark, "digit_softmax_regression", "test_probabilities"))
    p_true = F.element_at("probabilities", F.col("label") + 1)
    clipped = F.least(F.greatest(p_true, F.lit(1e-7)), F.lit(1 - 1e-7))
    return scored.agg(F.lit(n).cast("long").alias("n_train"), F.count(F.lit(1)).cast("long").alias("n_test"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
                      F.avg(-F.log(clipped)).alias("test_log_loss"))


def digit_forest_importances(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 100 trees on training digits; pixels ranked by normalised impurity importance."""
    train = _scaled(dg.images(spark, root)).withColumn("y", F.col("label").cast("double")).cache()
    model = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=100, maxDepth=10,
                                   featureSubsetStrategy="sqrt", seed=SEED).fit(train)
    imp = model.featureImportances.toArray()
    total = imp.sum()
    imp = imp / total if total > 0 else imp
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(i, i // dg.SIDE, i % dg.SIDE, float(imp[i]), rank[i]) for i in range(len(imp))]
    return spark.createDataFrame(rows, "pixel int, row int, col int, importance double, rank int")


def digit_one_vs_one(spark: SparkSession, root: str) -> DataFrame:
    """45 pairwise linear classifiers and a vote (ties to the smaller label), scored on the test set."""
    train = dg.images(spark, root, "train").withColumn("x", F.transform("pixels", lambda v: v.cast("double") / 255.0))
    test = _scaled(dg.images(spark, root, "test"))
    pairs, w, b0 = fit_pairs(train, "x", "label", penalty=1e-3)
    w = w.reshape(-1, dg.N_PIXELS)
    la, lb = np.array(pairs, dtype=np.int64).reshape(-1, 2).T

    def vote(it):
        for pdf in it:
            x = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["px"]])
            s = x @ w.T + b0
            winners = np.where(s > 0, lb, la)
            pred = []
            for row in winners:
                counts = np.bincount(row, minlength=10)
                pred.append(int(np.argmax(counts)))
            yield pd.DataFrame({"label": pdf["label"].to_numpy(np.int32), "predicted": np.asarray(pred, dtype=np.int32)})

    scored = test.select("label", vector_to_array("features").alias("px")).mapInPandas(vote, "label int, predicted int")
    return scored.agg(F.lit(len(pairs)).cast("int").alias("n_models"),
                      F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("test_accuracy"))


def digit_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron with sigmoid hidden layers of 300 and 100 units, softmax over ten digits."""
    train = _scaled(dg.images(spark, root, "train")).withColumn("y", F.col("label").cast("double")).cache()
    test = _scaled(dg.images(spark, root, "test"))
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="y", layers=[dg.N_PIXELS, 300, 100, 10],
                                         maxIter=200, blockSize=128, seed=SEED)
    model = mlp.fit(train)
    out = model.transform(test)
    return out.select("image_id", "label", F.col("prediction").cast("int").alias("predicted"),
                      F.array_max(vector_to_array("probability")).alias("probability"))


# ---------------------------------------------------------------- kernel PCA

KERNEL_GRID = [("rbf", 0.02), ("rbf", 0.05), ("sigmoid", 0.001)]
KPCA_LANDMARKS = 200
KPCA_COMPONENTS = 20


def _landmark_map(df: DataFrame, kind: str, gamma: float, landmarks: np.ndarray, out: str) -> DataFrame:
    """Kernel similarities to the landmarks, normalised by K_LL^(-1/2) (Nyström features)."""
    lm = landmarks
    if kind == "rbf":
        d2 = (lm * lm).sum(1)[:, None] + (lm * lm).sum(1)[None, :] - 2 * lm @ lm.T
        kll = np.exp(-gamma * np.maximum(d2, 0))
    else:
        kll = np.tanh(gamma * lm @ lm.T + 1.0)
    u, s, vt = np.linalg.svd(kll)
    norm = (u / np.sqrt(np.maximum(s, 1e-12))) @ vt

    @F.pandas_udf("array<double>")
    def kmap(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object)
        x = np.vstack(col.to_numpy()).astype(np.float64)
        if kind == "rbf":
            d2x = (x * x).sum(1)[:, None] + (lm * lm).sum(1)[None, :] - 2 * x @ lm.T
            k = np.exp(-gamma * np.maximum(d2x, 0))
        else:
            k = np.tanh(gamma * x @ lm.T + 1.0)
        return pd.Series(list(k @ norm))

    return df.withColumn(out, kmap(F.col("x")))


def _projector(basis: np.ndarray, mean: np.ndarray):
    @F.pandas_udf("array<double>")
    def project(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object)
        zz = np.vstack(col.to_numpy()) - mean
        return pd.Series(list(zz @ basis))
    return project


def digit_kernel_pca(spark: SparkSession, root: str) -> DataFrame:
    """Kernel PCA (landmark approximation) per kernel setting and its pre-image reconstruction error.

    For each kernel, 200 training images chosen by keyed hash are the
    landmarks; the 20 leading components of the landmark features are kept,
    and a ridge map from component scores back to pixels (the pre-image) is
    fitted from the joint moments of scores and pixels. Reports the explained
    share of the kept components and the mean squared pre-image error per pixel.
    """
    from ..core.moments import scatter_summary
    t = dg.images(spark, root).withColumn("x", F.transform("pixels", lambda v: v.cast("double") / 255.0)) \
        .select("image_id", "x").cache()
    picked = t.withColumn("_u", uniform(SEED, "image_id", F.lit("landmark"))).orderBy("_u").limit(KPCA_LANDMARKS) \
        .select("x").collect()
    lm = np.vstack([np.asarray(r["x"], dtype=np.float64) for r in picked])
    rows = []
    for kind, gamma in KERNEL_GRID:
        z = _landmark_map(t, kind, gamma, lm, "z").cache()
        n, mz, sz = scatter_summary(z, "z")[0]
        vals, vecs = dc.eigen_desc(sz / max(n - 1, 1))
        k = min(KPCA_COMPONENTS, len(vals))
        basis = vecs[:, :k]
        explained = float(np.sum(np.maximum(vals[:k], 0)) / max(np.sum(np.maximum(vals, 0)), 1e-300))

        joint = z.withColumn("c", _projector(basis, mz)(F.col("z"))).select(F.concat("c", "x").alias("cx"))
        n2, m2, s2 = scatter_summary(joint, "cx")[0]
        scc, scx = s2[:k, :k], s2[:k, k:]
        w = np.linalg.solve(scc + 1e-3 * np.eye(k), scx)
        sxx = s2[k:, k:]
        resid = np.trace(sxx) - 2 * np.sum(w * scx) + np.sum(w * (scc @ w))
        mse = float(resid / (n2 * sxx.shape[0]))
        rows.append((kind, float(gamma), k, explained, mse))
        z.unpersist()
    return spark.createDataFrame(rows, "kernel string, gamma double, n_components int, explained_ratio double, "
                                       "preimage_mse double")
