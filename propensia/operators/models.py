"""Classifiers and the resampling chain.

Families map onto MLlib where it has them (logistic regression, trees, forests,
gradient-boosted trees, linear SVM). Two are our own Spark jobs:

* ``KernelSVM`` approximates an RBF-kernel SVM by its kernel values with a few
  landmark rows, a linear border between them and a Platt sigmoid.
* ``RegularizedBoosting`` grows trees level by level; at each level every
  partition sums up its gradients and hessians per (node, feature, bin), and
  only those sums are shuffled.

``ResampledModel`` fits features, then a sampler, then a classifier, and
returns a ``PipelineModel`` of the feature stages and the classifier only: the
sampler acts while fitting and never while scoring.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from propensia.functions.hashing import seeded_uniform
from propensia.operators.resampling import balanced_class_weights
from propensia.operators.stages import SaveableEstimator, SaveableModel, param
from propensia.session import shared_dir, stored

FEATURES_VEC = "features_vec"


def positive_probability(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn("probability", vector_to_array(F.col(col))[1])


def with_prediction(df: DataFrame, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    p = F.col("probability")
    hit = (p >= threshold) if inclusive else (p > threshold)
    return df.withColumn("prediction", hit.cast("tinyint"))


def score(model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of label 1 and prediction 1 above the threshold, for every row."""
    out = model.transform(df)
    if out.schema["probability"].dataType.typeName() != "double":
        out = positive_probability(out)
    return with_prediction(out, threshold)


class LogisticL2(SaveableEstimator):
    """L2 logistic regression minimising C * sum(w * log loss) + 0.5 * |beta|^2,
    intercept unpenalised, features not standardised (MLlib averages the loss, so
    regParam = 1 / (C * sum of weights))."""

    C = param("C", "inverse regularisation strength")
    weightCol = param("weightCol", "optional row weights")
    maxIter = param("maxIter", "solver iterations")
    tol = param("tol", "solver convergence tolerance")
    _defaults = {"C": 1.0, "weightCol": None, "maxIter": 500, "tol": 1e-10}

    def __init__(self, C=None, weightCol=None, maxIter=None, tol=None):
        super().__init__()
        self._init_params(C=C, weightCol=weightCol, maxIter=maxIter, tol=tol)

    def _fit(self, dataset: DataFrame):
        w = self.get("weightCol")
        total = dataset.agg(F.sum(F.col(w)) if w else F.count(F.lit(1))).first()[0] or 1.0
        lr = LogisticRegression(featuresCol=FEATURES_VEC, labelCol="label", regParam=1.0 / (self.get("C") * total),
                                elasticNetParam=0.0, standardization=False, maxIter=self.get("maxIter"), tol=self.get("tol"),
                                fitIntercept=True)
        if w:
            lr.setWeightCol(w)
        return lr.fit(dataset)


ROWS_PER_PARTITION = 100_000


def in_fixed_order(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` in partitions and an order that depend on them alone. MLlib draws its samples
    by partition, so only then does a seed give the same model again."""
    key = key or ("row_id",)
    return rows.repartition(max(1, math.ceil(rows.count() / ROWS_PER_PARTITION)), *key).sortWithinPartitions(*key)


def fit_stored(classifier, rows: DataFrame):
    """``classifier`` fitted on ``rows``, which are computed once. The same rows always give the same model."""
    rows = stored(rows, "fit-rows")
    return classifier.fit(rows if isinstance(classifier, CountedTrees) else in_fixed_order(rows))


def counted_rows(rows: DataFrame, most_values: int) -> DataFrame:
    """(label, features_vec, weight): how many ``rows`` have the same label and features, with at most ``most_values``
    values for each feature.

    A feature with more values gets the nearest of about equally frequent ones. Trees split midway between two values
    that they have seen, and midway is also where the nearest value changes. So a tree grown on the counts
    parts the original rows exactly as it parted the counted ones.
    """
    width = len(rows.select("features").first()[0])
    finer = 16  # rare values are found too, as long as there are few values
    steps = finer * (most_values - 1)
    shares = F.array(*[F.lit(i / steps) for i in range(steps + 1)])
    found = rows.agg(*[F.percentile_approx(F.col("features")[j], shares, 10_000).alias(str(j)) for j in range(width)]).first()
    values = [sorted(set(f)) if len(set(f)) <= most_values else sorted(set(f[::finer])) for f in found]
    # A bucket ends before its border, a split's lower side at its threshold. There are two buckets at least, even for a single value.
    borders = [[-math.inf, *([math.nextafter((a + b) / 2, math.inf) for a, b in zip(v, v[1:])] or [sys.float_info.max]), math.inf] for v in values]
    near = Bucketizer(splitsArray=borders, inputCols=[f"_x{j}" for j in range(width)], outputCols=[f"_n{j}" for j in range(width)])
    placed = near.transform(rows.select("label", *[F.col("features")[j].alias(f"_x{j}") for j in range(width)]))
    counts = placed.groupBy("label", F.array(*[F.col(f"_n{j}").cast("tinyint") for j in range(width)]).alias("_near")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    own = F.array(*[F.array(*map(F.lit, v))[F.col("_near")[j]] for j, v in enumerate(values)])
    return in_fixed_order(stored(counts, "counted-rows"), "_near", "label").select("label", array_to_vector(own).alias(FEATURES_VEC), "weight")


class CountedTrees(SaveableEstimator):
    """MLlib's trees, fitted on how often rows occur instead of on each row. Every level of every tree reads its input
    again; features with few values make that a small table, however many rows there are.

    Samples for boosting take all rows that are counted together, or none.
    """

    def __init__(self, trees=None):
        super().__init__()
        self._trees = trees

    def _fit(self, dataset: DataFrame):
        counts = counted_rows(dataset, min(self._trees.getMaxBins(), 127)).persist()
        model = self._trees.copy().setWeightCol("weight").fit(counts)
        counts.unpersist()
        return model


def _depth(max_depth: int | None) -> int:
    """MLlib grows trees of up to 30 levels; None asks for no limit."""
    if max_depth is not None and max_depth > 30:
        raise ValueError(f"trees have at most 30 levels, not {max_depth}")
    return 30 if max_depth is None else max_depth


def make_classifier(family: str, **p):
    """An estimator over ``features_vec`` and ``label`` for a model family."""
    seed = p.get("seed", 13)
    weight = p.get("weightCol")
    if family == "logistic_regression":
        return LogisticL2(C=p.get("C", 1.0), weightCol=weight)
    if family == "decision_tree":
        if p.get("min_samples_split") is not None:
            raise ValueError("min_samples_split has no equivalent here; use min_instances_per_node")
        if p.get("impurity", "gini") == "gini":
            # On a 0/1 label, variance splits are gini splits and a leaf's mean is its positive share.
            # MLlib's classifier would merge leaves that predict the same class, whatever their shares.
            est = DecisionTreeRegressor(featuresCol=FEATURES_VEC, labelCol="label", predictionCol="probability",
                                        maxDepth=_depth(p.get("max_depth")),
                                        minInstancesPerNode=p.get("min_instances_per_node", 1),
                                        maxBins=p.get("max_bins", 64), seed=seed)
            return est.setWeightCol(weight) if weight else est
        est = DecisionTreeClassifier(featuresCol=FEATURES_VEC, labelCol="label", impurity=p["impurity"],
                                     maxDepth=_depth(p.get("max_depth")),
                                     minInstancesPerNode=p.get("min_instances_per_node", 1),
                                     maxBins=p.get("max_bins", 64), seed=seed)
        return est.setWeightCol(weight) if weight else est
    if family == "random_forest":
        est = RandomForestClassifier(featuresCol=FEATURES_VEC, labelCol="label", numTrees=p.get("n_trees", 100),
                                     maxDepth=_depth(p.get("max_depth")),
                                     featureSubsetStrategy=p.get("max_features", "sqrt"),
                                     bootstrap=p.get("bootstrap", True),
                                     minInstancesPerNode=p.get("min_instances_per_node", 1),
                                     maxBins=p.get("max_bins", 64), seed=seed)
        return est.setWeightCol(weight) if weight else est
    if family == "gradient_boosting":
        return CountedTrees(GBTClassifier(featuresCol=FEATURES_VEC, labelCol="label", maxIter=p.get("n_trees", 30),
                                          stepSize=p.get("learning_rate", 0.1), maxDepth=p.get("max_depth", 3),
                                          subsamplingRate=p.get("subsample", 1.0), maxBins=p.get("max_bins", 64), seed=seed))
    if family == "svm":
        return KernelSVM(C=p.get("C", 1.0), nLandmarks=p.get("n_landmarks", 400), seed=seed)
    if family == "regularized_boosting":
        return RegularizedBoosting(**{k: v for k, v in p.items() if k in RegularizedBoosting._defaults})
    raise ValueError(f"unknown model family {family!r}")


class ResampledModel(SaveableEstimator):
    """Features, then an optional sampler over the fitted vectors, then a classifier.

    ``fit`` returns a ``PipelineModel`` of the fitted feature stages and the
    fitted classifier; the sampler is not part of it.
    """

    def __init__(self, features: Pipeline | None = None, sampler: Callable[[DataFrame], DataFrame] | None = None,
                 classifier=None):
        super().__init__()
        self._features, self._sampler, self._classifier = features, sampler, classifier

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        feats = self._features.fit(dataset)
        rows = feats.transform(dataset)
        train = self._sampler(rows) if self._sampler is not None else rows
        if "row_id" in train.columns:
            clf = fit_stored(self._classifier, train.select("row_id", *[c for c in ("label", "features", "features_vec", "weight") if c in train.columns]))
        else:
            clf = self._classifier.fit(train)
        return PipelineModel(stages=[*feats.stages, clf])


# ---------------------------------------------------------------- RBF SVM ---

class KernelSVM(SaveableEstimator):
    """Approximate RBF-kernel SVM (Nyström's method) with Platt-scaled probabilities.

    gamma = 1 / (n_features * variance of all feature values). A seeded sample of at most
    ``nLandmarks`` distinct rows stands for the kernel's feature space: z(x) = k(x, L) K(L, L)^(-1/2).
    On those features L-BFGS minimises the mean hinge loss plus |w|^2 / (2 C n). Kernel values are computed anew in
    each pass and never stored, as there are hundreds for each row.

    Errors in a class weigh n / (2 rows of the class), times C. With a rare class and equal weights, the best
    margin calls nearly everything negative and hardly ranks rows.
    """

    C = param("C", "inverse regularisation strength")
    nLandmarks = param("nLandmarks", "most rows that stand for the feature space")
    seed = param("seed", "seed of the sample")
    _defaults = {"C": 1.0, "nLandmarks": 400, "seed": 13}

    def __init__(self, C=None, nLandmarks=None, seed=None):
        super().__init__()
        self._init_params(C=C, nLandmarks=nLandmarks, seed=seed)

    def _fit(self, dataset: DataFrame) -> "KernelSVMModel":
        row = F.xxhash64(F.lit(f"{self.get('seed')}:landmark"), "features")
        landmarks = np.array([r[0] for r in dataset.select("features").distinct().orderBy(row, "features").limit(self.get("nLandmarks")).collect()])
        var = dataset.select(F.explode("features").alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
        gamma = 1.0 / (landmarks.shape[1] * var)
        values, vectors = np.linalg.eigh(_rbf(landmarks, landmarks, gamma))
        held = values > 1e-6
        basis = vectors[:, held] / np.sqrt(values[held])

        rows = balanced_class_weights(dataset.select("label", "features")).persist()
        penalty = 1.0 / (self.get("C") * rows.count())
        w = minimised(lambda w: _hinge(rows, landmarks, gamma, basis, w, penalty), np.zeros(basis.shape[1] + 1), most=100, tol=1e-6)
        rows.unpersist()
        model = KernelSVMModel(landmarks=landmarks.tolist(), gamma=float(gamma), dual=(basis @ w[:-1]).tolist(), intercept=float(w[-1]))
        margins = dataset.select("label", array_to_vector(F.array(model.margin())).alias("_m"))
        platt = LogisticRegression(featuresCol="_m", labelCol="label", regParam=0.0, standardization=False).fit(margins)
        return model.with_params(platt=[float(platt.coefficients[0]), float(platt.intercept)])


class KernelSVMModel(SaveableModel):
    landmarks = param("landmarks", "rows that stand for the feature space")
    gamma = param("gamma", "kernel width")
    dual = param("dual", "weight of each landmark")
    intercept = param("intercept", "linear intercept")
    platt = param("platt", "[slope, intercept] of the probability sigmoid")
    _defaults = {"landmarks": [], "gamma": 1.0, "dual": [], "intercept": 0.0, "platt": [1.0, 0.0]}

    def __init__(self, landmarks=None, gamma=None, dual=None, intercept=None, platt=None):
        super().__init__()
        self._init_params(landmarks=landmarks, gamma=gamma, dual=dual, intercept=intercept, platt=platt)

    def margin(self) -> Column:
        """The signed distance of ``features`` from the border between the classes."""
        landmarks, dual = np.array(self.get("landmarks")), np.array(self.get("dual"))
        gamma, intercept = self.get("gamma"), self.get("intercept")

        @pandas_udf("double")
        def distance(features: pd.Series) -> pd.Series:
            if len(features) == 0:
                return pd.Series([], dtype="float64")
            return pd.Series(_rbf(np.vstack(features.to_numpy()), landmarks, gamma) @ dual + intercept)

        return distance("features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slope, intercept = self.get("platt")
        return dataset.withColumn("probability", 1.0 / (1.0 + F.exp(-(F.lit(slope) * self.margin() + F.lit(intercept)))))


def _rbf(x: np.ndarray, y: np.ndarray, gamma: float) -> np.ndarray:
    near = (2 * gamma * x) @ y.T
    near -= gamma * (x * x).sum(1)[:, None]
    near -= gamma * (y * y).sum(1)
    return np.exp(np.minimum(near, 0.0, out=near), out=near)


def _hinge(rows: DataFrame, landmarks: np.ndarray, gamma: float, basis: np.ndarray, w: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Weighted mean hinge loss of ``rows`` plus penalty / 2 * |w|^2, and its gradient. The last entry of ``w`` is the intercept."""
    dual = basis @ w[:-1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(landmarks) + 3)  # per landmark, intercept, loss, weight
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, landmarks.shape[1])
            side, weight = 2.0 * batch["label"].to_numpy(zero_copy_only=False) - 1, batch["weight"].to_numpy()
            for at in range(0, len(x), 250):  # kernel values of so many rows fit a processor's cache
                part = slice(at, at + 250)
                near = _rbf(x[part], landmarks, gamma)
                short = 1 - side[part] * (near @ dual + w[-1])
                pull = np.where(short > 0, -side[part] * weight[part], 0.0)
                total[:-3] += pull @ near
                total[-3:] += pull.sum(), np.maximum(short, 0) @ weight[part], weight[part].sum()
        task = np.full(len(total), TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "task": task, "total": total})

    parts = rows.mapInArrow(sums, "at int, task int, total double").groupBy("at").agg(F.sort_array(F.collect_list(F.struct("task", "total"))).alias("parts"))
    # Added in the order of tasks, so that the same rows always give the same model.
    found = parts.select("at", F.aggregate("parts", F.lit(0.0), lambda total, part: total + part["total"]).alias("total")).toPandas()
    total = found.sort_values("at")["total"].to_numpy()
    loss, weight = total[-2:]
    gradient = np.append(basis.T @ total[:-3], total[-3]) / weight
    gradient[:-1] += penalty * w[:-1]
    return loss / weight + penalty / 2 * (w[:-1] @ w[:-1]), gradient


def minimised(losses: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, most: int, tol: float, memory: int = 10) -> np.ndarray:
    """Where a convex function is least, by L-BFGS with at most ``most`` steps. ``losses`` gives its value and gradient."""
    value, gradient = losses(w)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most):
        direction, factors = -gradient, []
        for s, y in reversed(steps):
            factors.append(s @ direction / (s @ y))
            direction = direction - factors[-1] * y
        if steps:
            s, y = steps[-1]
            direction = direction * (s @ y) / (y @ y)
        else:
            direction = direction / max(1.0, float(np.linalg.norm(gradient)))
        for (s, y), factor in zip(steps, reversed(factors)):
            direction = direction + (factor - y @ direction / (s @ y)) * s
        slope, low, high, size = gradient @ direction, 0.0, np.inf, 1.0
        for _ in range(20):  # until the step lowers the value enough and the slope there is flatter
            following, (found, turned) = w + size * direction, losses(w + size * direction)
            if found > value + 1e-4 * size * slope:
                high = size
            elif turned @ direction < 0.9 * slope:
                low = size
            else:
                break
            size = 2 * low if high == np.inf else (low + high) / 2
        if found >= value:
            break
        if (following - w) @ (turned - gradient) > 0:
            steps = [*steps[1 - memory:], (following - w, turned - gradient)]
        done = value - found <= tol * max(abs(value), 1e-12)
        w, value, gradient = following, found, turned
        if done:
            break
    return w


# ---------------------------------------------------- regularised boosting ---

def _soft(G: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(G) * np.maximum(np.abs(G) - alpha, 0.0)


def _node_score(G, H, alpha, lam):
    t = _soft(G, alpha)
    return t * t / (H + lam)


class RegularizedBoosting(SaveableEstimator):
    """Boosted trees with logistic loss and the regularisation of Chen and Guestrin (2016).

    Per tree: rows sampled by a seeded hash, columns sampled per tree. Per level:
    one aggregation of (sum g, sum h) per (node, feature, bin) over the rows of
    open nodes; the driver receives nodes x features x bins sums and picks each
    node's best split. Split when the children's scores exceed the parent's by
    more than gamma and each child has H >= min_child_weight; leaf value
    -rate * T(G) / (H + lambda), with T shrinking G towards 0 by alpha.
    Margins are checkpointed every few trees to keep plans short.
    """

    n_trees = param("n_trees", "trees")
    learning_rate = param("learning_rate", "shrinkage")
    max_depth = param("max_depth", "depth")
    min_child_weight = param("min_child_weight", "minimum hessian per child")
    gamma = param("gamma", "minimum gain to split")
    subsample = param("subsample", "row share per tree")
    colsample = param("colsample", "column share per tree")
    reg_alpha = param("reg_alpha", "L1 leaf penalty")
    reg_lambda = param("reg_lambda", "L2 leaf penalty")
    max_bins = param("max_bins", "histogram bins per feature")
    seed = param("seed", "seed")
    checkpoint_every = param("checkpoint_every", "trees between margin checkpoints")
    _defaults = {"n_trees": 30, "learning_rate": 0.3, "max_depth": 3, "min_child_weight": 1.0, "gamma": 0.0,
                 "subsample": 1.0, "colsample": 1.0, "reg_alpha": 0.0, "reg_lambda": 1.0, "max_bins": 32,
                 "seed": 13, "checkpoint_every": 10}

    def __init__(self, **kwargs):
        super().__init__()
        self._init_params(**kwargs)

    def _fit(self, dataset: DataFrame) -> "RegularizedBoostingModel":
        g = {k: self.get(k) for k in self._defaults}
        shared_dir(dataset.sparkSession)
        d = len(dataset.select("features").first()[0])
        B = int(g["max_bins"])
        probs = [i / B for i in range(1, B)]
        row = dataset.agg(*[F.percentile_approx(F.col("features")[j], probs, 10000).alias(f"q{j}")
                            for j in range(d)]).first()
        edges = [sorted(set(float(v) for v in (row[f"q{j}"] or []))) for j in range(d)]
        bins = F.array(*[_bin_expr(edges[j], F.col("features")[j]) for j in range(d)])
        key = "row_id" if "row_id" in dataset.columns else None
        base = dataset.select(
            (F.col(key) if key else F.monotonically_increasing_id()).alias("_key"),
            F.col("label").cast("double").alias("_y"), bins.alias("_bins"), F.lit(0.0).alias("_margin"))
        data = base.persist()
        rng = np.random.default_rng(int(g["seed"]))
        trees = []
        for t in range(int(g["n_trees"])):
            ncols = max(1, int(round(g["colsample"] * d)))
            cols = sorted(rng.choice(d, size=ncols, replace=False).tolist()) if ncols < d else list(range(d))
            sampled = seeded_uniform(int(g["seed"]), f"tree{t}", "_key") < F.lit(float(g["subsample"]))
            p = 1.0 / (1.0 + F.exp(-F.col("_margin")))
            work = data.where(sampled).select("_bins", (p - F.col("_y")).alias("_g"), (p * (1 - p)).alias("_h"))
            tree = self._grow(work, cols, B, g)
            trees.append(tree)
            data_next = data.withColumn("_margin", F.col("_margin") + _tree_expr(tree, "_bins"))
            if (t + 1) % int(g["checkpoint_every"]) == 0:
                data_next = data_next.checkpoint()
            data_next = data_next.persist()
            data_next.count()
            data.unpersist()
            data = data_next
        data.unpersist()
        # Thresholds in raw units: bin(x) <= b  <=>  x <= edges[b].
        raw = [_raw_tree(tr, edges) for tr in trees]
        return RegularizedBoostingModel(trees=raw)

    def _grow(self, work: DataFrame, cols, B, g) -> dict:
        """Level-wise growth; returns {node: ("split", f, b, left, right) | ("leaf", value)}."""
        alpha, lam, rate = float(g["reg_alpha"]), float(g["reg_lambda"]), float(g["learning_rate"])
        tree: dict = {}
        open_nodes = [0]
        totals = {}
        for depth in range(int(g["max_depth"]) + 1):
            node = _node_expr(tree, "_bins")
            cur = work.withColumn("_node", node).where(F.col("_node").isin(open_nodes))
            if depth == int(g["max_depth"]):
                agg = cur.groupBy("_node").agg(F.sum("_g").alias("G"), F.sum("_h").alias("H")).collect()
                for r in agg:
                    totals[r["_node"]] = (r["G"], r["H"])
                break
            hist = cur.select("_node", "_bins", "_g", "_h").mapInPandas(
                _partial_histograms(open_nodes, cols, B), "_node int, f int, b int, G double, H double").groupBy(
                "_node", "f", "b").agg(F.sum("G").alias("G"), F.sum("H").alias("H")).toPandas()
            next_open = []
            next_id = max([0, *tree.keys(), *open_nodes]) + 1
            for n in open_nodes:
                hn = hist[hist["_node"] == n]
                if hn.empty:
                    continue
                f0 = hn[hn["f"] == hn["f"].iloc[0]]
                G, H = float(f0["G"].sum()), float(f0["H"].sum())
                totals[n] = (G, H)
                parent = _node_score(np.array(G), np.array(H), alpha, lam)
                best = None
                for f, hf in hn.groupby("f"):
                    hf = hf.sort_values("b")
                    gl = np.cumsum(hf["G"].to_numpy())[:-1]
                    hl = np.cumsum(hf["H"].to_numpy())[:-1]
                    if len(gl) == 0:
                        continue
                    gr, hr = G - gl, H - hl
                    gain = _node_score(gl, hl, alpha, lam) + _node_score(gr, hr, alpha, lam) - parent
                    ok = (hl >= g["min_child_weight"]) & (hr >= g["min_child_weight"]) & (gain > g["gamma"])
                    if not ok.any():
                        continue
                    gain = np.where(ok, gain, -np.inf)
                    i = int(np.argmax(gain))
                    cand = (float(gain[i]), -int(f), int(hf["b"].to_numpy()[i]))
                    if best is None or cand[0] > best[0]:
                        best = cand
                if best is not None:
                    left, right = next_id, next_id + 1
                    next_id += 2
                    tree[n] = ("split", -best[1], best[2], left, right)
                    next_open += [left, right]
            if not next_open:
                break
            open_nodes = next_open
        # Leaves: every node reached that did not split.
        for n, (G, H) in totals.items():
            if n not in tree:
                tree[n] = ("leaf", float(-rate * _soft(np.array(G), alpha) / (H + lam)))
        for n in list(open_nodes):
            if n not in tree:
                tree[n] = ("leaf", 0.0)
        if 0 not in tree:
            tree[0] = ("leaf", 0.0)
        return tree


def _partial_histograms(nodes: list[int], cols: list[int], bins: int):
    """For ``mapInPandas``: a partition's sums of both weights per (node, feature, bin), however many rows it has."""
    names, features = np.array(sorted(nodes)), np.array(cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(names) * len(features) * bins
        sums = np.zeros((2, size))
        seen = np.zeros(size, bool)
        for rows in batches:
            if len(rows):
                slot = np.searchsorted(names, rows["_node"].to_numpy())[:, None] * len(features) + np.arange(len(features))
                at = (slot * bins + np.vstack(rows["_bins"].to_numpy())[:, features]).ravel()
                seen[at] = True
                for total, weight in zip(sums, ("_g", "_h")):
                    total += np.bincount(at, np.repeat(rows[weight].to_numpy(), len(features)), size)
        node, feature, b = np.unravel_index(np.flatnonzero(seen), (len(names), len(features), bins))
        yield pd.DataFrame({"_node": names[node], "f": features[feature], "b": b, "G": sums[0][seen], "H": sums[1][seen]})

    return run


def _bin_expr(edges: list, x):
    """Number of bin edges below x: the histogram bin of x."""
    if not edges:
        return F.lit(0)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.size(F.filter(arr, lambda e: e < x))


def _node_expr(tree: dict, bins_col: str):
    """Node id of each row under the splits decided so far."""
    def walk(n):
        t = tree.get(n)
        if t is None or t[0] != "split":
            return F.lit(n)
        _, f, b, left, right = t
        return F.when(F.col(bins_col)[f] <= b, walk(left)).otherwise(walk(right))
    return walk(0)


def _tree_expr(tree: dict, bins_col: str):
    def walk(n):
        t = tree.get(n, ("leaf", 0.0))
        if t[0] == "leaf":
            return F.lit(t[1])
        _, f, b, left, right = t
        return F.when(F.col(bins_col)[f] <= b, walk(left)).otherwise(walk(right))
    return walk(0)


def _raw_tree(tree: dict, edges) -> list:
    """Flat arrays [feature, threshold, left, right, value] indexed by node id."""
    size = max(tree) + 1
    out = [[-1, 0.0, -1, -1, 0.0] for _ in range(size)]
    for n, t in tree.items():
        if t[0] == "leaf":
            out[n] = [-1, 0.0, -1, -1, t[1]]
        else:
            _, f, b, left, right = t
            thr = edges[f][b] if b < len(edges[f]) else float("inf")
            out[n] = [f, thr, left, right, 0.0]
    return out


def _boosted_margin(trees: list, X: np.ndarray) -> np.ndarray:
    margin = np.zeros(X.shape[0])
    rows = np.arange(X.shape[0])
    for tr in trees:
        arr = np.array(tr, dtype=float)
        node = np.zeros(X.shape[0], dtype=int)
        for _ in range(64):
            f = arr[node, 0].astype(int)
            leaf = f < 0
            if leaf.all():
                break
            x = X[rows, np.where(leaf, 0, f)]
            go_left = x <= arr[node, 1]
            nxt = np.where(go_left, arr[node, 2], arr[node, 3]).astype(int)
            node = np.where(leaf, node, nxt)
        margin += arr[node, 4]
    return margin


class RegularizedBoostingModel(SaveableModel):
    """Scores with the stored trees; the traversal runs as an Arrow-batched pandas
    UDF over the feature arrays (numpy, vectorised per batch)."""

    trees = param("trees", "per tree: [feature, threshold, left, right, value] by node")
    _defaults = {"trees": []}

    def __init__(self, trees=None):
        super().__init__()
        self._init_params(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.get("trees")

        @pandas_udf("double")
        def margin_udf(features: pd.Series) -> pd.Series:
            X = np.vstack(features.to_numpy()) if len(features) else np.zeros((0, 1))
            return pd.Series(_boosted_margin(trees, X))

        m = margin_udf(F.col("features"))
        return dataset.withColumn("probability", 1.0 / (1.0 + F.exp(-m)))
