"""Cross-validation, grid search, sampler comparison, hold-out evaluation and
prospect scoring.

Folds come from the exact stratified fold assignment. Every fold refits the
whole chain (feature steps and sampler included) on the other folds' rows
only, and F1 is measured on untouched rows; the per-fold scores of all
candidates are one aggregation over the unioned predictions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.operators import encoding, metrics, models, resampling, splitting
from propensia.plans.common import clean, fit_and_apply, fit_rows_filter
from propensia.plans.jobs import prepared_rows
from propensia.plans.modelling import _tag, oversampler, resampled_chain
from propensia.plans.neighbors import near_miss, smote, tomek_links
from propensia.plans.search import tuned_model
from propensia.session import job_dir
from propensia.sources import tables

# A lighter booster for the many fits of a cross-validation.
CV_GBT = {"n_trees": 20, "learning_rate": 0.3, "max_depth": 3, "subsample": 0.9, "seed": 13}


def _fold_rows(spark: SparkSession, data_dir: str, k: int, seed: int) -> DataFrame:
    rows = clean(spark, data_dir).where(fit_rows_filter())
    return splitting.stratified_kfold(rows, k, "label", seed).persist()


def _predictions(model, rows: DataFrame, fold: int, part: str, **tags) -> DataFrame:
    out = models.score(model, rows).select("label", "prediction")
    return out.select(F.lit(fold).alias("fold"), F.lit(part).alias("part"),
                      *[F.lit(v).alias(k) for k, v in tags.items()], "label", "prediction")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 13, chain=None) -> DataFrame:
    """Train and validation F1 of label 1 per fold; the chain is refitted per fold."""
    rows = _fold_rows(spark, data_dir, k, seed)
    chain = chain or (lambda: resampled_chain("final", oversampler(0.4), "gradient_boosting", **CV_GBT))
    preds = None
    for f in range(k):
        train, valid = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        model = chain().fit(train)
        p = _predictions(model, train, f, "train").unionByName(_predictions(model, valid, f, "valid"))
        preds = p if preds is None else preds.unionByName(p)
    cc = metrics.confusion_counts(preds, ["fold", "part"])
    per = cc.select("fold", "part", "n", (F.col("tp") + F.col("fn")).alias("pos"), metrics.f1().alias("f1"))
    out = per.groupBy("fold").agg(
        F.max(F.when(F.col("part") == "train", F.col("n"))).alias("train_rows"),
        F.max(F.when(F.col("part") == "valid", F.col("n"))).alias("valid_rows"),
        F.max(F.when(F.col("part") == "valid", F.col("pos"))).alias("valid_positives"),
        F.max(F.when(F.col("part") == "train", F.col("f1"))).alias("train_f1"),
        F.max(F.when(F.col("part") == "valid", F.col("f1"))).alias("valid_f1"),
    )
    return out.select(F.col("fold").cast("int"), "train_rows", "valid_rows", "valid_positives", "train_f1",
                      "valid_f1")


# The logistic grid: inverse strength C by class weighting.
LOGISTIC_GRID = [(c, w) for c in (0.01, 0.1, 1.0, 10.0) for w in ("none", "balanced")]


def grid_search(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 13, out_dir: str | None = None,
                grid=LOGISTIC_GRID) -> DataFrame:
    """Every grid candidate on the same folds; features are refitted per fold and
    shared by the candidates of that fold. The best candidate is refitted on all
    rows and saved; the per-fold scores are written."""
    rows = _fold_rows(spark, data_dir, k, seed)
    preds = None
    for f in range(k):
        train, valid = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        feats = encoding.feature_pipeline("final").fit(train)
        tr, va = feats.transform(train).persist(), feats.transform(valid)
        for i, (c, w) in enumerate(grid, start=1):
            data = resampling.balanced_class_weights(tr) if w == "balanced" else tr
            lr = models.LogisticL2(C=c, weightCol="weight" if w == "balanced" else None, tol=1e-6).fit(data)
            p = _predictions(lr, tr, f, "train", candidate=i).unionByName(
                _predictions(lr, va, f, "valid", candidate=i))
            preds = p if preds is None else preds.unionByName(p)
    per_fold = metrics.confusion_counts(preds, ["candidate", "fold", "part"]).select(
        "candidate", "fold", "part", metrics.f1().alias("f1")).persist()
    out = out_dir or job_dir(spark, "grid_search", _tag(data_dir))
    per_fold.write.mode("overwrite").parquet(f"{out}/fold_scores")
    means = per_fold.groupBy("candidate").agg(
        F.avg(F.when(F.col("part") == "train", F.col("f1"))).alias("mean_train_f1"),
        F.avg(F.when(F.col("part") == "valid", F.col("f1"))).alias("mean_valid_f1"),
    )
    params = spark.createDataFrame([(i, float(c), w) for i, (c, w) in enumerate(grid, start=1)],
                                   "candidate int, c double, class_weight string")
    ranked = params.join(means, "candidate").withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("mean_valid_f1"), F.asc("candidate"))))
    best = ranked.where(F.col("rank") == 1).first()
    all_rows = clean(spark, data_dir).where(fit_rows_filter())
    feats = encoding.feature_pipeline("final").fit(all_rows)
    data = feats.transform(all_rows)
    if best["class_weight"] == "balanced":
        data = resampling.balanced_class_weights(data)
    lr = models.LogisticL2(C=best["c"], weightCol="weight" if best["class_weight"] == "balanced" else None).fit(data)
    PipelineModel(stages=[*feats.stages, lr]).write().overwrite().save(f"{out}/best_model")
    return ranked.select("candidate", "c", "class_weight", "mean_train_f1", "mean_valid_f1", F.col("rank").cast("int"))


def _samplers(seed: int = 13):
    return {
        "none": None,
        "random_oversample": lambda d: resampling.random_oversample(d, "label", 0.4, seed),
        "random_undersample": lambda d: resampling.random_undersample(d, "label", 0.4, False, seed),
        "smote": lambda d: smote(d.select("row_id", "label", "features"), 0.4, 5, seed).select(
            "row_id", "label", "features").unionByName(d.select("row_id", "label", "features")),
        "tomek_links": lambda d: d.join(tomek_links(d.select("row_id", "label", "features")).where(
            ~F.col("removed")).select("row_id"), "row_id", "left_semi"),
        "near_miss": lambda d: d.join(near_miss(d.select("row_id", "label", "features"), 1.0, 3).where(
            F.col("kept")).select("row_id"), "row_id", "left_semi"),
    }


def compare_samplers(spark: SparkSession, data_dir: str, seed: int = 13) -> DataFrame:
    """Logistic regression (C = 1) after each sampler, scored on untouched newer contacts."""
    fit, apply = fit_and_apply(spark, data_dir)
    feats = encoding.feature_pipeline("final").fit(fit)
    tr = feats.transform(fit).select("row_id", "label", "features", "features_vec").persist()
    te = feats.transform(apply).persist()
    rows, preds = [], None
    for name, sampler in _samplers(seed).items():
        data = tr if sampler is None else sampler(tr)
        if "features_vec" not in data.columns:
            data = data.withColumn("features_vec", array_to_vector("features"))
        data = data.persist()
        counts = data.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        rows.append((name, counts[0], counts[1]))
        lr = models.LogisticL2(C=1.0).fit(data)
        p = models.score(lr, te).select(F.lit(name).alias("sampler"), "label", "prediction", "probability")
        preds = p if preds is None else preds.unionByName(p)
    sizes = spark.createDataFrame(rows, "sampler string, train_rows bigint, train_positives bigint")
    cc = metrics.confusion_counts(preds, ["sampler"]).select(
        "sampler", metrics.precision().alias("precision"), metrics.recall().alias("recall"), metrics.f1().alias("f1"))
    auc = metrics.roc_auc(preds, ["sampler"], score="probability").select("sampler", "roc_auc")
    return sizes.join(cc, "sampler").join(auc, "sampler")


def evaluate_holdout(spark: SparkSession, data_dir: str, seed: int = 13, out_dir: str | None = None) -> DataFrame:
    """Scores of the held-out test rows by the saved tuned model, with the metrics,
    confusion matrix and per-class report written alongside."""
    model = tuned_model(spark, data_dir, seed)
    test = prepared_rows(spark, data_dir, seed).where(F.col("split") == "test")
    scored = models.score(model, test).select("row_id", "label", "probability", "prediction").persist()
    out = out_dir or job_dir(spark, "holdout", _tag(data_dir))
    one = scored.withColumn("split", F.lit("test"))
    metrics.evaluate(one, ["split"], score="probability").write.mode("overwrite").parquet(f"{out}/metrics")
    metrics.confusion_matrix(one, ["split"]).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    metrics.classification_report(one, ["split"]).write.mode("overwrite").parquet(f"{out}/classification_report")
    return scored


def score_prospects_frame(model: PipelineModel, prospects: DataFrame) -> DataFrame:
    """Probability of subscribing and 'yes' at one half or more; text normalised by the model."""
    out = model.transform(prospects)
    out = models.positive_probability(out) if out.schema["probability"].dataType.typeName() != "double" else out
    return out.select("prospect_id", "probability",
                      F.when(F.col("probability") >= 0.5, "yes").otherwise("no").alias("prediction"))


def score_prospects(spark: SparkSession, data_dir: str, seed: int = 13, out_dir: str | None = None) -> DataFrame:
    model = tuned_model(spark, data_dir, seed)
    scored = score_prospects_frame(model, tables.prospects(spark, data_dir))
    path = out_dir or job_dir(spark, "scored", _tag(data_dir), "prospects")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
