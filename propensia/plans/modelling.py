"""Feature preparation, splitting, resampling and model jobs.

Fit-then-apply jobs learn on contacts called before the fitting cut-off and
apply to the later ones (or to prospects), so the applied rows never touch a
fit. Fitted pipelines are saved under the shared folder and reloaded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import encoding, models, resampling, splitting
from propensia.operators.cleaning import drop_missing_rows
from propensia.operators.imputation import HierarchicalModeImputer, MedianImputer, ModeImputer
from propensia.operators.stages import ColumnSelector, FunctionStage
from propensia.plans.common import clean, fit_and_apply, fit_rows_filter
from propensia.session import fingerprint, job_dir, path_exists, table_path
from propensia.sources import tables


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


def fitted_features(spark: SparkSession, data_dir: str, fit: DataFrame, preset: str = "final") -> PipelineModel:
    """The feature pipeline fitted on ``fit``, saved and reloaded."""
    model = encoding.feature_pipeline(preset).fit(fit)
    path = job_dir(spark, "model_features", _tag(data_dir), preset)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = fitted_features(spark, data_dir, fit_and_apply(spark, data_dir)[0])
    return feats.transform(tables.prospects(spark, data_dir)).select("prospect_id", "feature_names", "features")


def named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, _ = fit_and_apply(spark, data_dir)
    feats = fitted_features(spark, data_dir, fit)
    out = feats.transform(fit).select("row_id", "label", F.posexplode(F.arrays_zip("feature_names", "features")))
    return out.select("row_id", F.col("col.feature_names").alias("feature"), (F.col("pos") + 1).alias("position"),
                      F.col("col.features").alias("value"), "label")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.contacts(spark, data_dir)
    enc = encoding.OrdinalEncoder(inputCols=["housing", "default", "loan"],
                                  outputCols=["housing_code", "default_code", "loan_code"], categories=["no", "yes"])
    return enc.transform(raw).select("row_id", "housing_code", "default_code", "loan_code")


def ordinal_encode_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, _ = fit_and_apply(spark, data_dir)
    cols = ["job", "marital", "education"]
    model = encoding.LearnedOrdinalEncoder(inputCols=cols, outputCols=[f"{c}_code" for c in cols]).fit(fit)
    prospects = encoding.TextNormalizer(inputCols=cols).transform(tables.prospects(spark, data_dir))
    return model.transform(prospects).select("prospect_id", *[f"{c}_code" for c in cols])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, _ = fit_and_apply(spark, data_dir)
    model = encoding.OneHotEncoder(inputCols=["job"], asArray=True).fit(fit)
    prospects = encoding.TextNormalizer(inputCols=["job"]).transform(tables.prospects(spark, data_dir))
    return model.transform(prospects).select("prospect_id", "job_levels", "job_onehot")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["duration", "age", "balance", "campaign"]
    rows = clean(spark, data_dir, "called_at", *cols)
    fit = rows.where(fit_rows_filter())
    imp = MedianImputer(inputCols=cols).fit(fit)
    scaler = encoding.RobustScaler(inputCols=cols, outputCols=[f"{c}_scaled" for c in cols]).fit(imp.transform(fit))
    return scaler.transform(imp.transform(rows)).select("row_id", *[f"{c}_scaled" for c in cols])


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.contacts(spark, data_dir)
    return encoding.CyclicalEncoder(offset=1).transform(raw).select("row_id", *encoding.CYCLICAL)


def cyclical_encode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean(spark, data_dir, "day", "month").where(F.col("month").isNull() | F.col("month").isin(encoding.MONTHS))
    return encoding.CyclicalEncoder(offset=0, strict=True).transform(rows).select("row_id", *encoding.CYCLICAL)


# ------------------------------------------------------------- splitting ---

def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 13) -> DataFrame:
    return splitting.stratified_split(clean(spark, data_dir, "label"), "label", test_size, seed)


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 13) -> DataFrame:
    return splitting.stratified_kfold(clean(spark, data_dir, "label"), k, "label", seed)


def kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 13) -> DataFrame:
    return splitting.kfold(clean(spark, data_dir, "label"), k, seed)


def random_oversample(spark: SparkSession, data_dir: str, ratio=0.4, seed: int = 13) -> DataFrame:
    rows = clean(spark, data_dir, "label")
    return resampling.random_oversample(rows, "label", ratio, seed).select("row_id", "source_id", "label", "synthetic")


def random_undersample(spark: SparkSession, data_dir: str, ratio=0.4, replacement: bool = False,
                       seed: int = 13) -> DataFrame:
    rows = clean(spark, data_dir, "label")
    return resampling.random_undersample(rows, "label", ratio, replacement, seed).select("row_id", "draw", "label")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return resampling.balanced_class_weights(clean(spark, data_dir, "label"))


# ---------------------------------------------------------------- models ---

def _fit_apply_features(spark: SparkSession, data_dir: str, preset: str = "final"):
    fit, apply = fit_and_apply(spark, data_dir)
    feats = fitted_features(spark, data_dir, fit, preset)
    return feats, feats.transform(fit), feats.transform(apply)


def _scored(model, rows: DataFrame) -> DataFrame:
    return models.score(model, rows).select("row_id", "label", "probability", "prediction")


def logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0, balanced: bool = False) -> DataFrame:
    """Coefficients of the L2 logistic fit on the fitting rows' model features."""
    feats, fit, _ = _fit_apply_features(spark, data_dir)
    if balanced:
        fit = resampling.balanced_class_weights(fit)
    lr = models.LogisticL2(C=C, weightCol="weight" if balanced else None).fit(fit)
    names = feats.stages[-1].get("names")
    coefs = [(n, float(c)) for n, c in zip(names, lr.coefficients.toArray())]
    coefs.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(coefs, "feature string, coefficient double")


def fitted_family(spark: SparkSession, data_dir: str, family: str, **params) -> tuple[PipelineModel, Model, DataFrame]:
    """Feature steps and classifier fitted on the older contacts, and the newer contacts as they are."""
    fit, apply = fit_and_apply(spark, data_dir)
    feats = fitted_features(spark, data_dir, fit)
    rows = feats.transform(fit).select("row_id", "label", "features", "features_vec")
    return feats, models.fit_stored(models.make_classifier(family, **params), rows), apply


def _family(spark: SparkSession, data_dir: str, family: str, **params) -> DataFrame:
    feats, model, apply = fitted_family(spark, data_dir, family, **params)
    return _scored(model, feats.transform(apply))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "decision_tree", impurity="gini", max_depth=8, min_instances_per_node=20)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "random_forest", n_trees=100, max_depth=8, max_features="sqrt",
                   min_instances_per_node=5, seed=13)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "gradient_boosting", **DEFAULT_GBT)


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "svm", C=1.0, n_landmarks=400, seed=13)


def regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "regularized_boosting", n_trees=20, learning_rate=0.3, max_depth=3,
                   min_child_weight=3.0, gamma=0.0, subsample=0.9, colsample=0.9, reg_alpha=0.01, reg_lambda=1.0)


def oversampler(ratio=0.4, seed: int = 13):
    return partial(resampling.random_oversample, label="label", ratio=ratio, seed=seed)


def resampled_chain(preset: str = "final", sampler=None, family: str = "gradient_boosting", **params):
    return models.ResampledModel(encoding.feature_pipeline(preset), sampler,
                                 models.make_classifier(family, **params))


DEFAULT_GBT = {"n_trees": 30, "learning_rate": 0.2, "max_depth": 4, "subsample": 0.9, "seed": 13}


def resampled_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features, random oversampling (ratio 0.4) and boosted trees; the saved chain has no sampler."""
    fit, apply = fit_and_apply(spark, data_dir)
    model = default_chain().fit(fit)
    path = out_dir or job_dir(spark, "models", _tag(data_dir), "resampled_model")
    model.write().overwrite().save(path)
    return _scored(model, apply)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model fitted on these contacts is kept; other contacts have another path."""
    return job_dir(spark, "models", _tag(data_dir), fingerprint(spark, table_path(data_dir, "contacts")), name)


def default_chain() -> models.ResampledModel:
    return resampled_chain("final", oversampler(0.4), "gradient_boosting", **DEFAULT_GBT)


def load_or_fit(spark: SparkSession, path: str, fit_rows: Callable[[], DataFrame], chain=default_chain) -> PipelineModel:
    """The chain saved at ``path``; fitted and written first if there is none."""
    if not path_exists(spark, f"{path}/metadata"):
        chain().fit(fit_rows()).write().overwrite().save(path)
    return PipelineModel.load(path)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved resampled chain for this data, fitted and written first if absent."""
    return load_or_fit(spark, model_path(spark, data_dir, "resampled_model"), lambda: fit_and_apply(spark, data_dir)[0])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, apply = fit_and_apply(spark, data_dir)
    model = default_chain().fit(fit)
    path = job_dir(spark, "models", _tag(data_dir), "roundtrip")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = models.score(model, apply).select("row_id", F.col("probability").alias("probability_before"))
    after = models.score(loaded, apply).select("row_id", F.col("probability").alias("probability_after"))
    j = before.join(after, "row_id")
    return j.withColumn("same", F.col("probability_before").eqNullSafe(F.col("probability_after")))


def batch_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    model = saved_model(spark, data_dir)
    scored = models.score(model, clean(spark, data_dir)).select("row_id", "probability", "prediction")
    path = out_dir or job_dir(spark, "scored", _tag(data_dir), "contacts")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def without_weak_levels(encoded: DataFrame) -> DataFrame:
    """An own step for ``custom_stage``: drops levels that say little about subscribing, and fails where one is absent."""
    weak = ["job_admin", "marital_divorced", "job_unemployed", "job_self-employed", "job_entrepreneur", "job_technician"]
    if missing := sorted(set(weak) - set(encoded.columns)):
        raise ValueError(f"no such columns to drop: {missing}")
    return encoded.drop(*weak)


def custom_stage(spark: SparkSession, data_dir: str, step: Callable[[DataFrame], DataFrame] = without_weak_levels,
                 out_dir: str | None = None) -> DataFrame:
    """A feature chain that ends in the user's own ``step``, fitted on older contacts, saved, loaded and applied to prospects.

    ``step`` takes and returns a table of ``prospect_id`` and encoded columns; what it leaves becomes the features.
    """
    onehot = ["job", "marital", "education"]
    chain = Pipeline(stages=[
        encoding.TextNormalizer(inputCols=encoding.TEXT_COLUMNS), MedianImputer(inputCols=["duration"]), encoding.RobustScaler(inputCols=["duration"]),
        ModeImputer(inputCols=["housing", *onehot]), encoding.OrdinalEncoder(inputCols=["housing"], categories=["no", "yes"]),
        encoding.OneHotEncoder(inputCols=onehot),
        ColumnSelector(inputCols=["duration", "housing", *[f"{c}_*" for c in onehot]], keys=["prospect_id"]), FunctionStage(step)])
    path = out_dir or job_dir(spark, "model_features", _tag(data_dir), "custom")
    chain.fit(fit_and_apply(spark, data_dir)[0]).write().overwrite().save(path)
    encoded = PipelineModel.load(path).transform(tables.prospects(spark, data_dir))
    names = [c for c in encoded.columns if c != "prospect_id"]
    return encoded.select("prospect_id", F.array(*map(F.lit, names)).cast("array<string>").alias("feature_names"),
                          F.array(*[F.col(f"`{c}`").cast("double") for c in names]).cast("array<double>").alias("features"))


def preprocess_pipeline():
    """The hand-built preparation: normalise text, fill contact by hierarchical modes,
    fill day and month and encode them zero-based, code housing, one-hot job, marital and
    education over the fitted levels (unseen all zeros, absent added as 0),
    median-impute and robust-scale duration, and assemble the named vector."""
    onehot = ["job", "marital", "education"]
    return Pipeline(stages=[
        encoding.TextNormalizer(inputCols=encoding.TEXT_COLUMNS),
        HierarchicalModeImputer(),
        MedianImputer(inputCols=["duration", "day"]),
        ModeImputer(inputCols=["month"]),
        encoding.CyclicalEncoder(offset=0),
        encoding.RobustScaler(inputCols=["duration"]),
        ModeImputer(inputCols=["housing", *onehot]),
        encoding.OrdinalEncoder(inputCols=["housing"], categories=["no", "yes"]),
        encoding.OneHotEncoder(inputCols=onehot),
        encoding.FeatureAssembler(inputCols=["duration", *encoding.CYCLICAL, "housing",
                                             *[f"{c}_*" for c in onehot]]),
    ])


def preprocess_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hand-built preparation on older contacts with job and education known,
    save and reload it, and apply it unchanged to the newer ones."""
    fit, apply = fit_and_apply(spark, data_dir)
    fit = drop_missing_rows(fit, ["job", "education"])
    apply = drop_missing_rows(apply, ["job", "education"])
    model = preprocess_pipeline().fit(fit)
    path = job_dir(spark, "model_features", _tag(data_dir), "manual")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(apply).select("row_id", "label", "feature_names", "features")
