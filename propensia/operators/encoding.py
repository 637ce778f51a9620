"""Encoders and scalers as saveable pipeline stages, plus the feature presets.

Fitted vocabularies and statistics are small and stored as Params; applying
them is a projection (map lookups, arithmetic on literals), so feature
preparation stays inside whole-stage code generation and never joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from propensia.functions.text import norm
from propensia.operators.imputation import MedianImputer, ModeImputer
from propensia.operators.stages import SaveableEstimator, SaveableModel, SaveableTransformer, param

# Month abbreviations in calendar order; position + 1 is the month number.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
CYCLICAL = ["day_sin", "day_cos", "month_sin", "month_cos"]


def _map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


class TextNormalizer(SaveableTransformer):
    """Strips white space of every kind, lower-cases, and turns blanks into NULL."""

    inputCols = param("inputCols", "text columns")
    _defaults = {"inputCols": []}

    def __init__(self, inputCols=None):
        super().__init__()
        self._init_params(inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: norm(F.col(f"`{c}`")) for c in self.get("inputCols")})


def month_number(month: Column, numeric: bool, trim: bool) -> Column:
    if numeric:
        return month.cast("double")
    text = norm(month) if trim else F.lower(month)
    return F.try_element_at(_map([(m, i + 1) for i, m in enumerate(MONTHS)]), text).cast("double")


class CyclicalEncoder(SaveableTransformer):
    """Sine and cosine of day (period 31) and month (period 12): angle 2 pi (v - offset) / period.

    Month names are read jan..dec (trimmed and lower-cased unless ``strict``);
    anything else gives NULL, or in strict mode fails the job. A numeric month
    column is used as its number. Ranges are not checked.
    """

    dayCol = param("dayCol", "day of month column")
    monthCol = param("monthCol", "month column")
    offset = param("offset", "subtracted before the angle: 1 maps the first day/month to angle 0")
    strict = param("strict", "fail on an unreadable month")
    dropOriginal = param("dropOriginal", "drop the day and month columns")
    _defaults = {"dayCol": "day", "monthCol": "month", "offset": 1, "strict": False, "dropOriginal": False}

    def __init__(self, dayCol=None, monthCol=None, offset=None, strict=None, dropOriginal=None):
        super().__init__()
        self._init_params(dayCol=dayCol, monthCol=monthCol, offset=offset, strict=strict, dropOriginal=dropOriginal)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        day_c, month_c, off = self.get("dayCol"), self.get("monthCol"), float(self.get("offset"))
        strict = bool(self.get("strict"))
        numeric = isinstance(dataset.schema[month_c].dataType, NumericType)
        m = month_number(F.col(month_c), numeric, trim=not strict)
        if strict:
            m = F.when(m.isNull() & F.col(month_c).isNotNull(),
                       F.raise_error(F.concat(F.lit("unreadable month: "), F.col(month_c).cast("string")))
                       .cast("double")).otherwise(m)
        d = F.col(day_c).cast("double")
        two_pi = 2 * math.pi
        out = dataset.withColumns({
            "day_sin": F.sin(two_pi * (d - off) / 31.0), "day_cos": F.cos(two_pi * (d - off) / 31.0),
            "month_sin": F.sin(two_pi * (m - off) / 12.0), "month_cos": F.cos(two_pi * (m - off) / 12.0),
        })
        return out.drop(day_c, month_c) if self.get("dropOriginal") else out


class OrdinalEncoder(SaveableTransformer):
    """Codes by a given category order: position for a listed value, -1 otherwise, NULL for NULL."""

    inputCols = param("inputCols", "columns")
    outputCols = param("outputCols", "output columns")
    categories = param("categories", "ordered categories")
    _defaults = {"inputCols": [], "outputCols": None, "categories": ["no", "yes"]}

    def __init__(self, inputCols=None, outputCols=None, categories=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols, categories=categories)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cats = _map([(c, i) for i, c in enumerate(self.get("categories"))])
        cols = list(self.get("inputCols"))
        outs = list(self.get("outputCols") or cols)
        return dataset.withColumns({
            o: F.when(F.col(f"`{c}`").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.try_element_at(cats, F.col(f"`{c}`")), F.lit(-1))).cast("int")
            for c, o in zip(cols, outs)
        })


class LearnedOrdinalEncoder(SaveableEstimator):
    """Codes by the sorted (code point) distinct fitting levels; unseen -1, NULL stays NULL."""

    inputCols = param("inputCols", "columns")
    outputCols = param("outputCols", "output columns")
    _defaults = {"inputCols": [], "outputCols": None}

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols)

    def _fit(self, dataset: DataFrame) -> "LearnedOrdinalModel":
        levels = fit_levels(dataset, self.get("inputCols"))
        return LearnedOrdinalModel(inputCols=self.get("inputCols"), outputCols=self.get("outputCols"), levels=levels)


class LearnedOrdinalModel(SaveableModel):
    inputCols = param("inputCols", "columns")
    outputCols = param("outputCols", "output columns")
    levels = param("levels", "column -> sorted levels")
    _defaults = {"inputCols": [], "outputCols": None, "levels": {}}

    def __init__(self, inputCols=None, outputCols=None, levels=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols, levels=levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = list(self.get("inputCols"))
        outs = list(self.get("outputCols") or cols)
        lv = self.get("levels")
        exprs = {}
        for c, o in zip(cols, outs):
            m = _map([(v, i) for i, v in enumerate(lv[c])]) if lv[c] else None
            code = F.coalesce(F.try_element_at(m, F.col(f"`{c}`")), F.lit(-1)) if m is not None else F.lit(-1)
            exprs[o] = F.when(F.col(f"`{c}`").isNull(), F.lit(None)).otherwise(code).cast("int")
        return dataset.withColumns(exprs)


def fit_levels(dataset: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels per column, from one aggregation of distinct
    (column, level) pairs; only the vocabularies reach the driver."""
    long = dataset.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])).alias("m")
    ).select("m.k", "m.v").where(F.col("v").isNotNull()).distinct()
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in long.collect():
        levels[r["k"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


class OneHotEncoder(SaveableEstimator):
    """One 0/1 indicator per sorted fitting level, none dropped; unseen or NULL is all zeros.

    Outputs ``<column>_<level>`` columns, or an array column when ``asArray``.
    """

    inputCols = param("inputCols", "columns")
    asArray = param("asArray", "emit <column>_onehot arrays instead of one column per level")
    _defaults = {"inputCols": [], "asArray": False}

    def __init__(self, inputCols=None, asArray=None):
        super().__init__()
        self._init_params(inputCols=inputCols, asArray=asArray)

    def _fit(self, dataset: DataFrame) -> "OneHotModel":
        return OneHotModel(inputCols=self.get("inputCols"), asArray=self.get("asArray"),
                           levels=fit_levels(dataset, self.get("inputCols")))


class OneHotModel(SaveableModel):
    inputCols = param("inputCols", "columns")
    asArray = param("asArray", "emit arrays")
    levels = param("levels", "column -> sorted levels")
    _defaults = {"inputCols": [], "asArray": False, "levels": {}}

    def __init__(self, inputCols=None, asArray=None, levels=None):
        super().__init__()
        self._init_params(inputCols=inputCols, asArray=asArray, levels=levels)

    def output_names(self) -> list[str]:
        lv = self.get("levels")
        return [f"{c}_{v}" for c in self.get("inputCols") for v in lv[c]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lv = self.get("levels")
        exprs = {}
        for c in self.get("inputCols"):
            x = F.col(f"`{c}`").cast("string")
            ind = [F.coalesce((x == F.lit(v)).cast("int"), F.lit(0)) for v in lv[c]]
            if self.get("asArray"):
                exprs[f"{c}_onehot"] = F.array(*ind).cast("array<int>") if ind else F.array().cast("array<int>")
                exprs[f"{c}_levels"] = F.array(*[F.lit(v) for v in lv[c]]).cast("array<string>")
            else:
                for v, e in zip(lv[c], ind):
                    exprs[f"{c}_{v}"] = e
        return dataset.withColumns(exprs)


class RobustScaler(SaveableEstimator):
    """(x - median) / (Q3 - Q1) with exact, linearly interpolated fitting quartiles;
    divides by 1 when the IQR is 0."""

    inputCols = param("inputCols", "numeric columns")
    outputCols = param("outputCols", "output columns")
    _defaults = {"inputCols": [], "outputCols": None}

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols)

    def _fit(self, dataset: DataFrame) -> "RobustScalerModel":
        cols = list(self.get("inputCols"))
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        row = dataset.agg(*[F.percentile(F.col(f"`{c}`").cast("double"), probs).alias(c) for c in cols]).first()
        stats = {}
        for c in cols:
            q = row[c] or [None, None, None]
            iqr = None if q[0] is None else q[2] - q[0]
            stats[c] = [q[1], iqr if iqr else 1.0]
        return RobustScalerModel(inputCols=cols, outputCols=self.get("outputCols"), stats=stats)


class RobustScalerModel(SaveableModel):
    inputCols = param("inputCols", "numeric columns")
    outputCols = param("outputCols", "output columns")
    stats = param("stats", "column -> [median, scale]")
    _defaults = {"inputCols": [], "outputCols": None, "stats": {}}

    def __init__(self, inputCols=None, outputCols=None, stats=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols, stats=stats)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = list(self.get("inputCols"))
        outs = list(self.get("outputCols") or cols)
        st = self.get("stats")
        return dataset.withColumns({
            o: (F.col(f"`{c}`").cast("double") - F.lit(st[c][0])) / F.lit(st[c][1]) for c, o in zip(cols, outs)
        })


class FeatureAssembler(SaveableEstimator):
    """Resolves the ordered feature list at fit time and emits ``features`` (array of
    doubles), ``feature_names`` and ``features_vec`` (a vector for MLlib).

    An entry ending in ``_*`` expands to the columns with that prefix, in schema
    order (the one-hot outputs); names in ``exclude`` are left out.
    """

    inputCols = param("inputCols", "ordered feature columns or prefix_* patterns")
    exclude = param("exclude", "names to leave out")
    _defaults = {"inputCols": [], "exclude": []}

    def __init__(self, inputCols=None, exclude=None):
        super().__init__()
        self._init_params(inputCols=inputCols, exclude=exclude)

    def _fit(self, dataset: DataFrame) -> "FeatureAssemblerModel":
        names = []
        for entry in self.get("inputCols"):
            if entry.endswith("_*"):
                prefix = entry[:-1]
                names += [c for c in dataset.columns if c.startswith(prefix)]
            else:
                names.append(entry)
        excl = set(self.get("exclude") or [])
        return FeatureAssemblerModel(names=[n for n in names if n not in excl])


class FeatureAssemblerModel(SaveableModel):
    names = param("names", "resolved feature names")
    _defaults = {"names": []}

    def __init__(self, names=None):
        super().__init__()
        self._init_params(names=names)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.get("names")
        arr = F.array(*[F.col(f"`{n}`").cast("double") for n in names])
        return dataset.withColumns({
            "features": arr,
            "feature_names": F.array(*[F.lit(n) for n in names]).cast("array<string>"),
        }).withColumn("features_vec", array_to_vector(F.col("features")))


# Feature presets: which columns are scaled, coded yes/no, and one-hot encoded.
PRESETS = {
    "final": {"scaled": ["duration", *CYCLICAL], "ordinal": ["housing"], "onehot": ["job"]},
    "wide": {"scaled": ["duration", *CYCLICAL], "ordinal": ["housing"], "onehot": ["job", "marital", "education"]},
    # What is known before a call: everything but its duration.
    "before_call": {"scaled": ["age", "balance", "campaign", *CYCLICAL], "ordinal": ["default", "housing", "loan"],
                    "onehot": ["job", "marital", "education", "contact"]},
    "pruned": {"scaled": ["duration"], "ordinal": ["housing"], "onehot": ["job", "marital", "education"]},
}
TEXT_COLUMNS = ["job", "marital", "education", "default", "housing", "loan", "contact", "month"]


def feature_pipeline(preset: str = "final", exclude: Sequence[str] = ()) -> Pipeline:
    """The model-free preparation: normalise text, cyclical day and month, median-impute
    and robust-scale numerics, mode-impute and code the yes/no and one-hot columns,
    then assemble the named vector."""
    spec = PRESETS[preset]
    scaled, ordinal, onehot = spec["scaled"], spec["ordinal"], spec["onehot"]
    stages = [TextNormalizer(inputCols=TEXT_COLUMNS)]
    if any(c in CYCLICAL for c in scaled):
        stages.append(CyclicalEncoder(offset=1))
    stages += [
        MedianImputer(inputCols=scaled),
        RobustScaler(inputCols=scaled),
        ModeImputer(inputCols=[*ordinal, *onehot]),
        OrdinalEncoder(inputCols=ordinal, categories=["no", "yes"]),
        OneHotEncoder(inputCols=onehot),
        FeatureAssembler(inputCols=[*scaled, *ordinal, *[f"{c}_*" for c in onehot]], exclude=list(exclude)),
    ]
    return Pipeline(stages=stages)
