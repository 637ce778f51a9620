"""Imputation: hierarchical modes, medians and modes learned on fitting rows.

Fitting reduces the rows to small lookup tables (modes per level of
categorical keys, one median per column); they travel with the model as
Params, and applying them is a map lookup in a projection, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensia.functions.text import missing_or_sentinel
from propensia.operators.stages import SaveableEstimator, SaveableModel, param

_SEP = "\u0001"

# The fallback levels of the hierarchical contact imputation, most specific first.
HIERARCHY = [("job_education", ["job", "education"]), ("job", ["job"]), ("education", ["education"]),
             ("global", [])]


def _key(cols: Sequence[str]) -> Column:
    return F.concat_ws(_SEP, *[F.col(c) for c in cols]) if cols else F.lit("")


def grouped_mode(df: DataFrame, target: str = "contact", levels=HIERARCHY,
                 sentinel: str = "unknown") -> DataFrame:
    """Most frequent known ``target`` per group at each level; ties go to the smallest value.

    Rows are first counted per (all keys, target) with map-side combine; the
    levels are sums over that small table, so a hot group never gathers rows.
    Columns: grouping, the key columns (NULL where a level ignores them),
    mode value, its count and the group's rows.
    """
    all_keys = list(dict.fromkeys(k for _, ks in levels for k in ks))
    known = df.where(~missing_or_sentinel(target, sentinel))
    base = known.groupBy(*all_keys, target).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for name, keys in levels:
        agg = base.groupBy(*keys, target).agg(F.sum("n").alias("n"))
        w_rank = Window.partitionBy(*[F.col(k) for k in keys] or [F.lit(0)]).orderBy(F.desc("n"), F.asc(target))
        w_all = Window.partitionBy(*[F.col(k) for k in keys] or [F.lit(0)])
        ranked = agg.withColumns({"_r": F.row_number().over(w_rank), "group_rows": F.sum("n").over(w_all)})
        parts.append(
            ranked.where(F.col("_r") == 1).select(
                F.lit(name).alias("grouping"),
                *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in all_keys],
                F.col(target).alias(f"mode_{target}"),
                F.col("n").alias("mode_count"),
                F.col("group_rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class HierarchicalModeImputer(SaveableEstimator):
    """Fills a missing or sentinel ``target`` with the mode of the most specific
    group found: (job, education), then job, then education, then all rows.

    Fitting fails when no row or no known value exists.
    """

    target = param("target", "column to fill")
    levels = param("levels", "list of [name, [key columns]] from most to least specific")
    sentinel = param("sentinel", "value that also counts as missing")
    _defaults = {"target": "contact", "levels": [[n, k] for n, k in HIERARCHY], "sentinel": "unknown"}

    def __init__(self, target=None, levels=None, sentinel=None):
        super().__init__()
        self._init_params(target=target, levels=levels, sentinel=sentinel)

    def _fit(self, dataset: DataFrame) -> "HierarchicalModeModel":
        target, sentinel = self.get("target"), self.get("sentinel")
        levels = [(n, list(k)) for n, k in self.get("levels")]
        modes = grouped_mode(dataset, target, levels, sentinel)
        rows = modes.collect()
        if not rows:
            raise ValueError(f"no row with a known {target!r} to learn modes from")
        tables: dict[str, dict[str, str]] = {n: {} for n, _ in levels}
        for r in rows:
            keys = dict(levels)[r["grouping"]]
            tables[r["grouping"]][_SEP.join(str(r[k]) for k in keys)] = r[f"mode_{target}"]
        return HierarchicalModeModel(target=target, levels=[[n, k] for n, k in levels], sentinel=sentinel,
                                     tables=tables)


class HierarchicalModeModel(SaveableModel):
    target = param("target", "column to fill")
    levels = param("levels", "fallback levels")
    sentinel = param("sentinel", "value that also counts as missing")
    tables = param("tables", "level name -> {joined key -> mode}")
    imputedCol = param("imputedCol", "optional flag column telling which rows were filled")
    _defaults = {"target": "contact", "levels": [], "sentinel": "unknown", "tables": {}, "imputedCol": None}

    def __init__(self, target=None, levels=None, sentinel=None, tables=None, imputedCol=None):
        super().__init__()
        self._init_params(target=target, levels=levels, sentinel=sentinel, tables=tables, imputedCol=imputedCol)

    def fill_expression(self) -> Column:
        tables = self.get("tables")
        lookups = []
        for name, keys in self.get("levels"):
            table = tables.get(name) or {}
            if not table:
                continue
            m = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
            lookups.append(F.try_element_at(m, _key(keys)) if keys else F.lit(table[""]))
        return F.coalesce(*lookups) if lookups else F.lit(None).cast("string")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        target = self.get("target")
        missing = missing_or_sentinel(target, self.get("sentinel"))
        flag = self.get("imputedCol")
        if flag:
            dataset = dataset.withColumn(flag, missing)
        return dataset.withColumn(target, F.when(missing, self.fill_expression()).otherwise(F.col(target)))


class MedianImputer(SaveableEstimator):
    """Fills NULL (or NaN) numbers with the exact, linearly interpolated fitting median."""

    inputCols = param("inputCols", "numeric columns")
    outputCols = param("outputCols", "output columns (default: in place)")
    _defaults = {"inputCols": [], "outputCols": None}

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = list(self.get("inputCols"))
        row = dataset.agg(
            *[F.percentile(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), 0.5).alias(c) for c in cols]
        ).first()
        medians = {c: (None if row[c] is None else float(row[c])) for c in cols}
        return MedianImputerModel(inputCols=cols, outputCols=self.get("outputCols"), medians=medians)


class MedianImputerModel(SaveableModel):
    inputCols = param("inputCols", "numeric columns")
    outputCols = param("outputCols", "output columns (default: in place)")
    medians = param("medians", "column -> fitted median")
    _defaults = {"inputCols": [], "outputCols": None, "medians": {}}

    def __init__(self, inputCols=None, outputCols=None, medians=None):
        super().__init__()
        self._init_params(inputCols=inputCols, outputCols=outputCols, medians=medians)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = list(self.get("inputCols"))
        outs = list(self.get("outputCols") or cols)
        med = self.get("medians")
        exprs = {}
        for c, o in zip(cols, outs):
            x = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            exprs[o] = F.coalesce(x, F.lit(med.get(c)).cast("double"))
        return dataset.withColumns(exprs)


class ModeImputer(SaveableEstimator):
    """Fills NULL values with the fitting mode of each column; ties go to the smallest value."""

    inputCols = param("inputCols", "columns")
    _defaults = {"inputCols": []}

    def __init__(self, inputCols=None):
        super().__init__()
        self._init_params(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        cols = list(self.get("inputCols"))
        row = dataset.agg(*[F.mode(F.col(f"`{c}`"), True).alias(c) for c in cols]).first()
        return ModeImputerModel(inputCols=cols, modes={c: row[c] for c in cols})


class ModeImputerModel(SaveableModel):
    inputCols = param("inputCols", "columns")
    modes = param("modes", "column -> fitted mode")
    _defaults = {"inputCols": [], "modes": {}}

    def __init__(self, inputCols=None, modes=None):
        super().__init__()
        self._init_params(inputCols=inputCols, modes=modes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        modes = self.get("modes")
        return dataset.withColumns(
            {c: F.coalesce(F.col(f"`{c}`"), F.lit(modes.get(c)).cast(dataset.schema[c].dataType))
             for c in self.get("inputCols")}
        )
