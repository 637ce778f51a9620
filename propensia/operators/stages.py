"""Small base pieces for saveable ``pyspark.ml`` stages written in Python.

Fitted state lives in Params (JSON-serialisable lists and dicts), so a stage
saves and loads through ``DefaultParamsWritable`` / ``DefaultParamsReadable``
and a ``PipelineModel`` made of them round-trips unchanged.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.identity)


class ParamsStage(Params):
    """Params set from keyword arguments, with defaults declared in ``_defaults``."""

    _defaults: dict = {}

    def _init_params(self, **kwargs):
        for k, v in self._defaults.items():
            self._setDefault(**{k: v})
        given = {k: v for k, v in kwargs.items() if v is not None}
        if given:
            self._set(**given)

    def get(self, name: str):
        return self.getOrDefault(getattr(self, name))

    def with_params(self, **kwargs):
        """Set params and return the stage, for chaining."""
        self._set(**kwargs)
        return self


class SaveableTransformer(Transformer, ParamsStage, DefaultParamsReadable, DefaultParamsWritable):
    pass


class SaveableEstimator(Estimator, ParamsStage, DefaultParamsReadable, DefaultParamsWritable):
    pass


class SaveableModel(Model, ParamsStage, DefaultParamsReadable, DefaultParamsWritable):
    pass


def _imported(path: str) -> Callable[[DataFrame], DataFrame]:
    module, _, name = path.partition(":")
    found = importlib.import_module(module)
    for part in name.split("."):
        found = getattr(found, part)
    return found


class FunctionStage(SaveableTransformer):
    """A user's own step, from any table to any table, as a stage of a pipeline.

    It is saved as the place that the function is imported from, so the module must be there
    again when the pipeline is loaded. Lambdas and functions within functions have no such place.
    """

    function = param("function", "where the function is: module:name")

    def __init__(self, function: Callable[[DataFrame], DataFrame] | None = None):
        super().__init__()
        if function is not None:
            path = f"{function.__module__}:{function.__qualname__}"
            if "<" in path or function.__module__ == "__main__":
                raise ValueError(f"{path} can't be imported again; define the step at the top of a module")
            self._init_params(function=path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _imported(self.get("function"))(dataset)


class ColumnSelector(SaveableEstimator):
    """Keeps the listed columns that the fitting table has, in their order; ``prefix_*`` stands for all that begin so.
    Of ``keys``, those that a table has are kept before them."""

    inputCols = param("inputCols", "columns and prefix_* patterns")
    keys = param("keys", "key columns, of which a table may lack some")
    _defaults = {"inputCols": [], "keys": []}

    def __init__(self, inputCols=None, keys=None):
        super().__init__()
        self._init_params(inputCols=inputCols, keys=keys)

    def _fit(self, dataset: DataFrame) -> "ColumnSelectorModel":
        return ColumnSelectorModel(keys=self.get("keys"), names=[c for p in self.get("inputCols") for c in dataset.columns if c == p or (
            p.endswith("_*") and c.startswith(p[:-1]))])


class ColumnSelectorModel(SaveableModel):
    names = param("names", "columns kept")
    keys = param("keys", "key columns, of which a table may lack some")
    _defaults = {"names": [], "keys": []}

    def __init__(self, names=None, keys=None):
        super().__init__()
        self._init_params(names=names, keys=keys)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*[f"`{c}`" for c in [*[k for k in self.get("keys") if k in dataset.columns], *self.get("names")]])
