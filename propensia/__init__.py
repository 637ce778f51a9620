"""propensia: Spark-native preparation, modelling and evaluation for labelled
tables with a rare outcome, such as which contacted customers subscribe to a
savings product.

Stateless operators are functions from DataFrame to DataFrame; anything that
learns from data is a ``pyspark.ml`` Estimator whose Model can be saved.
Only fitted state and small summaries reach the Spark driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python steps that run inside Spark tasks (pandas UDFs, grouped maps) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
