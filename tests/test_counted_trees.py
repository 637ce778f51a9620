"""Trees grown on counts of equal rows."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from propensia.operators import models


def _rows(spark, n=3000):
    x = F.array((F.col("id") % 5).cast("double"), (F.col("id") % 997 / 10).cast("double"), (F.col("id") % 1000 == 0).cast("double"))
    label = ((F.col("id") % 5 == 1) & (F.col("id") % 997 > 600) | (F.col("id") % 1000 == 0)).cast("tinyint")
    rows = spark.range(n).select(F.col("id").alias("row_id"), label.alias("label"), x.alias("features"))
    return rows.withColumn("features_vec", array_to_vector("features"))


def test_equal_rows_are_counted_and_none_is_lost(spark):
    rows = _rows(spark)
    counts = models.counted_rows(rows, 16)
    assert counts.count() <= 2 * 5 * 16 * 2
    found = {r[0]: r[1] for r in counts.groupBy("label").agg(F.sum("weight")).collect()}
    assert found == {r[0]: r[1] for r in rows.groupBy("label").count().collect()}


def test_leaves_hold_the_share_of_the_rows_that_reach_them(spark):
    rows = _rows(spark)
    tree = DecisionTreeRegressor(featuresCol="features_vec", labelCol="label", predictionCol="probability", maxDepth=4, maxBins=16)
    model = models.CountedTrees(tree).fit(rows)
    leaves = model.transform(rows).groupBy("probability").agg(F.avg("label").alias("share")).collect()
    assert len(leaves) > 2
    assert all(abs(leaf["probability"] - leaf["share"]) < 1e-9 for leaf in leaves)
