import pytest
from pyspark.sql import functions as F

from propensia.operators.stages import FunctionStage
from propensia.plans import modelling


def louder(encoded):
    """A step that the library doesn't know."""
    return encoded.select("prospect_id", (F.col("duration") * 2).alias("twice"), "housing")


def test_any_function_becomes_a_saved_step(spark, data_root):
    data = f"{data_root}/sf0.001"
    own = modelling.custom_stage(spark, data, step=louder)
    plain = modelling.model_features(spark, data).select("prospect_id", F.col("features")[0].alias("duration"), F.col("features")[5].alias("housing"))
    both = own.join(plain, "prospect_id").collect()
    assert len(both) == own.count() == plain.count() > 0
    assert all(r["feature_names"] == ["twice", "housing"] and r["features"] == pytest.approx([2 * r["duration"], r["housing"]]) for r in both)


def test_the_default_step_drops_weak_levels_and_fails_without_them(spark, data_root):
    names = modelling.custom_stage(spark, f"{data_root}/sf0.01").first()["feature_names"]
    assert names[:2] == ["duration", "housing"] and "job_management" in names and "job_admin" not in names
    kinds = [n.split("_")[0] for n in names[2:]]
    assert kinds == sorted(kinds, key=["job", "marital", "education"].index)
    with pytest.raises(ValueError, match="job_admin"):
        modelling.without_weak_levels(spark.range(1).withColumn("marital_divorced", F.lit(1)))


def test_functions_that_cannot_be_imported_are_refused():
    with pytest.raises(ValueError):
        FunctionStage(lambda df: df)
