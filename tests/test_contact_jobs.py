"""Jobs over small contact tables that each test writes itself."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from propensia.operators import metrics, models
from propensia.plans import evaluation, modelling, profiles
from propensia.sources import files, ingest
from propensia.sources.ingest import clean_contacts
from propensia.sources.schemas import CAMPAIGNS, CONTACTS, MODEL_SCORES


def contact(i, loaded, **other):
    day = dt.datetime(2024, 1, 1) + dt.timedelta(days=loaded)
    row = {f.name: None for f in CONTACTS} | {"row_id": i, "customer_id": i, "campaign_id": 1, "called_at": day, "loaded_at": day,
                                              "y": "yes" if i % 3 == 0 else "no", "job": "student", "contact": "cellular",
                                              "education": "primary", "duration": 10 * i, "day": 1 + i % 28}
    return tuple((row | other)[f.name] for f in CONTACTS)


def write(spark, rows, schema, path, mode="append"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(path)


def test_campaign_metrics_count_scores_of_contacts_with_invalid_fields(spark, tmp_path):
    write(spark, [contact(1, 5), contact(2, 5, day=99), contact(2, 5, day=99), contact(3, 5, y=None)], CONTACTS, f"{tmp_path}/contacts.parquet")
    fields = {"score_id": 0, "model_name": "gbt_final_ros", "row_id": 0, "label": 1, "prediction": 1, "proba": 0.5}
    rows = [tuple((fields | {"score_id": i, "row_id": i}).get(f.name) for f in MODEL_SCORES) for i in (1, 2, 3)]
    write(spark, rows, MODEL_SCORES, f"{tmp_path}/model_scores.parquet")
    write(spark, [tuple({"campaign_id": 1, "campaign_code": "a"}.get(f.name) for f in CAMPAIGNS)], CAMPAIGNS, f"{tmp_path}/campaigns.parquet")
    assert [(r["campaign_id"], r["n"]) for r in evaluation.metrics_by_campaign(spark, str(tmp_path)).collect()] == [(1, 3)]


def test_a_column_that_the_files_lack_fails_validation(spark, tmp_path):
    spark.createDataFrame([contact(1, 5)], CONTACTS).drop("contact").write.parquet(f"{tmp_path}/contacts.parquet")
    first = profiles.validate_dataset(spark, str(tmp_path)).where("check_name = 'required_columns'").first()
    assert (first["failing_rows"], first["passed"]) == (1, False)


def test_a_changed_table_gets_a_new_model_path(spark, tmp_path):
    write(spark, [contact(1, 5)], CONTACTS, f"{tmp_path}/contacts.parquet")
    before = modelling.model_path(spark, str(tmp_path), "m")
    assert modelling.model_path(spark, str(tmp_path), "m") == before
    write(spark, [contact(2, 5)], CONTACTS, f"{tmp_path}/contacts.parquet")
    assert modelling.model_path(spark, str(tmp_path), "m") != before


def test_prepared_vectors_hold_no_null(spark, data_root):
    rows = modelling.preprocess_fit_apply(spark, f"{data_root}/sf0.001")
    assert rows.count() > 0 and rows.where(F.exists("features", lambda x: x.isNull())).count() == 0


@pytest.mark.parametrize("family", ["gradient_boosting", "random_forest"])
def test_a_seed_gives_the_same_model_in_any_partitioning(spark, family):
    rows = spark.range(600).select(F.col("id").alias("row_id"), (F.col("id") % 7 < 2).cast("int").alias("label"), F.array(
        (F.col("id") % 7 + F.rand(3)), F.rand(5)).alias("features")).cache()
    rows.count()
    rows = rows.withColumn("features_vec", models.array_to_vector("features"))
    scores = []
    for n in (3, 5):
        fitted = models.make_classifier(family, n_trees=5, subsample=0.7, max_depth=3).fit(models.in_fixed_order(rows.repartition(n)))
        scores.append([r[0] for r in models.score(fitted, rows).orderBy("row_id").select("probability").collect()])
    assert scores[0] == scores[1]


def test_trees_deeper_than_30_levels_are_refused():
    with pytest.raises(ValueError):
        models.make_classifier("decision_tree", max_depth=31)


def test_decision_tree_ranks_new_contacts(spark, data_root):
    scored = modelling.decision_tree(spark, f"{data_root}/sf0.01").withColumn("model_name", F.lit("tree"))
    assert metrics.roc_auc(scored, ["model_name"], score="probability").first()["roc_auc"] >= 0.70


def test_copies_are_dropped_in_more_tasks_when_there_are_more_contacts(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10, raising=False)
    for n in (100, 300):
        raw = spark.createDataFrame([contact(i % (n // 2), 5) for i in range(n)], CONTACTS)
        found = clean_contacts(raw)
        assert found.rdd.getNumPartitions() == n // 10
        assert sorted(r.row_id for r in found.collect()) == list(range(n // 2))


def test_exported_files_stay_small_enough_for_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10, raising=False)
    rows = spark.createDataFrame([contact(i, 5) for i in range(95)], CONTACTS).coalesce(1)
    files.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 10
    assert files.read_csv(spark, str(tmp_path / "csv"), CONTACTS).exceptAll(rows).isEmpty()
