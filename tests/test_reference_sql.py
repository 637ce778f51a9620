"""Spark jobs against the reference SQL run on DuckDB, over the smallest data folder."""

import os

import duckdb
import pandas as pd
import pytest

from propensia.plans import evaluation, profiles, reference_sql

TABLES = ["contacts", "model_scores", "campaigns", "outcome_updates", "prospects"]

CASES = [
    (profiles.rate_by_segment, reference_sql.RATE_BY_SEGMENT_SQL, ["level"]),
    (profiles.class_balance, reference_sql.CLASS_BALANCE_SQL, ["label"]),
    (evaluation.confusion_matrix, reference_sql.CONFUSION_MATRIX_SQL, ["model_name", "label", "prediction"]),
    (evaluation.roc_auc, reference_sql.ROC_AUC_SQL, ["model_name"]),
    (evaluation.threshold_metrics, reference_sql.THRESHOLD_METRICS_SQL, ["model_name", "threshold"]),
]


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, keys, folder):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir).toPandas().sort_values(keys).reset_index(drop=True)
    exp = _duck(data_dir, sql).sort_values(keys).reset_index(drop=True)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    for c in got.columns:
        if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(exp[c]):
            assert (got[c].astype(float) - exp[c].astype(float)).abs().fillna(0).max() < 1e-9, c
        else:
            assert got[c].astype(str).tolist() == exp[c].astype(str).tolist(), c
