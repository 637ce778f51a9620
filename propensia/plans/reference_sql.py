"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named
like the tables. Tests run it on DuckDB and compare with the Spark jobs."""

# Text normalisation: strip white space (Unicode spaces and tabs too), lower-case, blank as NULL.
_NORM = "nullif(lower(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '')"


def _norm(c: str) -> str:
    return _NORM.format(c=c)


# Valid contacts, one per row_id, text normalised, label 0/1.
CLEAN_CONTACTS_CTE = f"""
clean AS (
  SELECT DISTINCT ON (row_id)
    row_id, customer_id, campaign_id, called_at, loaded_at, age,
    {_norm('job')} AS job, {_norm('marital')} AS marital, {_norm('education')} AS education,
    {_norm('"default"')} AS "default", balance, {_norm('housing')} AS housing, {_norm('loan')} AS loan,
    {_norm('contact')} AS contact, day, {_norm('month')} AS month, duration, campaign,
    CAST(CASE {_norm('y')} WHEN 'yes' THEN 1 ELSE 0 END AS TINYINT) AS label
  FROM contacts
  WHERE {_norm('y')} IN ('yes', 'no')
    AND (day IS NULL OR day BETWEEN 1 AND 31)
    AND (duration IS NULL OR duration >= 0)
  ORDER BY row_id
)"""

RATE_BY_SEGMENT_SQL = f"""
WITH {CLEAN_CONTACTS_CTE},
known AS (
  SELECT * FROM clean
  WHERE job IS NOT NULL AND job <> 'unknown' AND education IS NOT NULL AND education <> 'unknown'
),
agg AS (
  SELECT job AS level, CAST(count(*) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
  FROM known WHERE job IS NOT NULL GROUP BY job
)
SELECT level, rows, positives, positives / rows AS rate,
       CAST(row_number() OVER (ORDER BY positives / rows DESC, level) AS INTEGER) AS rank
FROM agg
"""

CLASS_BALANCE_SQL = f"""
WITH {CLEAN_CONTACTS_CTE},
c AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY label)
SELECT label, n, n / sum(n) OVER () AS share, n / max(n) OVER () AS ratio_to_majority FROM c
"""

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id),
m AS (SELECT DISTINCT model_name FROM s),
cells AS (SELECT model_name, CAST(l AS TINYINT) AS label, CAST(p AS TINYINT) AS prediction
          FROM m, (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(p))
SELECT c.model_name, c.label, c.prediction, CAST(count(s.score_id) AS BIGINT) AS n
FROM cells c LEFT JOIN s ON s.model_name = c.model_name AND s.label = c.label AND s.prediction = c.prediction
GROUP BY c.model_name, c.label, c.prediction
"""

ROC_AUC_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL ORDER BY score_id),
per AS (
  SELECT model_name, proba, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM s GROUP BY model_name, proba
),
run AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY proba
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per
)
SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM run GROUP BY model_name
"""

THRESHOLD_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL ORDER BY score_id),
c AS (
  SELECT model_name, 0.5 AS threshold,
         CAST(sum(CASE WHEN label = 1 AND proba >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN label <> 1 AND proba >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN label = 1 AND proba < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM s GROUP BY model_name
)
SELECT model_name, threshold, tp, fp, fn,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c
"""
