"""Evaluation of fraud-model scores on held-out card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import evaluation
from tollgate.sources.tables import CARD_TXN, HOLDOUT_SCORES, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLDOUT_SCORES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's holdout scores."""
    return evaluation.roc_auc(_scores(spark, data_dir), ["model"], label="test", score="prob")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each model from a fixed-size score histogram."""
    return evaluation.approx_roc_auc(_scores(spark, data_dir), ["model"], label="test", score="prob")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_scores(spark, data_dir), ["model"], label="test", score="prob")


def threshold_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_precision(_scores(spark, data_dir), ["model"], label="test", score="prob")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_summary(_scores(spark, data_dir), ["model"], label="test", score="prob")


def fraud_amount_caught_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fraud money each model catches at each threshold, and at how many false alarms.

    Each scored transaction counts once.  Scores of transactions that the card table lacks
    count in nothing, but their model keeps its rows.
    """
    scored = _scores(spark, data_dir).select("model", "row_id", "prob", "test").distinct()
    amounts = read_table(spark, data_dir, CARD_TXN).select("row_id", F.col("Amount").alias("amount"), F.lit(True).alias("known")).distinct()
    rows = scored.join(amounts, "row_id", "left").withColumn("test", F.when(F.col("known"), F.col("test")))
    return evaluation.amount_caught(rows, ["model"], label="test", score="prob")


# Reference SQL (DuckDB) over the views holdout_scores and card_txn.

FRAUD_AMOUNT_CAUGHT_SQL = """
WITH s AS (SELECT DISTINCT model, row_id, prob, test FROM holdout_scores),
a AS (SELECT DISTINCT row_id, Amount FROM card_txn),
t AS (SELECT model, round(0.1 * i, 1) AS threshold FROM (SELECT DISTINCT model FROM s), range(1, 10) r(i)),
j AS (SELECT s.*, a.Amount FROM s JOIN a USING (row_id)),
c AS (SELECT t.model, threshold, count(*) FILTER (WHERE test = 1) AS n_frauds,
             count(*) FILTER (WHERE test = 1 AND prob > threshold) AS n_caught,
             coalesce(sum(Amount) FILTER (WHERE test = 1), 0) AS fraud_amount,
             coalesce(sum(Amount) FILTER (WHERE test = 1 AND prob > threshold), 0) AS caught_amount,
             count(*) FILTER (WHERE test = 0 AND prob > threshold) AS n_false_alarms
      FROM t LEFT JOIN j ON t.model = j.model GROUP BY t.model, threshold)
SELECT model, threshold, n_frauds, n_caught, fraud_amount, caught_amount, n_caught / nullif(n_frauds, 0) AS caught_share,
       caught_amount / nullif(fraud_amount, 0) AS caught_amount_share, n_false_alarms FROM c
"""

ROC_AUC_SQL = """
WITH s AS (SELECT model, prob, count(*) FILTER (WHERE test = 1) AS pos,
                  count(*) FILTER (WHERE test = 0) AS neg
           FROM holdout_scores WHERE prob IS NOT NULL GROUP BY model, prob),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY prob
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT model, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM c GROUP BY model
"""

_CONFUSION = """
WITH c AS (SELECT model,
  count(*) FILTER (WHERE prob > 0.5 AND test = 1) AS tp, count(*) FILTER (WHERE prob > 0.5 AND test = 0) AS fp,
  count(*) FILTER (WHERE prob <= 0.5 AND test = 0) AS tn, count(*) FILTER (WHERE prob <= 0.5 AND test = 1) AS fn
  FROM holdout_scores WHERE prob IS NOT NULL GROUP BY model),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0
      FROM m)
"""

CLASSIFICATION_REPORT_SQL = _CONFUSION + """
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(s0 + s1, 0), 0), s0 + s1 FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT model, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), s0 + s1 FROM f
"""

THRESHOLD_PRECISION_SQL = """
WITH t AS (SELECT round(0.1 * i, 1) AS threshold FROM range(1, 10) r(i)),
c AS (SELECT model, threshold, count(*) FILTER (WHERE prob > threshold) AS n_flagged,
             count(*) FILTER (WHERE prob > threshold AND test = 1) AS n_positive
      FROM holdout_scores, t WHERE prob IS NOT NULL GROUP BY model, threshold)
SELECT model, threshold, n_flagged, n_positive,
       CASE WHEN n_positive > 0 AND n_positive < n_flagged THEN n_positive / n_flagged ELSE 1.0 END AS precision,
       n_positive / nullif(n_flagged, 0) AS true_precision
FROM c
"""

MODEL_COMPARISON_SQL = _CONFUSION + f""",
a AS ({ROC_AUC_SQL})
SELECT f.model, s0 + s1 AS n_rows, a.roc_auc, p1 AS precision_1, r1 AS recall_1, f1 AS f1_1,
       coalesce((tp + tn) / nullif(s0 + s1, 0), 0) AS accuracy
FROM f JOIN a USING (model)
"""
