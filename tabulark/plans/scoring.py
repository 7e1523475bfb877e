"""Jobs over stored model scores (model_scores): confusion counts, accuracy, F1 and ROC-AUC.

A prediction is ``score > 0.5``; the positive class is label true (``<=50K``). Rows with a null
label or score are left out of the metrics; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.timefns import utc_month
from tabulark.operators import metrics
from tabulark.sources import tables


def classification_metrics_by_model(spark: SparkSession, location: str) -> DataFrame:
    """Per model: n, unweighted accuracy, F1 of the ``<=50K`` class and exact ROC-AUC."""
    return metrics.classification_metrics(tables.model_scores(spark, location), ["model_name"])


_USABLE = "WITH u AS (SELECT * FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL)"


def _auc_sql(keys: str) -> str:
    return f"""
s AS (SELECT {keys}, score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg FROM u GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT {keys}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM r GROUP BY ALL)"""


CLASSIFICATION_METRICS_BY_MODEL_SQL = f"""
{_USABLE}, {_auc_sql('model_name')},
m AS (SELECT model_name, count(*) AS n, avg(CAST((score > 0.5) = label AS DOUBLE)) AS accuracy,
             coalesce(2.0 * count(*) FILTER (WHERE label AND score > 0.5) /
               nullif(2 * count(*) FILTER (WHERE label AND score > 0.5) + count(*) FILTER (WHERE NOT label AND score > 0.5)
                      + count(*) FILTER (WHERE label AND NOT score > 0.5), 0), 0.0) AS f1
      FROM u GROUP BY model_name)
SELECT m.model_name, m.n, m.accuracy, m.f1, a.roc_auc FROM m JOIN a USING (model_name)
"""


def confusion_counts_by_model(spark: SparkSession, location: str) -> DataFrame:
    """Per model: tp, fp, tn, fn at the 0.5 threshold, and rows excluded for a null label or score."""
    return metrics.confusion_counts(tables.model_scores(spark, location), ["model_name"])


CONFUSION_COUNTS_BY_MODEL_SQL = """
SELECT model_name,
       count(*) FILTER (WHERE label IS NOT NULL AND score IS NOT NULL AND label AND score > 0.5) AS tp,
       count(*) FILTER (WHERE label IS NOT NULL AND score IS NOT NULL AND NOT label AND score > 0.5) AS fp,
       count(*) FILTER (WHERE label IS NOT NULL AND score IS NOT NULL AND NOT label AND NOT score > 0.5) AS tn,
       count(*) FILTER (WHERE label IS NOT NULL AND score IS NOT NULL AND label AND NOT score > 0.5) AS fn,
       count(*) FILTER (WHERE label IS NULL OR score IS NULL) AS excluded
FROM model_scores GROUP BY model_name
"""


def metrics_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per model and calendar month of scoring (UTC): n, accuracy and exact ROC-AUC."""
    df = tables.model_scores(spark, location).withColumn("month", utc_month("scored_at"))
    out = metrics.classification_metrics(df, ["model_name", "month"])
    return out.select("model_name", "month", "n", "accuracy", "roc_auc")


METRICS_BY_MONTH_SQL = f"""
WITH u0 AS (SELECT *, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL),
u AS (SELECT * FROM u0), {_auc_sql('model_name, month')},
m AS (SELECT model_name, month, count(*) AS n, avg(CAST((score > 0.5) = label AS DOUBLE)) AS accuracy FROM u GROUP BY ALL)
SELECT m.model_name, m.month, m.n, m.accuracy, a.roc_auc FROM m JOIN a USING (model_name, month)
"""


def scored_records_detail(spark: SparkSession, location: str) -> DataFrame:
    """Stored scores joined to their processed records, with prediction and label agreement.

    A shuffle join on record_id: both sides grow with the data, and record_id is unique on the
    census side, so no key is hot.
    """
    scores = tables.model_scores(spark, location)
    clean = tables.census_clean(spark, location).select("record_id", "income", "occupation", "age")
    joined = scores.join(clean, "record_id")
    prediction = F.when(F.col("score").isNotNull(), F.col("score") > F.lit(metrics.THRESHOLD))
    return joined.select(
        "record_id",
        "model_name",
        "scored_at",
        "score",
        "label",
        prediction.alias("prediction"),
        "income",
        (F.col("label") == F.col("income")).alias("label_agrees"),
        "occupation",
        "age",
    )


SCORED_RECORDS_DETAIL_SQL = """
SELECT s.record_id, s.model_name, s.scored_at, s.score, s.label, s.score > 0.5 AS prediction, c.income,
       s.label = c.income AS label_agrees, c.occupation, c.age
FROM model_scores s JOIN census_clean c USING (record_id)
"""
