"""Inputs shared by the query plans: the merged panel, its labels and the stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators.labels import label_panel
from panelcraft.sources.panel import load_panel, panel_months, read_table, table_path
from panelcraft.sources.scores import normalize_scores

TEST_MONTHS = (202106, 202107)
PREDICT_MONTH = 202109


def panel(spark: SparkSession, data_dir: str, with_origin: bool = False) -> DataFrame:
    return load_panel(spark, table_path(data_dir, "panel_hist"), table_path(data_dir, "panel_recent"), with_origin)


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_months(spark, table_path(data_dir, "panel_hist"), table_path(data_dir, "panel_recent"))


def labelled_panel(spark: SparkSession, data_dir: str, from_month: int | None = None) -> DataFrame:
    return label_panel(panel(spark, data_dir), months(spark, data_dir), from_month=from_month)


def labels_of(spark: SparkSession, data_dir: str, month_list) -> DataFrame:
    """(customer, month, class) for the given months, labelling only the months needed."""
    month_list = list(month_list)
    lab = labelled_panel(spark, data_dir, from_month=min(month_list))
    return lab.where(F.col(C.PERIOD).isin(month_list)).select(C.ENTITY, C.PERIOD, C.CLASS)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_scores(read_table(spark, data_dir, "model_scores"))


def scored_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores joined to their non-null class: the test months."""
    s = scores(spark, data_dir)
    score_months = [r[0] for r in s.select(C.PERIOD).distinct().collect()]
    lab = labels_of(spark, data_dir, score_months).where(F.col(C.CLASS).isNotNull())
    return s.join(lab, [C.ENTITY, C.PERIOD], "inner")


# Reference SQL (DuckDB dialect) used by the tests to check the Spark plans. Each query's
# SQL is "WITH " + the shared parts it needs + its own final SELECT.

# The merged panel: exact repeats removed, the recent extract winning per customer-month.
PANEL_SQL = """
h AS (SELECT DISTINCT * FROM panel_hist),
r AS (SELECT DISTINCT * FROM panel_recent),
panel AS (
  SELECT *, 'panel_recent' AS origen FROM r
  UNION ALL BY NAME
  SELECT *, 'panel_hist' AS origen FROM h
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.numero_de_cliente = h.numero_de_cliente AND r.foto_mes = h.foto_mes)
)"""

# Churn class, weight and binary targets by later-row counts.
LABELS_SQL = """
lead_rows AS (
  SELECT numero_de_cliente, foto_mes,
         lead(foto_mes, 1) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS n1,
         lead(foto_mes, 2) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS n2
  FROM panel),
bounds AS (
  SELECT max(foto_mes) AS l,
         (SELECT max(foto_mes) FROM panel WHERE foto_mes < (SELECT max(foto_mes) FROM panel)) AS l1
  FROM panel),
labels AS (
  SELECT numero_de_cliente, foto_mes,
    CASE WHEN foto_mes = b.l THEN NULL
         WHEN foto_mes = b.l1 THEN CASE WHEN n1 IS NULL THEN 'BAJA+1' END
         WHEN n1 IS NULL THEN 'BAJA+1'
         WHEN n2 IS NULL THEN 'BAJA+2'
         ELSE 'Continua' END AS clase_ternaria
  FROM lead_rows, bounds b),
labelled AS (
  SELECT *,
    (CASE clase_ternaria WHEN 'BAJA+2' THEN 1.00002 WHEN 'BAJA+1' THEN 1.00001 ELSE 1.0 END)::DOUBLE AS clase_peso,
    (CASE WHEN clase_ternaria = 'Continua' THEN 0 ELSE 1 END)::INTEGER AS clase_binaria,
    (CASE WHEN clase_ternaria = 'BAJA+2' THEN 1 ELSE 0 END)::INTEGER AS clase_binaria_2
  FROM labels)"""

# Normalised stored scores and their labelled test-month rows.
SCORES_SQL = """
scores AS (
  SELECT lower(trim(experiment)) AS experiment, foto_mes, numero_de_cliente, max(predicted) AS score
  FROM model_scores WHERE predicted IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT s.*, l.clase_ternaria,
         (CASE WHEN l.clase_ternaria = 'BAJA+2' THEN 780000 ELSE -20000 END)::BIGINT AS payoff
  FROM scores s JOIN labelled l USING (numero_de_cliente, foto_mes)
  WHERE l.clase_ternaria IS NOT NULL)"""

# Running profit per run and month in score order.
CURVE_SQL = """
curve AS (
  SELECT *, (row_number() OVER w - 1)::BIGINT AS position,
         sum(payoff) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_profit
  FROM scored
  WINDOW w AS (PARTITION BY experiment, foto_mes ORDER BY score DESC, numero_de_cliente ASC))"""

# Peak, first position of the peak, threshold and plateau of each curve.
SUMMARY_SQL = """
peak AS (SELECT experiment, foto_mes, count(*)::BIGINT AS n_scored, max(cum_profit) AS max_profit FROM curve GROUP BY ALL),
best AS (
  SELECT c.experiment, c.foto_mes, min(c.position) AS best_index
  FROM curve c JOIN peak p USING (experiment, foto_mes) WHERE c.cum_profit = p.max_profit GROUP BY ALL),
summary AS (
  SELECT p.experiment, p.foto_mes, p.n_scored, b.best_index::BIGINT AS best_index, (b.best_index + 1)::BIGINT AS best_k,
         c.score::DOUBLE AS threshold, p.max_profit::DOUBLE AS max_profit,
         (SELECT avg(c2.cum_profit) FROM curve c2
           WHERE c2.experiment = p.experiment AND c2.foto_mes = p.foto_mes
             AND c2.position >= b.best_index - 500 AND c2.position < b.best_index + 500)::DOUBLE AS plateau_profit
  FROM peak p JOIN best b USING (experiment, foto_mes)
  JOIN curve c ON c.experiment = p.experiment AND c.foto_mes = p.foto_mes AND c.position = b.best_index)"""
