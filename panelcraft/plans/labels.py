"""Label queries: the labelled panel, calendar labels, last-seen summary, the upsert of
the recent extract and the training-set class filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import labels as L
from panelcraft.operators import sampling as S
from panelcraft.plans import common
from panelcraft.session import checkpoint_dir
from panelcraft.sources.panel import ORIGIN, read_extract, table_path, write_panel, write_report_csv

LABEL_COLUMNS = [C.ENTITY, C.PERIOD, *C.LABELS]
TRAIN_MONTHS = tuple(m for m in range(201901, 202003) if m % 100 <= 12 and m % 100 >= 1 and m != 201910)


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, churn class, weight and binary targets of every customer-month of the merged panel."""
    return common.labelled_panel(spark, data_dir).select(*LABEL_COLUMNS)


def build_labels_job(spark: SparkSession, data_dir: str, out_panel: str, out_report: str) -> DataFrame:
    """Write the labelled panel (153 source columns plus labels) by month and the per-month
    label counts report; returns the report."""
    labelled = common.labelled_panel(spark, data_dir)
    write_panel(labelled, out_panel)
    written = spark.read.parquet(out_panel)
    report = L.label_counts(written)
    write_report_csv(report.orderBy(C.PERIOD), out_report)
    return report


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the rows of each churn class, weight and binary target."""
    return L.label_counts(common.labelled_panel(spark, data_dir))


def churn_label_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = common.panel(spark, data_dir).select(C.ENTITY, C.PERIOD)
    return L.churn_class_calendar(panel, common.months(spark, data_dir))


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = common.panel(spark, data_dir).select(C.ENTITY, C.PERIOD)
    return L.last_seen(panel, common.months(spark, data_dir))


def merge_recent_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the merged panel and which extract each row came from."""
    return common.panel(spark, data_dir, with_origin=True).select(C.ENTITY, C.PERIOD, ORIGIN)


def merge_recent_extract_job(spark: SparkSession, target: str, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the panel stored at ``target`` (partitioned by month).

    Only months that the changes touch are rewritten. The merged months are pinned in the
    checkpoint folder first, since a partition cannot be overwritten while it is being read.
    Returns the counts of inserted, replaced and unchanged customer-months.
    """
    from panelcraft.operators.merge import upsert_counts
    checkpoint_dir(spark)
    current = spark.read.parquet(target)
    changes = changes.dropDuplicates(list(C.KEYS))
    months = [r[0] for r in changes.select(C.PERIOD).distinct().collect()]
    touched = current.where(F.col(C.PERIOD).isin(months))
    counts = upsert_counts(touched, changes).checkpoint()
    merged = changes.unionByName(touched.join(changes.select(*C.KEYS), list(C.KEYS), "left_anti"))
    write_panel(merged.select(*C.SOURCE_COLUMNS).checkpoint(), target)
    return counts


def drop_class_in_periods(spark: SparkSession, data_dir: str, cls: str = C.CONTINUES,
                          months=(202101, 202102, 202103)) -> DataFrame:
    """The labelled panel without one class's rows in the chosen months (null classes kept)."""
    lab = common.labelled_panel(spark, data_dir).select(C.ENTITY, C.PERIOD, C.CLASS)
    return S.drop_class_in_periods(lab, cls, months)


def undersample_bernoulli(spark: SparkSession, data_dir: str, months=TRAIN_MONTHS, rate: float = 0.1,
                          seed: int = 17) -> DataFrame:
    """Every churn row of the months plus the Continua rows of customers drawn with probability rate."""
    lab = common.labelled_panel(spark, data_dir).where(F.col(C.PERIOD).isin(list(months)))
    return S.undersample_bernoulli(lab.select(C.ENTITY, C.PERIOD, C.CLASS), rate, seed)


# Reference SQL (DuckDB) for the deterministic label queries.
BUILD_LABELS_SQL = "WITH " + common.PANEL_SQL + "," + common.LABELS_SQL + """
SELECT numero_de_cliente, foto_mes, clase_ternaria, clase_peso, clase_binaria, clase_binaria_2 FROM labelled"""

CHURN_LABEL_CALENDAR_SQL = "WITH " + common.PANEL_SQL + """,
idx AS (SELECT numero_de_cliente, foto_mes, (foto_mes // 100) * 12 + foto_mes % 100 AS i FROM panel),
lim AS (SELECT max(i) AS l FROM idx)
SELECT a.numero_de_cliente, a.foto_mes,
  CASE WHEN a.i + 1 > lim.l THEN NULL
       WHEN NOT EXISTS (SELECT 1 FROM idx b WHERE b.numero_de_cliente = a.numero_de_cliente AND b.i = a.i + 1) THEN 'BAJA+1'
       WHEN a.i + 2 > lim.l THEN NULL
       WHEN NOT EXISTS (SELECT 1 FROM idx b WHERE b.numero_de_cliente = a.numero_de_cliente AND b.i = a.i + 2) THEN 'BAJA+2'
       ELSE 'Continua' END AS clase_calendario
FROM idx a, lim"""

LAST_SEEN_SQL = "WITH " + common.PANEL_SQL + """
SELECT numero_de_cliente, min(foto_mes) AS first_month, max(foto_mes) AS last_month, count(*)::BIGINT AS n_rows,
  ((max(foto_mes) // 100 * 12 + max(foto_mes) % 100) - (min(foto_mes) // 100 * 12 + min(foto_mes) % 100) + 1 - count(*))::BIGINT AS n_missing,
  max(foto_mes) < (SELECT max(foto_mes) FROM panel) AS "left"
FROM panel GROUP BY numero_de_cliente"""

MERGE_RECENT_EXTRACT_SQL = "WITH " + common.PANEL_SQL + """
SELECT numero_de_cliente, foto_mes, origen FROM panel"""

DROP_CLASS_IN_PERIODS_SQL = "WITH " + common.PANEL_SQL + "," + common.LABELS_SQL + """
SELECT numero_de_cliente, foto_mes, clase_ternaria FROM labelled
WHERE NOT (foto_mes IN (202101, 202102, 202103) AND clase_ternaria IS NOT DISTINCT FROM 'Continua')"""
