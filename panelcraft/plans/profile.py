"""Monthly profiles of the merged panel: means, distinct counts, spreads, broken months,
column kinds, correlations, frequency tables and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import compare
from panelcraft.operators import profile as PR
from panelcraft.plans import common
from panelcraft.plans.training import TRAIN_MONTHS
from panelcraft.sources.panel import read_table, write_report_csv

DEFAULT_VALUE_COLUMNS = ("clase_ternaria", "cliente_vip", "Visa_status", "Master_status", "tmobile_app")


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and attribute: mean of the non-null values (null for the text attributes)
    and the exact number of distinct non-null values."""
    panel = common.panel(spark, data_dir)
    means = PR.period_means(panel, C.NUMERIC_ATTRIBUTES)
    distinct = PR.distinct_counts(panel, C.ATTRIBUTES)
    return distinct.join(means, [C.PERIOD, PR.COLUMN], "left").select(
        C.PERIOD, PR.COLUMN, F.col("mean").cast("double"), F.col("n_distinct").cast("long"))


def write_profile_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The monthly means and distinct-count reports as CSV, one column per attribute."""
    prof = profile_panel(spark, data_dir)
    for stat, name in (("mean", "means"), ("n_distinct", "distinct_counts")):
        wide = prof.groupBy(C.PERIOD).pivot(PR.COLUMN, list(C.ATTRIBUTES)).agg(F.first(stat)).orderBy(C.PERIOD)
        write_report_csv(wide, f"{out_dir.rstrip('/')}/{name}")


def period_stddevs(spark: SparkSession, data_dir: str, only_class: str | None = None) -> DataFrame:
    """Sample standard deviation per month and numeric attribute, optionally for one churn class."""
    if only_class is None:
        panel = common.panel(spark, data_dir)
    else:
        panel = common.labelled_panel(spark, data_dir).where(F.col(C.CLASS) == only_class)
    return PR.period_stddevs(panel, C.NUMERIC_ATTRIBUTES)


def broken_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with constant or zero-mean columns."""
    return PR.broken_periods(common.panel(spark, data_dir), C.NUMERIC_ATTRIBUTES)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.column_cardinality(common.panel(spark, data_dir), C.ATTRIBUTES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.correlation_matrix(common.panel(spark, data_dir), C.NUMERIC_ATTRIBUTES)


def value_counts(spark: SparkSession, data_dir: str, columns=DEFAULT_VALUE_COLUMNS) -> DataFrame:
    return PR.value_counts(common.labelled_panel(spark, data_dir), list(columns))


def distribution(spark: SparkSession, data_dir: str, column: str = "mcuentas_saldo", bins: int = 20,
                 lo: float | None = None, hi: float | None = None) -> DataFrame:
    return PR.distribution(common.panel(spark, data_dir), column, bins, lo, hi)


def history_length(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Customers with more than n monthly rows."""
    counts = common.panel(spark, data_dir).groupBy(C.ENTITY).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > n)


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_distinct_counts(common.panel(spark, data_dir), C.ATTRIBUTES)


def approx_distribution_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_quartiles(common.panel(spark, data_dir), C.NUMERIC_ATTRIBUTES)


def column_drift(spark: SparkSession, data_dir: str, baseline=TRAIN_MONTHS) -> DataFrame:
    """How far each column has moved, in every other month, from its distribution in the training months."""
    return PR.column_drift(common.panel(spark, data_dir), C.NUMERIC_ATTRIBUTES, baseline)


def compare_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the recent extract restates of the historic panel, per month and column, before anything is merged."""
    return compare.compare_extracts(read_table(spark, data_dir, "panel_hist"), read_table(spark, data_dir, "panel_recent"), C.ATTRIBUTES)


# Reference SQL (DuckDB) for the deterministic profiles.
def _long_sql(table: str, columns, kind: str) -> str:
    return f"""(SELECT * FROM (SELECT DISTINCT numero_de_cliente, foto_mes, {", ".join(f"{c}::{kind} AS {c}" for c in columns)} FROM {table})
      UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(columns)})))"""


COMPARE_EXTRACTS_SQL = f"""
WITH numbers AS (
  SELECT foto_mes, column_name, nullif(a.v, 'nan'::DOUBLE) AS a, nullif(b.v, 'nan'::DOUBLE) AS b
  FROM {_long_sql("panel_hist", C.NUMERIC_ATTRIBUTES, "DOUBLE")} a
  JOIN {_long_sql("panel_recent", C.NUMERIC_ATTRIBUTES, "DOUBLE")} b USING (numero_de_cliente, foto_mes, column_name)),
texts AS (
  SELECT foto_mes, column_name, a.v AS a, b.v AS b
  FROM {_long_sql("panel_hist", C.TEXT_NUMERIC, "VARCHAR")} a
  JOIN {_long_sql("panel_recent", C.TEXT_NUMERIC, "VARCHAR")} b USING (numero_de_cliente, foto_mes, column_name)),
pairs AS (
  SELECT foto_mes, column_name, a IS DISTINCT FROM b AS changed, a IS NULL AS no_a, b IS NULL AS no_b, abs(a - b) AS distance FROM numbers
  UNION ALL SELECT foto_mes, column_name, a IS DISTINCT FROM b, a IS NULL, b IS NULL, NULL FROM texts)
SELECT foto_mes, column_name, count(*) AS n_compared, count_if(changed)::BIGINT AS n_changed, count_if(no_a AND NOT no_b)::BIGINT AS n_filled,
       count_if(no_b AND NOT no_a)::BIGINT AS n_emptied, max(distance) AS max_change
FROM pairs GROUP BY ALL"""

COLUMN_DRIFT_SQL = "WITH " + common.PANEL_SQL + """,
wide AS (SELECT foto_mes, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in C.NUMERIC_ATTRIBUTES) + """ FROM panel),
long AS (
  SELECT foto_mes, column_name, CASE WHEN NOT isnan(v) THEN v END AS x,
         foto_mes IN (""" + ", ".join(map(str, TRAIN_MONTHS)) + """) AS within
  FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (""" + ", ".join(C.NUMERIC_ATTRIBUTES) + """))),
shares AS (SELECT foto_mes, column_name, avg((x IS NULL)::INTEGER) AS null_share FROM long WHERE NOT within GROUP BY ALL),
before AS (SELECT column_name, avg((x IS NULL)::INTEGER) AS baseline_null_share FROM long WHERE within GROUP BY ALL),
side AS (SELECT column_name, x, count(*) AS n FROM long WHERE within AND x IS NOT NULL GROUP BY ALL),
own AS (SELECT foto_mes, column_name, x, count(*) AS n FROM long WHERE NOT within AND x IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT s.foto_mes, column_name, v.x, coalesce(side.n, 0) AS n0, coalesce(own.n, 0) AS n1
  FROM shares s JOIN (SELECT DISTINCT column_name, x FROM long WHERE x IS NOT NULL) v USING (column_name)
  LEFT JOIN side USING (column_name, x) LEFT JOIN own USING (foto_mes, column_name, x)),
cdf AS (
  SELECT foto_mes, column_name, sum(n0) OVER (w ORDER BY x) / nullif(sum(n0) OVER w, 0) AS p0,
         sum(n1) OVER (w ORDER BY x) / nullif(sum(n1) OVER w, 0) AS p1
  FROM grid WINDOW w AS (PARTITION BY foto_mes, column_name)),
ks AS (SELECT foto_mes, column_name, max(abs(p0 - p1)) AS ks FROM cdf GROUP BY ALL)
SELECT foto_mes, column_name, ks::DOUBLE AS ks, null_share, baseline_null_share
FROM shares LEFT JOIN before USING (column_name) LEFT JOIN ks USING (foto_mes, column_name)"""

HISTORY_LENGTH_SQL = "WITH " + common.PANEL_SQL + """
SELECT numero_de_cliente, count(*)::BIGINT AS n_rows FROM panel GROUP BY numero_de_cliente HAVING count(*) > 12"""

PERIOD_STDDEVS_SQL = "WITH " + common.PANEL_SQL + """,
wide AS (SELECT foto_mes, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in C.NUMERIC_ATTRIBUTES) + """ FROM panel),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR column_name IN (""" + ", ".join(C.NUMERIC_ATTRIBUTES) + """)))
SELECT foto_mes, column_name, stddev_samp(x)::DOUBLE AS stddev FROM long GROUP BY ALL"""

VALUE_COUNTS_SQL = "WITH " + common.PANEL_SQL + "," + common.LABELS_SQL + """,
lp AS (SELECT p.*, l.clase_ternaria FROM panel p JOIN labelled l USING (numero_de_cliente, foto_mes)),
long AS (
  SELECT 'clase_ternaria' AS column_name, clase_ternaria AS value FROM lp UNION ALL
  SELECT 'cliente_vip', cliente_vip::VARCHAR FROM lp UNION ALL
  SELECT 'Visa_status', Visa_status::VARCHAR FROM lp UNION ALL
  SELECT 'Master_status', Master_status::VARCHAR FROM lp UNION ALL
  SELECT 'tmobile_app', tmobile_app FROM lp)
SELECT column_name, value, count(*)::BIGINT AS n, (count(*) / (SELECT count(*) FROM lp))::DOUBLE AS share FROM long GROUP BY ALL"""

DISTRIBUTION_SQL = "WITH " + common.PANEL_SQL + """,
v AS (SELECT mcuentas_saldo::DOUBLE AS x FROM panel WHERE mcuentas_saldo IS NOT NULL),
s AS (SELECT min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / 20 AS w FROM v),
b AS (SELECT CASE WHEN s.mx = s.mn THEN 1 ELSE least(floor((x - s.mn) / s.w) + 1, 20) END AS bin FROM v, s),
g AS (SELECT range::INTEGER AS bin FROM range(1, 21))
SELECT g.bin, (s.mn + (g.bin - 1) * s.w)::DOUBLE AS lower, (s.mn + g.bin * s.w)::DOUBLE AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS n
FROM g, s WHERE s.mn IS NOT NULL"""

BROKEN_PERIODS_SQL = "WITH " + common.PANEL_SQL + """,
wide AS (SELECT foto_mes, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in C.NUMERIC_ATTRIBUTES) + """ FROM panel),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR column_name IN (""" + ", ".join(C.NUMERIC_ATTRIBUTES) + """))),
pos AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in C.NUMERIC_ATTRIBUTES) + """]) AS column_name,
               generate_subscripts([""" + ", ".join(f"'{c}'" for c in C.NUMERIC_ATTRIBUTES) + """], 1) AS idx),
st AS (SELECT foto_mes, column_name, min(x) AS mn, max(x) AS mx, count(x) AS n, avg(x) AS av FROM long GROUP BY ALL),
flags AS (SELECT st.*, pos.idx FROM st JOIN pos USING (column_name))
SELECT foto_mes,
  count(*) FILTER (WHERE n > 0 AND mn = mx)::INTEGER AS n_constant,
  coalesce(list(column_name ORDER BY idx) FILTER (WHERE n > 0 AND mn = mx), []) AS constant_columns,
  count(*) FILTER (WHERE av = 0)::INTEGER AS n_zero_mean,
  coalesce(list(column_name ORDER BY idx) FILTER (WHERE av = 0), []) AS zero_mean_columns
FROM flags GROUP BY foto_mes"""
