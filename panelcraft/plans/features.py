"""Feature queries over the merged panel: row features, history, standing in the month,
behaviour packs. Each returns the keys plus its features, one row per customer-month."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import behaviour as B
from panelcraft.operators import history as H
from panelcraft.operators import ranking as K
from panelcraft.operators import rows as RW
from panelcraft.plans import common
from panelcraft.session import checkpoint_dir
from panelcraft.sources.panel import read_table

KEYS = list(C.KEYS)

# Columns repaired in the months whose extract zeroed them.
BROKEN_MONTHS = (201910, 202006)
REPAIRED_COLUMNS = (
    "mrentabilidad", "mrentabilidad_annual", "mcomisiones", "mactivos_margen", "mpasivos_margen",
    "mcomisiones_otras", "ccomisiones_otras",
)


def _parsed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return RW.parse_text_columns(common.panel(spark, data_dir))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and deltas at 1, 2, 3, 6 and 12 rows, and slope, max, min and mean over the last
    seven rows, for the 144 behavioural attributes, as one map per customer-month."""
    panel = _parsed_panel(spark, data_dir)
    return H.history_map(panel, C.history_attributes())


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of year, tenure-adjusted activity, payroll per year of age, amount per count
    ratios and exact monthly 20-quantile buckets of the money columns."""
    panel = common.panel(spark, data_dir)
    pairs = C.ratio_pairs()
    ratios = F.create_map(*[x for m, c in pairs for x in (F.lit(f"{m}_{c}_ratio"), RW.amount_per_count(m, c))])
    base = panel.select(
        *KEYS,
        RW.month_of_year().alias("mes"),
        RW.tenure_adjusted().alias("ctrx_quarter_normalizado"),
        RW.payroll_per_age().alias("mpayroll_sobre_edad"),
        ratios.alias("ratios"),
    )
    buckets = K.period_ntile(panel, C.bucket_columns())
    maps = K.fold_to_map(buckets, "bucket", out="percentiles", suffix="_percentil")
    return base.join(maps, KEYS, "left").select(*KEYS, "mes", "ctrx_quarter_normalizado", "mpayroll_sobre_edad",
                                                "ratios", "percentiles")


def approx_period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 20-quantile buckets from approximate quantiles, as a map per customer-month."""
    panel = common.panel(spark, data_dir)
    cols = C.bucket_columns()
    out = K.approx_period_buckets(panel.select(*KEYS, *cols), cols)
    return out.select(*KEYS, F.create_map(*[x for c in cols for x in (F.lit(f"{c}_percentil"), F.col(f"{c}_percentil"))]).alias("percentiles"))


def period_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each money column within the month, one column per money attribute."""
    panel = common.panel(spark, data_dir)
    long = K.period_percent_rank(panel, C.MONEY)
    return K.fold_to_columns(long, "pct", C.MONEY, suffix="_rank")


def lifetime_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest and least value of each money column over the customer's whole history."""
    panel = common.panel(spark, data_dir)
    out = H.lifetime_extrema(panel.select(*KEYS, *C.MONEY), C.MONEY)
    pairs = [x for c in C.MONEY for x in (F.lit(f"MAX_{c}"), F.col(f"MAX_{c}"))] + \
            [x for c in C.MONEY for x in (F.lit(f"MIN_{c}"), F.col(f"MIN_{c}"))]
    return out.select(*KEYS, F.create_map(*pairs).alias("extrema"))


def repair_periods(spark: SparkSession, data_dir: str, bad_months: dict | None = None) -> DataFrame:
    """Values of the broken months replaced by the mean of the neighbouring rows."""
    bad = bad_months or {c: BROKEN_MONTHS for c in REPAIRED_COLUMNS}
    panel = common.panel(spark, data_dir)
    out = H.repair_periods(panel.select(*KEYS, *bad.keys()), bad)
    return out.select(*KEYS, *[f"{c}_corregida" for c in bad])


def rolling_volatility(spark: SparkSession, data_dir: str, rows: int = 6) -> DataFrame:
    """Sample standard deviation of balances and card use over the last six rows."""
    panel = common.panel(spark, data_dir)
    cols = B.volatility(rows=rows)
    return panel.select(*KEYS, *[c.alias(n) for n, c in cols.items()])


def product_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products and services per group and customer-month."""
    panel = common.panel(spark, data_dir)
    return panel.select(*KEYS, *RW.product_group_counts(panel))


def income_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-like and expense-like totals and their ratio."""
    return common.panel(spark, data_dir).select(*KEYS, *RW.income_expense())


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.panel(spark, data_dir).select(*KEYS, RW.channel_share())


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.panel(spark, data_dir).select(*KEYS, RW.currency_exposure())


def brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = common.panel(spark, data_dir)
    return panel.select(*KEYS, *RW.brand_counts(panel.columns))


def normalize_by_age(spark: SparkSession, data_dir: str, columns=C.MONEY) -> DataFrame:
    return common.panel(spark, data_dir).select(*KEYS, *RW.normalize_by(columns))


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "calendar_events")
    return B.with_event_months(common.panel(spark, data_dir).select(*KEYS), events).select(*KEYS, B.event_flags().alias("flags"))


def _pack_query(pack: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        panel = common.panel(spark, data_dir)
        out = B.add_packs(panel, [pack])
        return out.select(*KEYS, *[c for c in out.columns if c not in panel.columns])
    run.__name__ = pack
    run.__doc__ = f"The {pack.replace('_', ' ')} pack, one row per customer-month."
    return run


profitability_trend = _pack_query("profitability_trend")
engagement_activity = _pack_query("engagement_activity")
product_portfolio = _pack_query("product_portfolio")
card_health = _pack_query("card_health")
funds_flow = _pack_query("funds_flow")
fee_satisfaction = _pack_query("fee_satisfaction")
relationship_stability = _pack_query("relationship_stability")
attrition_signals = _pack_query("attrition_signals")

BEHAVIOUR_PACKS = ("channel_share", "currency_exposure", "rolling_volatility", "event_flags", "brand_counts",
                   "profitability_trend", "engagement_activity", "attrition_signals")
BEHAVIOUR_COLUMNS = (
    "FE_RATIO_DIGITALIZACION", "FE_FX_EXPOSURE", "FE_STDDEV_6M_mpasivos_margen", "FE_STDDEV_6M_mcaja_ahorro",
    "FE_STDDEV_6M_mcuentas_saldo", "FE_STDDEV_6M_ctarjeta_debito", "flags", "FE_COUNT_PROD_VISA",
    "FE_COUNT_PROD_MASTER", "FE_DELTA_RENTABILIDAD", "FE_RATIO_RENTAB_VS_PROM", "FE_SLOPE_RENTAB_3M",
    "FE_MESES_CAIDA_RENTAB", "FE_TOTAL_TRX_VOLUNTARIAS", "FE_RATIO_ENGAGEMENT_DIGITAL", "FE_DELTA_ACTIVE_QUARTER",
    "FE_PCT_CAMBIO_TRX", "score_senales_abandono", "tiene_multiples_senales_abandono", "perdio_producto_principal",
    "caida_actividad_severa",
)


def behaviour_table(panel: DataFrame, events: DataFrame) -> DataFrame:
    """The panel with every behaviour pack appended (columns already present are kept)."""
    return B.add_packs(panel, BEHAVIOUR_PACKS, events=events)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital share, dollar exposure, volatility, event flags, brand counts, profit trend,
    engagement and attrition signals in one table."""
    events = read_table(spark, data_dir, "calendar_events")
    return behaviour_table(common.panel(spark, data_dir), events).select(*KEYS, *BEHAVIOUR_COLUMNS)


def write_behaviour_features(spark: SparkSession, data_dir: str, target: str) -> None:
    """Add the behaviour columns that the feature table at ``target`` lacks; without a table there, start one.

    Columns and rows that the table has stay as they are.
    """
    from panelcraft.sources.panel import write_panel
    events = read_table(spark, data_dir, "calendar_events")
    try:
        table = spark.read.parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        write_panel(behaviour_table(common.panel(spark, data_dir), events), target)
        return
    new = [c for c in BEHAVIOUR_COLUMNS if c not in table.columns]
    if new:
        checkpoint_dir(spark)
        write_panel(table.join(behaviour_features(spark, data_dir).select(*KEYS, *new), KEYS, "left").checkpoint(), target)


PAYROLL, PAYROLL_BUCKET = "mpayroll_sobre_edad", "mpayroll_sobre_edad_percentil"
DERIVED_COLUMNS = ("ctrx_quarter_normalizado", PAYROLL, PAYROLL_BUCKET)
DERIVED_HISTORY = {"lags": (1, 2, 3), "features": ("lag", "delta", "slope", "max", "min")}


def extend_features(table: DataFrame) -> DataFrame:
    """Add payroll per year of age, its bucket within the month, and the recent history of DERIVED_COLUMNS.

    ``table`` has the panel's columns and ``ctrx_quarter_normalizado``. Columns that it has already keep
    their values and are not computed. Histories count the rows of ``table``, across any missing month.
    """
    if PAYROLL not in table.columns:
        table = table.withColumn(PAYROLL, RW.payroll_per_age())
    if PAYROLL_BUCKET not in table.columns:
        buckets = K.period_ntile(table, [PAYROLL]).select(*KEYS, F.col("bucket").alias(PAYROLL_BUCKET))
        table = table.join(buckets, KEYS, "left")
    return H.add_history(table, DERIVED_COLUMNS, **DERIVED_HISTORY)


def extended_features(table: DataFrame) -> DataFrame:
    """What ``extend_features`` gives each row: the new columns, and the histories as one map."""
    names = [n for n, _ in H.history_sql(DERIVED_COLUMNS, **DERIVED_HISTORY)]
    return extend_features(table).select(*KEYS, PAYROLL, PAYROLL_BUCKET, F.create_map(
        *[x for n in names for x in (F.lit(n), F.col(n))]).alias("features"))


def write_extended_features(spark: SparkSession, path: str) -> list[str]:
    """Extend the feature table at ``path``, partitioned by month, and return the names of the columns added."""
    from panelcraft.sources.panel import write_panel
    table = spark.read.parquet(path)
    extended = extend_features(table)
    new = [c for c in extended.columns if c not in table.columns]
    if new:
        checkpoint_dir(spark)
        write_panel(extended.checkpoint(), path)
    return new


# Reference SQL (DuckDB) for the deterministic feature queries.
_PANEL = "WITH " + common.PANEL_SQL
_W = "OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes)"


def _num_text(c: str) -> str:
    """SQL for the numeric reading of a text attribute."""
    t = f"replace(trim({c}), ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({t} AS DOUBLE) END)"


CHANNEL_SHARE_SQL = _PANEL + f""",
t AS (SELECT numero_de_cliente, foto_mes,
             coalesce(chomebanking_transacciones, 0) + coalesce({_num_text('cmobile_app_trx')}, 0) AS d,
             coalesce(ccajas_transacciones, 0) AS c FROM panel)
SELECT numero_de_cliente, foto_mes, (CASE WHEN d + c <> 0 THEN d / (d + c) END)::DOUBLE AS FE_RATIO_DIGITALIZACION FROM t"""

CURRENCY_EXPOSURE_SQL = _PANEL + """,
t AS (SELECT numero_de_cliente, foto_mes, coalesce(mcaja_ahorro_dolares, 0) AS d, coalesce(mcaja_ahorro, 0) AS p FROM panel)
SELECT numero_de_cliente, foto_mes, (CASE WHEN d + p <> 0 THEN d / (d + p) END)::DOUBLE AS FE_FX_EXPOSURE FROM t"""

INCOME_EXPENSE_TOTALS_SQL = _PANEL + """,
t AS (SELECT numero_de_cliente, foto_mes,
  (""" + " + ".join(RW.INCOME_COLUMNS) + """)::DOUBLE AS monto_ganancias,
  (""" + " + ".join(RW.EXPENSE_COLUMNS) + """)::DOUBLE AS monto_gastos FROM panel)
SELECT numero_de_cliente, foto_mes, monto_ganancias, monto_gastos,
       (CASE WHEN monto_gastos + 1 <> 0 THEN monto_ganancias / (monto_gastos + 1) END)::DOUBLE AS ganancia_gasto_dif FROM t"""

ROLLING_VOLATILITY_SQL = _PANEL + """
SELECT numero_de_cliente, foto_mes, """ + ", ".join(
    f"stddev_samp({c}::DOUBLE) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS FE_STDDEV_6M_{c}"
    for c in B.VOLATILITY_COLUMNS) + " FROM panel"

REPAIR_PERIODS_SQL = _PANEL + """
SELECT numero_de_cliente, foto_mes, """ + ", ".join(
    f"(CASE WHEN foto_mes IN (201910, 202006) THEN (lag({c}::DOUBLE) {_W} + lead({c}::DOUBLE) {_W}) / 2 ELSE {c}::DOUBLE END) AS {c}_corregida"
    for c in REPAIRED_COLUMNS) + " FROM panel"

NORMALIZE_BY_AGE_SQL = _PANEL + """
SELECT numero_de_cliente, foto_mes, """ + ", ".join(
    f"(CASE WHEN cliente_edad <> 0 THEN coalesce({c}, 0) / cliente_edad END)::DOUBLE AS {c}_sobre_edad" for c in C.MONEY) + " FROM panel"

CARD_HEALTH_SQL = _PANEL + f""",
t AS (SELECT *, coalesce(Visa_mlimitecompra, 0) + coalesce(Master_mlimitecompra, 0) AS l,
             coalesce(Visa_mconsumototal, 0) + coalesce(Master_mconsumototal, 0) AS s,
             coalesce(Visa_mpagado, 0) + coalesce(Master_mpagado, 0) AS paid FROM panel),
u AS (SELECT *, coalesce(lag(s, 1) {_W}, 0) AS s1, coalesce(lag(s, 2) {_W}, 0) AS s2 FROM t)
SELECT numero_de_cliente, foto_mes, l::DOUBLE AS limite_compra_total, s::DOUBLE AS consumo_tarjetas_total,
  (CASE WHEN l > 0 THEN s / l ELSE 0 END)::DOUBLE AS utilizacion_limite_total,
  (s - s1)::DOUBLE AS delta_consumo_tarjetas,
  (CASE WHEN s > 0 THEN paid / s END)::DOUBLE AS ratio_pago_vs_consumo,
  (CASE WHEN Visa_delinquency = 1 OR Master_delinquency = 1 THEN 1 ELSE 0 END)::INTEGER AS tiene_mora_tarjetas,
  (CASE WHEN Visa_status IN (6, 7, 9) OR Master_status IN (6, 7, 9) THEN 1 ELSE 0 END)::INTEGER AS tarjeta_en_cierre,
  (CASE WHEN s2 > 0 THEN (s - s2) / 2 ELSE 0 END)::DOUBLE AS tendencia_consumo_tarjetas_3m
FROM u"""

FUNDS_FLOW_SQL = _PANEL + f""",
t AS (SELECT *,
  coalesce(mcuenta_corriente, 0) + coalesce(mcaja_ahorro, 0) + coalesce(mcaja_ahorro_adicional, 0) + coalesce(mcaja_ahorro_dolares, 0) AS s,
  coalesce(mcuenta_corriente, 0) + coalesce(mcaja_ahorro, 0) + coalesce(mcaja_ahorro_adicional, 0) AS b,
  coalesce(mcuenta_corriente, 0) + coalesce(mcaja_ahorro, 0) AS a,
  coalesce(mcheques_depositados, 0) + coalesce(mpayroll, 0) AS dep FROM panel),
u AS (SELECT *, lag(s, 1) {_W} AS s1, lag(s, 2) {_W} AS s2, coalesce(lag(b, 1) {_W}, 0) AS b1, coalesce(lag(a, 2) {_W}, 0) AS a2 FROM t)
SELECT numero_de_cliente, foto_mes, s::DOUBLE AS saldo_total_cuentas,
  (coalesce(mtransferencias_recibidas, 0) - coalesce(mtransferencias_emitidas, 0))::DOUBLE AS balance_neto_transferencias,
  (CASE WHEN mtransferencias_recibidas > 0 THEN coalesce(mtransferencias_emitidas, 0) / mtransferencias_recibidas END)::DOUBLE AS ratio_transferencias_emitidas_vs_recibidas,
  (CASE WHEN dep > 0 THEN coalesce(mextraccion_autoservicio, 0) / dep END)::DOUBLE AS ratio_extracciones_vs_depositos,
  (b - b1)::DOUBLE AS delta_saldo_total,
  (CASE WHEN a2 > 0 THEN (a - a2) / 2 ELSE 0 END)::DOUBLE AS tendencia_saldo_3m,
  (CASE WHEN s < s1 AND s1 < s2 THEN 2 WHEN s < s1 THEN 1 ELSE 0 END)::INTEGER AS meses_consecutivos_caida_saldo
FROM u"""

RELATIONSHIP_STABILITY_SQL = _PANEL + f""",
t AS (SELECT *, coalesce(cpayroll_trx, 0) + coalesce(cpayroll2_trx, 0) AS p,
             coalesce(mpayroll, 0) + coalesce(mpayroll2, 0) AS amt,
             coalesce(ccuenta_debitos_automaticos, 0) + coalesce(ctarjeta_visa_debitos_automaticos, 0) + coalesce(ctarjeta_master_debitos_automaticos, 0) AS g
      FROM panel),
u AS (SELECT *, coalesce(lag(p) {_W}, 0) AS p1, coalesce(lag(amt) {_W}, 0) AS amt1, coalesce(lag(g) {_W}, 0) AS g1 FROM t)
SELECT numero_de_cliente, foto_mes,
  (CASE WHEN p > 0 THEN 1 ELSE 0 END)::INTEGER AS tiene_acreditacion_sueldo,
  (p - p1)::INTEGER AS delta_transacciones_payroll,
  (CASE WHEN p1 > 0 AND p = 0 THEN 1 ELSE 0 END)::INTEGER AS perdio_acreditacion_sueldo,
  (CASE WHEN coalesce(cliente_antiguedad, 0) > 0 THEN coalesce(cliente_edad, 0) / cliente_antiguedad END)::DOUBLE AS ratio_edad_vs_antiguedad,
  (amt - amt1)::DOUBLE AS delta_monto_payroll,
  g::INTEGER AS total_debitos_automaticos,
  (g - g1)::INTEGER AS delta_debitos_automaticos,
  (CASE WHEN coalesce(cliente_antiguedad, 0) <= 12 THEN 1 ELSE 0 END)::INTEGER AS cliente_nuevo_premium
FROM u"""

FEE_SATISFACTION_SQL = _PANEL + f""",
t AS (SELECT *, coalesce(mcajeros_propios_descuentos, 0) + coalesce(mtarjeta_visa_descuentos, 0) + coalesce(mtarjeta_master_descuentos, 0) AS q,
             coalesce(mcomisiones_mantenimiento, 0) AS m FROM panel),
u AS (SELECT *, coalesce(lag(cliente_vip) {_W}, cliente_vip) AS vip1, coalesce(lag(q) {_W}, 0) AS q1, coalesce(lag(m) {_W}, 0) AS m1 FROM t)
SELECT numero_de_cliente, foto_mes,
  (cliente_vip - vip1)::INTEGER AS delta_status_vip,
  (CASE WHEN coalesce(mrentabilidad, 0) > 0 THEN coalesce(mcomisiones, 0) / mrentabilidad END)::DOUBLE AS ratio_comisiones_vs_rentabilidad,
  q::DOUBLE AS descuentos_totales, (q - q1)::DOUBLE AS delta_descuentos_totales,
  (CASE WHEN coalesce(mcomisiones, 0) > 0 THEN q / mcomisiones END)::DOUBLE AS ratio_descuentos_vs_comisiones,
  (m - m1)::DOUBLE AS delta_comisiones_mantenimiento,
  (coalesce(cforex, 0) + coalesce(ccaja_seguridad, 0) + coalesce(cseguro_vida, 0) + coalesce(cseguro_auto, 0) + coalesce(cseguro_vivienda, 0))::INTEGER AS uso_servicios_premium
FROM u"""

PRODUCT_PORTFOLIO_SQL = _PANEL + f""",
t AS (SELECT *, coalesce(lag(cproductos, 1) {_W}, cproductos) AS p1, coalesce(lag(cproductos, 2) {_W}, cproductos) AS p2,
  coalesce(cprestamos_personales, 0) + coalesce(cprestamos_prendarios, 0) + coalesce(cprestamos_hipotecarios, 0) AS cr,
  coalesce(cplazo_fijo, 0) + coalesce(cinversion1, 0) + coalesce(cinversion2, 0) AS sv FROM panel)
SELECT numero_de_cliente, foto_mes, (cproductos - p1)::INTEGER AS delta_productos,
  cr::INTEGER AS total_productos_credito, sv::INTEGER AS total_productos_ahorro,
  (CASE WHEN sv > 0 THEN cr / sv END)::DOUBLE AS ratio_productos_credito_vs_ahorro,
  (CASE WHEN coalesce(cprestamos_hipotecarios, 0) > 0 OR coalesce(cpayroll_trx, 0) > 0 OR coalesce(cinversion1, 0) + coalesce(cinversion2, 0) > 0 THEN 1 ELSE 0 END)::INTEGER AS tiene_productos_ancla,
  (CASE WHEN cproductos < p1 AND p1 < p2 THEN 2 WHEN cproductos < p1 THEN 1 ELSE 0 END)::INTEGER AS meses_perdiendo_productos,
  (cproductos / greatest(coalesce(ccuenta_corriente, 0), coalesce(ccaja_ahorro, 0), coalesce(ctarjeta_visa, 0), coalesce(ctarjeta_master, 0), 1))::DOUBLE AS diversificacion_productos
FROM t"""

ENGAGEMENT_ACTIVITY_SQL = _PANEL + f""",
t AS (SELECT numero_de_cliente, foto_mes,
  coalesce({_num_text('cmobile_app_trx')}, 0) + coalesce(chomebanking_transacciones, 0) AS d,
  coalesce({_num_text('cmobile_app_trx')}, 0) + coalesce(chomebanking_transacciones, 0) + coalesce(ccajas_transacciones, 0) AS tt FROM panel),
u AS (SELECT *, lag(tt, 1) {_W} AS t1, lag(tt, 3) {_W} AS t3 FROM t)
SELECT numero_de_cliente, foto_mes, tt::DOUBLE AS FE_TOTAL_TRX_VOLUNTARIAS,
  (CASE WHEN tt <> 0 THEN d / tt END)::DOUBLE AS FE_RATIO_ENGAGEMENT_DIGITAL,
  (tt - t3)::DOUBLE AS FE_DELTA_ACTIVE_QUARTER,
  (CASE WHEN t1 <> 0 THEN (tt - t1) / t1 END)::DOUBLE AS FE_PCT_CAMBIO_TRX
FROM u"""

PROFITABILITY_TREND_SQL = _PANEL + f""",
t AS (SELECT numero_de_cliente, foto_mes, coalesce(mrentabilidad, 0)::DOUBLE AS x, ((foto_mes // 100) * 12 + foto_mes % 100)::DOUBLE AS mi FROM panel),
u AS (SELECT *, lag(x) {_W} AS x1,
  avg(x) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS pm,
  regr_slope(x, mi) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sl FROM t),
v AS (SELECT *, (CASE WHEN x < x1 THEN 1 ELSE 0 END) AS fell FROM u)
SELECT numero_de_cliente, foto_mes, (x - x1)::DOUBLE AS FE_DELTA_RENTABILIDAD,
  (CASE WHEN pm <> 0 THEN x / pm END)::DOUBLE AS FE_RATIO_RENTAB_VS_PROM,
  (CASE WHEN isnan(sl) THEN NULL ELSE sl END)::DOUBLE AS FE_SLOPE_RENTAB_3M,
  (sum(fell) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))::INTEGER AS FE_MESES_CAIDA_RENTAB
FROM v"""
