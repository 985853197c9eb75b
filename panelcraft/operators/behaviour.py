"""Behaviour feature packs: trends, engagement, products, cards, funds, fees,
relationship stability and attrition signals.

Every pack is a list of named column expressions over the customer window, so
any combination of packs is evaluated in one ``select`` on one exchange and
sort. ``z(x)`` reads a null as 0. Where a pack says a missing previous row
counts as 0 the lag is wrapped in ``z``; otherwise a missing row gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.functions.names import sanitize_name
from panelcraft.functions.numeric import clean_numeric_text, safe_div, z
from panelcraft.operators.history import customer_window
from panelcraft.operators.labels import month_index
from panelcraft.operators.rows import brand_counts, channel_share, currency_exposure

VOLATILITY_COLUMNS = ("mpasivos_margen", "mcaja_ahorro", "mcuentas_saldo", "ctarjeta_debito")


def _sum(*cols) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def _zc(name: str) -> Column:
    return z(F.col(name))


def _lag(e: Column, k: int = 1, w=None) -> Column:
    return F.lag(e, k).over(w or customer_window())


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def profitability_trend(w=None) -> dict[str, Column]:
    w = w or customer_window()
    x = _zc("mrentabilidad").cast("double")
    prior_mean = F.avg(x).over(w.rowsBetween(-6, -1))
    return {
        "FE_DELTA_RENTABILIDAD": (x - _lag(x, 1, w)),
        "FE_RATIO_RENTAB_VS_PROM": safe_div(x, prior_mean),
        "FE_SLOPE_RENTAB_3M": F.regr_slope(x, month_index(C.PERIOD).cast("double")).over(w.rowsBetween(-2, 0)),
        "_fell_rentab": _flag(x < _lag(x, 1, w)),
    }


def profitability_falls(w=None) -> Column:
    """Second stage of the trend pack: falls among the current and 3 previous rows."""
    w = w or customer_window()
    return F.sum("_fell_rentab").over(w.rowsBetween(-3, 0)).cast("int")


def _transactions():
    digital = z(clean_numeric_text("cmobile_app_trx")) + _zc("chomebanking_transacciones")
    total = digital + _zc("ccajas_transacciones")
    return digital.cast("double"), total.cast("double")


def engagement_activity(w=None) -> dict[str, Column]:
    w = w or customer_window()
    digital, total = _transactions()
    t1 = _lag(total, 1, w)
    return {
        "FE_TOTAL_TRX_VOLUNTARIAS": total,
        "FE_RATIO_ENGAGEMENT_DIGITAL": safe_div(digital, total),
        "FE_DELTA_ACTIVE_QUARTER": (total - _lag(total, 3, w)),
        "FE_PCT_CAMBIO_TRX": safe_div(total - t1, t1),
    }


def product_portfolio(w=None) -> dict[str, Column]:
    w = w or customer_window()
    p = F.col("cproductos")
    p1 = F.coalesce(_lag(p, 1, w), p)
    p2 = F.coalesce(_lag(p, 2, w), p)
    credit = _sum(_zc("cprestamos_personales"), _zc("cprestamos_prendarios"), _zc("cprestamos_hipotecarios"))
    savings = _sum(_zc("cplazo_fijo"), _zc("cinversion1"), _zc("cinversion2"))
    anchor = (_zc("cprestamos_hipotecarios") > 0) | (_zc("cpayroll_trx") > 0) | ((_zc("cinversion1") + _zc("cinversion2")) > 0)
    streak = F.when((p < p1) & (p1 < p2), 2).when(p < p1, 1).otherwise(0)
    spread = F.greatest(_zc("ccuenta_corriente"), _zc("ccaja_ahorro"), _zc("ctarjeta_visa"), _zc("ctarjeta_master"), F.lit(1))
    return {
        "delta_productos": (p - p1).cast("int"),
        "total_productos_credito": credit.cast("int"),
        "total_productos_ahorro": savings.cast("int"),
        "ratio_productos_credito_vs_ahorro": F.when(savings > 0, credit / savings).cast("double"),
        "tiene_productos_ancla": _flag(anchor),
        "meses_perdiendo_productos": streak.cast("int"),
        "diversificacion_productos": (p / spread).cast("double"),
    }


def card_health(w=None) -> dict[str, Column]:
    w = w or customer_window()
    limit = (_zc("Visa_mlimitecompra") + _zc("Master_mlimitecompra")).cast("double")
    spend = (_zc("Visa_mconsumototal") + _zc("Master_mconsumototal")).cast("double")
    s1 = z(_lag(spend, 1, w))
    s2 = z(_lag(spend, 2, w))
    paid = _zc("Visa_mpagado") + _zc("Master_mpagado")
    closing = F.col("Visa_status").isin(6, 7, 9) | F.col("Master_status").isin(6, 7, 9)
    return {
        "limite_compra_total": limit,
        "consumo_tarjetas_total": spend,
        "utilizacion_limite_total": F.when(limit > 0, spend / limit).otherwise(0.0),
        "delta_consumo_tarjetas": (spend - s1).cast("double"),
        "ratio_pago_vs_consumo": F.when(spend > 0, paid / spend).cast("double"),
        "tiene_mora_tarjetas": _flag((F.col("Visa_delinquency") == 1) | (F.col("Master_delinquency") == 1)),
        "tarjeta_en_cierre": _flag(closing),
        "tendencia_consumo_tarjetas_3m": F.when(s2 > 0, (spend - s2) / 2).otherwise(0.0).cast("double"),
    }


def funds_flow(w=None) -> dict[str, Column]:
    w = w or customer_window()
    s = _sum(_zc("mcuenta_corriente"), _zc("mcaja_ahorro"), _zc("mcaja_ahorro_adicional"), _zc("mcaja_ahorro_dolares")).cast("double")
    received = F.col("mtransferencias_recibidas")
    sent = _zc("mtransferencias_emitidas")
    deposits = _zc("mcheques_depositados") + _zc("mpayroll")
    b = _sum(_zc("mcuenta_corriente"), _zc("mcaja_ahorro"), _zc("mcaja_ahorro_adicional")).cast("double")
    a = (_zc("mcuenta_corriente") + _zc("mcaja_ahorro")).cast("double")
    a2 = z(_lag(a, 2, w))
    s1, s2 = _lag(s, 1, w), _lag(s, 2, w)
    return {
        "saldo_total_cuentas": s,
        "balance_neto_transferencias": (z(received) - sent).cast("double"),
        "ratio_transferencias_emitidas_vs_recibidas": F.when(received > 0, sent / received).cast("double"),
        "ratio_extracciones_vs_depositos": F.when(deposits > 0, _zc("mextraccion_autoservicio") / deposits).cast("double"),
        "delta_saldo_total": (b - z(_lag(b, 1, w))),
        "tendencia_saldo_3m": F.when(a2 > 0, (a - a2) / 2).otherwise(0.0).cast("double"),
        "meses_consecutivos_caida_saldo": F.when((s < s1) & (s1 < s2), 2).when(s < s1, 1).otherwise(0).cast("int"),
    }


def fee_satisfaction(w=None) -> dict[str, Column]:
    w = w or customer_window()
    vip = F.col("cliente_vip")
    fees = F.col("mcomisiones")
    discounts = _sum(_zc("mcajeros_propios_descuentos"), _zc("mtarjeta_visa_descuentos"), _zc("mtarjeta_master_descuentos")).cast("double")
    upkeep = _zc("mcomisiones_mantenimiento").cast("double")
    premium = _sum(_zc("cforex"), _zc("ccaja_seguridad"), _zc("cseguro_vida"), _zc("cseguro_auto"), _zc("cseguro_vivienda"))
    return {
        "delta_status_vip": (vip - F.coalesce(_lag(vip, 1, w), vip)).cast("int"),
        "ratio_comisiones_vs_rentabilidad": F.when(_zc("mrentabilidad") > 0, z(fees) / F.col("mrentabilidad")).cast("double"),
        "descuentos_totales": discounts,
        "delta_descuentos_totales": (discounts - z(_lag(discounts, 1, w))),
        "ratio_descuentos_vs_comisiones": F.when(z(fees) > 0, discounts / fees).cast("double"),
        "delta_comisiones_mantenimiento": (upkeep - z(_lag(upkeep, 1, w))),
        "uso_servicios_premium": premium.cast("int"),
    }


def relationship_stability(w=None) -> dict[str, Column]:
    w = w or customer_window()
    pay = _zc("cpayroll_trx") + _zc("cpayroll2_trx")
    pay1 = z(_lag(pay, 1, w))
    amount = (_zc("mpayroll") + _zc("mpayroll2")).cast("double")
    debits = _sum(_zc("ccuenta_debitos_automaticos"), _zc("ctarjeta_visa_debitos_automaticos"), _zc("ctarjeta_master_debitos_automaticos"))
    tenure = F.col("cliente_antiguedad")
    return {
        "tiene_acreditacion_sueldo": _flag(pay > 0),
        "delta_transacciones_payroll": (pay - pay1).cast("int"),
        "perdio_acreditacion_sueldo": _flag((pay1 > 0) & (pay == 0)),
        "ratio_edad_vs_antiguedad": F.when(z(tenure) > 0, _zc("cliente_edad") / tenure).cast("double"),
        "delta_monto_payroll": (amount - z(_lag(amount, 1, w))),
        "total_debitos_automaticos": debits.cast("int"),
        "delta_debitos_automaticos": (debits - z(_lag(debits, 1, w))).cast("int"),
        "cliente_nuevo_premium": _flag(z(tenure) <= 12),
    }


def lost_core_product(w=None) -> Column:
    """A card or current account held last row (> 0) and gone now (0, null as 0)."""
    w = w or customer_window()
    lost = None
    for c in ("ctarjeta_visa", "ctarjeta_master", "ccuenta_corriente"):
        cond = (_zc(c) == 0) & (z(_lag(F.col(c), 1, w)) > 0)
        lost = cond if lost is None else lost | cond
    return lost


# Weighted attrition rules: (column, test, weight).
ATTRITION_RULES = (
    ("delta_productos", lambda c: c < 0, 1),
    ("meses_perdiendo_productos", lambda c: c >= 2, 2),
    ("delta_saldo_total", lambda c: c < -10000, 2),
    ("meses_consecutivos_caida_saldo", lambda c: c >= 2, 1),
    ("tiene_mora_tarjetas", lambda c: c == 1, 2),
    ("tarjeta_en_cierre", lambda c: c == 1, 3),
    ("perdio_acreditacion_sueldo", lambda c: c == 1, 3),
    ("delta_status_vip", lambda c: c < 0, 2),
    ("delta_debitos_automaticos", lambda c: c < 0, 1),
    ("FE_PCT_CAMBIO_TRX", lambda c: c < -0.5, 2),
)
# Signals counted towards the "several signals" flag.
ATTRITION_SIGNALS = (
    ("delta_productos", lambda c: c < 0),
    ("delta_saldo_total", lambda c: c < 0),
    ("tiene_mora_tarjetas", lambda c: c == 1),
    ("tarjeta_en_cierre", lambda c: c == 1),
    ("perdio_acreditacion_sueldo", lambda c: c == 1),
    ("delta_status_vip", lambda c: c < 0),
)


def attrition_signals() -> dict[str, Column]:
    """Second stage: needs the product, funds, card, fee, stability and engagement columns
    and ``_lost_core``; a rule on a null value does not hold."""
    score = _sum(*[F.when(test(F.col(c)), w).otherwise(0) for c, test, w in ATTRITION_RULES])
    signals = _sum(*[F.when(test(F.col(c)), 1).otherwise(0) for c, test in ATTRITION_SIGNALS])
    return {
        "score_senales_abandono": score.cast("int"),
        "tiene_multiples_senales_abandono": _flag(signals >= 3),
        "perdio_producto_principal": _flag(F.col("_lost_core") | (F.col("perdio_acreditacion_sueldo") == 1)),
        "caida_actividad_severa": _flag(F.col("FE_PCT_CAMBIO_TRX") < -0.5),
    }


def volatility(columns=VOLATILITY_COLUMNS, rows: int = 6, prefix: str = "FE_STDDEV_6M_", w=None) -> dict[str, Column]:
    if rows < 2:
        raise ValueError("a volatility needs a window of at least 2 rows")
    w = w or customer_window()
    frame = w.rowsBetween(1 - rows, 0)
    return {prefix + c: F.stddev_samp(F.col(c).cast("double")).over(frame) for c in columns}


def event_table(events: DataFrame, prefix: str = "FE_DUMMY_") -> DataFrame:
    """One row per distinct flag name (case-insensitive), named after the smallest event id,
    starting at the earliest month of its spellings."""
    named = events.select("event_id", "event_month", sanitize_name(F.col("event_name"), prefix).alias("flag"))
    return named.groupBy(F.lower("flag").alias("_k")).agg(
        F.min_by("flag", "event_id").alias("flag"), F.min("event_month").alias("event_month")
    ).select("flag", "event_month")


EVENT_MONTHS = "_event_months"


def with_event_months(df: DataFrame, events: DataFrame, prefix: str = "FE_DUMMY_") -> DataFrame:
    """Add map<flag, month> as EVENT_MONTHS. The events reach every row as one value, a scalar subquery."""
    months = F.map_from_entries(F.sort_array(F.collect_list(F.struct("flag", "event_month"))))
    return df.withColumn(EVENT_MONTHS, event_table(events, prefix).agg(months).scalar())


def event_flags(period: str = C.PERIOD) -> Column:
    """map<flag, 0/1>: 1 from the event's month on, for a table that has EVENT_MONTHS."""
    return F.transform_values(EVENT_MONTHS, lambda _, month: (F.col(period) >= month).cast("int"))


# Packs evaluated over the customer window in the first stage.
PACKS = {
    "channel_share": lambda w: {"FE_RATIO_DIGITALIZACION": channel_share()},
    "currency_exposure": lambda w: {"FE_FX_EXPOSURE": currency_exposure()},
    "rolling_volatility": lambda w: volatility(w=w),
    "profitability_trend": profitability_trend,
    "engagement_activity": engagement_activity,
    "product_portfolio": product_portfolio,
    "card_health": card_health,
    "funds_flow": funds_flow,
    "fee_satisfaction": fee_satisfaction,
    "relationship_stability": relationship_stability,
}
ATTRITION_INPUTS = ("product_portfolio", "funds_flow", "card_health", "fee_satisfaction",
                    "relationship_stability", "engagement_activity")


def add_packs(df: DataFrame, packs, events: DataFrame | None = None, skip_existing: bool = True) -> DataFrame:
    """Append the named packs' columns; output columns ``df`` already holds are not recomputed.

    Stage one evaluates every window expression over one customer window (one
    exchange, one sort); stage two derives the nested-window and rule columns.
    'attrition_signals' computes the packs it reads and keeps only its own outputs
    unless those packs are requested too.
    """
    packs = list(packs)
    w = customer_window()
    existing = set(df.columns) if skip_existing else set()
    first: dict[str, Column] = {}
    helpers: dict[str, Column] = {}
    for p in packs:
        if p in PACKS:
            first.update(PACKS[p](w))
    if "attrition_signals" in packs:
        for dep in ATTRITION_INPUTS:
            for name, col in PACKS[dep](w).items():
                if name not in first:
                    helpers[name] = col
        helpers["_lost_core"] = lost_core_product(w)
    if "brand_counts" in packs:
        visa, master = brand_counts([c for c in df.columns if c in C.SOURCE_COLUMNS])
        first.update({"FE_COUNT_PROD_VISA": visa, "FE_COUNT_PROD_MASTER": master})
    if "event_flags" in packs:
        if events is None:
            raise ValueError("event_flags needs the events table")
        df = with_event_months(df, events)
        first["flags"] = event_flags()
    trend = first.pop("_fell_rentab", None)
    if trend is not None:
        helpers["_fell_rentab"] = trend
    first = {n: c for n, c in first.items() if n not in existing}
    helpers = {n: c for n, c in helpers.items() if n not in existing or n.startswith("_")}
    stage = df.select("*", *[c.alias(n) for n, c in {**first, **helpers}.items()])
    second: dict[str, Column] = {}
    if "profitability_trend" in packs:
        second["FE_MESES_CAIDA_RENTAB"] = profitability_falls(w)
    if "attrition_signals" in packs:
        second.update(attrition_signals())
    second = {n: c for n, c in second.items() if n not in existing}
    out = stage.select("*", *[c.alias(n) for n, c in second.items()]) if second else stage
    return out.drop(EVENT_MONTHS, *[n for n in helpers if n in out.columns and n not in existing])
