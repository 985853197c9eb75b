"""Row-level features: each is a function of one customer-month row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.functions.numeric import clean_numeric_text, safe_div, z

# ctrx_quarter counts transactions of the last quarter; customers one to three
# months old have had less time, so their count is scaled up by these factors.
TENURE_FACTORS = {1: 5.0, 2: 2.0, 3: 1.2}

# Product groups whose active members are counted (value > 0, null as 0).
PRODUCT_GROUPS = {
    "master_visa_productos": [
        "Visa_msaldototal", "Visa_mconsumototal", "Visa_mpagado", "Visa_mlimitecompra",
        "Master_msaldototal", "Master_mconsumototal", "Master_mpagado", "Master_mlimitecompra",
    ],
    "cuentas_productos": [
        "mcuenta_corriente", "mcaja_ahorro", "mcaja_ahorro_dolares", "mcuentas_saldo",
        "mcuenta_corriente_adicional", "mcaja_ahorro_adicional",
    ],
    "tarjetas_productos": lambda cols: [c for c in cols if c.startswith("m") and "tarjeta" in c],
    "prestamos_productos": lambda cols: [c for c in cols if c.startswith("m") and "prest" in c],
    "inversiones_productos": [
        "mplazo_fijo_pesos", "mplazo_fijo_dolares", "minversion1_pesos", "minversion1_dolares", "minversion2",
    ],
    "digitales_productos": lambda cols: [c for c in cols if c.startswith("t")],
    "servicios_productos": [
        "mpagodeservicios", "mpagomiscuentas", "mcuenta_debitos_automaticos", "mforex_buy", "mforex_sell",
        "mtransferencias_recibidas", "mtransferencias_emitidas", "mextraccion_autoservicio",
        "mcheques_depositados", "mcheques_emitidos", "mcajeros_propios_descuentos",
    ],
    "seguros_productos": lambda cols: [c for c in cols if "segur" in c],
}

# Income-like and expense-like money flows.
INCOME_COLUMNS = (
    "mpayroll", "mpayroll2", "mplazo_fijo_pesos", "mplazo_fijo_dolares", "minversion1_pesos",
    "minversion1_dolares", "minversion2", "mtransferencias_recibidas", "mcajeros_propios_descuentos",
    "mtarjeta_visa_descuentos", "mtarjeta_master_descuentos",
)
EXPENSE_COLUMNS = (
    "mcomisiones", "mcomisiones_mantenimiento", "mcomisiones_otras", "mcuenta_debitos_automaticos",
    "mpagodeservicios", "mpagomiscuentas", "mprestamos_prendarios", "mprestamos_hipotecarios",
    "mpasivos_margen", "mtransferencias_emitidas", "mextraccion_autoservicio", "mcheques_emitidos",
    "mcheques_depositados_rechazados", "mcheques_emitidos_rechazados", "matm", "matm_other",
)


def numeric(name: str) -> Column:
    """A panel attribute as a number; text attributes are parsed, junk becomes null."""
    if name in C.TEXT_NUMERIC:
        return clean_numeric_text(name)
    return F.col(name)


def parse_text_columns(df: DataFrame, columns=C.TEXT_NUMERIC) -> DataFrame:
    """Replace the text attributes by their parsed double values."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_numeric_text(c) for c in present})


def month_of_year(period: str = C.PERIOD) -> Column:
    return (F.col(period) % 100).cast("int")


def tenure_adjusted(value: str = "ctrx_quarter", tenure: str = "cliente_antiguedad", factors=None) -> Column:
    factors = factors or TENURE_FACTORS
    expr = None
    for t, f in factors.items():
        cond = F.col(tenure) == t
        expr = F.when(cond, F.col(value) * f) if expr is None else expr.when(cond, F.col(value) * f)
    return expr.otherwise(F.col(value)).cast("double")


def payroll_per_age() -> Column:
    """Payroll per year of age; null if either is null or the age is 0."""
    return F.when(F.col("cliente_edad") != 0, F.col("mpayroll") / F.col("cliente_edad")).cast("double")


def amount_per_count(m: str, c: str) -> Column:
    """m / c; 0 when the count is 0; null when either is null."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(m).cast("double") / F.col(c))


def active_count(columns) -> Column:
    """How many of ``columns`` are > 0 (null counts as 0)."""
    terms = [F.when(numeric(c) > 0, 1).otherwise(0) for c in columns]
    if not terms:
        return F.lit(0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out.cast("int")


def group_members(group, columns) -> list[str]:
    members = PRODUCT_GROUPS[group]
    return members(columns) if callable(members) else [m for m in members if m in columns]


def product_group_counts(df: DataFrame, columns=None) -> list[Column]:
    cols = list(columns or df.columns)
    return [active_count(group_members(g, cols)).alias(f"suma_de_{g}") for g in PRODUCT_GROUPS]


def strict_sum(columns) -> Column:
    """Sum that is null when any term is null."""
    out = F.col(columns[0]).cast("double")
    for c in columns[1:]:
        out = out + F.col(c)
    return out


def income_expense(df_columns=None) -> list[Column]:
    income = strict_sum(INCOME_COLUMNS)
    expense = strict_sum(EXPENSE_COLUMNS)
    return [
        income.alias("monto_ganancias"),
        expense.alias("monto_gastos"),
        safe_div(income, expense + 1).alias("ganancia_gasto_dif"),
    ]


def brand_counts(columns) -> list[Column]:
    """Positive fields per card brand: names containing 'visa' / 'master' in any case."""
    visa = [c for c in columns if "visa" in c.lower() and c not in C.KEYS]
    master = [c for c in columns if "master" in c.lower() and c not in C.KEYS]
    return [active_count(visa).alias("FE_COUNT_PROD_VISA"), active_count(master).alias("FE_COUNT_PROD_MASTER")]


def share(part: Column, other: Column) -> Column:
    """part / (part + other) with nulls as 0; null on a zero total."""
    return safe_div(part, part + other)


def channel_share() -> Column:
    digital = z(F.col("chomebanking_transacciones")) + z(clean_numeric_text("cmobile_app_trx"))
    return share(digital, z(F.col("ccajas_transacciones"))).alias("FE_RATIO_DIGITALIZACION")


def currency_exposure() -> Column:
    return share(z(F.col("mcaja_ahorro_dolares")).cast("double"), z(F.col("mcaja_ahorro"))).alias("FE_FX_EXPOSURE")


def normalize_by(columns, by: str = "cliente_edad", suffix: str = "_sobre_edad") -> list[Column]:
    """x_sobre_edad = x (null as 0) / age; null when age is null or 0."""
    cols = [c for c in columns if c != by and not c.endswith(suffix)]
    return [safe_div(z(F.col(c)), F.col(by)).alias(c + suffix) for c in cols]
