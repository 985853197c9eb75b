"""Column roles of the monthly customer panel.

A panel row is one customer (entity) in one snapshot month (period). Column
names carry their meaning: an ``m`` prefix is money, ``c`` a count, ``t`` a
flag, and the card block repeats under ``Visa_`` and ``Master_``. The lists
below are the extract's layout in source order; every helper that needs a
role derives it from these names rather than from the data.
"""

from __future__ import annotations

ENTITY = "numero_de_cliente"
PERIOD = "foto_mes"
KEYS = (ENTITY, PERIOD)

# Profile attributes, integer.
PROFILE = ("active_quarter", "cliente_vip", "internet", "cliente_edad", "cliente_antiguedad")

# Money attributes (double), in extract order.
MONEY = (
    "mrentabilidad", "mrentabilidad_annual", "mcomisiones", "mactivos_margen", "mpasivos_margen",
    "mcuenta_corriente_adicional", "mcuenta_corriente", "mcaja_ahorro", "mcaja_ahorro_adicional",
    "mcaja_ahorro_dolares", "mcuentas_saldo", "mautoservicio", "mtarjeta_visa_consumo",
    "mtarjeta_master_consumo", "mprestamos_personales", "mprestamos_prendarios", "mprestamos_hipotecarios",
    "mplazo_fijo_dolares", "mplazo_fijo_pesos", "minversion1_pesos", "minversion1_dolares", "minversion2",
    "mpayroll", "mpayroll2", "mcuenta_debitos_automaticos", "mttarjeta_master_debitos_automaticos",
    "mpagodeservicios", "mpagomiscuentas", "mcajeros_propios_descuentos", "mtarjeta_visa_descuentos",
    "mtarjeta_master_descuentos", "mcomisiones_mantenimiento", "mcomisiones_otras", "mforex_buy",
    "mforex_sell", "mtransferencias_recibidas", "mtransferencias_emitidas", "mextraccion_autoservicio",
    "mcheques_depositados", "mcheques_emitidos", "mcheques_depositados_rechazados",
    "mcheques_emitidos_rechazados", "matm", "matm_other",
)

# Count attributes (integer), in extract order; cmobile_app_trx follows them as text.
COUNTS = (
    "cproductos", "ccuenta_corriente", "ccaja_ahorro", "cdescubierto_preacordado", "ctarjeta_debito",
    "ctarjeta_debito_transacciones", "ctarjeta_visa", "ctarjeta_visa_transacciones", "ctarjeta_master",
    "ctarjeta_master_transacciones", "cprestamos_personales", "cprestamos_prendarios",
    "cprestamos_hipotecarios", "cplazo_fijo", "cinversion1", "cinversion2", "cseguro_vida", "cseguro_auto",
    "cseguro_vivienda", "cseguro_accidentes_personales", "ccaja_seguridad", "cpayroll_trx", "cpayroll2_trx",
    "ccuenta_debitos_automaticos", "ctarjeta_visa_debitos_automaticos", "ctarjeta_master_debitos_automaticos",
    "cpagodeservicios", "cpagomiscuentas", "ccajeros_propios_descuentos", "ctarjeta_visa_descuentos",
    "ctarjeta_master_descuentos", "ccomisiones_mantenimiento", "ccomisiones_otras", "cforex", "cforex_buy",
    "cforex_sell", "ctransferencias_recibidas", "ctransferencias_emitidas", "cextraccion_autoservicio",
    "ccheques_depositados", "ccheques_emitidos", "ccheques_depositados_rechazados",
    "ccheques_emitidos_rechazados", "ccallcenter_transacciones", "chomebanking_transacciones",
    "ccajas_transacciones", "ccajas_consultas", "ccajas_depositos", "ccajas_extracciones", "ccajas_otras",
    "catm_trx", "catm_trx_other", "ctrx_quarter",
)

# Flags (integer); tmobile_app arrives as text after them.
FLAGS = ("tcuentas", "tcallcenter", "thomebanking")

# Numeric attributes that the extract delivers as text.
TEXT_NUMERIC = ("cmobile_app_trx", "tmobile_app")

# Card fields, repeated under each brand prefix, in extract order.
CARD_FIELDS = (
    "delinquency", "status", "mfinanciacion_limite", "Fvencimiento", "Finiciomora", "msaldototal",
    "msaldopesos", "msaldodolares", "mconsumospesos", "mconsumosdolares", "mlimitecompra", "madelantopesos",
    "madelantodolares", "fultimo_cierre", "mpagado", "mpagospesos", "mpagosdolares", "fechaalta",
    "mconsumototal", "cconsumos", "cadelantosefectivo", "mpagominimo",
)
CARD_BRANDS = ("Visa_", "Master_")
CARDS = tuple(b + f for b in CARD_BRANDS for f in CARD_FIELDS)
CARD_MONEY = tuple(b + f for b in CARD_BRANDS for f in CARD_FIELDS if f.startswith("m"))

# The 153 source columns in extract order.
SOURCE_COLUMNS = (
    KEYS + PROFILE + MONEY + COUNTS + ("cmobile_app_trx",) + FLAGS + ("tmobile_app",) + CARDS
)
ATTRIBUTES = tuple(c for c in SOURCE_COLUMNS if c not in KEYS)
NUMERIC_ATTRIBUTES = tuple(c for c in ATTRIBUTES if c not in TEXT_NUMERIC)

# Label columns added by the churn labelling step.
CLASS = "clase_ternaria"
LABELS = (CLASS, "clase_peso", "clase_binaria", "clase_binaria_2")
CONTINUES, LEAVES_NEXT, LEAVES_IN_TWO = "Continua", "BAJA+1", "BAJA+2"

# Attributes that are not given a history: keys' companions whose level is a
# clock rather than a behaviour (age, tenure, activity marker, card expiry and
# last-closing day counters).
HISTORY_EXCLUDED = ("active_quarter", "cliente_edad", "cliente_antiguedad")
HISTORY_EXCLUDED_SUFFIXES = ("_Fvencimiento", "_fultimo_cierre")


def history_attributes(columns=ATTRIBUTES):
    """Attributes that receive lag, delta and rolling features."""
    return tuple(
        c for c in columns
        if c not in KEYS and c not in HISTORY_EXCLUDED and not c.endswith(HISTORY_EXCLUDED_SUFFIXES)
        and c not in LABELS
    )


def bucket_columns(columns=ATTRIBUTES):
    """Money columns that get monthly quantile buckets: the m* attributes and the card m* fields."""
    return tuple(c for c in columns if c.startswith("m")) + tuple(
        c for c in columns if any(c.startswith(b + "m") for b in CARD_BRANDS)
    )


def ratio_pairs(columns=ATTRIBUTES):
    """(money, count) pairs m<stem>/c<stem> where both columns exist."""
    present = set(columns)
    return tuple((m, "c" + m[1:]) for m in columns if m.startswith("m") and "c" + m[1:] in present)
