"""Declared schemas of the raw inputs, so that no read infers types."""

from __future__ import annotations

from pyspark.sql import types as T

from panelcraft import columns as C


def _panel_type(name: str) -> T.DataType:
    if name == C.ENTITY:
        return T.LongType()
    if name in C.TEXT_NUMERIC:
        return T.StringType()
    base = name
    for brand in C.CARD_BRANDS:
        if name.startswith(brand):
            base = name[len(brand):]
    return T.DoubleType() if base.startswith("m") else T.IntegerType()


PANEL_SCHEMA = T.StructType([T.StructField(n, _panel_type(n), True) for n in C.SOURCE_COLUMNS])

SCORES_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("foto_mes", T.IntegerType()),
    T.StructField("numero_de_cliente", T.LongType()),
    T.StructField("predicted", T.DoubleType()),
])

TRIAL_CONFIG = T.StructType([
    T.StructField("mes_validacion", T.IntegerType()),
    T.StructField("n_semillas", T.IntegerType()),
    T.StructField("subsampleo", T.DoubleType()),
    T.StructField("modelo", T.StringType()),
    T.StructField("n_canaritos", T.IntegerType()),
])

TRIALS_SCHEMA = T.StructType([
    T.StructField("study", T.StringType()),
    T.StructField("trial_number", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("ganancia_media_meseta", T.DoubleType()),
    T.StructField("ganancia_max", T.DoubleType()),
    T.StructField("cliente_optimo", T.IntegerType()),
    T.StructField("best_iter_trial", T.IntegerType()),
    T.StructField("best_iters", T.ArrayType(T.IntegerType())),
    T.StructField("datetime_start", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("configuracion", TRIAL_CONFIG),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_month", T.IntegerType()),
    T.StructField("note", T.StringType()),
])
