"""Extending a feature table that exists already; its rows are made up."""

import os

from pyspark.sql import functions as F

from panelcraft.plans import features
from panelcraft.sources.panel import write_panel


def test_only_missing_columns_are_added_and_a_second_run_writes_nothing(spark, scratch_dir):
    # Customer 1 has no row for 202006: its history reaches across that month.
    rows = [(1, 202004, 10, 40, 800.0, 5.0), (1, 202005, 11, 40, 1200.0, 7.0), (1, 202007, 12, 0, 100.0, 4.0), (2, 202005, 3, 20, None, 1.0)]
    table = spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, cliente_antiguedad int, cliente_edad int, mpayroll double, "
                                        "ctrx_quarter_normalizado double").withColumn("ctrx_quarter_normalizado_lag_1", F.lit(-1.0))
    path = os.path.join(scratch_dir, "features")
    write_panel(table, path)
    assert len(features.write_extended_features(spark, path)) == 2 + 27 - 1
    files = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if "=" in d}
    assert features.write_extended_features(spark, path) == []
    assert files == {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if "=" in d}
    got = {(r["numero_de_cliente"], r["foto_mes"]): r for r in spark.read.parquet(path).collect()}
    assert len(got) == 4
    last, may = got[1, 202007], got[1, 202005]
    assert last["ctrx_quarter_normalizado_lag_1"] == -1.0 and last["ctrx_quarter_normalizado_lag_2"] == 5.0
    assert last["ctrx_quarter_normalizado_delta_2"] == -1.0 and last["ctrx_quarter_normalizado_max"] == 7.0
    assert last["mpayroll_sobre_edad"] is None and may["mpayroll_sobre_edad"] == 30.0 and may["mpayroll_sobre_edad_slope"] == 10.0
    assert (may["mpayroll_sobre_edad_percentil"], got[2, 202005]["mpayroll_sobre_edad_percentil"]) == (1, 2)
