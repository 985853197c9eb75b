"""Model jobs on a made-up feature table in which one feature tells who leaves."""

import math
import os

import pytest
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import profit as R

QUICK = {"num_iterations": 3, "max_depth": 2}


def test_profit_at_both_cutoffs(spark):
    # Four made-up customers; the second by score leaves.
    scores = spark.createDataFrame([(i, 202107, 1 - i / 10, "BAJA+2" if i == 1 else "Continua") for i in range(4)],
                                   "numero_de_cliente long, foto_mes int, score double, clase_ternaria string")
    stats = spark.createDataFrame([(202107, s, k) for s, k in ((7, 4), (3, 3), (-1, 2))], "foto_mes int, seed long, best_k long")
    row = R.seed_cutoffs(stats, scores).first()
    assert tuple(row) == (202107, [3, 4], 3.5, 3, 2, 740000.0, 760000.0)
