"""Laws that must hold whatever the partitioning or the data."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcraft.operators import ordering as O
from panelcraft.operators import profit as R
from panelcraft.plans import common, features, runs


def _scores(spark, n=3000):
    # Made-up scores with heavy ties (rounded) and uneven group sizes.
    return spark.range(0, n).select(
        (F.col("id") % 7).alias("g"), F.col("id").alias("numero_de_cliente"),
        F.round((F.col("id") * 7919 % 1000) / 1000.0, 1).alias("score"),
        F.when(F.col("id") % 13 == 0, 780000).otherwise(-20000).cast("long").alias("payoff"))


def test_two_level_positions_equal_a_plain_window(spark):
    df = _scores(spark)
    w = Window.partitionBy("g").orderBy(F.col("score").desc(), "numero_de_cliente")
    plain = df.select("g", "numero_de_cliente", (F.row_number().over(w) - 1).alias("p"),
                      F.sum("payoff").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
    want = {(r[0], r[1]): (r[2], r[3]) for r in plain.collect()}
    for blocks in (1, 3, 16):
        got = O.ordered_positions(df.repartition(5), ["g"], R.score_order(), ["payoff"], blocks=blocks)
        assert {(r["g"], r["numero_de_cliente"]): (r["position"], r["cum_payoff"]) for r in got.collect()} == want


def test_single_group_spread_over_blocks(spark):
    df = _scores(spark).withColumn("g", F.lit(0))
    got = O.ordered_positions(df, ["g"], R.score_order(), blocks=8).select("position").collect()
    assert sorted(r[0] for r in got) == list(range(3000))


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    base = sorted(map(tuple, runs.run_profit_summary(spark, odd_dir).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(tuple, runs.run_profit_summary(spark, odd_dir).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_later_months_never_change_earlier_history(spark, small_dir):
    full = features.rolling_volatility(spark, small_dir).where(F.col("foto_mes") <= 202003)
    panel = common.panel(spark, small_dir).where(F.col("foto_mes") <= 202003)
    from panelcraft.operators import behaviour as B
    cut = panel.select("numero_de_cliente", "foto_mes", *[c.alias(n) for n, c in B.volatility().items()])
    assert full.exceptAll(cut).count() == 0 and cut.exceptAll(full).count() == 0


def test_bernoulli_sample_size_and_stability(spark, small_dir):
    from panelcraft.plans import labels
    a = labels.undersample_bernoulli(spark, small_dir, rate=0.3, seed=5)
    b = labels.undersample_bernoulli(spark, small_dir, rate=0.3, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    lab = common.labelled_panel(spark, small_dir).where(F.col("foto_mes").isin(list(labels.TRAIN_MONTHS)))
    n = lab.where(F.col("clase_ternaria") == "Continua").select("numero_de_cliente").distinct().count()
    chosen = a.where(F.col("clase_ternaria") == "Continua").select("numero_de_cliente").distinct().count()
    assert abs(chosen - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1
    churn = lab.where(F.col("clase_ternaria").isin("BAJA+1", "BAJA+2")).count()
    assert a.where(F.col("clase_ternaria") != "Continua").count() == churn


def test_resampled_sides_add_up_to_the_threshold_profit(spark, small_dir):
    scored = common.scored_with_labels(spark, small_dir)
    res = R.resampled_profit(scored, ["experiment", "foto_mes"], n_splits=4, seed=9)
    total = {(r[0], r[1]): r[3] for r in R.profit_at_threshold(scored, ["experiment", "foto_mes"]).collect()}
    sides = {}
    for r in res.collect():
        share = 0.3 if r["tipo"] == "public" else 0.7
        sides.setdefault((r["experiment"], r["foto_mes"], r["split"]), 0.0)
        sides[(r["experiment"], r["foto_mes"], r["split"])] += share * r["ganancia"]
    for (e, m, _), v in sides.items():
        assert math.isclose(v, total[(e, m)], abs_tol=1e-6)


def test_approx_distincts_within_ten_percent(spark, small_dir):
    from panelcraft.plans import profile
    exact = {(r[0], r[1]): r[3] for r in profile.profile_panel(spark, small_dir).collect()}
    for r in profile.approx_period_distincts(spark, small_dir).collect():
        n = exact[(r[0], r[1])]
        assert (r[2] == 0) == (n == 0)
        assert abs(r[2] - n) <= 0.1 * n


def test_approx_buckets_error_bound(spark, small_dir):
    from panelcraft import columns as C
    panel = common.panel(spark, small_dir)
    out = features.approx_period_buckets(spark, small_dir)
    col = "mcuentas_saldo"
    values = {}
    for r in panel.select("foto_mes", col).collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    x = {(r[0], r[1]): r[2] for r in panel.select("numero_de_cliente", "foto_mes", col).collect()}
    for r in out.select("numero_de_cliente", "foto_mes", F.col("percentiles")[f"{col}_percentil"]).collect():
        v = x[(r[0], r[1])]
        if v is None:
            assert r[2] is None
            continue
        vals = values[r[1]]
        below = sum(1 for u in vals if u < v) / len(vals)
        assert (r[2] - 1) / 20 - 0.01 <= below <= r[2] / 20 + 0.01
    assert len(C.bucket_columns()) == 72
