"""Hand-computed cases on panels built in the test, including gaps, ties, nulls and zero divisors."""

import pytest
from pyspark.sql import functions as F

from panelcraft.functions.numeric import clean_numeric_text, coerce_numeric
from panelcraft.operators import ensemble as EN
from panelcraft.operators import history as H
from panelcraft.operators import labels as L
from panelcraft.operators import profit as R
from panelcraft.operators import ranking as K

MONTHS = [202011, 202012, 202101, 202102, 202103, 202104]


def _panel(spark, rows):
    return spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int")


def test_row_labels_and_calendar_labels(spark):
    rows = [(1, m) for m in MONTHS]                      # stays
    rows += [(2, 202011), (2, 202012), (2, 202101)]      # leaves
    rows += [(3, 202011), (3, 202012), (3, 202102), (3, 202103), (3, 202104)]  # misses 202101, returns
    rows += [(4, 202102), (4, 202103)]                   # leaves late
    panel = _panel(spark, rows)
    got = {(r[0], r[1]): r[2] for r in L.churn_class(panel).collect()}
    assert [got[(1, m)] for m in MONTHS] == ["Continua"] * 4 + [None, None]
    assert [got[(2, m)] for m in MONTHS[:3]] == ["Continua", "BAJA+2", "BAJA+1"]
    assert [got[(3, m)] for m in (202011, 202012, 202102, 202103, 202104)] == ["Continua", "Continua", "Continua", None, None]
    assert [got[(4, m)] for m in (202102, 202103)] == ["BAJA+2", "BAJA+1"]
    cal = {(r[0], r[1]): r[2] for r in L.churn_class_calendar(panel).collect()}
    assert [cal[(3, m)] for m in (202011, 202012, 202102, 202103, 202104)] == ["BAJA+2", "BAJA+1", "Continua", None, None]
    assert [cal[(2, m)] for m in MONTHS[:3]] == ["Continua", "BAJA+2", "BAJA+1"]


def test_calendar_labels_cross_the_year_boundary(spark):
    panel = _panel(spark, [(1, 202011), (1, 202012), (1, 202101), (1, 202102), (2, 202012), (2, 202102)])
    cal = {(r[0], r[1]): r[2] for r in L.churn_class_calendar(panel).collect()}
    assert cal[(1, 202011)] == "Continua"
    assert cal[(1, 202012)] == "Continua"  # 202101 and 202102 both present; 202102 is the latest month
    assert cal[(1, 202101)] is None  # 202103 lies after the latest month
    assert cal[(2, 202012)] == "BAJA+1"


def test_binary_targets_and_weights(spark):
    df = spark.createDataFrame([("BAJA+2",), ("BAJA+1",), ("Continua",), (None,)], "clase_ternaria string")
    got = [tuple(r) for r in L.binary_targets(df).collect()]
    assert got == [("BAJA+2", 1.00002, 1, 1), ("BAJA+1", 1.00001, 1, 0), ("Continua", 1.0, 0, 0), (None, 1.0, 1, 0)]


def test_history_worked_case(spark):
    rows = [(1, 202101 + i, t, x) for i, (t, x) in enumerate([(1, 10.0), (2, 20.0), (3, None), (4, 50.0)])]
    df = spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, cliente_antiguedad int, x double")
    out = H.add_history(df, ["x"], lags=(1,)).orderBy("foto_mes").collect()
    assert [r["x_lag_1"] for r in out] == [None, 10.0, 20.0, None]
    assert [r["x_delta_1"] for r in out] == [None, 10.0, None, None]
    assert [r["x_mean"] for r in out] == [10.0, 15.0, 15.0, pytest.approx(80.0 / 3)]
    assert [r["x_slope"] for r in out][:3] == [None, 10.0, 10.0]
    assert out[3]["x_slope"] == pytest.approx(13.571428571428571)
    mapped = H.history_map(df, ["x"], lags=(1,)).orderBy("foto_mes").collect()
    assert [r["features"]["x_delta_1"] for r in mapped] == [None, 10.0, None, None]


def test_buckets_put_nulls_last(spark):
    df = spark.createDataFrame([(1, 202101, 1.0), (2, 202101, None), (3, 202101, 2.0), (4, 202101, 3.0)],
                               "numero_de_cliente long, foto_mes int, x double")
    got = {r[0]: r[3] for r in K.period_ntile(df, ["x"], buckets=2).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 2}


def test_ntile_sizes_match_sql_ntile(spark):
    from pyspark.sql import Window
    df = spark.range(0, 47).select((F.col("id") % 3).alias("foto_mes"), F.col("id").alias("numero_de_cliente"),
                                   (F.col("id") * 7 % 11).cast("double").alias("x"))
    ours = {(r[0], r[1]): r[3] for r in K.period_ntile(df, ["x"], buckets=20).collect()}
    w = Window.partitionBy("foto_mes").orderBy(F.col("x").asc_nulls_last(), "numero_de_cliente")
    theirs = {(r[0], r[1]): r[2] for r in df.select("numero_de_cliente", "foto_mes", F.ntile(20).over(w)).collect()}
    assert ours == theirs


def test_text_coercion(spark):
    # Made-up junk values of the kind a numeric text column can hold.
    df = spark.createDataFrame([(" 1,5 ",), ("",), ("abc",), (None,), ("１",), ("3",)], "s string")
    assert [r[0] for r in df.select(coerce_numeric("s")).collect()] == [1.5, 0.0, 0.0, 0.0, 0.0, 3.0]
    assert [r[0] for r in df.select(clean_numeric_text("s")).collect()] == [1.5, None, None, None, None, 3.0]


def test_profit_worked_case(spark):
    rows = [(1, 0.9, "BAJA+2"), (2, 0.8, "Continua"), (3, 0.7, "BAJA+2"), (4, 0.6, "BAJA+1"), (5, 0.5, "Continua")]
    df = spark.createDataFrame(rows, "numero_de_cliente long, score double, clase_ternaria string").withColumn("g", F.lit(1))
    curve = R.profit_curve(df.withColumn("payoff", R.payoff()), ["g"]).orderBy("position").collect()
    assert [r["cum_profit"] for r in curve] == [780000, 760000, 1540000, 1520000, 1500000]
    s = R.profit_summary(R.profit_curve(df.withColumn("payoff", R.payoff()), ["g"]), ["g"], half_width=1).first()
    assert (s["best_index"], s["best_k"], s["threshold"], s["plateau_profit"]) == (2, 3, 0.7, 1150000.0)


def test_vote_ties_are_positive_and_missing_members_drop(spark):
    scores = spark.createDataFrame(
        [("a", 1, 0.9, 1), ("b", 1, 0.1, 0), ("a", 2, 0.5, 1), ("c", 3, 0.4, 1)],
        "experiment string, numero_de_cliente long, score double, flag int")
    gathered = EN.gather_scores(scores, ["numero_de_cliente"], ("score", "flag"))
    blended = EN.blend(gathered, ["a", "b"], ["numero_de_cliente"]).where("n_members = 2")
    votes = F.aggregate(EN.member_values(F.col("members"), "flag"), F.lit(0), lambda acc, x: acc + x)
    got = blended.select("numero_de_cliente", (votes >= F.col("n_members") / 2).alias("v"), "score").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(1, True, 0.5)]


def test_subset_ids_by_size_then_position(spark):
    members = [f"m{i}" for i in range(12)]
    ids = {r["subset_id"]: r["members"] for r in EN.subset_table(spark, members).collect()}
    assert len(ids) == 4095
    assert ids[0] == ["m0"] and ids[11] == ["m11"] and ids[12] == ["m0", "m1"]
    assert ids[492] == ["m1", "m2", "m7", "m11"]


def test_seventeen_runs_have_all_their_subsets(spark):
    runs = [f"r{i}" for i in range(17)]
    scores = spark.createDataFrame([(r, 7, 0.5) for r in runs], "experiment string, numero_de_cliente long, score double")
    assert EN.blend(EN.gather_scores(scores, ["numero_de_cliente"]), runs, ["numero_de_cliente"]).count() == 2**17 - 1


def test_event_flags_start_with_the_earliest_spelling(spark):
    from panelcraft.operators.behaviour import event_flags, with_event_months
    events = spark.createDataFrame([(1, "Cepo", 202001), (2, "CEPO", 201906), (3, "Voto", 202108)],
                                   "event_id int, event_name string, event_month int")
    panel = spark.createDataFrame([(201905,), (201906,), (202109,)], "foto_mes int")
    got = {r[0]: [r[1][k] for k in sorted(r[1])] for r in with_event_months(panel, events).select("foto_mes", event_flags()).collect()}
    assert got == {201905: [0, 0], 201906: [1, 0], 202109: [1, 1]}
    assert with_event_months(panel, events.limit(0)).select(event_flags()).first()[0] == {}


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_positions_and_running_sums_match_a_window(spark, batch_rows):
    from pyspark.sql import Window
    from panelcraft.operators.ordering import ordered_positions
    # Made-up rows: three groups, many tied scores, a null every fifth value, and one group of a single row.
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 50).alias("s"), F.col("id").alias("e"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 4 - 1).alias("p"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") / 3.0).alias("q"),
    ).unionByName(spark.createDataFrame([(9, 1, 5000, None, None)], "g long, s long, e long, p long, q double"))
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = ordered_positions(df, ["g"], [F.col("s").desc(), F.col("e").asc()], sum_cols=["p", "q"], blocks=5,
                                size_col="n")
        rows = {r["e"]: r for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    w = Window.partitionBy("g").orderBy(F.col("s").desc(), F.col("e").asc())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("e", (F.row_number().over(w) - 1).alias("pos"), F.sum("p").over(upto).alias("cp"),
                    F.sum("q").over(upto).alias("cq"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
                    F.sum("p").over(Window.partitionBy("g")).alias("tp")).collect()
    assert len(rows) == len(exp) == 2001
    for r in exp:
        g = rows[r["e"]]
        assert g["position"] == r["pos"] and g["cum_p"] == r["cp"] and g["n"] == r["n"] and g["total_p"] == r["tp"]
        assert (g["cum_q"] is None) == (r["cq"] is None)
        assert r["cq"] is None or abs(g["cum_q"] - r["cq"]) <= 1e-9 * max(1.0, abs(r["cq"]))


def test_positions_without_broadcasting_the_offsets(spark, monkeypatch):
    from pyspark.sql import Window
    from panelcraft.operators import ordering
    monkeypatch.setattr(ordering, "BROADCAST_OFFSETS", 0)
    df = spark.range(0, 600).select((F.col("id") % 5).alias("g"), (F.col("id") % 13).alias("s"), F.col("id").alias("e"))
    got = {r["e"]: r["position"] for r in ordering.ordered_positions(df, ["g"], ["s", "e"], blocks=4).collect()}
    w = Window.partitionBy("g").orderBy("s", "e")
    exp = {r["e"]: r["p"] for r in df.select("e", (F.row_number().over(w) - 1).alias("p")).collect()}
    assert got == exp


def test_positions_of_an_empty_input(spark):
    from panelcraft.operators.ordering import ordered_positions
    empty = spark.createDataFrame([], "g int, s double, e long, p long")
    out = ordered_positions(empty, ["g"], [F.col("s").desc(), F.col("e").asc()], sum_cols=["p"], size_col="n")
    assert out.collect() == []
    assert {"position", "cum_p", "n", "total_p"} <= set(out.columns)


def test_positions_of_a_hot_group_spread_over_blocks(spark):
    from pyspark.sql import Window
    from panelcraft.operators.ordering import ordered_positions
    # Made-up skew: group 0 holds two thirds of the rows, all with the same score.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 != 0, 0).otherwise(F.col("id") % 7 + 1).alias("g"),
                                     F.when(F.col("id") % 3 != 0, 0.5).otherwise(F.col("id") / 3000.0).alias("s"),
                                     F.col("id").alias("e"))
    out = ordered_positions(df, ["g"], [F.col("s").desc(), F.col("e").asc()], blocks=6, size_col="n")
    # The rows stay in their range blocks (the offsets are broadcast), so partitions are blocks.
    hot_blocks = out.where("g = 0").select(F.spark_partition_id().alias("b")).distinct().count()
    got = {r["e"]: (r["position"], r["n"]) for r in out.collect()}
    w = Window.partitionBy("g").orderBy(F.col("s").desc(), F.col("e").asc())
    exp = {r["e"]: (r["p"], r["n"]) for r in df.select(
        "e", (F.row_number().over(w) - 1).alias("p"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n")).collect()}
    assert got == exp
    assert hot_blocks > 1
