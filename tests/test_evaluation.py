"""Evaluating many scored runs: the same figures as from the whole profit curve, with less work for each row."""

from pyspark.sql import functions as F

from panelcraft.operators import ensemble as EN
from panelcraft.operators import ordering
from panelcraft.operators import profit as R
from panelcraft.plans import ensembles


def test_only_leavers_get_running_sums_and_the_figures_stay(spark, monkeypatch):
    # Run 0 has no leavers, run 1 only a late one, and the others one in 9 to one in 29.
    leaves = F.when(F.col("run") == 1, F.col("id") == 399).otherwise((F.col("run") > 1) & (F.col("id") * 7 % (F.col("run") * 10 - 11) == 0))
    rows = spark.range(400).select(F.col("id"), F.explode(F.sequence(F.lit(0), F.lit(4))).alias("run")).select(
        "run", F.col("id").alias("numero_de_cliente"), (1 / (1 + F.floor(F.col("id") / 3))).alias("score"),
        F.when(leaves, "BAJA+2").when(F.col("id") % 5 > 0, "Continua").alias("clase_ternaria"))
    summed = []
    monkeypatch.setattr(ordering, "_running_sums", lambda df, *a, run=ordering._running_sums: summed.append(df.count()) or run(df, *a))
    for half_width in (1, 20, 500):
        whole = R.profit_summary(R.profit_curve(rows.withColumn("payoff", R.payoff()), ["run"]), ["run"], half_width=half_width)
        summed.clear()
        found = R.evaluate_runs(rows, ["run"], half_width=half_width)
        assert found.schema.simpleString() == whole.schema.simpleString()
        assert sorted(found.collect()) == sorted(whole.collect())
        assert sum(summed) <= rows.where("clase_ternaria = 'BAJA+2'").count() + 5


def test_blended_scores_are_plain_sums(spark, capsys):
    scores = spark.createDataFrame([("a", 1, 0.9), ("b", 1, 0.1), ("a", 2, 0.5), ("b", 2, None)], "experiment string, numero_de_cliente long, score double")
    blended = EN.blend(EN.gather_scores(scores, ["numero_de_cliente"]), ["a", "b"], ["numero_de_cliente"]).select("numero_de_cliente", "mask", "score")
    assert sorted(map(tuple, blended.collect())) == [(1, 1, 0.9), (1, 2, 0.1), (1, 3, 0.5), (2, 1, 0.5)]
    capsys.readouterr()
    blended.explain()
    assert "lambda" not in capsys.readouterr().out


def test_contact_lists_order_rows_without_text(spark, small_dir, monkeypatch):
    ordered = []
    monkeypatch.setattr(ensembles, "ordered_positions", lambda df, *a, run=ensembles.ordered_positions: ordered.append(df) or run(df, *a))
    lists = ensembles.ensemble_contact_lists(spark, small_dir, k=5, members=ensembles.DEFAULT_BLEND[:2])
    assert "string" not in dict(ordered[-1].dtypes).values()
    assert {r[0] for r in lists.select("method").distinct().collect()} == {"mean", "vote"}
