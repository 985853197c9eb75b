"""Physical plans: pushed filters, pruned columns, one exchange for a customer history, no Python UDFs."""

import re

from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import behaviour as B
from panelcraft.operators import history as H
from panelcraft.plans import common, runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _customer_exchanges(plan: str) -> int:
    """Exchanges that hash on the customer alone (not on customer and month)."""
    return len(re.findall(r"Exchange hashpartitioning\(numero_de_cliente#\d+L?, \d+\)", plan))


def test_history_family_needs_one_customer_exchange(spark, small_dir):
    panel = common.panel(spark, small_dir)
    plan = _plan(H.history_values(panel, C.history_attributes()[:5]))
    assert _customer_exchanges(plan) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_behaviour_packs_share_one_sort(spark, small_dir):
    panel = common.panel(spark, small_dir)
    out = B.add_packs(panel, ["card_health", "funds_flow", "fee_satisfaction", "relationship_stability"])
    assert _customer_exchanges(_plan(out)) == 1


def test_label_lookup_prunes_columns_and_months(spark, small_dir):
    plan = _plan(common.labels_of(spark, small_dir, [202106, 202107]))
    assert "GreaterThanOrEqual(foto_mes,202106)" in plan
    assert "ReadSchema: struct<numero_de_cliente:bigint,foto_mes:int>" in plan


def test_profit_summary_has_no_python(spark, small_dir):
    plan = _plan(runs.run_profit_summary(spark, small_dir))
    assert "EvalPython" not in plan


def test_ordered_positions_shuffle_rows_only_once(spark):
    from panelcraft.operators.ordering import ordered_positions
    df = spark.range(0, 5000).select((F.col("id") % 4).alias("g"), (F.col("id") * 31 % 97).alias("s"),
                                     F.col("id").alias("e"), (F.col("id") % 3).alias("p"))
    out = ordered_positions(df, ["g"], [F.col("s").desc(), F.col("e").asc()], sum_cols=["p"], size_col="n")
    plan = _plan(out)
    # The range exchange ran before the checkpoint; after it only the small offsets table moves.
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "BroadcastHashJoin" in plan
