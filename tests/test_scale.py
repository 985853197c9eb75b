"""Wide rows stay where they are, and no task's share grows with the input."""

import pytest

from panelcraft.operators import history as H
from panelcraft.plans import incremental
from panelcraft.sources import panel as P


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [incremental.refresh_features_incremental])
def test_history_features_are_not_shuffled(spark, small_dir, capsys, query):
    after_pass = plan_of(query(spark, small_dir), capsys).split("MapInArrow")[0]
    assert "Exchange" not in after_pass and "Join" not in after_pass


def test_more_rows_are_merged_by_more_tasks(spark, small_dir, monkeypatch):
    paths = [P.table_path(small_dir, name) for name in ("panel_hist", "panel_recent")]
    rows = P.load_panel(spark, *paths).count()
    monkeypatch.setattr(P, "ROWS_PER_TASK", 10)
    hist, recent = (P.read_extract(spark, path) for path in paths)
    tasks = P.merge_partitions(hist, recent)
    assert tasks * 10 >= hist.count() > 10 * spark.sparkContext.defaultParallelism
    assert P.load_panel(spark, *paths).count() == rows


def test_extracts_are_merged_and_looked_back_on_in_one_shuffle(spark, small_dir, capsys):
    merged = P.load_panel(spark, *[P.table_path(small_dir, name) for name in ("panel_hist", "panel_recent")])
    plan = plan_of(H.lags(merged, ["mrentabilidad"]), capsys)
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Aggregate" not in plan
