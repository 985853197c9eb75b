"""Each deterministic query against its reference SQL, on the small tables and the odd ones
(nulls, repeated rows, repeated keys)."""

import pytest

from panelcraft.plans import features, labels, profile, runs, trials
from tests.oracle import assert_same, run_sql

CASES = [
    ("build_labels", labels.build_labels, labels.BUILD_LABELS_SQL, ["numero_de_cliente", "foto_mes"]),
    ("churn_label_calendar", labels.churn_label_calendar, labels.CHURN_LABEL_CALENDAR_SQL, ["numero_de_cliente", "foto_mes"]),
    ("last_seen", labels.last_seen, labels.LAST_SEEN_SQL, ["numero_de_cliente"]),
    ("merge_recent_extract", labels.merge_recent_extract, labels.MERGE_RECENT_EXTRACT_SQL, ["numero_de_cliente", "foto_mes"]),
    ("drop_class_in_periods", labels.drop_class_in_periods, labels.DROP_CLASS_IN_PERIODS_SQL, ["numero_de_cliente", "foto_mes"]),
    ("run_profit_summary", runs.run_profit_summary, runs.RUN_PROFIT_SUMMARY_SQL, ["experiment", "foto_mes"]),
    ("profit_curve", runs.profit_curve, runs.PROFIT_CURVE_SQL, ["experiment", "foto_mes", "numero_de_cliente"]),
    ("profit_at_threshold", runs.profit_at_threshold, runs.PROFIT_AT_THRESHOLD_SQL, ["experiment", "foto_mes"]),
    ("profit_at_k", runs.profit_at_k, runs.PROFIT_AT_K_SQL, ["experiment", "foto_mes"]),
    ("run_stability", runs.run_stability, runs.RUN_STABILITY_SQL, ["foto_mes", "experiment"]),
    ("churn_profit_slice", runs.churn_profit_slice, runs.CHURN_PROFIT_SLICE_SQL, ["foto_mes"]),
    ("channel_share", features.channel_share, features.CHANNEL_SHARE_SQL, ["numero_de_cliente", "foto_mes"]),
    ("currency_exposure", features.currency_exposure, features.CURRENCY_EXPOSURE_SQL, ["numero_de_cliente", "foto_mes"]),
    ("income_expense_totals", features.income_expense_totals, features.INCOME_EXPENSE_TOTALS_SQL, ["numero_de_cliente", "foto_mes"]),
    ("rolling_volatility", features.rolling_volatility, features.ROLLING_VOLATILITY_SQL, ["numero_de_cliente", "foto_mes"]),
    ("repair_periods", features.repair_periods, features.REPAIR_PERIODS_SQL, ["numero_de_cliente", "foto_mes"]),
    ("normalize_by_age", features.normalize_by_age, features.NORMALIZE_BY_AGE_SQL, ["numero_de_cliente", "foto_mes"]),
    ("card_health", features.card_health, features.CARD_HEALTH_SQL, ["numero_de_cliente", "foto_mes"]),
    ("funds_flow", features.funds_flow, features.FUNDS_FLOW_SQL, ["numero_de_cliente", "foto_mes"]),
    ("relationship_stability", features.relationship_stability, features.RELATIONSHIP_STABILITY_SQL, ["numero_de_cliente", "foto_mes"]),
    ("fee_satisfaction", features.fee_satisfaction, features.FEE_SATISFACTION_SQL, ["numero_de_cliente", "foto_mes"]),
    ("product_portfolio", features.product_portfolio, features.PRODUCT_PORTFOLIO_SQL, ["numero_de_cliente", "foto_mes"]),
    ("engagement_activity", features.engagement_activity, features.ENGAGEMENT_ACTIVITY_SQL, ["numero_de_cliente", "foto_mes"]),
    ("profitability_trend", features.profitability_trend, features.PROFITABILITY_TREND_SQL, ["numero_de_cliente", "foto_mes"]),
    ("history_length", profile.history_length, profile.HISTORY_LENGTH_SQL, ["numero_de_cliente"]),
    ("period_stddevs", profile.period_stddevs, profile.PERIOD_STDDEVS_SQL, ["foto_mes", "column_name"]),
    ("value_counts", profile.value_counts, profile.VALUE_COUNTS_SQL, ["column_name", "value"]),
    ("distribution", profile.distribution, profile.DISTRIBUTION_SQL, ["bin"]),
    ("broken_periods", profile.broken_periods, profile.BROKEN_PERIODS_SQL, ["foto_mes"]),
    ("column_drift", profile.column_drift, profile.COLUMN_DRIFT_SQL, ["foto_mes", "column_name"]),
    ("compare_extracts", profile.compare_extracts, profile.COMPARE_EXTRACTS_SQL, ["foto_mes", "column_name"]),
    ("resume_trial_history", trials.resume_trial_history, trials.RESUME_TRIAL_HISTORY_SQL, ["study", "trial_number"]),
    ("top_trials", trials.top_trials, trials.TOP_TRIALS_SQL, ["study", "rank"]),
]


@pytest.mark.parametrize("name,query,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, name, query, sql, keys, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(query(spark, data_dir), run_sql(data_dir, sql), keys)
