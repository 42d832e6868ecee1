"""Each query against DuckDB SQL written independently from the query's definition."""

import pytest

from tests.helpers import assert_same, data_root, run_sql
from tickforge.plans import (evaluation, finance
                             )

KEYS = ["symbol", "trade_date", "q", "lag", "list", "bin", "trade_day", "venue", "quote_id", "trade_id",
        "keep", "weekday", "month_of_year", "month", "exchange", "cal_date", "o_orderkey", "sector_a",
        "sector_b", "condition", "change", "bar_start", "source_file", "line_no", "landed_at", "sector",
        "week_end", "snap_ts", "crossover_signal", "target"]

SCALES = {"signal_features_as_written": "sf0.01", "signal_features_by_symbol": "sf0.01",
          "trade_quote_asof": "sf0.01", "eod_file_consolidation": "sf0.01", "daily_returns": "sf0.01"}


def test_cash_flow_npv_matches_sql(spark):
    root = data_root("sf0.001")
    actual = finance.order_cash_flow_measures(spark, root).toPandas()
    expected = run_sql(root, finance.ORDER_CASH_FLOW_NPV_SQL)
    assert_same(actual, expected, ["o_custkey"], rel=1e-9, abs_=1e-6, columns=["o_custkey", "months", "npv"])
