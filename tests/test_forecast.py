"""Seasonal forecast on weekly units made up for the test, worked by hand."""

from __future__ import annotations

from datetime import date

from shelfwise.operators.forecast import seasonal_forecast


def test_recent_level_times_last_years_seasonal_ratio(spark):
    rows = [("S1", "C", date(2024, 12, 23), 8), ("S1", "C", date(2024, 12, 30), 12),
            ("S1", "C", date(2025, 1, 6), 5), ("S1", "C", date(2025, 12, 22), 10),
            ("S1", "C", date(2025, 12, 29), 20),
            # On or after the first forecast week: not training data.
            ("S1", "C", date(2026, 1, 5), 1000),
            # A series without recent sales forecasts 0.
            ("S2", "C", date(2025, 6, 2), 7)]
    weekly = spark.createDataFrame(rows, "store_id string, category_name string, "
                                         "week_start date, units long")
    got = {(x.store_id, x.week_start.isoformat()): x.forecast_units
           for x in seasonal_forecast(weekly, "2026-01-05", 2, recent_weeks=2).collect()}
    # Level (10 + 20) / 2 = 15. Base a year earlier (8 + 12) / 2 = 10. The week
    # a year before 2026-01-05 sold 5 (ratio 0.5); the one before 2026-01-12
    # sold nothing in the network, so its ratio is 1.
    assert got == {("S1", "2026-01-05"): 7.5, ("S1", "2026-01-12"): 15.0,
                   ("S2", "2026-01-05"): 0.0, ("S2", "2026-01-12"): 0.0}
