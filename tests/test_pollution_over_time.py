"""Forecast inputs without hindsight, and pollution events that spread over sites."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators import forecast_inputs
from skyledger.plans import reports, reports_sql

from helpers import assert_matches_sql, assert_same_rows, duck, rows_of
from test_places import _haversine


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_inputs_equal_their_sql(spark, data_root, folder):
    path = str(data_root / folder)
    assert_matches_sql(reports.pm25_forecast_inputs(spark, path), duck(path), reports_sql.PM25_FORECAST_INPUTS_SQL)


def test_later_rows_leave_known_figures_alone(spark, sf0001):
    raw = reports.raw_history(spark, sf0001)
    early = forecast_inputs.pm25_forecast_inputs(raw.where("created_at < timestamp_ntz'2025-07-01 00:00:00'"))
    late = forecast_inputs.pm25_forecast_inputs(raw)
    figures = ["location_name", "location_country", "location_region", "obs_date", "readings_7d", "pm2_5_7d", "pm2_5_1d"]
    by_key = {row[:4]: row[4:] for row in rows_of(late.select(*figures))}
    # a late row can replace the next day's only reading, so a few days may lose their target
    shared = [row for row in rows_of(early.where("obs_date < '2025-06-30'").select(*figures)) if row[:4] in by_key]
    assert shared
    assert_same_rows([row[:4] + by_key[row[:4]] for row in shared], shared)


def events_by_hand(days: dict) -> list[tuple]:
    """Events by flood fill over all pairs; days maps (date, latitude, longitude) to a level."""
    waiting, found = set(days), []
    while waiting:
        event, edge = set(), [min(waiting)]
        while edge:
            at = edge.pop()
            waiting.discard(at)
            event.add(at)
            near = [v for v in waiting if abs((v[0] - at[0]).days) <= 1 and _haversine(v[1:], at[1:]) <= 100]
            waiting.difference_update(near)
            edge.extend(near)
        found.append((*min(event), max(v[0] for v in event), len({v[1:] for v in event}), len(event), max(days[v] for v in event)))
    return found
