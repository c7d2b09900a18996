"""Streaming jobs on the dirty tables (nulls, repeated rows and keys) equal their batch forms."""

from __future__ import annotations

import pytest

from tavern.plans import activity, landing, quality, reports
from tavern.streaming import aggregates
from tavern.streaming import landing as live
from tests.conftest import data_dir
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_landing_and_quarantine(spark, odd):
    same_rows(live.land_purchases_stream(spark, odd).drop("raw_event").collect(),
              landing.purchases(spark, odd).collect())
    same_rows(live.stream_quarantine_bad_records(spark, odd).collect(),
              quality.quarantine_bad_records(spark, odd).collect())


def test_live_state(spark, odd):
    same_rows(aggregates.stream_current_guild_sizes(spark, odd).collect(),
              reports.current_guild_sizes(spark, odd).collect())
    same_rows(aggregates.stream_daily_active_players(spark, odd).collect(),
              activity.daily_active_players(spark, odd).collect())
    same_rows(aggregates.stream_late_records(spark, odd).collect(), quality.late_records(spark, odd).collect())
