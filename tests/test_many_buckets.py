"""Jobs built on ordered scans give the same answers when the data spans many buckets.

At test scales every scan fits one bucket, so this lowers the bucket size to
force the carries between buckets on real tables.
"""

from __future__ import annotations

import pytest

from tavern.operators import scan
from tavern.plans import activity, quality, reports
from tests.conftest import data_dir, duck_rows
from tests.helpers import same_rows


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_BUCKET", 97)


@pytest.mark.parametrize("job,sql", [
    (reports.cumulative_spend_per_player, reports.CUMULATIVE_SPEND_PER_PLAYER_SQL),
    (reports.purchase_gap_per_player, reports.PURCHASE_GAP_PER_PLAYER_SQL),
    (reports.player_spend_percentiles, reports.PLAYER_SPEND_PERCENTILES_SQL),
    (quality.late_records, quality.LATE_RECORDS_SQL),
    (quality.log_positions, quality.LOG_POSITIONS_SQL),
    (quality.guild_counter_audit, quality.GUILD_COUNTER_AUDIT_SQL),
    (activity.player_sessions, activity.PLAYER_SESSIONS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_scans_across_buckets(spark, duck, small_buckets, job, sql):
    base = data_dir("sf0.001")
    same_rows(job(spark, base).collect(), duck_rows(duck, sql, base))
