"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tavern.plans import activity, landing, memberships, missed_items, quality, reports
from tests.conftest import data_dir, duck_rows
from tests.helpers import same_rows

CASES = [
    (landing.purchases, landing.LANDED_PURCHASES_SQL),
    (landing.guilds, landing.LANDED_GUILDS_SQL),
    (landing.purge_automated_hosts, landing.PLAYERS_ONLY_SQL),
    (activity.retention_cohorts, activity.RETENTION_COHORTS_SQL),
    (reports.distinct_buyers, reports.DISTINCT_BUYERS_SQL),
    (reports.purchases_by_player, reports.PURCHASES_BY_PLAYER_SQL),
    (reports.spend_by_player, reports.SPEND_BY_PLAYER_SQL),
    (reports.purchases_by_item, reports.PURCHASES_BY_ITEM_SQL),
    (reports.guild_event_count, reports.GUILD_EVENT_COUNT_SQL),
    (reports.valid_guild_event_count, reports.VALID_GUILD_EVENT_COUNT_SQL),
    (reports.current_guild_sizes, reports.CURRENT_GUILD_SIZES_SQL),
    (reports.guilds_joined_by_player, reports.GUILDS_JOINED_BY_PLAYER_SQL),
    (reports.guilds_left_by_player, reports.GUILDS_LEFT_BY_PLAYER_SQL),
    (reports.spend_by_item, reports.SPEND_BY_ITEM_SQL),
    (reports.daily_spend_by_kind, reports.DAILY_SPEND_BY_KIND_SQL),
    (reports.top_spenders, reports.TOP_SPENDERS_SQL),
    (reports.unpriced_purchases, reports.UNPRICED_PURCHASES_SQL),
    (reports.catalog_items_never_bought, reports.CATALOG_ITEMS_NEVER_BOUGHT_SQL),
    (reports.player_kind_spend_pivot, reports.PLAYER_KIND_SPEND_PIVOT_SQL),
    (reports.spend_rollup_kind_item, reports.SPEND_ROLLUP_KIND_ITEM_SQL),
    (reports.cumulative_spend_per_player, reports.CUMULATIVE_SPEND_PER_PLAYER_SQL),
    (reports.first_purchase_per_player, reports.FIRST_PURCHASE_PER_PLAYER_SQL),
    (reports.purchase_gap_per_player, reports.PURCHASE_GAP_PER_PLAYER_SQL),
    (reports.player_spend_percentiles, reports.PLAYER_SPEND_PERCENTILES_SQL),
    (reports.item_pair_buyers, reports.ITEM_PAIR_BUYERS_SQL),
    (quality.event_type_census, quality.EVENT_TYPE_CENSUS_SQL),
    (quality.log_partition_summary, quality.LOG_PARTITION_SUMMARY_SQL),
    (quality.late_records, quality.LATE_RECORDS_SQL),
    (quality.log_positions, quality.LOG_POSITIONS_SQL),
    (quality.guild_counter_audit, quality.GUILD_COUNTER_AUDIT_SQL),
    (activity.hourly_event_counts, activity.HOURLY_EVENT_COUNTS_SQL),
    (activity.daily_active_players, activity.DAILY_ACTIVE_PLAYERS_SQL),
    (activity.last_seen_per_player, activity.LAST_SEEN_PER_PLAYER_SQL),
    (activity.user_agent_mix, activity.USER_AGENT_MIX_SQL),
    (activity.region_mix, activity.REGION_MIX_SQL),
    (activity.player_sessions, activity.PLAYER_SESSIONS_SQL),
    (activity.guild_size_daily, activity.GUILD_SIZE_DAILY_SQL),
    (activity.guild_net_change_daily, activity.GUILD_NET_CHANGE_DAILY_SQL),
    (activity.starter_guild_activity, activity.STARTER_GUILD_ACTIVITY_SQL),
    (activity.unknown_guild_leaves, activity.UNKNOWN_GUILD_LEAVES_SQL),
    (activity.player_guild_summary, activity.PLAYER_GUILD_SUMMARY_SQL),
    (memberships.guild_revenue, memberships.GUILD_REVENUE_SQL),
    (memberships.guild_memberships, memberships.GUILD_MEMBERSHIPS_SQL),
    (missed_items.unknown_item_matches, missed_items.UNKNOWN_ITEM_MATCHES_SQL),
]

ORDERED = {reports.purchases_by_player, reports.spend_by_player, reports.purchases_by_item,
           reports.top_spenders, reports.unpriced_purchases, activity.unknown_guild_leaves}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, job, sql, scale):
    base = data_dir(scale)
    got = job(spark, base).collect()
    same_rows(got, duck_rows(duck, sql, base), ordered=False)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in ORDERED], ids=lambda x: getattr(x, "__name__", ""))
def test_ranked_reports_keep_their_order(spark, duck, job, sql):
    base = data_dir("sf0.01")
    got = job(spark, base).collect()
    expected = duck_rows(duck, sql, base)
    # Only the ranking measure must follow the order; equal measures may be
    # broken by key in either engine's collation, which agree here.
    same_rows(got, expected, ordered=True)


def test_retry_duplicates_match_reference(spark, duck):
    base = data_dir("sf0.01")
    got = [r[:3] for r in quality.retry_duplicates(spark, base).collect()]
    same_rows(got, duck_rows(duck, quality.RETRY_DUPLICATES_SQL, base))
