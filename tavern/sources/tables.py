"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name: ``event_log``,
``request_log``, ``item_prices`` and ``starter_guilds``, and for the second
realm ``realm_log`` and ``host_reviews``, for the third ``season_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG = "event_log"
REQUEST_LOG = "request_log"
ITEM_PRICES = "item_prices"
STARTER_GUILDS = "starter_guilds"
REALM_LOG = "realm_log"
HOST_REVIEWS = "host_reviews"
SEASON_LOG = "season_log"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """What a file stream of table ``name`` reads: its file or folder, and numbered files ``name-000.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_item_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shops' price list: (kind, item, cost), one row per (kind, item)."""
    return read_table(spark, base_dir, ITEM_PRICES).select("kind", "item", "cost")


def read_starter_guilds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guilds that exist before any request: (guild_name, created_at)."""
    return read_table(spark, base_dir, STARTER_GUILDS).select("guild_name", "created_at")
