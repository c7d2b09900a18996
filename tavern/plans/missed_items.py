"""What players meant when they bought something that has no price.

An item that is not on the price list, mostly a misspelt one or one asked for
in the wrong shop, is sold without a price.  The listed item with the most
similar name is what the player most likely meant, and its price is what the
sale should have brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.operators.joins import small_side
from tavern.operators.nearest import nearest_entries
from tavern.plans.landing import LOG_EVENTS_SQL
from tavern.plans.reports import unpriced_purchases
from tavern.session import job_dir
from tavern.sources.tables import read_item_prices


def unknown_item_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item bought without a price, the listed item nearest in spelling and the revenue missed.

    Of equally near items, one sold in the shop that was asked comes first,
    then the smaller name and kind.  ``missed_revenue`` is null when the listed
    item has no price either.
    """
    folder = job_dir(spark, "unknown_items")
    (unpriced_purchases(spark, base_dir).filter(F.col("type").isNotNull()).select("event_type", "type", "num_purchases")
     .write.parquet(f"{folder}/unpriced"))
    unpriced = spark.read.parquet(f"{folder}/unpriced")
    prices = read_item_prices(spark, base_dir)
    near = nearest_entries(unpriced, "type", prices, "item", f"{folder}/near")
    offers = unpriced.join(near, "type").join(small_side(prices), "item")
    other_shop = F.col("event_type") != F.concat(F.lit("purchase_"), F.col("kind"))
    best = offers.groupBy("event_type", "type", "num_purchases", "distance").agg(
        F.min(F.struct(other_shop.alias("other_shop"), "item", "kind", "cost")).alias("best"))
    return best.select("event_type", "type", "num_purchases", "best.kind", "best.item", "distance",
                       (F.col("num_purchases") * F.col("best.cost")).alias("missed_revenue"))


UNKNOWN_ITEM_MATCHES_SQL = LOG_EVENTS_SQL + """
, unpriced AS (
  SELECT event_type, type, count(*) AS num_purchases FROM purchases
  WHERE cost IS NULL AND type IS NOT NULL GROUP BY event_type, type
)
SELECT event_type, type, num_purchases, kind, item, CAST(levenshtein(type, item) AS INTEGER) AS distance,
  num_purchases * cost AS missed_revenue
FROM unpriced, item_prices
QUALIFY row_number() OVER (
  PARTITION BY event_type, type
  ORDER BY levenshtein(type, item), event_type <> 'purchase_' || kind, item, kind) = 1"""
