"""Landing purchases and guild events with every member that they hold.

New releases of the game add members to its events.  Each run finds the members
and JSON types of the events that it lands, and the table gains a column for each
new member.  If a column needs a wider type than it had, the table is written
anew from the events' own text, so no earlier value changes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.functions.events import document, is_guild_event, is_object, is_purchase, raw_text, record_time_text, string_member
from tavern.plans.analytics import json_kind
from tavern.session import job_dir, use_utc
from tavern.sources.log import read_log
from tavern.sources.tables import SEASON_LOG
from tavern.sources.versions import VersionedTable

RECORD = ["log_partition", "log_offset", "timestamp", "raw_event"]
ROUTES = {"purchases": is_purchase, "guilds": is_guild_event}
# How each type is stored.  Objects and arrays keep their own shape, which may differ from event to event.
STORED = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string", "struct": "variant", "array": "variant"}


def member_type(kinds: list[str]) -> str:
    """Column type of a member whose non-null values are of these JSON kinds."""
    one = {"integer": "bigint", "number": "double", "boolean": "boolean", "object": "struct", "array": "array"}
    if len(kinds) == 1:
        return one.get(kinds[0], "string")
    return "double" if set(kinds) == {"integer", "number"} else "string"


def column_names(members: list[str], known: dict[str, str]) -> dict[str, str]:
    """A column name for every member, which never changes once given.

    Column names do not tell upper from lower case, so a second member that reads
    the same gets a number.
    """
    names = dict(known)
    taken = {c.lower() for c in (*RECORD, "folder", *known.values())}
    for member in sorted(set(members) - set(known)):
        plain = name = re.sub(r"[^\w-]", "_", member) or "_"
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{plain}_{number}"
        names[member] = name
        taken.add(name.lower())
    return names


def value_text(value: Column) -> Column:
    """A JSON string's own text, or any other value's JSON text; null for JSON null."""
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(kind != "VOID", F.to_json(value))


def typed_rows(events: DataFrame, kinds: dict[str, list[str]], names: dict[str, str]) -> DataFrame:
    """Rows (RECORD) with a typed column per member, read from the events' text."""
    parsed = events.select(*RECORD, F.when(F.spark_partition_id() >= 0, F.try_variant_get(document(F.col("raw_event")), "$", "map<string,variant>")).alias("_members"))

    def column(member: str) -> Column:
        value, stored = F.try_element_at("_members", F.lit(member)), STORED[member_type(kinds[member])]
        if stored == "string":
            return value_text(value)
        if stored == "variant":
            return F.when(F.schema_of_variant(value) != "VOID", value)
        return F.try_variant_get(value, "$", stored)

    return parsed.select(*RECORD, *(column(m).alias(names[m]) for m in sorted(kinds, key=names.get)))


def land_with_members(log: DataFrame, table: VersionedTable, route: str) -> None:
    """Add a route's events of ``log`` to ``table``, each log position once over all runs.

    One run may land a table at a time.
    """
    spark, version = log.sparkSession, table.version()
    doc = document(F.col("value"))
    rows = log.select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"), record_time_text(F.col("timestamp")).alias("timestamp"),
                      raw_text(F.col("value")).alias("raw_event"),
                      F.when(F.spark_partition_id() >= 0, F.when(is_object(F.col("value"), doc), string_member(doc, "event_type"))).alias("_type"))
    fresh = rows.where(ROUTES[route](F.col("_type"))).select(*RECORD).distinct()
    if version["folders"]:
        # Only landed rows within the new ones' offsets can be the same records.
        low, high = log.agg(F.min("offset"), F.max("offset")).first()
        if low is None:
            return
        landed = table.read(version).where(F.col("log_offset").between(low, high)).select("log_partition", "log_offset")
        fresh = fresh.join(landed, ["log_partition", "log_offset"], "left_anti")
    staged = f"{job_dir(spark, 'discovered-members')}/{route}"
    fresh.write.parquet(staged)
    fresh = spark.read.parquet(staged)

    members = fresh.select(F.explode(F.try_variant_get(document(F.col("raw_event")), "$", "map<string,variant>")).alias("member", "value"))
    found = members.groupBy("member").agg(F.array_sort(F.collect_set(F.nullif(json_kind(F.schema_of_variant("value")), F.lit("null")))).alias("kinds")).collect()
    old = version["notes"].get("kinds", {})
    kinds = old | {r["member"]: sorted({*r["kinds"], *old.get(r["member"], [])}) for r in found}
    names = column_names(list(kinds), version["notes"].get("names", {}))
    notes = {"kinds": kinds, "names": names}
    widened = any(member_type(kinds[m]) != member_type(old[m]) for m in old)
    if widened and version["folders"]:
        fresh = table.read(version).select(*RECORD).union(fresh)
    typed = typed_rows(fresh, kinds, names)
    folder = table.write_folder(typed)

    def landed_now(now: dict) -> dict:
        if now["number"] != version["number"]:
            raise RuntimeError(f"another run changed table {table.name}")
        return {"schema": typed.schema.jsonValue(), "folders": [folder] if widened else [*now["folders"], folder], "notes": now["notes"] | notes}

    table.commit(landed_now)


def member_values(table: VersionedTable) -> DataFrame:
    """One row per landed event and non-null member, with the member's type and value as text."""
    version = table.version()
    kinds, names = version["notes"]["kinds"], version["notes"]["names"]

    def entry(member: str) -> Column:
        kind, column = member_type(kinds[member]), F.col(f"`{names[member]}`")
        text = F.to_json(column) if STORED[kind] == "variant" else column.cast("string")
        return F.struct(F.lit(member).alias("member"), F.lit(kind).alias("data_type"), text.alias("value"))

    entries = F.array(*map(entry, sorted(kinds))) if kinds else F.expr("cast(array() as array<struct<member: string, data_type: string, value: string>>)")
    rows = table.read(version).select(F.lit(table.name).alias("table_name"), "log_partition", "log_offset", F.inline(entries))
    return rows.where("value is not null")


def land_discovered_columns(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land the third realm's purchases and guild events with all their members; list every value landed.

    Started again on the same ``root``, it adds what is new in the log.
    """
    use_utc(spark)
    root = root or job_dir(spark, "season-tables")
    tables = [VersionedTable(spark, name, root) for name in ROUTES]
    for table in tables:
        land_with_members(read_log(spark, base_dir, SEASON_LOG), table, table.name)
    return member_values(tables[0]).union(member_values(tables[1]))
