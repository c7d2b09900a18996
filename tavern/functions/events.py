"""Reading events out of log records.

A record's ``value`` is meant to be UTF-8 JSON text of one flat object.  The
text is parsed once into a VARIANT, which keeps each member's JSON type, so a
member is read only when its JSON type is the one asked for: a string member
must be a JSON string and an integer member a JSON integer within 64 bits.
Anything else - including records that are not valid UTF-8, not JSON or not
an object - reads as null.  Everything stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names under which a JSON integer within 64 bits is stored.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# JSON whitespace followed by '{': the text of a JSON object.
OBJECT_START = r"^[ \t\r\n]*\{"


def raw_text(value: Column) -> Column:
    """The value as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def document(value: Column) -> Column:
    """The parsed value, or null when it is not valid UTF-8 text of one JSON value.

    Spark's parser stops after the first value and ignores what follows.  As
    the only element of an array, a value with text after it does not parse,
    unless that text begins with the array's own end; as a member of an object
    it then does not.  An object that repeats a member name is not valid either.
    """
    text = value.cast("string")
    ends = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    wrapped = F.when(F.is_valid_utf8(text) & ends, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    # The one-element transform names the parsed array, so that it is parsed once.
    return F.transform(F.array(wrapped), lambda v: F.when(F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant")))[0]


def is_object(value: Column, doc: Column) -> Column:
    """True when the value parsed as a JSON object (an event)."""
    return doc.isNotNull() & value.cast("string").rlike(OBJECT_START)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def string_member(doc: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else null."""
    sub = F.try_variant_get(doc, _path(name), "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def long_member(doc: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON integer within 64 bits, else null."""
    sub = F.try_variant_get(doc, _path(name), "variant")
    return F.when(F.schema_of_variant(sub).isin(INTEGER_TYPES), F.try_variant_get(sub, "$", "bigint"))


def member(doc: Column, name: str, kind: str) -> Column:
    if kind == "string":
        return string_member(doc, name)
    if kind == "bigint":
        return long_member(doc, name)
    raise ValueError(f"unknown member kind {kind!r}")


def record_time_text(ts: Column) -> Column:
    """Record time as 'yyyy-MM-dd HH:mm:ss[.fraction]', trailing zeros dropped.

    This is Spark's own timestamp-to-string cast; the session time zone must
    be UTC (see ``tavern.session.use_utc``).
    """
    return ts.cast("string")


# (output column, JSON member name, JSON type) of the landed tables.
HEADER_MEMBERS = [
    ("accept", "Accept", "string"),
    ("host", "Host", "string"),
    ("user_agent", "User-Agent", "string"),
]
PURCHASE_MEMBERS = HEADER_MEMBERS + [
    ("event_type", "event_type", "string"),
    ("type", "type", "string"),
    ("cost", "cost", "bigint"),
]
GUILD_MEMBERS = HEADER_MEMBERS + [
    ("event_type", "event_type", "string"),
    ("guild_member_cnt", "guild_member_cnt", "bigint"),
    ("guild_name", "guild_name", "string"),
    ("tot_guild_member_cnt", "tot_guild_member_cnt", "bigint"),
]


def with_members(log: DataFrame, members: Sequence[tuple[str, str, str]],
                 keep_raw: bool = False) -> DataFrame:
    """Project log records to their position, time and the requested members.

    Adds ``log_partition, log_offset, record_time, is_event`` and one column
    per member.  ``raw_event`` is added when ``keep_raw`` is set.
    """
    # The parsed document is tied to the (non-deterministic) task id, so the
    # optimizer keeps route filters above this projection instead of
    # inlining the parse into them: each value is parsed exactly once.
    doc = F.when(F.spark_partition_id() >= 0, document(F.col("value")))
    cols = [
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("record_time"),
        doc.alias("_doc"),
        F.col("value").cast("string").rlike(OBJECT_START).alias("_brace"),
    ]
    if keep_raw:
        cols.append(raw_text(F.col("value")).alias("raw_event"))
    parsed = log.select(*cols)
    event = F.col("_doc").isNotNull() & F.col("_brace")
    return parsed.select(
        *[c for c in parsed.columns if c not in ("_doc", "_brace")],
        event.alias("is_event"),
        *[F.when(event, member(F.col("_doc"), name, kind)).alias(alias) for alias, name, kind in members],
    )


def is_purchase(event_type: Column) -> Column:
    """A purchase: event_type contains 'purchase' (case-sensitive, untrimmed)."""
    return F.coalesce(event_type.contains("purchase"), F.lit(False))


def is_guild_event(event_type: Column) -> Column:
    """A guild event: event_type contains 'guild' (case-sensitive, untrimmed)."""
    return F.coalesce(event_type.contains("guild"), F.lit(False))


def is_sword_purchase(event_type: Column) -> Column:
    return F.coalesce(event_type == "purchase_sword", F.lit(False))
