"""Writing events as JSON objects.

An event's members (strings, integers, explicit nulls) and the request
headers are merged into one ``map<string, variant>``: variant values keep
numbers as numbers and nulls as nulls when the map is written with
``to_json``.  A header replaces an event member of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_of(col: Column) -> Column:
    """A JSON value: the column's value, or JSON null."""
    return F.coalesce(col.cast("variant"), F.parse_json(F.lit("null")))


def members_map(members: list[tuple[str, Column]]) -> Column:
    return F.create_map(*[x for name, col in members for x in (F.lit(name), variant_of(col))])


def merged_with_headers(event: Column, headers: Column) -> Column:
    """Event members plus every header; a header wins a name clash."""
    hdrs = F.coalesce(headers, F.create_map().cast("map<string,string>"))
    hdr_values = F.transform_values(hdrs, lambda k, v: variant_of(v))
    names = F.map_keys(hdrs)
    kept = F.map_filter(event, lambda k, v: ~F.array_contains(names, k))
    return F.map_concat(kept, hdr_values)


def to_json_text(merged: Column) -> Column:
    return F.to_json(merged)


def object_text(members: list[tuple[str, Column]]) -> Column:
    """A JSON object of plain members, nulls written out."""
    return F.to_json(F.struct(*[col.alias(name) for name, col in members]), {"ignoreNullFields": "false"})


def text_with_headers(event: Column, headers: Column) -> Column:
    """The JSON text of a non-empty flat ``event`` object with every header added behind its members.

    The same text as that of ``merged_with_headers`` where no header has a member's
    name, without turning each header into a variant.
    """
    return F.when(F.size(headers) > 0, F.concat(F.rtrim(event, F.lit("}")), F.lit(","), F.substring(F.to_json(headers), 2, 1 << 30))).otherwise(event)
