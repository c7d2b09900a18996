"""A sequential model of the game's request handling, used as the brute-force check.

It walks the requests in seq order one by one, exactly as the web process did,
keeping guild counts and the total in Python dictionaries.
"""

from __future__ import annotations

import json
import re
import urllib.parse

NAMED = re.compile(r"^/(purchase_a_sword|purchase_a_shield|join_guild|leave_guild)/([^/]+)$")
EVENT = {"purchase_a_sword": "purchase_sword", "purchase_a_shield": "purchase_shield",
         "join_guild": "join_guild", "leave_guild": "leave_guild"}
HEX = re.compile(r"%(?![0-9A-Fa-f]{2})")


def route(path):
    if path is None:
        return None, None
    bare = path.split("?", 1)[0]
    if bare == "/":
        return "default", None
    m = NAMED.match(bare)
    if not m:
        return None, None
    raw = m.group(2)
    if HEX.search(raw):
        return None, None
    return m.group(1), urllib.parse.unquote(raw, errors="replace")


def run(requests, prices, starters):
    """requests: iterable of (seq, ts, path, headers) already one per seq."""
    price = {(k, i): c for k, i, c in prices}
    counts = {g: 0 for g in starters}
    total = 0
    out = []
    for seq, ts, path, headers in sorted(requests, key=lambda r: r[0]):
        action, name = route(path)
        if action is None:
            continue
        hdrs = dict(headers or {})
        ev = {"event_type": "default" if action == "default" else EVENT[action]}
        row = dict(seq=seq, ts=ts, event_type=ev["event_type"], host=hdrs.get("Host"), type=None, cost=None,
                   guild_name=None, guild_member_cnt=None, tot_guild_member_cnt=None, existed=None,
                   floor_guild=False, floor_total=False, name=name, action=action)
        if action in ("purchase_a_sword", "purchase_a_shield"):
            kind = "sword" if action == "purchase_a_sword" else "shield"
            ev["type"], ev["cost"] = name, price.get((kind, name))
            row["type"], row["cost"] = name, ev["cost"]
        elif action in ("join_guild", "leave_guild"):
            existed = name in counts
            row["existed"] = existed
            if action == "join_guild":
                counts[name] = counts.get(name, 0) + 1
                total += 1
                cnt = counts[name]
            elif existed:
                row["floor_guild"] = counts[name] == 0
                row["floor_total"] = total == 0
                counts[name] = max(0, counts[name] - 1)
                total = max(0, total - 1)
                cnt = counts[name]
            else:
                cnt = None
            ev.update(guild_name=name, guild_member_cnt=cnt, tot_guild_member_cnt=total)
            row.update(guild_name=name, guild_member_cnt=cnt, tot_guild_member_cnt=total)
        ev.update(hdrs)
        row["value"] = ev
        out.append(row)
    return out


def value_json(row):
    return json.dumps(row["value"])
