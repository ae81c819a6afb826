"""Plain-Python versions of the jobs, written from the rules, for checking results.

They read every line into memory, so they are only for small test tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\Z", re.ASCII)
VIEW, CART, ORDER, SCROLL = "product_viewed", "product_added_to_cart", "product_ordered", "plp_scrolled"


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def classify(line: str):
    """('blank'|'rejected'|'accepted', parsed object or None)."""
    t = line.strip(WHITE_SPACE)
    if t == "":
        return "blank", None
    try:
        v = json.loads(t, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except ValueError:
        return "rejected", None
    if not isinstance(v, dict):
        return "rejected", None
    return "accepted", v


def text(v):
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def parse_time(s):
    if s is None or not TIME_RE.match(s):
        return None
    try:
        base, frac = s[:-1].split(".")
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int(frac.ljust(6, "0")))


def typed(file_name, line_no, obj):
    props = obj.get("properties")
    props = props if isinstance(props, dict) else {}
    pid = props.get("product_id")
    return {
        "file_name": file_name,
        "line_no": line_no,
        "anonymous_id": text(obj.get("anonymousId")),
        "user_id": text(obj.get("userId")),
        "received_at": parse_time(text(obj.get("receivedAt"))),
        "received_at_text": text(obj.get("receivedAt")),
        "event": text(obj.get("event")),
        "section": text(props.get("section")),
        "product_id": text(pid),
        "product_list": [text(e) for e in pid] if isinstance(pid, list) else None,
        "product_type": text(props.get("product_type")),
        "message_id": text(obj.get("messageId")),
    }


def events_of(rows):
    """rows: iterable of (file_name, line_no, line)."""
    out = []
    for f, n, line in rows:
        kind, obj = classify(line)
        if kind == "accepted":
            out.append(typed(f, n, obj))
    return out


def _timelines(events):
    by = collections.defaultdict(list)
    for e in events:
        if e["received_at"] is not None:
            by[e["anonymous_id"]].append(e)
    for v in by.values():
        v.sort(key=lambda e: (e["received_at"], e["file_name"], e["line_no"]))
    return by


def cut(timeline, anchored: bool):
    """Paths of one timeline as lists of (step tuple, event)."""
    paths, cur = [], []
    for e in timeline:
        if e["event"] == VIEW:
            cur.append(((e["product_id"], e["product_type"], False), e))
        elif e["event"] == CART:
            if cur or not anchored:
                cur.append(((e["product_id"], e["product_type"], True), e))
            if cur:
                paths.append(cur)
            cur = []
        else:
            if cur:
                paths.append(cur)
            cur = []
    if cur:
        paths.append(cur)
    return paths


def section_visitor_paths(events):
    kept = [e for e in events if e["section"] is not None]
    return {v: cut(t, False) for v, t in _timelines(kept).items()}


def view_anchored_visitor_paths(events):
    return {v: cut(t, True) for v, t in _timelines(events).items()}


def count(paths_by_visitor):
    c = collections.Counter()
    for paths in paths_by_visitor.values():
        for p in paths:
            c[tuple(s for s, _ in p)] += 1
    return c


def engagement(events):
    c = collections.defaultdict(lambda: [0, 0, 0, 0])
    slot = {SCROLL: 0, VIEW: 1, CART: 2, ORDER: 3}
    for e in events:
        ev = e["event"]
        if ev == SCROLL:
            ids = e["product_list"] or []
        elif ev in (VIEW, CART, ORDER) and e["product_id"] not in (None, ""):
            ids = [e["product_id"]]
        else:
            ids = []
        if e["user_id"] is None:
            continue
        for i in ids:
            c[(e["user_id"], i)][slot[ev]] += 1
    return dict(c)
