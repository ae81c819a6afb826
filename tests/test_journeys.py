"""Journey reports against plain-Python versions of their rules."""

import collections

import duckdb
import pytest

import brute
from shoptrail.sources import tables

SCALES = ["odd", "sf0.001"]


def _accepted(data_dir, scale, names=("track_lines", "replay_lines")):
    for table in names:
        for f, n, line, at in duckdb.sql(f"select file_name, line_no, line, epoch_us(ingested_at) from '{data_dir}/{scale}/{table}.parquet'").fetchall():
            kind, obj = brute.classify(line)
            if kind == "accepted":
                props = obj.get("properties")
                price = props.get("price") if isinstance(props, dict) else None
                number = isinstance(price, (int, float)) and not isinstance(price, bool)
                yield brute.typed(f, n, obj) | {"file_name": f, "line_no": n, "message_id": brute.text(obj.get("messageId")), "at": at,
                                                "price": float(price) if number else None,
                                                "query": brute.text(props.get("query")) if isinstance(props, dict) else None}


def _clean(data_dir, scale):
    """One copy of each event."""
    kept, without = {}, []
    for e in _accepted(data_dir, scale):
        key = (e["at"], e["file_name"], e["line_no"])
        if e["message_id"] is None:
            without.append(e)
        elif e["message_id"] not in kept or key < kept[e["message_id"]][0]:
            kept[e["message_id"]] = (key, e)
    return without + [e for _, e in kept.values()]


def _in_order(events):
    return sorted((e for e in events if e["received_at"] is not None), key=lambda e: (e["received_at"], e["file_name"], e["line_no"]))


def test_large_text_logs_are_numbered_across_blocks(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(5000)] + [""]
    (tmp_path / "big.jsonl").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = tables.read_text_log(spark, str(tmp_path))
        assert [(r.line_no, r.line) for r in df.orderBy("line_no").collect()] == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
