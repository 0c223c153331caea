"""Writing small message files for streaming tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
                          ("timestampType", pa.int32())])


def record(rid: str, time: str | None, topic: str = "vehicle_data", **fields) -> dict:
    body = {"id": rid, "device_id": "dv-test"}
    if time is not None:
        body["timestamp"] = time
    body.update(fields)
    return {"key": rid.encode(), "value": json.dumps(body).encode(), "topic": topic}


def write_file(folder: str, name: str, rows: list[dict], mtime: float | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    base = dt.datetime(2025, 5, 1, 9, 0, tzinfo=dt.timezone.utc)
    table = pa.table({
        "key": [r["key"] for r in rows], "value": [r["value"] for r in rows], "topic": [r["topic"] for r in rows],
        "partition": [0] * len(rows), "offset": list(range(len(rows))), "timestamp": [base] * len(rows),
        "timestampType": [0] * len(rows)}, schema=ARROW_SCHEMA)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
