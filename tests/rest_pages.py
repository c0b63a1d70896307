"""A file-free stand-in for the REST endpoints, serving made-up collections page by page.

The collections below are invented for the tests; the fetch function applies the sort,
offset and limit parameters and the restaurant and time filters the way the endpoints do.
"""

from __future__ import annotations

import json
import uuid
from pathlib import Path

COURIERS = [{"_id": f"c{i:03d}", "name": f"Courier {i % 7}"} for i in range(23)]

DELIVERIES = [
    {
        "delivery_id": f"d{i:03d}",
        "order_id": f"o{i:03d}",
        "restaurant_id": "r1" if i % 3 else "r2",
        "delivery_ts": f"2026-02-{1 + i % 28:02d} 12:00:00",
        "sum": "100.50",
        "rate": 5,
    }
    for i in range(40)
]

CALLS: list[dict] = []


def fetch(endpoint: str, params: dict, options: dict) -> list[dict]:
    rows = {"couriers": COURIERS, "deliveries": DELIVERIES}[endpoint]
    if "restaurant_id" in params:
        rows = [r for r in rows if r["restaurant_id"] == params["restaurant_id"]]
    if "from_date" in params:
        rows = [r for r in rows if params["from_date"] <= r["delivery_ts"] < params["to_date"]]
    if "sort_field" in params:
        rows = sorted(rows, key=lambda r: r[params["sort_field"]], reverse=params.get("sort_direction") == "desc")
    offset, limit = int(params["offset"]), min(int(params["limit"]), int(options.get("server_limit", 1000)))
    return rows[offset : offset + limit]


def recorded_fetch(endpoint: str, params: dict, options: dict) -> list[dict]:
    """``fetch`` that also writes down its parameters, one file per request, in the folder ``record``."""
    Path(options["record"], uuid.uuid4().hex).write_text(json.dumps(params))
    return fetch(endpoint, params, options)


def growing_fetch(endpoint: str, params: dict, options: dict) -> list[dict]:
    """The first couriers only, as many as the file ``size`` says, so that a test can let the collection grow."""
    offset, size = int(params["offset"]), int(Path(options["size"]).read_text())
    return COURIERS[offset : min(size, offset + int(params["limit"]))]
