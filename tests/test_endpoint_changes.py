"""The log of endpoint changes is the same however its responses are batched, and after stops."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from platewise.sources.responses import OBJECT_IDS, RESPONSES, array_items, good_pages
from platewise.streaming import endpoints as E
from platewise.streaming.loads import run_stream

COLUMNS = ["response_id", "pull_id", "endpoint", "page_offset", "status", "body"]


def log_of(responses) -> list[tuple]:
    """The log by a plain walk over all responses."""
    pages = {}
    for r in sorted(responses, key=lambda r: r["response_id"]):
        items = array_items(r["body"]) if r["status"] == 200 and r["body"] is not None else None
        if items is not None:
            pages.setdefault((r["endpoint"], r["pull_id"]), {})[r["page_offset"]] = (r["response_id"], [text for _, text in items])
    seen = []
    for (endpoint, _), by_offset in pages.items():
        offset = 0
        while offset in by_offset and by_offset[offset][1]:
            response, texts = by_offset[offset]
            seen += [(response, place, endpoint, text) for place, text in enumerate(texts)]
            offset += len(texts)
    last, count, log = {}, {}, []
    for response, _, endpoint, text in sorted(seen):
        value = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        name = value.get(OBJECT_IDS.get(endpoint)) if isinstance(value, dict) else None
        if not isinstance(name, str):
            continue
        before = last.get((endpoint, name))
        if value != before:
            count[endpoint, name] = count.get((endpoint, name), 0) + 1
            missing = object()
            changed = [] if before is None else sorted(k for k in value.keys() | before.keys() if value.get(k, missing) != before.get(k, missing))
            log.append((endpoint, name, count[endpoint, name], response, tuple(changed), text))
            last[endpoint, name] = value
    return sorted(log)


def logged(spark, root) -> list[tuple]:
    return sorted((r.endpoint, r.object_id, r.change_no, r.response_id, tuple(r.changed), r.object_value) for r in E.change_log(spark, root).collect())


def made_up_responses() -> list[dict]:
    """Responses made up for the test: retries, broken pages, and pulls whose middle page comes last."""
    dice = random.Random(7)
    rows, number = [], 0
    for pull in range(4):
        offsets = [0, 2, 4, 6]
        dice.shuffle(offsets)
        for offset in [*offsets, dice.choice(offsets)]:
            number += 1
            items = [
                f'{{"_id":"c{i}", "rate":{dice.choice(["5", "5.0", "4", "null"])}{dice.choice(["", chr(44) + chr(34) + "tip" + chr(34) + ":" + chr(34) + "1" + chr(34)])}}}'
                for i in range(offset, offset + 2)
            ]
            body = "[]" if offset == 6 else f"[{','.join(items)}]"
            rows.append(dict(zip(COLUMNS, (number, f"p{pull}", "couriers", offset, 200 if dice.random() < 0.9 else 503, body if dice.random() < 0.9 else body[:-1]))))
    return rows


def test_pages_are_parsed_once_and_not_held_in_batches(spark):
    # Made-up answers, the second one cut off.
    rows = [(1, "p", "couriers", 0, 200, '[{"_id":"a"}, 5]'), (2, "p", "couriers", 2, 200, '[{"_id":"b"}')]
    pages = good_pages(spark.createDataFrame(rows, RESPONSES))
    assert [(r.response_id, [tuple(o) for o in r.objects]) for r in pages.collect()] == [(1, [("a", '{"_id":"a"}'), (None, "5")])]
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "MapIn" not in plan and "ArrowEvalPython" not in plan


def test_batches_stops_and_repeated_batches_leave_the_same_log(spark, tmp_path):
    rows = made_up_responses()
    expected = log_of(rows)
    assert any(changed for *_, changed, _ in expected)
    source, root = str(tmp_path / "responses"), str(tmp_path / "log")
    on_batch, attempts = E.change_batch(spark, root), []

    def stopping(batch, number):
        attempts.append(number)
        on_batch(batch, number)
        if number == 1 and attempts.count(1) == 1:
            raise ConnectionError("stopped after its work, before Spark knew of it")

    for part in range(3):
        few = [tuple(r.values()) for r in rows[part * 7 : part * 7 + 7]]
        spark.createDataFrame(few, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, ["long", "string", "string", "long", "int", "string"]))).coalesce(1).write.parquet(f"{source}/{part}")
        try:
            run_stream(spark, source, RESPONSES, stopping, str(tmp_path / "progress"))
        except Exception as error:
            assert "stopped after its work" in str(error)
            run_stream(spark, source, RESPONSES, stopping, str(tmp_path / "progress"))
        assert logged(spark, root) == log_of(rows[: part * 7 + 7])
    assert attempts == [0, 1, 1, 2]
    assert logged(spark, root) == expected


def test_equal_values_are_no_change(spark, tmp_path):
    # Responses made up for the test: equal numbers, another order of members, a null member, text instead of a number.
    objects = ['{"_id":"a","n":1.50,"m":{"x":[1],"y":2}}', '{"m": {"y":2e0,"x":[1.0]}, "n":15e-1, "_id":"a"}', '{"_id":"a","n":1.5,"m":{"x":[1],"y":2},"z":null}', '{"_id":"a","n":"1.5"}']
    deep = '{"_id":"b","n":' + "[" * 700 + "1" + "]" * 700 + "}"
    rows = [(i, f"p{i}", "couriers", 0, 200, f"[{text}]") for i, text in enumerate([*objects, deep, deep.replace("1", "1.0"), '{"_id":"b","n":1e99999999999999999999}'])]
    batch = spark.createDataFrame(rows, "response_id long, pull_id string, endpoint string, page_offset long, status int, body string")
    E.change_batch(spark, str(tmp_path))(batch, 0)
    assert [(o, n, r, c) for _, o, n, r, c, _ in logged(spark, str(tmp_path))] == [
        ("a", 1, 0, ()), ("a", 2, 2, ("z",)), ("a", 3, 3, ("m", "n", "z")), ("b", 1, 4, ()), ("b", 2, 6, ("n",))
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_recorded_responses(spark, folder, request):
    from platewise import jobs

    source = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{source}/api_responses.parquet").select(*COLUMNS).collect()]
    got = sorted((r.endpoint, r.object_id, r.change_no, r.response_id, tuple(r.changed), r.object_value) for r in jobs.endpoint_change_stream(spark, source).collect())
    assert got == log_of(rows) and got
