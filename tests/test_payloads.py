"""Payload parsing: real JSON types, one object and nothing else, each kind of document."""

from __future__ import annotations

import pytest

from platewise.functions import payloads as P
from platewise.plans import documents as D

# Made-up payloads for the test: the parsed _id and name, or None where the text is not one object.
TEXTS = {
    '{"_id":"x","name":"a"}': ("x", "a"),
    ' {"_id":"x","name":"a\\n\\u00e9 \\"]}"} \n': ("x", 'a\né "]}'),
    '{"_id":5,"name":"a"}': (None, "a"),
    '{"_id":"5","name":{"first":"a"}}': ("5", None),
    '{"_id":["x"],"name":true}': (None, None),
    '{"_id":"x","name":null}': ("x", None),
    '{"_id":"x","_id":"y"}': ("y", None),
    '{"other":1}': (None, None),
    '{"_id":"x","name":"a"} junk': None,
    '{"_id":"x","name":"a"}] junk': None,
    '{"_id":"x","name":"a"},{"_id":"y"}': None,
    '{"_id":"x","name":"a"': None,
    '["x"]': None,
    '"x"': None,
    "": None,
    "null": None,
}


def test_one_object_with_real_strings(spark):
    df = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    found = {r["text"]: r["j"] for r in P.parse_once(df, "text", P.subset(P.USER_DOC, ["_id", "name"]), ["text"]).collect()}
    assert {t: None if j is None else tuple(j) for t, j in found.items()} == {**TEXTS, None: None}


DATE = '"date":"2026-03-01 10:00:00"'


@pytest.mark.parametrize(
    "read, good, bad",
    [
        (D.user_versions, '{"_id":"u","name":"n"}', ['{"_id":1,"name":"n"}', '{"_id":"u","name":7}', '{"_id":"u","name":"n"}x']),
        (D.restaurant_versions, '{"_id":"r","name":"n","update_ts":"2026-03-01 10:00:00"}', ['{"_id":1,"name":"n","update_ts":"2026-03-01 10:00:00"}']),
        (
            D.order_versions,
            f'{{"_id":"o",{DATE},"final_status":"CLOSED","restaurant":{{"id":"r"}},"user":{{"id":"u"}}}}',
            [f'{{"_id":"o",{DATE},"final_status":"CLOSED","restaurant":{{"id":3}}}}', f'{{"_id":"o",{DATE},"final_status":0,"restaurant":{{"id":"r"}}}}'],
        ),
    ],
)
def test_usable_versions(spark, read, good, bad):
    docs = spark.createDataFrame([(str(k), t) for k, t in enumerate([good, *bad])], "object_id string, object_value string").selectExpr("*", "timestamp_ntz'2026-03-01' AS update_ts")
    assert {r["object_id"] for r in read(docs).where("usable").collect()} == {"0"}


def test_events_and_menus(spark):
    line = '{"product_id":"p","price":2.50,"quantity":2}'
    values = [f'{{"order_id":"o","product_payments":[{line}]}}', f'{{"order_id":9,"product_payments":[{line}]}}', f'{{"order_id":"o","product_payments":[{line}]}}}}', '{"order_id":"o","product_payments":"none"}']
    rows = spark.createDataFrame([(k, v, "bonus_transaction") for k, v in enumerate(values)], "id long, event_value string, event_type string")
    events = D.bonus_events(rows.selectExpr("*", "timestamp_ntz'2026-03-01' AS event_ts")).collect()
    assert {r["event_id"] for r in events if r["parsed"]} == {0}
    assert str(next(r for r in events if r["event_id"] == 0)["product_payments"][0]["price"]) == "2.50000"
