"""Permissive decoding and the JSON replay round trip."""

from __future__ import annotations

import math

from paysentry.sources.messages import decode_alerts, decode_transactions, encode_transactions

# Made-up payloads covering the permissive decoding rules.
PAYLOADS = [
    '{"user_id":"a","amount":1}',
    '{"user_id":"a","amount":"12.5","merchant":"m"}',
    '{"user_id":7,"amount":2,"x":1}',
    '{"user_id":"a","amount":NaN}',
    'nope', '[{"user_id":"a"}]', '{}', '', None, 'null', '{"timestamp": "2026-06-0',
    '{"user_id":" \\u00e9t\\u00e9 ","location":"Łódź"}',
]


def _messages(spark, payloads):
    rows = [(0, i, None, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_time timestamp, value binary")


def test_decoding_never_drops_a_row(spark):
    got = decode_transactions(_messages(spark, PAYLOADS)).orderBy("kafka_offset").collect()
    assert len(got) == len(PAYLOADS)
    assert (got[0].user_id, got[0].amount, got[0].merchant) == ("a", 1.0, None)
    assert (got[1].user_id, got[1].amount, got[1].merchant) == ("a", None, "m")
    assert (got[2].user_id, got[2].amount) == ("7", 2.0)
    assert math.isnan(got[3].amount)
    for r in got[4:11]:
        assert (r.timestamp, r.user_id, r.amount, r.merchant, r.location) == (None,) * 5
    assert got[11].user_id == " été " and got[11].location == "Łódź"


def test_fields_of_the_wrong_type_are_null(spark):
    # Made-up payloads, each with the user and the amount expected from it.
    cases = [('{"user_id":true,"amount":true}', None, None), ('{"user_id":{"a":1},"amount":[1]}', None, None),
             ('{"user_id":["a"],"amount":{}}', None, None), ('{"user_id":"a","amount":"NaN"}', "a", None),
             ('{"user_id":"a","amount":"Infinity"}', "a", None), ('{"user_id":1.50,"amount":1.50}', "1.50", 1.5),
             ('{"user_id":1e3,"amount":1e3}', "1e3", 1000.0), ('{"x":{"user_id":2},"user_id":-7.0}', "-7.0", None),
             ("{'user_id':'a','amount':1}", None, None), ('{"user_id":"a","amount":1} tail', None, None),
             ('{"user_id":"a","amount":1}{"user_id":"b"}', None, None), ('{"user_id":"a"},{"user_id":"b"}', None, None),
             (' {"user_id" : "1.50" , "amount" : 12345678901234567890123 } ', "1.50", 12345678901234567890123.0),
             ('{"user_id":"a","amount":1', None, None), ('{"user_id":"a","amount":0.1}', "a", 0.1)]
    got = decode_transactions(_messages(spark, [c[0] for c in cases])).orderBy("kafka_offset").collect()
    assert [(r.user_id, r.amount) for r in got] == [c[1:] for c in cases]


def test_whole_number_fields_take_no_fractions(spark):
    payloads = ['{"is_fraud":1}', '{"is_fraud":1.5}', '{"is_fraud":"1"}', '{"is_fraud":3000000000}', '{"is_fraud":true}']
    got = decode_alerts(_messages(spark, payloads)).orderBy("kafka_offset").collect()
    assert [r.is_fraud for r in got] == [1, None, None, None, None]


def test_alert_decoding_keeps_none_text(spark):
    payload = ('{"timestamp":"2026-06-01 00:00:00","user_id":"None","amount":NaN,"merchant":"None",'
               '"location":"x","fraud_probability":0.962,"is_fraud":1}')
    r = decode_alerts(_messages(spark, [payload])).first()
    assert r.user_id == "None" and r.merchant == "None" and math.isnan(r.amount)
    assert (r.fraud_probability, r.is_fraud) == (0.962, 1)


def test_replay_round_trip(spark):
    rows = [(1, "2026-06-01 00:00:00", " USR_1 ", 12.5, "Café", None),
            (2, None, None, float("nan"), None, "x"),
            (3, "bad", "0042", float("inf"), "a\"b", "ü"),
            (4, "2026-06-01 00:00:01", "u", -0.07, "", "")]
    df = spark.createDataFrame(rows, "tx_id long, timestamp string, user_id string, amount double, "
                                     "merchant string, location string")
    encoded = encode_transactions(df, key_cols=["tx_id"])
    back = {r.tx_id: r for r in decode_transactions(encoded, keep=["tx_id"]).collect()}
    for tx_id, ts, user, amount, merchant, location in rows:
        r = back[tx_id]
        want_amount = amount if amount is not None and math.isfinite(amount) else None
        assert (r.timestamp, r.user_id, r.amount, r.merchant, r.location) == (ts, user, want_amount, merchant, location)
