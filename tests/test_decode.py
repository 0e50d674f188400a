"""Decoding follows the declared schema with permissive rules; these are the
payload cases it must handle, each built here as a small record."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane import functions as fx
from eventlane.operators import decode as dec
from eventlane.schemas import COORDINATES, EVENT_FIELDS, event_schema

from records import records_df

NORMAL = (
    '{"eventId":"cfcd2084-95d5-45ef-86e7-dff9f98764da","eventOffset":100,"eventPublisher":"device",'
    '"data":{"devices":[{"deviceId":4,"name":"jeong","age":23}]},"eventTime":"2024-01-01 00:00:07.179575"}'
)
NORMAL_LINE = (
    '{"eventId":"cfcd2084-95d5-45ef-86e7-dff9f98764da","eventOffset":"100","eventPublisher":"device",'
    '"data":{"devices":[{"deviceId":"4","name":"jeong","age":23}]},"eventTime":"2024-01-01 00:00:07.179575"}'
)


def dev(x: str) -> str:
    return '{"eventId":"e","data":{"devices":' + x + '},"eventTime":"t"}'


NO_DEVICES = '{"eventId":"e","data":{},"eventTime":"t"}'
BA = dev('[{"deviceId":"1","name":"ba"}]')

# (payload, landed line, fault reason). The payloads are made up for the
# test, several of them deliberately broken (truncated, invalid UTF-8, not JSON).
CASES = [
    (NORMAL, NORMAL_LINE, None),
    (dev('[{"deviceId":1,"age":3},{"deviceId":2,"age":35}]'), dev('[{"deviceId":"1","age":3},{"deviceId":"2","age":35}]'), None),
    (dev("[]"), dev("[]"), None),
    (dev("null"), NO_DEVICES, None),
    (dev("[null]"), dev("[null]"), None),
    (dev('[{"deviceId":1,"name":"ba","age":"23"}]'), BA, "type"),
    (dev('[{"deviceId":1,"name":"ba","age":23.5}]'), BA, "type"),
    (dev('[{"deviceId":1,"name":"ba","age":2147483648}]'), BA, "type"),
    (dev('{"deviceId":1}'), NO_DEVICES, "type"),
    ('{"eventId":"e","extra":1}', '{"eventId":"e"}', None),
    ('{"EVENTID":"e"}', "{}", None),
    ('{"eventId":"a","eventId":"b"}', '{"eventId":"b"}', None),
    ('{"eventId":true,"eventOffset":1.50,"eventPublisher":{"a": 1}}', '{"eventId":"true","eventOffset":"1.5","eventPublisher":"{\\"a\\":1}"}', None),
    ("{'eventId':'e'}", '{"eventId":"e"}', None),
    ('{"eventId":"e"} junk', '{"eventId":"e"}', None),
    ('[{"eventId":"e"}]', "{}", "unparsable"),
    ('{"eventId":"e","eventOffset":', "{}", "unparsable"),
    ("not json", "{}", "unparsable"),
    (b"", "{}", "empty"),
    (None, "{}", "tombstone"),
    ("{}", "{}", None),
    ('{"eventId":"\\uc815"}', '{"eventId":"정"}', None),
    (b'{"eventId":"a\xffb"}', '{"eventId":"a�b"}', None),
    ("null", "{}", "unparsable"),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    recs = records_df(spark, [c[0] for c in CASES])
    d = dec.decode_records(recs)
    lines = d.select("offset", fx.event_line(F.struct(*EVENT_FIELDS)).alias("line"))
    reasons = dec.with_fault_reason(recs).select("offset", "reason")
    return {r["offset"]: (r["line"], r["reason"]) for r in lines.join(reasons, "offset").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_landed_line(decoded_cases, i):
    assert decoded_cases[i][0] == CASES[i][1]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_fault_reason(decoded_cases, i):
    assert decoded_cases[i][1] == CASES[i][2]


def test_quarantine_keeps_original_bytes(spark):
    payloads = [b"not json", b"{}", None, b'{"data":5}']
    q = dec.quarantined(records_df(spark, payloads)).orderBy("offset").collect()
    assert [(r["offset"], r["reason"], r["value"] and bytes(r["value"])) for r in q] == [
        (0, "unparsable", b"not json"),
        (2, "tombstone", None),
        (3, "type", b'{"data":5}'),
    ]


def test_typed_decode_nulls_only_the_misfit_field(spark):
    schema = event_schema(offset_type=T.LongType(), device_id_type=T.LongType())
    payloads = [
        '{"eventOffset":100,"data":{"devices":[{"deviceId":7,"name":"a"}]}}',
        '{"eventOffset":"100","eventId":"x","data":{"devices":[{"deviceId":"7","name":"a"}]}}',
        '{"eventOffset":1.5,"data":{"devices":[{"deviceId":true,"name":"a"}]}}',
        '{"eventOffset":99999999999999999999,"data":{"devices":[{"deviceId":9223372036854775807}]}}',
    ]
    rows = dec.decode_records(records_df(spark, payloads), schema).orderBy("offset").collect()
    got = [(r["eventOffset"], r["eventId"], [(d["deviceId"], d["name"]) for d in r["data"]["devices"]]) for r in rows]
    assert got == [
        (100, None, [(7, "a")]),
        (None, "x", [(None, "a")]),
        (None, None, [(None, "a")]),
        (None, None, [(9223372036854775807, None)]),
    ]


def test_flatten_positions_and_null_elements(spark):
    payloads = [
        dev('[{"deviceId":1,"name":" Ba ","age":3},null,{"deviceId":2}]'),
        dev("[]"),
        dev("null"),
        "{}",
    ]
    flat = dec.flatten_devices(dec.decode_records(records_df(spark, payloads)).withColumn("eventTime", F.col("eventTime")))
    got = sorted((r["offset"], r["position"], r["deviceId"], r["name"], r["age"]) for r in flat.collect())
    assert got == [(0, 1, "1", " Ba ", 3), (0, 2, None, None, None), (0, 3, "2", None, None)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-02 10:11:12.123456", "2026-03-02 10:11:12.123456"),
        ("2026-03-02 10:11:12", "2026-03-02 10:11:12"),
        ("2026-03-02T10:11:12.5", "2026-03-02 10:11:12.5"),
        ("  2026-03-02 10:11:12.1 ", "2026-03-02 10:11:12.1"),
        ("2026-03-02T10:11:12+09:00", "2026-03-02 01:11:12"),
        ("2026-03-02 10:11:12.25-02:30", "2026-03-02 12:41:12.25"),
        ("2026-03-02 10:11:12Z", "2026-03-02 10:11:12"),
        ("2026-03-02", None),
        ("2026-03-02 10:11", None),
        ("2026-03-02 10:11:12.1234567", None),
        ("2026-02-30 10:11:12", None),
        ("yesterday", None),
        (None, None),
    ],
)
@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Seoul"])
def test_parse_event_time(spark, text, expected, session_zone):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(text,)], "t string")
        got = df.select(F.unix_micros(fx.parse_event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if expected is None:
        assert got is None
    else:
        want = dt.datetime.fromisoformat(expected).replace(tzinfo=dt.timezone.utc)
        assert got == int(want.timestamp()) * 1_000_000 + want.microsecond


def test_event_time_text_drops_zero_fraction(spark):
    import datetime as dt

    rows = [(dt.datetime(2026, 3, 2, 1, 2, 3),), (dt.datetime(2026, 3, 2, 1, 2, 3, 120000),), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "ts timestamp_ntz").select(fx.event_time_text(F.col("ts"))).collect()]
    assert got == ["2026-03-02 01:02:03", "2026-03-02 01:02:03.120000", None]


def test_validate_flags(spark):
    good = (
        '{"eventId":"CFCD2084-95d5-45ef-86e7-dff9f98764da","eventOffset":100,"eventPublisher":"device",'
        '"data":{"devices":[{"deviceId":4,"name":"x","age":23}]},"eventTime":"2026-03-02 00:00:07"}'
    )
    payloads = [
        good,
        good.replace('"eventOffset":100', '"eventOffset":"-1"'),
        good.replace('"age":23', '"age":null'),
        good.replace('"2026-03-02 00:00:07"', "null"),
        "not json",
        "{}",
    ]
    rows = dec.validate(records_df(spark, payloads)).orderBy("offset").collect()
    flags = [tuple(r[c] for c in ["parsed", "id_ok", "offset_ok", "devices_ok", "time_ok", "valid"]) for r in rows]
    assert flags == [
        (True, True, True, True, True, True),
        (True, True, False, True, True, False),
        (True, True, True, False, True, False),
        (True, True, True, True, False, False),
        (False, False, False, False, False, False),
        (True, False, False, False, False, False),
    ]


def test_decode_runs_once_per_record(spark):
    recs = records_df(spark, [NORMAL])
    plan = dec.decode_records(recs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_landed_line_keeps_non_ascii_and_schema_order(spark):
    payload = json.dumps({"eventTime": "t", "eventId": "정", "data": {"devices": [{"age": 1, "name": "미"}]}})
    d = dec.decode_records(records_df(spark, [payload]))
    line = d.select(fx.event_line(F.struct(*EVENT_FIELDS))).first()[0]
    assert line == '{"eventId":"정","data":{"devices":[{"name":"미","age":1}]},"eventTime":"t"}'


def test_coordinates_kept(spark):
    d = dec.decode_records(records_df(spark, ["{}"], partition=3))
    assert d.columns[:3] == COORDINATES and d.first()["partition"] == 3


def test_decode_matches_plain_python_on_topic_data(spark, sf001):
    from brute import decode as brute_decode

    from eventlane.plans import queries as q

    d = q.decoded(spark, sf001, keep=COORDINATES + ["value"])
    checked = 0
    for r in d.toLocalIterator():
        if r["value"] is None:
            continue
        want = brute_decode(bytes(r["value"]).decode("utf-8", "replace"))
        if want is None:
            continue
        devices = r["data"]["devices"] if r["data"] is not None else None
        got = (r["eventId"], r["eventOffset"], r["eventPublisher"], r["eventTime"],
               None if devices is None else [None if x is None else (x["deviceId"], x["name"], x["age"]) for x in devices])
        assert got == want, (r["offset"], bytes(r["value"])[:200])
        checked += 1
    assert checked > 1000


def test_fault_reasons_match_plain_python_on_topic_data(spark, sf001):
    from brute import fault

    from eventlane.plans import queries as q

    rows = dec.with_fault_reason(q.records(spark, sf001)).select("offset", "value", "reason").collect()
    checked = 0
    for r in rows:
        want = fault(None if r["value"] is None else bytes(r["value"]))
        if want == "?":
            assert r["reason"] in (None, "unparsable", "type")
            continue
        assert r["reason"] == want, (r["offset"], r["value"] and bytes(r["value"])[:200])
        checked += 1
    assert checked > 1000


def test_landed_line_survives_filters(spark):
    recs = records_df(spark, [None, b"", "{}", NORMAL])
    d = dec.decode_records(recs).select("offset", fx.event_line(F.struct(*EVENT_FIELDS)).alias("line"))
    assert sorted(r["offset"] for r in d.filter(F.col("line") == "{}").collect()) == [0, 1, 2]
    assert d.filter(F.col("line") != "{}").count() == 1


def test_rebuilt_event_struct_is_safe_to_serialise(spark):
    recs = records_df(spark, [None, b"", NORMAL])
    d = dec.decode_records(recs)
    out = d.select("offset", F.to_json(F.struct(*EVENT_FIELDS)).alias("j")).filter(F.col("j") == "{}").collect()
    assert sorted(r["offset"] for r in out) == [0, 1]
