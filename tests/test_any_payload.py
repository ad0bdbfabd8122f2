"""No payload text may end a job or be misjudged. The payloads are made up for the test."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spark_defer.functions import jsoncanon
from spark_defer.functions.payload import typed_members, with_payload
from spark_defer.operators.validate import validate

DEEP = 20_000


def test_depth_changes_nothing():
    text = '{"a":' + "[" * DEEP + ' 1.50 , {"b" : 1e3}' + "]" * DEEP + "}"
    reason, kind, canonical, marked = jsoncanon.decode(text)
    assert (reason, kind) == (None, "object")
    assert canonical == '{"a":' + "[" * DEEP + '1.5,{"b":1000}' + "]" * DEEP + "}"
    assert marked.endswith('"inputs":{"second":"Y"}}')
    assert jsoncanon.decode(text[:-1])[0] == jsoncanon.decode(text + "x")[0] == "malformed_json"


def canonical(number):
    return jsoncanon.decode(f'{{"a":{number}}}')[2][5:-1]


def test_equal_numbers_have_equal_text():
    for plain, short in (("1" + "0" * 999, "1e999"), ("-25", "-2.5E1"), ("0", "-0.0"), ("0.001", "1e-3"), ("12", "0.12e2")):
        assert canonical(plain) == canonical(short) == plain
    for plain, short in (("1" + "0" * 100_001, "10e100000"), ("-12" + "0" * 2000, "-1.2e2001")):
        assert canonical(plain) == canonical(short) == canonical(canonical(short)) and len(canonical(plain)) < 20
    assert canonical("1" * 1001) != canonical("1" * 1000 + "2")


def test_no_number_is_too_large():
    assert canonical("1e9999999999999999999") == "1E9999999999999999999" != canonical("1e9999999999999999998")
    assert jsoncanon.decode('{"a":1e-9999999999999999999}')[0] is None


def test_many_large_numbers_stay_short(monkeypatch):
    monkeypatch.setattr(jsoncanon, "MAX_GROWTH", 10_000)
    text = '{"a":[' + ",".join(["1e900", "12"] * 50) + "]}"
    assert jsoncanon.decode(text)[2] == text.replace("e", "E")
    assert jsoncanon.decode('{"a":1e900}')[2] == '{"a":1' + "0" * 900 + "}"


values = st.recursive(st.none() | st.booleans() | st.integers() | st.text(), lambda x: st.lists(x) | st.dictionaries(st.text(), x))


@settings(max_examples=200, deadline=None)
@given(values, st.text(alphabet='{}[],:"1 e.-ntrufalse\\', max_size=12))
def test_stack_parser_agrees_with_the_decoder(value, junk):
    for text in (json.dumps(value), json.dumps(value, indent=1, ensure_ascii=False), junk, json.dumps(value) + junk):
        try:
            want = jsoncanon.make_decoder().decode(text)
        except ValueError:
            with pytest.raises(ValueError):
                jsoncanon._parse_deep(text)
        else:
            assert jsoncanon._parse_deep(text) == want


def test_payloads_run_through_spark(spark):
    texts = ['{"a":1e9999999999999999999}', '{"a":' + "[" * DEEP + "0.5" + "]" * DEEP + "}", '{"a":"x"}', "{", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "offset long, value string")
    found = {row["offset"]: row["reason"] for row in validate(rows, on_error="quarantine").select("offset", "reason").collect()}
    assert found == {0: None, 1: None, 2: None, 3: "malformed_json", 4: "null_value"}
    with pytest.raises(PySparkException):
        validate(rows, on_error="fail").select("offset").collect()


def test_growing_payloads_leave_in_pieces(spark):
    text = '{"a":[' + ",".join(["1e999"] * 2000) + "]}"  # 12 thousand characters that become two million
    rows = spark.range(60).select("id", F.lit(text).alias("value"), F.lit(None).alias("x")).coalesce(1)
    found = with_payload(rows).agg(F.count("id"), F.min(F.length("marked")), F.countDistinct("fingerprint")).first()
    assert tuple(found) == (60, 2000 * 1001 + 31, 1)


def test_members_are_read_in_the_decode_pass(spark):
    deep = '{"version":7,"x":' + "[" * 1500 + "]" * 1500 + ',"inputs":{"id":1.5e1,"opcode":" Ping\\u00e9"}}'
    texts = [deep, '{"version":"7","inputs":null}', '{"version":9223372036854775808,"inputs":{"id":true,"opcode":3}}',
             '{"inputs":[]}', "[1]", "{", None, '{"version":1,"version":2}']
    members = [("version", "version", "bigint"), ("inputs.id", "id", "bigint"), ("inputs.opcode", "opcode", "string")]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, value string").select("n", typed_members("value", members).alias("m"))
    found = {r.n: (r.version, r.id, r.opcode) for r in rows.where("m.valid").select("n", "m.*").collect()}
    assert found == {0: (7, 15, " Pingé"), 1: (None, None, None), 2: (None, None, None), 7: (2, None, None)}
