import hashlib
import json

from hypothesis import given, settings, strategies as st

from spark_defer.functions import jsoncanon as jc


def canon(text):
    return jc.decode(text)[2]


def test_shapes_and_marking():
    assert jc.decode('{"z":null,"inputs":{"x":1,"second":"N","n":null}}')[3] == \
        '{"inputs":{"n":null,"second":"Y","x":1},"z":null}'
    assert jc.decode("{}")[3] == '{"inputs":{"second":"Y"}}'
    assert jc.decode('{"inputs":null}')[3] == '{"inputs":{"second":"Y"}}'
    a = jc.decode('{"b":1,"a":{"z":1,"y":[2,1]}}')
    b = jc.decode('{"a": {"y":[2,1],"z":1}, "b":1}')
    assert a[2] == b[2]
    assert a[3] == '{"a":{"y":[2,1],"z":1},"b":1,"inputs":{"second":"Y"}}'


def test_reasons_in_order():
    assert jc.decode(None)[0] == "null_value"
    for bad in ["{bad", "", "   ", "{'a':1}", '{"a":1} x', '{"a":NaN}', '{"a":01}', '{"a":"\t"}', '[1,]']:
        assert jc.decode(bad)[0] == "malformed_json", bad
    for root in ["[1]", "5", "null", '"s"', "true"]:
        assert jc.decode(root)[0] == "root_not_object", root
    for inp in ['{"inputs":5}', '{"inputs":[1]}', '{"inputs":"x"}', '{"inputs":true}']:
        assert jc.decode(inp)[0] == "inputs_not_object", inp
    assert jc.decode('{"inputs":{}}')[0] is None


def test_bom_whitespace_and_duplicates():
    assert canon('﻿ {"a":1} \n') == '{"a":1}'
    assert canon('{"a":1,"a":2}') == '{"a":2}'
    assert canon('{"a":{"x":1},"a":{"y":2}}') == '{"a":{"y":2}}'


def test_numbers():
    assert canon('{"a":1.0,"b":1e3,"c":-0.0,"d":123456789012345678901234567890123456789012}') == \
        '{"a":1,"b":1000,"c":0,"d":123456789012345678901234567890123456789012}'
    assert canon('{"a":1.50}') == canon('{"a":1.5}') == canon('{"a":15e-1}')
    assert canon('{"a":0.001}') == canon('{"a":1e-3}')


def test_strings_and_escapes():
    assert canon('{"s":"caf\\u00e9"}') == canon('{"s":"café"}') == '{"s":"café"}'
    assert canon('{"s":"a\\nb\\"c\\\\/\\u0001"}') == '{"s":"a\\nb\\"c\\\\/\\u0001"}'
    assert canon('{"e":"\\ud83d\\ude00"}') == '{"e":"😀"}'
    # an unpaired surrogate escape stays an escape so the text is valid UTF-8
    assert canon('{"e":"\\ud800"}').encode("utf-8")


def test_order_and_case_matter_where_they_should():
    assert canon('{"a":[1,2]}') != canon('{"a":[2,1]}')
    assert canon('{"a":"X"}') != canon('{"a":"x"}')


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=8),
    lambda kids: st.lists(kids, max_size=4) | st.dictionaries(st.text(max_size=5), kids, max_size=4),
    max_leaves=12,
)


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.text(max_size=5), json_values, max_size=5))
def test_key_order_and_spacing_do_not_change_fingerprint(obj):
    a = json.dumps(obj)
    b = json.dumps(dict(reversed(list(obj.items()))), indent=2, ensure_ascii=True)
    ca, cb = canon(a), canon(b)
    assert ca == cb
    assert hashlib.sha256(ca.encode()).hexdigest() == hashlib.sha256(cb.encode()).hexdigest()
    # decoding the canonical text again gives the canonical text
    assert canon(ca) == ca


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.text(max_size=5), json_values, max_size=5))
def test_marking_is_idempotent_and_keeps_other_fields(obj):
    obj.pop("inputs", None)
    r = jc.decode(json.dumps(obj))
    assert r[0] is None
    marked = r[3]
    assert jc.decode(marked)[3] == marked
    back = json.loads(marked)
    back["inputs"].pop("second")
    if not back["inputs"]:
        back.pop("inputs")
    assert canon(json.dumps(back)) == r[2]


def test_paths():
    assert jc.paths('{"a":{"b":[1,{"c":null}]},"d":"x"}') == [
        ("a", "object"), ("a.b", "array"), ("a.b[*]", "number"), ("a.b[*]", "object"),
        ("a.b[*].c", "null"), ("d", "string"),
    ]


def test_writing_a_payload_makes_no_encoder(monkeypatch):
    def made(*args, **options):
        raise AssertionError("an encoder was made")

    monkeypatch.setattr(json.JSONEncoder, "__init__", made)
    assert jc.dump({"b": [1, None], "a": "é"}, False) == '{"a":"é","b":[1,null]}'
