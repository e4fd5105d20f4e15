"""Verdicts and decoding of single messages, against the rules and a brute-force statement of them."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force_rules as R
from messages_util import messages_df
from topicland.functions import json_rules
from topicland.operators import records
from topicland.plans import reports
from topicland.schemas import KEPT_FIELDS, RECORD

# A message with every field, made up for the test.
FULL = (
    '{"name":"Żuraw 7","planet":"Kepler-22b","galaxy":"Lyra","ase_internal":{"valid":false,'
    '"errors":["no signal",null],"schemaName":"probe","schemaVersion":12,"timestamp":"2026-01-31T23:59:60Z"}}'
)

# Edge-case messages, made up for the test (several are deliberately broken JSON).
CASES = [
    ("{}", "ok"),
    ('{"ase_internal":null}', "ok"),
    ('{"ase_internal":{}}', "ok"),
    ('{"ase_internal":{"valid":null,"schemaVersion":null}}', "ok"),
    ('{"ase_internal":{"valid":false,"errors":[1,null,"e"]}}', "ok"),
    ('{"name":12,"planet":true}', "ok"),
    ('{"ase_internal":{"valid":"true","schemaVersion":"2"}}', "ok"),
    ('{"ase_internal":{"valid":1,"schemaVersion":2.9}}', "ok"),
    ('{"name":"a","name":"b"}', "ok"),
    ('{"name":"a"} junk', "ok"),
    ('{"name":"a"}{"name":"b"}', "ok"),
    ("  \n" + FULL.replace(",", ",\n  ") + "\n", "ok"),
    ('{"ase_internal":{"valid":1,"valid":"true","errors":["x"]}}', "ok"),
    ('{"name":"a","x":1}', "unknown_field"),
    ('{"name":"a","x":null}', "unknown_field"),
    ('{"ase_internal":{"x":1}}', "unknown_field"),
    ('{"Name":"a"}', "unknown_field"),
    ('{"name":"a","planet":"b","galaxy":"c","flinked_at":1740488329000,"ase_internal":null}', "unknown_field"),
    ('{"name":{"a":1}}', "type_mismatch"),
    ('{"name":["a"]}', "type_mismatch"),
    ('{"ase_internal":"x"}', "type_mismatch"),
    ('{"ase_internal":{"errors":"e"}}', "type_mismatch"),
    ('{"ase_internal":{"errors":[{"a":1}]}}', "type_mismatch"),
    ('{"ase_internal":{"valid":"yes"}}', "type_mismatch"),
    ('{"ase_internal":{"valid":"TRUE"}}', "type_mismatch"),
    ('{"ase_internal":{"schemaVersion":2147483648}}', "type_mismatch"),
    ('{"ase_internal":{"schemaVersion":-2147483649}}', "type_mismatch"),
    ('{"ase_internal":{"schemaVersion":true}}', "type_mismatch"),
    ('{"ase_internal":{"schemaVersion":"2.5"}}', "type_mismatch"),
    ('{"ase_internal":{"schemaVersion":"1\\n"}}', "type_mismatch"),
    ('{"ase_internal":{"schemaVersion":' + "9" * 45 + "}}", "type_mismatch"),
    ('{"ase_internal":{"errors":{}}}', "type_mismatch"),
    ('{"ase_internal":{"x":1},"name":{"a":1}}', "unknown_field"),
    ("{", "malformed"),
    ("{'name':'a'}", "malformed"),
    ('[{"name":"a"}]', "malformed"),
    ('"text"', "malformed"),
    ('{"name":NaN}', "malformed"),
    ('{"name":"a",}', "malformed"),
    ('{"name":"a\tb"}', "malformed"),
    ("   ", "malformed"),
    ("", "empty"),
    (None, "empty"),
    ("null", "skipped"),
    ("  null \n", "skipped"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = messages_df(spark, [v for v, _ in CASES])
    out = records.classify(df).orderBy("offset").collect()
    return out


def test_verdicts_follow_the_rules(classified):
    assert [r.verdict for r in classified] == [v for _, v in CASES]


def test_brute_force_agrees_on_the_cases():
    for value, expected in CASES:
        raw = value.encode() if value is not None else None
        assert R.verdict(raw) == expected, value


def test_decoded_values_and_defaults(classified):
    by_value = {CASES[i][0]: r for i, r in enumerate(classified)}
    assert by_value["{}"].ase_internal is None and by_value["{}"].name is None
    assert by_value['{"ase_internal":null}'].ase_internal is None
    empty = by_value['{"ase_internal":{}}'].ase_internal
    assert (empty.valid, empty.errors, empty.schemaName, empty.schemaVersion, empty.timestamp) == (False, None, None, 0, None)
    assert by_value['{"ase_internal":{"valid":false,"errors":[1,null,"e"]}}'].ase_internal.errors == ["1", None, "e"]
    coerced = by_value['{"name":12,"planet":true}']
    assert (coerced.name, coerced.planet) == ("12", "true")
    texts = by_value['{"ase_internal":{"valid":"true","schemaVersion":"2"}}'].ase_internal
    assert (texts.valid, texts.schemaVersion) == (True, 2)
    numbers = by_value['{"ase_internal":{"valid":1,"schemaVersion":2.9}}'].ase_internal
    assert (numbers.valid, numbers.schemaVersion) == (True, 2)
    assert by_value['{"name":"a","name":"b"}'].name == "b"
    assert by_value['{"name":"a"} junk'].name == "a"
    assert by_value['{"name":"a"}{"name":"b"}'].name == "a"
    repeated = by_value['{"ase_internal":{"valid":1,"valid":"true","errors":["x"]}}'].ase_internal
    assert repeated.valid is True and repeated.errors == ["x"]


def test_every_field_decodes(spark):
    row = records.decode_json(messages_df(spark, [FULL])).collect()[0]
    assert (row.name, row.planet, row.galaxy) == ("Żuraw 7", "Kepler-22b", "Lyra")
    assert row.ase_internal.asDict() == {
        "valid": False,
        "errors": ["no signal", None],
        "schemaName": "probe",
        "schemaVersion": 12,
        "timestamp": "2026-01-31T23:59:60Z",
    }


def test_numbers_become_text_as_written(spark):
    written = ["2.0", "-0", "1.50", "1e3", "9" * 45, "0.1E-7", "12"]
    values = [f' {{"name":{w},"ase_internal":{{"schemaName":{w},"errors":["x",{w},null,true]}}}} tail' for w in written]
    rows = records.decode_json(messages_df(spark, values)).orderBy("offset").collect()
    assert [r.name for r in rows] == written
    assert [r.ase_internal.schemaName for r in rows] == written
    assert [r.ase_internal.errors for r in rows] == [["x", w, None, "true"] for w in written]


def test_coercions_are_audited_by_the_kind_written(spark, tmp_path):
    # Messages made up for the test.
    values = [
        '{"name":2.0,"planet":-0,"galaxy":true}',
        '{"ase_internal":{"valid":1.0,"schemaVersion":3.0,"errors":[1,2.0,false,"e",null]}}',
        '{"ase_internal":{"valid":"true","schemaVersion":"3","schemaName":1e2}}',
        '{"ase_internal":{"valid":true,"schemaVersion":3}}',
        '{"name":7,"unknown":1}',
    ]
    messages_df(spark, values).write.parquet(f"{tmp_path}/messages.parquet")
    got = {(r["field"], r["json_kind"]): r["values"] for r in reports.coercion_audit(spark, str(tmp_path)).collect()}
    assert got == {
        ("name", "fraction"): 1,
        ("planet", "integer"): 1,
        ("galaxy", "boolean"): 1,
        ("ase_internal.valid", "fraction"): 1,
        ("ase_internal.valid", "string"): 1,
        ("ase_internal.schemaVersion", "fraction"): 1,
        ("ase_internal.schemaVersion", "string"): 1,
        ("ase_internal.schemaName", "fraction"): 1,
        ("ase_internal.errors", "integer"): 1,
        ("ase_internal.errors", "fraction"): 1,
        ("ase_internal.errors", "boolean"): 1,
    }


def test_strings_keep_their_text(spark):
    # Escapes, raw UTF-8, NFD accents and surrounding white space all stay as written.
    values = ['{"name":"caf\\u00e9 \\ud83d\\ude00"}', '{"name":"  Zö Halo\\t"}', '{"name":"line\\nbreak \\"q\\""}']
    names = [r.name for r in records.decode_json(messages_df(spark, values)).orderBy("offset").collect()]
    assert names == ["café \U0001F600", "  Zö Halo\t", 'line\nbreak "q"']


def test_failing_validation_raises(spark):
    df = records.validate_json(messages_df(spark, ['{"name":"a"}', '{"name":"a","x":1}']), on_error="fail")
    with pytest.raises(Exception, match="message rejected"):
        df.count()


def test_copies_count_once(spark):
    rows = messages_df(spark, ['{"name":"a"}', '{"name":"b"}'])
    doubled = rows.unionByName(rows)
    assert records.decode_json(doubled).count() == 2


_leaf = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.text(max_size=8))
_json_value = st.recursive(
    _leaf, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=6
)
_meta = st.dictionaries(
    st.sampled_from(["valid", "errors", "schemaName", "schemaVersion", "timestamp", "extra"]), _json_value, max_size=4
)
_message = st.dictionaries(
    st.sampled_from(["name", "planet", "galaxy", "ase_internal", "Name"]),
    st.one_of(_json_value, _meta),
    max_size=4,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_message, min_size=50, max_size=200))
def test_spark_verdicts_equal_brute_force(spark, generated):
    values = [json.dumps(m, ensure_ascii=bool(i % 2)) for i, m in enumerate(generated)]
    got = [r.verdict for r in records.classify(messages_df(spark, values)).orderBy("offset").collect()]
    assert got == [R.verdict(v.encode()) for v in values]


_record = st.fixed_dictionaries(
    {
        "name": st.one_of(st.none(), st.text(max_size=12)),
        "planet": st.one_of(st.none(), st.text(max_size=12)),
        "galaxy": st.one_of(st.none(), st.text(max_size=12)),
        "ase_internal": st.one_of(
            st.none(),
            st.fixed_dictionaries(
                {
                    "valid": st.booleans(),
                    "errors": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=3)),
                    "schemaName": st.one_of(st.none(), st.text(max_size=6)),
                    "schemaVersion": st.integers(-(2**31), 2**31 - 1),
                    "timestamp": st.one_of(st.none(), st.text(max_size=20)),
                }
            ),
        ),
    }
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_record, min_size=30, max_size=120))
def test_decode_undoes_encode(spark, generated):
    values = [json.dumps(r) for r in generated]
    rows = records.decode_json(messages_df(spark, values)).orderBy("offset").collect()
    assert len(rows) == len(generated)
    for row, expected in zip(rows, generated):
        got = row.asDict(recursive=True)
        assert {k: got[k] for k in expected} == expected


def test_kept_texts_are_those_of_the_whole_record(spark, classified):
    kept = records.classify(messages_df(spark, [v for v, _ in CASES]), fields=KEPT_FIELDS).orderBy("offset")
    assert kept.collect() == [tuple(row[c] for c in kept.columns) for row in classified]


def test_messages_as_declared_are_known_by_the_kind_of_the_whole(spark):
    known = {FULL: True, "{}": True, '{"ase_internal":{"schemaVersion":2147483647,"errors":[]},"name":null}': True}
    known |= {text: False for text, verdict in CASES if verdict != "ok" and text}
    known |= {text: False for text in ('{"name":12}', '{"ase_internal":{"valid":"true"}}', '{"name: STRING, planet":"a"}')}
    df = spark.createDataFrame(list(known.items()), "text string, expected boolean")
    json_rules.enable_last_key_wins(spark)
    df = df.withColumn("known", json_rules.is_as_declared(json_rules.parse(df.text), RECORD))
    assert df.where("known is distinct from expected").collect() == []
