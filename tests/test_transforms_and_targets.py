"""Projection, stamp, flatten, encode and the target-table rules."""

import json

import pytest
from pyspark.sql import functions as F

from messages_util import messages_df
from topicland.operators import records, targets, transforms
from topicland.plans import jobs

# A message with every field, made up for the test.
FULL = (
    '{"name":"Żuraw 7","planet":"Kepler-22b","galaxy":null,"ase_internal":{"valid":false,'
    '"errors":["no signal","\\"late\\""],"schemaName":"probe","schemaVersion":12,"timestamp":null}}'
)
CLOCK = 1740488329000


@pytest.fixture(scope="module")
def decoded(spark):
    return records.decode_json(messages_df(spark, [FULL, '{"name":null,"ase_internal":{}}']))


def test_projection_drops_the_block_and_stamp_is_fixed(decoded):
    rows = transforms.enrich(decoded, at_millis=CLOCK).orderBy("name").collect()
    assert [tuple(r) for r in rows] == [(None, None, None, CLOCK, None), ("Żuraw 7", "Kepler-22b", None, CLOCK, None)]


def test_stamp_is_one_clock_reading_within_the_run(spark, decoded):
    import time

    before = int(time.time() * 1000)
    stamps = {r.flinked_at for r in transforms.stamp(decoded).collect()}
    after = int(time.time() * 1000)
    assert len(stamps) == 1 and before <= stamps.pop() <= after


def test_flatten_keeps_lists_and_nulls_the_fields_of_a_null_block(decoded):
    flat = transforms.flatten(transforms.enrich(decoded, keep=["name", "planet", "galaxy", "ase_internal"], at_millis=CLOCK))
    assert flat.columns[:4] == ["name", "planet", "galaxy", "flinked_at"]
    row = flat.where(F.col("name") == "Żuraw 7").collect()[0]
    assert row["ase_internal.errors"] == ["no signal", '"late"'] and row["ase_internal.schemaVersion"] == 12
    wide = transforms.flatten(transforms.enrich(decoded, keep=["name"], at_millis=CLOCK), sep="_")
    assert all(r["ase_internal_valid"] is None for r in wide.collect())


def test_flatten_refuses_colliding_names(spark):
    df = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b: int>")
    with pytest.raises(ValueError):
        transforms.flatten(df, sep="_")


def test_encode_is_compact_ordered_and_keeps_nulls(decoded):
    encoded = transforms.encode_json(transforms.enrich(decoded.where(F.col("name") == "Żuraw 7"), at_millis=CLOCK))
    assert encoded.collect()[0].value == (
        '{"name":"Żuraw 7","planet":"Kepler-22b","galaxy":null,"flinked_at":1740488329000,"ase_internal":null}'
    )
    kept = transforms.encode_json(
        transforms.enrich(decoded.where(F.col("name") == "Żuraw 7"), keep=["name", "planet", "galaxy", "ase_internal"], at_millis=CLOCK)
    ).collect()[0].value
    assert json.loads(kept)["ase_internal"] == json.loads(FULL)["ase_internal"]


def test_encoded_record_is_rejected_as_input(spark, decoded):
    encoded = transforms.encode_json(transforms.enrich(decoded, at_millis=CLOCK)).collect()
    verdicts = {r.verdict for r in records.classify(messages_df(spark, [r.value for r in encoded])).collect()}
    assert verdicts == {"unknown_field"}


def _cols(*specs):
    return [targets.TableColumn(n, t, nn) for n, t, nn in specs]


def test_conform_binds_by_name_and_fills_missing(spark, decoded):
    flat = transforms.flatten(transforms.enrich(decoded, at_millis=CLOCK), sep="_")
    slim = targets.conform(flat, _cols(("flinked_at", "BIGINT", True), ("NAME", "STRING", True), ("note", "STRING", True)))
    assert slim.columns == ["flinked_at", "NAME", "note"]
    assert sorted(tuple(r) for r in slim.collect() if r.NAME) == [(CLOCK, "Żuraw 7", None)]


@pytest.mark.parametrize(
    "columns, reason",
    [
        ((("name", "STRING", True), ("home-planet", "STRING", True)), "bad_name"),
        ((("name", "STRING", True), ("galaxy name", "STRING", True)), "bad_name"),
        ((("name", "STRING", True), ("flinked_at", "INT", True)), "type"),
        ((("name", "STRING", True), ("planet", "INT", True)), "type"),
        ((("name", "STRING", False),), "not_null"),
        ((("extra", "STRING", False),), "not_null"),
        ((("flinked_at", "BIGINT", False), ("name", "STRING", True)), None),
        ((("flinked_at", "DECIMAL(20,0)", True),), None),
    ],
)
def test_table_rules(columns, reason):
    got, _ = targets.check_columns(_cols(*columns), targets.LOADED_FIELDS)
    assert got == reason


def test_check_agrees_with_conform_on_every_given_table(spark, small_dir):
    checks = {r.table_name: r for r in jobs.target_table_check(spark, small_dir).collect()}
    defs = jobs.read_table(spark, small_dir, "target_columns")
    for table, row in checks.items():
        reason, matched = targets.check_columns(targets.table_columns(defs, table), targets.LOADED_FIELDS)
        assert (row.usable, row.reason, row.matched) == (reason is None, reason, matched)
    assert checks["orbit_landing"].usable and checks["ORBIT_UPPER"].usable
    assert checks["orbit_dashed"].reason == "bad_name" and checks["orbit_strict"].reason == "not_null"


def test_unified_spellings(spark):
    import unicodedata

    from topicland.functions.text import unify_label, unify_name

    samples = ["Zö Halo", "Zö halo", " \tZÖ HALO\t ", "Nerith\tCluster", None, "Ñandú"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [tuple(r) for r in df.select(unify_label(F.col("s")), unify_name(F.col("s"))).collect()]

    def label(s):
        return None if s is None else unicodedata.normalize("NFC", s).replace("\t", " ").strip().lower()

    def name(s):
        return None if s is None else unicodedata.normalize("NFC", s).strip().lower()

    assert got == [(label(s), name(s)) for s in samples]


def test_kafka_options_read_from_the_earliest_offset_and_pass_credentials_through():
    from topicland.sources import topic

    # Made-up credentials for the test.
    extra = {"kafka.sasl.jaas.config": "made-up-login required;"}
    plain = topic.kafka_options("localhost:9092", "orbit-feed")
    assert plain["startingOffsets"] == "earliest" and plain["subscribe"] == "orbit-feed"
    assert "kafka.security.protocol" not in plain
    secured = topic.kafka_options("broker:9098", "orbit-feed", authenticated=True, extra=extra)
    assert secured["kafka.security.protocol"] == "SASL_SSL"
    assert secured["kafka.sasl.jaas.config"] == "made-up-login required;"


def test_the_check_of_tables_and_the_load_agree_on_every_type_name(spark):
    types = "BYTE TINYINT SHORT SMALLINT INT INTEGER LONG BIGINT FLOAT REAL DOUBLE DEC DECIMAL DECIMAL(20) DEC(19,0) NUMERIC(20,0) NUMERIC".split()
    types += ["decimal( 20 , 1 )", "string", "ARRAY<STRING>", "VARCHAR(5)", "no type"]
    names = ["flinked_at", "name", "ase_internal_schemaVersion", "ase_internal_errors", "note"]
    rows = [(f"{c} {t}", 1, c, t, True) for c in names for t in types]
    defined = spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, nullable boolean")
    found = {r.table_name: r.reason for r in targets.check_targets(defined).collect()}
    loads = {r[0]: targets.check_columns([targets.TableColumn(*r[2:])], targets.LOADED_FIELDS)[0] for r in rows}
    assert found == loads
    usable = {t for t in types if found[f"flinked_at {t}"] is None}
    assert usable == {"LONG", "BIGINT", "DECIMAL(20)", "DEC(19,0)", "NUMERIC(20,0)", "decimal( 20 , 1 )"}  # 19 digits or more before the point
