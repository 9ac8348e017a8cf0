"""Test strict JSON and date parsing. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    repeat,
    to_json,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tests.builders import at, multiset, table


def assert_maps(spark, transform, cases):
    input_df = table(spark, "text string", [(text,) for text in cases])
    assert dict(multiset(input_df, "text", transform(col("text"))).keys()) == cases


def test_parse_requires_single_valid_json_value(spark):
    cases = {
        ' {"a": 1}\n': '{"a":1}',
        '{"a":1,"a":1}': '{"a":1}',
        "7": "7",
        '{"a":1} x': None,
        '{"a":1}{"b":2}': None,
        '{"a":1},{"b":2}': None,
        '{"a":1}]': None,
        '{"a":': None,
        "{'a':1}": None,
        '{"a":NaN}': None,
        "": None,
        None: None,
    }
    assert_maps(spark, lambda text: to_json(V.parse(text)), cases)


def test_parse_elements_requires_single_valid_json_array(spark):
    valid = {' [1, {"a": [2]}, null]\n': 3, "[]": 0}
    invalid = [
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1,]",
        '[{},{"a"',
        '[{"a":1,\n{"b":2}]',
        "{}",
        "null",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_maps(spark, lambda text: array_size(V.parse_elements(text)), cases)


def test_string_extracts_only_json_strings(spark):
    cases = {
        '{"k":"7"}': "7",
        '{"k":""}': "",
        '{"k":"[1]"}': "[1]",
        '{"k":"a\\u00e9\\n"}': "aé\n",
        '{"k":7}': None,
        '{"k":true}': None,
        '{"k":["x"]}': None,
        '{"K":"x"}': None,
        '["k"]': None,
    }
    assert_maps(spark, lambda text: V.string(V.parse(text), "k"), cases)


def test_length_is_zero_for_non_arrays(spark):
    cases = {
        '{"k":[1,null,{}]}': 3,
        '{"k":"[1]"}': 0,
        '{"k":{"a":1}}': 0,
        '{"k":null}': 0,
        "{}": 0,
    }
    assert_maps(spark, lambda text: V.length(V.parse(text), "k"), cases)


def test_elements_as_json_preserves_key_order_and_nulls(spark):
    cases = {
        '[{"b": null,\n "a": 1}, "x", 2, null]': '{"b":null,"a":1}|"x"|2|null',
        "{}": "",
    }
    assert_maps(
        spark,
        lambda t: array_join(V.elements_as_json(t, V.parse_elements(t)), "|"),
        cases,
    )


def test_parse_date_rejects_invalid_or_incomplete_file_dates(spark):
    cases = {
        "29022024": date(2024, 2, 29),
        "02012024": date(2024, 1, 2),
        "29022023": None,
        "2012024": None,
        "01010000": None,
        "02012024\n": None,
    }
    assert_maps(
        spark, lambda text: dates.parse_date(text, dates.FILE_DATE_PATTERN), cases
    )


def test_iso_timestamps_default_to_utc(spark):
    cases = {
        "2024-03-01T23:59:59.900Z": at("2024-03-01 23:59:59.900"),
        "2024-03-01T10:00:00": at("2024-03-01 10:00"),
        "2024-03-02T01:30+02:00": at("2024-03-01 23:30"),
        "2024-02-30T10:00:00Z": None,
        "yesterday": None,
    }
    assert_maps(spark, dates.read_iso_time, cases)


def test_parse_object_requires_single_valid_json_object(spark):
    def count_rows(text):
        parsed = V.parse_object(text, "rows: array<variant>")
        return when(parsed.isNotNull(), coalesce(array_size(parsed["rows"]), lit(-1)))

    cases = {
        '{"rows": [1, null], "x": 2}': 2,
        '{"rows": "[1]"}': -1,
        '{"Rows": [1]}': -1,
    }
    invalid = [
        '[{"rows": [1]}]',
        '{"rows": [1]} 2',
        '{"rows": [1], "x": }',
        "null",
        '""',
        "",
    ]
    assert_maps(spark, count_rows, cases | dict.fromkeys(invalid))


def test_parse_object_keeps_all_elements_above_variant_size_limit(spark):
    element = concat(lit('"'), repeat(col("id").cast("string"), 2**20), lit('",'))
    text = concat(lit('{"page": {"rows": ['), repeat(element, 130), lit("null]}}"))
    rows = V.parse_object(text, "page: struct<rows: array<variant>>")["page"]["rows"]
    assert spark.range(1, numPartitions=1).select(array_size(rows)).first()[0] == 131
