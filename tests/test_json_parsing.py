"""Tests for parsing JSON lines. All messages, including the deliberately corrupted ones, are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from gaugeline.operators.json_parsing import (
    check_json_objects,
    parse_changes,
    parse_json_readings,
)
from gaugeline.queries.ingestion import json_object_clean, json_readings_ingest
from gaugeline.session import JSON_SETTINGS
from tests import made_up
from tests.comparison import assert_rows_equal, collect_rows

NOISE = [
    "",
    "",
    *"{}[],:\"'\\ \t\n\x0c\x00/0.e-+x",
    "NaN",
    "null",
    "],[",
    "{}",
    "\ufeff",
    "\\u12",
]


def is_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def corrupt_text(rng, text):
    for _ in range(rng.randint(0, 2)):
        position = rng.randrange(len(text) + 1)
        noise = rng.choice(NOISE)
        text = text[:position] + noise + text[position + rng.randint(0, 2) :]
    return text


@pytest.mark.parametrize("number", ["1", "1" * 1200], ids=["usual", "oversized"])
def test_accepts_only_single_strict_json_object(spark, number):
    rng = random.Random(1)
    nested = ' {"a":[1,{"b":null}],"a":-2.5e3,"c":"x\\"]\\u00e9"} '
    seeds = ["{}", '{"a":1}', nested, '[{"a":true}]', '{"a":{"b":1,"b":2}}']
    edge_cases = [
        '{"a":1}' + suffix for suffix in ("]", ',{"a":2}', '{"a":2}', " x", ",")
    ]
    edge_cases += ["{'a':1}", '{"a":1e999}', "null", ""]
    texts = list(
        {*edge_cases, *(corrupt_text(rng, rng.choice(seeds)) for _ in range(20_000))}
    )
    texts = [text.replace("1", number) for text in texts]
    checked_df = check_json_objects(spark.createDataFrame(made_up.lines(texts)))
    is_valid = {
        line: status == "ok"
        for line, status in collect_rows(checked_df.select("line", "status"))
    }
    assert [
        text for text in texts if is_valid[text] != is_strict_json_object(text)
    ] == []
    assert 100 < sum(is_valid.values()) < len(texts) - 100


def test_validates_reading_field_types(spark):
    cases = {
        '{"id":"\\u6f84 a","ts":-1,"vc":2,"status":{"battery":9}}': (
            "ok",
            "澄 a",
            -1,
            2.0,
            9,
        ),
        '{"id":7,"id":"a","ts":1,"vc":1e2,"status":{"battery":1,"battery":2}}': (
            "ok",
            "a",
            1,
            100.0,
            2,
        ),
        '{"id":"a","ts":1,"vc":0.1,"status":{"battery":1},"status":"asleep"}': (
            "ok",
            "a",
            1,
            0.1,
            None,
        ),
        '{"id":"a","ts":1,"vc":1,"status":"{\\"battery\\":1}"}': (
            "ok",
            "a",
            1,
            1.0,
            None,
        ),
        '{"id":"","ts":9223372036854775807,"vc":1,"status":{"battery":1.0}}': (
            "ok",
            "",
            2**63 - 1,
            1.0,
            None,
        ),
    }
    invalid_cases = {
        '{"ID":"a","ts":1,"vc":1}': "bad_id",
        '{"id":"a","id":null,"ts":1,"vc":1}': "bad_id",
        '{"id":"a","ts":1.0,"vc":1}': "bad_ts",
        '{"id":"a","ts":1e3,"vc":1}': "bad_ts",
        '{"id":"a","ts":"1","vc":1}': "bad_ts",
        '{"id":"a","ts":9223372036854775808,"vc":1}': "bad_ts",
        '{"id":"a","ts":1,"vc":"1"}': "bad_vc",
        '{"id":"a","ts":1,"vc":true}': "bad_vc",
        '{"id":"a","ts":1,"vc":1e999}': "bad_vc",
        '{"id":"a","ts":1,"vc":1} trailing': "not_an_object",
        None: "null_line",
    }
    cases |= {
        line: (reason, None, None, None, None) for line, reason in invalid_cases.items()
    }
    parsed_df = parse_json_readings(spark.createDataFrame(made_up.lines(cases)))
    assert_rows_equal(
        parsed_df.drop("seq", "arrived_at"),
        [(line, *values) for line, values in cases.items()],
    )


def test_change_event_requires_id_in_relevant_row_image(spark):
    cases = {
        '{"op":"d","before":{"id":"a","vc":1},"after":null}': (
            "ok",
            "d",
            "a",
            1.0,
            None,
            None,
        ),
        '{"op":"u","before":{"id":1,"vc":"1"},"after":{"id":"b","vc":null}}': (
            "ok",
            "u",
            None,
            None,
            "b",
            None,
        ),
        '{"op":5,"before":[],"after":{"id":"a","vc":2.5}}': (
            "ok",
            None,
            None,
            None,
            "a",
            2.5,
        ),
        '{"op":"d","after":{"id":"a"}}': ("missing_id", None, None, None, None, None),
        '{"op":"c","before":{"id":"a"}}': ("missing_id", None, None, None, None, None),
    }
    parsed_df = parse_changes(spark.createDataFrame(made_up.lines(cases)))
    assert_rows_equal(
        parsed_df.drop("seq", "arrived_at"),
        [(line, *values) for line, values in cases.items()],
    )


def test_extracts_fields_from_objects_exceeding_parser_limits(spark):
    extra_fields = [
        '"x":' + "[" * 3000 + "]" * 3000,
        '"x":' + '{"k":[1,' * 700 + '"]"' + "]}" * 700,
        '"x": -' + "9" * 1200,
        '"' + "n" * 60_000 + '":true',
    ]
    level = "2.5" + "0" * 1200
    texts = [
        f'{{"id":"a",{extra},"ts":1,"vc":{level},"status":{{"battery":9}}}}'
        for extra in extra_fields
    ]
    parsed_df = parse_json_readings(
        spark.createDataFrame(made_up.lines([*texts, *(text[:-1] for text in texts)]))
    )
    expected = [
        ("ok", "a", 1, 2.5, 9),
        ("not_an_object", None, None, None, None),
    ] * len(extra_fields)
    assert_rows_equal(parsed_df.drop("seq", "arrived_at", "line"), expected)


def test_jobs_accept_duplicate_keys_without_changing_session_config(spark, tmp_path):
    made_up.deliver(
        made_up.lines(['{"id":"a","ts":1,"vc":1,"vc":2}']),
        tmp_path / "json_lines.parquet",
    )
    session = spark.newSession()
    for name in JSON_SETTINGS:
        session.conf.unset(name)
    original_conf = session.conf.getAll
    assert json_readings_ingest(session, str(tmp_path)).first().vc == 2
    assert json_object_clean(session, str(tmp_path)).first().route == "clean"
    with pytest.raises(ValueError, match="needs the settings"):
        check_json_objects(session.createDataFrame(made_up.lines(["{}"])))
    assert session.conf.getAll == original_conf
