"""Tests for parsing delimited lines. All lines, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gaugeline import schemas
from gaugeline.functions.sql import query_views
from gaugeline.operators import parsing
from gaugeline.operators.parsing import get_valid_rows, parse_lines, get_rejected_lines
from gaugeline.operators.words import tokenize
from tests import made_up
from tests.comparison import assert_rows_equal, collect_rows


def assert_parse_results(spark, line_format, cases):
    """Assert that parsing matches ``cases``, which maps each line to its expected values or rejection reason."""
    parsed_df = parse_lines(spark.createDataFrame(made_up.lines(cases)), line_format)
    for line, status, *values in collect_rows(
        parsed_df.select("line", "status", *line_format.fields)
    ):
        if isinstance(cases[line], str):
            assert (status, values) == (cases[line], [None] * len(values)), line
        else:
            assert (status, tuple(values)) == ("ok", cases[line]), line


def test_parses_reading_lines(spark):
    cases = {
        "a,1,2": ("a", 1, 2.0),
        "a,1,2,extra,": ("a", 1, 2.0),
        ",+1,-.5": ("", 1, -0.5),
        ' "a" ,-0, \t5.e1\r\n': (' "a" ', 0, 50.0),
        "a,9223372036854775807,1e308": ("a", 2**63 - 1, 1e308),
        "a,-9223372036854775808,1e-999": ("a", -(2**63), 0.0),
        f"a,{'0' * 40}7,0": ("a", 7, 0.0),
        None: "null_line",
        "": "too_few_fields",
        "a,1": "too_few_fields",
        "a;1;2": "too_few_fields",
        "a,x,y": "bad_ts",
        **{
            f"a,{ts},2": "bad_ts"
            for ts in ["", "1.0", " 1", "1\n", "\u0661", "9223372036854775808"]
        },
        **{
            f"a,1,{vc}": "bad_vc"
            for vc in ["", ".", "NaN", "inf", "1e999", "1d", "0x1p3", "2\xa0"]
        },
    }
    assert_parse_results(spark, parsing.READING, cases)


def test_event_time_must_be_between_1970_and_2099(spark):
    cases = {
        "a,0,x": ("a", 0, "x"),
        "a,4102444799, ": ("a", 4102444799, " "),
        "a,1,": "bad_tag",
    }
    assert_parse_results(
        spark,
        parsing.TIMED_TAG,
        cases | {"a,-1,x": "bad_ts", "a,4102444800,x": "bad_ts"},
    )


def test_global_rule_requires_single_numeric_field(spark):
    assert_parse_results(
        spark,
        parsing.GLOBAL_RULE,
        {" +2.5e1 ": (25.0,), "27,5": "too_many_fields", "": "bad_threshold"},
    )


def test_parses_quoted_csv(spark):
    cases = {
        '"a,""b""", +1 ," 2 "': ('a,"b"', 1, 2.0),
        ',"",': (None, None, None),
        '"""",1,2': ('"', 1, 2.0),
        '"a\nb",1,2': ("a\nb", 1, 2.0),
        '"' + 'x""' * 50_000 + '",1,2': ('x"' * 50_000, 1, 2.0),
        "a,1,2,": "too_many_fields",
        '"a,1",2': "too_few_fields",
        "id,ts,vc": "bad_ts",
        "a, ,2": "bad_ts",
        **dict.fromkeys(['a"b,1,2', '"a"b,1,2', ' "a",1,2', '"a,1,2'], "bad_quoting"),
    }
    assert_parse_results(spark, parsing.csv_format(schemas.SENSORS), cases)


def test_parses_warehouse_lines(spark):
    cases = {
        '+1\t-2147483648\t "kim, jr\t3': (1, -(2**31), ' "kim, jr', 3),
        "\\N\t\\N\t\\N\t\\N": (None, None, None, None),
        "1\t2\t\t3": (1, 2, "", 3),
        "1\t2\tx\t2147483648": "bad_amount",
        "1\t\tx\t3": "bad_area_no",
        " \\N\t2\tx\t3": "bad_site_no",
        "1\t2\tx\t3\t": "too_many_fields",
        "1 2 x 3": "too_few_fields",
    }
    assert_parse_results(spark, parsing.load_format(schemas.WAREHOUSE), cases)


def test_custom_schema_supports_any_column_type(spark):
    cases = {"2025-03-09|true": (date(2025, 3, 9), True), "soon|true": "bad_day"}
    assert_parse_results(
        spark, parsing.load_format("day date, wet boolean", "|"), cases
    )
    with pytest.raises(ValueError, match="cannot be called 'seq'"):
        assert_parse_results(spark, parsing.csv_format("seq int"), cases)


def test_rejected_rows_keep_raw_text_and_strict_mode_reports_line_number(spark):
    parsed_df = parse_lines(
        spark.createDataFrame(made_up.lines(["a,1,2", "a,x,2"])), parsing.READING
    )
    assert_rows_equal(get_valid_rows(parsed_df).drop("arrived_at"), [(1, "a", 1, 2.0)])
    assert_rows_equal(
        get_rejected_lines(parsed_df, "reading").drop("arrived_at"),
        [("reading", 2, "a,x,2", "bad_ts")],
    )
    with pytest.raises(PySparkException, match="Line 2: bad_ts"):
        get_valid_rows(parsed_df, strict=True).collect()


def reference_split(text, separator):
    tokens = text.split(separator)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(" ab\t\n\xa0", max_size=6), min_size=30, max_size=30))
def test_tokenize_drops_trailing_empty_tokens(spark, texts):
    words_df = tokenize(
        spark.createDataFrame(made_up.lines([*texts, None])).drop("arrived_at")
    )
    expected = [
        (seq, *word)
        for seq, text in enumerate(texts, 1)
        for word in enumerate(reference_split(text, " "), 1)
    ]
    assert_rows_equal(words_df, expected)


def test_unpack_pairs_from_sql(spark):
    tags_df = spark.createDataFrame(
        made_up.lines(["a_b-c_d_e", "a", "-_x--y_--", "---", None])
    )
    pairs_df = query_views(
        {"tags": tags_df},
        "SELECT seq, pair.* FROM tags, LATERAL unpack_pairs(line) AS pair",
    )
    expected = [(1, 1, "a", "b"), (1, 2, "c", "d"), (2, 1, "a", None)]
    assert_rows_equal(
        pairs_df,
        [
            *expected,
            (3, 1, "", None),
            (3, 2, "", "x"),
            (3, 3, "", None),
            (3, 4, "y", ""),
        ],
    )


def test_upper_case_from_sql_uses_full_unicode_mapping(spark):
    texts = ["straße", "ﬁn ", "søvra-1", "澄屿", "iı", ""]
    views = {"ids": spark.createDataFrame(made_up.lines([*texts, None]))}
    assert_rows_equal(
        query_views(views, "SELECT upper_case(line) FROM ids"),
        [*((text.upper(),) for text in texts), (None,)],
    )
    assert not spark.catalog.tableExists("ids")
