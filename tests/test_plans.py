"""Tests for the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re

import pytest

from gaugeline.operators import parsing, rules
from gaugeline.queries import inputs
from gaugeline.queries.catalog import catalog
from gaugeline.session import temporary_settings


@pytest.fixture
def plan_of(spark, made_up_dir, capsys):
    def explain(query):
        df = catalog()[query](spark, made_up_dir) if isinstance(query, str) else query
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_filters_and_projections_are_pushed_down(plan_of):
    assert "EqualTo(line,flood)" in plan_of("filter_exact_lines")
    plan = plan_of("sql_window_max")
    assert "LessThan(ts,4102444800000)" in plan
    assert "ReadSchema: struct<id:string,ts:bigint,vc:double>" in plan


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_alerting_sensors")


@pytest.mark.usefixtures("tiny_hot_keys")
@pytest.mark.parametrize("name", ["running_max", "watermark_progress"])
def test_ordered_windows_are_partitioned_by_segment(plan_of, name):
    partition_specs = re.findall(r"windowspecdefinition\((.*?)seq#", plan_of(name))
    assert partition_specs and all("_segment" in spec for spec in partition_specs)


def test_small_global_rule_set_requires_no_shuffle(spark, made_up_dir, plan_of):
    rules_df = inputs.load_parsed(
        spark, made_up_dir, "global_rule_lines", parsing.GLOBAL_RULE
    )
    assert (
        count_shuffles(
            plan_of(
                rules.with_thresholds(
                    inputs.load_valid_readings(spark, made_up_dir), rules_df, keys=()
                )
            )
        )
        == 0
    )


def test_line_is_split_once_with_multiple_filters(spark, made_up_dir, plan_of):
    readings_df = inputs.load_parsed(
        spark, made_up_dir, "reading_lines", parsing.READING
    )
    assert (
        plan_of(readings_df.filter("vc > 30 AND ts > 0 AND id <> ''")).count("split(")
        == 1
    )
