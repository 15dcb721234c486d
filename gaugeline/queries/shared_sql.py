"""DuckDB expressions and CTEs shared by several ``<NAME>_SQL`` statements."""

ARRIVAL_TIMESTAMP = "make_timestamp(epoch_us(arrived_at))"
TS_SECONDS_IN_RANGE = "ts >= 0 AND ts < epoch(TIMESTAMP '2100-01-01')"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
SENSOR_RUNNING_WINDOW = f"(PARTITION BY id ORDER BY seq {CUMULATIVE_FRAME})"
TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_decimal(expr: str) -> str:
    cast_expr = f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def time_bucket(time_expr: str, seconds: int) -> str:
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {time_expr}, TIMESTAMP '1970-01-01')"
    )


def json_string(path: str) -> str:
    return f"CASE WHEN json_type(document, '{path}') = 'VARCHAR' THEN json_extract_string(document, '{path}') END"


def json_integer(path: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string(document, '{path}') AS BIGINT)"
    return f"CASE WHEN json_type(document, '{path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def json_number(path: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string(document, '{path}') AS DOUBLE)"
    is_number = f"json_type(document, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {cast_expr} END"


JSON_OBJECT = "CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END"

USABLE_READINGS_CTE = f"""usable AS (
    SELECT seq, {ARRIVAL_TIMESTAMP} AS arrived_at, id, ts, vc
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
)"""

TIMED_READINGS_CTE = f"""{USABLE_READINGS_CTE}, timed AS (
    SELECT *, epoch_ms(ts // 10000 * 10000) AS window_start, epoch_ms(ts // 10000 * 10000 + 10000) AS window_end
    FROM usable WHERE ts >= 0 AND ts < epoch_ms(TIMESTAMP '2100-01-01')
)"""

# overrun_ms measures lateness: the maximum event time of all preceding rows minus the row's window end.
OVERRUN_CTE = f"""{TIMED_READINGS_CTE}, overrun AS (
    SELECT *, coalesce(max(ts) OVER earlier, ts) - epoch_ms(window_end) AS overrun_ms
    FROM timed WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


def _build_valid_rows_cte(cte_name: str, table: str, **column_exprs: str) -> str:
    select_list = ", ".join(
        f"{expr} AS {column}" for column, expr in column_exprs.items()
    )
    return f"""{cte_name} AS (
    SELECT * FROM (
        SELECT seq, {ARRIVAL_TIMESTAMP} AS arrived_at, {select_list}
        FROM (SELECT *, string_split(line, ',') AS field FROM {table})
    ) WHERE {" AND ".join(f"{column} IS NOT NULL" for column in column_exprs)}
)"""


VALID_READINGS_CTE = _build_valid_rows_cte(
    "reading",
    "reading_lines",
    id="field[1]",
    ts=parse_integer("field[2]"),
    vc=parse_decimal("field[3]"),
)
VALID_TAGS_CTE = _build_valid_rows_cte(
    "tagging",
    "tag_lines",
    id="field[1]",
    ts=parse_integer("field[2]"),
    tag="nullif(field[3], '')",
)
VALID_SENSOR_RULES_CTE = _build_valid_rows_cte(
    "sensor_rule",
    "sensor_rule_lines",
    id="field[1]",
    threshold=parse_decimal("field[2]"),
)
VALID_GLOBAL_RULES_CTE = _build_valid_rows_cte(
    "global_rule", "global_rule_lines", threshold=parse_decimal("line")
)

CHANGES_CTE = f"""envelope AS (
    SELECT seq, {ARRIVAL_TIMESTAMP} AS arrived_at, line, {json_string("$.op")} AS op,
           {json_string("$.before.id")} AS before_id, {json_number("$.before.vc")} AS before_vc,
           {json_string("$.after.id")} AS after_id, {json_number("$.after.vc")} AS after_vc
    FROM (SELECT *, {JSON_OBJECT} AS document FROM rule_changes)
), change AS (
    SELECT *, op IS NOT DISTINCT FROM 'd' AS deleted, if(op = 'd', before_id, after_id) AS id,
           if(op = 'd', NULL, after_vc) AS threshold
    FROM envelope WHERE if(op = 'd', before_id, after_id) IS NOT NULL
)"""


def build_threshold_cte(
    readings_table: str, rules_table: str, *, per_sensor: bool = True
) -> str:
    """Build the ``rated`` CTE, an as-of join of each reading to the threshold in effect at its arrival time."""
    partition_key, key_condition = (
        ("id, ", "r.id = v.id AND") if per_sensor else ("", "")
    )
    return f"""rated AS (
    SELECT r.*, coalesce(v.threshold, 30) AS threshold
    FROM {readings_table} r ASOF LEFT JOIN (
        SELECT * FROM {rules_table} QUALIFY row_number() OVER (PARTITION BY {partition_key}arrived_at ORDER BY seq DESC) = 1
    ) v ON {key_condition} r.arrived_at >= v.arrived_at
)"""
