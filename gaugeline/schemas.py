"""Schemas of the input streams and tables.

Spark rows are unordered, so streams carry explicit ordering columns: ``seq`` is the unique arrival sequence
number and ``arrived_at`` is the arrival time. ``ts`` is the device timestamp and ``vc`` is the water level.
"""

LINES = "seq bigint, arrived_at timestamp, line string"
READINGS = "seq bigint, arrived_at timestamp, id string, ts bigint, vc double"
SENSORS = "id string, ts bigint, vc double"
SENSOR_EDITS = f"{READINGS}, deleted boolean"
PEOPLE = "id string, name string, age bigint, arrived_at timestamp"
SCORES = "id string, cout string, score bigint, arrived_at timestamp"
WAREHOUSE = "site_no int, area_no int, user_name string, amount int"
