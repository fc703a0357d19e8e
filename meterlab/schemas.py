"""Input table schemas and column name constants shared across the library."""

UNKNOWN = "Unknown"

# Maps each feed record field to its raw string column.
FEED_FIELD_TO_COLUMN = {
    "Home Number": "home_raw",
    "Date": "date_raw",
    "Time": "time_raw",
    "Reading": "reading_raw",
    "Temperature": "temperature_raw",
    "Humidity": "humidity_raw",
    "Status": "status",
}
TEXT_COLUMNS = tuple(FEED_FIELD_TO_COLUMN.values())
OPTIONAL_COLUMNS = ("temperature_raw", "humidity_raw", "status")
WEATHER_COLUMNS = ("temperature", "humidity")
MEASURE_COLUMNS = ("reading", *WEATHER_COLUMNS)
ROW_KEYS = ("row_id", "home_id", "ts")

TEXT_FIELDS = ", ".join(f"{column} STRING" for column in TEXT_COLUMNS)
TREE_NODES_TYPE = "ARRAY<STRUCT<feature INT, threshold DOUBLE, left INT, right INT, value DOUBLE, gain DOUBLE>>"
FOREST_SETTING_FIELDS = "n_trees INT, max_depth INT, min_split INT, min_leaf INT, max_features STRING, max_samples DOUBLE"

RAW_READINGS_SCHEMA = f"row_id BIGINT, {TEXT_FIELDS}"
METER_READINGS_SCHEMA = (
    "row_id BIGINT, home_id STRING, ts TIMESTAMP_NTZ, "
    "reading DOUBLE, temperature DOUBLE, humidity DOUBLE, status STRING"
)
FEED_RESPONSES_SCHEMA = "response_id BIGINT, feed_url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
HOME_REGIONS_SCHEMA = "home_id STRING, region STRING"
HOME_REQUESTS_SCHEMA = "home_id STRING, list_name STRING"
FOREST_SETTINGS_SCHEMA = f"home_id STRING, {FOREST_SETTING_FIELDS}"
DEPLOYED_LINEAR_SCHEMA = "home_id STRING, features ARRAY<STRING>, coefficients ARRAY<DOUBLE>, intercept DOUBLE"
DEPLOYED_TREES_SCHEMA = (
    f"home_id STRING, tree INT, features ARRAY<STRING>, nodes {TREE_NODES_TYPE}"
)

TABLE_SCHEMAS = {
    "raw_readings": RAW_READINGS_SCHEMA,
    "meter_readings": METER_READINGS_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "home_regions": HOME_REGIONS_SCHEMA,
    "home_requests": HOME_REQUESTS_SCHEMA,
    "forest_settings": FOREST_SETTINGS_SCHEMA,
    "deployed_linear": DEPLOYED_LINEAR_SCHEMA,
    "deployed_trees": DEPLOYED_TREES_SCHEMA,
}
