"""Spark DDL schemas for the plant's tables, files and messages.

Explicit schemas avoid an extra scan for schema inference and are required by streaming sources.
"""

TELEMETRY = "datetime string, machine_id string, volt double, rotate double, pressure double, vibration double"

ARCHIVED_TELEMETRY = f"{TELEMETRY}, date date"

TELEMETRY_LINES = (
    "file_name string, line_no bigint, landed_at timestamp, line_text string"
)

MESSAGES = "topic string, topic_partition bigint, msg_offset bigint, received_at timestamp, payload binary"

CSV_MESSAGES = (
    "topic_partition bigint, msg_offset bigint, received_at timestamp, payload string"
)

# Fields of a device message's CSV payload, in the order they are sent.
CSV_PAYLOAD = """
    counter bigint, timestamp timestamp, machine string, temperature double, humidity double, pression double
"""

STORED_READINGS = """
    doc_id string, event_time timestamp, machine string, temperature double, humidity double, pression double
"""

DOCUMENTS = """
    doc_id string, public_id string, stamp bigint, machine string,
    temperature double, humidity double, pression double, update_time timestamp
"""

DOCUMENT_UPDATES = f"update_id bigint, {DOCUMENTS}"

SHOP_FLOOR = """
    record_id string, of_id string, line_id bigint, line_label string, shop_floor_type string,
    date_start timestamp, date_finish timestamp, data_quantity int, data_type string,
    doc_class string, prod_status boolean
"""

# Matches the shop-floor CSV export header exactly. The dots are part of the column names.
SHOP_FLOOR_EXPORT = """
    _id string, ofId string, lineId bigint, lineLabel string, shopFloorType string,
    dateStart timestamp, dateFinish timestamp, `data.quantity` int, `data.type` string,
    _class string, prodStatus boolean
"""

PROCESS_SENSORS = """
    date_time timestamp, unit_id bigint,
    t_data_1_1 int, t_data_1_2 int, t_data_1_3 int,
    t_data_2_1 int, t_data_2_2 int, t_data_2_3 int,
    t_data_3_1 int, t_data_3_2 int, t_data_3_3 int,
    feed_rate double, moisture double
"""

STAFF = "state string, name struct<firstname: string, middlename: string, lastname: string>, gender string"

CLOCK_TEXTS = "id string, input_timestamp string"

TABLES = {
    "telemetry": TELEMETRY,
    "telemetry_lines": TELEMETRY_LINES,
    "sensor_messages": MESSAGES,
    "csv_messages": CSV_MESSAGES,
    "stored_readings": STORED_READINGS,
    "iot_documents": DOCUMENTS,
    "iot_updates": DOCUMENT_UPDATES,
    "shop_floor": SHOP_FLOOR,
    "process_sensors": PROCESS_SENSORS,
    "staff": STAFF,
    "clock_texts": CLOCK_TEXTS,
}
