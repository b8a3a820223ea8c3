"""Topic names, command literals and table schemas shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The router chain, in hop order: a message entering on one of these topics is
# copied to every later one; hop three (save-data-db-topic -> source-light-topic)
# removes the "content" field.
SCAN_TOPIC = "qr-code-content-topic"
SOURCE_DB_TOPIC = "source-db-topic"
SAVE_TOPIC = "save-data-db-topic"
SOURCE_LIGHT_TOPIC = "source-light-topic"
LIGHT_TOPIC = "light-control-topic"
CHAIN = (SCAN_TOPIC, SOURCE_DB_TOPIC, SAVE_TOPIC, SOURCE_LIGHT_TOPIC, LIGHT_TOPIC)
STRIP_HOP_INDEX = 3  # chain topics from this index on carry stripped values
ARCHIVED_TOPICS = CHAIN[:STRIP_HOP_INDEX]  # topics whose messages reach the archive

NOTIFICATION_TOPIC = "web-notification-topic"
ENVELOPE_TOPIC = "mqtt"
LINES_TOPIC = "connect-test"
DEVICE_SCAN_TOPIC = "qr-code-read-topic"  # MQTT topic the scanner publishes to
DEVICE_ACTION_TOPIC = "action-topic"  # MQTT topic the actuators listen on
MISSPELLED_SAVE_TOPIC = "save-data-dp-topic"  # what the web "save" button names

# Light command literals (Portuguese): on, off, blink.
LIGHT_ON = "acende"
LIGHT_OFF = "apaga"
LIGHT_BLINK = "pisca"
ACTIONS = {LIGHT_ON: "on", LIGHT_OFF: "off", LIGHT_BLINK: "blink"}
SOURCE_MOBILE = "mobile"
SOURCE_WEB = "Web"

BLINK_STEPS = 6  # on/off alternations of one blink
BLINK_STEP_MS = 500

BUS_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("device_id", T.StringType()),
])

DEVICE_MESSAGES = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_topic", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("qos", T.IntegerType()),
    T.StructField("dup", T.BooleanType()),
    T.StructField("retained", T.BooleanType()),
    T.StructField("payload", T.BinaryType()),
])

WEB_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("light", T.StringType()),
    T.StructField("content", T.StringType()),
])

# Canonical routed message row.
MESSAGE_COLUMNS = ("msg_id", "topic", "entry_topic", "partition", "offset",
                   "timestamp", "key", "device_id", "value")
