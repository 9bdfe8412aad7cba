"""Wire schema, column names and the fixed feature-slot order.

A subscriber record travels as one flat JSON object whose keys are the
wire names below (with spaces and capitals).  Inside the library every
field uses the snake-case name.  The model sees 18 feature slots in a
fixed order; state and the churn label are never slots.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (wire name, column name, Spark type) in the order of the record.
WIRE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("State", "state", T.StringType()),
    ("Account length", "account_length", T.IntegerType()),
    ("Area code", "area_code", T.IntegerType()),
    ("International plan", "international_plan", T.StringType()),
    ("Voice mail plan", "voice_mail_plan", T.StringType()),
    ("Number vmail messages", "number_vmail_messages", T.IntegerType()),
    ("Total day minutes", "total_day_minutes", T.FloatType()),
    ("Total day calls", "total_day_calls", T.IntegerType()),
    ("Total day charge", "total_day_charge", T.FloatType()),
    ("Total eve minutes", "total_eve_minutes", T.FloatType()),
    ("Total eve calls", "total_eve_calls", T.IntegerType()),
    ("Total eve charge", "total_eve_charge", T.FloatType()),
    ("Total night minutes", "total_night_minutes", T.FloatType()),
    ("Total night calls", "total_night_calls", T.IntegerType()),
    ("Total night charge", "total_night_charge", T.FloatType()),
    ("Total intl minutes", "total_intl_minutes", T.FloatType()),
    ("Total intl calls", "total_intl_calls", T.IntegerType()),
    ("Total intl charge", "total_intl_charge", T.FloatType()),
    ("Customer service calls", "customer_service_calls", T.IntegerType()),
    ("Churn", "churn", T.StringType()),
]

WIRE_NAMES: list[str] = [w for w, _, _ in WIRE_FIELDS]
RECORD_COLUMNS: list[str] = [c for _, c, _ in WIRE_FIELDS]
FIELD_TYPES: dict[str, T.DataType] = {c: t for _, c, t in WIRE_FIELDS}

# JSON schema of one message, keyed by the exact wire names.
WIRE_SCHEMA = T.StructType([T.StructField(w, t, True) for w, _, t in WIRE_FIELDS])

# Feature slots 0..17 of the model, in order.
FEATURES: list[str] = [
    "account_length",
    "area_code",
    "international_plan",
    "voice_mail_plan",
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_day_charge",
    "total_eve_minutes",
    "total_eve_calls",
    "total_eve_charge",
    "total_night_minutes",
    "total_night_calls",
    "total_night_charge",
    "total_intl_minutes",
    "total_intl_calls",
    "total_intl_charge",
    "customer_service_calls",
]
NUM_FEATURES = len(FEATURES)

PLAN_COLUMNS = ["international_plan", "voice_mail_plan"]
FLOAT_COLUMNS = [c for c in RECORD_COLUMNS if isinstance(FIELD_TYPES[c], T.FloatType)]

# The 19 stored inputs of a prediction document: the record without the label.
STORED_INPUTS: list[str] = ["state"] + FEATURES

# Columns of a landed topic message (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestamp_type", T.IntegerType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), False),
    ]
)

# The labelled monthly extract: key, month and the 20 record fields.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("subscriber_id", T.LongType(), True),
        T.StructField("extract_date", T.DateType(), True),
    ]
    + [T.StructField(c, t, True) for _, c, t in WIRE_FIELDS]
)

# Stored prediction document.
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("stream_id", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
    + [
        T.StructField(c, T.IntegerType() if c in PLAN_COLUMNS else FIELD_TYPES[c], True)
        for c in STORED_INPUTS
    ]
    + [
        T.StructField("churn_prediction", T.StringType(), True),
        T.StructField("probability", T.ArrayType(T.DoubleType()), True),
    ]
)

RESERVATION_SCHEMA = T.StructType(
    [
        T.StructField("reservation_id", T.LongType(), True),
        T.StructField("subscriber_id", T.LongType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("reserved_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)
