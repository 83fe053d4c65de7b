"""Schemas of the tables and files the jobs read and write."""

from pyspark.sql import types as T

# Raw readings as landed from sensor batch files, one row per JSON record.
RAW_READINGS = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("record_no", T.IntegerType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("sensor_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("temperature", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
])

# One record of a landed JSON file (reading time kept as text).
LANDED_RECORD = T.StructType([
    T.StructField("sensor_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("temperature", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
])

# Staged CSV columns, in file order.
STAGED_COLUMNS = ["sensor_id", "timestamp", "temperature", "status", "temperature_f"]
STAGED_HEADER = ",".join(STAGED_COLUMNS)
STAGED_READING = T.StructType([
    T.StructField("sensor_id", T.StringType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("temperature", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("temperature_f", T.DoubleType(), True),
])

# The warehouse reading table.  sensor_id is VARCHAR(50) in the warehouse DDL.
SENSOR_ID_MAX_CHARS = 50
SENSOR_READINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("sensor_id", T.StringType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("temperature_c", T.FloatType(), True),
    T.StructField("temperature_f", T.FloatType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])
# The same for Spark's catalog, with the lengths and defaults that inserts are held to.
SENSOR_READINGS_DDL = {
    "id": "BIGINT",
    "sensor_id": "VARCHAR(50)",
    "timestamp": "TIMESTAMP_NTZ",
    "temperature_c": "FLOAT",
    "temperature_f": "FLOAT",
    "created_at": "TIMESTAMP DEFAULT current_timestamp()",
}

# The keyed customer table; user_id is the key.
CUSTOMERS = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("income", T.IntegerType(), True),
    T.StructField("loan_amt", T.IntegerType(), True),
    T.StructField("credit_score", T.IntegerType(), True),
    T.StructField("grade", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

# Scoring request and response records.
SCORE_REQUEST = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("income", T.LongType(), True),
    T.StructField("loan_amt", T.LongType(), True),
])
SCORE_RESPONSE = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("credit_score", T.IntegerType(), True),
    T.StructField("grade", T.StringType(), True),
])
