"""Declared schemas of the raw tables and the readers that load them.

Schemas are fixed, never inferred. Times are UTC wall-clock values without a
zone (``timestamp_ntz``); money is ``decimal(15,2)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerwatch.session import use_utc

S, TS, D, DBL, INT, LONG, BOOL = (
    T.StringType(), T.TimestampNTZType(), T.DateType(), T.DoubleType(),
    T.IntegerType(), T.LongType(), T.BooleanType(),
)
MONEY = T.DecimalType(15, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IDENTITY = _schema(
    ("verification_id", S), ("identity_score", DBL), ("address_verified", BOOL),
    ("income_verified", BOOL), ("source_of_funds_verified", BOOL),
    ("pep_check_status", S), ("verified_at", TS),
)

CASE_FLAG = _schema(
    ("flag_id", S), ("transaction_id", S), ("suspicious_indicator", S), ("flag_date", D),
    ("investigation_status", S), ("analyst_notes", S), ("escalation_level", INT),
)

SCHEMAS: dict[str, T.StructType] = {
    "payment_events": _schema(
        ("transaction_id", S), ("customer_id", S), ("account_id", S),
        ("transaction_amount", MONEY), ("currency", S), ("transaction_timestamp", TS),
        ("ingest_timestamp", TS), ("merchant_id", S), ("merchant_category", S),
        ("transaction_type", S), ("channel", S), ("location_country", S),
        ("location_city", S), ("counterparty_id", S), ("geographic_origin", S),
        ("risk_indicators", S), ("process_flag", S), ("processed_timestamp", TS),
        ("chargeback_flag", BOOL),
    ),
    "bank_customers": _schema(
        ("customer_id", S), ("full_name", S), ("entity_type", S), ("segment", S),
        ("home_country", S), ("opened_date", D), ("last_kyc_update", D),
        ("risk_rating", S), ("sanction_status", S), ("identity", IDENTITY),
    ),
    "watchlist_entries": _schema(
        ("list_id", S), ("entity_name", S), ("entity_type", S),
        ("aliases", T.ArrayType(S)), ("jurisdiction", S), ("sanction_type", S),
        ("effective_date", D), ("list_source", S), ("confidence_score", DBL),
    ),
    "feed_payloads": _schema(
        ("fetch_id", LONG), ("source", S), ("fetched_at", TS), ("payload", S),
    ),
    "kyc_documents": _schema(
        ("document_id", S), ("customer_id", S), ("document_type", S),
        ("verification_status", S), ("expiry_date", D), ("verification_date", D),
        ("verification_method", S), ("risk_flags", S), ("uploaded_at", TS),
    ),
    "case_files": _schema(
        ("case_id", S), ("customer_id", S), ("case_type", S), ("case_status", S),
        ("assigned_analyst", S), ("priority_level", S), ("created_date", D),
        ("last_activity_date", D), ("flags", T.ArrayType(CASE_FLAG)),
    ),
    "security_logs": _schema(
        ("log_id", LONG), ("log_type", S), ("user_id", S), ("session_id", S),
        ("event_time", TS), ("auth_method", S), ("ip_address", S),
        ("device_fingerprint", S), ("auth_result", S), ("risk_score", DBL),
        ("resource_id", S), ("access_type", S), ("session_duration", DBL),
        ("access_granted", BOOL), ("privilege_level", INT), ("activity_type", S),
        ("device_info", S), ("location", S), ("transaction_amount", MONEY),
        ("application_used", S),
    ),
    "threat_incidents": _schema(
        ("incident_id", S), ("incident_type", S), ("severity_level", S),
        ("detected_at", TS), ("affected_systems", S), ("threat_vector", S),
        ("mitigation_status", S), ("impact_score", DBL),
    ),
    "cx_events": _schema(
        ("event_id", S), ("customer_id", S), ("session_id", S), ("channel", S),
        ("touchpoint_id", S), ("touchpoint_type", S), ("interaction_type", S),
        ("event_time", TS), ("sequence_number", INT), ("outcome", S),
        ("effort_score", INT), ("duration", DBL), ("resolution_status", S),
        ("satisfaction_score", INT), ("agent_id", S),
    ),
    "survey_responses": _schema(
        ("response_id", S), ("customer_id", S), ("survey_id", S), ("question_id", S),
        ("response_value", INT), ("response_text", S), ("submission_date", TS),
        ("channel_source", S),
    ),
    "surveys": _schema(
        ("survey_id", S), ("survey_type", S), ("active_period_start", D),
        ("active_period_end", D), ("response_target", INT),
    ),
    "customer_messages": _schema(
        ("message_id", S), ("customer_id", S), ("channel", S),
        ("message_content", S), ("sent_at", TS),
    ),
    "alert_reviews": _schema(
        ("review_id", S), ("alert_source", S), ("customer_id", S), ("alert_type", S),
        ("alert_date", D), ("entity_name", S), ("list_source", S), ("outcome", S),
        ("reviewed_at", TS), ("analyst_id", S), ("review_note", S),
    ),
    "case_status_changes": _schema(
        ("change_id", S), ("case_id", S), ("new_status", S), ("changed_at", TS), ("changed_by", S),
    ),
}


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store that Spark reads, or None if it is absent."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(at) if fs.exists(at) else None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a raw table: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    folder = os.path.join(root, name)
    return folder if file_status(spark, folder) is not None else f"{folder}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(spark, root, name))


def read_dated(spark: SparkSession, root: str, name: str, day: dt.date | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read one delivery of a table: ``<root>/<YYYYMMDD>/<name>`` or ``<root>/current/<name>``."""
    folder = day.strftime("%Y%m%d") if day else "current"
    return read_table(spark, os.path.join(root, folder), name, fmt)


def read_database(spark: SparkSession, url: str, table: str, columns: list[str],
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int = 64,
                  fetchsize: int = 10_000, **options) -> DataFrame:
    """Read the declared columns of a database table in parallel ranges of a numeric key."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetchsize))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*columns)


def read_event_stream(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Read a raw table as a stream: a folder of files, or a Kafka topic of JSON rows.

    For Kafka, ``source`` is the topic and ``options`` carry the broker settings;
    the message value is parsed with the declared schema.
    """
    schema = SCHEMAS[name]
    if fmt == "kafka":
        from pyspark.sql import functions as F
        raw = spark.readStream.format("kafka").option("subscribe", source)
        for key, value in options.items():
            raw = raw.option(key, value)
        return (raw.load()
                .select(F.from_json(F.col("value").cast("string"), schema).alias("r"))
                .select("r.*"))
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(source)
