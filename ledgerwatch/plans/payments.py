"""Payment events: validation, de-duplication, quality report, lateness routing
and the PENDING queue.

Every payment job starts here. ``validate`` quarantines rows that break the
declared schema and rules; ``clean_payments`` keeps one row per transaction
id, the latest delivery.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import (
    as_datetime, clean_upper, date_lit, epoch_micros, seconds_between, ts_lit,
)
from ledgerwatch.operators.quality import failure_counts, null_check, with_reasons
from ledgerwatch.session import use_utc
from ledgerwatch.sources.tables import file_status, read_table

# Active ISO 4217 alphabetic currency codes (national currencies and the
# regional XAF, XCD, XCG, XOF, XPF). Fund, metal and test codes such as XXX
# are not currencies of a payment and fail.
ISO_4217 = (
    "AED AFN ALL AMD ANG AOA ARS AUD AWG AZN BAM BBD BDT BGN BHD BIF BMD BND BOB BOV "
    "BRL BSD BTN BWP BYN BZD CAD CDF CHE CHF CHW CLF CLP CNY COP COU CRC CUC CUP CVE "
    "CZK DJF DKK DOP DZD EGP ERN ETB EUR FJD FKP GBP GEL GHS GIP GMD GNF GTQ GYD HKD "
    "HNL HTG HUF IDR ILS INR IQD IRR ISK JMD JOD JPY KES KGS KHR KMF KPW KRW KWD KYD "
    "KZT LAK LBP LKR LRD LSL LYD MAD MDL MGA MKD MMK MNT MOP MRU MUR MVR MWK MXN MXV "
    "MYR MZN NAD NGN NIO NOK NPR NZD OMR PAB PEN PGK PHP PKR PLN PYG QAR RON RSD RUB "
    "RWF SAR SBD SCR SDG SEK SGD SHP SLE SLL SOS SRD SSP STN SVC SYP SZL THB TJS TMT "
    "TND TOP TRY TTD TWD TZS UAH UGX USD USN UYI UYU UYW UZS VED VES VND VUV WST XAF "
    "XCD XCG XOF XPF YER ZAR ZMW ZWG ZWL"
).split()

MAX_AMOUNT = 999_999_999

# Check names in the order they are listed on a failing row.
PAYMENT_CHECKS = [
    "MISSING_TRANSACTION_ID", "MISSING_CUSTOMER_ID", "MISSING_ACCOUNT_ID", "MISSING_AMOUNT",
    "MISSING_TIMESTAMP", "MISSING_TYPE", "MISSING_CHANNEL", "AMOUNT_RANGE", "BAD_CURRENCY",
]

CLEAN_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "transaction_amount", "currency",
    "transaction_timestamp", "ingest_timestamp", "merchant_id", "merchant_category",
    "transaction_type", "channel", "location_country", "location_city", "counterparty_id",
    "geographic_origin", "risk_indicators", "process_flag", "processed_timestamp",
    "chargeback_flag",
]


def payment_checks():
    amount = F.col("transaction_amount")
    currency = clean_upper("currency")
    return [
        null_check("transaction_id", "MISSING_TRANSACTION_ID"),
        null_check("customer_id", "MISSING_CUSTOMER_ID"),
        null_check("account_id", "MISSING_ACCOUNT_ID"),
        null_check("transaction_amount", "MISSING_AMOUNT"),
        null_check("transaction_timestamp", "MISSING_TIMESTAMP"),
        null_check("transaction_type", "MISSING_TYPE"),
        null_check("channel", "MISSING_CHANNEL"),
        ("AMOUNT_RANGE", F.coalesce((amount < 0) | (amount > MAX_AMOUNT), F.lit(False))),
        ("BAD_CURRENCY", F.coalesce(~currency.isin(*ISO_4217), F.lit(False))),
    ]


def validate(payments: DataFrame) -> DataFrame:
    """All input rows with ``reasons`` (failed checks in order) and ``is_valid``."""
    return with_reasons(payments, payment_checks())


def dedup_latest(valid: DataFrame) -> DataFrame:
    """One row per transaction id: greatest ingest time, then larger amount, then
    later event time.

    Hardly any id comes twice, so nothing is gained by comparing deliveries before they are
    shuffled: they are sorted once, by id in small partitions, not also in each share of the files."""
    rest = [c for c in CLEAN_COLUMNS if c not in
            ("transaction_id", "ingest_timestamp", "transaction_amount", "transaction_timestamp")]
    best = F.max(F.struct("ingest_timestamp", "transaction_amount", "transaction_timestamp", *rest))
    return (valid.repartition("transaction_id").groupBy("transaction_id").agg(best.alias("b"))
            .select("transaction_id", "b.*")
            .withColumn("currency", clean_upper("currency"))
            .withColumn("location_country", clean_upper("location_country"))
            .select(*CLEAN_COLUMNS))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Valid payments, one row per transaction id (the latest delivery)."""
    return dedup_latest(validate(payments).filter("is_valid").select(*CLEAN_COLUMNS))


def clean_payments_between(payments: DataFrame, start, end) -> DataFrame:
    """Clean payments with transaction_timestamp in [start, end).

    A delivery outside the range can displace one inside it but is never returned, so
    only the columns that decide between deliveries are kept of it: the rest of history
    is shuffled once, as an id, an amount and two times."""
    in_range = (F.col("transaction_timestamp") >= ts_lit(start)) & (F.col("transaction_timestamp") < ts_lit(end))
    deciding = ("transaction_id", "ingest_timestamp", "transaction_amount", "transaction_timestamp")
    valid = validate(payments).filter("is_valid")
    return dedup_latest(valid.select(*[F.col(c) if c in deciding else F.when(in_range, F.col(c)).alias(c) for c in CLEAN_COLUMNS])).filter(in_range)


def quality_report(validated: DataFrame, now) -> DataFrame:
    """Failures per check (zeros included) plus ALL, share of clean rows and freshness."""
    counts = failure_counts(validated, PAYMENT_CHECKS)
    newest = validated.agg(F.max("transaction_timestamp").alias("newest_event"))
    return (counts.crossJoin(newest)
            .select(
                "check_name",
                F.col("failed_rows").cast("long").alias("failed_rows"),
                F.col("total").cast("long").alias("total_rows"),
                F.round(F.try_divide((F.col("total") - F.col("failed_rows")) * F.lit(100.0),
                                     F.col("total").cast("double")), 2).alias("clean_pct"),
                "newest_event",
                F.floor((epoch_micros(ts_lit(now)) - epoch_micros("newest_event")) / F.lit(1e6))
                .cast("long").alias("age_seconds"),
            ))


def route_lateness(payments: DataFrame, on_time_s: float = 45, late_s: float = 300) -> DataFrame:
    """Lateness of each delivery (arrival minus event time) and its route:
    ON_TIME up to ``on_time_s``, LATE up to ``late_s``, else TOO_LATE."""
    lateness = seconds_between(F.col("ingest_timestamp"), F.col("transaction_timestamp"))
    return (payments.withColumn("lateness_seconds", lateness)
            .withColumn("route", F.when(F.col("lateness_seconds") <= on_time_s, "ON_TIME")
                        .when(F.col("lateness_seconds") <= late_s, "LATE")
                        .otherwise("TOO_LATE")))


def advance_pending(queue: DataFrame, now, lag_minutes: float = 5,
                    time_col: str = "ingest_timestamp") -> DataFrame:
    """Next queue state: PENDING rows at or before now − lag become PROCESSED,
    stamped with now; every other row keeps its flag and stamp."""
    now_ts = ts_lit(now)
    cutoff = ts_lit(as_datetime(now) - dt.timedelta(minutes=lag_minutes))
    picked = F.coalesce((F.col("process_flag") == "PENDING") & (F.col(time_col) <= cutoff), F.lit(False))
    return (queue.withColumn("picked", picked)
            .withColumn("process_flag", F.when(F.col("picked"), F.lit("PROCESSED")).otherwise(F.col("process_flag")))
            .withColumn("processed_timestamp", F.when(F.col("picked"), now_ts).otherwise(F.col("processed_timestamp"))))


# ---------------------------------------------------------------- queries

STORE = "clean_payments"  # the stored table of clean payments, if the payment store keeps one next to the raw tables
DEFAULT_NOW = dt.datetime(2024, 4, 1)
QUEUE_NOW = dt.datetime(2024, 3, 31, 18, 0)


def load_clean(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Clean payments: all of them, or those in [start, end).

    With a stored table of clean payments only its partitions of these days are read; else the raw table is cleaned."""
    if file_status(spark, os.path.join(root, STORE)) is not None:
        use_utc(spark)
        clean = spark.read.parquet(os.path.join(root, STORE))
        if start is not None:
            clean = clean.filter((F.col("payment_date") >= date_lit(start)) & (F.col("transaction_timestamp") >= ts_lit(start)))
        if end is not None:
            clean = clean.filter((F.col("payment_date") <= date_lit(end)) & (F.col("transaction_timestamp") < ts_lit(end)))
        return clean.select(*CLEAN_COLUMNS)
    raw = read_table(spark, root, "payment_events")
    if start is None:
        clean = clean_payments(raw)
        return clean if end is None else clean.filter(F.col("transaction_timestamp") < ts_lit(end))
    return clean_payments_between(raw, start, end or dt.datetime(9999, 1, 1))


def run_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate(read_table(spark, root, "payment_events")).select(
        "transaction_id", "ingest_timestamp", "is_valid", "reasons")


def run_dedup(spark: SparkSession, root: str) -> DataFrame:
    return load_clean(spark, root)


def run_quality_report(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    return quality_report(validate(read_table(spark, root, "payment_events")), now)


def run_late_routing(spark: SparkSession, root: str) -> DataFrame:
    return route_lateness(read_table(spark, root, "payment_events")).select(
        "transaction_id", "ingest_timestamp", "lateness_seconds", "route")


def run_queue_advance(spark: SparkSession, root: str, now=QUEUE_NOW, lag_minutes: float = 5) -> DataFrame:
    return advance_pending(read_table(spark, root, "payment_events"), now, lag_minutes).select(
        "transaction_id", "ingest_timestamp", "process_flag", "processed_timestamp", "picked")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CODES = ", ".join(f"'{c}'" for c in ISO_4217)

# A payment row passes every declared check.
VALID_PAYMENT_SQL = f"""(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND account_id IS NOT NULL
  AND transaction_amount IS NOT NULL AND transaction_timestamp IS NOT NULL AND transaction_type IS NOT NULL
  AND channel IS NOT NULL AND transaction_amount BETWEEN 0 AND {MAX_AMOUNT}
  AND (currency IS NULL OR upper(trim(currency)) IN ({_CODES})))"""

# Deliveries equal on the three ordering keys are told apart by the other
# columns, non-NULL values first, as the Spark plan's struct maximum does.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in CLEAN_COLUMNS
                       if c not in ("transaction_id", "ingest_timestamp", "transaction_amount",
                                    "transaction_timestamp"))

# Clean payments as a CTE named ``clean``: the latest valid delivery per id.
CLEAN_PAYMENTS_CTE = f"""clean AS (
  SELECT * EXCLUDE (rn) REPLACE (upper(trim(currency)) AS currency, upper(trim(location_country)) AS location_country)
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY ingest_timestamp DESC, transaction_amount DESC,
                                              transaction_timestamp DESC, {_TIE_BREAK}) AS rn
        FROM payment_events WHERE {VALID_PAYMENT_SQL})
  WHERE rn = 1)"""

VALIDATION_SQL = f"""
SELECT transaction_id, ingest_timestamp, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'MISSING_TRANSACTION_ID' END,
    CASE WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER_ID' END,
    CASE WHEN account_id IS NULL THEN 'MISSING_ACCOUNT_ID' END,
    CASE WHEN transaction_amount IS NULL THEN 'MISSING_AMOUNT' END,
    CASE WHEN transaction_timestamp IS NULL THEN 'MISSING_TIMESTAMP' END,
    CASE WHEN transaction_type IS NULL THEN 'MISSING_TYPE' END,
    CASE WHEN channel IS NULL THEN 'MISSING_CHANNEL' END,
    CASE WHEN transaction_amount < 0 OR transaction_amount > {MAX_AMOUNT} THEN 'AMOUNT_RANGE' END,
    CASE WHEN upper(trim(currency)) NOT IN ({_CODES}) THEN 'BAD_CURRENCY' END], lambda x: x IS NOT NULL) AS reasons
  FROM payment_events)
"""

DEDUP_SQL = f"WITH {CLEAN_PAYMENTS_CTE} SELECT * FROM clean"

LATE_ROUTING_SQL = """
SELECT transaction_id, ingest_timestamp, lateness_seconds,
       CASE WHEN lateness_seconds <= 45 THEN 'ON_TIME' WHEN lateness_seconds <= 300 THEN 'LATE' ELSE 'TOO_LATE' END AS route
FROM (SELECT *, (epoch_us(ingest_timestamp) - epoch_us(transaction_timestamp)) / 1e6 AS lateness_seconds
      FROM payment_events)
"""

QUEUE_ADVANCE_SQL = """
SELECT transaction_id, ingest_timestamp,
       CASE WHEN picked THEN 'PROCESSED' ELSE process_flag END AS process_flag,
       CASE WHEN picked THEN TIMESTAMP '2024-03-31 18:00:00' ELSE processed_timestamp END AS processed_timestamp,
       picked
FROM (SELECT *, coalesce(process_flag = 'PENDING'
                         AND ingest_timestamp <= TIMESTAMP '2024-03-31 17:55:00', false) AS picked
      FROM payment_events)
"""

QUALITY_REPORT_SQL = f"""WITH v AS ({VALIDATION_SQL}),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in PAYMENT_CHECKS)}, 'ALL']) AS check_name),
totals AS (SELECT count(*) AS total_rows, max(transaction_timestamp) AS newest_event
           FROM payment_events)
SELECT n.check_name,
  (SELECT count(*) FROM v WHERE CASE WHEN n.check_name = 'ALL' THEN len(v.reasons) > 0
                                     ELSE list_contains(v.reasons, n.check_name) END) AS failed_rows,
  t.total_rows,
  round(100.0 * (t.total_rows - (SELECT count(*) FROM v WHERE CASE WHEN n.check_name = 'ALL' THEN len(v.reasons) > 0
                                     ELSE list_contains(v.reasons, n.check_name) END)) / nullif(t.total_rows, 0), 2)
    AS clean_pct,
  t.newest_event,
  floor((epoch_us(TIMESTAMP '2024-04-01') - epoch_us(t.newest_event)) / 1e6)::BIGINT AS age_seconds
FROM names n CROSS JOIN totals t"""
