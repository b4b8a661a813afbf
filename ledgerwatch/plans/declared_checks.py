"""Declared checks on the inputs of the sanctions, case, access, threat and behaviour jobs.

Each input is declared once with its checks. All are run in the same way: failing rows go
with their reasons to a quarantine table, and a report tells how clean and how new each
input is. A further input takes one more entry in ``inputs``.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import clean_upper, pct, status_code, ts_lit
from ledgerwatch.operators.quality import Check, enum_check, null_check, range_check, with_reasons
from ledgerwatch.plans import cases, threat
from ledgerwatch.session import run_folder
from ledgerwatch.sources.tables import read_table

DEFAULT_FROM, DEFAULT_TO = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


@dataclass
class Input:
    job: str
    table: str
    rows: DataFrame
    time: str            # the column that tells how new a row is
    checks: list[Check]  # in the order in which they are listed on a failing row


def inputs(spark: SparkSession, root: str, start=DEFAULT_FROM, end=DEFAULT_TO) -> list[Input]:
    """The declared inputs. ``start`` and ``end`` bound the event times of access rows, the end excluded."""
    logs = read_table(spark, root, "security_logs")
    outside = ~((F.col("event_time") >= ts_lit(start)) & (F.col("event_time") < ts_lit(end)))
    return [
        Input("sanctions", "watchlist_entries", read_table(spark, root, "watchlist_entries"), "effective_date", [null_check("entity_name")]),
        Input("sar", "case_files", read_table(spark, root, "case_files"), "last_activity_date",
              [enum_check(status_code("case_status"), cases.STATUSES, "BAD_CASE_STATUS")]),
        Input("access", "security_logs", logs.filter("log_type = 'ACCESS'"), "event_time",
              [null_check("user_id"), null_check("resource_id"), ("TIME_RANGE", F.coalesce(outside, F.lit(False)))]),
        Input("threat", "threat_incidents", read_table(spark, root, "threat_incidents"), "detected_at",
              [enum_check(clean_upper("severity_level"), list(threat.SEVERITY), "BAD_SEVERITY")]),
        Input("threat", "threat_indicators", threat.load_indicators(read_table(spark, root, "feed_payloads")), "first_seen",
              [range_check("confidence_score", 0, 100, "CONFIDENCE_RANGE")]),
        Input("behavior", "security_logs", logs.filter("log_type = 'ACTIVITY'"), "event_time",
              [null_check("user_id"), null_check("activity_type")]),
    ]


def failing_rows(given: Input) -> DataFrame:
    """The rows of an input that fail a check, with all their columns."""
    return with_reasons(given.rows, given.checks).filter("not is_valid").drop("is_valid")


def report(given: Input) -> DataFrame:
    """One row: number of rows, share of clean ones in percent, and the time of the newest."""
    return with_reasons(given.rows, given.checks).agg(
        F.count("*").alias("rows"), pct(F.count_if("is_valid"), F.count("*")).alias("clean_pct"), F.max(given.time).cast("timestamp_ntz").alias("newest"),
    ).select(F.lit(given.job).alias("job"), F.lit(given.table).alias("table_name"), "*")


def checks_job(spark: SparkSession, root: str, start=DEFAULT_FROM, end=DEFAULT_TO, out: str | None = None) -> DataFrame:
    """Check all declared inputs; returns one row per failing row: ``job, table_name, row_id, reasons``.

    Writes below ``out``: ``quarantine/<job>/<table>`` with the failing rows, and ``quality_report``.
    """
    out = out or run_folder(spark, "declared_checks")
    given = inputs(spark, root, start, end)
    found = []
    for one in given:
        path = os.path.join(out, "quarantine", one.job, one.table)
        failing_rows(one).write.mode("overwrite").parquet(path)
        found.append(spark.read.parquet(path).select(F.lit(one.job).alias("job"), F.lit(one.table).alias("table_name"),
                                                     F.col(one.rows.columns[0]).cast("string").alias("row_id"), "reasons"))
    reduce(DataFrame.unionByName, map(report, given)).write.mode("overwrite").parquet(os.path.join(out, "quality_report"))
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECKS_SQL = f"""WITH i AS ({threat.INDICATOR_LOAD_SQL}),
r AS (
  SELECT 'sanctions' AS job, 'watchlist_entries' AS table_name, list_id AS row_id, [CASE WHEN entity_name IS NULL THEN 'MISSING_ENTITY_NAME' END] AS l FROM watchlist_entries
  UNION ALL SELECT 'sar', 'case_files', case_id, [CASE WHEN regexp_replace(upper(trim(case_status)), '\\s+', '_', 'g')
    NOT IN ('OPEN', 'UNDER_REVIEW', 'CLOSED', 'ESCALATED') THEN 'BAD_CASE_STATUS' END] FROM case_files
  UNION ALL SELECT 'access', 'security_logs', CAST(log_id AS VARCHAR), [CASE WHEN user_id IS NULL THEN 'MISSING_USER_ID' END,
    CASE WHEN resource_id IS NULL THEN 'MISSING_RESOURCE_ID' END,
    CASE WHEN event_time < TIMESTAMP '2024-03-01' OR event_time >= TIMESTAMP '2024-04-01' THEN 'TIME_RANGE' END] FROM security_logs WHERE log_type = 'ACCESS'
  UNION ALL SELECT 'threat', 'threat_incidents', incident_id,
    [CASE WHEN upper(trim(severity_level)) NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') THEN 'BAD_SEVERITY' END] FROM threat_incidents
  UNION ALL SELECT 'threat', 'threat_indicators', indicator_id, [CASE WHEN confidence_score NOT BETWEEN 0 AND 100 THEN 'CONFIDENCE_RANGE' END] FROM i
  UNION ALL SELECT 'behavior', 'security_logs', CAST(log_id AS VARCHAR), [CASE WHEN user_id IS NULL THEN 'MISSING_USER_ID' END,
    CASE WHEN activity_type IS NULL THEN 'MISSING_ACTIVITY_TYPE' END] FROM security_logs WHERE log_type = 'ACTIVITY'),
f AS (SELECT job, table_name, row_id, list_filter(l, lambda x: x IS NOT NULL) AS reasons FROM r)
SELECT * FROM f WHERE len(reasons) > 0"""
