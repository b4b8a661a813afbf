"""Investigation cases: their history of statuses, deadlines and the payments behind them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, epoch_micros, status_code, ts_lit
from ledgerwatch.plans import payments as pay
from ledgerwatch.plans import sar
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

STATUSES = ["OPEN", "UNDER_REVIEW", "ESCALATED", "CLOSED"]
DAY_US = 86_400 * 1_000_000


def checked_changes(changes: DataFrame, cases: DataFrame) -> DataFrame:
    """The status changes with ``reasons`` for which they can't be used."""
    known = cases.select("case_id", F.lit(True).alias("known"))
    rows = changes.withColumn("new_status", status_code("new_status")).join(known, "case_id", "left")
    return rows.withColumn("reasons", F.array_compact(F.array(
        F.when(F.col("case_id").isNull(), "MISSING_CASE_ID"), F.when(F.col("case_id").isNotNull() & F.col("known").isNull(), "UNKNOWN_CASE"),
        F.when(~F.coalesce(F.col("new_status").isin(STATUSES), F.lit(False)), "BAD_STATUS")))).drop("known")


def status_periods(changes: DataFrame, run_date) -> DataFrame:
    """One row per case and period of one status: ``case_id, status, previous_status, since, until``.

    Changes count up to the end of ``run_date``, where the last period ends; one that
    repeats the status held starts no period. Ties go by ``change_id``.
    """
    end = ts_lit(as_date(run_date) + dt.timedelta(days=1))
    order = Window.partitionBy("case_id").orderBy("changed_at", "change_id")
    held = F.lag("new_status").over(order)
    periods = (changes.filter(F.col("changed_at") < end).withColumn("previous_status", held)
               .filter(~F.col("new_status").eqNullSafe(F.col("previous_status"))))
    until = F.coalesce(F.lead("changed_at").over(order), end)
    return periods.select("case_id", F.col("new_status").alias("status"), "previous_status", F.col("changed_at").alias("since"), until.alias("until"))


def case_state(cases: DataFrame, periods: DataFrame, run_date) -> DataFrame:
    """One row per case: its status at the end of ``run_date``, time in review and whether the filing deadline is breached."""
    reviewed = F.when(F.col("status") == "UNDER_REVIEW", epoch_micros("until") - epoch_micros("since")).otherwise(0)
    # A case may change twice at one instant; the later period of the two lasts longer or ends the list.
    last = F.max(F.struct("since", "until", "status"))
    per = periods.groupBy("case_id").agg(last.alias("last"), F.count("*").alias("status_changes"), F.sum(reviewed).alias("review_us"),
                                         F.max(F.coalesce(F.col("previous_status") == "CLOSED", F.lit(False))).alias("reopened"))
    rows = cases.join(per, "case_id", "left").withColumns({
        "current_status": F.coalesce("last.status", status_code("case_status")), "status_since": F.col("last.since"),
        "regulatory_deadline": F.date_add("created_date", sar.FILING_DAYS)})
    closed = F.coalesce(F.col("current_status") == "CLOSED", F.lit(False))
    breached = F.when(closed, F.coalesce(F.to_date("status_since") > F.col("regulatory_deadline"), F.lit(False))).otherwise(
        F.col("regulatory_deadline") < date_lit(run_date))
    return rows.select("case_id", "customer_id", "current_status", "status_since", F.coalesce("status_changes", F.lit(0)).cast("long").alias("status_changes"),
                       F.coalesce("reopened", F.lit(False)).alias("reopened"), (F.coalesce("review_us", F.lit(0)) / F.lit(float(DAY_US))).alias("review_days"),
                       "regulatory_deadline", breached.alias("deadline_breached"))


def management_job(spark: SparkSession, root: str, run_date=sar.DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """The whole case job for ``run_date``; returns the state of each case.

    Writes below ``out``: unusable changes with their reasons, the status history, and the next
    snapshot of ``case_files``. A rerun replaces these by the same rows.
    """
    out = out or run_folder(spark, "cases")
    cases = read_table(spark, root, "case_files")
    checked = checked_changes(read_table(spark, root, "case_status_changes"), cases)
    sinks.write_snapshot(checked.filter(F.size("reasons") > 0), out, "quarantine")
    history = sinks.write_snapshot(status_periods(checked.filter(F.size("reasons") == 0), run_date), out, "case_status_history")
    state = case_state(cases, spark.read.parquet(history), run_date)
    changed = state.filter("status_changes > 0").select("case_id", "current_status")
    sinks.write_snapshot(sinks.update_from(cases, changed, ["case_id"], {"case_status": F.col("src_current_status")}), out, "case_files")
    return state


def case_evidence(cases: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per flag of a case, with the clean payment that it points at."""
    paid = clean.select("transaction_id", F.col("customer_id").alias("payment_customer_id"), "transaction_amount", "transaction_timestamp", "counterparty_id")
    found = F.when(F.col("payment_customer_id").isNull(), "MISSING").when(F.col("payment_customer_id") == F.col("customer_id"), "MATCHED")
    return (sar.case_flags(cases).join(paid, "transaction_id", "left")
            .select("case_id", "customer_id", "flag_id", "transaction_id", "suspicious_indicator", "flag_date", "investigation_status", "escalation_level",
                    "payment_customer_id", "transaction_amount", "transaction_timestamp", "counterparty_id", found.otherwise("OTHER_CUSTOMER").alias("evidence_status")))


def run_evidence(spark: SparkSession, root: str) -> DataFrame:
    return case_evidence(read_table(spark, root, "case_files"), pay.load_clean(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB), R = 2024-03-31

def _code(column: str) -> str:
    return f"regexp_replace(upper(trim({column})), '\\s+', '_', 'g')"


MANAGEMENT_SQL = f"""WITH c AS (
  SELECT case_id, change_id, changed_at, {_code('new_status')} AS status FROM case_status_changes
  WHERE {_code('new_status')} IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED', 'CLOSED') AND changed_at < TIMESTAMP '2024-04-01'),
p AS (SELECT *, lag(status) OVER (PARTITION BY case_id ORDER BY changed_at, change_id) AS before FROM c
      QUALIFY before IS DISTINCT FROM status),
q AS (SELECT *, coalesce(lead(changed_at) OVER w, TIMESTAMP '2024-04-01') AS until, row_number() OVER w AS n, count(*) OVER (PARTITION BY case_id) AS k
      FROM p WINDOW w AS (PARTITION BY case_id ORDER BY changed_at, change_id)),
g AS (SELECT case_id, count(*) AS k, max(CASE WHEN n = k THEN status END) AS status, max(CASE WHEN n = k THEN changed_at END) AS since,
        bool_or(coalesce(before = 'CLOSED', false)) AS reopened,
        sum(CASE WHEN status = 'UNDER_REVIEW' THEN epoch_us(until) - epoch_us(changed_at) ELSE 0 END) / 86400000000.0 AS days FROM q GROUP BY case_id)
SELECT f.case_id, customer_id, coalesce(g.status, {_code('case_status')}) AS current_status, since AS status_since, coalesce(k, 0) AS status_changes,
  coalesce(reopened, false) AS reopened, coalesce(days, 0) AS review_days, created_date + 60 AS regulatory_deadline,
  CASE WHEN coalesce(g.status, {_code('case_status')}) = 'CLOSED' THEN coalesce(CAST(since AS DATE) > created_date + 60, false)
       ELSE created_date + 60 < DATE '2024-03-31' END AS deadline_breached
FROM case_files f LEFT JOIN g ON g.case_id = f.case_id"""

EVIDENCE_SQL = f"""WITH {pay.CLEAN_PAYMENTS_CTE},
f AS (SELECT case_id, customer_id, unnest(flags) AS x FROM case_files)
SELECT f.case_id, f.customer_id, x.flag_id, x.transaction_id, x.suspicious_indicator, x.flag_date, {_code('x.investigation_status')} AS investigation_status,
  x.escalation_level, p.customer_id AS payment_customer_id, p.transaction_amount, p.transaction_timestamp, p.counterparty_id,
  CASE WHEN p.transaction_id IS NULL THEN 'MISSING' WHEN p.customer_id = f.customer_id THEN 'MATCHED' ELSE 'OTHER_CUSTOMER' END AS evidence_status
FROM f LEFT JOIN clean p ON p.transaction_id = x.transaction_id WHERE x IS NOT NULL"""
