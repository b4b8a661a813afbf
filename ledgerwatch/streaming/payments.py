"""Streaming payment jobs: fraud alerts, velocity windows with late-row
correction, expiring per-customer counters, pattern scoring and risk scoring.

Exactly-once without a transactional table format: every micro-batch writes
its outputs under ``batch_id=<n>`` folders with overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it, and the
stream checkpoint records which batches are done. "First delivery wins" is
kept across batches in keyed state, which holds every transaction id seen.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerwatch.functions.columns import ts_lit
from ledgerwatch.plans import fraud as fr
from ledgerwatch.plans import payments as pay
from ledgerwatch.plans import pattern as pt
from ledgerwatch.plans import scoring as sc
from ledgerwatch.session import keep_state_on_disk, run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import SCHEMAS, file_status, read_table, table_path

FRAUD_WATERMARK, FRAUD_TRIGGER = "30 seconds", "2 minutes"
VELOCITY_WATERMARK, VELOCITY_TRIGGER = "45 seconds", "3 minutes"
PATTERN_TRIGGER = "4 minutes"
RISK_WATERMARK, RISK_TRIGGER = "30 seconds", "5 minutes"
COUNTER_TTL = "INTERVAL 86400 SECONDS"


def payment_stream(spark: SparkSession, root: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, event_time: str = "transaction_timestamp",
                   watermark: str = FRAUD_WATERMARK, **options) -> DataFrame:
    """Payment rows as a stream with the declared schema, from the folder of the
    raw table (or a Kafka topic), with an event-time watermark."""
    if fmt == "kafka":
        from ledgerwatch.sources.tables import read_event_stream
        stream = read_event_stream(spark, root, "payment_events", "kafka", **options)
    else:
        reader = spark.readStream.schema(SCHEMAS["payment_events"]).format(fmt)
        path = table_path(spark, root, "payment_events")
        status = file_status(spark, path)
        if status is not None and not status.isDirectory():
            # A stream reads folders; a table of one file is picked from its folder by name.
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = root
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.load(path)
    # Watermarks need a zoned timestamp; wall-clock values are read as UTC.
    return (stream.withColumn("event_ts", F.col(event_time).cast("timestamp"))
            .withWatermark("event_ts", watermark))


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def first_deliveries(payments: DataFrame) -> DataFrame:
    """The stream-clean rows of a payment stream, for update mode: of each transaction
    id the valid row that came first (earliest micro-batch, then smallest ingest time,
    then larger amount), once, in the batch it came with.

    Keyed state holds that row, so a batch looks up only its own ids, and an id counts as
    seen however late it comes again. All rows of a micro-batch carry the same current
    time, also when it is replayed, which tells ids of this batch from earlier ones. They
    are shuffled before they are sorted by id, so that no task sorts its whole share of the files."""
    valid = pay.validate(payments).filter("is_valid").select(*pay.CLEAN_COLUMNS, F.current_timestamp().alias("arrived"))
    rest = [c for c in pay.CLEAN_COLUMNS if c not in ("transaction_id", "ingest_timestamp", "transaction_amount")]
    first = F.min(F.struct("arrived", "ingest_timestamp", (-F.col("transaction_amount")).alias("neg_amount"), *rest))
    return (valid.repartition("transaction_id").groupBy("transaction_id").agg(first.alias("b"), F.max("arrived").alias("last"))
            .filter(F.col("b.arrived") == F.col("last"))
            .select("transaction_id", "b.ingest_timestamp", (-F.col("b.neg_amount")).alias("transaction_amount"),
                    *[F.col(f"b.{c}") for c in rest])
            .withColumn("currency", F.upper(F.trim("currency")))
            .withColumn("location_country", F.upper(F.trim("location_country")))
            .select(*pay.CLEAN_COLUMNS))


def start_clean(spark: SparkSession, root: str, out: str, name: str, watermark: str, trigger: str | None = None,
                max_files_per_trigger: int | None = None, then: Callable[[DataFrame, int], None] | None = None):
    """Stream first deliveries into the table ``stream_clean`` below ``out``, and call
    ``then`` with the new rows and number of each batch. Invalid rows go to ``quarantine``."""
    keep_state_on_disk(spark)
    stream = payment_stream(spark, root, max_files_per_trigger=max_files_per_trigger, watermark=watermark)
    start_side_table(pay.validate(stream.drop("event_ts")).filter("not is_valid"), out, "quarantine", trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(out, "stream_clean", batch_id)
        batch.write.mode("overwrite").parquet(path)
        if then:
            then(spark.read.parquet(path), batch_id)

    writer = (first_deliveries(stream).writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", os.path.join(out, "checkpoint", name)))
    return _run(writer, trigger)


def start_side_table(rows: DataFrame, out: str, name: str, trigger: str | None = None):
    """Append the rows of a stream to table ``name`` below ``out``."""
    writer = (rows.writeStream.format("parquet").option("path", os.path.join(out, name))
              .option("checkpointLocation", os.path.join(out, "checkpoint", name)))
    return _run(writer, trigger)


def _run(stream_writer, trigger: str | None):
    writer = stream_writer.trigger(availableNow=True) if trigger is None else \
        stream_writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- fraud

def start_fraud_alerts(spark: SparkSession, root: str, out: str, trigger: str | None = None,
                       max_files_per_trigger: int | None = None):
    """Fraud rules on the payment stream; alerts appended per batch, partitioned
    by alert_date and severity_level. ``trigger=None`` drains what is there."""
    customers = read_table(spark, root, "bank_customers")

    def alert(clean: DataFrame, batch_id: int) -> None:
        alerts = fr.alerts_from_hits(fr.rule_hits(clean, customers))
        (alerts.hint("rebalance", "alert_date", "severity_level").write.mode("overwrite")
         .partitionBy("alert_date", "severity_level").parquet(_batch_path(out, "alerts", batch_id)))

    return start_clean(spark, root, out, "fraud", FRAUD_WATERMARK, trigger, max_files_per_trigger, alert)


ALERT_COLUMNS = ["alert_id", "transaction_id", "customer_id", "alert_timestamp", "alert_date", "fraud_score",
                 "severity_level", "triggered_rules", "transaction_amount", "merchant_id", "alert_status"]


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    found = sinks.read_if_exists(spark, os.path.join(out, "alerts"))
    if found is None:
        empty = spark.createDataFrame([], SCHEMAS["payment_events"])
        customers = spark.createDataFrame([], SCHEMAS["bank_customers"])
        return fr.alerts_from_hits(fr.rule_hits(empty, customers))
    return found.select(*ALERT_COLUMNS)


def run_stream_fraud_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_fraud")
    start_fraud_alerts(spark, root, out)
    return read_alerts(spark, out)


def fraud_detection_job(spark: SparkSession, root: str, out: str | None = None, now=pay.QUEUE_NOW,
                        trigger: str | None = None) -> DataFrame:
    """The whole fraud job: stream alerts, daily run metrics per alert date, and
    the next queue state (lag 5 minutes)."""
    out = out or run_folder(spark, "fraud")
    query = start_fraud_alerts(spark, root, out, trigger)
    if trigger is not None:
        return query
    alerts = read_alerts(spark, out)
    metrics = (alerts.groupBy(F.col("alert_date").alias("process_date"))
               .agg(F.count(F.lit(1)).alias("total_alerts"), F.count_if(F.col("fraud_score") >= 0.8)
                    .alias("high_score_alerts")))
    sinks.write_daily(metrics, os.path.join(out, "fraud_run_metrics"))
    queue = pay.advance_pending(read_table(spark, root, "payment_events"), now, 5)
    sinks.write_snapshot(queue, out, "payment_queue_next")
    return alerts


# ---------------------------------------------------------------- velocity

VELOCITY_KEYS = ["customer_id", "time_window_minutes", "window_start"]
VELOCITY_PARTITIONS = ["analysis_date", "velocity_risk_level"]
PAYMENTS_PER_TASK = 50_000  # each is expanded once per window size


def start_velocity(spark: SparkSession, root: str, out: str, baselines: DataFrame,
                   trigger: str | None = None, max_files_per_trigger: int | None = None):
    """Velocity windows on the stream. Each batch's stream-clean rows are kept;
    the windows they touch (late rows included) are recomputed from all kept rows
    and replace the earlier version of those windows."""
    baselines = baselines.persist()

    def correct(this: DataFrame, batch_id: int) -> None:
        span = this.agg(F.min("transaction_timestamp").alias("lo"), F.max("transaction_timestamp").alias("hi")).first()
        if span["lo"] is None:
            return
        # Only the touched customers' rows of the touched days can change a window
        # (the widest window is one day, aligned to midnight).
        first_day = span["lo"].replace(hour=0, minute=0, second=0, microsecond=0)
        last_day = span["hi"].replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
        kept = (spark.read.parquet(os.path.join(out, "stream_clean")).filter(F.col("batch_id") <= batch_id)
                .filter((F.col("transaction_timestamp") >= ts_lit(first_day))
                        & (F.col("transaction_timestamp") < ts_lit(last_day))))
        tasks = math.ceil(kept.count() / PAYMENTS_PER_TASK)
        if not kept.filter(F.col("batch_id") < batch_id).isEmpty():
            kept = kept.join(this.select("customer_id").distinct(), "customer_id", "left_semi")
        seen = {"touched": F.max(F.col("batch_id") == batch_id), "corrects": F.max(F.col("batch_id") < batch_id)}
        windows = fr.velocity_windows(kept, tasks=tasks, more=seen).filter("touched")
        # Slices of customers, so that the tasks that write a large day stay as small.
        slices = math.ceil(tasks / (last_day - first_day).days)
        (fr.velocity_scores(windows, baselines, "corrects")
         .repartition(tasks, *VELOCITY_PARTITIONS, F.pmod(F.xxhash64("customer_id"), F.lit(slices))).write.mode("overwrite")
         .partitionBy(*VELOCITY_PARTITIONS).parquet(_batch_path(out, "window_versions", batch_id)))

    late = pay.route_lateness(payment_stream(spark, root, max_files_per_trigger=max_files_per_trigger).drop("event_ts"))
    start_side_table(late.filter("route = 'TOO_LATE'"), out, "too_late", trigger)
    return start_clean(spark, root, out, "velocity", VELOCITY_WATERMARK, trigger, max_files_per_trigger, correct)


def read_velocity(spark: SparkSession, out: str) -> DataFrame:
    """Latest version of every window. Only windows that a later batch corrected have others."""
    versions = spark.read.parquet(os.path.join(out, "window_versions"))
    columns = [c for c in versions.columns if c not in (*VELOCITY_KEYS, *VELOCITY_PARTITIONS, "batch_id", "corrects")]
    corrections = versions.filter("corrects")
    if not corrections.isEmpty():
        latest = corrections.groupBy(*VELOCITY_KEYS).agg(F.max("batch_id").alias("latest"))
        versions = versions.join(latest, VELOCITY_KEYS, "left").filter("latest is null or batch_id = latest")
    return versions.select(*VELOCITY_KEYS, *VELOCITY_PARTITIONS, *columns)


def run_stream_velocity(spark: SparkSession, root: str, day=fr.DEFAULT_DAY, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_velocity")
    baselines = fr.velocity_baselines(pay.load_clean(spark, root), day)
    start_velocity(spark, root, out, baselines)
    return read_velocity(spark, out)


# ---------------------------------------------------------------- counters

COUNTER_DAYS = ("customer_id string, day date, first_event timestamp_ntz, last_event timestamp_ntz, "
                "transaction_count long, total_amount decimal(38,2)")


def counter_days(payments: DataFrame) -> DataFrame:
    """Payments per clean batch, customer and UTC day. Payments of one day are never
    more than the expiry apart, so each day belongs to one counter as a whole, and days
    can be merged without their ids."""
    return (payments.groupBy("batch_id", "customer_id", F.to_date("transaction_timestamp").alias("day"))
            .agg(F.min("transaction_timestamp").alias("first_event"), F.max("transaction_timestamp").alias("last_event"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("transaction_amount").cast("decimal(38,2)").alias("total_amount")))


def start_first_deliveries(spark: SparkSession, root: str, out: str, trigger: str | None = None,
                           max_files_per_trigger: int | None = None):
    """Stream the payment deliveries into the stream-clean table (first delivery
    of each id) below ``out``, for streams that read it."""
    return start_clean(spark, root, out, "stream_clean", FRAUD_WATERMARK, trigger, max_files_per_trigger)


def follow_clean(spark: SparkSession, out: str, name: str, build: Callable[[DataFrame], DataFrame],
                 partitions: tuple[str, ...] = (), trigger: str | None = None):
    """Keep table ``name`` in step with the stream-clean table, both below ``out``.

    New files only tell which clean batches changed. ``build`` gets all rows of these
    batches with their ``batch_id``, and its result replaces what they gave before, so
    nothing counts twice after a failure, and no payment is too late."""
    path = os.path.join(out, "stream_clean")
    schema = StructType([*SCHEMAS["payment_events"].fields, StructField("batch_id", IntegerType())])

    def process(batch: DataFrame, _: int) -> None:
        changed = [r.batch_id for r in batch.select("batch_id").distinct().collect()]
        if changed:
            rows = spark.read.schema(schema).parquet(path).filter(F.col("batch_id").isin(changed))
            (build(rows).hint("rebalance", "batch_id", *partitions).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions)
             .parquet(os.path.join(out, name)))

    writer = (spark.readStream.schema(schema).parquet(path).writeStream.foreachBatch(process)
              .option("checkpointLocation", os.path.join(out, "checkpoint", name)))
    return _run(writer, trigger)


def start_counters(spark: SparkSession, out: str, trigger: str | None = None):
    """Per-customer sums by day over the stream-clean table below ``out`` (new files
    as they land), from which ``read_counters`` puts the counters together."""
    return follow_clean(spark, out, "counter_days", counter_days, trigger=trigger)


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """Live counters: each customer's payments since the last gap of more than the expiry,
    if the last one lies within the expiry of the newest payment seen."""
    found = sinks.read_if_exists(spark, os.path.join(out, "counter_days"))
    found = spark.createDataFrame([], COUNTER_DAYS) if found is None else found
    days = found.groupBy("customer_id", "day").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.sum("transaction_count").alias("transaction_count"), F.sum("total_amount").alias("total_amount"))
    customer = Window.partitionBy("customer_id")
    before = F.lag("last_event").over(customer.orderBy("day"))
    opened = F.when(before.isNull() | (F.col("first_event") > before + F.expr(COUNTER_TTL)), F.col("first_event"))
    current = (days.withColumn("opened", opened).withColumn("counter_start", F.max("opened").over(customer))
               .filter(F.col("first_event") >= F.col("counter_start"))
               .groupBy("customer_id", "counter_start")
               .agg(F.max("last_event").alias("last_event"), F.sum("transaction_count").alias("transaction_count"),
                    F.sum("total_amount").cast("decimal(15,2)").alias("total_amount")))
    newest = found.agg(F.max("last_event").alias("newest"))
    return (current.crossJoin(newest).filter(F.col("last_event") >= F.col("newest") - F.expr(COUNTER_TTL))
            .drop("newest"))


def run_velocity_counters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "velocity_counters")
    start_first_deliveries(spark, root, out)
    start_counters(spark, out)
    return read_counters(spark, out)


def velocity_check_job(spark: SparkSession, root: str, day=fr.DEFAULT_DAY, out: str | None = None,
                       now=pay.QUEUE_NOW) -> DataFrame:
    """The whole velocity job: baselines, streamed windows with late-row
    correction, lateness routing, expiring counters, run metrics and the queue."""
    out = out or run_folder(spark, "velocity")
    baselines_path = sinks.write_snapshot(fr.velocity_baselines(pay.load_clean(spark, root), day), out, "baselines")
    start_velocity(spark, root, out, spark.read.parquet(baselines_path))
    start_counters(spark, out)
    rows = read_velocity(spark, out)
    metrics = rows.groupBy(F.col("analysis_date").alias("process_date")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if("velocity_breach_flag").alias("breach_rows"))
    sinks.write_daily(metrics, os.path.join(out, "velocity_run_metrics"))
    sinks.write_snapshot(pay.advance_pending(read_table(spark, root, "payment_events"), now, 2), out,
                         "payment_queue_next")
    return rows


# ---------------------------------------------------------------- patterns and risk

def start_patterns(spark: SparkSession, out: str, predictions: DataFrame, trigger: str | None = None):
    """Score each payment of the stream-clean table below ``out`` with its customer's
    current model output.

    A customer without model output, as one without payments in the feature window, has
    no scores: pattern type ``UNKNOWN``, confidence 0 and model version ``none``."""
    static = predictions.select("customer_id", "model_version", "fraud_probability", "anomaly_score",
                                "confidence_score", "risk_factors", "pattern_type")

    def score(clean: DataFrame) -> DataFrame:
        return (clean.join(static, "customer_id", "left")
                .select("batch_id", F.concat(F.lit("PP-"), F.sha2("transaction_id", 256).substr(1, 24)).alias("prediction_id"),
                        "customer_id", "transaction_id", F.col("transaction_timestamp").alias("prediction_timestamp"),
                        F.to_date("transaction_timestamp").alias("prediction_date"),
                        F.coalesce("model_version", F.lit("none")).alias("model_version"), "fraud_probability",
                        F.coalesce("pattern_type", F.lit("UNKNOWN")).alias("pattern_type"),
                        F.coalesce("confidence_score", F.lit(0.0)).alias("confidence_score"), "anomaly_score",
                        F.coalesce("risk_factors", F.array().cast("array<string>")).alias("risk_factors")))

    return follow_clean(spark, out, "stream_predictions", score, ("prediction_date", "model_version"), trigger)


def run_stream_patterns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_patterns")
    run = pt._run(spark, root)
    path = sinks.write_snapshot(run.predictions(), out, "predictions")
    start_first_deliveries(spark, root, out)
    start_patterns(spark, out, spark.read.parquet(path))
    return spark.read.parquet(os.path.join(out, "stream_predictions")).drop("batch_id")


def start_risk_scores(spark: SparkSession, insights_path: str, out: str, logistic: DataFrame, day,
                      trigger: str | None = None, now=sc.MESSAGE_NOW):
    """Blend risk on the stream of model insights; each batch writes scores and
    the high-risk messages (two sinks) under its batch id."""
    schema = spark.read.parquet(insights_path).schema
    stream = (spark.readStream.schema(schema).parquet(insights_path)
              .withColumn("event_ts", F.col("prediction_date").cast("timestamp"))
              .withWatermark("event_ts", RISK_WATERMARK).drop("event_ts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        scores = sc.blend_risk(batch, logistic, day)
        scores.write.mode("overwrite").partitionBy("scoring_date", "risk_category") \
            .parquet(_batch_path(out, "risk_scores", batch_id))
        sc.high_risk_messages(scores, day, now).write.mode("overwrite") \
            .json(_batch_path(out, "high_risk_messages", batch_id))

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", os.path.join(out, "checkpoint", "risk")))
    return _run(writer, trigger)


def run_stream_risk_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_risk")
    run = pt._run(spark, root)
    insights = sinks.write_snapshot(run.predictions(), out, "insights")
    logistic = pt.logistic_scores(run.scaled, run.labels).persist()
    start_risk_scores(spark, insights, out, logistic, run.as_of.date())
    return spark.read.parquet(os.path.join(out, "risk_scores")).drop("batch_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIRST_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in pay.CLEAN_COLUMNS
                             if c not in ("transaction_id", "ingest_timestamp", "transaction_amount"))

# Stream-clean payments as a CTE named ``clean``: the first valid delivery of each id.
STREAM_CLEAN_CTE = f"""clean AS (
  SELECT * EXCLUDE (rn) REPLACE (upper(trim(currency)) AS currency, upper(trim(location_country)) AS location_country)
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY ingest_timestamp ASC, transaction_amount DESC, {_FIRST_TIE_BREAK}) AS rn
        FROM payment_events WHERE {pay.VALID_PAYMENT_SQL})
  WHERE rn = 1)"""

STREAM_FRAUD_ALERTS_SQL = fr.ALERTS_SQL.replace(pay.CLEAN_PAYMENTS_CTE, STREAM_CLEAN_CTE, 1)

# Windows of every day over the stream-clean rows, scored against baselines from the batch history.
STREAM_VELOCITY_SQL = fr.VELOCITY_SCORES_SQL.replace(
    "hist AS (SELECT * FROM clean WHERE", "hist AS (SELECT * FROM batch_clean WHERE", 1).replace(
    "FROM clean, (SELECT unnest([5, 15, 30, 60, 120, 1440]) AS w)\n"
    "  WHERE transaction_timestamp >= TIMESTAMP '2024-03-31' AND transaction_timestamp < TIMESTAMP '2024-04-01'",
    "FROM clean, (SELECT unnest([5, 15, 30, 60, 120, 1440]) AS w)", 1).replace(
    pay.CLEAN_PAYMENTS_CTE,
    pay.CLEAN_PAYMENTS_CTE.replace("clean AS (", "batch_clean AS (", 1) + ",\n" + STREAM_CLEAN_CTE, 1)

VELOCITY_COUNTERS_SQL = f"""WITH {STREAM_CLEAN_CTE},
o AS (SELECT customer_id, transaction_id, transaction_timestamp AS t, transaction_amount AS a,
        lag(transaction_timestamp) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id) AS pt
      FROM clean),
g AS (SELECT *, sum(CASE WHEN pt IS NULL OR epoch_us(t) - epoch_us(pt) > 86400000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY customer_id ORDER BY t, transaction_id ROWS UNBOUNDED PRECEDING) AS grp FROM o),
c AS (SELECT customer_id, grp, min(t) AS counter_start, max(t) AS last_event, count(*) AS transaction_count,
        CAST(sum(a) AS DECIMAL(15,2)) AS total_amount FROM g GROUP BY customer_id, grp),
latest AS (SELECT * FROM c QUALIFY grp = max(grp) OVER (PARTITION BY customer_id))
SELECT customer_id, counter_start, last_event, transaction_count, total_amount FROM latest
WHERE last_event >= (SELECT max(transaction_timestamp) FROM clean) - INTERVAL 86400 SECOND"""
