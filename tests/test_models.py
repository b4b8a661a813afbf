"""Model quality on held-out customers (ids ending in 8 or 9), trained on the
rest: the area under the ROC curve of each fraud score is at least 0.6."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerwatch.plans import fraud, pattern, scoring
from tests.conftest import normalized


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return pattern._run(spark, os.path.join(data_dir, "sf0.1"))


def _auc(df, score: str) -> float:
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score, metricName="areaUnderROC")
    return evaluator.evaluate(df.withColumn("label", F.col("label").cast("double")))


def test_classifier_auc_on_held_out_customers(run):
    held_out = run.classifiers.join(run.labels, "customer_id").filter(~pattern._is_training())
    assert held_out.filter("label = 1").count() > 0
    assert _auc(held_out, "forest_score") >= 0.6
    assert _auc(held_out, "boosted_score") >= 0.6


def test_logistic_auc_on_held_out_customers(run):
    scores = pattern.logistic_scores(run.scaled, run.labels).join(run.labels, "customer_id") \
        .filter(~pattern._is_training())
    assert _auc(scores, "logistic_score") >= 0.6


def test_feature_importances_sum_to_one(run):
    shares = run.classifiers.select("feature_importance").first()[0]
    assert set(shares) == set(pattern.FEATURES)
    assert abs(sum(shares.values()) - 1.0) < 1e-6


def test_risk_blend_follows_its_formula(run):
    rows = scoring.build_risk_scores(run).collect()
    for r in rows:
        c = r.component_scores
        expected = 0.5 * c["ensemble"] + 0.3 * c["gradient_boosting"] + 0.2 * c["logistic_regression"]
        assert abs(r.final_risk_score - expected) < 1e-9


def test_scoring_job_monitors_the_whole_day(spark, data_dir):
    out, root = tempfile.mkdtemp(prefix="scoring-"), f"{data_dir}/sf0.001"
    scoring.scoring_job(spark, root, out=out)
    want = normalized(fraud.run_rate_monitors(spark, root, scoring.DEFAULT_DAY).collect())
    assert want and normalized(spark.read.parquet(f"{out}/rate_monitors").collect()) == want


def test_importances_sum_to_one_where_labels_are_alike(spark, run):
    alike = run.labels.withColumn("label", F.lit(0))
    got = pattern.classifier_scores(run.scaled, alike).first()
    assert abs(sum(got.feature_importance.values()) - 1) < 1e-9 and got.forest_score == 0
