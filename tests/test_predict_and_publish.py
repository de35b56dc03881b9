"""Late-delivery model quality on held-out lines, and the published views."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from otiflake.operators import predict
from otiflake.operators.facts import load_facts
from otiflake.operators.marts import line_status
from otiflake.plans import jobs
from otiflake.plans.publish import publish_views
from otiflake.sources.tables import Inputs
from tests.helpers import canonical


def test_risk_model_beats_chance_on_held_out_lines(spark, data_root):
    facts = load_facts(Inputs.read(spark, os.path.join(data_root, "sf0.01")))
    feats = predict.line_features(facts, line_status(facts)).where(F.col("delivered"))
    bucket = F.abs(F.hash("order_id")) % 5
    train, test = feats.where(bucket != 0), feats.where(bucket == 0)
    model = predict.train_risk_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.7


def test_open_lines_are_scored_once_with_probabilities(spark, small_dir):
    out = jobs.predict_late_delivery(spark, small_dir).collect()
    keys = [(r.order_id, r.line_number) for r in out]
    assert len(keys) == len(set(keys)) and keys
    assert all(0.0 <= r.miss_probability <= 1.0 for r in out)


def test_published_views_equal_their_jobs(spark, small_dir, tmp_path):
    facts = load_facts(Inputs.read(spark, small_dir))
    listing = {r.view_name: r.row_count for r in publish_views(spark, facts, str(tmp_path)).collect()}
    assert listing["vw_kpi_otif"] == jobs.daily_otif(spark, small_dir).count()
    assert canonical(spark.table("vw_carrier_performance").collect()) == canonical(
        jobs.carrier_performance(spark, small_dir).collect()
    )
    assert canonical(spark.table("vw_dashboard_daily_metrics").collect()) == canonical(
        jobs.daily_metrics(spark, small_dir).collect()
    )
    assert os.path.isdir(os.path.join(str(tmp_path), "vw_kpi_otif_csv"))
