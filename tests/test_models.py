"""Held-out quality of the two models and the UAT pass-rate report."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.plans import models, sheets, testing


def test_delay_model_holds_out_as_well_as_the_mean(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    out = models.milestone_delay_model(spark, data_dir).cache()
    assert out.count() == spark.read.parquet(f"{data_dir}/project.parquet").count()
    mean = out.where("split = 'train' and gld_slip_days is not null").agg(F.avg("gld_slip_days")).first()[0]
    held = out.where("split = 'test' and gld_slip_days is not null")
    r = held.agg(
        F.sqrt(F.avg((F.col("predicted_slip_days") - F.col("gld_slip_days")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("gld_slip_days")) ** 2)).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 100
    # the slips in these tables carry little signal: the model must not do worse than the mean
    assert r.model <= 1.05 * r.mean


def test_priority_model_holds_out_as_well_as_the_majority(spark, data_root):
    out = models.incident_priority_model(spark, f"{data_root}/sf0.1").cache()
    held = out.where("split = 'test' and priority is not null")
    accuracy = held.agg(F.avg((F.col("priority") == F.col("predicted_priority")).cast("double"))).first()[0]
    majority = held.groupBy("priority").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy >= 0.95 * majority
    assert out.where("confidence is null or confidence <= 0 or confidence > 1").count() == 0


def test_uat_pass_rate_matches_fact(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    out = {(r.psa_project_id, r.test_project_id): r for r in models.uat_pass_rate_vs_threshold(spark, data_dir).collect()}
    fact = testing.crawl_from(spark, data_dir).fact.collect()
    threshold_row = sheets.kpi_thresholds_latest(spark, data_dir).first()
    threshold = threshold_row.uat_pass_rate if threshold_row else None
    for (psa, test_project), r in out.items():
        items = [f for f in fact if f.project_id == test_project]
        passed = sum(1 for f in items if f.execution_result == "Passed")
        assert (r.items, r.passed) == (len(items), passed)
        if items and threshold is not None:
            assert r.breach == (100.0 * passed / len(items) < threshold)
        else:
            assert r.breach is None
