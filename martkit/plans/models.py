"""Learned and threshold-based reports: go-live slip, incident priority, UAT pass rate.

The two models are Spark ML pipelines trained on a deterministic hash split of the
rows (80% train, 20% held out); every row gets a prediction and its split, so the
held-out error can be read straight from the output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import milestones as ms
from martkit.plans import delivery, incidents, sheets, testing
from martkit.sources.tables import input_table

HOLDOUT_PERCENT = 20
SEED = 17


def hash_split(key) -> F.Column:
    """``test`` for a stable fifth of the keys, ``train`` for the rest."""
    bucket = F.pmod(F.xxhash64(key), F.lit(100))
    return F.when(bucket < HOLDOUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def _days(end: str, start: str) -> F.Column:
    return ms.lead_days(ms.as_date(F.col(end)), ms.as_date(F.col(start))).cast("double")


# ---------------------------------------------------------------------------
# Go-live slip
# ---------------------------------------------------------------------------

SLIP_CATEGORIES = ["solid_complexity_level", "stage", "practice_id", "region_id", "project_record_type", "StageName"]
SLIP_NUMBERS = [
    "planned_hours_d", "order_value", "order_lines", "pla_slip", "htd_slip", "uat_slip",
    "plan_htd_to_uat", "plan_uat_to_gld", "order_to_start",
]


def slip_features(project: DataFrame, opportunity: DataFrame, project_order: DataFrame, exchange_rate: DataFrame) -> DataFrame:
    """One row per project: attributes, earlier milestone slips and the go-live slip."""
    orders = delivery.order_values_per_line(project, project_order, exchange_rate).select(
        F.col("project_id").alias("o_project_id"),
        F.col("net_value").cast("double").alias("order_value"),
        F.col("line_count").cast("double").alias("order_lines"),
    )
    opp = opportunity.select("OpportunityID", "StageName", "Expected_Order_Date")
    p = project.join(opp, project["opportunity_id"] == opp["OpportunityID"], "left").join(
        orders, project["project_id"] == orders["o_project_id"], "left"
    )
    return p.select(
        "project_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in SLIP_CATEGORIES],
        F.col("planned_hours").cast("double").alias("planned_hours_d"),
        "order_value",
        "order_lines",
        _days("actual_pla_date", "planned_pla_date").alias("pla_slip"),
        _days("actual_htd_date", "planned_htd_date").alias("htd_slip"),
        _days("actual_uat_date", "planned_uat_date").alias("uat_slip"),
        _days("planned_uat_date", "planned_htd_date").alias("plan_htd_to_uat"),
        _days("planned_gld_date", "planned_uat_date").alias("plan_uat_to_gld"),
        _days("start_date", "Expected_Order_Date").alias("order_to_start"),
        _days("actual_gld_date", "planned_gld_date").alias("gld_slip_days"),
    )


def milestone_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted go-live slip in days for every project, with the held-out split.

    Ridge regression over one-hot complexity, stage, practice, region, record type
    and opportunity stage, and over planned hours, order size, the slips of earlier
    milestones and planned gaps (a missing number reads as 0 with a flag beside
    it). The penalty keeps predictions near the mean where the attributes carry
    little signal. Trained on projects with a known slip in the ``train`` split.
    """
    inputs = [input_table(spark, data_dir, n) for n in ("project", "opportunity", "project_order", "exchange_rate")]
    rows = slip_features(*inputs).withColumn("split", hash_split(F.col("project_id")))
    rows = rows.select(
        "*", *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in SLIP_NUMBERS]
    ).na.fill(0.0, SLIP_NUMBERS)
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in SLIP_CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in SLIP_CATEGORIES], outputCols=[f"{c}_oh" for c in SLIP_CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in SLIP_CATEGORIES] + SLIP_NUMBERS + [f"{c}_missing" for c in SLIP_NUMBERS],
        outputCol="features",
    )
    model = LinearRegression(labelCol="gld_slip_days", featuresCol="features", regParam=50.0, elasticNetParam=0.0)
    train = rows.where((F.col("split") == "train") & F.col("gld_slip_days").isNotNull())
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(train)
    return fitted.transform(rows).select(
        "project_id",
        "split",
        F.col("gld_slip_days").cast("int").alias("gld_slip_days"),
        F.col("prediction").alias("predicted_slip_days"),
    )


# ---------------------------------------------------------------------------
# Incident priority
# ---------------------------------------------------------------------------


def incident_priority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted priority of every incident, from its newest row, with the held-out split.

    Multinomial logistic regression over TF-IDF of the close notes (whole text,
    hashed to 2^14 features; letters of any alphabet belong to words) and the hashed
    contact type and company.
    """
    rows = incidents.incident_latest_per_key(spark, data_dir).select(
        incidents.KEY,
        "priority",
        F.coalesce("close_notes", F.lit("")).alias("notes"),
        F.coalesce("contact_type", F.lit("(none)")).alias("contact_type"),
        F.coalesce("company", F.lit("(none)")).alias("company"),
    ).withColumn("split", hash_split(F.col(incidents.KEY)))
    label = StringIndexer(inputCol="priority", outputCol="label", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol="notes", outputCol="tokens", pattern=r"(?U)\W+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        FeatureHasher(inputCols=["contact_type", "company"], outputCol="origin", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tfidf", "origin"], outputCol="features"),
    ]
    train = rows.where((F.col("split") == "train") & F.col("priority").isNotNull())
    label_model = label.fit(train)
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=30, regParam=3.0, family="multinomial"
    )
    fitted = Pipeline(stages=[*stages, classifier]).fit(label_model.transform(train))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_priority", labels=label_model.labels)
    scored = to_text.transform(fitted.transform(rows))
    return scored.select(
        incidents.KEY,
        "split",
        "priority",
        "predicted_priority",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


# ---------------------------------------------------------------------------
# UAT pass rate against the threshold in force
# ---------------------------------------------------------------------------


def uat_pass_rate_vs_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapped project's test pass rate against the UAT pass-rate threshold.

    The pass rate is the share of executed items of the project's API test project
    whose result is exactly ``Passed``, in percent. The threshold is ``uat_pass_rate``
    of the row in force (the last row of the newest accepted threshold file), the test
    project that of the project's latest mapping; a
    project breaches when its rate is below it. Without a threshold or executed
    items the flag is NULL.
    """
    mappings = (
        sheets.account_mapping_latest(spark, data_dir)
        .where(F.col("test_project_id").isNotNull())
        .select("psa_project_id", F.col("test_project_id").cast("bigint").alias("test_project_id"))
    )
    fact = testing.crawl_from(spark, data_dir).fact
    rates = fact.groupBy(F.col("project_id").alias("test_project_id")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("execution_result") == "Passed", 1)).alias("passed"),
    )
    in_force = sheets.kpi_thresholds_latest(spark, data_dir).select("uat_pass_rate").first()
    threshold = in_force.uat_pass_rate if in_force is not None else None
    joined = mappings.join(rates, "test_project_id", "left")
    rate = F.when(F.col("items") > 0, F.col("passed") * F.lit(100.0) / F.col("items"))
    limit = F.lit(threshold).cast("int")
    return joined.select(
        "psa_project_id",
        "test_project_id",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
        rate.alias("pass_rate_percent"),
        limit.alias("threshold_percent"),
        F.when(rate.isNotNull() & limit.isNotNull(), rate < limit).alias("breach"),
    )
