"""A learned credit model to stand in for the formula scorer.

A linear regression of the stored credit score on income and loan amount is
fitted with Spark MLlib (distributed, one pass of summary statistics per
iteration) on the customers that already have a score.  Customers are split
into training and held-out rows by a hash of their id, so the split does not
depend on partitioning or row order.  The fitted pipeline scores applicants on
the executors like any other DataFrame transformation and yields the same
(user_id, credit_score, grade) rows as the formula scorer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.credit import SCORE_CAP, credit_grade
from ovenbird.sources.tables import load_table

FEATURES = ["income", "loan_amt"]


def held_out(user_id: str = "user_id", seed: int = 42, test_percent: int = 20):
    """True for rows in the held-out share, chosen by a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(user_id)), F.lit(100)) < test_percent


def training_rows(customers: DataFrame) -> DataFrame:
    """Customers with a stored score and both features present."""
    present = F.col("credit_score").isNotNull()
    for c in FEATURES:
        present = present & F.col(c).isNotNull()
    return customers.where(present).select(
        "user_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col("credit_score").cast("double").alias("label"), "grade")


def fit_credit_model(customers: DataFrame, seed: int = 42, test_percent: int = 20,
                     path: str | None = None) -> PipelineModel:
    """Fit the model on the training share; save it to ``path`` when given."""
    rows = training_rows(customers).where(~held_out(seed=seed, test_percent=test_percent))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                         elasticNetParam=0.0, maxIter=50),
    ])
    model = pipeline.fit(rows)
    if path:
        model.write().overwrite().save(path)
    return model


def score_with_fitted_model(model: PipelineModel, applicants: DataFrame) -> DataFrame:
    """(user_id, credit_score, grade) for applicants with both features, capped at 990."""
    rows = applicants.where(F.col("income").isNotNull() & F.col("loan_amt").isNotNull()).select(
        "user_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    scored = model.transform(rows).select(
        "user_id", F.least(F.round("prediction"), F.lit(float(SCORE_CAP))).cast("int")
        .alias("credit_score"))
    return scored.withColumn("grade", credit_grade("credit_score"))


def predictions(model: PipelineModel, customers: DataFrame, seed: int = 42,
                test_percent: int = 20) -> DataFrame:
    """Stored and predicted score and grade for every scored customer, with its split."""
    rows = training_rows(customers).withColumn(
        "split", F.when(held_out(seed=seed, test_percent=test_percent), "test").otherwise("train"))
    scored = model.transform(rows).select(
        "user_id", "split", F.col("label").cast("int").alias("credit_score"),
        F.least(F.round("prediction"), F.lit(float(SCORE_CAP))).cast("int")
        .alias("predicted_score"), "grade")
    return scored.withColumn("predicted_grade", credit_grade("predicted_score"))


def evaluate(predicted: DataFrame) -> DataFrame:
    """Per split: rows, mean absolute score error, the error of always predicting the
    training mean, and agreement of predicted with stored grades."""
    train_mean = predicted.where(F.col("split") == "train").agg(F.avg("credit_score")).first()[0]
    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("predicted_score") - F.col("credit_score"))).alias("mean_abs_error"),
        F.avg(F.abs(F.lit(train_mean) - F.col("credit_score"))).alias("baseline_abs_error"),
        F.avg((F.col("predicted_grade") == F.col("grade")).cast("double")).alias("grade_accuracy"))


def credit_model_train_from_tables(spark, tables_dir, seed=42):
    """Fit on the training share of scored customers; predictions for every scored customer."""
    customers = load_table(spark, tables_dir, "customers")
    model = fit_credit_model(customers, seed)
    return predictions(model, customers, seed)
