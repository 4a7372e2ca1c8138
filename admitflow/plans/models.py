"""Models learned from the admissions table with Spark ML.

Both models use the same features: age as a number, and gender, blood type, condition,
admission type, insurer and medication as one-hot categories (unseen or null values get
their own slot). Training is distributed (L-BFGS over partitions); the fitted pipeline
scores any admissions DataFrame. Each job holds out a share of the rows and returns the
model's predictions on them, so its quality can be measured on unseen rows.

The held-out rows are chosen by a hash of the whole row and a seed, not by
`randomSplit`: no partition has to be sorted to make the split repeatable, a task
recomputed after a lost executor puts every row on the same side again, and exact
repeated rows land on the same side, so a copy of a training row is never scored as
unseen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions import exprs as X

CATEGORIES = ["gender", "blood_type", "medical_condition", "admission_type", "insurance_provider", "medication"]
STAY_CATEGORIES = CATEGORIES
ABNORMAL_CATEGORIES = [c for c in CATEGORIES if c != "insurance_provider"]
IDENTITY = ["name", "date_of_admission", "hospital"]


def _features(categories: list[str]) -> list:
    # One indexer for all columns: their distinct values are counted in a single pass.
    indexer = StringIndexer(
        inputCols=categories,
        outputCols=[f"_{c}_index" for c in categories],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_index" for c in categories], outputCols=[f"_{c}_onehot" for c in categories], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=["_age", *[f"_{c}_onehot" for c in categories]], outputCol="features")
    return [indexer, encoder, assembler]


def _prepared(admissions: DataFrame, categories: list[str]) -> DataFrame:
    """Null categories become the text 'unknown' so the indexer gives them their own slot."""
    filled = [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in categories]
    others = [c for c in admissions.columns if c not in categories]
    return admissions.select(*others, *filled).withColumn("_age", F.col("age").cast("double"))


def _split(rows: DataFrame, test_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows, by a hash of every column and the seed."""
    slots = 1_000_000
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns], F.lit(seed)), F.lit(slots))
    held_out = slot < F.lit(int(round(test_share * slots)))
    return rows.where(~held_out), rows.where(held_out)


@dataclass
class HeldOut:
    """A fitted pipeline and its predictions on held-out rows."""

    model: PipelineModel
    predictions: DataFrame


def fit_stay_length_model(admissions: DataFrame, test_share: float = 0.2, seed: int = 7) -> HeldOut:
    """Linear regression of length of stay (days, rows with a discharge date) on the features."""
    rows = _prepared(admissions, STAY_CATEGORIES).withColumn("label", X.stay_days().cast("double")).where(F.col("label").isNotNull())
    train, test = _split(rows, test_share, seed)
    pipeline = Pipeline(stages=[*_features(STAY_CATEGORIES), LinearRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)])
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        *IDENTITY, F.col("label").cast("int").alias("length_of_stay"), F.col("prediction").alias("predicted_length_of_stay")
    )
    return HeldOut(model=model, predictions=scored)


def fit_abnormal_result_model(admissions: DataFrame, test_share: float = 0.2, seed: int = 7) -> HeldOut:
    """Logistic regression of P(test result is 'Abnormal') on rows with a test result."""
    rows = (
        _prepared(admissions, ABNORMAL_CATEGORIES)
        .where(F.col("test_results").isNotNull())
        .withColumn("label", (F.col("test_results") == F.lit("Abnormal")).cast("double"))
    )
    train, test = _split(rows, test_share, seed)
    pipeline = Pipeline(stages=[*_features(ABNORMAL_CATEGORIES), LogisticRegression(maxIter=50, regParam=0.01)])
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        *IDENTITY,
        (F.col("label") == 1.0).alias("is_abnormal"),
        vector_to_array("probability")[1].alias("probability_abnormal"),
    )
    return HeldOut(model=model, predictions=scored)


def stay_length_model(admissions: DataFrame) -> DataFrame:
    """Held-out admissions with their actual and predicted length of stay."""
    return fit_stay_length_model(admissions).predictions


def abnormal_result_model(admissions: DataFrame) -> DataFrame:
    """Held-out admissions with whether the result was Abnormal and the predicted probability."""
    return fit_abnormal_result_model(admissions).predictions
