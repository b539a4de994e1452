"""A credit tree learned from stored decisions (Spark ML).

Features are the debt as double, the card count, the interest rate and the
credit mix; the label is the stored class. Each exact spelling of the mix counts
as the share of its rows that were approved, so there may be any number of
spellings. Their table and the fitted pipeline are saved for other jobs to score
with.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["debt", "Num_Credit_Card", "Interest_Rate", "mix_share"]


def training_rows(log: DataFrame) -> DataFrame:
    """Log rows with all four fields present and a numeric debt."""
    d = log.withColumn("debt", F.col("Outstanding_Debt").cast("double"))
    return d.where(F.col("debt").isNotNull() & ~F.isnan("debt") & F.col("Credit_Mix").isNotNull()
                   & F.col("Num_Credit_Card").isNotNull() & F.col("Interest_Rate").isNotNull()
                   ).withColumn("stored_class", F.get(F.col("Decision"), 0))


def mix_shares(rows: DataFrame) -> DataFrame:
    """Credit_Mix and mix_share, the share of its rows with an approval."""
    return rows.groupBy("Credit_Mix").agg(F.avg((F.col("stored_class") != "Poor").cast("double")).alias("mix_share"))


def with_features(rows: DataFrame, mixes: DataFrame) -> DataFrame:
    """Rows with the debt as double and their mix's share, 0.5 for one not seen before."""
    return (rows.withColumn("debt", F.col("Outstanding_Debt").cast("double")).join(mixes, "Credit_Mix", "left")
            .fillna(0.5, ["mix_share"]))


def fit_tree(rows: DataFrame, mixes: DataFrame, max_depth: int = 5, max_bins: int = 256, seed: int = 7) -> PipelineModel:
    label = StringIndexer(inputCol="stored_class", outputCol="label")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)
    pipeline = Pipeline(stages=[label, assemble, tree])
    fitted = pipeline.fit(with_features(rows, mixes))
    to_class = IndexToString(inputCol="prediction", outputCol="predicted_class",
                             labels=fitted.stages[0].labels)
    return PipelineModel(stages=[*fitted.stages, to_class])


def predict(model: PipelineModel, mixes: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_class``; the label stage is skipped so rows
    without a stored class can be scored."""
    stages = [s for s in model.stages if getattr(s, "getOutputCol", lambda: "")() != "label"]
    return PipelineModel(stages=stages).transform(with_features(rows, mixes))
