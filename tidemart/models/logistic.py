"""Logistic regression with feature hashing, which needs no vocabulary and handles new categories."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tidemart.sources.files import Location
from tidemart.sources.workspace import materialize


def train_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model: Location
) -> None:
    """Fit a binary classifier on numeric and categorical features and save it to a new directory.

    Identical examples are aggregated into one weighted row. With coarsely rounded numeric
    features, the cost per iteration is therefore independent of the number of examples.
    """
    label = col(label_col).cast("double").alias("label")
    weighted_df = examples.groupBy(*feature_cols, label).agg(count("*").alias("weight"))
    # Add one featureless example per class so the model can be fitted on small or empty input.
    prior = examples.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior(label, weight)"
    )
    train_df = weighted_df.unionByName(prior, allowMissingColumns=True).hint(
        "rebalance"
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(feature_cols), outputCol="features", numFeatures=2**12
            ),
            LogisticRegression(
                weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
            ),
        ]
    )
    # Sort the examples to make the fit reproducible.
    sorted_df = train_df.sortWithinPartitions(*feature_cols, "label")
    pipeline.fit(materialize(sorted_df, "examples")).save(model.uri)


def with_probability(df: DataFrame, model: Location) -> DataFrame:
    """Add the positive-class `probability` predicted by a saved model."""
    scored = PipelineModel.load(model.uri).transform(df)
    return scored.select(
        *df.columns, vector_to_array(scored.probability)[1].alias("probability")
    )
