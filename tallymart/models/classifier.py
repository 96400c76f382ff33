"""Logistic regression helpers shared by the delivery and retention models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymart.session import materialize
from tallymart.sources.literals import create_literal_df

# Weight of the all-zero pseudo-example added per class, which keeps the fit defined on empty or single-class data.
PRIOR_WEIGHT = 1e-3

# L2 penalty on standardised features. It is divided by the example count, so it weakens as the training set grows.
REGULARIZATION_EXAMPLES = 20.0


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression for the probability that ``label_col`` is 1. Features must be numeric and non-null."""
    columns = [col(name).cast("double") for name in (*feature_cols, label_col)]
    train_df = materialize(
        train_df.select(*columns, lit(1.0).alias("weight")), "examples"
    )
    prior_rows = [
        (*[0.0] * len(feature_cols), label, PRIOR_WEIGHT) for label in (0.0, 1.0)
    ]
    prior_df = create_literal_df(
        train_df.sparkSession, prior_rows, train_df.schema
    ).coalesce(1)
    reg_param = REGULARIZATION_EXAMPLES / max(train_df.count(), 1)
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(
            labelCol=label_col, weightCol="weight", regParam=reg_param, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(train_df.union(prior_df))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
