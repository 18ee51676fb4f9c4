"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.storage.scratch import staged

MAX_EXAMPLES = 5_000_000


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: str,
    penalty: float,
    max_examples: int = MAX_EXAMPLES,
) -> Column:
    """Fit a model for the boolean `label` and return its probability as an expression over `features`.

    Features must be non-null, and `examples` should be materialized. Larger inputs are downsampled by hash to
    about `max_examples` rows to bound the cost per iteration. If the input is empty or has only one class,
    return the smoothed base rate.
    """
    sampled_df = examples.filter(
        F.pmod(F.xxhash64(*examples.columns), F.lit(max(examples.count(), 1)))
        < max_examples
    )
    features_df = sampled_df.select(
        F.array(*features).cast("array<double>").alias("features"),
        F.col(label).cast("double"),
    )
    with staged(features_df) as train_df:
        class_counts = dict(train_df.groupBy(label).count().collect())
        if len(class_counts) < 2:
            return F.lit(
                (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
            )
        estimator = LogisticRegression(
            labelCol=label, regParam=penalty, maxIter=1000, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
