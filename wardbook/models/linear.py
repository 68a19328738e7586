"""Regularised linear models for categorical features, trained on pre-aggregated data.

Rows with identical features are aggregated into weighted cells, which is equivalent for a linear model.
The optimiser then iterates over one row per combination instead of the full training history.
Features are hashed to a fixed width, so model size is bounded and unseen values have no effect.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.sources.scratch import materialized

_NUM_FEATURES = 2**16
_CELLS_PER_TASK = 100_000
_SOLVER_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
    "standardization": False,
}


def with_probability(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
    shrinkage: float = 2.0,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability of the boolean ``label_col`` to ``df``.

    String and boolean features are categorical; numeric features are used as is. ``shrinkage`` is the
    precision of the prior that shrinks rare categories towards the mean.
    """
    cells = train_df.groupBy(*features, *named(_label=f"double({label_col})")).agg(
        *named(_weight="count(*)")
    )
    with _training_set(cells, features) as (training, stats):
        if not stats.varies:
            return df.withColumn(
                output_col, F.lit((stats.total + 1) / (stats.weight + 2))
            )
        model = LogisticRegression(
            regParam=shrinkage / stats.weight, tol=1e-4, **_SOLVER_PARAMS
        ).fit(training)
    scored = model.transform(_hashed(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_estimate(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
    shrinkage: float = 5.0,
) -> DataFrame:
    """Fit a ridge regression on ``train_df`` and add the predicted value of the numeric ``label_col`` to ``df``.

    A category with about ``shrinkage`` rows has its effect shrunk by half.
    """
    cells = train_df.groupBy(*features).agg(
        *named(_label=f"avg({label_col})", _weight="count(*)")
    )
    with _training_set(cells, features) as (training, stats):
        if not stats.varies:
            return df.withColumn(output_col, F.lit(stats.total / max(stats.weight, 1)))
        # Spark divides the penalty by the label's standard deviation, so multiply by it here to compensate.
        label_stddev = math.sqrt(
            max(stats.squares / stats.weight - (stats.total / stats.weight) ** 2, 0)
        )
        penalty = shrinkage * label_stddev / stats.weight
        model = LinearRegression(
            regParam=penalty, solver="l-bfgs", tol=1e-4, **_SOLVER_PARAMS
        ).fit(training)
    return model.transform(_hashed(df, features)).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


@contextmanager
def _training_set(
    cells: DataFrame, features: Sequence[str]
) -> Iterator[tuple[DataFrame, Row]]:
    """Yield the feature-hashed cells, in a deterministic order for reproducible fits, and their summary statistics."""
    with materialized(cells, "cells") as df:
        stats = df.select(
            *named(
                cells="count(*)",
                weight="coalesce(sum(_weight), 0)",
                total="coalesce(sum(_label * _weight), 0)",
                squares="sum(_label * _label * _weight)",
                varies="min(_label) < max(_label)",
            )
        ).first()
        partitions = stats.cells // _CELLS_PER_TASK + 1
        yield _hashed(
            df.repartition(partitions, *features).sortWithinPartitions(
                *features, "_label"
            ),
            features,
        ), stats


def _hashed(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(features), outputCol="_features", numFeatures=_NUM_FEATURES
    ).transform(df)
