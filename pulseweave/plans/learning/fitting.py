"""Shared training utilities: the train/test cutoff date, a reproducible classifier and moments for linear models."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_samp, lit

from pulseweave.operators.sizing import cached

HELD_OUT_FROM = dt.date(2026, 2, 15)

_EXAMPLES_PER_TASK = 250_000
_MIN_TASKS = 8

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11


def fit_forest(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label_col: str,
    depth: int,
    leaf_size: int = 1,
) -> PipelineModel | None:
    """Fit a random forest pipeline that adds the ``predicted`` label as a string. Return None for empty input.

    Examples are repartitioned and sorted by key first, so the same input produces the same forest on any cluster.
    Trees use random feature subsets, but bootstrapping is disabled: a tree that missed a class's most extreme
    example would place its decision boundary inside that class.
    """
    num_partitions = max(examples.count() // _EXAMPLES_PER_TASK, _MIN_TASKS)
    sorted_examples = examples.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    with cached(
        sorted_examples.select(*features, col(label_col).cast("string").alias("label"))
    ) as train_df:
        # The extra index for unseen labels lets the forest train even when all examples have the same label.
        indexer = StringIndexer(
            inputCol="label", outputCol="class", handleInvalid="keep"
        ).fit(train_df)
        if not indexer.labels:
            return None
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        forest = RandomForestClassifier(
            labelCol="class",
            maxDepth=depth,
            minInstancesPerNode=leaf_size,
            featureSubsetStrategy="0.5",
            bootstrap=False,
            seed=1,
        ).fit(assembler.transform(indexer.transform(train_df)))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([assembler, forest, label_converter])


def predict(
    model: PipelineModel | None,
    df: DataFrame,
    output_col: str,
    default: str | None = None,
) -> DataFrame:
    """Add the predicted label as ``output_col``, falling back to ``default`` if there is no model."""
    if model is None:
        return df.withColumn(output_col, lit(default).cast("string"))
    return model.transform(df).select(*df.columns, col("predicted").alias(output_col))


def add_probability(
    model: PipelineModel | None, df: DataFrame, label: str, output_col: str
) -> DataFrame:
    """Add the probability of ``label`` as ``output_col``, or 0 if the label was not seen in training."""
    labels = model.stages[-1].getLabels() if model else []
    if label not in labels:
        return df.withColumn(output_col, lit(0.0))
    return model.transform(df).select(
        *df.columns,
        vector_to_array("probability")[labels.index(label)].alias(output_col),
    )


class Moments(NamedTuple):
    """Column means and sample covariance matrix. Values are NaN when there are too few rows."""

    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments in a single distributed pass."""
        means, covariance = df.agg(
            array(*[avg(name) for name in columns]),
            array(
                *[
                    array(*[covar_samp(col_x, col_y) for col_y in columns])
                    for col_x in columns
                ]
            ),
        ).first()
        return cls(np.array(means, dtype=float), np.array(covariance, dtype=float))


def compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return ``W`` such that ``W.T @ W`` is the inverse covariance, or None if singular (a scale-invariant check)."""
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _MIN_EIGENVALUE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs


def weighted_deviation(
    columns: Sequence[str], means: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the weighted sum of the mean-centred columns."""
    return sum(
        (col(name) - float(mean)) * float(weight)
        for name, mean, weight in zip(columns, means, weights)
    )
