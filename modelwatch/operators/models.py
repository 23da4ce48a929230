"""Model pipelines on Spark ML, and scoring tables with a user-supplied model.

Spark ML models score inside the JVM. A user's Python model (a function of a
pandas batch) runs through ``mapInPandas``: Arrow batches, the model built
once per task, outputs appended beside the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.operators.explain import AdditiveScore

Transformation = Callable[[DataFrame], DataFrame]


def load_with(df: DataFrame, transformations: Sequence[Transformation] = ()) -> DataFrame:
    """Apply load-time hooks (e.g. a log transform) in order."""
    for t in transformations:
        df = df.transform(t)
    return df


def log_feature(column: str) -> Transformation:
    """Hook replacing a positive feature by its natural log (non-positive values become NULL)."""
    def apply(df: DataFrame) -> DataFrame:
        return df.withColumn(column, F.when(F.col(column) > 0, F.log(F.col(column).cast("double"))))
    return apply


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def regression_pipeline(features: Sequence[str], label: str, max_iter: int = 10, reg_param: float = 0.3,
                        elastic_net: float = 0.8) -> Pipeline:
    """Assemble features, then an elastic-net linear regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                         maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net)])


def classifier_pipeline(features: Sequence[str], label: str, kind: str = "forest", seed: int = 7,
                        reg_param: float = 0.0) -> Pipeline:
    """Median imputation fitted on the training rows, assembly, then a forest or a logistic model.

    ``reg_param`` shrinks the logistic model's weights, which matters where few rows are there to train on.
    """
    filled = [f"{c}__filled" for c in features]
    model = (RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=60, maxDepth=6, seed=seed)
             if kind == "forest" else LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=reg_param))
    return Pipeline(stages=[
        Imputer(inputCols=list(features), outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep"),
        model])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Persist a fitted pipeline and load it back, as a separate scoring job would."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def positive_probability(column: str = "probability", index: int = 1) -> Column:
    """Probability of class ``index`` from a classifier's probability vector."""
    return vector_to_array(F.col(column))[index]


def score_with(df: DataFrame, make_model: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
               inputs: Sequence[str], outputs: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Run a user model over Arrow batches: ``make_model()`` is called once per task and
    returns a function from a pandas batch of ``inputs`` to a frame of ``outputs``."""
    cols = list(dict.fromkeys([*keep, *inputs]))
    schema = T.StructType([df.schema[c] for c in keep] + list(outputs.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            out = model(pdf[list(inputs)]).reset_index(drop=True)
            yield pd.concat([pdf[list(keep)].reset_index(drop=True), out], axis=1)

    return df.select(*cols).mapInPandas(run, schema)


def logistic_scorer(model: PipelineModel) -> AdditiveScore:
    """The positive-class probability of a fitted imputer + assembler + logistic pipeline as a function of a matrix.

    Columns follow the pipeline's features; NaN takes the imputer's median. It gives what the pipeline gives and
    can be sent to executors, where perturbed copies are scored within a batch.
    """
    imputer, logistic = model.stages[0], model.stages[-1]
    found = imputer.surrogateDF.first().asDict()  # one row: a median per feature
    medians = np.array([found[c] for c in imputer.getInputCols()])
    weights, intercept = logistic.coefficients.toArray(), float(logistic.intercept)
    return AdditiveScore(lambda x: np.where(np.isnan(x), medians, x) * weights, lambda z: 1.0 / (1.0 + np.exp(-(z + intercept))))
