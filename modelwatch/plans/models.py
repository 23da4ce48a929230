"""Model jobs: the price regressor, the credit classifier, what-if scenarios and user-model scoring."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.operators import explain as X
from modelwatch.operators import models as M
from modelwatch.operators.ingest import null_nan
from modelwatch.operators.sampling import split_column
from modelwatch.plans.common import accepted
from modelwatch.session import exists, new_output_dir
from modelwatch.sources.tables import in_all_tasks, read_table
from modelwatch.spec import CREDIT_FEATURES, PRICE_FEATURES


def price_model_monitoring(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    """Fit the price regressor on the labelled training split, save and reload it, score every row.

    Writes the training split's scores as the baseline and the scored rows as
    inference and ground-truth folders.
    """
    rows = null_nan(read_table(spark, root, "price_inferences"))
    rows = M.as_doubles(rows, PRICE_FEATURES)
    complete = F.lit(True)
    for c in PRICE_FEATURES:
        complete = complete & F.col(c).isNotNull()
    usable = rows.where(complete).withColumn("split", split_column(seed, "inference_id", test_fraction))
    train = usable.where(F.col("medv_gt").isNotNull() & (F.col("split") == "train"))
    out = new_output_dir(spark, "price-model")
    model = M.save_and_reload(M.regression_pipeline(PRICE_FEATURES, "medv_gt").fit(train), f"{out}/model")
    scored = model.transform(usable).select("inference_id", "inference_timestamp", "split", *PRICE_FEATURES,
                                            F.col("prediction").alias("medv_model"), "medv_gt")
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    stored = spark.read.parquet(f"{out}/scored")
    stored.where(F.col("medv_gt").isNotNull() & (F.col("split") == "train")).write.mode("overwrite") \
        .parquet(f"{out}/baseline")
    stored.select("inference_id", "inference_timestamp", *PRICE_FEATURES, "medv_model").write.mode("overwrite") \
        .parquet(f"{out}/inferences")
    stored.where(F.col("medv_gt").isNotNull()).select(
        F.col("inference_id").alias("partner_inference_id"), "medv_gt").write.mode("overwrite") \
        .parquet(f"{out}/ground_truths")
    return stored.select("inference_id", "medv_model", "medv_gt")


def _credit_training_rows(spark: SparkSession, root: str) -> DataFrame:
    base = M.load_with(read_table(spark, root, "reference_rows"), [M.log_feature("limit_bal")])
    return null_nan(M.as_doubles(base, CREDIT_FEATURES))


def fit_credit_classifier(spark: SparkSession, root: str, kind: str = "logistic", seed: int = 11,
                          test_fraction: float = 0.2):
    """Fit the default classifier on the baseline's training split; returns (model, test rows, model path)."""
    rows = _credit_training_rows(spark, root).withColumn("split", split_column(seed, "row_index", test_fraction))
    train = rows.where(F.col("split") == "train")
    out = new_output_dir(spark, "credit-model")
    model = M.save_and_reload(M.classifier_pipeline(CREDIT_FEATURES, "default_next_month", kind, seed).fit(train),
                              f"{out}/model")
    return model, rows.where(F.col("split") == "test"), f"{out}/model"


def _credit_inputs(spark: SparkSession, root: str) -> DataFrame:
    rows = accepted(spark, root, ["inference_id", *CREDIT_FEATURES])
    rows = M.load_with(rows, [M.log_feature("limit_bal")])
    return M.as_doubles(rows, CREDIT_FEATURES)


def credit_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the default classifier on the baseline and score every accepted inference."""
    model, _, _ = fit_credit_classifier(spark, root)
    scored = model.transform(_credit_inputs(spark, root))
    return scored.select("inference_id", M.positive_probability().alias("p_default"))


# Adjustments applied to every accepted inference by what_if: name and the
# change to one feature (a multiplier or a fixed value).
SCENARIOS = (("limit_up_20pct", "limit_bal", "scale", 1.2),
             ("limit_down_20pct", "limit_bal", "scale", 0.8),
             ("paid_on_time", "pay_0", "set", 0.0),
             ("two_months_late", "pay_0", "set", 2.0))


def what_if(spark: SparkSession, root: str) -> DataFrame:
    """Change in predicted default of every accepted inference under each scenario.

    Scenarios are exploded onto the rows (a fixed handful per row, no join);
    the adjusted rows are rescored by the same saved model.
    """
    model, _, _ = fit_credit_classifier(spark, root)
    raw = accepted(spark, root, ["inference_id", *CREDIT_FEATURES])
    raw = M.as_doubles(raw, CREDIT_FEATURES)
    cases = F.array(F.struct(F.lit("none").alias("name"), F.lit(None).cast("string").alias("feature"),
                             F.lit(None).cast("string").alias("op"), F.lit(None).cast("double").alias("v")),
                    *[F.struct(F.lit(n).alias("name"), F.lit(f).alias("feature"), F.lit(op).alias("op"),
                               F.lit(float(v)).alias("v")) for n, f, op, v in SCENARIOS])
    rows = raw.withColumn("s", F.explode(cases))
    adjusted = rows.withColumns({
        c: F.when(F.col("s.feature") == c,
                  F.when(F.col("s.op") == "scale", F.col(c) * F.col("s.v")).otherwise(F.col("s.v")))
        .otherwise(F.col(c)) for c in {f for _, f, _, _ in SCENARIOS}})
    adjusted = M.load_with(adjusted, [M.log_feature("limit_bal")])
    scored = model.transform(adjusted)
    p = scored.select("inference_id", F.col("s.name").alias("scenario"), M.positive_probability().alias("p"))
    # Each inference has one row per scenario plus its unchanged row: a small window.
    base = F.max(F.when(F.col("scenario") == "none", F.col("p"))).over(Window.partitionBy("inference_id"))
    return (p.withColumn("p_base", base).where(F.col("scenario") != "none")
            .select("inference_id", "scenario", "p_base", F.col("p").alias("p_new"),
                    (F.col("p") - F.col("p_base")).alias("delta")))


def credit_scorecard():
    """A user's credit model as plain Python: a logistic scorecard on repayment status and usage."""
    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        late = pdf["pay_0"].fillna(0).clip(lower=0).to_numpy(dtype=float)
        usage = (pdf["bill_amt1"].fillna(0) / pdf["limit_bal"].where(pdf["limit_bal"] > 0)).fillna(0).to_numpy(float)
        z = -1.6 + 0.9 * late + 0.8 * np.clip(usage, 0, 2)
        p = 1 / (1 + np.exp(-z))
        return pd.DataFrame({"score_0": 1 - p, "score_1": p})
    return predict


def word_count_grader():
    """A user's text model as plain Python: how long a transcript is, as a share of a long one."""
    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        words = pdf["transcription"].fillna("").str.split().str.len()
        return pd.DataFrame({"detail": np.minimum(words / 1000, 1.0).astype(float)})
    return predict


def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Run user-supplied Python models over every accepted credit inference and every transcript.

    Both logs have the model's inputs as JSON beside its outputs, a map from output name to value.
    """
    def log(rows: DataFrame, name: str, model, inputs: list[str], outputs: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(o, T.DoubleType()) for o in outputs])
        scored = M.score_with(rows, model, inputs, schema, keep=["inference_id", "inference_timestamp", *inputs])
        return scored.select("inference_id", "inference_timestamp", F.lit(name).alias("model"), F.to_json(F.struct(*inputs)).alias("inputs"),
                             F.create_map(*[x for o in outputs for x in (F.lit(o), F.col(o))]).alias("outputs"))

    credit = ["limit_bal", "pay_0", "bill_amt1"]
    scores = log(accepted(spark, root, ["inference_id", "inference_timestamp", *credit]), "credit", credit_scorecard, credit, ["score_0", "score_1"])
    return scores.unionByName(log(read_table(spark, root, "transcript_inferences"), "transcripts", word_count_grader, ["transcription"], ["detail"]))


def _limit_in_log(model: PipelineModel) -> X.AdditiveScore:
    """The classifier's default probability of raw features; it was trained on the logarithm of the limit."""
    probability, limit = M.logistic_scorer(model), CREDIT_FEATURES.index("limit_bal")

    def parts(rows: np.ndarray) -> np.ndarray:
        # Limits without a logarithm are missing.
        rows[:, limit] = np.log(rows[:, limit], out=np.full(len(rows), np.nan), where=rows[:, limit] > 0)
        return probability.parts(rows)

    return X.AdditiveScore(parts, probability.link)


def explain_tabular(spark: SparkSession, root: str, n_samples: int = 1000, seed: int = 5) -> DataFrame:
    """LIME attributions of the saved credit classifier for every accepted inference.

    Switched-off features take the baseline median; the result has the shape of the explanations table.
    """
    model, _, _ = fit_credit_classifier(spark, root)
    base = M.as_doubles(null_nan(read_table(spark, root, "reference_rows")), CREDIT_FEATURES)
    off = list(base.agg(*[F.percentile_approx(c, 0.5, 10_000) for c in CREDIT_FEATURES]).first())
    rows = M.as_doubles(accepted(spark, root, ["inference_id", *CREDIT_FEATURES]), CREDIT_FEATURES)
    return X.explain_rows(in_all_tasks(rows), CREDIT_FEATURES, _limit_in_log(model), off, n_samples, seed)


def credit_explainer(reference: DataFrame, path: str) -> Callable[[DataFrame], DataFrame]:
    """LIME of a fixed credit classifier, for use in a stream: accepted rows to one attribution per row and feature.

    The classifier is loaded from ``path``; the first call trains it on all ``reference`` rows and saves it there, so a
    restarted stream goes on with the same model. A score says how the row's own value moves its default probability from
    where the feature's median in the reference rows would put it; a missing value scores as that median.
    """
    spark = reference.sparkSession
    if not exists(spark, f"{path}/stages"):
        rows = null_nan(M.as_doubles(M.load_with(reference, [M.log_feature("limit_bal")]), CREDIT_FEATURES))
        M.classifier_pipeline(CREDIT_FEATURES, "default_next_month", "logistic", reg_param=0.1).fit(rows).write().overwrite().save(path)
    model = PipelineModel.load(path)
    medians = model.stages[0].surrogateDF.first().asDict()  # one row
    off = [np.exp(medians[c]) if c == "limit_bal" else medians[c] for c in CREDIT_FEATURES]
    score = _limit_in_log(model)
    return lambda rows: X.explain_rows(in_all_tasks(M.as_doubles(rows, CREDIT_FEATURES).select("inference_id", *CREDIT_FEATURES)), CREDIT_FEATURES, score, off)
