"""Model specifications: column roles and value kinds of the monitored models."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ModelSpec:
    """Roles of a model's columns, passed beside its DataFrames.

    ``categorical`` inputs are binned by value for drift; the others by
    equal-width bins over the baseline range.
    """

    inputs: tuple[str, ...]
    categorical: frozenset[str] = field(default_factory=frozenset)
    predictions: tuple[str, ...] = ()
    positive_prediction: str | None = None
    ground_truth: str | None = None
    id_column: str = "inference_id"
    timestamp_column: str = "inference_timestamp"

    @property
    def drift_attributes(self) -> tuple[str, ...]:
        extra = (self.positive_prediction,) if self.positive_prediction else ()
        return self.inputs + extra


# The credit-default classifier: 23 inputs in table order.
CREDIT_FEATURES = (
    "limit_bal", "sex", "education", "marriage", "age",
    "pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6",
    "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6",
    "pay_amt1", "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6",
)
CREDIT_CATEGORICAL = frozenset(
    ("sex", "education", "marriage", "pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"))
CREDIT_DOUBLE_COLUMNS = (
    "limit_bal",
    "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6",
    "pay_amt1", "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6",
    "prediction_0", "prediction_1",
)

CREDIT = ModelSpec(
    inputs=CREDIT_FEATURES,
    categorical=CREDIT_CATEGORICAL,
    predictions=("prediction_0", "prediction_1"),
    positive_prediction="prediction_1",
    ground_truth="default_next_month",
)

# Columns of an accepted credit inference, in table order.
CREDIT_INFERENCE_COLUMNS = (
    "inference_id", "inference_timestamp", "day", "batch_id", "version_seq", "version_label",
    *CREDIT_FEATURES, "prediction_0", "prediction_1",
)

# The housing-price regressor.
PRICE_FEATURES = ("crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax",
                  "ptratio", "bb", "lstat")

# The transcript classifier's probability columns, in column order, and the
# raw specialty name each one stands for (lower-cased).
TRANSCRIPT_CLASS_COLUMNS = (
    "p_Heart__Lung", "p_Bone__Joint", "p_Gen_Practice", "p_KidneyUrinary", "p_Eye_Care",
    "p_Womens_Health", "p_Child_Health", "p_Brain__Nerve", "p_Skin_Care", "p_Gut__Liver",
)
TRANSCRIPT_CLASS_NAMES = (
    "heart / lung", "bone - joint", "gen. practice", "kidney-urinary", "eye care",
    "womens health", "child health", "brain / nerve", "skin care", "gut - liver",
)
