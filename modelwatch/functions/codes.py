"""Code-to-label maps and column-safe names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the credit model's category codes.
SEX_LABELS = {1: "male", 2: "female"}
EDUCATION_LABELS = {1: "graduate school", 2: "university", 3: "high school", 4: "others",
                    5: "unknown", 6: "unknown"}
MARRIAGE_LABELS = {1: "married", 2: "single", 3: "others"}


def label_values(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Display label of a code; unknown codes and NULL give NULL."""
    col = F.col(code) if isinstance(code, str) else code
    pairs = []
    for key, value in labels.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col.cast("int"))


def sanitize_class_name(name: Column | str) -> Column:
    """Delete '/', '-' and '.', and turn each space into '_' (so 'a / b-c.' gives 'a__bc')."""
    col = F.col(name) if isinstance(name, str) else name
    return F.translate(col, " /-.", "_")
