"""Column expressions shared by batch and streaming jobs."""

from attrition.functions.expressions import (
    churn_indicator,
    class_caption,
    class_probability,
    is_nan_safe,
    label_class,
    lowercase,
    normalize_label,
    prediction_label,
    strip_punctuation,
    trim_blanks,
    utc_date,
    utc_hour,
    utc_month,
    yes_flag,
)

__all__ = [
    "churn_indicator",
    "class_caption",
    "class_probability",
    "is_nan_safe",
    "label_class",
    "lowercase",
    "normalize_label",
    "prediction_label",
    "strip_punctuation",
    "trim_blanks",
    "utc_date",
    "utc_hour",
    "utc_month",
    "yes_flag",
]
