"""Column roles of the health-record tables and the stroke workflow's settings."""

from __future__ import annotations

from dataclasses import dataclass, field

# Person attributes of a health record, in table order.
ATTRIBUTES = (
    "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
    "Residence_type", "avg_glucose_level", "bmi", "smoking_status",
)
CATEGORICALS = ("gender", "ever_married", "work_type", "Residence_type", "smoking_status")
NUMERICS = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi")

# The six model features, in model order.
FEATURES = ("age", "hypertension", "indexedWork", "agl2", "bmi2", "indexedSmoking")
# Decimal places of each feature when synthetic rows are rounded.
FEATURE_SCALES = {"age": 0, "hypertension": 0, "indexedWork": 0, "agl2": 2, "bmi2": 2, "indexedSmoking": 0}

# The eleven coded columns of the correlation report, in report order.
REPORT_COLUMNS = (
    "indexedGender", "age", "hypertension", "heart_disease", "indexedMarried", "indexedWork",
    "indexedResidence", "avg_glucose_level", "bmi", "indexedSmoking", "stroke",
)
# Coded name of each categorical column in the correlation report.
REPORT_CODES = {
    "gender": "indexedGender", "ever_married": "indexedMarried", "work_type": "indexedWork",
    "Residence_type": "indexedResidence", "smoking_status": "indexedSmoking",
}

# The fill the stroke workflow gives a missing smoking status.
SMOKING_FILL = "never smoked"

# Messages shown to a user for a positive and a negative prediction.
POSITIVE_VERDICT = "You will have stroke!"
NEGATIVE_VERDICT = "You will not have stroke!"


@dataclass(frozen=True)
class RecordSpec:
    """Names of the key, version and label columns of a record table."""

    key: str = "record_id"
    version: str = "updated_at"
    arrival: str = "ingested_at"
    label: str = "stroke"
    positive: int = 1


@dataclass(frozen=True)
class SmoteSpec:
    """Parameters of neighbour search and oversampling (SMOTE)."""

    k: int = 5
    n: int = 10
    seed: int = 0
    block_size: int = 1000
    features: tuple = field(default=FEATURES)
