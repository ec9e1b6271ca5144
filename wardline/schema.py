"""Column sets and types of the hourly deterioration panel.

The library works on any entity-by-hour panel, but the clinical tables below are
its main preset: an admissions table (``patients``), two hourly series on the same
(patient, hour) grid (``vitals`` and ``labs``), and the views derived from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "patient_id"
HOUR = "hour_from_admission"
KEY = [ENTITY, HOUR]

LABEL = "deterioration_next_12h"
HORIZON_HOURS = 12

# Static attributes and outcomes of an admission, in table order.
PATIENT_ATTRIBUTES = [
    "age",
    "gender",
    "comorbidity_index",
    "admission_type",
    "baseline_risk_score",
    "los_hours",
    "deterioration_event",
    "deterioration_within_12h_from_admission",
    "deterioration_hour",
]
PATIENT_COLUMNS = [ENTITY, *PATIENT_ATTRIBUTES]

VITALS_MEASURES = [
    "heart_rate",
    "respiratory_rate",
    "spo2_pct",
    "temperature_c",
    "systolic_bp",
    "diastolic_bp",
    "oxygen_device",
    "oxygen_flow",
    "mobility_score",
    "nurse_alert",
]
VITALS_COLUMNS = [*KEY, *VITALS_MEASURES]

LAB_VALUES = [
    "wbc_count",
    "lactate",
    "creatinine",
    "crp_level",
    "hemoglobin",
    "sepsis_risk_score",
]
LABS_COLUMNS = [*KEY, *LAB_VALUES]

# The 28 columns of the hourly panel.
PANEL_COLUMNS = [*VITALS_COLUMNS, *LAB_VALUES, *PATIENT_ATTRIBUTES, LABEL]

# The 21 model features of the ML-ready view, in output order; the label follows.
FEATURES = [
    HOUR,
    *VITALS_MEASURES,
    *LAB_VALUES,
    "age",
    "gender",
    "comorbidity_index",
    "admission_type",
]
ML_READY_COLUMNS = [*FEATURES, LABEL]
CATEGORICAL_FEATURES = ["oxygen_device", "gender", "admission_type"]
NUMERIC_FEATURES = [c for c in FEATURES if c not in CATEGORICAL_FEATURES]

# Oxygen devices in order of increasing support.
DEVICE_LEVELS = ["none", "nasal", "mask", "hfnc", "niv"]

_TYPES = {
    ENTITY: T.LongType(),
    HOUR: T.IntegerType(),
    "age": T.IntegerType(),
    "gender": T.StringType(),
    "comorbidity_index": T.IntegerType(),
    "admission_type": T.StringType(),
    "baseline_risk_score": T.DoubleType(),
    "los_hours": T.IntegerType(),
    "deterioration_event": T.IntegerType(),
    "deterioration_within_12h_from_admission": T.IntegerType(),
    "deterioration_hour": T.IntegerType(),
    "heart_rate": T.DoubleType(),
    "respiratory_rate": T.DoubleType(),
    "spo2_pct": T.DoubleType(),
    "temperature_c": T.DoubleType(),
    "systolic_bp": T.DoubleType(),
    "diastolic_bp": T.DoubleType(),
    "oxygen_device": T.StringType(),
    "oxygen_flow": T.DoubleType(),
    "mobility_score": T.IntegerType(),
    "nurse_alert": T.IntegerType(),
    "wbc_count": T.DoubleType(),
    "lactate": T.DoubleType(),
    "creatinine": T.DoubleType(),
    "crp_level": T.DoubleType(),
    "hemoglobin": T.DoubleType(),
    "sepsis_risk_score": T.DoubleType(),
    LABEL: T.IntegerType(),
    "admitted_at": T.TimestampType(),
    "updated_at": T.TimestampType(),
    "charted_at": T.TimestampType(),
}


def column_type(name: str) -> T.DataType:
    """Spark type of a known panel column."""
    return _TYPES[name]


def struct_of(columns: list[str]) -> T.StructType:
    """A nullable StructType for the given known columns, in order."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


PATIENTS_SCHEMA = struct_of([*PATIENT_COLUMNS, "admitted_at", "updated_at"])
VITALS_SCHEMA = struct_of([*VITALS_COLUMNS, "charted_at"])
LABS_SCHEMA = struct_of([*LABS_COLUMNS, "charted_at"])
PANEL_SCHEMA = struct_of(PANEL_COLUMNS)
ML_READY_SCHEMA = struct_of(ML_READY_COLUMNS)
