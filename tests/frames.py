"""Small hand-built tables for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wardline.schema import LABS_SCHEMA, PATIENTS_SCHEMA, VITALS_SCHEMA

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def patient(pid, los=30, event_hour=-1, **over):
    row = dict(
        patient_id=pid,
        age=60,
        gender="F",
        comorbidity_index=2,
        admission_type="ED",
        baseline_risk_score=0.2,
        los_hours=los,
        deterioration_event=1 if event_hour >= 0 else 0,
        deterioration_within_12h_from_admission=1 if 0 <= event_hour <= 12 else 0,
        deterioration_hour=event_hour,
        admitted_at=T0,
        updated_at=T0 + dt.timedelta(hours=1),
    )
    row.update(over)
    return row


def vital(pid, hour, **over):
    row = dict(
        patient_id=pid,
        hour_from_admission=hour,
        heart_rate=80.0,
        respiratory_rate=16.0,
        spo2_pct=97.0,
        temperature_c=37.0,
        systolic_bp=120.0,
        diastolic_bp=70.0,
        oxygen_device="none",
        oxygen_flow=0.0,
        mobility_score=3,
        nurse_alert=0,
        charted_at=T0 + dt.timedelta(hours=(hour or 0) + 1),
    )
    row.update(over)
    return row


def lab(pid, hour, **over):
    row = dict(
        patient_id=pid,
        hour_from_admission=hour,
        wbc_count=8.0,
        lactate=1.2,
        creatinine=0.9,
        crp_level=10.0,
        hemoglobin=13.0,
        sepsis_risk_score=0.1,
        charted_at=T0 + dt.timedelta(hours=(hour or 0) + 2),
    )
    row.update(over)
    return row


def frame(spark, rows, schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def patients_df(spark, rows):
    return frame(spark, rows, PATIENTS_SCHEMA)


def vitals_df(spark, rows):
    return frame(spark, rows, VITALS_SCHEMA)


def labs_df(spark, rows):
    return frame(spark, rows, LABS_SCHEMA)


def stay(spark, pid, los, event_hour=-1):
    """One patient with complete, aligned series over hours 0 .. los - 1."""
    return (
        [patient(pid, los, event_hour)],
        [vital(pid, h) for h in range(los)],
        [lab(pid, h) for h in range(los)],
    )


def write_tables(spark, folder, patients, vitals, labs, cohort_members=None):
    """Write the rows as a dataset folder of Parquet tables."""
    patients_df(spark, patients).write.mode("overwrite").parquet(f"{folder}/patients.parquet")
    vitals_df(spark, vitals).write.mode("overwrite").parquet(f"{folder}/vitals.parquet")
    labs_df(spark, labs).write.mode("overwrite").parquet(f"{folder}/labs.parquet")
    members = cohort_members or [("sepsis_review", patients[0]["patient_id"], T0)]
    spark.createDataFrame(members, "cohort string, patient_id bigint, added_at timestamp").write.mode(
        "overwrite"
    ).parquet(f"{folder}/cohort_members.parquet")
