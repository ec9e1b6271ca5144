"""The 54 dataset rules, as data, in evaluation order.

Row rules carry a SQL predicate that selects *violating* rows. Predicates are
evaluated after NaN has been turned into null in double columns, so a range rule
lets missing values pass while a set rule (``IS NOT TRUE``) fails them. The same
text is valid Spark SQL and DuckDB SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from wardline.schema import LABS_COLUMNS, PATIENT_COLUMNS, VITALS_COLUMNS


@dataclass(frozen=True)
class Rule:
    rule_id: str
    table: str
    kind: str
    needs: tuple[str, ...] = field(default_factory=tuple)
    violation: str | None = None
    severity: str = "error"


def _range(rid: str, table: str, c: str, lo, hi) -> Rule:
    return Rule(rid, table, "range", (c,), f"NOT ({c} BETWEEN {lo} AND {hi})")


def _domain(rid: str, table: str, c: str, allowed: list) -> Rule:
    values = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in allowed)
    return Rule(rid, table, "domain", (c,), f"({c} IN ({values})) IS NOT TRUE")


def _cond(rid: str, table: str, needs: tuple[str, ...], predicate: str, severity="error") -> Rule:
    return Rule(rid, table, "conditional", needs, predicate, severity)


E, H, W, LOS = (
    "deterioration_event",
    "deterioration_hour",
    "deterioration_within_12h_from_admission",
    "los_hours",
)
DEVICE, FLOW = "oxygen_device", "oxygen_flow"

RULES: list[Rule] = [
    Rule("R01", "patients", "exists"),
    Rule("R02", "vitals", "exists"),
    Rule("R03", "labs", "exists"),
    Rule("R04", "patients", "columns", tuple(PATIENT_COLUMNS)),
    Rule("R05", "patients", "unique", ("patient_id",)),
    _range("R06", "patients", "age", 18, 90),
    _domain("R07", "patients", "gender", ["M", "F"]),
    _range("R08", "patients", "comorbidity_index", 0, 8),
    _domain("R09", "patients", "admission_type", ["ED", "Elective", "Transfer"]),
    _range("R10", "patients", "baseline_risk_score", 0, 1),
    _range("R11", "patients", LOS, 12, 72),
    _domain("R12", "patients", E, [0, 1]),
    _domain("R13", "patients", W, [0, 1]),
    _cond("R14", "patients", (E, H), f"({E} = 1) IS NOT TRUE AND ({H} = -1) IS NOT TRUE"),
    _cond("R15", "patients", (E, H), f"{E} = 1 AND ({H} >= 0) IS NOT TRUE"),
    _cond("R16", "patients", (E, H, LOS), f"{E} = 1 AND ({H} < {LOS}) IS NOT TRUE"),
    _cond("R17", "patients", (W, E), f"{W} = 1 AND ({E} = 1) IS NOT TRUE"),
    _cond("R18", "patients", (W, H), f"{W} = 1 AND ({H} BETWEEN 0 AND 12) IS NOT TRUE"),
    _cond(
        "R19", "patients", (E, H, W), f"{E} = 1 AND {H} BETWEEN 0 AND 12 AND ({W} = 1) IS NOT TRUE"
    ),
    Rule("R20", "vitals", "columns", tuple(VITALS_COLUMNS)),
    Rule("R21", "vitals", "unique", ("patient_id", "hour_from_admission")),
    Rule("R22", "vitals", "foreign_key", ("patient_id",)),
    _range("R23", "vitals", "hour_from_admission", 0, 71),
    _range("R24", "vitals", "heart_rate", 20, 250),
    _range("R25", "vitals", "respiratory_rate", 4, 80),
    _range("R26", "vitals", "spo2_pct", 0, 100),
    _range("R27", "vitals", "temperature_c", 30, 45),
    _range("R28", "vitals", "systolic_bp", 40, 250),
    _range("R29", "vitals", "diastolic_bp", 20, 200),
    _domain("R30", "vitals", DEVICE, ["none", "nasal", "mask", "hfnc", "niv"]),
    _cond("R31", "vitals", (FLOW,), f"({FLOW} >= 0) IS NOT TRUE"),
    _cond("R32", "vitals", (DEVICE, FLOW), f"{DEVICE} = 'none' AND ({FLOW} = 0) IS NOT TRUE"),
    Rule(
        "R33",
        "vitals",
        "soft",
        (DEVICE, FLOW),
        f"({DEVICE} = 'none') IS NOT TRUE AND {FLOW} <= 0",
        "warning",
    ),
    _range("R34", "vitals", "mobility_score", 0, 4),
    _domain("R35", "vitals", "nurse_alert", [0, 1]),
    Rule("R36", "labs", "columns", tuple(LABS_COLUMNS)),
    Rule("R37", "labs", "unique", ("patient_id", "hour_from_admission")),
    Rule("R38", "labs", "foreign_key", ("patient_id",)),
    _range("R39", "labs", "hour_from_admission", 0, 71),
    _range("R40", "labs", "wbc_count", 0, 100),
    _range("R41", "labs", "lactate", 0, 50),
    _range("R42", "labs", "creatinine", 0, 50),
    _range("R43", "labs", "crp_level", 0, 1000),
    _range("R44", "labs", "hemoglobin", 0, 30),
    _range("R45", "labs", "sepsis_risk_score", 0, 1),
    Rule("R46", "vitals,labs", "alignment", ("patient_id", "hour_from_admission")),
    Rule("R47", "vitals", "coverage", ("patient_id",)),
    Rule("R48", "labs", "coverage", ("patient_id",)),
    Rule("R49", "vitals", "length", ("patient_id",)),
    Rule("R50", "labs", "length", ("patient_id",)),
    Rule("R51", "vitals", "first_hour", ("patient_id", "hour_from_admission")),
    Rule("R52", "vitals", "last_hour", ("patient_id", "hour_from_admission")),
    Rule("R53", "labs", "first_hour", ("patient_id", "hour_from_admission")),
    Rule("R54", "labs", "last_hour", ("patient_id", "hour_from_admission")),
]

RULES_BY_ID = {r.rule_id: r for r in RULES}
ROW_RULE_KINDS = ("range", "domain", "conditional", "soft")
REQUIRED_COLUMNS = {"patients": PATIENT_COLUMNS, "vitals": VITALS_COLUMNS, "labs": LABS_COLUMNS}

# Key and coverage rules also read the patients table.
_PARENT_KINDS = ("foreign_key", "coverage", "length", "first_hour", "last_hour")


def row_rules(table: str, ids: list[str] | None = None) -> list[Rule]:
    """The row rules of one table, optionally limited to some rule ids."""
    return [
        r
        for r in RULES
        if r.table == table and r.kind in ROW_RULE_KINDS and (ids is None or r.rule_id in ids)
    ]


def tables_needed(rule: Rule) -> list[str]:
    if rule.kind == "alignment":
        return ["vitals", "labs"]
    if rule.kind in _PARENT_KINDS:
        return [rule.table, "patients"]
    return [rule.table]


def columns_needed(rule: Rule) -> dict[str, tuple[str, ...]]:
    """Columns a rule reads, per table."""
    if rule.kind in ("exists", "columns"):
        return {}
    if rule.kind == "alignment":
        return {"vitals": rule.needs, "labs": rule.needs}
    needs = {rule.table: rule.needs}
    if rule.kind in ("first_hour", "last_hour", "length"):
        needs = {
            rule.table: ("patient_id", "hour_from_admission"),
            "patients": ("patient_id", "los_hours"),
        }
    elif rule.kind in ("foreign_key", "coverage"):
        needs["patients"] = ("patient_id",)
    return needs
