"""Dataset rules on hand-built rows: edges of ranges and sets, missing values,
repeated keys, coverage and the verdict."""

import pytest
from pyspark.sql import functions as F

from frames import lab, labs_df, patient, patients_df, stay, vital, vitals_df
from wardline.operators import checks
from wardline.plans.validation import Tables, curated_tables, rule_counts, validation_report, validation_verdict, verdict


def counts(tables, ids=None):
    return {r.rule_id: r.n_violations for r in rule_counts(tables, ids).collect()}


def tables_of(spark, p, v, lab_rows):
    return Tables(patients_df(spark, p), vitals_df(spark, v), labs_df(spark, lab_rows))


def clean(spark, pid=1, los=12):
    return stay(spark, pid, los)


def test_clean_stay_passes_everything(spark):
    p, v, lab_rows = clean(spark)
    report = validation_report(spark, tables_of(spark, p, v, lab_rows)).collect()
    assert len(report) == 54
    assert {r.status for r in report} == {"pass"}


def test_range_edges(spark):
    p, v, lab_rows = clean(spark, los=5)
    for h, value in zip(range(5), [20.0, 250.0, 250.1, float("nan"), None]):
        v[h]["heart_rate"] = value
    assert counts(tables_of(spark, p, v, lab_rows), ["R24"]) == {"R24": 1}


def test_domain_edges(spark):
    p = [patient(1, 12, gender="M"), patient(2, 12, gender="m"), patient(3, 12, gender=None)]
    v = [vital(i, h) for i in (1, 2, 3) for h in range(12)]
    lab_rows = [lab(i, h) for i in (1, 2, 3) for h in range(12)]
    assert counts(tables_of(spark, p, v, lab_rows), ["R07"]) == {"R07": 2}


def test_missing_flow_fails_and_soft_rule_warns(spark):
    p, v, lab_rows = clean(spark, los=4)
    v[0]["oxygen_flow"] = None
    v[1]["oxygen_flow"] = float("nan")
    v[2].update(oxygen_device="nasal", oxygen_flow=0.0)
    t = tables_of(spark, p, v, lab_rows)
    got = counts(t, ["R31", "R32", "R33"])
    assert got == {"R31": 2, "R32": 2, "R33": 1}
    normal = {r.rule_id: r.status for r in validation_report(spark, t, False).collect()}
    strict = {r.rule_id: (r.severity, r.status) for r in validation_report(spark, t, True).collect()}
    assert normal["R33"] == "warn"
    assert strict["R33"] == ("error", "fail")


def test_flag_boundary(spark):
    p = [patient(1, 30, 0), patient(2, 30, 12), patient(3, 30, 13)]
    v = [vital(i, h) for i in (1, 2, 3) for h in range(30)]
    lab_rows = [lab(i, h) for i in (1, 2, 3) for h in range(30)]
    got = counts(tables_of(spark, p, v, lab_rows), ["R18", "R19"])
    assert got == {"R18": 0, "R19": 0}
    p[2]["deterioration_within_12h_from_admission"] = 1
    p[1]["deterioration_within_12h_from_admission"] = 0
    got = counts(tables_of(spark, p, v, lab_rows), ["R18", "R19"])
    assert got == {"R18": 1, "R19": 1}


def test_outcome_consistency(spark):
    p = [
        patient(1, 20, -1),
        patient(2, 20, -1, deterioration_hour=None),
        patient(3, 20, 5, deterioration_hour=20, deterioration_within_12h_from_admission=0),
        patient(4, 20, 5, deterioration_hour=-2, deterioration_within_12h_from_admission=0),
        patient(5, 20, -1, deterioration_within_12h_from_admission=1),
    ]
    got = counts(Tables(patients_df(spark, p), None, None), ["R14", "R15", "R16", "R17", "R18"])
    assert got == {"R14": 1, "R15": 1, "R16": 1, "R17": 1, "R18": 1}


def test_triple_key_counts_two(spark):
    p, v, lab_rows = clean(spark, los=3)
    v += [vital(1, 0), vital(1, 0)]
    assert counts(tables_of(spark, p, v, lab_rows), ["R21"]) == {"R21": 2}
    p += [patient(1, 3), patient(1, 3)]
    assert counts(tables_of(spark, p, v, lab_rows), ["R05"]) == {"R05": 2}


def test_null_keys_repeat_each_other(spark):
    p, v, lab_rows = clean(spark, los=3)
    v += [vital(1, None), vital(1, None)]
    assert counts(tables_of(spark, p, v, lab_rows), ["R21"]) == {"R21": 1}


def test_orphan_and_unmatched_keys(spark):
    p, v, lab_rows = clean(spark, los=3)
    v += [vital(9, 0), vital(9, 1), vital(0, 5)]
    lab_rows += [lab(9, 0)]
    got = counts(tables_of(spark, p, v, lab_rows), ["R22", "R38", "R46", "R47", "R48"])
    assert got == {"R22": 2, "R38": 1, "R46": 2, "R47": 2, "R48": 1}


def test_interior_gap(spark):
    p, v, lab_rows = clean(spark, los=10)
    v = [r for r in v if r["hour_from_admission"] != 5]
    lab_rows = [r for r in lab_rows if r["hour_from_admission"] != 5]
    got = counts(tables_of(spark, p, v, lab_rows), ["R46", "R49", "R50", "R51", "R52", "R53", "R54"])
    assert got == {"R46": 0, "R49": 1, "R50": 1, "R51": 0, "R52": 0, "R53": 0, "R54": 0}


def test_missing_column_skips_its_rules(spark):
    p, v, lab_rows = clean(spark)
    vit = vitals_df(spark, v).drop("oxygen_flow").withColumn("Extra", F.lit(1))
    report = {r.rule_id: r for r in validation_report(spark, Tables(patients_df(spark, p), vit, labs_df(spark, lab_rows))).collect()}
    assert report["R20"].n_violations == 1 and report["R20"].status == "fail"
    for rid in ("R31", "R32", "R33"):
        assert report[rid].status == "skipped" and report[rid].n_violations is None
    assert report["R24"].status == "pass"


def test_absent_table(spark):
    p, v, _ = clean(spark)
    report = {r.rule_id: r for r in validation_report(spark, Tables(patients_df(spark, p), vitals_df(spark, v), None)).collect()}
    assert report["R03"].n_violations == 1 and report["R03"].status == "fail"
    assert report["R46"].status == "skipped" and report["R40"].status == "skipped"


@pytest.mark.parametrize("strict", [False, True])
def test_verdict_names_the_lowest_failure(spark, strict):
    p, v, lab_rows = clean(spark)
    p[0]["age"] = 17
    v[0]["heart_rate"] = 300.0
    row = verdict(validation_report(spark, tables_of(spark, p, v, lab_rows), strict), strict).first()
    assert (row.passed, row.first_failed_rule, row.n_failed, row.exit_code) == (False, "R06", 2, 1)


def test_print_verdict_reports_first_failure(spark, capsys):
    from wardline.plans.validation import print_verdict

    p, v, lab_rows = clean(spark)
    v[1]["heart_rate"] = 300.0
    v[2].update(oxygen_device="mask", oxygen_flow=0.0)
    code = print_verdict(validation_report(spark, tables_of(spark, p, v, lab_rows)))
    out = capsys.readouterr().out
    assert code == 1
    assert "failed R24 vitals: 1 violations" in out and "warning R33" in out


def test_counts_by_hour_are_dealt_to_more_tasks_as_rows_grow(spark):
    v = vitals_df(spark, [vital(1, 0), vital(1, 0), vital(1, None), vital(2, 500)])
    b = labs_df(spark, [lab(1, 0), lab(1, None), lab(3, 1), lab(3, 1)])
    few, many = checks.hour_counts(v, b, 8), checks.hour_counts(v, b, 30 * checks.ROWS_PER_TASK)
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, 31)
    for found in (few, many):
        assert {tuple(r) for r in found.collect()} == {(1, 0, 2, 1), (1, None, 1, 1), (2, 500, 1, 0), (3, 1, 0, 2)}
        assert checks.key_alignment(found).first().asDict() == {"vitals_only": 1, "labs_only": 2, "n_violations": 3}


def test_both_verdicts_come_from_one_run_of_the_rules(spark, scratch):
    p, v, lab_rows = clean(spark)
    v[3] |= {"oxygen_device": "none", "oxygen_flow": 2.0}
    for name, df in (("patients", patients_df(spark, p)), ("vitals", vitals_df(spark, v)), ("labs", labs_df(spark, lab_rows))):
        df.write.parquet(f"{scratch}/{name}.parquet")
    found = validation_verdict(spark, scratch)
    scans = found._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    normal, strict = (verdict(validation_report(spark, tables_of(spark, p, v, lab_rows), m), m).first() for m in (False, True))
    assert sorted(found.collect()) == sorted([normal, strict])
    # Each table is read once for its row rules and once for keys, patients also for their repeats.
    assert scans <= 7


def test_merged_series_that_cover_the_same_hours_are_aligned(spark, scratch):
    stays = [stay(spark, pid, 12) for pid in range(1, 41)]
    for name, make, i in (("patients", patients_df, 0), ("vitals", vitals_df, 1), ("labs", labs_df, 2)):
        make(spark, [r for s in stays for r in s[i]]).write.parquet(f"{scratch}/{name}.parquet")
    assert counts(curated_tables(spark, scratch)) == counts(tables_of(spark, *([r for s in stays for r in s[i]] for i in range(3))))
    assert counts(curated_tables(spark, scratch), ["R46"]) == {"R46": 0}
