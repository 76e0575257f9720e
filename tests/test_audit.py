"""The load and export audits find what is planted, and restated months equal runs on what was known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.plans import audit, jobs
from pulsebands.plans import monitoring as PM
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.session import run_dir
from pulsebands.sources import ExtractSource


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_every_line_is_accounted_for(spark, request, folder):
    source, out = request.getfixturevalue(folder), run_dir(spark, "reconciliation")
    loaded = jobs.ehr_ingest_clean(spark, source, f"{out}/loaded")
    report = audit.load_reconciliation(spark, source, f"{out}/audit", loaded)
    for name in audit.EXTRACTS:
        dropped = spark.read.parquet(f"{out}/audit/quarantine/tbl={name}")
        raw = ExtractSource(spark, source).extract(name)
        assert dropped.drop("outcome").exceptAll(raw).isEmpty()
        kept = report.filter((F.col("tbl") == name) & (F.col("outcome") == "kept")).first()
        assert raw.count() == dropped.count() + kept.n
    # One row too many in what the load says it kept.
    with pytest.raises(audit.LinesUnaccounted, match="encounters"):
        planted = loaded.withColumn("n", F.when(F.col("tbl") == "encounters", F.col("n") + 1).otherwise(F.col("n")))
        audit.load_reconciliation(spark, source, f"{out}/planted", planted)


def resource(kind: str, ident: str, **references: str) -> str:
    fields = "".join(f',"{k}":{{"reference":"{v}"}}' for k, v in references.items())
    return f'{{"fullUrl":"http://x/{kind}/{ident}","resource":{{"resourceType":"{kind}","id":"{ident}"{fields}}}}}'


def bundle(*entries: str) -> str:
    return '{"resourceType":"Bundle","type":"collection","entry":[' + ",".join(entries) + "]}"


GOOD = bundle(
    resource("Patient", "p"),
    resource("Encounter", "e", subject="Patient/p"),
    resource("Observation", "o", subject="Patient/p", encounter="Encounter/e"),
    resource("Observation", "o2", subject="Patient/p", encounter="Encounter/older"),
)


def checked(spark, *lines: str):
    out = run_dir(spark, "bundle-check")
    spark.createDataFrame([(line, 1) for line in lines], "value string, part int").write.partitionBy("part").text(f"{out}/bundles")
    return out, lambda: audit.bundle_check(spark, f"{out}/bundles", f"{out}/check")


def test_correct_bundles_pass(spark):
    out, check = checked(spark, GOOD, bundle(resource("Patient", "q")))
    rows = {r.resource_type: (r.part, r.n, r.repeated_urls, r.missing_subjects, r.missing_encounters) for r in check().collect()}
    assert rows == {"Patient": (1, 2, 0, 0, 0), "Encounter": (1, 1, 0, 0, 0), "Observation": (1, 2, 0, 0, 1)}
    dangling = spark.read.parquet(f"{out}/check/dangling_references").collect()
    assert [(r.resource_id, r.field, r.reference) for r in dangling] == [("o2", "encounter", "Encounter/older")]


@pytest.mark.parametrize(
    "line",
    [
        GOOD[:-9],
        '{"resourceType":"Patient","type":"collection"}',
        bundle(resource("Patient", "p")),
        bundle(resource("Condition", "c")),
        bundle(resource("Condition", "c", subject="Patient/nobody")),
    ],
    ids=["cut off", "no bundle", "repeated url", "no subject", "unknown subject"],
)
def test_planted_faults_stop_the_check(spark, line):
    with pytest.raises(audit.BundleCheckFailed):
        checked(spark, GOOD, line)[1]()


class ArrivedBefore(ExtractSource):
    def __init__(self, spark, root, end: dt.date):
        super().__init__(spark, root)
        self.end = end

    def extract(self, name):
        lines = super().extract(name)
        return lines.filter(F.col("extracted_at") < F.lit(self.end)) if name in ("encounters", "observations") else lines


def test_restated_months_equal_a_run_per_month(spark, small_folder):
    p = RiskPipeline.from_folder(spark, small_folder)
    rows = PM.exceedance_restatement(p).collect()
    found = {(r.score_month, r.loinc_code): (r.reported_count, r.final_count, r.changed, r.added, r.removed) for r in rows}
    assert any(r.changed or r.added for r in rows) and all(r.final_count == r.reported_count + r.added - r.removed for r in rows)
    final = {(r.score_month, r.loinc_code, r.patient_id): r.mean_i_month for r in p.monthly_exceedance.collect()}
    for month, end in (("2025-06", dt.date(2025, 8, 1)), ("2025-12", dt.date(2026, 2, 1))):
        then = RiskPipeline(ArrivedBefore(spark, small_folder, end), C.DEFAULT)
        then.__dict__["cohort"] = p.cohort
        then = {(r.score_month, r.loinc_code, r.patient_id): r.mean_i_month for r in then.monthly_exceedance.collect()}
        for code in {k[1] for k in final if k[0] == month}:
            old, new = ({k: v for k, v in run.items() if k[:2] == (month, code)} for run in (then, final))
            changed = sum(abs(old[k] - new[k]) > 0.00001 for k in old.keys() & new.keys())
            expected = (len(old), len(new), changed, len(new.keys() - old.keys()), len(old.keys() - new.keys()))
            assert found[month, code] == expected


def test_without_late_lines_nothing_is_restated(spark, small_folder):
    class OnTime(ExtractSource):
        def extract(self, name):
            lines = super().extract(name)
            return lines.withColumn("extracted_at", F.lit(None).cast("timestamp")) if "extracted_at" in lines.columns else lines

    rows = PM.exceedance_restatement(RiskPipeline(OnTime(spark, small_folder))).collect()
    assert rows and all((r.changed, r.added, r.removed) == (0, 0, 0) for r in rows)
