"""Run parameters: dates, code sets, marker rules and version tags.

Everything that a scoring run depends on lives in one frozen object, so a
back-test is the same scorer under a second config (``holdout_config``), not a
second copy of the code.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# LOINC codes of the readings the pipeline uses.
SBP = "8480-6"
DBP = "8462-4"
HBA1C = "4548-4"
LDL = "18262-6"
BMI = "39156-5"
EGFR = "33914-3"

# Display names of the scored markers, keyed by LOINC code.
MARKER_NAMES = {
    SBP: "Systolic BP",
    HBA1C: "HbA1c",
    LDL: "LDL Cholesterol",
    BMI: "BMI",
    EGFR: "eGFR",
}

# Markers with a guideline threshold (eGFR is summarised without one).
THRESHOLDED_MARKERS = (SBP, HBA1C, LDL, BMI)
SCORED_MARKERS = (SBP, HBA1C, LDL, BMI, EGFR)
# Markers whose trend and variance feed the patient-level temporal signals.
TEMPORAL_MARKERS = (SBP, HBA1C, LDL)

# Order in which the dynamic markers compete for the band driver on ties.
DYNAMIC_DRIVER_ORDER = (SBP, HBA1C, LDL, EGFR)

DATA_SUFFICIENT = "DATA_SUFFICIENT"
PARTIALLY_SUFFICIENT = "PARTIALLY_SUFFICIENT"
DATA_INSUFFICIENT = "DATA_INSUFFICIENT"


@dataclasses.dataclass(frozen=True)
class TierRule:
    """Cut points for a severity tier 0-3.

    ``ascending`` rules give tier 0 below the first cut (``value < cut``);
    descending rules give tier 0 at or above it (``value >= cut``).
    ``on_mean_i`` rules tier the mean exceedance with ``<=`` cuts and treat
    0 or NULL as tier 0.
    """

    cuts: tuple[float, float, float]
    ascending: bool = True
    on_mean_i: bool = False


@dataclasses.dataclass(frozen=True)
class RiskConfig:
    snapshot_date: dt.date = dt.date(2026, 4, 6)
    window_start: dt.date = dt.date(2025, 4, 6)
    window_end: dt.date = dt.date(2026, 4, 6)
    # Encounter classes that make a blood-pressure reading acute (exact text).
    acute_classes: tuple[str, ...] = ("inpatient", "emergency")
    min_readings: int = 2
    # Months needed for DATA_SUFFICIENT; exactly two months is partial.
    min_months: int = 3
    # 365 / 30.44 truncated: the coverage denominator.
    total_months: int = 11
    variance_threshold: float = 0.001
    # Trend dead band per marker; None means the marker never leaves STABLE
    # when data sufficient.
    dead_bands: tuple[tuple[str, float | None], ...] = (
        (SBP, 0.038),
        (HBA1C, 0.038),
        (LDL, 0.090),
        (BMI, None),
    )
    # Back-test variants of the trend rules.
    missing_trend_is_stable: bool = False
    keep_insufficient_variance: bool = False
    # Cohort rule: acute MI counts as RECENT within this many days of the snapshot.
    recent_mi_days: int = 365
    tiers: tuple[tuple[str, TierRule], ...] = (
        (SBP, TierRule((140.0, 160.0, 180.0))),
        (HBA1C, TierRule((7.0, 8.5, 10.0))),
        (LDL, TierRule((0.0, 0.25, 0.50), on_mean_i=True)),
        (BMI, TierRule((25.0, 30.0, 35.0))),
        (EGFR, TierRule((60.0, 45.0, 30.0), ascending=False)),
    )
    # Band floors set by the BMI tier (tier -> floor); other tiers give 1.
    bmi_floors: tuple[tuple[int, int], ...] = ((2, 2), (3, 3))
    max_band: int = 4
    recent_cvd_min_band: int = 2
    # Version tags written into the result tables.
    cohort_version: str = "20260406_COHORT_V1"
    priority_bundle: str = "20260418_PS_V4"
    temporal_bundle: str = "20260418_TEMPORAL_V3"
    bands_bundle: str = "20260418_BANDS_V6"
    threshold_version: str = "NICE_NG136_NG28_NG238_20260406"
    egfr_threshold_version: str = "NICE_NG203_KDIGO2012"

    def dead_band(self, loinc: str) -> float | None:
        return dict(self.dead_bands).get(loinc)

    def tier_rule(self, loinc: str) -> TierRule:
        return dict(self.tiers)[loinc]

    @property
    def recent_mi_since(self) -> dt.date:
        return self.snapshot_date - dt.timedelta(days=self.recent_mi_days)


DEFAULT = RiskConfig()

# Holdout cutoff: the back-test scores readings up to this day and watches
# acute encounters after it, up to the end of the full window.
HOLDOUT_CUTOFF = dt.date(2025, 10, 6)


def holdout_config(base: RiskConfig = DEFAULT, cutoff: dt.date = HOLDOUT_CUTOFF) -> RiskConfig:
    """The back-test's scorer: a shorter window and its own trend rules.

    Every marker gets the 0.038 dead band, a sufficient marker without a
    trend counts as STABLE and variance is kept for insufficient markers.
    The cohort still comes from the final snapshot, which leaks later
    information into the back-test; that is part of the design.
    """
    return dataclasses.replace(
        base,
        window_end=cutoff,
        dead_bands=tuple((code, 0.038) for code in THRESHOLDED_MARKERS),
        missing_trend_is_stable=True,
        keep_insufficient_variance=True,
    )


@dataclasses.dataclass(frozen=True)
class ExportConfig:
    """FHIR export settings.

    Bundle id and time are inputs, so a rerun on the same data writes the
    same lines. ``parts`` is the number of folders the export is split into;
    each holds Bundles of at most ``patients_per_bundle`` patients.
    ``compression`` ("gzip") packs the files of a large export.
    """

    base_url: str = "https://pulsebands.example/fhir/"
    bundle_id: str = "pulsebands-export"
    bundle_time: str = "2026-04-06T00:00:00Z"
    # Date written as the risk assessment's occurrence.
    assessment_date: dt.date = dt.date(2026, 4, 6)
    parts: int = 3
    patients_per_bundle: int = 100
    compression: str = "none"
    bp_panel_limit: int = 50
    observation_limit: int = 50
    medication_limit: int = 10
    encounter_limit: int = 5
    # Readings of the exported labs and BMI (the blood-pressure pair is a panel).
    observation_codes: tuple[str, ...] = (HBA1C, LDL, BMI, EGFR)


DEFAULT_EXPORT = ExportConfig()


@dataclasses.dataclass(frozen=True)
class SampleExportConfig:
    """The unscored sample export: a few richly coded patients, plain resources."""

    base_url: str = "https://pulsebands.example/fhir/"
    bundle_id: str = "pulsebands-sample"
    bundle_time: str = "2026-04-06T00:00:00Z"
    patients: int = 2
    observation_limit: int = 20
    medication_limit: int = 10
    encounter_limit: int = 5
    # Codes dropped from the sample after the reading limit (not valid LOINC).
    dropped_codes: tuple[str, ...] = ("X9999-2",)


DEFAULT_SAMPLE = SampleExportConfig()
