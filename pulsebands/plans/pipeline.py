"""The run graph: raw extracts -> cleaned tables -> cohort -> scores -> bands.

``RiskPipeline`` builds each stage once, lazily, as a DataFrame; every query
and job takes the stages it needs. Nothing is collected: each property is a
logical plan, and Catalyst prunes what a given output does not use.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.operators import backtest as V
from pulsebands.operators import bands as B
from pulsebands.operators import clean as CL
from pulsebands.operators import cohort as H
from pulsebands.operators import fhir as X
from pulsebands.operators import ingest as I
from pulsebands.operators import scoring as S
from pulsebands.session import materialize
from pulsebands.sources import ExtractSource


class RiskPipeline:
    def __init__(self, source: ExtractSource, cfg: C.RiskConfig = C.DEFAULT):
        self.source = source
        self.spark: SparkSession = source.spark
        self.cfg = cfg
        # Tables handed in ready-made (e.g. read back from a run) rather than built here.
        self.given: frozenset[str] = frozenset()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: C.RiskConfig = C.DEFAULT, fmt: str = "parquet") -> "RiskPipeline":
        return cls(ExtractSource(spark, folder, fmt), cfg)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, rules_folder: str, tables: dict[str, DataFrame], cfg: C.RiskConfig = C.DEFAULT
    ) -> "RiskPipeline":
        """A pipeline whose cleaned tables (and optionally cohort) are given, e.g. read back from a run.

        Stages downstream of a given table start from it, so a job that wrote
        its cleaned tables scores from the written files: the files are the
        lineage cut, and a lost executor recomputes from them, not from the
        raw extracts.
        """
        p = cls(ExtractSource(spark, rules_folder), cfg)
        p.given = frozenset(tables)
        for name, df in tables.items():
            p.__dict__[name] = df
        if "patients" in tables:
            p.__dict__.setdefault("patient_demographics", tables["patients"])
        return p

    def with_config(self, cfg: C.RiskConfig) -> "RiskPipeline":
        """A pipeline over the same cleaned tables and cohort with another scoring config.

        The cleaned tables and the cohort are shared plan objects, so a job
        that scores under both configs reads and cleans the extracts once.
        """
        other = RiskPipeline(self.source, cfg)
        other.given = self.given
        for name in ("patients", "encounters", "observations", "conditions", "medications", "code_map", "cohort"):
            other.__dict__[name] = getattr(self, name)
        return other

    # -- raw extracts and rule tables ---------------------------------------

    def raw(self, name: str) -> DataFrame:
        return self.source.extract(name)

    @functools.cached_property
    def thresholds(self) -> DataFrame:
        return self.source.rule_table("marker_thresholds")

    @functools.cached_property
    def cohort_codes(self) -> DataFrame:
        return self.source.rule_table("cohort_codes")

    @functools.cached_property
    def raw_code_map(self) -> DataFrame:
        return self.source.rule_table("code_map")

    @functools.cached_property
    def code_map(self) -> DataFrame:
        return I.terminology_merge(self.raw_code_map)

    # -- ingest ------------------------------------------------------------

    @functools.cached_property
    def ingested_patients(self) -> DataFrame:
        return I.ingest_patients(self.raw("patients"))

    @functools.cached_property
    def ingested_encounters(self) -> DataFrame:
        return I.ingest_encounters(self.raw("encounters"))

    @functools.cached_property
    def ingested_observations(self) -> DataFrame:
        return I.ingest_observations(self.raw("observations"))

    @functools.cached_property
    def ingested_conditions(self) -> DataFrame:
        return I.ingest_conditions(self.raw("conditions"))

    @functools.cached_property
    def ingested_medications(self) -> DataFrame:
        return I.ingest_medications(self.raw("medications"))

    # -- cleaned tables ----------------------------------------------------

    @functools.cached_property
    def repaired_observations(self) -> DataFrame:
        """Readings without orphans, dates repaired, before plausibility rules."""
        return CL.repaired_by_patient(I.ingest_observations_by_patient(self.raw("observations")), self.ingested_patients)

    @functools.cached_property
    def patient_demographics(self) -> DataFrame:
        """Cleaned patients without the first reading date (same rows); see ``CL.patient_demographics``."""
        return CL.patient_demographics(self.ingested_patients, self.cfg)

    @functools.cached_property
    def patients(self) -> DataFrame:
        return CL.clean_patients(self.patient_demographics, self.first_reading_dates)

    @functools.cached_property
    def first_reading_dates(self) -> DataFrame:
        return CL.first_reading_dates(I.type_observations(self.raw("observations")), self.ingested_patients)

    @functools.cached_property
    def encounters(self) -> DataFrame:
        return CL.clean_encounters(self.ingested_encounters, self.ingested_patients)

    @functools.cached_property
    def observations(self) -> DataFrame:
        return CL.clean_observations(self.repaired_observations)

    @functools.cached_property
    def enriched_conditions(self) -> DataFrame:
        return CL.enriched_conditions(
            self.ingested_conditions, self.ingested_patients, self.code_map
        )

    @functools.cached_property
    def conditions(self) -> DataFrame:
        return CL.clean_conditions(self.enriched_conditions)

    @functools.cached_property
    def medications(self) -> DataFrame:
        return CL.clean_medications(self.ingested_medications, self.ingested_patients)

    # Fact tables for steps that first reduce them per patient and then join
    # patients of their own, which removes orphans. Removing them row by row
    # before would bring all rows of a patient into one task.

    @functools.cached_property
    def observations_with_orphans(self) -> DataFrame:
        if "observations" in self.given:
            return self.observations
        return CL.clean_observations(CL.redated_observations(self.ingested_observations, self.ingested_patients))

    @functools.cached_property
    def encounters_with_orphans(self) -> DataFrame:
        return self.encounters if "encounters" in self.given else CL.clean_encounters(self.ingested_encounters, None)

    @functools.cached_property
    def medications_with_orphans(self) -> DataFrame:
        return self.medications if "medications" in self.given else CL.clean_medications(self.ingested_medications, None)

    def cleaned_tables(self) -> dict[str, DataFrame]:
        return {
            "patients": self.patients,
            "conditions": self.conditions,
            "encounters": self.encounters,
            "observations": self.observations,
            "medications": self.medications,
        }

    # -- cohort ------------------------------------------------------------

    @functools.cached_property
    def condition_flags(self) -> DataFrame:
        return H.patient_condition_flags(self.conditions, self.cohort_codes, self.cfg)

    @functools.cached_property
    def cohort(self) -> DataFrame:
        return H.patient_cohort(self.patient_demographics, self.condition_flags, self.cfg)

    # -- scoring -----------------------------------------------------------

    @functools.cached_property
    def scoring_observations(self) -> DataFrame:
        """Cleaned readings that can fall in the scoring window.

        Built from the raw extract, the marker codes and the window (widened
        by one day for the birth-date repair) filter the typed lines before
        deduplication. Every line of a dedup key shares its code and date, so
        the filter keeps or drops whole keys and the result equals the cleaned
        table restricted to the window; only the window's lines are shuffled.
        A cleaned table handed in is used as it is.
        """
        if "observations" in self.given:
            return self.observations
        typed = S.window_candidates(I.type_observations(self.raw("observations")), self.cfg)
        redated = CL.redated_observations(I.dedup_observations(typed), self.ingested_patients)
        return CL.clean_observations(redated)

    @functools.cached_property
    def scoring_window(self) -> DataFrame:
        return S.scoring_window(self.scoring_observations, self.encounters, self.cohort, self.cfg)

    @functools.cached_property
    def flagged_readings(self) -> DataFrame:
        """Window readings with the acute flag, before the cohort filter.

        The cohort filter is applied after the monthly roll-up, on far fewer rows.
        """
        readings = S.window_readings(self.scoring_observations, self.cfg)
        return S.acute_encounter_flag(readings, self.encounters, self.cfg)

    @functools.cached_property
    def cohort_months(self) -> DataFrame:
        return S.cohort_months(
            S.month_rollup(self.flagged_readings), self.cohort, self.thresholds
        )

    @functools.cached_property
    def monthly_exceedance(self) -> DataFrame:
        return S.monthly_exceedance(self.cohort_months)

    @functools.cached_property
    def marker_aggregates(self) -> DataFrame:
        return S.marker_aggregates(self.cohort_months, self.cfg)

    @functools.cached_property
    def marker_scores(self) -> DataFrame:
        return S.marker_scores(self.cohort_months, self.cfg)

    @functools.cached_property
    def patient_rollup(self) -> DataFrame:
        return S.patient_rollup(self.marker_scores, self.cfg)

    @functools.cached_property
    def priority_scores(self) -> DataFrame:
        return S.priority_scores(self.patient_rollup, self.cfg)

    @functools.cached_property
    def temporal_signals(self) -> DataFrame:
        return S.temporal_signals(self.patient_rollup, self.cfg)

    # -- banding -----------------------------------------------------------

    @functools.cached_property
    def marker_tiers(self) -> DataFrame:
        return B.marker_tiers(self.marker_scores, self.cfg)

    @functools.cached_property
    def patient_tiers(self) -> DataFrame:
        return B.patient_tiers(self.patient_rollup)

    @functools.cached_property
    def dynamic_band(self) -> DataFrame:
        return B.dynamic_band(self.patient_tiers)

    @functools.cached_property
    def bmi_floor(self) -> DataFrame:
        return B.bmi_floor(self.dynamic_band, self.cfg)

    @functools.cached_property
    def band_adjustment(self) -> DataFrame:
        return B.band_adjustment(self.bmi_floor, self.cfg)

    @functools.cached_property
    def patient_bands(self) -> DataFrame:
        return B.patient_bands(self.band_adjustment, self.cfg)

    @functools.cached_property
    def patient_results(self) -> DataFrame:
        """Bands, priority string and temporal signals of every scored patient, from one roll-up pass."""
        return B.patient_bands(
            self.band_adjustment, self.cfg, (S.priority_string().alias("patient_string"), *S.temporal_result_columns())
        )

    # -- back-test ---------------------------------------------------------

    @functools.cached_property
    def holdout(self) -> "RiskPipeline":
        """The same cohort scored on the window start to the holdout cutoff, with holdout trend rules."""
        return self.with_config(C.holdout_config(self.cfg))

    def roll_up_both_windows(self) -> None:
        """Roll the readings up to months once, and start both this scoring and the holdout's from that file."""
        early = (F.col("observation_date") <= F.lit(self.holdout.cfg.window_end)).alias("early")
        months = materialize(S.month_rollup(self.flagged_readings, early), "months")
        for run, rows in ((self, S.merged_months(months)), (self.holdout, months.filter("early").drop("early"))):
            run.__dict__["cohort_months"] = S.cohort_months(rows, self.cohort, self.thresholds)

    @functools.cached_property
    def holdout_signals(self) -> DataFrame:
        return V.holdout_signals(self.holdout.marker_scores, self.cfg)

    @functools.cached_property
    def outcome_events(self) -> DataFrame:
        return V.outcome_events(self.encounters, self.cfg, self.holdout.cfg.window_end)

    # -- export ------------------------------------------------------------

    @functools.cached_property
    def export_roster(self) -> DataFrame:
        return X.export_roster(self.patient_demographics, self.cohort, self.patient_results)

    def fhir_resources(self, places: DataFrame, export: C.ExportConfig = C.DEFAULT_EXPORT) -> DataFrame:
        return X.fhir_resources(
            self.export_roster, self.conditions, self.observations_with_orphans, self.medications_with_orphans,
            self.encounters_with_orphans,
            self.thresholds, self.cohort_codes, export, places,
        )

    @functools.cached_property
    def sample_patients(self) -> DataFrame:
        """The few patients of the sample export, chosen once and written."""
        chosen = X.most_coded_patients(self.patient_demographics, self.conditions, C.DEFAULT_SAMPLE.patients)
        return materialize(self.ingested_patients.join(F.broadcast(chosen), "patient_id", "left_semi"), "sample-patients")

    def sample_resources(self) -> DataFrame:
        """Resources of the sample patients; only their lines are deduplicated and cleaned.

        Encounters are the exception: their first line per id may be another patient's.
        """
        ids = F.broadcast(self.sample_patients.select(F.col("patient_id").alias("PATIENT")))

        def lines(name: str) -> DataFrame:
            return self.raw(name).join(ids, "PATIENT", "left_semi")

        few = RiskPipeline(self.source, self.cfg)
        few.__dict__ |= {
            "ingested_patients": self.sample_patients,
            "ingested_conditions": I.ingest_conditions(lines("conditions")),
            "repaired_observations": CL.repaired_observations(I.ingest_observations(lines("observations")), self.sample_patients),
            "ingested_medications": I.ingest_medications(lines("medications")),
        }
        return X.sample_resources(few.patient_demographics, few.conditions, few.observations, few.medications, few.encounters)
