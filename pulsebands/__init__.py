"""Population-scale clinical risk stratification on Spark.

Raw health-record extracts are typed, deduplicated and cleaned; a
chronic-disease cohort is selected; five biomarkers are scored month by month
against guideline thresholds; each patient gets an explainable risk band from
1 to 4, which is back-tested against later acute encounters, checked for
drift between runs and exported as FHIR R4 bundles and report tables.

For analytics on synthetic data; not validated for clinical use.
"""

__version__ = "0.1.0"
