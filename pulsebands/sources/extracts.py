"""Raw extract and rule-table sources.

Extract fields are text exactly as exported. Each extract is read with an
explicit all-text schema and its fields are selected by name, so extra or
reordered columns in a delivery do not shift values. ``line_no`` is the line's
position in its extract; "first line wins" rules order by it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

# Fields read from each raw extract, in delivery order.
EXTRACT_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("Id", "BIRTHDATE", "DEATHDATE", "SSN", "GENDER", "RACE", "ETHNICITY", "INCOME", "CITY", "STATE"),
    "encounters": ("Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS", "REASONCODE", "REASONDESCRIPTION"),
    "observations": ("PATIENT", "ENCOUNTER", "DATE", "CATEGORY", "CODE", "DESCRIPTION", "VALUE", "UNITS", "TYPE"),
    "conditions": ("PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "START", "STOP"),
    "medications": (
        "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "START", "STOP",
        "REASONCODE", "REASONDESCRIPTION", "DISPENSES", "TOTALCOST",
    ),
}

# Extracts that carry a line number, and those that carry an arrival time.
_WITH_LINE_NO = {"patients", "encounters", "observations", "conditions"}
_WITH_ARRIVAL = {"encounters", "observations"}
# A delivery may lack these: the reading's type follows from its value.
OPTIONAL_COLUMNS = {"TYPE"}

RULE_TABLES = ("code_map", "marker_thresholds", "cohort_codes")


def extract_schema(name: str) -> T.StructType:
    """All-text schema of a raw extract plus its line number and arrival time."""
    fields = [T.StructField(c, _S) for c in EXTRACT_COLUMNS[name]]
    if name in _WITH_ARRIVAL:
        fields.append(T.StructField("extracted_at", T.TimestampType()))
    if name in _WITH_LINE_NO:
        fields.append(T.StructField("line_no", T.LongType()))
    return T.StructType(fields)


def _select_fields(df: DataFrame, name: str) -> DataFrame:
    schema = extract_schema(name)
    present = set(df.columns)
    if missing := [c for c in EXTRACT_COLUMNS[name] if c not in present | OPTIONAL_COLUMNS]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    if name in _WITH_LINE_NO and "line_no" not in present and len(df.inputFiles()) > 1:
        raise ValueError(f"{name} has several files and no line_no, so the order of its lines is unknown")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "line_no":
            # A single file without line numbers: number lines by position.
            cols.append(F.monotonically_increasing_id().alias("line_no"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract by name; a missing column is an error.

    Parquet extracts are projected to the named fields (only these reach the
    scan). CSV extracts are read with a header and every column as text.
    """
    if fmt == "csv":
        # Extract fields are never NULL: an empty field is the empty string, as exported.
        df = spark.read.options(
            header=True, escape='"', multiLine=False, nullValue="\u0000", emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        ).csv(path)
    else:
        df = spark.read.parquet(path)
    return _select_fields(df, name)


class ExtractSource:
    """A folder of extracts and rule tables, one ``<name>.<fmt>`` per table."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def extract(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.path(name), name, self.fmt)

    def rule_table(self, name: str) -> DataFrame:
        if name not in RULE_TABLES:
            raise ValueError(f"unknown rule table {name!r}")
        return self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))

