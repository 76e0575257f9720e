"""Registrations that are probably the same person under different ids.

A pair of registrations scores points for fields that agree. Every way to
reach the required points comes down to some fields being equal together, so
pairs are found by grouping on those fields: any two registrations of a
group are linked. Each is therefore linked to the group's first one only, which
connects the same people as all pairs would, however many share a value.
"""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields worth one point each.
MINOR_FIELDS = ("GENDER", "RACE", "ETHNICITY", "INCOME", "CITY", "STATE")
FIELDS = ("SSN", "BIRTHDATE", *MINOR_FIELDS)
SAME_SSN, SSN_BUT_ONE, SAME_BIRTHDATE = 6, 4, 5
LINK_POINTS = 11


def registrations(lines: DataFrame) -> DataFrame:
    """The first line of each patient id, with comparable fields: trimmed, in lower case, NULL if blank."""
    fields = {f: F.lower(F.trim(f)) for f in FIELDS} | {"BIRTHDATE": F.substring(F.trim("BIRTHDATE"), 1, 10)}
    first = lines.groupBy(F.col("Id").alias("patient_id")).agg(F.min(F.struct("line_no", *FIELDS)).alias("r")).select("patient_id", "r.*")
    return first.select("patient_id", *[F.when(text != "", text).alias(f) for f, text in fields.items()])


def _key(kind: str, *parts: str | Column) -> Column:
    """A grouping key from text parts; NULL if one of them is.

    It is a digest of 16 bytes, since every registration is shuffled under many keys.
    """
    columns = [F.col(p) if isinstance(p, str) else p for p in parts]
    complete = functools.reduce(operator.and_, [c.isNotNull() for c in columns])
    return F.when(complete, F.unhex(F.md5(F.to_json(F.array(F.lit(kind), *columns)))))


def _groups(keyed: DataFrame) -> DataFrame:
    """Rows of ``keyed`` (key and patient_id) whose key others have too, with the first such registration's id."""
    shared = keyed.groupBy("key").agg(F.min("patient_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return keyed.join(shared, "key")


def _with_keys(people: DataFrame, keys: Column) -> DataFrame:
    return people.select("patient_id", F.explode(F.array_compact(keys)).alias("key"))


def points(first: str) -> Column:
    """Points of the pair of a row's own fields and those in the struct ``first``."""

    def same(field: str) -> Column:
        return F.coalesce(F.col(field) == F.col(f"{first}.{field}"), F.lit(False))

    near = (F.length("SSN") == F.length(f"{first}.SSN")) & (
        F.size(F.filter(F.arrays_zip(F.split("SSN", "").alias("x"), F.split(f"{first}.SSN", "").alias("y")), lambda c: c["x"] != c["y"])) == 1
    )
    ssn = F.when(same("SSN"), SAME_SSN).when(near, SSN_BUT_ONE).otherwise(0)
    minor = functools.reduce(operator.add, [same(f).cast("int") for f in MINOR_FIELDS])
    return ssn + F.when(same("BIRTHDATE"), SAME_BIRTHDATE).otherwise(0) + minor


def links(people: DataFrame) -> DataFrame:
    """Pairs of registrations with enough points, enough of them to connect everyone who belongs together: a, b, points."""
    # Without a similar number, all other fields must be equal. With the same
    # number, the birth date or five minor fields must be.
    equal = [_key("number, birth", "SSN", "BIRTHDATE"), _key("all but number", "BIRTHDATE", *MINOR_FIELDS)]
    equal += [_key("number, " + " ".join(five), "SSN", *five) for five in itertools.combinations(MINOR_FIELDS, 5)]
    found = _groups(_with_keys(people, F.array(*equal)))

    # Numbers that differ in one character are equal without it. They need the birth date and two minor fields too,
    # which are looked at only where the rest already agrees.
    without_one = F.transform(
        F.sequence(F.lit(1), F.length("SSN")),
        lambda k: _key("but one", k.cast("string"), F.substring("SSN", F.lit(1), k - 1), F.substring("SSN", k + 1, F.length("SSN")), F.col("BIRTHDATE")),
    )
    alike = _groups(_with_keys(people, without_one)).drop("first_id").join(people.hint("merge"), "patient_id")
    two = [_key(" ".join(pair), *pair) for pair in itertools.combinations(MINOR_FIELDS, 2)]
    narrower = F.explode(F.array_compact(F.array(*two)))
    alike = alike.select("patient_id", "key", narrower.alias("two")).select("patient_id", F.concat("key", "two").alias("key"))
    pairs = found.unionByName(_groups(alike)).filter(F.col("patient_id") != F.col("first_id")).select("patient_id", "first_id").distinct()
    # Only linked registrations need their fields again, for the points.
    first = people.select(F.col("patient_id").alias("first_id"), F.struct(*FIELDS).alias("first"))
    scored = pairs.join(people.hint("merge"), "patient_id").join(first.hint("merge"), "first_id")
    return scored.select(F.col("first_id").alias("a"), F.col("patient_id").alias("b"), points("first").alias("points"))


def people_groups(people: DataFrame, components: DataFrame) -> DataFrame:
    """Every registration with the smallest id of its group and the group's size; ``components``: node, component."""
    person = people.select("patient_id").join(components.withColumnRenamed("node", "patient_id"), "patient_id", "left")
    person = person.select("patient_id", F.coalesce("component", "patient_id").alias("person_id"))
    sizes = person.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return person.join(sizes, "person_id").select("patient_id", "person_id", "group_size")
