"""The linkage job: which registrations are the same person."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from pulsebands.operators import linkage as K
from pulsebands.operators.components import connected_components
from pulsebands.sources import read_table, write_table


def patient_linkage(lines: DataFrame, out: str) -> DataFrame:
    """Group the registrations in raw patient ``lines`` by person.

    The linked pairs and their points are written under ``out/links``, the groups
    under ``out/people``. Neither holds a social security number.
    """
    people = K.registrations(lines)
    write_table(K.links(people), os.path.join(out, "links"))
    links = read_table(lines.sparkSession, os.path.join(out, "links"))
    write_table(K.people_groups(people, connected_components(links)), os.path.join(out, "people"))
    return read_table(lines.sparkSession, os.path.join(out, "people"))
