"""Conversions of lab units, learned from results whose true factors the test knows.

All rows are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from cohortlens.operators.units import labs_in_one_unit
from tests.tiny import table


def result(ident, lab, unit, value, low=None, high=None):
    return {"measurement_id": ident, "person_id": 1, "measurement_concept_id": 0, "measurement_type_concept_id": 0,
            "measurement_source_concept_id": lab, "unit_source_value": unit, "value_as_number": value,
            "range_low": low, "range_high": high}


def test_units_are_converted_by_range_or_by_value(spark):
    chosen = random.Random(6)
    rows, exact = [], {}

    def add(lab, unit, factor, many, limits=None):
        for _ in range(many):
            value = chosen.lognormvariate(3, 0.2)
            exact[len(rows)] = value
            low, high = (float(limits[0] * factor), float(limits[1] * factor)) if limits else (None, None)
            rows.append(result(len(rows), lab, unit, value * factor, low, high))

    add(1, "mg/dL", 1, 700, (10, 30))
    add(1, " MG/DL ", 1, 100, (10, 30))
    add(1, "g/L", 0.01, 120, (10, 30))
    add(1, "rare", 5, 99, (10, 30))
    add(2, "u", 1, 900)
    add(2, "k", 1000, 900)       # as many as the other unit, and first in order
    add(3, None, 1, 5)
    rows += [result(9000, None, "u", 1.0), result(9001, 1, "mg/dl", None), rows[0], rows[0]]
    got = labs_in_one_unit(table(spark, "measurement", rows).repartition(3)).collect()
    assert sorted(r.measurement_id for r in got) == sorted(exact)
    for r in got:
        lab, unit = rows[r.measurement_id]["measurement_source_concept_id"], rows[r.measurement_id]["unit_source_value"]
        assert r.unit == {1: "mg/dl", 2: "k", 3: None}[lab]
        if lab == 1:
            assert r.value is None if unit == "rare" else r.value == pytest.approx(exact[r.measurement_id])
        elif lab == 2:
            assert r.value == pytest.approx(exact[r.measurement_id] * 1000, rel=0.05)
        else:
            assert r.value is None
    assert labs_in_one_unit(table(spark, "measurement", [])).collect() == []
