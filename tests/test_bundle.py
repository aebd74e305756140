"""Bundles: generated codes, write and read back, workbook layout, flattening and melting.

The sample lines are made up for the test.
"""

import os

import pytest

from helpers import T0, survey, upload_row
from solum.operators import harmonize as H
from solum.operators import load as L

ROWS = [
    # two positions without plot or profile codes; the second profile is listed deepest first
    dict(texid="A1", lon="10.5", lat="45.1", top="0", bottom="20", ph_h2o="6,5", ph_kcl="5.0"),
    dict(texid="A2", lon="10.50", lat="45.1", top="20", bottom="40", ph_h2o="7"),
    dict(texid="B2", lon="11", lat="46", top="30", bottom="60", ph_h2o="6"),
    dict(texid="B1", lon="11", lat="46", top="0", bottom="30", ph_h2o="6"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        dict(r, upload_id=1, line_no=i, received_at=T0, project_name="P", site_code="S")
        for i, r in enumerate(ROWS, 1)
    ]
    mapping = [(1, "ph_h2o", "acidity", "in_water", "pH"), (1, "ph_kcl", "acidity", "in_kcl", "pH")]
    return survey(spark, rows, [upload_row(1, T0)], mapping)


def coded_bundle(t):
    lines = H.with_generated_codes(t.samples, plot_mapped=False, profile_mapped=False)
    return H.harmonize(lines, t.uploads, t.mapping, t.catalog)


def test_generated_codes_follow_first_appearance(tables):
    b = coded_bundle(tables)
    plots = sorted((r.plot_index, r.plot_code, r.profile_code, r.n_layers) for r in b.plot.collect())
    assert plots == [(1, "1_plot_1", "1_profile_1", 2), (2, "1_plot_2", "1_profile_2", 2)]
    elements = {r.element_code: (r.profile_code, r.order_element) for r in b.element.collect()}
    assert elements == {
        "A1": ("1_profile_1", 1), "A2": ("1_profile_1", 2),
        "B2": ("1_profile_2", 1), "B1": ("1_profile_2", 2),
    }


def test_every_bundle_table_names_a_line(tables):
    b = H.harmonize(tables.samples, tables.uploads, tables.mapping, tables.catalog)
    lines = {name: sorted(r.line_no for r in df.select("line_no").collect()) for name, df in b.tables().items()}
    each, plots = [1, 2, 3, 4], [1, 3]
    assert lines == {
        "plot": plots, "profile": plots, "metadata": plots, "procedures": [1, 1],
        "element": each, "specimen": each, "original": each,
    }


def test_flatten_and_melt(tables):
    b = H.harmonize(tables.samples, tables.uploads, tables.mapping, tables.catalog)
    # Both plots share a null profile code, so joining on it multiplies rows.
    assert L.flatten_bundle(b).count() == 8
    coded = coded_bundle(tables)
    assert L.flatten_bundle(coded).count() == 4
    long = L.melt_measurements(b.specimen, b.procedures)
    got = sorted((r.specimen_code, r.property_phys_chem_id, r.procedure_phys_chem_id, r.value) for r in long.collect())
    assert ("A1", "acidity", "in_kcl", 5.0) in got and ("A1", "acidity", "in_water", 6.5) in got
    assert len(got) == 5
    enriched = L.enrich_procedures(b.procedures, tables.catalog).collect()
    assert {r.definition for r in enriched} == {"Water suspension", "KCl suspension"}
