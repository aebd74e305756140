"""A ten-line upload that trips every input check and every depth rule.

The lines, codes and values are made up for the test. Line numbers below are
the 1-based positions of the lines in the upload.
"""

import pytest

from helpers import T0, survey, upload_row
from solum.operators import load as L
from solum.operators import quality as Q
from solum.operators.lines import distinct_lines

LINES = [
    # texid, lon, lat, top, bottom, date, profile, plot, ph, soc, clay
    ("A1", "10.5", "45.1", "0", "20", "2020", "PR1", "PL1", "6,5", "1.2", "250"),
    ("A2", "10.5", "45.1", "20", "50", "2021-03-04", "PR1", "PL1", "7.0", "0.8", "300"),
    ("B1", "east", "45.2", "0", "10", "2020-01-01", "PR2", "PL2", "6.0", "1.0", "100"),
    ("B2", "200", None, "0", "10", "2020-01-01", "PR3", "PL3", "6.0", "1.0", "100"),
    ("C1", "11", "46", "top", "10", "2021-02-30", "PR4", "PL4", "6.0", "<0.1", "100"),
    ("C2", "11", "46", "30", "30", "04/03/2021", "PR5", "PL4", "15", "1.0", "100"),
    ("D1", "12", "47", "0", None, None, "PRX", "PL5", "6.0", "1.0", "1200"),
    ("D1", "12", "47", "10", "20", "2020", "PRX", None, "6.0", "1.0", None),
    ("E1", "180", "-90", "-5", "10", "2020", "PR6", "PL6", "14", "0", "1000"),
    ("E2", "180", "-90", "10", "600", "2020", "PR6", "PL6", "0", "1.0", "100"),
]
MAPPING = [
    (1, "ph_h2o", "acidity", "in_water", "pH"),
    (1, "soc", "organic_carbon", "combustion", "%"),
    (1, "clay", "clay_fraction", "pipette", "g/kg"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for i, (tid, lon, lat, top, bottom, date, prof, plot, ph, soc, clay) in enumerate(LINES, 1):
        rows.append(
            dict(
                upload_id=1, line_no=i, received_at=T0, texid=tid, lon=lon, lat=lat, top=top,
                bottom=bottom, sampling_date=date, project_name="P", site_code="S",
                profile_code=prof, plot_code=plot, ph_h2o=ph, soc=soc, clay=clay,
            )
        )
    # The same line delivered twice must count once everywhere.
    rows.append(dict(rows[0]))
    return survey(spark, rows, [upload_row(1, T0)], MAPPING)


def lines_of(df):
    return sorted(r.line_no for r in df.select("line_no").collect())


@pytest.mark.parametrize(
    "check, expected",
    [
        ("non_numeric_coords", [3]),
        ("non_numeric_depths", [5]),
        ("duplicate_sample_ids", [7, 8]),
        ("missing_coords", [3, 4]),
        ("missing_depths", [5, 7]),
        ("bad_depth_order", [6]),
        ("invalid_dates", [5, 6]),
        ("invalid_profile_codes", [7, 8]),
        ("inconsistent_profile_codes", [5, 6]),
        ("invalid_plot_codes", [8]),
        ("inconsistent_plot_codes", [7, 8]),
    ],
)
def test_line_checks(tables, check, expected):
    assert lines_of(getattr(Q, check)(tables.samples)) == expected


def test_non_numeric_property_cells(tables):
    rows = Q.non_numeric_properties(tables.samples, tables.mapping).collect()
    assert [(r.line_no, r.soil_property, r.value) for r in rows] == [(5, "soc", "<0.1")]


def test_out_of_range_after_conversion(tables):
    rows = Q.out_of_range_values(tables.samples, tables.mapping, tables.catalog).collect()
    got = sorted((r.line_no, r.soil_property, r.value_converted) for r in rows)
    assert got == [(6, "ph_h2o", 15.0), (7, "clay", pytest.approx(120.0))]


def test_depth_rules_in_order(tables):
    rows = L.validate_depths(tables.samples).collect()
    reasons = {r.line_no: r.reason for r in rows}
    assert len(rows) == 10
    assert {k for k, v in reasons.items() if v == "missing_depth"} == {5, 7}
    assert {k for k, v in reasons.items() if v == "negative_upper"} == {9}
    assert {k for k, v in reasons.items() if v == "upper_not_below_lower"} == {6}
    assert {k for k, v in reasons.items() if v == "too_deep"} == {10}


def test_summary_counts_every_check(tables):
    checks = Q.run_checks(tables.samples, tables.mapping, tables.catalog)
    summary = Q.qc_summary(checks, distinct_lines(tables.samples)).collect()
    counts = {r.check: r.n_rows for r in summary}
    assert list(counts) == Q.CHECK_NAMES or set(counts) == set(Q.CHECK_NAMES)
    assert counts["out_of_range_df"] == 2 and counts["duplicates_df"] == 2
    assert all(v > 0 for v in counts.values())


def test_distinct_input_gives_the_same_report(tables):
    from solum.operators.lines import distinct_lines

    raw = Q.run_checks(tables.samples, tables.mapping, tables.catalog)
    once = Q.run_checks(distinct_lines(tables.samples), tables.mapping, tables.catalog, distinct_input=True)
    for name in Q.CHECK_NAMES:
        assert sorted(map(tuple, raw[name].collect())) == sorted(map(tuple, once[name].collect())), name
