"""Depth intervals, carbon stocks, completed mappings and clean arrivals on small hand-worked tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from solum.operators.audit import clean_since
from solum.operators.depth_intervals import carbon_stocks, estimate_bulk_density, standard_depth_values
from solum.operators.views import Stored


@pytest.fixture(scope="module")
def stored(spark):
    """Profile A is measured to 40 cm, B has a gap, C overlaps itself, D has no layers."""
    layers = [("A", 1, 10.0, 40.0), ("A", 2, 0.0, 10.0), ("B", 1, 0.0, 10.0), ("B", 2, 20.0, 30.0)]
    layers += [("C", 1, 0.0, 20.0), ("C", 2, 10.0, 30.0)]
    specimens = [(f"{p}{n}", p, n) for p, n, *_ in layers]
    results = [(code, o, v) for code, *_ in specimens for o, v in ((1, 20.0), (2, 40.0), (3, 1.5))]
    results = [r for r in results if r[0] != "A2"] + [("A2", 1, 10.0), ("A2", 3, 1.0)]
    table = spark.createDataFrame
    return Stored(
        projects=None,
        sites=None,
        project_sites=None,
        plots=table([("P", 5.0, 50.0)], "plot_code string, longitude double, latitude double"),
        profiles=table([(p, "P") for p in "ABCD"], "profile_code string, plot_code string"),
        elements=table(layers, "profile_code string, order_element long, upper_depth double, lower_depth double"),
        specimens=table(specimens, "specimen_code string, profile_code string, order_element long"),
        results=table(results, "specimen_code string, observation_phys_chem_id long, value double"),
        observations=table(
            [(1, "organic_carbon"), (2, "organic_carbon"), (3, "bulk_density")],
            "observation_phys_chem_id long, property_phys_chem_id string",
        ),
    )


def test_carbon_stock_needs_full_cover(stored):
    got = {r.profile_code: r.stock_t_ha for r in carbon_stocks(stored).collect()}
    assert got == {"A": pytest.approx(10 * 1.0 * 10 * 0.1 + 30 * 1.5 * 20 * 0.1), "B": None, "C": None, "D": None}


def test_missing_densities_lie_on_the_fitted_line(spark, stored):
    values = [("A1", 1, 4.0), ("A1", 3, 1.5), ("A2", 1, 16.0), ("A2", 3, 1.1), ("B1", 1, 9.0), ("B2", 3, 1.2), ("C1", 1, -1.0)]
    schema = "specimen_code string, observation_phys_chem_id long, value double"

    def estimated(results):
        rows = estimate_bulk_density(replace(stored, results=spark.createDataFrame(results, schema))).collect()
        return {(r.profile_code, r.order_element): (r.carbon_g_kg, r.density_g_cm3, r.measured) for r in rows}

    assert estimated(values) == {
        ("A", 1): (4.0, 1.5, True),
        ("A", 2): (16.0, 1.1, True),
        ("B", 1): (9.0, pytest.approx(1.3), False),
    }
    # a single carbon value fixes no line
    assert estimated([v for v in values if v[0] != "A2"])["B", 1] == (9.0, None, False)
    assert estimated([]) == {}


def test_standard_depths_weigh_layers_by_overlap(stored):
    rows = standard_depth_values(stored).where("property_phys_chem_id = 'organic_carbon' and profile_code = 'A'")
    got = {(r.interval_top, r.interval_bottom): (r.mean_value, r.measured_cm) for r in rows.collect()}
    assert got == {(0, 5): (10.0, 5.0), (5, 15): (20.0, 10.0), (15, 30): (30.0, 15.0), (30, 60): (30.0, 10.0)}


def test_clean_since_starts_after_the_last_flagged_arrival(spark):
    first, second = datetime(2024, 1, 1), datetime(2024, 1, 2)
    lines = [(1, 1, first), (1, 2, second), (1, 3, second), (2, 1, first), (2, 2, second), (3, 1, second)]
    lines = spark.createDataFrame(lines, "upload_id long, line_no long, received_at timestamp")
    flags = spark.createDataFrame([(1, 1), (2, 2)], "upload_id long, line_no long")
    got = {tuple(r) for r in clean_since(lines, {"one": flags, "two": flags}).collect()}
    assert got == {(1, second, 2), (2, None, 0), (3, second, 1)}
