"""Finished bundles, held against a plain row-by-row load of the same sheets."""

import re

import pytest

from solum.operators.bundles import BundleLoad
from solum.operators.warehouse import LOAD_ORDER, Warehouse
from solum.plans import queries


def number(text):
    text = (text or "").strip(" \t\r\n").replace(",", ".")
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) else None


def code(text):
    return (text or "").strip(" \t\r\n")


def sheet(spark, folder, name):
    return sorted(spark.read.parquet(f"{folder}/{name}.parquet").collect(), key=lambda r: tuple(r)[:2])


def stored_owners(spark, folder):
    plots, profiles, elements = set(), set(), {}
    for r in sheet(spark, folder, "bundle_plots"):
        lon, lat = number(r.longitude), number(r.latitude)
        if code(r.project_name) and code(r.site_code) and code(r.plot_code) and None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90:
            plots.add(code(r.plot_code))
            if code(r.profile_code):
                profiles.add(code(r.profile_code))
    for r in sheet(spark, folder, "bundle_elements"):
        upper, lower = number(r.upper_depth), number(r.lower_depth)
        if code(r.profile_code) in profiles and None not in (upper, lower) and 0 <= upper < lower <= 500:
            elements.setdefault((code(r.profile_code), r.order_element), (upper, lower))
    return plots, profiles, elements


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bundles_are_loaded(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    _, _, elements = stored_owners(spark, folder)
    layers, specimens, results = {}, {}, {}
    for r in sheet(spark, folder, "bundle_elements"):
        if code(r.element_code) and code(r.profile_code):
            layers.setdefault((r.bundle_id, code(r.profile_code), code(r.element_code)), (code(r.profile_code), r.order_element))
    for r in sheet(spark, folder, "bundle_specimens"):
        layer = layers.get((r.bundle_id, code(r.profile_code), code(r.element_code)))
        if code(r.specimen_code) and layer in elements:
            specimens.setdefault(code(r.specimen_code), layer)
    procedures = {(p.bundle_id, p.position): (p.property_phys_chem_id, p.procedure_phys_chem_id) for p in sheet(spark, folder, "bundle_procedures")}
    observations = {
        (o.property_phys_chem_id, o.procedure_phys_chem_id): o
        for o in spark.read.parquet(f"{folder}/observation_phys_chem.parquet").collect()
    }
    for r in sheet(spark, folder, "bundle_specimens"):
        for place, cell in enumerate(r.lab_values or [], 1):
            value, o = number(cell), observations.get(procedures.get((r.bundle_id, place)))
            if value is None or o is None or code(r.specimen_code) not in specimens:
                continue
            if (o.value_min is None or value >= o.value_min) and (o.value_max is None or value <= o.value_max):
                layer = specimens[code(r.specimen_code)]
                results.setdefault((code(r.specimen_code), o.observation_phys_chem_id), (value, r.bundle_id, *layer, *elements[layer]))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in queries.load_bundles(spark, folder).collect()}
    assert results and got == results


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_descriptor_is_stored(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    plots, profiles, elements = stored_owners(spark, folder)
    terms = {tuple(r) for r in spark.read.parquet(f"{folder}/descriptor_terms.parquet").select("descriptor_level", "property_desc_id", "category_desc_id").collect()}
    expected = {}
    for r in sheet(spark, folder, "bundle_plots"):
        for level, owner, owners, pairs in (
            ("plot", code(r.plot_code), plots, r.descriptors),
            ("profile", code(r.profile_code), profiles, r.profile_descriptors),
        ):
            for pair in pairs or []:
                if owner in owners and None not in tuple(pair) and (level == "profile" or (level, *pair) in terms):
                    expected.setdefault((level, owner, None, pair[0]), pair[1])
    for r in sheet(spark, folder, "bundle_elements"):
        for pair in r.descriptors or []:
            if (code(r.profile_code), r.order_element) in elements and None not in tuple(pair) and ("element", *pair) in terms:
                expected.setdefault(("element", code(r.profile_code), r.order_element, pair[0]), pair[1])
    got = {tuple(r)[:4]: r.category for r in queries.load_bundle_descriptors(spark, folder).collect()}
    assert {key[0] for key in expected} == {"plot", "profile", "element"} and got == expected


def test_a_second_load_of_bundles_adds_nothing(spark, data_root, scratch):
    names = ["bundle_plots", "bundle_elements", "bundle_specimens", "bundle_procedures", "observation_phys_chem", "descriptor_terms"]
    tables = [spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in names]
    warehouse, added = Warehouse(spark, f"{scratch}/warehouse"), []
    for _ in range(2):
        plan = BundleLoad(warehouse, *tables)
        added.append(plan.store(LOAD_ORDER) | {"rejects": warehouse.log_rejects(plan.rejects)})
    assert all(added[0].values()) and not any(added[1].values())
