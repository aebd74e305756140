"""Warehouse loads: idempotence, incremental batches and referential integrity."""

import os

import pytest
from pyspark.sql import functions as F

from solum.operators import load as L
from helpers import T0, survey, upload_row
from solum.operators.warehouse import LOAD_ORDER, Warehouse
from solum.sources.tables import SurveyTables

NATURAL_KEYS = {
    "project": ["project_name"],
    "site": ["site_code"],
    "project_site": ["site_code", "project_name"],
    "plot": ["plot_code"],
    "profile": ["profile_code"],
    "element": ["profile_code", "order_element"],
    "specimen": ["specimen_code"],
    "result_phys_chem": ["specimen_code", "observation_phys_chem_id"],
    "result_desc_plot": ["plot_code", "descriptor"],
    "result_desc_profile": ["profile_code", "descriptor"],
    "result_desc_element": ["profile_code", "order_element", "descriptor"],
}


@pytest.fixture(scope="module")
def small(spark, data_root):
    return SurveyTables.read(spark, os.path.join(data_root, "sf0.001"))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_second_load_adds_nothing(spark, small, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = wh.load(small)
    assert first["result_phys_chem"] > 0 and first["plot"] > 0
    second = wh.load(small)
    assert all(second[name] == 0 for name in LOAD_ORDER), second
    assert second["rejects"] == 0 and wh.read("rejects").count() == first["rejects"] > 0


def test_incremental_batches_match_one_load(spark, small, scratch):
    whole = Warehouse(spark, os.path.join(scratch, "whole"))
    whole.load(small)
    order = [r.upload_id for r in small.uploads.orderBy("received_at", "upload_id").collect()]
    early, late = order[: len(order) // 2], order[len(order) // 2 :]

    def part(ids):
        def keep(df):
            return df.filter(F.col("upload_id").isin(ids))

        return SurveyTables(
            samples=keep(small.samples), uploads=small.uploads, mapping=keep(small.mapping),
            catalog=small.catalog, observations=small.observations, vocabulary=small.vocabulary,
            plot_descriptions=keep(small.plot_descriptions),
            horizon_descriptions=keep(small.horizon_descriptions),
        )

    batches = Warehouse(spark, os.path.join(scratch, "batches"))
    batches.load(part(early))
    batches.load(part(late))
    for name, key in NATURAL_KEYS.items():
        cols = [c for c in whole.read(name).columns if c not in ("project_id", "site_id")]
        assert rows(batches.read(name), cols) == rows(whole.read(name), cols), name


def test_late_line_gets_its_own_layer(spark, scratch):
    """A line that arrives after its neighbours keeps its own depths, and so do they."""
    # Made-up profile of three layers; the second one arrives late.
    depths = {1: ("0", "10"), 2: ("10", "20"), 3: ("20", "30")}

    def lines(*numbers):
        rows = [
            dict(
                upload_id=1, line_no=n, received_at=T0, texid=f"S{n}", lon="10", lat="45", top=depths[n][0],
                bottom=depths[n][1], project_name="P", site_code="S", plot_code="PL", profile_code="PR",
            )
            for n in numbers
        ]
        return survey(spark, rows, [upload_row(1, T0)], [])

    wh = Warehouse(spark, os.path.join(scratch, "late"))
    wh.load(lines(1, 3))
    wh.load(lines(1, 2, 3))
    assert wh.load(lines(1, 2, 3))["element"] == 0
    layers = wh.read("specimen").join(wh.read("element").drop("upload_id", "line_no"), ["profile_code", "order_element"])
    assert rows(layers, ["specimen_code", "upper_depth", "lower_depth"]) == [
        ("S1", 0.0, 10.0), ("S2", 10.0, 20.0), ("S3", 20.0, 30.0)
    ]
    assert wh.read("element").count() == 3


@pytest.fixture(scope="module")
def loaded(spark, small):
    import tempfile

    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="solum-wh-"), "wh"))
    wh.load(small)
    return wh


def test_no_dangling_references(loaded):
    r = loaded.read

    def dangling(child, parent, keys):
        return r(child).join(r(parent), keys, "left_anti").count()

    assert dangling("profile", "plot", ["plot_code"]) == 0
    assert dangling("element", "profile", ["profile_code"]) == 0
    assert dangling("specimen", "element", ["profile_code", "order_element"]) == 0
    assert dangling("result_phys_chem", "specimen", ["specimen_code"]) == 0
    assert dangling("result_desc_plot", "plot", ["plot_code"]) == 0
    assert r("plot").join(r("site"), "site_code", "left_anti").count() == 0


def test_every_line_is_stored_or_refused(small, loaded):
    """Every depth-refused distinct line is logged once in the reject table."""
    wh = loaded
    depths = L.validate_depths(small.samples)
    refused = depths.filter(F.col("reason").isNotNull()).count()
    rejects = wh.read("rejects").filter(F.col("stage") == "element").count()
    assert refused == rejects


def test_dedupe_keeps_lowest_id(spark):
    df = spark.createDataFrame(
        [(3, "A"), (1, "A"), (2, "B"), (4, None), (5, None)], "site_id long, site_code string"
    )
    got = sorted(tuple(r) for r in L.dedupe_keep_lowest(df, ["site_code"], "site_id").collect())
    assert got == [(1, "A"), (2, "B"), (4, None), (5, None)]


def test_profile_descriptors_checked_only_with_a_vocabulary(spark):
    from solum.schemas import DESCRIPTOR_VOCABULARY, PLOT_DESCRIPTIONS

    # Made-up descriptions: 'moon' is outside any vocabulary.
    names = PLOT_DESCRIPTIONS.fieldNames()
    row = dict(upload_id=1, plot_code="PL1", profile_code=" PR1", soilGroupWRB="moon", descriptionStatus="complete")
    desc = spark.createDataFrame([tuple(row.get(n) for n in names)], PLOT_DESCRIPTIONS)
    uploads = spark.createDataFrame([(1, None)], "upload_id long, received_at timestamp")
    profiles = spark.createDataFrame([("PR1",)], "profile_code string")
    vocab = spark.createDataFrame([("profile", "descriptionStatus", "complete")], DESCRIPTOR_VOCABULARY)
    unchecked = {(r.descriptor, r.category) for r in L.load_profile_descriptors(desc, uploads, profiles).collect()}
    assert unchecked == {("soilGroupWRB", "moon"), ("descriptionStatus", "complete")}
    checked = L.load_profile_descriptors(desc, uploads, profiles, vocabulary=vocab).collect()
    assert {(r.descriptor, r.category) for r in checked} == {("descriptionStatus", "complete")}
