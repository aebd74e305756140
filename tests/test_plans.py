"""Plan checks: JVM-side expressions, pruned scans and pushed filters."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from solum.functions import num
from solum.operators import depth_intervals as D
from solum.operators import load as L
from solum.operators import views as V
from solum.plans import queries as q
from solum.sources.tables import SurveyTables


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_no_python_udfs_in_query_plans(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ["out_of_range_values", "derive_plots", "inconsistent_plot_codes", "resent_uploads", "measurements"]:
        plan = plan_of(getattr(q, name)(spark, data_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(q.invalid_dates(spark, os.path.join(data_root, "sf0.001")))
    assert "field_notes" not in plan and "ph_h2o" not in plan


def test_box_filter_reaches_plot_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stored = q._stored(spark, data_dir)
    box = V.within_bbox(V.locations(stored), -5.0, 40.0, 12.0, 52.0)
    plan = plan_of(box)
    assert "PushedFilters: [IsNotNull(longitude), IsNotNull(latitude), GreaterThanOrEqual(longitude" in plan


def test_no_global_window_over_lines(spark, data_root):
    """A window without partitioning may only run over per-partition counts."""
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ["number_lines", "derive_elements", "derive_plots", "load_elements"]:
        plan = plan_of(getattr(q, name)(spark, data_dir))
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = re.search(r"windowspecdefinition\(([^,]*)", line).group(1)
                assert "_dense_part" in spec or "_dense_n" in line, (name, line)


def test_report_tables_shape(spark, data_root):
    stored = q._stored(spark, os.path.join(data_root, "sf0.001"))
    locs, attrs = V.report_tables(stored)
    assert "profile_code" not in locs.columns and "order_element" not in locs.columns
    assert attrs.columns[0] == "specimen_code"
    assert attrs.count() == locs.count()


def test_first_rows_of_keys_are_found_in_one_shuffle(spark, data_root):
    tables = SurveyTables.read(spark, os.path.join(data_root, "sf0.001"))
    plots = L.first_in_upload_order(L.placing_lines(tables.samples), ["plot_code"], ["longitude"], tables.uploads)
    assert plan_of(plots).count("Exchange hashpartitioning") == 1


def test_first_load_writes_its_rows_once(spark, data_root):
    plan = q.load_plan(spark, os.path.join(data_root, "sf0.001"))
    runs = os.path.dirname(plan.warehouse.root.removeprefix("file:"))
    before = set(os.listdir(runs)) if os.path.exists(runs) else set()
    plan.current("plot")
    assert plan.inserted("plot") == plan.current("plot").count() > 0
    new = set(os.listdir(runs)) - before
    assert not [name for name in new if name.startswith("plot-") and not name.startswith("plot-lines-")]


def test_load_stores_no_table_of_single_cells(spark, data_root):
    plan = q.load_plan(spark, os.path.join(data_root, "sf0.001"))
    runs = os.path.dirname(plan.warehouse.root.removeprefix("file:"))
    before = set(os.listdir(runs)) if os.path.exists(runs) else set()
    assert plan.current("result_phys_chem").count() > 0
    assert not [name for name in set(os.listdir(runs)) - before if name.startswith("results-")]


def test_values_reach_their_profile_in_one_shuffle(spark, data_root):
    plan = plan_of(D.standard_depth_values(q._stored(spark, os.path.join(data_root, "sf0.001"))))
    assert "property_phys_chem_id" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_report_reads_stored_places(spark, data_root):
    _, attributes = V.report_tables(q._stored(spark, os.path.join(data_root, "sf0.001")))
    plan = plan_of(attributes)
    assert "longitude" not in plan and "pivotfirst" not in plan


def test_properties_become_columns_in_plain_numbers(spark, data_root):
    means = V.property_means(V.measurements(q._stored(spark, os.path.join(data_root, "sf0.001"))))
    assert "pivotfirst" not in plan_of(V.pivot_properties(means, ["acidity"]))


def test_plain_numbers_are_parsed_as_they_stand(spark):
    cells = spark.range(1).select(F.col("id").cast("string").alias("cell"))
    assert "CASE WHEN RLIKE(cell#" in plan_of(cells.select(num("cell")))


def test_measured_specimens_are_found_before_their_places(spark, data_root):
    plan = plan_of(V.locations(q._stored(spark, os.path.join(data_root, "sf0.001"))))
    assert re.search(r"\[specimen_code#\d+\], \[specimen_code#\d+\], LeftSemi", plan)


def test_lines_that_store_their_own_layer_need_no_lookup(spark, data_root):
    for folder in ("sf0.001", "odd"):
        plan = q.load_plan(spark, os.path.join(data_root, folder))
        layers, lines = plan.current("element"), plan.specimen_lines
        found = L.specimen_lines(lines, layers)
        looked_up = L.specimen_lines(lines.drop("places_profile"), layers).select(found.columns)
        assert found.count() > 0
        assert found.exceptAll(looked_up).isEmpty() and looked_up.exceptAll(found).isEmpty()
        assert not L.specimen_lines(lines, layers.limit(0)).isEmpty()


def test_attributes_are_averaged_by_specimen(spark, data_root):
    plan = plan_of(q._attributes(q._stored(spark, os.path.join(data_root, "sf0.001"))))
    assert "property_phys_chem_id" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_selection_finds_its_places_once(spark, data_root):
    plan = plan_of(q._selection(q._stored(spark, os.path.join(data_root, "sf0.001"))))
    assert "ReadSchema: struct<profile_code:string,order_element:bigint,upper_depth" not in plan


def test_resent_uploads_compare_digests_of_lines(spark, data_root):
    plan = plan_of(q.resent_uploads(spark, os.path.join(data_root, "sf0.001")))
    assert "field_notes" not in plan and "texid" not in plan
