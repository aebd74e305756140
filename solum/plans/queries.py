"""One function per query: read a data folder, run the job, return a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the survey
tables as ``<name>.parquet``. Jobs whose purpose includes writing (reports,
bundles, logs, exports, stream sinks) write into a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.operators import audit as A
from solum.operators import bundles as B
from solum.operators import depth_intervals as D
from solum.operators import harmonize as H
from solum.operators import load as L
from solum.operators import prepare as P
from solum.operators import quality as Q
from solum.operators import trends as T
from solum.operators import views as V
from solum.operators.lines import distinct_lines
from solum.operators.warehouse import LOAD_ORDER, LoadPlan, Warehouse
from solum.session import run_folder, staged
from solum.sources.tables import SurveyTables, table_path
from solum.streaming.landing import load_stream
from solum.streaming.arrivals import (
    read_sample_stream,
    run_plot_registry,
    run_upload_arrivals,
)


def _t(spark: SparkSession, data_dir: str) -> SurveyTables:
    return SurveyTables.read(spark, data_dir)


# ------------------------------------------------------------------ quality checks


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_dates(_t(spark, data_dir).samples)


def invalid_profile_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_profile_codes(_t(spark, data_dir).samples)


def invalid_plot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_plot_codes(_t(spark, data_dir).samples)


def inconsistent_profile_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inconsistent_profile_codes(_t(spark, data_dir).samples)


def inconsistent_plot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inconsistent_plot_codes(_t(spark, data_dir).samples)


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.out_of_range_values(t.samples, t.mapping, t.catalog)


def non_numeric_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.non_numeric_coords(_t(spark, data_dir).samples)


def non_numeric_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.non_numeric_depths(_t(spark, data_dir).samples)


def non_numeric_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.non_numeric_properties(t.samples, t.mapping)


def duplicate_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_sample_ids(_t(spark, data_dir).samples)


def missing_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_coords(_t(spark, data_dir).samples)


def missing_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_depths(_t(spark, data_dir).samples)


def bad_depth_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bad_depth_order(_t(spark, data_dir).samples)


def clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, how many checks flag it and whether it passes all thirteen."""
    t = _t(spark, data_dir)
    lines = staged(distinct_lines(t.samples.drop("field_notes")), "lines")
    checks = Q.run_checks(lines, t.mapping, t.catalog, distinct_input=True)
    return Q.is_clean(Q.qc_summary(checks, lines))


def clean_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, from which arrival of its lines on all thirteen checks flag nothing."""
    t = _t(spark, data_dir)
    lines = staged(distinct_lines(t.samples.drop("field_notes")), "lines")
    return A.clean_since(lines, Q.run_checks(lines, t.mapping, t.catalog, distinct_input=True))


# ------------------------------------------------------------------ preparation


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.number_lines(t.samples, t.uploads)


def parse_sampling_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_sampling_dates(_t(spark, data_dir).samples)


def parse_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.parse_lab_values(t.samples, t.mapping)


def resolve_property_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.resolve_mapping(t.mapping, t.catalog)


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.convert_units(t.samples, t.mapping, t.catalog)


def ingest_procedure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.unit_factors(_t(spark, data_dir).catalog)


# ------------------------------------------------------------------ harmonization


def derive_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return H.derive_plots(t.samples, t.uploads)


def derive_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return H.derive_elements(t.samples, t.uploads)


def expand_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return H.expand_contacts(H.derive_plots(t.samples, t.uploads), t.uploads)


def derive_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return H.derive_procedures(t.mapping, t.catalog)


def _file_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    names = ("sample_files", "sample_file_rows", "sample_file_properties", "procedure_catalog")
    return [spark.read.parquet(table_path(data_dir, name)) for name in names]


# ------------------------------------------------------------------ loading


def _bundle_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(data_dir, name)) for name in names]


def load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load finished bundles with their contacts into a new warehouse and return the stored lab values."""
    sheets = ("bundle_plots", "bundle_elements", "bundle_specimens", "bundle_procedures", "observation_phys_chem")
    plan = B.BundleLoad(Warehouse(spark, run_folder(spark, "warehouse")), *_bundle_tables(spark, data_dir, *sheets))
    plan.store([name for name in LOAD_ORDER if not name.startswith("result_desc")])
    plan.warehouse.log_rejects(plan.rejects)
    return B.layered_results(plan).withColumnRenamed("upload_id", "bundle_id").select(
        "specimen_code",
        "observation_phys_chem_id",
        "value",
        "bundle_id",
        "profile_code",
        "order_element",
        "upper_depth",
        "lower_depth",
    )


def load_bundle_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every descriptor of finished bundles, and log the layer descriptors refused."""
    plots, elements, terms = _bundle_tables(spark, data_dir, "bundle_plots", "bundle_elements", "descriptor_terms")
    plan = B.BundleLoad(Warehouse(spark, run_folder(spark, "warehouse")), plots, elements, terms=terms)
    plan.store(["plot", "profile", "element", "result_desc_plot", "result_desc_profile", "result_desc_element"])
    plan.warehouse.log_rejects(L.reject_log(plan.descriptor_rejects))
    return B.stored_descriptors(plan)


def load_plan(spark: SparkSession, data_dir: str) -> LoadPlan:
    """A load of ``data_dir`` into a new warehouse; it stores the tables that are asked for."""
    return LoadPlan(_t(spark, data_dir), Warehouse(spark, run_folder(spark, "warehouse")))


def _stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One loaded table; only the tables that it refers to are loaded too."""
    return load_plan(spark, data_dir).current(name)


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "project")


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "site")


def link_project_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "project_site")


def load_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "plot")


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "profile")


def load_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid layers and log the depths of the others."""
    plan = load_plan(spark, data_dir)
    plan.warehouse.log_rejects(L.depth_rejects(plan.depths))
    return plan.current("element")


def load_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "specimen")


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "result_phys_chem")


def validate_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the depths of every line and log the refused ones."""
    checked = staged(L.validate_depths(_t(spark, data_dir).samples), "depths")
    Warehouse(spark, run_folder(spark, "warehouse")).log_rejects(L.depth_rejects(checked))
    return checked


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every converted lab value and log those out of bounds."""
    t = _t(spark, data_dir)
    checked = staged(L.validate_results(t.samples, t.mapping, t.catalog, t.observations), "results")
    Warehouse(spark, run_folder(spark, "warehouse")).log_rejects(L.result_rejects(checked))
    return checked


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "address")


def load_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "organisation")


def load_organisation_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "organisation_unit")


def load_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "individual")


def link_organisation_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "organisation_individual")


def link_plot_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "plot_individual")


def load_plot_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "result_desc_plot")


def load_profile_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table(spark, data_dir, "result_desc_profile")


def load_element_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the layer descriptors that the vocabulary allows and log the others."""
    plan = load_plan(spark, data_dir)
    refused = L.refused_element_descriptors(plan.named_element_descriptors, plan.t.vocabulary)
    plan.warehouse.log_rejects(L.descriptor_rejects(refused))
    return plan.current("result_desc_element")


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item a load refuses, as appended to the warehouse's reject table."""
    plan = load_plan(spark, data_dir)
    plan.warehouse.log_rejects(plan.rejects)
    return plan.warehouse.read("rejects")


# ------------------------------------------------------------------ views


VIEWED_TABLES = ["project", "site", "project_site", "plot", "profile", "element", "specimen", "result_phys_chem"]


def _stored(spark: SparkSession, data_dir: str) -> V.Stored:
    """The tables that views read, loaded into a new warehouse."""
    plan = load_plan(spark, data_dir)
    plan.store(VIEWED_TABLES)
    return plan.warehouse.stored(plan.t.observations)


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.measurements(_stored(spark, data_dir))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.locations(_stored(spark, data_dir))


def property_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.property_means(V.measurements(_stored(spark, data_dir)))


def property_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stored(spark, data_dir)
    return V.pivot_properties(V.property_means(V.measurements(s)), V.property_names(s.observations))


def _attributes(s: V.Stored, places: DataFrame | None = None) -> DataFrame:
    properties = V.specimen_properties(s.results, s.observations)
    return V.attribute_view(V.locations(s) if places is None else places, properties)


def survey_attribute_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide attribute view and write it as a table."""
    view = _attributes(_stored(spark, data_dir))
    path = os.path.join(run_folder(spark, "attribute-view"), "survey_attribute_view")
    view.write.parquet(path)
    return spark.read.parquet(path)


# The map box of the selection views: west, south, east, north in degrees.
SELECTION_BOX = (-5.0, 40.0, 12.0, 52.0)
DEPTH_PLOT_PROPERTIES = ["acidity", "organic_carbon", "clay_fraction", "bulk_density"]


def within_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.within_bbox(V.locations(_stored(spark, data_dir)), *SELECTION_BOX)


def _selection(s: V.Stored) -> DataFrame:
    """Attributes of the specimens in the map box."""
    box = staged(V.within_bbox(V.locations(s), *SELECTION_BOX), "map-box")
    return V.filter_by_selection(_attributes(s, box), box)


def filter_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selection(_stored(spark, data_dir))


def depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.depth_distribution(_selection(_stored(spark, data_dir)), DEPTH_PLOT_PROPERTIES)


def scale_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    depth = V.depth_distribution(_selection(_stored(spark, data_dir)), DEPTH_PLOT_PROPERTIES)
    return V.scale_properties(
        depth, DEPTH_PLOT_PROPERTIES, ["project_name", "site_code", "specimen_code"]
    )


# The site shown by the browse page: the network's monitoring site.
MONITORING_SITE = "NSM-000001"


def browse_page(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = _attributes(_stored(spark, data_dir)).filter(F.col("organic_carbon").isNotNull())
    order = ["specimen_code", "project_name"]
    page = V.browse(attrs, {"site_code": MONITORING_SITE}, order_by=order, offset=100, limit=50)
    return V.numbered_page(page, order).select(
        "page_position",
        "project_name",
        "site_code",
        "specimen_code",
        "upper_depth",
        "lower_depth",
        "organic_carbon",
    )


def property_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.property_depth_bands(V.measurements(_stored(spark, data_dir), with_depth=True))


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.site_summary(_stored(spark, data_dir))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's location and attribute tables; returns the attributes."""
    _, attributes = V.report_tables(_stored(spark, data_dir))
    return staged(attributes, "report-attributes")


def standard_depth_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.standard_depth_values(_stored(spark, data_dir))


def carbon_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.carbon_stocks(_stored(spark, data_dir))


def estimate_bulk_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.estimate_bulk_density(_stored(spark, data_dir))


# ------------------------------------------------------------------ audits


def plot_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.plot_code_collisions(L.plot_lines(_t(spark, data_dir).samples))


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.resent_uploads(t.samples, t.uploads)


def detection_limit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.detection_limit_cells(t.samples, t.mapping)


def approx_property_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stored(spark, data_dir)
    values = s.results.join(
        s.observations.select("observation_phys_chem_id", "property_phys_chem_id"),
        "observation_phys_chem_id",
    )
    return A.approx_property_quantiles(values)


def approx_distinct_specimens_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_specimens_per_site(_t(spark, data_dir).samples)


def profile_layer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.profile_layer_gaps(load_elements(spark, data_dir))


def element_depth_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.element_depth_conflicts(
        H.derive_elements(t.samples, t.uploads), load_elements(spark, data_dir)
    )


def unresolved_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.unresolved_units(t.samples, t.mapping, t.catalog)


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of each topsoil property at every site sampled on several dates."""
    return T.site_trends(_stored(spark, data_dir))


# ------------------------------------------------------------------ streams

# A pattern, since a stream takes a table stored as one file only that way; it fits a folder too.
SAMPLE_FILES = "soil_samples.parque[t]"


def stream_plot_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plot registry stream over the sample files until caught up, and store the registry."""
    t = _t(spark, data_dir)
    folder = run_folder(spark, "plot-registry")
    stream = read_sample_stream(spark, f"{data_dir}/{SAMPLE_FILES}")
    registry = run_plot_registry(
        spark, stream, t.uploads, os.path.join(folder, "updates"), os.path.join(folder, "checkpoint")
    )
    return staged(registry, "plot-registry-table")


def stream_upload_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upload arrivals stream over the sample files until caught up, and store the totals."""
    t = _t(spark, data_dir)
    folder = run_folder(spark, "upload-arrivals")
    stream = read_sample_stream(spark, f"{data_dir}/{SAMPLE_FILES}")
    arrivals = run_upload_arrivals(
        spark, stream, t.uploads, os.path.join(folder, "updates"), os.path.join(folder, "checkpoint")
    )
    return staged(arrivals, "upload-arrivals-table")


def stream_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in sample lines as a stream, load them, and return the stored lab values."""
    stream = read_sample_stream(spark, f"{data_dir}/{SAMPLE_FILES}")
    return load_stream(stream, _t(spark, data_dir), run_folder(spark, "stream-load")).read("result_phys_chem")
