"""The load job: parents before children, into a folder of Parquet tables.

:class:`LoadPlan` wires the pure load steps together. Without a warehouse it
computes what a first load would store, staging each table and each
shared input (plot lines, derived elements, validated results) once to the
shared folder, so children and views reuse them instead of recomputing their
whole ancestry. With a :class:`Warehouse`,
each table's new rows are appended and read back before its children are
computed (after staging them if the table holds rows already, so that the plan
never re-reads a table it is appending to); this also cuts the lineage between levels of the seventeen-table model.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from solum.functions import non_blank
from solum.operators import load as L
from solum.operators.harmonize import derive_elements
from solum.operators.views import Stored
from solum.session import run_concurrently, staged
from solum.sources.tables import SurveyTables

# Warehouse tables by load level: a table refers only to tables of earlier
# levels, so the tables of one level are loaded concurrently.
LOAD_LEVELS = [
    [
        "address",
        "organisation",
        "organisation_unit",
        "individual",
        "organisation_individual",
        "project",
        "site",
        "project_site",
        "plot",
    ],
    ["plot_individual", "result_desc_plot", "profile"],
    ["result_desc_profile", "element"],
    ["result_desc_element", "specimen"],
    ["result_phys_chem"],
]

# Warehouse tables in load order: every table comes after the tables it refers to.
LOAD_ORDER = [
    "address",
    "organisation",
    "organisation_unit",
    "individual",
    "organisation_individual",
    "project",
    "site",
    "project_site",
    "plot",
    "plot_individual",
    "result_desc_plot",
    "profile",
    "result_desc_profile",
    "element",
    "result_desc_element",
    "specimen",
    "result_phys_chem",
]


class Warehouse:
    """A folder holding one Parquet table per warehouse table and a reject log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return self.read(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """A stored table, or None before its first load.

        Sites are read with repeated codes resolved to the lowest id, so a code
        stored twice by concurrent loads is seen once.
        """
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
        if name == "site":
            df = L.dedupe_keep_lowest(df, ["site_code"], "site_id")
        return df

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").option("compression", "zstd").parquet(self.path(name))

    def insert(self, name: str, rows: DataFrame) -> int:
        """Append new rows, which may have been found by reading the table itself; returns their number.

        Rows of a table that holds some already are staged first, so that no
        plan reads what it is appending to. A first load is written once.
        """
        if not self.exists(name):
            self.append(name, rows)
            return self.spark.read.parquet(self.path(name)).count()
        new = staged(rows, name)
        added = new.count()
        if added:
            self.append(name, new)
        return added

    def log_rejects(self, rejects: DataFrame) -> int:
        """Append refused items that the reject log does not hold yet; returns their number."""
        return self.insert("rejects", L.insert_absent(rejects, self.read("rejects"), L.REJECT_KEY))

    def load(self, tables: SurveyTables) -> dict[str, int]:
        """Load a batch of uploads; returns the rows added per table and rejects logged."""
        plan = LoadPlan(tables, self)
        added = plan.store(LOAD_ORDER)
        added["rejects"] = self.log_rejects(plan.rejects)
        return added

    def stored(self, observations: DataFrame) -> Stored:
        """The tables the views read, with the observation lookup they name results by."""

        def r(name: str) -> DataFrame:
            df = self.read(name)
            if df is None:
                raise ValueError(f"warehouse table {name} is empty")
            return df

        return Stored(
            projects=r("project"),
            sites=r("site"),
            project_sites=r("project_site"),
            plots=r("plot"),
            profiles=r("profile"),
            elements=r("element"),
            specimens=r("specimen"),
            results=r("result_phys_chem"),
            observations=observations,
        )


class LoadPlan:
    """The load steps of one batch of uploads, wired parents first."""

    def __init__(self, tables: SurveyTables, warehouse: Warehouse | None = None):
        self.t = tables
        self.warehouse = warehouse
        self._current: dict[str, DataFrame] = {}
        self._inserted: dict[str, int] = {}

    def store(self, names: list[str]) -> dict[str, int]:
        """Load the named tables; returns the rows added to each.

        Levels run in order (parents are stored before their children); the
        tables of one level, and the shared inputs, are computed concurrently.
        ``names`` must hold every table that its members refer to.
        """
        shared = {"lines": lambda: self.lines, "elements": lambda: self.elements_derived}
        if "address" in names:
            shared["contacts"] = lambda: self.contacts
        run_concurrently(shared)
        added: dict[str, int] = {}
        for level in LOAD_LEVELS:
            added.update(
                run_concurrently({n: (lambda n=n: self.inserted(n)) for n in level if n in names})
            )
        return {name: added[name] for name in names}

    # -- stored and current tables

    def stored(self, name: str) -> DataFrame | None:
        return self.warehouse.read(name) if self.warehouse is not None else None

    def current(self, name: str) -> DataFrame:
        """The table as children see it: stored rows plus this batch's new rows."""
        if name not in self._current:
            new = self.new_rows(name)
            if self.warehouse is None:
                self._current[name] = staged(new, name)
            else:
                self._inserted[name] = self.warehouse.insert(name, new)
                self._current[name] = self.warehouse.read(name)
        return self._current[name]

    def inserted(self, name: str) -> int:
        self.current(name)
        return self._inserted.get(name, 0)

    # -- shared inputs

    @cached_property
    def lines(self) -> DataFrame:
        return staged(L.placing_lines(self.t.samples), "plot-lines")

    @cached_property
    def elements_derived(self) -> DataFrame:
        # every such line has its profile stored, by itself or by an earlier line
        marked = self.t.samples.withColumn("places_profile", L.places_plot() & non_blank("profile_code"))
        derived = derive_elements(marked, self.t.uploads)
        stored = self.stored("element")
        return derived if stored is None else staged(L.beside_stored_layers(derived, stored), "elements-placed")

    @cached_property
    def contacts(self) -> DataFrame:
        return staged(L.upload_contacts(self.t.samples, self.t.uploads), "contacts")

    @cached_property
    def validated(self) -> DataFrame:
        checked = L.validate_results(self.t.samples, self.t.mapping, self.t.catalog, self.t.observations)
        return staged(checked, "results")

    @property
    def storable_results(self) -> DataFrame:
        """Lab values within bounds whose specimen is stored."""
        t = self.t
        return L.specimen_results(t.samples, self.current("specimen"), t.mapping, t.catalog, t.observations)

    @cached_property
    def specimen_lines(self) -> DataFrame:
        """Sample codes (as ``element_code``) with the layer that each belongs to."""
        return self.elements_derived

    @cached_property
    def depths(self) -> DataFrame:
        return L.validate_depths(self.t.samples)

    @cached_property
    def named_element_descriptors(self) -> DataFrame:
        return L.named_element_descriptors(
            self.t.horizon_descriptions, self.elements_derived, self.current("element")
        )

    # -- new rows per table

    def new_rows(self, name: str) -> DataFrame:
        t, s = self.t, self.stored(name)
        if name == "address":
            return L.load_addresses(self.contacts, s)
        if name == "organisation":
            return L.load_organisations(self.contacts, s)
        if name == "organisation_unit":
            return L.load_organisation_units(self.contacts, s)
        if name == "individual":
            return L.load_individuals(self.contacts, s)
        if name == "organisation_individual":
            return L.link_organisation_individuals(self.contacts, s)
        if name == "project":
            return L.load_projects(self.lines, s)
        if name == "site":
            return L.load_sites(self.lines, t.uploads, s)
        if name == "project_site":
            return L.link_project_sites(self.lines, s)
        if name == "plot":
            return L.load_plots(self.lines, t.uploads, s)
        if name == "plot_individual":
            return L.link_plot_individuals(
                L.upload_plot_codes(t.samples), self.contacts, self.current("plot"), s
            )
        if name == "result_desc_plot":
            return L.load_plot_descriptors(
                t.plot_descriptions, t.vocabulary, t.uploads, self.current("plot"), s
            )
        if name == "profile":
            return L.load_profiles(self.lines, t.uploads, self.current("plot"), s)
        if name == "result_desc_profile":
            return L.load_profile_descriptors(
                t.plot_descriptions, t.uploads, self.current("profile"), s
            )
        if name == "element":
            return L.load_elements(self.elements_derived, t.uploads, self.current("profile"), s)
        if name == "result_desc_element":
            return L.load_element_descriptors(
                self.named_element_descriptors, t.vocabulary, t.uploads, s
            )
        if name == "specimen":
            return L.load_specimens(self.specimen_lines, t.uploads, self.current("element"), s)
        if name == "result_phys_chem":
            return L.first_results(self.storable_results, t.uploads, s)
        raise KeyError(name)

    @property
    def line_rejects(self) -> DataFrame:
        """Refused depths, coordinates and lab values of sample lines."""
        return L.reject_log(
            L.depth_rejects(self.depths),
            L.coordinate_rejects(self.t.samples),
            L.result_rejects(self.validated),
        )

    @property
    def rejects(self) -> DataFrame:
        return L.reject_log(
            self.line_rejects,
            L.descriptor_rejects(
                L.refused_element_descriptors(self.named_element_descriptors, self.t.vocabulary)
            ),
        )
