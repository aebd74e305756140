"""Loading finished survey bundles: plots, layers, specimens and lab values already in their sheets.

A bundle counts as an upload and the rows of its sheets as lines, so the rules
of the warehouse hold: the first row that qualifies wins, by bundle and row.
Lab values are paired with the bundle's procedures by their place in the list.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.functions import non_blank, num, trim_ws
from solum.operators import load as L
from solum.operators.harmonize import contact_columns
from solum.operators.lines import LINE_KEY
from solum.operators.warehouse import LoadPlan, Warehouse
from solum.session import staged
from solum.sources.tables import SurveyTables

#: Per level: the warehouse table, and the columns that name what is described.
DESCRIBED = {
    "plot": ("result_desc_plot", ["plot_code"]),
    "profile": ("result_desc_profile", ["profile_code"]),
    "element": ("result_desc_element", ["profile_code", "order_element"]),
}


def as_lines(sheet: DataFrame) -> DataFrame:
    return sheet.withColumnsRenamed({"bundle_id": "upload_id", "row_no": "line_no"})


class BundleLoad(LoadPlan):
    """The load of finished bundles into a warehouse.

    ``plots``, ``elements`` and ``specimens`` are the sheets of all bundles,
    ``procedures`` the columns of their lab values. ``terms`` lists the allowed
    descriptor values; it is needed for descriptors only.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        plots: DataFrame,
        elements: DataFrame,
        specimens: DataFrame | None = None,
        procedures: DataFrame | None = None,
        observations: DataFrame | None = None,
        terms: DataFrame | None = None,
    ):
        self.plot_rows = as_lines(plots).withColumnsRenamed({"longitude": "lon", "latitude": "lat"})
        self.element_rows = as_lines(elements)
        self.specimen_rows = as_lines(specimens) if specimens else None
        self.procedures = procedures
        uploads = staged(self.plot_rows.select("upload_id").union(self.element_rows.select("upload_id")).distinct(), "bundle-ids")
        tables = SurveyTables(
            samples=self.plot_rows,
            # bundles are loaded by their id, so none has an arrival time
            uploads=uploads.selectExpr("upload_id", "cast(null as timestamp) as received_at", "cast(null as string) as organization"),
            mapping=procedures,
            catalog=None,
            observations=observations,
            vocabulary=terms,
            plot_descriptions=None,
            horizon_descriptions=None,
        )
        super().__init__(tables, warehouse)

    @cached_property
    def elements_derived(self) -> DataFrame:
        """The layers with parsed depths, at the place in their profile that the sheet gives."""
        return staged(
            self.element_rows.select(
                *LINE_KEY,
                trim_ws("profile_code").alias("profile_code"),
                trim_ws("element_code").alias("element_code"),
                "order_element",
                num("upper_depth").alias("upper_depth"),
                num("lower_depth").alias("lower_depth"),
                "element_type",
            ),
            "bundle-elements",
        )

    @cached_property
    def specimen_lines(self) -> DataFrame:
        """Specimens with the place of the first layer that carries their profile and element code."""
        codes = ["upload_id", "profile_code", "element_code"]
        layers = self.elements_derived.where(non_blank("profile_code") & non_blank("element_code"))
        first = staged(layers.groupBy(*codes).agg(F.min_by("order_element", "line_no").alias("order_element")), "coded-layers")
        rows = self.specimen_rows.select(
            *LINE_KEY,
            trim_ws("profile_code").alias("profile_code"),
            trim_ws("element_code").alias("element_code"),
            trim_ws("specimen_code").alias("specimen_code"),
        )
        placed = rows.join(first, codes).drop("element_code")
        return staged(placed.withColumnRenamed("specimen_code", "element_code"), "bundle-specimens")

    @cached_property
    def contacts(self) -> DataFrame:
        """The contact of every plot row, in the order of the sheets."""
        row = F.struct("upload_id", "line_no")
        named = contact_columns(self.plot_rows.withColumn("upload_id", row))
        return staged(named.select("upload_id.upload_id", "upload_id.line_no", *[c for c in named.columns if c != "upload_id"]), "contacts")

    @cached_property
    def validated(self) -> DataFrame:
        cells = self.specimen_rows.select(*LINE_KEY, F.col("specimen_code").alias("texid"), F.posexplode("lab_values").alias("place", "cell"))
        columns = self.procedures.select(
            F.col("bundle_id").alias("upload_id"),
            (F.col("position") - 1).cast("int").alias("place"),
            F.col("position").alias("column_position"),
            "soil_property",
            "property_phys_chem_id",
            "procedure_phys_chem_id",
        )
        measured = cells.withColumn("value", num("cell")).where("value is not null").join(columns, ["upload_id", "place"])
        return staged(L.match_observations(measured, self.t.observations), "results")

    @property
    def storable_results(self) -> DataFrame:
        return L.result_lines(self.validated, self.current("specimen"))

    @cached_property
    def depths(self) -> DataFrame:
        reason = L.depth_reason(F.col("upper_depth"), F.col("lower_depth"))
        return self.elements_derived.select(*LINE_KEY, reason.alias("reason"))

    def new_rows(self, name: str) -> DataFrame:
        stored = self.stored(name)
        if name == "plot_individual":
            people = self.contacts.join(self.plot_rows.select(*LINE_KEY, trim_ws("plot_code").alias("plot_code")), LINE_KEY)
            links = people.join(self.current("plot").select("plot_code"), "plot_code", "left_semi")
            return L.insert_absent(links.select("plot_code", "name", "email").distinct(), stored, ["plot_code", "name", "email"])
        for level, (table, key) in DESCRIBED.items():
            if name == table:
                allowed = self.descriptions(level)
                if level != "profile":
                    allowed = allowed.join(self.allowed(level), ["descriptor", "category"], "left_semi")
                first = L.first_in_upload_order(allowed, [*key, "descriptor"], ["category"], self.t.uploads, tie=["place"])
                return L.insert_absent(first.select(*key, "descriptor", "category"), stored, [*key, "descriptor"])
        return super().new_rows(name)

    # -- descriptors

    def allowed(self, level: str) -> DataFrame:
        return L.vocabulary_of(self.t.vocabulary, level)

    def descriptions(self, level: str) -> DataFrame:
        """Every pair of descriptor and category that names a stored plot, profile or layer, with its ``place`` in the list."""
        rows = self.element_rows if level == "element" else self.plot_rows
        key = DESCRIBED[level][1]
        codes = [F.col(c) if c == "order_element" else trim_ws(c).alias(c) for c in key]
        pairs = F.posexplode("profile_descriptors" if level == "profile" else "descriptors").alias("place", "pair")
        named = rows.select(*LINE_KEY, *codes, pairs).select(*LINE_KEY, *key, "place", "pair.descriptor", "pair.category")
        return named.where("descriptor is not null and category is not null").join(self.current(level).select(*key), key, "left_semi")

    @property
    def descriptor_rejects(self) -> DataFrame:
        """Layer descriptors with a value that is not allowed."""
        refused = self.descriptions("element").join(self.allowed("element"), ["descriptor", "category"], "left_anti")
        return L.descriptor_rejects(refused)

    @property
    def rejects(self) -> DataFrame:
        return L.reject_log(L.depth_rejects(self.depths), L.coordinate_rejects(self.plot_rows), L.result_rejects(self.validated))


def layered_results(plan: BundleLoad) -> DataFrame:
    """Every stored lab value with the stored layer of its specimen."""
    place = ["profile_code", "order_element"]
    specimens = plan.current("specimen").select("specimen_code", *place)
    layers = plan.current("element").select(*place, "upper_depth", "lower_depth")
    results = plan.current("result_phys_chem").select("specimen_code", "observation_phys_chem_id", "value", "upload_id")
    return results.join(specimens, "specimen_code").join(layers, place).select(*results.columns, *place, "upper_depth", "lower_depth")


def stored_descriptors(plan: BundleLoad) -> DataFrame:
    """The descriptors of all three levels in one table; only layers have an ``order_element``."""
    parts = []
    for level, (table, key) in DESCRIBED.items():
        order = F.col("order_element") if level == "element" else F.lit(None).cast("long")
        code = F.col(key[0]).alias("code")
        parts.append(plan.current(table).select(F.lit(level).alias("level"), code, order.alias("order_element"), "descriptor", "category"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
