"""Incremental load of harmonized surveys into the normalized ISO 28258 model.

Loading only inserts: for every natural key the first row in upload order
wins and stored rows are never updated. Each step is pure: it takes incoming
rows and the keys already stored, and returns the rows to insert. The
:class:`solum.operators.warehouse.Warehouse` applies the steps parents first.

"First" is found with one ``min(struct(order..., payload...))`` per key, after
joining the lines to the arrival order of their uploads. That table is small, so
Spark broadcasts it, and the lines are shuffled once, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solum.functions import (
    non_blank,
    null_if_blank,
    num,
    parse_date,
    trim_ws,
    valid_coordinates,
)
from solum.operators.harmonize import contact_columns, property_position
from solum.operators.lines import (
    LINE_KEY,
    dense_index,
    dense_index_within,
    distinct_lines,
    first_by,
    upload_order,
)
from solum.operators.prepare import converted_cells, resolve_mapping
from solum.schemas import (
    ELEMENT_DESCRIPTOR_COLUMNS,
    PLOT_DESCRIPTOR_COLUMNS,
    PROFILE_DESCRIPTOR_COLUMNS,
    property_columns,
)
from solum.session import staged

# Depth rules of the loader, checked in this order; the first failing one is
# the reject reason. The depth limit has no unit.
MAX_DEPTH = 500.0


# --------------------------------------------------------------------------- helpers


def first_in_upload_order(
    df: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    uploads: DataFrame,
    upload_columns: Sequence[str] = (),
    tie: Sequence[str] = (),
) -> DataFrame:
    """Keep, per key, the payload of the earliest row in upload order.

    ``df`` must carry ``upload_id`` and ``line_no``; ``tie`` orders rows of one
    line. ``upload_columns`` are copied from the winning row's upload.
    """
    order = ["upload_received_at", "upload_id", "line_no", *tie]
    carried = [*payload, *upload_columns]
    first = (
        df.join(upload_order(uploads, *upload_columns), "upload_id", "left")
        .groupBy(*key)
        .agg(first_by(order, [c for c in carried if c not in order]))
    )
    place = {c: f"_o{i}" for i, c in enumerate(order)}
    return first.select(
        *key, *[F.col(f"first.{place.get(c, c)}").alias(c) for c in ["upload_id", "line_no", *carried]]
    )


def insert_absent(incoming: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not stored yet (null-safe on every key column)."""
    if stored is None:
        return incoming
    cond = [incoming[k].eqNullSafe(stored[k]) for k in key]
    return incoming.join(stored.select(*key), cond, "left_anti")


def next_id(stored: DataFrame | None, id_col: str) -> int:
    """Largest stored surrogate id; the only value a load gathers on the driver."""
    if stored is None:
        return 0
    top = stored.agg(F.max(id_col)).collect()[0][0]
    return int(top or 0)


def assign_ids(
    rows: DataFrame, stored: DataFrame | None, id_col: str, order: Sequence[str]
) -> DataFrame:
    """Give new rows dense surrogate ids after the stored maximum, in key order.

    Numbering is deterministic (by natural key), so a re-run of a lost task
    gives the same ids.
    """
    base = next_id(stored, id_col)
    numbered = dense_index(rows, list(order), "_new_id")
    return numbered.select(
        (F.col("_new_id") + F.lit(base)).cast("long").alias(id_col),
        *[c for c in rows.columns],
    )


def dedupe_keep_lowest(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Keep the lowest id per key; rows with a null key all survive."""
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    keyed = df.filter(~has_null)
    lowest = keyed.groupBy(*key).agg(F.min(id_col).alias("_low"))
    kept = keyed.join(lowest, list(key)).filter(F.col(id_col) == F.col("_low")).drop("_low")
    return kept.select(*df.columns).unionByName(df.filter(has_null))


# --------------------------------------------------------------------------- plot lines


def plot_lines(samples: DataFrame) -> DataFrame:
    """Distinct lines that can place a plot; the filter runs before de-duplication, so only these are shuffled."""
    return distinct_lines(placing_lines(samples))


def places_plot() -> Column:
    """True for a line with valid coordinates and filled plot, site and project codes."""
    return valid_coordinates("lon", "lat") & non_blank("plot_code") & non_blank("site_code") & non_blank("project_name")


def placing_lines(samples: DataFrame) -> DataFrame:
    """Lines that can place a plot: valid coordinates and filled codes, which are trimmed.

    Repeated deliveries are kept. They change neither the first line of a key
    nor a set of distinct keys, so loading needs no de-duplication.
    """
    plot, site, project = trim_ws("plot_code"), trim_ws("site_code"), trim_ws("project_name")
    profile = trim_ws("profile_code")
    own_type = [c for c in samples.columns if c == "plot_type"]
    return samples.filter(places_plot()).select(
        *LINE_KEY,
        *own_type,
        plot.alias("plot_code"),
        site.alias("site_code"),
        project.alias("project_name"),
        F.when(non_blank(profile), profile).alias("profile_code"),
        num("lon").alias("longitude"),
        num("lat").alias("latitude"),
        "sampling_date",
    )


def load_projects(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new project per distinct name among plot lines."""
    names = lines.select("project_name").distinct()
    new = insert_absent(names, stored, ["project_name"])
    return assign_ids(new, stored, "project_id", ["project_name"])


def load_sites(lines: DataFrame, uploads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new site per code, placed at its first plot line's coordinates."""
    first = first_in_upload_order(lines, ["site_code"], ["longitude", "latitude"], uploads)
    new = insert_absent(first.select("site_code", "longitude", "latitude"), stored, ["site_code"])
    return assign_ids(new, stored, "site_id", ["site_code"])


def link_project_sites(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Distinct (site, project) pairs of plot lines not yet linked."""
    pairs = lines.select("site_code", "project_name").distinct()
    return insert_absent(pairs, stored, ["site_code", "project_name"])


def load_plots(lines: DataFrame, uploads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new plot per code from its first plot line; a stored code is skipped."""
    payload, of_upload = ["site_code", "project_name", "longitude", "latitude", "sampling_date"], ["plot_type"]
    if "plot_type" in lines.columns:  # given line by line
        payload, of_upload = payload + of_upload, []
    first = first_in_upload_order(lines, ["plot_code"], payload, uploads, upload_columns=of_upload)
    rows = first.select(
        "plot_code",
        "site_code",
        "project_name",
        "longitude",
        "latitude",
        parse_date("sampling_date").alias("plot_date"),
        "plot_type",
        "upload_id",
    )
    return insert_absent(rows, stored, ["plot_code"])


def profile_lines(lines: DataFrame, plots: DataFrame) -> DataFrame:
    """Plot lines that can place a profile: with a profile code and a stored plot."""
    return lines.filter(F.col("profile_code").isNotNull()).join(plots.select("plot_code"), "plot_code", "left_semi")


def load_profiles(
    lines: DataFrame, uploads: DataFrame, plots: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """One new profile per code, under the plot of its first line with a stored plot."""
    first = first_in_upload_order(profile_lines(lines, plots), ["profile_code"], ["plot_code"], uploads)
    return insert_absent(
        first.select("profile_code", "plot_code", "upload_id"), stored, ["profile_code"]
    )


# --------------------------------------------------------------------------- elements


def depth_reason(upper: Column, lower: Column, max_depth: float = MAX_DEPTH) -> Column:
    """The first failing depth rule, or null for a loadable layer."""
    return (
        F.when(upper.isNull() | lower.isNull(), F.lit("missing_depth"))
        .when(upper < 0, F.lit("negative_upper"))
        .when(upper >= lower, F.lit("upper_not_below_lower"))
        .when(lower > F.lit(max_depth), F.lit("too_deep"))
    )


def validate_depths(samples: DataFrame, max_depth: float = MAX_DEPTH) -> DataFrame:
    """Every distinct line with parsed depths and its reject reason (null when valid)."""
    lines = distinct_lines(samples.select(*LINE_KEY, "texid", "top", "bottom"))
    u, low = num("top"), num("bottom")
    return lines.select(
        *LINE_KEY,
        "texid",
        u.alias("upper_depth"),
        low.alias("lower_depth"),
        depth_reason(u, low, max_depth).alias("reason"),
    )


def beside_stored_layers(elements: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``elements`` of a later load, with positions that fit the layers stored earlier.

    Lines that arrive late shift the file order of their profile. A line whose
    layer is stored keeps the stored position. A line whose position is stored
    for another line of its upload, which has moved on or is not in this load,
    goes behind all layers of its profile. All other lines keep their position.
    """
    if stored is None:
        return elements
    own = stored.select(*LINE_KEY, F.col("order_element").alias("_own"))
    now = elements.select(*LINE_KEY, F.col("order_element").alias("_now"))
    left = (
        stored.select(*LINE_KEY, F.col("profile_code").alias("_profile"), "order_element")
        .join(now, LINE_KEY, "left")
        .where("_now is null or _now <> order_element")
        .select("upload_id", "_profile", "order_element", F.lit(True).alias("_left"))
    )
    lines = elements.withColumn("_profile", trim_ws("profile_code")).join(own, LINE_KEY, "left")
    lines = staged(lines.join(left, ["upload_id", "_profile", "order_element"], "left"), "placed-elements")
    late = lines.where("_own is null and _left").select(*LINE_KEY, "_profile")
    taken = lines.select("_profile", "order_element").unionByName(
        stored.select(F.col("profile_code").alias("_profile"), "order_element")
    )
    last = taken.groupBy("_profile").agg(F.max("order_element").alias("_last"))
    behind = dense_index_within(late, ["_profile"], LINE_KEY, "_place").join(last, "_profile")
    return (
        lines.join(behind.select(*LINE_KEY, (F.col("_last") + F.col("_place")).alias("_behind")), LINE_KEY, "left")
        .withColumn("order_element", F.coalesce("_own", "_behind", "order_element"))
        .select(elements.columns)
    )


def layer_lines(elements: DataFrame, profiles: DataFrame, max_depth: float = MAX_DEPTH) -> DataFrame:
    """Derived elements that can be stored: with valid depths and a stored profile."""
    valid = elements.filter(
        depth_reason(F.col("upper_depth"), F.col("lower_depth"), max_depth).isNull()
    ).withColumn("profile_code", trim_ws("profile_code"))
    return valid.join(profiles.select("profile_code"), "profile_code", "left_semi")


def load_elements(
    elements: DataFrame,
    uploads: DataFrame,
    profiles: DataFrame,
    stored: DataFrame | None = None,
    max_depth: float = MAX_DEPTH,
) -> DataFrame:
    """Valid layers under stored profiles, keyed by (profile, file-order position).

    ``elements`` is the output of ``derive_elements``; the depth rules are
    applied to its parsed depths, so no second pass over the lines is needed.
    """
    first = first_in_upload_order(
        layer_lines(elements, profiles, max_depth),
        ["profile_code", "order_element"],
        ["upper_depth", "lower_depth", "element_type"],
        uploads,
    )
    rows = first.select(
        "profile_code",
        "order_element",
        "upper_depth",
        "lower_depth",
        "element_type",
        "upload_id",
        "line_no",
    )
    return insert_absent(rows, stored, ["profile_code", "order_element"])


def specimen_lines(elements: DataFrame, stored_elements: DataFrame) -> DataFrame:
    """Lines that can name a specimen: with a sample code and a stored layer.

    A line marked ``places_profile`` whose depths are valid has stored its own
    layer, or found it stored. Only the other lines, which are few, are looked up.
    """
    named = elements.filter(non_blank("element_code"))
    code, profile = trim_ws("element_code").alias("specimen_code"), trim_ws("profile_code").alias("profile_code")
    columns = [*LINE_KEY, code, profile, "order_element"]
    layers = stored_elements.select("profile_code", "order_element")
    if "places_profile" not in elements.columns:
        return named.select(*columns).join(layers, ["profile_code", "order_element"], "left_semi")
    own_layer = F.col("places_profile") & depth_reason(F.col("upper_depth"), F.col("lower_depth")).isNull()
    others = named.filter(~own_layer).select(*columns).join(layers, ["profile_code", "order_element"], "left_semi")
    return named.filter(own_layer).select(*columns).unionByName(others)


def load_specimens(
    elements: DataFrame,
    uploads: DataFrame,
    stored_elements: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """One new specimen per trimmed sample code whose layer was stored."""
    orgs = uploads.select("upload_id", null_if_blank("organization").alias("organization"))
    placed = specimen_lines(elements, stored_elements)
    first = first_in_upload_order(placed, ["specimen_code"], ["profile_code", "order_element"], uploads)
    rows = first.join(orgs, "upload_id", "left").select(
        "specimen_code", "profile_code", "order_element", "organization", "upload_id", "line_no"
    )
    return insert_absent(rows, stored, ["specimen_code"])


# --------------------------------------------------------------------------- results


def validate_results(
    samples: DataFrame, mapping: DataFrame, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """Converted lab values matched to their observation and marked valid or out of bounds.

    The observation is found by (property, procedure), ignoring unit; values
    with no observation or no number are dropped.
    """
    lines = distinct_lines(samples.select(*LINE_KEY, "texid", *property_columns(samples)))
    return match_observations(converted_cells(lines, resolve_mapping(mapping, catalog), keep=["texid"]), observations)


def match_observations(cells: DataFrame, observations: DataFrame) -> DataFrame:
    """Lab values in reference units with their observation and status.

    ``cells`` holds a row per line and column, with ``texid`` or the trimmed
    ``specimen_code``, the ids of its property and procedure, ``value`` and, where the order of columns is the
    file's own, ``column_position``.
    """
    cells = cells.filter(F.col("value").isNotNull())
    obs = observations.select(
        "observation_phys_chem_id",
        F.col("property_phys_chem_id").alias("_o_prop"),
        F.col("procedure_phys_chem_id").alias("_o_proc"),
        F.col("value_min").alias("_o_min"),
        F.col("value_max").alias("_o_max"),
    )
    joined = cells.join(
        obs,
        (cells.property_phys_chem_id == obs._o_prop)
        & (cells.procedure_phys_chem_id == obs._o_proc),
    )
    outside = F.coalesce(F.col("value") < F.col("_o_min"), F.lit(False)) | F.coalesce(
        F.col("value") > F.col("_o_max"), F.lit(False)
    )
    return joined.select(
        *LINE_KEY,
        "soil_property",
        F.col("specimen_code") if "specimen_code" in cells.columns else trim_ws("texid").alias("specimen_code"),
        "observation_phys_chem_id",
        "value",
        F.when(outside, F.lit("out_of_bounds")).otherwise(F.lit("valid")).alias("status"),
        *[c for c in cells.columns if c == "column_position"],
    )


def result_lines(validated: DataFrame, specimens: DataFrame) -> DataFrame:
    """Lab values that can be stored: within bounds and of a stored specimen."""
    return validated.filter(F.col("status") == "valid").join(specimens.select("specimen_code"), "specimen_code", "left_semi")


def specimen_results(
    samples: DataFrame, specimens: DataFrame, mapping: DataFrame, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """As :func:`result_lines`, straight from the sample lines, repeated deliveries included.

    Whole lines are brought to their specimen, and their cells are converted
    there. That moves less than the converted cells, each with its own keys.
    """
    lines = samples.select(*LINE_KEY, trim_ws("texid").alias("specimen_code"), *property_columns(samples))
    placed = lines.join(specimens.select("specimen_code"), "specimen_code", "left_semi")
    # stored, so that Spark knows its size and can broadcast it
    resolved = staged(resolve_mapping(mapping, catalog), "resolved-mapping")
    cells = converted_cells(placed, resolved, keep=["specimen_code"])
    return match_observations(cells, observations).filter(F.col("status") == "valid")


def load_results(
    validated: DataFrame,
    uploads: DataFrame,
    specimens: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """One new result per (specimen, observation), first line and column winning."""
    return first_results(result_lines(validated, specimens), uploads, stored)


def first_results(valid: DataFrame, uploads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """As :func:`load_results`, of lab values that can all be stored."""
    if "column_position" not in valid.columns:
        valid = valid.withColumn("column_position", property_position("soil_property"))
    first = first_in_upload_order(
        valid,
        ["specimen_code", "observation_phys_chem_id"],
        ["value"],
        uploads,
        tie=["column_position", "soil_property"],
    )
    rows = first.select("specimen_code", "observation_phys_chem_id", "value", "upload_id", "line_no")
    return insert_absent(rows, stored, ["specimen_code", "observation_phys_chem_id"])


# --------------------------------------------------------------------------- contacts


def upload_contacts(samples: DataFrame, uploads: DataFrame) -> DataFrame:
    """Trimmed contacts (blank as ``unknown``) of uploads that have sample lines."""
    present = samples.select("upload_id").distinct()
    with_order = uploads.join(present, "upload_id", "left_semi")
    return contact_columns(with_order).join(
        upload_order(uploads), "upload_id", "left"
    )


ADDRESS = ["street_address", "postal_code", "locality", "country"]


def _first_upload(contacts: DataFrame, key: Sequence[str], payload: Sequence[str]) -> DataFrame:
    order = [c for c in ("upload_received_at", "upload_id", "line_no") if c in contacts.columns]
    return (
        contacts.groupBy(*key)
        .agg(first_by(order, payload))
        .select(*key, *[F.col(f"first.{p}").alias(p) for p in payload])
    )


def load_addresses(contacts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new address per distinct contact address."""
    new = insert_absent(contacts.select(*ADDRESS).distinct(), stored, ADDRESS)
    return assign_ids(new, stored, "address_id", ADDRESS)


def load_organisations(contacts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new organisation per name, with the address of its first upload."""
    first = _first_upload(
        contacts.withColumnRenamed("organization", "organisation_name"),
        ["organisation_name"],
        ADDRESS,
    )
    return insert_absent(first, stored, ["organisation_name"])


def load_organisation_units(contacts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new unit per organisation, named after it."""
    units = contacts.select(
        F.col("organization").alias("organisation_name"), F.col("organization").alias("unit_name")
    ).distinct()
    return insert_absent(units, stored, ["organisation_name", "unit_name"])


def load_individuals(contacts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One new person per (name, email), with the details of their first upload."""
    first = _first_upload(
        contacts, ["name", "email"], ["honorific_title", "telephone", "url", *ADDRESS]
    )
    return insert_absent(first, stored, ["name", "email"])


def link_organisation_individuals(
    contacts: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Link each person to the organisation and unit of their uploads; first role wins."""
    keyed = contacts.withColumn("organisation_name", F.col("organization")).withColumn(
        "unit_name", F.col("organization")
    )
    first = _first_upload(keyed, ["organisation_name", "name", "email", "unit_name"], ["role"])
    return insert_absent(first, stored, ["organisation_name", "name", "email", "unit_name"])


def upload_plot_codes(samples: DataFrame) -> DataFrame:
    """Distinct (upload, trimmed plot code) pairs named by an upload's lines."""
    return (
        samples.select("upload_id", trim_ws("plot_code").alias("plot_code"))
        .filter(F.col("plot_code").isNotNull())
        .distinct()
    )


def link_plot_individuals(
    plot_codes: DataFrame,
    contacts: DataFrame,
    plots: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Link each stored plot to the person of every upload that lists it.

    ``plot_codes`` holds the (upload, trimmed plot code) pairs of the uploads'
    plots; the person is the upload's trimmed contact (name and email).
    """
    links = (
        plot_codes.join(plots.select("plot_code"), "plot_code", "left_semi")
        .join(contacts.select("upload_id", "name", "email"), "upload_id")
        .select("plot_code", "name", "email")
        .distinct()
    )
    return insert_absent(links, stored, ["plot_code", "name", "email"])


# --------------------------------------------------------------------------- descriptors


def _unpivot_descriptors(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    return (
        df.select(*ids, *columns)
        .unpivot(ids, columns, "descriptor", "category")
        .filter(F.col("category").isNotNull())
    )


def vocabulary_of(vocabulary: DataFrame, level: str) -> DataFrame:
    """The descriptor values allowed for plots, profiles or layers."""
    return vocabulary.filter(F.col("descriptor_level") == level).select(
        F.col("property_desc_id").alias("descriptor"),
        F.col("category_desc_id").alias("category"),
    )


def _first_upload_least_value(
    rows: DataFrame, key: Sequence[str], uploads: DataFrame
) -> DataFrame:
    """Per key the value of its first upload; within one upload the least value."""
    per_upload = rows.groupBy(*key, "upload_id").agg(F.min("category").alias("category"))
    ordered = per_upload.join(upload_order(uploads), "upload_id", "left")
    return (
        ordered.groupBy(*key)
        .agg(first_by(["upload_received_at", "upload_id", "category"], ["category"]))
        .select(*key, F.col("first.category").alias("category"))
    )


def load_plot_descriptors(
    descriptions: DataFrame,
    vocabulary: DataFrame,
    uploads: DataFrame,
    plots: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Plot descriptor values the vocabulary allows; others are dropped silently."""
    rows = _unpivot_descriptors(
        descriptions.withColumn("plot_code", trim_ws("plot_code")),
        ["upload_id", "plot_code"],
        PLOT_DESCRIPTOR_COLUMNS,
    )
    allowed = rows.join(vocabulary_of(vocabulary, "plot"), ["descriptor", "category"], "left_semi")
    stored_plots = allowed.join(plots.select("plot_code"), "plot_code", "left_semi")
    first = _first_upload_least_value(stored_plots, ["plot_code", "descriptor"], uploads)
    return insert_absent(first, stored, ["plot_code", "descriptor"])


def load_profile_descriptors(
    descriptions: DataFrame,
    uploads: DataFrame,
    profiles: DataFrame,
    stored: DataFrame | None = None,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Profile descriptor values; checked against a vocabulary only when one is given."""
    rows = _unpivot_descriptors(
        descriptions.withColumn("profile_code", trim_ws("profile_code")),
        ["upload_id", "profile_code"],
        PROFILE_DESCRIPTOR_COLUMNS,
    )
    if vocabulary is not None:
        rows = rows.join(vocabulary_of(vocabulary, "profile"), ["descriptor", "category"], "left_semi")
    placed = rows.join(profiles.select("profile_code"), "profile_code", "left_semi")
    first = _first_upload_least_value(placed, ["profile_code", "descriptor"], uploads)
    return insert_absent(first, stored, ["profile_code", "descriptor"])


def named_element_descriptors(
    descriptions: DataFrame, elements: DataFrame, stored_elements: DataFrame
) -> DataFrame:
    """Layer descriptor values with the stored element of every line they name.

    A description names each distinct line of its upload with the same trimmed
    sample id and profile code; that line's element must be stored.
    """
    named = descriptions.select(
        "upload_id",
        trim_ws("profile_code").alias("profile_code"),
        trim_ws("element_code").alias("_code"),
        *ELEMENT_DESCRIPTOR_COLUMNS,
    )
    lines = elements.select(
        *LINE_KEY,
        trim_ws("profile_code").alias("profile_code"),
        trim_ws("element_code").alias("_code"),
        "order_element",
    ).join(
        stored_elements.select("profile_code", "order_element"),
        ["profile_code", "order_element"],
        "left_semi",
    )
    matched = named.join(lines, ["upload_id", "profile_code", "_code"])
    return _unpivot_descriptors(
        matched,
        ["upload_id", "line_no", "profile_code", "order_element"],
        ELEMENT_DESCRIPTOR_COLUMNS,
    )


def load_element_descriptors(
    named: DataFrame,
    vocabulary: DataFrame,
    uploads: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Layer descriptor values the vocabulary allows, first upload winning."""
    allowed = named.join(vocabulary_of(vocabulary, "element"), ["descriptor", "category"], "left_semi")
    first = _first_upload_least_value(
        allowed, ["profile_code", "order_element", "descriptor"], uploads
    )
    return insert_absent(first, stored, ["profile_code", "order_element", "descriptor"])


def refused_element_descriptors(named: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Layer descriptor values outside the vocabulary, per named line."""
    return named.join(vocabulary_of(vocabulary, "element"), ["descriptor", "category"], "left_anti")


# --------------------------------------------------------------------------- rejects

REJECT_KEY = ["stage", "upload_id", "line_no", "item"]
REJECT_COLUMNS = ["stage", "reason", "upload_id", "line_no", "item", "value", "logged_at"]


def _rejects(df: DataFrame, stage: str, reason: Column, item: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(stage).alias("stage"),
        reason.alias("reason"),
        "upload_id",
        "line_no",
        item.alias("item"),
        value.cast("double").alias("value"),
        F.current_timestamp().alias("logged_at"),
    )


def depth_rejects(depths: DataFrame) -> DataFrame:
    return _rejects(
        depths.filter(F.col("reason").isNotNull()),
        "element",
        F.col("reason"),
        F.lit("depth"),
        F.lit(None),
    )


def coordinate_rejects(samples: DataFrame) -> DataFrame:
    """Lines naming a plot whose coordinates are missing or out of range."""
    bad = non_blank(trim_ws("plot_code")) & ~valid_coordinates("lon", "lat")
    lines = distinct_lines(samples.filter(bad).select(*LINE_KEY))
    return _rejects(lines, "plot", F.lit("bad_coordinates"), F.lit("coordinates"), F.lit(None))


def result_rejects(validated: DataFrame) -> DataFrame:
    return _rejects(
        validated.filter(F.col("status") == "out_of_bounds"),
        "result",
        F.lit("out_of_bounds"),
        F.col("soil_property"),
        F.col("value"),
    )


def file_rejects(refused: DataFrame) -> DataFrame:
    """Files that could not be read by their own settings, with the column at fault."""
    return _rejects(refused, "file", F.col("refused"), F.col("refused_column"), F.lit(None))


def descriptor_rejects(refused: DataFrame) -> DataFrame:
    rows = refused.select(*LINE_KEY, "descriptor").dropDuplicates()
    return _rejects(rows, "element_descriptor", F.lit("not_in_vocabulary"), F.col("descriptor"), F.lit(None))


def reject_log(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REJECT_COLUMNS)


# --------------------------------------------------------------------------- bundle input


def enrich_procedures(procedures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Procedures of a bundle with the catalog's definition and bounds, by (property, procedure, unit)."""
    from solum.operators.prepare import first_catalog_rows

    cat = first_catalog_rows(catalog).select(
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        "unit_of_measure_id",
        "definition",
        num("value_min").alias("value_min"),
        num("value_max").alias("value_max"),
    )
    return procedures.join(
        cat, ["property_phys_chem_id", "procedure_phys_chem_id", "unit_of_measure_id"], "left"
    )


def flatten_bundle(bundle) -> DataFrame:
    """The bundle at specimen grain: plot, its profile, contact, elements and specimens.

    Joins are left joins on the sheets' own keys (null-safe), so a plot with
    no element still appears once; repeated keys multiply rows as they would
    in the sheets themselves.
    """
    from solum.operators.lines import join_null_safe

    plot = bundle.plot.select(
        "upload_id", "plot_index", "project_name", "site_code", "plot_code", "profile_code",
        "longitude", "latitude", "plot_date", "plot_type",
    )
    meta = bundle.metadata.drop("plot_code", "line_no")
    element = bundle.element.select(
        "upload_id", "profile_code", "line_no", "element_code", "order_element",
        "upper_depth", "lower_depth", "element_type",
    )
    specimen = bundle.specimen.drop("element_code").withColumnRenamed("line_no", "_spec_line")
    flat = plot.join(meta, ["upload_id", "plot_index"], "left")
    flat = join_null_safe(flat, element, ["upload_id", "profile_code"], "left")
    flat = join_null_safe(
        flat, specimen.withColumnRenamed("_spec_line", "line_no"), ["upload_id", "profile_code", "line_no"], "left"
    )
    return flat


def melt_measurements(specimens: DataFrame, procedures: DataFrame) -> DataFrame:
    """Unpivot wide specimen values and attach each column's procedures.

    Columns are bound to procedures by column name (``soil_property``), never
    by position; a property measured by two procedures gives two rows.
    """
    measured = property_columns(specimens)
    long = (
        specimens.select(*LINE_KEY, "specimen_code", *measured)
        .unpivot([*LINE_KEY, "specimen_code"], measured, "soil_property", "value")
        .filter(F.col("value").isNotNull())
    )
    return long.join(procedures.drop("line_no"), ["upload_id", "soil_property"])
