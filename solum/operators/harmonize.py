"""Harmonization: derive plots, profiles, elements and specimens from raw lines.

Each upload is harmonized on its own. A plot is one distinct plot key of an
upload: the position (parsed coordinates, raw text where unparsed) plus the
project, site, profile and plot codes as written. Numbering inside an upload
(plot index, element order) uses range-partitioned dense numbering, so one
upload holding a third of all lines is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solum.functions import blank_to, num, parse_date, raw_when_unparsed
from solum.operators.lines import LINE_KEY, dense_index_within, distinct_lines, join_null_safe, lines_in_file_order
from solum.operators.prepare import resolve_mapping
from solum.schemas import CONTACT_FIELDS, PROPERTY_COLUMNS, property_columns
from solum.session import staged

PLOT_CODES = ["project_name", "site_code", "profile_code", "plot_code"]
PLOT_KEY = ["upload_id", "_xn", "_xr", "_yn", "_yr", *PLOT_CODES]


def _keyed_lines(samples: DataFrame) -> DataFrame:
    lines = distinct_lines(
        samples.select(*LINE_KEY, "lon", "lat", "sampling_date", *PLOT_CODES)
    )
    return lines.withColumns(
        {
            "_xn": num("lon"),
            "_xr": raw_when_unparsed("lon"),
            "_yn": num("lat"),
            "_yr": raw_when_unparsed("lat"),
        }
    )


def indexed_plot_keys(samples: DataFrame) -> DataFrame:
    """Distinct plot keys of each upload with ``plot_index``, layer count, first line and date."""
    per_key = (
        _keyed_lines(samples)
        .groupBy(*PLOT_KEY)
        .agg(
            F.count("*").alias("n_layers"),
            F.min(F.struct("line_no", "sampling_date")).alias("first"),
        )
        .select(
            *PLOT_KEY,
            F.col("first.line_no").alias("first_line_no"),
            "n_layers",
            parse_date(F.col("first.sampling_date")).alias("plot_date"),
        )
    )
    return dense_index_within(per_key, ["upload_id"], ["first_line_no"], "plot_index")


def derive_plots(
    samples: DataFrame, uploads: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """One row per upload and plot key, with layer count, first line and plot date.

    The plot date is the first line's parsed date even when that is null.
    ``plot_index`` numbers an upload's plots by first line.
    """
    indexed = keys if keys is not None else indexed_plot_keys(samples)
    types = uploads.select("upload_id", "plot_type")
    return indexed.join(types, "upload_id", "left").select(
        "upload_id",
        "plot_index",
        "first_line_no",
        "n_layers",
        *PLOT_CODES,
        F.col("_xn").alias("longitude"),
        F.col("_yn").alias("latitude"),
        "plot_date",
        "plot_type",
    )


def derive_elements(samples: DataFrame, uploads: DataFrame) -> DataFrame:
    """One element per distinct line, ordered in file order within its profile.

    ``order_element`` counts lines of the same upload and raw profile code (null
    is one group) by line number, so a profile listed deepest first has order 1
    at its deepest layer. A mark ``places_profile`` of the lines is kept.
    """
    mark = [c for c in samples.columns if c == "places_profile"]
    lines = samples.select(
        *LINE_KEY,
        *mark,
        "profile_code",
        F.col("texid").alias("element_code"),
        num("top").alias("upper_depth"),
        num("bottom").alias("lower_depth"),
    )
    types = uploads.select("upload_id", "element_type")
    return lines_in_file_order(lines, ["profile_code"], "order_element").join(types, "upload_id", "left").select(
        *LINE_KEY,
        "profile_code",
        "element_code",
        "order_element",
        "upper_depth",
        "lower_depth",
        "element_type",
        *mark,
    )


CONTACT_OUTPUT = ["name", *CONTACT_FIELDS[1:]]


def contact_columns(uploads: DataFrame) -> DataFrame:
    """The upload's contact, trimmed of spaces, with null or empty as ``unknown``."""
    return uploads.select(
        "upload_id",
        *[blank_to(f, "unknown").alias(o) for f, o in zip(CONTACT_FIELDS, CONTACT_OUTPUT)],
    )


def expand_contacts(plots: DataFrame, uploads: DataFrame) -> DataFrame:
    """Copy each upload's contact onto every one of its plots."""
    return plot_contacts(plots, uploads).drop("line_no")


def plot_contacts(plots: DataFrame, uploads: DataFrame) -> DataFrame:
    """As :func:`expand_contacts`, with the plot's first line as ``line_no``."""
    keys = plots.select("upload_id", F.col("first_line_no").alias("line_no"), "plot_index", "plot_code")
    return keys.join(contact_columns(uploads), "upload_id", "left")


def property_position(column: str = "source_column") -> Column:
    """Position of the property column named in ``column``, in sample file order.

    Columns beyond the usual ones share the last position; order them by name.
    """
    order = F.create_map(
        *[x for i, c in enumerate(PROPERTY_COLUMNS) for x in (F.lit(c), F.lit(i + 1))]
    )
    return F.coalesce(order[F.col(column)], F.lit(len(PROPERTY_COLUMNS) + 1))


def derive_procedures(mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each upload's measured columns with property, procedure and reference unit.

    An upload maps at most one row per property column, so numbering its rows
    in column order is a window over a handful of rows per upload.
    """
    resolved = resolve_mapping(mapping, catalog)
    w = Window.partitionBy("upload_id").orderBy(property_position(), F.col("source_column"))
    return resolved.select(
        "upload_id",
        F.row_number().over(w).cast("long").alias("position"),
        F.col("source_column").alias("soil_property"),
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        F.col("reference_unit").alias("unit_of_measure_id"),
    )


def upload_factors(mapping: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """One row per upload with one conversion factor column per property column.

    A column the upload does not map completely has a null factor, which
    leaves its specimen value null.
    """
    resolved = resolve_mapping(mapping, catalog)
    return (
        resolved.groupBy("upload_id")
        .pivot("source_column", columns)
        .agg(F.first("factor"))
        .select("upload_id", *[F.col(c).alias(f"_f_{c}") for c in columns])
    )


@dataclass
class Bundle:
    """The seven tables of a harmonized survey; every table carries ``upload_id``."""

    plot: DataFrame
    profile: DataFrame
    element: DataFrame
    specimen: DataFrame
    original: DataFrame
    procedures: DataFrame
    metadata: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "plot": self.plot,
            "profile": self.profile,
            "element": self.element,
            "specimen": self.specimen,
            "original": self.original,
            "procedures": self.procedures,
            "metadata": self.metadata,
        }


def harmonize(
    samples: DataFrame, uploads: DataFrame, mapping: DataFrame, catalog: DataFrame
) -> Bundle:
    """Turn raw uploads into their survey bundle in reference units.

    Specimen values are ``num(cell) * factor`` of the upload's mapping;
    ``original`` keeps the raw text. Every table carries ``upload_id`` and
    ``line_no``: the line itself, the first line of a plot (plot, profile and
    metadata), or the first line of the upload (procedures).
    """
    measured = property_columns(samples)
    plots = staged(derive_plots(samples, uploads).withColumn("line_no", F.col("first_line_no")), "plots")
    elements = derive_elements(samples, uploads)
    lines = staged(distinct_lines(samples.select(*LINE_KEY, "profile_code", "texid", *measured)), "lines")
    factors = upload_factors(mapping, catalog, measured)
    specimen = lines.join(factors, "upload_id", "left").select(
        *LINE_KEY,
        "profile_code",
        F.col("texid").alias("element_code"),
        F.col("texid").alias("specimen_code"),
        *[(num(c) * F.col(f"_f_{c}")).alias(c) for c in measured],
    )
    original = lines.select(
        *LINE_KEY,
        "profile_code",
        F.col("texid").alias("element_code"),
        F.col("texid").alias("specimen_code"),
        *measured,
    )
    first_lines = lines.groupBy("upload_id").agg(F.min("line_no").alias("line_no"))
    return Bundle(
        plot=plots,
        profile=plots.select("upload_id", "line_no", "plot_index", "profile_code"),
        element=elements,
        specimen=specimen,
        original=original,
        procedures=derive_procedures(mapping, catalog).join(first_lines, "upload_id", "left"),
        metadata=plot_contacts(plots, uploads),
    )


def bundle_counts(bundle: Bundle, uploads_present: DataFrame) -> DataFrame:
    """Rows per (upload, sheet) of a bundle; every listed upload gets all seven sheets."""
    counts = None
    for sheet, df in bundle.tables().items():
        c = df.groupBy("upload_id").agg(F.count("*").alias("n_rows")).withColumn(
            "sheet", F.lit(sheet)
        )
        counts = c if counts is None else counts.unionByName(c)
    sheets = list(bundle.tables())
    grid = uploads_present.select(
        "upload_id", F.explode(F.array(*[F.lit(s) for s in sheets])).alias("sheet")
    )
    return grid.join(counts, ["upload_id", "sheet"], "left").select(
        "upload_id", "sheet", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


__all__ = [
    "Bundle",
    "bundle_counts",
    "contact_columns",
    "derive_elements",
    "derive_plots",
    "derive_procedures",
    "expand_contacts",
    "harmonize",
]



def assign_codes(plots: DataFrame, plot_mapped: bool, profile_mapped: bool) -> DataFrame:
    """Generate plot and profile codes for uploads whose files have no such column.

    Plots are numbered by first appearance (``plot_index``); an unmapped code
    becomes ``<upload_id>_plot_N`` or ``<upload_id>_profile_N`` with the plot's
    N, so the codes of two uploads never meet.
    """

    def code(kind: str) -> Column:
        return F.concat_ws("_", F.col("upload_id").cast("string"), F.lit(kind), F.col("plot_index").cast("string"))

    out = plots
    if not plot_mapped:
        out = out.withColumn("plot_code", code("plot"))
    if not profile_mapped:
        out = out.withColumn("profile_code", code("profile"))
    return out


def link_samples(samples: DataFrame, keys: DataFrame) -> DataFrame:
    """Give every distinct line its plot's ``plot_index`` by a join on the plot key.

    ``keys`` is the output of :func:`indexed_plot_keys`; the key columns are
    compared null-safely, as null codes and unparsed coordinates are part of it.
    """
    lines = _keyed_lines(samples)
    return join_null_safe(lines, keys.select(*PLOT_KEY, "plot_index"), PLOT_KEY, "left").drop(
        "_xn", "_xr", "_yn", "_yr"
    )


def with_generated_codes(samples: DataFrame, plot_mapped: bool = True, profile_mapped: bool = True) -> DataFrame:
    """Distinct sample lines with codes for their plots and profiles where the files have none.

    Every line takes the codes of its plot (see :func:`assign_codes`), so that
    layers are ordered within the generated profiles and the load can store them.
    """
    if plot_mapped and profile_mapped:
        return samples
    keys = staged(indexed_plot_keys(samples), "plot-keys")
    codes = assign_codes(keys, plot_mapped, profile_mapped).select("upload_id", "plot_index", "plot_code", "profile_code")
    linked = (
        link_samples(samples, keys)
        .select(*LINE_KEY, "plot_index")
        .join(codes, ["upload_id", "plot_index"])
        .drop("plot_index")
    )
    lines = distinct_lines(samples)
    return staged(lines.drop("plot_code", "profile_code").join(linked, LINE_KEY).select(lines.columns), "coded-lines")
