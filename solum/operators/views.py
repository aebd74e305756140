"""Analysis views over the loaded warehouse tables.

The views join results up through specimen, element, profile, plot and site
to every project of the site. Places (specimen to project) are resolved first
on the smaller tables and the result table is joined once at the end, so the
largest table is shuffled a single time. Filters on coordinates stay plain
column predicates and reach the plot scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from solum.functions import round3
from solum.session import staged


@dataclass
class Stored:
    """The warehouse tables the views read (as stored, natural keys included)."""

    projects: DataFrame
    sites: DataFrame
    project_sites: DataFrame
    plots: DataFrame
    profiles: DataFrame
    elements: DataFrame
    specimens: DataFrame
    results: DataFrame
    observations: DataFrame


LOCATION_COLUMNS = [
    "project_name",
    "site_code",
    "specimen_code",
    "profile_code",
    "order_element",
    "upper_depth",
    "lower_depth",
    "element_type",
    "longitude",
    "latitude",
]


def specimen_places(s: Stored, specimens: DataFrame | None = None) -> DataFrame:
    """Each stored specimen, or each of ``specimens``, with its element, plot position, site and projects."""
    elements = s.elements.select(
        "profile_code", "order_element", "upper_depth", "lower_depth", "element_type"
    )
    profiles = (  # far fewer than specimens, so they are placed first
        s.profiles.select("profile_code", "plot_code")
        .join(s.plots.select("plot_code", "site_code", "longitude", "latitude"), "plot_code")
        .join(s.project_sites.select("site_code", "project_name"), "site_code")
    )
    return (
        (s.specimens if specimens is None else specimens)
        .select("specimen_code", "profile_code", "order_element")
        .join(elements, ["profile_code", "order_element"])
        .join(profiles, "profile_code")
    )


def measurements(s: Stored, with_depth: bool = False) -> DataFrame:
    """Every stored result with its specimen's place, once per project of its site."""
    obs = s.observations.select("observation_phys_chem_id", "property_phys_chem_id")
    places = specimen_places(s)
    joined = s.results.select("specimen_code", "observation_phys_chem_id", "value").join(
        places, "specimen_code"
    ).join(obs, "observation_phys_chem_id")
    cols = [
        "project_name",
        "site_code",
        "specimen_code",
        "observation_phys_chem_id",
        "property_phys_chem_id",
        "value",
        "profile_code",
        "longitude",
        "latitude",
    ]
    if with_depth:
        cols.append("upper_depth")
    return joined.select(*cols)


def locations(s: Stored) -> DataFrame:
    """Where and at what depth each measured specimen was taken, per project.

    Measured specimens are found first, while a specimen is only its codes, so
    that whole places are not moved for it.
    """
    measured = s.results.select("specimen_code").distinct()
    specimens = s.specimens.select("specimen_code", "profile_code", "order_element").join(measured, "specimen_code", "left_semi")
    return specimen_places(s, specimens).select(*LOCATION_COLUMNS).distinct()


def property_means(long: DataFrame) -> DataFrame:
    """Mean per (project, site, specimen, property); procedures are pooled."""
    return long.groupBy("project_name", "site_code", "specimen_code", "property_phys_chem_id").agg(
        F.avg("value").alias("mean_value")
    )


def property_names(observations: DataFrame) -> list[str]:
    """Sorted property ids of the fixed observation lookup; these name the pivot columns."""
    rows = observations.select("property_phys_chem_id").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def pivot_properties(means: DataFrame, properties: Sequence[str]) -> DataFrame:
    """One double column per property, null where not measured.

    The properties are given, so the schema is stable and no pass discovers
    them. There is one mean per property, so its maximum is the mean itself;
    plain numbers let Spark aggregate in compact rows that can spill.
    """
    keys = ["project_name", "site_code", "specimen_code"]
    return means.groupBy(*keys).agg(
        *[F.max(F.when(F.col("property_phys_chem_id") == p, F.col("mean_value"))).alias(p) for p in properties]
    )


def specimen_properties(results: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per measured specimen with the mean of each property, null where not measured; procedures are pooled."""
    named = results.join(observations.select("observation_phys_chem_id", "property_phys_chem_id"), "observation_phys_chem_id")
    return named.groupBy("specimen_code").agg(
        *[F.avg(F.when(F.col("property_phys_chem_id") == p, F.col("value"))).alias(p) for p in property_names(observations)]
    )


def rounded(df: DataFrame) -> DataFrame:
    """Every double rounded to 3 places."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({name: round3(F.col(name)) for name in doubles})


def attribute_view(locs: DataFrame, properties: DataFrame) -> DataFrame:
    """Locations with their specimen's property means, every double rounded to 3 places, distinct.

    A specimen has the same means in every project, so they are joined by its
    code alone. The locations come together by that code, too, and are not moved
    again. As there is one row of means per specimen, distinct locations make
    distinct rows.
    """
    means = [c for c in properties.columns if c != "specimen_code"]
    joined = rounded(locs).distinct().join(rounded(properties), "specimen_code", "left")
    return joined.select(*locs.columns, *means)


def within_bbox(
    df: DataFrame,
    west: float | None = None,
    south: float | None = None,
    east: float | None = None,
    north: float | None = None,
) -> DataFrame:
    """Rows inside an inclusive longitude-latitude box; no box keeps every row."""
    if None in (west, south, east, north):
        return df
    return df.filter(
        F.col("longitude").between(F.lit(west), F.lit(east))
        & F.col("latitude").between(F.lit(south), F.lit(north))
    )


def filter_by_selection(attributes: DataFrame, selected: DataFrame) -> DataFrame:
    """Rows whose specimen code is among the selected ones, under any project."""
    return attributes.join(
        selected.select("specimen_code").distinct(), "specimen_code", "left_semi"
    )


NON_PROPERTY_COLUMNS = {"longitude", "latitude", "upper_depth", "lower_depth", "order_element"}


def depth_distribution(df: DataFrame, props: Sequence[str] | None = None) -> DataFrame:
    """Project, site, code, depths and chosen properties for depth plots.

    Without a choice, the first four double columns that are not coordinates
    or depths are taken.
    """
    if props is None:
        props = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, DoubleType) and f.name not in NON_PROPERTY_COLUMNS
        ][:4]
    return df.select(
        "project_name", "site_code", "specimen_code", "upper_depth", "lower_depth", *props
    )


def scale_properties(df: DataFrame, props: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Scale each property to its range over all rows: ``(p - lo) / (hi - lo)``.

    The range is one aggregate row, joined to every row by a constant key as a
    broadcast of proven size one.
    """
    bounds = df.agg(
        *[F.min(p).alias(f"_lo_{p}") for p in props], *[F.max(p).alias(f"_hi_{p}") for p in props]
    ).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
    out = []
    for p in props:
        lo, hi = F.col(f"_lo_{p}"), F.col(f"_hi_{p}")
        out.append(
            F.when(F.col(p).isNull() | (hi == lo), F.lit(None).cast("double"))
            .otherwise((F.col(p) - lo) / (hi - lo))
            .alias(f"{p}_scaled")
        )
    return joined.select(*keys, *out)


def browse(
    df: DataFrame,
    filters: dict[str, object] | None = None,
    search: str | None = None,
    order_by: Sequence[str] = (),
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Column filters, text search, sort and one page of any table.

    ``filters`` maps a column to a value it must equal. ``search`` keeps rows
    where any text column contains the string. Paging keeps only the top
    ``offset + limit`` rows per partition before the final sort, so a page
    never gathers the whole table.
    """
    out = df
    for column, value in (filters or {}).items():
        out = out.filter(F.col(column) == F.lit(value))
    if search:
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cond = F.lit(False)
        for c in text_cols:
            cond = cond | F.coalesce(F.col(c).contains(search), F.lit(False))
        out = out.filter(cond)
    if order_by:
        out = out.orderBy(*order_by)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def numbered_page(page: DataFrame, order_by: Sequence[str], name: str = "page_position") -> DataFrame:
    """Number the rows of one page (a bounded number of rows) by ``order_by``."""
    w = Window.orderBy(*order_by)
    return page.withColumn(name, F.row_number().over(w).cast("long"))


# Standard depth bands for summaries, by upper depth in cm: [0, 30), [30, 60),
# [60, 100) and 100 or deeper.
DEPTH_BANDS = [("0-30", 0.0, 30.0), ("30-60", 30.0, 60.0), ("60-100", 60.0, 100.0)]


def depth_band(upper) -> F.Column:
    expr = None
    for name, lo, hi in DEPTH_BANDS:
        cond = (upper >= lo) & (upper < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(upper >= 100.0, F.lit("100+"))


def property_depth_bands(long_with_depth: DataFrame) -> DataFrame:
    """Count and mean of values per (project, property, standard depth band)."""
    banded = long_with_depth.withColumn("band", depth_band(F.col("upper_depth"))).filter(
        F.col("band").isNotNull()
    )
    return banded.groupBy("project_name", "property_phys_chem_id", "band").agg(
        F.count("*").alias("n_values"), F.avg("value").alias("mean_value")
    )


def site_summary(s: Stored) -> DataFrame:
    """Per stored site: plots, profiles, specimens and results held, and plot date range."""
    plots = s.plots.select("plot_code", "site_code", "plot_date")
    per_plot = plots.groupBy("site_code").agg(
        F.count("*").alias("n_plots"),
        F.min("plot_date").alias("first_plot_date"),
        F.max("plot_date").alias("last_plot_date"),
    )
    profiles = s.profiles.select("profile_code", "plot_code").join(
        plots.select("plot_code", "site_code"), "plot_code"
    )
    per_profile = profiles.groupBy("site_code").agg(F.count("*").alias("n_profiles"))
    specimens = s.specimens.select("specimen_code", "profile_code").join(
        profiles.select("profile_code", "site_code"), "profile_code"
    )
    per_specimen = specimens.groupBy("site_code").agg(F.count("*").alias("n_specimens"))
    results_per_specimen = s.results.groupBy("specimen_code").agg(F.count("*").alias("_n"))
    per_result = (
        specimens.join(results_per_specimen, "specimen_code")
        .groupBy("site_code")
        .agg(F.sum("_n").alias("n_results"))
    )
    out = s.sites.select("site_code")
    for part in (per_plot, per_profile, per_specimen, per_result):
        out = out.join(part, "site_code", "left")
    return out.select(
        "site_code",
        F.coalesce("n_plots", F.lit(0)).cast("long").alias("n_plots"),
        F.coalesce("n_profiles", F.lit(0)).cast("long").alias("n_profiles"),
        F.coalesce("n_specimens", F.lit(0)).cast("long").alias("n_specimens"),
        F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"),
        "first_plot_date",
        "last_plot_date",
    )


def report_tables(s: Stored) -> tuple[DataFrame, DataFrame]:
    """The printable report's two tables: places of specimens, and what was measured in them.

    Places omit the profile and layer position. The attribute table has a row
    for each of them, found by specimen code alone: means per (specimen,
    property), rounded to 8 and then 3 places. The places are written first, as
    both tables need them.
    """
    locs = staged(locations(s).drop("profile_code", "order_element").distinct(), "report-locations")
    wide = specimen_properties(s.results, s.observations)
    means = [round3(F.round(F.col(p), 8)).alias(p) for p in wide.columns if p != "specimen_code"]
    return locs, locs.select("specimen_code").join(wide.select("specimen_code", *means), "specimen_code", "left")
