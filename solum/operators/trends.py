"""Change of soil properties over the years of sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.operators.views import Stored

TOPSOIL_DEPTH = 30.0
DAYS_PER_YEAR = 365.25


def site_trends(s: Stored, depth: float = TOPSOIL_DEPTH) -> DataFrame:
    """Least-squares slope per year of each property at every site, one point per dated plot.

    A plot's point is the mean of its values from layers that begin above
    ``depth`` (cm), whatever procedure measured them. Sites whose plots share
    a single date have no trend and no row.
    """
    layers = s.elements.where(F.col("upper_depth") < depth).select("profile_code", "order_element")
    plots = s.plots.where("plot_date is not null").select("plot_code", "site_code", "plot_date")
    places = (
        s.specimens.select("specimen_code", "profile_code", "order_element")
        .join(layers, ["profile_code", "order_element"], "left_semi")
        .join(s.profiles.select("profile_code", "plot_code"), "profile_code")
        .join(plots, "plot_code")
        .select("specimen_code", "plot_code", "site_code", "plot_date")
    )
    properties = s.observations.select("observation_phys_chem_id", "property_phys_chem_id")
    points = (
        s.results.join(places, "specimen_code")
        .join(properties, "observation_phys_chem_id")
        .groupBy("site_code", "plot_code", "plot_date", "property_phys_chem_id")
        .agg(F.avg("value").alias("value"))
    )
    # years are counted from a date amid the data, which keeps the sums precise
    years = F.date_diff("plot_date", F.lit("2000-01-01").cast("date")) / DAYS_PER_YEAR
    return (
        points.groupBy("site_code", "property_phys_chem_id")
        .agg(
            F.count("*").alias("n_plots"),
            F.min("plot_date").alias("first_date"),
            F.max("plot_date").alias("last_date"),
            F.regr_slope("value", years).alias("change_per_year"),
        )
        .where("first_date < last_date")
    )
