"""Soil values per profile and depth: standard depth intervals, carbon stocks and bulk density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solum.operators.views import Stored
from solum.session import staged

LAYER = ["profile_code", "order_element"]

# Depth intervals of digital soil maps, in cm.
STANDARD_INTERVALS = [(0, 5), (5, 15), (15, 30), (30, 60), (60, 100), (100, 200)]


def specimen_values(s: Stored) -> DataFrame:
    """Every stored value with its layer and property."""
    observations = s.observations.select("observation_phys_chem_id", "property_phys_chem_id")
    return (
        s.results.select("specimen_code", "observation_phys_chem_id", "value")
        .join(observations, "observation_phys_chem_id")
        .join(s.specimens.select("specimen_code", *LAYER), "specimen_code")
        .select(*LAYER, "property_phys_chem_id", "value")
    )


def with_position(profiles: DataFrame, s: Stored) -> DataFrame:
    """Add the coordinates of each profile's plot."""
    places = s.profiles.select("profile_code", "plot_code").join(
        s.plots.select("plot_code", "longitude", "latitude"), "plot_code", "left"
    )
    return places.drop("plot_code").join(profiles, "profile_code")


def standard_depth_values(s: Stored, intervals: Sequence[tuple[int, int]] = STANDARD_INTERVALS) -> DataFrame:
    """Mean value of each property per profile and depth interval, weighted by overlap in cm.

    A layer's value is the mean over its specimens and procedures. Layers that
    overlap each other all count in full, and gaps stay unmeasured. Values are
    brought to their profile once, and every later step works there.
    """
    depths = s.specimens.select("specimen_code", *LAYER).join(s.elements.select(*LAYER, "upper_depth", "lower_depth"), LAYER)
    layer = [*LAYER, "upper_depth", "lower_depth"]
    layers = (
        s.results.select("specimen_code", "observation_phys_chem_id", "value")
        .join(depths, "specimen_code")
        .drop("specimen_code")
        .repartition("profile_code")
        .join(s.observations.select("observation_phys_chem_id", "property_phys_chem_id"), "observation_phys_chem_id")
        .groupBy(*layer, "property_phys_chem_id")
        .agg(F.avg("value").alias("value"))
    )
    limits = F.array(*[F.struct(F.lit(a).cast("long").alias("top"), F.lit(b).cast("long").alias("bottom")) for a, b in intervals])
    overlap = F.least("lower_depth", F.col("i.bottom").cast("double")) - F.greatest(
        "upper_depth", F.col("i.top").cast("double")
    )
    parts = layers.withColumn("i", F.explode(limits)).withColumn("cm", overlap).where("cm > 0")
    means = parts.groupBy(
        "profile_code",
        "property_phys_chem_id",
        F.col("i.top").alias("interval_top"),
        F.col("i.bottom").alias("interval_bottom"),
    ).agg((F.sum(F.col("value") * F.col("cm")) / F.sum("cm")).alias("mean_value"), F.sum("cm").alias("measured_cm"))
    return with_position(means, s).select(
        "profile_code",
        "longitude",
        "latitude",
        "property_phys_chem_id",
        "interval_top",
        "interval_bottom",
        "mean_value",
        "measured_cm",
    )


def carbon_and_density(s: Stored) -> DataFrame:
    """Mean organic carbon (g/kg) and bulk density (g/cm3) of each layer, whatever procedure measured them."""

    def mean_of(name: str) -> Column:
        return F.avg(F.when(F.col("property_phys_chem_id") == name, F.col("value")))

    return (
        specimen_values(s)
        .where(F.col("property_phys_chem_id").isin("organic_carbon", "bulk_density"))
        .groupBy(*LAYER)
        .agg(mean_of("organic_carbon").alias("carbon"), mean_of("bulk_density").alias("density"))
    )


def carbon_stocks(s: Stored, depth: float = 30.0) -> DataFrame:
    """Organic carbon from the surface to ``depth`` cm of every stored profile, in t/ha.

    Sums carbon (g/kg) times bulk density (g/cm3) times thickness. The stock is
    null unless layers with both values cover the depth without gap or overlap.
    That holds exactly when as many layers begin as end at every depth, but for
    one that begins at the surface and one that ends at ``depth``.
    """

    layers = carbon_and_density(s).where("carbon is not null and density is not null")
    top, bottom = F.greatest("upper_depth", F.lit(0.0)), F.least("lower_depth", F.lit(depth))
    stock = F.col("carbon") * F.col("density") * (bottom - top) * 0.1
    edges = F.array(
        F.struct(top.alias("at"), F.lit(1).alias("layers"), stock.alias("stock")),
        F.struct(bottom.alias("at"), F.lit(-1).alias("layers"), F.lit(0.0).alias("stock")),
    )
    expected = F.when(F.col("at") == 0, 1).when(F.col("at") == depth, -1).otherwise(0)
    stocks = (
        layers.join(s.elements.select(*LAYER, "upper_depth", "lower_depth"), LAYER)
        .where(top < bottom)
        .select("profile_code", F.explode(edges).alias("edge"))
        .groupBy("profile_code", F.col("edge.at").alias("at"))
        .agg(F.sum("edge.layers").alias("layers"), F.sum("edge.stock").alias("stock"))
        .groupBy("profile_code")
        .agg(
            F.bool_and(F.col("layers") == expected).alias("balanced"),
            (F.min("at") == 0).alias("from_surface"),
            F.sum("stock").alias("stock"),
        )
        .select("profile_code", F.when(F.expr("balanced and from_surface"), F.col("stock")).alias("stock_t_ha"))
    )
    every_profile = s.profiles.select("profile_code").join(stocks, "profile_code", "left")
    return with_position(every_profile, s).select("profile_code", "longitude", "latitude", "stock_t_ha")


def estimate_bulk_density(s: Stored) -> DataFrame:
    """Bulk density of every layer with organic carbon: as measured, else estimated from the carbon.

    The estimate is a straight line in the square root of carbon, fitted to all
    layers that have both values. Without two different carbon values among
    them there is no line, and missing densities stay null.
    """
    layers = staged(carbon_and_density(s).where("carbon >= 0"), "layer-carbon")
    root = F.sqrt("carbon")
    measured = layers.where("density is not null")
    line = measured.agg(
        F.when(
            F.min("carbon") < F.max("carbon"),
            F.struct(F.regr_intercept("density", root).alias("base"), F.regr_slope("density", root).alias("slope")),
        ).alias("line")
    )
    return layers.withColumn("line", line.scalar()).select(
        *LAYER,
        F.col("carbon").alias("carbon_g_kg"),
        F.coalesce("density", F.col("line.base") + F.col("line.slope") * root).alias("density_g_cm3"),
        F.col("density").isNotNull().alias("measured"),
    )
