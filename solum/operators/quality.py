"""The thirteen input checks on raw sample lines, and their per-upload summary.

Checks are advisory: each returns the offending lines with their raw text.
Row-level checks filter before removing repeated deliveries, so only flagged
rows are shuffled. Group checks (repeated ids, inconsistent codes) aggregate
per key with map-side partial aggregation and semi-join the flagged keys back,
so a hot coordinate or id never lands in a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.functions import (
    ends_in_digit,
    invalid_date,
    non_blank,
    num,
    raw_when_unparsed,
    trim_ws,
    valid_coordinates,
)
from solum.operators.lines import distinct_lines, join_null_safe
from solum.operators.prepare import converted_cells, mapped_columns, property_cells, resolve_mapping
from solum.schemas import property_columns
from solum.session import staged

ID4 = ["upload_id", "line_no", "texid", "lon", "lat"]
BASE = [*ID4, "top", "bottom"]

# Check names of the summary, in report order.
CHECK_NAMES = [
    "non_numeric_coords_df",
    "non_numeric_depth_df",
    "non_numeric_props_df",
    "duplicates_df",
    "missing_coords_df",
    "missing_depth_df",
    "bad_depth_df",
    "invalid_dates_df",
    "invalid_profile_code_df",
    "profile_inconsistent_df",
    "invalid_plot_code_df",
    "plot_inconsistent_df",
    "out_of_range_df",
]


def _unparsed(c: str):
    return non_blank(c) & num(c).isNull()


# What each check of single lines flags; checks of cells and of groups of lines have functions of their own.
LINE_CHECKS = {
    "non_numeric_coords_df": lambda: _unparsed("lon") | _unparsed("lat"),
    "non_numeric_depth_df": lambda: _unparsed("top") | _unparsed("bottom"),
    "missing_coords_df": lambda: ~valid_coordinates("lon", "lat"),
    "missing_depth_df": lambda: num("top").isNull() | num("bottom").isNull(),
    "bad_depth_df": lambda: F.coalesce(num("bottom") <= num("top"), F.lit(False)),
    "invalid_dates_df": lambda: invalid_date("sampling_date"),
    "invalid_profile_code_df": lambda: ~ends_in_digit("profile_code"),
    "invalid_plot_code_df": lambda: ~ends_in_digit("plot_code"),
}


def _once(df: DataFrame, distinct_input: bool) -> DataFrame:
    """Drop repeated deliveries unless the caller passes lines already distinct."""
    return df if distinct_input else distinct_lines(df)


def non_numeric_coords(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose non-blank longitude or latitude is not a number."""
    bad_lon, bad_lat = _unparsed("lon"), _unparsed("lat")
    return _once(
        samples.filter(LINE_CHECKS["non_numeric_coords_df"]()).select(
            *BASE,
            F.concat_ws(
                "; ",
                F.when(bad_lon, F.lit("lon_not_numeric")),
                F.when(bad_lat, F.lit("lat_not_numeric")),
            ).alias("coord_type_issue"),
        ),
        distinct_input,
    )


def non_numeric_depths(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose non-blank top or bottom depth is not a number."""
    bad_top, bad_bottom = _unparsed("top"), _unparsed("bottom")
    return _once(
        samples.filter(LINE_CHECKS["non_numeric_depth_df"]()).select(
            *BASE,
            F.concat_ws(
                "; ",
                F.when(bad_top, F.lit("top_not_numeric")),
                F.when(bad_bottom, F.lit("bottom_not_numeric")),
            ).alias("depth_type_issue"),
        ),
        distinct_input,
    )


def non_numeric_properties(
    samples: DataFrame, mapping: DataFrame, distinct_input: bool = False
) -> DataFrame:
    """Every non-blank, non-numeric cell of a column its upload maps."""
    cells = property_cells(samples, ["texid", "lon", "lat"]).filter(_unparsed("raw_value"))
    mapped = mapped_columns(mapping)
    flagged = cells.join(mapped, ["upload_id", "soil_property"], "left_semi")
    out = flagged.select(*ID4, "soil_property", F.col("raw_value").alias("value"))
    return out if distinct_input else out.distinct()


def duplicate_sample_ids(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Every line whose trimmed id repeats on another line of the same upload."""
    lines = _once(samples.select(*BASE), distinct_input).withColumn("_id", trim_ws("texid"))
    ids = lines.filter(non_blank("_id"))
    repeated = ids.groupBy("upload_id", "_id").count().filter(F.col("count") > 1)
    # stored, so that Spark can split an id held by very many lines
    repeated = staged(repeated.select("upload_id", "_id"), "repeated-ids")
    return ids.join(repeated, ["upload_id", "_id"], "left_semi").select(*BASE)


def missing_coords(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines with a missing, non-numeric or out-of-range coordinate."""
    x, y = num("lon"), num("lat")
    miss_x, miss_y = x.isNull(), y.isNull()
    far_x = F.coalesce(F.abs(x) > 180, F.lit(False))
    far_y = F.coalesce(F.abs(y) > 90, F.lit(False))
    return _once(
        samples.filter(LINE_CHECKS["missing_coords_df"]()).select(
            *BASE,
            F.concat_ws(
                ";",
                F.when(miss_x, F.lit("missing_lon")),
                F.when(miss_y, F.lit("missing_lat")),
                F.when(far_x, F.lit("lon_out_of_range")),
                F.when(far_y, F.lit("lat_out_of_range")),
            ).alias("coord_issue"),
        ),
        distinct_input,
    )


def missing_depths(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose top or bottom depth is missing after parsing."""
    return _once(
        samples.filter(LINE_CHECKS["missing_depth_df"]()).select(*BASE),
        distinct_input,
    )


def bad_depth_order(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose parsed bottom is not below the parsed top."""
    return _once(
        samples.filter(LINE_CHECKS["bad_depth_df"]()).select(*BASE),
        distinct_input,
    )


def invalid_dates(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose non-blank date is neither a year nor a real ISO date."""
    return _once(
        samples.filter(LINE_CHECKS["invalid_dates_df"]()).select(
            *ID4, F.col("sampling_date").alias("date_value")
        ),
        distinct_input,
    )


def invalid_profile_codes(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose raw profile code is null or does not end in a digit."""
    flagged = samples.filter(LINE_CHECKS["invalid_profile_code_df"]())
    return _once(flagged.select(*ID4, "profile_code"), distinct_input)


def invalid_plot_codes(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    """Lines whose raw plot code is null or does not end in a digit."""
    flagged = samples.filter(LINE_CHECKS["invalid_plot_code_df"]())
    return _once(flagged.select(*ID4, "plot_code"), distinct_input)


POSITION_KEY = ["upload_id", "_xn", "_xr", "_yn", "_yr"]


def with_position(df: DataFrame) -> DataFrame:
    """Add the position key of a line: parsed coordinates, or raw text where unparsed."""
    return df.withColumns(
        {
            "_xn": num("lon"),
            "_xr": raw_when_unparsed("lon"),
            "_yn": num("lat"),
            "_yr": raw_when_unparsed("lat"),
        }
    )


def inconsistent_codes(samples: DataFrame, code: str, distinct_input: bool = False) -> DataFrame:
    """All lines at a position of an upload that carries two or more distinct codes.

    Codes are compared raw; null counts as one more code. Distinct codes are
    counted by a two-level aggregation that combines map-side, and the flagged
    positions are semi-joined back with null-safe keys.
    """
    lines = with_position(_once(samples.select(*ID4, code), distinct_input))
    per_code = lines.select(*POSITION_KEY, code).distinct()
    positions = (
        per_code.groupBy(*POSITION_KEY)
        .agg(F.count("*").alias("_codes"))
        .filter(F.col("_codes") > 1)
        .drop("_codes")
    )
    return join_null_safe(lines, positions, POSITION_KEY, "left_semi").select(*ID4, code)


def inconsistent_profile_codes(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    return inconsistent_codes(samples, "profile_code", distinct_input)


def inconsistent_plot_codes(samples: DataFrame, distinct_input: bool = False) -> DataFrame:
    return inconsistent_codes(samples, "plot_code", distinct_input)


def out_of_range_values(
    samples: DataFrame, mapping: DataFrame, catalog: DataFrame, distinct_input: bool = False
) -> DataFrame:
    """Converted lab values strictly outside their procedure's bounds (null bound is open)."""
    cells = converted_cells(
        samples.select(*BASE, *property_columns(samples)),
        resolve_mapping(mapping, catalog),
        keep=["texid", "lon", "lat", "top", "bottom"],
    )
    below = F.coalesce(F.col("value") < F.col("value_min"), F.lit(False))
    above = F.coalesce(F.col("value") > F.col("value_max"), F.lit(False))
    flagged = cells.filter(F.col("value").isNotNull() & (below | above)).select(
        *BASE,
        "soil_property",
        "value_original",
        F.col("value").alias("value_converted"),
        "value_min",
        "value_max",
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        "unit_of_measure_id",
    )
    return flagged if distinct_input else flagged.distinct()


def run_checks(
    samples: DataFrame, mapping: DataFrame, catalog: DataFrame, distinct_input: bool = False
) -> dict[str, DataFrame]:
    """All thirteen checks, keyed by their summary names, in report order.

    With ``distinct_input`` the lines are taken as already free of repeated
    deliveries (say, de-duplicated and checkpointed once for the report), so
    no check shuffles them again.
    """
    d = distinct_input
    return {
        "non_numeric_coords_df": non_numeric_coords(samples, d),
        "non_numeric_depth_df": non_numeric_depths(samples, d),
        "non_numeric_props_df": non_numeric_properties(samples, mapping, d),
        "duplicates_df": duplicate_sample_ids(samples, d),
        "missing_coords_df": missing_coords(samples, d),
        "missing_depth_df": missing_depths(samples, d),
        "bad_depth_df": bad_depth_order(samples, d),
        "invalid_dates_df": invalid_dates(samples, d),
        "invalid_profile_code_df": invalid_profile_codes(samples, d),
        "profile_inconsistent_df": inconsistent_profile_codes(samples, d),
        "invalid_plot_code_df": invalid_plot_codes(samples, d),
        "plot_inconsistent_df": inconsistent_plot_codes(samples, d),
        "out_of_range_df": out_of_range_values(samples, mapping, catalog, d),
    }


def qc_summary(checks: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Rows flagged per (upload, check), zeros included, for every upload of the distinct ``lines``.

    One pass over the lines lists the uploads and counts all checks of single
    lines. The other checks are counted from their own rows.
    """
    once = [name for name in checks if name in LINE_CHECKS]
    per_upload = lines.groupBy("upload_id").agg(*[F.count_if(LINE_CHECKS[name]()).alias(name) for name in once])
    found = [F.col(name) if name in once else F.lit(0).cast("long") for name in checks]
    pairs = [F.struct(F.lit(name).alias("check"), n.alias("n_rows")) for name, n in zip(checks, found, strict=True)]
    counts = per_upload.select("upload_id", F.inline(F.array(*pairs)))
    for name in checks:
        if name not in once:
            flagged = checks[name].groupBy("upload_id").agg(F.count("*").alias("n_rows"))
            counts = counts.unionByName(flagged.withColumn("check", F.lit(name)))
    return counts.groupBy("upload_id", "check").agg(F.sum("n_rows").alias("n_rows"))


def is_clean(summary: DataFrame) -> DataFrame:
    """Per upload: checks with findings, rows flagged in total, and whether it is clean."""
    return summary.groupBy("upload_id").agg(
        F.count_if(F.col("n_rows") > 0).alias("n_failed_checks"),
        F.sum("n_rows").cast("long").alias("n_flagged_rows"),
        (F.sum("n_rows") == 0).alias("clean"),
    )


__all__ = [
    "CHECK_NAMES",
    "bad_depth_order",
    "duplicate_sample_ids",
    "inconsistent_plot_codes",
    "inconsistent_profile_codes",
    "invalid_dates",
    "invalid_plot_codes",
    "invalid_profile_codes",
    "missing_coords",
    "missing_depths",
    "non_numeric_coords",
    "non_numeric_depths",
    "non_numeric_properties",
    "out_of_range_values",
    "qc_summary",
    "run_checks",
]
