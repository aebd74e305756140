"""Parsing, catalog normalization, mapping resolution and unit conversion.

The catalog and observation tables are fixed lookups of a few dozen rows.
Joins against them carry no hint: Spark broadcasts a side only when its size
(file statistics at planning, the measured shuffle output under AQE) is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise. Everything
keyed by upload (mappings, lines, cells) grows with the data and is joined by
key, so AQE can pick a broadcast or a skew-split sort-merge join at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solum.functions import num, parse_date, plain_decimal, trim_ws
from solum.operators.lines import (
    LINE_KEY,
    dense_index,
    distinct_lines,
    first_by,
    upload_order,
)
from solum.schemas import property_columns
from solum.session import staged

CATALOG_REQUIRED = [
    "property_phys_chem_id",
    "procedure_phys_chem_id",
    "unit_of_measure_id",
    "definition",
]
MAPPING_FIELDS = [
    "upload_id",
    "source_column",
    "property_phys_chem_id",
    "procedure_phys_chem_id",
    "unit_of_measure_id",
]


# --------------------------------------------------------------------------- lines


def number_lines(samples: DataFrame, uploads: DataFrame) -> DataFrame:
    """Dense global input position of every distinct line.

    Lines are ordered by their upload's arrival, then upload id, then line
    number. Copies are removed inside the range partitions that also number
    the lines, so the input is shuffled once for both.
    """
    keyed = samples.select(*LINE_KEY).join(upload_order(uploads), "upload_id", "left")
    order = ["upload_received_at", "upload_id", "line_no"]
    numbered = dense_index(keyed, order, "row_in_input", distinct=True)
    return numbered.select("upload_id", "line_no", "row_in_input")


def parse_sampling_dates(samples: DataFrame) -> DataFrame:
    """Every distinct line's sampling date as a date, or null when not a year or ISO date."""
    return distinct_lines(
        samples.select(*LINE_KEY, parse_date("sampling_date").alias("sampling_date"))
    )


def property_cells(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unpivot the lab columns of lines into one row per non-null cell.

    Null cells (columns an upload does not measure) are dropped before any
    shuffle. Cells stay where their line is, so lines that were brought together
    by a key need no second shuffle for it.
    """
    ids = [*LINE_KEY, *(keep or [])]
    measured = property_columns(lines)
    cells = F.array(*[F.struct(F.lit(c).alias("soil_property"), F.col(c).alias("raw_value")) for c in measured])
    return lines.select(*ids, F.inline(cells)).filter(F.col("raw_value").isNotNull())


def measured_lines(samples: DataFrame) -> DataFrame:
    """Distinct lines with their lab columns only."""
    return distinct_lines(samples.select(*LINE_KEY, *property_columns(samples)))


def mapped_columns(mapping: DataFrame) -> DataFrame:
    """The lab columns of each upload, stored, so that Spark can split an upload with very many cells in a join."""
    columns = mapping.select("upload_id", F.col("source_column").alias("soil_property")).distinct()
    return staged(columns, "mapped-columns")


def parse_lab_values(samples: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw text and parsed number of every mapped, non-null lab cell."""
    cells = property_cells(measured_lines(samples))
    return cells.join(mapped_columns(mapping), ["upload_id", "soil_property"], "left_semi").select(
        *LINE_KEY, "soil_property", "raw_value", num("raw_value").alias("value")
    )


# --------------------------------------------------------------------------- catalog


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Check the required catalog columns and fill optional ones.

    Ids are trimmed. A missing ``soil_property`` defaults to the property id,
    missing accepted units to the reference unit, missing factors to ``1`` and
    missing bounds to open.
    """
    cols = set(catalog.columns)
    absent = [c for c in CATALOG_REQUIRED if c not in cols]
    if absent:
        raise ValueError(f"procedure catalog lacks required columns: {absent}")

    def optional(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast("string")

    line = F.col("catalog_line") if "catalog_line" in cols else F.monotonically_increasing_id()
    prop = trim_ws("property_phys_chem_id")
    unit = trim_ws("unit_of_measure_id")
    return catalog.select(
        line.cast("long").alias("catalog_line"),
        F.coalesce(optional("soil_property"), prop).alias("soil_property"),
        prop.alias("property_phys_chem_id"),
        trim_ws("procedure_phys_chem_id").alias("procedure_phys_chem_id"),
        unit.alias("unit_of_measure_id"),
        F.col("definition"),
        F.coalesce(optional("common_input_units"), F.col("unit_of_measure_id")).alias(
            "common_input_units"
        ),
        F.coalesce(optional("conversion_factors"), F.lit("1")).alias("conversion_factors"),
        optional("value_min").alias("value_min"),
        optional("value_max").alias("value_max"),
    )


def first_catalog_rows(catalog: DataFrame) -> DataFrame:
    """The lowest catalog line for each (property, procedure); earlier lines win."""
    norm = normalize_catalog(catalog)
    payload = [
        "catalog_line",
        "soil_property",
        "unit_of_measure_id",
        "definition",
        "common_input_units",
        "conversion_factors",
        "value_min",
        "value_max",
    ]
    return (
        norm.groupBy("property_phys_chem_id", "procedure_phys_chem_id")
        .agg(first_by(["catalog_line"], payload))
        .select("property_phys_chem_id", "procedure_phys_chem_id", "first.*")
        .drop("_o0")
    )


def _split_list(c: Column) -> Column:
    """Split a ``;`` list, trim its elements and drop one trailing empty element."""
    parts = F.transform(F.split(c, ";"), lambda e: trim_ws(e))
    n = F.size(parts)
    return F.when(
        (n > 0) & (F.element_at(parts, -1) == F.lit("")), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def unit_factors(catalog: DataFrame) -> DataFrame:
    """Each accepted input unit of a (property, procedure) with its factor.

    The two ``;`` lists of the first catalog row are paired by position. A
    factor that is empty, missing or written with a decimal comma is null.
    """
    rows = first_catalog_rows(catalog)
    return rows.select(
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        F.col("unit_of_measure_id").alias("reference_unit"),
        F.posexplode(_split_list(F.col("common_input_units"))).alias("pos", "unit"),
        _split_list(F.col("conversion_factors")).alias("factors"),
    ).select(
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        (F.col("pos") + 1).cast("long").alias("unit_position"),
        F.col("unit").alias("unit_of_measure_id"),
        "reference_unit",
        plain_decimal(F.get(F.col("factors"), F.col("pos"))).alias("conversion_factor"),
    )


# --------------------------------------------------------------------------- mapping


def complete_mapping(mapping: DataFrame) -> DataFrame:
    """Mapping rows with every field filled; others are ignored."""
    cond = F.lit(True)
    for c in MAPPING_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return mapping.filter(cond)


def resolve_mapping(mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reference unit, factor, bounds and ``factor_found`` for every mapped column.

    The catalog row is the lowest line with the mapping's (property,
    procedure). The factor is 1 when the declared unit is the reference unit,
    else the factor at that unit's first position in the accepted units, else 1
    with ``factor_found`` false. Bounds come from that row, or, when the pair is
    absent, from the property's lowest line.
    """
    pairs = first_catalog_rows(catalog).select(
        F.col("property_phys_chem_id").alias("_c_prop"),
        F.col("procedure_phys_chem_id").alias("_c_proc"),
        F.col("unit_of_measure_id").alias("reference_unit"),
        num("value_min").alias("_pair_min"),
        num("value_max").alias("_pair_max"),
        F.lit(True).alias("_pair_found"),
    )
    by_property = (
        normalize_catalog(catalog)
        .groupBy("property_phys_chem_id")
        .agg(first_by(["catalog_line"], ["value_min", "value_max"]))
        .select(
            F.col("property_phys_chem_id").alias("_p_prop"),
            num("first.value_min").alias("_prop_min"),
            num("first.value_max").alias("_prop_max"),
        )
    )
    factors = (
        unit_factors(catalog)
        .groupBy("property_phys_chem_id", "procedure_phys_chem_id", "unit_of_measure_id")
        .agg(F.min(F.struct("unit_position", "conversion_factor")).alias("first"))
        .select(
            F.col("property_phys_chem_id").alias("_f_prop"),
            F.col("procedure_phys_chem_id").alias("_f_proc"),
            F.col("unit_of_measure_id").alias("_f_unit"),
            F.col("first.conversion_factor").alias("_pos_factor"),
        )
    )
    m = complete_mapping(mapping)
    joined = (
        m.join(
            pairs,
            (m.property_phys_chem_id == pairs._c_prop)
            & (m.procedure_phys_chem_id == pairs._c_proc),
            "left",
        )
        .join(
            factors,
            (m.property_phys_chem_id == factors._f_prop)
            & (m.procedure_phys_chem_id == factors._f_proc)
            & (m.unit_of_measure_id == factors._f_unit),
            "left",
        )
        .join(by_property, m.property_phys_chem_id == by_property._p_prop, "left")
    )
    same_unit = F.coalesce(F.col("unit_of_measure_id") == F.col("reference_unit"), F.lit(False))
    found = F.coalesce(F.col("_pair_found"), F.lit(False))
    return joined.select(
        *MAPPING_FIELDS,
        "reference_unit",
        F.when(same_unit, F.lit(1.0))
        .when(F.col("_pos_factor").isNotNull(), F.col("_pos_factor"))
        .otherwise(F.lit(1.0))
        .alias("factor"),
        (same_unit | F.col("_pos_factor").isNotNull()).alias("factor_found"),
        F.when(found, F.col("_pair_min")).otherwise(F.col("_prop_min")).alias("value_min"),
        F.when(found, F.col("_pair_max")).otherwise(F.col("_prop_max")).alias("value_max"),
    )


def converted_cells(
    lines: DataFrame, resolved: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Join distinct lines' lab cells to their resolved mapping and convert.

    Adds ``value_original = num(cell)`` and ``value = value_original * factor``.
    ``lines`` must already be distinct.
    """
    cells = property_cells(lines, keep)
    res = resolved.withColumnRenamed("source_column", "soil_property")
    return cells.join(res, ["upload_id", "soil_property"]).withColumn(
        "value_original", num("raw_value")
    ).withColumn("value", F.col("value_original") * F.col("factor"))


def convert_units(samples: DataFrame, mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every parsed lab value of a fully mapped column, in its reference unit."""
    cells = converted_cells(measured_lines(samples), resolve_mapping(mapping, catalog))
    return cells.filter(F.col("value").isNotNull()).select(
        *LINE_KEY,
        "soil_property",
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        "reference_unit",
        "value",
    )
