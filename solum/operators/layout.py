"""Map a raw sample file of any column layout onto the survey's sample model.

A raw file names its columns freely. ``map_columns`` finds the five required
roles (sample id, longitude, latitude, top and bottom depth) and the lab
property columns; ``attach_context`` adds project, site, date, profile, plot
and horizon from a column or a constant; ``to_survey`` turns the result into
the tables the checks, harmonization and load read, as one upload.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.operators.harmonize import with_generated_codes
from solum.schemas import (
    DESCRIPTOR_VOCABULARY,
    HORIZON_DESCRIPTIONS,
    NOT_MEASURED,
    PLOT_DESCRIPTIONS,
    PROPERTY_MAPPING,
    SOIL_SAMPLES,
    SURVEY_UPLOADS,
)
from solum.sources.tables import SurveyTables

# Accepted spellings of each required role, tried in this order; matching is
# exact and case-sensitive, and the first existing column wins.
ROLE_ALIASES = {
    "texid": ["texid"],
    "lon": (
        "X x lon Lon LON long Long LONG longitude Longitude LONGITUDE xcoord Xcoord "
        "easting Easting"
    ).split(),
    "lat": (
        "Y y lat Lat LAT latitude Latitude LATITUDE ycoord Ycoord northing Northing"
    ).split(),
    "top": (
        "top Top TOP top_depth Top_depth TOP_depth upper_depth Upper_depth Upper_Depth "
        "UPPER_DEPTH upperDepth UpperDepth depth_top Depth_top DEPTH_TOP depth_u "
        "start_depth Start_depth START_DEPTH from From FROM depth_from Depth_from "
        "DEPTH_FROM upper Upper UPPER z_top Z_top Z_TOP"
    ).split(),
    "bottom": (
        "bottom Bottom BOTTOM bottom_depth Bottom_depth BOTTOM_depth lower_depth "
        "Lower_depth Lower_Depth LOWER_DEPTH lowerDepth LowerDepth depth_bottom "
        "Depth_bottom DEPTH_BOTTOM depth_l end_depth End_depth END_DEPTH to To TO "
        "depth_to Depth_to DEPTH_TO lower Lower LOWER z_bottom Z_bottom Z_BOTTOM"
    ).split(),
}

# Optional context roles and their accepted spellings.
CONTEXT_ALIASES = {
    "project": ["project_name", "project"],
    "site": ["site_code", "site"],
    "horizon": ["hor"],
    "date": ["date", "Date"],
    "profile": ["profile_code", "profile"],
    "plot": ["plot_code", "plot"],
}

# A column is a lab property when its name starts with one of these keywords,
# ignoring case.
PROPERTY_KEYWORDS = (
    "bd bulk_density soc som c_tot ph ph_h2o ph_water clay silt sand ec cec esp sar "
    "n_tot p_tot p_mehlich p_olsen p_avail k_tot k_ext k_avail"
).split()


class SettingsError(ValueError):
    """The column roles or settings cannot describe the file."""


def detect_roles(columns: Sequence[str], roles: dict[str, str] | None = None) -> dict[str, str]:
    """Column for each required role: the given one, else the first alias present.

    The five roles must be five different existing columns; anything else is
    a settings error rather than a silent guess.
    """
    chosen = dict(roles or {})
    for role, aliases in ROLE_ALIASES.items():
        if role not in chosen:
            match = next((a for a in aliases if a in columns), None)
            if match is None:
                raise SettingsError(f"no column for role {role!r}; name it in roles")
            chosen[role] = match
    missing = [c for c in chosen.values() if c not in columns]
    if missing:
        raise SettingsError(f"role columns not in the file: {missing}")
    if len(set(chosen.values())) != len(chosen):
        raise SettingsError(f"roles must use five different columns: {chosen}")
    return chosen


def detect_properties(columns: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose name starts with a property keyword, ignoring case."""
    out = []
    for c in columns:
        if c in exclude:
            continue
        if any(c.lower().startswith(k) for k in PROPERTY_KEYWORDS):
            out.append(c)
    return out


def map_columns(
    raw: DataFrame,
    roles: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Project a raw file onto the sample model's role and property columns.

    ``properties`` maps a file column to the property column it becomes; unset,
    every detected property column keeps its name in lower case. At least one
    property column is required, and no two may get one name. A leftover column
    that bears the name of a role or property taken from another column is dropped.
    """
    role_cols = detect_roles(raw.columns, roles)
    if properties is None:
        found = detect_properties(raw.columns, exclude=list(role_cols.values()))
        properties = {c: c.lower() for c in found}
    taken = [t for t in properties.values() if t in NOT_MEASURED]
    if taken:
        raise SettingsError(f"names of other columns of a sample line: {taken}")
    if len({t.lower() for t in properties.values()}) < len(properties):
        raise SettingsError(f"two columns would become one property: {properties}")
    if not properties:
        raise SettingsError("the file has no property column")
    named = {name.lower() for name in (*role_cols, *properties.values())}
    used = {*role_cols.values(), *properties}
    keep = [c for c in raw.columns if c not in used and c.lower() not in named]
    return raw.select(
        *[F.col(f"`{src}`").cast("string").alias(role) for role, src in role_cols.items()],
        *[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in properties.items()],
        *[F.col(f"`{c}`") for c in keep],
    )


@dataclass
class Settings:
    """Where each context value of an upload comes from, and the upload's details.

    A ``*_column`` names a file column; when it is unset the constant is used.
    Profile, plot and horizon are optional columns (null when unset).
    """

    project_column: str | None = None
    project: str = "MyProject"
    site_column: str | None = None
    site: str = "MySite"
    date_column: str | None = None
    date: str = field(default_factory=lambda: dt.date.today().isoformat())
    profile_column: str | None = None
    plot_column: str | None = None
    horizon_column: str | None = None
    plot_type: str = "TrialPit"
    element_type: str = "Horizon"
    upload_id: int = 1
    received_at: dt.datetime = field(default_factory=dt.datetime.now)
    contact: dict[str, str] = field(default_factory=dict)

    def check(self) -> None:
        if self.plot_type not in ("TrialPit", "Borehole", "Surface"):
            raise SettingsError(f"plot type {self.plot_type!r} is not TrialPit, Borehole or Surface")
        if self.element_type not in ("Horizon", "Layer"):
            raise SettingsError(f"element type {self.element_type!r} is not Horizon or Layer")
        if self.date_column is None:
            try:
                dt.datetime.strptime(self.date, "%Y-%m-%d")
            except ValueError as err:
                if not (len(self.date) == 4 and self.date.isdigit()):
                    raise SettingsError(f"constant date {self.date!r} is not a date") from err


def attach_context(df: DataFrame, settings: Settings) -> DataFrame:
    """Add project, site, date, profile, plot and horizon columns from settings."""
    settings.check()

    def pick(column: str | None, constant: str | None):
        if column is not None:
            if column not in df.columns:
                raise SettingsError(f"context column {column!r} is not in the file")
            return F.col(f"`{column}`").cast("string")
        return F.lit(constant).cast("string")

    return df.withColumns(
        {
            "project_name": pick(settings.project_column, settings.project),
            "site_code": pick(settings.site_column, settings.site),
            "sampling_date": pick(settings.date_column, settings.date),
            "profile_code": pick(settings.profile_column, None),
            "plot_code": pick(settings.plot_column, None),
            "hor": pick(settings.horizon_column, None),
        }
    )


def to_survey(
    spark: SparkSession,
    raw: DataFrame,
    settings: Settings,
    mapping: DataFrame,
    catalog: DataFrame,
    observations: DataFrame,
    roles: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
    vocabulary: DataFrame | None = None,
) -> SurveyTables:
    """Turn one numbered raw file into survey tables holding a single upload.

    ``raw`` must carry ``row_in_input`` (see ``solum.sources.files``), which
    becomes the line number. ``mapping`` has ``source_column`` (a property
    column), property, procedure and unit; its upload id is set here. Without
    ``properties``, lab columns are those that the mapping names and those with
    a property's usual name. A file without plot or profile column gets
    generated codes, so that its lines can be loaded.
    """
    with_context = attach_context(raw, settings)
    if properties is None:
        roles = detect_roles(raw.columns, roles)
        named = mapping.where(F.lower("source_column").isin([c.lower() for c in raw.columns]))
        names = {r[0].lower(): r[0] for r in named.select("source_column").distinct().collect()}
        free = [c for c in raw.columns if c not in roles.values() and c.lower() not in NOT_MEASURED]
        properties = {c: c.lower() for c in detect_properties(free)}
        properties |= {c: names[c.lower()] for c in free if c.lower() in names}
    mapped = map_columns(with_context, roles, properties)
    others = [c for c in properties.values() if c not in SOIL_SAMPLES.fieldNames()]
    samples = mapped.select(
        F.lit(settings.upload_id).cast("long").alias("upload_id"),
        F.col("row_in_input").cast("long").alias("line_no"),
        F.lit(settings.received_at).cast("timestamp").alias("received_at"),
        *[
            (F.col(f.name) if f.name in mapped.columns else F.lit(None)).cast("string").alias(f.name)
            for f in SOIL_SAMPLES.fields[3:]
        ],
        *others,
    )
    samples = with_generated_codes(samples, settings.plot_column is not None, settings.profile_column is not None)
    contact = settings.contact
    upload = spark.createDataFrame(
        [
            tuple(
                {
                    "upload_id": settings.upload_id,
                    "file_name": contact.get("file_name"),
                    "received_at": settings.received_at,
                    "project_name": settings.project,
                    "plot_type": settings.plot_type,
                    "element_type": settings.element_type,
                    **contact,
                }.get(n)
                for n in SURVEY_UPLOADS.fieldNames()
            )
        ],
        SURVEY_UPLOADS,
    )
    upload_mapping = mapping.select(
        F.lit(settings.upload_id).cast("long").alias("upload_id"),
        *[c for c in PROPERTY_MAPPING.fieldNames() if c != "upload_id"],
    )
    return SurveyTables(
        samples=samples,
        uploads=upload,
        mapping=upload_mapping,
        catalog=catalog,
        observations=observations,
        vocabulary=vocabulary
        if vocabulary is not None
        else spark.createDataFrame([], DESCRIPTOR_VOCABULARY),
        plot_descriptions=spark.createDataFrame([], PLOT_DESCRIPTIONS),
        horizon_descriptions=spark.createDataFrame([], HORIZON_DESCRIPTIONS),
    )
