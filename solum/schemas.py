"""Fixed schemas of the survey inputs and of the bundle and warehouse tables.

Raw uploads are read with an all-text schema so that ids such as ``007`` keep
their spelling and dirty cells survive until a parser looks at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The usual lab property columns of a sample file, in file order. Order matters:
# it numbers an upload's procedures and breaks ties between columns of one line.
# A survey may measure others too, see property_columns.
PROPERTY_COLUMNS = [
    "ph_h2o",
    "ph_kcl",
    "soc",
    "clay",
    "silt",
    "sand",
    "bd",
    "cec",
    "ec",
    "n_tot",
    "p_olsen",
    "k_ext",
]

CONTEXT_COLUMNS = ["project_name", "site_code", "plot_code", "profile_code", "hor"]


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


SOIL_SAMPLES = StructType(
    [
        StructField("upload_id", LongType(), True),
        StructField("line_no", LongType(), True),
        StructField("received_at", TimestampType(), True),
        *_text("texid", "lon", "lat", "top", "bottom", "sampling_date"),
        *_text(*CONTEXT_COLUMNS),
        *_text(*PROPERTY_COLUMNS),
        *_text("field_notes"),
    ]
)

CONTACT_FIELDS = [
    "contact_name",
    "honorific_title",
    "role",
    "email",
    "telephone",
    "url",
    "organization",
    "street_address",
    "postal_code",
    "locality",
    "country",
]

SURVEY_UPLOADS = StructType(
    [
        StructField("upload_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("received_at", TimestampType(), True),
        *_text("project_name", "plot_type", "element_type", *CONTACT_FIELDS),
    ]
)

PROPERTY_MAPPING = StructType(
    [
        StructField("upload_id", LongType(), True),
        *_text(
            "source_column",
            "property_phys_chem_id",
            "procedure_phys_chem_id",
            "unit_of_measure_id",
        ),
    ]
)

PROCEDURE_CATALOG = StructType(
    [
        StructField("catalog_line", LongType(), True),
        *_text(
            "soil_property",
            "property_phys_chem_id",
            "procedure_phys_chem_id",
            "unit_of_measure_id",
            "definition",
            "common_input_units",
            "conversion_factors",
            "value_min",
            "value_max",
        ),
    ]
)

OBSERVATION_PHYS_CHEM = StructType(
    [
        StructField("observation_phys_chem_id", LongType(), True),
        *_text("property_phys_chem_id", "procedure_phys_chem_id"),
        StructField("value_min", DoubleType(), True),
        StructField("value_max", DoubleType(), True),
    ]
)

DESCRIPTOR_VOCABULARY = StructType(
    _text("descriptor_level", "property_desc_id", "category_desc_id")
)

# Descriptor columns carried by the field-description tables.
PLOT_DESCRIPTOR_COLUMNS = [
    "Landuse",
    "Vegetation",
    "DrainageClass",
    "ErosionClass",
    "SlopeGradient",
    "ParentMaterialClass",
    "MajorLandForm",
    "HumanInfluence",
    "MoistureConditions",
    "GroundwaterDepth",
]
PROFILE_DESCRIPTOR_COLUMNS = ["descriptionStatus", "soilGroupWRB", "EffectiveSoilDepth"]
ELEMENT_DESCRIPTOR_COLUMNS = [
    "BoundaryDistinctness",
    "SoilTexture",
    "ColourMoist",
    "StructureGrade",
    "StructureType",
    "CarbonateContent",
    "RootsAbundance",
    "CementationCompactionDegree",
    "MottlesAbundance",
    "Moisture",
]

PLOT_DESCRIPTIONS = StructType(
    [
        StructField("upload_id", LongType(), True),
        *_text("plot_code", "profile_code"),
        *_text(*PLOT_DESCRIPTOR_COLUMNS),
        *_text(*PROFILE_DESCRIPTOR_COLUMNS),
    ]
)

HORIZON_DESCRIPTIONS = StructType(
    [
        StructField("upload_id", LongType(), True),
        *_text("profile_code", "element_code"),
        *_text(*ELEMENT_DESCRIPTOR_COLUMNS),
    ]
)

# What a sample line or specimen row holds besides lab values.
NOT_MEASURED = {
    *(f.name for f in SOIL_SAMPLES.fields if f.name not in PROPERTY_COLUMNS),
    "element_code",
    "specimen_code",
}


def property_columns(df: DataFrame) -> list[str]:
    """The lab property columns of sample lines or specimens: the usual ones first, then the others."""
    found = [c for c in df.columns if c not in NOT_MEASURED]
    return [c for c in PROPERTY_COLUMNS if c in found] + [c for c in found if c not in PROPERTY_COLUMNS]


TABLE_SCHEMAS = {
    "soil_samples": SOIL_SAMPLES,
    "survey_uploads": SURVEY_UPLOADS,
    "property_mapping": PROPERTY_MAPPING,
    "procedure_catalog": PROCEDURE_CATALOG,
    "observation_phys_chem": OBSERVATION_PHYS_CHEM,
    "descriptor_vocabulary": DESCRIPTOR_VOCABULARY,
    "plot_descriptions": PLOT_DESCRIPTIONS,
    "horizon_descriptions": HORIZON_DESCRIPTIONS,
}

# Full descriptor lists of the ISO 28258 survey workbook, in sheet order. The
# names double as vocabulary keys, so their spelling (including ShrubAbundace
# and PeaDescomposition) must stay exactly as the workbook has it.
WORKBOOK_PLOT_DESCRIPTORS = (
    "TemperatureRegime MoistureRegime KoeppenClass CurrentWeatherConditions "
    "PastWeatherConditions Landuse Vegetation Croptype BareSoilAbundance TreeDensity "
    "ForestAbundance GrassAbundance ShrubAbundace HumanInfluence PavedAbundance "
    "SurfaceAge ParentMaterialClass Lithology MajorLandForm ComplexLandform Position "
    "SlopeForm SlopeGradient SlopeOrientation SlopePathway RockOutcropsCover "
    "RockOutcropsDistance FragmentsCover FragmentsSize ErosionClass ErosionDegree "
    "ErosionAreaAffected ErosionActivityPeriod SealingThickness SealingConsistence "
    "CracksWidth CracksDepth CracksDistance SaltCover SaltThickness BleachedSandCover "
    "PresenceOfWater MoistureConditions DrainageClass ExternalDrainageClass "
    "GroundwaterDepth GroundwaterQuality FloodDuration FloodFrequency"
).split()
WORKBOOK_PROFILE_DESCRIPTORS = (
    "descriptionStatus soilGroupWRB soilClassificationWRB SoilSpecifierWRB "
    "SupplementaryQualifierWRB soilPhase soilOrderUSDA soilSuborderUSDA "
    "formativeElementUSDA SoilDepthtoBedrock EffectiveSoilDepth"
).split()
WORKBOOK_ELEMENT_DESCRIPTORS = (
    "BoundaryDistinctness BoundaryTopography SoilTexture SandfractionTexture FieldTexture "
    "Rockabundance Rocksize RockShape Rockweathering RockPrimary RockNature "
    "PeaDescomposition AeromorphicForest ColourMoist ColourDry MottlesColour "
    "MottlesAbundance MottlesSize MottlesContrast MottlesBoundary RedoxPotential "
    "ReducingConditions CarbonateContent CarbonateForms GypsumContent GypsumForms "
    "SaltContent FieldPH SoilOdour AndicCharacteristics OrganicMatter StructureGrade "
    "StructureType StructureSize ConsistenceDry ConsistenceMoist ConsistenceWet "
    "Stickiness Plasticity Moisture BulkDensity PeatDrainage PeatVolume PeatBulkDensity "
    "PorosityAbundance PorosityType PorositySize PoreAbundance CoatingsAbundance "
    "CoatingsContrast CoatingsNature CoatingsForm CoatingsLocation "
    "Cementation/compactionContinuity Cementation/compactionStructure "
    "Cementation/compactionNature Cementation/compactionDegree "
    "MineralConcentrationsAbundance MineralConcentrationsKind MineralConcentrationsSize "
    "MineralConcentrationsShape MineralConcentrationsHardness "
    "MineralConcentrationsNature MineralConcentrationsColour RootsSize RootsAbundance "
    "BiologicalAbundance BiologicalKind ArtefactAbundance ArtefactKind ArtefactSize "
    "ArtefactHardness ArtefactWeathering ArtefactColour"
).split()

# The seven sheets of a harmonized survey bundle, in workbook order.
BUNDLE_SHEETS = ["plot", "profile", "element", "specimen", "original", "procedures", "metadata"]
