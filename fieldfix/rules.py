"""Constants that define the business rules of the ingest pipeline."""

# Expected sign of (longitude, latitude) in each served country.
COUNTRY_SIGNS = {
    "ARGENTINA": (-1, -1),
    "BRASIL": (-1, -1),
    "URUGUAY": (-1, -1),
    "PARAGUAY": (-1, -1),
    "USA": (-1, 1),
}
SERVED_COUNTRIES = tuple(COUNTRY_SIGNS)

# Bounding box of each served country in degrees: west, east, south, north.
COUNTRY_BOUNDING_BOXES = {
    "ARGENTINA": (-74, -53, -56, -21),
    "BRASIL": (-74, -34, -34, 6),
    "URUGUAY": (-59, -53, -35, -30),
    "PARAGUAY": (-63, -54, -28, -19),
    "USA": (-125, -66, 24, 50),
}

# Sources of a trial's coordinates, most precise first: trial, lot, farm, locality.
COORDINATE_LEVELS = ("ensayo", "lote", "establecimiento", "localidad")
LEVEL_COORDINATE_COLUMNS = {
    level: (f"{level}_longitud", f"{level}_latitud") for level in COORDINATE_LEVELS
}

# Columns that must be non-null for a trial to be published.
MANDATORY_COLUMNS = (
    "id_ensayo",
    "created_at",
    "pais",
    "macro_region",
    "micro_region",
    "tipo_semilla",
)

# Attribute codes in the long-format attribute table.
FARM_CODE = 1
LOT_CODE = 2
LATITUDE_CODE = 73
LONGITUDE_CODE = 74

# The milestone type for sowing, and the placeholder stored when a trial has no sowing date.
SOWING_MILESTONE = 1
PLACEHOLDER_SOWING_DATE = "1980-01-01"

# Source and owner values that identify this feed's rows in the shared unified table.
FEED = "TRIALS"
RESPONSIBLE = "trials_ingest_automation"

# Spatial reference system of every stored point: WGS-84.
SRID = 4326
