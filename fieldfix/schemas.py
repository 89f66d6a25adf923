"""Schema definitions for every table that is read or written."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from fieldfix.errors import MissingColumnsError


@dataclass(frozen=True)
class Table:
    """A table's name, its Spark SQL types in column order and its unique key, if any.

    ``clock`` names the high-water mark column, a timestamp whose maximum is queried often.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    clock: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def path_in(self, base_dir: str) -> str:
        """Return the table's plain Parquet path (a file or a directory) under ``base_dir``."""
        return f"{base_dir}/{self.name}.parquet"

    def require(self, columns: Iterable[str]) -> None:
        """Raise if ``columns`` lacks a declared column. Case-insensitive, as in Spark."""
        present = {column.lower() for column in columns}
        missing = [column for column in self.types if column not in present]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )


_CHANGE_TIME_FIELDS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}
_ID_NAME_FIELDS = {"id": "bigint", "nombre": "string"}
_SITE_FIELDS = {**_ID_NAME_FIELDS, "latitud": "double", "longitud": "double"}

TRIALS = Table(
    "ensayo",
    {
        "id": "bigint",
        "id_anio": "int",
        "id_tipo_semilla": "int",
        "id_estado_material": "bigint",
        "id_localidad": "bigint",
        "activo": "int",
        **_CHANGE_TIME_FIELDS,
    },
)
ATTRIBUTES = Table(
    "ensayo_dato_complementario",
    {
        "id_ensayo": "bigint",
        "id_dato_complementario": "int",
        "valor": "string",
        "activo": "int",
    },
)
MILESTONES = Table(
    "fecha_ensayo",
    {"id_ensayo": "bigint", "tipo": "int", "activo": "int", "fecha": "timestamp_ntz"},
)
FARMS = Table("establecimiento", _SITE_FIELDS, ("id",))
LOTS = Table("lote", _SITE_FIELDS, ("id",))
LOCALITIES = Table(
    "localidad", {**_SITE_FIELDS, "id_sub_region": "bigint", "activo": "int"}, ("id",)
)
SUB_REGIONS = Table(
    "sub_region",
    {**_ID_NAME_FIELDS, "id_macro_region": "bigint", "activo": "int"},
    ("id",),
)
MACRO_REGIONS = Table(
    "macro_region", {**_ID_NAME_FIELDS, "id_pais": "bigint", "activo": "int"}, ("id",)
)
COUNTRIES = Table("pais", _ID_NAME_FIELDS, ("id",))
STAGES = Table("estado_material", {**_ID_NAME_FIELDS, "activo": "int"}, ("id",))
# The source tables that don't grow with the number of trials.
LOOKUPS = (LOCALITIES, SUB_REGIONS, MACRO_REGIONS, COUNTRIES, STAGES)

EXTRACT = Table(
    "extract",
    {
        "id_ensayo": "bigint",
        "nombre_ensayo": "string",
        "id_anio": "int",
        "pais": "string",
        "micro_region": "string",
        "macro_region": "string",
        "tipo_semilla": "int",
        "localidad": "string",
        "localidad_latitud": "double",
        "localidad_longitud": "double",
        "establecimiento": "string",
        "establecimiento_latitud": "double",
        "establecimiento_longitud": "double",
        "lote": "string",
        "lote_latitud": "double",
        "lote_longitud": "double",
        "ensayo_latitud": "string",
        "ensayo_longitud": "string",
        "fecha_de_siembra": "timestamp_ntz",
        **_CHANGE_TIME_FIELDS,
    },
)

_PREPROCESSED_FIELDS = {
    **EXTRACT.types,
    "ensayo_latitud": "double",
    "ensayo_longitud": "double",
}
_GEOLOCATED_FIELDS = {
    **_PREPROCESSED_FIELDS,
    "latitud": "double",
    "longitud": "double",
    "fuente": "string",
    "fuente_de_coordenadas": "string",
    "id_download_batch": "bigint",
}

CLEANED = Table("cleaned", {**_GEOLOCATED_FIELDS, "feat_date": "timestamp_ntz"})
HISTORY = Table(
    "ensayo_historico",
    {**_GEOLOCATED_FIELDS, "geometry_hex": "string"},
    ("id_ensayo",),
    clock="updated_at",
)
STAGING = Table("ensayo_staging", HISTORY.types, HISTORY.key)
_VALIDITY_FIELDS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "version_number": "bigint",
}
TRIAL_VERSIONS = Table(
    "ensayo_versiones",
    {**HISTORY.types, **_VALIDITY_FIELDS},
    ("id_ensayo", "valid_from"),
)
QUARANTINE = Table(
    "ensayo_cuarentena",
    {**_PREPROCESSED_FIELDS, "bad_number": "boolean", "reason": "string"},
)
UNIFIED = Table(
    "ensayo_unificado",
    {
        "id_ensay": "bigint",
        "geometry_hex": "string",
        "fch_d_smb": "timestamp_ntz",
        "nmbr_ens": "string",
        "id_anio": "int",
        "lcldd_nm": "string",
        "sb_rgn_nm": "string",
        "mcr_rgn_n": "string",
        "pas_nmbr": "string",
        "altitud": "int",
        "fuente": "string",
        "nmbr_rsp": "string",
        "lat": "double",
        "lon": "double",
        **_CHANGE_TIME_FIELDS,
        "id_download_batch": "bigint",
    },
    ("id_ensay", "fuente"),
)

# Summary tables that a run can write for its batch.
COLUMN_PROFILE = Table(
    "column_profile",
    {
        "column_name": "string",
        "data_type": "string",
        "non_null_rows": "bigint",
        "null_rows": "bigint",
    },
)
DAY_COUNTS = Table("day_counts", {"change_day": "date", "trial_rows": "bigint"})
COUNTRY_COUNTS = Table(
    "country_counts",
    {
        "pais": "string",
        "trial_rows": "bigint",
        "run_rows": "bigint",
        "no_trials_warning": "boolean",
    },
)
LEVEL_COUNTS = Table(
    "level_counts", {"fuente_de_coordenadas": "string", "trial_rows": "bigint"}
)
MARKERS = Table(
    "markers",
    {
        "longitud": "double",
        "latitud": "double",
        "geometry_hex": "string",
        "popup": "string",
    },
)
RUN_LOG = Table(
    "run_log",
    {
        "section": "string",
        "item": "string",
        "item_order": "int",
        "row_count": "bigint",
        "warning": "boolean",
    },
)
