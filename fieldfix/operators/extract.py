"""Denormalise the ten source tables into one row per trial and combination of its details.

A trial's details are its sowing dates, farms, lots and free-text latitudes and longitudes. The
source has no uniqueness constraint on any of them, so joins fan out. :func:`fetch` first unions
them into one narrow table and materialises it. The attribute values, by far the largest input, are
then scanned only once, and every later pass sees the same snapshot even if the source changes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from fieldfix import rules
from fieldfix.functions.text import parse_id
from fieldfix.functions.times import changed_after
from fieldfix.operators.cleaning import nan_to_null, parse_values
from fieldfix.operators.combinations import (
    combine,
    combine_large,
    count_parts,
    find_skewed_keys,
)
from fieldfix.operators.joins import lookup_join, checkpoint_with_size, prefilter
from fieldfix.schemas import EXTRACT
from fieldfix.sources.tables import BAD_SITE, TrialSource
from fieldfix.workspace import checkpoint, materialise_tables

DETAIL_PARTS = ("sowing", "farm", "lot", "latitude", "longitude")
ALL_PARTS = ("trial", *DETAIL_PARTS)

ATTRIBUTE_PARTS = {
    rules.FARM_CODE: "farm",
    rules.LOT_CODE: "lot",
    rules.LATITUDE_CODE: "latitude",
    rules.LONGITUDE_CODE: "longitude",
}

# Maps each optional extract column to the detail field it is read from.
DETAIL_COLUMNS = {
    "establecimiento": "farm.text",
    "establecimiento_latitud": "farm.latitud",
    "establecimiento_longitud": "farm.longitud",
    "lote": "lot.text",
    "lote_latitud": "lot.latitud",
    "lote_longitud": "lot.longitud",
    "ensayo_latitud": "latitude.text",
    "ensayo_longitud": "longitude.text",
    "fecha_de_siembra": "sowing.fecha",
}

_IS_SOWING = f"id_ensayo IS NOT NULL AND activo = 1 AND tipo = {rules.SOWING_MILESTONE}"
_IS_LOCATING = f"id_ensayo IS NOT NULL AND activo = 1 AND id_dato_complementario IN {tuple(ATTRIBUTE_PARTS)}"
# The id comes first because a sort-merge join sorts much faster on a selective number than on text.
_SITE_KEY = ["site_id", "part"]


@dataclass(frozen=True)
class TrialBatch:
    """Trials from :func:`get_eligible_trials`, their ``details``, and the ``sites`` those reference.

    May also include details of other trials and unreferenced sites.
    """

    trials: DataFrame
    details: DataFrame
    sites: DataFrame
    has_few_sites: bool

    def sizes(self) -> DataFrame:
        """Return the batch's row counts per trial and part, as in :func:`compute_part_sizes`."""
        return _count_parts(self.trials, self.details)

    def resolved_details(self) -> DataFrame:
        """Join the details to farms and lots, returning ``id_ensayo``, ``part`` and value columns.

        ``text`` is a site name or a free-text coordinate, ``latitud`` and ``longitud`` are the
        site's coordinates, and ``fecha`` is a sowing date.
        """
        if self.has_few_sites:
            joined = self.details.join(broadcast(self.sites), _SITE_KEY, "left")
        else:
            joined = lookup_join(self.details, self.sites, _SITE_KEY)
        return joined.withColumn("text", coalesce("nombre", "text")).drop(
            "nombre", "site_id"
        )


def get_active_trial_ids(trials: DataFrame) -> DataFrame:
    """Return the ``id_ensayo`` of each active trial row."""
    return trials.filter("activo = 1").selectExpr("id AS id_ensayo")


def get_eligible_trials(source: TrialSource) -> DataFrame:
    """Return active trial rows with an active stage and region hierarchy in a served country."""

    def filter_active(table: DataFrame, alias: str) -> DataFrame:
        return table.filter("activo = 1").alias(alias)

    served_countries = source.countries.filter(f"nombre IN {rules.SERVED_COUNTRIES}")
    return (
        filter_active(source.trials, "trial")
        .join(
            filter_active(source.stages, "stage"), expr("stage.id = id_estado_material")
        )
        .join(
            filter_active(source.localities, "locality"),
            expr("locality.id = id_localidad"),
        )
        .join(
            filter_active(source.sub_regions, "micro"), expr("micro.id = id_sub_region")
        )
        .join(
            filter_active(source.macro_regions, "macro"),
            expr("macro.id = id_macro_region"),
        )
        .join(served_countries.alias("country"), expr("country.id = id_pais"))
        .selectExpr(
            "trial.id AS id_ensayo",
            "stage.nombre AS nombre_ensayo",
            "id_anio",
            "country.nombre AS pais",
            "micro.nombre AS micro_region",
            "macro.nombre AS macro_region",
            "id_tipo_semilla AS tipo_semilla",
            "locality.nombre AS localidad",
            "locality.latitud AS localidad_latitud",
            "locality.longitud AS localidad_longitud",
            "created_at",
            "updated_at",
            *({BAD_SITE} & set(source.localities.columns)),
        )
    )


def get_sowing_dates(milestones: DataFrame) -> DataFrame:
    """Return the active sowing dates as ``id_ensayo``, ``part`` and ``fecha``."""
    return milestones.filter(_IS_SOWING).selectExpr(
        "id_ensayo", "'sowing' AS part", "fecha"
    )


def get_location_attributes(attributes: DataFrame) -> DataFrame:
    """Return the active location attributes as ``id_ensayo``, ``part`` and ``valor``."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{part}'" for code, part in ATTRIBUTE_PARTS.items()
    )
    return attributes.filter(_IS_LOCATING).selectExpr(
        "id_ensayo", f"CASE id_dato_complementario {when_clauses} END AS part", "valor"
    )


def filter_changed_since(source: TrialSource, since: datetime | None) -> TrialSource:
    """Filter the source's trial rows to those changed after ``since``, or keep all if it is None."""
    return replace(
        source, trials=source.trials.filter(changed_after(since, source.trials.columns))
    )


def materialize_required_details(source: TrialSource) -> TrialSource:
    """Materialise the small subset of details that ingestion needs, for reuse across batches."""
    attributes, milestones = materialise_tables(
        source.attributes.filter(_IS_LOCATING), source.milestones.filter(_IS_SOWING)
    )
    return replace(source, attributes=attributes, milestones=milestones)


def fetch(
    source: TrialSource | TrialBatch,
    since: datetime | None = None,
    one_pass: bool = False,
) -> TrialBatch:
    """Read the trials changed after ``since`` (all if None) and their details in a single scan.

    ``source`` is either the source tables or a :func:`fetch_backlog` result that covers ``since``.
    Set ``one_pass`` to minimise materialisation when the batch will be read only once.
    """
    if isinstance(source, TrialBatch):
        changed = replace(source, trials=source.trials.filter(changed_after(since)))
        return changed if since is None else _prefilter_details(changed, one_pass)
    trials = get_eligible_trials(filter_changed_since(source, since))
    if since is not None:
        return fetch_details(source, trials, one_pass)
    details = _get_unresolved_details(source)
    if not (one_pass and source.has_few_sites):
        trials, details = materialise_tables(trials, details)
    return TrialBatch(trials, details, _get_sites(source), source.has_few_sites)


def fetch_backlog(source: TrialSource, since: datetime | None) -> TrialBatch:
    """Fetch and materialise the changes after ``since``, for multiple runs to :func:`fetch` from."""
    # Prefilter even a small sites table, since every run reads it. A large one is filtered again
    # per run, so that no run broadcasts the sites of the entire backlog.
    backlog = fetch(replace(source, has_few_sites=False), since)
    return replace(backlog, has_few_sites=source.has_few_sites)


def fetch_details(
    source: TrialSource, trials: DataFrame, one_pass: bool = False
) -> TrialBatch:
    """Build a batch for rows of :func:`get_eligible_trials`, dropping most unrelated details on read."""
    trials = checkpoint(trials)
    batch = TrialBatch(
        trials,
        _get_unresolved_details(source),
        _get_sites(source),
        source.has_few_sites,
    )
    return _prefilter_details(batch, one_pass)


def _prefilter_details(batch: TrialBatch, one_pass: bool) -> TrialBatch:
    """Filter details and sites to approximately those of the batch's already materialised trials."""
    details = prefilter(batch.details, batch.trials, "id_ensayo")
    if not (one_pass and batch.has_few_sites):
        details = checkpoint(details)
    return _prefilter_sites(replace(batch, details=details))


def _prefilter_sites(batch: TrialBatch) -> TrialBatch:
    """Filter a large sites table to approximately the referenced sites, often enabling a broadcast."""
    if batch.has_few_sites:
        return batch
    referenced_sites = checkpoint_with_size(
        prefilter(batch.sites, batch.details, "site_id")
    )
    return replace(
        batch, sites=referenced_sites.rows, has_few_sites=referenced_sites.is_small
    )


def _get_unresolved_details(source: TrialSource) -> DataFrame:
    is_site = expr("part IN ('farm', 'lot')")
    locations = get_location_attributes(source.attributes).select(
        "id_ensayo",
        "part",
        when(is_site, parse_id("valor")).alias("site_id"),
        when(~is_site, col("valor")).alias("text"),
    )
    return locations.unionByName(
        get_sowing_dates(source.milestones), allowMissingColumns=True
    )


def _get_sites(source: TrialSource) -> DataFrame:
    farms, lots = (
        sites.withColumn("part", lit(part)).withColumnRenamed("id", "site_id")
        for sites, part in ((source.farms, "farm"), (source.lots, "lot"))
    )
    return farms.unionByName(lots, allowMissingColumns=True)


def compute_part_sizes(
    trials: DataFrame, milestones: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Count the rows in each part per ``id_ensayo``, reading only the id and code columns."""
    locations = get_location_attributes(attributes).drop("valor")
    return _count_parts(
        trials, get_sowing_dates(milestones).drop("fecha").union(locations)
    )


def _count_parts(trials: DataFrame, details: DataFrame) -> DataFrame:
    tagged_trials = trials.selectExpr("id_ensayo", "'trial' AS part")
    return count_parts(
        tagged_trials.union(details.select(*tagged_trials.columns)),
        "id_ensayo",
        ALL_PARTS,
    )


def with_fan_out(sizes: DataFrame) -> DataFrame:
    """Add ``fan_out``, the number of rows produced by joining a trial's parts; null on 64-bit overflow."""
    product = "1L"
    for part in ALL_PARTS:
        product = f"try_multiply({product}, greatest({part}_rows, 1))"
    return sizes.filter("trial_rows > 0").selectExpr("*", f"{product} AS fan_out")


def extract_trials(batch: TrialBatch) -> DataFrame:
    """Build the 21-column extract. Duplicate source rows are preserved and fan out."""
    return _build_combinations(batch, distinct=False).drop(BAD_SITE)


def extract_preprocessed_trials(batch: TrialBatch) -> DataFrame:
    """Build the preprocessed extract, deduplicating rows before they fan out."""
    batch = replace(
        batch, trials=nan_to_null(batch.trials), sites=nan_to_null(batch.sites)
    )
    parsed = parse_values(_build_combinations(batch, distinct=True))
    return parsed.withColumn("bad_number", expr(f"bad_number OR {BAD_SITE}")).drop(
        BAD_SITE
    )


def _build_combinations(batch: TrialBatch, distinct: bool) -> DataFrame:
    """Join trials to their details, handling skewed trials separately.

    An initial pass over the materialised details finds the trials that are too large for one task.
    """
    bad_site_flags = [BAD_SITE] if BAD_SITE in batch.trials.columns else []
    bad_site_flags += (
        [f"farm.{BAD_SITE}", f"lot.{BAD_SITE}"]
        if BAD_SITE in batch.sites.columns
        else []
    )
    columns = [
        f"{DETAIL_COLUMNS.get(name, name)} AS {name}" for name in EXTRACT.columns
    ]
    columns.append(f"({' OR '.join(['false', *bad_site_flags])}) IS TRUE AS {BAD_SITE}")

    def join_details(
        combine_fn: Callable[..., DataFrame], subset: TrialBatch
    ) -> DataFrame:
        joined = combine_fn(
            subset.trials,
            subset.resolved_details(),
            "id_ensayo",
            DETAIL_PARTS,
            distinct,
        )
        return joined.selectExpr(*columns)

    skewed_keys = checkpoint_with_size(
        find_skewed_keys(batch.trials, batch.details, "id_ensayo", DETAIL_PARTS)
    )
    if not skewed_keys.count:
        return join_details(combine, batch)

    def filter_by_skewed_keys(join_type: str) -> TrialBatch:
        trials, details = (
            df.join(skewed_keys.join_side, "id_ensayo", join_type)
            for df in (batch.trials, batch.details)
        )
        return replace(batch, trials=trials, details=details)

    skewed_rows = join_details(
        combine_large, _prefilter_sites(filter_by_skewed_keys("left_semi"))
    )
    return join_details(combine, filter_by_skewed_keys("left_anti")).union(skewed_rows)
