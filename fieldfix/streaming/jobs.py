"""Streaming job definitions.

Each job takes a streaming DataFrame and a folder for its output table and checkpoint. None uses a
watermark: the final table is independent of row order and micro-batch boundaries.

Jobs that need the other source tables take a reader function and call it for every micro-batch,
because tables read only once would miss the details of trials that arrive later. If those tables
are static, the function should return the same :func:`extract.materialize_required_details`
result on every call.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldfix.functions.coordinates import is_usable
from fieldfix.functions.rows import build_precedence_key
from fieldfix.functions.text import parse_number
from fieldfix.functions.times import CHANGE_TIME
from fieldfix.operators import extract
from fieldfix.operators.cleaning import assess_rows, nan_to_null
from fieldfix.operators.combinations import skew_join
from fieldfix.operators.staging import build_staged_trials
from fieldfix.operators.upsert import UpdateCondition, compute_upsert_changes
from fieldfix.schemas import ATTRIBUTES, EXTRACT, HISTORY, TRIALS, UNIFIED, Table
from fieldfix.sinks.parquet import ParquetSinks
from fieldfix.sinks.table import ParquetTable
from fieldfix.sources.tables import TrialSource
from fieldfix.streaming.runner import StreamJob, deduplicate_stream, materialise_batch
from fieldfix.workspace import spooled

SourceReader = Callable[[], TrialSource]

LATEST_TRIALS = Table(
    "latest_trials", {**TRIALS.types, "deliveries": "bigint"}, ("id",)
)
CALENDAR = Table(
    "change_calendar",
    {"change_day": "date", "creations": "bigint", "edits": "bigint"},
    ("change_day",),
)
COUNTERS = Table(
    "quality_counters",
    {
        "pais": "string",
        "outcome": "string",
        "trial_rows": "bigint",
        "bad_number_rows": "bigint",
    },
    ("pais", "outcome"),
)
ENTERED_COORDINATES = Table(
    "typed_values",
    {"id_ensayo": "bigint", "part": "string", "degrees": "double", "batch": "bigint"},
)
COORDINATE_PAIRS = Table(
    "coordinate_pairs",
    {
        "id_ensayo": "bigint",
        "latitud": "double",
        "longitud": "double",
        "looks_swapped": "boolean",
    },
)
_POINT_FIELDS = {"lon": "double", "lat": "double"}
_CREATION_RANGE_FIELDS = {
    "first_created_at": "timestamp_ntz",
    "last_created_at": "timestamp_ntz",
}
FEED_LOCATIONS = Table(
    "feed_locations",
    {**_POINT_FIELDS, "fuente": "string", "trials": "bigint", **_CREATION_RANGE_FIELDS},
    (*_POINT_FIELDS, "fuente"),
)
LOCATIONS = Table(
    "locations",
    {**_POINT_FIELDS, "trials": "bigint", "feeds": "bigint", **_CREATION_RANGE_FIELDS},
    (*_POINT_FIELDS,),
)

# An incoming row replaces a stored row only if it would also take precedence in a single load.
_HIGHER_PRECEDENCE = UpdateCondition(
    "{staged} < {stored}", version=build_precedence_key(EXTRACT.columns)
)


def _open_table(stream_df: DataFrame, folder: str, table: Table) -> ParquetTable:
    return ParquetTable(stream_df.sparkSession, folder, table)


def _add_counts(table: ParquetTable, counts: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's counts to the running totals in a small counter table."""
    key = table.table.key
    sum_exprs = (
        expr(f"sum({name}) AS {name}")
        for name in table.table.columns
        if name not in key
    )
    totals_df = counts.unionByName(table.read()).groupBy(*key).agg(*sum_exprs)
    table.replace(totals_df, stream_batch=batch_id)


def continuous_ingest(
    trials: DataFrame, folder: str, read_source: SourceReader
) -> StreamJob:
    """Clean and geolocate incoming rows, then upsert each trial's top-ranked row into both sinks.

    Upsert changes are computed against the history table. It also holds the daily job's high-water
    mark, so it is written last. If the job stops between the two writes, whichever job runs next
    (daily or streaming) completes the batch.
    """
    sinks = ParquetSinks(trials.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = replace(read_source(), trials=batch_df)
        details = extract.fetch_details(
            source, extract.get_eligible_trials(source), one_pass=True
        )
        history_df = sinks.history.read(wanted=details.trials)
        changes = compute_upsert_changes(
            build_staged_trials(details, batch_id),
            history_df,
            HISTORY.key,
            _HIGHER_PRECEDENCE,
        )
        sinks.publish_stream_batch(changes, batch_id)

    return StreamJob(TRIALS, trials, sinks.history, write_batch)


def latest_trials(trials: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest raw row and the number of rows received for each trial."""
    latest_row = expr(f"min({build_precedence_key(TRIALS.columns)}) AS winner")
    updates_df = (
        trials.groupBy("id")
        .agg(latest_row, expr("count(*) AS deliveries"))
        .selectExpr(*(f"winner.{column}" for column in TRIALS.columns), "deliveries")
    )
    return StreamJob(TRIALS, updates_df, _open_table(trials, folder, LATEST_TRIALS))


def change_calendar(trials: DataFrame, folder: str) -> StreamJob:
    """Maintain daily counts of creations and edits. Duplicate change events count once."""
    calendar = _open_table(trials, folder, CALENDAR)
    events_df = trials.selectExpr(
        "id", "updated_at IS NOT NULL AS is_edit", f"{CHANGE_TIME} AS changed_at"
    ).filter("changed_at IS NOT NULL")
    counts = deduplicate_stream(events_df).selectExpr(
        "date(changed_at) AS change_day",
        "bigint(NOT is_edit) AS creations",
        "bigint(is_edit) AS edits",
    )
    return StreamJob(TRIALS, counts, calendar, partial(_add_counts, calendar))


def quality_counters(
    trials: DataFrame, folder: str, read_source: SourceReader
) -> StreamJob:
    """Maintain counts of distinct extracted rows by country and cleaning outcome.

    Extracted rows can be duplicates only if their trial columns match, so the deduplication state
    stores only those columns. They include lookup names, so lookups are fixed at job start.
    """
    counters = _open_table(trials, folder, COUNTERS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(counters.spark, batch_df) as incoming_df:
            details = extract.fetch_details(read_source(), incoming_df)
            assessed_df = assess_rows(extract.extract_preprocessed_trials(details))
            counts = assessed_df.selectExpr(
                "pais",
                "outcome",
                "1L AS trial_rows",
                "bigint(bad_number) AS bad_number_rows",
            )
            _add_counts(counters, counts, batch_id)

    eligible_df = extract.get_eligible_trials(replace(read_source(), trials=trials))
    return StreamJob(
        TRIALS, deduplicate_stream(nan_to_null(eligible_df)), counters, write_batch
    )


def join_coordinate_pairs(new_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Pair a micro-batch's entered coordinates with ``known_df``, which includes ``new_df``."""
    # The opposite axis is part of the join key, so values on the same axis are never compared.
    # If both values arrive in the same batch, only the latitude row emits the pair.
    probe_df = new_df.selectExpr(
        "id_ensayo",
        "if(part = 'latitude', 'longitude', 'latitude') AS part",
        "degrees AS new_degrees",
        "batch AS new_batch",
    )
    return (
        skew_join(probe_df, known_df, ["id_ensayo", "part"])
        .filter("batch < new_batch OR part = 'longitude'")
        .selectExpr(
            "id_ensayo",
            "if(part = 'latitude', degrees, new_degrees) AS latitud",
            "if(part = 'latitude', new_degrees, degrees) AS longitud",
            "longitud > latitud AS looks_swapped",
        )
    )


def coordinate_pairs(attributes: DataFrame, folder: str) -> StreamJob:
    """Pair each trial's entered latitudes and longitudes as soon as both values have arrived.

    Previous values are stored in a table instead of stream-stream join state, because a batch join
    can spread a skewed trial key across tasks and a stateful join cannot.
    """
    values_table = _open_table(attributes, folder, ENTERED_COORDINATES)
    pairs_table = _open_table(attributes, folder, COORDINATE_PAIRS)
    coordinates_df = (
        extract.get_location_attributes(attributes)
        .filter("part IN ('latitude', 'longitude')")
        .select("id_ensayo", "part", parse_number("valor").alias("degrees"))
        .filter("degrees <> 0")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialise_batch(
            values_table, batch_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id
        )
        if incoming_df is not None:
            new_pairs_df = join_coordinate_pairs(
                incoming_df, values_table.read(wanted=incoming_df)
            )
            pairs_table.update(new_pairs_df, stream_batch=batch_id)

    return StreamJob(
        ATTRIBUTES, deduplicate_stream(coordinates_df), pairs_table, write_batch
    )


def map_locations(unified: DataFrame, folder: str) -> StreamJob:
    """Maintain trial counts, feed counts and creation time ranges per location across all feeds."""
    feed_locations = _open_table(unified, folder, FEED_LOCATIONS)
    locations = _open_table(unified, folder, LOCATIONS)
    updates_df = (
        unified.filter(is_usable("lon", "lat"))
        .groupBy(*FEED_LOCATIONS.key)
        .agg(
            expr("count(*) AS trials"),
            expr("min(created_at) AS first_created_at"),
            expr("max(created_at) AS last_created_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialise_batch(feed_locations, batch_df, batch_id)
        if changed_df is None:
            return
        totals_df = (
            feed_locations.read(wanted=changed_df)
            .groupBy(*_POINT_FIELDS)
            .agg(
                expr("sum(trials) AS trials"),
                expr("count(*) AS feeds"),
                expr("min(first_created_at) AS first_created_at"),
                expr("max(last_created_at) AS last_created_at"),
            )
            .join(
                changed_df.select(*_POINT_FIELDS).distinct(),
                list(_POINT_FIELDS),
                "left_semi",
            )
        )
        locations.update(totals_df, stream_batch=batch_id)

    return StreamJob(UNIFIED, updates_df, locations, write_batch)
