"""Scalability tests for query plans, skew handling and shared storage."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from fieldfix.operators.combinations import CELL_SIZE_CONF_KEY
from fieldfix.operators.extract import (
    filter_changed_since,
    get_eligible_trials,
    extract_trials,
    fetch,
    materialize_required_details,
)
from fieldfix.operators.joins import (
    BROADCAST_BYTES_CONF_KEY,
    join_group_columns,
    checkpoint_with_size,
    prefilter,
)
from fieldfix.operators.radius_search import find_nearest_within_radius
from fieldfix.operators.running import with_preceding_aggregate, with_row_number
from fieldfix.operators.staging import get_rejected_rows
from fieldfix.plans import runs_sql, trials_sql
from fieldfix.plans.history import history_lookback_yield
from fieldfix.plans.ingest import IngestOptions, run_ingest
from fieldfix.plans.maps import map_marker_sample
from fieldfix.plans.proximity import nearest_locality
from fieldfix.plans.runs import working_sinks
from fieldfix.plans.trials import (
    read_assessed_trials,
    build_full_load,
    read_high_water_mark,
    trial_clean,
)
from fieldfix.schemas import TRIALS
from fieldfix.sources.tables import SOURCE_TABLES, TrialSource
from fieldfix.streaming import jobs
from fieldfix.streaming.replays import replay
from fieldfix.workspace import (
    CHECKPOINT_SETTING,
    get_shared_folder,
    spooled,
    create_work_folder,
)
from tests.builders import UNPLACED, make_history_row, make_site, make_trial
from tests.helpers import (
    assert_same_rows,
    with_read_counter,
    make_df,
    get_physical_plan,
    count_rows_per_partition,
    run_sql,
    collect_sorted_tuples,
)

SCALED_TABLES = ("trials", "attributes", "milestones")


@pytest.fixture
def many_tasks(configure, nothing_is_small):
    configure({"spark.sql.shuffle.partitions": 16})


@pytest.fixture
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def test_ingest_pushes_down_attribute_filters_and_avoids_python_udfs(
    spark, whole_plans, sample
):
    plan = get_physical_plan(build_full_load(spark, sample))
    (scan,) = re.findall(r"FileScan .*ensayo_dato_complementario.*", plan)
    assert "EqualTo(activo,1)" in scan
    assert "In(id_dato_complementario, [1,2,73,74])" in scan
    plan += get_physical_plan(trial_clean(spark, sample))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def track_table_reads(source, *table_names):
    """Return an instrumented source and a function that returns each named table's read count."""
    tables = {name: with_read_counter(getattr(source, name)) for name in table_names}
    tracked_source = replace(source, **{name: df for name, (df, _) in tables.items()})
    return tracked_source, lambda: [
        get_read_count() for _, get_read_count in tables.values()
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_extract_reads_each_table_once(spark, request, awkward, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    source, get_read_counts = track_table_reads(
        TrialSource.from_parquet(spark, awkward), *SCALED_TABLES
    )
    assert_same_rows(
        extract_trials(fetch(source)), run_sql(awkward, trials_sql.EXTRACTED_TRIALS)
    )
    assert get_read_counts() == [1, 1, 1]


@pytest.mark.parametrize(
    "history", [[], [make_history_row(9, updated_at=datetime(2020, 1, 1))]]
)
def test_audited_run_reads_each_table_once(spark, build, tmp_path, history):
    data_dir = build(
        ensayo=[make_trial(1), make_trial(2, id_localidad=UNPLACED)],
        ensayo_dato_complementario=[(1, 2, "7", 1)],
        fecha_ensayo=[(1, 1, 1, datetime(2025, 11, 1))],
        lote=[make_site(7, -60.5, -33.25)],
        ensayo_historico=history,
    )
    source, get_read_counts = track_table_reads(
        TrialSource.from_parquet(spark, data_dir), *SCALED_TABLES, "lots"
    )
    options = IngestOptions(
        strict=True, quarantine=str(tmp_path), summaries=str(tmp_path)
    )
    assert run_ingest(source, working_sinks(spark, data_dir), "1", options).staged == 1
    assert get_read_counts() == [1, 1, 1, 1]


@pytest.mark.parametrize("job", [jobs.continuous_ingest, jobs.quality_counters])
def test_stream_reads_static_details_once_across_batches(spark, awkward, job):
    source, get_read_counts = track_table_reads(
        TrialSource.from_parquet(spark, awkward), "attributes", "milestones"
    )
    source = materialize_required_details(source)
    assert replay(
        spark, awkward, TRIALS, partial(job, read_source=lambda: source)
    ).count()
    assert get_read_counts() == [1, 1]


@pytest.mark.parametrize("hot_trial", ["0L", "id"])
def test_hot_site_key_does_not_skew_partitions(spark, many_tasks, empty, hot_trial):
    attributes_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_trial}, id) AS id_ensayo",
        "2 AS id_dato_complementario",
        "string(if(id % 3 = 0, 0, id)) AS valor",
        "1 AS activo",
    )
    lots_df = spark.range(60_000).selectExpr(
        "id", "'x' AS nombre", "1D AS latitud", "2D AS longitud"
    )
    source = replace(
        TrialSource.from_parquet(spark, empty), attributes=attributes_df, lots=lots_df
    )
    details_df = fetch(source).resolved_details()
    partition_sizes = count_rows_per_partition(details_df)
    assert max(partition_sizes) < 3 * median(partition_sizes)
    assert (sum(partition_sizes), details_df.filter("text = 'x'").count()) == (
        90_000,
        70_000,
    )


def test_hot_join_key_with_few_matches_does_not_skew_partitions(spark, many_tasks):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(40_000).selectExpr("id DIV 2 AS key", "id AS value")
    matched_df = checkpoint_with_size(lookup_df).matched_with(skewed_df, ["key"])
    partition_sizes = count_rows_per_partition(matched_df)
    assert max(partition_sizes) < 3 * median(partition_sizes)
    assert collect_sorted_tuples(matched_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key")
    )


def test_trial_with_few_large_details_is_split_across_partitions(
    spark, many_tasks, configure, build
):
    configure({CELL_SIZE_CONF_KEY: 500})

    def count_output_partitions(value_length):
        latitudes = [str(i).zfill(value_length) for i in range(200)]
        attributes = [(1, 73, text, 1) for text in latitudes]
        data_dir = build(ensayo=[make_trial(1)], ensayo_dato_complementario=attributes)
        extracted_df = extract_trials(fetch(TrialSource.from_parquet(spark, data_dir)))
        assert collect_sorted_tuples(extracted_df.select("ensayo_latitud")) == [
            *zip(latitudes)
        ]
        return len(count_rows_per_partition(extracted_df))

    assert count_output_partitions(10) == 1
    assert count_output_partitions(25_000) > 4


def test_streaming_coordinate_pairs_for_large_trial_do_not_skew_partitions(
    spark, many_tasks, configure
):
    configure({CELL_SIZE_CONF_KEY: 2_000})
    coordinates_df = spark.range(21_000).selectExpr(
        "if(id < 1000, 0, id DIV 2) AS id_ensayo",
        "if(id % 2 = 0, 'latitude', 'longitude') AS part",
        "double(id) AS degrees",
        "0L AS batch",
    )
    pairs_df = jobs.join_coordinate_pairs(coordinates_df, coordinates_df)
    partition_sizes = count_rows_per_partition(pairs_df)
    assert max(partition_sizes) < 3 * median(partition_sizes)
    assert sum(partition_sizes) == pairs_df.distinct().count() == 500 * 500 + 10_000


def test_quarantine_ranks_once_and_applies_group_limit_before_shuffle(spark, sample):
    with spooled(spark, read_assessed_trials(spark, sample)) as assessed_df:
        plan = get_physical_plan(get_rejected_rows(assessed_df))
    assert plan.count("Window [row_number()") == 1
    assert re.search(
        r"hashpartitioning\(id_ensayo.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_lookback_yield_fetches_only_longest_lookback_window(
    spark, monkeypatch, sample
):
    fetch_cutoffs = []

    def fetch_spy(source, since, **options):
        fetch_cutoffs.append(since)
        return fetch(source, since, **options)

    monkeypatch.setattr("fieldfix.plans.history.fetch", fetch_spy)
    history_lookback_yield(spark, sample, days=(1, 30, 7))
    assert fetch_cutoffs == [read_high_water_mark(spark, sample) - timedelta(days=30)]


def test_nearest_locality_does_not_shuffle_trials(spark, configure, sample):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "hashpartitioning" not in get_physical_plan(nearest_locality(spark, sample))


def test_unbounded_radius_search_uses_equi_join(spark, nothing_is_small):
    points_df = spark.range(100).selectExpr(
        "id", "id * 3D - 150 AS lon", "id - 50D AS lat"
    )
    plan = get_physical_plan(
        find_nearest_within_radius(
            points_df.withColumnRenamed("id", "n"), points_df, ["n"]
        )
    )
    assert not re.search("Cartesian|NestedLoop", plan)


def test_high_water_mark_filter_is_pushed_down(spark, whole_plans, sample):
    source = filter_changed_since(
        TrialSource.from_parquet(spark, sample), datetime(2025, 9, 1)
    )
    assert "Or(GreaterThan(updated_at,2025-09-01" in get_physical_plan(
        get_eligible_trials(source)
    )


def test_marker_sample_applies_country_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(map_marker_sample(spark, sample)),
    )


def test_join_side_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, configure
):
    configure(
        {BROADCAST_BYTES_CONF_KEY: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )

    def is_broadcast(text):
        right_df = checkpoint_with_size(
            make_df(spark, "id bigint, note string", [(1, text)])
        ).join_side
        return "Broadcast" in get_physical_plan(spark.range(3).join(right_df, "id"))

    assert is_broadcast("short")
    assert not is_broadcast("long" * 300)


def test_lookups_are_broadcast_only_when_file_size_is_below_threshold(
    spark, configure, sample
):
    def count_broadcast_joins():
        trials_df = get_eligible_trials(TrialSource.from_parquet(spark, sample))
        return get_physical_plan(trials_df).count("BroadcastHashJoin")

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert count_broadcast_joins() == 5
    configure({BROADCAST_BYTES_CONF_KEY: 1000})
    assert count_broadcast_joins() == 0


@pytest.mark.parametrize(
    ("limit", "most_strays"), [(2**26, 0), (20_000, 300), (-1, 20_000)]
)
def test_prefilter_has_no_false_negatives_at_any_size_limit(
    spark, configure, limit, most_strays
):
    configure({BROADCAST_BYTES_CONF_KEY: limit})
    all_keys = [*range(-10_000, 10_000), -(2**63), 2**63 - 1]
    filter_keys = {*random.Random(14).sample(all_keys, 100), *all_keys[-2:]}
    df, filter_df = (
        make_df(spark, "key bigint", zip([*keys, None]))
        for keys in (all_keys, filter_keys)
    )
    result_keys = [
        key
        for (key,) in collect_sorted_tuples(
            prefilter(df, filter_df.union(filter_df), "key")
        )
    ]
    assert filter_keys <= set(result_keys)
    assert len(set(result_keys)) == len(result_keys) <= len(filter_keys) + most_strays


def test_large_incremental_load_filters_details_without_shuffle(
    spark, nothing_is_small, sample
):
    source = filter_changed_since(
        TrialSource.from_parquet(spark, sample), datetime(2025, 9, 1)
    )
    details_df = prefilter(source.attributes, get_eligible_trials(source), "id_ensayo")
    assert "hashpartitioning(id_ensayo" not in get_physical_plan(details_df)


def test_incremental_load_stores_details_only_for_fetched_trials(spark, sample):
    batch = fetch(TrialSource.from_parquet(spark, sample), datetime(2025, 9, 1))
    assert batch.details.count() > 0
    assert batch.details.join(batch.trials, "id_ensayo", "left_anti").isEmpty()


def test_hot_group_is_salted_when_groups_exceed_broadcast_threshold(
    spark, nothing_is_small
):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 4 > 0, 0, id) AS key")
    joined_df = join_group_columns(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
    )
    group_sizes = Counter(key for _, key in collect_sorted_tuples(skewed_df))
    expected = [
        (row_id, key, group_sizes[key])
        for row_id, key in collect_sorted_tuples(skewed_df)
    ]
    assert collect_sorted_tuples(joined_df.select("id", "key", "count")) == expected
    assert max(count_rows_per_partition(joined_df)) < 0.35 * 30_000


def test_running_aggregates_and_row_numbers_span_partition_boundaries(
    spark, nothing_is_small
):
    rng = random.Random(13)
    values = [rng.choice([None, rng.randrange(10_000)]) for _ in range(2000)]
    df = make_df(spark, "n int, v int", list(enumerate(values)))

    def null_safe_max(a, b):
        return max((value for value in (a, b) if value is not None), default=None)

    expected = list(accumulate([None, *values[:-1]], null_safe_max))
    assert [
        row[2]
        for row in collect_sorted_tuples(
            with_preceding_aggregate(df, "top", "max", "v", ["n"])
        )
    ] == expected

    ranked_df = with_row_number(
        df.selectExpr("n", "n < 1990 AS large"), "rank", [desc("n")], ["large"]
    )
    assert [row[2] for row in collect_sorted_tuples(ranked_df)] == [
        *range(1990, 0, -1),
        *range(10, 0, -1),
    ]


def test_ingest_is_correct_after_task_retries(spark, nothing_is_small, awkward):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source = TrialSource.from_parquet(spark, awkward)
    tables = {name: getattr(source, name) for name in SOURCE_TABLES}
    for name in ("trials", "attributes"):
        tables[name] = tables[name].mapInArrow(fail_first_attempt, tables[name].schema)

    sinks = working_sinks(spark, awkward)
    run_ingest(TrialSource(**tables), sinks, "9001")
    assert_same_rows(sinks.history.read(), run_sql(awkward, runs_sql.HISTORY_AFTER_RUN))


def test_work_files_are_written_to_configured_checkpoint_dir(
    spark, monkeypatch, tmp_path
):
    get_shared_folder(spark)
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_SETTING: str(tmp_path)}.get)
    assert create_work_folder(spark, "test").path.startswith(str(tmp_path))

    paths_before = set(tmp_path.iterdir())
    with spooled(spark, spark.range(3)) as df:
        assert all(str(tmp_path) in file for file in df.inputFiles())
        assert df.count() == 3
    assert set(tmp_path.iterdir()) == paths_before


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
