"""Tests for trial extraction and deduplication to one row per trial."""

import itertools
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from fieldfix.errors import MissingColumnsError
from fieldfix.operators.cleaning import nan_to_null
from fieldfix.operators.combinations import CELL_SIZE_CONF_KEY, combine, combine_large
from fieldfix.operators.extract import extract_trials, fetch
from fieldfix.plans import runs_sql
from fieldfix.plans.source_audits import attribute_fanout_audit
from fieldfix.plans.trials import build_full_load, trial_extract
from fieldfix.schemas import LOTS
from fieldfix.sources.tables import SOURCE_TABLES, TrialSource, read_table
from tests.awkward import generate_edge_case_tables
from tests.builders import make_site, make_trial, make_coordinate_attributes
from tests.helpers import (
    assert_same_rows,
    make_df,
    count_rows_per_partition,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_extract_fans_out_on_active_details_only(spark, build):
    first_date = datetime(2025, 11, 1)
    second_date = datetime(2025, 11, 2)
    tables = build(
        ensayo=[make_trial(1), make_trial(2), make_trial(3, activo=2)],
        fecha_ensayo=[
            (1, 1, 1, first_date),
            (1, 1, 1, second_date),
            (2, 2, 1, first_date),
            (2, 1, 0, first_date),
        ],
        ensayo_dato_complementario=[
            (1, 73, "-33", 1),
            (1, 73, "-34", 1),
            (2, 73, "-35", 0),
        ],
    )
    extracted_df = trial_extract(spark, tables).select(
        "id_ensayo", "fecha_de_siembra", "ensayo_latitud"
    )
    assert collect_sorted_tuples(extracted_df) == [
        (1, first_date, "-33"),
        (1, first_date, "-34"),
        (1, second_date, "-33"),
        (1, second_date, "-34"),
        (2, None, None),
    ]


def test_site_id_attribute_joins_to_matching_site_table(spark, build):
    attributes = [(1, 2, " 007 ", 1), (2, 1, "7", 1), (3, 2, "x", 1), (4, 2, "8", 1)]
    tables = build(
        ensayo=[make_trial(trial_id) for trial_id in (1, 2, 3, 4)],
        ensayo_dato_complementario=attributes,
        lote=[make_site(7, -60.1, -33.1, "Bajo")],
        establecimiento=[
            make_site(7, -60.2, -33.2, "La Loma"),
            make_site(8, -60.3, -33.3, "El Alto"),
        ],
    )
    assert collect_sorted_tuples(
        trial_extract(spark, tables).select("id_ensayo", "lote", "establecimiento")
    ) == [
        (1, "Bajo", None),
        (2, None, "La Loma"),
        (3, None, None),
        (4, None, None),
    ]


def test_read_drops_extra_columns_and_raises_on_missing_columns(spark, build):
    tables = build(lote=[make_site(1, -60.0, -33.0)])
    lots = pq.read_table(LOTS.path_in(tables))
    pq.write_table(lots.append_column("extra", lots["id"]), LOTS.path_in(tables))
    assert read_table(spark, tables, LOTS).columns == LOTS.columns

    pq.write_table(lots.drop_columns(["nombre", "latitud"]), LOTS.path_in(tables))
    with pytest.raises(
        MissingColumnsError, match="lote lacks required columns: nombre, latitud"
    ):
        TrialSource.from_parquet(spark, tables)


def test_catalog_extract_matches_parquet_extract(spark, awkward):
    for table in SOURCE_TABLES.values():
        source_df = spark.read.parquet(table.path_in(awkward))
        source_df.toDF(
            *map(str.upper, source_df.columns)
        ).createOrReplaceGlobalTempView(table.name)
    catalog_df = extract_trials(fetch(TrialSource.from_catalog(spark, "global_temp")))
    assert_same_rows(catalog_df, trial_extract(spark, awkward))


def test_catalog_source_accepts_camel_case_names_and_numeric_strings(spark, awkward):
    for table in SOURCE_TABLES.values():
        source_df = spark.read.parquet(table.path_in(awkward))
        numeric_columns = {"latitud", "longitud", "id_anio"} & set(source_df.columns)
        to_string_sql = "coalesce(replace(string({}), 'Infinity', '1e999'), '')"
        source_df = source_df.withColumns(
            {c: expr(to_string_sql.format(c)) for c in numeric_columns}
        )
        name, *columns = (
            n.title().replace("_", "") for n in (table.name, *source_df.columns)
        )
        spark.catalog.dropGlobalTempView(table.name)
        source_df.toDF(*columns).createOrReplaceGlobalTempView(name)
    catalog_df = extract_trials(fetch(TrialSource.from_catalog(spark, "global_temp")))
    # The string "NaN" does not parse as a number, so normalise NaN to null before comparing.
    assert_same_rows(
        nan_to_null(catalog_df), nan_to_null(trial_extract(spark, awkward))
    )


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("combiner", [combine, combine_large])
def test_combinations_match_cartesian_product_per_key(
    spark, configure, combiner, distinct
):
    configure({CELL_SIZE_CONF_KEY: 5})
    rng, parts = random.Random(5), ["a", "b", "c"]
    base_rows, detail_rows, expected = [], [], []
    for key in range(60):
        base_values, *part_values = (
            [rng.randrange(6) for _ in range(rng.choice([0, 1, 2, 9]))] for _ in "xabc"
        )
        base_rows += [(key, value) for value in base_values]
        detail_rows += [
            (key, part, v)
            for part, values in zip(parts, part_values, strict=True)
            for v in values
        ]
        expected += itertools.product(
            [key], base_values, *(values or [None] for values in part_values)
        )

    result_df = combiner(
        make_df(spark, "k int, own int", base_rows),
        make_df(spark, "k int, part string, v int", detail_rows),
        "k",
        parts,
        distinct,
    )
    actual = collect_sorted_tuples(
        result_df.select("k", "own", "a.v", "b.v", "c.v").toDF(*"koabc")
    )
    assert sorted(actual, key=repr) == sorted(
        set(expected) if distinct else expected, key=repr
    )


def test_skewed_trial_is_distributed_across_partitions(spark, configure, build):
    configure({CELL_SIZE_CONF_KEY: 100})
    lot_attributes = [(1, 2, str(i % 10), 1) for i in range(20_000)]
    tables = build(
        ensayo=[make_trial(1), make_trial(2)], ensayo_dato_complementario=lot_attributes
    )
    counts = count_rows_per_partition(trial_extract(spark, tables))
    assert sum(counts) == 20_001
    assert max(counts) < 0.4 * sum(counts)


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_deduplication_matches_sql_ranking_of_all_combinations(spark, tmp_path, seed):
    tables = write_tables(tmp_path, generate_edge_case_tables(seed, trials=600))
    assert_same_rows(
        build_full_load(spark, tables),
        run_sql(tables, runs_sql.HISTORY_AFTER_FIRST_LOAD),
    )


def test_deduplication_handles_fanout_too_large_to_materialise(spark, build):
    numbers = range(1, 2001)
    coordinate_attributes = [
        row
        for n in numbers
        for row in make_coordinate_attributes(1, f"-60.{n:04d}", f"-33.{n:04d}")
    ]
    sites = [make_site(n, -61.0, -34.0, f"Sitio {n:04d}") for n in numbers]
    tables = build(
        ensayo=[make_trial(1, datetime(2025, 2, 1, microsecond=n)) for n in numbers],
        fecha_ensayo=[(1, 1, 1, datetime(2025, 11, 1, microsecond=n)) for n in numbers],
        ensayo_dato_complementario=coordinate_attributes
        + [(1, c, str(n), 1) for n in numbers for c in (1, 2)],
        lote=sites,
        establecimiento=sites,
    )
    assert collect_sorted_tuples(attribute_fanout_audit(spark, tables)) == [
        (1, *[2000] * 6, None)
    ]
    deduplicated_df = build_full_load(spark, tables).select(
        "updated_at", "lote", "longitud", "latitud"
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (datetime(2025, 2, 1, microsecond=2000), "Sitio 0001", -60.2, -33.2)
    ]
