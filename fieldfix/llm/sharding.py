"""Shuffle a corpus and split it into shards using a two-pass external shuffle.

The first pass partitions records by seeded hash into buckets that fit in a task's memory. The
second applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a
uniform permutation of the corpus, and shards are equal-sized ranges of it. Records cross the
network once, and everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from fieldfix.workspace import checkpoint_with_totals

# Minimum number of buckets, and therefore tasks, even for a small corpus.
_MIN_BUCKETS = 64
# A record is salted if its copies exceed 1 / _HEAVY_RECORDS of all rows. Fewer than _HEAVY_RECORDS
# records can qualify, so their hashes are always safe to broadcast.
_HEAVY_RECORDS = 65_536
_COPIES_PER_TASK = 10_000


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 64 * 2**20,
    bucket_rows: int = 100_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row. The order depends only on row values and the arguments,
    not on input partitioning, so task retries are deterministic. ``bucket_bytes`` and
    ``bucket_rows`` bound the expected size of a bucket.

    Nulls and empty or long texts get no special treatment. Duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are replaced. If there are fewer rows than shards, some
    shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records_df = _build_hashed_records(rows.drop("shard", "slot"), seed)
    hash_stats_df, totals = checkpoint_with_totals(
        records_df.groupBy("hash").agg(
            expr("count(*) AS copies"), expr("sum(size) AS size")
        ),
        rows=expr("coalesce(sum(copies), 0)"),
        size=expr("coalesce(sum(size), 0)"),
        most=expr("coalesce(max(copies), 0)"),
    )
    num_buckets = math.ceil(
        max(_MIN_BUCKETS, totals["size"] / bucket_bytes, totals["rows"] / bucket_rows)
    )
    bucket_col = expr(f"int(pmod(xxhash64(hash, copy), {num_buckets})) AS bucket")

    skew_threshold = max(1, totals["rows"] // _HEAVY_RECORDS)
    records_df = records_df.selectExpr("hash", "0L AS copy", "record")
    key_counts_df = hash_stats_df.filter(f"copies <= {skew_threshold}").selectExpr(
        "hash", "0L AS copy", "copies"
    )
    if totals["most"] > skew_threshold:
        heavy_keys_df = hash_stats_df.filter(f"copies > {skew_threshold}").select(
            "hash", "copies"
        )
        key_counts_df = key_counts_df.union(
            _explode_copies(heavy_keys_df).selectExpr("hash", "copy", "1L")
        )
        records_df = _salt_heavy_records(
            records_df, broadcast(heavy_keys_df.select("hash"))
        )

    bucket_sizes_df = key_counts_df.groupBy(bucket_col).agg(
        expr("int(sum(copies)) AS n")
    )
    positioned_df = _assign_positions(
        records_df.select(bucket_col, "*"),
        _compute_global_positions(bucket_sizes_df, num_buckets, seed),
        num_buckets,
    )
    num_rows = max(totals["rows"], 1)
    return positioned_df.withColumn(
        "shard", expr(f"int(position * {shards} DIV {num_rows})")
    ).selectExpr(
        "record.*",
        "shard",
        f"position - (shard * {num_rows}L + {shards - 1}) DIV {shards} AS slot",
    )


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write :func:`shuffle_into_shards` output as Parquet partitioned by shard, and read it back.

    ``path`` must not exist yet. Each file holds consecutive slots in order.
    """
    sharded_df = shuffle_into_shards(rows, shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(n: str, seed: str) -> Column:
    """Return an array of the final positions of items 0 to ``n`` - 1 after a Fisher-Yates shuffle.

    Step ``i`` swaps item ``i`` into position ``pmod(xxhash64(seed, i), i + 1)``. Spark arrays are
    immutable, so each item is traced instead: it stays where it is until a later step targets that
    position, then moves to that step's index. A binary search over the sorted swaps finds that
    step, and pointer jumping resolves all such moves at once.
    """
    powers_sql = f"transform(sequence(int(log2({n})) + 1, 0), e -> shiftleft(1, e))"

    def swap_target_sql(step: str) -> str:
        return f"pmod(xxhash64({seed}, {step}), {step} + 1)"

    def next_swap_sql(position: str, step: str) -> str:
        """Build SQL for the first step after ``step`` that targets ``position`` (null if none)."""
        advance_sql = f"get(draws, at + power - 1) <= bigint({position}) * {n} + {step}"
        index_sql = (
            f"aggregate(powers, 0, (at, power) -> if({advance_sql}, at + power, at))"
        )
        return f"int(nullif(least(get(draws, {index_sql}) - bigint({position}) * {n}, {n}), {n}))"

    def bind(name: str, value: str, body: str) -> str:
        """Evaluate ``value`` once, so the optimiser can't inline it into a loop in ``body``."""
        return f"transform(array({value}), {name} -> {body})[0]"

    steps_sql = f"sequence(0, {n} - 1)"
    swaps_sql = (
        f"sort_array(transform({steps_sql}, i -> {swap_target_sql('i')} * {n} + i))"
    )
    moves_sql = f"transform({steps_sql}, i -> coalesce({next_swap_sql('i', 'i')}, i))"
    final_position_sql = f"coalesce(get(rests, {next_swap_sql(swap_target_sql('i'), 'i')}), int({swap_target_sql('i')}))"
    positions_sql = f"""aggregate(powers, {moves_sql}, (moves, _) -> transform(moves, p -> moves[p]),
                           rests -> transform({steps_sql}, i -> {final_position_sql}))"""
    return expr(bind("powers", powers_sql, bind("draws", swaps_sql, positions_sql)))


def _build_hashed_records(rows: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a ``record`` struct with its seeded ``hash`` and in-memory ``size``."""
    values = [col("record")[name].cast("string") for name in rows.columns]
    sizes = (coalesce(octet_length(value), lit(0)) + 8 for value in values)
    return rows.select(struct("*").alias("record")).select(
        xxhash64(lit(seed), *values, *map(isnull, values)).alias("hash"),
        sum(sizes, expr("0L")).alias("size"),
        "record",
    )


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy``, spreading the work across tasks."""
    chunk_starts_sql = f"sequence(0L, copies - 1, {_COPIES_PER_TASK})"
    chunk_end_sql = f"least(first + {_COPIES_PER_TASK}, copies) - 1"
    num_partitions = int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        counts_df.withColumn("first", expr(f"explode({chunk_starts_sql})"))
        .repartition(num_partitions, "hash", "first")
        .withColumn("copy", expr(f"explode(sequence(first, {chunk_end_sql}))"))
    )


def _salt_heavy_records(records_df: DataFrame, heavy_keys_df: DataFrame) -> DataFrame:
    """Salt heavily duplicated records with a copy number so they don't all hash to one bucket."""
    counts_df = (
        records_df.join(heavy_keys_df, "hash", "left_semi")
        .groupBy("hash", "record")
        .agg(expr("count(*) AS copies"))
    )
    salted_df = _explode_copies(counts_df).select("hash", "copy", "record")
    return records_df.join(heavy_keys_df, "hash", "left_anti").union(salted_df)


def _compute_global_positions(
    bucket_sizes_df: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Map each (``bucket``, ``rank``) pair to its ``position`` in the global shuffled order."""
    # This unpartitioned window only sees one row per bucket, i.e. one per shuffle task.
    cumulative_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        bucket_sizes_df.withColumn(
            "start", F.sum("n").over(cumulative_window) - col("n")
        )
        .repartitionById(num_buckets, "bucket")
        .select("bucket", "start", posexplode(fisher_yates("n", f"{seed}L, bucket")))
        .selectExpr("bucket", "pos AS rank", "start + col AS position")
    )


def _assign_positions(
    records_df: DataFrame, positions_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Match records to positions within each bucket, avoiding the extra shuffle of a rank join."""
    rank_window = Window.partitionBy("bucket").orderBy(asc_nulls_last("hash"), "copy")
    pair_window = Window.partitionBy("bucket", "rank")
    return (
        records_df.unionByName(positions_df, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .withColumn("rank", coalesce("rank", row_number().over(rank_window) - 1))
        .withColumn("position", F.max("position").over(pair_window))
        .filter("hash IS NOT NULL")
    )
