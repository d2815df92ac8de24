"""Structured Streaming jobs over arriving indicator records.

Records arrive as Parquet files in a landing folder and are read with a
file stream source; every job keeps its progress in a checkpoint folder, so
a stopped job restarted with the same checkpoint continues where it left
off without losing or repeating a record. Jobs run with an
``availableNow`` trigger: they process what has landed, in micro-batches,
and stop.

No job sets a watermark: records may describe years long past and none may
be dropped as late. The aggregation state is one row per result key (a
year, a column, a country and year or month), which stays small.

Per-batch writes go to ``.../batch_id=<n>`` folders with overwrite, so a
micro-batch that is re-run after a failure replaces its own output instead
of doubling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.functions.columns import is_missing
from vitalspark.operators import curate as C
from vitalspark.operators.profile import group_mean
from vitalspark.operators.regression import Fit
from vitalspark.operators.sizing import broadcast_if_small, materialized
from vitalspark.plans import prepare
from vitalspark.session import list_dirs, path_exists


def arrivals(spark: SparkSession, landing: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet record files landing in ``landing``."""
    files = spark.readStream.schema(schema)
    return (files.option("maxFilesPerTrigger", max_files) if max_files else files).parquet(landing)


def run_to_end(writer) -> None:
    """Start a configured stream writer on what has landed and wait for it."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _by_batch(root: str, write: Callable[[DataFrame, str], None]):
    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch, _batch_path(root, batch_id))

    return run


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot under ``root`` that a micro-batch has written in full."""
    dirs = [d for d in list_dirs(spark, root) if "batch_id=" in d and path_exists(spark, f"{d}/_SUCCESS")]
    newest = max(dirs, key=lambda d: int(d.rsplit("batch_id=", 1)[1]))
    return spark.read.parquet(newest)


def all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything written by all micro-batches under ``root``."""
    return spark.read.parquet(root).drop("batch_id")


# Curated panel ---------------------------------------------------------------


def curate_stream(stream: DataFrame, table: str, checkpoint: str, compact_every: int = 16) -> None:
    """Upsert arriving records into the curated table at ``table``.

    Each micro-batch is reduced to its latest row per key (a partial
    aggregate over the batch only) and appended as one delta of the table,
    so a batch costs in proportion to its own size. Every ``compact_every``
    batches the deltas are folded into a new base version (latest per key
    over the previous base and the newer deltas), which bounds what a read
    has to merge. The current table is ``curated_table``.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite(C.latest_per_key(batch), _batch_path(f"{table}/deltas", batch_id))
        if (batch_id + 1) % compact_every == 0:
            _overwrite(curated_table(spark, table), f"{table}/bases/upto={batch_id}")

    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def _newest_base(spark: SparkSession, table: str) -> tuple[str, int] | None:
    bases = [
        (d, int(d.rsplit("upto=", 1)[1]))
        for d in list_dirs(spark, f"{table}/bases")
        if "upto=" in d and path_exists(spark, f"{d}/_SUCCESS")
    ]
    return max(bases, key=lambda b: b[1]) if bases else None


def curated_table(spark: SparkSession, table: str) -> DataFrame:
    """The current curated rows: the newest base upserted with later deltas."""
    deltas = spark.read.parquet(f"{table}/deltas")
    base = _newest_base(spark, table)
    if base is None:
        return C.latest_per_key(deltas.drop("batch_id"))
    path, upto = base
    if all(int(d.rsplit("batch_id=", 1)[1]) <= upto for d in list_dirs(spark, f"{table}/deltas") if "batch_id=" in d):
        return spark.read.parquet(path)
    newer = deltas.where(F.col("batch_id") > upto).drop("batch_id")
    return C.upsert_latest(spark.read.parquet(path), newer)


# Streaming aggregations -------------------------------------------------------


def _snapshot_aggregate(agg: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(
        agg.writeStream.outputMode("complete")
        .foreachBatch(_by_batch(out, _overwrite))
        .option("checkpointLocation", checkpoint)
    )


def yearly_trend_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain valid-value count and mean life expectancy per year."""
    life = F.col("life_expectancy")
    v = F.when(~F.isnan(life), life)
    agg = (
        stream.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(v).alias("n_valid"), F.avg(v).alias("mean_life"))
    )
    _snapshot_aggregate(agg, out, checkpoint)


def country_year_mean_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain rows, valid values and mean life expectancy per stored country text and year."""
    _snapshot_aggregate(group_mean(stream, ["country", "year"], "life_expectancy"), out, checkpoint)


def missing_counts_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain the missing-value count of every column."""
    fields = stream.schema.fields
    agg = stream.agg(*[F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)])
    _snapshot_aggregate(agg, out, checkpoint)


def missing_counts_table(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """``(col_name, n_missing)`` rows from the newest snapshot."""
    snap = latest_snapshot(spark, out)
    structs = [
        F.struct(F.lit(f.name).alias("col_name"), F.col(f"m{i}").alias("n_missing"))
        for i, f in enumerate(schema.fields)
    ]
    return snap.select(F.inline(F.array(*structs)))


def monthly_arrivals_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Count arrivals per calendar month of arrival and stored country.

    The tumbling window is the calendar month of ``received_at``; a record
    is late when it describes a year two or more years before its arrival.
    """
    month = F.date_trunc("month", F.col("received_at")).cast("timestamp_ntz")
    late = F.col("year") <= F.year("received_at") - 2
    agg = stream.groupBy(month.alias("month_start"), F.col("country")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late")
    )
    _snapshot_aggregate(agg, out, checkpoint)


# Validation with quarantine ---------------------------------------------------


def validate_stream(stream: DataFrame, countries: DataFrame, areas: DataFrame, out: str, checkpoint: str) -> None:
    """Split arriving records into a quarantine of rule failures and accepted rows.

    Lookup tables are static; each micro-batch is flagged once (persisted
    for its two writes) and written to ``out/quarantine`` as distinct
    ``(record_id, rule)`` failures and to ``out/accepted`` as the rows that
    pass every rule.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        flagged = C.rule_flags(batch, countries, areas).persist()
        try:
            _overwrite(C.failures(flagged), _batch_path(f"{out}/quarantine", batch_id))
            passed = flagged.where(~C.any_failure()).select(*batch.columns)
            _overwrite(passed, _batch_path(f"{out}/accepted", batch_id))
        finally:
            flagged.unpersist()

    run_to_end(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Distinct failures over all micro-batches."""
    return all_batches(spark, f"{out}/quarantine").distinct()


def accepted_table(spark: SparkSession, out: str) -> DataFrame:
    """Accepted rows over all micro-batches, one per arrival."""
    return all_batches(spark, f"{out}/accepted")


# Scoring ------------------------------------------------------------------


def scored_rows(rows: DataFrame, dictionary: DataFrame, fit: Fit) -> DataFrame:
    """Prepare arriving rows like the model table and add the prediction.

    Rows whose status has no code (NULL or unknown) are left out; the
    dictionary (one row per status) is computed once and joins as a
    broadcast when its measured size allows.
    """
    cleaned = prepare.clean_stage(rows)
    lookup = broadcast_if_small(
        materialized(dictionary.select(F.col(prepare.STATUS).alias("__status"), prepare.STATUS_CODE))
    )
    coded = cleaned.join(lookup, cleaned[prepare.STATUS] == F.col("__status"), "inner")
    return coded.select("record_id", prepare.LABEL, fit.prediction().alias("prediction"))


def score_stream(stream: DataFrame, dictionary: DataFrame, fit: Fit, out: str, checkpoint: str) -> None:
    """Append predictions of arriving rows to the Parquet table at ``out``.

    The file sink commits each micro-batch in its log, so a restart neither
    loses nor repeats rows.
    """
    run_to_end(
        scored_rows(stream, dictionary, fit)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )

