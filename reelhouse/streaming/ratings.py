"""Structured Streaming jobs over arriving raw rating and tag files.

Sources are file streams over the folders where deliveries land; a trigger takes new
files of at most ``bytes_per_trigger`` in all (one file at least), so a large backlog is
processed in few batches of bounded size, however small its files are.
Every query keeps its progress in a checkpoint folder, so a stopped query restarts where
it left off.

Sinks are exactly-once in the face of restarts:

* Row streams go to file sinks, whose commit log lists the files of every finished
  batch; readers of the sink folder see each batch once.
* Running aggregates run in update mode and write the changed groups of batch ``n`` to a
  changelog folder ``batch_id=n`` with an overwrite, so replaying a batch after a crash
  rewrites the same folder. The current value of a group is its row from the latest
  batch (:meth:`Changelog.latest`).
* Two-table outputs (quarantine) use the same batch-folder overwrite from
  ``foreachBatch``; distinct counts drop repeated pairs against the state store first.

No watermark is set: ratings may arrive years late and every row must count, so state is
kept per group (year, month or movie), which grows with the number of groups, not rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelhouse.functions.time import year_of
from reelhouse.operators.relational import add_rating_sums, rating_sums_by
from reelhouse.plans import quality
from reelhouse.plans.loading import (
    RATINGS_BY_YEAR_COLUMNS,
    RATINGS_COLUMNS,
    load_ratings_frame,
    load_tags_frame,
    typed_tags_frame,
    with_rating_year,
)
from reelhouse.sources.catalog import append_once, compute_partition_stats, compute_table_stats, partition_keys, read_if_written
from reelhouse.sources.raw import RAW_COLUMNS, text_schema

#: Input that one micro-batch takes by default.
BATCH_BYTES = 8 << 30


def raw_stream(spark: SparkSession, source: str, table: str = "ratings_raw", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A stream of raw text rows from Parquet files arriving under ``source``.

    ``source`` may be a folder or a glob naming several delivery folders.
    """
    return (
        spark.readStream.schema(text_schema(RAW_COLUMNS[table]))
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(source)
    )


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has caught up."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def start(writer: DataStreamWriter, every: str | None, table: str | None = None) -> StreamingQuery:
    """Run ``writer`` until it has caught up (``every`` is None), or start it as a
    long-running query triggered at that interval (for example ``"1 minute"``) and
    return it running. With ``table`` its rows can be read by that catalog name."""
    timed = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    query = timed.toTable(table) if table else timed.start()
    return run_available(query) if every is None else query


# ------------------------------------------------------------------ row streams


def stream_typed_ratings(spark: SparkSession, source: str, sink: str, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None, table: str | None = None) -> StreamingQuery:
    """Type arriving raw ratings and append them to the ORC folder ``sink``,
    which ``table`` names in the catalog."""
    typed = load_ratings_frame(raw_stream(spark, source, bytes_per_trigger=bytes_per_trigger)).select(*RATINGS_COLUMNS)
    writer = (
        typed.writeStream.format("orc")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, every, table)


def stream_ratings_into_years(spark: SparkSession, source: str, sink: str, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None, table: str | None = None) -> StreamingQuery:
    """Append arriving typed ratings to the year partitions under ``sink``; late rows for
    old years add files to those years' folders, and nothing is overwritten."""
    typed = with_rating_year(load_ratings_frame(raw_stream(spark, source, bytes_per_trigger=bytes_per_trigger))).select(*RATINGS_BY_YEAR_COLUMNS)
    writer = (
        typed.writeStream.format("orc")
        .partitionBy("rating_year")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, every, table)


def stream_into_warehouse(
    spark: SparkSession,
    source: str,
    ratings: str,
    ratings_by_year: str,
    checkpoint: str,
    bytes_per_trigger: int = BATCH_BYTES,
    every: str | None = None,
) -> StreamingQuery:
    """Add arriving ratings, typed, to two existing tables: one in buckets, one by year.

    Both keep their layout, and no earlier file changes. Files are named after the stream's
    checkpoint and batch, so the first batch after a restart finds what a stopped run had
    already added to either table and adds only the rest. Adding rows makes recorded row counts void:
    they are computed anew once the stream has caught up, but not while it keeps running.
    """
    stream, started = sha256(checkpoint.encode()).hexdigest()[:12], []

    def add(batch: DataFrame, batch_id: int) -> None:
        typed = with_rating_year(load_ratings_frame(batch)).persist()
        mark, again = f"{stream}-{batch_id}-", not started
        started.append(batch_id)
        for table, key in ((ratings, "movie_id"), (ratings_by_year, "rating_year")):
            append_once(typed, table, key, mark, again)
            # A batch runs in a session of its own; the caller's would go on with its old list of files.
            spark.catalog.refreshTable(table)
        typed.unpersist()

    arriving = raw_stream(spark, source, "ratings_late", bytes_per_trigger)
    query = start(arriving.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), every)
    if every is None:
        for table in (ratings, ratings_by_year):
            compute_table_stats(spark, table)
        compute_partition_stats(spark, ratings_by_year, partition_keys(spark, ratings_by_year))
    return query


def rows_per_year(spark: SparkSession, ratings: str, ratings_by_year: str) -> DataFrame:
    """Rows of both ratings tables per UTC year of rating, to see that they agree."""
    one, none = F.lit(1), F.lit(None).cast("int")
    both = spark.table(ratings).select(year_of("rating_time").alias("rating_year"), one.alias("a"), none.alias("p"))
    both = both.unionAll(spark.table(ratings_by_year).select(year_of("rating_time"), none, one))
    return both.groupBy("rating_year").agg(F.count("a").alias("analytics_rows"), F.count("p").alias("partitioned_rows"))


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed to a file sink (uncommitted files of a stopped batch are ignored)."""
    return spark.read.orc(sink)


# ------------------------------------------------------------ running aggregates


@dataclass(frozen=True)
class Changelog:
    """Changed groups of each micro-batch, one ``batch_id=n`` folder per batch.

    :meth:`compact` writes the current value of every group up to the newest batch as a
    snapshot beside the log; readers then combine the newest snapshot with the batches
    after it, so reading costs the groups plus recent changes, not the whole history.
    """

    path: str

    @property
    def snapshots(self) -> str:
        return f"{self.path.rstrip('/')}_snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        """Newest batch with a finished snapshot, from the log that is written after each."""
        finished = read_if_written(spark, f"{self.snapshots}_finished", "upto long")
        return finished.agg(F.max("upto")).first()[0] if finished else None

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """The newest row of every group: its current value."""
        log = spark.read.parquet(self.path)
        upto = self._newest_snapshot(spark)
        if upto is not None:
            snapshot = spark.read.parquet(f"{self.snapshots}/upto={upto}").withColumn("batch_id", F.lit(upto).cast("int"))
            log = snapshot.unionByName(log.where(F.col("batch_id") > upto).withColumn("batch_id", F.col("batch_id").cast("int")))
        values = [c for c in log.columns if c not in keys and c != "batch_id"]
        newest = F.max_by(F.struct(*values), "batch_id")
        return log.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, keys: list[str]) -> int:
        """Snapshot the current value of every group up to the newest batch and return
        that batch id. Run it while the stream is stopped or between batches; it only
        adds a folder; a snapshot that was stopped half way is not read, and is written anew.
        """
        upto = int(spark.read.parquet(self.path).agg(F.max("batch_id")).first()[0])
        if upto != self._newest_snapshot(spark):
            self.latest(spark, keys).write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
            spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").parquet(f"{self.snapshots}_finished")
        return upto


def stream_aggregate(
    stream: DataFrame,
    keys: list[Column],
    aggs: list[Column],
    changelog: Changelog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``aggs`` per key in the state store; write changed keys to ``changelog``."""
    writer = (
        stream.groupBy(*keys)
        .agg(*aggs)
        .writeStream.outputMode("update")
        .foreachBatch(changelog.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every)


def rating_sum_columns() -> list[Column]:
    """Additive per-group statistics: rows, rows with a user, rating sum and count."""
    return [
        F.count(F.lit(1)).alias("row_cnt"),
        F.count("user_id").alias("user_cnt"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_cnt"),
    ]


def stream_ratings_per_year(spark: SparkSession, source: str, changelog: Changelog, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None) -> StreamingQuery:
    ratings = load_ratings_frame(raw_stream(spark, source, bytes_per_trigger=bytes_per_trigger))
    return stream_aggregate(ratings, [year_of("rating_time").alias("rating_year")], rating_sum_columns(), changelog, checkpoint, every)


def stream_ratings_per_month(spark: SparkSession, source: str, changelog: Changelog, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None) -> StreamingQuery:
    ratings = load_ratings_frame(raw_stream(spark, source, bytes_per_trigger=bytes_per_trigger)).where(F.col("rating_time").isNotNull())
    month = F.date_trunc("month", "rating_time").alias("window_start")
    return stream_aggregate(ratings, [month], rating_sum_columns(), changelog, checkpoint, every)


def stream_ratings_per_movie(spark: SparkSession, source: str, changelog: Changelog, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None) -> StreamingQuery:
    ratings = load_ratings_frame(raw_stream(spark, source, bytes_per_trigger=bytes_per_trigger))
    return stream_aggregate(ratings, [F.col("movie_id")], rating_sum_columns(), changelog, checkpoint, every)


# -------------------------------------------------------------------- quarantine


def stream_quarantine(spark: SparkSession, source: str, clean: str, quarantine: str, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None) -> StreamingQuery:
    """Route each arriving raw rating to the typed clean folder or, with its reason, to
    the quarantine folder. A replayed batch overwrites its own two batch folders."""

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = quality.classify_ratings(batch).persist()
        quality.clean_ratings(classified).write.mode("overwrite").orc(f"{clean}/batch_id={batch_id}")
        quality.quarantined_ratings(classified).write.mode("overwrite").orc(f"{quarantine}/batch_id={batch_id}")
        classified.unpersist()

    writer = (
        raw_stream(spark, source, bytes_per_trigger=bytes_per_trigger)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written to batch folders under ``path``, without the batch column."""
    return spark.read.orc(path).drop("batch_id")


# ---------------------------------------------------------------------- tag usage


def stream_tag_usage(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    bytes_per_trigger: int = BATCH_BYTES,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain per-tag row, distinct-movie and distinct-user counts as tags arrive.

    Two stateful queries over the same arriving files: one counts rows per tag; the
    other drops (kind, tag, id) pairs it has seen before, using the state store, and
    counts the first sightings per tag and kind (movies or users). Each batch therefore
    touches only its own rows and the state of their pairs. Both write changed tags to
    changelogs under ``root``; :func:`current_tag_usage` combines them.
    """
    tags = load_tags_frame(raw_stream(spark, source, "tags_raw", bytes_per_trigger))
    rows = stream_aggregate(
        tags, [F.col("tag")], [F.count(F.lit(1)).alias("num_rows")], Changelog(f"{root}/rows"), f"{checkpoint}/rows", every
    )
    kinds = F.array(
        F.struct(F.lit("movies").alias("kind"), F.col("movie_id").alias("id")),
        F.struct(F.lit("users").alias("kind"), F.col("user_id").alias("id")),
    )
    pairs = (
        tags.select("tag", F.explode(kinds).alias("p"))
        .select("tag", "p.kind", "p.id")
        .where(F.col("id").isNotNull())
        .dropDuplicates(["kind", "tag", "id"])
    )
    distinct = stream_aggregate(
        pairs,
        [F.col("tag"), F.col("kind")],
        [F.count(F.lit(1)).alias("n")],
        Changelog(f"{root}/distinct"),
        f"{checkpoint}/distinct",
        every,
    )
    return [rows, distinct]


def stream_tags_beside_ratings(
    spark: SparkSession, tags: str, ratings: str, root: str, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES, every: str | None = None
) -> list[StreamingQuery]:
    """Take in arriving tags and the ratings that movies get per day, for :func:`tags_with_ratings`.

    Rows may arrive years late, so neither side can ever be forgotten. Nothing is held in memory for
    that: tags are stored as they come, and of the ratings each batch stores its own sums per movie and UTC
    day, which are added up on reading. A replayed batch overwrites its own sums.
    """
    typed = typed_tags_frame(raw_stream(spark, tags, "tags_raw", bytes_per_trigger))
    stored = typed.writeStream.format("orc").option("path", f"{root}/tags").option("checkpointLocation", f"{checkpoint}/tags")
    rated = load_ratings_frame(raw_stream(spark, ratings, bytes_per_trigger=bytes_per_trigger)).where("movie_id IS NOT NULL AND rating_time IS NOT NULL")
    days, sums = rated.withColumn("day", F.to_date("rating_time")), Changelog(f"{root}/rating_days")

    def add(batch: DataFrame, batch_id: int) -> None:
        sums.write_batch(rating_sums_by(batch, ["movie_id", "day"]), batch_id)

    summed = days.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/rating_days")
    return [start(stored.outputMode("append"), every), start(summed, every)]


def tags_with_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every tag so far whose movie was rated on the day of the tag, by whomever and whenever that day.

    Returns ``user_id, movie_id, tag, tag_time, num_ratings, avg_rating`` over the ratings so far.
    """
    days = add_rating_sums(spark.read.parquet(f"{root}/rating_days"), ["movie_id", "day"])
    mean = F.try_divide(F.col("rating_sum"), F.col("rating_cnt").cast("double"))
    joined = read_sink(spark, f"{root}/tags").withColumn("day", F.to_date("tag_time")).join(days, ["movie_id", "day"])
    return joined.select("user_id", "movie_id", "tag", "tag_time", F.col("row_cnt").alias("num_ratings"), mean.alias("avg_rating"))


def current_tag_usage(spark: SparkSession, root: str) -> DataFrame:
    """Current (tag, num_rows, num_movies, num_users), most used first."""
    rows = Changelog(f"{root}/rows").latest(spark, ["tag"])
    distinct = Changelog(f"{root}/distinct").latest(spark, ["tag", "kind"]).groupBy("tag").agg(
        F.sum(F.when(F.col("kind") == "movies", F.col("n"))).alias("num_movies"),
        F.sum(F.when(F.col("kind") == "users", F.col("n"))).alias("num_users"),
    )
    return (
        rows.join(distinct, "tag", "left")
        .select(
            "tag",
            F.col("num_rows").cast("bigint").alias("num_rows"),
            F.coalesce("num_movies", F.lit(0)).cast("bigint").alias("num_movies"),
            F.coalesce("num_users", F.lit(0)).cast("bigint").alias("num_users"),
        )
        .orderBy(F.col("num_rows").desc(), F.col("tag").asc())
    )
