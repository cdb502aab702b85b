"""End-to-end jobs: the tagging stream, the backfill, the tag store, the report
exports, the serving load and the feed publisher.

Jobs that write keep their output below a fresh folder under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlens import schemas
from commentlens.functions import timefmt
from commentlens.operators import feed as FD
from commentlens.operators import messages as M
from commentlens.operators import reports as R
from commentlens.operators import store as S
from commentlens.plans import reports as RP
from commentlens.plans import tagging as TG
from commentlens.session import checkpoint_root, run_dir, stored
from commentlens.sources import export, tables, topic
from commentlens.streaming import feed as SF
from commentlens.streaming import tagging as ST

TAGGED_COLUMNS = ["partition", "offset", "comment_id", "username", "categories", "keywords", "timestamp"]


# ---- streaming tagger -------------------------------------------------------

def run_stream_tagging(spark: SparkSession, data_dir: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> str:
    """Run the tagging stream over the message log until it has caught up; return
    its output folder. Running it again with the same ``out`` resumes from the
    checkpoint and processes only new files."""
    out = out or run_dir(spark, "stream_tagging")
    stream = tables.read_table_stream(spark, data_dir, "messages", max_files_per_trigger)
    ST.start_tagging(stream, TG.tagger(spark, data_dir), out, f"{out}/_checkpoint")
    return out


def stream_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows appended by the tagging stream, one per accepted message."""
    out = run_stream_tagging(spark, data_dir)
    return ST.read_analysis(spark, out).select(*TAGGED_COLUMNS)


def written_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written by the tagging stream since it started."""
    return ST.rows_written(spark, run_stream_tagging(spark, data_dir))


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_category_counts")
    stream = tables.read_table_stream(spark, data_dir, "messages")
    ST.start_category_counts(stream, TG.tagger(spark, data_dir), f"{out}/counts", f"{out}/_checkpoint")
    return ST.latest_counts(spark, f"{out}/counts", ["category"], "match_count")


def stream_keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_keyword_trend")
    stream = tables.read_table_stream(spark, data_dir, "messages")
    ST.start_keyword_trend(stream, TG.tagger(spark, data_dir), f"{out}/trend", f"{out}/_checkpoint")
    return ST.latest_counts(spark, f"{out}/trend", ["minute", "keyword"], "match_count")


def stream_trend_watermarked(spark: SparkSession, data_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Final per-minute keyword counts emitted by the watermarked stream."""
    out = run_dir(spark, "stream_trend_watermarked")
    stream = tables.read_table_stream(spark, data_dir, "messages")
    ST.start_trend_watermarked(stream, TG.tagger(spark, data_dir), f"{out}/trend",
                               f"{out}/_checkpoint", lateness)
    return spark.read.schema("minute timestamp, keyword string, match_count long").parquet(f"{out}/trend")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_dedup")
    stream = tables.read_table_stream(spark, data_dir, "messages")
    ST.start_dedup(stream, f"{out}/comments", f"{out}/_checkpoint")
    return spark.read.schema("comment_key string, partition int, offset long").parquet(f"{out}/comments")


def comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched comment, typed and flattened, landed by the feed stream."""
    out = run_dir(spark, "comment_feed")
    SF.start_feed(tables.read_table_stream(spark, data_dir, "api_comments"), f"{out}/feed",
                  f"{out}/_checkpoint")
    feed = FD.comment_feed(tables.feed(spark, data_dir))
    return spark.read.schema(feed.schema).parquet(f"{out}/feed").orderBy("fetched_at")


def feed_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published by the feed stream for new comments of watched forums."""
    out = run_dir(spark, "feed_publish_stream")
    SF.start_publisher(tables.read_table_stream(spark, data_dir, "api_comments"),
                       tables.forums(spark, data_dir), f"{out}/topic", f"{out}/_checkpoint")
    published = spark.read.parquet(f"{out}/topic")
    return published.select("message_key", "id", F.col("community").alias("forum"), "timestamp")


# ---- batch tagging and the tag store ------------------------------------------

def batch_retag(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Re-tag the whole message log in one batch, overwriting the analysis table
    partition by partition of event date; rejects go to a quarantine folder."""
    out = out or run_dir(spark, "batch_retag")
    classified = stored(M.classify(tables.messages(spark, data_dir)), "batch_retag")
    rows = ST.tagged_rows(classified, TG.tagger(spark, data_dir)).withColumn(
        "event_date", timefmt.utc_date_of(F.col("timestamp")))
    (rows.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(f"{out}/analysis"))
    (classified.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    schema = T.StructType([*schemas.TAGGED.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out}/analysis")


def analysis_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Put the tagged message log into the tag store and scan the store back.

    ``store`` is the folder of the store's cells; by default a new one is made. A
    store that does not exist yet begins with the cells in ``data_dir``. It is an append-only
    cell table; new cells carry a newer version, and the scan resolves the
    newest cell per row key and field.
    """
    store = store or f"{run_dir(spark, 'analysis_store')}/cells"
    tables.cells(spark, data_dir).write.mode("ignore").parquet(store)
    current = spark.read.schema(schemas.ANALYSIS_CELLS).parquet(store)
    new_rows = TG.new_store_rows(spark, data_dir, current)
    S.put(current, new_rows).select(*schemas.ANALYSIS_CELLS.names).write.mode("append").parquet(store)
    return S.cells_to_rows(spark.read.schema(schemas.ANALYSIS_CELLS).parquet(store))


# ---- report exports and serving -------------------------------------------------

def export_reports(spark: SparkSession, data_dir: str, out: str, show: bool = False) -> tuple[str, str]:
    """Export the result table and the category count table as ';'-separated text."""
    view = stored(RP.analysis_view(spark, data_dir), "report")
    results, counts = R.comment_results(view), R.category_counts(view)
    write_results, write_counts = f"{out}/results", f"{out}/counts"
    export.write_delimited(results, write_results)
    export.write_delimited(R.ranked_counts(counts), write_counts)
    if show:
        R.result_preview(results).show(50, truncate=False)
        R.top_categories(counts).show(50, truncate=False)
    return write_results, write_counts


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both exports from the tag store; return the result export read back."""
    results, _ = export_reports(spark, data_dir, run_dir(spark, "analysis_report"))
    return export.read_delimited(spark, results, schemas.RESULT)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'csv_roundtrip')}/results"
    export.write_delimited(RP.comment_results(spark, data_dir), path)
    return export.read_delimited(spark, path, schemas.RESULT)


def serving_location(spark: SparkSession, table: str) -> str:
    """The one folder of a serving table, the same for every run."""
    return f"{checkpoint_root(spark).rstrip('/')}/commentlens/serving/{table}"


def jdbc_refresh(spark: SparkSession, data_dir: str, jdbc_url: str | None = None) -> DataFrame:
    """Replace the serving count table's rows with the category counts, keeping the
    table's definition, and read it back."""
    table = "serving_category_counts"
    counts = RP.category_counts(spark, data_dir)
    for _ in range(2):
        out = export.refresh_serving_table(spark, counts, table, schemas.SERVING_COUNT,
                                           location=serving_location(spark, table), jdbc_url=jdbc_url)
    return out


def serving_refresh(spark: SparkSession, data_dir: str, jdbc_url: str | None = None) -> DataFrame:
    """Load both exports into the serving tables by field position, twice; the
    second load replaces the first."""
    base = run_dir(spark, "serving_refresh")
    results_path, counts_path = export_reports(spark, data_dir, f"{base}/exports")
    for _ in range(2):
        served = export.refresh_serving_table(
            spark, export.read_delimited(spark, results_path, schemas.RESULT), "serving_results",
            schemas.RESULT, location=serving_location(spark, "serving_results"), jdbc_url=jdbc_url)
        export.refresh_serving_table(
            spark, export.read_delimited(spark, counts_path, schemas.COUNT), "serving_counts",
            schemas.SERVING_COUNT, location=serving_location(spark, "serving_counts"), jdbc_url=jdbc_url)
    return served


# ---- topic publishing ---------------------------------------------------------

def message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode projected feed comments as keyed JSON messages, write them to the topic
    folder and decode them back with the fixed schema."""
    path = f"{run_dir(spark, 'message_roundtrip')}/topic"
    topic.write(topic.encode(FD.comment_project(tables.feed(spark, data_dir))), path)
    return topic.decode(topic.read(spark, path))


def topic_ingest(spark: SparkSession, data_dir: str, name: str = "forum-comments", out: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every record of the topic ``name`` once in a message log, unchanged.

    The topic is read as a stream; running again with the same ``out`` continues
    after the last landed record.
    """
    out = out or run_dir(spark, "topic_ingest")
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    records = topic.subscribe(spark, name, "parquet", tables.table_path(data_dir, "messages"), options)
    query = (records.writeStream.format("parquet").option("path", f"{out}/messages")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(records.schema).parquet(f"{out}/messages")


def feed_to_topic(spark: SparkSession, data_dir: str, since: float = FD.COLLECTION_START) -> DataFrame:
    """Publish new comments of watched forums as keyed messages; return what was written."""
    path = f"{run_dir(spark, 'feed_to_topic')}/topic"
    msgs = SF.publishable(tables.feed(spark, data_dir), tables.forums(spark, data_dir), since)
    topic.write(msgs.withColumnRenamed("message_key", "key"), path)
    return (spark.read.schema(msgs.withColumnRenamed("message_key", "key").schema).parquet(path)
            .withColumnRenamed("key", "message_key"))


# ---- incremental count table ----------------------------------------------------

def merge_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch's category counts into the stored count table."""
    both = stored.unionByName(batch)
    return both.groupBy("category").agg(F.sum("match_count").alias("match_count"))


def count_table_merge(spark: SparkSession, data_dir: str,
                      split_at: str = "2026-05-11 00:00:00") -> DataFrame:
    """Counts of messages published before ``split_at`` are stored first; the rest
    are merged in as a new batch."""
    base = run_dir(spark, "count_table_merge")
    msgs = tables.messages(spark, data_dir)
    cut = F.unix_micros("published_at") < F.unix_micros(F.to_timestamp(F.lit(split_at)))
    tg = TG.tagger(spark, data_dir)

    def counts(part: DataFrame) -> DataFrame:
        tagged = TG.tag_accepted(M.accepted(part), tg)
        return (TG.explode_matches(tagged).groupBy("category")
                .agg(F.count(F.lit(1)).alias("match_count")))

    counts(msgs.where(cut)).write.parquet(f"{base}/v1")
    stored = spark.read.schema("category string, match_count long").parquet(f"{base}/v1")
    merge_counts(stored, counts(msgs.where(~cut))).write.parquet(f"{base}/v2")
    return spark.read.schema("category string, match_count long").parquet(f"{base}/v2")
