"""Jobs that watch and repair the tagger and its store, and the whole product in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens import schemas
from commentlens.functions import timefmt
from commentlens.operators import feed as FD
from commentlens.operators import lag
from commentlens.operators import messages as M
from commentlens.operators import store as S
from commentlens.plans import feed as FP
from commentlens.plans import tagging as TG
from commentlens.session import run_dir, stored
from commentlens.sources import snapshots, tables, topic
from commentlens.streaming import feed as SF
from commentlens.streaming import sessions as SS
from commentlens.streaming import tagging as ST


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag.consumer_lag(tables.messages(spark, data_dir), tables.commits(spark, data_dir))


def store_recovery(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Append comments that a restart overwrote to the tag store under fresh row keys; return them.

    ``store`` is the folder of the store's cells; a new one begins with the cells in ``data_dir``. What is
    there stays as it is. On a repaired store the job finds nothing.
    """
    store = store or f"{run_dir(spark, 'store_recovery')}/cells"
    tables.cells(spark, data_dir).write.mode("ignore").parquet(store)
    cells = spark.read.schema(schemas.ANALYSIS_CELLS).parquet(store)
    lost = stored(S.lost_rows(cells), "store_recovery")
    S.put(cells, lost).select(*schemas.ANALYSIS_CELLS.names).write.mode("append").parquet(store)
    return lost


def stream_author_sessions(spark: SparkSession, data_dir: str, gap: float = 1800.0, lateness: float = 86400.0,
                           out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sessions of the live stream next to those of the batch job over the whole feed.

    A side is null where it has no session with that author and start. With the same ``out`` a later run
    continues where the stream stopped.
    """
    out = out or run_dir(spark, "stream_author_sessions")
    SS.start_sessions(tables.read_table_stream(spark, data_dir, "api_comments", max_files_per_trigger), out,
                      f"{out}/_checkpoint", gap, lateness)
    side = lambda df, name: df.select(F.col("author").alias(f"{name}_author"), F.col("session_start").alias(f"{name}_start"),
                                      F.col("session_end").alias(f"{name}_end"), F.col("comment_count").alias(f"{name}_count"))
    live, batch = side(SS.read_sessions(spark, out), "stream"), side(FP.author_sessions(spark, data_dir, gap), "batch")
    same = (F.col("stream_author") == F.col("batch_author")) & (F.col("stream_start") == F.col("batch_start"))
    return live.join(batch, same, "full").select(
        F.coalesce("stream_author", "batch_author").alias("author"), F.coalesce("stream_start", "batch_start").alias("session_start"),
        "stream_end", "stream_count", "batch_end", "batch_count")


def refresh_dashboard(spark: SparkSession, data_dir: str, out: str, since: float = FD.COLLECTION_START) -> None:
    """Publish the feed's new comments of watched forums, tag and store them, and replace both panels below ``out``.

    Terms are looked for in the names of the published fields and in each text field. The topic's, the
    store's and the panels' earlier rows are replaced, so running again on one feed changes nothing.
    """
    published = SF.publishable(tables.feed(spark, data_dir), tables.forums(spark, data_dir), since)
    topic.write(published.select(F.col("message_key").alias("key"), "value"), f"{out}/topic")
    accepted = M.accepted(topic.read(spark, f"{out}/topic").withColumns(
        {"partition": F.lit(0), "offset": F.monotonically_increasing_id()}))
    # No term holds a comma, so none matches across two fields.
    text = F.concat_ws(",", *map(F.lit, schemas.COMMENT_FIELDS),
                       *[F.lower(f"comment.{f.name}") for f in schemas.COMMENT if f.dataType.simpleString() == "string"])
    rows = ST.analysis_row(TG.tagger(spark, data_dir).tag(accepted.withColumn("text", text), "text"))
    rows.write.mode("overwrite").parquet(f"{out}/analysis")
    matches = (spark.read.schema(schemas.TAGGED).parquet(f"{out}/analysis").where("comment_id != '' AND username != ''")
               .select("timestamp", F.explode(F.arrays_zip("categories", "keywords")).alias("m")))
    count = F.count(F.lit(1)).alias("comment_count")
    snapshots.replace(spark, f"{out}/panels", {
        "trend": matches.groupBy(timefmt.minute_of(F.col("timestamp")).alias("time"), F.col("m.keywords").alias("label")).agg(count),
        "distribution": matches.groupBy(F.col("m.categories").alias("label")).agg(count)})


def feed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dashboard panels after a run of the whole product on the raw feed."""
    out = run_dir(spark, "feed_dashboard")
    refresh_dashboard(spark, data_dir, out)
    trend, distribution = (snapshots.read(spark, f"{out}/panels", name) for name in ("trend", "distribution"))
    return (trend.select(F.lit("trend").alias("panel"), "time", "label", "comment_count")
            .unionByName(distribution.select(F.lit("distribution").alias("panel"), F.lit(None).cast("timestamp").alias("time"),
                                             "label", "comment_count")))
