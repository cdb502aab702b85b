"""The tag store: analysis rows, their row keys, and the versioned-cell layout.

The store keeps each analysis row as five string cells in two families. Cells
are written with put semantics (a newer version of the same row key, family and
qualifier wins), so the store is an append-only cell table resolved at read time
with one aggregation keyed by row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions import lists as L
from commentlens.functions import timefmt
from commentlens.operators import sequence
from commentlens.session import stored

KEY_FAMILY = "key_family"
COMMENT_FAMILY = "comment_family"
# Field name -> (family, qualifier) of the cell that stores it.
FIELDS = {
    "key": (KEY_FAMILY, "key"),
    "user": (KEY_FAMILY, "user"),
    "timestamp": (KEY_FAMILY, "timestamp"),
    "comment_analysis": (COMMENT_FAMILY, "comment_analysis"),
    "keyword": (COMMENT_FAMILY, "keyword"),
}
ROW_FIELDS = ["key", "user", "timestamp", "comment_analysis", "keyword"]


def analysis_rows(tagged: DataFrame) -> DataFrame:
    """Tagged messages as stored analysis rows: message key, user, timestamp text and
    two aligned comma lists of the matches."""
    return tagged.select(
        "partition", "offset",
        F.col("key"),
        F.col("comment.author").alias("user"),
        timefmt.double_text(F.col("comment.timestamp")).alias("timestamp"),
        L.joined(F.col("matches"), "category").alias("comment_analysis"),
        L.joined(F.col("matches"), "keyword").alias("keyword"))


def max_row_key(cells: DataFrame) -> Column:
    """Scalar column: the largest all-digit row key in ``cells`` as a number, or 0."""
    digits = F.col("row_key").rlike("^[0-9]+$")
    return (cells.where(digits)
            .select(F.coalesce(F.max(F.col("row_key").try_cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")))
            .scalar())


def with_row_keys(rows: DataFrame, cells: DataFrame, block_size: int = sequence.BLOCK_SIZE) -> DataFrame:
    """Number ``rows`` (ordered by partition, offset) after the store's highest row key."""
    numbered = sequence.number_in_order(rows, max_row_key(cells), block_size)
    return numbered.withColumn("row_key", F.col("row_no").cast("string")).drop("row_no")


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """Spread each analysis row (with ``row_key``) over its five cells."""
    stack = ", ".join(f"'{fam}', '{qual}', `{name}`" for name, (fam, qual) in FIELDS.items())
    return rows.select("row_key", F.expr(f"stack({len(FIELDS)}, {stack}) AS (family, qualifier, value)"))


def _field_of(family: Column, qualifier: Column) -> Column:
    fam, qual = F.lower(family), F.lower(qualifier)
    out = F.lit(None).cast("string")
    for name, (f, q) in FIELDS.items():
        out = F.when((fam == f) & (qual == q), F.lit(name)).otherwise(out)
    return out


def newest_cells(cells: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Version and value of the newest cell (ties: the larger value) of each known field, null if there is
    none; one row per combination of the columns ``by``."""
    tagged = cells.select(*by, _field_of(F.col("family"), F.col("qualifier")).alias("_f"),
                          F.struct(F.col("version"), F.col("value")).alias("_vv"))
    return tagged.groupBy(*by).agg(*(F.max(F.when(F.col("_f") == name, F.col("_vv"))).alias(name) for name in ROW_FIELDS))


def cells_to_rows(cells: DataFrame, by: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """One analysis row per row key (or other columns ``by``): for each known field the newest cell wins
    (ties: the larger value); a field without a cell is ''.

    Family and qualifier match ignoring case; unknown cells are ignored, but a
    row key with only unknown cells still gives a row. One aggregation keyed by
    row key, with partial aggregation before the shuffle.
    """
    return newest_cells(cells, by).select(*by, *(F.coalesce(F.col(name)["value"], F.lit("")).alias(name) for name in ROW_FIELDS))


def rows_of_comments(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """``row_key``, ``key``, ``user`` and number of ``cells`` of every stored row of the comments in ``keys``.

    ``keys`` has one column ``comment_key``, in lower case. Only the cells of rows that ever held one of
    these keys are put together.
    """
    held = cells.where(_field_of(F.col("family"), F.col("qualifier")) == "key").join(keys, F.lower("value") == F.col("comment_key"), "left_semi")
    own = stored(cells.join(held.select("row_key").distinct(), "row_key", "left_semi"), "store")
    sizes = own.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"))
    return (cells_to_rows(own).where("key != ''").join(keys, F.lower("key") == F.col("comment_key"), "left_semi")
            .join(sizes, "row_key").select("row_key", "key", "user", "cells"))


def lost_rows(cells: DataFrame) -> DataFrame:
    """Comments that no row of the store holds any more, since others were written over them.

    A write is all cells of one row key and version. Of each lost comment the newest complete write (with
    key and user) is given, with its ``old_row_key`` and ``version``; of equally new ones, that with the
    smaller row key. ``row_key`` numbers them by version and key after the store's highest row key.
    """
    writes = cells_to_rows(cells, ("row_key", "version")).where("key != '' AND user != ''")
    kept = cells_to_rows(cells).select("key").distinct()
    newest = F.min_by(F.struct("row_key", "version", *ROW_FIELDS), F.struct(-F.col("version"), "row_key"))
    lost = (writes.join(kept, "key", "left_anti").groupBy("key").agg(newest.alias("w"))
            .select("w.version", F.col("w.row_key").alias("old_row_key"), *[f"w.{f}" for f in ROW_FIELDS]))
    numbered = sequence.number_sorted(lost, ["version", "key"], max_row_key(cells))
    return numbered.select(F.col("row_no").cast("string").alias("row_key"), *ROW_FIELDS, "old_row_key", "version")


def tag_pairs(rows: DataFrame) -> DataFrame:
    """One row per re-paired (category, keyword) of each stored row."""
    return rows.select("row_key", F.posexplode(L.repair_pairs(F.col("comment_analysis"),
                                                              F.col("keyword"))).alias("_pos", "_p")
                       ).select("row_key", (F.col("_pos") + 1).cast("int").alias("pair_no"),
                                "_p.category", "_p.keyword")


def category_list(pairs: Column) -> Column:
    """The categories of re-paired lists, joined with ',': General if there are no pairs."""
    return F.when(F.size(pairs) == 0, F.lit("General")).otherwise(L.joined(pairs, "category"))


def analysis_view(rows: DataFrame) -> DataFrame:
    """Complete stored rows (key and user both non-empty) as five strings, lists
    re-paired, with General for rows without pairs."""
    pairs = L.repair_pairs(F.col("comment_analysis"), F.col("keyword"))
    complete = rows.where((F.col("key") != "") & (F.col("user") != ""))
    return complete.select(
        "row_key", "key", "user",
        category_list(pairs).alias("comment_analysis"),
        F.when(F.size(pairs) == 0, F.lit("")).otherwise(L.joined(pairs, "keyword")).alias("keyword"),
        "timestamp")


def summary_lines(rows: DataFrame) -> DataFrame:
    """A readable line per complete row: user|categories|keywords|timestamp, from the
    re-paired lists ('' for both lists when there are no pairs)."""
    pairs = L.repair_pairs(F.col("comment_analysis"), F.col("keyword"))
    complete = rows.where((F.col("key") != "") & (F.col("user") != ""))
    return complete.select("row_key", F.concat_ws(
        "|", "user", L.joined(pairs, "category"), L.joined(pairs, "keyword"), "timestamp").alias("line"))


def put(store_cells: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New cells for ``new_rows`` at a version newer than any stored cell.

    Appending them to the store and resolving with :func:`cells_to_rows` gives put
    semantics: each written cell replaces the one with the same row key, family
    and qualifier.
    """
    newest = store_cells.select(F.coalesce(F.max("version"), F.lit(0))).scalar()
    version = F.greatest(newest + 1, F.unix_millis(F.current_timestamp()))
    return rows_to_cells(new_rows).withColumn("version", version)
