"""Removes passages of lines that an earlier document, or an earlier place of the
same document, already holds.

Every three consecutive lines form a window. Equal windows are found over the
whole corpus; the first one in document order stays, and the lines that any
later one covers go. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import column, row_key, settled, whole_row

WINDOW = 3
# A line break counts when the next line has something in it, so that a line
# keeps the blank lines after it.
LINE_BREAK = r"\n(?=[^\n]*\S)"


def _windows(lines: Column) -> Column:
    """(position, hash) of every window."""
    def window(i: Column) -> Column:
        held = [F.get(lines, i + k) for k in range(WINDOW)]
        return F.struct(i.alias("at"), F.xxhash64(*held).alias("h1"), F.hash(*held).alias("h2"))

    return F.when(F.size(lines) >= WINDOW,
                  F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW), window))


def repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document repeats an earlier window: its ``key`` and the sorted
    positions ``starts`` of those windows, counted in lines from 0."""
    # Lines compare without outer white space.
    lines = F.transform(F.split(column(text_column), LINE_BREAK), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")))
    found = (docs.select(row_key(id_column, text_column).alias("key"), lines.alias("lines"))
             .select("key", F.inline(_windows(F.col("lines")))))
    place = F.struct("key", "at")
    # Written once: the join below can then split a window that very many documents share.
    first = settled(found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"))
    return (found.join(first, ["h1", "h2"]).where(place > F.col("first"))
            .groupBy("key").agg(F.array_sort(F.collect_set("at")).alias("starts")))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``n_lines``, ``n_removed`` and the
    remaining text as ``kept``.

    Documents are ordered by id, those without one last. Rows that repeat an id
    and its text are one document and share its result. Texts of fewer than three
    lines have no window and stay; a missing text stays missing. A text that lies
    in earlier ones altogether becomes empty. A run of one repeated line shrinks
    to the first.
    """
    starts = repeated_windows(docs, id_column, text_column).select(
        F.col("key.id").alias("id"), F.col("key.text_hash").alias("text_hash"), "starts")
    rows = docs.select(whole_row(docs).alias("row"), row_key(id_column, text_column).alias("key"),
                       column(text_column).alias("text"))
    joined = rows.join(starts, rows["key.id"].eqNullSafe(starts["id"])
                       & (rows["key.text_hash"] == starts["text_hash"]), "left")
    lines = F.split("text", LINE_BREAK)
    # Between two removed windows lie the lines from the end of one to the start of
    # the next; windows that overlap or touch leave none.
    bounds = F.concat(F.array(F.lit(-WINDOW)), F.col("starts"), F.array(F.size("lines")))
    between = F.transform(F.sequence(F.lit(1), F.size("bounds") - 1), lambda i: F.slice(
        F.col("lines"), F.get("bounds", i - 1) + WINDOW + 1,
        F.greatest(F.get("bounds", i) - F.get("bounds", i - 1) - WINDOW, F.lit(0))))
    cut = (joined.withColumn("lines", lines).withColumn("bounds", bounds)
           .withColumn("left", F.when(F.col("starts").isNull(), F.col("lines")).otherwise(F.flatten(between))))
    result = F.struct(F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                      F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("n_removed"),
                      F.when(F.col("starts").isNull(), F.col("text"))
                      .otherwise(F.array_join("left", "\n")).alias("kept"))
    # As a generated row the result is worked out once, however often a caller's
    # filters and columns refer to it.
    return cut.select("row", F.inline(F.array(result)))
