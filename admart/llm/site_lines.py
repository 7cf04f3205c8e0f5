"""Remove a site's boilerplate: lines that recur on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.common import read_table, saved

SAMPLES = 8


def _hash_line(line: Column, long_line: int) -> Column:
    """A line's hash without white space around it; odd for long lines."""
    line = F.trim(line)
    return F.xxhash64(line).bitwiseAND(F.lit(-2).cast("long")) + (F.length(line) >= long_line).cast("long")


def drop_boilerplate_lines(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_ratio: float = 0.01,
                           min_pages: int = 5, long_line: int = 200, max_long_ratio: float = 0.001, min_variety: float = 0.2) -> DataFrame:
    """Drop lines that stand on more than ``max_ratio`` of their host's pages,
    and on ``min_pages`` of them at least.  For lines of ``long_line``
    characters, which hardly recur by chance, ``max_long_ratio`` holds.

    All rows and columns stay; ``text_col`` loses the lines, and ``n_lines``
    and ``n_dropped_lines`` are added (replacing columns of these names).
    White space around a line does not count, and blank lines always stay.
    Pages without a host are one host.

    Copied pages keep their text, for a near-duplicate search: equal pages
    count once, and a line stays if its pages are near copies of each other.
    That shows in word triples sampled from each page by their hash, which near
    copies share: beyond the first page's, less than ``min_variety`` are new.

    Only hashes are kept to find these lines, one row for each distinct page.
    Each page then gets the hashes of its own frequent lines; a page without any
    is passed on as it is.
    """
    pages = pages.drop("n_lines", "n_dropped_lines")
    keyed = pages.withColumn("__host", F.coalesce(F.col(host_col).cast("string"), F.lit(""))).withColumn("__page", F.xxhash64(text_col))
    # The words are split below the select that pairs them, so once for a text.
    triples = F.arrays_zip("words", F.expr("slice(words, 2, size(words))"), F.expr("slice(words, 3, size(words))"))
    line_hashes = F.transform(F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != ""), lambda line: _hash_line(line, long_line))
    distinct = saved(keyed.select("__host", "__page", F.array_distinct(line_hashes).alias("lines"), F.split(text_col, " ").alias("words"))
                     .select("__host", "__page", "lines", F.transform(triples, lambda triple: F.xxhash64(triple)).alias("triples"))
                     .select("__host", "__page", "lines", F.slice(F.sort_array(F.array_distinct("triples")), 1, SAMPLES).alias("samples"))
                     .dropDuplicates(["__host", "__page"]))
    lines = distinct.select("__host", "__page", F.explode("lines").alias("line"))
    totals = distinct.groupBy("__host").agg(F.count("*").alias("n_pages"))
    ratio = F.when(F.col("line") % 2 != 0, max_long_ratio).otherwise(max_ratio)
    common = (lines.groupBy("__host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
              .join(totals, "__host").where(F.col("n") > F.col("n_pages") * ratio).select("__host", "line", "n"))
    standing = saved(lines.join(common, ["__host", "line"]))
    first = F.sum("times") / F.col("n")
    varied = (standing.join(distinct.select("__host", "__page", F.explode("samples").alias("sample")), ["__host", "__page"])
              .groupBy("__host", "line", "n", "sample").agg(F.count("*").alias("times"))
              .groupBy("__host", "line", "n").agg((F.count("*") - first).alias("new"), (F.sum("times") - first).alias("all"))
              .where(F.col("new") >= F.col("all") * min_variety).select("__host", "line"))
    frequent = standing.join(varied, ["__host", "line"]).groupBy("__host", "__page").agg(F.collect_list("line").alias("__frequent"))
    split = F.split(text_col, "\n")
    kept = F.when(F.col("__frequent").isNotNull(), F.filter(
        split, lambda line: (F.trim(line) == "") | ~F.array_contains("__frequent", _hash_line(line, long_line))))
    # A page that many rows copy is one key; adaptive execution splits it.
    joined = keyed.join(frequent, ["__host", "__page"], "left").withColumn("__kept", kept)
    n_lines = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(split))
    out = {text_col: F.when(F.col("__kept").isNull(), F.col(text_col)).otherwise(F.array_join("__kept", "\n"))}
    return joined.select(*(out.get(c, F.col(f"`{c}`")).alias(c) for c in pages.columns), n_lines.alias("n_lines"),
                         F.when(F.col("__kept").isNull(), 0).otherwise(n_lines - F.size("__kept")).alias("n_dropped_lines"))


def clean_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate_lines(read_table(spark, folder, "documents")).select("doc_id", "source", "text", "n_lines", "n_dropped_lines")
