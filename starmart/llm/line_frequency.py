"""Quality rules based on the per-host document frequency of lines. Uses no Python UDFs.

Boilerplate such as menus, cookie notices and footers repeats across a site's pages. These lines are
removed, and documents with too little remaining content are rejected. Counting shuffles only
hashes. Texts go through a single join, and only if the caller selects them downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.frames import unique_column_name, with_column_evaluated_once
from starmart.llm.text_statistics import index_range, with_text_statistics, split_words
from starmart.operators.joins import join_dimension
from starmart.runtime import Scratch, materialize


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents."""

    # Remove a line found in more than this many of a host's documents, regardless of host size.
    max_documents: int = 10
    # If set, keep a line found in at most this percentage of a host's documents, regardless of count.
    max_host_percent: float | None = None
    # A document with removed lines is ``depleted`` if its remaining words fall below either minimum.
    min_words_left: int = 20
    min_percent_left: int = 50
    # The base rules apply to the original text, before line removal.
    min_words: int = 50
    max_repeat_percent: int = 50


def normalise_line(words: Column) -> Column:
    """Join a line's words with single spaces, replace each run of digits with 0, and lowercase."""
    return lower(regexp_replace(concat_ws(" ", words), "[0-9]+", "0"))


def _document_key(key: str, text: str, host: str) -> Column:
    """Build a null-safe join key from hashes of the id, text and host."""
    return struct(xxhash64(key, host).alias("origin"), xxhash64(text).alias("content"))


def _hash_lines(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Return one narrow row per line that contains a word. The line hash includes the host."""
    exploded = docs.select(
        _document_key(key, text, host).alias("document"),
        xxhash64(host).alias("host"),
        split(text, "\n").alias("lines"),
    ).select("document", "host", posexplode_outer("lines").alias("position", "text"))
    tokenised = with_column_evaluated_once(exploded, "words", split_words(col("text")))
    return tokenised.filter(size("words") > 0).select(
        "document",
        "host",
        "position",
        xxhash64("host", normalise_line(col("words"))).alias("line"),
        size("words").alias("words"),
    )


def _find_frequent_lines(
    lines: DataFrame, thresholds: LineThresholds, scratch: Scratch
) -> DataFrame:
    """The ``line`` hashes above the limits. Both counts collapse hot keys before they shuffle."""
    document_count = count_distinct("document")
    frequent_lines = scratch.store(
        lines.groupBy("host", "line")
        .agg(document_count.alias("documents"))
        .filter(col("documents") > thresholds.max_documents)
    )
    if thresholds.max_host_percent is None:
        return frequent_lines.select("line")
    host_counts = lines.groupBy("host").agg(document_count.alias("host_documents"))
    return (
        join_dimension(
            frequent_lines, scratch.store(host_counts), "host", spread_by="line"
        )
        .filter(
            100 * col("documents") > thresholds.max_host_percent * col("host_documents")
        )
        .select("line")
    )


def _find_lines_to_remove(
    docs: DataFrame, key: str, text: str, host: str, thresholds: LineThresholds
) -> DataFrame:
    """Return the positions and word counts of the boilerplate lines in each affected document."""
    with Scratch(docs.sparkSession, "lines") as scratch:
        lines = scratch.store(_hash_lines(docs, key, text, host))
        frequent_lines = _find_frequent_lines(lines, thresholds, scratch)
        boilerplate = join_dimension(
            lines, frequent_lines, "line", spread_by=spark_partition_id(), how="inner"
        )
        # collect_set bounds the array by one text's line count, however many duplicate rows exist.
        per_document = boilerplate.groupBy("document").agg(
            collect_set(struct("position", "words")).alias("removed")
        )
        return materialize(per_document, "removed-lines")


def _remove_lines(text: Column, removed_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(index_range(size(lines)), removed_positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    clean_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(removed_positions.isNull(), text).otherwise(clean_text)


def apply_line_rules(
    docs: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Evaluate every row, adding the counts from ``with_text_statistics`` and these columns.

    - ``clean_text``: the text without its host's frequent lines. Blank lines are always kept.
    - ``n_removed_lines``, ``n_removed_words``: the number of lines and words removed.
    - ``base_failed``: the original text is too short or too repetitive.
    - ``depleted``: too few words remain after line removal.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    A null text has no words, fails the base rules and stays null. Null hosts are grouped as one
    host. Rows with the same id, text and host (null-safe) count as one document, but all are
    returned. A line exactly at a threshold is kept. Existing columns with these names are replaced.
    """
    join_key_col = unique_column_name(docs, "document")
    removed_col = unique_column_name(docs, "removed")
    # Only exact duplicate rows share this join key, and Spark splits any partition that they skew.
    joined = (
        with_text_statistics(
            docs.withColumn(join_key_col, _document_key(key, text, host)), text
        )
        .join(
            _find_lines_to_remove(docs, key, text, host, thresholds).toDF(
                join_key_col, removed_col
            ),
            join_key_col,
            "left",
        )
        .drop(join_key_col)
    )
    zero = lit(0).cast("long")
    n_removed_words = aggregate(col(removed_col)["words"], zero, lambda acc, x: acc + x)
    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    too_few_words = (n_remaining < thresholds.min_words_left) | (
        100 * n_remaining < thresholds.min_percent_left * n_words
    )
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    result = (
        joined.withColumn(
            "clean_text", _remove_lines(col(text), col(removed_col)["position"])
        )
        .withColumn("n_removed_lines", coalesce(array_size(removed_col), zero))
        .withColumn("n_removed_words", coalesce(n_removed_words, zero))
        .withColumn("base_failed", (n_words < thresholds.min_words) | too_repetitive)
        .withColumn("depleted", (col("n_removed_lines") > 0) & too_few_words)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )
    return result.drop(removed_col)
