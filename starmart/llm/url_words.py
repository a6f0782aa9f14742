"""Word segmentation for letter runs in URL hosts and paths, such as "bestonlinecasino".

A unigram model assigns each word a cost from its corpus frequency, and the Viterbi algorithm finds
the minimum-cost segmentation. The vocabulary stays in a DataFrame, so it can be any size: each
distinct run is joined with the few words it contains and segmented once with built-in expressions.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from starmart.llm.frames import unique_column_name, with_lookup
from starmart.operators.joins import join_dimension
from starmart.runtime import Scratch, materialize

# A DNS label has at most 63 characters. Longer letter runs are split into chunks of that length.
LETTER_RUN_PATTERN = r"\p{L}{1,63}"
MAX_WORD_LENGTH = 24
# An out-of-vocabulary word has this base probability, divided by ten for each of its letters.
UNKNOWN_WORD_COST = -math.log(1e-7)
UNKNOWN_LETTER_COST = math.log(10)
LISTED_WORD_COST = -math.log(1e-4)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return coalesce(host, lit(""))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _extract_letter_runs(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(LETTER_RUN_PATTERN), 0)


def compute_word_costs(
    corpus: DataFrame, text: Column | str, listed_words: Collection[str] = ()
) -> DataFrame:
    """Compute the ``cost`` (negative log frequency) of every ``word`` in the corpus.

    ``listed_words`` are treated as common regardless of corpus frequency. Null texts are ignored.
    """
    words = corpus.select(explode_outer(_extract_letter_runs(text)).alias("word"))
    counts = words.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()
    listed_word_exprs = explode(lit(list(listed_words)).cast("array<string>")), lit(
        LISTED_WORD_COST
    )
    with Scratch(corpus.sparkSession, "word-counts") as scratch:
        counts = scratch.store(counts)
        (total,) = counts.agg(F.sum("count")).first()
        word_costs = (
            counts.select("word", log(lit(total) / col("count")).alias("cost"))
            .union(corpus.sparkSession.range(0, 1, 1, 1).select(*listed_word_exprs))
            .groupBy("word")
            .agg(F.min("cost").alias("cost"))
        )
        return materialize(word_costs, "word-costs")


def _viterbi_segment(letter_run: Column, cost_map: Column) -> Column:
    """Segment with Viterbi, where array entry ``i`` is the best split of the first ``i`` letters."""

    def append_best_split(best_splits: Column, end: Column) -> Column:
        def build_candidate(start: Column) -> Column:
            word = substr(letter_run, start + 1, end - start)
            unknown_cost = UNKNOWN_WORD_COST + UNKNOWN_LETTER_COST * (end - start)
            cost = best_splits[start]["cost"] + least(
                try_element_at(cost_map, word), unknown_cost
            )
            words = array_append(best_splits[start]["words"], word)
            return struct(cost.alias("cost"), words.alias("words"))

        return array_append(
            best_splits,
            array_min(transform(sequence(lit(0), end - 1), build_candidate)),
        )

    empty_split = struct(lit(0.0), array()).cast(
        "struct<cost double, words array<string>>"
    )
    splits = aggregate(
        sequence(lit(1), F.length(letter_run)), array(empty_split), append_best_split
    )
    return element_at(splits, -1)["words"]


def segment_letter_runs(letter_runs: DataFrame, word_costs: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into ``words``, breaking ties lexicographically."""

    def get_substrings_at(start: Column) -> Column:
        lengths = sequence(
            lit(1), least(lit(MAX_WORD_LENGTH), F.length("name") - start + 1)
        )
        return transform(lengths, lambda length: substr("name", start, length))

    substrings = flatten(
        transform(sequence(lit(1), F.length("name")), get_substrings_at)
    )
    candidates = letter_runs.select(
        "name", explode_outer(array_distinct(substrings)).alias("word")
    )
    cost_entry = when(col("cost").isNotNull(), struct("word", "cost"))
    return (
        join_dimension(candidates, word_costs, "word", spread_by="name")
        .groupBy("name")
        .agg(collect_list(cost_entry).alias("known"))
        .select("name", explode(array(map_from_entries("known"))).alias("costs"))
        .select("name", _viterbi_segment(col("name"), col("costs")).alias("words"))
    )


def with_url_words(
    df: DataFrame, word_costs: DataFrame, *, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path`` and their ordered word arrays, ``host_words`` and ``path_words``.

    A URL that is null or has no ``://`` gets an empty host and path and no words. URLs are never
    truncated. All rows are preserved, and existing columns with these four names are overwritten.
    """
    df = df.withColumns({"host": extract_host(url_col), "path": extract_path(url_col)})
    url_parts = df.select(explode(array("host", "path")).alias("text")).distinct()
    with Scratch(df.sparkSession, "url-names") as scratch:
        letter_runs = scratch.store(
            url_parts.select(
                md5("text").alias("part"), _extract_letter_runs("text").alias("names")
            ).select("part", posexplode("names").alias("position", "name"))
        )
        segmented = scratch.store(
            segment_letter_runs(
                scratch.store(letter_runs.select("name").distinct()), word_costs
            )
        )
        sorted_runs = sort_array(collect_list(struct("position", "words")))
        words_by_part = materialize(
            join_dimension(letter_runs, segmented, "name", spread_by="part")
            .groupBy("part")
            .agg(flatten(sorted_runs["words"]).alias("words")),
            "url-words",
        )
    lookup_col = unique_column_name(df, "found")
    for part in ("host", "path"):
        df = with_lookup(df, lookup_col, md5(part), words_by_part)
        df = df.withColumn(f"{part}_words", coalesce(lookup_col, array())).drop(
            lookup_col
        )
    return df
