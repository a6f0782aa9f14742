"""Counts of words, symbols and repetition within one text, in built-in expressions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.frames import unique_column_name, with_column_evaluated_once

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

_POSITION_BITS = 31


def split_words(text: Column) -> Column:
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def index_range(count: Column) -> Column:
    """The numbers from 0 to below ``count``, which may be zero or negative."""
    count = greatest(count, lit(0))
    return F.slice(sequence(lit(0), count), 1, count)


def _drop_first(entries: Column, skipped: int) -> Column:
    return F.slice(entries, skipped + 1, size(entries))


def _adjacent_duplicates(
    ordered: Column, are_twins: Callable[[Column, Column], Column]
) -> Column:
    """The entries of a sorted array that are the twin of a neighbour; twice if of both."""

    def if_twins(one: Column, other: Column) -> Column:
        return when(are_twins(one, other), array(one, other)).otherwise(array())

    return flatten(zip_with(ordered, _drop_first(ordered, 1), if_twins))


def _with_repeated_word_count(docs: DataFrame, words: Column) -> DataFrame:
    """Add ``n_repeat_words`` by sorting each text's windows, without a shuffle.

    Sorting longs is far cheaper than sorting strings. So windows are first sorted as a hash with
    the position in its low bits, and only those that share a hash are then compared by their words.
    """

    def hash_and_position(window: Column, start: Column) -> Column:
        return shiftleft(xxhash64(window), _POSITION_BITS) + start

    def share_hash(one: Column, other: Column) -> Column:
        return shiftright(one, _POSITION_BITS) == shiftright(other, _POSITION_BITS)

    def words_and_position(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        window = concat_ws(" ", *[words[start + step] for step in range(REPEAT_WINDOW)])
        return struct(window.alias("window"), start.alias("start"))

    steps = [
        unique_column_name(docs, name)
        for name in ("hashed", "by_hash", "by_words", "starts")
    ]
    hashed, by_hash, by_words, starts = steps
    # The last windows are incomplete. Each has another number of words, so none has a twin.
    windows = arrays_zip(*[_drop_first(words, step) for step in range(REPEAT_WINDOW)])
    docs = with_column_evaluated_once(
        docs, hashed, transform(windows, hash_and_position)
    )
    docs = with_column_evaluated_once(docs, by_hash, sort_array(hashed))
    suspects = array_distinct(_adjacent_duplicates(col(by_hash), share_hash))
    docs = with_column_evaluated_once(
        docs, by_words, sort_array(transform(suspects, words_and_position))
    )
    repeats = _adjacent_duplicates(
        col(by_words), lambda one, other: one["window"] == other["window"]
    )
    docs = with_column_evaluated_once(docs, starts, sort_array(repeats["start"]))
    # A window adds the words that the one before it does not cover; least() skips the first's null.
    added = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    total = aggregate(added, lit(0).cast("long"), lambda so_far, more: so_far + more)
    return docs.withColumn("n_repeat_words", total).drop(*steps)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add five counts over the whole text; all are 0 if it is null or empty.

    - ``n_words``: runs of anything but ASCII white space, and ``word_chars``: their code points.
    - ``n_symbols``: characters of ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in any three-word window that the text has more than once.

    Columns of those names are replaced, and all others kept.
    """
    body = coalesce(col(text), lit(""))
    words = unique_column_name(docs, "words")
    lines = unique_column_name(docs, "lines")
    worded_lines = F.filter(split(body, "\n"), lambda line: line.rlike(WORD_PATTERN))
    docs = with_column_evaluated_once(docs, words, split_words(body))
    docs = with_column_evaluated_once(docs, lines, worded_lines)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(body, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    docs = docs.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return _with_repeated_word_count(docs, col(words)).drop(words, lines)
