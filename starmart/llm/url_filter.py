"""Allow or block URLs using explicit rules, falling back to naive Bayes over their words.

Input DataFrames must first be prepared with ``url_words.with_url_words``.
"""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    md5,
    size,
    tanh,
    when,
)

from starmart.llm.frames import unique_column_name, with_lookup
from starmart.operators.joins import join_dimension
from starmart.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Cap on a URL's total training weight, in words, so one long URL cannot dominate the model.
FULL_WEIGHT_WORDS = 32

# Words that mark a host as gambling, adult, pharmacy spam, advertising or abuse.
UNWANTED_WORDS = (
    *("casino", "poker", "roulette", "slots", "jackpot", "bets", "betting"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "spam", "warez", "malware", "phishing"),
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


class UrlModel(NamedTuple):
    """Multinomial naive Bayes model: prior log odds of blocking and a ``weight`` per ``word``."""

    prior: float
    weights: DataFrame


def has_unwanted_host(keywords: Collection[str] = UNWANTED_WORDS) -> Column:
    """Return a weak label for unlabelled URLs, from which a model can learn co-occurring words."""
    return arrays_overlap("host_words", lit(list(keywords)).cast("array<string>"))


def _url_words() -> Column:
    return concat("host_words", "path_words")


def fit_url_model(
    examples: DataFrame, label: Column, *, smoothing: float = 0.1
) -> UrlModel:
    """Fit naive Bayes on word counts. A true ``label`` means blocked; null labels are ignored.

    ``smoothing`` is split in proportion to class size, since an equal split would make every rare
    word evidence for the minority class. If either class has no words, all URLs get the prior.
    """
    labelled = examples.select(
        label.alias("blocked"), _url_words().alias("words")
    ).dropna()
    is_blocked = col("blocked")
    is_allowed = ~col("blocked")
    num_blocked_urls, num_allowed_urls = labelled.agg(
        count_if(is_blocked), count_if(is_allowed)
    ).first()
    sample_weight = FULL_WEIGHT_WORDS / greatest(size("words"), lit(FULL_WEIGHT_WORDS))
    word_counts = materialize(
        labelled.select(
            "blocked", sample_weight.alias("share"), explode("words").alias("word")
        )
        .groupBy("word")
        .agg(
            F.sum(col("share") * is_blocked.cast("int")).alias("bad"),
            F.sum(col("share") * is_allowed.cast("int")).alias("good"),
        ),
        "url-word-counts",
    )
    totals = word_counts.agg(F.sum("bad"), F.sum("good"), count("*"))
    num_blocked_words, num_allowed_words, vocab_size = totals.first()

    def compute_likelihood(count_col: str, class_total: int) -> Column:
        pseudocount = (
            2 * smoothing * class_total / (num_blocked_words + num_allowed_words)
        )
        return (col(count_col) + pseudocount) / (class_total + pseudocount * vocab_size)

    weight = lit(0.0)
    if num_blocked_words and num_allowed_words:
        weight = log(
            compute_likelihood("bad", num_blocked_words)
            / compute_likelihood("good", num_allowed_words)
        )
    prior = math.log((num_blocked_urls + 1) / (num_allowed_urls + 1))
    return UrlModel(prior, word_counts.select("word", weight.alias("weight")))


def classify_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add the longest matching ``rule`` (or null), the model's ``block_score`` and the ``verdict``.

    A matching rule determines the verdict, and block rules win ties on length. If no rule matches,
    a URL is blocked when its score exceeds 0.5. Out-of-vocabulary words are ignored, so a URL with
    no known words gets the prior. All rows are preserved, including duplicates, and existing
    columns with these three names are overwritten.
    """
    bag_key = md5(array_join(_url_words(), " "))
    word_bags = df.select(bag_key.alias("bag"), _url_words().alias("words")).distinct()
    words = word_bags.select("bag", explode("words").alias("word"))
    # Sum as decimals so that summation order cannot change a verdict.
    weight_sum = (
        F.sum(col("weight").cast("decimal(18,12)")).cast("double").alias("evidence")
    )
    weighted_words = join_dimension(
        words, model.weights, "word", spread_by="bag", how="inner"
    )
    evidence_col = unique_column_name(df, "evidence")
    df = with_lookup(
        df,
        evidence_col,
        bag_key,
        materialize(weighted_words.groupBy("bag").agg(weight_sum), "bags"),
    )

    log_odds = model.prior + coalesce(evidence_col, lit(0.0))
    model_verdict = when(log_odds > 0, BLOCK).otherwise(ALLOW)
    rules_by_priority = sorted(
        rules, key=lambda r: (-len(str(r)), r.verdict != BLOCK, str(r))
    )
    rule_matches = [
        (rule, rule.fits(col("host"), col("path"))) for rule in rules_by_priority
    ]
    no_rule = lit(None).cast("string")
    columns = {
        "rule": coalesce(
            *[when(is_match, str(rule)) for rule, is_match in rule_matches], no_rule
        ),
        "verdict": coalesce(
            *[when(is_match, rule.verdict) for rule, is_match in rule_matches],
            model_verdict,
        ),
        "block_score": (1 + tanh(log_odds / 2)) / 2,
    }
    return df.withColumns(columns).drop(evidence_col)
