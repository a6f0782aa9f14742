"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve their input columns, regardless of name, so ``run`` can checkpoint each result and
pass it to the next stage. Every stage handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.language import (
    LETTER_PATTERN,
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from starmart.llm.quality import fit_quality_network, score_quality
from starmart.llm.queries import build_packing_plan, read_corpus_table
from starmart.llm.secret_scan import BlobLedger, find_secrets, redacted
from starmart.runtime import Scratch, create_scratch_folder, spread


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest each row in a ``document`` struct to avoid column name collisions."""
    return docs.select("text", struct("*").alias("document"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on ``lang``. If no document is labeled, only documents with null text or
    no letters are dropped.
    """
    model = fit_language_model(docs)
    predictions = identify_languages(_nest_documents(spread(docs)), model)
    is_identified = (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    keep_condition = (
        is_identified if model.languages else col("text").rlike(LETTER_PATTERN)
    )
    return predictions.filter(keep_condition).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Without labels, keep all."""
    network = fit_quality_network(docs, read_corpus_table(spark, sf_dir, "labels"))
    predictions = score_quality(_nest_documents(spread(docs)), network)
    return predictions.filter(col("predicted") == 1).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Documents are linked at 80% Jaccard similarity over five-word shingles.
    """
    return drop_near_duplicates(spread(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars`` for redacted documents."""
    scanned = find_secrets(
        _nest_documents(docs),
        BlobLedger(spark, str(create_scratch_folder(spark, "ledger"))),
    )
    cleaned = scanned.withColumn(
        "text", redacted(col("document.text"), col("findings"))
    )
    n_chars = when(size("findings") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(document.alias("document")).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result in the shared checkpoint folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs
