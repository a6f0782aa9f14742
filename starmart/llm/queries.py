"""Queries that run each corpus operator over a full table with production parameters.

The corpus directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Tokenizer files are read from the directory set in the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from starmart.layers.audit import utc_now
from starmart.llm.jaccard_join import jaccard_components
from starmart.llm.language import fit_language_model, identify_languages
from starmart.llm.line_frequency import apply_line_rules
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.packing import pack_pieces
from starmart.llm.piece_encoding import compile_piece_model, encode_pieces
from starmart.llm.quality import fit_quality_network, score_quality
from starmart.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets
from starmart.llm.token_pieces import tokenize_into_pieces
from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UNWANTED_WORDS,
    UrlRule,
    fit_url_model,
    has_unwanted_host,
    classify_urls,
)
from starmart.llm.url_words import with_url_words, compute_word_costs
from starmart.llm.warc_reader import (
    assemble_captures,
    metadata_field,
    read_warc,
    resolve_revisits,
)
from starmart.llm.warc_writer import write_warc
from starmart.runtime import materialize, create_scratch_folder, spread
from starmart.sources.snapshot import table_path

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(table_path(corpus_dir, table_name))


def _get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(spread(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each page's metadata with revisits resolved."""
    archive_dir = str(create_scratch_folder(spark, "warc") / "archives")
    write_warc(read_corpus_table(spark, corpus_dir, "pages"), archive_dir, utc_now())
    captures = resolve_revisits(
        assemble_captures(read_warc(spark, archive_dir, payloads=False)),
        metadata_field("page_id").cast("long").alias("page_id"),
        col("response.payload_bytes").alias("payload_bytes"),
        col("response.payload_digest").alias("payload_digest"),
        (size("requests") + size("metadata") + 1).alias("n_records"),
    )
    return captures.select(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
        "own.n_records",
    )


def line_frequency_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return document statistics and whether enough text remains without per-source boilerplate."""
    return apply_line_rules(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), 20)


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret counts and spans from a full scan with an empty ledger."""
    ledger = BlobLedger(spark, str(create_scratch_folder(spark, "ledger")))
    scanned = find_secrets(read_corpus_table(spark, corpus_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def sentencepiece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that it decodes to the original text."""
    transducer = compile_piece_model(_get_tokenizer_path("piece_bpe_32k.model"))
    docs = spread(read_corpus_table(spark, corpus_dir, "documents"))
    return encode_pieces(docs, transducer, verify=True).select(
        "doc_id", array_size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence id, offset and token id checksum of each document piece."""
    pieces = tokenize_into_pieces(
        spread(docs),
        _get_tokenizer_path("byte_bpe_50k.json"),
        capacity=SEQUENCE_LENGTH,
        end_id=END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences."""
    return build_packing_plan(read_corpus_table(spark, corpus_dir, "documents"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    labels = read_corpus_table(spark, corpus_dir, "labels")
    network = fit_quality_network(docs, labels.filter(~_in_fold(0, 5)))
    return score_quality(spread(docs), network).select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 0.9 Jaccard threshold on three-word shingles."""
    docs = spread(read_corpus_table(spark, corpus_dir, "documents"))
    return jaccard_components(docs, shingle_words=3, similarity=0.9)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Word frequencies are computed from the text of all pages. The URLs are unlabelled, so hosts
    containing any of the ``UNWANTED_WORDS`` provide weak labels for training.
    """
    pages = read_corpus_table(spark, corpus_dir, "pages")
    word_costs = compute_word_costs(
        pages, regexp_replace("html", "<[^<>]*>", " "), UNWANTED_WORDS
    )
    urls = materialize(
        with_url_words(pages.select("page_id", "url"), word_costs), "urls"
    )
    return classify_urls(
        urls, fit_url_model(urls, has_unwanted_host()), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "block_score", "host_words")
