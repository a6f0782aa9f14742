"""Incremental secret scanning backed by a ledger of content-addressed blobs.

Each file version is identified by the SHA-256 of its text, its *blob* hash. The ledger records the
rule versions each blob has been scanned with and the match offsets, never the secrets themselves.
Each run scans only the distinct (blob, rule version) pairs missing from the ledger, then joins the
findings back to every path with that blob. Editing a rule triggers a rescan for that rule only.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from starmart.llm.frames import (
    shuffle_cleanup,
    sanitize_utf8,
    unique_column_name,
    with_lookup,
)
from starmart.operators.joins import prefilter_for_join
from starmart.runtime import Scratch, materialize
from starmart.sources.filesystem import Location
from starmart.sources.tables import BatchTable

FINDINGS_SCHEMA = "array<struct<kind string, start long, end long>>"
_LEDGER_SCHEMA = "blob binary, rules array<long>, hits array<struct<rule long, start long, end long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule that reports ``group`` for each leftmost, non-overlapping ``pattern`` match.

    Matches whose ``value_group`` is shorter than ``min_length`` are dropped. The pattern must be
    compatible with both RE2, which prefilters the texts, and Python's ``re``, which extracts spans.
    """

    kind: str
    pattern: str
    group: int = 0
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule is edited."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [
            match.span(self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if len(match[self.value_group]) >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:(?:[^-]|-[^-])*-----END [A-Z ]*PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})+)",
    ),
    SecretRule(
        "prefixed", r"\b(?:gh[opsur]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("bearer", r"(?i)\bbearer +([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^/:@\s]+:([^/@\s]+)@", group=1),
)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rules`` and return the new ledger rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit_type = pa.struct([(name, pa.int64()) for name in ("rule", "start", "end")])
        for batch in batches:
            texts, pending_rules = batch["text"], batch["rules"]
            parent_rows = pc.list_parent_indices(pending_rules).to_numpy()
            hits = [[] for _ in texts]
            for rule in rules:
                rows = parent_rows[pending_rules.flatten().to_numpy() == rule.version]
                pending_texts = texts if len(rows) == len(texts) else texts.take(rows)
                for row in rows[
                    np.asarray(pc.match_substring_regex(pending_texts, rule.pattern))
                ]:
                    hits[row] += [
                        (rule.version, *span) for span in rule.spans(texts[row].as_py())
                    ]
            hits_array = pa.array(hits, pa.list_(hit_type))
            yield pa.record_batch(
                {"blob": batch["blob"], "rules": pending_rules, "hits": hits_array}
            )

    return blobs.mapInArrow(scan, _LEDGER_SCHEMA)


def content_hash(text: Column | str) -> Column:
    """Return the binary SHA-256 of a text column, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<long>")


class BlobLedger:
    """Record of completed scans, stored in a shared directory. Updates are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            Location(spark, path), StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def unseen(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that still need scanning, each with its pending rule versions.

        ``blobs`` must already be deduplicated.
        """
        applied_rules = flatten(collect_list("rules")).alias("met")
        scanned = self.table.read().groupBy("blob").agg(applied_rules)
        pending_rules = array_except(_rule_versions(rules), coalesce("met", array()))
        pending = blobs.join(scanned, "blob", "left").select(
            "blob", pending_rules.alias("rules")
        )
        return pending.filter(size("rules") > 0)

    def update(
        self, docs: DataFrame, rules: Sequence[SecretRule], text: str = "text"
    ) -> None:
        """Scan and record new (blob, rule version) pairs, skipping the write if there are none.

        Texts are deduplicated map-side before the shuffle. When few blobs are new, as in most
        nightly runs, previously scanned texts are not shuffled at all.
        """
        spark = docs.sparkSession
        clean_text = coalesce(sanitize_utf8(text), lit(""))
        hashed = docs.select(content_hash(text).alias("blob"), clean_text.alias("text"))
        with Scratch(spark, "unseen-blobs") as scratch, shuffle_cleanup(spark):
            pending = scratch.store(
                self.unseen(hashed.select("blob").distinct(), rules)
            )
            if not pending.isEmpty():
                texts = prefilter_for_join(hashed, pending, "blob").dropDuplicates(
                    ["blob"]
                )
                self.table.append(
                    "scan", _scan_blobs(texts.join(pending, "blob"), rules)
                )

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the ``findings`` of these exact rule versions for each ``blob`` that has any."""
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        rule_position = array_position(_rule_versions(rules), col("rule")).cast("int")

        def to_finding(hit: Column) -> Column:
            return struct(element_at(kinds, hit["place"]), hit["start"], hit["end"])

        sorted_hits = sort_array(collect_set(struct("start", "place", "end")))
        return (
            self.table.read()
            .select("blob", inline("hits"))
            .withColumn("place", rule_position)
            .filter(col("place") > 0)
            .groupBy("blob")
            .agg(
                transform(sorted_hits, to_finding)
                .cast(FINDINGS_SCHEMA)
                .alias("findings")
            )
        )


def find_secrets(
    docs: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = RULES,
    *,
    text: str = "text",
) -> DataFrame:
    """Update the ledger and add a ``findings`` column locating secrets in each row's full text.

    Each finding has a ``kind``, plus ``start`` and exclusive ``end`` offsets in code points.
    Findings are sorted by start, then by position in ``rules``, and those from different rules may
    overlap. Null and empty texts have no findings. Only the text is used, so duplicate rows and
    nulls in other columns are allowed. All rows and columns are preserved, except that an existing
    ``findings`` column is overwritten.
    """
    rules = list(dict.fromkeys(rules))
    ledger.update(docs, rules, text)
    blob_findings = materialize(ledger.findings(rules), "findings")
    lookup_col = unique_column_name(docs, "found")
    joined = with_lookup(docs, lookup_col, content_hash(text), blob_findings)
    return joined.withColumn(
        "findings", coalesce(lookup_col, array().cast(FINDINGS_SCHEMA))
    ).drop(lookup_col)


def redacted(text: Column, findings: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace findings in the text with ``placeholder``, merging overlapping or adjacent spans."""

    def redact_spans(original: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] > cursor or not parts:
                parts += [original[cursor : span["start"]], placeholder]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [redact_spans(*pair) if pair[1] else None for pair in pairs], pa.string()
        )

    return coalesce(
        redact(when(size(findings) > 0, sanitize_utf8(text)), findings), text
    )
