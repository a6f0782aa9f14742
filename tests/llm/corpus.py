"""Helpers for building test corpora. All languages and texts are synthetic."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.runtime import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo ni".split(),
    "bb": "schö ber ung ach keit pf zu ei".split(),
    "cc": "при ве то жи на сть ко мы".split(),
    "dd": "eau que oi tion lé vre ça ph".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "1 2 !?",
    "a\x00b \x00",
    "😀 日本語 İß\u00a0\u2028",
]


def table(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return literal_table(
        spark, [dict(zip(struct_type.names, row)) for row in data], struct_type
    ).coalesce(2)


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def prose(
    rng: random.Random, words: int, syllables: list[str] = SYLLABLES["aa"]
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(rng: random.Random, words: int, syllables: list[str] = SYLLABLES["aa"]) -> str:
    return "$$$ ".join(prose(rng, words, syllables).upper().split())


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"w{rng.randrange(30)}"][
            : rng.randint(0, 2)
        ]
        words = words or ["w"]
    return " ".join(words)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
