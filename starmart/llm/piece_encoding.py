"""Shuffle-free SentencePiece encoding and decoding of DataFrames, using ``piece_transducer``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    flatten_lists,
    iter_batch_ranges,
)
from starmart.llm.frames import TEXT_BATCH_BYTES, sanitize_utf8, with_text_columns
from starmart.llm.piece_model import load_piece_model
from starmart.llm.piece_transducer import PieceTransducer
from starmart.llm.word_cache import MAX_BATCH_BYTES


def compile_piece_model(path: str) -> PieceTransducer:
    """Compile a SentencePiece model file into a transducer.

    The transducer (a few megabytes) is shipped with tasks, so executors do not need the file.
    """
    return PieceTransducer(load_piece_model(path))


def _decode(transducer: PieceTransducer, id_lists: pa.Array) -> pa.Array:
    texts = [pa.array([], pa.string())]
    for start, stop in iter_batch_ranges(
        flatten_lists(id_lists)[1], TEXT_BATCH_BYTES // 4
    ):
        ids, offsets = flatten_lists(id_lists[start:stop])
        is_valid = (ids >= 0) & (ids < len(transducer.is_normal))
        if not is_valid.all():
            ids = ids[is_valid]
            offsets = sizes_to_offsets(is_valid)[offsets]
        texts.append(transducer.decode(ids.astype(np.intp), offsets))
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(texts), None)


def encode_pieces(
    docs: DataFrame,
    transducer: PieceTransducer,
    *,
    text: str = "text",
    verify: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full text: null for null text, an empty array for empty text.

    With ``verify``, also decode the ids and add a ``round_trip`` flag indicating whether the result
    matches the input. The flag is false when normalisation changes the text, for example when it
    contains the space marker U+2581.

    Ties between shortest paths are broken in favour of the longer final piece. All rows are
    preserved, including duplicates. Existing columns with the output names are overwritten.
    """

    def encode(texts: pa.Array) -> list:
        ids, offsets = transducer.encode(texts)
        id_lists = to_list_array(ids, offsets, nulls=texts.is_null())
        if not verify:
            return [id_lists]
        return [
            id_lists,
            pc.equal(_decode(transducer, id_lists), texts).fill_null(True),
        ]

    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_text_columns(
        docs, sanitize_utf8(text), encode, schema, MAX_BATCH_BYTES // 4
    )


def decode_pieces(
    df: DataFrame, transducer: PieceTransducer, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode ``ids`` into the ``text`` column, overwriting it if present.

    A null array decodes to null. Control, null and out-of-vocabulary ids are skipped. Fallback
    bytes that are not valid UTF-8 become U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(transducer, id_lists)

    return df.withColumn(text, decode(ids))
