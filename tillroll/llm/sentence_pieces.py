"""Encode documents to SentencePiece token ids and decode them back, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.columns import with_struct_fields
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.prefix_table import PieceDecoder, PieceEncoder


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding `token_ids` (including BOS and EOS) and `n_tokens`.

    The ids are an array or, if `packed`, little-endian int32 bytes, the format that training data
    loaders read. `round_trip` also adds `decoded`, the text that the ids decode to.

    Null and empty texts produce only BOS and EOS. Each row is encoded independently, including
    duplicates. Existing columns with the output names are replaced; all others pass through.
    """
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    codec_cache: list[PieceEncoder | PieceDecoder] = []

    def encode(texts: pa.Array) -> Iterator[tuple]:
        # Initialize once per task so that the encoder's word cache is reused across batches.
        if not codec_cache:
            codec_cache.extend([PieceEncoder(model), PieceDecoder(model)])
        encoder, decoder = codec_cache
        for packed_ids in map(encoder.encode, texts.to_pylist()):
            ids = np.frombuffer(packed_ids, "<i4")
            row = packed_ids if packed else ids, len(ids)
            yield (*row, decoder.decode(ids)) if round_trip else row

    return with_struct_fields(
        docs,
        map_texts(
            text_col, f"{schema}, decoded string" if round_trip else schema, encode
        ),
    )


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, given as an array or packed bytes, adding or replacing `decoded`.

    Null, or an array of only nulls and control ids, decodes to an empty string. An id outside the
    vocabulary raises an error, since it means that the ids came from a different model.
    """

    def to_id_array(value: pa.Scalar) -> np.ndarray:
        if value.is_valid and isinstance(value, pa.ListScalar):
            return value.values.drop_null().to_numpy()
        return np.frombuffer(value.as_py() or b"", "<i4")

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for batch in batches:
            yield pa.array(
                [decoder.decode(to_id_array(value)) for value in batch], pa.string()
            )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))
