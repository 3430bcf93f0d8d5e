"""SentencePiece encoding (unigram Viterbi) and decoding. Neither requires a shuffle.

Texts are not normalized, and out-of-vocabulary characters fall back to byte pieces, so the round
trip is lossless.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.batches import byte_view, map_column_batches, sanitize_utf8
from ledgerlens.llm.lattice import Lattice
from ledgerlens.llm.vocabulary import Vocabulary

# Larger batches contain more repeated words, and each distinct word is encoded once per batch.
BATCH_BYTES = 2**21


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    words = vocabulary.split(texts)
    encoded = (
        Lattice(vocabulary, words.distinct)
        .best_paths(vocabulary.scores)
        .take(words.numbers)
    )
    offsets = encoded.offsets.take(words.offsets)
    return pa.ListArray.from_arrays(offsets, encoded.values, mask=texts.is_null())


def decode_batch(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, offsets = byte_view(vocabulary.surfaces.take(ids))
    bounds = offsets[
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ]
    prefix = " " if vocabulary.adds_leading_space else ""
    texts = [
        str(data[a:b], "utf-8", "replace").removeprefix(prefix)
        for a, b in pairwise(bounds)
    ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as the token ids of the segmentation with the highest total log score.

    Empty text returns an empty array and null returns null. Invalid UTF-8 is treated as U+FFFD.
    """
    encode_fn = partial(encode_batch, vocabulary)
    return map_column_batches(sanitize_utf8(text), encode_fn, "array<int>", BATCH_BYTES)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, replacing whitespace markers with spaces. Null returns null.

    Control ids are skipped, null and unknown ids decode to U+2047, and invalid bytes to U+FFFD.
    """
    return map_column_batches(token_ids, partial(decode_batch, vocabulary), "string")


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding reproduces the text. Rows are processed independently, so null
    and duplicate ids pass through. Null text is treated as empty and has no tokens.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        token_ids = encode_batch(vocabulary, texts)
        is_lossless = pc.equal(decode_batch(vocabulary, token_ids), texts)
        return pa.StructArray.from_arrays(
            [token_ids, is_lossless], ["token_ids", "round_trip"]
        )

    return_type = "struct<token_ids: array<int>, round_trip: boolean>"
    tokens = map_column_batches(
        sanitize_utf8(), encode_and_verify, return_type, BATCH_BYTES
    )
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        "tokens.token_ids",
        F.size("tokens.token_ids").cast("bigint").alias("n_tokens"),
        "tokens.round_trip",
    )
