"""Streaming byte-level BPE encoding with bounded lookahead, and the matching decoder.

Token IDs match those of the ``tokenizers`` library without added special tokens. No shuffle is
needed, and apart from the row itself, task memory usage is independent of text length.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, size

from wearmart.llm.batches import map_rows
from wearmart.llm.bpe.transducers import TOKEN_DTYPE, Decoder, Encoder
from wearmart.llm.bpe.vocabulary import Vocabulary
from wearmart.llm.corpus import utf8_bytes

_CHUNK_SIZE = 1 << 14


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. All rows are kept, regardless of document ID."""
    encoded_df = docs_df.withColumn("token_ids", encode("text", vocabulary))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs; null or empty text produces an empty array.

    Special tokens that appear literally in the text are encoded with their own IDs.
    """
    return map_rows(
        partial(_encode, Encoder(vocabulary)),
        "array<int>",
        utf8_bytes(text),
        bulky=True,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, including special tokens; a null array produces an empty string.

    Null and unknown IDs are skipped. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    ids_or_empty = coalesce(token_ids, array().cast("array<int>"))
    return map_rows(partial(_decode, Decoder(vocabulary)), "string", ids_or_empty)


def summarize_round_trip(
    text: Column | str,
    vocabulary: Vocabulary,
    summarize: Callable[[np.ndarray, str], tuple],
    summary_type: str,
    bulky: bool = False,
) -> Column:
    """Apply ``summarize`` to a text's token IDs and their decoded text; null is treated as empty.

    Encoding and decoding run in one worker, which uses far less memory than chaining ``encode`` and
    ``decode``. Set ``bulky`` if the summary includes the token IDs.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def run_round_trip(data: bytes) -> tuple:
        ids = _encode(encoder, data)
        return summarize(ids, _decode(decoder, ids))

    return map_rows(run_round_trip, summary_type, utf8_bytes(text), bulky=bulky)


def _encode(encoder: Encoder, data: bytes) -> np.ndarray:
    text = data.decode(errors="replace")
    chunks = (
        text[start : start + _CHUNK_SIZE] for start in range(0, len(text), _CHUNK_SIZE)
    )
    return np.frombuffer(b"".join(encoder.run(chunks)), TOKEN_DTYPE)


def _decode(decoder: Decoder, ids: np.ndarray) -> str:
    return "".join(
        decoder.run(
            ids[start : start + _CHUNK_SIZE]
            for start in range(0, len(ids), _CHUNK_SIZE)
        )
    )
