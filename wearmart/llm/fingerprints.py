"""Lempel-Ziv phrase fingerprints that approximate compression-based text similarity.

Each text is parsed into the phrases an LZ78 compressor would add to its dictionary. Its
fingerprint is the bottom-k MinHash of that phrase set, and two fingerprints estimate the Jaccard
similarity of their sets (Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).
No shuffle is required.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from wearmart.llm.batches import split_batches, map_rows
from wearmart.llm.corpus import null_to_empty, unpack_rows, utf8_bytes
from wearmart.llm.hashing import distinct, hash_items

# With 256 hashes, the standard error of a similarity estimate is at most 0.032.
SIGNATURE_SIZE = 256

_HASH_DTYPE = np.dtype(">u4")
_COMPARISON_SCHEMA = "fingerprint string, edited_fingerprint string, near_edited double, near_previous double"


def with_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a ``fingerprint`` column. All rows are preserved, regardless of document ID."""
    return docs.withColumn("fingerprint", fingerprint("text", size))


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes, ascending, as eight hex digits each.

    A text with fewer phrases uses all of them, so null or empty text gives an empty fingerprint.
    Identical texts have identical fingerprints.
    """
    return map_rows(partial(_signature, size=size), "string", utf8_bytes(text))


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints built with this ``size``.

    Null is treated as empty. The result is 1 if both fingerprints are empty and 0 if only one is.
    """
    return map_rows(
        partial(_estimate_jaccard, size=size),
        "double",
        null_to_empty(left),
        null_to_empty(right),
    )


def compare_with_edited_and_previous(
    sorted_docs: DataFrame,
    edited_text: Column,
    *passthrough_cols: Column | str,
    size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Compare each text with its edited version and with the previous text in its partition.

    Returns ``passthrough_cols`` plus ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_previous``, which is null for a partition's first row. Each text is parsed once, and
    fingerprints are not shuffled as they would be with a window function.
    """
    texts_df = sorted_docs.select(
        struct(*passthrough_cols), utf8_bytes("text"), utf8_bytes(edited_text)
    )
    texts_df = texts_df.toDF("row", "text", "edited")
    comparison_schema = StructType.fromDDL(_COMPARISON_SCHEMA)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_sig = None
        for batch in split_batches(batches):
            sigs = [_signature(text.as_py(), size) for text in batch["text"]]
            edited_sigs = [_signature(text.as_py(), size) for text in batch["edited"]]
            scores = [
                _compute_similarities(sigs, others, size)
                for others in (edited_sigs, [prev_sig, *sigs[:-1]])
            ]
            yield pa.record_batch(
                [batch["row"], sigs, edited_sigs, *scores],
                ["row", *comparison_schema.names],
            )
            prev_sig = sigs[-1]

    compared_df = texts_df.mapInArrow(
        compare_partition, StructType([texts_df.schema["row"], *comparison_schema])
    )
    return unpack_rows(
        compared_df, **{name: col(name) for name in comparison_schema.names}
    )


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly consuming the shortest prefix not yet seen."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _signature(text: bytes, size: int) -> str:
    hashes = hash_items(
        list(map(str.encode, lz78_phrases(text.decode(errors="replace"))))
    )
    return distinct(hashes.astype(np.uint32))[:size].astype(_HASH_DTYPE).tobytes().hex()


def _compute_similarities(
    left_sigs: list[str], right_sigs: list[str | None], size: int
) -> pa.Array:
    pairs = zip(left_sigs, right_sigs, strict=True)
    similarities = [
        None if right is None else _estimate_jaccard(left, right, size)
        for left, right in pairs
    ]
    return pa.array(similarities, pa.float64())


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    """Return the fraction of the union's smallest hashes (a uniform sample) found in both sets."""
    all_hashes = np.frombuffer(bytes.fromhex(left + right), _HASH_DTYPE).astype(
        np.uint32
    )
    sample = distinct(all_hashes)[:size]
    return (
        np.count_nonzero(all_hashes <= sample[-1]) / len(sample) - 1
        if len(sample)
        else 1.0
    )
