"""Split documents into deduplication units: full texts, paragraphs and excerpts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearmart.llm.batches import split_batches
from wearmart.llm.corpus import document_key, utf8_bytes
from wearmart.llm.hashing import distinct, hash_items, combine_hashes, hash_windows


@dataclass(frozen=True)
class DedupSettings:
    """Settings for duplicate detection.

    A paragraph is any line with at least ``shingle_words`` words. Two paragraphs match if the
    Jaccard similarity of their shingles is at least ``similarity``. The LSH bands are tuned so that
    such a pair collides with probability at least ``recall``, using at most ``max_hashes`` MinHash
    values. A verbatim passage of ``passage_words`` words is always found, whatever its line breaks.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.shingle_words > self.passage_words // 2:
            raise ValueError("half a passage must hold a shingle")

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band. Longer bands give fewer false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.similarity**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def extract_units(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return one row per unit with its ``doc``, word range [``first``, ``end``) and ``unit`` hash.

    Paragraphs also have their LSH keys in ``bands``.
    """
    texts = docs.select(document_key().alias("doc"), utf8_bytes("text").alias("text"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, first int, end int, unit long, bands array<long>"
    return texts.mapInArrow(_UnitExtractor(settings).cut_batches, schema)


def shingle_hashes(words: list[bytes], settings: DedupSettings) -> np.ndarray:
    """Return the hash of the shingle starting at each word."""
    return hash_windows(hash_items(words), settings.shingle_words)


class _UnitExtractor:
    """Extracts units from a batch of documents, processed as one concatenated word sequence."""

    def __init__(self, settings: DedupSettings) -> None:
        self._settings = settings
        self._bands, self._rows = settings.banding()
        seeds = combine_hashes(np.arange(self._bands * self._rows, dtype=np.uint64))
        self._multipliers = (seeds | np.uint64(1)).astype(np.uint32)
        self._excerpt_words = settings.passage_words // 2 + 1
        self._choices = settings.passage_words - self._excerpt_words + 1

    def cut_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert batches of documents into batches of units."""
        return chain.from_iterable(map(self._cut, split_batches(batches)))

    def _cut(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        word_hashes, words_per_line = [], []
        for text in docs["text"]:
            lines = list(map(bytes.split, text.as_py().lower().split(b"\n")))
            words_per_line += map(len, lines)
            word_hashes.append(hash_items(list(chain.from_iterable(lines))))
        doc_bounds = np.cumsum([0, *map(len, word_hashes)])
        line_bounds = np.cumsum([0, *words_per_line])
        shingles = hash_windows(
            np.concatenate(word_hashes), self._settings.shingle_words
        )
        prefix_sums = np.cumulative_sum(shingles, include_initial=True)
        overlap = self._settings.shingle_words - 1

        def build_units(
            start: np.ndarray, end: np.ndarray, bands: pa.Array | None = None
        ) -> pa.RecordBatch:
            doc_index = np.searchsorted(doc_bounds, start, side="right") - 1
            doc_start = doc_bounds[doc_index]
            hashes = prefix_sums[end - overlap] - prefix_sums[start]
            return _build_unit_batch(
                docs["doc"].take(doc_index),
                start - doc_start,
                end - doc_start,
                hashes,
                bands,
            )

        is_paragraph = np.diff(line_bounds) > overlap
        start, end = line_bounds[:-1][is_paragraph], line_bounds[1:][is_paragraph]
        yield build_units(start, end, self._band_keys(shingles, start, end - overlap))
        start = self._excerpt_starts(shingles, doc_bounds)
        yield build_units(start, start + self._excerpt_words)

        sizes = np.diff(doc_bounds)
        yield build_units(
            doc_bounds[:-1][sizes > overlap], doc_bounds[1:][sizes > overlap]
        )
        # Texts shorter than one shingle are identified by a hash of their words.
        has_text = pc.binary_length(docs["text"]).to_numpy() > 0
        short_docs = np.flatnonzero(has_text & (sizes <= overlap))
        hashes = hash_items(
            [word_hashes[doc_index].tobytes() for doc_index in short_docs]
        )
        yield _build_unit_batch(
            docs["doc"].take(short_docs),
            np.zeros_like(short_docs),
            sizes[short_docs],
            hashes,
        )

    def _band_keys(
        self, shingles: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.Array:
        """Hash each band of the MinHash signature for every range of shingles."""
        values = np.append(shingles.astype(np.uint32), np.uint32(0))
        ranges = np.column_stack([start, end]).ravel()
        min_hashes = [
            np.minimum.reduceat(values * multiplier, ranges)[::2]
            for multiplier in self._multipliers
        ]
        signature = np.array(min_hashes, np.uint64).reshape(
            self._rows, self._bands, len(start)
        )
        keys = combine_hashes(*signature).T.ravel().view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, self._bands, np.int32), keys
        )

    def _excerpt_starts(
        self, shingles: np.ndarray, doc_bounds: np.ndarray
    ) -> np.ndarray:
        """Select each window's minimum-hash start offset (winnowing, Schleimer et al., 2003).

        A passage spans a full window and all its excerpts, so every copy selects the same excerpt.
        Each document's first and last excerpts are added so that full duplicates are fully covered.
        """
        width = self._excerpt_words
        window_size = self._choices
        padded = np.pad(shingles, (0, window_size))
        window_mins = np.pad(
            _rolling_extreme(padded, window_size, np.minimum), window_size - 1
        )
        # Ignore windows whose passage would cross a document boundary.
        words_left = np.repeat(doc_bounds[1:], np.diff(doc_bounds)) - np.arange(
            doc_bounds[-1]
        )
        crosses_boundary = words_left[: len(shingles)] < self._settings.passage_words
        window_mins[window_size - 1 :][: len(shingles)][crosses_boundary] = 0
        selected = np.flatnonzero(
            shingles
            == _rolling_extreme(window_mins, window_size, np.maximum)[: len(shingles)]
        )
        # When the same shingle is selected at consecutive offsets, one start per window is enough.
        keep_mask = np.ones(len(selected), bool)
        keep_mask[1:] = (np.diff(shingles[selected]) != 0) | (np.diff(selected) > 1)
        keep_mask |= words_left[selected] % window_size == 0
        long_enough = np.diff(doc_bounds) >= width
        boundary_starts = [
            doc_bounds[:-1][long_enough],
            doc_bounds[1:][long_enough] - width,
        ]
        return distinct(np.concatenate([selected[keep_mask], *boundary_starts]))


def _build_unit_batch(
    doc_keys: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    unit_hashes: np.ndarray,
    bands: pa.Array | None = None,
) -> pa.RecordBatch:
    location = {
        "doc": doc_keys,
        "first": start.astype(np.int32),
        "end": end.astype(np.int32),
    }
    bands = pa.nulls(len(doc_keys), pa.list_(pa.int64())) if bands is None else bands
    return pa.record_batch(
        location | {"unit": unit_hashes.view(np.int64), "bands": bands}
    )


def _rolling_extreme(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Return the rolling minimum or maximum over windows of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
