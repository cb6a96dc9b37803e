"""Normalization and fuzzy matching of personal names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    exists,
    flatten,
    forall,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    trim,
    xxhash64,
)

# Latin and Cyrillic vowels.
_VOWELS = "aeiouyаеиоуыэюя"

_EDIT_DISTANCE_THRESHOLD = 16

# Maps precomposed accented Latin, Greek and Cyrillic letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, range(0x00C0, 0x0500))
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, symbols, initials and quoted nicknames."""
    unaccented = translate(
        regexp_replace(lower(name), r"\p{M}+", ""),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    nickname_pattern = r'(?<=\s)"[^"]*+"(?=\s)'
    initial_pattern = r"(?<!\p{L})[a-zа-я](?!\p{L})"
    cleaned = regexp_replace(unaccented, f"{nickname_pattern}|{initial_pattern}", " ")
    return trim(regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))


def remove_vowels(normalized_name: Column) -> Column:
    """Remove vowels from a normalized name; consonants vary least across suffixes and transliterations."""
    return translate(normalized_name, _VOWELS, "")


def fuzzy_blocking_keys(normalized_name: Column) -> Column:
    """Return blocking keys such that normalized names at most one typo apart share a key.

    The keys are hashes of the name and of each single-character deletion. This covers one deletion,
    insertion, substitution or adjacent transposition. Word order is ignored.
    """
    words = split(normalized_name, " ")

    def hash_deletions(name_hash: Column, word: Column) -> Column:
        other_words_hash = name_hash.bitwiseXOR(xxhash64(word))
        positions = sequence(lit(1), length(word) + 1)
        return transform(
            positions,
            lambda pos: other_words_hash.bitwiseXOR(
                xxhash64(overlay(word, lit(""), pos, 1))
            ),
        )

    return aggregate(
        words,
        lit(0).cast("long"),
        lambda acc, word: acc.bitwiseXOR(xxhash64(word)),
        lambda name_hash: flatten(
            transform(words, lambda word: hash_deletions(name_hash, word))
        ),
    )


def name_similarity(left: Column, right: Column) -> Column:
    """Return Levenshtein similarity from 0 to 1, using the better of original and sorted word order."""

    def sort_words(name: Column) -> Column:
        return array_join(sort_array(split(name, " ")), " ")

    pairs = [(left, right), (sort_words(left), sort_words(right))]
    # Bounded edit distance takes linear time; the quadratic unbounded version is only a fallback.
    bounded_distances = (
        levenshtein(*pair, threshold=_EDIT_DISTANCE_THRESHOLD) for pair in pairs
    )
    distance = coalesce(
        array_min(array_remove(array(*bounded_distances), -1)),
        least(*(levenshtein(*pair) for pair in pairs)),
    )
    return 1 - distance / greatest(length(left), length(right))


def all_words_match(left: Column, right: Column) -> Column:
    """Return whether every word in each normalized name has a fuzzy match in the other.

    This prevents a shared family name from outweighing a different given name. Words match if they
    are anagrams, or their edit distance is at most one or at most a third of the longer word's length.
    """

    def is_fuzzy_match(word: Column, candidate: Column) -> Column:
        distance = levenshtein(word, candidate, threshold=_EDIT_DISTANCE_THRESHOLD)
        max_distance = greatest(length(word), length(candidate), lit(3)) / 3
        word_chars, candidate_chars = (
            sort_array(split(text, "")) for text in (word, candidate)
        )
        return distance.between(0, max_distance) | (word_chars == candidate_chars)

    def all_words_found(source: Column, target: Column) -> Column:
        def has_match(word: Column) -> Column:
            return exists(
                split(target, " "), lambda candidate: is_fuzzy_match(word, candidate)
            )

        return forall(split(source, " "), has_match)

    return all_words_found(left, right) & all_words_found(right, left)
