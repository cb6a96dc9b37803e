"""Load a byte-level BPE vocabulary and compute the lookahead its merges require."""

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

DEFAULT_FILE = "byte_bpe_50k.json"

# Vocabulary files store printable bytes as themselves and map the rest, in order, from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100))

Merge = tuple[bytes, bytes]


@dataclass(frozen=True)
class Vocabulary:
    """Regular token IDs, merges in descending priority order, and special token IDs."""

    ids: Mapping[bytes, int]
    merges: Sequence[Merge]
    special_ids: Mapping[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        latin1_tokens = {
            token: token.translate(_BYTE_OF_CHARACTER) for token in model["vocab"]
        }
        token_bytes = {
            token: text.encode("latin-1") for token, text in latin1_tokens.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )


def required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Appended text changes tokens from right to left through a chain of merges of increasing rank.
    Each merge consumes one more token on the left, and its right token must start with the token
    consumed before. The bound is the longest such chain in bytes (see Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023). This requires every merged token to come from exactly one
    merge of earlier tokens, as training guarantees; other merge lists raise ``ValueError``.
    """
    left_part: dict[bytes, bytes] = {}
    chain_lengths: dict[bytes, int] = {}
    for left, right in merges:
        is_undefined = (
            len(part) > 1 and part not in left_part for part in (left, right)
        )
        if any(is_undefined) or left + right in left_part:
            raise ValueError(
                f"the merge of {left!r} and {right!r} is out of order or not unique"
            )
        left_part[left + right] = left
        tail_length, prefix = 0, right
        while prefix:
            tail_length = max(tail_length, chain_lengths.get(prefix, 0))
            prefix = left_part.get(prefix)
        chain_lengths[left] = max(chain_lengths.get(left, 0), len(left) + tail_length)
    return max(chain_lengths.values(), default=0)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )
