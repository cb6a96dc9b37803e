"""Streaming BPE encoder and decoder, each with bounded state."""

import codecs
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise, repeat

import numpy as np

from wearmart.llm.bpe.pieces import PreTokenizer
from wearmart.llm.bpe.vocabulary import Vocabulary, required_lookahead

TOKEN_DTYPE = np.dtype("<i4")

# The split pattern needs at most two characters of lookahead to find a piece boundary. Four
# characters of an incomplete piece are enough context to resume splitting with the same result.
_LOOKAHEAD_CHARACTERS = 2
_RESUME_CONTEXT_CHARACTERS = 4

_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 32


class Encoder:
    """Streaming encoder that emits each token as soon as further input cannot change it.

    Between chunks it buffers a few characters and at most twice the lookahead in bytes, even within
    an arbitrarily long word. It also keeps a bounded cache of the tokens for short pieces.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merger = _Merger(vocabulary)
        self.lookahead = self._merger.lookahead
        self._special_ids = dict(vocabulary.special_ids)
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._unsure = max(map(len, special_tokens), default=1) - 1
        self._splitter = PreTokenizer()
        self._tokens_of = _TokenCache(self._merger.whole_piece)

    def run(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed stable tokens after each chunk. Chunk boundaries may fall anywhere."""
        pending_bytes, pending_text = b"", ""
        for chunk, next_chunk in pairwise(chain(chunks, [None])):
            text, start = pending_text + chunk, 0
            # The buffered text may end with the prefix of a special token.
            safe_end = len(text) if next_chunk is None else len(text) - self._unsure
            for match in self._special.finditer(text):
                if match.start() < safe_end:
                    yield self._closed(
                        pending_bytes, self._splitter.split(text[start : match.start()])
                    )
                    yield _pack_tokens([self._special_ids[match[0]]])
                    pending_bytes, start = b"", match.end()
            if next_chunk is None:
                yield self._closed(pending_bytes, self._splitter.split(text[start:]))
            else:
                safe_end = max(safe_end, start)
                tokens, pending_bytes, pending_text = self._open_ended(
                    pending_bytes, text[start:safe_end]
                )
                pending_text += text[safe_end:]
                yield tokens

    def _closed(self, pending_bytes: bytes, pieces: list[str]) -> bytes:
        """Encode complete pieces, prepending ``pending_bytes`` to the first."""
        if not pending_bytes:
            return b"".join(map(self._tokens_of.__getitem__, pieces))
        return self._merger.whole_piece(
            pending_bytes + pieces[0].encode()
        ) + self._closed(b"", pieces[1:])

    def _open_ended(self, pending_bytes: bytes, text: str) -> tuple[bytes, bytes, str]:
        """Encode incomplete text, returning the stable tokens, pending bytes and pending characters."""
        pieces = self._splitter.split(text)
        pending_pieces = []
        while pieces and sum(map(len, pending_pieces)) < _LOOKAHEAD_CHARACTERS:
            pending_pieces.insert(0, pieces.pop())
        tokens, tail = b"", "".join(pending_pieces)
        if pieces:
            tokens = self._closed(pending_bytes, pieces)
            pending_bytes = b""
        stable, pending_bytes = self._merger.stable_tokens(
            pending_bytes + tail[:-_RESUME_CONTEXT_CHARACTERS].encode()
        )
        return (
            tokens + _pack_tokens(stable),
            pending_bytes,
            tail[-_RESUME_CONTEXT_CHARACTERS:],
        )


class Decoder:
    """Streaming decoder that emits each character once complete, buffering at most three bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        special_ids = {
            token.encode(): token_id
            for token, token_id in vocabulary.special_ids.items()
        }
        tokens = chain(vocabulary.ids.items(), special_ids.items())
        self._spelling = {token_id: token for token, token_id in tokens}

    def run(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the fully decoded characters after each chunk of token IDs."""
        pending_bytes = b""
        for ids in chunks:
            data = pending_bytes + b"".join(
                map(self._spelling.get, ids.tolist(), repeat(b""))
            )
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending_bytes = data[consumed:]
            yield text
        yield pending_bytes.decode(errors="replace")


class _Merger:
    """Applies BPE merges within a single piece using a bounded sliding window."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids, merges = vocabulary.ids, vocabulary.merges
        self.lookahead = required_lookahead(merges)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._rank = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._made = [ids[left + right] for left, right in merges]
        self._length = {token_id: len(token) for token, token_id in ids.items()}
        self._window = 2 * max(self.lookahead, *self._length.values())

    def whole_piece(self, piece: bytes) -> bytes:
        """Encode a complete piece as packed token IDs."""
        stable, tail = self.stable_tokens(piece)
        return _pack_tokens(stable + self._merged(tail))

    def stable_tokens(self, piece: bytes) -> tuple[list[int], bytes]:
        """Slide a window over the piece; return the tokens with full lookahead and the remaining bytes."""
        stable, offset = [], 0
        while len(piece) - offset > self._window:
            limit = offset + self._window - self.lookahead
            for token in self._merged(piece[offset : offset + self._window]):
                if offset + self._length[token] > limit:
                    break
                stable.append(token)
                offset += self._length[token]
        return stable, piece[offset:]

    def _merged(self, window: bytes) -> list[int]:
        """Merge the highest-priority pair, leftmost first, until no merge applies."""
        get_rank = self._rank.get
        no_merge_rank = len(self._made)
        tokens = [self._byte_ids[byte] for byte in window]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index] = merged_id = self._made[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], merged_id), no_merge_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank((merged_id, tokens[index + 1]), no_merge_rank)
        return tokens


class _TokenCache(dict):
    """Cache of packed tokens for short pieces, cleared when full."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        tokens = self._encode(piece.encode())
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens


def _pack_tokens(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}i", *tokens)
