"""Byte-level BPE encoding of a single text, using dynamic programming over its prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the
tokens that end a prefix, exactly one can follow the last token of the preceding bytes. A table of
these last tokens stores the encoding of every prefix, and appending bytes only extends the table.
"""

import re
from array import array
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import accumulate, pairwise
from math import inf

import ahocorasick
import regex

# Pre-tokenization pattern: each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A piece always ends where whitespace follows non-whitespace, regardless of the wider context.
_SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)"

# Code points that became letters or digits after Unicode 16.0. tiktoken splits using that version,
# so they must count as neither, even if the regex module has newer Unicode tables.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
# SPLIT_PATTERN pinned to Unicode 16.0. It is slower, so only texts with newer code points use it.
_PINNED_PATTERN = re.sub(
    r"\\p\{.\}", lambda match: f"[{match[0]}--[{_NEWER_UNICODE_CHARS}]]", SPLIT_PATTERN
)
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_CHARS[0]}-{_NEWER_UNICODE_CHARS[-1]}](?<=[{_NEWER_UNICODE_CHARS}])"
)

NO_TOKEN = -1
_MEMO_ENTRIES = 600_000


class _BoundedCache(dict):
    """Memoization cache that evicts all entries when it reaches its size limit."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PrefixEncoder:
    """BPE encoder over ``ranks``, where a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._split_pinned = regex.compile(_PINNED_PATTERN, regex.VERSION1).findall
        self._histories = _BoundedCache(self._merge_history)
        self._valid_pairs = _BoundedCache(
            lambda pair: self._may_follow(pair >> 32, pair & 0xFFFFFFFF)
        )
        self._pieces = _BoundedCache(self._encode_piece)

    def _merge_history(self, token: int) -> list[tuple[float, bytes, bytes]] | None:
        """Return (next merge rank, first part, last part) for each step of merging a token's
        bytes, or None if the merges never produce the token."""
        parts = [bytes([byte]) for byte in self._tokens[token]]
        states = []
        while True:
            pair_ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            rank = min(pair_ranks, default=inf)
            states.append((rank, parts[0], parts[-1]))
            if rank == inf:
                return states if len(parts) == 1 else None
            i = pair_ranks.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens both form before any merge crosses their boundary."""
        if left == NO_TOKEN or self._histories[right] is None:
            return self._histories[right] is not None
        left_states = iter(self._histories[left])
        right_states = iter(self._histories[right])
        (left_rank, _, tail), (right_rank, head, _) = next(left_states), next(
            right_states
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            # On equal ranks, the leftmost pair is merged first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_states)
            elif left_rank < inf:
                left_rank, _, tail = next(left_states)
            else:
                return True

    def extend(self, table: list[int], data: bytes) -> list[int]:
        """Extend ``table`` in place with the last token of each prefix of ``data``.

        Start from ``[NO_TOKEN]``. After an append, pass the previous table; after an edit at byte
        ``n``, pass its first ``n + 1`` entries. Only the missing entries are computed.
        """
        valid_pairs = self._valid_pairs
        offset = max(0, len(table) - self._longest)
        next_end = len(table) - 1 - offset
        for end, (token, length) in self._endings.iter(data[offset:].decode("latin-1")):
            if end == next_end and valid_pairs[table[-length] << 32 | token]:
                table.append(token)
                next_end += 1
        return table

    def read_back(self, table: Sequence[int]) -> list[int]:
        """Backtrack through ``table`` and return the tokens of its longest prefix."""
        tokens, end = [], len(table) - 1
        while end:
            tokens.append(table[end])
            end -= len(self._tokens[table[end]])
        return tokens[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary is emitted as one token, even if no merges produce it.
        if data in self._ranks:
            return array("i", [self._ranks[data]]).tobytes()
        return array("i", self.read_back(self.extend([NO_TOKEN], data))).tobytes()

    def encode(self, text: str) -> array:
        """Return the token ids of ``text``."""
        split = (
            self._split_pinned if _NEWER_UNICODE_PATTERN.search(text) else self._split
        )
        return array("i", b"".join(map(self._pieces.__getitem__, split(text))))

    def edit(
        self, text: str, ids: Sequence[int], start: int, end: int, new: str
    ) -> list[int]:
        """Return the ids of ``text[:start] + new + text[end:]``, re-encoding only nearby words."""
        before = regex.search(_SAFE_BOUNDARY_PATTERN, text, regex.REVERSE, endpos=start)
        after = regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=end + 1)
        low = before.start() if before else 0
        high = after.start() if after else len(text)
        offsets = [0, *accumulate(len(self._tokens[token]) for token in ids)]
        first, last = (
            offsets.index(len(text[:boundary].encode())) for boundary in (low, high)
        )
        return [
            *ids[:first],
            *self.encode(text[low:start] + new + text[end:high]),
            *ids[last:],
        ]
