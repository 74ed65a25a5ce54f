"""Match many glob patterns at once with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern gets a start bit and one bit for every byte that it must consume. The bits of all patterns are
packed contiguously into as many machine words as needed. Reading a byte shifts the whole state by one bit and masks
it, so every pattern advances in the same few operations. Wildcards are self-loops: bits that may also stay set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_TOKEN_PATTERN = re.compile(r"\*+|\[[^\]]+\]|\\?.", re.DOTALL)
_BYTES = np.arange(256)
_EMPTY_MASK = _BYTES < 0
_NON_SLASH_MASK = _BYTES != ord("/")
_CONTINUATION_MASK = _BYTES >> 6 == 0b10
_ONE = np.uint64(1)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Matcher for a set of glob patterns, each of which must match the entire text.

    ``*`` matches any sequence of non-slash characters and ``**`` matches any sequence. ``?`` matches one non-slash
    character, ``[a-z.]`` is an ASCII character class, and a backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        enter_masks, loop_masks, start_bits = [], [], []
        for pattern in patterns:
            # A start bit has no incoming transition, so no state is shifted in from the previous pattern.
            start_bits.append(len(enter_masks))
            for enter_mask, loop_mask in [
                (_EMPTY_MASK, _EMPTY_MASK),
                *_iter_transitions(pattern),
            ]:
                if enter_mask is None:
                    loop_masks[-1] = loop_masks[-1] | loop_mask
                else:
                    enter_masks.append(enter_mask)
                    loop_masks.append(loop_mask)
        bits = np.arange(len(enter_masks))
        self._firsts = np.array(start_bits, np.int64)
        self._enter, self._stay = (
            _pack_bits(np.array(masks, bool).reshape(-1, 256).T)
            for masks in (enter_masks, loop_masks)
        )
        self._start, self._accept = _pack_bits(
            np.array(
                [np.isin(bits, start_bits), np.isin(bits + 1, [*start_bits, len(bits)])]
            )
        )

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each UTF-8 text, or -1 if none matches."""
        lengths = np.array([len(text) for text in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        longest_first = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[longest_first]
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            state = states[:n_active]
            byte = data[offsets[:n_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self._stay[byte]
            state |= shifted & self._enter[byte]

        accepted = (states & self._accept)[np.argsort(longest_first)]
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_idx]
        lowest_set_bit = (
            64 * word_idx + np.frexp((bits & ~(bits - _ONE)).astype(float))[1] - 1
        )
        return np.where(
            bits != 0,
            np.searchsorted(self._firsts, lowest_set_bit, side="right") - 1,
            -1,
        )


def _iter_transitions(pattern: str) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
    """Yield byte masks for each state's incoming transition and self-loop.

    A star adds no state: its incoming mask is ``None``, and it only extends the previous state's self-loop.
    """
    for token in _TOKEN_PATTERN.findall(pattern):
        if token.startswith("*"):
            yield None, _NON_SLASH_MASK if token == "*" else ~_EMPTY_MASK
        elif token == "?":
            yield _NON_SLASH_MASK & ~_CONTINUATION_MASK, _CONTINUATION_MASK
        elif token.startswith("[") and len(token) > 1:
            if not token.isascii():
                raise ValueError(f"A class may hold only ASCII characters: {pattern!r}")
            ranges = re.findall("(.)(?:-(.))?", token[1:-1], re.DOTALL)
            char_codes = [
                code
                for low, high in ranges
                for code in range(ord(low), ord(high or low) + 1)
            ]
            yield np.isin(_BYTES, char_codes), _EMPTY_MASK
        else:
            yield from ((_BYTES == byte, _EMPTY_MASK) for byte in token[-1].encode())


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into one or more 64-bit words."""
    padded = np.pad(bits, [(0, 0), (0, 64 - bits.shape[1] % 64)])
    return np.packbits(np.ascontiguousarray(padded), axis=1, bitorder="little").view(
        "<u8"
    )
