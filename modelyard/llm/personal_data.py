"""Detect personally identifiable information (PII) by expanding matches around anchor strings.

A single Aho-Corasick pass finds every anchor: at-signs, plus signs, digits, URL schemes and keywords such as
``passport``. At each anchor, a small deterministic parser scans back to the left boundary, matches forward to the
right boundary and validates the span. Text without anchors is only scanned by the automaton.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from modelyard.llm.columns import apply_string_udf

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_LUHN_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


@dataclass(frozen=True)
class PiiParser:
    """Rules for matching one kind of PII around its anchors.

    Attributes:
        anchors: The strings that trigger the parser. ASCII letters match case-insensitively.
        pattern: A regex matched once at the left boundary. Its first group is the span. Parsing resumes after
            the text it consumed, even if there is no valid span, so spans of the same kind never overlap.
        is_valid: A predicate that validates the span's text.
        reach_back: The characters an anchor may expand over to the left.
        may_overshoot: Whether to retry an invalid span by repeatedly dropping its last word.
    """

    kind: str
    anchors: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool] = bool
    reach_back: str = ""
    may_overshoot: bool = False

    def valid_part(self, candidate: str) -> str:
        """Return the prefix of a matched span that passes validation, or an empty string if there is none."""
        while candidate and not self.is_valid(candidate):
            candidate = candidate.rpartition(" ")[0] if self.may_overshoot else ""
        return candidate


def _ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Unlike ``str.lower``, this preserves character offsets."""
    return text.encode().lower().decode()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3 and bool(_extract_digits(text))


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(_LUHN_DOUBLED_DIGIT_SUMS[int(digit)] for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _make_keyword_parser(
    kind: str,
    keywords: Sequence[str],
    value_pattern: str,
    is_valid: Callable[[str], bool],
) -> PiiParser:
    """Build a parser for values identified only by a preceding keyword, which may start at a camelCase boundary."""
    word_start = r"(?:(?<![^\W_])|(?<=[a-z])(?=[A-Z]))"
    return PiiParser(
        kind,
        keywords,
        rf"{word_start}(?i:{'|'.join(map(re.escape, keywords))}){value_pattern}",
        is_valid,
    )


_NUMBER_LABEL_PATTERN = r"(?i: ?(?:number|no\b\.?|id\b))?(?: is)?[ :=#]{0,4}"

# PII that can be identified by its format alone.
BASE_PARSERS = (
    PiiParser(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)",
        reach_back=_EMAIL_LOCAL_PART_CHARS,
    ),
    PiiParser("ip", string.digits, r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", _is_ipv4),
    PiiParser("card", string.digits, r"([0-9]++(?:[ -][0-9]++)*)", _is_card_number),
    PiiParser(
        "phone",
        "+",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
)

PARSERS = (
    *BASE_PARSERS,
    PiiParser(
        "masked_email",
        [f"{space}{at}" for space in ("", " ") for at in ("[at]", "(at)")],
        r"(?i)([a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+)",
        reach_back=_EMAIL_LOCAL_PART_CHARS,
    ),
    PiiParser(
        "ipv6",
        ":",
        r"(?<!\w)([0-9A-Fa-f:]{2,38}[0-9A-Fa-f])(?!\w|:\w)|[0-9A-Fa-f:]+",
        _is_ipv6,
        string.hexdigits,
    ),
    PiiParser("login", ["://"], r"://([^\s/@:]++:[^\s/@]++)@"),
    PiiParser(
        "iban",
        string.digits,
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b|[A-Z]*[0-9]+",
        _is_iban,
        string.ascii_uppercase,
        may_overshoot=True,
    ),
    PiiParser(
        "ssn",
        string.digits,
        r"(?<![\w-])((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![\w-])|[0-9]+",
    ),
    PiiParser(
        "street_address",
        string.digits,
        r"(?<!\S)([0-9]{1,5}(?: [A-Z][a-z]+){1,3} (?:Street|Avenue|Road|Lane|Boulevard|Drive))\b|[0-9]+",
    ),
    _make_keyword_parser(
        "local_phone",
        ("tel:", "tel.", "telephone", "phone", "mobile", "fax"),
        _NUMBER_LABEL_PATTERN + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])\b",
        lambda text: 7 <= len(_extract_digits(text)) <= 15,
    ),
    _make_keyword_parser(
        "account",
        ("account", "acct", "passport", "customer", "patient"),
        _NUMBER_LABEL_PATTERN + r"\b([A-Z]{0,3}[0-9][0-9A-Z-]{4,30}[0-9A-Z])\b",
        lambda text: len(_extract_digits(text)) >= 6,
    ),
    _make_keyword_parser(
        "secret",
        (
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "api key",
            "apikey",
            "secret_key",
        ),
        r"""["']? ?[:=] ?["']?([^\s"',;]{8,})""",
        lambda text: bool(_extract_digits(text)),
    ),
    _make_keyword_parser(
        "bearer_token",
        ("bearer ",),
        r"([A-Za-z0-9._~+/-]{20,}+=*)",
        lambda text: bool(_extract_digits(text)),
    ),
    PiiParser(
        "private_key",
        ["-----BEGIN "],
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)",
    ),
)


def find_personal_data(
    docs: DataFrame, parsers: Sequence[PiiParser] = PARSERS
) -> DataFrame:
    """Add a ``spans`` array of ``kind, start, end`` structs for all PII in ``text``. Requires no shuffle.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start, then by
    parser order. Spans of different kinds may overlap. A null or empty text has no spans.
    """
    return docs.withColumn(
        "spans", apply_string_udf(_PiiScanner(parsers).spans, _SPANS_TYPE, "text")
    )


def redact(docs: DataFrame, parsers: Sequence[PiiParser] = PARSERS) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``<email>``. Merges overlapping spans and preserves nulls."""
    redacted_text = apply_string_udf(_PiiScanner(parsers).redact, pa.string(), "text")
    return docs.withColumn("text", when(isnotnull("text"), redacted_text))


class _PiiScanner:
    def __init__(self, parsers: Sequence[PiiParser]) -> None:
        self._parsers = parsers
        self._patterns = [re.compile(parser.pattern) for parser in parsers]
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(parsers):
            for anchor in set(map(_ascii_lower, parser.anchors)):
                parser_ids_by_anchor[anchor].append(parser_id)
        if not parser_ids_by_anchor:
            raise ValueError("At least one parser with an anchor is needed")
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parser_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = []
        resume_offsets = [0] * len(self._parsers)
        for last_index, (anchor_length, parser_ids) in self._automaton.iter(
            _ascii_lower(text)
        ):
            for parser_id in parser_ids:
                start = last_index + 1 - anchor_length
                if start < resume_offsets[parser_id]:
                    continue
                parser = self._parsers[parser_id]
                while (
                    start > resume_offsets[parser_id]
                    and text[start - 1] in parser.reach_back
                ):
                    start -= 1
                match = self._patterns[parser_id].match(text, start)
                resume_offsets[parser_id] = max(
                    last_index + 1, match.end() if match else 0
                )
                if match and (span := parser.valid_part(match[1] or "")):
                    matches.append(
                        (match.start(1), parser_id, match.start(1) + len(span))
                    )
        return [
            (self._parsers[parser_id].kind, start, end)
            for start, parser_id, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]
