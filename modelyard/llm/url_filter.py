"""Allow or block pages by URL.

Site rules target specific hosts and paths, and the longest rule that matches the raw URL takes precedence. If
none matches, the URL is canonicalized and checked against a blocklist of glob patterns for unwanted site
categories. The rules are then checked again, so that a port or percent-encoding cannot bypass them. All matching
uses the Shift-And automaton in :mod:`modelyard.llm.globs`. Its input is the host and path prefixed with a dot, so
``*.example.com/**`` matches both that host and its subdomains.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from modelyard.llm.columns import apply_batch_udf, with_struct_fields
from modelyard.llm.globs import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

# Host keywords for gambling, adult, pharmacy, spam and advertising sites, plus executable file extensions.
_BLOCKED_HOST_WORDS = "bets betting poker slots adult xxx escort pills spam warez ads adserver adtrack".split()
_BLOCKED_HOST_SUBSTRINGS = "casino porn viagra".split()
_EXECUTABLE_EXTENSIONS = "exe msi scr apk dmg".split()

BLOCKED_PATTERNS = (
    *(f"*[.-]{word}[.-]*/**" for word in _BLOCKED_HOST_WORDS),
    *(f"*{substring}*/**" for substring in _BLOCKED_HOST_SUBSTRINGS),
    *(f"*/**.{extension}" for extension in _EXECUTABLE_EXTENSIONS),
    "*.xxx/**",
    "**/wp-login.php",
    "**/wp-admin/**",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PORT = re.compile(rb":[0-9]*+\Z")
_VERDICT_TYPE = pa.struct(
    [("rule", pa.string()), ("pattern", pa.string()), ("verdict", pa.string())]
)


@dataclass(frozen=True)
class SiteRule:
    """Allow or block URLs with the prefix ``path`` on a host and its subdomains. ``host`` must be lowercase."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.path.startswith("/"):
            raise ValueError(
                f"A rule says {ALLOW} or {BLOCK}, and its path starts with a slash: {self}"
            )

    @property
    def name(self) -> str:
        """Host and path, as in ``example.org/docs/``."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The rule as a glob pattern."""
        return f"*.{escape(self.name)}**"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocked: Sequence[str] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` or ``pattern``, and the ``verdict``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``. Rules match
    these values directly, and block rules win ties on length. Patterns match the :func:`canonicalize_url` output.
    A rule that matches only the canonical form has lower priority than the ``blocked`` patterns, and is itself
    reported as a pattern. A URL that is null or has no ``://`` gets an empty host and path. Unmatched URLs are
    allowed. No shuffle is required.
    """
    host, path = _host_and_path()
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}), _url_verdict(rules, blocked)
    )


def drop_blocked(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocked: Sequence[str] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, unmodified."""
    return pages.filter(_url_verdict(rules, blocked)["verdict"].eqNullSafe(ALLOW))


def canonicalize_url(url: bytes) -> bytes:
    """Lowercase and percent-decode a host and path.

    Also removes the userinfo, the port, the host's trailing dot, and dot or empty path segments.
    """
    host, _, path = url.replace(b"\\", b"/").partition(b"/")
    host = unquote_to_bytes(_PORT.sub(b"", host.rpartition(b"@")[2])).removesuffix(b".")
    segments = []
    for segment in unquote_to_bytes(path).split(b"/"):
        if segment == b"..":
            del segments[-1:]
        elif segment not in (b"", b"."):
            segments.append(segment)
    if segment in (b"", b".", b".."):
        segments.append(b"")
    return b"/".join([host, *segments]).decode(errors="replace").lower().encode()


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _url_verdict(rules: Sequence[SiteRule], blocked: Sequence[str]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    patterns = [
        *((glob, BLOCK) for glob in blocked),
        *((rule.glob.lower(), rule.verdict) for rule in ranked),
    ]
    rule_matcher = GlobAutomaton([rule.glob for rule in ranked])
    pattern_matcher = GlobAutomaton([glob for glob, _ in patterns])
    rule_verdicts = [(rule.name, None, rule.verdict) for rule in ranked]
    pattern_verdicts = [
        *((None, glob, verdict) for glob, verdict in patterns),
        (None, None, ALLOW),
    ]

    def classify_batch(urls: list[bytes]) -> list[tuple]:
        rule_indices = rule_matcher.first_match([b"." + url for url in urls])
        unmatched_urls = [
            b"." + canonicalize_url(url) for url, i in zip(urls, rule_indices) if i < 0
        ]
        pattern_indices = iter(pattern_matcher.first_match(unmatched_urls))
        return [
            rule_verdicts[i] if i >= 0 else pattern_verdicts[next(pattern_indices)]
            for i in rule_indices
        ]

    return apply_batch_udf(classify_batch, _VERDICT_TYPE, concat(*_host_and_path()))
