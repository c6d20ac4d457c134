"""PII kind definitions: the anchors that indicate each kind, and the parser that expands an anchor into a span.

A parser takes the text, the anchor's bounds, and ``min_start``, the offset up to which its kind has already consumed
the text. It inspects only the text around the anchor and returns a candidate's bounds or None. A candidate that fails
validation is discarded entirely, without retrying shorter matches inside it.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

Bounds = tuple[int, int]
Parser = Callable[[str, int, int, int], Bounds | None]

DIGITS = string.digits
LETTERS_AND_DIGITS = string.ascii_letters + DIGITS


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII. Anchors must be lowercase and are matched case-insensitively."""

    name: str
    anchors: Sequence[str]
    expand: Parser
    is_valid: Callable[[str], bool]


def _run_start(text: str, pos: int, min_start: int, chars: str) -> int:
    while pos > min_start and text[pos - 1] in chars:
        pos -= 1
    return pos


def make_anchor_parser(pattern: str, prefix_chars: str = "") -> Parser:
    """Build a parser that scans left from the anchor over ``prefix_chars``, then matches ``pattern`` from there."""
    match_at = re.compile(pattern).match

    def expand(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        match = match_at(text, _run_start(text, start, min_start, prefix_chars))
        return match.span() if match else None

    return expand


def make_cue_parser(pattern: str, whole_word: bool = True) -> Parser:
    """Build a parser that matches ``pattern`` after a cue. The span is its one capture group and excludes the cue."""
    match_at = re.compile(pattern).match

    def expand(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        match = (
            None
            if whole_word and text[start - 1 : start].isalpha()
            else match_at(text, end)
        )
        return match.span(1) if match else None

    return expand


def _digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char in DIGITS]


def _has_digits(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda candidate: min_digits <= len(_digits(candidate)) <= max_digits


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv6(candidate: str) -> bool:
    """Validate an IPv6 address. Require at least three groups so that ``a::b`` in source code does not match."""
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_secret(candidate: str) -> bool:
    """Check for both letters and digits. Identifiers, function calls and placeholders rarely contain both."""
    return any(map(str.isdigit, candidate)) and any(map(str.isalpha, candidate))


NUMBER_CUE = r"\.?(?i: ?(?:number|no\.?|nr\.?|#))?(?: is)? ?[:=#]? {0,3}"

BASE_KINDS = (
    PiiKind(
        "email",
        ["@"],
        make_anchor_parser(
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            LETTERS_AND_DIGITS + "._%+-",
        ),
        bool,
    ),
    PiiKind(
        "ip",
        [f"{digit}." for digit in DIGITS],
        make_anchor_parser(r"[0-9]++(?:\.[0-9]++){3}", DIGITS),
        _is_ip,
    ),
    PiiKind(
        "card", list(DIGITS), make_anchor_parser(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    PiiKind(
        "phone",
        [f"+{digit}" for digit in DIGITS],
        make_anchor_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _has_digits(8, 15),
    ),
)

CUED_KINDS = (
    PiiKind(
        "ipv6",
        [f"{digit}:" for digit in "0123456789abcdef"],
        make_anchor_parser(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:?\w)",
            string.hexdigits,
        ),
        _is_ipv6,
    ),
    PiiKind(
        "login",
        ["://"],
        make_cue_parser(r"([^\s/?#@\"'<>]++)@", whole_word=False),
        bool,
    ),
    PiiKind(
        "local_phone",
        ["tel", "phone", "telephone", "mobile", "fax"],
        make_cue_parser(NUMBER_CUE + r"(\(?[0-9][ ()./0-9-]{5,22}[0-9])(?![0-9])"),
        _has_digits(7, 15),
    ),
    PiiKind(
        "iban",
        ["iban"],
        make_cue_parser(
            NUMBER_CUE
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?)\b"
        ),
        _is_iban,
    ),
    PiiKind(
        "ssn",
        ["ssn", "social security"],
        make_cue_parser(
            NUMBER_CUE
            + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})\b"
        ),
        bool,
    ),
    PiiKind(
        "account",
        ["account", "acct", "passport"],
        make_cue_parser(NUMBER_CUE + r"([A-Z]{0,2}[0-9](?:[ -]?[0-9])++)\b"),
        _has_digits(6, 20),
    ),
    PiiKind(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ],
        make_cue_parser(
            r"[\"']? {0,3}[:=] {0,3}[\"']?([A-Za-z0-9_/+=!@#.-]{7,}[A-Za-z0-9_/+=!])",
            whole_word=False,
        ),
        _is_secret,
    ),
)
