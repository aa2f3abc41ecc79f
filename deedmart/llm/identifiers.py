"""PII detection in a single text: known identifier formats, and candidates with their contexts.

Spans are code point offsets with exclusive ends. All searches run in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator

Span = tuple[int, int]

# Tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "secret")
# Only texts that match this pattern can contain an identifier or a candidate.
PII_PREFILTER_PATTERN = "[0-9@]|A[KS]IA"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCESS_KEY = re.compile(r"A[KS]IA(?<!\w{5})[A-Z0-9]{16}\b")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([A-Za-z0-9_+/-]{8,}+)""")
_SECRET_NAME = re.compile(
    r"""(?:password|passwd|secret|token|api[_ -]?key)["']? ?$""", re.I
)

# Letters and digits with internal punctuation; a single space is allowed between two digits.
_CANDIDATE = re.compile(r"\+?\w++(?:(?:[-./@+]|(?<=[0-9]) (?=[0-9]))\w++)*+")
_CANDIDATE_PREFILTER = re.compile(r"[0-9@]\S*+(?: [0-9]\S*+)*+")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_NOT_DIGITS = re.compile("[^0-9]+")
_CONTEXT_CHARACTERS = 48
MIN_CANDIDATE_LENGTH = 6
MIN_CANDIDATE_DIGITS = 3


def find_known_identifiers(text: str) -> Iterator[tuple[str, Span]]:
    """Yield the kind and span of each identifier that matches a known format.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
    without checking its substrings. IP addresses need octets up to 255, card numbers 12 to 19
    digits that pass the Luhn check, and phone numbers a leading plus and 9 to 15 digits. A secret
    is a cloud access key, or a value with a digit that is assigned to a name such as ``password``.
    """
    spans_by_kind = (
        _find_emails(text),
        _find_valid_spans(_IP, _is_ip, text),
        _find_valid_spans(_CARD, _is_card, text),
        _find_valid_spans(
            _PHONE, lambda number: 9 <= len(_extract_digits(number)) <= 15, text
        ),
        _find_secrets(text),
    )
    return ((kind, span) for kind, spans in zip(KINDS, spans_by_kind) for span in spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans of possible identifiers: long enough, and with several digits or an ``@``."""
    prev_end = 0
    for prefilter_match in _CANDIDATE_PREFILTER.finditer(text):
        word_start = max(
            text.rfind(" ", prev_end, prefilter_match.start()) + 1, prev_end
        )
        for match in _CANDIDATE.finditer(text, word_start, prefilter_match.end()):
            is_identifier_like = (
                "@" in match[0]
                or len(_extract_digits(match[0])) >= MIN_CANDIDATE_DIGITS
            )
            if is_identifier_like and len(match[0]) >= MIN_CANDIDATE_LENGTH:
                yield match.span()
        prev_end = prefilter_match.end()


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span, such as ``call me on <number>``.

    Patterns use the one, two or three preceding tokens, the two following tokens, or one on each
    side, lowercased and with numbers masked. A placeholder gives the span's coarse type.
    """
    start, end = span
    value = text[start:end]
    placeholder = (
        "<address>"
        if "@" in value
        else "<code>" if value.lower().islower() else "<number>"
    )
    before = _tokenize_context(text[max(start - _CONTEXT_CHARACTERS, 0) : start])
    after = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS])
    return [
        " ".join([*before[len(before) - num_before :], placeholder, *after[:num_after]])
        for num_before, num_after in ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
        if num_before <= len(before) and num_after <= len(after)
    ]


def _tokenize_context(text: str) -> list[str]:
    return [
        "0" if token.isdigit() else token
        for token in _CONTEXT_TOKEN.findall(text.lower())
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email address spans, anchoring on ``@`` to avoid rescanning long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()


def _find_secrets(text: str) -> set[Span]:
    spans = {key.span() for key in _ACCESS_KEY.finditer(text)}
    for match in _ASSIGNED_VALUE.finditer(text):
        prefix = text[max(match.start() - 16, 0) : match.start()]
        if _extract_digits(match[1]) and _SECRET_NAME.search(prefix):
            spans.add(match.span(1))
    return spans


def _find_valid_spans(
    pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[Span]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
