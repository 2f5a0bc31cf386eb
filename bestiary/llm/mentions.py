"""PII detection within a single text: well-formed seed matches, candidate identifiers and their context words."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "identifier"
LONGEST_CONTEXT = 3

# Each pattern is anchored on a character that is rare in prose and never rescans input, so matching is linear.
# The part before an @ or a digit is matched against the reversed text.
_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_HEAD = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER_TAIL = re.compile(r"[0-9@_]\w*(?:[@.+/-]\w+|(?<=[0-9]) [0-9]+\b)*")
_IDENTIFIER_HEAD = re.compile(r"(?:[.+-]?\w)*")
_MIN_IDENTIFIER_LENGTH = 5
_CONTEXT_CHARS = 200
_TO_PLAIN_WORDS = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


class Mention(NamedTuple):
    """A span of code points, with `end` exclusive."""

    kind: str
    start: int
    end: int


def find_mentions(text: str) -> list[Mention]:
    """Return seed mentions ordered by kind and start offset, then candidate identifiers ordered by start offset.

    A candidate identifier contains a digit, an @ or an underscore, and doesn't overlap any seed.
    """
    seeds = [
        Mention("email", *span)
        for span in _find_anchored_spans(text, _EMAIL_HEAD, _EMAIL_TAIL)
    ]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        seeds += [
            Mention(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    seed_mask = bytearray(len(text))
    for _, start, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    spans = _find_anchored_spans(text, _IDENTIFIER_HEAD, _IDENTIFIER_TAIL)
    candidates = (
        (start, end)
        for start, end in spans
        if end - start >= _MIN_IDENTIFIER_LENGTH and 1 not in seed_mask[start:end]
    )
    return seeds + [Mention(DISCOVERED, *span) for span in candidates]


def contexts(text: str, mention: Mention) -> Iterator[tuple[str, list[bytes]]]:
    """Yield (pattern, words) for each n-gram immediately before or after `mention`, e.g. `call me at _`."""
    before = plain_words(
        text[max(mention.start - _CONTEXT_CHARS, 0) : mention.start].encode()
    ).split()
    after = plain_words(
        text[mention.end : mention.end + _CONTEXT_CHARS].encode()
    ).split()
    for width in range(1, LONGEST_CONTEXT + 1):
        if len(before) >= width:
            yield b" ".join([*before[-width:], b"_"]).decode(), before[-width:]
        if len(after) >= width:
            yield b" ".join([b"_", *after[:width]]).decode(), after[:width]


def plain_words(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace ASCII punctuation with spaces."""
    return text.translate(_TO_PLAIN_WORDS)


def _find_anchored_spans(
    text: str, head_pattern: re.Pattern, tail_pattern: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield the leftmost non-overlapping spans of `head_pattern` (matched in reverse) followed by `tail_pattern`."""
    reversed_text, last_end = None, 0
    for tail_match in tail_pattern.finditer(text):
        reversed_text = reversed_text or text[::-1]
        if head_match := head_pattern.match(
            reversed_text, len(text) - tail_match.start(), len(text) - last_end
        ):
            last_end = tail_match.end()
            yield len(text) - head_match.end(), last_end


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in found.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15
