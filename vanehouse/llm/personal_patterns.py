"""Strict regexes, validators and synthetic training templates for personal data (PII)."""

import re
import string
from random import Random

from vanehouse.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")

# For each kind: prefilter characters (at least one must be present) and a regex that captures the
# span in group 1. Runs that can't form an address are consumed or skipped whole, to avoid quadratic
# matching time.
_PATTERNS = {
    "email": (
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
    ),
    "ip": (string.digits, r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})"),
    "card": (string.digits, r"([0-9](?:[ -]?[0-9])++)"),
    "phone": ("+", r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_MIN_SPAN_LENGTH = 6

# Templates for each kind, with hard negatives under None. Placeholders: "#" is a digit, "%" a
# number up to 255, "^" a hexadecimal digit, "*" a name and "~" a domain suffix.
_FORMATS = {
    "email": (
        "*@*.~",
        "*.*@*.~",
        "*_##@*#.*.~",
        "*[at]*.~",
        "*.*(at)*.~",
        "* [at] * [dot] ~",
        "*.* (at) * (dot) ~",
    ),
    "ip": (
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "^^^^:^^^:^^^^:^:^^^^:^^^^:^^^:^^^^",
        "^^^^:^^^::^^^^:^^",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-######-#####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "%.#.%",
        "#.#",
        "%",
        "####-####",
        "(####)",
        "[%]",
        "$%,###,###.##",
        "*=^^^^^^^^^^^^^^^^^^",
        "https://*.*.~/*",
        "*.*",
        "@*",
        "(*)",
        "[*]",
    ),
}
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "de", "fr", "es", "co.uk")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's regex that pass validation."""
    spans = []
    for kind, (prefilter_chars, pattern) in _PATTERNS.items():
        if any(character in text for character in prefilter_chars):
            matches = (match for match in re.finditer(pattern, text) if match[1])
            spans += [
                (kind, *match.span()) for match in matches if is_valid(kind, match[1])
            ]
    return sort_spans(spans)


def with_additions(text: str, spans: list[Span], proposed: list[Span]) -> list[Span]:
    """Return ``spans`` plus the ``proposed`` spans that are valid and do not overlap them."""
    covered = bytearray(len(text) if proposed else 0)
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    additions = []
    for kind, start, end in proposed:
        value = text[start:end].strip()
        start = text.index(value, start)
        end = start + len(value)
        has_word_boundaries = not any(
            map(str.isalnum, text[start - 1 : start] + text[end : end + 1])
        )
        is_plausible = (
            has_word_boundaries
            and len(value) >= _MIN_SPAN_LENGTH
            and is_valid(kind, value)
        )
        if (
            value
            and (is_plausible or kind not in KINDS)
            and 1 not in covered[start:end]
        ):
            additions.append((kind, start, end))
    return sort_spans(spans + additions)


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort by start, and then by kind in the order of :data:`KINDS`."""
    return sorted(spans, key=lambda span: (span[1], (*KINDS, span[0]).index(span[0])))


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` is valid for ``kind``, regardless of the separators used."""
    numbers = re.findall("[0-9]+", value)
    digits = "".join(numbers)
    if kind == "email":
        return re.search(r"@|\Wat\W", value, re.IGNORECASE) is not None
    if kind == "ip":
        octet_checks = [
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in numbers
        ]
        return value.count(":") >= 3 or octet_checks == [True] * 4
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def training_example(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Label a passage by regex, and insert synthetic values and punctuation noise between words.

    The synthetic values teach the tagger formats that the regexes miss.
    """
    rng = Random(seed)
    base_spans = find_pattern_spans(passage)
    text, spans, cursor = "", [], 0
    for separator in re.finditer(r"\s|\Z", passage):
        if any(start <= separator.start() < end for _, start, end in base_spans):
            continue
        shift = len(text) - cursor
        spans += [
            (kind, start + shift, end + shift)
            for kind, start, end in base_spans
            if cursor <= start < separator.end()
        ]
        text, cursor = (
            text + passage[cursor : separator.start()] + (separator[0] or " "),
            separator.end(),
        )
        if rng.random() < 0.15:
            kind = rng.choice([*_FORMATS, None])
            value = "".join(
                _fill_placeholder(char, rng) for char in rng.choice(_FORMATS[kind])
            )
            prefix, suffix = rng.choice(
                [("", "")] * 5 + [("", "."), ("", ","), "<>", '""']
            )
            text += prefix
            spans += [(kind, len(text), len(text) + len(value))] if kind else []
            text += f"{value}{suffix} "
        elif rng.random() < 0.05:
            text += rng.choice(string.punctuation + "\t\r—") + rng.choice(["", " "])
    return text, spans


def _luhn_sum(digits: str) -> int:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted)


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    if placeholder == "*":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    options = {
        "#": string.digits,
        "%": range(256),
        "^": "0123456789abcdef",
        "~": _DOMAIN_SUFFIXES,
    }
    return str(rng.choice(options.get(placeholder, placeholder)))
