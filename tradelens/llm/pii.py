"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, plus signs, URL schemes and keywords that
precede an identifier. At each anchor, a parser for that PII kind expands to the value's boundaries and validates it.
Text without anchors costs only that pass, and no parser scans the same range twice.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import map_texts


class Span(NamedTuple):
    """A PII match, with code point offsets from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# A parser takes the text, the start and end of an anchor, and a cursor marking how far its PII kind has scanned.
# It returns the start of a valid value (or None) and the updated cursor, which is also the end of that value.
Parser = Callable[[str, int, int, int], tuple[int | None, int]]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_SPELLED_DOMAIN = r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"

# Separators allowed between a keyword and its value, as in "account no.: 12345678" and 'token = "..."'.
_NUMBER_LEAD = r"(?i: (?:number|no\.?|nr\.?|id))?[ :#=]{1,3}"
_ASSIGNMENT = r"""["']? ?[:=] ?["']?"""

# A URL counts as PII if it contains credentials, a user profile path or a query parameter that identifies someone.
_PERSONAL_URL = re.compile(
    r"^\w+://[^/?#@]+@|/(?:~|@|users?/|profiles?/)\w|[?&](?:user(?:name|_?id)?|e?mail|(?:access_)?token|session)=[^&]",
    re.IGNORECASE,
)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_digit_count_validator(
    min_digits: int, max_digits: float = float("inf")
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_email_parser(domain_pattern: str) -> Parser:
    """Build a parser that expands from an at-sign, right over the domain and left over the mailbox name."""
    domain_regex = re.compile(domain_pattern)

    def parse(text: str, start: int, end: int, cursor: int) -> tuple[int | None, int]:
        match = domain_regex.match(text, end)
        email_start = start
        while (
            match
            and email_start > cursor
            and text[email_start - 1] in _MAILBOX_CHARACTERS
        ):
            email_start -= 1
        return (email_start, match.end()) if email_start < start else (None, end)

    return parse


def _make_anchored_parser(pattern: str, is_valid: Callable[[str], object]) -> Parser:
    """Build a parser for values that begin with their anchor."""
    value_regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, cursor: int) -> tuple[int | None, int]:
        match = value_regex.match(text, start)
        return (
            (start if is_valid(match[0]) else None, match.end())
            if match
            else (None, end)
        )

    return parse


def _make_keyword_parser(
    separator: str, pattern: str, is_valid: Callable[[str], object]
) -> Parser:
    """Build a parser for the value after a keyword. The keyword must start a word and is excluded from the span."""
    value_regex = re.compile(f"{separator}({pattern})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, cursor: int) -> tuple[int | None, int]:
        match = (
            None if text[start - 1 : start].isalpha() else value_regex.match(text, end)
        )
        return (
            (match.start(1) if is_valid(match[1]) else None, match.end())
            if match
            else (None, cursor)
        )

    return parse


def _expand_case_variants(*words: str) -> set[str]:
    return {
        variant
        for word in words
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


# Maps each PII kind to its anchors and parser.
_RULES: dict[str, tuple[Iterable[str], Parser]] = {
    "email": ("@", _make_email_parser(_DOMAIN)),
    "ip": (string.digits, _make_anchored_parser(r"[0-9]++(?:\.[0-9]++){0,3}", _is_ip)),
    "card": (string.digits, _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++", _is_card)),
    "phone": (
        "+",
        _make_anchored_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(9, 15)
        ),
    ),
    "spelled_email": (
        _expand_case_variants("[at]", " [at]", "(at)", " (at)"),
        _make_email_parser(_SPELLED_DOMAIN),
    ),
    "local_phone": (
        _expand_case_variants("tel", "tel.", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _NUMBER_LEAD,
            r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
            _make_digit_count_validator(7, 15),
        ),
    ),
    "url": (
        _expand_case_variants(
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "postgres://",
            "mysql://",
            "mongodb://",
        ),
        _make_anchored_parser(r"""[^\s<>"']*[\w/=]""", _PERSONAL_URL.search),
    ),
    "iban": (
        _expand_case_variants("iban"),
        _make_keyword_parser(
            _NUMBER_LEAD,
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3}|[A-Z0-9]{1,3})?",
            _is_iban,
        ),
    ),
    "ssn": (
        _expand_case_variants("ssn", "social security"),
        _make_keyword_parser(
            _NUMBER_LEAD, r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _is_social_security_number
        ),
    ),
    "account": (
        _expand_case_variants("account", "acct", "passport", "customer"),
        _make_keyword_parser(
            _NUMBER_LEAD,
            r"[A-Z0-9][A-Z0-9-]{4,32}[A-Z0-9]",
            _make_digit_count_validator(6),
        ),
    ),
    "secret": (
        _expand_case_variants(
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "access_key",
            "secret_key",
        ),
        _make_keyword_parser(
            _ASSIGNMENT, r"[A-Za-z0-9+/_-]{8,}+", _make_digit_count_validator(1)
        ),
    ),
}
PII_KINDS = tuple(_RULES)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parse) in _RULES.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    cursors = dict.fromkeys(PII_KINDS, 0)
    spans = []
    for last_index, (length, parsers) in automaton.iter(text):
        for kind, parse in parsers:
            if last_index + 1 - length >= cursors[kind]:
                start, cursors[kind] = parse(
                    text, last_index + 1 - length, last_index + 1, cursors[kind]
                )
                if start is not None:
                    spans.append(Span(kind, start, cursors[kind]))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Replace each span or group of overlapping spans with a placeholder. Return None if there are no spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def find_personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id column and PII ``spans`` of each row, without a shuffle.

    Spans are sorted in ``PII_KINDS`` order, then by start. Spans of the same kind never overlap, but spans of different
    kinds may. A candidate that fails validation is not searched for a shorter match. Texts are scanned in full
    regardless of length; null or empty texts have no spans. Duplicate rows and rows with null ids are preserved, and
    other columns are ignored.
    """

    def find_spans(texts: pa.Array) -> list:
        automaton = _build_anchor_automaton()
        return [[_spans(text, automaton) for text in texts.to_pylist()]]

    return map_texts(
        documents,
        text_column,
        find_spans,
        "spans array<struct<kind:string,start:bigint,end:bigint>>",
        [id_column],
    )


def mask_personal_data(
    documents: DataFrame, text_column: str = "text", length: str = "n_chars"
) -> DataFrame:
    """Replace each PII match with a placeholder for its kind, such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping matches become one placeholder, named after the first. If the ``length`` column exists, it is updated
    for masked texts. Rows without matches, including those with null text, are unchanged.
    """

    def mask_texts(texts: pa.Array) -> list:
        automaton = _build_anchor_automaton()
        return [
            [_mask_spans(text, _spans(text, automaton)) for text in texts.to_pylist()]
        ]

    masked_df = map_texts(
        documents,
        text_column,
        mask_texts,
        "masked string",
        [F.struct("*").alias("row")],
    )
    updates = {text_column: F.col("masked"), length: F.length("masked")}
    columns = {name: F.col("row")[name] for name in documents.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = F.coalesce(
            updates[name].cast(documents.schema[name].dataType), columns[name]
        )
    return masked_df.select(*(column.alias(name) for name, column in columns.items()))
