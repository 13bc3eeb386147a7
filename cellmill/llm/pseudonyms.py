"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is matched by a regex, validated, and mapped to its rank among all values of its format. A keyed
Feistel network permutes those ranks. Equal values therefore get the same pseudonym in every document
without a lookup table or shuffle, distinct values never collide, and check digits stay valid.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, make_valid_utf8, when

from cellmill.llm.batches import batch_udf
from cellmill.llm.frames import private_name

Permute = Callable[[int, int], int]

_FEISTEL_ROUNDS = 10
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]")
_NUMBER_END_PATTERN = r"(?!\w|[.-]\d)"
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
# Valid IPv4 octet values, keyed by number of digits.
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# The valid area, group and serial numbers of a US social security number.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)
# Country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}


def feistel(
    key: bytes, tweak: str, value: int, size: int, inverse: bool = False
) -> int:
    """Apply a keyed permutation of `range(size)`, or its inverse, to `value`.

    The network permutes the smallest square domain that contains the range, and uses cycle walking until the
    result is back in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
    """
    modulus = math.isqrt(size - 1) + 1
    keyed_hash = hashlib.shake_256(
        hashlib.sha256(key).digest() + f"{tweak}/{size}/".encode()
    )
    while True:
        halves = list(divmod(value, modulus))
        for round_no in (
            reversed(range(_FEISTEL_ROUNDS)) if inverse else range(_FEISTEL_ROUNDS)
        ):
            round_hash = keyed_hash.copy()
            round_hash.update(f"{round_no}/{halves[1 - round_no % 2]}".encode())
            offset = int.from_bytes(
                round_hash.digest(modulus.bit_length() // 8 + 16), "big"
            )
            halves[round_no % 2] = (
                halves[round_no % 2] + (-offset if inverse else offset)
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < size:
            return value


def _permute_choices(values: list, domains: list, permute: Permute) -> list:
    """Permute a tuple of values, each from its own domain, as a single mixed-radix number."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _get_replacement_alphabet(char: str, letters: str) -> Sequence[str]:
    """Return the possible replacements for `char`: digits, `letters`, or non-ASCII characters of its script and category.

    The few letters that are alone in their class, such as U+00DF (sharp s), are therefore left unchanged.
    """
    if char.isascii():
        return string.digits if char.isdigit() else letters

    def classify(candidate: str) -> tuple:
        return (
            unicodedata.name(candidate, "").partition(" ")[0],
            unicodedata.category(candidate),
            _has_other_case(candidate),
        )

    char_class = classify(char)
    block_start = ord(char) // 128 * 128
    return [
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if classify(candidate) == char_class
    ]


def _has_other_case(char: str) -> bool:
    return char != char.swapcase() and char == char.swapcase().swapcase()


def _is_capital(char: str) -> bool:
    return char.isupper() and _has_other_case(char)


def _permute_characters(
    value: str, permute: Permute, letters: str = string.ascii_lowercase
) -> str:
    """Map digits to digits and letters to letters of the same case and script, leaving other characters unchanged."""
    chars = [
        char.lower() if _is_capital(char) else char
        for char in _ALPHANUMERIC_PATTERN.findall(value)
    ]
    alphabets = [_get_replacement_alphabet(char, letters) for char in chars]
    return _fill_template(value, "".join(_permute_choices(chars, alphabets, permute)))


def _fill_template(template: str, chars: str) -> str:
    """Replace the template's letters and digits with `chars`, preserving the template's case."""
    char_iter = iter(chars)
    return _ALPHANUMERIC_PATTERN.sub(
        lambda match: (
            next(char_iter).upper() if _is_capital(match[0]) else next(char_iter)
        ),
        template,
    )


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _pseudonymize_email(value: str, permute: Permute) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_permute_characters(address, permute)}.{tld}"


def _pseudonymize_iban(value: str, permute: Permute) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permute)
    return _fill_template(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_card(value: str, permute: Permute) -> str | None:
    digits = re.sub("[ -]", "", value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], permute)
    return _fill_template(value, payload + _luhn_check_digit(payload))


def _pseudonymize_ssn(value: str, permute: Permute) -> str | None:
    parts = [int(part) for part in re.split("[ -]", value)]
    if any(
        part not in valid_range for part, valid_range in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return _fill_template(
        value,
        "{:03}{:02}{:04}".format(
            *_permute_choices(parts, list(_SSN_PART_RANGES), permute)
        ),
    )


def _pseudonymize_ipv4(value: str, permute: Permute) -> str | None:
    octets = [int(part) for part in value.split(".")]
    octet_ranges = [_OCTETS_BY_LENGTH[len(part)] for part in value.split(".")]
    if any(
        octet not in valid_range for octet, valid_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(map(str, _permute_choices(octets, octet_ranges, permute)))


def _pseudonymize_hex(value: str, permute: Permute) -> str | None:
    return (
        _permute_characters(value, permute, "abcdef")
        if re.search("[0-9]", value)
        else None
    )


def _pseudonymize_ipv6(value: str, permute: Permute) -> str | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return _pseudonymize_hex(value, permute)


def _pseudonymize_date(value: str, permute: Permute) -> str | None:
    parts = re.split("[-/.]", value)
    default_order = "ymd" if len(parts[0]) == 4 else "mdy" if "/" in value else "dmy"
    is_swapped = default_order != "ymd" and int(parts[default_order.index("m")]) > 12
    order = default_order[1] + default_order[0] + "y" if is_swapped else default_order
    try:
        original = date(*(int(parts[order.index(field)]) for field in "ymd"))
    except ValueError:
        return None
    if not _FIRST_DAY <= original.toordinal() <= _LAST_DAY:
        return None

    def get_format_signature(day: date) -> tuple:
        """Return the properties a replacement must share to keep the same field widths and parse in the same order."""
        return is_swapped and day.day > 12, min(map(len, parts)) == 1 and (
            day.month < 10,
            day.day < 10,
        )

    def permute_date(day: date) -> date:
        return date.fromordinal(
            _FIRST_DAY
            + permute(day.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1)
        )

    candidate = permute_date(original)
    while get_format_signature(candidate) != get_format_signature(original):
        candidate = permute_date(candidate)
    fields = {"y": candidate.year, "m": candidate.month, "d": candidate.day}
    return _fill_template(
        value,
        "".join(f"{fields[field]:0{len(part)}}" for field, part in zip(order, parts)),
    )


def _pseudonymize_phone(value: str, permute: Permute) -> str | None:
    digits = re.sub("[^0-9]", "", value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    return _fill_template(
        value,
        digits[:prefix_length] + _permute_characters(digits[prefix_length:], permute),
    )


@dataclass(frozen=True)
class PiiType:
    """A type of PII. `pseudonym` returns None when a match of `pattern` fails validation."""

    name: str
    pattern: re.Pattern
    pseudonym: Callable[[str, Permute], str | None]


def _compile_number_pattern(pattern: str, end: str = _NUMBER_END_PATTERN) -> re.Pattern:
    """Compile `pattern` so it cannot match inside a longer word, number or version. Commas and slashes are delimiters."""
    return re.compile(
        rf"(?=[\d+(A-Z])(?<!\w)(?<!\d[.-])(?:{pattern})(?:{end})", re.ASCII
    )


def _iban_pattern(length: int, countries: str) -> str:
    n_groups, remainder = divmod(length - 5, 4)
    return rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{n_groups}}} ?[A-Z\d]{{{remainder + 1}}}"


_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
# After eleven digits a space ends the match, so it does not consume the start of the next number.
_INTERNATIONAL_PHONE_PATTERN = r"\+\d(?:[ ().-]{0,2}\d){7,10}(?:[.-]?\d){0,4}"
_DATE_PATTERN = r"\d{4}([/-])\d\d?\1\d\d?|\d\d?([/.-])\d\d?\2\d{4}"
_MAC_ADDRESS_PATTERN = (
    r"\b(?<!\b[\da-f]{2}[:-])[\da-f]{2}([:-])(?:[\da-f]{2}\1){4}[\da-f]{2}(?![:-]?\w)"
)
# Require at least three groups: shorter matches are local addresses, or slice or scope syntax in source code.
_IPV6_PATTERN = r"(?<![\w:])[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7}(?![:.]?\w)"

# When matches overlap, the type listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}\b"),
        _pseudonymize_email,
    ),
    PiiType(
        "ipv6", re.compile(_IPV6_PATTERN, re.ASCII | re.IGNORECASE), _pseudonymize_ipv6
    ),
    PiiType(
        "mac",
        re.compile(_MAC_ADDRESS_PATTERN, re.ASCII | re.IGNORECASE),
        _pseudonymize_hex,
    ),
    PiiType(
        "iban",
        _compile_number_pattern(
            "|".join(starmap(_iban_pattern, _IBAN_COUNTRIES_BY_LENGTH.items()))
        ),
        _pseudonymize_iban,
    ),
    PiiType(
        "ipv4", _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiType(
        "date",
        _compile_number_pattern(
            _DATE_PATTERN, end=rf"{_NUMBER_END_PATTERN}|(?=T\d\d:\d\d)"
        ),
        _pseudonymize_date,
    ),
    PiiType(
        "phone",
        _compile_number_pattern(
            f"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}"
        ),
        _pseudonymize_phone,
    ),
    PiiType(
        "ssn", _compile_number_pattern(r"\d{3}([ -])\d\d\1\d{4}"), _pseudonymize_ssn
    ),
    PiiType(
        "card",
        _compile_number_pattern(
            r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"
        ),
        _pseudonymize_card,
    ),
)


def pseudonymize_text(
    text: str, key: bytes, kinds: Sequence[PiiType] = PII_TYPES, inverse: bool = False
) -> tuple[str, list[dict]]:
    """Return the text with valid PII replaced, plus the type and span of each finding. Text length is preserved."""
    chars, findings = list(text), []

    def replace_match(pii_type: PiiType, offset: int, match: re.Match) -> str:
        """Write a valid match's pseudonym into `chars`, and mask the match so later PII types skip it."""
        pseudonym = pii_type.pseudonym(
            match[0], partial(feistel, key, pii_type.name, inverse=inverse)
        )
        if pseudonym is None:
            return match[0]
        start = offset + match.start()
        end = offset + match.end()
        chars[start:end] = pseudonym
        findings.append({"kind": pii_type.name, "start": start, "end": end})
        return "\0" * len(pseudonym)

    for line in re.finditer("^[^0-9@\n]*[0-9@].*", text, re.MULTILINE):
        masked_line = line[0]
        for pii_type in kinds:
            masked_line = pii_type.pattern.sub(
                partial(replace_match, pii_type, line.start()), masked_line
            )
    return "".join(chars), sorted(findings, key=lambda finding: finding["start"])


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[PiiType] = PII_TYPES,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize PII in `text` and add `findings`, with (kind, start, end) in character offsets for each value.

    Numbers with a bad check digit, invalid dates and addresses, and all other text are left unchanged.
    Card numbers keep their first digit, phone numbers any prefix before the last ten digits, IBANs their
    country code and email addresses their top-level domain. Dates stay between 1900 and 2099, and
    timestamps keep their time of day. Pass `inverse` with the same key to restore the original values.

    Null text stays null and has no findings. Rows are processed independently, so ids are ignored, duplicate rows
    get identical results and empty input produces empty output. An existing `findings` column is overwritten.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    replace_pii = partial(pseudonymize_text, key=key, kinds=kinds, inverse=inverse)
    finding_type = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    )

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = [
            (None, []) if text is None else replace_pii(text)
            for text in texts.to_pylist()
        ]
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "findings": pa.list_(finding_type)}),
        )

    # Every PII type requires a digit or an @, so texts with neither are never sent from the JVM to Python.
    candidate_text = when(col("text").rlike("[0-9@]"), make_valid_utf8("text"))
    result_schema = (
        "text string, findings array<struct<kind: string, start: int, end: int>>"
    )
    result_col = private_name("found")
    return (
        docs.withColumn(
            result_col, batch_udf(pseudonymize_batch, result_schema)(candidate_text)
        )
        .withColumns(
            {
                "text": coalesce(col(result_col)["text"], "text"),
                "findings": col(result_col)["findings"],
            }
        )
        .drop(result_col)
    )
