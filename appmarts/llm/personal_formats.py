"""Detection, validation and format-preserving pseudonymization for each PII type.

Each type has a regex and a function that returns the pseudonym for a match, or None if the match
fails validation. Pseudonyms depend on the value, not its separators, and also pass validation.
"""

import re
import string
import unicodedata
from collections.abc import Iterable
from datetime import date

from appmarts.llm.feistel import KeyedPermutation

MONTHS = "January February March April May June July August September October November December".split()

# One- and two-digit ITU-T E.164 calling codes; all others have three digits.
CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}", re.ASCII
)

_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"

# Slash-separated dates are parsed month-first, falling back to day-first if that is invalid.
DATE_LAYOUTS = [
    rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}",
    rf"{_MONTH}/{_DAY}/{_YEAR}",
    rf"{_DAY}[-./]{_MONTH}[-./]{_YEAR}",
    rf"{_DAY} {_MONTH_NAME} {_YEAR}",
    rf"{_MONTH_NAME} {_DAY}, {_YEAR}",
]


def email(found: str, order: KeyedPermutation) -> str | None:
    """Permute the letters and digits of the local part, preserving script and case."""
    local_part, domain = found.split("@")
    symbols = _strip_separators(local_part)
    if not symbols:
        return None
    return f"{_restore_separators(local_part, _permute_symbols(symbols, order, f'email@{domain.lower()}'))}@{domain}"


def iban(found: str, order: KeyedPermutation) -> str | None:
    """Keep the country code, permute the account number and recompute the check digits."""
    symbols = _strip_separators(found)
    if len(symbols) < 15:
        return None
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if check_digits != _iban_check_digits(country, account):
        # The last group may be an unrelated word or number after the IBAN, so retry without it.
        prefix, _, suffix = found.rpartition(" ")
        pseudonym = iban(prefix, order)
        return pseudonym and f"{pseudonym} {suffix}"
    account = _permute_symbols(account, order, f"iban {country}")
    return _restore_separators(
        found, country + _iban_check_digits(country, account) + account
    )


def card(found: str, order: KeyedPermutation) -> str | None:
    """Keep the leading network digit, permute the rest and recompute the Luhn check digit."""
    digits = _strip_separators(found)
    if digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_symbols(digits[1:-1], order, f"card {digits[0]}")
    return _restore_separators(found, payload + _luhn_digit(payload))


def ssn(found: str, order: KeyedPermutation) -> str | None:
    """Permute a US Social Security number within the ranges that can be issued."""
    domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    parts = [int(part) for part in found.split("-")]
    if not all(part in domain for part, domain in zip(parts, domains, strict=True)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*order.replace("ssn", parts, domains))


def ipv4(found: str, order: KeyedPermutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    raw_octets = found.split(".")
    octets = [int(octet) for octet in raw_octets]
    if max(octets) > 255:
        return None
    range_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    permuted = order.replace(
        "ipv4", octets, [range_by_width[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(new).zfill(len(old)) for new, old in zip(permuted, raw_octets, strict=True)
    )


def phone(found: str, order: KeyedPermutation) -> str | None:
    """Keep the calling code and permute the national number. Assume code 1 if there is no ``+``."""
    digits = _strip_separators(found)
    code = CALLING_CODE.match(digits)[0] if found.startswith("+") else digits[:-10]
    if code == "1" and len(digits) != 11:
        return None
    return _restore_separators(
        found, code + _permute_symbols(digits[len(code) :], order, f"phone {code or 1}")
    )


def calendar_date(found: str, order: KeyedPermutation) -> str | None:
    """Permute a date within its decade, preserving its format."""
    for pattern in DATE_LAYOUTS:
        match = re.fullmatch(pattern, found)
        parsed_date = match and _parse_date(match)
        if parsed_date:
            first_year = parsed_date.year - parsed_date.year % 10
            decade = range(
                *(date(first_year + years, 1, 1).toordinal() for years in (0, 10))
            )
            (ordinal,) = order.replace(
                f"date {first_year}", [parsed_date.toordinal()], [decade]
            )
            return _format_date_like(match, date.fromordinal(ordinal))
    return None


# Regex and pseudonymizer for each PII type. If several match at one position, the first is used.
FORMATS = {
    "email": (
        r"(?u:(?<![\w%+-])\w[\w.%+-]{0,63}+@[\w-]{1,63}(?:\.[\w-]{1,63})+)",
        email,
    ),
    "iban": (r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", iban),
    "card": (r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})\b", card),
    "ssn": (r"\d{3}-\d\d-\d{4}\b", ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)", ipv4),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"
        r"|\+1\d{10}\b|\+[2-9](?:[ .()-]{0,2}\d){7,14}\b(?![./-]\d)",
        phone,
    ),
    "date": (
        re.sub(r"P<\w+>", ":", f"(?:{'|'.join(DATE_LAYOUTS)})") + r"(?!\d)",
        calendar_date,
    ),
}


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _restore_separators(original: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumerics in ``original`` with ``symbols``, leaving separators in place."""
    replacements = iter(symbols)
    return "".join(next(replacements) if char.isalnum() else char for char in original)


def _permute_symbols(symbols: str, order: KeyedPermutation, tweak: str) -> str:
    return "".join(
        order.replace(tweak, symbols, [_alphabet(symbol) for symbol in symbols])
    )


def _alphabet(symbol: str) -> str:
    """Return the characters in the symbol's Unicode category and aligned 128-code-point range."""
    for ascii_alphabet in (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
    ):
        if symbol in ascii_alphabet:
            return ascii_alphabet
    range_start = ord(symbol) // 128 * 128
    category = unicodedata.category(symbol)
    candidates = map(chr, range(range_start, range_start + 128))
    return "".join(
        char for char in candidates if unicodedata.category(char) == category
    )


def _luhn_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _parse_date(match: re.Match) -> date | None:
    month = (
        MONTHS.index(match["month"]) + 1 if match["month"] in MONTHS else match["month"]
    )
    try:
        return date(int(match["year"]), int(month), int(match["day"]))
    except ValueError:
        return None


def _format_date_like(match: re.Match, new_date: date) -> str:
    formatted = match.string
    for name in sorted(("year", "month", "day"), key=match.start, reverse=True):
        number, old = getattr(new_date, name), match[name]
        new = MONTHS[number - 1] if old in MONTHS else str(number).zfill(len(old))
        formatted = formatted[: match.start(name)] + new + formatted[match.end(name) :]
    return formatted
