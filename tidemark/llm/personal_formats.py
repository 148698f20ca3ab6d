"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

A pseudonym is a valid value with the same length and layout as the original. It is independent of
spacing and case, so differently formatted mentions of the same value remain linkable.
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from ipaddress import IPv6Address
from typing import NamedTuple

from tidemark.llm.feistel import Permutation

# Domain of the date permutation.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# English month names, indexed by month number.
_MONTHS = (
    "- January February March April May June July August September October November December"
).split()
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX_LETTERS = "abcdef"


def _lowercase_letters(first: str, last: str) -> str:
    """Return the lowercase letters in an inclusive range that round-trip through uppercase."""
    letters = map(chr, range(ord(first), ord(last) + 1))
    return "".join(char for char in letters if char.islower() and char.upper().lower() == char)


# Symbols are substituted within their alphabet: digits, ASCII, accented Latin or Cyrillic letters.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    _lowercase_letters("à", "ž"),
    _lowercase_letters("\N{CYRILLIC SMALL LETTER A}", "\N{CYRILLIC SMALL LETTER DZHE}"),
)
_ALPHABET_BY_SYMBOL = {symbol: alphabet for alphabet in _ALPHABETS for symbol in alphabet}
_LETTER_OR_DIGIT = re.compile(f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS).upper()}]")


def _extract_symbols(value: str) -> str:
    return "".join(_LETTER_OR_DIGIT.findall(value)).lower()


def _apply_original_format(value: str, symbols: Iterable[str]) -> str:
    """Replace letters and digits in ``value`` with ``symbols``, preserving case and separators."""
    replacements = iter(symbols)
    return _LETTER_OR_DIGIT.sub(
        lambda match: next(replacements).upper() if match[0].isupper() else next(replacements), value
    )


def _permute_symbols(
    permute: Permutation, domain: str, symbols: str, is_valid: Callable[[str], object] = lambda _: True
) -> str:
    """Permute ``symbols``, mapping digits to digits and letters to letters."""
    alphabets = [_ALPHABET_BY_SYMBOL[symbol] for symbol in symbols]
    return "".join(permute.of_symbols(domain, symbols, alphabets, lambda s: is_valid("".join(s))))


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(product, 10)) for product in products) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_card(found: re.Match, permute: Permutation) -> str | None:
    digits = _extract_symbols(found["value"])
    if len(digits) < 13 or luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_symbols(permute, f"card {digits[0]}", digits[1:-1])
    return _apply_original_format(found["value"], payload + luhn_check_digit(payload))


def _permute_iban(found: re.Match, permute: Permutation) -> str | None:
    """Permute the longest valid IBAN prefix, as a match may include trailing words or numbers."""
    value = found["value"]
    while len(symbols := _extract_symbols(value)) >= 15:
        country, check_digits, account = symbols[:2], symbols[2:4], symbols[4:]
        if iban_check_digits(country, account) == check_digits:
            account = _permute_symbols(permute, f"iban {country}", account)
            return _apply_original_format(value, country + iban_check_digits(country, account) + account)
        value = value.rpartition(" ")[0]
    return None


def _permute_ssn(found: re.Match, permute: Permutation) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}").fullmatch
    digits = _extract_symbols(found["value"])
    if not is_valid_ssn(digits):
        return None
    return _apply_original_format(found["value"], _permute_symbols(permute, "social security", digits, is_valid_ssn))


def _permute_nanp_phone(found: re.Match, permute: Permutation) -> str:
    """Permute a NANP number, preserving its country code and area code and exchange validity."""

    def get_code_validity(number: str) -> tuple[bool, bool]:
        return number[0] > "1", number[3] > "1"

    digits = _extract_symbols(found["value"])
    country_code, number = digits[:-10], digits[-10:]
    permuted = _permute_symbols(permute, "phone", number, lambda candidate: get_code_validity(candidate) == get_code_validity(number))
    return _apply_original_format(found["value"], country_code + permuted)


def _permute_international_phone(found: re.Match, permute: Permutation) -> str | None:
    digits = _extract_symbols(found["value"])
    if not 8 <= len(digits) <= 15:
        return None
    permuted = _permute_symbols(permute, f"phone {digits[:2]}", digits[2:])
    return _apply_original_format(found["value"], digits[:2] + permuted)


def _permute_ipv4_address(found: re.Match, permute: Permutation) -> str | None:
    parts = found["value"].split(".")
    octets, alphabets = [int(part) for part in parts], [_OCTETS[len(part)] for part in parts]
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permute.of_symbols("ip address", octets, alphabets)))


def _hex_alphabets(symbols: str) -> list[str]:
    return [string.digits if symbol.isdigit() else _HEX_LETTERS for symbol in symbols]


def _permute_ipv6_address(found: re.Match, permute: Permutation) -> str | None:
    """Permute an IPv6 address, keeping leading zeros so compressed and expanded forms agree."""
    try:
        IPv6Address(found["value"])
    except ValueError:
        return None
    significant_digits_re = re.compile("[^0:][^:]*")
    groups = significant_digits_re.findall(found["value"].lower())
    # Shorter matches are usually false positives: slices or scoped names in source code.
    if len(groups) < 3:
        return None
    alphabets = []
    for first, *rest in map(_hex_alphabets, groups):
        alphabets += first.lstrip("0"), *rest
    permuted = iter(permute.of_symbols("ipv6 address", "".join(groups), alphabets))
    return significant_digits_re.sub(lambda match: _apply_original_format(match[0], permuted), found["value"])


def _permute_mac_address(found: re.Match, permute: Permutation) -> str:
    symbols = _extract_symbols(found["value"])
    permuted = permute.of_symbols("mac address", symbols, _hex_alphabets(symbols))
    return _apply_original_format(found["value"], permuted)


def _permute_email(found: re.Match, permute: Permutation) -> str:
    """Permute an email address, preserving the TLD and mapping each domain consistently."""
    local_part, domain, tld = found["name"], found["domain"], found["top"]
    new_local_part = _permute_symbols(permute, "mailbox", _extract_symbols(local_part))
    new_domain = _permute_symbols(permute, "mail domain", _extract_symbols(domain))
    return f"{_apply_original_format(local_part, new_local_part)}@{_apply_original_format(domain, new_domain)}.{tld}"


def _permute_credential(found: re.Match, permute: Permutation) -> str:
    return _apply_original_format(found["value"], _permute_symbols(permute, "credential", _extract_symbols(found["value"])))


class PiiFormat(NamedTuple):
    """A PII regex with a ``value`` capture group, and the function that pseudonymises it.

    ``twin`` returns the pseudonym, or None if the value is invalid. If only a prefix of the value
    is valid, the pseudonym has the length of that prefix.
    """

    kind: str
    pattern: re.Pattern
    twin: Callable[[re.Match, Permutation], str | None]


def _build_format(kind: str, replace_fn: Callable, value_pattern: str, before: str = "", after: str = "") -> PiiFormat:
    pattern = rf"(?<![A-Za-z0-9]){before}(?P<value>{value_pattern})(?![A-Za-z0-9]){after}"
    return PiiFormat(kind, re.compile(pattern, re.ASCII), replace_fn)


def _build_number_format(kind: str, replace_fn: Callable, value_pattern: str) -> PiiFormat:
    """Build a format that does not match inside a longer number."""
    return _build_format(kind, replace_fn, value_pattern, before=r"(?<!\d\.)", after=r"(?!\.\d)")


def _build_hex_format(kind: str, replace_fn: Callable, value_pattern: str) -> PiiFormat:
    """Build a format that does not match inside a longer hex byte sequence, such as a checksum."""
    before = rf"(?<!\b{_HEX}[:-])(?<!\b{_HEX}{{2}}[:-])"
    after = rf"(?![:-]{_HEX}{{1,2}}\b|\.\d)"
    return _build_format(kind, replace_fn, value_pattern, before, after)


def _build_date_format(template: str, least_day: int = 1) -> PiiFormat:
    """Build a format for dates matching ``template``. Pseudonyms keep the original length.

    ``least_day`` is the minimum day of the month for both the date and its pseudonym, so formats
    that are distinguishable only by a day above 12 remain unambiguous.
    """

    def format_date(ordinal: int) -> str:
        day = date.fromordinal(ordinal)
        return template.format(year=day.year, month=day.month, day=day.day, name=_MONTHS[day.month])

    def permute_date(found: re.Match, permute: Permutation) -> str | None:
        def is_valid(ordinals: list[int]) -> bool:
            has_same_length = len(format_date(*ordinals)) == len(found["value"])
            return has_same_length and date.fromordinal(*ordinals).day >= least_day

        month = _MONTHS.index(found["name"]) if "{name}" in template else int(found["month"])
        try:
            ordinal = date(int(found["year"]), month, int(found["day"])).toordinal()
        except ValueError:
            return None
        if format_date(ordinal) != found["value"] or not is_valid([ordinal]):
            return None
        return format_date(*permute.of_symbols("date", [ordinal], [_DATE_ORDINALS], is_valid))

    field_patterns = {"year": r"(?:19|20)\d\d", "month": r"\d\d?", "day": r"\d\d?"}
    field_patterns["name"] = "|".join(_MONTHS[1:])
    parts = string.Formatter().parse(template)
    value_pattern = "".join(f"{re.escape(text)}(?P<{name}>{field_patterns[name]})" for text, name, _, _ in parts)
    # Allow a trailing letter, such as the "T" separator in an ISO 8601 timestamp.
    pattern = rf"(?<!\d)(?<!\d\.)(?P<value>{value_pattern})(?!\.?\d)"
    return PiiFormat("date", re.compile(pattern, re.ASCII), permute_date)


# Accented Latin and Cyrillic letters.
_NON_ASCII_LETTERS = r"À-ÖØ-öø-ž\u0400-\u045f"
_DOMAIN_LABEL = f"[A-Za-z0-9{_NON_ASCII_LETTERS}-]{{1,63}}"
_DOMAIN = rf"(?P<domain>{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}})\.(?P<top>[A-Za-z]{{2,24}})"
_EMAIL = rf"(?P<name>[\w{_NON_ASCII_LETTERS}.%+-]{{1,64}})@{_DOMAIN}"
_HEX = "[0-9A-Fa-f]"
_IPV6 = rf"(?=[A-Fa-f:]{{0,38}}\d){_HEX}{{1,4}}(?:::?{_HEX}{{1,4}}){{2,7}}(?:::)?"
_MAC = rf"(?=[A-Fa-f:-]{{0,16}}\d){_HEX}{{2}}(?P<gap>[:-])(?:{_HEX}{{2}}(?P=gap)){{4}}{_HEX}{{2}}"
_GROUPED_CARD = r"\d{4}(?P<gap>[ -])(?:\d{6}|\d{4}(?P=gap)\d{4})(?P=gap)\d{4,5}"
_CARD = rf"\d{{16}}|[2-6]\d{{12,18}}|{_GROUPED_CARD}"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)"
_AREA_CODE = r"(?:\(\d{3}\) ?|\d{3}[.-])"
_NANP_PHONE = r"(?:\+?1[ .-]?)?" + _AREA_CODE + r"\d{3}[ .-]\d{4}|\+1(?: ?\d{3}){2} ?\d{4}"
_INTERNATIONAL_PHONE = r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
# Access token prefixes used by common services.
_TOKEN_PREFIX = "(?:Bearer |gh[oprsu]_|glpat-|xox[abp]-|[rs]k_(?:live|test)_)"

# Earlier formats take precedence when matches overlap.
FORMATS = (
    _build_format("email", _permute_email, _EMAIL),
    _build_format("credential", _permute_credential, "[A-Z0-9]{16}", before="A[KS]IA"),
    _build_format("credential", _permute_credential, r"(?=[\w+/-]{0,255}\d)[\w+/-]{8,256}", before=_SECRET_NAME),
    _build_format("credential", _permute_credential, r"(?=[\w-]{0,255}\d)[\w-]{16,256}", before=_TOKEN_PREFIX),
    _build_format("iban", _permute_iban, _IBAN),
    _build_hex_format("ip_address", _permute_ipv6_address, _IPV6),
    _build_hex_format("mac_address", _permute_mac_address, _MAC),
    _build_number_format("phone", _permute_nanp_phone, _NANP_PHONE),
    _build_number_format("ip_address", _permute_ipv4_address, r"\d{1,3}(?:\.\d{1,3}){3}"),
    _build_number_format("phone", _permute_international_phone, _INTERNATIONAL_PHONE),
    _build_number_format("card", _permute_card, _CARD),
    _build_number_format("phone", _permute_nanp_phone, r"[2-9]\d\d [2-9]\d\d[ .-]\d{4}"),
    _build_number_format("social_security", _permute_ssn, r"\d{3}-\d\d-\d{4}"),
    _build_date_format("{year}-{month:02}-{day:02}"),
    _build_date_format("{year}/{month:02}/{day:02}"),
    _build_date_format("{day:02}.{month:02}.{year}"),
    _build_date_format("{month:02}/{day:02}/{year}"),
    _build_date_format("{day:02}/{month:02}/{year}", least_day=13),
    _build_date_format("{month:02}-{day:02}-{year}"),
    _build_date_format("{day:02}-{month:02}-{year}", least_day=13),
    _build_date_format("{day}.{month}.{year}"),
    _build_date_format("{month}/{day}/{year}"),
    _build_date_format("{name} {day}, {year}"),
    _build_date_format("{day} {name} {year}"),
)
# Lines that do not match this pattern cannot match any PII format.
PII_PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
