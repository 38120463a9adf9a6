"""PII formats: how each is detected, validated and permuted into another valid value.

Punctuation is excluded from the permutation, so differently formatted variants of a value get the same pseudonym,
each in its original format. A format's pseudonymisation function returns None for a match that fails validation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple
from unicodedata import ucd_3_2_0

from placetag.llm.feistel import Feistel

# The range of day ordinals within which dates are permuted.
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = "January February March April May June July August September October November December".split()

# Valid area, group and serial numbers of a US social security number.
SOCIAL_SECURITY_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# IPv4 octet ranges, keyed by number of digits.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# IPv6 hextet ranges, keyed by number of significant digits.
HEXTETS = {size: range(16 ** (size - 1), 16**size) for size in range(1, 5)}

# Countries, by IBAN length, whose IBANs end in a full group of four, so the next word could be mistaken for a group.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}

# Accented Latin-1 letters whose uppercase form is also in Latin-1.
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

# Country calling codes of one, two or three digits.
CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)

# Valid digit counts for a phone number, including its calling code.
PHONE_DIGITS = range(8, 16)

# Characters are permuted within these classes, so hexadecimal and base-32 secrets keep their encoding.
SECRET_CLASSES = (
    "0189",
    "234567",
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)

# One unit of permutation: enough characters for a large domain, extended to the next separator up to a length limit.
_SECRET_CHUNK = re.compile(r".{1,8}[\w+/-]{0,4088}", re.ASCII | re.DOTALL)

_MONTH_NAMES = "|".join([*MONTHS, "Sept", *(name[:3] for name in MONTHS)])
_MONTH = f"(?:{_MONTH_NAMES}|{_MONTH_NAMES.upper()})"
_ORDINAL = "(?:st|nd|rd|th)"
_DATE_FIELD = rf"\d+|{_MONTH}"


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_matches(value: str, pattern: str, replacements: Iterable[str]) -> str:
    """Replace each match of ``pattern`` with the next item of ``replacements``."""
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), value)


def _permute_within_classes(
    cipher: Feistel, value: str, classes: Sequence[str], tweak: str
) -> str:
    """Permute ``value``, preserving the character class at each position. Characters in no class are unchanged."""
    alphabets = [
        next((alphabet for alphabet in classes if character in alphabet), character)
        for character in value
    ]
    shape = "".join(alphabet[0] for alphabet in alphabets)
    return "".join(cipher.permute_fields(value, alphabets, f"{tweak}:{shape}"))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit that completes a card number."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymise_card(cipher: Feistel, value: str) -> str | None:
    number = _extract_digits(value)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_within_classes(
        cipher, number[1:-1], [digits], f"card {number[0]}"
    )
    return _replace_matches(value, r"\d", payload + luhn_check_digit(payload))


def _pseudonymise_iban(cipher: Feistel, value: str) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_within_classes(
        cipher, account, [digits, ascii_uppercase], f"iban {country}"
    )
    return _replace_matches(
        value, r"\w", country + iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(cipher: Feistel, value: str) -> str | None:
    fields = [*map(int, value.split("-"))]
    if not all(
        field in domain for field, domain in zip(fields, SOCIAL_SECURITY_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_fields(fields, SOCIAL_SECURITY_FIELDS, "social security")
    )


def _pseudonymise_phone(cipher: Feistel, value: str) -> str | None:
    """Pseudonymise a phone number, preserving its calling code.

    A number without a calling code must be North American, where no area code or exchange starts with 0 or 1.
    A "(0)" trunk prefix is not part of the number and is left unchanged.
    """
    digit_pattern = r"(?!(?<=\()0\))\d"
    number = "".join(re.findall(digit_pattern, value))
    if len(number) not in PHONE_DIGITS:
        return None
    code = CALLING_CODE.match(number)[0] if value.startswith("+") else ""
    national = number[len(code) :]
    alphabets = [digits] * len(national)
    if code in ("", "1"):
        alphabets[0], alphabets[3] = (
            digits[:2] if national[i] in "01" else digits[2:] for i in (0, 3)
        )
    if not code and digits[:2] in alphabets:
        return None
    return _replace_matches(
        value,
        digit_pattern,
        [*code, *cipher.permute_fields(national, alphabets, f"phone {code or 1}")],
    )


def _pseudonymise_ipv4(cipher: Feistel, value: str) -> str | None:
    octets, domains = zip(
        *((int(octet), OCTETS[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ip address")))


def _pseudonymise_ipv6(cipher: Feistel, value: str) -> str | None:
    """Permute all hextets except the first, which gives the address type, and zeros, which "::" may abbreviate."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    prefix = value[:4]
    rest = value[4:]
    nonzero_pattern = r"0*[^0:]\w*"
    hextets = re.findall(nonzero_pattern, rest)
    if len(hextets) < 2:
        return None
    domains = [HEXTETS[len(hextet.lstrip("0"))] for hextet in hextets]
    permuted = cipher.permute_fields(
        [int(hextet, 16) for hextet in hextets], domains, f"ipv6 {prefix.lower()}"
    )
    pseudonym = prefix + _replace_matches(
        rest,
        nonzero_pattern,
        (f"{new:0{len(old)}x}" for new, old in zip(permuted, hextets)),
    )
    return pseudonym.upper() if value.isupper() else pseudonym


def _infer_date_order(value: str) -> str:
    """Infer the field order. Year-last numeric dates with slashes or hyphens are month-first (US) where possible."""
    first, second, _ = re.findall(_DATE_FIELD, value)
    if first.isalpha():
        return "mdy"
    if len(first) == 4:
        return "ymd"
    return "dmy" if second.isalpha() or "." in value or int(first) > 12 else "mdy"


def _ordinal_suffix(day: int) -> str:
    return (
        "th" if day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")
    )


def _format_date_like(new_date: date, value: str, old_fields: dict[str, str]) -> str:
    """Format ``new_date`` like ``value`` (parsed as ``old_fields``), but month-first if it would be parsed that way."""
    new_fields = {
        name: str(number).zfill(len(old_fields[name]))
        for name, number in zip("ymd", (new_date.year, new_date.month, new_date.day))
    }
    if old_fields["m"].isalpha():
        is_full_name = old_fields["m"].title() in MONTHS and not re.search(
            "(?i:-may|may[.])", value
        )
        name = MONTHS[new_date.month - 1][: None if is_full_name else 3]
        new_fields["m"] = name.upper() if old_fields["m"].isupper() else name
        if not (old_fields["d"].startswith("0") or "-" in value):
            new_fields["d"] = str(new_date.day)
    template = re.sub(rf"(?<=\d){_ORDINAL}", _ordinal_suffix(new_date.day), value)
    candidate = _replace_matches(template, _DATE_FIELD, map(new_fields.get, old_fields))
    return _replace_matches(
        template, _DATE_FIELD, map(new_fields.get, _infer_date_order(candidate))
    )


def _pseudonymise_date(cipher: Feistel, value: str) -> str | None:
    fields = dict(zip(_infer_date_order(value), re.findall(_DATE_FIELD, value)))
    month = (
        int(fields["m"])
        if fields["m"].isdigit()
        else [name[:3] for name in MONTHS].index(fields["m"][:3].title()) + 1
    )
    try:
        index = DAYS.index(date(int(fields["y"]), month, int(fields["d"])).toordinal())
    except ValueError:
        return None
    return _format_date_like(
        date.fromordinal(DAYS[cipher.permute(index, len(DAYS), "date")]), value, fields
    )


def _pseudonymise_email(cipher: Feistel, value: str) -> str:
    """Permute the local part and keep the domain. Addresses differing only in case still match case-insensitively."""
    local_part, _, domain = value.partition("@")
    permuted = _permute_within_classes(
        cipher,
        local_part.lower(),
        [digits, ascii_lowercase, ACCENTED],
        f"email {domain.lower()}",
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(permuted, local_part)
        )
        + "@"
        + domain
    )


@cache
def _unicode_class(character: str) -> str:
    """Return the alphanumerics in the same Unicode category and block of 128 code points as ``character``.

    The Unicode version used for categories is pinned to keep pseudonyms stable.
    """
    block_start = ord(character) // 128 * 128
    category = ucd_3_2_0.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        char
        for char in block
        if char.isalnum() and ucd_3_2_0.category(char) == category
    )


def _pseudonymise_secret(cipher: Feistel, value: str) -> str:
    """Permute a secret chunk by chunk in linear time, using a digest of the preceding chunks as the tweak.

    A secret therefore keeps its pseudonym when text is appended to it, such as the next parameter of a URL.
    """
    prefix = re.match(r"A[KS]IA|[^=:]+[=:] ?", value)[0]
    parts, tweak = [prefix], "secret"
    for chunk in _SECRET_CHUNK.findall(value, len(prefix)):
        unicode_classes = {
            _unicode_class(char)
            for char in chunk
            if char.isalnum() and not char.isascii()
        }
        parts.append(
            _permute_within_classes(
                cipher, chunk, [*SECRET_CLASSES, *unicode_classes], tweak
            )
        )
        tweak = hashlib.sha256(
            f"{tweak}:{parts[-1] if cipher.reverse else chunk}".encode()
        ).hexdigest()
    return "".join(parts)


class PiiFormat(NamedTuple):
    pattern: str
    pseudonym: Callable[[Feistel, str], str | None]


# Unlike a word boundary, this also ends a value before an underscore, as in a file name.
_END_BOUNDARY = r"(?![A-Za-z\d])"
_EMAIL_LOCAL_CHARS = rf"\wß{ACCENTED}{ACCENTED.upper()}"
_FULL_GROUP_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
    for length, countries in FULL_GROUP_IBANS.items()
)

# A quoted secret ends at the closing quote on the same line; an unquoted one ends at whitespace or at a quote not
# followed by a word character. Trailing punctuation is treated as part of the sentence and excluded.
_QUOTED_SECRET = (
    r"(?<={0})(?![\s),;])(?=(?:[^{0}\\\n]|\\.)*{0})(?:[^{0}\\\n]|\\.){{8,}}"
)
_UNQUOTED_SECRET = r"""(?!["'])(?:[^\s"']|["'](?=\w)){8,}"""
_SECRET_VALUE = r"(?u:(?:{}|{}|{})(?<=[\w+/-]))".format(
    *map(_QUOTED_SECRET.format, "\"'"), _UNQUOTED_SECRET
)


def _any_of(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)}){_END_BOUNDARY}"


# If several formats match at the same position, the first that passes validation takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        _any_of(
            rf"[{_EMAIL_LOCAL_CHARS}][{_EMAIL_LOCAL_CHARS}.%+'-]{{0,63}}@(?:[A-Za-z\d-]{{1,63}}\.){{1,127}}[A-Za-z]{{2,63}}"
        ),
        _pseudonymise_email,
    ),
    "secret": PiiFormat(
        rf"A[KS]IA[A-Z\d]{{16}}{_END_BOUNDARY}"
        r"|(?i:password|passwd|secret|token|api[_-]?key)"
        rf"""(?: ?= ?["']?|"?: ?["']|: ?(?=[^\s\d"']{{0,64}}\d)){_SECRET_VALUE}""",
        _pseudonymise_secret,
    ),
    "iban": PiiFormat(
        _any_of(
            _FULL_GROUP_IBAN,
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,4}",
        ),
        _pseudonymise_iban,
    ),
    "card": PiiFormat(
        _any_of(
            r"[2-9]\d{12,18}",
            r"[2-9]\d{3}(?:[ -]\d{4}){3}",
            r"[2-9]\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymise_card,
    ),
    "social_security": PiiFormat(_any_of(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    "phone": PiiFormat(
        _any_of(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"\+1(?:[ -]?\d){10}",
            r"\+[2-9](?:[ -]?\d){7,14}",
            r"\+[2-9]\d{0,2} ?\((?:0|\d{2,4})\)(?:[ -]?\d){5,11}",
            r"\+[2-9]\d{0,2}(?:\.\d{1,4}){3,6}",
        ),
        _pseudonymise_phone,
    ),
    "ip_address": PiiFormat(
        _any_of(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"), _pseudonymise_ipv4
    ),
    "ipv6_address": PiiFormat(
        _any_of(r"(?i:(?:[23][\da-f]|f[cde])[\da-f]{2}(?:::?[\da-f]{1,4}){2,7})"),
        _pseudonymise_ipv6,
    ),
    "date": PiiFormat(
        r"\d{4}(?:-\d\d-|/\d\d/)\d\d(?=T\d)|"
        + _any_of(
            r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?",
            r"\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}",
            rf"{_MONTH}\.? \d\d?{_ORDINAL}?,? \d{{4}}",
            rf"\d\d?(?:{_ORDINAL}(?: of)?)? {_MONTH}\.?,? \d{{4}}",
            rf"\d\d?-{_MONTH}-\d{{4}}",
        ),
        _pseudonymise_date,
    ),
}

# Every value of every format contains a match for this pattern.
PII_PREFILTER_PATTERN = r"[0-9@=:]|A[KS]IA"
