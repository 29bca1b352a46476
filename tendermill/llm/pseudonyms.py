"""Format-preserving pseudonymization of personally identifiable information (PII).

A keyed permutation maps each value that passes its format's validation to another valid value. For a given key, equal
values get the same pseudonym across documents and runs, so no lookup table is needed.
"""

import ipaddress
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct, zeroifnull

from tendermill.llm.corpus import map_texts
from tendermill.llm.feistel import FeistelCycle

PII_TYPES = ("secret", "email", "iban", "card", "ssn", "ip", "date", "phone")

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Month names by language.
ENGLISH_MONTHS = "January February March April May June July August September October November December"
SHORT_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# One- and two-digit international calling codes are listed explicitly. All others have three digits.
CALLING_CODE_PATTERN = (
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"
)

_DIGITS = "0123456789"
_KEY_PREFIX_PATTERN = "(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|[sr]k_live_)"
# False positives after a label such as "token:" in prose: a small number, or a word without digits or symbols.
_PROSE_PATTERN = re.compile(r"\d{1,3}|[^\d!@#$%^&*]{1,15}")
_SECRET_CHUNK_CHARS = 512
# Typographic spaces and hyphens used to keep a number on one line, mapped to their ASCII equivalents.
_PUNCTUATION_TO_ASCII = dict.fromkeys("\u00a0\u2007\u2009\u202f", " ") | dict.fromkeys(
    "\u2010\u2011\u2012", "-"
)
_NANP_PATTERN = r"[2-9]\d\d[2-9]\d{6}"
_OCTETS_BY_LENGTH = {
    len(str(low)): [str(n) for n in range(low, high)]
    for low, high in ((0, 10), (10, 100), (100, 256))
}


def _get_alphabet(character: str) -> str:
    """Return a character's substitutes: those in the same Unicode category and block if alphanumeric, else itself."""
    if not character.isalnum():
        return character
    block = ord(character) & ~0x7F
    category = unicodedata.category(character)
    return "".join(
        char
        for char in map(chr, range(block, block + 0x80))
        if unicodedata.category(char) == category
    )


def _permute_value(
    cycle: FeistelCycle,
    domain: str,
    parts: Sequence[str],
    get_alphabet: Callable[[str], Sequence[str]] = _get_alphabet,
    is_valid: Callable[[str], bool] = bool,
) -> str | None:
    """Encode the parts as a mixed-radix integer and return the cycle's next valid value, or None for invalid input."""
    if not is_valid("".join(parts)):
        return None
    alphabets = [get_alphabet(part) for part in parts]
    number = 0
    for part, alphabet in zip(reversed(parts), reversed(alphabets)):
        number = number * len(alphabet) + alphabet.index(part)

    def decode(encoded: int) -> str:
        decoded = []
        for alphabet in alphabets:
            encoded, index = divmod(encoded, len(alphabet))
            decoded.append(alphabet[index])
        return "".join(decoded)

    return decode(
        cycle.move(
            domain,
            number,
            math.prod(map(len, alphabets)),
            lambda candidate: is_valid(decode(candidate)),
        )
    )


def passes_luhn(number: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number) if digit in _DIGITS]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = "".join(filter(str.isalnum, iban))
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_issuable_ssn(number: str) -> bool:
    digits = re.sub(r"\D", "", number)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_hexadecimal(value: str) -> bool:
    return not value.strip("0123456789abcdefABCDEF")


def _get_hex_alphabet(character: str) -> str:
    return _DIGITS if character in _DIGITS else _get_alphabet(character)[:6]


def _extract_key_prefix(value: str) -> str:
    return re.match(f"{_KEY_PREFIX_PATTERN}?", value)[0]


def _replace_secret_chunk(cycle: FeistelCycle, chunk: str, start: int) -> str:
    domain = f"secret from {start}" if start else "secret"
    if _is_hexadecimal(chunk):
        return _permute_value(cycle, domain, chunk, _get_hex_alphabet)

    def has_same_format(candidate: str) -> bool:
        return not _is_hexadecimal(candidate) and _extract_key_prefix(
            candidate
        ) == _extract_key_prefix(chunk)

    return _permute_value(cycle, domain, chunk, is_valid=has_same_format)


def _replace_secret(cycle: FeistelCycle, value: str) -> str:
    """Permute a value in chunks to keep the cost linear in its length. Chunks are evenly sized so that none is tiny."""
    num_chunks = math.ceil(len(value) / _SECRET_CHUNK_CHARS)
    bounds = [len(value) * i // num_chunks for i in range(num_chunks + 1)]
    return "".join(
        _replace_secret_chunk(cycle, value[start:stop], start)
        for start, stop in pairwise(bounds)
    )


def _replace_assigned_secret(cycle: FeistelCycle, found: re.Match) -> str | None:
    """Replace a secret, excluding its key prefix and trailing punctuation so the pseudonym is context-independent."""
    value = found["value"]
    prefix = _extract_key_prefix(found["value"])
    end = next(
        (pos for pos in range(len(value), len(prefix), -1) if value[pos - 1].isalnum()),
        0,
    )
    if (
        not end
        or not (found.groupdict().get("quote") or prefix)
        and _PROSE_PATTERN.fullmatch(value[:end])
    ):
        return None
    return prefix + _replace_secret(cycle, value[len(prefix) : end]) + value[end:]


def _replace_prefixed_secret(cycle: FeistelCycle, found: re.Match) -> str | None:
    return _replace_secret(cycle, found["value"]) if len(found["value"]) >= 16 else None


def _replace_email(cycle: FeistelCycle, found: re.Match) -> str | None:
    return _permute_value(cycle, f"email at {found['host'].lower()}", found["value"])


def _replace_iban(cycle: FeistelCycle, found: re.Match) -> str | None:
    return _permute_value(
        cycle,
        "iban",
        found["value"],
        is_valid=lambda candidate: passes_mod_97(found["country"] + candidate),
    )


def _replace_card(cycle: FeistelCycle, found: re.Match) -> str | None:
    return _permute_value(cycle, "card", found["value"], is_valid=passes_luhn)


def _replace_ssn(cycle: FeistelCycle, found: re.Match) -> str | None:
    return _permute_value(cycle, "ssn", found["value"], is_valid=_is_issuable_ssn)


def _replace_ipv4(cycle: FeistelCycle, found: re.Match) -> str | None:
    parts = re.split(r"(\.)", found["value"])
    if any(octet not in _OCTETS_BY_LENGTH[len(octet)] for octet in parts[::2]):
        return None
    return _permute_value(
        cycle,
        "ip",
        parts,
        lambda part: "." if part == "." else _OCTETS_BY_LENGTH[len(part)],
    )


def _replace_ipv6(cycle: FeistelCycle, found: re.Match) -> str | None:
    """Replace an IPv6 address, neither adding nor removing leading zeros so all its abbreviations map consistently."""
    try:
        ipaddress.IPv6Address(found["value"])
    except ValueError:
        return None

    def get_part_alphabet(part: str) -> list[str]:
        if len(part) == 1:
            return list(_get_hex_alphabet(part))
        return (
            [part]
            if part[-1] == "0"
            else [part[:-1] + digit for digit in _get_hex_alphabet(part[-1]).strip("0")]
        )

    return _permute_value(
        cycle, "ip", re.findall(r":0*[^:]?|.", f":{found['value']}"), get_part_alphabet
    )[1:]


def _classify_phone_number(number: str) -> tuple[bool, bool]:
    """Return whether a number is in North American (NANP) format and whether it has a leading zero (a dial prefix)."""
    digits = re.sub(r"\D", "", number)
    return bool(re.fullmatch(_NANP_PATTERN, digits)), digits.startswith("0")


def _replace_phone(cycle: FeistelCycle, found: re.Match) -> str | None:
    phone_type = _classify_phone_number(found["value"])
    return _permute_value(
        cycle,
        "phone",
        found["value"],
        is_valid=lambda candidate: _classify_phone_number(candidate) == phone_type,
    )


def _ordinal_suffix(day: int, original_suffix: str) -> str:
    """Return a day's ordinal suffix in the language and case of ``original_suffix``. French has one only for day 1."""
    if original_suffix.lower() == "er":
        return original_suffix if day == 1 else ""
    suffix = (
        "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")
    )
    return suffix.upper() if original_suffix.isupper() else suffix


def _replace_date(
    cycle: FeistelCycle, found: re.Match, month_lists: Sequence[list[str]] = ()
) -> str | None:
    """Permute a date independently of its format. Days above 12 stay above 12, so the day/month order parses the same.

    A month name is replaced with one from the first list in ``month_lists`` that contains it.
    """
    day_group, month_group = "day", "month"
    if found.groupdict().get("either_order") and int(found[month_group]) > 12:
        day_group, month_group = month_group, day_group
    month_names = next(
        (names for names in month_lists if found[month_group] in names), None
    )
    month_number = (
        month_names.index(found[month_group]) + 1
        if month_names
        else int(found[month_group])
    )
    try:
        original_date = date(int(found["year"]), month_number, int(found[day_group]))
    except ValueError:
        return None

    ordinals = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)

    def has_same_day_range(index: int) -> bool:
        return (date.fromordinal(ordinals[index]).day > 12) == (original_date.day > 12)

    new_date = date.fromordinal(
        ordinals[
            cycle.move(
                "date",
                ordinals.index(original_date.toordinal()),
                len(ordinals),
                has_same_day_range,
            )
        ]
    )
    if month_names:
        fields = {
            month_group: month_names[new_date.month - 1],
            day_group: str(new_date.day).zfill(2 if found[day_group][0] == "0" else 1),
        }
    else:
        width = min(len(found[day_group]), len(found[month_group]))
        fields = {
            month_group: str(new_date.month).zfill(width),
            day_group: str(new_date.day).zfill(width),
        }
    fields["year"] = str(new_date.year)
    if suffix := found.groupdict().get("ending"):
        fields["ending"] = _ordinal_suffix(new_date.day, suffix)
    offset = found.start("value")
    edits = [
        (found.start(name) - offset, found.end(name) - offset, replacement)
        for name, replacement in fields.items()
    ]
    return _apply_edits(found["value"], edits)


class _PiiRule(NamedTuple):
    """A regex that captures PII in its ``value`` group, and a function that validates it and returns its pseudonym.

    Set ``ends_anywhere`` if a match can include words after the value; shorter matches are then tried as well.
    """

    kind: str
    pattern: re.Pattern
    replace: Callable[[FeistelCycle, re.Match], str | None]
    ends_anywhere: bool = False


def _number(
    value_pattern: str, lead: str = "", joiners: str = "./-", labels: str = ""
) -> re.Pattern:
    """Compile a regex for a value that is not part of a word or of a longer number delimited by ``joiners``.

    A time or a phone extension may follow the value. If ``labels`` is given, one of them must precede the value,
    because its digits alone are ambiguous.
    """
    label_pattern = (
        rf"""(?i:(?<![a-z])(?:{labels})(?:[ _]?(?:number|no))?)[ \t.:=#"']{{1,5}}+"""
        if labels
        else ""
    )
    left_boundary = rf"(?=[\d+(])(?<![^\W_])(?<!\d[{joiners}])"
    right_boundary = rf"(?:(?=T\d\d|x\d)|(?![^\W_]|[{joiners}]\d))"
    return re.compile(
        f"{label_pattern}{left_boundary}{lead}(?P<value>{value_pattern}){right_boundary}",
        re.A,
    )


def _build_named_month_rule(prefix: str, suffix: str, *months: str) -> _PiiRule:
    """Build a date rule matching a name from ``months``, in title, lower or upper case, between two patterns."""
    month_lists = [
        convert_case(names).split()
        for names in months
        for convert_case in (str.title, str.lower, str.upper)
    ]
    value_pattern = (
        f"{prefix}(?P<month>{'|'.join(dict.fromkeys(chain(*month_lists)))}){suffix}"
    )
    pattern = (
        _number(value_pattern)
        if prefix
        else re.compile(rf"\b(?=[A-Za-z]++\.? \d)(?P<value>{value_pattern})\b", re.A)
    )
    return _PiiRule("date", pattern, partial(_replace_date, month_lists=month_lists))


def _compile_dotted_secret_pattern(lead: str, character: str) -> re.Pattern:
    """Compile a regex for a secret of any length that may contain dots, stopping before the next secret's name."""
    return re.compile(
        rf"{lead}(?P<value>{character}++(?:=*+\.++(?!{character}*?{_SECRET_ASSIGNMENT_PATTERN}){character}++)*+)",
        re.A,
    )


def _build_iban_pattern(
    countries: str, min_length: int, max_length: int, letters: str
) -> str:
    return rf"(?<={countries})\d\d(?:[ -]?[{letters}\d]){{{min_length - 4},{max_length - 4}}}"


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_ORDINAL_DAY_PATTERN = rf"{_DAY}(?P<ending>(?i:st|nd|rd|th))?"
_ENGLISH_MONTH_LISTS = ENGLISH_MONTHS, SHORT_MONTHS, SHORT_MONTHS.replace("Sep", "Sept")
_SECRET_NAME_PATTERN = r"(?i:token|pass(?:word|wd|phrase)|pwd|secret|(?:api|access|secret|private)[_-]?key)"
_SECRET_ASSIGNMENT_PATTERN = rf"""(?:{_SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|[:=]?=|:)|--{_SECRET_NAME_PATTERN}[ \t])[ \t]*"""
_AUTH_SCHEME_PATTERN = r"""(?i:\bbearer|authorization["']?: ?["']?(?:basic|token)) """
_QUOTED_VALUE_PATTERN = (
    r"""(?P<quote>["'])(?P<value>(?:\\.|(?!(?P=quote)).)++)(?P=quote)"""
)
# An unquoted value ends at the first whitespace, quote, closing tag, next parameter or next secret.
_UNQUOTED_VALUE_PATTERN = rf"""(?P<value>(?:[\w-]++|(?!</|[&;,?]\w++=)[^\s"'](?![\w-]*?{_SECRET_ASSIGNMENT_PATTERN}))++)"""
# The ":" and "@" around a URL password delimit it, so it is treated as a quoted value.
_URL_PASSWORD_PATTERN = r"://[^\s:/@]*+(?P<quote>:)(?P<value>[^\s/?\"]+)@"
_EMAIL_SPECIAL_CHARS = ".%+'’&#$~-"
_EMAIL_PATTERN = rf"(?<![\w{_EMAIL_SPECIAL_CHARS}])[{_EMAIL_SPECIAL_CHARS}]*+(?P<value>\w[\w{_EMAIL_SPECIAL_CHARS}]*+)@(?P<host>(?:[\w-]++\.)+\w{{2,}})"
_KNOWN_COUNTRY_IBAN_PATTERN = "|".join(
    _build_iban_pattern(f"(?i:{'|'.join(countries.split())})", length, length, "A-Za-z")
    for length, countries in IBAN_COUNTRIES.items()
)
_GENERIC_IBAN_PATTERN = _build_iban_pattern("[A-Z]{2}", 15, 34, "A-Z")
_IBAN_PATTERN_TEMPLATE = (
    r"(?<![^\W_])(?P<country>[A-Za-z]{{2}})(?=\d\d)(?P<value>{})(?![^\W_])"
)
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_IPV4_PATTERN = (
    r"(?=\d)(?<![^\W_])(?<!\d\.)(?P<value>\d{1,3}(?:\.\d{1,3}){3})(?![^\W_]|\.\d)"
)
_IPV6_PATTERN = (
    r"(?i)(?<![^\W_])(?P<value>[\da-f]{4}(?:::?[\da-f]{1,4}){1,7})(?![^\W_]|\.\d)"
)
# Digit groups separated only by spaces match only if they form a valid NANP number.
_NATIONAL_PHONE_PATTERN = (
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[.-]\d{4}|[2-9]\d\d[ .-][2-9]\d\d \d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\d{7,14}|\(?\d(?:\)?[ .-]?\(?\d){6,13}"
_COUNTRY = f"(?>{CALLING_CODE_PATTERN})"
_SKIPPED_ZERO = r"(?:\(0\) ?)?+"
_DIAL_PREFIX_PATTERN = rf"(?:00{_COUNTRY}[ .-]?{_SKIPPED_ZERO}|\(?0)(?=[1-9])"
# Labels that precede a phone number in English, German, French and Spanish.
_PHONE_LABEL_PATTERN = (
    "tel|(?:tele|cell)?phone|mobile?|fax|call|telefon|tél|téléphone|teléfono|móvil"
)

# Earlier rules take precedence when matches overlap.
_PII_RULES = (
    _PiiRule("secret", re.compile(_URL_PASSWORD_PATTERN), _replace_assigned_secret),
    _PiiRule(
        "secret",
        _compile_dotted_secret_pattern(_AUTH_SCHEME_PATTERN, r"[\w/+~-]"),
        _replace_assigned_secret,
    ),
    _PiiRule(
        "secret",
        re.compile(_SECRET_ASSIGNMENT_PATTERN + _QUOTED_VALUE_PATTERN),
        _replace_assigned_secret,
    ),
    _PiiRule(
        "secret",
        re.compile(rf"""{_SECRET_ASSIGNMENT_PATTERN}["']?{_UNQUOTED_VALUE_PATTERN}"""),
        _replace_assigned_secret,
    ),
    _PiiRule(
        "secret",
        _compile_dotted_secret_pattern(rf"\b{_KEY_PREFIX_PATTERN}", r"[\w-]"),
        _replace_prefixed_secret,
    ),
    _PiiRule("email", re.compile(_EMAIL_PATTERN), _replace_email),
    _PiiRule(
        "phone",
        _number(_NANP_PATTERN, lead="1?", labels=_PHONE_LABEL_PATTERN),
        _replace_phone,
    ),
    _PiiRule(
        "phone",
        _number(
            rf"\d{{2,4}}/\d{{5,8}}|{_INTERNATIONAL_PHONE_PATTERN}",
            lead=_DIAL_PREFIX_PATTERN,
            labels=_PHONE_LABEL_PATTERN,
        ),
        _replace_phone,
    ),
    _PiiRule("ssn", _number(r"\d{9}", labels="ssn|social[ _]security"), _replace_ssn),
    _PiiRule(
        "iban",
        re.compile(_IBAN_PATTERN_TEMPLATE.format(_KNOWN_COUNTRY_IBAN_PATTERN), re.A),
        _replace_iban,
    ),
    _PiiRule(
        "iban",
        re.compile(_IBAN_PATTERN_TEMPLATE.format(_GENERIC_IBAN_PATTERN), re.A),
        _replace_iban,
        ends_anywhere=True,
    ),
    _PiiRule("ip", re.compile(_IPV6_PATTERN, re.A), _replace_ipv6),
    _PiiRule("card", _number(_CARD_PATTERN, joiners=".-"), _replace_card),
    _PiiRule("ssn", _number(r"\d{3}-\d\d-\d{4}"), _replace_ssn),
    _PiiRule("ip", re.compile(_IPV4_PATTERN, re.A), _replace_ipv4),
    *[
        _PiiRule(
            "date",
            _number(f"{_YEAR}{sep}{_MONTH}{sep}{_DAY}", joiners=sep),
            _replace_date,
        )
        for sep in "-/"
    ],
    _PiiRule(
        "date",
        _number(rf"{_YEAR}(?=\.\d\d\.\d\d)\.{_MONTH}\.{_DAY}", joiners="."),
        _replace_date,
    ),
    _PiiRule(
        "date",
        _number(f"{_MONTH}(?P<either_order>/){_DAY}/{_YEAR}", joiners="/"),
        _replace_date,
    ),
    *[
        _PiiRule(
            "date",
            _number(
                f"{_DAY}(?P<either_order>[{sep}]){_MONTH}[{sep}]{_YEAR}", joiners=sep
            ),
            _replace_date,
        )
        for sep in ".-"
    ],
    _build_named_month_rule(
        f"{_ORDINAL_DAY_PATTERN} (?i:of )?", rf"\.?,? {_YEAR}", *_ENGLISH_MONTH_LISTS
    ),
    _build_named_month_rule(
        "", rf"\.? {_ORDINAL_DAY_PATTERN},? {_YEAR}", *_ENGLISH_MONTH_LISTS
    ),
    _build_named_month_rule(f"{_DAY}[/-]", f"[/-]{_YEAR}", SHORT_MONTHS),
    _build_named_month_rule(rf"{_DAY}\. ", f" {_YEAR}", GERMAN_MONTHS),
    _build_named_month_rule(f"{_DAY}(?P<ending>(?i:er))? ", f" {_YEAR}", FRENCH_MONTHS),
    _build_named_month_rule(f"{_DAY} (?i:de) ", f" (?i:del?) {_YEAR}", SPANISH_MONTHS),
    _PiiRule(
        "phone",
        _number(_NATIONAL_PHONE_PATTERN, lead=r"(?:(?:\+|00)?1[ .-]?)?", joiners=".-"),
        _replace_phone,
    ),
    _PiiRule("phone", _number(r"\d{10}", lead=r"\+1[ .-]?"), _replace_phone),
    _PiiRule(
        "phone",
        _number(
            _INTERNATIONAL_PHONE_PATTERN, lead=rf"\+{_COUNTRY}\)?[ .-]?{_SKIPPED_ZERO}"
        ),
        _replace_phone,
    ),
    _PiiRule(
        "phone",
        _number(
            _INTERNATIONAL_PHONE_PATTERN,
            lead=rf"(?<!\d )(?!{_CARD_PATTERN})00{_COUNTRY}[ .-]{_SKIPPED_ZERO}",
        ),
        _replace_phone,
    ),
    _PiiRule("ssn", _number(r"\d{3} \d\d \d{4}"), _replace_ssn),
)


def _apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, stop, replacement in sorted(edits):
        parts += [text[cursor:start], replacement]
        cursor = stop
    return "".join(parts) + text[cursor:]


def _rematch_without_last_word(found: re.Match) -> re.Match | None:
    return found.re.match(
        found.string, found.start(), max(found.string.rfind(" ", *found.span()), 0)
    )


def _normalize_punctuation(text: str) -> str:
    for unicode_char, ascii_char in _PUNCTUATION_TO_ASCII.items():
        text = text.replace(unicode_char, ascii_char)
    return text


def _restore_punctuation(value: str, pseudonym: str) -> str:
    separators = (
        character
        for character in value
        if character in " -" or character in _PUNCTUATION_TO_ASCII
    )
    return re.sub("[ -]", lambda _: next(separators), pseudonym)


def _replace_pii(cycle: FeistelCycle, text: str) -> dict | None:
    """Return the pseudonymized text and the replacement count per PII type, or None if no PII is found."""
    masked_text = _normalize_punctuation(text)
    edits = []
    counts = Counter()
    for pii_type, pattern, replace, ends_anywhere in _PII_RULES:
        search_pos, mask_edits = 0, []
        while found := pattern.search(masked_text, search_pos):
            pseudonym = replace(cycle, found)
            while (
                ends_anywhere
                and not pseudonym
                and (shorter_match := _rematch_without_last_word(found))
            ):
                found = shorter_match
                pseudonym = replace(cycle, shorter_match)
            # A valid value may start inside an invalid match.
            search_pos = found.end() if pseudonym else found.start() + 1
            if pseudonym:
                start, stop = found.span("value")
                edits.append(
                    (start, stop, _restore_punctuation(text[start:stop], pseudonym))
                )
                mask_edits.append((*found.span(), "\n" * len(found[0])))
                counts[pii_type] += 1
        masked_text = _apply_edits(masked_text, mask_edits)
    return {"text": _apply_edits(text, edits), **counts} if edits else None


def _build_replacement_columns(key: bytes, step: int) -> dict[str, Column]:
    if not key:
        raise ValueError("pseudonyms need a key")
    cycle = FeistelCycle(key, step)
    row_type = pa.struct(
        [("text", pa.string()), *((pii_type, pa.int64()) for pii_type in PII_TYPES)]
    )

    def replace_batch(texts: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for index in np.flatnonzero(
            pc.match_substring_regex(
                texts,
                rf"[0-9@]|\b{_KEY_PREFIX_PATTERN}|{_SECRET_ASSIGNMENT_PATTERN}|{_AUTH_SCHEME_PATTERN}",
            )
        ):
            rows[index] = _replace_pii(cycle, texts[index].as_py())
        return pa.array([row or {} for row in rows], row_type)

    result = map_texts(
        lambda: replace_batch,
        ", ".join(["text string", *(f"{pii_type} long" for pii_type in PII_TYPES)]),
    )
    counts = struct(
        *(zeroifnull(result[pii_type]).alias(pii_type) for pii_type in PII_TYPES)
    )
    return {"text": coalesce(result["text"], "text"), "replaced": counts}


def pseudonymized_text(key: bytes) -> Column:
    """Return only the ``text`` column expression used by ``pseudonymize``."""
    return _build_replacement_columns(key, 1)["text"]


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``replaced`` struct with a count for each of ``PII_TYPES``.

    Card numbers must pass the Luhn check, IBANs must pass the mod-97 check, SSNs and IP addresses must be in range,
    and dates must be valid and between ``FIRST_DATE`` and ``LAST_DATE``; other values are left unchanged. Country
    codes, email domains, key prefixes, separators and letter case are preserved. Dates with slashes are parsed month
    first and those with dots or hyphens day first, unless that order is impossible. Month names may be in English,
    German, French or Spanish. An SSN without separators is detected only after a label such as ``SSN``. National phone
    numbers without separators or with a leading zero also need a label. Names and street addresses are not detected.

    A secret is a value of 16 or more characters after a known key prefix, a URL password, or a value that follows
    ``Bearer`` or is assigned to a name such as ``token`` (except an unquoted ordinary word or small number). It is
    replaced regardless of length, up to its closing quote or, if unquoted, up to whitespace or the next parameter.

    Rows are processed independently and without truncation, so null IDs and duplicate rows pass through. Texts without
    PII, including null and empty ones, are returned unchanged with counts of 0. An existing ``replaced`` column is
    overwritten, and empty input produces empty output.
    """
    return docs.withColumns(_build_replacement_columns(key, 1))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` with the same key. Dates are restored, but their padding or abbreviation may differ."""
    return docs.withColumns(_build_replacement_columns(key, -1))
