"""PII recognizers: the pattern, validator and context words for each kind of personal data."""

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `pattern` finds candidate spans and `confirm` validates them. `hint` is an RE2 prefilter that
    must match every text containing a valid span; other texts are skipped. Nearby `cues` raise a
    span's `score` and `counter_cues` lower it. A `supplementary` recognizer ignores matches fully
    covered by spans from earlier recognizers.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirm: Callable[[str], bool] = bool
    cues: str = ""
    counter_cues: str = ""
    supplementary: bool = False


def is_card_number(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(candidate)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(candidate: str) -> bool:
    """Return whether the candidate has a valid IBAN length and mod-97 checksum."""
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_ipv4(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def is_phone_number(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def is_social_security_number(candidate: str) -> bool:
    """Return whether the candidate is a US SSN outside the ranges that are never issued."""
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_date(candidate: str) -> bool:
    for date_format in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y"):
        try:
            datetime.strptime(candidate, date_format)
        except ValueError:
            continue
        return True
    return False


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


# Context words in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = "email mail contact kontakt courriel correo"
_IP_CONTEXT_WORDS = "ip address host client login adresse dirección"
_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone tel call mobile fax telefon téléphone teléfono"
_ORDER_CONTEXT_WORDS = "order invoice serial tracking isbn part sku"

# IBAN length by country, used to find where an IBAN ends when another number follows it.
_IBAN_COUNTRIES_BY_LENGTH = {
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
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_COUNTRY_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_GENERIC_PATTERN = (
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
)

# The lookbehinds do not affect the results. They stop the search from restarting at every
# character of a long run of letters or digits, which would take quadratic time.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.8,
        cues=_EMAIL_CONTEXT_WORDS,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.7,
        confirm=is_ipv4,
        cues=_IP_CONTEXT_WORDS,
        counter_cues="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=r"[0-9](?:[\x20-]?[0-9]){13}",
        score=0.75,
        confirm=is_card_number,
        cues=_CARD_CONTEXT_WORDS,
        counter_cues=_ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        confirm=is_phone_number,
        cues=_PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?=[A-Z][A-Z][0-9])(?:{_IBAN_COUNTRY_PATTERN}|{_IBAN_GENERIC_PATTERN})\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        score=0.85,
        confirm=is_iban,
        cues="iban account bank konto compte cuenta",
        supplementary=True,
    ),
    Recognizer(
        "card_among_digits",
        r"(?<![0-9])(?:[2-6][0-9]{14,15}|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        hint=r"[0-9](?:[\x20-]?[0-9]){15}",
        score=0.55,
        confirm=is_card_number,
        cues=_CARD_CONTEXT_WORDS,
        counter_cues=_ORDER_CONTEXT_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "international_email",
        r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
        hint="@",
        score=0.6,
        cues=_EMAIL_CONTEXT_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=r":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirm=is_ipv6,
        cues=_IP_CONTEXT_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "area_code_phone",
        r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint=r"\([0-9]{3}\)",
        score=0.6,
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_ORDER_CONTEXT_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "national_phone",
        r"\b(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ /.-]?[0-9]){8,10})\b",
        hint=r"[0-9](?:[ /.-]?[0-9]){9}",
        score=0.35,
        confirm=is_phone_number,
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_ORDER_CONTEXT_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"-[0-9]{2}-[0-9]{4}",
        score=0.4,
        confirm=is_social_security_number,
        cues="ssn social security taxpayer",
        counter_cues=_ORDER_CONTEXT_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        hint=r"[./-][0-9]{1,2}[./-][0-9]",
        score=0.3,
        confirm=is_date,
        cues="born birth birthday dob geboren geburtsdatum naissance nacimiento",
        supplementary=True,
    ),
)
