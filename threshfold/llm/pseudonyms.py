"""Format-preserving pseudonymization of PII, implemented entirely with Spark SQL expressions.

A value that passes its format's validation is encoded as an array of mixed-radix digits, permuted with a keyed Feistel
network, and rendered in the original format. A card number therefore maps to another valid card number, and a date to
another valid date. The mapping is deterministic across documents, collision-free, and reversible with the key. No
lookup table is stored or shuffled.
"""

import calendar
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.frames import require_columns
from threshfold.functions.columns import ColumnOrName, as_column, nested_literal
from threshfold.llm.alphabets import wide_alphabets

FEISTEL_ROUNDS = 10
FIRST_YEAR, LAST_YEAR = 1900, 2099
MONTH_NAMES = "January February March April May June July August September October November December".split()
# Dates are permuted within their month and day classes, because these affect formatting and parsing: whether a number
# has one digit, whether a day could be parsed as a month, and whether a month name equals its abbreviation.
MONTH_CLASSES = ((1, 2, 3, 4, 6, 7, 8, 9), (5,), (10, 11, 12))
DAY_CLASSES = (range(1, 10), range(10, 13), range(13, 32))
_MONTH_PATTERN = f"(?:{'|'.join(MONTH_NAMES + [name[:3] for name in MONTH_NAMES])})"
# Maps each date format's regex to its field order. The first match takes precedence.
DATE_PATTERNS = {
    r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d": "ymd",
    r"(?:0?[1-9]|1[0-2])(?:/\d\d?/|-\d\d?-)\d{4}": "mdy",
    r"\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.| " + _MONTH_PATTERN + r" )\d{4}": "dmy",
    _MONTH_PATTERN + r" \d\d?,? \d{4}": "mdy",
}
# Card network prefixes (ISO/IEC 7812).
CARD_PREFIX_PATTERN = "[3-6]|2[2-7]"
# One- and two-digit country calling codes (ITU-T E.164). All others have three digits.
SHORT_CALLING_CODE_PATTERN = (
    "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
)
# Countries whose IBAN ends with a full four-character group, keyed by IBAN length (ISO 13616 registry).
FULL_GROUP_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
MAX_PHONE_DIGITS = 15
DIGITS = "0123456789"
HEX_DIGITS = "0123456789abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Takes digits and their radices, both integer arrays, and returns the permuted digits.
Permutation = Callable[[Column, Column], Column]


def feistel(digits: Column, radices: Column, key: str, reverse: bool = False) -> Column:
    """Permute an array of digits. Each round adds a keyed hash of one half to the other, digit by digit."""

    def run_rounds(radices: Column) -> Column:
        midpoint = F.shiftright(F.size(radices), 1)

        def apply_round(state: Column, round_no: Column) -> Column:
            def is_updated(i: Column) -> Column:
                return (i < midpoint) == (round_no % 2 == 0)

            def shift_digit(digest: Column, digit: Column, i: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, i), radices[i]) * (
                    -1 if reverse else 1
                )
                return F.when(
                    is_updated(i), F.pmod(digit + shift, radices[i]).cast("int")
                ).otherwise(digit)

            fixed_half = F.filter(state, lambda _, i: ~is_updated(i)).cast(
                "array<string>"
            )
            digest = F.sha2(
                F.concat_ws(",", F.lit(key), round_no, F.size(state), fixed_half), 256
            )
            return _let(
                digest,
                lambda digest: F.transform(
                    state, lambda digit, i: shift_digit(digest, digit, i)
                ),
            )

        rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
        return F.aggregate(
            F.reverse(rounds) if reverse else rounds,
            digits.cast("array<int>"),
            apply_round,
        )

    return _let(radices, run_rounds)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _permute_characters(
    value: Column, permute: Permutation, *alphabets: str, any_script: bool = False
) -> Column:
    """Permute each character within its alphabet, preserving case.

    Characters outside the alphabets are left unchanged and do not affect the permutation.
    """

    def encode_char(char: Column) -> Column:
        folded = F.when(F.upper(F.lower(char)) == char, F.lower(char)).otherwise(char)
        candidates = [
            F.when(F.contains(F.lit(letters), folded), letters) for letters in alphabets
        ]
        if any_script:
            scripts = F.split(F.lit(" ".join(wide_alphabets())), " ")
            candidates.append(
                F.when(
                    folded > "~",
                    F.get(
                        F.filter(scripts, lambda letters: letters.contains(folded)), 0
                    ),
                )
            )
        base_fields = char.alias("was"), (folded != char).alias("is_capital")

        def build_char_info(alphabet: Column) -> Column:
            return F.struct(
                *base_fields,
                alphabet.alias("alphabet"),
                (F.position(folded, alphabet) - 1).alias("digit"),
            )

        return _let(F.coalesce(*candidates), build_char_info)

    def is_permutable(char_info: Column) -> Column:
        return char_info["alphabet"].isNotNull()

    def decode_chars(char_infos: Column, digits: Column) -> Column:
        def decode_char(char_info: Column, i: Column) -> Column:
            digit = F.get(
                digits, F.size(F.filter(F.slice(char_infos, 1, i), is_permutable))
            )
            new_char = F.substring(char_info["alphabet"], digit + 1, 1)
            return F.coalesce(
                F.when(char_info["is_capital"], F.upper(new_char)),
                new_char,
                char_info["was"],
            )

        return F.array_join(F.transform(char_infos, decode_char), "")

    def apply_permutation(char_infos: Column) -> Column:
        permutable = F.filter(char_infos, is_permutable)
        radices = F.transform(
            permutable, lambda char_info: F.length(char_info["alphabet"])
        )
        return _let(
            permute(permutable["digit"], radices), partial(decode_chars, char_infos)
        )

    return _let(F.transform(_split_characters(value), encode_char), apply_permutation)


def _luhn_sum(number: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)).cast("array<int>")
    terms = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""
    account = _permute_characters(
        F.substring(value, 3, F.length(value) - 3), permute, DIGITS
    )

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    return F.when(
        _luhn_sum(value) % 10 == 0,
        _let(F.concat(F.substring(value, 1, 2), account), append_check_digit),
    )


def _pseudonymize_card_run(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a single card number, or every card number embedded in a longer run of four-digit groups.

    A run is scanned left to right with a sliding window of four groups. Only windows that start with a card network
    prefix are considered.
    """
    is_run = F.length(value) > _GROUPED_CARD_LENGTH
    width = F.when(is_run, _GROUPED_CARD_LENGTH).otherwise(F.length(value))

    def is_card(start: Column) -> Column:
        number = F.substring(value, start, width)
        return (~is_run | number.rlike(f"^(?:{CARD_PREFIX_PATTERN})")) & (
            _luhn_sum(number) % 10 == 0
        )

    def append_card(acc: Column, start: Column) -> Column:
        skipped = F.substring(value, F.length(acc) + 1, start - F.length(acc) - 1)
        card = _let(
            F.substring(value, start, width),
            lambda number: _pseudonymize_card(number, permute),
        )
        return F.when(start > F.length(acc), F.concat(acc, skipped, card)).otherwise(
            acc
        )

    def append_suffix(acc: Column) -> Column:
        return F.when(acc != "", F.concat(acc, F.substr(value, F.length(acc) + 1)))

    starts = F.filter(
        F.sequence(F.lit(1), F.length(value) - width + 1, F.lit(5)), is_card
    )
    return F.aggregate(starts, F.lit(""), append_card, append_suffix)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits (ISO 13616)."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(account: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return F.when(
        build_iban(account) == value,
        _let(_permute_characters(account, permute, DIGITS, LETTERS), build_iban),
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the calling code whether or not a separator follows it."""

    def permute_national_number(code: Column) -> Column:
        return F.concat(
            code,
            _permute_characters(F.substr(value, F.length(code) + 1), permute, DIGITS),
        )

    code = F.regexp_extract(value, rf"^\+(?:{SHORT_CALLING_CODE_PATTERN}|\d{{1,3}})", 0)
    return F.when(
        F.regexp_count(value, F.lit(r"\d")).between(8, MAX_PHONE_DIGITS),
        _let(code, permute_national_number),
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN. Valid area numbers are 001 to 899 except 666; group and serial numbers are nonzero."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, _let(permute(digits, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count: 0 to 9, 10 to 99, or 100 to 255."""
    octets = F.split(value, r"\.").cast("array<int>")

    def lower_bound(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    digits = permute(
        F.transform(octets, lambda octet: octet - lower_bound(octet)), radices
    )
    new_octets = F.zip_with(
        octets, digits, lambda octet, digit: lower_bound(octet) + digit
    )
    return F.when(
        F.array_max(octets) <= 255, F.array_join(new_octets.cast("array<string>"), ".")
    )


def _group_days_by_class() -> list[list[int]]:
    """Group the days of the year, encoded as ``100 * month + day``, by class. The leap day has its own group."""
    classes = (
        product(months, days) for months, days in product(MONTH_CLASSES, DAY_CLASSES)
    )
    groups = [
        [100 * m + d for m, d in pairs if d <= calendar.monthrange(FIRST_YEAR, m)[1]]
        for pairs in classes
    ]
    return [*groups, [229]]


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a date consistently across formats. Ambiguous dates such as 3/7/1990 are parsed as March 7."""
    fields = F.regexp_extract_all(value, F.lit(r"\w+"), 0)
    month_names = F.lit(MONTH_NAMES)
    order = F.coalesce(
        *[
            F.when(value.rlike(f"^(?:{pattern})$"), order)
            for pattern, order in DATE_PATTERNS.items()
        ]
    )
    year, month, day = (F.element_at(fields, F.instr(order, field)) for field in "ymd")
    abbreviations = F.lit([name[:3] for name in MONTH_NAMES])
    month_no = F.coalesce(
        month.try_cast("int"), F.array_position(abbreviations, F.left(month, F.lit(3)))
    )

    def format_date(ymd: Column) -> Column:
        def format_field(original: Column, i: Column) -> Column:
            number = F.element_at(
                ymd, F.instr(F.lit("ymd"), F.substring(order, i + 1, 1))
            )
            name = F.left(
                F.get(month_names, number - 1),
                F.when(F.length(original) == 3, 3).otherwise(len("September")),
            )
            return F.when(original >= "A", name).otherwise(
                F.lpad(number.cast("string"), F.length(original), "0")
            )

        separators = F.slice(F.split(value, r"\w+"), 2, 3)
        return F.array_join(
            F.zip_with(
                F.transform(fields, format_field),
                separators,
                lambda field, sep: F.concat(field, sep),
            ),
            "",
        )

    def permute_date(date: Column) -> Column:
        mmdd = 100 * F.month(date) + F.day(date)
        class_days = F.filter(
            nested_literal(_group_days_by_class(), "array<array<int>>"),
            lambda days: F.array_contains(days, mmdd),
        )[0]
        step = F.when(mmdd == 229, 4).otherwise(1)
        base_year = F.when(mmdd == 229, FIRST_YEAR + 4).otherwise(FIRST_YEAR)
        digits = F.array(
            (F.year(date) - base_year) / step, F.array_position(class_days, mmdd) - 1
        )
        radices = F.array(
            ((LAST_YEAR - base_year) / step).cast("int") + 1, F.size(class_days)
        )

        def to_ymd(permuted: Column) -> Column:
            return F.array(
                base_year + step * permuted[0],
                class_days[permuted[1]] / 100,
                class_days[permuted[1]] % 100,
            ).cast("array<int>")

        is_in_range = F.year(date).between(FIRST_YEAR, LAST_YEAR)
        return F.when(
            is_in_range, _let(_let(permute(digits, radices), to_ymd), format_date)
        )

    return _let(F.concat_ws("-", year, month_no, day).try_cast("date"), permute_date)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an email address, preserving the TLD, punctuation, combining marks and each letter's script."""
    tld = F.substring_index(value, ".", -1)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        _permute_characters(prefix, permute, DIGITS, LETTERS, any_script=True), tld
    )


def _pseudonymize_hex_secret(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a hex secret. Digits map to digits and letters to letters, so that case can be preserved."""
    is_mixed = value.rlike("[0-9]") & value.rlike("[a-fA-F]")
    return F.when(
        is_mixed,
        _permute_characters(value, permute, DIGITS, HEX_DIGITS.removeprefix(DIGITS)),
    )


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex (``shape``) and its ``pseudonym`` function, which yields null if validation fails."""

    kind: str
    shape: str
    pseudonym: Callable[[Column, Permutation], Column]


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
# A match that consumed an adjacent token, such as "BIC", a year or a date, would fail validation and stay in plaintext.
_FULL_GROUP_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d" + r" [A-Z\d]{4}" * (length // 4 - 1)
    for length, countries in FULL_GROUP_IBAN_COUNTRIES.items()
)
_DIGIT_GROUP_RUN_PATTERN = "|".join(
    rf"\d{{4}}(?:{sep}\d{{4}}){{3}}(?:{sep}\d{{4}}(?![\w@]|[-/]\d\d[-/]))*+"
    for sep in " -"
)
_GROUPED_CARD_LENGTH = len("0000 0000 0000 0000")
_LETTER_CLASS = r"\p{L}\p{M}"
_EMAIL_PATTERN = rf"[\p{{L}}\d][{_LETTER_CLASS}\d._%+-]{{0,63}}+@(?:[{_LETTER_CLASS}\d-]{{1,63}}\.){{1,8}}[{_LETTER_CLASS}]{{2,24}}"
_PHONE_LENGTH_LOOKBEHIND = r"(?<!" + r"\d[ .()-]{0,2}" * MAX_PHONE_DIGITS + r"\d)"
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiFormat(
        "iban",
        _FULL_GROUP_IBAN_PATTERN
        + r"|[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,4})?)",
        _pseudonymize_iban,
    ),
    PiiFormat("secret", r"[0-9a-fA-F]{32,128}", _pseudonymize_hex_secret),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|" + _DIGIT_GROUP_RUN_PATTERN,
        _pseudonymize_card_run,
    ),
    PiiFormat("date", "|".join(DATE_PATTERNS), _pseudonymize_date),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 \d{3} \d{3} \d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?: \(\d{1,4}\))?(?:[ .-]\d{1,8}){1,5}"
        + _PHONE_LENGTH_LOOKBEHIND,
        _pseudonymize_phone,
    ),
)
PII_KINDS = tuple(fmt.kind for fmt in PII_FORMATS)


def pseudonymize_column(
    text: ColumnOrName,
    key: str,
    kinds: Sequence[str] = PII_KINDS,
    reverse: bool = False,
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of the values that changed.

    Matches that fail validation are left unchanged, and only a full month name can change the text length. ``reverse``
    restores the originals given the same key, unless a card number follows four digits that could also start one.
    Round keys derived from ``key`` are literals in the query plan, so treat plans and event logs as secrets too.
    """
    if not key or not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"Give a key, and kinds among {', '.join(PII_KINDS)}")
    text, formats = as_column(text), [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    alternatives = "|".join(fmt.shape for fmt in formats)
    # Do not match inside a longer word or number, but allow a date to be followed by a time.
    pattern = (
        rf"(?<![A-Za-z\d])(?<!\d\.)(?:{alternatives})(?:(?![A-Za-z\d])|(?=T\d\d:))"
    )

    def build_replacement(value: Column) -> Column:
        candidates = []
        for fmt in formats:
            round_key = hashlib.sha256(f"{fmt.kind}:{key}".encode()).hexdigest()
            pseudonym = fmt.pseudonym(
                value, partial(feistel, key=round_key, reverse=reverse)
            )
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"),
                value.alias("old"),
                pseudonym.alias("new"),
            )
            candidates.append(F.when(value.rlike(f"^(?:{fmt.shape})$"), replacement))
        return F.coalesce(*candidates)

    def apply_replacements(replacements: Column) -> Column:
        def append_replacement(segment: Column, value: Column) -> Column:
            return F.concat(segment, F.coalesce(value["new"], value["old"], F.lit("")))

        rewritten = F.array_join(
            F.zip_with(F.split(text, pattern), replacements, append_replacement), ""
        )
        replaced_kinds = F.filter(
            replacements, lambda value: value["new"] != value["old"]
        )["kind"]
        return F.struct(
            F.when(F.size(replaced_kinds) > 0, rewritten).otherwise(text).alias("text"),
            replaced_kinds.alias("kinds"),
        )

    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return _let(F.transform(matches, build_replacement), apply_replacements)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] = PII_KINDS, reverse: bool = False
) -> DataFrame:
    """Return ``docs`` with the PII in ``text`` pseudonymized; see ``pseudonymize_column``.

    Null and empty texts are unchanged, and long texts are not truncated. Rows are processed independently, so duplicate
    rows stay identical. If a value matches multiple formats, the first in ``PII_FORMATS`` takes precedence. All other
    columns pass through regardless of name, and empty input produces empty output.
    """
    require_columns(docs, ["text"])
    return docs.withColumn(
        "text", pseudonymize_column("text", key, kinds, reverse)["text"]
    )
