"""Pure-Python reference pseudonymization. Each generator returns a synthetic value and its expected pseudonym."""

import calendar
import datetime
import hashlib

import xxhash


def feistel(digits, radices, kind, key):
    digits, round_key = (
        list(digits),
        hashlib.sha256(f"{kind}:{key}".encode()).hexdigest(),
    )
    for round_number in range(1, 11):
        active_indices = [
            i
            for i in range(len(digits))
            if (i < len(digits) // 2) == (round_number % 2 == 0)
        ]
        fixed_digits = [
            digit for i, digit in enumerate(digits) if i not in active_indices
        ]
        digest = hashlib.sha256(
            ",".join(
                map(str, [round_key, round_number, len(digits), *fixed_digits])
            ).encode()
        ).hexdigest()
        for i in active_indices:
            shift = xxhash.xxh64_digest(
                i.to_bytes(4, "little"), xxhash.xxh64_intdigest(digest.encode(), 42)
            )
            digits[i] = (digits[i] + int.from_bytes(shift, signed=True)) % radices[i]
    return digits


def format_with_layout(layout, *sequences):
    return [layout.replace("#", "{}").format(*symbols) for symbols in sequences]


def card(draw, key):
    def append_luhn_digit(payload):
        return [
            *payload,
            -sum(
                sum(divmod(digit * (2 - i % 2), 10))
                for i, digit in enumerate(payload[::-1])
            )
            % 10,
        ]

    network_prefix = [draw.randint(3, 6), draw.randrange(10)]
    account = draw.choices(range(10), k=13)
    card_numbers = (
        append_luhn_digit(network_prefix + digits)
        for digits in (account, feistel(account, [10] * 13, "card", key))
    )
    return format_with_layout(
        draw.choice(["", " ", "-"]).join(["####"] * 4), *card_numbers
    )


def phone(draw, key):
    layouts = [
        "+44 ## #### ####",
        "+44##########",
        "+353##########",
        "+7 ### ### ####",
        "(###) ###-####",
    ]
    digits = draw.choices(range(10), k=10)
    return format_with_layout(
        draw.choice(layouts), digits, feistel(digits, [10] * 10, "phone", key)
    )


def email(draw, key):
    alphabet = draw.choice(["abcdefghijklmnopqrstuvwxyz", "0123456789"])
    digits = draw.choices(range(len(alphabet)), k=9)
    original_and_pseudonym = digits, feistel(digits, [len(alphabet)] * 9, "email", key)
    return format_with_layout(
        "##.###@####.org",
        *(
            [alphabet[digit] for digit in sequence]
            for sequence in original_and_pseudonym
        ),
    )


def date(draw, key):
    def get_format_class(day):
        return day.month == 5, day.month > 9, day.day > 9, day.day > 12

    original = datetime.date(2001, 1, 1) + datetime.timedelta(draw.randrange(365))
    all_days = [datetime.date(2001, 1, 1) + datetime.timedelta(n) for n in range(365)]
    candidates = [
        day for day in all_days if get_format_class(day) == get_format_class(original)
    ]
    year_offset = draw.randrange(200)
    new_year_offset, new_day_index = feistel(
        [year_offset, candidates.index(original)], [200, len(candidates)], "date", key
    )
    layouts = [
        "{y}-{m:02}-{d:02}",
        "{m}/{d}/{y}",
        "{d:02}.{m:02}.{y}",
        "{d} {name} {y}",
        "{name:.3} {d}, {y}",
    ]
    layout = draw.choice(
        layouts + ["{d}/{m:02}/{y}", "{d}-{m}-{y}"] * (original.day > 12)
    )
    original_and_pseudonym = (year_offset, original), (
        new_year_offset,
        candidates[new_day_index],
    )
    return [
        layout.format(
            y=1900 + n, m=day.month, d=day.day, name=calendar.month_name[day.month]
        )
        for n, day in original_and_pseudonym
    ]


VALUE_GENERATORS = (card, phone, email, date)
