"""Pseudonyms for personal data that keep each value's format.

E-mail addresses, card and account numbers, phone numbers, IPv4 addresses, dates, and
secrets given as a password or token are replaced by other values of the same format. The
replacement is a keyed permutation, so equal values stay equal in every document and
different values stay different.

The permutation is a Feistel network: the value is cut into two halves, and in each round
a keyed digest of one half is added to the other, modulo the number of values it can take.
Letters, digits and hexadecimal digits are permuted among themselves and put back where
they stood. Card numbers keep a valid (or invalid) check digit, the bytes of an address
stay in range, and dates stay dates, by permuting again whatever falls outside the range.

All of this is column expressions; only texts with a match are taken apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LONGEST_PART = 200

# Addresses have at most 64 characters before the at sign. Starting only where a run of these
# characters starts keeps the search linear in long runs.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){_BYTE}(?:\.{_BYTE}){{3}}(?![0-9]|\.[0-9])"
_DAY, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:19|20)[0-9]{2}"
_DATES = [f"{order[0]}{mark}{_DAY}{mark}{order[1]}" for mark in (r"\.", "/", "-") for order in ((_YEAR, _DAY), (_DAY, _YEAR))]
DATE = (
    r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
    rf"|(?<![0-9./-])(?:{'|'.join(_DATES)})(?![0-9/-]|\.[0-9])"
)
# Country, check digits and account, written together or in groups of four.
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}(?:0[2-9]|[1-8][0-9]|9[0-8])(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
# Cards: thirteen to nineteen digits, together or in the usual groups, with a valid check digit.
CARD = r"(?:[0-9]{4}(?:[ -][0-9]{4}){2,3}(?:[ -][0-9]{1,4})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})"
_NUMBERS = [
    CARD,
    # Social security numbers, without the ranges that are never given out.
    r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    # Phone numbers: with a country code or brackets, with a leading zero, or as area, exchange and line.
    r"(?:\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?|\([0-9]{2,4}\) ?)[0-9]{3,4}[ .-][0-9]{3,4}",
    r"\+[0-9](?:[ -]?[0-9]){7,14}",
    r"0[0-9]{1,3}[ .-][0-9]{3,4}[ .-][0-9]{3,4}",
    r"[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4}",
]
NUMBER = rf"(?<![A-Za-z0-9.])(?:{'|'.join(_NUMBERS)})(?![A-Za-z0-9])"
# Other numbers are personal only where the text says so.
NAMED_NUMBER = (
    r"(?<![A-Za-z])(?i:account|acct|phone|tel|mobile|fax|card|ssn|passport)(?i: ?(?:number|no|nr))?[ .:#=]{1,3}[0-9]{9,19}(?![A-Za-z0-9])"
)
SECRET = r"(?i:(?<=password=)|(?<=token = \")|(?<=token=)|(?<=secret=)|(?<=api_key=))[^\s\"'&,;<>]+"
HEX_SECRET = rf"(?=[0-9]*[a-fA-F])[0-9a-fA-F]{{1,{LONGEST_PART}}}"
PERSONAL = "|".join([EMAIL, SECRET, NAMED_NUMBER, ADDRESS, DATE, IBAN, NUMBER])

_DIGITS, _HEX, _LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
_VALUES = "0123456789abcdefghijklmnopqrstuvwxyz"
# Characters permuted together; each half of a block then fits a 64-bit number.
_BLOCK = 20
_FIRST_DAY, _DAYS, _DAY_HALVES = "1900-01-01", 73049, (270, 271)


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """struct(left, right) after all rounds; each half stays below its size."""

    def noise(half: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, left_size, right_size, half).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def turn(state: Column, step: Column) -> Column:
        new_left = F.pmod(state["left"] + noise(state["right"], step), left_size)
        # The one-element array binds the new half, which is needed twice.
        return F.get(
            F.transform(
                F.array(new_left),
                lambda half: F.struct(half.alias("left"), F.pmod(state["right"] + noise(half, -step), right_size).alias("right")),
            ),
            F.lit(0),
        )

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def _permute(text: Column, alphabet: str, key: str) -> Column:
    """Another string of the same length over `alphabet`."""
    radix = len(alphabet)
    coded = alphabet if alphabet != _LETTERS else _VALUES[:radix]

    def value(part: Column) -> Column:
        return F.coalesce(F.conv(F.when(part != "", F.translate(part, alphabet, coded)), radix, 10).cast("bigint"), F.lit(0))

    def spell(number: Column, size: Column) -> Column:
        return F.translate(F.lpad(F.lower(F.conv(number.cast("string"), 10, radix)), size, "0"), coded, alphabet)

    def block(start: Column) -> Column:
        part = F.substr(text, start, F.lit(_BLOCK))
        half = F.floor(F.length(part) / 2).cast("int")
        rest = F.length(part) - half
        size = lambda n: F.pow(F.lit(radix), n).cast("bigint")
        mixed = _feistel(
            value(F.substr(part, F.lit(1), half)), value(F.substr(part, half + 1, rest)), size(half), size(rest), key, alphabet
        )
        return F.get(
            F.transform(F.array(mixed), lambda m: F.concat(F.when(half > 0, spell(m["left"], half)).otherwise(""), spell(m["right"], rest))),
            F.lit(0),
        )

    starts = F.sequence(F.lit(1), F.length(text), F.lit(_BLOCK))
    return F.when(F.length(text) > 0, F.array_join(F.transform(starts, block), "")).otherwise("")


def _only(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, f"[^{pattern}]", "")


def _refill(template: Column, digits: Column, letters: Column) -> Column:
    """`template` with its digits and lower-case letters replaced in order."""

    def put(state: Column, character: Column) -> Column:
        is_digit, is_letter = character.rlike("[0-9]"), character.rlike("[a-z]")
        new = (
            F.when(is_digit, F.substr(digits, state["digit"], F.lit(1)))
            .when(is_letter, F.substr(letters, state["letter"], F.lit(1)))
            .otherwise(character)
        )
        return F.struct(
            F.concat(state["text"], new).alias("text"),
            (state["digit"] + is_digit.cast("int")).alias("digit"),
            (state["letter"] + is_letter.cast("int")).alias("letter"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("digit"), F.lit(1).alias("letter"))
    return F.aggregate(F.split(template, ""), start, put, lambda state: state["text"])


def _check_sum(digits: Column) -> Column:
    """Sum of the check-digit rule for the digits before the check digit, modulo 10."""
    from_end = F.transform(F.split(F.reverse(digits), ""), lambda digit, k: F.when(k % 2 == 0, digit.cast("int") * 2).otherwise(digit.cast("int")))
    return F.aggregate(from_end, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10


def _number(value: Column, key: str) -> Column:
    """Phone, card and account numbers; the last digit keeps its distance from the check digit."""
    digits = _only(value, "0-9")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    last = F.substr(digits, F.length(digits), F.lit(1)).cast("int")
    new = F.get(
        F.transform(F.array(_permute(body, _DIGITS, key)), lambda b: F.concat(b, F.pmod(last + _check_sum(body) - _check_sum(b), F.lit(10)).cast("string"))),
        F.lit(0),
    )
    return _refill(value, new, F.lit(""))


def _named_number(value: Column, key: str) -> Column:
    return F.concat(F.regexp_extract(value, "^[^0-9]+", 0), _number(F.regexp_extract(value, "[0-9]+$", 0), key))


def _email(value: Column, key: str) -> Column:
    """Everything before the top-level domain; addresses count as lower case."""
    value = F.lower(value)
    body = F.regexp_extract(value, r"^(.*)\.", 1)
    return F.concat(_refill(body, _permute(_only(body, "0-9"), _DIGITS, key), _permute(_only(body, "a-z"), _LETTERS, key)), F.regexp_extract(value, r"\.[a-z]+$", 0))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda byte: byte.cast("int"))
    mixed = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, "address")
    halves = F.array(mixed)
    spelled = lambda m: F.concat_ws(".", *(f(m[side]).cast("string") for side in ("left", "right") for f in (lambda x: F.floor(x / 256), lambda x: x % 256)))
    return F.get(F.transform(halves, spelled), F.lit(0))


def _date(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099, written alike; a day that does not exist stays as it is.

    With the year last, the month comes first between slashes and the day otherwise. Where
    only the other order makes a date, the new date has this property, too.
    """
    rows, columns = _DAY_HALVES
    part = F.split(value, "[./-]")
    year_first, slashes = F.length(part[0]) == 4, value.contains("/")
    swapped = ~year_first & (F.when(slashes, part[0]).otherwise(part[1]).cast("int") > 12)
    month_first = slashes != swapped
    first_day = F.lit(_FIRST_DAY).cast("date")
    on = lambda day: F.date_add(first_day, day.cast("int"))

    def again(day: Column, step: Column) -> Column:
        mixed = _feistel(F.floor(day / columns), day % columns, F.lit(rows), F.lit(columns), key, "date")
        moved = F.get(F.transform(F.array(mixed), lambda m: m["left"] * columns + m["right"]), F.lit(0))
        return F.when((step == 1) | (day >= _DAYS) | (swapped & (F.dayofmonth(on(day)) <= 12)), moved).otherwise(day)

    ordered = F.when(year_first, F.concat_ws("-", part)).when(month_first, F.concat_ws("-", part[2], part[0], part[1]))
    start = F.datediff(F.try_to_date(ordered.otherwise(F.concat_ws("-", part[2], part[1], part[0])), "yyyy-M-d"), first_day).cast("bigint")
    new = on(F.aggregate(F.sequence(F.lit(1), F.when(swapped, 60).otherwise(12)), start, again))
    mark = F.regexp_extract(value, "[./-]", 0)
    short = value.rlike("(?:^|[./-])[0-9](?:[./-]|$)")

    def written(day: Column) -> Column:
        year = F.date_format(day, "yyyy")
        month, date = (F.when(short, F.date_format(day, c)).otherwise(F.date_format(day, c * 2)) for c in "Md")
        in_order = F.when(year_first, F.array(year, month, date)).when(month_first, F.array(month, date, year)).otherwise(F.array(date, month, year))
        return F.concat_ws("", in_order[0], mark, in_order[1], mark, in_order[2])

    return F.get(F.transform(F.array(new), lambda day: F.when(day.isNotNull(), written(day)).otherwise(value)), F.lit(0))


def _mixed(value: Column, key: str) -> Column:
    """Digits, small and capital letters permuted among themselves."""
    swap = lambda text: F.translate(text, _LETTERS + _LETTERS.upper(), _LETTERS.upper() + _LETTERS)
    small = _refill(value, _permute(_only(value, "0-9"), _DIGITS, key), _permute(_only(value, "a-z"), _LETTERS, key))
    return swap(_refill(swap(small), _only(small, "0-9"), _permute(F.lower(_only(value, "A-Z")), _LETTERS, key)))


def _account_rest(country: Column, account: Column) -> Column:
    """What an account number and its country add to the check of an IBAN, modulo 97."""
    digits = F.transform(F.split(F.concat(_only(account, "A-Z0-9"), country), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(digits, F.lit(0), lambda total, d: (total * F.when(d > 9, 100).otherwise(10) + d) % 97) * 100


def _iban(value: Column, key: str) -> Column:
    """The account; the check digits stay right."""
    country, check, account = F.substring(value, 1, 2), F.substring(value, 3, 2).cast("int"), F.substring(value, 5, 99)
    rest = lambda account: _account_rest(country, account)
    spelled = lambda new: F.concat(country, F.lpad((F.pmod(check + rest(account) - rest(new) - 2, F.lit(97)) + 2).cast("string"), 2, "0"), new)
    return F.get(F.transform(F.array(_mixed(account, key)), spelled), F.lit(0))


def is_valid(value: Column) -> Column:
    """Whether the check digits of a card number or IBAN are right; other values have none."""
    digits = _only(value, "0-9")
    card = (F.right(digits, F.lit(1)).cast("int") + _check_sum(F.substr(digits, F.lit(1), F.length(digits) - 1))) % 10 == 0
    iban = (_account_rest(F.substring(value, 1, 2), F.substring(value, 5, 99)) + F.substring(value, 3, 2).cast("int")) % 97 == 1
    return F.when(value.rlike(f"^{CARD}$"), card).when(value.rlike(f"^(?:{IBAN})$"), iban).otherwise(True)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one value that PERSONAL matches."""
    kinds = [(EMAIL, _email), (NAMED_NUMBER, _named_number), (ADDRESS, _address), (DATE, _date), (IBAN, _iban), (HEX_SECRET, _secret), (NUMBER, _number)]
    choice = reduce(lambda found, kind: found.when(value.rlike(f"^(?:{kind[0]})$"), kind[1](value, key)), kinds, F)
    # Long secrets are replaced part by part, which keeps the time in proportion.
    parts = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{LONGEST_PART}}}"), F.lit(0))
    return choice.otherwise(F.array_join(F.transform(parts, lambda part: _mixed(part, key)), ""))


def _secret(value: Column, key: str) -> Column:
    return _permute(F.lower(value), _HEX, key)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal data in `text` replaced, and n_replaced, the number of values.

    Card numbers and IBANs count as such only with valid check digits. Other long numbers
    are left alone unless the text names them as a phone, account or similar.

    All columns stay; an n_replaced of the input is overwritten. A null text stays null
    with nothing replaced. Each row is handled by itself, whatever its doc_id.
    """
    # Most texts have neither an at sign nor a digit, which is quick to see.
    values = F.when(F.col("text").rlike("[@0-9]|(?i:password|token|secret|api_key)"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
    count = F.greatest(F.coalesce(F.size(F.filter(values, is_valid)), F.lit(0)), F.lit(0))
    between = F.split("text", PERSONAL, -1)
    pieces = F.zip_with(between, F.transform(values, lambda v: F.when(is_valid(v), pseudonym(v, key)).otherwise(v)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return docs.withColumns({"text": text, "n_replaced": count.cast("long")})
