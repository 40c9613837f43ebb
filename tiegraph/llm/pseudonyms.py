"""Format-preserving pseudonyms for personal data in texts, in Spark expressions only.

Card, phone, social-security and IP numbers and dates are checked, numbered within the valid
values of their format, moved by a keyed Feistel permutation of those numbers, and written
back in the same format. Equal values therefore get equal pseudonyms in every document,
different values different ones, and a pseudonym is itself a valid value of its format.
E-mail addresses and credentials have no such numbering; a keyed hash replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
# Credentials: those with a well-known start, and values after a telling name. After a space an
# unquoted value must have more than lower-case letters or be long, as prose has colons too.
KNOWN_STARTS = r"AKIA|gh[pousr]_|xox[abprs]-|sk-|AIza"
SECRET = (r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|sk-[A-Za-z0-9_-]{20,}+"
          r"|AIza[A-Za-z0-9_-]{35}"
          r"|(?i:password|passwd|pwd|secret(?:_access)?(?:_key)?|token|api[_-]?key)[\"']? ?[=:]"
          r"(?: ?[\"']| (?=[^\s\"'][a-z.,;:!?)]*+[^\sa-z\"'.,;:!?)]|[^\s\"']{20})|(?! ))[^\s\"']{8,}+")
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}([-/])\d{2}\1\d{2}|\d{2}([./])\d{2}\2\d{4}"
PHONE = (r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
         r"|(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}")
ABROAD = r"\+[2-9]\d{0,2}(?:(?:[ .-]?\d{2,4}){2,4}|(?:[ .-]?\d){6,14})"
SSN = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
PERSONAL = r"(?:(?<![\p{L}\p{N}])|(?<=[a-z])(?=[PSTA][a-z]))(?:" + SECRET + r"|(?<![\p{L}\p{N}_])(?:" + "|".join([
    EMAIL, IPV4, r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}",
    PHONE, ABROAD, SSN, CARD]) + r"))(?![\p{L}\p{N}])"

# First digits of area code and exchange: those in use, from 2 to 9, and all others.
IN_USE = [f"{n:02}" for n in range(100) if n // 10 > 1 and n % 10 > 1]
UNUSED = [f"{n:02}" for n in range(100) if n // 10 < 2 or n % 10 < 2]

# Dates from 1800 to 2199: one full cycle of the calendar, 146,097 days = 189 x 773.
FIRST_DAY = "1800-01-01"
DAYS = (189, 773)
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; everything else stays as it is.

    ``key`` decides the pseudonyms; keep it secret, and reuse it wherever values must stay
    linked. It is part of the query plan. Numbers that fail their format's check (card
    digits, calendar, address range) are left alone. ``count`` names an optional column
    for the number of values replaced. Null texts stay null, and rows are neither added,
    dropped nor moved, whatever other columns there are.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    new_values = "_found" + "_" * max(map(len, docs.columns))       # a name that docs cannot have
    renamed = docs.withColumn(new_values, F.transform(found, lambda value: _pseudonym(value, key)))
    between = F.split(text, PERSONAL, -1)
    rebuilt = F.array_join(F.zip_with(between, F.col(new_values), lambda gap, new: F.concat(
        gap, F.coalesce(new["value"], F.lit("")))), "")
    counted = {count: F.coalesce(F.size(F.filter(new_values, lambda new: new["changed"])), F.lit(0))} if count else {}
    return renamed.withColumns({text_col: F.when(F.size(new_values) > 0, rebuilt).otherwise(text),
                                **counted}).drop(new_values)


def _pseudonym(value: Column, key: str) -> Column:
    """The replacement of one value found, by the first format that it fits."""
    digits = F.regexp_replace(value, r"\D", "")
    new = F.coalesce(
        F.when(value.contains("@"), _email(value, key)),
        F.when(_fits(value, SECRET), _secret(value, key)),
        F.when(_fits(value, IPV4), _address(value, key)),
        F.when(_fits(value, DATE), _date(value, key)),
        F.when(_fits(value, PHONE), _refill(value, _phone(digits, key))),
        F.when(_fits(value, ABROAD), _refill(value, _foreign_phone(value, digits, key))),
        F.when(_fits(value, SSN), _refill(value, _ssn(digits, key))),
        F.when(_fits(value, CARD), _refill(value, _card(digits, key))))
    return F.struct(F.coalesce(new, value).alias("value"), new.isNotNull().alias("changed"))


def _fits(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def permuted(number: Column, rows: Column, columns: Column, key: str, kind: str) -> Column:
    """``number`` moved within 0 .. rows x columns - 1 by a keyed one-to-one mapping.

    The number is a cell of a table; in turn, each coordinate is shifted by a keyed hash of
    the other one. Every step can be undone, so no two numbers meet."""
    def mixed(turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, other).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def cell(row: Column, column: Column) -> Column:
        return F.struct(row.cast("long").alias("row"), column.cast("long").alias("column"))

    start = cell((number - number % columns) / columns, number % columns)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda at, turn: F.when(turn % 2 == 1, cell((at["row"] + mixed(turn, at["column"])) % rows, at["column"]))
        .otherwise(cell(at["row"], (at["column"] + mixed(turn, at["row"])) % columns)),
        lambda at: at["row"] * columns + at["column"])


def _digits(text: Column, start: int | Column, size: int | Column) -> Column:
    start, size = (F.lit(x) if isinstance(x, int) else x for x in (start, size))
    return text.substr(start, size).try_cast("long")


def _padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long")


def _shuffled_digits(text: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits moved among all strings of its length."""
    size = F.length(text)
    half = F.floor(size / 2)
    return _padded(permuted(text.try_cast("long"), _power(half), _power(size - half), key, kind), size)


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order and its punctuation kept."""
    def place(at: Column) -> Column:
        seen = F.length(F.regexp_replace(value.substr(F.lit(1), at), r"\D", ""))
        char = value.substr(at, F.lit(1))
        return F.when(char.rlike(r"\d"), digits.substr(seen, F.lit(1))).otherwise(char)

    return F.when(digits.isNotNull(), F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), place), ""))


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled and its digits added."""
    def part(at: Column) -> Column:
        digit = digits.substr(F.length(digits) - at, F.lit(1)).cast("int")
        return F.when(at % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), part), F.lit(0), lambda a, b: a + b)


def _card(digits: Column, key: str) -> Column:
    """Card numbers keep their first digit and get a valid check digit."""
    body = F.concat(digits.substr(F.lit(1), F.lit(1)),
                    _shuffled_digits(digits.substr(F.lit(2), F.length(digits) - 2), key, "card"))
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(digits) % 10 == 0, F.concat(body, check.cast("string")))


def _phone(digits: Column, key: str) -> Column:
    """Numbers whose area code and exchange start with 2 to 9 stay such numbers, 64 x 10^8 of them.

    The other 36 x 10^8 are not in use, but written in texts, and move among themselves. A leading 1 stays."""
    ten = F.right(digits, F.lit(10))
    lead = F.concat(ten.substr(1, 1), ten.substr(4, 1))
    used = lead.rlike("^[2-9]{2}$")
    leads = F.when(used, F.array(*map(F.lit, IN_USE))).otherwise(F.array(*map(F.lit, UNUSED)))
    side = F.when(used, 80_000).otherwise(60_000)
    number = (F.array_position(leads, lead) - 1) * 100_000_000 + F.concat(ten.substr(2, 2), ten.substr(5, 6)).try_cast("long")
    # An array of one value, so that the permutation is written only once into the expression.
    moved = F.array(_padded(permuted(number, side, side, key, "phone"), 10))
    new = F.transform(moved, lambda n: F.concat_ws("", F.get(leads, n.substr(1, 2).cast("int")), n.substr(3, 8)))[0]
    return F.concat(F.when(F.length(digits) > 10, "1").otherwise(""), F.regexp_replace(new, r"^(.)(.)(..)", "$1$3$2"))


def _foreign_phone(value: Column, digits: Column, key: str) -> Column:
    """The digits after the country code, which ends at the first separator or after two digits."""
    country = F.coalesce(F.nullif(F.regexp_extract(value, r"^\+(\d{1,3})[ .-]", 1), F.lit("")), F.left(digits, F.lit(2)))
    own = digits.substr(F.length(country) + 1, F.length(digits))
    return F.concat(country, _shuffled_digits(own, key, "phone abroad"))


def _ssn(digits: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999."""
    area, group, serial = _digits(digits, 1, 3), _digits(digits, 4, 2), _digits(digits, 6, 4)
    number = ((area - 1 - F.when(area > 666, 1).otherwise(0)) * 99 + group - 1) * 9999 + serial - 1
    new = permuted(number, F.lit(898 * 99), F.lit(9999), key, "ssn")
    upper = ((new - new % 9999) / 9999).cast("long")
    place = ((upper - upper % 99) / 99).cast("long")
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.concat(_padded(place + 1 + F.when(place >= 665, 1).otherwise(0), 3),
                                  _padded(upper % 99 + 1, 2), _padded(new % 9999 + 1, 4)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    new = permuted(number, F.lit(1 << 16), F.lit(1 << 16), key, "address")
    octets = [F.shiftrightunsigned(new, 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0)]
    return F.when(F.forall(parts, lambda part: part < 256), F.concat_ws(".", *octets))


def _date(value: Column, key: str) -> Column:
    """A calendar date, written as found; month first where both readings of 01/02/2003 hold."""
    first = F.lit(FIRST_DAY).cast("date")
    written = []
    for form in DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
        new = permuted(day.cast("long"), F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
        written.append(F.when(F.length(value).eqNullSafe(len(form)) & day.between(0, DAYS[0] * DAYS[1] - 1),
                              F.date_format(F.date_add(first, new.cast("int")), form)))
    return F.coalesce(*written)


def _hashed(value: Column, key: str, size: int | Column) -> Column:
    size = F.lit(size) if isinstance(size, int) else size
    digest = F.sha2(F.concat_ws("|", F.lit(key), value).cast("binary"), 512)
    return F.repeat(digest, F.ceil(size / 128).cast("int")).substr(F.lit(1), size)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), _hashed(F.lower(value), key, 16), F.lit("@mail.invalid"))


def _secret(value: Column, key: str) -> Column:
    """The credential itself, after any name and equals sign, as letters and digits of its length."""
    lead = F.regexp_extract(value, rf"^({KNOWN_STARTS}|[A-Za-z_-]+[\"']? ?[=:] ?[\"']?)", 1)
    own = value.substr(F.length(lead) + 1, F.length(value))
    new = _hashed(own, key, F.length(own))
    return F.concat(lead, F.when(lead == "AKIA", F.upper(new)).otherwise(new))
