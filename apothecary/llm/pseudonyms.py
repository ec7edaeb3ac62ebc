"""Personal data replaced by keyed pseudonyms of the same format.

Card numbers, phone numbers, IPv4 addresses and dates are recognised, checked, and permuted
within their own format by a Feistel network under a secret key: equal values get equal
pseudonyms in every document, different values different ones. Mail addresses and secrets
keep their shape but take their characters from a keyed digest. Everything runs in DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns, quoted

FEISTEL_ROUNDS = 8

#: Patterns start at the begin of a run and do not go back in it, so a long text takes linear time.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<!\d)\d{4}-\d{2}-\d{2}(?!\d)|(?<!\d)\d{2}(?:/\d{2}/|\.\d{2}\.)\d{4}(?!\d)"
#: Calling codes of one or two digits; all others have three.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
#: In turn: grouped 3-3-4; French and Spanish numbers with their country, then those of any
#: country; French pairs; an area code and a number; unseparated national numbers. Ten digits
#: that begin with 1 are left, as times in seconds look so.
PHONE = (
    r"(?<!\d)(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|(?:\+|00)3[34](?:[ .()/-]{0,2}\d){9}|(?:\+|00)[1-9](?:[ .()/-]{0,2}\d){7,14}"
    r"|0[1-9](?<gap>[ .-])\d{2}(?:\k<gap>\d{2}){3}|0\d{2,4}[ /-]\d{6,8}"
    r"|0\d{8,10}|[2-9]\d{9}|[67]\d{8})(?!\d)"
)
_PHONE_HEAD = rf"^(?:(?:\+|00){_COUNTRY}|0)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
SECRET = (
    r"AKIA[0-9A-Z]{16}|(?i:password|passwd|secret|token|api_key)\s{0,3}[=:]\s{0,3}"
    r"[\x22\x27]?[A-Za-z0-9_+/.-]{7,}[A-Za-z0-9_+/-]"
)
ANY = "|".join([MAIL, SECRET, ADDRESS, DATE, PHONE, CARD])

#: Days from 1900-01-01 to 2099-12-31: 17 * 4297.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)
#: Two fifths of all days are below 13, so far fewer moves lead past them.
_MOST_MOVES = 64
_RESULTS = ["n_pseudonyms"]


def _digest(key: Column, kind: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(kind), *(p.cast("string") for p in parts)), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(
    high: Column, low: Column, sizes: tuple, key: Column, kind: str, finish: Callable[[Column], Column]
) -> Column:
    """A keyed permutation of the pairs (high, low), each from 0 and below its size."""
    highs, lows = (F.lit(size).cast("long") for size in sizes)

    def step(state: Column, turn: Column) -> Column:
        to_high = (state["high"] + F.pmod(_number(_digest(key, kind, turn, state["low"])), highs)) % highs
        to_low = (state["low"] + F.pmod(_number(_digest(key, kind, turn, state["high"])), lows)) % lows
        odd = turn % 2 == 1
        return F.struct(
            F.when(odd, to_high).otherwise(state["high"]).alias("high"),
            F.when(odd, state["low"]).otherwise(to_low).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), start, step, finish)


def permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """A string of 2 to 36 digits, permuted among the strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    return permuted(
        F.substr(digits, F.lit(1), half),
        F.substr(digits, half + 1, size - half),
        (F.rpad(F.lit("1"), half + 1, "0"), F.rpad(F.lit("1"), size - half + 1, "0")),
        key,
        kind,
        lambda pair: F.concat(
            F.lpad(pair["high"].cast("string"), half, "0"),
            F.lpad(pair["low"].cast("string"), size - half, "0"),
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in turn; everything between them stays."""
    between = F.split(value, r"\d", -1)
    filled = F.transform(
        between, lambda part, i: F.concat(part, F.substr(digits, (i + 1).cast("int"), F.lit(1)))
    )
    return F.array_join(filled, "")


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number's weighted sum (Luhn) a multiple of ten."""
    total = F.aggregate(
        F.split(F.reverse(payload), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(2).alias("weight")),
        lambda acc, c: F.struct(
            (
                acc["sum"]
                + F.when(c == "", 0).otherwise(
                    F.floor(F.try_to_number(c, F.lit("9")) * acc["weight"] / 10)
                    + F.try_to_number(c, F.lit("9")) * acc["weight"] % 10
                )
            )
            .cast("int")
            .alias("sum"),
            (3 - acc["weight"]).alias("weight"),
        ),
        lambda acc: acc["sum"],
    )
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = permuted_digits(payload, key, "card")
    return F.when(
        _check_digit(payload) == F.right(digits, F.lit(1)),
        _refilled(value, F.concat(new, _check_digit(new))),
    ).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """The country code or the leading 0 stays, so both ways to write a number stay linked."""
    digits = _digits(value)
    head = _digits(F.regexp_extract(value, _PHONE_HEAD, 0))
    number = F.substr(digits, F.length(head) + 1, F.length(digits) - F.length(head))
    return _refilled(value, F.concat(head, permuted_digits(number, key, "phone")))


def _address(value: Column, key: Column) -> Column:
    octets = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    return permuted(
        octets[0] * 256 + octets[1],
        octets[2] * 256 + octets[3],
        (65536, 65536),
        key,
        "address",
        lambda pair: F.concat_ws(
            ".",
            F.floor(pair["high"] / 256).cast("string"),
            (pair["high"] % 256).cast("string"),
            F.floor(pair["low"] / 256).cast("string"),
            (pair["low"] % 256).cast("string"),
        ),
    )


def _date(value: Column, key: Column) -> Column:
    """Dates that do not exist, or lie outside 1900 to 2099, stay as they are.

    A slashed date is day/month where it can be. Others are month/day with a day above 12, and
    are permuted until the day is so again: they remain month/day and never meet the former.
    """
    first = F.lit(_FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        number = F.date_diff(day, first)
        return permuted(
            F.floor(number / _DAYS[1]),
            number % _DAYS[1],
            _DAYS,
            key,
            "date",
            lambda pair: F.date_add(first, (pair["high"] * _DAYS[1] + pair["low"]).cast("int")),
        )

    def moved_late(day: Column) -> Column:
        turns = F.sequence(F.lit(1), F.lit(_MOST_MOVES))
        return F.aggregate(turns, moved(day), lambda new, _: F.when(F.day(new) > 12, new).otherwise(moved(new)))

    out = value
    formats = {
        r"^\d{4}-": ("yyyy-MM-dd", moved),
        r"^\d{2}/(?:1[3-9]|[23]\d)/": ("MM/dd/yyyy", moved_late),
        r"^\d{2}/(?:0\d|1[0-2])/": ("dd/MM/yyyy", moved),
        r"^\d{2}\.": ("dd.MM.yyyy", moved),
    }
    for pattern, (written, move) in formats.items():
        day = F.try_to_timestamp(value, F.lit(written)).cast("date")
        number, new = F.date_diff(day, first), move(day)
        known = value.rlike(pattern) & (number >= 0) & (number < _DAYS[0] * _DAYS[1])
        out = F.when(known, F.date_format(new, written)).otherwise(out)
    return out


def _mail(value: Column, key: Column) -> Column:
    """The name before the @ becomes keyed characters; the host stays."""
    name = F.substring(_digest(key, "mail", F.lower(value)), 1, 12)
    return F.concat(F.lit("u"), name, F.lit("@"), F.split_part(value, F.lit("@"), F.lit(2)))


def _secret(value: Column, key: Column) -> Column:
    """The secret's characters become a keyed digest of the same length; its name stays."""
    name = F.regexp_extract(value, r"^(?:AKIA|[A-Za-z_]+\s*[=:]\s*[\x22\x27]?)", 0)
    rest = F.substr(value, F.length(name) + 1, F.length(value) - F.length(name))
    times = F.floor(F.length(rest) / 64 + 1).cast("int")
    digest = F.substr(F.repeat(_digest(key, "secret", rest), times), F.lit(1), F.length(rest))
    return F.concat(name, F.when(name == "AKIA", F.upper(digest)).otherwise(digest))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one recognised value; a value that fails its check stays."""
    return (
        F.when(value.contains("@"), _mail(value, key))
        .when(value.rlike("^[A-Za-z]"), _secret(value, key))
        .when(value.rlike(rf"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(rf"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(rf"^(?:{PHONE})$"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymised(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replaces personal data in every text and counts the values replaced.

    The text column keeps its name; ``n_pseudonyms`` is added, replacing an input column of
    that name. Null texts stay null with a count of 0. The key is needed to undo or repeat
    the mapping and should come from a secret store. It is read from a table of one row, so
    that it stands in no plan and no event log.
    """
    found_col, new_col, key_col = (free_name(documents, name) for name in ("found", "new", "key"))
    text = F.col(text_col)
    secret = documents.sparkSession.createDataFrame([(key,)], "key string").scalar()
    rows = documents.select(*other_columns(documents, _RESULTS)).withColumns(
        {found_col: F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), key_col: secret}
    )
    rows = rows.withColumn(
        new_col,
        F.when(F.size(found_col) > 0, F.transform(found_col, lambda value: pseudonym(value, F.col(key_col)))),
    )
    between = F.split(text, ANY, -1)
    joined = F.array_join(
        F.zip_with(between, F.col(new_col), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    changed = F.size(F.filter(F.zip_with(found_col, new_col, lambda a, b: a != b), lambda x: x))
    columns = [
        F.when(F.col(new_col).isNotNull(), joined).otherwise(text).alias(text_col) if c == text_col else F.col(quoted(c))
        for c in rows.columns
        if c not in (found_col, new_col, key_col)
    ]
    count = F.when(F.col(new_col).isNotNull(), changed).otherwise(0).cast("long")
    return rows.select(*columns, count.alias("n_pseudonyms"))
