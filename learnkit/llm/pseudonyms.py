"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every validated value is replaced by another of the same format.  A keyed
Feistel network permutes the values of a format: the value is split in two
halves, and each round adds a keyed hash of one half to the other.  As that is
a permutation, different values stay different, and as it depends on nothing
but value and key, equal values stay linked across documents.

All of it is Spark expressions inside one projection: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_MONTH, _DAY = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
# What each kind of value looks like, the most specific first.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": rf"(?<![\d/.\-])(?:(?:19|20)\d\d(?:-{_MONTH}-{_DAY}|/{_MONTH}/{_DAY})|{_MONTH}/{_DAY}/(?:19|20)\d\d|{_DAY}\.{_MONTH}\.(?:19|20)\d\d)(?![/.\-]?\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "secret": r"(?<![0-9A-Za-z])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}(?![0-9A-Za-z])|(?<![0-9A-Za-z])(?=[A-F]*\d)(?=\d*[A-F])[0-9A-F]{32,64}(?![0-9A-Za-z])",
    "phone": r"(?<![\d+])\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?(?:\d[ .\-](?=(?:[ .\-]?\d){6}))?\d{2,4}(?:[ .\-]?\d{2,4}){1,3}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d\-])\d{3}-\d{3}-\d{4}(?![\d\-])",
    "id_number": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "national_phone": r"(?<=\b(?:[Tt]el|[Tt]elefon|[Tt][ée]l[ée]phone|[Tt]el[ée]fono|[Pp]hone|[Mm]obile|[Mm]obil|[Ff]ax|[Cc]all|[Rr]ing)[.:]{0,2} {0,2})0\d{1,4}(?:[ /\-]?\d{2,8}){1,4}(?!\d)",
    # First digits that card issuers use.
    "card": r"(?<![\d.])(?=[3-6]|2[2-7])\d{4}([ \-]?)\d{4}\1\d{4}\1\d{1,7}(?![\d])|(?<![\d.])3[47]\d{2}([ \-]?)\d{6}\2\d{5}(?!\d)",
}
_DATE_LAYOUTS = ["yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy"]
# 1900-01-01 to 2099-12-31 has 73,049 = 17 x 4,297 days.
_FIRST_DAY, _DAY_SPLIT = "1900-01-01", (17, 4297)


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Keyed permutation of the pairs below the two sizes, as a struct of l and r."""

    def keyed(half: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), left_size.cast("string"), right_size.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(pair: Column, i: Column) -> Column:
        l = (pair["l"] + keyed(pair["r"], i * 2, left_size)) % left_size
        return F.transform(F.array(l), lambda l: F.struct(l.alias("l"), ((pair["r"] + keyed(l, i * 2 + 1, right_size)) % right_size).alias("r")))[0]

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36), one to one."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    ten = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), ten(half), ten(rest), key)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))[0]


def _fill(layout: Column, new: Column, places: str = "[0-9]") -> Column:
    """``layout`` with the characters at its ``places`` replaced by those of ``new``, in order."""
    step = lambda a, c: F.when(c.rlike(places), F.struct(F.concat(a["s"], F.substring(new, a["i"], F.lit(1))).alias("s"), (a["i"] + 1).alias("i"))).otherwise(
        F.struct(F.concat(a["s"], c).alias("s"), a["i"].alias("i")))
    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("s"), F.lit(1).alias("i")), step, lambda a: a["s"])


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number out of ``digits`` valid."""
    weigh = lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, x: a + x)
    return (10 - total % 10) % 10


def _card(value: Column, key: str) -> Column:
    """Another valid card number; the first two digits, which name the issuer, stay."""
    digits = F.regexp_replace(value, r"\D", "")
    body = permute_digits(F.substring(digits, F.lit(3), F.length(digits) - 3), key)
    build = lambda new: _fill(value, F.concat(new, _check_digit(new).cast("string")))
    return F.transform(F.array(F.concat(F.left(digits, F.lit(2)), body)), build)[0]


def _valid_card(value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    return _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)).cast("int")


def _account_remainder(account: Column) -> Column:
    """An account number's remainder by 97, its first four characters moved to the end and letters read as 10 to 35."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.left(account, F.lit(4)))
    step = lambda r, c: F.when(c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def _iban(value: Column, key: str) -> Column:
    """Another valid account number of the same country and layout."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    country = F.left(account, F.lit(2))

    def build(new: Column) -> Column:
        check = F.lpad((98 - _account_remainder(F.concat(country, F.lit("00"), new))).cast("string"), 2, "0")
        return _fill(value, F.concat(country, check, new), "[0-9A-Z]")

    return F.transform(F.array(_letters(F.substring(account, F.lit(5), F.length(account)), key)), build)[0]


def _phone(value: Column, key: str) -> Column:
    """The country code stays, and so does a trunk zero."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .\-(])(?:[ .\-]?\(0\))?|\+\d|0)?", 1)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _fill(rest, permute_digits(F.regexp_replace(rest, r"\D", ""), key)))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    size = F.lit(65536).cast("long")
    pair = permute(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key)
    octets = lambda h: [F.floor(h / 256).cast("string"), (h % 256).cast("string")]
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *octets(p["l"]), *octets(p["r"])))[0]


def _date(value: Column, key: str) -> Column:
    """Another day in the same layout; what is not a day of the calendar stays."""
    a, b = _DAY_SPLIT
    first = F.lit(_FIRST_DAY).cast("date")

    def move(day: Column, layout: str) -> Column:
        n = F.datediff(day, first).cast("long")
        pair = permute(F.floor(n / b), n % b, F.lit(a).cast("long"), F.lit(b).cast("long"), key)
        return F.transform(F.array(pair), lambda p: F.date_format(F.date_add(first, (p["l"] * b + p["r"]).cast("int")), layout))[0]

    shapes = [r"^\d{4}-", r"^\d{4}/", r"^\d\d/", r"^\d\d\."]
    out = value
    for layout, shape in zip(_DATE_LAYOUTS, shapes):
        day = F.try_to_timestamp(value, F.lit(layout)).cast("date")
        out = F.when(value.rlike(shape), F.coalesce(move(day, layout), value)).otherwise(out)
    return out


def _letters(value: Column, key: str, letters: int = 26) -> Column:
    """Letters become letters, digits digits, in two halves that key each other."""

    def shift(part: Column, other: Column, turn: int) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(turn)), F.length(part).cast("string"), other), 256)

        def move(c: Column, i: Column, s: Column) -> Column:
            by = F.conv(F.substring(s, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            within = lambda base, n: F.char(F.lit(base) + (F.ascii(c) - base + by) % n)
            return F.when(c.rlike("[a-z]"), within(97, letters)).when(c.rlike("[A-Z]"), within(65, letters)).when(c.rlike("[0-9]"), within(48, 10)).otherwise(c)

        return F.transform(F.array(stream), lambda s: F.array_join(F.transform(F.split(part, ""), lambda c, i: move(c, i, s)), ""))[0]

    half = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, F.length(value)).alias("r"))
    for turn in range(2):
        pair = F.transform(F.array(pair), lambda p: F.struct(shift(p["l"], p["r"], 2 * turn).alias("l"), p["r"].alias("r")))[0]
        pair = F.transform(F.array(pair), lambda p: F.struct(p["l"].alias("l"), shift(p["r"], p["l"], 2 * turn + 1).alias("r")))[0]
    return F.transform(F.array(pair), lambda p: F.concat(p["l"], p["r"]))[0]


def _email(value: Column, key: str) -> Column:
    """The domain stays."""
    return F.concat(_letters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))


def _looks_like(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{FORMATS[kind]})$")


def is_personal(value: Column) -> Column:
    """Whether a value that matches a format also passes the format's own check, if it has one."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    return F.when(_looks_like(value, "iban"), _account_remainder(account) == 1).when(_looks_like(value, "card"), _valid_card(value)).otherwise(True)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches a format."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(_looks_like(value, "address"), _address(value, key))
        .when(_looks_like(value, "date"), _date(value, key))
        .when(_looks_like(value, "iban"), _iban(value, key))
        .when(value.rlike("^[0-9a-fA-F]{32,64}$") & value.rlike("[a-fA-F]"), _letters(value, key, 6))
        .when(_looks_like(value, "phone") | value.rlike(r"^0[\d /\-]+$"), _phone(value, key))
        .when(_looks_like(value, "id_number"), _fill(value, permute_digits(F.regexp_replace(value, r"\D", ""), key)))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = "n_replaced") -> DataFrame:
    """Replace personal values in whole texts; ``count`` names a column for how many were found.

    Covers e-mail addresses, IPv4 addresses, calendar dates from 1900 to 2099,
    card and bank account numbers whose check digits are right, nine-digit
    identity numbers, hexadecimal secrets, and telephone numbers with a country
    code, of the North American form, or after a word such as "call".  Null and empty texts stay as they are, with 0 found.  Other columns
    pass through, but for one named like ``count``, which is replaced.
    """
    # Back-references count groups from the start of the joined pattern; the formats before "card" have none.
    pattern = F.lit("|".join(FORMATS.values()))
    value = F.col(text)
    may_hold = value.rlike(r"[\d@]")  # every format has a digit or an @
    found = F.when(may_hold, F.regexp_extract_all(value, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))

    def rebuild(hits: Column) -> Column:
        gaps = F.split(value, "|".join(FORMATS.values()), -1)
        new = lambda hit: F.when(hit.isNull(), "").when(is_personal(hit), pseudonym(hit, key)).otherwise(hit)
        joined = F.zip_with(gaps, hits, lambda gap, hit: F.concat(gap, new(hit)))
        return F.struct(F.when(F.size(hits) > 0, F.array_join(joined, "")).otherwise(value).alias("text"), F.size(F.filter(hits, is_personal)).cast("long").alias("n"))

    done = docs.withColumn("_done", F.transform(F.array(found), rebuild)[0])
    out = [F.col("_done.text").alias(c) if c == text else F.col(c) for c in docs.columns if c != count]
    return done.select(*out, *([F.coalesce("_done.n", F.lit(0).cast("long")).alias(count)] if count else []))
