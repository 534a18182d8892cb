"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Payment card numbers, phone numbers, IP addresses, dates and the names in e-mail
addresses are found, validated and replaced by another valid value of the same form.
The replacement is a permutation under a key: equal values get equal pseudonyms in
all documents, different ones stay different. Only built-in expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.llm.common import col, whole_row

ROUNDS = 10
#: Never tried from within a run of letters or digits, so long runs take no longer than other text.
EMAIL = r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
#: Numbers written the North American way. Area codes aren't checked: a mistyped number is still personal.
AMERICAN = r"(?:\+?1[ .-]?)?(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<!\d\.)[1-9]\d{9}(?!\.\d))"
#: With a country code: 8 to 15 digits, at most two marks between them.
INTERNATIONAL = r"(?:\+|00(?=[1-9]))[1-9](?:[ .()/-]{0,2}\d){7,14}"
#: French and German numbers with their leading zero, and Spanish ones of nine digits.
NATIONAL = (r"0[1-9](?<gap>[ .-]?)\d\d(?:\k<gap>\d\d){3}|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))\d{3,4}(?:[ -]?\d{2,4}){1,2}"
            r"|0[1-9]\d{8,10}|[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3}|\.\d{3}\.\d{3}|(?: \d\d){3}|\d{6})")
PHONE = rf"(?<![\w+])(?:{AMERICAN}|{INTERNATIONAL}|(?<!\d\.)(?:{NATIONAL})(?!\.\d))(?!\w)"
#: Calling codes of one and two digits; all others have three.
CALLING_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d(?<mark>[/.])\d\d\k<mark>\d{4})(?![\w/-]|\.\d)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
KINDS = {"email": EMAIL, "address": ADDRESS, "phone": PHONE, "date": DATE, "card": CARD}
#: Numbered back-references count groups from the start of the whole pattern, so all are named.
PATTERN = "|".join(KINDS.values())

FIRST_DAY = "1900-01-01"
#: Days from 1900 to 2099: 17 times 4297.
DAY_FACTORS = (17, 4297)


def _draw(key: str, round_no: Column, half: Column, most: Column) -> Column:
    """A keyed pseudo-random number in [0, most) from the other half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), round_no.cast("string"), half.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), most)


def permute(value: Column, low: int | Column, high: int | Column, key: str) -> Column:
    """Permute numbers in [0, low * high) by alternately shifting both halves."""
    low = low if isinstance(low, Column) else F.lit(low)
    high = high if isinstance(high, Column) else F.lit(high)
    low, high = low.cast("long"), high.cast("long")

    def one(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        left = F.when(even, F.pmod(s["l"] + _draw(key, i, s["r"], high), high)).otherwise(s["l"])
        right = F.when(even, s["r"]).otherwise(F.pmod(s["r"] + _draw(key, i, s["l"], low), low))
        return F.struct(left.alias("l"), right.alias("r"))

    start = F.struct(F.floor(value / low).cast("long").alias("l"), F.pmod(value, low).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one, lambda s: s["l"] * low + s["r"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _number(text: Column) -> Column:
    return F.when(text == "", F.lit(0)).otherwise(text.try_cast("long"))


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``; separators stay."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(
        F.substring(form, i, F.lit(1)).rlike(r"\d"),
        F.substring(digits, F.length(_digits(F.substring(form, F.lit(1), i))), F.lit(1)))
        .otherwise(F.substring(form, i, F.lit(1)))), "")


def luhn_sum(digits: Column) -> Column:
    """Luhn's weighted digit sum; a valid number's is a multiple of ten."""
    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.pmod(2 * d, F.lit(10)) + F.floor(2 * d / 10).cast("int"))

    places = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(places, weigh), F.lit(0), lambda a, d: a + d)


def card_pseudonym(card: Column, key: str) -> Column:
    """Another number with a valid check digit, for a valid one; others stay as they are."""
    digits = _digits(card)
    # All but the check digit, in two halves of at most nine digits: 10^18 fits into a long.
    size = F.length(digits) - 1
    low = F.floor(size / 2).cast("int")
    tens = F.pow(F.lit(10.0), low).cast("long"), F.pow(F.lit(10.0), size - low).cast("long")
    body = permute(_number(F.substring(digits, F.lit(1), size)), *tens, key=f"{key}|card")
    body = F.lpad(body.cast("string"), size, "0")
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(luhn_sum(digits) % 10 == 0, _refill(card, F.concat(body, check))).otherwise(card)


def phone_pseudonym(phone: Column, key: str) -> Column:
    """Another number of as many digits in the same notation; calling code and leading zeros stay.

    A number gets the same pseudonym with and without its calling code.
    """
    digits = _digits(phone)
    ten = permute(_number(F.right(digits, F.lit(10))), 100_000, 100_000, f"{key}|phone")
    american = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), F.lpad(ten.cast("string"), 10, "0"))
    abroad = phone.rlike(r"^(?:\+|00)")
    code = F.when(abroad, F.regexp_extract(digits, f"^(?:00)?{CALLING_CODE}0*", 0)).otherwise(
        F.regexp_extract(digits, "^0*", 0))
    own = F.substring(digits, F.length(code) + 1, F.length(digits))
    # The first digit is never zero, before or after: it would read as another prefix.
    size = F.length(own) - 1
    half = F.floor(size / 2).cast("int")
    least = F.pow(F.lit(10.0), size).cast("long")
    new = least + permute(_number(own) - least, F.pow(F.lit(10.0), half).cast("long"),
                          9 * F.pow(F.lit(10.0), size - half).cast("long"), f"{key}|phone")
    other = F.when(own == "", digits).otherwise(F.concat(code, new.cast("string")))
    return _refill(phone, F.when(phone.rlike(f"^(?:{AMERICAN})$") & ~phone.rlike("^00"), american).otherwise(other))


def address_pseudonym(address: Column, key: str) -> Column:
    """Another IPv4 address."""
    octets = F.split(address, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + _number(o))
    got = permute(number, 65536, 65536, f"{key}|address")
    return F.concat_ws(".", *[F.pmod(F.shiftright(got, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)])


def date_pseudonym(date: Column, key: str) -> Column:
    """Another day from 1900 to 2099 in the same notation; impossible and other dates stay.

    With slashes or dots the day comes first, or the month where only that gives a date.
    """
    iso, first, second = date.contains("-"), F.substring(date, 1, 2), F.substring(date, 4, 2)
    year, start = F.substring(date, 7, 4), F.lit(FIRST_DAY).cast("date")
    day_first = F.concat_ws("-", year, second, first).try_cast("date")
    month_first = ~iso & day_first.isNull()
    day = F.when(iso, date.try_cast("date")).otherwise(
        F.coalesce(day_first, F.concat_ws("-", year, first, second).try_cast("date")))
    number = F.date_diff(day, start).cast("long")
    low, high = DAY_FACTORS

    def moved(n: Column) -> Column:
        return permute(n, high, low, f"{key}|date")

    def readable(n: Column, _: Column) -> Column:
        return F.when(F.day(F.date_add(start, n.cast("int"))) > 12, n).otherwise(moved(n))

    # Month-first dates move on to a day after the 12th, so none can meet a day-first one.
    again = F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved(number), readable)
    got = F.date_add(start, F.when(month_first, again).otherwise(moved(number)).cast("int"))
    mark = F.substring(date, 3, 1)
    parts = F.date_format(got, "dd"), F.date_format(got, "MM")
    text = F.when(iso, F.date_format(got, "yyyy-MM-dd")).when(
        month_first, F.concat(parts[1], mark, parts[0], mark, F.date_format(got, "yyyy"))).otherwise(
        F.concat(parts[0], mark, parts[1], mark, F.date_format(got, "yyyy")))
    return F.when((number >= 0) & (number < low * high), text).otherwise(date)


def _shifted(part: Column, other: Column, key: str, i: Column) -> Column:
    """Each letter and digit of ``part`` moved within its own kind by a hash of ``other``."""
    def moved(c: Column, at: Column) -> Column:
        by = _draw(key, F.concat_ws("|", i, at), other, F.lit(260).cast("long")).cast("int")
        code = F.ascii(c)

        def within(first: int, size: int) -> Column:
            return F.char(F.pmod(code - first + by, F.lit(size)) + first)

        return (F.when(c.rlike("[0-9]"), within(48, 10)).when(c.rlike("[a-z]"), within(97, 26))
                 .when(c.rlike("[A-Z]"), within(65, 26)).otherwise(c))

    return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), moved), "")


def email_pseudonym(email: Column, key: str) -> Column:
    """Another name of the same form at the same domain."""
    name = F.substring_index(email, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("l"),
                     F.substring(name, half + 1, F.length(name)).alias("r"))

    def one(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, _shifted(s["l"], s["r"], f"{key}|email", i)).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(_shifted(s["r"], s["l"], f"{key}|email", i)).alias("r"))

    new = F.aggregate(F.sequence(F.lit(0), F.lit(5)), start, one, lambda s: F.concat(s["l"], s["r"]))
    return F.concat(new, F.substring(email, F.length(name) + 1, F.length(email)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by the kind whose form it has."""
    def is_kind(name: str) -> Column:
        return value.rlike(f"^(?:{KINDS[name]})$")

    return (F.when(value.contains("@"), email_pseudonym(value, key))
             .when(is_kind("address"), address_pseudonym(value, key))
             .when(is_kind("phone"), phone_pseudonym(value, key))
             .when(is_kind("date"), date_pseudonym(value, key))
             .otherwise(card_pseudonym(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` added at the end.

    Everything between the values stays as it is, to the character. Null texts stay null and
    have 0 replaced; a column already called ``n_replaced`` is overwritten. Numbers that fail
    their check digit and impossible dates are not personal data and stay.
    """
    step = docs.select(whole_row(docs), col(text).alias("text"),
                       F.when(col(text).rlike(PATTERN), F.regexp_extract_all(col(text), F.lit(PATTERN), F.lit(0))).alias("found"))
    step = step.select("document", "text", "found",
                       F.when(F.col("found").isNotNull(), F.split("text", PATTERN, -1)).alias("between"),
                       F.transform("found", lambda v: pseudonym(v, key)).alias("new"))
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda p: p["found"] != p["new"]))
    whole = F.array_join(F.zip_with("between", "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    kept = [c for c in docs.columns if c != "n_replaced"]
    return step.select(*[F.coalesce(whole, F.col("text")).alias(c) if c == text
                         else F.col("document").getField(c).alias(c) for c in kept],
                       F.when(F.col("found").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))
