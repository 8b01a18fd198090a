"""Pseudonyms for personal data that keep its format.

Numbers and dates that identify people are replaced by others of the same
form, by a keyed permutation: equal values get equal pseudonyms in every
document, different values different ones, and who has the key can undo it.

A value is taken apart into digits with a base each: decimal digits and
letters by their class, bytes of network addresses, a date as the two digits
of its day number.  A Feistel network then adds, in turns, to the digits in
even and in odd places an amount derived from the key and the others.  What
a valid value promises still holds: card numbers keep a valid check digit,
addresses stay in range, and dates are real days in the same notation.  Long
numbers without a valid check digit are no card numbers and stay; cards,
phone numbers, dates and id numbers are looked for within them.

Of card and phone numbers only the digits are permuted, so that one number
has one pseudonym however its digits are grouped.

All of it is column expressions: no text moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.expressions import between, bind, matches

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
# Groups of 13 digits or more, up to an address, a date or a phone number with dots or slashes
NUMBERS = (r"(?<![A-Za-z0-9])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])"
           r"(?:[ -](?![0-9]{1,3}[./][0-9]{1,3}[./][0-9])[0-9]++(?![A-Za-z]))*+")
# The usual groups of card numbers, by their count
CARD_GROUPS = {5: "[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}", 4: "[0-9]{4}(?:[ -][0-9]{4}){3}",
               3: "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}", 1: "[0-9]{13,19}"}
# First digits of card issuers' numbers, and after them the number of all further digits
ISSUERS = {"4": "12|15|18", "5[1-5]": "14", "2(?:22[1-9]|2[3-9][0-9]|[3-6][0-9]{2}|7[01][0-9]|720)": "12", "3[47]": "13",
           "(?:6011|64[4-9][0-9]|65[0-9]{2}|62[0-9]{2}|35(?:2[89]|[3-8][0-9]))": "12|13|14|15", "3(?:0[0-5]|[689][0-9])": "11|12|13|14|15|16"}
CARD = "|".join(f"{first}[0-9]{{{n}}}" for first, rest in ISSUERS.items() for n in rest.split("|"))
PHONE = (r"(?<![A-Za-z0-9])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|\+[0-9]{1,3}(?:[ .-]?[0-9]){7,12})(?![A-Za-z0-9])")
ID_NUMBER = r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])"
# International calling codes
COUNTRY = (r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9](?:[ .-]?[0-9]){2})")
PATTERN = "|".join((EMAIL, ADDRESS, DATE, ID_NUMBER, NUMBERS, PHONE))
WITHIN_NUMBERS = "|".join(("<[^>]*>", DATE, ID_NUMBER, PHONE))  # cards are put in brackets first

ROUNDS = 8
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365  # dates are permuted within 200 * 365 days
# Days after the 12th, before each month of a common year and in all of it
LATE_DAYS = [0, 19, 35, 54, 72, 91, 109, 128, 147, 165, 184, 202, 221]


def permute(digits: Column, bases: Column, key: str, kind: str) -> Column:
    """The array ``digits`` (each below its base) under the permutation of ``key`` for values of this ``kind``."""
    def step(state: Column, turn: Column, bases: Column) -> Column:
        others = F.filter(state, lambda d, i: (i + turn) % 2 == 1)
        noise = F.sha2(F.concat_ws(",", F.lit(f"{key}/{kind}"), F.size(state), turn, F.array_join(others.cast("array<string>"), ",")), 256)
        return bind(noise, lambda hexes: F.transform(state, lambda d, i: F.when((i + turn) % 2 == 1, d).otherwise(
            (d + F.conv(F.substring(hexes, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")) % bases[i])))
    return bind(bases, lambda known: F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))), digits, lambda state, turn: step(state, turn, known)))


def permute_text(value: Column, key: str, kind: str) -> Column:
    """``value`` with each digit and ASCII letter replaced by one of its class; other characters stay."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    code = lambda c: F.ascii(c)
    start = lambda c: (F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).otherwise(code(c)))
    base = lambda c: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1)
    return bind(chars, lambda cs: F.array_join(F.zip_with(
        cs, permute(F.transform(cs, lambda c: code(c) - start(c)), F.transform(cs, base), key, kind),
        lambda c, d: F.when(base(c) == 1, c).otherwise(F.char(start(c) + d))), ""))


def check_digit(number: Column) -> Column:
    """The digit that makes ``number``, digits with any separators, valid by the Luhn rule when appended."""
    digits = F.filter(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda c: c != "")
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(
        (2 * c.cast("int")) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda s, d: s + d), F.lit(10))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""
    return bind(digits, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(new, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), ""))


def is_card(value: Column) -> Column:
    """Whether ``value``, digits with any separators, has an issuer's first digits and length, and the check digit, of a card."""
    return bind(_digits(value), lambda d: d.rlike(f"^(?:{CARD})$") & (
        check_digit(F.substring(d, F.lit(1), F.length(d) - 1)) == F.substring(d, -1, 1).cast("int")))


def _card(value: Column, key: str) -> Column:
    """A card number of the same issuer: its first digits stay."""
    digits = _digits(value)
    issuer = F.regexp_extract(digits, f"^(?:{'|'.join(ISSUERS)})", 0)
    own = F.substring(digits, F.length(issuer) + 1, F.length(digits) - F.length(issuer) - 1)
    return _with_digits(value, bind(F.concat(issuer, permute_text(own, key, "card")), lambda new: F.concat(
        new, check_digit(new).cast("string"))))


def _cards_in_brackets(numbers: Column) -> Column:
    """Groups of digits with each card number among them in angle brackets."""
    def card_at(groups: Column, i: Column) -> Column:
        def of(n: int) -> Column:
            joined = F.regexp_replace(F.array_join(F.slice(groups, i + 1, F.lit(n)), ""), "[ -]$", "")
            return bind(joined, lambda c: F.when(c.rlike(f"^{CARD_GROUPS[n]}$") & is_card(c), c))
        return F.coalesce(*map(of, CARD_GROUPS))

    def bracketed(groups: Column) -> Column:
        starts = F.transform(groups, lambda g, i: F.struct(g.alias("group"), card_at(groups, i).alias("card")))
        state = lambda text, skip: F.struct(text.alias("text"), skip.cast("int").alias("skip"))
        # Without a card, as in long tables of numbers, there is nothing to put together.
        return bind(starts, lambda found: F.when(F.exists(found, lambda x: x["card"].isNotNull()), F.aggregate(
            found, state(F.lit(""), F.lit(0)), lambda s, x: F.when(
            # the last group of a card brings the separator after it
            s["skip"] > 0, state(F.concat(s["text"], F.when(s["skip"] == 1, F.regexp_extract(x["group"], "[ -]?$", 0))
                                          .otherwise("")), s["skip"] - 1))
            .when(x["card"].isNotNull(), bind(F.size(F.split(x["card"], "[ -]")), lambda n: state(F.concat(
                s["text"], F.lit("<"), x["card"], F.lit(">"),
                F.when(n == 1, F.regexp_extract(x["group"], "[ -]?$", 0)).otherwise("")), n - 1)))
            .otherwise(state(F.concat(s["text"], x["group"]), F.lit(0))), lambda s: s["text"])).otherwise(numbers))

    return bind(bind(matches(numbers, "[0-9]+[ -]?"), bracketed), lambda found: F.when(
        ~found.contains("<") & is_card(numbers), F.concat(F.lit("<"), numbers, F.lit(">"))).otherwise(found))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(
        permute(parts, F.array(*[F.lit(256)] * 4), key, "address").cast("array<string>"), ".")).otherwise(value)


def _month_first(value: Column, key: str) -> Column:
    """Another date after the 12th of a month, so that it can't be read with the day first; null if ``value`` is none."""
    day = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).cast("date")
    starts = F.array(*map(F.lit, LATE_DAYS))
    year, place = F.year(day) - int(FIRST_DAY[:4]), F.element_at(starts, F.month(day)) + F.dayofmonth(day) - 13

    def usual(d: Column) -> Column:
        month = F.size(F.filter(starts, lambda s: s <= d[1]))
        return F.date_format(F.make_date(d[0] + int(FIRST_DAY[:4]), month, d[1] - F.element_at(starts, month) + 13), "MM/dd/yyyy")

    leap = permute(F.array(F.floor(year / 4).cast("int") - 1), F.array(F.lit((YEARS - 1) // 4)), key, "leap day")
    return F.when(~year.between(0, YEARS - 1), value).when(
        value.startswith("02/29"), F.concat(F.lit("02/29/"), (leap[0] * 4 + int(FIRST_DAY[:4]) + 4).cast("string"))).when(
        F.dayofmonth(day) > 12, bind(permute(F.array(year, place), F.array(F.lit(YEARS), F.lit(LATE_DAYS[-1])), key, "late date"), usual))


def _date(value: Column, key: str) -> Column:
    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY))
        new = permute(F.array(F.floor(day / DAYS).cast("int"), day % DAYS), F.array(F.lit(YEARS), F.lit(DAYS)), key, "date")
        return F.when(day.between(0, YEARS * DAYS - 1), bind(new, lambda d: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), d[0] * DAYS + d[1]), form)))
    found = F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("."), moved("dd.MM.yyyy")).otherwise(
        F.coalesce(moved("dd/MM/yyyy"), _month_first(value, key)))
    return F.coalesce(found, value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, f"^(?:{COUNTRY})?", 0)
    return bind(F.substring(value, F.length(country) + 1, F.length(value)), lambda rest: F.concat(
        country, _with_digits(rest, permute_text(_digits(rest), key, "phone"))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one e-mail or network address, date, id or phone number; invalid ones stay as they are."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), F.concat(permute_text(F.substring_index(value, "@", 1), key, "name"), F.lit("@"),
                                                 F.substring_index(value, "@", -1)))
            .when(whole(ADDRESS), _address(value, key)).when(whole(DATE), _date(value, key))
            .when(whole(ID_NUMBER), permute_text(value, key, "id")).otherwise(_phone(value, key)))


def _part(old: Column, new: Column) -> Column:
    return F.array(F.struct(old.alias("old"), new.alias("new")))


def _parts(value: Column, pattern: str, of_match: Callable[[Column], Column]) -> Column:
    """``value`` in parts, each with its old and new text: ``of_match`` gives those of a match, the others stay."""
    return F.flatten(F.zip_with(between(value, pattern), matches(value, pattern), lambda gap, m: F.when(
        m.isNull(), _part(gap, gap)).otherwise(F.concat(_part(gap, gap), of_match(m)))))


def _of_match(value: Column, key: str) -> Column:
    """The parts of one match of ``PATTERN``."""
    def within(m: Column) -> Column:
        card = F.regexp_replace(m, "[<>]", "")
        return F.when(m.startswith("<"), _part(card, _card(card, key))).otherwise(_part(m, pseudonym(m, key)))
    numbers = value.rlike("^[0-9 -]+$") & ~value.rlike(f"^(?:{DATE}|{ID_NUMBER}|{PHONE})$")
    return F.when(numbers, bind(_cards_in_brackets(value), lambda v: _parts(v, WITHIN_NUMBERS, within))).otherwise(
        _part(value, pseudonym(value, key)))


def pseudonymise(documents: DataFrame, key: str, text: str = "text", name: str = "n_pseudonyms") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and the number ``name`` of values replaced.

    ``key`` is the secret of the permutation.  Null texts stay null, with the
    number 0; a column that has the name already is replaced.
    """
    value = documents[text]
    new = F.when(value.rlike(PATTERN), bind(_parts(value, PATTERN, lambda m: _of_match(m, key)), lambda parts: F.struct(
        F.array_join(parts["new"], "").alias("text"),
        F.size(F.filter(parts, lambda p: p["old"] != p["new"])).alias("n"))))
    columns = [c for c in documents.columns if c != name]
    rows = documents.select(*columns, new.alias("__new"))
    return rows.select(*[F.coalesce("__new.text", text).alias(text) if c == text else F.col(c) for c in columns],
                       F.coalesce("__new.n", F.lit(0)).alias(name))
