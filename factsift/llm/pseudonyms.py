"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions only.

Validated values are replaced by others of the same format: payment card
numbers (Luhn check), IPv4 addresses (octets up to 255), calendar dates from
1900 to mid-2100, US social security numbers, phone numbers, long hexadecimal
keys and e-mail addresses.  Each kind is permuted by a keyed Feistel network
whose round function is SHA-2, so

* the same value always gets the same pseudonym, in every document and however
  it is punctuated, and different values get different ones;
* a card number still passes its check, a date is still a date, and lengths,
  marks and letter case stay as they were;
* nobody without the key can tell which value stands behind a pseudonym.

A card number keeps its check digit rule, a phone number its country code, an
e-mail address its top-level domain.

The rewrite is a projection: no shuffle, no Python on the executors.  Texts
without a digit or an at sign are passed on untouched.

Defined results: null and empty texts stay as they are.  Digits that fail their
check, such as 999.1.1.1 or 2023-02-30, are left alone, and so is what precedes an at
sign if it is longer than 256 signs.  Values that follow each
other are replaced one by one, each as if it stood alone.  Other columns, whatever
their names, are unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Days covered are the product of these two, the sides of the network for dates.
DAY_SIDES = (366, 200)

#: A host name has at most 127 labels.  Java's matcher takes one stack frame for each, so the bound also keeps it from overflowing.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,256}+@(?:[A-Za-z0-9-]{1,256}+\.){1,126}[A-Za-z]{2,}(?![\w-])"
HEX_KEY = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])"
LOCAL_PHONE = r"(?<![\d.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![.-]?\d)"
IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])|(?<![\d.])\d\d\.\d\d\.\d{4}(?!\.?\d)|(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])"
SOCIAL_SECURITY = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
SOLID_CARD = r"(?<!\d)\d{13,19}(?!\d)"
#: Values whose form no group of a card or phone number has, and those that may look like some of its groups.
_DISTINCT = "|".join([EMAIL, HEX_KEY, IP_ADDRESS, DATE, SOLID_CARD])
_OTHERS = "|".join([_DISTINCT, LOCAL_PHONE, SOCIAL_SECURITY])
#: Successive groups of digits, up to where another value begins; :func:`_cards` finds the card numbers among them.
CARD = rf"{SOLID_CARD}|(?<!\d)(?=\d(?:\d|[ -](?!{_OTHERS})\d){{12}})\d++(?:[ -](?!{_OTHERS})\d++)*+"
#: A card number as it is usually written, so that it can be told from digits around it.
USUAL_CARD = r"(?:\d{13,19}|(?:2[2-7]|[3-6]\d)\d\d(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|3\d{3}[ -]\d{6}[ -]\d{4,5})"
#: A card number begins here, and none with the next group.
_CARD_BEGINS = rf"(?!\d{{2,4}}[ -]{USUAL_CARD}(?!\d)){USUAL_CARD}(?!\d)"
_ABROAD = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})"
_LAST_GROUP = rf"(?:(?:[ .-](?!{_OTHERS}|{_CARD_BEGINS}))?\d{{2,4}}(?!:?\d))?(?!\d)"
PHONE = "|".join(
    [
        r"(?<![\d+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
        rf"{_ABROAD}(?:(?:[ .-](?!{_OTHERS}|{_CARD_BEGINS}))?\d{{2,4}}){{2}}{_LAST_GROUP}",
        # Groups that only look like another value, as in +49 30 123 456 7890.
        rf"{_ABROAD}(?:(?:[ .-](?!{_DISTINCT}))?\d{{2,4}}){{2}}{_LAST_GROUP}",
        LOCAL_PHONE,
    ]
)
PERSONAL = "|".join([EMAIL, HEX_KEY, PHONE, IP_ADDRESS, DATE, SOCIAL_SECURITY, CARD])


def _sql_text(value: str) -> str:
    return "r'" + value + "'"


def _digest(key: str, kind: str, round_no: str, half: str) -> str:
    return f"sha2(concat('{key}', '{kind}', {round_no}, ':', {half}), 512)"


def _shifted(text: str, digest: str, letters: int) -> str:
    """Each digit and letter of ``text`` moved within its own class by an amount from ``digest``."""
    amount = "cast(conv(substr(w, 1 + pmod(i * 3, 126), 3), 16, 10) as int)"
    signs = f"""array_join(transform(split({text}, ''), (c, i) -> case
        when c between '0' and '9' then chr(48 + pmod(ascii(c) - 48 + {amount}, 10))
        when c between 'a' and 'z' then chr(97 + pmod(ascii(c) - 97 + {amount}, {letters}))
        when c between 'A' and 'Z' then chr(65 + pmod(ascii(c) - 65 + {amount}, {letters}))
        else c end), '')"""
    return _let("w", digest, signs)


def _permuted_signs(value: str, key: str, kind: str, letters: int = 26) -> str:
    """Permutes a string of digits and letters, each sign staying in its class."""
    half = f"cast(length({value}) / 2 as int)"
    digest = _digest(key, kind, "k", "s.r")
    return f"""aggregate(sequence(1, {ROUNDS}),
        struct(left({value}, {half}) as l, substr({value}, 1 + {half}) as r),
        (s, k) -> struct(s.r as l, {_shifted('s.l', digest, letters)} as r),
        s -> concat(s.l, s.r))"""


def _in_format(value: str, signs: str) -> str:
    """Puts ``signs`` in the places of the digits and letters of ``value``."""
    return f"""array_join(transform(split({value}, ''), (c, i) -> case when c rlike '[0-9A-Za-z]'
        then substr({signs}, length(regexp_replace(left({value}, i + 1), '[^0-9A-Za-z]', '')), 1) else c end), '')"""


def _permuted_pair(left: str, right: str, sides: tuple[int, int], key: str, kind: str) -> str:
    """Permutes a pair of numbers below ``sides``: a struct of l and r."""
    other = "if(k % 2 = 1, s.r, s.l)"
    amount = f"cast(conv(substr({_digest(key, kind, 'k', other)}, 1, 12), 16, 10) as bigint)"
    return f"""aggregate(sequence(1, {ROUNDS}),
        struct(cast({left} as bigint) as l, cast({right} as bigint) as r),
        (s, k) -> struct(if(k % 2 = 1, (s.l + {amount}) % {sides[0]}, s.l) as l, if(k % 2 = 1, s.r, (s.r + {amount}) % {sides[1]}) as r))"""


def _let(name: str, value: str, body: str) -> str:
    """Evaluates ``value`` once, under ``name``, for ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cards(key: str) -> str:
    """Replaces the card numbers among the groups of digits ``m``.

    The groups are cut where a usual card number with a right check digit ends, so
    an expiry date or a security code beside it is no part of it.  A piece without
    one is taken for a card number as a whole if its length and check digit fit.
    """
    payload = _permuted_signs("left(d, length(d) - 1)", key, "card")
    check = "filter(sequence(0, 9), n -> luhn_check(concat(p, n)))[0]"
    whole = _let("p", payload, f"concat(p, {check})")
    changed = _let("q", whole, _in_format("x", "q"))
    card = _let("d", "regexp_replace(x, '[^0-9]', '')", f"if(length(d) between 13 and 19 and luhn_check(d), {changed}, x)")
    tail = "array_join(slice(g, f, e - f + 1), '')"
    ends = f"{tail} rlike r'^{USUAL_CARD}[ -]?$' and luhn_check(regexp_replace({tail}, '[^0-9]', ''))"
    first = f"get(filter(sequence(greatest(t.last + 1, e - 4), e), f -> {ends}), 0)"
    found = "if(b is null, t, struct(e as last, array_append(t.cards, struct(b as f, e as e)) as cards))"
    # Cards as (first group, last group); what lies between them is passed on whole.
    cards = f"""aggregate(sequence(1, size(g)),
        struct(0 as last, cast(array() as array<struct<f: int, e: int>>) as cards),
        (t, e) -> {_let('b', first, found)},
        t -> array_append(t.cards, struct(size(g) + 1 as f, size(g) + 1 as e)))"""
    after = "if(i = 0, 0, c[i - 1].e)"
    pairs = f"""flatten(transform(c, (x, i) -> array(
        array_join(slice(g, {after} + 1, x.f - {after} - 1), ''), array_join(slice(g, x.f, x.e - x.f + 1), ''))))"""
    pieces = _let("g", r"regexp_extract_all(m, r'\d+[ -]?', 0)", _let("c", cards, pairs))
    usual = rf"m rlike r'(?<!\d){USUAL_CARD}(?!\d)'"
    return f"array_join(transform(if({usual}, {pieces}, array(m)), x -> {card}), '')"


def _ip_address(key: str) -> str:
    pair = _permuted_pair("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", (65536, 65536), key, "ip")
    text = "concat_ws('.', s.l div 256, s.l % 256, s.r div 256, s.r % 256)"
    return _let("o", "transform(split(m, '[.]'), x -> cast(x as int))", f"if(array_max(o) < 256, {_let('s', pair, text)}, m)")


def _date(key: str, style: str) -> str:
    a, b = DAY_SIDES
    pair = _permuted_pair(f"n div {b}", f"n % {b}", DAY_SIDES, key, "date")
    text = f"date_format(date_add(date'{FIRST_DAY}', cast(s.l * {b} + s.r as int)), '{style}')"
    days = f"datediff(try_to_date(m, '{style}'), date'{FIRST_DAY}')"
    return _let("n", days, f"if(n between 0 and {a * b - 1}, {_let('s', pair, text)}, m)")


def _signs_only(value: str, key: str, kind: str, letters: int = 26) -> str:
    plain = f"regexp_replace({value}, '[^0-9A-Za-z]', '')"
    return _let("p", plain, _let("q", _permuted_signs("p", key, kind, letters), _in_format(value, "q")))


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of the value ``m``."""
    email = _let("v", "regexp_extract(m, r'^(.*)[.]', 1)", f"concat({_signs_only('v', key, 'email')}, substr(m, length(v) + 1))")
    code = r"regexp_extract(m, r'^([+]\d{1,3}(?=\D)|[+]\d|)', 1)"
    phone = _let("a", code, _let("v", "substr(m, length(a) + 1)", f"concat(a, {_signs_only('v', key, 'phone')})"))
    return rf"""case
        when contains(m, '@') then {email}
        when m rlike r'^\d{{4}}-\d\d-\d\d$' then {_date(key, 'yyyy-MM-dd')}
        when m rlike r'^\d\d\.\d\d\.\d{{4}}$' then {_date(key, 'dd.MM.yyyy')}
        when m rlike r'^\d\d/\d\d/\d{{4}}$' then {_date(key, 'MM/dd/yyyy')}
        when m rlike r'^\d{{1,3}}(\.\d{{1,3}}){{3}}$' then {_ip_address(key)}
        when m rlike r'^[0-9A-Fa-f]{{32,}}$' then {_permuted_signs('m', key, 'hex', 6)}
        when m rlike r'^\d{{3}}-\d\d-\d{{4}}$' then {_signs_only('m', key, 'social security')}
        when m rlike r'^\d[\d -]{{12,}}$' then {_cards(key)}
        else {phone} end"""


def pseudonymised_text(text: str, key: str) -> Column:
    """The text column ``text`` with its personal values replaced under the secret ``key``."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    name = "`" + text.replace("`", "``") + "`"
    pattern = _sql_text(PERSONAL)
    # The pieces between the values, and the values: one piece more than values.
    rewritten = f"""array_join(flatten(zip_with(split({name}, {pattern}, -1),
        transform(regexp_extract_all({name}, {pattern}, 0), m -> {_pseudonym(secret)}),
        (piece, value) -> array(piece, coalesce(value, '')))), '')"""
    return F.expr(f"case when {name} rlike '[0-9@]' then {rewritten} else {name} end")


def pseudonymised(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """The documents with the personal values in ``column`` replaced; all columns and rows are kept."""
    return docs.withColumn(column, pseudonymised_text(column, key))


def value_count(column: str = "text") -> Column:
    """How many stretches of a text have the form of a personal value."""
    name = "`" + column.replace("`", "``") + "`"
    return F.expr(f"case when {name} rlike '[0-9@]' then regexp_count({name}, {_sql_text(PERSONAL)}) else 0 end").cast("int")
