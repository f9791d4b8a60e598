"""Surrogates for personal data.

Mail addresses, network addresses, card, account, phone and social security
numbers, access keys and titled names are found by pattern and replaced by
invented ones of the same kind.  The replacement depends on a secret key and the value only, so a person
mentioned twice stays one person, and two people stay two.

Names are replaced word by word, so "Frau Berta Huber" and "Frau Huber" keep one
surname.  Where a text names someone with a title, the words of that name are
replaced in the whole text, with or without a title.  A person who never has a
title in a text is not found there.  An invented name has the script of the old
one and the endings that mark gender, such as -a or -ова.

Cards and accounts are told from other long numbers by their check digits, and
their surrogates have right ones too.  Numbers are replaced by a keyed permutation of all numbers of their length,
which cannot merge two of them.  Other kinds are drawn from a keyed digest.
Whether these are still distinct is checked over the whole corpus, and if two
would meet, all are drawn anew from a larger set.

All of it is Spark SQL expressions: nothing leaves the JVM, and no table of the
values found is written.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table

KEY_SETTING = "spark.loomkit.surrogateKey"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
#: Titles that come before a name.
TITLES = (
    "Mrs", "Mr", "Ms", "Miss", "Sir", "Lady", "Lord", "Dr", "Prof", "Doctor", "Professor", "Frau", "Herrn", "Herr", "Doktor",
    "Professorin", "Madame", "Mme", "Mademoiselle", "Mlle", "Monsieur", "Docteur", "Señora", "Sra", "Señorita", "Srta",
    "Señor", "Sr", "Dra", "Doctora", "Госпожа", "Господин", "Доктор", "Профессор", "señora", "señorita", "señor", "madame",
    "monsieur", "госпожа", "господин", "доктор", "профессор", "Κύριος", "Κυρία", "Κύριε", "κύριος", "κυρία",
)
_TITLE = rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})(?:\. ?| ))+"
#: One word of a name, such as Huber, O'Neil or Meyer-Lund.
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
_PARTICLES = r"(?: (?:von|van|vom|zu|de|del|della|di|da|der|den|la|le|bin|ibn|al))*"
_INITIALS = r"(?:\p{Lu}\. ?)*"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "network": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)",
    "network6": rf"(?<![\w:])(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\d.])(?:\d{14,19}|(?:\d{4} ){3}\d{2,4}(?: \d{3})?|(?:\d{4}-){3}\d{2,4}|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})(?!\d)",
    "security": r"(?<![\d.-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Not a plain quantity such as 12 345 678.
    "phone": r"(?<![\d.])(?![1-9]\d{0,2}(?:[ .]\d{3})+(?!\d|[ .-]\d))"
             r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?|\d{2,5}[ .-])\d{3,4}[ .-]\d{3,5}(?!\d)|(?<![\d.])\+\d{8,15}(?!\d)",
    "key": r"(?<![\p{L}\p{N}])(?=[-_A-Za-z]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|gho|xox[abprs]|AKIA)[-_A-Za-z0-9]{16,})"
           r"(?![\p{L}\p{N}])",
    "name": rf"{_TITLE}{_INITIALS}{_NAME_WORD}(?:{_PARTICLES} {_INITIALS}{_NAME_WORD}){{0,2}}",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What every text with a match has; most texts don't, and this is quick to tell.
_HINT = rf"[0-9@]|{_TITLE}\p{{Lu}}"

#: What invented names are made of, by script.
SYLLABLES = {
    "Latin": "ba de fo gu ka le mi no pa ri so ta ve wi za lu".split(),
    "Cyrillic": "ба де фо гу ка ле ми но па ри со та ве ви за лу".split(),
    "Greek": "βα δε φο γυ κα λε μι νο πα ρι σο τα βε θι ζα λυ".split(),
}
#: Endings of names that mark gender and are kept, by script.
ENDINGS = {
    "Latin": "a e o", "Cyrillic": "ская ский ова ева ёва ина ов ев ёв ин ая ий ый а я", "Greek": "ος ης ας ου α η ά ή",
}
#: What other names end in.
OTHER_ENDING = {"Latin": "n", "Cyrillic": "н", "Greek": "ν"}


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digest(key: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(v.cast("string") for v in values)), 256)


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of the pairs of numbers below two sizes."""
    number = lambda h: F.conv(F.substring(h, 1, 14), 16, 10).cast("long")

    def swap(acc: Column, step: Column) -> Column:
        new = (acc["l"] + number(_digest(key, step, acc["r"])) % acc["ls"]) % acc["ls"]
        return F.struct(acc["r"].alias("l"), new.alias("r"), acc["rs"].alias("ls"), acc["ls"].alias("rs"))

    start = F.struct(left.alias("l"), right.alias("r"), left_size.alias("ls"), right_size.alias("rs"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, swap)


def _new_digits(digits: Column, key: str) -> Column:
    """As many other digits; the first, which tells a card's or country's kind, stays."""
    rest = F.length(digits) - 1
    half = F.floor(rest / 2).cast("int")
    part = lambda start, length: F.substring(digits, start, length).cast("long")
    size = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), "0").cast("long")
    halves = _permuted(part(F.lit(2), half), part(half + 2, rest), size(half), size(rest - half), f"{key}|number")
    return _let(halves, lambda h: F.concat(
        F.substring(digits, 1, 1), F.lpad(h["l"].cast("string"), half, "0"),
        F.lpad(h["r"].cast("string"), rest - half, "0"),
    ))


def _with_digits(value: Column, digits: Column) -> Column:
    """The value with other digits in the same places."""
    return _let(digits, lambda d: F.array_join(
        F.transform(F.split(value, r"\d"), lambda b, i: F.concat(b, F.substring(d, i + 1, F.lit(1)))), ""
    ))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10, which is 0 for card numbers."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return (total + F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))) % 10

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _new_card(value: Column, key: str) -> Column:
    digits = _digits(value)
    new = _new_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return _with_digits(value, _let(new, lambda d: F.concat(d, ((10 - _card_sum(F.concat(d, F.lit("0")))) % 10).cast("string"))))


def _account_rest(value: Column, check: Column) -> Column:
    """Remainder by 97 of an account number with the given check digits, which is
    1 for valid ones.  Letters count as numbers from 10."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 2), check)

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code > 57, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)


def _new_account(value: Column, key: str) -> Column:
    body = F.substring(value, F.lit(5), F.length(value))
    new = F.when(F.length(_digits(body)) > 2, _with_digits(body, _new_digits(_digits(body), key))).otherwise(body)
    return _let(F.concat(F.substring(value, 1, 4), new), lambda v: F.concat(
        F.substring(v, 1, 2), F.lpad((98 - _account_rest(v, F.lit("00"))).cast("string"), 2, "0"),
        F.substring(v, F.lit(5), F.length(v)),
    ))


def _is(kind: str, value: Column) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def _personal(value: Column) -> Column:
    """Whether a found value is what it looks like, by its check digits."""
    return (
        F.when(_is("card", value), _card_sum(_digits(value)) == 0)
        .when(_is("account", value), _account_rest(value, F.substring(value, 3, 2)) == 1)
        .otherwise(True)
    )


def _new_network(value: Column, key: str) -> Column:
    octet = lambda k: F.split_part(value, F.lit("."), F.lit(k)).cast("long")
    size = F.lit(1 << 16).cast("long")
    halves = _permuted(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), size, size, f"{key}|network")
    return _let(halves, lambda h: F.concat_ws(
        ".", *(x.cast("string") for half in ("l", "r") for x in (F.shiftright(h[half], 8), h[half] % 256))
    ))


def _letters(digest: Column, length: int) -> Column:
    return F.translate(F.substring(digest, 1, length), "0123456789", "ghijklmnop")


def _pick(digest: Column, place: int, values: list[str]) -> Column:
    at = F.conv(F.substring(digest, place, 2), 16, 10).cast("int") % len(values)
    return F.get(F.array(*map(F.lit, values)), at)


def _name_words(value: Column) -> Column:
    """The words of a name, without titles and initials."""
    return F.regexp_extract_all(F.regexp_replace(value, f"^{_TITLE}", ""), F.lit(_NAME_WORD), F.lit(0))


def _new_name(value: Column, key: str, version: int) -> Column:
    """Another name with the same titles and particles.  Each word depends on
    that word only; initials become other initials."""
    title = F.regexp_extract(value, f"^{_TITLE}", 0)
    name = F.regexp_replace(value, f"^{_TITLE}", "")
    word = rf"{_NAME_WORD}|\p{{Lu}}(?=\.)"

    def in_script(script: str, word: Column, digest: Column) -> Column:
        ending = F.regexp_extract(word, f"(?:{ENDINGS[script].replace(' ', '|')})$", 0)
        start = F.concat(*(_pick(digest, 1 + 2 * k, SYLLABLES[script]) for k in range(4 + version)))
        return F.concat(start, F.lit(OTHER_ENDING[script]), ending)

    def made(word: Column) -> Column:
        new = _let(_digest(f"{key}|name", word), lambda d: F.initcap(
            F.when(word.rlike(r"\p{IsCyrillic}"), in_script("Cyrillic", word, d))
            .when(word.rlike(r"\p{IsGreek}"), in_script("Greek", word, d)).otherwise(in_script("Latin", word, d))
        ))
        return F.when(F.length(word) == 1, F.substring(new, 1, 1)).otherwise(new)

    new = F.transform(F.regexp_extract_all(name, F.lit(word), F.lit(0)), made)
    between = F.split(name, word)
    return F.concat(title, F.array_join(F.zip_with(between, new, lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), ""))


def _pattern_of(text: Column) -> Column:
    """What to replace in a text: values of all kinds, and the words of every name
    that has a title somewhere in it."""
    titled = F.when(text.rlike(rf"{_TITLE}\p{{Lu}}"), F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)))
    words = F.array_distinct(F.flatten(F.transform(titled, _name_words)))
    return _let(F.array_join(words, "|"), lambda w: F.when(F.length(w) > 0, F.concat(
        F.lit(rf"{_ANY}|(?<!\p{{L}})(?:"), w, F.lit(rf")(?: (?:"), w, F.lit(r")(?!\p{L}))*(?=s?(?!\p{L}))")
    )).otherwise(F.lit(_ANY)))


def surrogate(value: Column, key: str, version: int = 0) -> Column:
    """The replacement of one found value, or the value itself if it isn't personal.
    A higher version draws from more names."""
    key = f"{key}|{version}"
    whole = lambda kind: _is(kind, value)
    network6 = _let(_digest(f"{key}|network6", F.lower(value)), lambda d: F.concat_ws(
        ":", F.lit("2001:db8"), *(F.substring(d, 1 + 4 * k, 4) for k in range(6))
    ))
    mail = _let(_digest(f"{key}|mail", F.lower(value)), lambda d: F.concat(
        _letters(d, 12), F.lit("@"),
        _letters(_digest(f"{key}|host", F.lower(F.split_part(value, F.lit("@"), F.lit(2)))), 10), F.lit(".example"),
    ))
    digest = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.length(value) / 64).cast("int")), lambda i: _digest(key, value, i)), "")
    hidden = F.substring(digest, F.lit(1), F.length(value))
    return (
        F.when(~_personal(value), value)
        .when(whole("mail"), mail)
        .when(whole("network"), _new_network(value, key))
        .when(whole("network6"), network6)
        .when(whole("account"), _new_account(value, key))
        .when(whole("card"), _new_card(value, key))
        .when(whole("key"), F.when(F.upper(value) == value, F.upper(hidden)).otherwise(hidden))
        .when(value.rlike(r"\d"), _with_digits(value, _new_digits(_digits(value), key)))
        .otherwise(_new_name(value, key, version))
    )


def without_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The documents with personal data replaced, and their number as
    ``n_replaced``.  A column of that name is replaced.

    Null and empty texts stay as they are, with 0 replaced.  Repeated rows are
    changed alike.
    """
    text = F.col(text_column)
    finding = lambda body: F.when(text.rlike(_HINT), _let(_pattern_of(text), body))
    found = finding(lambda p: F.regexp_extract_all(text, p, F.lit(0)))
    value = F.col("value")
    values = docs.select(F.explode(found).alias("value")).distinct().where(_personal(value))
    single = F.when(value.rlike("@"), F.array(F.lower(value))).when(value.rlike(r"\d"), F.array(value)).otherwise(_name_words(value))
    single = values.select(F.explode(single).alias("value")).distinct()
    version = 0
    while True:
        drawn = single.select(surrogate(value, key, version).alias("new"))
        if drawn.groupBy("new").count().where("count > 1").isEmpty():
            break
        version += 1

    def rewritten(pattern: Column, values: Column) -> Column:
        new = F.transform(values, lambda v: surrogate(v, key, version))
        pieces = F.split(text, pattern)
        return F.array_join(F.zip_with(pieces, new, lambda p, n: F.concat(p, F.coalesce(n, F.lit("")))), "")

    packed = docs.withColumn("n_replaced", finding(lambda p: _let(
        F.regexp_extract_all(text, p, F.lit(0)), lambda v: F.struct(
            F.size(F.filter(v, _personal)).alias("n"), F.when(F.size(v) > 0, rewritten(p, v)).alias("text"))
    )))
    return packed.withColumns({
        text_column: F.coalesce("n_replaced.text", text_column), "n_replaced": F.coalesce("n_replaced.n", F.lit(0))
    })


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, n_replaced``.

    The key comes from the setting ``spark.loomkit.surrogateKey``.  Where it is
    unset, every run draws a new one, and surrogates differ between runs.
    """
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_personal_data(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
