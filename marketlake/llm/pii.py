"""Personal data in texts: patterns propose spans, checksums confirm them, context words decide.

Everything here is built-in SQL functions.  E-mail addresses, IPv4 addresses, card numbers that
pass the Luhn check and international phone numbers are certain by themselves.  Account numbers
(IBAN) must pass the mod-97 check.  National phone numbers and social security numbers look like
many other numbers: they start with a low score, and count only if a word nearby speaks for them
and none speaks against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textspans import labelled, with_spans

# A run of local-part characters or digits is tried from its beginning only (or from where the
# last match ended): a later start would meet the same end. That keeps long runs linear.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NATIONAL_PHONE = r"(?<![0-9+(] |[0-9A-Za-z+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])"
SOCIAL = r"(?<![0-9A-Za-z.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE,
            "iban": IBAN, "local": NATIONAL_PHONE, "ssn": SOCIAL}

#: How sure a pattern (with its checksum) is by itself, the words that add to the score when one
#: stands within CONTEXT_CHARS before or after the span, and those that take from it.  A passed
#: checksum weighs more than any word.
SCORES = {"iban": 1.0, "local": 0.4, "ssn": 0.4}
FOR = {"iban": r"(?i)\b(iban|account|konto|compte|cuenta)\b",
       "local": r"(?i)\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
       "ssn": r"(?i)\b(ssn|social security)\b"}
AGAINST = r"(?i)\b(order|invoice|isbn|version|serial|part no)\b"
CONTEXT_STEP = 0.3
CONTEXT_CHARS = 40
THRESHOLD = 0.6


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN without spaces passes the mod-97 check."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        char = F.substring(turned, i, F.lit(1))
        value = F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _is_card(span: Column) -> Column:
    digits = _digits(span)
    return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)


def _is_ip(span: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")


def _score(kind: str, text: Column, span: Column) -> Column:
    begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)).cast("int")
    near = F.concat_ws(" \n ", F.substring(text, begin + 1, (span["start"] - begin).cast("int")),
                       F.substring(text, (span["end"] + 1).cast("int"), F.lit(CONTEXT_CHARS)))
    return (F.lit(SCORES[kind]) + F.when(near.rlike(FOR[kind]), CONTEXT_STEP).otherwise(0.0)
            - F.when(near.rlike(AGAINST), CONTEXT_STEP).otherwise(0.0))


def find_pii(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text and an array of spans per kind.

    Kinds are the keys of ``PATTERNS``; matches of one kind never overlap, those of different
    kinds may.  Null counts as an empty text, which has no spans.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(rows, "text", PATTERNS)
    return found.withColumns({
        "ip": F.filter("ip", _is_ip),
        "card": F.filter("card", _is_card),
        "phone": F.filter("phone", lambda s: F.length(_digits(s)).between(8, 15)),
        "iban": F.filter("iban", lambda s: F.when(
            mod97(F.replace(s["value"], F.lit(" "), F.lit(""))),
            _score("iban", text, s) >= THRESHOLD).otherwise(False)),
        "local": F.filter("local", lambda s: _score("local", text, s) >= THRESHOLD),
        "ssn": F.filter("ssn", lambda s: _score("ssn", text, s) >= THRESHOLD),
    })


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the four certain kinds, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end`` by kind and start, comma-joined; ``base_sha256`` is the
    SHA-256 of the same list without the kinds that need a mod-97 check or context.
    """
    base = ["email", "ip", "card", "phone"]
    found = find_pii(docs)
    joined = found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.array_join(F.concat(*[labelled(k, F.col(k)) for k in base]), ",").alias("certain"),
        F.array_join(F.concat(*[labelled(k, F.col(k)) for k in PATTERNS]), ",").alias("spans"))
    return joined.select("doc_id", *[f"n_{k}" for k in base],
                         F.sha2("certain", 256).alias("base_sha256"), "spans")
