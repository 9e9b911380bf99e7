"""Surrogates for personal data: keyed replacements that look like what they replace.

E-mail addresses, telephone, card, account and social security numbers, IP addresses, secrets and
titled names are found with one pattern. Every distinct entity gets a surrogate derived from a key,
of the same type, format, script and gender. Surrogates that meet another one or a real entity of
the corpus are drawn again, so different entities stay different and one entity is the same
everywhere, however it is written.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import staged, table

#: Titles that tell a person's gender, as written before a name.
TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Signor", "господин"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Signora", "госпожа")}
#: Given names by gender and script, and the syllables that surnames are made of.
GIVEN = {
    ("m", "latin"): "Adrian Bruno Cedric Dario Emil Felix Gregor Hugo Ivan Jonas Karl Leon Marco "
                    "Nils Oscar Pavel",
    ("f", "latin"): "Alma Berta Clara Dora Elena Freya Greta Hanna Irma Julia Klara Lena Mara "
                    "Nora Olga Petra",
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Игорь Кирилл Лев Максим Никита "
                       "Олег Павел Роман Тимур",
    ("f", "cyrillic"): "Анна Вера Галина Дарья Ева Жанна Зоя Инна Ксения Лидия Мария Нина Ольга "
                       "Полина Раиса Софья"}
SYLLABLES = {"latin": "ba del fo gar hen ki lom mar nes or pel ras sen tol ven wik",
             "cyrillic": "ба вел го дар зен ки лом мар нес ор пел рас сен тол фен цик"}
SURNAME_ENDS = {("m", "latin"): "ard", ("f", "latin"): "ard", ("m", "cyrillic"): "ов",
                ("f", "cyrillic"): "ова"}

_TITLED = "|".join(t for group in TITLES.values() for t in group)
EMAIL = (r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]*[\p{L}\p{N}])+")
SECRET = r"\b(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{32,128}\b"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
SOCIAL = r"\b\d{3}-\d{2}-\d{4}\b"
CARD = r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![.-]?\d)"
#: A number in the form +1 (234) 567-8901 ends there; in others no group begins the next entity.
PHONE = (r"\+\d{1,3} ?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}(?!\d)|"
         r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})"
         rf"(?:[ .-]?(?!{ADDRESS}|{SOCIAL}|{CARD}(?! \d{{4}}))\d{{2,4}}){{2,4}}\b|\(\d{{3}}\) ?\d{{3}}-\d{{4}}\b")
NAME = rf"(?<=\b(?:{_TITLED})\.? )\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
ENTITY = "|".join((EMAIL, SECRET, ADDRESS, PHONE, ACCOUNT, SOCIAL, CARD, NAME))
#: What any text with an entity holds; far cheaper to test.
HINT = rf"[@\d]|(?:{_TITLED})\.? \p{{Lu}}"


def _kind(found: Column, title: Column) -> Column:
    female = F.lower(title).isin([t.lower() for t in TITLES["f"]])
    return (F.when(found.contains("@"), "email").when(found.rlike(f"^(?:{ADDRESS})$"), "address")
            .when(found.rlike(r"^[0-9a-fA-F]{32,}$"), "secret")
            .when(found.rlike(r"^[+(]"), "phone").when(found.rlike(r"^[A-Z]{2}\d"), "account")
            .when(found.rlike(f"^{SOCIAL}$"), "social").when(found.rlike(r"^\d"), "card")
            .when(female, "name_f").otherwise("name_m"))


def _identity(kind: Column, found: Column) -> Column:
    """One spelling of an entity, whatever its case and separators."""
    plain = F.lower(found)
    return F.when(kind.isin("phone", "card", "account", "social"),
                  F.regexp_replace(plain, r"[^\p{L}\p{N}]", "")).otherwise(plain)


def secret_key() -> str:
    """The key set as ``SURROGATE_KEY``; without one, a new random key for this run alone.

    Set it where surrogates of several runs have to agree.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts).cast("binary"), 512)


def _number(digest: Column, place: Column) -> Column:
    """A number from 0 to 65,535 out of the digest, another one for each place."""
    return F.conv(F.substring(digest, place * 3 % 124 + 1, F.lit(4)), 16, 10).cast("int")


def _pick(choices: str, number: Column) -> Column:
    return F.substring(F.lit(choices), number % len(choices) + 1, F.lit(1))


def _alike(text: Column, digest: Column, letters: bool = True) -> Column:
    """Digits for digits, vowels for vowels and consonants for consonants."""
    def one(char: Column, place: Column) -> Column:
        number = _number(digest, place)
        out = F.when(char.rlike(r"^\d$"), _pick("0123456789", number))
        if letters:
            out = (out.when(char.rlike("^[aeiou]$"), _pick("aeiou", number))
                   .when(char.rlike(r"^\p{L}$"), _pick("bcdfghklmnprstvw", number)))
        return out.otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10."""
    def one(char: Column, place: Column) -> Column:
        number = char.cast("int")
        twice = number * 2
        return F.when(place % 2 == 0, number).otherwise(F.when(twice > 9, twice - 9)
                                                        .otherwise(twice))
    each = F.transform(F.split(F.reverse(digits), ""), one)
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10


def _name(gender: str, identity: Column, digest: Column, longer: int) -> Column:
    def of(script: str) -> Column:
        given = F.array(*map(F.lit, GIVEN[gender, script].split()))
        parts = F.array(*map(F.lit, SYLLABLES[script].split()))
        part = [F.element_at(parts, _number(digest, F.lit(i)) % 16 + 1) for i in range(2, 6 + longer)]
        surname = F.concat(F.initcap(F.concat(*part)), F.lit(SURNAME_ENDS[gender, script]))
        return F.when(identity.contains(" "), F.concat_ws(
            " ", F.element_at(given, _number(digest, F.lit(1)) % 16 + 1), surname)).otherwise(surname)
    return F.when(identity.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def surrogate(key: str, kind: Column, identity: Column, attempt: int) -> Column:
    """The replacement of an entity in its plain spelling.

    It is as long as the entity. Where that leaves too few to choose from, as for mailboxes of one letter
    at one host, later attempts are longer by one sign each, so a free one is always found.
    """
    longer = max(0, attempt - 2)
    given, identity = identity, F.concat(identity, F.lit("0" * longer)) if longer else identity
    own = _digest(key, kind, given, F.lit(str(attempt)))
    domain = F.substring_index(given, "@", -1)
    host, top = F.regexp_extract(domain, r"^(.*)(\.[^.]+)$", 1), F.regexp_extract(
        domain, r"^(.*)(\.[^.]+)$", 2)
    mailbox = F.concat(F.substring_index(given, "@", 1), F.lit("x" * longer))
    email = F.concat(_alike(mailbox, own), F.lit("@"),
                     _alike(host, _digest(key, host)), top)
    body = _alike(F.expr("left(identity, length(identity) - 1)"), own)
    last = F.pmod(_check_sum(given) - _check_sum(F.concat(body, F.lit("0"))), F.lit(10))
    octets = [_number(own, F.lit(i)) % 256 for i in (2, 3, 4)]
    hexes = F.array_join(F.transform(F.split(identity, ""), lambda c, i: F.when(
        c != "", _pick("0123456789abcdef", _number(own, i))).otherwise("")), "")
    return (F.when(kind == "email", email).when(kind == "secret", hexes)
            .when(kind == "address", F.concat_ws(".", _number(own, F.lit(1)) % 15 + 240, *octets))
            .when(kind == "card", F.concat(body, last.cast("string")))
            .when(kind == "phone", F.concat(F.substring(identity, 1, 1),
                                            _alike(F.expr("substr(identity, 2)"), own)))
            .when(kind == "name_f", _name("f", given, own, longer))
            .when(kind == "name_m", _name("m", given, own, longer))
            .when(kind == "account", F.concat(F.substring(identity, 1, 2),
                                              _alike(F.expr("substr(identity, 3)"), own)))
            .otherwise(_alike(identity, own)))


def _styled(kind: Column, found: Column, new: Column) -> Column:
    """The surrogate with the separators and capitals of the entity where it stands."""
    signs = F.regexp_replace(new, r"[^\p{L}\p{N}]", "")

    def one(char: Column, place: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(found, F.lit(1), place),
                                           r"[^\p{L}\p{N}]", ""))
        sign = F.substring(signs, before + 1, F.lit(1))
        return (F.when(~char.rlike(r"^[\p{L}\p{N}]$"), char)
                .when(char.rlike(r"^\p{Lu}$"), F.upper(sign)).otherwise(sign))
    shout = (found == F.upper(found)) & (F.length(found) > 1)
    held = F.length(F.regexp_replace(found, r"[^\p{L}\p{N}]", ""))
    return (F.when((kind == "address") | (kind == "email") & (F.length(new) > F.length(found)), new)
            .when(kind.startswith("name"), F.when(shout, F.upper(new)).otherwise(new))
            .otherwise(F.concat(F.array_join(F.transform(F.split(found, ""), one), ""),
                                F.substring(signs, held + 1, F.length(signs)))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, surrogate`` for distinct ``kind, identity`` rows.

    No surrogate equals another one or any identity of the table. Entities whose candidate is
    taken are few and get a new one, until none is left.
    """
    known = entities.select(F.lower("identity").alias("taken")).distinct()
    left, attempt, done = entities, 0, None
    while True:
        first = Window.partitionBy(F.lower("surrogate")).orderBy("kind", "identity")
        drawn = left.withColumn("surrogate",
                                surrogate(key, F.col("kind"), F.col("identity"), attempt))
        ranked = (drawn.withColumn("turn", F.row_number().over(first))
                  .withColumn("taken", F.lower("surrogate"))
                  .join(known.withColumn("met", F.lit(True)), "taken", "left"))
        tried = staged(ranked.select("kind", "identity", "surrogate",
                                     ((F.col("turn") == 1) & F.col("met").isNull()).alias("free")),
                       "surrogates")
        new = tried.where("free").drop("free")
        done = new if done is None else done.unionByName(new)
        left = tried.where("not free").select("kind", "identity")
        if left.isEmpty():
            return done
        known = known.unionByName(new.select(F.lower("surrogate").alias("taken")))
        attempt += 1


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``row, replaced``: each row of ``docs`` with every entity in ``text`` replaced, and how many.

    All other columns stay as they are, whatever their names. Null and empty texts and those without an
    entity are unchanged. Copies get the same surrogates. The result depends on ``key`` and the entities
    of the table; keep the key secret. An empty table gives no rows.
    """
    text = F.col("row.text")
    rows = docs.select(F.struct("*").alias("row"))
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    rows = rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    hits = staged(rows.where(F.size("found") > 0)
                  .withColumn("row_key", F.monotonically_increasing_id())
                  .withColumn("between", F.split(text, ENTITY, -1)), "texts_with_entities")

    before = F.element_at("between", F.col("place") + 1)
    title = F.regexp_extract(before, rf"({_TITLED})\.? $", 1)
    mentions = staged(
        hits.select("row_key", "between", F.posexplode("found").alias("place", "mention"))
        .withColumn("kind", _kind(F.col("mention"), title))
        .select("row_key", "place", "mention", "kind",
                _identity(F.col("kind"), F.col("mention")).alias("identity")), "mentions")
    table_ = surrogate_table(mentions.select("kind", "identity").distinct(), key)
    replacements = (mentions.join(table_, ["kind", "identity"])
                    .select("row_key", F.struct("place", _styled(
                        F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new")).alias("x"))
                    .groupBy("row_key").agg(F.array_sort(F.collect_list("x")).alias("news")))
    joined = F.array_join(F.zip_with("between", F.col("news.new"), lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), "")
    changed = (hits.join(replacements, "row_key")
               .select(F.col("row").withField("text", joined).alias("row"),
                       F.size("found").alias("replaced")))
    same = rows.where(F.size("found") == 0).select("row", F.lit(0).alias("replaced"))
    return same.unionByName(changed)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for all personal data in ``text``, as :func:`with_surrogates`."""
    return with_surrogates(docs, key).select("row.*")


def surrogate_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """``doc_id, text, replaced`` of the ``documents`` table without its personal data."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, key or secret_key()).select("row.*", "replaced")
