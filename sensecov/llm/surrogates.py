"""Personal data in texts, replaced by keyed surrogates of the same type and form.

Emails, account, phone and card numbers, network addresses and secrets are found by
patterns, names behind a title. Each character of an entity is drawn anew from its own
kind: digits for digits, small letters of the same script for small letters, and so on.
Each part of a name is an entity of its own, and is replaced wherever its document
names it, with or without the title. Names keep their vowels' places and their last letter,
which often shows the gender; titles stay. The draw depends on a secret key and the entity
only, so all mentions of one entity agree. Where two entities would get the same surrogate,
or one that is itself in the corpus, all but the first are drawn again, until every surrogate
is its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.llm.shared import broadcast_if_small, settled

# What counts as personal data, by type. The patterns are tried in this order.
ENTITIES = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"\b[0-9a-fA-F]{32,64}\b",
    "account": r"\b[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?\d{3,4}(?: ?[A-Z0-9]{4}){0,6} ?(?=[A-Z]{0,3}\d)[A-Z0-9]{1,4}\b",  # IBAN
    "address": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "card": r"\b\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}\b",
    "phone": r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?(?!\b(?:\d{1,3}\.){3}\d{1,3}\b)\d{2,4}){1,4}\b",  # up to a network address
    "national phone": r"(?:\(\d{2,5}\) ?|\b\d{3}-)\d{3}[ -]\d{4}\b|\b0(?=(?:[ /-]?\d){8})\d{1,4}[ /-]\d{3,8}(?:[ -]\d{2,4}){0,3}\b",
}
PATTERN = "|".join(ENTITIES.values())

TITLES = r"\b(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? )++"
NAME = r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]+"
# Up to three names behind a title, such as Maria de la Cruz or Müller-Schmidt.
TITLED = rf"{TITLES}({NAME}(?:[ -](?:(?:de|del|la|von|van|der|den|du|di|da) )*(?!{TITLES}){NAME}){{0,2}})"

# Letters to draw from, by the pattern that a character of the original matches.
SCRIPTS = {
    r"[0-9]": "0123456789",
    r"[a-z]": "abcdefghijklmnopqrstuvwxyz",
    r"[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[ß-ÿ]": "àáâäèéêëìíîïòóôöùúûü",
    r"[а-я]": "абвгдежзиклмнопрстуфхцчшщыэюя",
    r"[А-Я]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ",
    r"[α-ω]": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[Α-Ω]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
}
HEX = {r"[0-9]": "0123456789", r"[a-f]": "abcdef", r"[A-F]": "ABCDEF"}
# In names, vowels are drawn for vowels, so that a name stays one that can be spoken.
VOWELS = {r"[aeiou]": "aeiou", r"[AEIOU]": "AEIOU", r"[аеиоуыэюя]": "аеиоу", r"[АЕИОУЭЮЯ]": "АЕИОУ"}
CONSONANTS = {r"[a-z]": "bcdfghklmnprstvz", r"[A-Z]": "BCDFGHKLMNPRSTVZ", r"[а-я]": "бвгдзклмнпрст", r"[А-Я]": "БВГДЗКЛМНПРСТ"}
NAME_LETTERS = {**VOWELS, **SCRIPTS, **CONSONANTS}

# Every so many attempts, names and emails grow by two letters: short ones have few surrogates.
ATTEMPTS_PER_LENGTH = 4


def _surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The entity with its characters drawn anew; the parts that show its type stay."""

    def is_a(pattern: str) -> Column:
        return F.regexp_like(entity, F.lit(f"^(?:{pattern})$"))

    def number(i: Column, below: int) -> Column:
        digest = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), i.cast("string"), entity), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint"), F.lit(below)).cast("int")

    def drawn(shown: Column | int, end: Column, letters: dict[str, str]) -> Column:
        def one(c: Column, i: Column) -> Column:
            pick = F.when((i < shown) | (i >= end), c)
            for pattern, choice in letters.items():
                pick = pick.when(F.regexp_like(c, F.lit(pattern)), F.substring(F.lit(choice), number(i, len(choice)) + 1, F.lit(1)))
            return pick.otherwise(c)

        return F.array_join(F.transform(F.split(entity, ""), one), "")

    def longer(text: Column) -> Column:
        more = F.transform(
            F.sequence(F.lit(0), (attempt / ATTEMPTS_PER_LENGTH).cast("int")),
            lambda k: F.when(k == 0, "").otherwise(F.concat(*[F.substring(F.lit(x), number(-2 * k - j, len(x)) + 1, F.lit(1)) for j, x in enumerate(("aeiou", "klmnrst"))])),
        )
        return F.concat(F.substring(text, 1, 1), F.array_join(more, ""), F.substring(text, F.lit(2), F.char_length(text)))

    length = F.char_length(entity)
    octets = F.transform(F.split(entity, r"\."), lambda _, i: number(i, 254) + 1)
    # Top-level domains, countries and country codes show what an entity is.
    domain = F.char_length(F.regexp_extract(entity, r"\.\p{L}+$", 0))
    country = F.char_length(F.regexp_extract(entity, r"^(?:[A-Z]{2}(?=\d)|\+\d{1,3}[ -]?(?=[\d(]))", 0))
    return (
        F.when(F.contains(entity, F.lit("@")), longer(drawn(0, length - domain, SCRIPTS)))
        .when(is_a(ENTITIES["secret"]), drawn(0, length, HEX))
        .when(is_a(ENTITIES["address"]), F.array_join(octets.cast("array<string>"), "."))
        .when(is_a(NAME), longer(drawn(0, length - 1, NAME_LETTERS)))
        .otherwise(drawn(country, length, SCRIPTS))
    )


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate was taken, with the attempt that gave them one of their own."""
    entities = settled(entities)
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", _surrogate(F.col("entity"), F.col("attempt"), key))
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity"))["entity"].alias("owner"), F.count("*").alias("n"))
        shared = drawn.join(owners.where("n > 1"), "surrogate").where("entity != owner").select("entity")
        real = drawn.join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_semi").select("entity")
        again = settled(shared.union(real).distinct())
        if again.isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        again = again.withColumn("again", F.lit(1))
        drawn = drawn.drop("surrogate").join(again, "entity", "left")
        drawn = settled(drawn.select("entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))


def _woven(text: Column, pattern: str, replaced: Column, between=lambda piece: piece) -> Column:
    """The text with the matches of a pattern replaced in order, and ``between`` applied to what lies between them."""
    pieces = F.transform(F.split(text, pattern, -1), between)
    return F.array_join(F.flatten(F.zip_with(pieces, replaced, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, text with surrogates, n_entities (different ones in the text).

    Texts without personal data are returned as they are, null texts as null with
    no entities. Equal entities get equal surrogates in all rows, different ones
    different surrogates. Names that no title introduces in their document stay.
    Repeated rows are treated alike; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    none = F.array().cast("array<string>")
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), lambda name: F.regexp_extract_all(name, F.lit(NAME), F.lit(0))))
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.coalesce(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), none).alias("found"),
        F.coalesce(F.array_distinct(names), none).alias("names"),
    )
    entities = F.concat(F.array_distinct("found"), "names")
    hits = settled(rows.select("id", F.explode(entities).alias("entity")))
    redrawn = settled(_redrawn(hits.select("entity").distinct(), key))

    # The few entities with a later attempt, by the texts that they are in.
    later = settled(hits.join(redrawn, "entity").groupBy("id").agg(F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("later")))
    later = broadcast_if_small(later, 64 * F.size("later") + 64)
    rows = rows.join(later.withColumnRenamed("id", "later_id"), F.col("id").eqNullSafe(F.col("later_id")), "left")
    attempts = F.coalesce("later", F.create_map().cast("map<string,int>"))

    def surrogate(entity: Column) -> Column:
        return _surrogate(entity, F.coalesce(F.element_at(attempts, entity), F.lit(0)), key)

    # Surrogates of a document's names are drawn once, however often it names them.
    rows = rows.withColumn("aliases", F.map_from_arrays("names", F.transform("names", surrogate)))

    def renamed(word: Column) -> Column:
        owner = F.regexp_extract(word, "^(.*)s$", 1)  # as in Schmidts Haus
        return F.coalesce(F.element_at("aliases", word), F.concat(F.element_at("aliases", owner), F.lit("s")), word)

    def without_names(piece: Column) -> Column:
        return _woven(piece, NAME, F.transform(F.regexp_extract_all(piece, F.lit(NAME), F.lit(0)), renamed))

    replaced = F.transform("found", surrogate)
    changed = F.when(F.size("names") > 0, _woven(F.col("text"), PATTERN, replaced, without_names))
    changed = changed.when(F.size("found") > 0, _woven(F.col("text"), PATTERN, replaced)).otherwise(F.col("text"))
    return rows.select(F.col("id").alias(id_col), changed.alias(text_col), F.size(entities).alias("n_entities"))
