"""Replace personal data by invented data of the same kind and format.

The same entity always gets the same surrogate, so a text still tells who is
who; different entities never share one.  A person named with a title is also
replaced where the same text has the name alone.  Surrogates follow from a
secret key.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import materialize

_MALE = "Mr|Herr|Señor|Monsieur|г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|г-жа"

# Phone numbers without a country: with an area code in brackets, 3-3-4 digits,
# or a leading 0.
_NATIONAL = (r"(?:1[ .-]?)?\(\d{2,5}\)[ .-]?(?:\d{3,4}[ .-]?\d{3,4}|\d{2}(?:[ .-]?\d{2}){2,3})"
             r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
             r"|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|0[1-9]\d{8,9}")

KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "card": r"\b\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})\b",
    "phone": rf"(?:\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?\d{{2,4}}){{2,3}}|(?<![\w.+-])(?:{_NATIONAL}))\b",
    "address": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "cloud_key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"""(?<![A-Za-z0-9])(?i:password|passwd|token|secret|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?[^\s"']{8,}""",
    "man": rf"(?:{_MALE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
    "woman": rf"(?:{_FEMALE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
_LABEL = r"""^[\w-]+["']?\s*[=:]\s*["']?"""
PATTERN = "|".join(f"(?:{p})" for p in KINDS.values())

_NAMES = {
    ("man", "latin"): ["Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Leon"],
    ("woman", "latin"): ["Alma", "Bella", "Clara", "Diana", "Emma", "Flora", "Helga", "Laura"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Иван", "Олег", "Пётр", "Юрий"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
_SYLLABLES = {"latin": ["bar", "den", "fol", "gar", "hol", "kar", "lin", "mer", "nor", "ros", "sten", "tor", "vel", "win"],
              "cyrillic": ["бар", "вел", "гор", "дан", "зор", "кар", "лен", "мир", "нор", "рос", "сол", "тар"]}

_CYRILLIC = "абвгдежзиклмнопрстуфхцчшщэюя"
_SYMBOLS = "!#$%&*+-./:;?@^_~"


def _number(stream: Column, place, size: int) -> Column:
    """A number below ``size`` from two hex digits of the stream."""
    start = F.pmod(place * 2 if isinstance(place, Column) else F.lit(place * 2), F.lit(124)) + 1
    return F.pmod(F.conv(F.substr(stream, start, F.lit(2)), 16, 10).cast("int"), F.lit(size))


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), number + 1)


def _shaped(text: Column, stream: Column, hexadecimal: bool = False, whole: bool = False) -> Column:
    """Other digits for digits, letters for letters of the same case; the
    n-th of them depends on n alone, whatever stands between them.  With
    ``whole``, all other characters are replaced too."""
    def any_of(characters: str, n: Column) -> Column:
        return F.substr(F.lit(characters), _number(stream, n, len(characters)) + 1, F.lit(1))

    def one(done: Column, char: Column) -> Column:
        n = done["n"]
        new = (F.when(char.rlike("[0-9]"), _number(stream, n, 10).cast("string"))
               .when(char.rlike("[a-z]"), F.char(_number(stream, n, 6 if hexadecimal else 26) + 97))
               .when(char.rlike("[A-Z]"), F.char(_number(stream, n, 6 if hexadecimal else 26) + 65)))
        if whole:
            new = (new.when(char.rlike(r"(?=\p{IsCyrillic})\p{Lu}"), any_of(_CYRILLIC.upper(), n))
                   .when(char.rlike(r"\p{IsCyrillic}"), any_of(_CYRILLIC, n))
                   .when(char.rlike(r"\p{L}"), F.char(_number(stream, n, 26) + 97))
                   .otherwise(any_of(_SYMBOLS, n)))
        return F.struct(F.concat(done["text"], F.coalesce(new, char)).alias("text"),
                        (n + new.isNotNull().cast("int")).alias("n"))
    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")),
                       one, lambda done: done["text"])


def kind_of(entity: Column) -> Column:
    kinds = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kinds = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kinds)
    return kinds


def _untitled(person: Column) -> Column:
    return F.regexp_replace(person, r"^\S+ ", "")


def _identity(entity: Column, kind: Column) -> Column:
    """What makes two spellings the same entity."""
    return (F.when(kind.isin("card", "phone"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "email", F.lower(entity))
            .when(kind.isin("man", "woman"), _untitled(entity))
            .when(kind == "secret", F.regexp_replace(entity, _LABEL, ""))
            .otherwise(entity))


def surrogate(entity: Column, key: str, turn: Column) -> Column:
    """The entity's surrogate; each ``turn`` gives another one, of names and
    phone numbers from a larger space, so that a free one is always found."""
    # Names bound in one-element arrays are computed once for each entity.
    kinds = F.array(F.struct(kind_of(entity).alias("kind"), entity.alias("entity"), turn.alias("turn")))
    seeds = F.transform(kinds, lambda e: F.struct(e["kind"].alias("kind"), *(e[k].alias(k) for k in ("entity", "turn")), F.concat_ws(
        "|", F.lit(key), e["kind"], _identity(e["entity"], e["kind"]), e["turn"].cast("string")).alias("seed")))
    bound = F.transform(seeds, lambda e: F.struct(e["kind"].alias("kind"), *(e[k].alias(k) for k in ("entity", "turn")), F.concat(
        F.sha2(e["seed"], 256), F.sha2(F.concat(e["seed"], F.lit("+")), 256)).alias("stream")))
    return F.element_at(F.transform(bound, lambda e: _made(e["entity"], e["kind"], e["stream"], e["turn"])), 1)


def _made(entity: Column, kind: Column, stream: Column, turn: Column) -> Column:
    """An entity's surrogate from a stream of keyed hex digits."""
    label = F.regexp_extract(entity, _LABEL, 0)
    value = F.substr(entity, F.length(label) + 1)

    def person(gender: str) -> Column:
        def named(script: str) -> Column:
            first = _pick(_NAMES[gender, script], _number(stream, 0, 8))
            parts = _SYLLABLES[script]
            last = F.initcap(F.array_join(F.transform(
                F.sequence(F.lit(1), turn + 4), lambda i: _pick(parts, _number(stream, i, len(parts)))), ""))
            several = entity.rlike(r"^\S+ \S+ \S+$")
            return F.concat(F.regexp_extract(entity, r"^\S+ ", 0), F.when(several, F.concat(first, F.lit(" ")))
                            .otherwise(F.lit("")), last)
        return F.when(entity.rlike(r"\p{IsCyrillic}+$"), named("cyrillic")).otherwise(named("latin"))

    return (F.when(kind == "email", F.concat(
                _shaped(F.substring_index(entity, "@", 1), stream), F.lit("@mail"),
                *(_number(stream, i, 10).cast("string") for i in range(50, 56)), F.lit(".example.org")))
            .when(kind == "address", F.concat_ws(".", *(
                (_number(stream, i, 254) + 1).cast("string") for i in range(4))))
            .when(kind == "cloud_key", F.concat(F.lit("AKIA"), _shaped(F.substr(entity, F.lit(5)), stream)))
            .when(kind == "secret", F.concat(label, F.when(value.rlike("^[0-9a-fA-F]+$"), _shaped(value, stream, True))
                                             .otherwise(_shaped(value, stream, whole=True))))
            .when(kind == "phone", F.concat(     # the country and its format stay
                F.regexp_extract(entity, r"^\+\d{1,3}", 0),
                _shaped(F.regexp_replace(entity, r"^\+\d{1,3}", ""), stream),
                F.when(turn > 3, F.array_join(F.transform(      # its numbers are nearly used up
                    F.sequence(F.lit(50), F.greatest(turn, F.lit(4)) + 46),
                    lambda i: _number(stream, i, 10).cast("string")), "")).otherwise(F.lit(""))))
            .when(kind == "man", person("man")).when(kind == "woman", person("woman"))
            .otherwise(_shaped(entity, stream)))


def _retried(docs: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is taken, by another entity or by a real
    one, with the turn that gives them one of their own."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("entity"))
    kind = kind_of(F.col("entity"))
    entities = materialize(
        found.groupBy(_identity(F.col("entity"), kind).alias("same"), kind.alias("kind"))
        .agg(F.min("entity").alias("entity")).withColumn("turn", F.lit(0)), "entities")
    while True:
        made = entities.withColumn("new", _identity(surrogate(F.col("entity"), key, F.col("turn")), F.col("kind")))
        real = entities.select(F.col("same").alias("new"), F.lit(True).alias("real")).distinct()
        place = F.row_number().over(Window.partitionBy("new").orderBy("turn", "kind", "same"))
        taken = made.withColumn("place", place).join(real, "new", "left").withColumn(
            "taken", (F.col("place") > 1) | F.col("real").isNotNull())
        if taken.filter("taken").isEmpty():
            return entities.filter("turn > 0").select("same", "kind", "turn")
        entities = materialize(taken.select("same", "kind", "entity", F.expr("turn + int(taken)").alias("turn")),
                               "entities")


def _with_mentions(rows: DataFrame, text_column: str) -> DataFrame:
    """Add to the entities ``_found`` the names of titled persons, or just
    their surnames, where the text has them without a title.  ``_pattern``
    finds all, ``_named`` has for each the entity that it stands for."""
    persons = F.array_distinct(F.filter("_found", lambda e: e.rlike(rf"^(?:{_MALE}|{_FEMALE})\.? \p{{Lu}}")))
    names = F.transform("_persons", _untitled)
    surnames = F.transform("_persons", lambda p: F.regexp_extract(p, r"\S+$", 0))
    # In descending order a longer name comes before its own beginning.
    either = F.array_join(F.sort_array(F.array_distinct(F.concat(names, surnames)), asc=False), "|")
    rows = rows.withColumn("_persons", persons).withColumn("_pattern", F.when(
        F.size("_persons") > 0, F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?:"), either, F.lit(r")(?!\p{L})")))
        .otherwise(F.lit(PATTERN)))
    rows = rows.withColumn("_found", F.when(
        F.size("_persons") > 0, F.regexp_extract_all(text_column, F.col("_pattern"), F.lit(0))).otherwise(F.col("_found")))

    def person(mention: Column) -> Column:
        same = F.filter("_persons", lambda p: _untitled(p) == mention)
        surname = F.filter("_persons", lambda p: F.endswith(p, F.concat(F.lit(" "), mention)))
        return F.coalesce(F.get(same, F.lit(0)), F.get(surname, F.lit(0)), mention)
    return rows.withColumn("_named", F.when(F.size("_persons") > 0, F.transform("_found", person))
                           .otherwise(F.col("_found")))


def replace_personal_data(docs: DataFrame, key: str, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Replace every entity in the whole texts and add ``n_entities``, the
    number of places replaced.

    A NULL text stays NULL with 0 entities.  Equal entities get equal
    surrogates in all rows.  An existing column ``n_entities`` is replaced.
    """
    rows = _with_mentions(docs.withColumn(
        "_found", F.regexp_extract_all(text_column, F.lit(PATTERN), F.lit(0))), text_column)
    retried = _retried(docs.select(F.col(text_column).alias("text")), key)
    turn = lambda entity: F.lit(0)
    if not retried.isEmpty():
        named = rows.select(id_column, F.explode("_named").alias("entity"))
        kind = kind_of(F.col("entity"))
        turns = (named.withColumn("kind", kind).withColumn("same", _identity(F.col("entity"), kind))
                 .join(retried, ["same", "kind"]).groupBy(F.col(id_column).alias("_id"))
                 .agg(F.map_from_entries(F.collect_set(F.struct("entity", "turn"))).alias("_turns")))
        rows = rows.join(turns, F.col(id_column).eqNullSafe(F.col("_id")), "left")
        turn = lambda entity: F.coalesce(F.col("_turns")[entity], F.lit(0))
    new = F.transform("_named", lambda entity: surrogate(entity, key, turn(entity)))
    pairs = F.arrays_zip(F.col("_found").alias("found"), F.col("_named").alias("named"))
    new = F.zip_with(pairs, new, lambda e, made: F.when(e["found"] == e["named"], made)
                     .when(F.contains(e["found"], F.lit(" ")), _untitled(made))
                     .otherwise(F.regexp_extract(made, r"\S+$", 0)))
    between = F.split(text_column, F.col("_pattern"), -1)
    text = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = [c for c in docs.columns if c.lower() != "n_entities"]
    return (rows.withColumn(text_column, F.when(F.size("_found") > 0, text).otherwise(F.col(text_column)))
            .select(*columns, F.greatest(F.size("_found"), F.lit(0)).alias("n_entities")))
