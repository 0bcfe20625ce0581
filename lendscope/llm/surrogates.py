"""Replace personal data in texts by surrogates of the same kind and form.

Email addresses, phone, card, account and social security numbers, IP addresses, access keys and
names after a form of address are found by pattern. Each gets a replacement drawn from a keyed hash of its value:
the same entity reads the same in every document, different entities stay different, and
without the key nobody can tell which was which. Letters become letters and digits digits,
punctuation and case stay, an address keeps its form, and a name keeps its script and the
gender that its form of address shows.

Only the distinct entities of the corpus are drawn for. Replacements that coincide with each
other or with a real entity are drawn again until none does. Then the documents that hold
entities, and no others, are joined with their replacements. Everything is made of built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import document_key, stored

#: Forms of address, one part of a name (O'Neil, McDonald, Smith-Jones), what may stand before it, and how issued keys start.
TITLE = (r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Professor|Sir|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Господин|Госпожа|Доктор|Профессор)")
NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+(?!\.\p{L})"
PARTICLE = r"(?:van|von|vom|zu|zur|der|den|ter|ten|de|del|della|di|da|dos|das|du|des|la|le|al|el|bin|ibn)"
ISSUED = r"(?:A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-)"
#: Patterns by kind. None starts inside a word, and word parts are matched possessively, so
#: that a very long word takes no more than one look.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "ip6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
           r"|(?:(?:[0-9A-Fa-f]{1,4}:){2,6}|[Ff][CDEcde][0-9A-Fa-f]{2}:)(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "iban": r"(?<!\w)(?=[A-Z]{2}\d{2}(?:[A-Z ]{0,8}\d){8})[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "card": r"(?<![\w-])(?:\d{16}|[2-6]\d{12,18}|1800\d{11}|6\d{3}(?:[ -]\d{4}){3}[ -]\d{3}|\d{4}(?:[ -]\d{4}){3}"
            r"|3\d{3}[ -]\d{6}[ -]\d{4,5}|4\d{3}(?:[ -]\d{3}){3})(?![\w-])",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?(?:\d{3}[ .-]?\d{4}|\d{5,8})"
             r"|\+(?:\d{8,15}|\d{1,6}[ .-]\d{6,12}|\d{1,3}(?:[ .-]\d)?(?:[ .-]\d{2,8}){2,5}|\d{1,3} ?\(0\) ?\d{1,5}(?:[ .-]\d{2,8}){1,4})"
             r"|\d{3}-\d{3}-\d{4}|(?<![.,/-])(?:[2-9]\d{2}[ .][2-9]\d{2}[ .-]\d{4}"
             r"|0(?:[1-9](?:[ .-]\d{2}){4}|\d{2,4}[ -]\d{3,4}[ -]\d{3,4}|\d{1,4}[ /-]\d{5,8})))(?!\w)",
    "key": rf"(?<!\w)(?:(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]{{32,128}}+|{ISSUED}[\w-]{{16,255}}+)(?!\w)",
    "name": rf"(?<!\w)(?:{TITLE}\.? ){{1,3}}(?:\p{{Lu}}\. ?){{0,3}}(?:{PARTICLE} ){{0,3}}{NAME}"
            rf"(?: (?:\p{{Lu}}\. ){{0,3}}(?:{PARTICLE} ){{0,3}}{NAME})?",
}
ENTITY = "|".join(PATTERNS.values())
FEMALE = r"(?iu)^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Госпожа)\b"
#: Given names by script and gender, and syllables of family names by script.
GIVEN = {
    ("latin", "f"): ["Alma", "Clara", "Edith", "Flora", "Greta", "Helen", "Irene", "Julia", "Laura", "Maria", "Nora", "Olga",
                     "Paula", "Rosa", "Sonia", "Vera"],
    ("latin", "m"): ["Adam", "Boris", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Leon", "Martin",
                     "Oscar", "Peter", "Simon", "Victor"],
    ("cyrillic", "f"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Раиса",
                        "Софья", "Тамара", "Ульяна", "Юлия", "Яна"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита",
                        "Олег", "Павел", "Роман", "Семён", "Юрий"],
}
SYLLABLES = {"latin": ["ba", "den", "fel", "gar", "hol", "kin", "lor", "man", "ner", "pol", "ras", "sen", "tal", "ver", "wik", "zan"],
             "cyrillic": ["ба", "ден", "фел", "гар", "хол", "кин", "лор", "ман", "нер", "пол", "рас", "сен", "тал", "вер", "вик", "зан"]}


def kind_of(value: Column) -> Column:
    kinds = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        kinds = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(kinds)
    return kinds


def canonical(kind: Column, value: Column) -> Column:
    """What two spellings of the same entity have in common.

    Digits of numbers, the family name of people, and lower case of others.
    """
    return (F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(value, r"\D", "")).when(kind == "key", value)
            .when(kind == "iban", F.regexp_replace(value, " ", ""))
            .when(kind == "name", plain(F.regexp_extract(value, r"\S+$", 0))).otherwise(F.lower(value)))


def plain(name: Column) -> Column:
    """A name in lower case without punctuation."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}]", ""))


def called(value: Column) -> Column:
    """The given name or initials between the forms of address and the family name, or an empty string."""
    return F.regexp_replace(F.regexp_extract(value, rf"^(?:{TITLE}\.? )+(.*?)\S+$", 1), rf"\b{PARTICLE} ", "")


def person(value: Column) -> Column:
    """Gender, family name and given name of a person with a given name, otherwise null."""
    given = plain(called(value))
    return F.when(given != "", F.concat_ws(" ", F.when(value.rlike(FEMALE), "f").otherwise("m"), canonical(F.lit("name"), value), given))


def _nibble(digest: Column, at: Column | int) -> Column:
    """The number 0 to 15 at a place of a hexadecimal digest, which repeats."""
    place = (at if isinstance(at, Column) else F.lit(at)) % 128 + 1
    return F.instr(F.lit("0123456789abcdef"), F.substring(digest, place.cast("int"), F.lit(1))) - 1


def _byte(digest: Column, at: Column | int) -> Column:
    return _nibble(digest, at) * 16 + _nibble(digest, at + 1)


def _respelled(value: Column, digest: Column) -> Column:
    """Every letter and digit replaced by one of its class; punctuation doesn't count for the place."""
    places = F.transform(F.split(value, ""), lambda c, i: F.struct(
        c.alias("c"), F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"[^\p{L}\p{N}]", "")).alias("at")))

    def other(x: Column) -> Column:
        drawn = _byte(digest, x["at"] * 2)
        pick = lambda letters: F.substring(F.lit(letters), (drawn % len(letters) + 1).cast("int"), F.lit(1))
        return (F.when(x["c"].rlike("[0-9]"), pick("0123456789")).when(x["c"].rlike("[a-f]"), pick("abcdef"))
                .when(x["c"].rlike("[A-F]"), pick("ABCDEF")).when(x["c"].rlike(r"\p{Lu}"), pick("GHJKMNPQRSTUVWXYZ"))
                .when(x["c"].rlike(r"\p{L}"), pick("ghjkmnpqrstuvwxyz")).otherwise(x["c"]))

    return F.array_join(F.transform(places, other), "")


def family_name(value: Column, digest: Column, attempt: Column) -> Column:
    """A family name in the script of `value`."""
    def spelled(script: str) -> Column:
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), 4 + attempt), lambda i: F.get(
            F.array(*map(F.lit, SYLLABLES[script])), _nibble(digest, i))), ""))

    return F.when(value.rlike(r"\p{IsCyrillic}+$"), spelled("cyrillic")).otherwise(spelled("latin"))


def given_name(who: Column, digest: Column, attempt: Column) -> Column:
    """A given name for a `person`, with one more part for each attempt, so that names never run out."""
    def spelled(script: str, gender: str) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.get(
            F.array(*map(F.lit, GIVEN[script, gender])), _nibble(digest, i))), "-")

    female = who.startswith("f ")
    return F.when(who.rlike(r"\p{IsCyrillic}+$"), F.when(female, spelled("cyrillic", "f")).otherwise(spelled("cyrillic", "m"))).otherwise(
        F.when(female, spelled("latin", "f")).otherwise(spelled("latin", "m")))


def surrogate(kind: Column, value: Column, digest: Column, attempt: Column) -> Column:
    """The replacement for an entity as it is spelled, from the 128-digit digest of its canonical form.

    Of people this is the family name, and for the kind `person` the same person with another given name.
    """
    octets = F.concat_ws(".", *[(_byte(digest, 2 * i) % 254 + 1).cast("string") for i in range(4)])
    email = F.concat(_respelled(F.substring_index(value, "@", 1), digest), F.lit("@m"), F.substring(digest, 100, 10),
                     F.lit(".example"))
    start = F.regexp_extract(value, f"^{ISSUED}", 0)
    key = F.concat(start, _respelled(F.substring(value, F.length(start) + 1, F.length(value)), digest))
    renamed = F.concat(F.regexp_extract(value, r"^\S+ \S+ ", 0), plain(given_name(value, digest, attempt)))
    account = F.concat(F.substring(value, 1, 2), _respelled(F.substring(value, F.lit(3), F.length(value)), digest))
    return (F.when(kind == "ip", octets).when(kind == "iban", account).when(kind == "email", email).when(kind == "key", key)
            .when(kind == "name", family_name(value, digest, attempt)).when(kind == "person", renamed)
            .otherwise(_respelled(value, digest)))


def draw_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Rows (value, surrogate) for the distinct `value`s of `entities`, free of collisions.

    People with one family name get one family name, whatever their form of address. Their
    given names are drawn apart, so that they stay different people.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(secret), "kind", "same", "attempt"), 512)
    values = (entities.select("value").distinct().withColumn("kind", kind_of(F.col("value")))
              .withColumn("same", canonical(F.col("kind"), F.col("value")))
              .withColumn("who", F.when(F.col("kind") == "name", person(F.col("value")))))
    values = stored(values, "entities")
    people = values.where("who is not null").select(F.lit("person").alias("kind"), F.col("who").alias("same"))
    known = stored(values.select("kind", "same").union(people).distinct(), "known")
    drawn = stored(known.withColumn("attempt", F.lit(0)), "draws")
    while True:
        tried = (drawn.withColumn("digest", digest)
                 .withColumn("new", surrogate(F.col("kind"), F.col("same"), F.col("digest"), F.col("attempt")))
                 .select("kind", "same", canonical(F.col("kind"), F.col("new")).alias("drawn")))
        tried = stored(tried, "tried")
        # Of several entities with one replacement the least keeps it; a real entity is nobody's replacement.
        least = tried.groupBy("kind", "drawn").agg(F.min("same").alias("least"))
        again = (tried.join(least, ["kind", "drawn"]).where(F.col("same") != F.col("least")).select("kind", "same")
                 .union(tried.join(known.select("kind", F.col("same").alias("drawn")), ["kind", "drawn"], "left_semi").select("kind", "same"))
                 .distinct())
        again = stored(again, "collisions")
        if again.isEmpty():
            break
        drawn = stored(drawn.join(again.withColumn("again", F.lit(1)), ["kind", "same"], "left")
                       .select("kind", "same", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")), "draws")
    drawn = drawn.withColumn("digest", digest)
    given = drawn.where("kind = 'person'").select(F.col("same").alias("who"), given_name(F.col("same"), F.col("digest"), F.col("attempt")).alias("given"))
    new = surrogate(F.col("kind"), F.col("value"), F.col("digest"), F.col("attempt"))
    address = F.regexp_extract("value", rf"^(?:{TITLE}\.? )+", 0)
    named = F.concat(address, F.coalesce(F.concat("given", F.lit(" ")), F.lit("")), new)
    return (values.join(drawn, ["kind", "same"]).join(given, "who", "left")
            .select("value", F.when(F.col("kind") == "name", named).otherwise(new).alias("surrogate")))


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Texts with every detected entity replaced by its surrogate.

    `docs` has `doc_id` and `text`; other columns are ignored. Returns one row per input row:
    `doc_id`, `text` and `n_replaced`. Null and empty texts and texts without an entity come
    back as they are. Rows with a null or repeated id are told apart by their text.
    """
    docs = docs.select("doc_id", "text")
    holds = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    # Texts with entities are stored with what was found, so that all others are matched only twice.
    listed = stored(docs.where(holds).withColumn("key", document_key())
                    .withColumn("found", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))), "found")
    values = listed.select("key", "found").distinct().select("key", F.posexplode("found").alias("at", "value"))
    drawn = stored(draw_surrogates(values, secret), "surrogates")
    lists = (values.join(drawn, "value").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("found"))
             .select("key", F.col("found.surrogate").alias("surrogates")))
    gaps = F.split("text", ENTITY, -1)
    woven = F.zip_with(gaps, "surrogates", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = listed.join(lists, "key").select("doc_id", F.array_join(woven, "").alias("text"), F.size("surrogates").alias("n_replaced"))
    return docs.where(~holds).withColumn("n_replaced", F.lit(0)).unionByName(changed)
