"""Personal data replaced by surrogates that keep type, format, gender and identity.

Spark functions only.  Detected entities are gathered once for the whole corpus, so
that the same entity gets the same surrogate in every document and two entities
never share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table, unused

MEN, WOMEN = "Mr|Herr|Monsieur|Señor|Sr", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra"
#: What counts as an entity, by kind, in the order of precedence.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "token": r"\b(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{32,128}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{4}[ -]?){3}\d{1,7}(?![\d-])",
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])",
    "person": rf"\b(?:{MEN}|{WOMEN})\.? \p{{Lu}}\p{{Ll}}{{1,20}}(?: \p{{Lu}}\p{{Ll}}{{1,20}})?\b",
}
ENTITY = "|".join(KINDS.values())
#: What every entity has part of; a text without it need not be searched.
HINT = rf"[0-9@]|\b(?:{MEN}|{WOMEN})\b"
#: What some spellings of a phone number lack: the country code and the zeros dialled in its place.
DIALLED = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?)?\(?0*"
#: Made-up given names by gender and script; those of a list start with different letters.
GIVEN = {
    "man": {"latin": "Alden Bruno Carlo Dorian Edgar Felix Gavin Hugo Ivo Jonas", "cyrillic": "Антон Борис Вадим Глеб Денис Егор Захар Илья",
            "greek": "Άρης Βασίλης Γιώργος Δημήτρης Ηλίας Κώστας"},
    "woman": {"latin": "Alma Bianca Clara Dora Edith Flora Greta Hanna Irma Judith", "cyrillic": "Анна Вера Галина Дарья Елена Жанна Зоя Ирина",
              "greek": "Άννα Βάσω Γεωργία Δήμητρα Ελένη Κατερίνα"},
}
SCRIPTS = {"cyrillic": r"\p{IsCyrillic}", "greek": r"\p{IsGreek}"}
LOWER = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
UPPER = {script: letters.upper() for script, letters in LOWER.items()}
#: Draws of a surrogate in the entity's own length; each further one is a character longer.
SAME_LENGTH = 3


def kind_of(mention: Column) -> Column:
    found = F.lit("phone")
    for kind, pattern in reversed(KINDS.items()):
        found = F.when(mention.rlike(rf"^(?:{pattern})$"), kind).otherwise(found)
    return found


def identity(kind: Column, mention: Column) -> Column:
    """What all spellings of one entity have in common: an address in lower case, a number's digits, a family name."""
    return (F.when(kind == "email", F.lower(mention)).when(kind.isin("card", "ssn"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "phone", F.regexp_replace(F.regexp_replace(F.regexp_replace(mention, DIALLED, ""), r"\D", ""), "^0+", ""))
            .when(kind == "person", F.lower(F.substring_index(mention, " ", -1)))
            .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit(""))).otherwise(mention))


def _random(seed: Column, index: Column, below: int) -> Column:
    """A keyed number from 0 for one position of a surrogate."""
    return F.pmod(F.xxhash64(seed, index), F.lit(below)).cast("int")


def _same_shape(text: Column, seed: Column, letters: str = "") -> Column:
    """Every digit becomes a digit and every letter a letter of its case and script, in place.

    ``letters`` limits the small letters.  A number's position counts digits only, so
    that all spellings of a number get the same digits.
    """
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    place = lambda i: F.char_length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))

    def draw(c: Column, i: Column) -> Column:
        pick = lambda alphabet: F.substring(F.lit(alphabet), _random(seed, place(i), len(alphabet)) + 1, F.lit(1))
        found = F.when(c.rlike(r"\d"), pick("0123456789"))
        for script, pattern in [*SCRIPTS.items(), ("latin", r"\p{L}")]:
            found = (found.when(c.rlike(pattern) & c.rlike(r"\p{Lu}"), pick(UPPER[script]))
                     .when(c.rlike(pattern), pick(letters or LOWER[script])))
        return found.otherwise(c)

    return F.array_join(F.transform(characters, draw), "")


def _person(mention: Column, seed: Column, given_rank: Column) -> Column:
    """Keeps the title; draws a family name, and a given name of the same gender, both in the name's script.

    ``given_rank`` numbers the given names of a family.  Its digits pick from the list, so
    that two members never share a name; a large family has names of several parts.
    """
    title, names = F.substring_index(mention, " ", 1), F.split(F.regexp_replace(mention, r"^\S+ ", ""), " ")
    family = _same_shape(F.element_at(names, -1), seed)

    def given(gender: str, script: str) -> Column:
        listed = GIVEN[gender][script].split()
        pick = lambda place: F.element_at(F.array(*map(F.lit, listed)), F.pmod(
            F.floor(given_rank / F.lit(len(listed) ** place)) + _random(seed, F.lit(place), len(listed)), F.lit(len(listed))).cast("int") + 1)
        more = [F.when(given_rank >= len(listed) ** place, F.lower(pick(place))).otherwise("") for place in range(1, 6)]
        return F.concat(pick(0), *more)

    def of_gender(gender: str) -> Column:
        first = given(gender, "latin")
        for script, pattern in SCRIPTS.items():
            first = F.when(mention.rlike(rf"{pattern}+$"), given(gender, script)).otherwise(first)
        return first

    first = F.when(mention.rlike(rf"^(?:{WOMEN})\.? "), of_gender("woman")).otherwise(of_gender("man"))
    return F.when(F.size(names) > 1, F.concat_ws(" ", title, first, family)).otherwise(F.concat_ws(" ", title, family))


def surrogate(kind: Column, mention: Column, seed: Column, given_rank: Column) -> Column:
    """The replacement of one spelling of an entity; ``seed`` stands for its identity, ``given_rank`` for a person's given name."""
    number = _same_shape(mention, seed)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_random(seed, i, 223) + 1).cast("string")), ".")
    domain = F.concat(F.lit("@"), _same_shape(F.regexp_extract(mention, r"@([^.]+)", 1), seed), F.lit(".example.org"))
    return (F.when(kind == "email", F.concat(_same_shape(F.substring_index(mention, "@", 1), seed), domain))
            .when(kind == "ip", octets)
            .when(kind == "key", F.concat(F.substring(mention, 1, 4), _same_shape(F.substring(mention, 5, 16), seed)))
            .when(kind == "token", _same_shape(mention, seed, "abcdef"))
            .when(kind == "iban", F.concat(F.substring(mention, 1, 2), _same_shape(F.substring(mention, 3, 40), seed)))
            .when(kind == "phone", F.concat(F.regexp_extract(mention, DIALLED, 0), _same_shape(F.regexp_replace(mention, DIALLED, ""), seed)))
            .when(kind == "person", _person(mention, seed, given_rank))
            .otherwise(number))


def _lengthened(kind: Column, mention: Column, attempt: Column) -> Column:
    """A mention with more letters or digits of its own, from the fourth draw on.

    Short names and addresses have few surrogates of their length.  Where these run
    out, longer ones do not.
    """
    more = F.greatest(attempt - SAME_LENGTH + 1, F.lit(0))
    return F.when(kind == "email", F.concat(F.repeat(F.lit("x"), more), mention)).otherwise(
        F.concat(mention, F.repeat(F.right(mention, F.lit(1)), more)))


def _distinct_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """``mention`` and ``replacement``, redrawn until no two entities share a surrogate
    and no surrogate is an entity of the corpus."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "identity", F.col("attempt").cast("string")), 256)
    todo, done = mentions.withColumn("attempt", F.lit(0)), None
    real = mentions.select(F.col("kind").alias("k"), F.col("identity").alias("made")).distinct()
    while True:
        longer = _lengthened(F.col("kind"), F.col("mention"), F.col("attempt"))
        drawn = todo.withColumn("replacement", surrogate(F.col("kind"), longer, seed, F.col("given_rank")))
        drawn = drawn.withColumn("made", identity(F.col("kind"), F.col("replacement"))).withColumn("old", F.lit(False))
        drawn = stored(drawn if done is None else drawn.unionByName(done), "surrogates")
        meeting = Window.partitionBy("kind", "made")
        first = F.min(F.struct((~F.col("old")).alias("new"), "identity")).over(meeting)["identity"]
        judged = (drawn.withColumn("first", first)
                  .join(real.select(F.col("k").alias("kind"), "made", F.lit(True).alias("real")), ["kind", "made"], "left")
                  .withColumn("bad", (F.col("first") != F.col("identity")) | F.col("real").isNotNull()))
        entity = F.max("bad").over(Window.partitionBy("kind", "identity"))
        judged = stored(judged.withColumn("bad", entity), "surrogate-checks")
        done = judged.where("not bad").select(*drawn.columns).withColumn("old", F.lit(True))
        todo = judged.where("bad").select(*mentions.columns, (F.col("attempt") + 1).alias("attempt"))
        if todo.isEmpty():
            return done.select("mention", "replacement")


def pseudonymise(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``documents``, the text with surrogates, and ``n_entities`` (replaced mentions).

    The same ``key`` gives the same surrogates for the same corpus; without it they
    cannot be traced back.  A null text stays null.  Rows may repeat.  A column of
    ``documents`` that is called ``n_entities`` already is replaced.
    """
    text, pattern = F.col(text_col), F.lit(ENTITY)
    has_entity = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    found = documents.select(text_col).where(has_entity).select(
        F.explode(F.regexp_extract_all(text, pattern, F.lit(0))).alias("mention")).groupBy("mention").count().drop("count")
    kinds = found.withColumn("kind", kind_of(F.col("mention")))
    named = kinds.withColumn("identity", identity(F.col("kind"), F.col("mention")))
    is_person, given_name = F.col("kind") == "person", F.regexp_extract("mention", r" (\S+) \S+$", 1)
    family = Window.partitionBy("identity").orderBy(F.sha2(F.concat_ws("\n", F.lit(key), given_name), 256))
    people = named.where(is_person).withColumn("given_rank", F.dense_rank().over(family) - 1)
    mentions = stored(people.unionByName(named.where(~is_person).withColumn("given_rank", F.lit(0))), "mentions")
    replacements = stored(_distinct_surrogates(mentions, key), "replacements")

    hit = documents.where(has_entity)
    i, h, new = (unused(documents, name) for name in ("row_id", "text_hash", "surrogates"))
    spots = hit.select(F.col(id_col).alias(i), F.xxhash64(text_col).alias(h),
                       F.posexplode(F.regexp_extract_all(text, pattern, F.lit(0))).alias("at", "mention"))
    spots = spots.distinct().join(replacements, "mention")
    by_text = stored(spots.groupBy(i, h).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "replacement"))), lambda s: s["replacement"]).alias(new)), "replaced")
    joined = hit.join(by_text, F.col(id_col).eqNullSafe(F.col(i)) & (F.xxhash64(text_col) == F.col(h)))
    between = F.split(text, ENTITY, -1)
    rebuilt = F.array_join(F.transform(between, lambda part, at: F.concat(part, F.coalesce(F.try_element_at(F.col(new), at + 1), F.lit("")))), "")
    # Only texts with entities are shuffled to meet their surrogates.
    documents = documents.drop("n_entities")
    changed = joined.select(*(rebuilt.alias(c) if c == text_col else F.col(f"`{c}`") for c in documents.columns),
                            F.size(new).cast("long").alias("n_entities"))
    return changed.unionByName(documents.where(~has_entity).withColumn("n_entities", F.lit(0).cast("long")))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All ``documents`` with surrogates for personal data and secrets: ``doc_id``, ``text``, ``n_entities``."""
    return pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), key)
