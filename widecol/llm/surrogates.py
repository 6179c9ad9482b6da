"""Replacement of personal data by keyed surrogates of the same kind and format.

The same value gets the same surrogate in every document, so text that refers
to one person still does. Different values never share a surrogate. Names are
replaced word by word: a surname keeps one surrogate under any title, after any
given name and where it later stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from widecol.llm.tables import identify, same_document
from widecol.session import read_table, stage

#: Forms of address by gender; the name that follows one is personal.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"],
}
#: Titles that may stand between a form of address and the name.
DEGREES = ["Dr", "Prof", "Professor", "Professorin", "Doktor", "Doctor", "med", "phil", "jur", "rer", "nat"]
#: Endings that mark a given name as a woman's or a man's, in Latin, Greek and Cyrillic script.
ENDINGS = {"latin": ("a", "o"), "greek": ("α", "ος"), "cyrillic": ("а", "ий")}

ADDRESS = "(?:" + "|".join(t for ts in TITLES.values() for t in ts) + r")\.? "
TITLE_RUN = "(?:" + ADDRESS + r"|(?:Dr|Prof|Professor|Professorin|Doktor|Doctor)\.? )(?:" + ADDRESS + "|(?:" + "|".join(DEGREES) + r")\.? ){0,5}"
#: A word of a name, with inner capitals and apostrophes, or an initial.
NAME_WORD = (
    r"(?:\p{Lu}(?:\.|(?= \p{Lu}))"
    r"|\p{Lu}(?:[\p{Lu}\p{Ll}\p{M}]++|(?=['’]))(?:['’](?=\p{Lu}|\p{Ll}{3})[\p{Lu}\p{Ll}\p{M}]++){0,3})"
)
PARTICLE = r"(?:(?:(?:von|van)(?: de[nmr])?|de(?: la| las| los)?|del|della|di|da|dos|du|ten|ter|bin|ibn) )?"
NAME = PARTICLE + NAME_WORD + "(?:[ -]?" + PARTICLE + NAME_WORD + "){0,9}"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,}",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[3-6](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4}(?![0-9])|(?<![0-9(])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
    "name": r"(?<!\p{L})(?=\p{Lu})" + TITLE_RUN + NAME,
}
ANY = "|".join(PATTERNS.values())


def kind_of(value: Column) -> Column:
    """The kind of a detected value, told by its form."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
        .when(value.rlike(r"^[+(]"), "phone")
        .when(value.rlike(r"^[0-9]"), "card")
        .otherwise("name")
    )


def _digit(digest: Column, i: Column, base: int) -> Column:
    """A number below ``base`` from the hex ``digest``, another for every ``i``."""
    return F.pmod(F.xxhash64(digest, i), F.lit(base)).cast("int")


def _like(value: Column, digest: Column) -> Column:
    """``value`` with every letter and digit replaced by one of the same script and case."""

    def letter(c, i):
        def within(first: int, count: int) -> Column:
            return F.char(F.lit(first) + _digit(digest, i, count))

        def wide(first: str, last: str) -> Column:
            letters = "".join(chr(x) for x in range(ord(first), ord(last) + 1) if chr(x) != "ς" and chr(x).isalpha())
            return F.substring(F.lit(letters), _digit(digest, i, len(letters)) + 1, F.lit(1))

        return (
            F.when(c.rlike("[0-9]"), within(48, 10))
            .when(c.rlike("[а-яё]"), wide("а", "я"))
            .when(c.rlike("[А-ЯЁ]"), wide("А", "Я"))
            .when(c.rlike(r"(?=\p{Ll})\p{IsGreek}"), wide("α", "ω"))
            .when(c.rlike(r"(?=\p{Lu})\p{IsGreek}"), wide("Α", "Ρ"))
            .when(c.rlike(r"\p{Ll}"), within(97, 26))
            .when(c.rlike(r"\p{Lu}"), within(65, 26))
            .when(c.rlike(r"\p{IsHan}"), F.substring(F.lit("安白陈丁方高何江李林马钱孙王吴张"), _digit(digest, i, 16) + 1, F.lit(1)))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), letter), "")


def _ip(value: Column, digest: Column, any_length: Column) -> Column:
    """Another address whose four parts are as long as those of ``value``, or all of three digits."""

    def part(p, i):
        size = F.when(any_length, 3).otherwise(F.length(p))
        return (
            F.when(size == 3, 100 + _digit(digest, i, 156)).when(size == 2, 10 + _digit(digest, i, 90)).otherwise(_digit(digest, i, 10))
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), part), ".")


def _card(value: Column, digest: Column) -> Column:
    """Another number with the first digit and the spacing of ``value`` and a valid check digit."""
    draft = F.concat(F.substring(value, F.lit(1), F.lit(1)), _like(F.substring(value, F.lit(2), F.length(value) - 2), digest))
    digits = F.split(F.reverse(F.regexp_replace(draft, "[^0-9]", "")), "")

    def add(total, d):
        doubled = F.when(total["odd"], d.cast("int") * 2).otherwise(d.cast("int"))
        return F.struct((total["sum"] + F.when(doubled > 9, doubled - 9).otherwise(doubled)).alias("sum"), (~total["odd"]).alias("odd"))

    total = F.aggregate(digits, F.struct(F.lit(0).alias("sum"), F.lit(True).alias("odd")), add)["sum"]
    return F.concat(draft, F.pmod(-total, F.lit(10)).cast("string"))


def _name_word(word: Column, digest: Column) -> Column:
    """Another word in the script and case of ``word`` that does not end like a given name of ``ENDINGS``."""
    made = _like(word, digest)
    last = F.translate(F.right(made, F.lit(1)), "aoAOαаАй", "eiEIηеЕи")
    return F.concat(F.left(made, F.length(made) - 1), last)


def _title(value: Column) -> Column:
    return F.regexp_extract(value, f"^({TITLE_RUN})", 1)


def _name_parts(value: Column) -> Column:
    """The words of a name without its titles, and what stands between them."""
    name = F.substring(value, F.length(_title(value)) + 1, F.length(value))
    return F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}'’]+|[^\p{L}\p{M}'’]+"), F.lit(0))


def _ending(value: Column, word: Column) -> Column:
    """What marks the given name ``word`` as a woman's or a man's, as the form of address in ``value`` tells."""
    forms = F.split(F.translate(_title(value), ".", ""), " ")
    script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    ending = F.lit("")
    for name_of, (woman, man) in ENDINGS.items():
        told = F.when(F.arrays_overlap(forms, F.array(*map(F.lit, TITLES["f"]))), woman)
        told = told.when(F.arrays_overlap(forms, F.array(*map(F.lit, TITLES["m"]))), man).otherwise("")
        ending = F.when(script == name_of, told).otherwise(ending)
    return ending


def units(value: Column) -> Column:
    """What of a detected ``value`` is replaced as one: each word of a name, with its ``ending``, or all of it."""
    parts = _name_parts(value)

    def unit(part, i):
        given = (i == 0) & (F.size(parts) > 1) & part.rlike(r"^\p{Lu}[\p{L}'’]")
        return F.struct(part.alias("value"), F.when(given, _ending(value, part)).otherwise("").alias("ending"))

    words = F.filter(F.transform(parts, unit), lambda u: u["value"].rlike(r"^[\p{L}'’]"))
    return F.when(kind_of(value) == "name", words).otherwise(F.array(F.struct(value.alias("value"), F.lit("").alias("ending"))))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of ``value``, a name word or another whole value, under ``key``; every ``attempt`` gives another one.

    Few surrogates have the format of a very short value. Every eight attempts
    allow one more letter or digit, so there is always a free one.
    """
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), value), 256)
    kind = kind_of(value)
    more = F.floor(attempt / 8).cast("int")
    at = F.concat(F.substring_index(value, "@", 1), F.repeat(F.lit("x"), more))
    number = F.concat(F.regexp_extract(value, r"^(?:\+[0-9]{1,3})?(.*)$", 1), F.repeat(F.lit("0"), more))
    return (
        F.when(kind == "email", F.concat(_like(at, digest), F.lit("@"), _like(F.substring_index(F.substring_index(value, "@", -1), ".", 1), F.concat(digest, F.lit("host"))), F.lit(".example")))
        .when(kind == "ip", _ip(value, digest, more > 0))
        .when(kind == "card", _card(value, digest))
        .when(kind == "phone", F.concat(F.regexp_extract(value, r"^(\+[0-9]{1,3})?", 0), _like(number, digest)))
        .otherwise(_name_word(F.concat(value, F.repeat(F.lit("x"), more)), digest))
    )


def settle_clashes(values: DataFrame, key: str) -> DataFrame:
    """Attempt numbers, above 0, of the values whose first surrogate is taken.

    ``values`` has each detected ``value`` once. A surrogate is taken if another
    value has it or if it is itself one of the values, with or without the
    ending of a given name; the smallest value keeps
    a shared one. Retried values are checked against all others again until
    nothing clashes.
    """
    endings = "(" + "|".join(e for pair in ENDINGS.values() for e in pair) + ")$"
    bare = F.array_distinct(F.array("value", F.regexp_replace("value", endings, "")))
    real = values.select(F.explode(bare).alias("made"), F.lit("").alias("value"))
    current = values.select("value", F.lit(0).alias("attempt"))
    while True:
        made = current.withColumn("made", surrogate(F.col("value"), key, F.col("attempt")))
        owners = made.select("made", "value").unionByName(real)
        shared = owners.groupBy("made").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        losers = made.join(shared, "made").where(F.col("value") != F.col("owner")).select(F.col("value").alias("loser"))
        again = stage(losers.distinct(), "surrogate-clashes")
        if again.isEmpty():
            return current.where(F.col("attempt") > 0)
        current = stage(
            current.join(again, F.col("value") == F.col("loser"), "left").select(
                "value", (F.col("attempt") + F.col("loser").isNotNull().cast("int")).alias("attempt")
            ),
            "surrogate-attempts",
        )


def replace_personal(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its personal data replaced: the id, ``n_replaced`` and ``text``.

    Detected are e-mail addresses, IPv4 addresses, card and phone numbers, and
    whole names after a form of address or a title, and further mentions of their
    words in the same document. A surrogate keeps the kind, the length and
    punctuation of its value, the script and case of its letters, and the gender
    that the form of address tells. It is drawn by a digest under ``key``, so
    who lacks the key cannot retrace it. A null text becomes empty. One row per
    input row; copies get equal results.
    """
    rows = identify(docs, id_col, text_col)
    found = F.array_distinct(F.regexp_extract_all("_text", F.lit(ANY), F.lit(0)))
    hits = stage(
        rows.select("_id", "_row", F.explode(found).alias("found")).select("_id", "_row", F.inline(units(F.col("found")))),
        "personal-values",
    )
    retried = settle_clashes(hits.select("value").distinct(), key)
    known = (
        hits.groupBy("_id", "_row", "value")
        .agg(F.max("ending").alias("ending"))
        .join(retried, "value", "left")
        .where((kind_of(F.col("value")) == "name") | F.col("attempt").isNotNull())
    )
    entry = F.struct("value", F.struct(F.coalesce("attempt", F.lit(0)).alias("attempt"), "ending"))
    known = stage(known.groupBy("_id", "_row").agg(F.map_from_entries(F.collect_list(entry)).alias("known")), "known-values")
    # Words of the document's own names are found without a title too.
    own = F.filter(F.map_keys("known"), lambda v: v.rlike(r"^\p{Lu}[\p{L}\p{M}'’]+$"))
    pattern = F.when(
        F.size(own) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}])(?:"), F.array_join(own, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    ).otherwise(ANY)
    joined = rows.join(known, same_document(rows, known), "left").select(rows["_id"], "known", "_text", pattern.alias("pattern"))
    joined = joined.select("_id", "known", "_text", "pattern", F.regexp_extract_all("_text", F.col("pattern"), F.lit(0)).alias("found"))
    joined = joined.select(
        "_id",
        "known",
        "found",
        F.when(F.size("found") > 0, F.split("_text", F.col("pattern"), -1)).otherwise(F.array("_text")).alias("pieces"),
    )

    def replace(value: Column) -> Column:
        of_value = F.element_at("known", value)
        return F.concat(surrogate(value, key, F.coalesce(of_value["attempt"], F.lit(0))), F.coalesce(of_value["ending"], F.lit("")))

    def mention(value: Column) -> Column:
        words = F.transform(_name_parts(value), lambda part: F.when(part.rlike(r"^[\p{L}'’]"), replace(part)).otherwise(part))
        return F.when(kind_of(value) == "name", F.concat(_title(value), F.array_join(words, ""))).otherwise(replace(value))

    replaced = F.transform("found", mention)
    return joined.select("_id", "pieces", replaced.alias("made")).select(
        F.col("_id").alias(id_col),
        F.size("made").cast("long").alias("n_replaced"),
        F.array_join(
            F.transform("pieces", lambda p, i: F.concat(p, F.coalesce(F.get(F.col("made"), i), F.lit("")))), ""
        ).alias("text"),
    )


def surrogates_job(spark: SparkSession, data_dir: str, key: str = "surrogate-key") -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_personal(read_table(spark, data_dir, "documents"), key)
