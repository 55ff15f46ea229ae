"""Replacing personal data in texts by keyed surrogates of the same kind, with SQL expressions only.

The same person or number gets the same surrogate everywhere (the key decides which), two
different ones never share one, and no surrogate is a value that occurs in the texts. Surrogates
keep the form of what they replace: separators, digits and letters of numbers and secrets, the
gender and script of names.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.sources.publish import ensure_checkpoint_dir
from tallyframe.sources.tables import table_path

FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Mme|Madame|г-жа|госпожа"
MALE = "Mr|Herr|Señor|Sr|Monsieur|г-н|господин"
SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
#: A word of a name, without the ending in "Keller's"; titles may follow each other and are none.
WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))+"
TITLE = f"(?:{FEMALE}|{MALE}|Dr|Prof)"
#: What may follow a title, and small words and initials inside names.
DEGREE = "(?:med|phil|jur|rer|nat|pol|oec|habil|Ing|Dipl)"
LINK = r"(?:(?:von|van|vom|zu|zum|zur|de|del|della|der|den|des|di|da|do|dos|das|du|la|las|le|los|ten|ter|y|al|bin|ibn|af|av)(?!\p{L})|\p{Lu}\.)"
NAME_WORD = rf"(?: {LINK})* (?!{TITLE}(?!\p{{L}})){WORD}"
NAME = rf"(?<![\p{{L}}\p{{N}}]){TITLE}\.?(?: (?:{TITLE}|{DEGREE})(?!\p{{L}})\.?)*(?:{NAME_WORD})+"
#: Where a name may stand without its title.
MENTION = rf"(?<![\p{{L}}\p{{N}}]){WORD}"
IP = rf"(?<![\d.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?\d)"
HEX = "[0-9A-Fa-f]{1,4}"
#: IPv6 addresses in full or with one run of zeros left out; at least one digit, unlike names in program text such as "abc::def".
IP6 = rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\p{{L}}\p{{N}}:])"
NUMBERS = (
    rf"(?<![\p{{L}}\p{{N}}]){SECRET}[\w+/.~-]{{6,}}",
    r"(?<![\p{L}\p{N}])AKIA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    r"(?<![\p{L}\p{N}+])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\p{L}\p{N}+])0\d{1,4}[ /-]\d{5,8}(?!\d)",
    r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
)
ENTITY = "|".join((EMAIL, IP, IP6, *NUMBERS, NAME))
#: What titles start with.
INITIALS = "".join(sorted({title[0] for title in f"{FEMALE}|{MALE}|Dr|Prof".split("|")}))
#: True of every text with an entity, and much faster to test.
MAYBE = rf"[@0-9=:]|AKIA|(?=[{INITIALS}]){TITLE}\.? \p{{L}}"
#: What stays of a number or secret: its label, its vendor mark or the country code.
KEPT = rf"^(?:{SECRET}|AKIA|\+\d{{1,3}}(?=[ .(-]))"

#: Syllables inside names, and the starts and ends of given names by gender and script and of surnames.
SYLLABLES = {
    "latin": " ".join(c + v for c in "bdfgklmnrstv" for v in "aeiou"),
    "cyrillic": " ".join(c + v for c in "бвгдклмнрст" for v in "аеио"),
}
GIVEN = {
    ("f", "latin"): ("Al An Be Ca Da El Fa Ga Io Ju Ka Le Ma No Ro Se", "bea dia lla lia lina mira na nia nna ra ria rina sa sta tta via"),
    ("m", "latin"): ("Al An Be Ca Da El Fa Ga Io Ju Ka Le Ma No Ro Se", "bert den do kus lf lix mon mund nes no rdo rik ron sper tin vid"),
    ("f", "cyrillic"): ("Ал Бе Ва Га Да Ев Жа Зо Ки Ла Ма Ни Ол Ра Со Та", "вия дия лина лия мила на ния рина"),
    ("m", "cyrillic"): ("Ал Бе Ва Га Да Ев Жа Зо Ки Ла Ма Ни Ол Ра Со Та", "вид дан лан мир нтин рат рим слав"),
}
SURNAME = {
    "latin": ("Al Bar Cor Dal Fen Gar Hol Kel Lan Mor Nor Pel Ros Sal Tor Wes", "berg den der field land ley man mond ner sen son ton well wick wood worth"),
    "cyrillic": ("Бел Вол Гор Дан Зим Кор Лав Мор Нов Пет Род Сав Тих Уш Фед Чер", "ваев венков виков винов висов волов ронов вцев"),
}
#: What a part starts with: what it is, and for names their gender and script.
KIND = r"^(?:email|ip6?|value|(?:given|surname)(?:-[fm])?:[a-z]+):"
#: Attempts after which numbers and addresses, whose forms can run out, get a digest. Names never run out.
ROUNDS = 20


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def _is_name(entity: Column) -> Column:
    return entity.rlike(rf"^{TITLE}\.? ")


def _script(word: Column) -> Column:
    return F.when(word.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def _name_key(entity: Column, word: Column, last: Column) -> Column:
    """Given names are keyed with the gender of the title, and so are Cyrillic surnames, whose endings show it."""
    gender = F.when(entity.rlike(rf"(?:^| )(?:{FEMALE})\.? "), "f").otherwise("m")
    kind = F.when(last, F.when(_script(word) == "latin", "surname").otherwise(F.concat(F.lit("surname-"), gender))).otherwise(
        F.concat(F.lit("given-"), gender))
    return F.concat_ws(":", kind, _script(word), F.lower(word))


def _is_word(word: Column) -> Column:
    """Whether a word of a name is replaced: titles, degrees, small words and initials are not."""
    return word.rlike(rf"^(?!(?:{TITLE}|{DEGREE})\.?$){WORD}$")


def _names(entity: Column) -> Column:
    """The words of a name that are replaced."""
    return F.filter(F.split(entity, " "), _is_word)


def _parts(entity: Column) -> Column:
    """The keys of what is replaced in an entity: the words of a name, or the whole value without its separators."""
    names = _names(entity)
    value = F.regexp_replace(F.regexp_replace(entity, KEPT, ""), r"[^\p{L}\p{N}]", "")
    return F.when(_is_name(entity), F.transform(names, lambda w: _name_key(entity, w, F.element_at(F.split(entity, " "), -1) == w))).when(
        entity.contains("@") & entity.rlike(f"^(?:{EMAIL})$"), F.array(F.concat(F.lit("email:"), F.lower(entity)))).when(
        entity.rlike(f"^(?:{IP})$"), F.array(F.concat(F.lit("ip:"), entity))).when(
        entity.rlike(f"^(?:{IP6})$"), F.array(F.concat(F.lit("ip6:"), F.lower(entity)))).otherwise(F.array(F.concat(F.lit("value:"), value)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, though ``use`` names it several times or for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _keyed(value: Column, key: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|"), value).cast("binary"), 256)


def _sealed(part: Column, key: str) -> Column:
    """A part with a keyed digest in place of its value, so that it can be stored; numbers and secrets keep their form as 9, A and a."""
    kind = F.regexp_extract(part, KIND, 0)
    value = F.substring(part, F.length(kind) + 1, F.length(part))
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{Lu}", "A"), "[^9A]", "a")
    return F.concat(kind, F.when(kind == "value:", F.concat(form, F.lit(":"))).otherwise(""), _keyed(value, key))


def _pick(words: str, digest: Column, at: int) -> Column:
    """One of the words, by two hex digits of the digest."""
    options = words.split()
    return F.element_at(F.array(*map(F.lit, options)), (F.conv(F.substring(digest, at, 2), 16, 10).cast("int") % len(options) + 1).cast("int"))


def _built_name(start: str, end: str, script: str, digest: Column, attempt: int) -> Column:
    """A name with a syllable more at each attempt, so that there are always more names than parts to name."""
    inner = [_pick(SYLLABLES[script], digest, 5 + 2 * i) for i in range(min(attempt + 1, 29))]
    return F.concat(_pick(start, digest, 1), *inner, _pick(end, digest, 3))


def _surrogate(part: Column, key: str, attempt: int) -> Column:
    """The surrogate of a sealed part; later attempts give others, from larger sets for names."""

    def made(digest: Column) -> Column:
        digits, letters = F.translate(digest, "abcdef", "271940"), F.translate(digest, "0123456789", "ghkmnprtwz")
        shaped = F.array_join(F.transform(F.split(F.split_part(part, F.lit(":"), F.lit(2)), ""), lambda c, i: F.when(
            c == "9", F.substring(digits, i % 64 + 1, F.lit(1))).when(
            c == "A", F.upper(F.substring(letters, i % 64 + 1, F.lit(1)))).otherwise(F.substring(letters, i % 64 + 1, F.lit(1)))), "")
        octet = [F.conv(F.substring(digest, at, 2), 16, 10) for at in (1, 3, 5)]
        out = F.when(F.lit(attempt >= ROUNDS) & ~part.rlike("^(?:given|surname)[-:]"), digest)
        out = out.when(part.startswith("email:"), F.concat(
            F.lower(_built_name(*GIVEN["f", "latin"], "latin", digest, 0)), F.lit("."), F.substring(digits, 3, 9), F.lit("@example."), _pick("com net org", digest, 13)))
        out = out.when(part.startswith("ip:"), F.concat_ws(".", F.lit("10"), *octet))
        out = out.when(part.startswith("ip6:"), F.concat_ws(":", F.lit("fd00"), *(F.substring(digest, at, 4) for at in range(1, 29, 4))))
        for (gender, script), ends in GIVEN.items():
            out = out.when(part.startswith(f"given-{gender}:{script}:"), _built_name(*ends, script, digest, attempt))
        for script, ends in SURNAME.items():
            name = _built_name(*ends, script, digest, attempt)
            if script == "cyrillic":
                name = F.concat(name, F.when(part.startswith("surname-f"), "а").otherwise(""))
            out = out.when(part.rlike(f"^surname(?:-.)?:{script}:"), name)
        return out.otherwise(shaped)

    return _once(_keyed(F.concat(F.lit(f"{attempt}|"), part), key), made)


def _rewritten(text: Column, key: str, special: Column) -> Column:
    """The text with its entities replaced; ``special`` maps the parts whose first surrogate was taken.

    The words of a name found after a title are replaced all over the text, as they are there.
    """

    def one(part: Column) -> Column:
        return _once(_sealed(part, key), lambda sealed: F.coalesce(F.element_at(special, sealed), _surrogate(sealed, key, 0)))

    def replace(entity: Column) -> Column:
        part = _parts(entity)[0]
        kept = F.regexp_extract(entity, KEPT, 0)
        rest = F.substring(entity, F.length(kept) + 1, F.length(entity))

        def shaped(value: Column) -> Column:
            """The surrogate with the separators of the entity."""
            return F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(c.rlike(r"[\p{L}\p{N}]"), F.substring(
                value, F.length(F.regexp_replace(F.substring(rest, F.lit(1), i + 1), r"[^\p{L}\p{N}]", "")), F.lit(1))).otherwise(c)), "")

        words = F.transform(F.split(entity, " "), lambda w: F.when(_is_word(w), one(_name_key(entity, w, F.element_at(F.split(entity, " "), -1) == w))).when(
            w.rlike(r"^\p{Lu}\.$"), F.concat(_pick("A B C D E F G H K L M N P R S T V W", _keyed(w, key), 1), F.lit("."))).otherwise(w))
        return F.when(_is_name(entity), F.array_join(words, " ")).when(
            part.startswith("value:"), F.concat(kept, _once(one(part), shaped))).otherwise(one(part))

    def people(entities: Column) -> Column:
        """The words of all names, in lower case, and the surrogate of each."""
        parts = F.array_distinct(F.flatten(F.transform(F.filter(entities, _is_name), _parts)))
        return _once(parts, lambda parts: F.struct(
            F.transform(parts, lambda part: F.substring_index(part, ":", -1)).alias("words"), F.transform(parts, one).alias("surrogates")))

    def mentions(gap: Column, names: Column) -> Column:
        """What stands between entities, with the names in it replaced, also as halves of a double name."""

        def named(word: Column) -> Column:
            return F.get(names["surrogates"], (F.array_position(names["words"], F.lower(word)) - 1).cast("int"))

        def mention(word: Column) -> Column:
            return F.coalesce(named(word), F.array_join(F.transform(F.split(word, "-"), lambda half: F.coalesce(named(half), half)), "-"))

        words = F.transform(F.regexp_extract_all(gap, F.lit(MENTION), F.lit(0)), mention)
        pieces = F.zip_with(F.split(gap, MENTION, -1), words, lambda between, word: F.concat(between, F.coalesce(word, F.lit(""))))
        return F.when(F.size(names["words"]) > 0, F.array_join(pieces, "")).otherwise(gap)

    def joined(entities: Column) -> Column:
        return _once(people(entities), lambda names: F.array_join(F.zip_with(
            F.split(text, ENTITY, -1), F.transform(entities, replace),
            lambda gap, new: F.concat(mentions(gap, names), F.coalesce(new, F.lit("")))), ""))

    return F.when(text.rlike(MAYBE), _once(_entities(text), joined)).otherwise(text)


def _collisions(parts: DataFrame, key: str) -> DataFrame:
    """(part, surrogate) of the sealed parts whose first surrogate another part has or the texts contain."""

    def tried(rows: DataFrame, attempt: int) -> DataFrame:
        """Surrogates, with the digest that the same value would have as a part."""
        made = rows.select("part", _surrogate(F.col("part"), key, attempt).alias("surrogate"))
        value = F.when(F.col("part").startswith("value:"), F.col("surrogate")).otherwise(F.lower("surrogate"))
        return made.withColumn("digest", _keyed(value, key))

    # A value that occurs in the texts owns itself: the empty part sorts before all others.
    taken = parts.select(F.lit("").alias("part"), F.substring_index("part", ":", -1).alias("digest"))
    first = tried(parts, 0)
    owners = first.select("part", "digest").unionByName(taken).groupBy("digest").agg(F.min("part").alias("owner"), F.count("*").alias("n")).checkpoint()
    losers = first.join(owners.where("n > 1").select("digest", "owner"), "digest").where("part != owner").select("part").checkpoint()
    used, rest, attempt = owners.select("digest"), losers.limit(0).select("part", F.lit("").alias("surrogate")), 0
    while not losers.isEmpty():
        attempt += 1
        again = tried(losers, attempt)
        best = again.groupBy("digest").agg(F.min("part").alias("part")).join(used, "digest", "left_anti")
        won = again.join(best.select("part"), "part", "left_semi").checkpoint()
        rest = rest.unionByName(won.select("part", "surrogate"))
        used = used.unionByName(won.select("digest"))
        losers = losers.join(won, "part", "left_anti").checkpoint()
    return rest


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and secrets in ``text_col`` replaced; all rows and other columns stay as they are.

    Found are e-mail and IP addresses, phone, card, account and social security numbers, access
    keys, passwords and tokens after their label, and names after titles, with all other mentions of
    such a name in the same text. Initials get keyed letters, which different ones may share. Names that a text never gives a title are not found. Null and empty texts
    stay. Only texts that hold a value whose first surrogate was taken take part in a join; for the others
    the key alone decides. What is stored on the way holds keyed digests in place of the found values. Keep ``key`` secret: who
    has it can test guesses.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    found = docs.select(text.alias("text")).where(F.col("text").rlike(MAYBE)).select(
        F.xxhash64("text").alias("print"), F.explode(F.array_distinct(F.flatten(F.transform(_entities(F.col("text")), _parts)))).alias("part"))
    found = found.select("print", _sealed(F.col("part"), key).alias("part"))
    found = found.distinct().checkpoint()
    special = found.join(_collisions(found.select("part").distinct(), key), "part").groupBy("print").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "surrogate"))).alias("special")).checkpoint()
    names = [f"`{c}`" for c in docs.columns]
    joined = docs.select(F.struct(*names).alias("row"), F.xxhash64(text).alias("print")).join(special, "print", "left")
    special_map = F.coalesce("special", F.create_map().cast("map<string,string>"))
    return joined.select(*(
        _rewritten(F.col("row")[c], key, special_map).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def secret_key(spark: SparkSession) -> str:
    """The key in ``tallyframe.surrogate.key``; without one, a random key for this run."""
    return spark.conf.get("tallyframe.surrogate.key", None) or secrets.token_hex(32)


def protected_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(spark.read.parquet(table_path(root, "documents")), secret_key(spark))
