"""Replacement of personal data by keyed surrogates.

E-mail addresses, phone, card and bank account numbers, IP addresses, social
security numbers, secret tokens and names after a title are found by pattern.
Digits that could as well be an ordinary number stay: local phone numbers
without a leading zero or American grouping, and cards of 13 digits. Each
distinct entity gets one surrogate of its own type, derived from a secret key,
so the same person stays the same throughout the corpus, and two entities never
share a surrogate. Digits replace digits and letters letters of the same case,
so the format stays; names keep the title's gender and the script. First and
last names and the domains of addresses have surrogates of their own, so that
"Mr John Smith" stays the "Mr Smith" of the next page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.llm.common import stored, table

#: Countries by the length of their bank account numbers (IBAN).
IBAN = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: How keys of well-known services begin.
ISSUED = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abeoprs]-|[prs]k_(?:live|test)_|sk-|hf_|npm_|eyJ)"
#: A phone number with three, three and four digits after any country code.
AMERICAN = (
    r"\+[0-9]{1,3}[^\p{L}\p{N}\n]{0,6}[0-9]{3}[^\p{L}\p{N}\n]{1,6}[0-9]{3}[^\p{L}\p{N}\n]{0,3}[0-9]{4}(?!\p{N})"
    r"|(?<![\p{N}.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{N}-])"
)
COUNTRY = (
    r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[03579][0-9]|9[679][0-9])"
)
_NEXT = r"(?:[ \u00A0.()/-]{0,3}[0-9])"
#: What an entity of each kind looks like; the first that fits decides.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?!\.)[\p{L}\p{N}.-]*[\p{L}\p{N}-]\.\p{L}{2,}",
    "secret": r"(?<![A-Za-z0-9])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])",
    "token": (
        rf"(?<![\p{{L}}\p{{N}}_-])(?:A[KS]IA[A-Z0-9]{{16}}(?![A-Za-z0-9])"
        rf"|{ISSUED}(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{{16,}}(?:\.[A-Za-z0-9_-]{{16,}}){{0,2}})"
    ),
    "iban": r"(?<![\p{L}\p{N}])(?=[A-Z]{2}[0-9]{2}(?: ?[A-Z]){0,5}(?: ?[0-9]){3})(?:" + "|".join(
        rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN.items()) + r")(?![\p{L}\p{N}])",
    "card": (
        r"(?<![\p{N}.-])(?:(?:5[0678]|6[0-9])[0-9]{2}(?:(?: [0-9]{4}){3} [0-9]{3}|(?:-[0-9]{4}){3}-[0-9]{3}|[0-9]{13,15})|4[0-9]{18}"
        r"|[0-9]{4}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})"
        r"|3[47][0-9]{2}(?:[0-9]{11}| [0-9]{6} [0-9]{5}|-[0-9]{6}-[0-9]{5})"
        r"|3(?:0[0-5]|[689][0-9])[0-9](?:[0-9]{10}| [0-9]{6} [0-9]{4}|-[0-9]{6}-[0-9]{4}))(?![\p{N}-])"
    ),
    "ipv6": (
        r"(?<![\p{L}\p{N}:.])(?=[0-9A-Fa-f]{1,4}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?=[A-Fa-f:]*[0-9])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)"
        r"(?![\p{L}\p{N}:]|\.\p{N})"
    ),
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?\p{N})",
    "ssn": r"(?<![\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}-])",
    "phone": (
        AMERICAN
        # After a country code: numbers of a fixed length first, so that no other number behind them is taken along.
        + r"|(?:(?<![\p{L}\p{N}+])\+|(?<![\p{N}.,+-])00)(?:"
        + "|".join(rf"(?:{codes})(?:[ \u00A0]?\(0\))?{_NEXT}{{{size}}}(?!\p{{N}})" for codes, size in (
            ("[17]|44|5[27]|9[01]", 10), ("3[134]|4[18]|5[16]|351|380|420", 9), ("4[57]", 8)))
        + rf"|(?![17]){COUNTRY}(?:[ \u00A0]?\(0\))?{_NEXT}{{6,12}}(?!\p{{N}}))"
        # Within France, Russia, Germany and Britain.
        r"|(?<![\p{N}.,:/+-])(?:0[1-9](?:[ .-][0-9]{2}){4}|8[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}"
        r"|\(?0[1-9][0-9]{1,4}\)?(?:[ /-]{1,3}[0-9]{5,8}| [0-9]{3,4} [0-9]{3,4})|0[67][0-9]{8}|07[0-9]{9}|01[5-7][0-9]{8,9})(?![\p{N}-])"
    ),
    "name": (
        r"\b(?:Mr|Ms|Mrs|Miss|Herr|Frau|Madame|Monsieur|Señor|Señora|Господин|Госпожа)\.? "
        r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"
    ),
}
ANY = "|".join(PATTERNS.values())
TITLE = r"^\p{L}+\.? "
WOMAN = r"^(?:Ms|Mrs|Miss|Frau|Madame|Señora|Госпожа)\b"
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe ga go ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se si so ta te ti to va ve",
    "cyrillic": "ба бе би бо да де ди до га го ка ке ки ко ла ле ли ло ма ме ми мо на не ни но па пе ра ре ри ро са се си со та те ти то ва ве",
}
#: Kinds whose surrogate is a row of digits, written into the entity's own format.
_DIGITS = ("card", "ssn", "phone")
MOST_ATTEMPTS = 100
#: From this draw on, a crowded format gets longer surrogates.
_ROOMY = 6


def entity_kind(entity: Column) -> Column:
    return F.coalesce(*[F.when(entity.rlike(rf"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("phone"))


def _all_groups(address: Column) -> Column:
    """An IPv6 address with all eight groups of four digits."""
    def groups(part: Column) -> Column:
        return F.transform(F.filter(F.split(part, ":"), lambda g: g != ""), lambda g: F.lpad(g, 4, "0"))

    parts = F.split(address, "::")
    left, right = groups(parts[0]), groups(F.coalesce(F.get(parts, F.lit(1)), F.lit("")))
    return F.array_join(F.concat(left, F.array_repeat(F.lit("0000"), F.lit(8) - F.size(left) - F.size(right)), right), ":")


def entity_key(kind: Column, entity: Column) -> Column:
    """What all spellings of one entity share: its digits, its lower case, or a person's gender and name."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    # Without the country code, and the zero (in Russia, eight) that stands in its place within the country.
    local = F.regexp_replace(F.regexp_replace(entity, "[^0-9+]", ""), rf"^(?:(?:\+|00){COUNTRY}0?|0|8(?=[0-9]{{10}}$))", "")
    return (
        F.when((kind == "phone") & entity.rlike(f"^(?:{AMERICAN})$"), F.right(digits, F.lit(10))).when(kind == "phone", local)
        .when(kind.isin(*_DIGITS), digits).when(kind == "token", entity).when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
        .when(kind == "ipv6", _all_groups(F.lower(entity)))
        .when(kind == "name", F.concat(F.when(entity.rlike(WOMAN), "f:").otherwise("m:"), F.regexp_replace(entity, TITLE, "")))
        .otherwise(F.lower(entity))
    )


def _draw(stream: Column, i: Column) -> Column:
    """The i-th number from 0 to 65535 of a hash written in hexadecimal; the 32 numbers repeat."""
    return F.conv(F.substring(stream, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _parts(kind: Column, key: Column) -> Column:
    """What of an entity has a surrogate of its own: each of a person's names, an address and its domain, else the whole."""
    names = F.transform(F.split(F.substring(key, 3, 1 << 20), " "), lambda n: F.struct(kind.alias("kind"), F.concat(F.left(key, F.lit(2)), n).alias("key")))
    whole = F.struct(kind.alias("kind"), key.alias("key"))
    domain = F.struct(F.lit("domain").alias("kind"), F.substring_index(key, "@", -1).alias("key"))
    return F.when(kind == "name", names).when(kind == "email", F.array(whole, domain)).otherwise(F.array(whole))


def _joined(kind: Column, parts: Column) -> Column:
    """An entity's surrogate from those of its parts, in order."""
    return (
        F.when(kind == "name", F.concat(F.left(parts[0], F.lit(2)), F.array_join(F.transform(parts, lambda p: F.substring(p, 3, 1 << 20)), " ")))
        .when(kind == "email", F.concat(F.substring_index(parts[0], "@", 1), F.lit("@"), F.get(parts, F.lit(1)))).otherwise(parts[0])
    )


def _alike(text: Column, stream: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """`text` with other digits and letters in their places; letters of other scripts than Cyrillic become Latin ones."""
    russian = "абвгдежзиклмнопрстуфхцчшэюя"

    def other(c: Column, i: Column) -> Column:
        n = _draw(stream, i)
        cyrillic = F.substring(F.lit(russian), n % len(russian) + 1, F.lit(1))
        return (
            F.when(c.between("0", "9"), (n % 10).cast("string"))
            .when(c.between("a", "z"), F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1)))
            .when(c.between("A", "Z"), F.upper(F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1))))
            .when(c.between("а", "я"), cyrillic).when(c.between("А", "Я"), F.upper(cyrillic))
            .when((c > "z") & c.rlike(r"^\p{L}$"), F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1))).otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _name(key: Column, stream: Column, longer: int) -> Column:
    """A name of syllables of the same script, with an ending for the gender."""
    part = F.substring(key, 3, 1 << 20)

    def spell(script: str, woman: str, man: str) -> Column:
        syllables = SYLLABLES[script].split(" ")
        spelled = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3 + longer)), lambda k: F.get(
            F.array(*map(F.lit, syllables)), _draw(stream, k) % len(syllables))), "")
        return F.initcap(F.concat(spelled, F.when(key.startswith("f:"), woman).otherwise(man)))

    written = F.when(part.rlike(r"\p{IsCyrillic}"), spell("cyrillic", "на", "н")).otherwise(spell("latin", "na", "n"))
    return F.concat(F.left(key, F.lit(2)), F.when(part == F.upper(part), F.upper(written)).otherwise(written))


def _surrogate(kind: Column, key: Column, attempt: int, secret: str) -> Column:
    """An address keeps its domain here, which has a surrogate of its own."""
    stream = F.sha2(F.concat_ws("|", F.lit(secret), kind, key, F.lit(str(attempt))), 512)
    longer = max(0, attempt - _ROOMY + 1)
    more = F.lit("x" * longer)
    top = F.regexp_extract(key, r"\.\p{L}+$", 0)
    issuer = F.when(kind == "iban", F.left(key, F.lit(2))).otherwise(F.regexp_extract(key, f"^{ISSUED}", 0))
    return (
        F.when(kind == "email", F.concat(_alike(F.concat(F.substring_index(key, "@", 1), more), stream), F.lit("@"), F.substring_index(key, "@", -1)))
        .when(kind == "domain", F.concat(_alike(F.concat(F.left(key, F.length(key) - F.length(top)), more), stream), top))
        .when(kind == "ip", F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(stream, i) % 256).cast("string")), "."))
        .when(kind == "name", _name(key, stream, longer)).when(kind.isin("secret", "ipv6"), _alike(key, stream, "abcdef"))
        .when(kind.isin("token", "iban"), F.concat(issuer, _alike(F.substring(key, F.length(issuer) + 1, F.length(key)), stream)))
        .otherwise(_alike(key, stream))
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each distinct (kind, key): no two alike, and none equal to an entity of the corpus.

    Where a draw is taken, the entity later in the alphabet draws again. Names
    and addresses get longer where they are crowded. A type of fixed length
    without room left raises an error rather than let two share one.
    """
    known = stored(entities.select("kind", "key").distinct(), "entities")
    # An address is never a real one, as its new domain isn't.
    real = known.where("kind != 'email'").withColumnRenamed("key", "surrogate")
    left, parts = known, []
    for attempt in range(MOST_ATTEMPTS):
        drawn = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("key"), attempt, secret)).join(
            real, ["kind", "surrogate"], "left_anti")
        for part in parts:
            drawn = drawn.join(part, ["kind", "surrogate"], "left_anti")
        # One winner for each surrogate; sums up before the shuffle.
        parts.append(stored(drawn.groupBy("kind", "surrogate").agg(F.min("key").alias("key")), "surrogates"))
        left = stored(left.join(parts[-1], ["kind", "key"], "left_anti"), "unnamed")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, parts)
    raise ValueError("a format of the corpus's personal data has too few values for distinct surrogates")


def _written(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the entity's own format, title and case."""
    def digits(text: Column) -> Column:
        return F.length(F.regexp_replace(text, "[^0-9]", ""))

    kept = digits(entity) - F.length(surrogate)  # a country code stays

    def fill(c: Column, i: Column) -> Column:
        before = digits(F.left(entity, i)) - kept
        return F.when(c.between("0", "9") & (before >= 0), F.substring(surrogate, before + 1, F.lit(1))).otherwise(c)

    def space(c: Column, i: Column) -> Column:
        before = F.length(F.replace(F.left(entity, i), F.lit(" "), F.lit("")))
        return F.when(c == " ", c).otherwise(F.substring(surrogate, before + 1, F.lit(1)))

    return (
        F.when(kind == "iban", F.array_join(F.transform(F.split(entity, ""), space), ""))
        .when(kind.isin(*_DIGITS), F.array_join(F.transform(F.split(entity, ""), fill), ""))
        .when(kind == "name", F.concat(F.regexp_extract(entity, TITLE, 0), F.substring(surrogate, 3, 1 << 20)))
        .when(entity == F.upper(entity), F.upper(surrogate)).otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, secret: str = "roadgauge") -> DataFrame:
    """`docs` with surrogates in `text` for all personal data that `PATTERNS` describes, and `n_replaced`, how many.

    Text without personal data stays as it is, null stays null with a count of
    0. The same secret gives the same surrogates for the same corpus. Further
    columns are kept; one named `n_replaced` is replaced.
    """
    entity = F.col("entity")
    found = stored(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), F.posexplode(
            F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("at", "entity"))
        .withColumn("kind", entity_kind(entity)).withColumn("key", entity_key(F.col("kind"), entity)), "personal-data")
    place = ["doc_id", "row_hash", "at", "entity", "whole"]
    parts = found.withColumnRenamed("kind", "whole").select(
        *place, F.posexplode(_parts(F.col("whole"), F.col("key"))).alias("part", "own")).select(*place, "part", "own.*")
    spelled = parts.join(assign_surrogates(parts, secret), ["kind", "key"]).groupBy(*place).agg(
        F.sort_array(F.collect_set(F.struct("part", "surrogate")))["surrogate"].alias("parts"))
    named = (
        spelled.withColumn("surrogate", _joined(F.col("whole"), F.col("parts")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"))
        .agg(F.sort_array(F.collect_set(F.struct("at", _written(F.col("whole"), entity, F.col("surrogate")).alias("new")))).alias("_new"))
    )
    joined = docs.drop("n_replaced").withColumn("_row", F.xxhash64("doc_id", "text")).join(
        named, (F.col("_row") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    between = F.split("text", ANY, -1)
    text = F.array_join(F.transform(between, lambda x, i: F.concat(x, F.coalesce(F.get("_new", i)["new"], F.lit("")))), "")
    return joined.withColumns({
        "text": F.when(F.col("_new").isNull(), F.col("text")).otherwise(text),
        "n_replaced": F.coalesce(F.size("_new"), F.lit(0)),
    }).drop("_id", "_hash", "_new", "_row")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its personal data replaced."""
    return replace_personal_data(table(spark, folder, "documents")).select("doc_id", "text", "n_replaced")
