"""Replacement of personal data by consistent surrogates, with Spark SQL functions only.

Entities are found by patterns, brought to a canonical form (case and separators do not matter)
and given a keyed replacement of the same kind: digits stay digits, letters stay letters of their
script and case, separators stay in place, and a card number that passes the checksum still does.
First names and surnames are entities of their own, so a title changes nobody, members of a family
stay one, and two people never become one; a first name ends as the gender suggests that its titles
tell. Mentions of one entity share one surrogate in the whole corpus. Surrogates that meet each other or a real entity are drawn again until all
are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Don|Г-н|Κύριος"
FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Madame|Mademoiselle|Señora|Señorita|Doña|Г-жа|Κυρία"
#: What counts as personal data, by kind and with the lengths that addresses may have, in the order in which the patterns are tried.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]{1,64}+@[\p{L}\p{N}][\p{L}\p{N}.-]{0,250}\.\p{L}{2,63}(?![\p{L}\p{N}])",
    "secret": r"""(?<=[=:][ ]{0,2}["']?)(?<=(?i:password|passwd|pwd|secret|token|api_key|apikey)[ ]{0,2}[=:][ ]{0,2}["']?)[A-Za-z0-9+/_~-]{8,}"""
    r"|(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w-])[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])|(?<![\w-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{MALE_TITLES}|{FEMALE_TITLES}|Dr|Prof)\.? \p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?",
}
_NUMBERS = "|".join(f"(?:{PATTERNS[kind]})" for kind in ("ip", "card", "phone"))
#: No entity begins inside a word or number, so most places of a text are passed over at once.
_TRIED = [
    rf"(?<![A-Za-z0-9])(?:{p})"
    for p in (PATTERNS["email"], PATTERNS["secret"], rf"(?=[0-9+(])(?:{_NUMBERS})", PATTERNS["iban"], PATTERNS["name"])
]
_ANY = "|".join(f"(?:{p})" for p in _TRIED)
#: Letters and digits are replaced within these groups: vowels by vowels of the same script.
_GROUPS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ"]
#: Attempts after which a name that is still taken grows by a letter, as short ones are few.
TRIES_PER_LENGTH = 4
_PLAIN = r"[^\\p{L}\\p{N}]"


def _quoted(text: str) -> str:
    return "r'" + text.replace("'", "\\x27") + "'"


def _drawn(letter: str, place: str) -> str:
    """SQL for the replacement of one lower-case letter or digit at a place of its entity."""
    cases = " ".join(
        f"when instr('{g}', {letter}) > 0 then substr('{g}', cast(1 + pmod(xxhash64(draw, {place}), {len(g)}) as int), 1)"
        for g in _GROUPS
    )
    return (
        f"case when hexadecimal and {letter} > '9' then substr('abcdef', cast(1 + pmod(xxhash64(draw, {place}), 6) as int), 1) "
        f"{cases} else substr('{_GROUPS[1]}{_GROUPS[2]}', cast(1 + pmod(xxhash64(draw, {place}), 26) as int), 1) end"
    )


def _entities(found: DataFrame) -> DataFrame:
    """Kind and canonical form of every distinct raw entity."""
    return found.selectExpr(
        "raw",
        f"""case when raw like '%@%' then 'email'
            when raw rlike {_quoted('^' + PATTERNS['ip'] + '$')} then 'ip'
            when raw rlike {_quoted('^(?:' + PATTERNS['name'] + ')$')} then 'name'
            when raw rlike {_quoted('^(?:' + PATTERNS['card'] + ')$')} then 'card'
            when raw rlike {_quoted('^(?:' + PATTERNS['phone'] + ')$')} then 'phone'
            when raw rlike {_quoted('^(?:' + PATTERNS['iban'] + ')$')} and not raw like 'AKIA%' then 'iban'
            else 'secret' end as kind""",
    ).selectExpr(
        "*",
        "if(kind = 'name', regexp_extract(raw, r'^(\\S+ )', 1), '') as title",
        "if(kind = 'name' and size(split(raw, ' ')) > 2, lower(split(raw, ' ')[1]), null) as first",
        f"""case kind when 'ip' then raw when 'name' then lower(element_at(split(raw, ' '), -1)) when 'secret' then raw
            else lower(regexp_replace(raw, '{_PLAIN}', '')) end as canonical""",
    )


def _draw(core: DataFrame, secret: str) -> DataFrame:
    """Surrogate of every canonical form, from the key, the form and the number of the attempt."""
    core = core.drop("surrogate").withColumn("draw", F.sha2(F.concat_ws("|", F.lit(secret), "kind", "canonical", "attempt"), 256))
    core = core.withColumn("hexadecimal", F.expr("kind = 'secret' and canonical rlike '^[0-9a-f]+$'"))
    core = core.withColumn(
        "kept", F.expr("case kind when 'phone' then 1 when 'card' then 1 when 'iban' then 2 when 'secret' then if(canonical like 'AKIA%', 4, 0) else 0 end")
    )
    lower, cased = _drawn("lower(c)", "i"), "if(c = lower(c), {0}, upper({0}))"
    core = core.withColumn("drawn", F.expr(f"if(kind in ('name', 'first'), concat(canonical, repeat(right(canonical, 1), attempt div {TRIES_PER_LENGTH})), canonical)"))
    letters = f"array_join(transform(split(drawn, ''), (c, i) -> if(i < kept or c rlike '{_PLAIN}', c, {cased.format(lower)})), '')"
    octets = "concat_ws('.', transform(sequence(1, 4), i -> cast(1 + pmod(xxhash64(draw, i), 254) as string)))"
    core = core.withColumn("surrogate", F.expr(f"if(kind = 'ip', {octets}, {letters})"))
    checked = "filter(transform(sequence(0, 9), d -> concat(left(surrogate, length(surrogate) - 1), d)), s -> luhn_check(s))[0]"
    core = core.withColumn("surrogate", F.expr(f"case when kind = 'card' and luhn_check(canonical) then {checked} else surrogate end"))
    ending = "case when surrogate rlike '[а-яё]$' then '{}' when surrogate rlike '[α-ώ]$' then '{}' else '{}' end"
    feminine = F.expr("surrogate rlike '[aаα]$'")
    core = core.withColumn(
        "surrogate",
        F.when(F.col("female") & ~feminine, F.concat("surrogate", F.expr(ending.format("а", "α", "a"))))
        .when(~F.col("female") & feminine, F.concat("surrogate", F.expr(ending.format("н", "ς", "n"))))
        .otherwise(F.col("surrogate")),
    )
    return core.drop("hexadecimal", "kept", "drawn")


def surrogate_table(found: DataFrame, secret: str) -> DataFrame:
    """``raw`` and ``replacement`` for every distinct entity in the column ``raw``."""
    entities = stored(_entities(found.select("raw").distinct()))
    # What most titles before a first name tell; null if they tell nothing.
    told = F.expr(f"case when title rlike r'^(?:{FEMALE_TITLES})\\b' then 1 when title rlike r'^(?:{MALE_TITLES})\\b' then -1 end")
    balance = F.sum(told)
    firsts = entities.where("first is not null").groupBy(F.col("first").alias("canonical")).agg(F.when(balance != 0, balance > 0).alias("female"))
    core = entities.select("kind", "canonical").distinct().withColumn("female", F.lit(None).cast("boolean"))
    core = core.union(firsts.select(F.lit("first"), "canonical", "female"))
    core = stored(_draw(core.withColumn("attempt", F.lit(0)), secret))
    while True:
        real = core.selectExpr("kind", "canonical as surrogate", "true as is_real")
        judged = core.join(real, ["kind", "surrogate"], "left").withColumn(
            "clashes", F.expr("is_real is not null or row_number() over (partition by kind, surrogate order by attempt, canonical) > 1")
        )
        if judged.where("clashes").isEmpty():
            break
        core = stored(
            _draw(judged.selectExpr("kind", "canonical", "female", "attempt + cast(clashes as int) as attempt"), secret)
        )
    # Each letter or digit of the raw form takes the surrogate's at its place; separators stay.
    place = f"length(regexp_replace(left(raw, i), '{_PLAIN}', ''))"
    shaped = (
        f"array_join(transform(sequence(1, length(raw)), i -> case when substr(raw, i, 1) rlike '{_PLAIN}' then substr(raw, i, 1) "
        f"when substr(raw, i, 1) = lower(substr(raw, i, 1)) then substr(surrogate, {place}, 1) else upper(substr(surrogate, {place}, 1)) end), '')"
    )
    domain = "regexp_extract(raw, r'(\\.\\p{L}{2,})$', 1)"
    firsts = core.where("kind = 'first'").selectExpr("canonical as first", "surrogate as first_surrogate")
    return entities.join(core.drop("female"), ["kind", "canonical"]).join(firsts, "first", "left").selectExpr(
        "raw",
        f"""case kind when 'ip' then surrogate when 'secret' then surrogate
            when 'name' then concat(title, coalesce(concat(initcap(first_surrogate), ' '), ''), initcap(surrogate))
            when 'email' then concat(left({shaped}, length(raw) - length({domain})), {domain})
            else {shaped} end as replacement""",
    )


def replace_personal_data(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace all personal data in ``text_col``; the same entity gets the same surrogate everywhere.

    All rows and columns stay, and ``n_replaced`` (mentions replaced) is added or replaced. Texts
    without personal data, null and empty ones included, stay as they are; repeated rows are replaced
    alike. Other columns keep their values, whatever their names. Another ``secret``
    gives other surrogates.
    """
    pattern = _quoted(_ANY)
    # Each pattern alone is much cheaper than all in one, which then reads only texts that hold something.
    holds = " or ".join(f"`{text_col}` rlike {_quoted(p)}" for p in _TRIED)
    mentions = docs.where(holds).selectExpr(
        f"`{id_col}` as _id", f"xxhash64(`{text_col}`) as _print", f"regexp_extract_all(`{text_col}`, {pattern}, 0) as raws"
    ).where("size(raws) > 0")
    mentions = stored(mentions.distinct().selectExpr("_id", "_print", "posexplode(raws) as (_place, raw)"))
    replaced = (
        mentions.join(surrogate_table(mentions, secret), "raw")
        .groupBy("_id", "_print")
        .agg(F.expr("transform(array_sort(collect_list(struct(_place, replacement))), x -> x.replacement) as _replacements"))
    )
    # Packed into one column, the columns of the documents meet no name used here.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]).alias("_row"),
        F.xxhash64(F.col(f"`{text_col}`")).alias("_own"),
        F.col(f"`{id_col}`").alias("_own_id"),
    )
    joined = rows.join(replaced, F.col("_print").eqNullSafe(F.col("_own")) & F.col("_own_id").eqNullSafe(F.col("_id")), "left")
    text = f"_row.`{text_col}`"
    filled = f"""if(_replacements is null, {text}, array_join(transform(
        split({text}, {pattern}, -1), (s, i) -> concat(s, coalesce(get(_replacements, i), ''))), ''))"""
    return joined.select(
        *[F.expr(filled).alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_replaced"],
        F.expr("if(_replacements is null, 0, size(_replacements))").alias("n_replaced"),
    )


def documents_without_personal_data(spark: SparkSession, source: str, secret: str = "corpus") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret)
