"""Personal data in texts: exact patterns, and more spans by weak supervision.

The base patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Other spans are
only candidates: addresses written with "(at)" or "dot", IPv6 addresses, national phone numbers, bank
accounts, dates that may be a day of birth, and strings that may be a key or a password.

Three labelers vote for or against every span, or abstain: its format, a gazetteer of words that announce
such data, and the context before it. For each kind, expectation-maximisation over the vote patterns estimates
how reliable each labeler is and how likely each pattern means personal data. These likelihoods train a naive
Bayes classifier on more than the votes, such as the word before the span, and it decides on the candidates.
Valid base spans always stay.

Everything runs as DataFrame expressions. The driver sees the counts of vote patterns and of
features, whose number the code fixes, never texts or spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.common import pin

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
HOST = r"[A-Za-z0-9-]"
# A pattern is only tried where a run of its first characters starts or the last match ended; its matches start
# nowhere else, and long runs are read once. Possessive repeats keep the matcher from running out of stack.
BASE = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Kinds that have no base pattern.
FURTHER_KINDS = ("account", "birth", "secret")
ALL_KINDS = KINDS + FURTHER_KINDS
HEX = "[0-9A-Fa-f]{1,4}"
# Candidates never contain a place where a base match of their kind could start.
LOOSE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++(?:\x20?[\[(](?i:at)[\])]\x20?{HOST}++(?:\x20?(?:\.|[\[(](?i:dot)[\])])\x20?{HOST}++)++"
             rf"|\x20(?i:at)\x20{HOST}++(?:\x20(?i:dot)\x20{HOST}++)++)(?![._%+@])",
    "ip": rf"(?<![0-9A-Za-z:.])(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{2,6}}(?::{HEX}){{1,5}})(?![0-9A-Za-z:.])",
    "phone": r"(?<![0-9+().-])(?<![0-9]\x20)(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|0[1-9](?:[\x20.][0-9]{2}){4}"
             r"|\(?0[1-9][0-9]{1,3}\)?[\x20/-][0-9]{3,8})(?![\x20.-]?[0-9])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "birth": r"(?<![0-9./-])(?:[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])(?![./-]?[0-9])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
# What base matches have and candidates of the same kind never do.
BASE_SIGN = {"email": "@", "ip": r"\.", "phone": r"^\+"}
# Texts without a match of these cheap patterns have no span of the kind.
HINT = {"email": r"@|(?i)[\[(]at[\])]|\x20dot\x20", "ip": r"[0-9]\.[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f:]",
        "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]|[0-9]{2}\)?[\x20./-][0-9]{2}",
        "account": r"[A-Z]{2}[0-9]{2}\x20?[0-9A-Z]{4}", "birth": r"[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-", "secret": r"[A-Za-z0-9_-]{20}"}
# Words that announce each kind, in English, German, French and Spanish.
ANNOUNCE = {
    "email": "address adresse contact contacto correo courriel email kontakt mail write",
    "ip": "address adresse client host ip ipv server",
    "card": "card carte karte kreditkarte mastercard tarjeta visa",
    "phone": "call fax handy mobil mobile móvil phone portable tel telefon teléfono téléphone whatsapp",
    "account": "account bank banque banco compte cuenta iban konto",
    "birth": "birth birthday birthdate born dob geboren geburtsdatum geburtstag nacido nacida nacimiento naissance né née",
    "secret": "apikey bearer clave contraseña credential key kennwort passwd password passwort secret token",
}
# Without such a word, spans of these kinds are more likely something else.
SILENCE_SPEAKS = ("birth", "secret")
# Words before numbers and codes that are no personal data, and words that speak of a person.
AGAINST = ("article artikel artículo batch bestellung checksum commande commit digest factura facture invoice isbn issn item order part "
           "pedido rechnung ref reference revision serial sha total uuid version")
PERSON = "dr frau herr her his ich je madame me mein meine mi moi mon monsieur mr mrs ms my señor señora"
LABELERS = ("format", "gazetteer", "context")
NEAR = 4        # words before a span that the labelers read
WORD_CELLS = 64  # cells that the word before a span is hashed to
ROUNDS = 50


def _spans(text: Column, kind: str) -> Column:
    """Array of the text up to and with each match: its length, the match, the words before, whether it is a base match."""
    either = "|".join(p[kind] for p in (BASE, LOOSE) if kind in p)
    # The match is taken from the search in the whole text: in a piece, lookbehinds miss what stands before it.
    whole, hits = (F.regexp_extract_all(text, F.lit(rf"(?s).*?(?:({either})|\z)"), F.lit(i)) for i in (0, 1))

    def part(w: Column, hit: Column) -> Column:
        near = F.lower(F.right(F.substr(w, F.lit(1), F.length(w) - F.length(hit)), F.lit(60)))
        before = F.slice(F.reverse(F.regexp_extract_all(near, F.lit(r"\p{L}+"), F.lit(0))), 1, NEAR)
        base = F.lit(kind in BASE) if kind not in BASE_SIGN else hit.rlike(BASE_SIGN[kind])
        return F.struct(F.length(w).alias("upto"), hit.alias("hit"), before.alias("before"), base.alias("base"))

    found = F.filter(F.zip_with(whole, hits, part), lambda s: s["hit"] != "")
    return F.when(text.rlike(HINT[kind]), found)


def _valid(kind: Column, hit: Column) -> Column:
    """The further conditions on base matches: card checksum, digit counts, address parts up to 255."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*[F.lit(2 * n - 9 * (n > 4)) for n in range(10)]), d.cast("int") + 1)
    ).otherwise(d.cast("int")))
    luhn = F.aggregate(F.filter(doubled, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0
    small = F.forall(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "email", F.lit(True)).when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(14, 19) & luhn).otherwise(F.length(digits).between(10, 15)))


def _account_checks(hit: Column) -> Column:
    """Whether a bank account number's check digits are right: read as one number, letters as 10 to 35, it leaves 1 modulo 97."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    values = F.transform(F.filter(signs, lambda c: c != ""), lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _votes(valid: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 to abstain."""
    kind, hit, before = F.col("kind"), F.col("hit"), F.col("before")

    def near(words: str) -> Column:
        return F.arrays_overlap(before, F.array(*[F.lit(w) for w in words.split()]))

    form = (F.when(valid, 1).when(F.col("base"), -1)
            .when(kind == "account", F.when(_account_checks(hit), 1).otherwise(-1))
            .when((kind == "secret") & ~hit.rlike("(?:[A-Za-z]++[0-9]++){3}"), -1).otherwise(0))
    announced = F.lit(False)
    for k, words in ANNOUNCE.items():
        announced = announced | ((kind == k) & near(words))
    return {"format": form, "gazetteer": F.when(announced, 1).when(kind.isin(*SILENCE_SPEAKS), -1).otherwise(0),
            "context": F.when(near(AGAINST), -1).when(near(PERSON), 1).otherwise(0)}


def reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """The chance that a vote pattern means personal data, by expectation-maximisation over (votes, count) rows.

    A labeler that votes is right with a chance of its own among spans that are personal data, and another among
    those that are not; abstaining says nothing. Before any data a labeler is held to be right four times in five.
    That belief weighs a tenth of the spans, so a labeler that nearly always votes alike can't turn its meaning round.
    """
    weight = 1 + sum(count for _, count in patterns) / 10
    chance = {v: 0.5 + 0.45 * max(-1, min(1, sum(v))) for v, _ in patterns}
    for _ in range(ROUNDS):
        prior = [1.0, 1.0]
        table = {(j, vote, y): weight * (0.8 if (vote > 0) == bool(y) else 0.2) for j in range(len(LABELERS)) for vote in (-1, 1) for y in (0, 1)}
        for votes, count in patterns:
            for y, p in ((1, chance[votes]), (0, 1 - chance[votes])):
                prior[y] += p * count
                for j, vote in enumerate(votes):
                    if vote:
                        table[j, vote, y] += p * count
        for votes, _ in patterns:
            odds = math.log(prior[1] / prior[0])
            for j, vote in enumerate(votes):
                if vote:
                    odds += math.log(table[j, vote, 1] / (table[j, 1, 1] + table[j, -1, 1])) - math.log(
                        table[j, vote, 0] / (table[j, 1, 0] + table[j, -1, 0]))
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def _features() -> Column:
    """What the classifier sees of a span: its kind, then kind:name=value texts of a fixed number of values."""
    digits = F.length(F.regexp_replace("hit", "[^0-9]", ""))
    word = F.coalesce(F.pmod(F.xxhash64(F.get("before", F.lit(0))), F.lit(WORD_CELLS)), F.lit(-1))
    return F.array(F.col("kind"), *[F.concat("kind", F.lit(f":{name}="), value.cast("string")) for name, value in {
        "format": F.col("format"), "announced": F.col("gazetteer"), "context": F.col("context"),
        "word": F.when(F.size("before") > 0, word).otherwise(-1), "digits": F.least(digits, F.lit(20)),
    }.items()])


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of (start, rank, kind, end), sorted, in code points with an exclusive end; rank is the
    kind's place in ALL_KINDS. ``base`` has the valid base matches, ``spans`` those and the accepted candidates.
    Spans of one kind never overlap; those of different kinds may. Texts of any length are searched whole.
    A null text equals an empty one and has none. Repeated rows are searched one by one. An empty table
    gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = pin(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("_row"),
                            *[_spans(value, k).alias(k) for k in ALL_KINDS]))
    each = found.select("_row", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(i).alias("rank"), F.col(k).alias("hits")) for i, k in enumerate(ALL_KINDS)])).alias("_k"))
    rows = each.select("_row", "_k.kind", "_k.rank", F.posexplode("_k.hits").alias("_pos", "_s")).select("_row", "kind", "rank", "_pos", "_s.*")
    upto = F.sum("upto").over(Window.partitionBy("_row", "kind").orderBy("_pos"))
    valid = F.col("base") & _valid(F.col("kind"), F.col("hit"))
    spans = pin(rows.withColumn("end", upto).select(
        "_row", "kind", "rank", "hit", "before", (F.col("end") - F.length("hit")).alias("start"), "end", "base", valid.alias("valid"),
        *[vote.alias(name) for name, vote in _votes(valid).items()]))

    patterns: dict[str, list] = {}
    for r in spans.groupBy("kind", *LABELERS).count().collect():
        patterns.setdefault(r["kind"], []).append((tuple(r[x] for x in LABELERS), r["count"]))
    weight = _classifier(spans, {(k, *votes): p for k, found in patterns.items() for votes, p in reliabilities(found).items()})
    score = F.aggregate(_features(), F.lit(0.0), lambda a, f: a + F.coalesce(
        F.create_map(*[F.lit(x) for kv in weight.items() for x in kv])[f], F.lit(0.0))) if weight else F.lit(-1.0)
    kept = spans.where(F.col("valid") | (~F.col("base") & (score > 0)))
    order = F.struct(F.col("start"), F.col("rank"), F.col("kind"), F.col("end"))
    lists = kept.groupBy(F.col("_row").alias("_r")).agg(
        F.sort_array(F.collect_list(F.when(F.col("valid"), order))).alias("base"), F.sort_array(F.collect_list(order)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return found.select("doc_id", "_row").join(lists, F.col("_row") == F.col("_r"), "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def _classifier(spans: DataFrame, chance: dict[tuple, float]) -> dict[str, float]:
    """Log-odds by feature, a kind's own being its prior, from the spans weighted by their vote pattern's chance."""
    if not chance:
        return {}
    likely = F.create_map(*[x for v, p in chance.items() for x in (F.lit(" ".join(map(str, v))), F.lit(p))])[
        F.concat_ws(" ", "kind", *[F.col(x).cast("string") for x in LABELERS])]
    sums = {r["f"]: (r["yes"] + 1, r["no"] + 1) for r in spans.select(likely.alias("p"), F.explode(_features()).alias("f")).groupBy("f").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()}
    out = {}
    for feature, (yes, no) in sums.items():
        all_yes, all_no = sums[feature.split(":")[0]]
        out[feature] = math.log(yes / no) - (math.log((all_yes + 1) / (all_no + 1)) if ":" in feature else 0)
    return out


def span_text(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
