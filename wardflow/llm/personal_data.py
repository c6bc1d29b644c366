"""Find personal data: exact patterns, and more spans by weak supervision.

Four kinds are defined by pattern and check: e-mail addresses, IP addresses,
card numbers (13 to 19 digits with a valid check digit) and international
phone numbers. They are always reported.

Other strings can be private without fitting a pattern, such as access keys
or numbers with a wrong check digit. Long unbroken strings are candidates, and
so are groups of numbers and whatever follows a word of the gazetteer.
Several labelers vote on each: its shape, its mix of characters, words of a
gazetteer in front of it, and the signs around it. Expectation-maximisation
estimates from the agreement of the votes how reliable each labeler is, and
the resulting probabilities train a naive Bayes classifier on features of the
span, which decides. Only counts per vote pattern and per feature value reach
the driver; their number is fixed by the code.

Positions are code points, the end exclusive. Defined results: null and empty
texts have no spans; other columns are never looked at; without candidates
nothing is added. Every pattern runs in linear time on long texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, staged

# Each run of the local part is tried once: from its start, or where the match before it ended.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
         r"[A-Za-z0-9.-]*?(?=\.?(?![A-Za-z0-9.-])|\.\.)")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What lies between numbers whose digits are joined by single spaces or hyphens at most.
BETWEEN_NUMBERS = r"[^0-9]{2,}+|[^0-9\x20-]|\A[\x20-]|[\x20-]\z"
# Empty after the zeros for a part of 0; IP has made sure that there is a digit.
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
GAZETTEER = ("token", "secret", "password", "passwd", "api", "key", "pin", "card", "account", "iban",
             "ssn", "passport", "login", "credential")
_WORDS = "|".join(GAZETTEER)
_LINK = "is|was|no|nr|number|code"
#: A word of the gazetteer and the signs up to what it names.
LEAD = (rf"(?<![\p{{L}}\p{{N}}])(?i:(?:{_WORDS})s?+(?:[_\x20-](?:{_WORDS}|{_LINK})s?+(?![\p{{L}}\p{{N}}])){{0,3}}+)"
        r"(?:\x20-\x20|[^\p{L}\p{N}_\n-]{1,4}+)")
#: Numbers in groups: account numbers, social security numbers, and national phone numbers.
GROUPS = (r"(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4}"
          r"|(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|0[0-9](?:[\x20.-][0-9]{2}){4}"
          r"|(?:\(0[0-9]{2,4}\)\x20?|0[0-9]{2,4}[\x20/-])[0-9]{3,8}(?:[\x20-][0-9]{2,5}){0,3})(?![\p{L}\p{N}])")
_LONG = r"[\p{L}\p{N}_-]{16,}+"
#: Long strings and groups of numbers anywhere; after a word of the gazetteer, short strings too.
CANDIDATE = (rf"{_LONG}|(?<![\p{{L}}\p{{N}}.-]){GROUPS}"
             rf"|{LEAD}(?:{_LONG}|{GROUPS}|[^\s\"'`,;<>()|]{{4,64}}(?<![.:!?]))")
#: Characters in front of a candidate that the gazetteer looks at.
CONTEXT = 24
#: A candidate is reported from this probability on.
ACCEPT = 0.9

_SPAN = "struct<start:bigint,stop:bigint,found:string>"


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _positions(first: Column, second: Column, wanted: str, keep) -> Column:
    """Spans of the ``wanted`` pieces of a text cut into first, second, first, ... pieces."""
    start = F.struct(F.lit(0).cast("long").alias("at"), _none().alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        one, two = F.coalesce(piece["a"], F.lit("")), F.coalesce(piece["b"], F.lit(""))
        middle = state["at"] + F.length(one)
        end = middle + F.length(two)
        found = one if wanted == "first" else two
        span = F.struct((state["at"] if wanted == "first" else middle).alias("start"),
                        (middle if wanted == "first" else end).alias("stop"), found.alias("found"))
        spans = F.when((found != "") & keep(found), F.concat(state["spans"], F.array(span))) \
            .otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(
            f"struct<at:bigint,spans:array<{_SPAN}>>")

    pieces = F.arrays_zip(first.alias("a"), second.alias("b"))
    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def matches(text: Column, pattern: str, keep=lambda found: F.lit(True)) -> Column:
    """Leftmost matches that do not overlap and pass ``keep``, with their positions."""
    return _positions(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      "second", keep)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def has_check_digit(digits: Column) -> Column:
    """The Luhn test: from the right, every second digit doubled, the sum a multiple of ten."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the four kinds that patterns define, by kind in the order of reports."""
    def only(condition: Column, spans: Column) -> Column:
        return F.when(condition, spans).otherwise(_none())

    def is_card(found: Column) -> Column:
        return F.when(F.length(found) < 13, False).otherwise(
            F.when(F.length(_digits(found)).between(13, 19), has_check_digit(_digits(found))).otherwise(False))

    any_digit = text.rlike("[0-9]")
    return {
        "email": only(text.contains("@"), matches(text, EMAIL)),
        "ip": only(any_digit, matches(text, IP, lambda m: m.rlike(rf"\A(?:{_BYTE}\.){{3}}{_BYTE}\z"))),
        "card": only(any_digit, _positions(F.split(text, BETWEEN_NUMBERS, -1), F.regexp_extract_all(
            text, F.lit(BETWEEN_NUMBERS), F.lit(0)), "first", is_card)),
        "phone": only(text.contains("+"), matches(
            text, PHONE, lambda m: F.length(_digits(m)).between(9, 15))),
    }


def _candidates(text: Column) -> Column:
    """Strings that may be private with their votes and features; a null vote abstains."""
    def named(span: Column) -> Column:
        lead = F.length(F.regexp_extract(span["found"], rf"\A{LEAD}", 0))
        return F.struct((span["start"] + lead).alias("start"), span["stop"].alias("stop"),
                        F.substring(span["found"], lead + 1, F.length(span["found"])).alias("found"))

    def described(span: Column) -> Column:
        found = span["found"]
        before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)).cast("int"),
                                     F.least(span["start"], F.lit(CONTEXT)).cast("int")))
        after = F.substring(text, (span["stop"] + 1).cast("int"), F.lit(1))
        share = F.length(_digits(found)) / F.length(found)
        signs = before.rlike(r"""[=:"'`]\s*\z""")
        grouped = found.rlike(rf"\A{GROUPS}\z")
        called = before.rlike(rf"(?:{_WORDS})s?(?:\W(?:{_LINK}))?\W*\z")
        votes = F.array(
            F.when(grouped | found.rlike(r"\A(?:[0-9a-fA-F]{32,}|[0-9]{13,19})\z"), 1).when(
                found.rlike(r"\A[\p{L}-]+\z"), 0),
            F.when(share >= 0.2, 1).when(share == 0, 0),
            F.when(called, 1),
            F.when(signs & after.rlike(r"""["'`;,]|\A\z"""), 1).when(before.rlike(r"\p{L}[,.]? \z"), 0))
        features = F.array(
            F.concat(F.lit("digits:"), F.ceil(share * 4).cast("string")),
            F.concat(F.lit("length:"), F.least(F.floor(F.length(found) / 8), F.lit(6)).cast("string")),
            F.concat(F.lit("letters:"), F.when(found.rlike(r"[^\x00-\x7F]"), "beyond ASCII").when(
                found.rlike("[g-zG-Z]"), "any").otherwise("hexadecimal")),
            F.concat(F.lit("signs:"), signs.cast("string")),
            F.concat(F.lit("grouped:"), grouped.cast("string")),
            F.concat(F.lit("called:"), called.cast("string")))
        return F.struct(span["start"].alias("start"), span["stop"].alias("stop"),
                        F.when((share == 1) | grouped, "number").otherwise("key").alias("kind"),
                        votes.alias("votes"), features.alias("features"))

    return F.transform(F.transform(matches(text, CANDIDATE), named), described)


def vote_probabilities(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability of being private for each pattern of votes, by expectation-maximisation.

    Each labeler has, for private and for other strings, its own chances of
    voting yes, no or not at all. The start is the mean vote, so "yes" keeps
    its meaning.
    """
    def start(votes: tuple) -> float:
        cast = [v for v in votes if v is not None]
        return 0.05 + 0.9 * (sum(cast) / len(cast) if cast else 0.5)

    private = {votes: start(votes) for votes in counts}
    for _ in range(rounds):
        weight = {True: 1.0, False: 1.0}
        chance: dict[tuple, float] = {}
        for votes, count in counts.items():
            for side, share in ((True, private[votes]), (False, 1 - private[votes])):
                weight[side] += count * share
                for labeler, vote in enumerate(votes):
                    chance[side, labeler, vote] = chance.get((side, labeler, vote), 0.5) + count * share
        for votes in counts:
            odds = math.log(weight[True] / weight[False]) + sum(
                math.log(chance[True, i, v] / (weight[True] + 0.5)) - math.log(chance[False, i, v] / (weight[False] + 0.5))
                for i, v in enumerate(votes))
            private[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return private


def span_classifier(candidates: DataFrame) -> dict[str, float]:
    """Log-odds per feature value, and under ``""`` those of any candidate.

    ``candidates`` has ``votes`` and ``features``.
    """
    patterns = candidates.groupBy("votes").count().collect()
    private = vote_probabilities({tuple(r["votes"]): r["count"] for r in patterns})
    if not private:
        return {}
    # a pattern of votes as text, since a map's key cannot tell a null vote apart
    label = F.create_map(*[x for votes, p in private.items() for x in (
        F.lit(",".join("-" if v is None else str(v) for v in votes)), F.lit(p))])
    spelled = F.array_join(F.transform("votes", lambda v: F.coalesce(v.cast("string"), F.lit("-"))), ",")
    rows = candidates.withColumn("p", F.element_at(label, spelled)).select(
        F.explode(F.concat("features", F.array(F.lit("")))).alias("feature"), "p")
    sums = {r["feature"]: (r["yes"] + 0.5, r["no"] + 0.5) for r in rows.groupBy("feature").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()}
    yes, no = sums[""]
    return {feature: math.log(a / b) - (math.log(yes / no) if feature else 0) for feature, (a, b) in sums.items()}


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, an array of spans per base kind, and ``added``, for ``docs`` (``doc_id, text``)."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))

    kinds = ("email", "ip", "card", "phone")
    found = staged(docs.select(
        "doc_id", *[bare(spans).alias(kind) for kind, spans in base_spans(text).items()],
        F.when(text.rlike(CANDIDATE), _candidates(text)).alias("candidates")), "spans")
    known = F.concat(*kinds)
    apart = F.filter("candidates", lambda c: ~F.exists(
        known, lambda s: (s["start"] < c["stop"]) & (c["start"] < s["stop"])))
    odds = span_classifier(found.select(F.explode(apart).alias("c")).select("c.votes", "c.features"))
    if not odds:
        return found.select("doc_id", *kinds, F.array().cast(
            "array<struct<start:bigint,stop:bigint,kind:string>>").alias("added"))
    table = F.create_map(*[x for feature, value in odds.items() for x in (F.lit(feature), F.lit(value))])
    least = math.log(ACCEPT / (1 - ACCEPT))
    accepted = F.filter(apart, lambda c: F.aggregate(
        c["features"], F.lit(odds[""]), lambda s, f: s + F.coalesce(F.try_element_at(table, f), F.lit(0.0))) >= least)
    return found.select("doc_id", *kinds, F.coalesce(F.transform(accepted, lambda c: F.struct(
        c["start"].alias("start"), c["stop"].alias("stop"), c["kind"].alias("kind"))),
        F.array().cast("array<struct<start:bigint,stop:bigint,kind:string>>")).alias("added"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the spans that patterns define, and all spans, per document."""
    def spelled(kind: Column, span: Column) -> Column:
        return F.concat_ws(":", kind, span["start"].cast("string"), span["stop"].cast("string"))

    def all_spelled(kind: str) -> Column:
        return F.transform(kind, lambda s: spelled(F.lit(kind), s))

    kinds = ("email", "ip", "card", "phone")
    base = F.concat(*map(all_spelled, kinds))
    added = F.transform(F.array_sort(F.transform("added", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))),
        lambda s: spelled(s["kind"], s))
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, added), ",").alias("spans"),
        (F.size(base) + F.size(added)).cast("long").alias("n_spans"))
