"""Personal data in texts: fixed formats, and further spans accepted by a
classifier that learns from the votes of weak labelers.

Everything is a DataFrame expression.  Only counts of vote patterns, a table of
bounded size, reach the driver, where expectation-maximisation runs.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import stored
from metrolens.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "number", "handle"]
# Each pattern can match only from the start of a run of its first characters
# or from the end of the match before, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?=[(0-9])(?<![0-9A-Za-z+.,-])\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,5}){1,4}(?![0-9A-Za-z])",
    "handle": r"(?<![A-Za-z0-9._%+@-])@[A-Za-z][A-Za-z0-9_]{2,30}(?![A-Za-z0-9_@.])",
}
# A text without a match of this has no span of the kind.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+", "number": None, "handle": "@"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Words before a span that speak for personal data, and against it.
FOR_WORDS = r"(?i)\b(?:call|phone|tel|mobile|fax|e-?mail|mail|contact|card|visa|account|ssn|passport|follow|reach|write)\b"
AGAINST_WORDS = r"(?i)\b(?:order|version|isbn|issn|invoice|serial|page|figure|table|section|doi|chapter)\b"
# Known beginnings and endings: mail providers, card issuers and calling codes
# for, private address ranges and documentation domains against.
GAZETTEER_FOR = (r"(?i)@(?:gmail|googlemail|yahoo|outlook|hotmail|icloud|proton|gmx|web|aol)\."
                 r"|^(?:4|5[1-5]|3[47]|6011)[0-9\x20-]{11,}$|^\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
GAZETTEER_AGAINST = r"^(?:10|127|192\.168|0)\.[0-9.]+$"
ACCEPT = 0.5
# Strength of the belief, in spans, that a labeler is right more often than not.
PRIOR = 4.0


def _spans(kind: str) -> Column:
    """array<struct<start, end, kind, value, lead>> of a pattern's matches in ``text``.

    The texts between matches give the distances, the matches their lengths.
    """
    pattern = PATTERNS[kind].replace("\\", "\\\\").replace("'", "\\'")
    walk = f"""
      aggregate(
        zip_with(regexp_extract_all(text, '{pattern}', 0), split(text, '{pattern}', -1),
          (value, gap) -> named_struct('value', value, 'gap', gap)),
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start:int,end:int,kind:int,value:string,lead:string>>)),
        (done, x) -> named_struct(
          'at', done.at + char_length(x.gap) + coalesce(char_length(x.value), 0),
          'spans', IF(x.value IS NULL, done.spans, concat(done.spans, array(named_struct(
            'start', done.at + char_length(x.gap),
            'end', done.at + char_length(x.gap) + char_length(x.value),
            'kind', {KINDS.index(kind)}, 'value', x.value, 'lead', right(x.gap, 30)))))),
        done -> done.spans)"""
    found = F.expr(walk)
    needed = NEEDS[kind]
    present = F.col("text").contains(needed) if needed else F.col("text").rlike("[0-9]")
    return F.when(present, found).otherwise(F.expr("CAST(array() AS array<struct<start:int,end:int,kind:int,value:string,lead:string>>)"))


def _valid(kind: str, spans: Column) -> Column:
    """Drop the matches whose numbers don't fit the kind."""
    def digits(x: Column) -> Column:
        return F.regexp_replace(x["value"], "[^0-9]", "")

    if kind == "ip":
        return F.filter(spans, lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        sized = F.filter(spans, lambda x: F.length(digits(x)).between(12, 19))
        return F.filter(sized, lambda x: F.exists(F.array(digits(x)), _luhn))
    if kind in ("phone", "number"):
        return F.filter(spans, lambda x: F.length(digits(x)).between(9 if kind == "phone" else 7, 15))
    return spans


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        # Every second digit from the right counts double, less 9 above 9.
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _with_votes(spans: Column) -> Column:
    """Add each labeler's vote: 1 for personal data, -1 against, 0 for none."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"),
        vote(x["kind"] < 4, x["value"].rlike(r"^[0-9]{4}[\x20.-]") | x["value"].contains(".")).alias("format"),
        vote(x["value"].rlike(GAZETTEER_FOR), x["value"].rlike(GAZETTEER_AGAINST)).alias("gazetteer"),
        vote(x["lead"].rlike(FOR_WORDS), x["lead"].rlike(AGAINST_WORDS)).alias("context"),
        F.least((x["end"] - x["start"]) / 6, F.lit(4)).cast("int").alias("size")))


LABELERS = ("format", "gazetteer", "context")
FEATURES = ("kind", "size", *LABELERS)


def label_posteriors(patterns: dict[tuple[int, ...], int], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability that spans of each vote pattern are personal data.

    Expectation-maximisation over the pattern counts.  A labeler's reliability
    is how often it votes each way on true and on false spans; votes of 0 say
    nothing.  Starts from the majority vote.
    """
    belief = {p: 1 / (1 + exp(-sum(p))) for p in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        true = sum(n * belief[p] for p, n in patterns.items())
        share = min(max((true + 1) / (total + 2), 0.01), 0.99)
        right = []
        for i in range(len(LABELERS)):
            votes = {s: (sum(n * belief[p] for p, n in patterns.items() if p[i] == s),
                         sum(n * (1 - belief[p]) for p, n in patterns.items() if p[i] == s)) for s in (1, -1)}
            right.append(((votes[1][0] + PRIOR) / (votes[1][0] + votes[-1][0] + 1.5 * PRIOR),
                          (votes[-1][1] + PRIOR) / (votes[1][1] + votes[-1][1] + 1.5 * PRIOR)))
        for p in patterns:
            odds = log(share / (1 - share))
            for vote, (hit, rejection) in zip(p, right, strict=True):
                if vote:
                    odds += log(hit / (1 - rejection)) if vote > 0 else log((1 - hit) / rejection)
            belief[p] = 1 / (1 + exp(-odds))
    return belief


def train_span_classifier(spans: DataFrame) -> dict[str, dict[int, float]]:
    """Log-odds of each feature value for personal data, learned from the
    labelers' combined votes; "" holds the log-odds of any span."""
    counts = {tuple(r[f] for f in FEATURES): r["count"] for r in spans.groupBy(*FEATURES).count().collect()}
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for key, n in counts.items():
        patterns[key[2:]] += n
    belief = label_posteriors(patterns) if patterns else {}
    true, false = 1.0, 1.0
    by_value: dict[str, dict[int, list[float]]] = {f: defaultdict(lambda: [1.0, 1.0]) for f in FEATURES}
    for key, n in counts.items():
        p = belief[key[2:]]
        true, false = true + n * p, false + n * (1 - p)
        for name, value in zip(FEATURES, key, strict=True):
            by_value[name][value][0] += n * p
            by_value[name][value][1] += n * (1 - p)
    weights = {f: {v: log(a / true) - log(b / false) for v, (a, b) in values.items()} for f, values in by_value.items()}
    return weights | {"": {0: log(true / false)}}


def _accepted(x: Column, weights: dict[str, dict[int, float]]) -> Column:
    odds = F.lit(weights[""][0])
    for name in FEATURES:
        if weights[name]:
            table = F.create_map(*[F.lit(y) for pair in sorted(weights[name].items()) for y in pair])
            odds = odds + F.coalesce(F.try_element_at(table, x[name]), F.lit(0.0))
    return odds > log(ACCEPT / (1 - ACCEPT))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"])))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document, one row each.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, n_other, base_sha256
    (digest of the fixed-format spans) and spans (every span as kind:start:end
    in code points).  Spans in a fixed format always count.  Loosely written
    numbers and handles count if the trained classifier accepts them and they
    don't overlap a span in a fixed format.

    A null text counts as empty and gives zero counts and an empty list.
    Repeated doc_ids give a row each.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fixed = F.concat(*[_valid(k, _spans(k)) for k in KINDS[:4]])
    loose = F.concat(*[_valid(k, _spans(k)) for k in KINDS[4:]])
    found = stored(texts.select("doc_id", _with_votes(fixed).alias("fixed"), _with_votes(loose).alias("loose")), "pii-spans")
    weights = train_span_classifier(found.select(F.explode(F.concat("fixed", "loose")).alias("x")).select("x.*"))
    added = F.filter("loose", lambda x: _accepted(x, weights) & ~F.exists(
        "fixed", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return found.withColumn("added", added).select(
        "doc_id", *[F.expr(f"CAST(size(filter(fixed, x -> x.kind = {i})) AS long)").alias(f"n_{k}")
                    for i, k in enumerate(KINDS[:4])],
        F.size("added").cast("long").alias("n_other"), F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"),
        _listed(F.concat("fixed", "added")).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_personal_data(read_table(spark, base_dir, "documents"))
