"""Find personal data in texts: e-mail and IP addresses, card and phone numbers, and more.

The four base kinds have exact patterns and checks and are always reported. Other strings that
may be personal (long keys, numbers in groups) are candidates on which simple labelers vote: the
shape of the string, a gazetteer of field names before it, and the punctuation around it.
Nobody labels examples by hand. Expectation-maximisation estimates from the votes alone how
reliable each labeler is and how likely each pattern of votes is personal, and those
probabilities train the final span classifier, a naive Bayes model over the string's features.

Everything runs as built-in Spark functions. Candidates are summed by votes and features before
anything reaches the driver, so what it fits the model on has a fixed number of rows.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeshop.llm.tables import as_input, staged

# Kind, pattern, and the condition that a matched string m must meet. Possessive quantifiers and
# the test that a match starts where a run of its characters does keep the search linear.
_LOCAL = "A-Za-z0-9._%+-"
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "length(regexp_replace(m, '[^0-9]+', ''))"
_LUHN = r"""exists(array(reverse(regexp_replace(m, '[^0-9]+', ''))), d ->
    aggregate(transform(sequence(1, length(d)), i -> cast(substring(d, i, 1) as int) * if(i % 2 = 0, 2, 1)),
              0L, (a, x) -> a + x div 10 + x % 10) % 10 = 0)"""
BASE_KINDS = (
    ("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rf"m rlike '^{_PART}(\\.{_PART}){{3}}$'"),
    ("card", r"[0-9](?:[\x20-]?+[0-9])++", f"if({_DIGITS} between 12 and 19, {_LUHN}, false)"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} between 9 and 15"),
)
SPAN = "struct<start:int,end:int,match:string,before:string>"

# Candidates for further kinds: long strings of letters with a digit, and grouped numbers.
KEY = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
NUMBER = r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,5}){2,4}(?![0-9])"
FIELD_NAMES = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "phone", "tel",
               "telefon", "téléphone", "teléfono", "mobile", "fax", "call", "ssn", "passport", "iban", "account", "konto", "id")
# Labelers and features as SQL over a candidate span s.
VOTES = {
    "shape": r"s.match rlike '^([0-9a-fA-F]{32,}|(AKIA|ghp_|sk-)[A-Za-z0-9_-]+|\\(?0[0-9]+\\)?[ .-].*)$'",
    "gazetteer": rf"lower(s.before) rlike '(?<!\\pL)({'|'.join(FIELD_NAMES)})[^\\pL]*$'",
    "context": r"s.before rlike '[=:][ ]?[\"\']?$'",
}
FEATURES = {
    "form": "if(s.match rlike '[A-Za-z]', 'key', 'number')",
    "length": "cast(least(length(s.match) div 8, 8) as string)",
    "digits": "cast(length(regexp_replace(s.match, '[^0-9]+', '')) * 4 div length(s.match) as string)",
    "case": "if(s.match = lower(s.match), 'lower', if(s.match = upper(s.match), 'upper', 'mixed'))",
    "quoted": r"if(s.before rlike '[\"\']$', 'yes', 'no')",
}


def pieces(items: Column) -> Column:
    """An array cut into about as many pieces as each has items.

    Growing an array or a string copies it each time. Growing only pieces keeps a text with very
    many spans from taking time in the square of their number.
    """
    def cut(a: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(a))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / size).cast("int")), lambda k: F.slice(a, k * size + 1, size))

    return F.flatten(F.transform(F.filter(F.array(items), lambda a: F.size(a) > 0), cut))


def found_spans(text: str, pattern: str) -> Column:
    """Every leftmost match in a text column, with code-point offsets and the text before it.

    Splitting at the pattern gives the stretches between the matches, and their lengths the
    offsets; only texts with a match are split.
    """
    p = F.lit(pattern)
    found = F.regexp_extract_all(text, p, F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))
    none = F.array().cast(f"array<{SPAN}>")

    def extend(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        span = F.struct(start.alias("start"), end.alias("end"), m["match"].alias("match"), F.right(m["gap"], F.lit(24)).alias("before"))
        return F.struct(F.concat(done["spans"], F.array(span)).alias("spans"), end.alias("at"))

    def next_piece(done: Column, piece: Column) -> Column:
        placed = F.aggregate(piece, F.struct(none.alias("spans"), done["at"].alias("at")), extend)
        return F.transform(F.array(placed), lambda p: F.struct(
            F.concat(done["pieces"], F.array(p["spans"])).alias("pieces"), p["at"].alias("at")))[0]

    placed = F.aggregate(pieces(pairs), F.struct(F.array().cast(f"array<array<{SPAN}>>").alias("pieces"), F.lit(0).alias("at")),
                         next_piece, lambda done: F.flatten(done["pieces"]))
    return F.when(F.regexp_like(text, p), placed).otherwise(none)


def _base_spans(documents: DataFrame) -> DataFrame:
    """Add ``_base``: the valid spans of the base kinds by start, then kind."""
    kinds = documents
    for rank, (kind, pattern, _) in enumerate(BASE_KINDS):
        kinds = kinds.withColumn(f"_{kind}", found_spans("_text", pattern))
    valid = ", ".join(
        f"transform(filter(_{kind}, s -> exists(array(s.match), m -> {check})), "
        f"s -> struct(s.start as start, {rank} as rank, '{kind}' as kind, s.end as end))"
        for rank, (kind, _, check) in enumerate(BASE_KINDS))
    return kinds.withColumn("_base", F.expr(f"sort_array(concat({valid}))")).drop(*(f"_{k[0]}" for k in BASE_KINDS))


def estimate(patterns: dict[tuple[bool, ...], int], rounds: int = 100) -> dict[tuple[bool, ...], float]:
    """The probability that a candidate with given votes is personal, by expectation-maximisation.

    Each labeler has an unknown rate of firing on personal and on other strings. The start
    assumes that labelers are more often right than wrong.
    """
    labelers = range(len(next(iter(patterns), ())))
    total = sum(patterns.values())
    prior, fires = 0.5, [(0.2, 0.8)] * len(labelers)
    chance = dict.fromkeys(patterns, 0.5)
    for _ in range(rounds):
        for votes in patterns:
            odds = [1 - prior, prior]
            for i in labelers:
                odds = [o * (fires[i][c] if votes[i] else 1 - fires[i][c]) for c, o in enumerate(odds)]
            chance[votes] = odds[1] / sum(odds)
        personal = sum(chance[v] * n for v, n in patterns.items())
        prior = (personal + 1) / (total + 2)
        fires = [
            tuple((sum((c if k else 1 - c) * n for v, n in patterns.items() if v[i] for c in [chance[v]]) + 1)
                  / ((personal if k else total - personal) + 2) for k in (0, 1))
            for i in labelers
        ]
    return chance


def train(candidates: DataFrame) -> str:
    """The final classifier as a SQL expression over a span c: its log odds of being personal.

    ``candidates`` holds one row per candidate with a column for each vote and feature.
    """
    rows = candidates.groupBy(*VOTES, *FEATURES).count().collect()
    patterns: dict[tuple[bool, ...], int] = defaultdict(int)
    for r in rows:
        patterns[tuple(r[v] for v in VOTES)] += r["count"]
    chance = estimate(dict(patterns))
    sums = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    for r in rows:
        p = chance[tuple(r[v] for v in VOTES)]
        for side, share in zip(sums, (1 - p, p)):
            side["all"] += share * r["count"]
            for f in FEATURES:
                side[f, r[f]] += share * r["count"]
    terms = [f"{log(sums[1]['all'] / sums[0]['all']):.6f}D"]
    for f in FEATURES:
        values = sorted({r[f] for r in rows})
        odds = {v: log(sums[1][f, v] / sums[1]["all"]) - log(sums[0][f, v] / sums[0]["all"]) for v in values}
        terms.append("case " + " ".join(f"when c.{f} = '{v}' then {o:.6f}D" for v, o in odds.items()) + " else 0D end" if odds else "0D")
    return " + ".join(terms)


def find_personal_data(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row's columns (or those in ``keep``) with ``base_spans`` and ``spans``, arrays of
    (start, rank, kind, end) by start, then kind.

    Offsets count code points from 0, the end is exclusive. ``spans`` holds the base spans and the
    candidates that the classifier accepts and that overlap none of them, as kinds key and number.
    A NULL text has no spans; repeated rows are kept.
    """
    rows = documents if keep is None else documents.select(text, *(c for c in keep if c != text))
    outputs = ["base_spans", "spans", *([text] if keep is not None and text not in keep else [])]
    marked = (
        _base_spans(rows.select(as_input(rows, outputs), F.coalesce(F.col(text), F.lit("")).alias("_text")))
        .withColumn("_more", F.concat(found_spans("_text", KEY), found_spans("_text", NUMBER)))
        .withColumn("_groups", F.transform(pieces(F.col("_base")), lambda g: F.struct(
            g[0]["start"].alias("start"), F.array_max(F.transform(g, lambda s: s["end"])).alias("end"), g.alias("spans"))))
    )
    described = ", ".join(f"{sql} as {name}" for name, sql in {**VOTES, **FEATURES}.items())
    # As the value of a lambda variable the groups are made once, and not again for every candidate.
    clear = """transform(array(_groups), groups -> filter(_more, s -> not exists(groups, g -> g.start < s.end and s.start < g.end
        and exists(g.spans, b -> b.start < s.end and s.start < b.end))))[0]"""
    rows = staged(
        marked.withColumn("_more", F.expr(f"transform({clear}, s -> struct(s.start as start, s.end as end, {described}))"))
        .select("_input", F.col("_base").alias("base_spans"), "_more"), "personal-data")
    odds = train(rows.select(F.explode("_more").alias("c")).select("c.*"))
    accepted = (f"transform(filter(_more, c -> {odds} > 0), "
                f"c -> struct(c.start as start, if(c.form = 'key', {len(BASE_KINDS)}, {len(BASE_KINDS) + 1}) as rank, c.form as kind, c.end as end))")
    return rows.select("_input.*", "base_spans", F.expr(f"sort_array(concat(base_spans, {accepted}))").alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first one's."""
    whole = F.col(text)

    def replace(done: Column, s: Column, part: Column, first: Column) -> Column:
        gap = F.substring(part, done["at"] - first + 1, s["start"] - done["at"])
        masked = F.concat(done["text"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.when(s["start"] < done["at"], done["text"]).otherwise(masked).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    def next_piece(done: Column, piece: Column) -> Column:
        # The piece's part of the text is cut out once, so that no span is looked up from the text's start.
        length = F.greatest(F.array_max(F.transform(piece, lambda s: s["end"])) - done["at"], F.lit(0))
        masked = F.transform(F.array(F.substring(whole, done["at"] + 1, length)), lambda part: F.aggregate(
            piece, F.struct(F.lit("").alias("text"), done["at"].alias("at")), lambda d, s: replace(d, s, part, done["at"])))
        return F.transform(masked, lambda m: F.struct(F.concat(done["parts"], F.array(m["text"])).alias("parts"), m["at"].alias("at")))[0]

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    return F.aggregate(pieces(F.col(spans)), start, next_piece, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(whole, done["at"] + 1, F.length(whole))))
