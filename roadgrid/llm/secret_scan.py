"""Secrets in texts: regular expressions behind a trigram index."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as regex
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

#: From common to rare in prose; what is missing is rarer still.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"


def literal_runs(pattern: str) -> list[tuple[str, ...]]:
    """The literal runs that a match of `pattern` must hold, for each of its alternatives."""

    def grow(runs: list[tuple[str, ...]], parts) -> list[tuple[str, ...]]:
        for kind, value in parts:
            if kind is regex.LITERAL:
                runs = [(*r[:-1], r[-1] + chr(value)) for r in runs]
            elif kind is regex.SUBPATTERN:
                runs = grow(runs, value[-1])
            elif kind is regex.BRANCH:
                runs = [r for branch in value[1] for r in grow(runs, branch)]
            elif kind is regex.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is regex.LITERAL:
                runs = runs + grow(runs, value[2])
            else:
                runs = [(*r, "") for r in runs]
        return runs

    return grow([("",)], regex_parser.parse(pattern))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigrams as an OR of ANDs that every text with a match fulfils; empty if there is none."""
    ands = {frozenset(run.lower()[i:i + 3] for run in runs for i in range(len(run) - 2)) for runs in literal_runs(pattern)}
    return sorted(ands, key=sorted) if all(ands) else []


def rarest(trigrams: frozenset[str]) -> str:
    """The trigram that prose is least likely to have."""
    return max(sorted(trigrams), key=lambda t: sum(LETTERS.find(c) if c in LETTERS else len(LETTERS) for c in t))


def has_any(text: Column, parts: list[str]) -> Column:
    """Whether `text` contains one of `parts`."""
    found = F.lit(False)
    for part in parts:
        found = found | F.contains(text, F.lit(part))
    return found


def match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's leftmost non-overlapping matches as structs (start, rank, end, kind), in characters.

    Starts follow from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("counted"),
    )
    span = "struct<start:int,rank:int,end:int,kind:string>"

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.coalesce(step["length"], F.lit(0))
        match = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(
            end.alias("at"),
            F.when(step["counted"] >= rule.least, F.concat(done["spans"], F.array(match.cast(span))))
            .otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(nothing)


def find_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add `secrets` to every row: spans (start, rank, end, kind) by start, then by the rules' order.

    Offsets count characters and ends are exclusive. Null and empty texts have
    none. All columns and rows are kept, repeated ones too.

    Rules are turned into trigram queries. The index lists the documents of
    each trigram that a query asks for; where a document's listed trigrams
    fulfil a query, the text is a candidate and the rule's expression verifies
    it. Rules without a mandatory trigram scan every text. Texts without the
    rarest trigram of any query cannot be candidates and are not shuffled.
    """
    if len(rules) > 64:
        raise ValueError("at most 64 rules in one scan")
    queries = {k: trigram_query(rule.pattern) for k, rule in enumerate(rules)}
    trigrams = sorted({t for ands in queries.values() for trigrams in ands for t in trigrams})
    anchors = sorted({rarest(trigrams) for ands in queries.values() for trigrams in ands})
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = lambda k: match_spans(text, rules[k], k)
    scanned = [spans(k) for k, ands in queries.items() if not ands]
    ordered = lambda parts: F.array_sort(F.concat(*parts, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    if not trigrams:
        return docs.withColumn("secrets", ordered(scanned))

    docs = docs.withColumn("__low", F.lower(text))
    anchored = docs.where(has_any(F.col("__low"), anchors))
    key = [F.col(id_col).alias("__id"), F.xxhash64(F.col(text_col)).alias("__text")]
    postings = anchored.select(
        *key, F.explode(F.array_compact(F.array(*[F.when(F.contains("__low", F.lit(t)), t) for t in trigrams]))).alias("trigram")
    )
    asked = docs.sparkSession.createDataFrame(
        [(t, k, n, len(ands)) for k, query in queries.items() for n, ands in enumerate(query) for t in sorted(ands)],
        "trigram string, rule int, alternative int, asked long",
    )
    candidates = (
        postings.join(asked, "trigram")
        .groupBy("__id", "__text", "rule", "alternative", "asked").agg(F.count("*").alias("n")).where("n >= asked")
        .groupBy("__id", "__text").agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("__rules"))
    )
    verified = [
        F.when(F.expr(f"getbit(__rules, {k}) = 1"), spans(k)).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
        for k, ands in queries.items() if ands
    ]
    checked = (
        anchored.join(candidates, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(F.col(text_col)) == F.col("__text")), "left")
        .withColumn("__rules", F.coalesce("__rules", F.lit(0).cast("long")))
        .withColumn("secrets", ordered(scanned + verified)).drop("__id", "__text", "__rules", "__low")
    )
    others = docs.where(~has_any(F.col("__low"), anchors)).withColumn("secrets", ordered(scanned)).drop("__low")
    return others.unionByName(checked)


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace every span of `secrets` by `mask`; spans that overlap give one mask."""
    step = lambda done, s: F.when(
        s["start"] >= done["at"],
        F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)).alias("text"),
            s["end"].alias("at"),
        ),
    ).otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
