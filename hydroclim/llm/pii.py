"""Personal data: loose generators propose spans, boosted trees judge them, thresholds select redactions."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.llm.storage import read_documents, stored

#: Kinds in the order in which spans are listed, with the strict pattern of
#: each. A run of the pattern's first characters is entered at its start or
#: where the last match ended, and repeats give nothing back; both keep long
#: runs linear and change no match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns. Their spans may overlap each other and the strict ones.
LOOSE = {
    "email": r"(?:\G|(?<![\p{L}\p{M}\p{N}._%+-]))[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)*+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)++",
    "card": r"(?:\G|(?<![0-9]))(?:[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}(?![0-9])|[0-9]{10,}+)",
    "phone": r"\+?(?:\G|(?<![0-9]))(?:[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}
#: Characters before a candidate that count as its context.
CONTEXT = 24
#: Words before a candidate that point to its kind.
CUES = {
    "email": "e-?mails?|mail|contact|write", "ip": "ip|address|host|server",
    "card": "card|visa|credit|pay", "phone": "phone|telephone|tel|call|mobile|fax",
}
#: Matches gathered at a time.
STRETCH = 200

#: Yes-or-no features of a candidate; two more bits hold its kind.
FEATURES = ["valid", "usual_size", "free_left", "free_right", "cue", "marked"]
BITS = len(FEATURES) + 2
#: A valid, free-standing candidate of usual size after a cue word is personal data, whatever the strict patterns say.
EVIDENCE = sum(1 << FEATURES.index(name) for name in ["valid", "usual_size", "free_left", "free_right", "cue"])

ROUNDS = 40
RATE = 0.3
#: Share of accepted candidates that must be right on the documents kept for calibration.
PRECISION = 0.95


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, end, body, and the text just before and after."""
    gaps = F.split(text, pattern, -1)
    around = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("body"),
                          F.slice(gaps, F.lit(2), F.greatest(F.size(gaps) - 1, F.lit(0))).alias("next"))
    none = F.array().cast("array<struct<start: int, end: int, body: string, before: string, after: string>>")

    def step(done, item):
        start = done["at"] + F.length(item["gap"])
        end = start + F.length(item["body"])
        span = F.struct(start.alias("start"), end.alias("end"), item["body"].alias("body"),
                        F.right(item["gap"], F.lit(CONTEXT)).alias("before"), F.left(item["next"], F.lit(1)).alias("after"))
        return F.when(item["body"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def gathered(items):
        """Appending copies an array, so spans are gathered in short stretches."""
        def stretch(done, first):
            begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
            return F.concat(done, F.array(F.aggregate(F.slice(items, first, STRETCH), begin, step)))

        begin = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.aggregate(F.sequence(F.lit(1), F.size(items), F.lit(STRETCH)), begin, stretch,
                           lambda done: F.flatten(F.transform(done, lambda part: part["spans"])))

    return F.transform(F.array(around), gathered)[0]  # one element, so that the matches are found once


def digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def small_parts(body: Column) -> Column:
    """Every number of a dotted body is at most 255."""
    parts = F.transform(F.split(body, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))


def valid(kind: str, body: Column) -> Column:
    """The rule that a strict match must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return small_parts(body)
    if kind == "card":
        return F.length(digits(body)).between(13, 19) & F.call_function("luhn_check", digits(body))
    return F.length(digits(body)).between(9, 15)


def cued(kind: str, before: Column) -> Column:
    """Whether a cue stands in the context as a whole word; one that the context cuts does not count."""
    return before.rlike(rf"(?is)(?:(?<=\P{{L}})|^(?!.{{{CONTEXT}}}))(?:{CUES[kind]})(?!\p{{L}})")


def features(kind: str, span: Column) -> Column:
    """FEATURES and the kind as the bits of one number."""
    body, count = span["body"], F.length(digits(span["body"]))
    own = {
        "email": (body.rlike(r"@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+$"), body.rlike(r"\.[A-Za-z]{2,6}$"), body.rlike("[0-9]")),
        "ip": (small_parts(body), body.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), F.length(body) >= 9),
        "card": (valid("card", body), count.isin(15, 16), body.rlike(r"[\x20-]")),
        "phone": (valid("phone", body), count.between(10, 12), body.startswith("+")),
    }[kind]
    bits = [own[0], own[1], ~span["before"].rlike(r"[\p{L}0-9_.@+-]$"), ~F.coalesce(span["after"], F.lit("")).rlike(r"[\p{L}0-9_@]"),
            cued(kind, span["before"]), own[2]]
    code = F.lit(list(STRICT).index(kind) << len(FEATURES))
    for place, bit in enumerate(bits):
        code = code + F.when(bit, 1 << place).otherwise(0)
    return code


def proposed(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` stored with the strict spans of each kind and with the candidates of the loose patterns."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text.alias("_text"))
    strict, loose = [], []
    for kind in STRICT:
        possible = F.col("_text").contains("@") if kind == "email" else F.col("_text").rlike("[0-9][^\\p{L}]{0,2}[0-9]")
        if kind == "phone":  # its digits may stand further apart
            possible = possible | F.col("_text").rlike(r"\+[0-9]")
        none = F.array().cast("array<struct<start: int, end: int>>")
        spans = F.transform(F.filter(located(F.col("_text"), STRICT[kind]), lambda span: valid(kind, span["body"])),
                            lambda span: F.struct(span["start"], span["end"]))
        strict.append(F.when(possible, spans).otherwise(none).alias(kind))
        spans = F.transform(located(F.col("_text"), LOOSE[kind]), lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), features(kind, span).alias("code")))
        none = F.array().cast("array<struct<kind: string, start: int, end: int, code: int>>")
        loose.append(F.when(possible, spans).otherwise(none))
    return stored(rows.select("doc", F.struct(*strict).alias("strict"), F.concat(*loose).alias("loose")), name)


def inside(span: Column) -> Column:
    """Whether a strict span holds all of ``span``."""
    result = F.lit(False)
    for kind in STRICT:
        result = result | F.exists(F.col(f"strict.{kind}"), lambda other: (other["start"] <= span["start"]) & (span["end"] <= other["end"]))
    return result


def covered(span: Column, kinds: list[str]) -> Column:
    """Whether a strict span of one of the kinds overlaps ``span``."""
    result = F.lit(False)
    for kind in kinds:
        result = result | F.exists(F.col(f"strict.{kind}"), lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    return result


class BoostedTrees:
    """Gradient boosting of two-level trees on patterns of yes-or-no features, each pattern weighted by its count."""

    def __init__(self, patterns: np.ndarray, right: np.ndarray, wrong: np.ndarray):
        self.trees: list[tuple[int, int, int, np.ndarray]] = []
        inputs, total = self.bits(patterns), right + wrong
        self.start = float(np.log((right.sum() + 1) / (wrong.sum() + 1)))
        score = np.full(len(patterns), self.start)
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = right - total * chance, total * chance * (1 - chance)
            tree = max((self.grown(inputs, slope, curve, top) for top in range(BITS)), key=lambda grown: grown[0])[1]
            self.trees.append(tree)
            score += self.leaf_values(tree, inputs)

    @staticmethod
    def bits(patterns: np.ndarray) -> np.ndarray:
        return (patterns[:, None] >> np.arange(BITS)) & 1

    @staticmethod
    def grown(inputs, slope, curve, top):
        """Gain and tree with feature ``top`` at the root and the best feature below each side."""
        gain, lower, values = 0.0, [0, 0], np.zeros(4)
        for side in (0, 1):
            rows = inputs[:, top] == side
            best = -1.0
            for feature in range(BITS):
                sums = [(slope[rows & (inputs[:, feature] == leaf)].sum(), curve[rows & (inputs[:, feature] == leaf)].sum() + 1) for leaf in (0, 1)]
                worth = sum(s * s / c for s, c in sums)
                if worth > best:
                    best, lower[side] = worth, feature
                    values[2 * side:2 * side + 2] = [RATE * s / c for s, c in sums]
            gain += best
        return gain, (top, *lower, values)

    @staticmethod
    def leaf_values(tree, inputs: np.ndarray) -> np.ndarray:
        top, if_no, if_yes, values = tree
        side = inputs[:, top]
        return values[2 * side + np.where(side, inputs[:, if_yes], inputs[:, if_no])]

    def score(self, patterns: np.ndarray) -> np.ndarray:
        inputs = self.bits(patterns)
        return self.start + sum(self.leaf_values(tree, inputs) for tree in self.trees)


def accepted_codes(rows: DataFrame) -> list[int]:
    """Feature patterns whose candidates are redacted.

    A candidate counts as right if a strict span of its kind overlaps it or if
    it has all of EVIDENCE; patterns with all of it are always redacted. The
    trees learn from the pattern counts of four fifths of the documents; the
    others set, for each kind, the lowest score that keeps the precision.
    """
    fold = F.coalesce(F.crc32(F.col("doc.doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)).alias("fold")
    marked = F.concat(*[F.transform(F.filter("loose", lambda span: span["kind"] == kind),
                                    lambda span: F.struct(span["code"].alias("code"), (covered(span, [kind]) | (span["code"].bitwiseAND(F.lit(EVIDENCE)) == EVIDENCE)).alias("right")))
                        for kind in STRICT])
    counts = (rows.select(fold, F.inline(marked)).groupBy("fold", "code", "right").agg(F.count(F.lit(1)).alias("n")).collect())
    table = np.zeros((2, 2, 1 << BITS))
    for row in counts:
        table[int(row["fold"]), int(row["right"]), row["code"]] += row["n"]
    patterns = np.arange(1 << BITS)
    trained = table[0].sum(axis=0) > 0
    if not trained.any():
        return []
    score = BoostedTrees(patterns[trained], table[0, 1, trained], table[0, 0, trained]).score(patterns)
    accepted = [int(code) for code in patterns[patterns & EVIDENCE == EVIDENCE]]
    for kind in range(len(STRICT)):
        own = patterns[patterns >> len(FEATURES) == kind]
        own = own[np.argsort(-score[own], kind="stable")]
        right, wrong = np.cumsum(table[1, 1, own]), np.cumsum(table[1, 0, own])
        good = np.flatnonzero((right > 0) & (right >= PRECISION * (right + wrong)))
        if len(good):
            accepted += [int(code) for code in own[score[own] >= max(0.0, score[own[good[-1]]])] if table[:, :, code].any()]
    return sorted(set(accepted))


def with_spans(rows: DataFrame) -> DataFrame:
    """Add ``spans``: the strict spans and the accepted candidates, by kind and start.

    A candidate that overlaps a strict span joins it if it is valid and reaches further.
    """
    accepted = F.array(*map(F.lit, accepted_codes(rows))).cast("array<int>")
    parts = []
    for kind in STRICT:
        base = F.transform(F.col(f"strict.{kind}"), lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
        more = F.transform(F.filter("loose", lambda span: (span["kind"] == kind) & F.array_contains(accepted, span["code"])
                                    & (~covered(span, list(STRICT)) | (covered(span, [kind]) & ~inside(span) & (span["code"] % 2 == 1)))),
                           lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
        parts.append(F.array_sort(F.concat(base, more)))
    return rows.withColumn("spans", F.concat(*parts))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with the kind in brackets in place of each span; overlapping spans become one."""
    def step(done, span):
        fresh = span["start"] >= done["at"]
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            done["out"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))).otherwise(done["out"]).alias("out"))

    in_order = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
    return F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), step,
                       lambda done: F.concat(F.array_join(done["out"], ""), F.substr(text, done["at"] + 1)))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, if there, follows. Null texts stay null."""
    rows = with_spans(proposed(docs, "personal-data-redaction"))
    result = rows.withColumn("_new", F.when(F.size("spans") > 0, redacted(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text")))
    changed = {"text": F.col("_new"), "n_chars": F.coalesce(F.length("_new").cast(dict(docs.dtypes).get("n_chars", "long")), F.col("doc.n_chars") if "n_chars" in docs.columns else F.lit(None))}
    return result.select(*[changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its counts of strict spans, their digest, and all spans as kind:start:end.

    Offsets count code points; the end is exclusive. A null text is empty.
    """
    rows = with_spans(proposed(read_documents(spark, base).select("doc_id", "text"), "personal-data"))
    strict = F.concat(*[F.transform(F.col(f"strict.{kind}"), lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
                        for kind in STRICT])
    return rows.select("doc.doc_id", *[F.size(f"strict.{kind}").cast("long").alias(f"n_{kind}") for kind in STRICT],
                       F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
