"""Keeps or drops documents by a learned decision list over text statistics.

Sequential covering learns the list from labelled documents: a rule grows condition by condition,
each a threshold on one statistic, as long as that singles out low quality better; it is pruned
on rows held back; the rows it covers are set aside, and the next rule is learned from the rest.
The list becomes one ordered Spark conditional expression. Everything runs as DataFrame
operations; the driver sees one count per threshold, not rows.

Null and blank texts have statistics of zero. Labels that are null or belong to no document are
ignored; without usable labels the list is empty and keeps all documents.
"""

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.tables import words
from admitflow.operators.materialize import materialize

GROUP_WORDS = 3
THRESHOLDS = 16
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_COVERED = 5
MIN_PRECISION = 0.9

# What the conditions compare: statistics per word, so that long texts are judged as short ones.
FEATURES = {
    "n_words": "CAST(n_words AS DOUBLE)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: n_words; word_chars, the code points in words; n_symbols, the
    characters #*$%&|<>; n_dup_lines, lines with a word that equal an earlier line; and
    n_repeat_words, the words in three-word groups that the text holds at least twice."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"))
    hashed = F.transform("words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("group"), i.alias("at")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(hashed, F.lit(1), F.greatest(F.size("words") - (GROUP_WORDS - 1), F.lit(0)))).alias("groups"),
    )
    equal = lambda group, i: F.coalesce(group["group"] == F.get("groups", i)["group"], F.lit(False))
    repeated = F.filter("groups", lambda group, i: equal(group, i - 1) | equal(group, i + 1))
    placed = counted.withColumn("places", F.sort_array(F.transform(repeated, lambda group: group["at"])))
    covered = F.transform("places", lambda at, i: F.least(F.lit(GROUP_WORDS), F.coalesce(F.get("places", i + 1) - at, F.lit(GROUP_WORDS))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return placed.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", total.alias("n_repeat_words"))


Rule = list[str]


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Adds the threshold with the highest information gain until none helps."""
    rule: Rule = []
    while len(rule) < MAX_CONDITIONS:
        bins = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col(f))).alias("bin")) for f, cuts in thresholds.items())))
        counts = rows.select("low", bins.alias("b")).groupBy("b.feature", "b.bin").agg(F.sum("low").alias("low"), F.count("*").alias("n")).collect()
        low, n = (sum(r[k] for r in counts if r["feature"] == "n_words") for k in ("low", "n"))
        best = (0.0, "", 0)
        for feature, cuts in thresholds.items():
            own = [r for r in counts if r["feature"] == feature]
            for i, cut in enumerate(cuts):
                below = [sum(r[k] for r in own if r["bin"] <= i) for k in ("low", "n")]
                for sign, p, all_ in (("<=", *below), (">", low - below[0], n - below[1])):
                    if p and all_ < n:
                        best = max(best, (p * (log2(p / all_) - log2(low / n)), f"{feature} {sign} {cut!r}D", all_))
        if best[0] <= 1e-9:
            break
        rule.append(best[1])
        rows = rows.where(best[1])
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The start of the rule that is worth most on other rows, its precision and coverage."""
    starts = [" AND ".join(rule[: i + 1]) for i in range(len(rule))]
    sums = rows.agg(*(F.sum(F.expr(f"CASE WHEN {s} THEN {v} ELSE 0 END")) for s in starts for v in ("low", "1"))).first()
    worth = []
    for i in range(len(rule)):
        low, n = sums[2 * i] or 0, sums[2 * i + 1] or 0
        worth.append(((2 * low - n) / n if n else -1.0, n, -i))
    value, n, i = max(worth)
    return rule[: 1 - i], (value + 1) / 2, n


def learn(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Ordered rules for low quality, each a conjunction of conditions on FEATURES.

    `statistics`: rows of text_statistics. `labels`: doc_id, quality (1 good, 0 low)."""
    labelled = labels.where("quality IN (0, 1)").select("doc_id", (1 - F.col("quality")).alias("low"))
    rows = materialize(statistics.join(labelled, "doc_id").select("low", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), *(F.expr(e).alias(f) for f, e in FEATURES.items())))
    cuts = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    found = rows.where("low = 1").approxQuantile(list(FEATURES), cuts, 0.01)
    found = [sorted({*a, *b}) for a, b in zip(found, rows.approxQuantile(list(FEATURES), [0.0, *cuts], 0.01))]
    thresholds = {f: q for f, q in zip(FEATURES, found) if q}
    rules: list[Rule] = []
    while thresholds and len(rules) < MAX_RULES:
        rule = _grow(rows.where("NOT held"), thresholds)
        if not rule:
            break
        rule, precision, covered = _prune(rows.where("held"), rule)
        if precision < MIN_PRECISION or covered < MIN_COVERED:
            break
        rules.append(rule)
        rows = rows.where(f"NOT ({' AND '.join(rule)})")
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that holds drops a document."""
    named = lambda rule: " AND ".join(f"{FEATURES[c.split(' ', 1)[0]]} {c.split(' ', 1)[1]}" for c in rule)
    return F.expr("CASE " + "".join(f"WHEN {named(rule)} THEN false " for rule in rules) + "ELSE true END") if rules else F.lit(True)
