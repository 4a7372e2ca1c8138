"""Samples a corpus so that sources, languages and topics meet target shares of its tokens.

Iterative proportional fitting rakes the token weights of (source, language, topic) cells, or of
whatever dimensions the caller names: in turn, each dimension's sums are scaled to their targets, until all hold at once. The ratio of a
cell's raked to its actual tokens is the probability with which its documents are kept. The sums
add up to a stated share of all tokens, and no cell gets more than it has: cells and groups too
small for their target stay whole, and the others make up for them. So a rare group doesn't
change how much of the corpus stays. Each document's draw is a hash of its doc_id, so a sample is
the same on every run.

Null and empty values of a dimension are one group. Tokens are words; texts without a word add
none and are kept at their cell's probability, or never where a cell has no word at all. Repeated
rows draw alike.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.llm.tables import words
from admitflow.operators.materialize import broadcast_if_small, materialize

FLATTEN = 0.8
# Groups below this share of all tokens don't limit how much is kept; they stay whole.
RARE = 0.01
ROUNDS = 32
ROUNDS_A_JOB = 4
TOLERANCE = 1e-3
SEED = 17


def flattened_targets(cells: DataFrame, dimension: str, flatten: float = FLATTEN) -> DataFrame:
    """Target shares that lift rare groups: each group's share to a power below one."""
    groups = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("share"))
    return groups.where("share > 0")


def reachable_targets(target: DataFrame, held: DataFrame, dimension: str, wanted: float) -> DataFrame:
    """Tokens wanted of each group, `wanted` in all: in proportion to its share, or all that it has
    where that is less. `held` has the dimension and the `tokens` of each group."""
    groups = materialize(target.where("share > 0").join(held.where("tokens > 0"), dimension).select(dimension, "share", "tokens"))
    scale, before = 0.0, None
    while scale != before:
        whole = F.col("share") * scale >= F.col("tokens")
        full, share = groups.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("share")))).first()
        if not share:
            return groups.select(dimension, F.col("tokens").cast("double").alias(f"wanted_{dimension}"))
        before, scale = scale, max(scale, (wanted - (full or 0)) / share)
    return groups.select(dimension, F.least(F.col("share") * scale, "tokens").alias(f"wanted_{dimension}"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS, tolerance: float = TOLERANCE, keep: float | None = None) -> DataFrame:
    """The cells with a column `mass`, whose sums over each dimension have the target shares.

    `cells` has the dimensions and `tokens`. Each target has its dimension and `share`, of any
    sum; groups without a target or a positive share get no mass. With `keep`, the masses add up
    to that share of all tokens and none exceeds its cell's tokens; without, they add up to all
    tokens and have no bound."""
    fitted = materialize(cells.withColumn("mass", F.col("tokens").cast("double")))
    total = fitted.agg(F.sum("mass")).first()[0]
    if not total:
        return fitted
    for dimension, target in targets.items():
        held = fitted.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
        if keep is None:
            present = target.where("share > 0").join(held.where("tokens > 0").select(dimension), dimension)
            whole = present.agg(F.sum("share")).first()[0] or 1.0
            wanted = present.select(dimension, (F.col("share") * total / whole).alias(f"wanted_{dimension}"))
        else:
            wanted = reachable_targets(target, held, dimension, keep * total)
        fitted = fitted.join(wanted, dimension, "left")
    fitted = materialize(fitted)
    bound = F.lit(float("inf")) if keep is None else F.col("tokens").cast("double")
    for _ in range(0, rounds, ROUNDS_A_JOB):
        for _ in range(ROUNDS_A_JOB):
            moved = F.lit(0.0)
            for dimension in targets:
                group, wanted = Window.partitionBy(dimension), F.coalesce(f"wanted_{dimension}", F.lit(0.0))
                fitted = fitted.withColumns({"held": F.sum("mass").over(group), "full": F.sum(F.when(F.col("mass") >= bound, F.col("mass")).otherwise(0.0)).over(group)})
                # To grow, a group scales its cells below the bound; to shrink, all.
                grown = F.when(F.col("mass") >= bound, 1.0).otherwise(F.try_divide(wanted - F.col("full"), F.col("held") - F.col("full")))
                factor = F.when(wanted > F.col("held"), grown).otherwise(F.try_divide(wanted, F.col("held")))
                fitted = fitted.withColumn("factor", F.coalesce(factor, F.lit(0.0)))
                fitted = fitted.withColumns({"mass": F.least(F.col("mass") * F.col("factor"), bound), f"moved_{dimension}": F.abs(F.col("factor") - 1)})
                moved = F.greatest(moved, F.col(f"moved_{dimension}"))
        fitted = materialize(fitted)
        most = fitted.where("mass > 0").agg(F.max(moved)).first()[0]
        if most is None or most < tolerance:
            break
    return fitted.select(*cells.columns, "mass")


def allowed_share(cells: DataFrame, targets: dict[str, DataFrame], rare: float = RARE) -> float:
    """The largest share of all tokens at which every group that is not rare can meet its target."""
    total, allowed = cells.agg(F.sum("tokens")).first()[0] or 0, 1.0
    for dimension, target in targets.items():
        held = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
        groups = materialize(held.join(target.where("share > 0"), dimension))
        shares = groups.agg(F.sum("share")).first()[0]
        room = F.col("tokens") * F.lit(shares or 1.0) / (F.col("share") * F.lit(float(total or 1)))
        allowed = min(allowed, groups.where(F.col("tokens") >= rare * total).agg(F.min(room)).first()[0] or 1.0)
    return allowed


def keep_probabilities(
    docs: DataFrame, dimensions: Mapping[str, Column] | None = None, targets: Mapping[str, DataFrame] | None = None, flatten: float = FLATTEN, keep: float | None = None
) -> DataFrame:
    """Per document: doc_id, its groups, tokens, probability, kept.

    `dimensions` names the groupings and gives each as a column of `docs` (source and lang, unless
    told otherwise). `targets` gives the shares wanted of a dimension's groups, a table of the
    dimension and `share`; the others' shares are flattened. About `keep` of all tokens stay, by
    default as much as the targets allow."""
    dimensions = dimensions or {"source": F.col("source"), "lang": F.col("lang")}
    names = list(dimensions)
    rows = materialize(
        docs.select("doc_id", *[F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in dimensions.items()], F.size(words(F.col("text"))).cast("long").alias("tokens"))
    )
    cells = materialize(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    wanted = {d: targets[d] if targets and d in targets else flattened_targets(cells, d, flatten) for d in names}
    raked = rake(cells, wanted, keep=allowed_share(cells, wanted) if keep is None else keep)
    ratio = raked.select(*names, F.coalesce(F.try_divide("mass", "tokens"), F.lit(0.0)).alias("ratio"))
    most = ratio.agg(F.max("ratio")).first()[0] or 1.0
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) / F.lit(float(1 << 53))
    mixed = rows.join(broadcast_if_small(ratio.select(*names, (F.col("ratio") / most).alias("probability"))), names)
    return mixed.select("doc_id", *names, "tokens", "probability", (draw < F.col("probability")).alias("kept"))
