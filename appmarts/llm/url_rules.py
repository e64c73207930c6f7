"""Mine and match association rules that map URL tokens to a verdict."""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmarts.operators.joins import broadcast_if_small, join_null_safe
from appmarts.scratch import materialize_to_table

# Long baskets are split into chunks of this many tokens; see _build_bounded_baskets.
CHUNK_TOKENS = 3

_VERDICT_MARK = "=>"


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds. Support and example counts include only correct matches."""

    min_support: float = 0.01
    min_examples: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from labelled examples (``url``, ``tokens``, ``verdict``).

    Returns ``rule_tokens``, ``verdict``, ``support``, ``confidence`` and the rule's rarest
    ``token``, which is its index key. A rule is pruned if a subset of its tokens predicts the same
    verdict with at least the same confidence. Examples are deduplicated, and those containing
    nulls are dropped.
    """
    examples = materialize_to_table(
        examples.select("url", "tokens", "verdict").dropna().distinct()
    )
    n_examples = examples.count()
    min_count = max(math.ceil(config.min_support * n_examples), config.min_examples)

    candidates = _mine_frequent_token_sets(examples, min_count, config.max_tokens)
    is_correct = F.col("label") == F.col("verdict")
    rules = materialize_to_table(
        match_rules(examples.withColumnRenamed("verdict", "label"), candidates)
        .groupBy("rule_tokens", "verdict", "token")
        .agg(
            F.count_if(is_correct).alias("right"),
            F.avg(is_correct.cast("int")).alias("confidence"),
        )
        .filter(
            (F.col("right") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
        .withColumn("support", F.col("right") / n_examples)
        .drop("right")
    )

    supersets = rules.select("rule_tokens", "verdict", "confidence").toDF(
        "tokens", "label", "reached"
    )
    redundant = match_rules(supersets, rules).filter(
        is_correct
        & (F.size("rule_tokens") < F.size("tokens"))
        & (F.col("confidence") >= F.col("reached"))
    )
    join_keys = ["rule_tokens", "verdict"]
    return rules.join(
        redundant.select("tokens", "label").toDF(*join_keys), join_keys, "left_anti"
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``tokens``.

    The rules form an inverted index: a row is compared only with rules keyed by one of its tokens.
    """
    exploded = df.withColumn("token", F.explode_outer("tokens"))
    candidates = join_null_safe(exploded, broadcast_if_small(rules), ["token"])
    return candidates.filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)


def _mine_frequent_token_sets(
    examples: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Find all token sets that occur in at least ``min_count`` examples with the same verdict.

    The result may include false positives.
    """
    occurrences = examples.select("url", "verdict", F.explode("tokens").alias("token"))
    frequent_tokens = broadcast_if_small(
        occurrences.groupBy("token").count().filter(F.col("count") >= min_count)
    )
    pruned_examples = (
        join_null_safe(occurrences, frequent_tokens, ["token"])
        .groupBy("url", "verdict")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )
    baskets = materialize_to_table(_build_bounded_baskets(pruned_examples, max_tokens))
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )

    verdict_items = F.filter("items", lambda item: item.startswith(_VERDICT_MARK))
    candidates = itemsets.select(
        F.sort_array(F.array_except("items", verdict_items)).alias("rule_tokens"),
        F.substr(F.get(verdict_items, 0), F.lit(len(_VERDICT_MARK) + 1)).alias(
            "verdict"
        ),
    ).filter(
        F.col("verdict").isNotNull() & F.size("rule_tokens").between(1, max_tokens)
    )
    candidate_tokens = candidates.withColumn("token", F.explode("rule_tokens"))
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("token")
    with_counts = join_null_safe(candidate_tokens, frequent_tokens, ["token"])
    return with_counts.groupBy("rule_tokens", "verdict").agg(rarest_token)


def _build_bounded_baskets(examples: DataFrame, max_tokens: int) -> DataFrame:
    """Build FP-growth ``items`` containing a verdict and at most ``max_tokens`` token chunks.

    FP-growth enumerates every subset of a frequent basket, which is intractable for URLs sharing
    forty tokens. A long basket is therefore expanded into one basket per combination of chunks.
    Every token set small enough for a rule appears in at least one, so none is undercounted.
    """
    n_chunks = F.greatest(
        F.ceil(F.size("tokens") / CHUNK_TOKENS).cast("int"), F.lit(max_tokens)
    )
    verdict = F.array(F.concat(F.lit(_VERDICT_MARK), "verdict"))
    baskets = examples.withColumns({"items": verdict, "chunk": F.lit(-1)})
    for n_remaining in range(max_tokens, 0, -1):
        next_chunks = F.sequence(F.col("chunk") + 1, n_chunks - n_remaining)
        chunk_tokens = F.slice(
            "tokens", F.col("chunk") * CHUNK_TOKENS + 1, CHUNK_TOKENS
        )
        baskets = baskets.withColumn("chunk", F.explode(next_chunks))
        baskets = baskets.withColumn("items", F.concat("items", chunk_tokens))
    return baskets.select("items")
