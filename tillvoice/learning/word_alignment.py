"""Word alignment: learn the English translations of each source token from parallel sentences.

Implements IBM Model 1 with a diagonal prior (Dyer, Chahuneau and Smith, NAACL 2013), fitted by expectation
maximisation: each English word is softly aligned to source tokens by distance and translation probability.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.operators.skew import lookup_join
from tillvoice.sources.scratch import cached, materialize

EM_ITERATIONS = 4
# Longer sentence pairs are split into the same number of windows on each side to keep the cost linear.
ALIGNMENT_WINDOW_WORDS = 40
# The prior for a source token decays by this factor per position of distance.
DISTANCE_DECAY = 0.6
# Minimum alignment rate for keeping a token's top gloss and its additional glosses, respectively.
MIN_FIRST_GLOSS_RATE = 0.15
MIN_EXTRA_GLOSS_RATE = 0.5

_TOKEN_KEYS = ["lang", "token"]
_ALIGNMENT_KEYS = [*_TOKEN_KEYS, "english"]


def align_words(sentences: DataFrame) -> DataFrame:
    """Return one row per token, given rows with a unique ``pair``, ``lang`` and ``source`` and ``target`` word arrays.

    ``glosses`` lists the token's ``english`` translations, most likely first, each with its mean position ``shift``.
    """
    token_counts = (
        sentences.select("lang", F.explode_outer("source").alias("token"))
        .groupBy(*_TOKEN_KEYS)
        .count()
    )
    with cached(_build_candidates(sentences.repartition("pair"))) as candidates:
        estimates = _estimate_alignment_probabilities(
            candidates.withColumn("chance", F.lit(1.0))
        )
        for _ in range(EM_ITERATIONS - 1):
            estimates = _estimate_alignment_probabilities(
                lookup_join(
                    candidates,
                    estimates.select(*_ALIGNMENT_KEYS, "chance"),
                    _ALIGNMENT_KEYS,
                )
            )

    with_rates = lookup_join(estimates, token_counts, _TOKEN_KEYS).withColumn(
        "rate", F.round(F.col("credit") / F.col("count"), 6)
    )
    gloss = F.when(
        F.col("rate") >= MIN_FIRST_GLOSS_RATE,
        F.struct((-F.col("rate")).alias("rank"), "english", "shift"),
    )
    ranked = with_rates.groupBy(*_TOKEN_KEYS).agg(
        F.sort_array(F.collect_list(gloss)).alias("glosses")
    )
    top_glosses = F.filter(
        "glosses",
        lambda entry, index: (index == 0) | (-entry["rank"] >= MIN_EXTRA_GLOSS_RATE),
    )
    return ranked.withColumn(
        "glosses", F.transform(top_glosses, lambda entry: entry.dropFields("rank"))
    )


def _build_candidates(sentences: DataFrame) -> DataFrame:
    """Pair each English word with every source token in the same alignment window.

    Distances are measured in English words, so scripts with one token per character are treated like any other.
    """
    num_windows = F.ceil(
        F.least(F.size("source"), F.size("target")) / ALIGNMENT_WINDOW_WORDS
    )

    def slice_window(side: str) -> Column:
        start, end = (
            F.floor(F.size(side) * (F.col("stretch") + offset) / num_windows).cast(
                "int"
            )
            for offset in (0, 1)
        )
        return F.slice(side, start + 1, end - start).alias(side)

    windows = sentences.filter(num_windows > 0).withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), num_windows - 1))
    )
    tokens_per_word = F.size("source") / F.size("target")
    shift = (F.col("spot") + 0.5) * tokens_per_word - 0.5 - F.col("step")
    diagonal_prior = F.pow(
        F.lit(DISTANCE_DECAY), F.abs(shift) / F.greatest(tokens_per_word, F.lit(1))
    )
    return (
        windows.select(
            "pair", "stretch", "lang", slice_window("source"), slice_window("target")
        )
        .select("*", F.posexplode_outer("target").alias("spot", "english"))
        .select("*", F.posexplode_outer("source").alias("step", "token"))
        .select(
            "pair",
            "stretch",
            "spot",
            *_ALIGNMENT_KEYS,
            shift.alias("shift"),
            diagonal_prior.alias("nearness")
        )
    )


def _estimate_alignment_probabilities(candidates: DataFrame) -> DataFrame:
    """Run one EM step: compute each token-word pair's expected count (``credit``) and P(word | token) (``chance``).

    Window partitions are bounded: they hold either one word's candidates or at most one row per English word.
    """
    score = F.col("chance") * F.col("nearness")
    posteriors = candidates.withColumn(
        "share",
        score / F.sum(score).over(Window.partitionBy("pair", "stretch", "spot")),
    )
    mean_shift = F.round(
        F.try_divide(F.sum(F.col("share") * F.col("shift")), F.sum("share")), 3
    )
    expected_counts = posteriors.groupBy(*_ALIGNMENT_KEYS).agg(
        F.sum("share").alias("credit"), mean_shift.alias("shift")
    )
    probability = F.col("credit") / F.sum("credit").over(
        Window.partitionBy(*_TOKEN_KEYS)
    )
    return materialize(expected_counts.withColumn("chance", probability))
