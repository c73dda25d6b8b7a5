"""A naive Bayes language classifier, stored as two tables so it scales to any number of terms and languages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.text import tokenize
from tillvoice.operators.skew import lookup_join
from tillvoice.operators.texts import TEXT_ID, apply_per_distinct_text
from tillvoice.sources.scratch import materialize

SMOOTHING = 0.1
# Store logarithms as fixed-point integers so that their sums do not depend on summation order.
LOG_SCALE = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier backed by two Parquet tables under ``location``.

    ``terms`` holds each term's ``gains``: for every language it occurs in, its log probability minus that of an unseen
    term. ``languages`` holds each language's unseen-term log probability (``floor``) and log ``prior``.
    """

    spark: SparkSession
    location: str

    def fit(self, df: DataFrame, text_col: str, label_col: str) -> "LanguageModel":
        """Train the model to predict ``label_col`` from ``text_col`` and write its tables."""
        train_df = df.select(
            F.col(label_col).alias("lang"), F.col(text_col).alias("text")
        )
        term_counts = materialize(
            _explode_terms(train_df, "text").groupBy("term", "lang").count()
        )
        gain = F.struct(
            "lang", _scaled_log(1 + F.col("count") / SMOOTHING).alias("gain")
        )
        term_counts.groupBy("term").agg(
            F.collect_list(gain).alias("gains")
        ).write.parquet(f"{self.location}/terms")

        floor = _scaled_log(
            SMOOTHING / (F.sum("count") + SMOOTHING * self._table("terms").count())
        )
        # Every text contains the start token, so a language's maximum term count equals its number of texts.
        languages = term_counts.groupBy("lang").agg(
            floor.alias("floor"), _scaled_log(F.max("count")).alias("prior")
        )
        languages.write.parquet(f"{self.location}/languages")
        return self

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the most likely language as ``predicted``, breaking ties alphabetically. An empty model yields null."""
        return apply_per_distinct_text(df, self._classify, text_col)

    def _classify(self, texts: DataFrame) -> DataFrame:
        # Use a left join: Spark underestimates the number of exploded terms and might broadcast them in an inner join.
        terms = _explode_terms(
            texts.select(TEXT_ID, "source_text"), "source_text"
        ).join(self._table("terms"), "term", "left")
        by_language = terms.select(TEXT_ID, F.posexplode_outer("gains")).groupBy(
            TEXT_ID, "col.lang"
        )
        gain_totals = by_language.agg(
            F.sum("col.gain").alias("gain"),
            F.count_if(F.col("pos") == 0).alias("known_terms"),
        )
        by_text = lookup_join(gain_totals, self._table("languages"), ["lang"]).groupBy(
            TEXT_ID
        )
        candidates = by_text.agg(
            F.sum("known_terms").alias("known_terms"),
            F.collect_list(
                F.when(F.isnotnull("lang"), F.struct("lang", "prior", "floor", "gain"))
            ).alias("languages"),
        )

        def compute_cost(language: Column) -> Column:
            log_prob = (
                language["prior"]
                + language["gain"]
                + F.col("known_terms") * language["floor"]
            )
            return F.struct((-log_prob).alias("cost"), language["lang"].alias("lang"))

        return candidates.select(
            TEXT_ID,
            F.array_min(F.transform("languages", compute_cost))["lang"].alias(
                "predicted"
            ),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}")


def _scaled_log(value: Column) -> Column:
    return F.round(LOG_SCALE * F.log(value)).cast("long")


def _explode_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each text into one row per distinct ``term``: a start token, its words and its character trigrams."""
    tokenized_df = df.withColumn(
        "words",
        F.concat(F.array(F.lit("^")), tokenize(F.coalesce(text_col, F.lit("")))),
    )
    trigrams = F.regexp_extract_all(
        F.concat(F.array_join("words", " "), F.lit(" ")), F.lit(r"(?=(.\S.))."), 1
    )
    return tokenized_df.withColumn(
        "term", F.explode(F.array_union("words", trigrams))
    ).drop("words", text_col)
