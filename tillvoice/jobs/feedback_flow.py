"""End-to-end feedback pipeline, from intake through the topic to the enriched table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.jobs.intake import Intake
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.mapping import with_product
from tillvoice.operators.shaping import union_all
from tillvoice.sources.warehouse import streamed_feedback_table
from tillvoice.streaming.feedback import enrich_feedback, json_sink_table
from tillvoice.streaming.runner import StreamRunner


def run_feedback_flow(
    requests: DataFrame,
    intake: Intake,
    enricher: Enricher,
    mapping: DataFrame,
    root: str,
    batch_name: str,
) -> DataFrame:
    """Ingest a batch of requests, enrich the topic's available messages, and return each request's ``outcome``.

    A request is ``rejected`` by intake, ``refused`` by enrichment, or ``stored``. The enriched table, quarantined
    messages and stream checkpoint are written under ``root``. Rerunning a batch only completes unfinished work.
    """
    spark = requests.sparkSession
    enriched_path = f"{root}/enriched"
    quarantine_path = f"{root}/refused"
    intake.submit(requests, batch_name)
    enrich_feedback(
        intake.topic.stream(),
        enricher,
        enriched_path,
        quarantine_path,
        StreamRunner(f"{root}/checkpoint"),
    )

    output_columns = (
        "campaign_id",
        "feedback_date",
        "product",
        "lang",
        "sentiment_score",
        "sentiment_label",
    )
    stored_feedback = with_product(
        streamed_feedback_table(spark, enriched_path).read(), mapping
    )
    outcomes = union_all(
        [
            stored_feedback.select(
                "feedback_id", F.lit("stored").alias("outcome"), *output_columns
            ),
            json_sink_table(spark, quarantine_path)
            .read()
            .select("feedback_id", F.lit("refused").alias("outcome")),
        ]
    )
    journal = intake.journal.read_batch(batch_name).select(
        "request_id", "feedback_id", "accepted"
    )
    accepted = journal.filter("accepted")
    # Deduplicate only this batch's events, which the broker may have delivered more than once.
    batch_outcomes = outcomes.join(accepted, "feedback_id", "left_semi").dropDuplicates(
        ["feedback_id"]
    )
    published = accepted.join(batch_outcomes, "feedback_id", "left")
    rejected = journal.filter("not accepted").withColumn("outcome", F.lit("rejected"))
    return union_all([published, rejected]).select(
        "request_id", "outcome", *output_columns
    )
