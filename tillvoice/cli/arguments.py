"""Shared CLI argument definitions and helpers that build objects from parsed arguments."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillvoice.functions.language import SUPPORTED_LANGUAGES
from tillvoice.functions.sentiment import SentimentThresholds
from tillvoice.jobs import lookups
from tillvoice.jobs.validation import DEFAULT_RUN_NAME
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.language import LanguageDetector
from tillvoice.operators.sentiment import Lexicon
from tillvoice.plans.catalog import discover_queries
from tillvoice.schemas import LEXICON

_BATCH_ARGUMENT = {
    "help": "a name for this input; a retry under the same name adds nothing twice"
}
ARGUMENTS = {
    "source": {"help": "the input file, folder or glob"},
    "target": {"help": "the table to write"},
    "quarantine": {"help": "the side table for rows that are not kept"},
    "root": {"help": "the folder of the curated tables"},
    "database": {"help": "the database of Spark's catalog that lists the tables"},
    "url": {"help": "a JDBC URL, without credentials"},
    "sales": {"help": "the sales table"},
    "feedback": {"help": "the feedback table"},
    "mapping": {"help": "the table of campaigns and their products"},
    "journal": {"help": "the table of all requests and their fate"},
    "archive": {"help": "the event archive"},
    "topic": {"help": "kafka://host:port/name, or a folder"},
    "checkpoint": {"help": "the lasting folder for the stream's progress"},
    "profiles": {"help": "the table of language profiles"},
    "translations": {"help": "the translation memory"},
    "lexicon": {"help": "the sentiment lexicon, as Parquet"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a named query; 'queries' lists them",
    },
    "folder": {"help": "the folder of <dataset>.parquet inputs"},
    "batch": _BATCH_ARGUMENT,
    "--batch": _BATCH_ARGUMENT,
    "--query": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "SQL"),
        "help": "a named query",
    },
    "--rules": {"help": "further suites, as rows of rules in Parquet"},
    "--copy-to": {
        "help": "also keep every parsed message in this JSON table, instead of showing each batch's head"
    },
    "--list-as": {
        "help": "the name under which Spark's catalog shows the result, always current"
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted cells",
    },
    "--by-line": {
        "action": "store_true",
        "help": "the archive has an event per line, as intake writes it",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '30 seconds', instead of stopping when caught up"
    },
    "--start": {
        "default": "earliest",
        "help": "where a new stream starts in a Kafka topic",
    },
    "--positive-from": {
        "type": float,
        "default": SentimentThresholds.positive,
        "help": "the least positive score",
    },
    "--negative-up-to": {
        "type": float,
        "default": SentimentThresholds.negative,
        "help": "the greatest negative score",
    },
    "--languages": {
        "nargs": "+",
        "default": SUPPORTED_LANGUAGES,
        "help": "the supported language codes",
    },
    "--run-name": {
        "default": DEFAULT_RUN_NAME,
        "help": "the name under which results are kept",
    },
    "--strict": {"action": "store_true", "help": "exit with status 1 if a suite fails"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its head"
    },
}
ENRICHER_ARGS = (
    "profiles translations lexicon --positive-from --negative-up-to --languages"
)


def build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    """Build an ``Enricher`` from the parsed arguments listed in ``ENRICHER_ARGS``."""
    translation_memory = lookups.memory_table(spark, args.translations).table.existing()
    return Enricher(
        LanguageDetector(lookups.profile_table(spark, args.profiles).existing().read()),
        translation_memory.read(),
        Lexicon(spark.read.schema(LEXICON).parquet(args.lexicon)),
        SentimentThresholds(args.positive_from, args.negative_up_to),
        args.languages,
        reread_memory=translation_memory.read,
    )
