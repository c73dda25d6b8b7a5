"""Schemas and column length limits for the datasets that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return build_schema(**dict.fromkeys(names, STRING))


SALE = build_schema(
    username=STRING,
    sale_date=DATE,
    country=STRING,
    product=STRING,
    quantity=INT,
    unit_price=MONEY,
    total_amount=MONEY,
)
SALE_COLUMNS = tuple(SALE.names)
SALES = build_schema(build_schema(id=LONG), SALE)
SALES_LINES = build_schema(
    build_schema(line_id=LONG, source_file=STRING, delivered_at=TIMESTAMP),
    string_schema(*SALE_COLUMNS),
)

REQUEST_FIELDS = ("username", "feedback_date", "campaign_id", "comment")
EVENT_FIELDS = (*REQUEST_FIELDS, "feedback_id", "ingested_at")
EVENTS = string_schema(*EVENT_FIELDS)
REQUESTS = build_schema(request_id=LONG, received_at=TIMESTAMP, body=STRING)

MESSAGE_POSITION = build_schema(message_id=LONG, topic_partition=INT, topic_offset=LONG)
MESSAGES = build_schema(MESSAGE_POSITION, published_at=TIMESTAMP, value=BinaryType())

FEEDBACK_CONTENT = build_schema(
    username=STRING, feedback_date=DATE, campaign_id=STRING, comment=STRING
)
FEEDBACK = build_schema(
    build_schema(id=LONG),
    FEEDBACK_CONTENT,
    sentiment_score=DOUBLE,
    sentiment_label=STRING,
)
ENRICHED_FEEDBACK = build_schema(
    FEEDBACK, lang=STRING, comment_en=STRING, sentiment_method=STRING
)

MAPPING = string_schema("campaign_id", "product")
MAPPING_SUBMISSIONS = build_schema(
    build_schema(submission_id=LONG, submitted_at=TIMESTAMP), MAPPING
)

OBJECTS = build_schema(
    object_path=STRING, bucket=STRING, stored_at=TIMESTAMP, body=STRING
)
TRANSLATION_CALLS = build_schema(
    call_id=LONG,
    called_at=TIMESTAMP,
    lang=STRING,
    source_text=STRING,
    translated=STRING,
)
LANGUAGE_SAMPLES = build_schema(sample_id=LONG, lang=STRING, sample_text=STRING)
LEXICON = build_schema(token=STRING, kind=STRING, weight=DecimalType(6, 3))
QUALITY_RULES = build_schema(
    rule_id=LONG,
    suite=STRING,
    table_name=STRING,
    rule_type=STRING,
    kwargs=build_schema(
        column_name=STRING,
        min_value=DOUBLE,
        max_value=DOUBLE,
        value_set=ArrayType(STRING),
    ),
    severity=STRING,
)

# Maximum string length, in code points, for columns of the curated tables.
MAX_LENGTHS = {
    "username": 255,
    "country": 100,
    "product": 255,
    "campaign_id": 50,
    "sentiment_label": 20,
}

# The account that all walk-in customers share.
GUEST_USERNAME = "guest"
