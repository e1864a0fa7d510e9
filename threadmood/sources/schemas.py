"""Schema definitions for every table that the library reads."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable columns of the given types."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


COMMENTS_SCHEMA = columns(
    id=TEXT,
    body=TEXT,
    link_id=TEXT,
    author_flair_text=TEXT,
    created_utc=LONG,
    gilded=LONG,
    score=LONG,
    retrieved_on=LONG,
)
SUBMISSIONS_SCHEMA = columns(
    id=TEXT, title=TEXT, score=LONG, created_utc=LONG, retrieved_on=LONG
)
COMMENT_BODIES_SCHEMA = columns(id=TEXT, body=TEXT)
SANITIZED_SCHEMA = columns(
    id=TEXT, parsed_text=TEXT, unigrams=TEXT, bigrams=TEXT, trigrams=TEXT
)
LABELS_SCHEMA = columns(input_id=TEXT, sentiment=TEXT)
DUMP_LINES_SCHEMA = columns(line_id=LONG, file_name=TEXT, raw_line=TEXT)
REJECTED_LINES_SCHEMA = columns(file_name=TEXT, raw_line=TEXT, reason=TEXT)
MODEL_TERMS_SCHEMA = columns(term=TEXT, pos_weight=DOUBLE, neg_weight=DOUBLE)
STATE_SHAPES_SCHEMA = columns(
    vertex_id=LONG, region=TEXT, polygon_id=LONG, lon=DOUBLE, lat=DOUBLE
)

# Comments joined to their submissions, and the two persisted stages derived from that join.
JOINED_SCHEMA = columns(
    id=TEXT,
    submission_id=TEXT,
    state=TEXT,
    time=LONG,
    gilded=LONG,
    title=TEXT,
    comment_score=LONG,
    story_score=LONG,
)
ENRICHED_SCHEMA = columns(*JOINED_SCHEMA, terms=TEXT)
CLASSIFIED_SCHEMA = columns(*JOINED_SCHEMA, pos=INT, neg=INT)
SCORED_SCHEMA = columns(*CLASSIFIED_SCHEMA, p_pos=DOUBLE, p_neg=DOUBLE)

# The union of all six reports.
COMBINED_REPORTS_SCHEMA = columns(
    report=TEXT, report_key=TEXT, n_comments=LONG, positive=DOUBLE, negative=DOUBLE
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def validate_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise a SchemaError listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: " + "; ".join(errors))
