"""Schemas of the jobs' input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, with rules for mapping CSV headers to its columns.

    ``aliases`` maps columns to alternative header names. ``positions`` maps columns that a file
    may omit to the row position they are derived from: ``file_no``, ``line_no`` (within a file)
    or ``row_no`` (across all files).
    """

    name: str
    schema: StructType
    aliases: Mapping[str, str] = field(default_factory=dict)
    positions: Mapping[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"


# Post engagement counters, in export column order.
COUNTER_COLUMNS = (
    "num_reactions",
    "num_comments",
    "num_shares",
    "num_likes",
    "num_loves",
    "num_wows",
    "num_hahas",
    "num_sads",
    "num_angrys",
)

# The twelve fields of a line in a post export.
POST_EXPORT_SCHEMA = _build_schema(
    status_id=TEXT,
    status_type=TEXT,
    status_published=TEXT,
    **dict.fromkeys(COUNTER_COLUMNS, INT),
)

PAGE_POSTS = TableSpec(
    "page_posts",
    StructType([*_build_schema(row_no=BIGINT), *POST_EXPORT_SCHEMA]),
    positions={"row_no": "row_no"},
)
POST_LINES = TableSpec(
    "post_lines", _build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
)
POST_EXTRACTS = TableSpec(
    "post_extracts",
    _build_schema(
        extract_name=TEXT,
        status_id=TEXT,
        status_type=TEXT,
        status_published=TEXT,
        num_reactions=INT,
        num_comments=INT,
        num_shares=INT,
    ),
)
CHAT_LINES = TableSpec(
    "chat_lines",
    _build_schema(
        line_id=BIGINT,
        received_at=TimestampNTZType(),
        sent_at=TimestampNTZType(),
        line_text=TEXT,
    ),
)
PEOPLE = TableSpec("people", _build_schema(id=TEXT, age=INT))
RELATIONS = TableSpec("relations", _build_schema(src=TEXT, dst=TEXT, relation=TEXT))
AIRLINE_ROUTES = TableSpec(
    "airline_routes",
    _build_schema(
        airline=TEXT,
        source_airport=TEXT,
        destination_airport=TEXT,
        codeshare=TEXT,
        stops=INT,
        equipment=TEXT,
    ),
)
GROCERY_PURCHASES = TableSpec(
    "grocery_purchases",
    _build_schema(
        member_number=BIGINT, purchase_date=DateType(), item_description=TEXT
    ),
    aliases={"purchase_date": "date"},
)
NEW_BASKETS = TableSpec(
    "new_baskets", _build_schema(basket_id=BIGINT, basket=ArrayType(TEXT))
)
BOOK_RATINGS = TableSpec(
    "book_ratings", _build_schema(book_id=BIGINT, user_id=BIGINT, rating=INT)
)
RATED_REVIEWS = TableSpec(
    "rated_reviews",
    _build_schema(review_id=BIGINT, review_text=TEXT, rating=TEXT),
    positions={"review_id": "row_no"},
)
MONTHLY_SALES = TableSpec(
    "monthly_sales",
    _build_schema(series_id=BIGINT, seq_no=INT, sales_month=TEXT, sales=INT),
    aliases={"sales_month": "year"},
    positions={"series_id": "file_no", "seq_no": "line_no"},
)
