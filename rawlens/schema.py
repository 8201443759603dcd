"""Column layout of the catalogue tables the library works on."""

from pyspark.sql import types as T

# The twelve columns of a bronze catalogue row, in their canonical order.
BRONZE_COLUMNS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]

# Columns a bronze table stores as 64-bit integers; every other one is text.
BRONZE_INTEGER_COLUMNS = ["release_year"]

BRONZE_TEXT_COLUMNS = [c for c in BRONZE_COLUMNS if c not in BRONZE_INTEGER_COLUMNS]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in BRONZE_INTEGER_COLUMNS else T.StringType(), True)
        for c in BRONZE_COLUMNS
    ]
)

# Metadata of one delivered CSV file, as the landing zone records it.
DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)
