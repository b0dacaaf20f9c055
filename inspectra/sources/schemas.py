"""Explicit schemas.

Identifiers such as phone, zip code and building stay text so that leading
zeros and hyphens survive; nothing is inferred from the data.
"""

from pyspark.sql import types as T

INSPECTIONS = T.StructType(
    [
        T.StructField("camis", T.LongType()),
        T.StructField("dba", T.StringType()),
        T.StructField("boro", T.StringType()),
        T.StructField("building", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("cuisine_description", T.StringType()),
        T.StructField("inspection_date", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("critical_flag", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("grade_date", T.StringType()),
        T.StructField("inspection_type", T.StringType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("record_date", T.TimestampType()),
    ]
)

INSPECTION_COLUMNS = [f.name for f in INSPECTIONS.fields]

_LATLON = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

BUSINESS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [T.StructField("alias", T.StringType()), T.StructField("title", T.StringType())]
                )
            ),
        ),
        T.StructField("review_count", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("coordinates", _LATLON),
        T.StructField("transactions", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("address1", T.StringType()),
                    T.StructField("address2", T.StringType()),
                    T.StructField("address3", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("zip_code", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("state", T.StringType()),
                    T.StructField("display_address", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField("phone", T.StringType()),
        T.StructField("display_phone", T.StringType()),
    ]
)

LISTING_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("region", T.StructType([T.StructField("center", _LATLON)])),
        T.StructField("businesses", T.ArrayType(BUSINESS)),
    ]
)

CUISINE_VOCAB = T.StructType(
    [T.StructField("cuisine", T.StringType()), T.StructField("slot", T.IntegerType())]
)

VIOLATION_CATALOG = T.StructType(
    [
        T.StructField("violation_code", T.StringType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("critical_flag", T.StringType()),
    ]
)

# Linked rows: the inspection side and the listing side of one link, in the
# column order every linked table uses.
LINKED = T.StructType(
    [
        T.StructField("phone", T.StringType()),
        T.StructField("display_phone", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("price", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("inspection_date", T.StringType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("address1", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("inspection_type", T.StringType()),
        T.StructField("cuisine_description", T.StringType()),
        T.StructField("critical_flag", T.StringType()),
        T.StructField("listing_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("boro", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

LINKED_COLUMNS = [f.name for f in LINKED.fields]

# Columns a link takes from the inspection row and from the listing.
LINKED_INSPECTION_SIDE = [
    "phone", "name", "address", "inspection_date", "violation_code", "score", "grade",
    "inspection_type", "cuisine_description", "critical_flag", "boro", "zipcode",
]
LINKED_LISTING_SIDE = [
    "display_phone", "latitude", "longitude", "price", "rating", "review_count", "address1",
    "listing_name", "city", "country", "state", "zip_code",
]
