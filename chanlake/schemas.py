"""Schemas of the channel data: the raw nested record and the flat 15-column table.

The raw record is what the platform returns for one channel plus the topic that found
it. Field names are camel case and matched case-sensitively by Spark's JSON reader, so
a record that spells ``contentdetails`` in lower case reads as if the field were absent.
"""

from __future__ import annotations

from pyspark.sql import types as T

SNIPPET = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("defaultLanguage", T.StringType()),
    ]
)

CONTENT_DETAILS = T.StructType(
    [
        T.StructField(
            "relatedPlaylists",
            T.StructType(
                [
                    T.StructField("likes", T.StringType()),
                    T.StructField("uploads", T.StringType()),
                ]
            ),
        )
    ]
)

STATISTICS = T.StructType(
    [
        T.StructField("viewCount", T.StringType()),
        T.StructField("subscriberCount", T.StringType()),
        T.StructField("hiddenSubscriberCount", T.BooleanType()),
        T.StructField("videoCount", T.StringType()),
    ]
)

# The channel record as the platform returns it (the catalog has the same shape).
CATALOG_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET),
    T.StructField("contentDetails", CONTENT_DETAILS),
    T.StructField("statistics", STATISTICS),
]

# A collected record: the catalog record tagged with the topic that found it.
RAW = T.StructType([T.StructField("query", T.StringType())] + CATALOG_FIELDS)
RAW_COLUMNS = [f.name for f in RAW.fields]
RECORD_COLUMNS = ["kind", "etag", "id", "snippet", "contentDetails", "statistics"]

# Name of the column that receives the text of a line that is not a JSON object.
CORRUPT = "_corrupt_record"
RAW_WITH_CORRUPT = T.StructType(RAW.fields + [T.StructField(CORRUPT, T.StringType())])

# The flat channel table, in its positional column order.
FLAT = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("publishedat", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("defaultlanguage", T.StringType()),
        T.StructField("likes", T.StringType()),
        T.StructField("uploads", T.StringType()),
        T.StructField("viewCount", T.StringType()),
        T.StructField("subscriberCount", T.StringType()),
        T.StructField("hiddenSubscriberCount", T.BooleanType()),
        T.StructField("videoCount", T.StringType()),
    ]
)
FLAT_COLUMNS = [f.name for f in FLAT.fields]

# Flat column name -> path in the raw record.
FLAT_PATHS = {
    "query": "query",
    "kind": "kind",
    "etag": "etag",
    "id": "id",
    "title": "snippet.title",
    "description": "snippet.description",
    "publishedat": "snippet.publishedAt",
    "country": "snippet.country",
    "defaultlanguage": "snippet.defaultLanguage",
    "likes": "contentDetails.relatedPlaylists.likes",
    "uploads": "contentDetails.relatedPlaylists.uploads",
    "viewCount": "statistics.viewCount",
    "subscriberCount": "statistics.subscriberCount",
    "hiddenSubscriberCount": "statistics.hiddenSubscriberCount",
    "videoCount": "statistics.videoCount",
}

# The merge key of the channel table: it identifies a version of a channel.
MERGE_KEY = ("kind", "etag", "id")

# Default thresholds of the eligibility rule, all strict.
MIN_SUBSCRIBERS = 1000
MIN_VIEWS = 10000
MIN_VIDEOS = 10

# Length, in code points, to which descriptions are cut before loading.
DESCRIPTION_LENGTH = 300

# Hits kept per topic: one page of search results.
HITS_PER_TOPIC = 50
