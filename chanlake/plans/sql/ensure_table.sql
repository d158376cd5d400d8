-- An existing table keeps every row.
SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM warehouse_channels
