-- Descriptions cut to 300 code points, and whether the original was longer.
SELECT id,
       substr(snippet.description, 1, 300) AS description,
       CASE WHEN snippet.description IS NULL THEN NULL
            ELSE length(snippet.description) > 300 END AS was_cut
FROM channel_catalog
