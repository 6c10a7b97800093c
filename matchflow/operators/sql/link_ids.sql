-- Numeric ids between slashes in each match's links.
SELECT DISTINCT match_id,
       TRY_CAST(nullif(regexp_extract(match_link, '/([0-9]+)/', 1), '') AS BIGINT) AS match_link_id,
       TRY_CAST(nullif(regexp_extract(series_link, '/([0-9]+)/', 1), '') AS BIGINT) AS series_link_id
FROM contests
