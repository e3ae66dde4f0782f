-- The raw show table computed independently in DuckDB SQL from the landed show pages.
-- Used to test the Spark ingest.
WITH pages AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM show_pages) WHERE rn_ = 1 AND status_code = 200
), ex AS (
    SELECT request_id, page, unnest(shows) AS s, generate_subscripts(shows, 1) AS position FROM pages
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY s.id ORDER BY page, position, request_id) AS rn_ FROM ex) WHERE rn_ = 1
), flat AS (
    SELECT 'show' AS source, s.id AS id, 'tv' AS content_type, s.name AS title,
           array_to_string(list_filter(s.genres, lambda g: g IS NOT NULL), ', ') AS genre_names,
           s.language AS original_language, CAST(NULL AS DOUBLE) AS popularity, s.rating.average AS vote_average,
           CAST(NULL AS BIGINT) AS vote_count,
           CASE WHEN regexp_full_match(s.premiered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.premiered, '%Y-%m-%d') AS DATE) END AS release_date,
           regexp_replace(regexp_replace(regexp_replace(s.summary, '<[^>]*>', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS overview,
           s.network.country.code AS origin_country, s.status AS status, s.runtime AS runtime,
           s.averageRuntime AS average_runtime, s.network.name AS network, s.webChannel.name AS web_channel,
           s.officialSite AS official_site, s.externals.imdb AS imdb_id, s.externals.thetvdb AS tvdb_id,
           page, position, request_id
    FROM firsts
)
SELECT source, id, content_type, title, genre_names, original_language, popularity, vote_average, vote_count,
       release_date, CAST(year(release_date) AS INTEGER) AS release_year, overview, origin_country, status, runtime,
       average_runtime, network, web_channel, official_site, imdb_id, tvdb_id,
       CAST(row_number() OVER (ORDER BY page, position, request_id) AS BIGINT) AS ingest_seq
FROM flat WHERE title IS NOT NULL AND regexp_replace(title, '^\s+|\s+$', '', 'g') <> ''
