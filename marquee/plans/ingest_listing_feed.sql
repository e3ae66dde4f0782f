-- The raw listing table computed independently in DuckDB SQL from the landed pages,
-- details and genre lists.  Used to test the Spark ingest.
WITH pages AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM listing_pages) WHERE rn_ = 1
), exploded AS (
    SELECT request_id, content_type, page, unnest(results) AS e, generate_subscripts(results, 1) AS position FROM pages
), entries AS (
    SELECT request_id, content_type, page, CAST(position AS INTEGER) AS position, e.id AS id, e.title AS title, e.name AS name,
           e.release_date AS release_date, e.first_air_date AS first_air_date, e.genre_ids AS genre_ids,
           e.origin_country AS origin_country, e.original_language AS original_language, e.popularity AS popularity,
           e.vote_average AS vote_average, e.vote_count AS vote_count, e.overview AS overview, e.adult AS adult
    FROM exploded
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY content_type, id ORDER BY page, position, request_id) AS rn_
                   FROM entries) WHERE rn_ = 1
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY content_type, id ORDER BY fetched_at DESC, request_id DESC) AS rn_
                   FROM title_details) WHERE rn_ = 1
), glist AS (
    SELECT CASE WHEN content_type = 'tv' THEN 1 ELSE 0 END AS prio, unnest(genres) AS g, generate_subscripts(genres, 1) AS pos
    FROM genre_lists
), dim AS (
    SELECT g.id AS genre_id, arg_max(g.name, prio * 1000000 + pos) AS name FROM glist WHERE g.id IS NOT NULL GROUP BY g.id
), ids AS (
    SELECT content_type, id, unnest(genre_ids) AS gid, generate_subscripts(genre_ids, 1) AS pos FROM firsts
), resolved AS (
    SELECT i.content_type, i.id,
           string_agg(CASE WHEN d.genre_id IS NOT NULL THEN d.name ELSE 'unknown_' || coalesce(CAST(i.gid AS VARCHAR), 'null') END,
                      ', ' ORDER BY i.pos) FILTER (WHERE (CASE WHEN d.genre_id IS NOT NULL THEN d.name ELSE 'x' END) <> '') AS names
    FROM ids i LEFT JOIN dim d ON d.genre_id = i.gid GROUP BY i.content_type, i.id
), joined AS (
    SELECT f.*, c.original_title AS d_original_title, c.original_name AS d_original_name, c.genres AS d_genres,
           c.origin_country AS d_origin_country, c.status AS d_status, c.runtime AS d_runtime,
           c.number_of_seasons AS d_seasons, c.number_of_episodes AS d_episodes, c.homepage AS d_homepage,
           c.imdb_id AS d_imdb_id, c.production_companies AS d_companies, c.production_countries AS d_countries,
           c.spoken_languages AS d_languages, r.names AS resolved_names
    FROM firsts f JOIN cur c ON c.content_type = f.content_type AND c.id = f.id
    LEFT JOIN resolved r ON r.content_type = f.content_type AND r.id = f.id
), flat AS (
    SELECT 'listing' AS source, id, content_type,
           CASE WHEN title IS NOT NULL AND title <> '' THEN title ELSE name END AS title,
           CASE WHEN d_original_title IS NOT NULL AND d_original_title <> '' THEN d_original_title ELSE d_original_name END AS original_title,
           genre_ids,
           CASE WHEN len(list_filter(list_transform(coalesce(d_genres, []), lambda x: x.name), lambda n: n IS NOT NULL AND n <> '')) > 0
                THEN array_to_string(list_filter(list_transform(d_genres, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), ', ')
                ELSE resolved_names END AS genre_names,
           original_language, popularity, vote_average, vote_count,
           CASE WHEN release_date IS NOT NULL AND release_date <> '' THEN release_date ELSE first_air_date END AS date_text,
           overview, adult,
           CASE WHEN len(coalesce(d_origin_country, [])) > 0
                THEN array_to_string(list_filter(d_origin_country, lambda n: n IS NOT NULL AND n <> ''), ', ')
                WHEN len(coalesce(origin_country, [])) > 0
                THEN array_to_string(list_filter(origin_country, lambda n: n IS NOT NULL AND n <> ''), ', ') END AS origin_country,
           d_status AS status, d_runtime AS runtime, d_seasons AS number_of_seasons, d_episodes AS number_of_episodes,
           d_original_name AS original_name, d_homepage AS homepage, d_imdb_id AS imdb_id,
           nullif(array_to_string(list_filter(list_transform(coalesce(d_companies, []), lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), ', '), '') AS production_companies,
           nullif(array_to_string(list_filter(list_transform(coalesce(d_countries, []), lambda x: x.iso_3166_1), lambda n: n IS NOT NULL AND n <> ''), ', '), '') AS production_countries,
           nullif(array_to_string(list_filter(list_transform(coalesce(d_languages, []), lambda x: x.english_name), lambda n: n IS NOT NULL AND n <> ''), ', '), '') AS spoken_languages,
           page, position, request_id
    FROM joined
), kept AS (
    SELECT * FROM flat WHERE title IS NOT NULL AND regexp_replace(title, '^\s+|\s+$', '', 'g') <> ''
)
SELECT source, id, content_type, title, original_title, genre_ids, genre_names, original_language, popularity,
       vote_average, vote_count,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS release_date,
       CAST(year(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS release_year,
       overview, adult, origin_country, status, runtime, number_of_seasons, number_of_episodes, original_name, homepage,
       imdb_id, production_companies, production_countries, spoken_languages,
       CAST(row_number() OVER (PARTITION BY content_type ORDER BY page, position, request_id) AS BIGINT) AS ingest_seq
FROM kept
