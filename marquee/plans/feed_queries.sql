-- Feed-level results stated independently in DuckDB SQL over the landed tables.
-- One statement per block; the line `-- name: <query>` opens each block.  Used to test the Spark jobs.
-- name: genre_dimension
WITH g AS (SELECT CASE WHEN content_type = 'tv' THEN 1 ELSE 0 END AS prio, unnest(genres) AS e,
                  generate_subscripts(genres, 1) AS pos FROM genre_lists)
SELECT e.id AS genre_id, arg_max(e.name, prio * 1000000 + pos) AS name FROM g WHERE e.id IS NOT NULL GROUP BY e.id
-- name: normalize_language
WITH pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM listing_pages) WHERE rn_ = 1),
spages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM show_pages) WHERE rn_ = 1 AND status_code = 200),
raw AS (SELECT DISTINCT v AS raw_value FROM (
    SELECT unnest(results).original_language AS v FROM pages
    UNION ALL SELECT unnest(shows).language FROM spages)),
k AS (SELECT raw_value, lower(regexp_replace(raw_value, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS lkey FROM raw)
SELECT raw_value,
       CASE WHEN lkey IS NULL OR lkey IN ('', 'unknown', 'xx', 'cn', 'null', 'none', 'nan') THEN 'Unknown'
            WHEN a.language IS NOT NULL THEN a.language
            ELSE array_to_string(list_transform(range(1, length(lkey) + 1), lambda i:
                 CASE WHEN i = 1 OR NOT regexp_matches(substring(lkey, i - 1, 1), '^\pL$') THEN upper(substring(lkey, i, 1))
                      ELSE substring(lkey, i, 1) END), '') END AS language
FROM k LEFT JOIN language_aliases a ON a.alias = k.lkey
-- name: feed_quarantine
WITH pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM listing_pages) WHERE rn_ = 1),
ex AS (SELECT request_id, content_type, page, unnest(results) AS e, generate_subscripts(results, 1) AS position FROM pages),
det AS (SELECT DISTINCT content_type, id FROM title_details),
l AS (SELECT ex.*, d.id IS NOT NULL AS has_detail,
             row_number() OVER (PARTITION BY ex.content_type, e.id ORDER BY page, position, request_id) AS rk
      FROM ex LEFT JOIN det d ON d.content_type = ex.content_type AND d.id = ex.e.id),
lr AS (SELECT 'listing' AS feed, request_id, CAST(position AS INTEGER) AS position, content_type, e.id AS id,
              CASE WHEN NOT has_detail THEN 'no_detail' WHEN rk > 1 THEN 'duplicate_key'
                   WHEN coalesce(regexp_replace(CASE WHEN e.title IS NOT NULL AND e.title <> '' THEN e.title ELSE e.name END,
                                 '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') = '' THEN 'missing_title' END AS reason
       FROM l),
spages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM show_pages) WHERE rn_ = 1 AND status_code = 200),
sx AS (SELECT request_id, page, unnest(shows) AS s, generate_subscripts(shows, 1) AS position FROM spages),
sr AS (SELECT 'show' AS feed, request_id, CAST(position AS INTEGER) AS position, 'tv' AS content_type, s.id AS id,
              CASE WHEN row_number() OVER (PARTITION BY s.id ORDER BY page, position, request_id) > 1 THEN 'duplicate_key'
                   WHEN coalesce(regexp_replace(s.name, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') = '' THEN 'missing_title' END AS reason
       FROM sx)
SELECT * FROM (SELECT * FROM lr UNION ALL SELECT * FROM sr) WHERE reason IS NOT NULL
-- name: listing_entries
WITH pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM listing_pages) WHERE rn_ = 1),
ex AS (SELECT request_id, content_type, page, fetched_at, unnest(results) AS e, generate_subscripts(results, 1) AS position FROM pages)
SELECT request_id, content_type, page, fetched_at, CAST(position AS INTEGER) AS position, e.id AS id, e.title AS title, e.name AS name,
       e.release_date AS release_date, e.first_air_date AS first_air_date, e.genre_ids AS genre_ids, e.origin_country AS origin_country,
       e.original_language AS original_language, e.popularity AS popularity, e.vote_average AS vote_average, e.vote_count AS vote_count,
       e.overview AS overview, e.adult AS adult
FROM ex
-- name: resolve_genre_ids
WITH pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM listing_pages) WHERE rn_ = 1),
ex AS (SELECT request_id, content_type, unnest(results) AS e, generate_subscripts(results, 1) AS position FROM pages),
g AS (SELECT CASE WHEN content_type = 'tv' THEN 1 ELSE 0 END AS prio, unnest(genres) AS x, generate_subscripts(genres, 1) AS pos FROM genre_lists),
dim AS (SELECT x.id AS genre_id, arg_max(x.name, prio * 1000000 + pos) AS name FROM g WHERE x.id IS NOT NULL GROUP BY x.id),
ids AS (SELECT request_id, position, unnest(e.genre_ids) AS gid, generate_subscripts(e.genre_ids, 1) AS gpos FROM ex),
names AS (SELECT i.request_id, i.position,
                 list(CASE WHEN d.genre_id IS NOT NULL THEN d.name ELSE 'unknown_' || coalesce(CAST(i.gid AS VARCHAR), 'null') END
                      ORDER BY i.gpos) AS n
          FROM ids i LEFT JOIN dim d ON d.genre_id = i.gid GROUP BY i.request_id, i.position)
SELECT ex.request_id, CAST(ex.position AS INTEGER) AS position, ex.content_type, ex.e.id AS id,
       coalesce(names.n, CAST([] AS VARCHAR[])) AS genre_names_from_ids
FROM ex LEFT JOIN names ON names.request_id = ex.request_id AND names.position = ex.position
-- name: attach_details
WITH pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn_ FROM listing_pages) WHERE rn_ = 1),
ex AS (SELECT request_id, content_type, unnest(results) AS e, generate_subscripts(results, 1) AS position FROM pages),
cur AS (SELECT * FROM (SELECT content_type, id, request_id, fetched_at,
                              row_number() OVER (PARTITION BY content_type, id ORDER BY fetched_at DESC, request_id DESC) AS rn_
                       FROM title_details) WHERE rn_ = 1)
SELECT ex.request_id, CAST(ex.position AS INTEGER) AS position, ex.content_type, ex.e.id AS id, cur.request_id AS detail_request_id,
       cur.fetched_at AS detail_fetched_at
FROM ex JOIN cur ON cur.content_type = ex.content_type AND cur.id = ex.e.id
