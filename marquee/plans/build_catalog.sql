-- The catalog computed independently in DuckDB SQL, from the raw listing and show tables
-- (views raw_listing and raw_show; see ingest_listing_feed.sql and ingest_show_feed.sql):
-- per-source cleaning and scoring, the cross-source dedupe, language names, runtime and
-- the catalog-wide re-score.  Used to test the Spark catalog build.
WITH
l0 AS (
    SELECT * REPLACE (
        CASE WHEN regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS title,
        CASE WHEN regexp_replace(original_title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(original_title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS original_title,
        CASE WHEN regexp_replace(genre_names, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(genre_names, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS genre_names,
        CASE WHEN regexp_replace(original_language, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(original_language, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS original_language,
        CASE WHEN regexp_replace(overview, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(overview, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS overview,
        CASE WHEN regexp_replace(origin_country, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(origin_country, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS origin_country,
        CASE WHEN regexp_replace(status, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(status, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS status,
        CASE WHEN regexp_replace(imdb_id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(imdb_id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS imdb_id,
        CASE WHEN regexp_replace(content_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(content_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS content_type,
        CASE WHEN regexp_replace(original_name, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(original_name, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS original_name,
        CASE WHEN regexp_replace(homepage, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(homepage, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS homepage,
        CASE WHEN regexp_replace(production_companies, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(production_companies, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS production_companies,
        CASE WHEN regexp_replace(production_countries, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(production_countries, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS production_countries,
        CASE WHEN regexp_replace(spoken_languages, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(spoken_languages, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS spoken_languages)
    FROM raw_listing
), l1 AS (
    SELECT * REPLACE (
        CASE WHEN isnan(popularity) OR popularity < 0 THEN NULL ELSE popularity END AS popularity,
        CASE WHEN isnan(vote_average) OR vote_average < 0 OR vote_average > 10 THEN NULL ELSE vote_average END AS vote_average,
        coalesce(CASE WHEN vote_count < 0 THEN NULL ELSE vote_count END, 0) AS vote_count,
        coalesce(genre_names, 'Unknown') AS genre_names, coalesce(origin_country, 'Unknown') AS origin_country,
        coalesce(status, 'Unknown') AS status, coalesce(original_language, 'unknown') AS original_language,
        coalesce(overview, 'No overview available') AS overview)
    FROM l0 WHERE title IS NOT NULL
), lmed AS (SELECT quantile_cont(popularity, 0.5) AS mp, quantile_cont(vote_average, 0.5) AS mv FROM l1),
lclean AS (SELECT l1.* REPLACE (coalesce(popularity, mp) AS popularity, coalesce(vote_average, mv) AS vote_average) FROM l1, lmed),
s0 AS (
    SELECT * REPLACE (
        CASE WHEN regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS title,
        CASE WHEN regexp_replace(genre_names, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(genre_names, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS genre_names,
        CASE WHEN regexp_replace(original_language, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(original_language, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS original_language,
        CASE WHEN regexp_replace(overview, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(overview, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS overview,
        CASE WHEN regexp_replace(origin_country, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(origin_country, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS origin_country,
        CASE WHEN regexp_replace(status, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(status, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS status,
        CASE WHEN regexp_replace(imdb_id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(imdb_id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS imdb_id,
        CASE WHEN regexp_replace(content_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(content_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS content_type,
        CASE WHEN regexp_replace(network, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(network, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS network,
        CASE WHEN regexp_replace(web_channel, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(web_channel, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS web_channel,
        CASE WHEN regexp_replace(official_site, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') IN ('', 'nan', 'None', 'null', 'NaN') THEN NULL ELSE regexp_replace(official_site, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') END AS official_site)
    FROM raw_show
), s1 AS (
    SELECT * REPLACE (
        CASE WHEN lower(content_type) IS NULL OR lower(content_type) IN ('tv show', 'show', 'series') THEN 'tv' ELSE lower(content_type) END AS content_type,
        CASE WHEN isnan(vote_average) OR vote_average < 0 OR vote_average > 10 THEN NULL ELSE vote_average END AS vote_average,
        CASE WHEN isnan(runtime) OR runtime < 0 THEN NULL ELSE runtime END AS runtime,
        CASE WHEN isnan(average_runtime) OR average_runtime < 0 THEN NULL ELSE average_runtime END AS average_runtime,
        coalesce(genre_names, 'Unknown') AS genre_names, coalesce(origin_country, 'Unknown') AS origin_country,
        coalesce(status, 'Unknown') AS status, coalesce(original_language, 'unknown') AS original_language,
        coalesce(overview, 'No overview available') AS overview,
        coalesce(popularity, 0.0) AS popularity, coalesce(vote_count, 0) AS vote_count,
        coalesce(network, 'Unknown') AS network, coalesce(web_channel, 'Unknown') AS web_channel)
    FROM s0 WHERE title IS NOT NULL
), smed AS (SELECT quantile_cont(vote_average, 0.5) AS mv FROM s1),
sclean AS (SELECT s1.* REPLACE (coalesce(vote_average, mv) AS vote_average) FROM s1, smed),
both_clean AS (
    SELECT source, id, content_type, title, original_title, genre_names, original_language, popularity, vote_average,
           vote_count, release_date, release_year, overview, origin_country, status, runtime, CAST(NULL AS DOUBLE) AS average_runtime,
           imdb_id, ingest_seq, 'popularity' AS exposure_kind FROM lclean
    UNION ALL
    SELECT source, id, content_type, title, CAST(NULL AS VARCHAR), genre_names, original_language, popularity, vote_average,
           vote_count, release_date, release_year, overview, origin_country, status, runtime, average_runtime,
           imdb_id, ingest_seq, 'visibility' FROM sclean
), a0 AS (SELECT *, source || ':' || content_type || ':' || CAST(id AS VARCHAR) AS title_id, 2026.0 - release_year AS age0 FROM both_clean),
amed AS (SELECT source AS src, quantile_cont(age0, 0.5) AS mage FROM a0 GROUP BY source),
a1 AS (SELECT a0.*, coalesce(age0, mage) AS title_age FROM a0 JOIN amed ON src = source),
mm AS (SELECT source AS src, min(popularity) pl, max(popularity) ph, min(CAST(vote_count AS DOUBLE)) cl_, max(CAST(vote_count AS DOUBLE)) ch,
              min(vote_average) al, max(vote_average) ah, min(title_age) gl, max(title_age) gh FROM a1 GROUP BY source),
a2 AS (
    SELECT a1.*,
        CASE WHEN ph IS NULL OR ph = pl THEN 0.5 ELSE (popularity - pl) / (ph - pl) END AS pn,
        CASE WHEN ch IS NULL OR ch = cl_ THEN 0.5 ELSE (CAST(vote_count AS DOUBLE) - cl_) / (ch - cl_) END AS vn,
        CASE WHEN ah IS NULL OR ah = al THEN 0.5 ELSE (vote_average - al) / (ah - al) END AS an,
        1.0 - CASE WHEN gh IS NULL OR gh = gl THEN 0.5 ELSE (title_age - gl) / (gh - gl) END AS fr
    FROM a1 JOIN mm ON src = source
), a3 AS (
    SELECT *, CASE WHEN title_age <= 5 THEN 1 ELSE 0 END AS is_recent, 100.0 * pn AS visibility_score,
           100.0 * vn AS engagement_score, 100.0 * an AS audience_reception_score,
           100.0 * (0.4 * pn + 0.3 * vn + 0.2 * an + 0.1 * fr) AS value0
    FROM a2
), qs AS (
    SELECT source AS src, quantile_cont(visibility_score, 0.5) AS vm, quantile_cont(engagement_score, 0.5) AS em,
           quantile_cont(vote_average, 0.75) AS r75,
           quantile_cont(CASE WHEN source = 'show' THEN visibility_score ELSE popularity END, 0.25) AS e25,
           quantile_cont(value0, 0.9) AS v90
    FROM a3 GROUP BY source
), scored AS (
    SELECT a3.*,
        CASE WHEN visibility_score >= vm THEN 'High' ELSE 'Low' END || ' Visibility / ' ||
        CASE WHEN engagement_score >= em THEN 'High' ELSE 'Low' END || ' Engagement' AS marketing_segment,
        CASE WHEN vote_average >= r75 AND (CASE WHEN source = 'show' THEN visibility_score ELSE popularity END) <= e25 THEN 1 ELSE 0 END AS hidden_gem,
        CASE WHEN value0 >= v90 THEN 1 ELSE 0 END AS tentpole_content
    FROM a3 JOIN qs ON src = source
), kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, release_year, content_type
                                                ORDER BY CASE WHEN source = 'listing' THEN 0 ELSE 1 END, ingest_seq, title_id) AS rn_
                   FROM scored) WHERE rn_ = 1
), lang AS (
    SELECT k.*, lower(regexp_replace(k.original_language, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS lkey FROM kept k
), named AS (
    SELECT lang.* REPLACE (
        CASE WHEN lkey IS NULL OR lkey IN ('', 'unknown', 'xx', 'cn', 'null', 'none', 'nan') THEN 'Unknown'
             WHEN la.language IS NOT NULL THEN la.language
             ELSE array_to_string(list_transform(range(1, length(lkey) + 1), lambda i:
                     CASE WHEN i = 1 OR NOT regexp_matches(substring(lkey, i - 1, 1), '^\pL$') THEN upper(substring(lkey, i, 1))
                          ELSE substring(lkey, i, 1) END), '') END AS original_language),
        CASE WHEN coalesce(runtime, average_runtime) > 0 AND coalesce(runtime, average_runtime) <= 300
             THEN coalesce(runtime, average_runtime) END AS runtime_final
    FROM lang LEFT JOIN language_aliases la ON la.alias = lang.lkey
), cmed AS (SELECT quantile_cont(popularity, 0.5) AS mp, quantile_cont(vote_average, 0.5) AS mv FROM named),
c1 AS (SELECT named.* REPLACE (coalesce(popularity, mp) AS popularity, coalesce(vote_average, mv) AS vote_average,
                               coalesce(vote_count, 0) AS vote_count), 2026.0 - release_year AS cage0 FROM named, cmed),
cage AS (SELECT quantile_cont(cage0, 0.5) AS mage FROM c1),
c2 AS (SELECT c1.* REPLACE (coalesce(cage0, mage) AS title_age) FROM c1, cage),
cmm AS (SELECT min(popularity) pl, max(popularity) ph, min(CAST(vote_count AS DOUBLE)) cl_, max(CAST(vote_count AS DOUBLE)) ch,
               min(vote_average) al, max(vote_average) ah, min(title_age) gl, max(title_age) gh FROM c2),
c3 AS (
    SELECT c2.*,
        CASE WHEN ph IS NULL OR ph = pl THEN 0.5 ELSE (popularity - pl) / (ph - pl) END AS popularity_norm,
        CASE WHEN ch IS NULL OR ch = cl_ THEN 0.5 ELSE (CAST(vote_count AS DOUBLE) - cl_) / (ch - cl_) END AS vote_count_norm,
        CASE WHEN ah IS NULL OR ah = al THEN 0.5 ELSE (vote_average - al) / (ah - al) END AS vote_average_norm,
        1.0 - CASE WHEN gh IS NULL OR gh = gl THEN 0.5 ELSE (title_age - gl) / (gh - gl) END AS freshness_score
    FROM c2, cmm
)
SELECT title_id, source, id, content_type, title, original_title, genre_names,
       string_split(replace(genre_names, ' & ', ', '), ', ') AS genre_clean, original_language, origin_country, status,
       popularity, vote_count, vote_average, release_date, release_year, overview, runtime_final, imdb_id, ingest_seq,
       title_age, is_recent, popularity_norm, vote_count_norm, vote_average_norm, freshness_score, visibility_score,
       engagement_score, audience_reception_score,
       100.0 * (0.4 * popularity_norm + 0.3 * vote_count_norm + 0.2 * vote_average_norm + 0.1 * freshness_score) AS business_value_score,
       marketing_segment, hidden_gem, tentpole_content
FROM c3
