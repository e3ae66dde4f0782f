-- Catalog reports stated independently in DuckDB SQL over the catalog (as `titles`).
-- One statement per block; the line `-- name: <query>` opens each block.  Used to test the Spark reports.
-- name: top_genres_by_volume
SELECT CAST(row_number() OVER (ORDER BY titles DESC, genre) AS INTEGER) AS rank, genre, titles FROM (
    SELECT genre, COUNT(*) AS titles FROM (SELECT unnest(string_split(coalesce(genre_names, 'Unknown'), ', ')) AS genre FROM titles)
    GROUP BY genre) QUALIFY rank <= 10
-- name: top_value_titles
SELECT CAST(row_number() OVER (ORDER BY business_value_score DESC, title_id) AS INTEGER) AS rank, title_id, title,
       content_type, release_year, genre_names, original_language, visibility_score, engagement_score,
       audience_reception_score, business_value_score, marketing_segment
FROM titles WHERE business_value_score IS NOT NULL QUALIFY rank <= 20
-- name: yearly_top_titles
SELECT release_year, CAST(row_number() OVER (PARTITION BY release_year ORDER BY business_value_score DESC, title_id) AS INTEGER) AS rank,
       title_id, title, content_type, business_value_score
FROM titles WHERE release_year IS NOT NULL AND business_value_score IS NOT NULL QUALIFY rank <= 3
-- name: top_categories
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY titles DESC, value) AS INTEGER) AS rank, value, titles
FROM (SELECT dimension, value, COUNT(*) AS titles FROM (
        SELECT 'original_language' AS dimension, coalesce(original_language, 'Unknown') AS value FROM titles
        UNION ALL SELECT 'origin_country', coalesce(origin_country, 'Unknown') FROM titles
        UNION ALL SELECT 'source', coalesce(source, 'Unknown') FROM titles
        UNION ALL SELECT 'marketing_segment', coalesce(marketing_segment, 'Unknown') FROM titles)
      GROUP BY dimension, value) QUALIFY rank <= 10
-- name: overexposed_titles
WITH m AS (SELECT quantile_cont(visibility_score, 0.5) AS vm, quantile_cont(engagement_score, 0.5) AS em FROM titles)
SELECT CAST(row_number() OVER (ORDER BY visibility_score DESC, title_id) AS INTEGER) AS rank, title_id, title,
       visibility_score, engagement_score
FROM titles, m WHERE visibility_score >= vm AND engagement_score < em QUALIFY rank <= 10
-- name: engaging_low_value_titles
WITH c AS (SELECT * FROM titles WHERE original_title IS NOT NULL AND original_title <> ''
                                  AND engagement_score IS NOT NULL AND business_value_score IS NOT NULL),
     q AS (SELECT quantile_cont(engagement_score, 0.75) AS e75, quantile_cont(business_value_score, 0.25) AS v25 FROM c)
SELECT CAST(row_number() OVER (ORDER BY engagement_score DESC, title_id) AS INTEGER) AS rank, title_id, original_title,
       engagement_score, business_value_score
FROM c, q WHERE engagement_score >= e75 AND business_value_score <= v25 QUALIFY rank <= 10
-- name: metric_histograms
WITH v AS (
    SELECT 'popularity' AS metric, CAST(popularity AS DOUBLE) AS x FROM titles
    UNION ALL SELECT 'vote_count', CAST(vote_count AS DOUBLE) FROM titles
    UNION ALL SELECT 'vote_average', vote_average FROM titles
    UNION ALL SELECT 'runtime_final', runtime_final FROM titles
    UNION ALL SELECT 'business_value_score', business_value_score FROM titles
    UNION ALL SELECT 'audience_reception_score', audience_reception_score FROM titles),
r AS (SELECT metric, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY metric),
g AS (SELECT metric, lo, hi, (hi - lo) / 30.0 AS w, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM r)
SELECT g.metric, g.bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end, CAST(count(x) AS BIGINT) AS count
FROM g LEFT JOIN v ON v.metric = g.metric AND NOT isnan(x) AND (x >= lo + (g.bin - 1) * w OR g.bin = 1)
     AND (x < lo + g.bin * w OR g.bin = 30)
GROUP BY g.metric, g.bin, lo, w
-- name: kpi_summary
SELECT COUNT(*) AS total_titles, AVG(popularity) AS avg_popularity, AVG(vote_average) AS avg_rating,
       AVG(business_value_score) AS avg_business_value, AVG(visibility_score) AS avg_visibility,
       COUNT(*) FILTER (WHERE lower(content_type) = 'movie') AS movies,
       COUNT(*) FILTER (WHERE lower(content_type) IN ('tv', 'series')) AS series, COUNT(DISTINCT source) AS sources
FROM titles WHERE release_year IS NOT NULL
-- name: language_type_kpis
SELECT original_language, content_type, COUNT(*) AS titles, AVG(visibility_score) AS mean_visibility,
       AVG(engagement_score) AS mean_engagement, AVG(business_value_score) AS mean_business_value,
       100.0 * SUM(hidden_gem) / COUNT(*) AS pct_hidden_gems, 100.0 * SUM(tentpole_content) / COUNT(*) AS pct_tentpole
FROM titles GROUP BY original_language, content_type
-- name: performance_label
WITH m AS (SELECT quantile_cont(popularity, 0.5) AS mp FROM titles)
SELECT title_id, CASE WHEN business_value_score > 70 THEN 'High Value Content' WHEN popularity > mp THEN 'High Visibility'
                      WHEN vote_average > 7 THEN 'Quality Niche' ELSE 'Low Performance' END AS cluster_label
FROM titles, m
-- name: serving_catalog
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
c AS (
    SELECT title_id, title, genre_names, original_language,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(overview, '')), '<[^>]+>', ' ', 'g'),
               '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS overview_clean
    FROM titles),
t AS (
    SELECT c.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(c.overview_clean, k)))),
                               lambda x: x.topic) AS found,
           coalesce(list_filter(list_transform(string_split(c.genre_names, ','), lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')),
                                lambda p: p <> ''), []) AS genre_list
    FROM c, lex),
d AS (SELECT *, CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END AS detected_topics FROM t)
SELECT title_id, genre_list, overview_clean,
       lower(regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS title_key, detected_topics,
       array_to_string(detected_topics, ', ') AS detected_topics_text,
       lower(coalesce(title, '') || ' ' || array_to_string(genre_list, ' ') || ' ' || overview_clean || ' '
             || array_to_string(detected_topics, ', ') || ' ' || coalesce(original_language, '')) AS similarity_text
FROM d
-- name: tfidf_vocabulary
WITH docs AS (SELECT title_id, similarity_text FROM serving),
sw AS (SELECT list(word) AS words FROM stop_words),
tok AS (SELECT title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                     lambda w: NOT list_contains(sw.words, w)) AS t FROM docs, sw),
terms AS (SELECT title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT title_id, term, COUNT(*) AS tf FROM terms GROUP BY title_id, term),
n AS (SELECT COUNT(*) AS n_docs FROM docs),
counts AS (SELECT term, CAST(SUM(tf) AS BIGINT) AS corpus_count, CAST(COUNT(*) AS BIGINT) AS doc_freq FROM tf GROUP BY term)
SELECT term, corpus_count, doc_freq, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf
FROM counts, n ORDER BY corpus_count DESC, term LIMIT 6000
-- name: topic_frequency
SELECT CAST(row_number() OVER (ORDER BY titles DESC, topic) AS INTEGER) AS rank, topic, titles FROM (
    SELECT topic, COUNT(*) AS titles FROM (SELECT unnest(detected_topics) AS topic FROM serving) GROUP BY topic)
QUALIFY rank <= 10
-- name: title_snapshot
WITH s AS (SELECT t.*, v.detected_topics_text FROM titles t JOIN serving v USING (title_id)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY business_value_score DESC NULLS LAST, title_id) AS rn_
                        FROM s) WHERE rn_ = 1)
SELECT r.request_id, b.title_id, b.content_type, b.release_year, b.original_language,
       CASE WHEN length(b.overview) > 350 THEN substring(b.overview, 1, 350) || '...' ELSE b.overview END AS overview_short,
       b.visibility_score, b.engagement_score, b.business_value_score, b.detected_topics_text AS themes
FROM title_requests r JOIN best b ON b.title = r.title
-- name: search_titles
WITH r AS (SELECT request_id, lower(regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS q FROM title_requests)
SELECT r.request_id, t.title_id, t.title FROM r JOIN titles t ON contains(lower(t.title), r.q)
WHERE r.q IS NOT NULL AND r.q <> ''
-- name: title_rank
WITH m AS (SELECT 'popularity' AS metric, title_id, title, popularity AS v FROM titles
           UNION ALL SELECT 'vote_average', title_id, title, vote_average FROM titles
           UNION ALL SELECT 'business_value_score', title_id, title, business_value_score FROM titles),
r AS (SELECT metric, title, row_number() OVER (PARTITION BY metric ORDER BY v DESC, title_id) AS rk FROM m WHERE v IS NOT NULL),
tot AS (SELECT metric, COUNT(*) AS total FROM m WHERE v IS NOT NULL GROUP BY metric),
best AS (SELECT metric, title, min(rk) AS rk FROM r GROUP BY metric, title)
SELECT q.request_id, tot.metric, CAST(b.rk AS BIGINT) AS rank, CAST(tot.total AS BIGINT) AS total
FROM title_requests q CROSS JOIN tot LEFT JOIN best b ON b.metric = tot.metric AND b.title = q.title
-- name: facet_values
WITH j AS (SELECT t.title_id, t.content_type, t.source, t.original_language, t.title, t.origin_country, s.genre_list,
                  s.detected_topics FROM titles t JOIN serving s USING (title_id)),
v AS (SELECT 'content_type' AS facet, content_type AS value FROM j
      UNION ALL SELECT 'source', source FROM j
      UNION ALL SELECT 'original_language', original_language FROM j
      UNION ALL SELECT 'title', title FROM j
      UNION ALL SELECT 'origin_country', origin_country FROM j
      UNION ALL SELECT 'genre', unnest(genre_list) FROM j
      UNION ALL SELECT 'topic', unnest(detected_topics) FROM j),
d AS (SELECT DISTINCT facet, value FROM v
      WHERE value IS NOT NULL AND regexp_replace(value, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '')
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position, value FROM d
-- name: similar_titles
WITH docs AS (SELECT title_id, similarity_text FROM serving),
sw AS (SELECT list(word) AS words FROM stop_words),
tok AS (SELECT title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                     lambda w: NOT list_contains(sw.words, w)) AS t FROM docs, sw),
terms AS (SELECT title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT title_id, term, COUNT(*) AS tf FROM terms GROUP BY title_id, term),
n AS (SELECT COUNT(*) AS n_docs FROM docs),
counts AS (SELECT term, SUM(tf) AS corpus_count, COUNT(*) AS doc_freq FROM tf GROUP BY term),
vocab AS (SELECT term, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf FROM counts, n
          ORDER BY corpus_count DESC, term LIMIT 6000),
raw AS (SELECT tf.title_id, tf.term, tf.tf * vocab.idf AS r FROM tf JOIN vocab USING (term)),
norms AS (SELECT title_id, sqrt(sum(r * r)) AS nrm FROM raw GROUP BY title_id),
vec AS (SELECT title_id, term, r / nrm AS weight FROM raw JOIN norms USING (title_id)),
best AS (SELECT * FROM (SELECT title, title_id, row_number() OVER (PARTITION BY title ORDER BY business_value_score DESC NULLS LAST, title_id) AS rn_
                        FROM titles) WHERE rn_ = 1),
seeds AS (SELECT r.request_id, b.title_id AS seed_title_id FROM title_requests r JOIN best b ON b.title = r.title),
dots AS (SELECT s.request_id, v2.title_id, sum(v1.weight * v2.weight) AS sim
         FROM seeds s JOIN vec v1 ON v1.title_id = s.seed_title_id JOIN vec v2 ON v2.term = v1.term
         GROUP BY s.request_id, v2.title_id),
cand AS (SELECT s.request_id, s.seed_title_id, t.title_id, coalesce(round(d.sim, 12), 0.0) AS sim,
                t.business_value_score, t.vote_average, t.popularity
         FROM seeds s CROSS JOIN titles t LEFT JOIN dots d ON d.request_id = s.request_id AND d.title_id = t.title_id
         WHERE t.title_id <> s.seed_title_id)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY sim DESC, business_value_score DESC NULLS LAST,
                                           vote_average DESC NULLS LAST, popularity DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       seed_title_id, title_id, sim AS similarity_score
FROM cand QUALIFY rank <= 10
-- name: synopsis_comparables
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
sw AS (SELECT list(word) AS words FROM stop_words),
req AS (SELECT * FROM synopsis_requests
        WHERE synopsis IS NOT NULL AND regexp_replace(synopsis, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''),
q0 AS (SELECT query_id, top_n,
              CASE WHEN lower(content_type) IS NULL OR lower(content_type) = 'all' THEN 'all' ELSE lower(content_type) END AS scope,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clean
       FROM req),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex),
qs AS (SELECT *, list_distinct(CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END) AS qtopics FROM q1),
scoped AS (SELECT s.title_id, unnest(list_distinct(['all', lower(t.content_type)])) AS scope, t.business_value_score,
                  s.detected_topics_text, s.similarity_text
           FROM serving s JOIN titles t USING (title_id)),
tok AS (SELECT scope, title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                            lambda w: NOT list_contains(sw.words, w)) AS t FROM scoped, sw WHERE scope IS NOT NULL),
terms AS (SELECT scope, title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT scope, title_id, term, COUNT(*) AS tf FROM terms GROUP BY scope, title_id, term),
nd AS (SELECT scope, COUNT(*) AS n_docs FROM scoped WHERE scope IS NOT NULL GROUP BY scope),
counts AS (SELECT scope, term, SUM(tf) AS corpus_count, COUNT(*) AS doc_freq FROM tf GROUP BY scope, term),
vocab AS (SELECT c.scope, term, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf FROM counts c JOIN nd USING (scope)
          QUALIFY row_number() OVER (PARTITION BY c.scope ORDER BY corpus_count DESC, term) <= 6000),
traw AS (SELECT tf.scope, tf.title_id, tf.term, tf.tf * v.idf AS r FROM tf JOIN vocab v USING (scope, term)),
tvec AS (SELECT scope, title_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY scope, title_id)) AS weight FROM traw),
qtok AS (SELECT query_id, scope, list_filter(regexp_extract_all(clean, '[\pL\pN_]{2,}'), lambda w: NOT list_contains(sw.words, w)) AS t
         FROM qs, sw),
qterms AS (SELECT query_id, scope, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qtok),
qtf AS (SELECT query_id, scope, term, COUNT(*) AS tf FROM qterms GROUP BY query_id, scope, term),
qraw AS (SELECT q.query_id, q.scope, q.term, q.tf * v.idf AS r FROM qtf q JOIN vocab v USING (scope, term)),
qvec AS (SELECT query_id, scope, term, r / sqrt(sum(r * r) OVER (PARTITION BY query_id)) AS weight FROM qraw),
dots AS (SELECT q.query_id, t.title_id, sum(q.weight * t.weight) AS sim FROM qvec q JOIN tvec t USING (scope, term)
         GROUP BY q.query_id, t.title_id),
cand AS (SELECT qs.query_id, qs.top_n, s.title_id, s.business_value_score, round(coalesce(d.sim, 0.0), 12) AS text_similarity,
                len(list_intersect(qs.qtopics, list_distinct(coalesce(list_filter(list_transform(string_split(s.detected_topics_text, ','),
                    lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')), lambda p: p <> ''), []))))
                    / greatest(len(qs.qtopics), 1) AS topic_similarity
         FROM qs JOIN scoped s ON s.scope = qs.scope LEFT JOIN dots d ON d.query_id = qs.query_id AND d.title_id = s.title_id)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(0.8 * text_similarity + 0.2 * topic_similarity, 12) DESC,
                                         business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, text_similarity, CAST(topic_similarity AS DOUBLE) AS topic_similarity,
       round(0.8 * text_similarity + 0.2 * topic_similarity, 12) AS similarity_score, business_value_score
FROM cand QUALIFY rank <= top_n
-- name: estimate_value
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
sw AS (SELECT list(word) AS words FROM stop_words),
req AS (SELECT * FROM synopsis_requests
        WHERE synopsis IS NOT NULL AND regexp_replace(synopsis, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''),
q0 AS (SELECT query_id, top_n,
              CASE WHEN lower(content_type) IS NULL OR lower(content_type) = 'all' THEN 'all' ELSE lower(content_type) END AS scope,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clean
       FROM req),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex),
qs AS (SELECT *, list_distinct(CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END) AS qtopics FROM q1),
scoped AS (SELECT s.title_id, unnest(list_distinct(['all', lower(t.content_type)])) AS scope, t.business_value_score,
                  s.detected_topics_text, s.similarity_text
           FROM serving s JOIN titles t USING (title_id)),
tok AS (SELECT scope, title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                            lambda w: NOT list_contains(sw.words, w)) AS t FROM scoped, sw WHERE scope IS NOT NULL),
terms AS (SELECT scope, title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT scope, title_id, term, COUNT(*) AS tf FROM terms GROUP BY scope, title_id, term),
nd AS (SELECT scope, COUNT(*) AS n_docs FROM scoped WHERE scope IS NOT NULL GROUP BY scope),
counts AS (SELECT scope, term, SUM(tf) AS corpus_count, COUNT(*) AS doc_freq FROM tf GROUP BY scope, term),
vocab AS (SELECT c.scope, term, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf FROM counts c JOIN nd USING (scope)
          QUALIFY row_number() OVER (PARTITION BY c.scope ORDER BY corpus_count DESC, term) <= 6000),
traw AS (SELECT tf.scope, tf.title_id, tf.term, tf.tf * v.idf AS r FROM tf JOIN vocab v USING (scope, term)),
tvec AS (SELECT scope, title_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY scope, title_id)) AS weight FROM traw),
qtok AS (SELECT query_id, scope, list_filter(regexp_extract_all(clean, '[\pL\pN_]{2,}'), lambda w: NOT list_contains(sw.words, w)) AS t
         FROM qs, sw),
qterms AS (SELECT query_id, scope, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qtok),
qtf AS (SELECT query_id, scope, term, COUNT(*) AS tf FROM qterms GROUP BY query_id, scope, term),
qraw AS (SELECT q.query_id, q.scope, q.term, q.tf * v.idf AS r FROM qtf q JOIN vocab v USING (scope, term)),
qvec AS (SELECT query_id, scope, term, r / sqrt(sum(r * r) OVER (PARTITION BY query_id)) AS weight FROM qraw),
dots AS (SELECT q.query_id, t.title_id, sum(q.weight * t.weight) AS sim FROM qvec q JOIN tvec t USING (scope, term)
         GROUP BY q.query_id, t.title_id),
cand AS (SELECT qs.query_id, qs.top_n, s.title_id, s.business_value_score, round(coalesce(d.sim, 0.0), 12) AS text_similarity,
                len(list_intersect(qs.qtopics, list_distinct(coalesce(list_filter(list_transform(string_split(s.detected_topics_text, ','),
                    lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')), lambda p: p <> ''), []))))
                    / greatest(len(qs.qtopics), 1) AS topic_similarity
         FROM qs JOIN scoped s ON s.scope = qs.scope LEFT JOIN dots d ON d.query_id = qs.query_id AND d.title_id = s.title_id),
comps AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(0.8 * text_similarity + 0.2 * topic_similarity, 12) DESC,
                                         business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, text_similarity, CAST(topic_similarity AS DOUBLE) AS topic_similarity,
       round(0.8 * text_similarity + 0.2 * topic_similarity, 12) AS similarity_score, business_value_score
FROM cand QUALIFY rank <= top_n)
SELECT r.query_id, CAST(round_even(sum(greatest(c.similarity_score, 0.001) * c.business_value_score) FILTER (WHERE c.business_value_score IS NOT NULL AND c.similarity_score IS NOT NULL)
       / sum(greatest(c.similarity_score, 0.001)) FILTER (WHERE c.business_value_score IS NOT NULL AND c.similarity_score IS NOT NULL), 2) AS DOUBLE) AS estimated_business_value
FROM qs r LEFT JOIN comps c USING (query_id) GROUP BY r.query_id
-- name: overview_comparables
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
sw AS (SELECT list(word) AS words FROM stop_words),
req AS (SELECT * FROM synopsis_requests
        WHERE synopsis IS NOT NULL AND regexp_replace(synopsis, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''),
q0 AS (SELECT query_id, top_n,
              CASE WHEN lower(content_type) IS NULL OR lower(content_type) = 'all' THEN 'all' ELSE lower(content_type) END AS scope,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clean
       FROM req),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex),
qs AS (SELECT *, list_distinct(CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END) AS qtopics FROM q1),
scoped AS (SELECT s.title_id, unnest(list_distinct(['all', lower(t.content_type)])) AS scope, t.business_value_score,
                  s.detected_topics_text, s.overview_clean
           FROM serving s JOIN titles t USING (title_id)),
alltitles AS (SELECT 'all' AS scope, title_id, overview_clean AS similarity_text FROM serving),
tok AS (SELECT scope, title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                            lambda w: NOT list_contains(sw.words, w)) AS t FROM alltitles, sw),
terms AS (SELECT scope, title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT scope, title_id, term, COUNT(*) AS tf FROM terms GROUP BY scope, title_id, term),
nd AS (SELECT scope, COUNT(*) AS n_docs FROM alltitles GROUP BY scope),
counts AS (SELECT scope, term, SUM(tf) AS corpus_count, COUNT(*) AS doc_freq FROM tf GROUP BY scope, term),
vocab AS (SELECT c.scope, term, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf FROM counts c JOIN nd USING (scope)
          QUALIFY row_number() OVER (PARTITION BY c.scope ORDER BY corpus_count DESC, term) <= 5000),
traw AS (SELECT tf.scope, tf.title_id, tf.term, tf.tf * v.idf AS r FROM tf JOIN vocab v USING (scope, term)),
tvec AS (SELECT scope, title_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY scope, title_id)) AS weight FROM traw),
qtok AS (SELECT query_id, scope, list_filter(regexp_extract_all(clean, '[\pL\pN_]{2,}'), lambda w: NOT list_contains(sw.words, w)) AS t
         FROM qs, sw),
qterms AS (SELECT query_id, scope, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qtok),
qtf AS (SELECT query_id, scope, term, COUNT(*) AS tf FROM qterms GROUP BY query_id, scope, term),
qraw AS (SELECT q.query_id, q.scope, q.term, q.tf * v.idf AS r FROM qtf q JOIN vocab v ON v.term = q.term),
qvec AS (SELECT query_id, scope, term, r / sqrt(sum(r * r) OVER (PARTITION BY query_id)) AS weight FROM qraw),
dots AS (SELECT q.query_id, t.title_id, sum(q.weight * t.weight) AS sim FROM qvec q JOIN tvec t USING (term)
         GROUP BY q.query_id, t.title_id),
cand AS (SELECT qs.query_id, qs.top_n, s.title_id, s.business_value_score, round(coalesce(d.sim, 0.0), 12) AS text_similarity,
                len(list_intersect(qs.qtopics, list_distinct(coalesce(list_filter(list_transform(string_split(s.detected_topics_text, ','),
                    lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')), lambda p: p <> ''), []))))
                    / greatest(len(qs.qtopics), 1) AS topic_similarity
         FROM qs JOIN scoped s ON s.scope = qs.scope LEFT JOIN dots d ON d.query_id = qs.query_id AND d.title_id = s.title_id)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(0.8 * text_similarity + 0.2 * topic_similarity, 12) DESC,
                                         business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, text_similarity, CAST(topic_similarity AS DOUBLE) AS topic_similarity,
       round(0.8 * text_similarity + 0.2 * topic_similarity, 12) AS similarity_score, business_value_score
FROM cand QUALIFY rank <= 3
-- name: top_hidden_gems
SELECT CAST(row_number() OVER (ORDER BY engagement_score DESC NULLS LAST, audience_reception_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, title, content_type, release_year, genre_names, visibility_score, engagement_score, audience_reception_score,
       business_value_score, marketing_segment
FROM titles WHERE hidden_gem = 1 QUALIFY rank <= 20
-- name: top_tentpoles
SELECT CAST(row_number() OVER (ORDER BY visibility_score DESC NULLS LAST, business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, title, content_type, release_year, genre_names, popularity, vote_count, visibility_score, engagement_score,
       business_value_score
FROM titles WHERE tentpole_content = 1 QUALIFY rank <= 20
-- name: category_counts
SELECT dimension, value, COUNT(*) AS titles FROM (
    SELECT 'content_type' AS dimension, content_type AS value FROM titles
    UNION ALL SELECT 'marketing_segment', marketing_segment FROM titles
    UNION ALL SELECT 'hidden_gem', CAST(hidden_gem AS VARCHAR) FROM titles
    UNION ALL SELECT 'tentpole_content', CAST(tentpole_content AS VARCHAR) FROM titles)
GROUP BY dimension, value
-- name: top_languages_by_metric
WITH m AS (SELECT original_language, AVG(visibility_score) AS visibility_score, AVG(business_value_score) AS business_value_score
           FROM titles WHERE original_language IS NOT NULL GROUP BY original_language),
l AS (SELECT 'visibility_score' AS metric, original_language, visibility_score AS mean_value FROM m
      UNION ALL SELECT 'business_value_score', original_language, business_value_score FROM m)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY mean_value DESC, original_language) AS INTEGER) AS rank,
       original_language, mean_value
FROM l WHERE mean_value IS NOT NULL QUALIFY rank <= 10
-- name: annual_value_by_type
SELECT release_year, AVG(business_value_score) FILTER (WHERE content_type = 'movie') AS movie,
       AVG(business_value_score) FILTER (WHERE content_type = 'tv') AS tv
FROM titles WHERE release_year IS NOT NULL GROUP BY release_year
-- name: recent_vs_older
SELECT CASE WHEN is_recent = 1 THEN 'Recent' ELSE 'Older' END AS period, COUNT(*) AS titles,
       AVG(business_value_score) AS mean_business_value
FROM titles GROUP BY period
-- name: top_flagged
SELECT * FROM (
    SELECT 'hidden_gem' AS list, CAST(row_number() OVER (ORDER BY audience_reception_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
           title_id, title, audience_reception_score AS score FROM titles WHERE hidden_gem = 1 QUALIFY rank <= 10)
UNION ALL SELECT * FROM (
    SELECT 'tentpole', CAST(row_number() OVER (ORDER BY business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
           title_id, title, business_value_score FROM titles WHERE tentpole_content = 1 QUALIFY rank <= 10)
-- name: leaderboard
SELECT CAST(row_number() OVER (ORDER BY business_value_score DESC NULLS LAST, visibility_score DESC NULLS LAST,
                                vote_average DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, title, content_type, genre_names, release_year, popularity, vote_average, visibility_score, engagement_score,
       business_value_score, marketing_segment
FROM titles QUALIFY rank <= 25
-- name: underexposed_titles
WITH m AS (SELECT quantile_cont(visibility_score, 0.5) AS vm, quantile_cont(engagement_score, 0.5) AS em FROM titles)
SELECT CAST(row_number() OVER (ORDER BY engagement_score DESC, title_id) AS INTEGER) AS rank, title_id, title,
       visibility_score, engagement_score
FROM titles, m WHERE visibility_score < vm AND engagement_score >= em QUALIFY rank <= 10
-- name: top_gems_per_genre
WITH g AS (SELECT DISTINCT trim(unnest(string_split(genre_names, ','))) AS genre, title_id, title, engagement_score,
                  audience_reception_score
           FROM titles WHERE hidden_gem = 1 AND genre_names IS NOT NULL AND genre_names <> '')
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY engagement_score DESC NULLS LAST,
                                      audience_reception_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, title, engagement_score, audience_reception_score
FROM g QUALIFY rank <= 5
-- name: genre_segment_matrix
SELECT genre, marketing_segment, COUNT(*) AS titles, AVG(business_value_score) AS mean_business_value FROM (
    SELECT trim(unnest(string_split(genre_names, ','))) AS genre, marketing_segment, business_value_score FROM titles
    WHERE genre_names IS NOT NULL AND genre_names <> '')
WHERE marketing_segment IS NOT NULL GROUP BY genre, marketing_segment
-- name: browse_catalog
SELECT CAST(row_number() OVER (ORDER BY business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, title, content_type, genre_names, release_year, original_language, source, popularity, vote_average, vote_count,
       visibility_score, engagement_score, audience_reception_score, business_value_score, marketing_segment, overview
FROM titles QUALIFY rank <= 200
-- name: filter_catalog
SELECT title_id, title, content_type, original_language, release_year FROM titles
WHERE content_type = 'tv' AND original_language IN ('English', 'Korean') AND release_year BETWEEN 2010 AND 2026
-- name: fallback_business_value
WITH s AS (SELECT min(popularity) p0, max(popularity) p1, min(vote_average) a0, max(vote_average) a1,
                  min(CAST(vote_count AS DOUBLE)) c0, max(CAST(vote_count AS DOUBLE)) c1, min(visibility_score) v0,
                  max(visibility_score) v1, min(engagement_score) e0, max(engagement_score) e1,
                  min(audience_reception_score) r0, max(audience_reception_score) r1 FROM titles),
n AS (SELECT title_id,
        CASE WHEN p0 IS NULL THEN NULL WHEN p0 = p1 THEN 50.0 ELSE 100.0 * (popularity - p0) / (p1 - p0) END AS p,
        CASE WHEN a0 IS NULL THEN NULL WHEN a0 = a1 THEN 50.0 ELSE 100.0 * (vote_average - a0) / (a1 - a0) END AS a,
        CASE WHEN c0 IS NULL THEN NULL WHEN c0 = c1 THEN 50.0 ELSE 100.0 * (CAST(vote_count AS DOUBLE) - c0) / (c1 - c0) END AS c,
        CASE WHEN v0 IS NULL THEN NULL WHEN v0 = v1 THEN 50.0 ELSE 100.0 * (visibility_score - v0) / (v1 - v0) END AS v,
        CASE WHEN e0 IS NULL THEN NULL WHEN e0 = e1 THEN 50.0 ELSE 100.0 * (engagement_score - e0) / (e1 - e0) END AS e,
        CASE WHEN r0 IS NULL THEN NULL WHEN r0 = r1 THEN 50.0 ELSE 100.0 * (audience_reception_score - r0) / (r1 - r0) END AS r
      FROM titles, s),
m AS (SELECT *, list_avg(list_filter([p, a, c, v, e, r], lambda x: x IS NOT NULL)) AS mu FROM n)
SELECT title_id, CASE WHEN mu IS NULL THEN NULL ELSE round_even(0.25 * coalesce(p, mu) + 0.20 * coalesce(a, mu) + 0.15 * coalesce(c, mu)
       + 0.15 * coalesce(v, mu) + 0.10 * coalesce(e, mu) + 0.15 * coalesce(r, mu), 2) END AS fallback_business_value
FROM m
-- name: top_by_metric
WITH l AS (SELECT 'popularity' AS metric, title_id, title, CAST(popularity AS DOUBLE) AS value FROM titles
           UNION ALL SELECT 'visibility_score', title_id, title, visibility_score FROM titles
           UNION ALL SELECT 'engagement_score', title_id, title, engagement_score FROM titles
           UNION ALL SELECT 'audience_reception_score', title_id, title, audience_reception_score FROM titles
           UNION ALL SELECT 'business_value_score', title_id, title, business_value_score FROM titles)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, title_id) AS INTEGER) AS rank, title_id, title, value
FROM l WHERE value IS NOT NULL AND title IS NOT NULL QUALIFY rank <= 10
-- name: top_genres_by_metric
WITH g AS (SELECT unnest(string_split(coalesce(genre_names, 'Unknown'), ', ')) AS genre, visibility_score, engagement_score,
                  business_value_score, audience_reception_score FROM titles),
m AS (SELECT genre, AVG(visibility_score) AS v, AVG(engagement_score) AS e, AVG(business_value_score) AS b,
             AVG(audience_reception_score) AS r FROM g GROUP BY genre),
l AS (SELECT 'visibility_score' AS metric, genre, v AS mean_value FROM m UNION ALL SELECT 'engagement_score', genre, e FROM m
      UNION ALL SELECT 'business_value_score', genre, b FROM m UNION ALL SELECT 'audience_reception_score', genre, r FROM m)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY mean_value DESC, genre) AS INTEGER) AS rank, genre, mean_value
FROM l WHERE mean_value IS NOT NULL QUALIFY rank <= 10
-- name: movie_vs_tv
SELECT content_type, COUNT(*) AS titles, AVG(popularity) AS mean_popularity, AVG(engagement_score) AS mean_engagement,
       AVG(business_value_score) AS mean_business_value
FROM titles WHERE content_type IS NOT NULL GROUP BY content_type
-- name: annual_trends
SELECT release_year, COUNT(*) AS titles, AVG(visibility_score) AS mean_visibility, AVG(engagement_score) AS mean_engagement,
       AVG(business_value_score) AS mean_business_value
FROM titles WHERE release_year IS NOT NULL GROUP BY release_year
-- name: value_by_source
SELECT source, COUNT(*) AS titles, AVG(business_value_score) AS mean_business_value FROM titles WHERE source IS NOT NULL GROUP BY source
-- name: genre_year_trends
SELECT genre, release_year, COUNT(*) AS titles, AVG(business_value_score) AS mean_business_value FROM (
    SELECT trim(unnest(string_split(genre_names, ','))) AS genre, release_year, business_value_score FROM titles
    WHERE genre_names IS NOT NULL AND genre_names <> '')
WHERE release_year IS NOT NULL GROUP BY genre, release_year
-- name: label_score_summary
WITH m AS (SELECT quantile_cont(popularity, 0.5) AS mp FROM titles),
l AS (SELECT t.*, CASE WHEN business_value_score > 70 THEN 'High Value Content' WHEN popularity > mp THEN 'High Visibility'
                       WHEN vote_average > 7 THEN 'Quality Niche' ELSE 'Low Performance' END AS cluster_label FROM titles t, m)
SELECT cluster_label, COUNT(*) AS titles, AVG(business_value_score) AS mean_business_value, AVG(visibility_score) AS mean_visibility,
       AVG(engagement_score) AS mean_engagement
FROM l GROUP BY cluster_label
-- name: filter_by_topics
SELECT 'any' AS mode, title_id FROM serving WHERE list_has_any(detected_topics, ['crime', 'technology'])
UNION ALL SELECT 'all', title_id FROM serving WHERE list_has_all(detected_topics, ['crime', 'technology'])
-- name: correlation_matrix
WITH v AS (SELECT CAST(popularity AS DOUBLE) AS popularity, vote_average, CAST(vote_count AS DOUBLE) AS vote_count, visibility_score,
                  engagement_score, audience_reception_score, business_value_score, CAST(release_year AS DOUBLE) AS release_year
           FROM titles),
l AS (SELECT unnest(['popularity', 'vote_average', 'vote_count', 'visibility_score', 'engagement_score',
                     'audience_reception_score', 'business_value_score', 'release_year']) AS m),
p AS (SELECT a.m AS measure_a, b.m AS measure_b FROM l a, l b),
x AS (SELECT p.measure_a, p.measure_b,
             CASE p.measure_a WHEN 'popularity' THEN v.popularity WHEN 'vote_average' THEN v.vote_average WHEN 'vote_count' THEN v.vote_count
                  WHEN 'visibility_score' THEN v.visibility_score WHEN 'engagement_score' THEN v.engagement_score
                  WHEN 'audience_reception_score' THEN v.audience_reception_score WHEN 'business_value_score' THEN v.business_value_score
                  ELSE v.release_year END AS xa,
             CASE p.measure_b WHEN 'popularity' THEN v.popularity WHEN 'vote_average' THEN v.vote_average WHEN 'vote_count' THEN v.vote_count
                  WHEN 'visibility_score' THEN v.visibility_score WHEN 'engagement_score' THEN v.engagement_score
                  WHEN 'audience_reception_score' THEN v.audience_reception_score WHEN 'business_value_score' THEN v.business_value_score
                  ELSE v.release_year END AS xb
      FROM p, v)
SELECT measure_a, measure_b,
       CASE WHEN regr_count(xb, xa) >= 2 AND var_pop(xa) FILTER (WHERE xb IS NOT NULL) > 0 AND var_pop(xb) FILTER (WHERE xa IS NOT NULL) > 0
            THEN CASE WHEN measure_a = measure_b THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(xb, xa))) END END AS correlation
FROM x GROUP BY measure_a, measure_b
-- name: export_filtered_catalog
SELECT * EXCLUDE (genre_clean) FROM titles WHERE content_type IN ('movie') AND release_year BETWEEN 2000 AND 2026
-- name: catalog_csv_roundtrip
SELECT * EXCLUDE (genre_clean) FROM titles
-- name: synopsis_topics
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
q0 AS (SELECT query_id,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS synopsis_clean
       FROM synopsis_requests),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.synopsis_clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex)
SELECT query_id, synopsis_clean, CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END AS detected_topics FROM q1
-- name: active_topics
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
f AS (SELECT t.title_id, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws,
                 lambda k: contains(lower(coalesce(t.overview, '')), k)))), lambda x: replace(x.topic, '_', ' ')) AS flagged
      FROM titles t, lex),
nm AS (SELECT title_id, list_sort(list_distinct(list_transform(flagged, lambda v: array_to_string(list_transform(range(1, length(v) + 1),
           lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(v, i - 1, 1), '^\pL$') THEN upper(substring(v, i, 1))
                          ELSE lower(substring(v, i, 1)) END), '')))) AS names
       FROM f)
SELECT nm.title_id, CASE WHEN len(names) > 0 THEN names ELSE s.detected_topics END AS active_topics
FROM nm JOIN serving s USING (title_id)
-- name: topic_overlap
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
q0 AS (SELECT query_id,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clean
       FROM synopsis_requests),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex),
q AS (SELECT query_id, list_distinct(CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END) AS qt FROM q1),
g AS (SELECT detected_topics_text AS topics_text, COUNT(*) AS titles,
             list_distinct(coalesce(list_filter(list_transform(string_split(detected_topics_text, ','),
                 lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')), lambda p: p <> ''), [])) AS ts
      FROM serving GROUP BY detected_topics_text),
o AS (SELECT q.query_id, g.topics_text, len(list_intersect(q.qt, g.ts)) / greatest(len(q.qt), 1) AS overlap, g.titles FROM q, g)
SELECT query_id, topics_text, CAST(overlap AS DOUBLE) AS overlap, titles FROM o WHERE overlap > 0
-- name: mean_comparable_value
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
sw AS (SELECT list(word) AS words FROM stop_words),
req AS (SELECT * FROM synopsis_requests
        WHERE synopsis IS NOT NULL AND regexp_replace(synopsis, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''),
q0 AS (SELECT query_id, top_n,
              CASE WHEN lower(content_type) IS NULL OR lower(content_type) = 'all' THEN 'all' ELSE lower(content_type) END AS scope,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clean
       FROM req),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex),
qs AS (SELECT *, list_distinct(CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END) AS qtopics FROM q1),
scoped AS (SELECT s.title_id, unnest(list_distinct(['all', lower(t.content_type)])) AS scope, t.business_value_score,
                  s.detected_topics_text, s.overview_clean
           FROM serving s JOIN titles t USING (title_id)),
alltitles AS (SELECT 'all' AS scope, title_id, overview_clean AS similarity_text FROM serving),
tok AS (SELECT scope, title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                            lambda w: NOT list_contains(sw.words, w)) AS t FROM alltitles, sw),
terms AS (SELECT scope, title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT scope, title_id, term, COUNT(*) AS tf FROM terms GROUP BY scope, title_id, term),
nd AS (SELECT scope, COUNT(*) AS n_docs FROM alltitles GROUP BY scope),
counts AS (SELECT scope, term, SUM(tf) AS corpus_count, COUNT(*) AS doc_freq FROM tf GROUP BY scope, term),
vocab AS (SELECT c.scope, term, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf FROM counts c JOIN nd USING (scope)
          QUALIFY row_number() OVER (PARTITION BY c.scope ORDER BY corpus_count DESC, term) <= 5000),
traw AS (SELECT tf.scope, tf.title_id, tf.term, tf.tf * v.idf AS r FROM tf JOIN vocab v USING (scope, term)),
tvec AS (SELECT scope, title_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY scope, title_id)) AS weight FROM traw),
qtok AS (SELECT query_id, scope, list_filter(regexp_extract_all(clean, '[\pL\pN_]{2,}'), lambda w: NOT list_contains(sw.words, w)) AS t
         FROM qs, sw),
qterms AS (SELECT query_id, scope, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qtok),
qtf AS (SELECT query_id, scope, term, COUNT(*) AS tf FROM qterms GROUP BY query_id, scope, term),
qraw AS (SELECT q.query_id, q.scope, q.term, q.tf * v.idf AS r FROM qtf q JOIN vocab v ON v.term = q.term),
qvec AS (SELECT query_id, scope, term, r / sqrt(sum(r * r) OVER (PARTITION BY query_id)) AS weight FROM qraw),
dots AS (SELECT q.query_id, t.title_id, sum(q.weight * t.weight) AS sim FROM qvec q JOIN tvec t USING (term)
         GROUP BY q.query_id, t.title_id),
cand AS (SELECT qs.query_id, qs.top_n, s.title_id, s.business_value_score, round(coalesce(d.sim, 0.0), 12) AS text_similarity,
                len(list_intersect(qs.qtopics, list_distinct(coalesce(list_filter(list_transform(string_split(s.detected_topics_text, ','),
                    lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')), lambda p: p <> ''), []))))
                    / greatest(len(qs.qtopics), 1) AS topic_similarity
         FROM qs JOIN scoped s ON s.scope = qs.scope LEFT JOIN dots d ON d.query_id = qs.query_id AND d.title_id = s.title_id),
comps AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(0.8 * text_similarity + 0.2 * topic_similarity, 12) DESC,
                                         business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, text_similarity, CAST(topic_similarity AS DOUBLE) AS topic_similarity,
       round(0.8 * text_similarity + 0.2 * topic_similarity, 12) AS similarity_score, business_value_score
FROM cand QUALIFY rank <= 3)
SELECT query_id, AVG(business_value_score) AS mean_business_value,
       CASE WHEN AVG(business_value_score) IS NULL THEN NULL WHEN AVG(business_value_score) >= 70 THEN 'High'
            WHEN AVG(business_value_score) >= 45 THEN 'Medium' ELSE 'Lower' END AS band
FROM comps GROUP BY query_id
-- name: synopsis_report
WITH lex AS (
    SELECT list({'topic': topic, 'kws': kws} ORDER BY topic_order, topic) AS topics FROM (
        SELECT topic, min(topic_order) AS topic_order, list(DISTINCT lower(keyword)) AS kws FROM topic_lexicon
        WHERE topic IS NOT NULL GROUP BY topic)),
sw AS (SELECT list(word) AS words FROM stop_words),
req AS (SELECT * FROM synopsis_requests
        WHERE synopsis IS NOT NULL AND regexp_replace(synopsis, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''),
q0 AS (SELECT query_id, top_n,
              CASE WHEN lower(content_type) IS NULL OR lower(content_type) = 'all' THEN 'all' ELSE lower(content_type) END AS scope,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(synopsis, '')), '<[^>]+>', ' ', 'g'),
                  '[^a-z0-9áéíóúñü\s\pZ\x{85}]', ' ', 'g'), '[\s\pZ\x{85}]+', ' ', 'g'), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clean
       FROM req),
q1 AS (SELECT q0.*, list_transform(list_filter(lex.topics, lambda x: list_bool_or(list_transform(x.kws, lambda k: contains(q0.clean, k)))),
                                   lambda x: x.topic) AS found FROM q0, lex),
qs AS (SELECT *, list_distinct(CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END) AS qtopics,
              CASE WHEN len(found) > 0 THEN found ELSE ['General / No clear topic'] END AS qtopics_ordered FROM q1),
scoped AS (SELECT s.title_id, unnest(list_distinct(['all', lower(t.content_type)])) AS scope, t.business_value_score,
                  s.detected_topics_text, s.similarity_text
           FROM serving s JOIN titles t USING (title_id)),
tok AS (SELECT scope, title_id, list_filter(regexp_extract_all(coalesce(similarity_text, ''), '[\pL\pN_]{2,}'),
                                            lambda w: NOT list_contains(sw.words, w)) AS t FROM scoped, sw WHERE scope IS NOT NULL),
terms AS (SELECT scope, title_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT scope, title_id, term, COUNT(*) AS tf FROM terms GROUP BY scope, title_id, term),
nd AS (SELECT scope, COUNT(*) AS n_docs FROM scoped WHERE scope IS NOT NULL GROUP BY scope),
counts AS (SELECT scope, term, SUM(tf) AS corpus_count, COUNT(*) AS doc_freq FROM tf GROUP BY scope, term),
vocab AS (SELECT c.scope, term, ln((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0 AS idf FROM counts c JOIN nd USING (scope)
          QUALIFY row_number() OVER (PARTITION BY c.scope ORDER BY corpus_count DESC, term) <= 6000),
traw AS (SELECT tf.scope, tf.title_id, tf.term, tf.tf * v.idf AS r FROM tf JOIN vocab v USING (scope, term)),
tvec AS (SELECT scope, title_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY scope, title_id)) AS weight FROM traw),
qtok AS (SELECT query_id, scope, list_filter(regexp_extract_all(clean, '[\pL\pN_]{2,}'), lambda w: NOT list_contains(sw.words, w)) AS t
         FROM qs, sw),
qterms AS (SELECT query_id, scope, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qtok),
qtf AS (SELECT query_id, scope, term, COUNT(*) AS tf FROM qterms GROUP BY query_id, scope, term),
qraw AS (SELECT q.query_id, q.scope, q.term, q.tf * v.idf AS r FROM qtf q JOIN vocab v USING (scope, term)),
qvec AS (SELECT query_id, scope, term, r / sqrt(sum(r * r) OVER (PARTITION BY query_id)) AS weight FROM qraw),
dots AS (SELECT q.query_id, t.title_id, sum(q.weight * t.weight) AS sim FROM qvec q JOIN tvec t USING (scope, term)
         GROUP BY q.query_id, t.title_id),
cand AS (SELECT qs.query_id, qs.top_n, s.title_id, s.business_value_score, round(coalesce(d.sim, 0.0), 12) AS text_similarity,
                len(list_intersect(qs.qtopics, list_distinct(coalesce(list_filter(list_transform(string_split(s.detected_topics_text, ','),
                    lambda p: regexp_replace(p, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')), lambda p: p <> ''), []))))
                    / greatest(len(qs.qtopics), 1) AS topic_similarity
         FROM qs JOIN scoped s ON s.scope = qs.scope LEFT JOIN dots d ON d.query_id = qs.query_id AND d.title_id = s.title_id),
comps AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(0.8 * text_similarity + 0.2 * topic_similarity, 12) DESC,
                                         business_value_score DESC NULLS LAST, title_id) AS INTEGER) AS rank,
       title_id, text_similarity, CAST(topic_similarity AS DOUBLE) AS topic_similarity,
       round(0.8 * text_similarity + 0.2 * topic_similarity, 12) AS similarity_score, business_value_score
FROM cand QUALIFY rank <= top_n),
est AS (SELECT r.query_id, CAST(round_even(sum(greatest(c.similarity_score, 0.001) * c.business_value_score) FILTER (WHERE c.business_value_score IS NOT NULL AND c.similarity_score IS NOT NULL)
        / sum(greatest(c.similarity_score, 0.001)) FILTER (WHERE c.business_value_score IS NOT NULL AND c.similarity_score IS NOT NULL), 2) AS DOUBLE) AS v
        FROM qs r LEFT JOIN comps c USING (query_id) GROUP BY r.query_id)
SELECT c.query_id, c.rank, r.synopsis AS input_synopsis, r.content_type AS input_content_type,
       array_to_string(qs.qtopics_ordered, ', ') AS detected_topics, est.v AS estimated_business_value,
       CASE WHEN est.v IS NULL THEN 'Unknown' WHEN est.v >= 75 THEN 'High commercial potential' WHEN est.v >= 55 THEN 'Medium-high potential'
            WHEN est.v >= 40 THEN 'Moderate potential' ELSE 'Lower potential' END AS estimated_business_value_band,
       c.title_id, t.title, t.content_type, t.genre_names, t.release_year, c.business_value_score, sv.detected_topics_text,
       c.text_similarity, c.topic_similarity, c.similarity_score
FROM comps c JOIN req r USING (query_id) JOIN qs USING (query_id) JOIN est USING (query_id)
JOIN titles t ON t.title_id = c.title_id JOIN serving sv ON sv.title_id = c.title_id
-- name: tag_topics
WITH kw AS (SELECT DISTINCT topic, lower(keyword) AS k FROM topic_lexicon WHERE topic IS NOT NULL AND keyword IS NOT NULL),
base AS (SELECT title_id, lower(coalesce(overview, '')) AS overview_lower FROM titles),
hits AS (SELECT b.title_id, kw.topic, max(CASE WHEN contains(b.overview_lower, kw.k) THEN 1 ELSE 0 END) AS f
         FROM base b, kw GROUP BY b.title_id, kw.topic),
p AS (SELECT title_id,
             max(f) FILTER (WHERE topic = 'love') AS topic_love, max(f) FILTER (WHERE topic = 'war') AS topic_war,
             max(f) FILTER (WHERE topic = 'family') AS topic_family, max(f) FILTER (WHERE topic = 'crime') AS topic_crime,
             max(f) FILTER (WHERE topic = 'technology') AS topic_technology, max(f) FILTER (WHERE topic = 'space') AS topic_space,
             max(f) FILTER (WHERE topic = 'coming_of_age') AS topic_coming_of_age,
             max(f) FILTER (WHERE topic = 'friendship') AS topic_friendship, max(f) FILTER (WHERE topic = 'revenge') AS topic_revenge,
             max(f) FILTER (WHERE topic = 'survival') AS topic_survival, max(f) FILTER (WHERE topic = 'politics') AS topic_politics,
             max(f) FILTER (WHERE topic = 'sports') AS topic_sports, max(f) FILTER (WHERE topic = 'music') AS topic_music,
             max(f) FILTER (WHERE topic = 'horror') AS topic_horror, max(f) FILTER (WHERE topic = 'magic') AS topic_magic,
             max(f) FILTER (WHERE topic = 'history') AS topic_history, max(f) FILTER (WHERE topic = 'school') AS topic_school,
             max(f) FILTER (WHERE topic = 'money') AS topic_money, max(f) FILTER (WHERE topic = 'journey') AS topic_journey,
             max(f) FILTER (WHERE topic = 'mystery') AS topic_mystery,
             max(f) FILTER (WHERE topic = 'self_discovery') AS topic_self_discovery,
             max(f) FILTER (WHERE topic = 'animals') AS topic_animals, max(f) FILTER (WHERE topic = 'law') AS topic_law,
             max(f) FILTER (WHERE topic = 'medicine') AS topic_medicine, CAST(sum(f) AS INTEGER) AS topic_diversity_score
      FROM hits GROUP BY title_id)
SELECT b.title_id, b.overview_lower, p.* EXCLUDE (title_id) FROM base b JOIN p USING (title_id)
