WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), terms AS (
    SELECT doc_id, place, coalesce(
        nullif(trim(word, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~¡¿«»‘’‚“”„–—…'), ''), word
    ) AS term
    FROM placed
), ngrams AS (
    SELECT doc_id, place, term AS unigram,
           lag(term) OVER in_text || ' ' || term AS bigram,
           lag(term, 2) OVER in_text || ' ' || lag(term) OVER in_text || ' ' || term AS trigram
    FROM terms
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(unigram) OVER (PARTITION BY unigram)
               - count(unigram) OVER (PARTITION BY unigram, doc_id) AS c1,
           count(bigram) OVER (PARTITION BY bigram)
               - count(bigram) OVER (PARTITION BY bigram, doc_id) AS c2,
           count(trigram) OVER (PARTITION BY trigram)
               - count(trigram) OVER (PARTITION BY trigram, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c3, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
        WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER in_text
        WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
        ELSE pow(0.4, least(place, 3)) / (c0 + 1)
    END AS score
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(score) AS n_words,
       count(*) FILTER (c3 > 0) AS full_matches,
       coalesce(sum(ln(score)), 0) AS log_score,
       exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
