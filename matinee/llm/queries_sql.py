"""Brute-force DuckDB SQL reference implementations of the corpus queries, used to compute expected results in tests."""

from string import ascii_lowercase, ascii_uppercase

from matinee.llm.quality import STOP_WORDS

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE label IS NOT NULL AND list_count(embedding) = len(embedding)
      AND isfinite(list_sum(embedding)) AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reachable.vec_id, links.other FROM reachable JOIN links ON reachable.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN occurrences USING (lang, source, term) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
), differences AS (
    SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS f FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS f FROM differences WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""

QUALITY_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc, place, word, list(word) OVER (PARTITION BY doc ORDER BY place ROWS 7 PRECEDING) AS latest
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), repeats AS (
    SELECT doc, count(DISTINCT place - back) AS n
    FROM (FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc, latest) > 1), range(8) AS steps(back)
    GROUP BY doc
), singles AS (
    SELECT doc, count_if(lower(rtrim(word, '.,;:!?')) IN {tuple(sorted(STOP_WORDS))}) AS n_stop_words,
           count_if(word = latest[-2]) AS n_echo_words
    FROM windows GROUP BY doc
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\pL\pM]+', '', 'g')) AS n_letters,
           concat_ws(',',
               if(n_words < 20, 'few_words', NULL),
               if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
               if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(10 * n_letters < 6 * word_chars, 'few_letters', NULL),
               if(10 * len(regexp_extract_all(body, '\p{{Lu}}')) > 3 * n_letters, 'capitals', NULL),
               if(20 * n_stop_words < n_words, 'few_stop_words', NULL),
               if(10 * n_echo_words > 3 * n_words, 'echoed_words', NULL),
               if(10 * n_dup_lines > 3 * len(lines), 'repeated_lines', NULL),
               if(10 * n_bullet_lines > 9 * len(lines), 'bullet_lines', NULL),
               if(10 * n_ellipsis_lines > 3 * len(lines), 'ellipsis_lines', NULL)) AS failed_rules
    FROM (
        SELECT *, len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*([•‣◦▪●]|[-*][\s\v])')]) AS n_bullet_lines,
               len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
        FROM docs
    ) LEFT JOIN repeats USING (doc) LEFT JOIN singles USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM counts
"""

INFILLING_EXAMPLES = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
           [('0x' || substr(sha256('42:' || doc_id), first, 8))::BIGINT FOR first IN [1, 9, 17, 25]] AS h
    FROM documents
), parts AS (
    SELECT doc_id, body, len(tokens) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR doc_id IS NULL OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(list_aggregate(tokens[1:low], 'string_agg', ''), '') AS prefix,
           coalesce(list_aggregate(tokens[low + 1:high], 'string_agg', ''), '') AS middle,
           coalesce(list_aggregate(tokens[high + 1:n], 'string_agg', ''), '') AS suffix
    FROM docs
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""
