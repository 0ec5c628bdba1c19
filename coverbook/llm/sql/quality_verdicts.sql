-- Each document's own measures, and what it loses of the lines that its source repeats in too many different texts.
WITH texts AS (
    SELECT DISTINCT source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY source, body) AS id FROM texts
), windows AS (
    SELECT id, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS run
    FROM numbered
), repeats AS (
    SELECT id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY id, run) > 1), range(5) AS steps(step)
    GROUP BY id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[^\x20\x09-\x0D]+') AS normalized
    FROM (SELECT id, source, unnest(string_split(body, chr(10))) AS line FROM numbered)
    WHERE len(normalized) > 0
), judged AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY source, normalized) AS n,
        n > 10 OR (n >= 4 AND 2 * n > count(DISTINCT id) OVER (PARTITION BY source)) AS removed
    FROM lines
), losses AS (
    SELECT id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
        sum(len(normalized)) FILTER (removed)::BIGINT AS n_removed_words
    FROM judged GROUP BY id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0) AS n_removed_words
    FROM documents
    JOIN numbered ON numbered.source IS NOT DISTINCT FROM documents.source AND body = coalesce(text, '')
    LEFT JOIN repeats USING (id) LEFT JOIN losses USING (id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words), n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= 10 AND 5 * n_removed_words <= 4 * n_words AS kept,
    n_removed_lines, n_removed_words
FROM measures
