WITH texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
, worded AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
, repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
            unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five
        FROM worded
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
)
, covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
, checked AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(
            ',',
            if(n_words < 10, 'too_short', NULL),
            if(100 * n_repeat_words > 20 * n_words, 'repeated_passages', NULL),
            if(100 * n_symbols > 10 * n_words, 'many_symbols', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'odd_word_length', NULL),
            if(100 * n_dup_lines > 5 * n_words, 'repeated_lines', NULL)
        ) AS failed_rules
    FROM worded LEFT JOIN covered USING (doc_id)
)
, hosts AS (
    SELECT source, count(*) AS total, count_if(failed_rules != '') AS failures
    FROM checked WHERE source IS NOT NULL GROUP BY source
)
, prior AS (
    SELECT avg(failures / total) AS mean, var_samp(failures / total) AS spread, avg(1 / total) AS chance,
        if(spread > 0 AND chance < 1, (spread / (mean * (1 - mean)) - chance) / (1 - chance), 0) AS correlation,
        greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS weight
    FROM hosts
)
, rates AS (SELECT source, (failures + mean * weight) / (total + weight) AS host_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept, failed_rules, host_rate
FROM checked LEFT JOIN rates USING (source)
