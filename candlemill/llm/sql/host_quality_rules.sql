WITH split AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, source AS host, coalesce(text, '') AS body FROM documents)
),
windows AS (
    SELECT page, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT page, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY page ORDER BY place)
),
repeats AS (
    SELECT page, count(DISTINCT covered) AS covered_words
    FROM (
        SELECT page, unnest([place, place + 1, place + 2]) AS covered
        FROM (
            SELECT * FROM windows WHERE three IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY page, three) > 1
        )
    )
    GROUP BY page
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]{2,}')) AS n_capital_runs,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (page)
),
ruled AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',',
               if(n_words < 50, 'too_short', NULL),
               if(100 * n_repeat_words > 50 * n_words, 'repetitive', NULL),
               if(4 * n_symbols > n_words, 'symbol_heavy', NULL),
               if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 20 * n_words, 'odd_word_length', NULL),
               if(2 * n_capital_runs > n_words, 'shouting', NULL)) AS failed_rules
    FROM measured
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count(*) FILTER (failed_rules <> '') AS failed,
           sum(failed) OVER () / sum(n) OVER () AS mean
    FROM ruled GROUP BY host
),
prior AS (
    SELECT any_value(mean * (1 - mean)) AS variance,
           sum(n * (failed / n - mean) ^ 2) - variance * (count(*) - 1) AS excess,
           variance * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS most,
           if(excess > 0, least(greatest(most / excess - 1, 1), 1000), 1000) AS strength
    FROM hosts
),
verdicts AS (
    SELECT host AS judged, (failed + mean * strength) / (n + strength) AS host_failure_rate
    FROM (SELECT *, (SELECT strength FROM prior) AS strength FROM hosts)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND host_failure_rate <= 0.5 AS kept, failed_rules, host,
       host_failure_rate, host_failure_rate <= 0.5 AS host_kept
FROM ruled JOIN verdicts ON host IS NOT DISTINCT FROM judged
