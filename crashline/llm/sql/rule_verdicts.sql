WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
         range(3) AS steps(step)
    GROUP BY row_no
), counted AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len([word FOR word IN words IF list_contains(string_split(
               'the of and to a in is that it for was on with as be by at this are from have not or an '
               || 'der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als '
               || 'de la le et les des en un du une que est pour qui dans par sur au pas avec '
               || 'de la que el en y los del se las por un para con no una su al es lo', ' '), lower(word))]
           ) AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM split LEFT JOIN repeats USING (row_no)
), rated AS (
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           coalesce(word_chars / nullif(n_words, 0), 0) AS mean_word_length,
           coalesce(n_symbols / nullif(n_words, 0), 0) AS symbol_ratio,
           coalesce(n_capitals / nullif(word_chars, 0), 0) AS capital_ratio,
           coalesce(n_stop_words / nullif(n_words, 0), 0) AS stop_word_ratio,
           coalesce(n_repeat_words / nullif(n_words, 0), 0) AS repeat_word_ratio,
           coalesce(n_dup_lines / nullif(n_lines, 0), 0) AS dup_line_ratio,
           coalesce(n_bullets / nullif(n_lines, 0), 0) AS bullet_line_ratio,
           coalesce(n_ellipses / nullif(n_lines, 0), 0) AS ellipsis_line_ratio
    FROM counted
), judged AS (
    SELECT *, [name FOR name IN [
               if(n_words < 50, 'too_short', NULL),
               if(repeat_word_ratio > 0.5, 'repeated_words', NULL),
               if(mean_word_length NOT BETWEEN 3 AND 10, 'odd_word_length', NULL),
               if(symbol_ratio > 0.1, 'many_symbols', NULL),
               if(capital_ratio > 0.5, 'mostly_capitals', NULL),
               if(stop_word_ratio < 0.02, 'few_stop_words', NULL),
               if(dup_line_ratio > 0.5, 'repeated_lines', NULL),
               if(bullet_line_ratio > 0.9, 'only_bullets', NULL),
               if(ellipsis_line_ratio > 0.3, 'cut_off_lines', NULL)
           ] IF name IS NOT NULL] AS failed_rules
    FROM rated
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept, failed_rules,
       mean_word_length, symbol_ratio, capital_ratio, stop_word_ratio,
       repeat_word_ratio, dup_line_ratio, bullet_line_ratio, ellipsis_line_ratio
FROM judged
