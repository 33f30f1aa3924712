WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word = lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS echoes,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM windows w WHERE w.doc_id = texts.doc_id AND echoes) AS n_echo_words,
        (SELECT count(DISTINCT place + step) FROM repeated r, range(8) AS steps(step)
            WHERE r.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_capitals <= 30 * word_chars
        AND 100 * n_digits <= 50 * word_chars
        AND 100 * n_echo_words <= 30 * n_words
        AND 100 * n_dup_lines <= 50 * n_lines AS kept
FROM measured
