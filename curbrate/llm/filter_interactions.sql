-- What the query filter_interactions returns, in DuckDB's dialect: every order is played through.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, quality, toxic, [
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')] AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters, step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct(filters)) = 5
), outcomes AS (
    SELECT *, filters[step] AS letter, list_contains(failed, letter) AS fails,
        list_has_any(failed, filters[:step - 1]) AS is_gone
    FROM (SELECT *, count(*) AS docs FROM failures GROUP BY ALL), steps
), counts AS (
    SELECT part, array_to_string(filters, '') AS filter_order, step::INT AS step,
        sum(if(is_gone OR fails, 0, docs))::BIGINT AS kept,
        sum(if(fails AND NOT is_gone, docs, 0))::BIGINT AS removed,
        sum(if(fails AND is_gone, docs, 0))::BIGINT AS redundant,
        sum(if(array_to_string(failed, '') = letter, docs, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT is_gone AND quality = 1, docs, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT is_gone AND toxic = 1, docs, 0))::BIGINT AS toxic_lost,
        letter
    FROM outcomes
    GROUP BY part, filters, step, letter
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
    letter AS "filter"
FROM counts
