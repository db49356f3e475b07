WITH names AS (
    SELECT dealer_id, run, unnest(header) AS part_no, generate_subscripts(header, 1) AS place
    FROM (SELECT dealer_id, run, string_split(lines[1], ',') AS header FROM named_sheets)
),
cells AS (
    SELECT dealer_id, run, try_cast(line[1] AS DATE) AS week_end, unnest(line) AS cell, generate_subscripts(line, 1) AS place
    FROM (SELECT dealer_id, run, string_split(unnest(lines[2:]), ',') AS line FROM named_sheets)
    WHERE regexp_full_match(line[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT dealer_id, run, part_no, week_end, trunc(max(try_cast(cell AS DOUBLE)))::BIGINT AS predicted_qty
FROM cells
JOIN names USING (dealer_id, run, place)
WHERE place > 1 AND part_no <> '' AND isodow(week_end) = 7
    AND regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND abs(try_cast(cell AS DOUBLE)) < 1e15
GROUP BY ALL
