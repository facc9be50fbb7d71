-- The sound lines that a reader finds in the landed files, where any CR or LF ends a line.
WITH files AS (
    SELECT table_id, released_at, regexp_split_to_array(content, '\r\n|\r|\n') AS texts
    FROM landed_files
),
lines AS (
    SELECT
        table_id, released_at,
        string_split(replace(texts[1], '"', ''), ',') AS names,
        unnest(texts[2:]) AS line_text
    FROM files
),
cut AS (
    SELECT
        *,
        regexp_extract(
            line_text, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"([^"]*)$', ['one', 'two', 'rest']
        ) AS part
    FROM lines
    WHERE regexp_full_match(line_text, '"([^"]|"")*","([^"]|"")*"(,[^",]*)*')
)
SELECT
    table_id, released_at, names[3:] AS periods,
    string_split(part.rest, ',')[2:] AS cells,
    replace(if(names[2] = 'Geolocation', part.two, part.one), '""', '"') AS place,
    replace(if(names[2] = 'Geolocation', part.one, part.two), '""', '"') AS commodity
FROM cut
WHERE len(cells) = len(names) - 2
