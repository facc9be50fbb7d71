-- Each distinct line of each snapshot, cut into its labels and cells.
WITH cut AS (
    SELECT
        l.*, c.kind, c.snapshot_rank,
        string_split(replace(c.header_line, '"', ''), ',') AS names,
        regexp_full_match(l.line_text, '"([^"]|"")*","([^"]|"")*"(,[^",]*)*') AS well_formed,
        regexp_extract(
            l.line_text, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"([^"]*)$', ['one', 'two', 'rest']
        ) AS part
    FROM (SELECT DISTINCT * FROM snapshot_lines) l
    JOIN snapshot_catalog c USING (table_id, released_at)
)
SELECT
    table_id, released_at, line_no, line_text, kind, snapshot_rank,
    names[2] AS second_name,
    names[3:] AS periods,
    string_split(part.rest, ',')[2:] AS cells,
    replace(if(names[2] = 'Geolocation', part.two, part.one), '""', '"') AS place,
    replace(if(names[2] = 'Geolocation', part.one, part.two), '""', '"') AS commodity,
    well_formed AND len(cells) = len(names) - 2 AS is_sound
FROM cut
