WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
boilerplate AS (
    SELECT lines.source, content
    FROM lines
    JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) AS hosts
        ON lines.source IS NOT DISTINCT FROM hosts.source
    WHERE content <> ''
    GROUP BY lines.source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.1
),
cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.content IS NULL), '') AS text,
        count(*) AS n_lines,
        count(common.content) AS n_lines_removed
    FROM lines
    LEFT JOIN boilerplate AS common
        ON lines.source IS NOT DISTINCT FROM common.source AND lines.content = common.content
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
