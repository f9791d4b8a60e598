WITH tx AS (
    SELECT page_id, tag,
           CASE WHEN regexp_full_match(regexp_replace(offset_x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(offset_x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS offset_x,
           CASE WHEN regexp_full_match(regexp_replace(offset_y, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(offset_y, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS offset_y,
           text
    FROM element_texts
),
el AS (SELECT DISTINCT * FROM page_elements),
t AS (SELECT page_id, position, tag, offset_x, offset_y FROM el WHERE kind = 'title')
SELECT t.page_id, t.position, t.tag, tx.text
FROM t JOIN tx ON t.page_id = tx.page_id AND t.tag = tx.tag
  AND CAST(t.offset_x AS DOUBLE) = tx.offset_x AND CAST(t.offset_y AS DOUBLE) = tx.offset_y
