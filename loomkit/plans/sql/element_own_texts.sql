WITH tx AS (
    SELECT page_id, tag,
           CASE WHEN regexp_full_match(regexp_replace(offset_x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(offset_x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS offset_x,
           CASE WHEN regexp_full_match(regexp_replace(offset_y, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(offset_y, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS offset_y,
           text
    FROM element_texts
), records AS (
    SELECT DISTINCT page_id, tag, offset_x, offset_y,
           regexp_replace(regexp_replace(text, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS text
    FROM tx
), elements AS (
    SELECT DISTINCT page_id, position, tag, offset_x, offset_y, text_length FROM page_elements
), claimed AS (
    SELECT *, count(*) OVER (PARTITION BY page_id, tag, offset_x, offset_y, text_length) AS claims FROM elements
)
SELECT e.page_id, e.position, count(DISTINCT r.text) AS texts,
       CASE WHEN count(DISTINCT r.text) = 1 AND max(claims) = 1 THEN min(r.text) END AS text
FROM claimed e LEFT JOIN records r
  ON r.page_id = e.page_id AND r.tag = e.tag AND r.offset_x = e.offset_x AND r.offset_y = e.offset_y
 AND length(r.text) = e.text_length
GROUP BY e.page_id, e.position
