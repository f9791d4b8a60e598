WITH el AS (SELECT DISTINCT * FROM page_elements)
SELECT page_id, position, offset_x, offset_y FROM el WHERE offset_x > 0 OR offset_y > 0
