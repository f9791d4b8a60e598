WITH el AS (SELECT DISTINCT * FROM page_elements)
SELECT page_id, position, text_length FROM el WHERE text_length > 0
