SELECT page_id, position, count(*) AS copies FROM page_elements GROUP BY page_id, position HAVING count(*) > 1
