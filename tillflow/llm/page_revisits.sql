SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    if(page_id = max(page_id) OVER equal_payloads, 'response', 'revisit') AS record_type,
    nullif(max(page_id) OVER equal_payloads, page_id) AS refers_to
FROM pages WINDOW equal_payloads AS (PARTITION BY coalesce(html, ''))
