WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           regexp_extract(
               lower(coalesce(nullif(url, ''), 'about:blank')),
               '^(?:[a-z]+://)?(?:www\d*\.)?([^/?#]*)/?([^?#]*)\??([^#]*)',
               ['host', 'path', 'query']) AS part
    FROM pages
), keyed AS (
    SELECT *,
           CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
           END AS refers_to,
           concat(array_to_string(list_reverse(string_split(part.host, '.')), ','), ')/', part.path,
                  '?' || array_to_string(list_sort(string_split(nullif(part.query, ''), '&')), '&')
           ) AS url_key
    FROM captures
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url_key,
       row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_no,
       row_number() OVER (ORDER BY url_key, page_id) AS position
FROM keyed
