SELECT
    row_no,
    status_id,
    if(('0x' || left(md5(row_no::varchar), 4))::int % 10 >= 8, 'test', 'train') AS split_name
FROM page_posts
