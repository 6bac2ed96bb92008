WITH guessed AS (
    SELECT
        status_type AS actual,
        CASE
            WHEN coalesce(num_shares, 0) > coalesce(num_comments, 0) THEN 'link'
            WHEN num_comments > 10 THEN 'video'
            ELSE 'photo'
        END AS predicted,
        unnest(list_distinct([actual, predicted])) AS class_name
    FROM page_posts
    WHERE status_type IS NOT NULL
), classes AS (
    SELECT
        class_name,
        count(*) FILTER (actual = class_name) AS actual_count,
        count(*) FILTER (predicted = class_name) AS predicted_count,
        count(*) FILTER (actual = predicted) AS correct_count,
        correct_count / greatest(predicted_count, 1) AS class_precision,
        correct_count / greatest(actual_count, 1) AS class_recall,
        if(correct_count = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
    FROM guessed
    GROUP BY class_name
)
SELECT
    *,
    sum(correct_count) OVER () / sum(actual_count) OVER () AS accuracy,
    1 - accuracy AS test_error,
    (SELECT weighted_avg(class_precision, actual_count) FROM classes) AS weighted_precision,
    (SELECT weighted_avg(class_recall, actual_count) FROM classes) AS weighted_recall,
    (SELECT weighted_avg(class_f1, actual_count) FROM classes) AS weighted_f1
FROM classes
