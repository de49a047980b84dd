WITH texts AS (
  SELECT DISTINCT review_id, review_score, review_comment_title AS title, review_comment_message AS message FROM order_reviews),
found AS (
  SELECT review_score <= 2 AS bad, list_distinct(regexp_extract_all(strip_accents(lower(concat_ws(chr(10), title, message))), '\p{L}+')) AS words
  FROM texts),
worded AS (SELECT * FROM found WHERE len(words) > 0)
SELECT word, count(*) AS reviews, count(*) FILTER (bad) AS bad_reviews,
  (count(*) FILTER (bad) / count(*)) / nullif((SELECT avg(bad::INT) FROM worded), 0) AS lift
FROM (SELECT bad, unnest(words) AS word FROM worded) GROUP BY word HAVING count(*) >= 10
