WITH counted AS (
    SELECT *, count(key) OVER (PARTITION BY partition_id, key) AS repeats FROM topic_messages)
SELECT partition_id, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       last(try(decode(key)) ORDER BY repeats, key) AS hottest_key,
       nullif(max(repeats), 0) / count(*) AS hottest_share
FROM counted
GROUP BY partition_id
