-- Messages with their value as text and, if that is an object, as JSON.
SELECT * REPLACE (make_timestamp(epoch_us(appended_at)) AS appended_at),
       try(decode(value)) AS text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS document
FROM topic_messages
