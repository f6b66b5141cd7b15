WITH m AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM tip_messages WHERE value IS NOT NULL)
SELECT arg_min({'p': topic_partition, 'o': msg_offset}, {'t': ts, 'p': topic_partition, 'o': msg_offset}).p AS topic_partition,
       arg_min({'p': topic_partition, 'o': msg_offset}, {'t': ts, 'p': topic_partition, 'o': msg_offset}).o AS msg_offset,
       value, count(*) AS copies
FROM m GROUP BY value HAVING count(*) >= 2
