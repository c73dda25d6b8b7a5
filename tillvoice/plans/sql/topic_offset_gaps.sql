SELECT topic_partition, topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1 AS last_missing,
       last_missing - topic_offset AS missing_count
FROM feedback_topic QUALIFY missing_count > 0
