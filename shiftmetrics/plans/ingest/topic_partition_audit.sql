SELECT msg_partition, count(*) AS messages, CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes,
       count(reason) AS bad_lines, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps, CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS missing_offsets,
       count(*) / (SELECT count(*) FROM metric_messages) AS share
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step FROM judged_lines)
GROUP BY msg_partition
