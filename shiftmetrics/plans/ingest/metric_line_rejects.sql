SELECT msg_partition, msg_offset, reason, line FROM judged_lines WHERE reason IS NOT NULL
