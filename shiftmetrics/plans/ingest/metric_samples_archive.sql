SELECT msg_partition, msg_offset, ts, nodo, indicador, valor FROM samples
